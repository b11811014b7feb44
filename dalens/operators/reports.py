"""Dashboard read-outs over the marts: roll-ups, filters, top-k and detail tables.

These are the questions the dashboard asks of the published marts.  Roll-ups
drop the null key (a chart has no bar for it); filters compare exact text, so
case and spacing variants stay distinct.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dalens.functions.ordering import with_row_order
from dalens.operators.marts import MART_MEASURES
from dalens.schemas import CATEGORY_MART_KEYS, COUNCIL_MART_KEYS

ALL = "All"
TOP_K = 20


def filter_status_optional(mart: DataFrame, status: str | None = ALL) -> DataFrame:
    """Mart rows whose status equals ``status`` exactly; ``All`` or None keeps every row."""
    if status is None or status == ALL:
        return mart
    return mart.where(F.col("application_status") == F.lit(status))


def _rollup(mart: DataFrame, key: str) -> DataFrame:
    return (
        mart.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("application_count").cast("bigint").alias("application_count"))
    )


def counts_by_status(council_mart: DataFrame) -> DataFrame:
    """Applications per non-null status, read off the council mart, largest first."""
    return _rollup(council_mart, "application_status").orderBy(
        F.desc("application_count"), F.asc("application_status")
    )


def counts_by_type(council_mart: DataFrame) -> DataFrame:
    """Applications per non-null application type, read off the council mart, largest first."""
    return _rollup(council_mart, "application_type").orderBy(
        F.desc("application_count"), F.asc("application_type")
    )


def status_options(statuses: DataFrame, column: str = "application_status") -> DataFrame:
    """The status filter's choices: ordinal 0 is ``All``, then each distinct status ascending.

    Distinct statuses are few, so they are numbered after a distributed
    ``distinct``; the order is binary (code point) order.
    """
    distinct = statuses.where(F.col(column).isNotNull()).select(F.col(column).alias("application_status")).distinct()
    numbered = with_row_order(distinct, [F.asc("application_status")], "ordinal")
    first = statuses.sparkSession.createDataFrame([(0, ALL)], "ordinal int, application_status string")
    return first.unionByName(numbered.select("ordinal", "application_status"))


def top_k(counts: DataFrame, key: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` largest counts, ties broken by key ascending, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a distributed top-k; only the k
    surviving rows are ranked.
    """
    top = counts.orderBy(F.desc("application_count"), F.asc(key)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("application_count"), F.asc(key)))
    return top.select(rank.cast("int").alias("rank"), key, F.col("application_count").cast("bigint"))


def top_councils(council_mart: DataFrame, status: str | None = ALL, k: int = TOP_K) -> DataFrame:
    """The k councils with the most applications, read off the council mart, optionally for one status."""
    rows = filter_status_optional(council_mart, status).where(F.col("council_name").isNotNull())
    counts = rows.groupBy("council_name").agg(F.sum("application_count").alias("application_count"))
    return top_k(counts, "council_name", k)


def top_categories(category_mart: DataFrame, status: str | None = ALL, k: int = TOP_K) -> DataFrame:
    """The k development categories with the largest summed category-mart counts.

    An application counts once in each of its categories.
    """
    rows = filter_status_optional(category_mart, status).where(F.col("development_type").isNotNull())
    counts = rows.groupBy("development_type").agg(F.sum("application_count").alias("application_count"))
    return top_k(counts, "development_type", k)


def _detail(mart: DataFrame, keys: list[str], status: str | None) -> DataFrame:
    rows = filter_status_optional(mart, status)
    order = [F.desc("application_count")] + [F.asc_nulls_last(k) for k in keys]
    return with_row_order(rows, order).select(*keys, *MART_MEASURES, "row_order")


def council_detail(council_mart: DataFrame, status: str | None = ALL) -> DataFrame:
    """Every council-mart row for the status, numbered by count descending, then keys."""
    return _detail(council_mart, COUNCIL_MART_KEYS, status)


def category_detail(category_mart: DataFrame, status: str | None = ALL) -> DataFrame:
    """Every category-mart row for the status, numbered by count descending, then keys."""
    return _detail(category_mart, CATEGORY_MART_KEYS, status)


def public_projection(mart: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Only the mart's grouping keys and aggregate measures; nothing per application leaves."""
    keys = COUNCIL_MART_KEYS if keys is None else keys
    return mart.select(*keys, *MART_MEASURES)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def snapshot_metadata(
    apps: DataFrame,
    record_limit: int = 5000,
    updated_from: str = "2025-01-01",
    generated_at: datetime | None = None,
) -> DataFrame:
    """One row describing a snapshot: record and council counts, update range and labels.

    ``record_limit`` and ``updated_from`` are recorded as given; they describe
    how the extract was requested and are not applied here.  The export time
    is the current UTC time unless ``generated_at`` fixes it.
    """
    when = generated_at or datetime.now(timezone.utc)
    return apps.agg(
        F.count(F.lit(1)).alias("total_applications"),
        F.count_distinct("council_name").alias("distinct_councils"),
        F.min("date_last_updated").alias("date_last_updated_min"),
        F.max("date_last_updated").alias("date_last_updated_max"),
    ).select(
        F.lit(when).cast("timestamp").alias("export_generated_at"),
        F.lit(record_limit).cast("bigint").alias("snapshot_record_limit"),
        F.lit(updated_from).cast("string").alias("application_last_updated_from"),
        "total_applications",
        "distinct_councils",
        "date_last_updated_min",
        "date_last_updated_max",
    )
