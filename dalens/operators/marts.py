"""Council and category activity marts.

Both marts report application counts, the total and average development cost
over non-null costs (null, not zero, when a group has none) and the latest
update.  Money is summed in cents as decimals and only then given as doubles,
so totals are exact and independent of summation order.

With ``by`` (``["run_id"]``, say) one pass builds a mart for each value of those columns,
which then lead its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dalens.schemas import CATEGORY_MART_KEYS, COUNCIL_MART_KEYS

# The measure columns both marts publish, in order.
MART_MEASURES = [
    "application_count",
    "total_development_cost",
    "average_development_cost",
    "latest_source_updated_at",
]


def _money_measures(total: Column, costed: Column) -> list[Column]:
    total_double = total.cast("double")
    return [
        total_double.alias("total_development_cost"),
        (total_double / costed.cast("double")).alias("average_development_cost"),
    ]


def mart_activity_by_council(apps: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (council, status, type) of staged rows, null keys forming groups.

    ``application_count`` counts rows.  Spark aggregates partially on the map
    side, so a council holding a large share of rows is combined before the
    shuffle.
    """
    agg = apps.groupBy(*by, *COUNCIL_MART_KEYS).agg(
        F.count(F.lit(1)).alias("application_count"),
        F.sum("development_cost").alias("_total"),
        F.count("development_cost").alias("_costed"),
        F.max("date_last_updated").alias("latest_source_updated_at"),
    )
    return agg.select(
        *by,
        *COUNCIL_MART_KEYS,
        "application_count",
        *_money_measures(F.col("_total"), F.col("_costed")),
        "latest_source_updated_at",
    )


def mart_activity_by_category(apps: DataFrame, cats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (council, category, status) over categories joined to staged rows.

    ``application_count`` counts distinct application numbers; cost measures
    run over every joined (category row, record) pair.

    Both sides are first reduced per application number: records to one row
    per (number, council, status) with their cost sum, cost count and latest
    update, categories to one row per (number, category) with how often it is
    listed.  Joining those gives exactly one row per (number, group), so the
    distinct count becomes a plain count, costs are scaled by the listing
    multiplicity, and a number repeated on many records is combined map-side
    instead of multiplying rows in the join.
    """
    number = F.col("application_number")
    records = (
        apps.where(number.isNotNull())
        .groupBy(*by, "application_number", "council_name", "application_status")
        .agg(
            F.sum("development_cost").alias("_cost_sum"),
            F.count("development_cost").alias("_cost_n"),
            F.max("date_last_updated").alias("_latest"),
        )
    )
    listed = (
        cats.where(number.isNotNull())
        .groupBy(*by, "application_number", "development_type")
        .agg(F.count(F.lit(1)).alias("_listed"))
    )
    pairs = listed.join(records, [*by, "application_number"], "inner")
    agg = pairs.groupBy(*by, *CATEGORY_MART_KEYS).agg(
        F.count(F.lit(1)).alias("application_count"),
        F.sum(F.col("_cost_sum") * F.col("_listed")).alias("_total"),
        F.sum(F.col("_cost_n") * F.col("_listed")).alias("_costed"),
        F.max("_latest").alias("latest_source_updated_at"),
    )
    return agg.select(
        *by,
        *CATEGORY_MART_KEYS,
        "application_count",
        *_money_measures(F.col("_total"), F.col("_costed")),
        "latest_source_updated_at",
    )


def updated_since(apps: DataFrame, since: str | None) -> DataFrame:
    """Staged rows updated on or after ``since`` (a date) at midnight; blank or None keeps all.

    Null update times drop when a cut-off is set.
    """
    if since is None or not since.strip():
        return apps
    cutoff = F.lit(since.strip()).cast("date").cast("timestamp_ntz")
    return apps.where(F.col("date_last_updated") >= cutoff)
