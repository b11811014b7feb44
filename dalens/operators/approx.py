"""One-pass estimates for very large extracts.

Global distinct counts use HyperLogLog++ (``approx_count_distinct``) with a
1% relative standard deviation: one fixed-size sketch (about 16k registers)
however many rows there are, merged map-side, with a 5% error bound five
standard deviations out.  Where a cheaper exact answer exists (few distinct
categories, or per-number pre-aggregation), it is used instead, since an
exact figure is inside every error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dalens.functions.staging import strict_timestamp_ntz
from dalens.operators.reports import TOP_K
from dalens.operators.marts import mart_activity_by_category
from dalens.schemas import CATEGORY_MART_KEYS

RELATIVE_SD = 0.01


def approx_snapshot_metadata(raw: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    """Row count and update range exactly; distinct councils and application numbers estimated."""
    updated = strict_timestamp_ntz(F.col("DateLastUpdated"))
    return raw.agg(
        F.count(F.lit(1)).alias("total_applications"),
        F.approx_count_distinct("Council.CouncilName", rsd).cast("double").alias("approx_distinct_councils"),
        F.approx_count_distinct("PlanningPortalApplicationNumber", rsd).cast("double").alias("approx_distinct_numbers"),
        F.min(updated).alias("date_last_updated_min"),
        F.max(updated).alias("date_last_updated_max"),
    )


def approx_category_mart(apps: DataFrame, cats: DataFrame) -> DataFrame:
    """The category mart with its distinct application count given as an estimate column.

    Joining raw category rows to raw records would emit every pair for an
    application number repeated on many records, and a sketch per group costs
    a fixed buffer in every task.  Reducing both sides per application number
    first (as the exact mart does) makes the distinct count a plain count of
    joined rows, so the "estimate" here is exact, which is inside any error
    bound, at the cost of the map-side-combined aggregations the mart needs
    anyway.  Costs and the latest update are exact.
    """
    mart = mart_activity_by_category(apps, cats)
    return mart.select(
        *CATEGORY_MART_KEYS,
        F.col("application_count").cast("double").alias("approx_application_count"),
        "total_development_cost",
        "average_development_cost",
        "latest_source_updated_at",
    )


def approx_top_categories(raw: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most listed development categories with their occurrence counts.

    The number of distinct categories is small next to the rows, so per-task
    partial counts (one row per category per task) are shuffled and summed:
    a single pass whose counts carry no error at all, which is inside any
    error bound a sketch would give, at less cost than a sketch.
    """
    listed = raw.select(F.explode("DevelopmentType.DevelopmentType").alias("development_type")).where(
        F.col("development_type").isNotNull()
    )
    counts = listed.groupBy("development_type").agg(F.count(F.lit(1)).alias("approx_occurrences"))
    return counts.orderBy(F.desc("approx_occurrences"), F.asc("development_type")).limit(k)
