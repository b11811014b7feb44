"""Which months a council's applications cover, and how many were open at each month's end."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dalens.functions.text import collapse_ws
from dalens.operators.timelines import MANDATE_DATE, NEGATIVE, with_timeline


def monthly_caseload(raw: DataFrame) -> DataFrame:
    """``council_name, month_start, lodged, decided, undecided_at_end`` per council and month with either event.

    Each record is two events, +1 when lodged and -1 when decided, so the open ones are a running
    sum over months; the raw rows are summed per month before any shuffle.  Records without a
    lodgement or decided before it are left out; one without a decision stays open.
    """
    dated = with_timeline(raw).where("lodgement_date is not null").where(F.col("timeline_reason") != NEGATIVE)
    events = dated.select(
        F.col("Council.CouncilName").alias("council_name"),
        F.explode(F.array(F.struct(F.col("lodgement_date").alias("day"), F.lit(1).alias("step")), F.struct(F.col("decision_date").alias("day"), F.lit(-1).alias("step")))).alias("event"),
    ).where("event.day is not null")
    months = events.groupBy("council_name", F.trunc("event.day", "month").alias("month_start")).agg(F.count_if(F.col("event.step") > 0).alias("lodged"), F.count_if(F.col("event.step") < 0).alias("decided"))
    so_far = Window.partitionBy("council_name").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("undecided_at_end", F.sum(F.col("lodged") - F.col("decided")).over(so_far))


def coverage_gaps(raw: DataFrame, first_month: str = MANDATE_DATE) -> DataFrame:
    """``council_name, gap_start, gap_end, months`` per unbroken stretch of months without a lodgement.

    Months run from ``first_month`` to that of the latest update in ``raw``.  Councils are told
    apart by name in upper case with single spaces; null and blank names are left out.  Each
    council's covered months are put in order between the month before the first and the one
    after the last; wherever the next one is over a month away lies a gap.
    """
    latest = raw.agg(F.max(F.col("DateLastUpdated").try_cast("timestamp_ntz")).cast("date")).first()[0]
    first = F.trunc(F.lit(date.fromisoformat(first_month)), "month")
    last = F.trunc(F.lit(latest).cast("date"), "month")
    named = with_timeline(raw).select(F.upper(collapse_ws(F.col("Council.CouncilName"))).alias("council_name"), F.trunc("lodgement_date", "month").alias("month"))
    covered = named.where(F.col("council_name") != "").distinct()
    ends = F.explode(F.array(F.add_months(first, -1), F.add_months(last, 1)))
    months = covered.where(F.col("month").between(first, last)).union(covered.select("council_name").distinct().select("council_name", ends)).where(last >= first)
    following = F.lead("month").over(Window.partitionBy("council_name").orderBy("month"))
    gaps = months.withColumn("next", following).withColumn("months", F.months_between("next", "month").cast("int") - 1).where("months > 0")
    return gaps.select("council_name", F.add_months("month", 1).alias("gap_start"), F.add_months("next", -1).alias("gap_end"), "months")
