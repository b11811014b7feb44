"""Decision timelines: calendar days from lodgement to decision.

Both dates are read from text in any accepted layout; a blank, malformed or
impossible date is missing.  A record has a valid timeline when both dates
exist and the decision is not before the lodgement (zero days is valid).
Every other record is excluded for exactly one reason, tested in the order
missing lodgement, missing decision, negative span, so the reasons and the
valid records always add up to all records.

Medians are exact: Spark's ``median`` keeps a count per distinct day value,
so its memory grows with the range of spans, not with the rows of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dalens.functions.dates import parse_calendar_date

VALID = "valid"
MISSING_LODGEMENT = "missing_lodgement"
MISSING_DECISION = "missing_decision"
NEGATIVE = "negative"
REASONS = [MISSING_LODGEMENT, MISSING_DECISION, NEGATIVE]
MANDATE_DATE = "2021-07-01"  # portal use became mandatory for councils on this day


def with_timeline(raw: DataFrame, lodged: str = "LodgementDate", decided: str = "DeterminationDate") -> DataFrame:
    """Adds lodgement_date, decision_date, decision_days and timeline_reason."""
    lodgement = parse_calendar_date(F.col(lodged))
    decision = parse_calendar_date(F.col(decided))
    out = raw.withColumn("lodgement_date", lodgement).withColumn("decision_date", decision)
    days = F.datediff(F.col("decision_date"), F.col("lodgement_date"))
    reason = (
        F.when(F.col("lodgement_date").isNull(), F.lit(MISSING_LODGEMENT))
        .when(F.col("decision_date").isNull(), F.lit(MISSING_DECISION))
        .when(days < 0, F.lit(NEGATIVE))
        .otherwise(F.lit(VALID))
    )
    return out.withColumn("decision_days", days.cast("int")).withColumn("timeline_reason", reason)


def decision_timeline(raw: DataFrame) -> DataFrame:
    """One row per record with a valid timeline, repeats included."""
    return (
        with_timeline(raw)
        .where(F.col("timeline_reason") == F.lit(VALID))
        .select(
            F.col("PlanningPortalApplicationNumber").alias("application_number"),
            "lodgement_date",
            "decision_date",
            "decision_days",
        )
    )


def timeline_exclusions(raw: DataFrame) -> DataFrame:
    """Records per timeline reason (valid included), one row per reason that occurs."""
    return with_timeline(raw).groupBy(F.col("timeline_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("records")
    )


def dimension_column(dimension: str) -> Column:
    """Raw text of a reporting dimension: council, status or type."""
    columns = {
        "council": F.col("Council.CouncilName"),
        "status": F.col("ApplicationStatus"),
        "type": F.col("ApplicationType"),
    }
    if dimension not in columns:
        raise ValueError(f"dimension must be one of {sorted(columns)}, not {dimension!r}")
    return columns[dimension]


def period_start(date: Column, grain: str) -> Column:
    """First day of the month, quarter or year containing ``date``."""
    if grain not in ("month", "quarter", "year"):
        raise ValueError(f"grain must be month, quarter or year, not {grain!r}")
    return F.date_trunc(grain, date).cast("date")


def volume_by_period(raw: DataFrame, grain: str = "month", dimension: str = "council") -> DataFrame:
    """Applications per lodgement period and dimension value; records without lodgement left out.

    ``dimension`` is council, status or type (raw text), or category, where a
    record counts once per listed category element and records with no
    category are left out.
    """
    dated = with_timeline(raw).where(F.col("lodgement_date").isNotNull())
    if dimension == "category":
        listed = dated.select("lodgement_date", F.explode("DevelopmentType.DevelopmentType").alias("_category"))
        return listed.groupBy(
            period_start(F.col("lodgement_date"), grain).alias("period_start"),
            F.col("_category").alias("dimension_value"),
        ).agg(F.count(F.lit(1)).alias("applications"))
    return dated.groupBy(
        period_start(F.col("lodgement_date"), grain).alias("period_start"),
        dimension_column(dimension).alias("dimension_value"),
    ).agg(F.count(F.lit(1)).alias("applications"))


def _timeline_stats(df: DataFrame, key: Column) -> DataFrame:
    return df.groupBy(key.alias("dimension_value")).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("decision_days").alias("mean_days"),
        F.median("decision_days").cast("double").alias("median_days"),
    )


def timeline_by_dimension(raw: DataFrame, dimension: str = "council") -> DataFrame:
    """Count, mean and median valid timeline per council, category or lodgement month.

    For categories a record counts once per listed element.
    """
    valid = with_timeline(raw).where(F.col("timeline_reason") == F.lit(VALID))
    if dimension == "category":
        rows = valid.select(F.explode("DevelopmentType").alias("_c"), "decision_days")
        return _timeline_stats(rows, F.col("_c.DevelopmentType"))
    if dimension == "month":
        month = F.date_format(F.date_trunc("month", F.col("lodgement_date")), "yyyy-MM-dd")
        return _timeline_stats(valid, month)
    if dimension == "council":
        return _timeline_stats(valid, F.col("Council.CouncilName"))
    raise ValueError(f"dimension must be council, category or month, not {dimension!r}")


def council_timeline_report(raw: DataFrame) -> DataFrame:
    """Per council: valid timelines with mean and median, beside excluded counts by reason."""
    t = with_timeline(raw)
    reason = F.col("timeline_reason")
    valid_days = F.when(reason == F.lit(VALID), F.col("decision_days"))
    return t.groupBy(F.col("Council.CouncilName").alias("council_name")).agg(
        F.count_if(reason == F.lit(VALID)).alias("valid"),
        *[F.count_if(reason == F.lit(r)).alias(r) for r in REASONS],
        F.avg(valid_days).alias("mean_days"),
        F.median(valid_days).cast("double").alias("median_days"),
    )


def monthly_volume_by_council(raw: DataFrame, cutoff: str = MANDATE_DATE) -> DataFrame:
    """Applications lodged per council and month, months before the cut-off flagged."""
    dated = with_timeline(raw).where(F.col("lodgement_date").isNotNull())
    month = period_start(F.col("lodgement_date"), "month")
    return (
        dated.groupBy(F.col("Council.CouncilName").alias("council_name"), month.alias("month_start"))
        .agg(F.count(F.lit(1)).alias("applications"))
        .withColumn("before_cutoff", F.col("month_start") < F.lit(cutoff).cast("date"))
    )


def approx_timeline_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per council: valid timelines and estimated 50th and 90th percentile days.

    ``percentile_approx`` keeps a bounded sketch per group; with accuracy
    10,000 an estimate's rank is within 0.01% of the group size of the
    true rank.
    """
    valid = with_timeline(raw).where(F.col("timeline_reason") == F.lit(VALID))
    q = F.percentile_approx("decision_days", [0.5, 0.9], accuracy)
    return valid.groupBy(F.col("Council.CouncilName").alias("council_name")).agg(
        F.count(F.lit(1)).alias("valid"), q.alias("_q")
    ).select(
        "council_name",
        "valid",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )


def dwellings_by_council_month(raw: DataFrame) -> DataFrame:
    """New dwellings per council and lodgement month.

    applications counts records lodged in the month; reporting counts those
    with a dwelling figure; new_dwellings sums the figures given (null when
    none is). Records without a lodgement date are left out.
    """
    dated = with_timeline(raw).where(F.col("lodgement_date").isNotNull())
    dwellings = F.col("NumberOfNewDwellings")
    return dated.groupBy(
        F.col("Council.CouncilName").alias("council_name"),
        period_start(F.col("lodgement_date"), "month").alias("month_start"),
    ).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count(dwellings).alias("reporting"),
        F.sum(dwellings).cast("bigint").alias("new_dwellings"),
    )


def decision_time_curve(raw: DataFrame) -> DataFrame:
    """Share of applications still undecided by days since lodgement, per application type.

    ``raw`` is taken as seen on the day of its latest update; without one there are no rows.
    A record decided by then has the age of its decision, any other its age on that day, at
    which it drops out of view undecided.  Each day with decisions multiplies the share by the
    part of records of at least that age that it left undecided.  Records without lodgement,
    lodged later or decided before lodgement are left out.

    Records are first counted per type and day, so what is ordered has a row per day at most.
    """
    seen = F.lit(raw.agg(F.max(F.col("DateLastUpdated").try_cast("timestamp_ntz")).cast("date")).first()[0]).cast("date")
    known = with_timeline(raw).where((F.col("lodgement_date") <= seen) & (F.col("timeline_reason") != NEGATIVE))
    is_decided = F.coalesce(F.col("decision_date") <= seen, F.lit(False))
    age = F.datediff(F.when(is_decided, F.col("decision_date")).otherwise(seen), "lodgement_date")
    days = known.groupBy(F.col("ApplicationType").alias("application_type"), age.alias("age_days")).agg(F.count(F.lit(1)).alias("_records"), F.count_if(is_decided).alias("decided"))
    by_type = Window.partitionBy("application_type")
    at_risk = days.withColumn("at_risk", F.sum("_records").over(by_type.orderBy(F.desc("age_days")))).where("decided > 0")
    left = F.product(1 - F.col("decided") / F.col("at_risk")).over(by_type.orderBy("age_days"))
    return at_risk.select("application_type", "age_days", "at_risk", "decided", left.alias("undecided_share"))


def volumes_and_timelines(raw: DataFrame, grain: str = "month", cutoff: str = MANDATE_DATE) -> DataFrame:
    """Volumes and decision timelines by council, category and lodgement period, with every total.

    A record counts once per distinct category, under null if it lists none, and once in
    totals over categories.  ``all_councils``, ``all_categories`` and ``all_periods`` tell a
    total from a group of null values.

    Records are first counted per group and number of days, so totals and exact medians
    are taken from counts and no group is held whole.
    """
    names = F.array_distinct(F.col("DevelopmentType.DevelopmentType"))
    listed = F.when(F.size(names) > 0, names).otherwise(F.array(F.lit(None).cast("string")))
    entry = lambda name, total: F.struct(name.alias("development_type"), F.lit(total).alias("all_categories"))
    entries = F.concat(F.transform(listed, lambda name: entry(name, False)), F.array(entry(F.lit(None).cast("string"), True)))
    rows = with_timeline(raw).select(
        F.col("Council.CouncilName").alias("council_name"),
        period_start(F.col("lodgement_date"), grain).alias("period_start"),
        F.coalesce(F.col("lodgement_date") < F.lit(cutoff).cast("date"), F.lit(False)).alias("early"),
        "timeline_reason",
        F.when(F.col("timeline_reason") == VALID, F.col("decision_days")).alias("days"),
        F.explode(entries).alias("category"),
    )
    keys = ["council_name", "development_type", "period_start", "all_categories"]
    counted = rows.select("*", "category.*").groupBy(*keys, "early", "timeline_reason", "days").agg(F.count(F.lit(1)).alias("n"))
    kept = ["development_type", "all_categories"]
    sets = [[*kept, "council_name", "period_start"], [*kept, "council_name"], [*kept, "period_start"], kept]
    n = F.col("n")
    of = lambda condition: F.coalesce(F.sum(F.when(condition, n)), F.lit(0))
    totals = counted.groupingSets(sets, *keys).agg(
        F.grouping("council_name").cast("boolean").alias("all_councils"),
        F.grouping("period_start").cast("boolean").alias("all_periods"),
        F.sum("n").alias("applications"),
        of(F.col("early")).alias("lodged_before_cutoff"),
        *[of(F.col("timeline_reason") == reason).alias(reason) for reason in [VALID, *REASONS]],
        (F.sum(F.col("days") * n) / F.sum(F.when(F.col("days").isNotNull(), n))).alias("mean_days"),
        F.percentile("days", F.lit(0.5), n).alias("median_days"),
    )
    flags = ["all_councils", "all_categories", "all_periods"]
    return totals.select(*keys[:3], *flags, "applications", "lodged_before_cutoff", VALID, *REASONS, "mean_days", "median_days")
