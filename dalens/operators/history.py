"""Application history across loaded runs.

Each successful run is a full or partial snapshot of the source.  These
operators merge runs into one current row per application, trace status
changes, and compare consecutive runs.  All "latest" choices are ``max_by``
aggregations over an ordering struct, which Spark combines map-side, so an
application number repeated many times is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dalens.functions.ordering import with_row_order
from dalens.functions.staging import cents, strict_timestamp_ntz
from dalens.operators.marts import MART_MEASURES

NUMBER = "PlanningPortalApplicationNumber"

CURRENT_COLUMNS = [
    "application_number",
    "council_name",
    "application_status",
    "application_type",
    "development_cost",
    "date_last_updated",
    "run_id",
]


def staged_versions(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Loaded records with staged fields, the run's start time, and their ordering key.

    ``version_key`` orders versions of one application: last update (nulls
    lowest), then run start, page and position.
    """
    started = runs.select("run_id", "started_at")
    updated = strict_timestamp_ntz(F.col("DateLastUpdated"))
    return (
        records.where(F.col(NUMBER).isNotNull())
        .join(started, "run_id", "inner")
        .select(
            F.col(NUMBER).alias("application_number"),
            F.col("Council.CouncilName").alias("council_name"),
            F.col("ApplicationStatus").alias("application_status"),
            F.col("ApplicationType").alias("application_type"),
            cents(F.col("CostOfDevelopment")).alias("development_cost"),
            F.col("CostOfDevelopment").alias("raw_cost"),
            updated.alias("date_last_updated"),
            "run_id",
            "started_at",
            "page_number",
            "position",
        )
        .withColumn(
            "version_key", F.struct("date_last_updated", "started_at", "page_number", "position")
        )
    )


def _latest(versions: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    best = F.max_by(F.struct(*columns, "version_key"), F.col("version_key"))
    return versions.groupBy(*keys).agg(best.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in [*columns, "version_key"] if c not in keys])


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per application number: its greatest version across all runs."""
    cols = [c for c in CURRENT_COLUMNS if c != "application_number"]
    return _latest(versions, ["application_number"], cols)


def run_versions(versions: DataFrame) -> DataFrame:
    """One row per (application number, run): the run's greatest version of it."""
    cols = ["council_name", "application_status", "application_type", "development_cost", "raw_cost", "date_last_updated", "started_at"]
    return _latest(versions, ["application_number", "run_id"], cols)


def status_history(versions: DataFrame) -> DataFrame:
    """Per application, its versions in run order, kept where the status changed.

    One version per run, so each window holds at most one row per run.
    """
    per_run = run_versions(versions)
    by_app = Window.partitionBy("application_number").orderBy("started_at", "run_id")
    previous = F.lag("application_status").over(by_app)
    first = F.row_number().over(by_app) == 1
    kept = per_run.withColumn("_keep", first | ~F.col("application_status").eqNullSafe(previous)).where("_keep")
    return kept.select(
        "application_number",
        F.row_number().over(by_app).cast("int").alias("seq"),
        "run_id",
        "application_status",
        "date_last_updated",
    )


def consecutive_runs(loaded_runs: DataFrame) -> DataFrame:
    """(run_id, previous_run_id) for successive loaded runs by start time.

    Runs are numbered with a distributed row order and paired by an
    equi-join on the number, not by a single-task window.
    """
    numbered = with_row_order(loaded_runs.select("run_id", "started_at"), [F.asc("started_at"), F.asc("run_id")], "_seq")
    previous = numbered.select(F.col("run_id").alias("previous_run_id"), (F.col("_seq") + 1).alias("_seq"))
    return numbered.join(previous, "_seq", "inner").select("run_id", "previous_run_id")


def snapshot_diff(versions: DataFrame, loaded_runs: DataFrame) -> DataFrame:
    """Per pair of consecutive loaded runs: numbers added, dropped, or with changed status or cost."""
    pairs = consecutive_runs(loaded_runs)
    per_run = run_versions(versions).select("application_number", "run_id", "application_status", "raw_cost")
    later = per_run.join(pairs, "run_id", "inner").select(
        "run_id", "previous_run_id", "application_number",
        F.col("application_status").alias("b_status"), F.col("raw_cost").alias("b_cost"), F.lit(True).alias("_b"),
    )
    earlier = per_run.join(pairs.withColumnRenamed("run_id", "_next").withColumnRenamed("previous_run_id", "run_id"), "run_id", "inner").select(
        F.col("_next").alias("run_id"), F.col("run_id").alias("previous_run_id"), "application_number",
        F.col("application_status").alias("a_status"), F.col("raw_cost").alias("a_cost"), F.lit(True).alias("_a"),
    )
    both = later.join(earlier, ["run_id", "previous_run_id", "application_number"], "full_outer")
    change = (
        F.when(F.col("_a").isNull(), F.lit("added"))
        .when(F.col("_b").isNull(), F.lit("dropped"))
        .when(~F.col("a_status").eqNullSafe(F.col("b_status")), F.lit("status"))
        .when(~F.col("a_cost").eqNullSafe(F.col("b_cost")), F.lit("cost"))
    )
    return both.select("run_id", "previous_run_id", "application_number", change.alias("change")).where(
        F.col("change").isNotNull()
    )


def mart_changes(loaded_runs: DataFrame, council: DataFrame, category: DataFrame) -> DataFrame:
    """What each loaded run changes in the marts, compared with the loaded run before it.

    ``loaded_runs`` has ``run_id, started_at``; the marts carry a ``run_id`` each.  Every mart row
    is read once as its run's new value and once as the next run's old one; rows of equal keys,
    null equal to null, then meet in one grouping.
    """
    # One narrow row per loaded run.
    order = Window.orderBy("started_at", "run_id")
    runs = loaded_runs.select("run_id", F.lag("run_id").over(order).alias("previous"), F.lead("run_id").over(order).alias("next"))
    keys = ["mart", "council_name", "development_type", "application_status", "application_type"]
    none = F.lit(None).cast("string")
    rows = council.withColumns({"mart": F.lit("council"), "development_type": none}).unionByName(category.withColumns({"mart": F.lit("category"), "application_type": none}))
    rows = rows.select("run_id", *keys, F.struct(*MART_MEASURES).alias("values")).join(runs, "run_id")
    none = F.lit(None).cast(rows.schema["values"].dataType)
    new = rows.where("previous is not null").select("run_id", F.col("previous").alias("previous_run_id"), *keys, none.alias("old"), F.col("values").alias("new"))
    old = rows.where("next is not null").select(F.col("next").alias("run_id"), F.col("run_id").alias("previous_run_id"), *keys, F.col("values").alias("old"), none.alias("new"))
    both = new.unionByName(old).groupBy("run_id", "previous_run_id", *keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    values = [F.col(f"{side}.{m}").alias(f"{side}_{m}") for m in MART_MEASURES for side in ("old", "new")]
    return both.withColumn("change", change).where("change is not null").select("run_id", "previous_run_id", *keys, "change", *values)
