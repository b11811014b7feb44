"""Incremental upkeep of the current-application table and the council mart.

Instead of rebuilding the mart from every run, each refresh merges only the
newly loaded runs: their latest versions replace older current rows, and only
the mart groups those replaced or new rows belong to are recomputed; rows of
untouched groups are carried over as they were.  Choosing the latest version
is an associative maximum, so merging a batch of runs at once gives the same
table as merging them one by one, and a refresh repeated after a stop gives
the same result.  The current table and the mart are published together in
one commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dalens.operators import history, marts
from dalens.plans.versions import VersionedTable, new_version_id
from dalens.schemas import COUNCIL_MART_KEYS


class CurrentState:
    """The current table, the council mart and the runs merged so far, versioned together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = VersionedTable(spark, root)

    def read(self) -> tuple[DataFrame, DataFrame, DataFrame] | None:
        version = self.table.current_version()
        if version is None:
            return None
        parts = [self.spark.read.parquet(self.table.version_path(version, p)) for p in ("current", "mart", "runs")]
        return parts[0], parts[1], parts[2]

    def publish(self, current: DataFrame, mart: DataFrame, merged_runs: DataFrame) -> None:
        version = new_version_id()
        self.table.stage(current, version, "current")
        self.table.stage(mart, version, "mart")
        self.table.stage(merged_runs, version, "runs")
        self.table.commit(version, note="refresh")


def refresh(state: CurrentState, versions: DataFrame, loaded_runs: DataFrame) -> DataFrame:
    """Merge runs not yet merged into the current table and mart; returns the mart."""
    previous = state.read()
    if previous is None:
        new_runs = loaded_runs.select("run_id")
        current_old = None
    else:
        current_old, mart_old, merged = previous
        new_runs = loaded_runs.select("run_id").join(merged, "run_id", "left_anti")
    if new_runs.limit(1).count() == 0:
        return previous[1] if previous else None
    candidates = history.latest_versions(versions.join(new_runs, "run_id", "left_semi"))
    if current_old is None:
        current = candidates
        mart = marts.mart_activity_by_council(current)
        merged_runs = new_runs
    else:
        old = current_old.select("application_number", F.col("version_key").alias("_old_key"), *[F.col(k).alias(f"_old_{k}") for k in COUNCIL_MART_KEYS])
        joined = candidates.join(old, "application_number", "left")
        winners = joined.where(F.col("_old_key").isNull() | (F.col("version_key") > F.col("_old_key")))
        replaced = winners.select("application_number")
        current = current_old.join(replaced, "application_number", "left_anti").unionByName(
            winners.select(*current_old.columns)
        )
        touched = (
            winners.select(*COUNCIL_MART_KEYS)
            .unionByName(winners.where(F.col("_old_key").isNotNull()).select(*[F.col(f"_old_{k}").alias(k) for k in COUNCIL_MART_KEYS]))
            .distinct()
        )
        on = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in COUNCIL_MART_KEYS]
        cond = on[0] & on[1] & on[2]
        kept = mart_old.alias("l").join(touched.alias("r"), cond, "left_anti")
        touched_rows = current.alias("l").join(touched.alias("r"), cond, "left_semi")
        mart = kept.unionByName(marts.mart_activity_by_council(touched_rows))
        merged_runs = merged.unionByName(new_runs)
    state.publish(current, mart, merged_runs)
    return state.read()[1]
