"""Jobs over every successfully loaded run: current versions, status history, run diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dalens.jobs.ingest import RECORDS_SQL
from dalens.operators import history, marts, staging
from dalens.plans.refresh import CurrentState, refresh
from dalens.session import materialize, scratch_folder
from dalens.sources import pages as S
from dalens.sources import tables


def _loaded(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Staged versions of every loaded record, and the loaded runs with their start times."""
    files, runs = tables.page_files(spark, folder), tables.runs(spark, folder)
    files = S.stored_files(files)
    reads = materialize(S.page_reads(files, runs), "page-reads")
    loaded_runs = S.run_outcomes(reads).where("loaded").select("run_id", "started_at")
    versions = history.staged_versions(S.loaded_records(files, runs, reads), runs)
    return versions, loaded_runs


def snapshot_review_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Mart rows that each loaded run adds, removes or changes against the loaded run before it."""
    files, runs = S.stored_files(tables.page_files(spark, folder)), tables.runs(spark, folder)
    reads = materialize(S.page_reads(files, runs), "page-reads")
    records = S.loaded_records(files, runs, reads)
    apps, cats = staging.stg_applications(records, ["run_id"]), staging.stg_application_categories(records, ["run_id"])
    loaded_runs = S.run_outcomes(reads).where("loaded").select("run_id", "started_at")
    return history.mart_changes(loaded_runs, marts.mart_activity_by_council(apps, ["run_id"]), marts.mart_activity_by_category(apps, cats, ["run_id"]))


def application_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per application: its latest version across loaded runs."""
    versions, _ = _loaded(spark, folder)
    return history.latest_versions(versions).select(*history.CURRENT_COLUMNS)


def application_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each application's distinct successive statuses across loaded runs."""
    versions, _ = _loaded(spark, folder)
    return history.status_history(versions)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Applications added, dropped or changed between consecutive loaded runs."""
    versions, loaded_runs = _loaded(spark, folder)
    return history.snapshot_diff(versions, loaded_runs)


def incremental_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The council mart built from all loaded runs but the newest, then refreshed with the newest.

    The second step is the incremental path: only the mart groups the newest
    run's versions touch are recomputed.  Merging is an associative maximum,
    so the result equals a full rebuild over the latest versions.
    """
    versions, loaded_runs = _loaded(spark, folder)
    versions = materialize(versions, "versions")
    state = CurrentState(spark, scratch_folder(spark, "current-state"))
    newest = loaded_runs.orderBy(F.desc("started_at"), F.desc("run_id")).select("run_id").first()
    mart = None
    if newest is not None:
        earlier = loaded_runs.where(F.col("run_id") != F.lit(newest["run_id"]))
        refresh(state, versions, earlier)
        mart = refresh(state, versions, loaded_runs)
    if mart is None:
        return spark.createDataFrame([], "council_name string, application_status string, application_type string, application_count bigint, total_development_cost double, average_development_cost double, latest_source_updated_at timestamp_ntz")
    return mart


# Reference SQL (DuckDB dialect): versions of loaded records, ordered as the
# jobs above order them.

_VERSIONS_SQL = RECORDS_SQL + """,
versions AS (SELECT * FROM records WHERE loaded AND number IS NOT NULL),
latest AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY number ORDER BY updated DESC NULLS LAST, started_at DESC,
                                                page_number DESC, position DESC) AS k FROM versions) WHERE k = 1),
per_run AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY number, run_id ORDER BY updated DESC NULLS LAST,
                                                page_number DESC, position DESC) AS k FROM versions) WHERE k = 1)
"""

APPLICATION_LATEST_VERSION_SQL = f"""
WITH {_VERSIONS_SQL}
SELECT number AS application_number, council_name, status AS application_status, kind AS application_type,
       CAST(CAST(cost AS VARCHAR) AS DECIMAL(18,2)) AS development_cost, updated AS date_last_updated, run_id
FROM latest
"""

INCREMENTAL_MART_REFRESH_SQL = f"""
WITH {_VERSIONS_SQL}
SELECT council_name, status AS application_status, kind AS application_type, COUNT(*) AS application_count,
       CAST(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(18,2))) AS DOUBLE) AS total_development_cost,
       CAST(SUM(CAST(CAST(cost AS VARCHAR) AS DECIMAL(18,2))) AS DOUBLE) / COUNT(cost) AS average_development_cost,
       MAX(updated) AS latest_source_updated_at
FROM latest GROUP BY ALL
"""

APPLICATION_STATUS_HISTORY_SQL = f"""
WITH {_VERSIONS_SQL},
marked AS (SELECT *, LAG(status) OVER (PARTITION BY number ORDER BY started_at, run_id) AS before,
                  ROW_NUMBER() OVER (PARTITION BY number ORDER BY started_at, run_id) AS j
           FROM per_run)
SELECT number AS application_number,
       CAST(ROW_NUMBER() OVER (PARTITION BY number ORDER BY started_at, run_id) AS INTEGER) AS seq,
       run_id, status AS application_status, updated AS date_last_updated
FROM marked WHERE j = 1 OR status IS DISTINCT FROM before
"""

SNAPSHOT_DIFF_SQL = f"""
WITH {_VERSIONS_SQL},
loaded_runs AS (SELECT DISTINCT run_id, started_at FROM records WHERE loaded),
pairs AS (SELECT run_id, LAG(run_id) OVER (ORDER BY started_at, run_id) AS previous_run_id FROM loaded_runs),
b AS (SELECT p.run_id, p.previous_run_id, v.number, v.status, v.cost FROM pairs p JOIN per_run v ON v.run_id = p.run_id
      WHERE p.previous_run_id IS NOT NULL),
a AS (SELECT p.run_id, p.previous_run_id, v.number, v.status, v.cost FROM pairs p JOIN per_run v ON v.run_id = p.previous_run_id)
SELECT COALESCE(b.run_id, a.run_id) AS run_id, COALESCE(b.previous_run_id, a.previous_run_id) AS previous_run_id,
       COALESCE(b.number, a.number) AS application_number,
       CASE WHEN a.number IS NULL THEN 'added' WHEN b.number IS NULL THEN 'dropped'
            WHEN a.status IS DISTINCT FROM b.status THEN 'status'
            WHEN a.cost IS DISTINCT FROM b.cost THEN 'cost' END AS change
FROM b FULL OUTER JOIN a ON a.run_id = b.run_id AND a.number = b.number
WHERE CASE WHEN a.number IS NULL THEN 'added' WHEN b.number IS NULL THEN 'dropped'
           WHEN a.status IS DISTINCT FROM b.status THEN 'status'
           WHEN a.cost IS DISTINCT FROM b.cost THEN 'cost' END IS NOT NULL
"""
