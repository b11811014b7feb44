"""Scheduled refreshes of one lasting target: raw table, marts and public snapshot.

Runs are applied in order of their start.  A run that reads all its pages cleanly and
finds a record replaces the whole raw table; staging, both marts and the eighteen data
tests follow, and if none fails the run's marts and metadata become the public snapshot.

What a run loads and how it tests depends on its own pages alone, so all runs that are not
finished are read, built and tested side by side, and a ledger with one row per run keeps
the outcome.  The order of runs only decides whose records and whose snapshot stand at the
end.  So a run that gains its missing pages late takes its place among the others, and any
series of calls ends where one call over all files would.

One commit switches every table at once.  A call that stops before leaves all as it was.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dalens.functions.ordering import broadcast_if_small
from dalens.operators import marts, quality, reports, staging
from dalens.plans.ingest import RECORD_COLUMNS
from dalens.plans.versions import VersionedTable, new_version_id
from dalens.schemas import CATEGORY_MART_KEYS, COUNCIL_MART_KEYS
from dalens.session import materialize
from dalens.sources import pages as S

LEDGER_COLUMNS = ["run_id", "loaded", "raw_run_id", "failed_tests", "published", "snapshot_run_id"]


class RefreshTarget:
    """What a refresh keeps between calls.

    Parts: ``runs`` (the ledger), ``verdicts`` and ``manifest`` (pages of every run), ``raw``,
    ``council`` and ``category`` (records and marts of the last loaded run), and
    ``snapshot_council``, ``snapshot_category`` and ``snapshot_metadata`` (public).  The note
    of a commit names the version that holds each part, so unchanged parts are not copied.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = VersionedTable(spark, root)

    def places(self) -> dict[str, str]:
        """The version that holds each current part."""
        log = self.table.log()
        return {} if log is None else json.loads(log.agg(F.max_by("note", "version")).first()[0])

    def read(self, part: str) -> DataFrame | None:
        """A current part, or None before its first commit."""
        places = self.places()
        return self.spark.read.parquet(self.table.version_path(places[part], part)) if part in places else None

    def replace(self, parts: dict[str, DataFrame]) -> None:
        """Make all ``parts`` current in one commit; the others stay."""
        version = new_version_id()
        places = self.places() | dict.fromkeys(parts, version)
        for part, rows in parts.items():
            self.table.stage(rows, version, part)
        self.table.commit(version, json.dumps(places))


def _ledger(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per run, with whose records and whose snapshot stand after it."""
    # One narrow row per run ever started: few enough for a single ordered pass.
    so_far = Window.orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    known = runs.select("run_id", "started_at").join(outcomes, "run_id", "left")
    flagged = known.withColumn("loaded", F.col("failed_tests").isNotNull()).withColumn("published", F.coalesce(F.col("failed_tests") == 0, F.lit(False)))
    standing = lambda flag: F.last(F.when(F.col(flag), F.col("run_id")), ignorenulls=True).over(so_far)
    return flagged.withColumn("raw_run_id", standing("loaded")).withColumn("snapshot_run_id", standing("published"))


def scheduled_refresh(page_files: DataFrame, runs: DataFrame, target: RefreshTarget) -> DataFrame:
    """Apply every run that is not finished to ``target``; returns the ledger, one row per run.

    Columns: ``run_id``, ``loaded``, ``raw_run_id`` (whose records the raw table holds after the
    run), ``failed_tests`` (null unless loaded), ``published`` and ``snapshot_run_id``.  Loaded
    runs are finished; failed and empty ones are looked at again, as pages may land late.  Runs
    are never taken out of ``runs``.
    """
    before = target.read("runs")
    pending, files = runs, page_files
    if before is not None:
        finished = broadcast_if_small(before.where("loaded").select("run_id"))
        pending, files = runs.join(finished, "run_id", "left_anti"), page_files.join(finished, "run_id", "left_anti")
    parsed = S.stored_files(files)
    reads = materialize(S.page_reads(parsed, pending), "page-reads")
    records = materialize(S.loaded_records(parsed, pending, reads).select(*RECORD_COLUMNS), "run-records")
    apps, cats = staging.stg_applications(records, ["run_id"]), staging.stg_application_categories(records, ["run_id"])
    council = materialize(marts.mart_activity_by_council(apps, ["run_id"]), "run-marts")
    category = materialize(marts.mart_activity_by_category(apps, cats, ["run_id"]), "run-marts")
    outcomes = quality.failed_tests_by("run_id", apps, cats, council, category)
    if before is not None:
        outcomes = outcomes.unionByName(before.where("loaded").select("run_id", "failed_tests"))
    ledger = materialize(_ledger(runs, outcomes), "run-ledger")

    verdicts, manifest = reads.select("run_id", "page_number", "verdict", "run_ok"), S.page_manifest(reads)
    if before is not None:
        verdicts = verdicts.unionByName(target.read("verdicts").join(finished, "run_id", "left_semi"))
        manifest = manifest.unionByName(target.read("manifest").join(finished, "run_id", "left_semi"))
    parts = {"runs": ledger, "verdicts": verdicts, "manifest": manifest}
    last = ledger.agg(*[F.max_by(c, F.struct("started_at", "run_id")) for c in ("raw_run_id", "snapshot_run_id")]).first() or (None, None)
    new = {r["run_id"] for r in pending.where(F.col("run_id").isin([x for x in last if x])).select("run_id").collect()}
    of = lambda rows, run: rows.where(F.col("run_id") == F.lit(run))
    if last[0] in new:
        parts |= {"raw": of(records, last[0]), "council": of(council, last[0]).drop("run_id"), "category": of(category, last[0]).drop("run_id")}
    if last[1] in new:
        parts |= {
            "snapshot_council": reports.public_projection(of(council, last[1]), COUNCIL_MART_KEYS),
            "snapshot_category": reports.public_projection(of(category, last[1]), CATEGORY_MART_KEYS),
            "snapshot_metadata": reports.snapshot_metadata(of(apps, last[1])),
        }
    target.replace(parts)
    return target.read("runs").select(*LEDGER_COLUMNS)
