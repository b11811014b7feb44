"""Ingest flows: archive landed pages, validate a run, and replace the raw table.

The raw application table is only ever replaced whole, and only by a run
whose every page read is ok and which yields at least one record.  A failed
or empty run leaves the previous table readable.  Replacements go through a
``VersionedTable``, so readers never see a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dalens.functions.ordering import broadcast_if_small
from dalens.plans.versions import VersionedTable
from dalens.session import materialize, read_if_present
from dalens.schemas import RAW_FIELDS
from dalens.sources import pages as S

RECORD_COLUMNS = ["run_id", "page_number", "position", *RAW_FIELDS]


def archived_runs(spark: SparkSession, archive_root: str) -> DataFrame | None:
    """Run ids already in the archive, or None when the archive is empty."""
    found = read_if_present(spark, archive_root, text_columns=["run_id"])
    return None if found is None else found.select("run_id").distinct()


def land_raw_pages(page_files: DataFrame, archive_root: str) -> None:
    """Archive page bodies untouched, one partition per run.

    Runs already in the archive are refused: archiving one again raises and
    changes nothing, and earlier runs' partitions are never rewritten.
    """
    spark = page_files.sparkSession
    rows = page_files.select("run_id", "file_name", "body")
    done = archived_runs(spark, archive_root)
    if done is not None:
        clash = rows.select("run_id").join(done, "run_id", "left_semi").limit(1).collect()
        if clash:
            raise ValueError(f"run {clash[0]['run_id']} is already archived under {archive_root}")
    rows.write.mode("append").partitionBy("run_id").parquet(archive_root)


def is_archived(page_files: DataFrame, archive_root: str) -> bool:
    """True when the archive already holds exactly these files, as after a load that stopped half-way."""
    if read_if_present(page_files.sparkSession, archive_root) is None:
        return False
    marks = lambda rows: rows.select("run_id", "file_name", F.sha2("body", 256).alias("mark"))
    runs = page_files.select("run_id").distinct()
    held = marks(read_archive(page_files.sparkSession, archive_root).join(runs, "run_id", "left_semi"))
    return not held.isEmpty() and held.exceptAll(marks(page_files)).isEmpty() and marks(page_files).exceptAll(held).isEmpty()


def read_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """The archived pages: run_id, file_name, body."""
    return read_if_present(spark, archive_root, text_columns=["run_id"]).select("run_id", "file_name", "body")


def replace_raw_table(records: DataFrame, outcome, raw_table: VersionedTable, note: str = "") -> bool:
    """Replace the raw table with ``records`` only when the run loaded; never appends.

    ``outcome`` is the run's row of ``run_outcomes``.  Returns whether the
    table was replaced; otherwise the previous version stays current.
    """
    if outcome is None or not outcome["loaded"]:
        return False
    raw_table.replace(records.select(*RECORD_COLUMNS), note=note)
    return True


def ingest_run(
    page_files: DataFrame, runs: DataFrame, run_id: str, raw_table: VersionedTable, archive_root: str, page_log: VersionedTable | None = None
) -> DataFrame:
    """Archive, validate and load one run; the loaded records, or no rows when the run fails.

    Steps: archive the run's bodies untouched; derive its page verdicts and
    manifest, kept in ``page_log`` as its parts ``verdicts`` and ``manifest``; replace the raw table with the run's
    records only if every page read was ok and at least one record exists.
    """
    one_run = runs.where(F.col("run_id") == F.lit(run_id))
    files = page_files.where(F.col("run_id") == F.lit(run_id))
    if not is_archived(files, archive_root):
        land_raw_pages(files, archive_root)
    parsed = S.stored_files(files)
    reads = materialize(S.page_reads(parsed, one_run), "page-reads")
    if page_log is not None:
        log_pages(reads, page_log, run_id)
    outcome = S.run_outcomes(reads).first()
    empty = page_files.sparkSession.createDataFrame([], S.page_records(parsed, reads).select(*RECORD_COLUMNS).schema)
    if not replace_raw_table(S.loaded_records(parsed, one_run, reads), outcome, raw_table, note=run_id):
        return empty
    return raw_table.read()


def log_pages(reads: DataFrame, page_log: VersionedTable, note: str = "") -> None:
    """Keep the verdict of every page read and the manifest of the ok ones, both or neither."""
    version = page_log.stage(reads.select("run_id", "page_number", "verdict", "run_ok"), part="verdicts")
    page_log.stage(S.page_manifest(reads), version, "manifest")
    page_log.commit(version, note)


def apply_runs(page_files: DataFrame, runs: DataFrame, raw_table: VersionedTable, progress: VersionedTable) -> DataFrame | None:
    """Bring the raw table up to date with every run, in start order; returns the current table.

    Each successful run with records would replace the table whole, so after
    a batch of runs only the latest such run matters: it alone is loaded.
    Runs already loaded (recorded in ``progress``) are not read again, so
    a job stopped half-way resumes where it left off and gives the same table.
    """
    spark = runs.sparkSession
    done = progress.read()
    pending = runs if done is None else runs.join(done.select("run_id"), "run_id", "left_anti")
    page_files = S.stored_files(page_files if done is None else page_files.join(broadcast_if_small(done.select("run_id")), "run_id", "left_anti"))
    reads = materialize(S.page_reads(page_files, pending), "page-reads")
    outcomes = S.run_outcomes(reads).cache()
    try:
        # A failed run may still gain its missing pages, so only loaded runs count as processed.
        processed = outcomes.where("loaded").select("run_id", "started_at", "loaded")
        history = processed if done is None else done.unionByName(processed)
        marked = processed.withColumn("new", F.lit(True))
        if done is not None:
            marked = marked.unionByName(done.where("loaded").withColumn("new", F.lit(False)))
        latest = marked.orderBy(F.desc("started_at"), F.desc("run_id")).limit(1).collect()
        if latest and latest[0]["new"]:
            winner = latest[0]["run_id"]
            one = pending.where(F.col("run_id") == F.lit(winner))
            files = page_files.where(F.col("run_id") == F.lit(winner))
            winner_reads = reads.where(F.col("run_id") == F.lit(winner))
            records = S.loaded_records(files, one, winner_reads).select(*RECORD_COLUMNS)
            raw_table.replace(records, note=winner)
        progress.replace(history, note="runs processed")
    finally:
        outcomes.unpersist()
    return raw_table.read()


def newest_run_loaded(runs: DataFrame, progress: VersionedTable) -> bool:
    """True when the most recently started run is among the loaded ones."""
    newest = runs.select("run_id", "started_at").orderBy(F.desc("started_at"), F.desc("run_id")).limit(1)
    done = progress.read()
    return done is not None and not newest.join(done.where("loaded").select("run_id"), "run_id", "left_semi").isEmpty()
