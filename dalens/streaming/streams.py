"""Streams over landed page files and raw application records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dalens.functions import pages as P
from dalens.operators import history, marts, staging
from dalens.plans.refresh import CurrentState, refresh
from dalens.plans.versions import VersionedTable
from dalens.schemas import COUNCIL_MART_KEYS
from dalens.session import read_if_present
from dalens.sources import pages as S


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder`` (optionally only names matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(stream: DataFrame, process, checkpoint: str, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    found = read_if_present(spark, root, text_columns=["run_id"])
    return None if found is None else found.drop("batch")


# Council activity -------------------------------------------------------


def council_activity(raw_stream: DataFrame, root: str) -> DataFrame:
    """Council activity counts kept current while raw records stream in; returns the latest result.

    The running aggregate lives in Spark's state store; after every batch the
    complete result is published as a new version of the output table.
    """
    spark = raw_stream.sparkSession
    output = VersionedTable(spark, f"{root}/output")
    apps = staging.stg_applications(raw_stream)
    running = apps.groupBy(*COUNCIL_MART_KEYS).agg(
        F.count(F.lit(1)).alias("application_count"),
        F.sum("development_cost").alias("_total"),
        F.count("development_cost").alias("_costed"),
        F.max("date_last_updated").alias("latest_source_updated_at"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        total = F.col("_total").cast("double")
        output.replace(
            batch.select(
                *COUNCIL_MART_KEYS,
                "application_count",
                total.alias("total_development_cost"),
                (total / F.col("_costed").cast("double")).alias("average_development_cost"),
                "latest_source_updated_at",
            ),
            note=f"batch {batch_id}",
        )

    _run(running, publish, f"{root}/checkpoint", output_mode="complete")
    current = output.read()
    if current is None:
        return marts.mart_activity_by_council(staging.stg_applications(spark.createDataFrame([], raw_stream.schema)))
    return current


# Page verdicts ----------------------------------------------------------


def page_verdicts(files_stream: DataFrame, runs: DataFrame, root: str) -> DataFrame:
    """Validate page files as they land; returns every run's current page verdicts.

    Each batch stores only narrow per-file facts; verdicts and run outcomes are
    derived from all facts so far, so arrival order and repeated delivery of a
    file do not change them.
    """
    spark = files_stream.sparkSession
    facts_root = f"{root}/facts"

    def store(batch: DataFrame, batch_id: int) -> None:
        S.file_facts(batch, runs).write.mode("overwrite").parquet(f"{facts_root}/batch={batch_id}")

    _run(files_stream, store, f"{root}/checkpoint")
    return current_page_verdicts(spark, facts_root, runs)


def current_page_verdicts(spark: SparkSession, facts_root: str, runs: DataFrame) -> DataFrame:
    facts = _read_batches(spark, facts_root)
    if facts is None:
        facts = S.file_facts(spark.createDataFrame([], "file_name string, run_id string, page_number bigint, landed_at timestamp, body string"), runs)
    return S.reads_from_facts(facts, runs).select("run_id", "page_number", "verdict", "run_ok")


# Current applications ---------------------------------------------------


def latest_applications(files_stream: DataFrame, runs: DataFrame, root: str) -> DataFrame:
    """Keep the current version of every application as page files land; returns the current table.

    Each batch stores its files' facts and the records of its valid pages.
    Then every run that has become fully readable and holds records is
    merged (upserted) into the current table; runs that fail never enter.
    """
    spark = files_stream.sparkSession
    facts_root, records_root = f"{root}/facts", f"{root}/records"
    state = CurrentState(spark, f"{root}/state")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            facts = S.file_facts(batch, runs).persist()
            facts.write.mode("overwrite").parquet(f"{facts_root}/batch={batch_id}")
            ok = facts.where(F.col("verdict") == F.lit(P.OK)).select("run_id", "page_number", "file_name")
            records = S.page_records(batch, ok)
            records.write.mode("overwrite").partitionBy("run_id").parquet(f"{records_root}/batch={batch_id}")
            facts.unpersist()
        finally:
            batch.unpersist()
        merge_loaded_runs(spark, facts_root, records_root, runs, state)

    _run(files_stream, process, f"{root}/checkpoint")
    merge_loaded_runs(spark, facts_root, records_root, runs, state)
    current = state.read()
    if current is None:
        return spark.createDataFrame([], "application_number string, council_name string, application_status string, application_type string, development_cost decimal(18,2), date_last_updated timestamp_ntz, run_id string")
    return current[0].select(*history.CURRENT_COLUMNS)


def merge_loaded_runs(spark: SparkSession, facts_root: str, records_root: str, runs: DataFrame, state: CurrentState) -> None:
    """Upsert the records of runs that are now loaded and not yet merged.

    Records are stored partitioned by run, and only the newly loaded runs'
    partitions are read, so each merge costs the new runs' records, not
    every record ever landed.
    """
    facts = _read_batches(spark, facts_root)
    if facts is None:
        return
    reads = S.reads_from_facts(facts, runs)
    loaded = S.run_outcomes(reads).where("loaded").select("run_id", "started_at")
    previous = state.read()
    pending = loaded if previous is None else loaded.join(previous[2], "run_id", "left_anti")
    new_runs = pending.select("run_id")
    if new_runs.isEmpty():
        return
    records = _read_batches(spark, records_root)
    if records is None:
        return
    records = records.join(new_runs, "run_id", "left_semi")
    pages = reads.where(F.col("verdict") == F.lit(P.OK)).join(new_runs, "run_id", "left_semi")
    kept = records.join(
        pages.select("run_id", "page_number", "file_name"), ["run_id", "page_number", "file_name"], "left_semi"
    ).dropDuplicates(["run_id", "page_number", "position"])
    refresh(state, history.staged_versions(kept, runs), loaded)
