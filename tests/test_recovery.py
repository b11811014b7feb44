"""Resuming after a stop, refusing to overwrite, and replacing whole."""

import pytest
from pyspark.sql import functions as F

from dalens.jobs import marts as mart_jobs
from dalens.plans import ingest
from dalens.session import scratch_folder
from dalens.sources import pages as S
from dalens.streaming import streams
from oracle import normalised


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    folder = f"{data_root}/sf0.1"
    return folder, spark.read.parquet(f"{folder}/da_page_files.parquet"), spark.read.parquet(f"{folder}/da_runs.parquet")


def _rows(df):
    return normalised([tuple(r) for r in df.select("run_id", "page_number", "position", "PlanningPortalApplicationNumber").collect()])


def test_archive_refuses_an_archived_run(spark, inputs):
    _, files, _ = inputs
    root = scratch_folder(spark, "test-archive")
    some_run = files.select("run_id").first()["run_id"]
    first = files.where(F.col("run_id") == some_run)
    ingest.land_raw_pages(first, root)
    before = ingest.read_archive(spark, root).collect()
    with pytest.raises(ValueError):
        ingest.land_raw_pages(first, root)
    others = files.where(F.col("run_id") != some_run)
    ingest.land_raw_pages(others, root)
    archived = ingest.read_archive(spark, root)
    assert archived.count() == files.count()
    kept = archived.where(F.col("run_id") == some_run).collect()
    assert sorted(map(tuple, kept)) == sorted(map(tuple, before))
    assert sorted(tuple(r) for r in archived.collect()) == sorted(tuple(r) for r in files.select("run_id", "file_name", "body").collect())


def test_council_activity_stream_resumes(spark, data_root):
    folder = f"{data_root}/odd"
    raw = spark.read.parquet(f"{folder}/da_applications.parquet")
    landing = scratch_folder(spark, "test-activity-landing")
    root = scratch_folder(spark, "test-activity")
    raw.where(F.crc32(F.coalesce("PlanningPortalApplicationNumber", F.lit(""))) % 2 == 0).write.parquet(landing)
    streams.council_activity(streams.parquet_stream(spark, landing, raw.schema), root)
    raw.where(F.crc32(F.coalesce("PlanningPortalApplicationNumber", F.lit(""))) % 2 == 1).write.mode("append").parquet(landing)
    final = streams.council_activity(streams.parquet_stream(spark, landing, raw.schema), root)
    want = mart_jobs.council_mart(spark, folder)
    assert normalised([tuple(r) for r in final.collect()]) == normalised([tuple(r) for r in want.collect()])
