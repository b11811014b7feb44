from pyspark.sql import functions as F

from dalens.jobs import history as history_jobs
from dalens.jobs import ingest as ingest_jobs
from dalens.jobs import marts as mart_jobs
from dalens.jobs import streams as jobs
from dalens.session import scratch_folder
from dalens.streaming import streams
from oracle import normalised


def _same(a, b):
    assert normalised([tuple(r) for r in a.collect()]) == normalised([tuple(r) for r in b.collect()])


def test_stream_page_verdicts_equal_batch(spark, sf001):
    _same(jobs.stream_page_verdicts(spark, sf001), ingest_jobs.validate_pages(spark, sf001))


def test_stream_council_activity_equals_mart(spark, odd):
    _same(jobs.stream_council_activity(spark, odd), mart_jobs.council_mart(spark, odd))


def test_stream_latest_applications_equal_batch(spark, sf001):
    _same(jobs.stream_latest_applications(spark, sf001), history_jobs.application_latest_version(spark, sf001))


def test_streams_resume_after_stop_with_late_and_repeated_files(spark, data_root):
    folder = f"{data_root}/sf0.1"
    files = spark.read.parquet(f"{folder}/da_page_files.parquet")
    runs = spark.read.parquet(f"{folder}/da_runs.parquet")
    landing = scratch_folder(spark, "test-landing")
    root = scratch_folder(spark, "test-stream")
    early = files.where(F.crc32("file_name") % 3 != 0)
    late = files.where(F.crc32("file_name") % 3 == 0)
    early.write.parquet(landing)

    def run():
        stream = streams.parquet_stream(spark, landing, files.schema, max_files_per_trigger=2)
        return streams.latest_applications(stream, runs, root)

    first = run().count()
    late.write.mode("append").parquet(landing)
    late.limit(5).write.mode("append").parquet(landing)  # a few files delivered twice
    _same(run(), history_jobs.application_latest_version(spark, folder))
    assert first >= 0


def test_page_verdicts_from_landed_json_files(spark, tmp_path):
    import json

    from dalens.sources import pages as S

    # Response files made up for the test; the second run's page 2 never lands.
    def land(name, body):
        (tmp_path / name).write_text(body)

    land("da_snapshot_20260101T000000Z_page001_raw.json", json.dumps({"TotalPages": 1, "Application": [{"PlanningPortalApplicationNumber": "PAN-1"}]}))
    land("da_snapshot_20260102T000000Z_page001_raw.json", json.dumps({"TotalPages": 3, "Application": []}))
    runs = spark.createDataFrame(
        [("20260101T000000Z", None, "snapshot", 4, 100, None), ("20260102T000000Z", None, "snapshot", 3, 100, None)],
        "run_id string, started_at timestamp, mode string, requested_pages bigint, page_size bigint, updated_from string",
    )
    root = scratch_folder(spark, "test-landed")
    got = streams.page_verdicts(S.landed_pages_stream(spark, str(tmp_path)), runs, root)
    verdicts = {(r[0], r[1]): (r[2], r[3]) for r in got.collect()}
    assert verdicts == {
        ("20260101T000000Z", 1): ("ok", True),
        ("20260102T000000Z", 1): ("ok", False),
        ("20260102T000000Z", 2): ("missing_page", False),
    }
    land("da_snapshot_20260102T000000Z_page002_raw.json", json.dumps({"TotalPages": 2, "Application": [{"PlanningPortalApplicationNumber": "PAN-2"}]}))
    got = streams.page_verdicts(S.landed_pages_stream(spark, str(tmp_path)), runs, root)
    verdicts = {(r[0], r[1]): (r[2], r[3]) for r in got.collect()}
    assert verdicts[("20260102T000000Z", 2)] == ("ok", True)
    assert verdicts[("20260102T000000Z", 1)] == ("ok", True)
    batch = S.page_reads(S.pages_from_folder(spark, str(tmp_path)), runs).select("run_id", "page_number", "verdict", "run_ok")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))
