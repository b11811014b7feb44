"""Cases of page verdicts, streams, exports and filters on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dalens.functions import pages as P
from dalens.jobs import ingest, marts, streams
from dalens.sources import snapshot
from oracle import normalised

FILES = "file_name string, run_id string, page_number long, landed_at timestamp, body string"
RUNS = "run_id string, started_at timestamp, mode string, requested_pages long, page_size long, updated_from string"


@pytest.mark.parametrize(
    "body, verdict",
    [
        ('{"Application":[]}] junk', P.INVALID_JSON),
        ("1] [2", P.INVALID_JSON),
        ('1, "y": 2', P.INVALID_JSON),
        ('{"a":1,"a":2,"Application":[]}', P.OK),
        ("[1]", P.NO_APPLICATION_LIST),
    ],
)
def test_verdict_of_unusual_bodies(spark, body, verdict):
    P.accept_repeated_members(spark)
    parsed = P.parse_body(F.col("body"))
    row = spark.createDataFrame([(body,)], "body string").select(P.page_verdict(F.col("body"), parsed, P.application_list(parsed)).alias("v")).first()
    assert row.v == verdict


def test_streams_read_folders_of_part_files(spark, data_root, tmp_path):
    source, folder = f"{data_root}/sf0.001", str(tmp_path)
    for name in ("da_page_files", "da_runs", "da_applications"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    same = lambda a, b: normalised(a.collect()) == normalised(b.select(*a.columns).collect())
    assert same(ingest.validate_pages(spark, source), streams.stream_page_verdicts(spark, folder))
    assert same(marts.council_mart(spark, source), streams.stream_council_activity(spark, folder))


def _page(run, page, body):
    return (f"da_snapshot_{run}_page{page:03}_raw.json", run, page, dt.datetime(2026, 1, 1), body)


def test_exported_numbers_and_times_as_text(spark):
    row = spark.sql("select timestamp_ntz'2026-01-02 03:04:05.5' a, timestamp_ntz'2026-01-02 03:04:05' b, 0D c, 12.5D d, cast(null as double) e")
    text = row.select(snapshot.timestamp_text(F.col("a")), snapshot.timestamp_text(F.col("b")), *[snapshot.plain_decimal(F.col(c)) for c in "cde"]).first()
    assert tuple(text) == ("2026-01-02 03:04:05.500", "2026-01-02 03:04:05", "0", "12.5", None)
