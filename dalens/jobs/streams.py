"""Streaming jobs: each reads its input table as a stream of landed files and runs to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dalens.session import scratch_folder
from dalens.sources import tables
from dalens.streaming import streams


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    # As a pattern, the path may name one file or a folder of part files.
    schema = tables.read_table(spark, folder, name).schema
    return streams.parquet_stream(spark, f"{folder.rstrip('/')}/{name}.parque[t]", schema)


def stream_page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Page verdicts kept current as page files land."""
    files = _stream(spark, folder, tables.PAGE_FILES)
    return streams.page_verdicts(files, tables.runs(spark, folder), scratch_folder(spark, "stream-verdicts"))


def stream_latest_applications(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every application, maintained as page files land."""
    files = _stream(spark, folder, tables.PAGE_FILES)
    return streams.latest_applications(files, tables.runs(spark, folder), scratch_folder(spark, "stream-current"))


def stream_council_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Council activity counts maintained while raw records stream in."""
    raw = _stream(spark, folder, tables.APPLICATIONS)
    return streams.council_activity(raw, scratch_folder(spark, "stream-activity"))
