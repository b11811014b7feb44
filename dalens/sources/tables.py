"""Reading the input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

APPLICATIONS = "da_applications"
PAGE_FILES = "da_page_files"
RUNS = "da_runs"
ENUMERATIONS = "da_enumerations"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def applications(spark: SparkSession, folder: str) -> DataFrame:
    """Raw application records, one nested row per record."""
    return read_table(spark, folder, APPLICATIONS)


def page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed page files with their untouched bodies."""
    return read_table(spark, folder, PAGE_FILES)


def runs(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest runs with the parameters they were started with."""
    return read_table(spark, folder, RUNS)


def enumerations(spark: SparkSession, folder: str) -> DataFrame:
    """Documented code values and their synonyms."""
    return read_table(spark, folder, ENUMERATIONS)
