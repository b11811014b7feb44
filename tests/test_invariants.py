"""Invariants that hold for any input: counts add up, rows are accounted for."""

import pytest
from pyspark.sql import functions as F

from dalens.jobs import marts as mart_jobs
from dalens.jobs import quality as quality_jobs
from dalens.operators import reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_council_counts_sum_to_staged_rows(spark, folder):
    total = mart_jobs.council_mart(spark, folder).agg(F.sum("application_count")).first()[0]
    assert total == spark.read.parquet(f"{folder}/da_applications.parquet").count()


def test_category_rows_equal_summed_list_lengths(spark, folder):
    raw = spark.read.parquet(f"{folder}/da_applications.parquet")
    listed = raw.agg(F.sum(F.when(F.col("DevelopmentType").isNull(), 0).otherwise(F.size("DevelopmentType")))).first()[0]
    assert mart_jobs.stg_application_categories(spark, folder).count() == listed


def test_timeline_rows_and_exclusions_cover_every_record(spark, folder):
    valid = quality_jobs.decision_timeline(spark, folder).count()
    reasons = {r["reason"]: r["records"] for r in quality_jobs.timeline_exclusions(spark, folder).collect()}
    assert reasons.get("valid", 0) == valid
    assert sum(reasons.values()) == spark.read.parquet(f"{folder}/da_applications.parquet").count()


def test_status_counts_equal_the_status_filter(spark, folder):
    mart = mart_jobs.council_mart(spark, folder)
    by_status = {r[0]: r[1] for r in reports.counts_by_status(mart).collect()}
    for status, count in list(by_status.items())[:5]:
        filtered = reports.filter_status_optional(mart, status).agg(F.sum("application_count")).first()[0]
        assert filtered == count


def test_top_councils_break_ties_by_name(spark, folder):
    rows = mart_jobs.top_councils(spark, folder).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["application_count"], r["council_name"]) for r in rows]
    assert keys == sorted(keys)


def test_council_report_counts_sum_to_rows(spark, folder):
    report = quality_jobs.council_timeline_report(spark, folder)
    total = report.agg(F.sum(F.col("valid") + F.col("missing_lodgement") + F.col("missing_decision") + F.col("negative"))).first()[0]
    assert total == spark.read.parquet(f"{folder}/da_applications.parquet").count()
