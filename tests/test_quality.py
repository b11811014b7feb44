import pytest

from dalens.jobs import quality as jobs
from oracle import assert_matches_sql

CASES = [
    (jobs.check_not_null, jobs.CHECK_NOT_NULL_SQL),
    (jobs.check_unique, jobs.CHECK_UNIQUE_SQL),
    (jobs.check_unique_combination, jobs.CHECK_UNIQUE_COMBINATION_SQL),
    (jobs.check_positive_count, jobs.CHECK_POSITIVE_COUNT_SQL),
    (jobs.run_checks, jobs.RUN_CHECKS_SQL),
    (jobs.profile_duplicates, jobs.PROFILE_DUPLICATES_SQL),
    (jobs.profile_date_ordering, jobs.PROFILE_DATE_ORDERING_SQL),
    (jobs.decision_timeline, jobs.DECISION_TIMELINE_SQL),
    (jobs.timeline_exclusions, jobs.TIMELINE_EXCLUSIONS_SQL),
    (jobs.volume_by_period, jobs.VOLUME_BY_PERIOD_SQL),
    (jobs.category_volume_by_period, jobs.CATEGORY_VOLUME_BY_PERIOD_SQL),
    (jobs.dwellings_by_council_month, jobs.DWELLINGS_BY_COUNCIL_MONTH_SQL),
    (jobs.timeline_by_dimension, jobs.TIMELINE_BY_DIMENSION_SQL),
    (jobs.council_timeline_report, jobs.COUNCIL_TIMELINE_REPORT_SQL),
    (jobs.monthly_volume_by_council, jobs.MONTHLY_VOLUME_BY_COUNCIL_SQL),
    (jobs.profile_coverage, jobs.PROFILE_COVERAGE_SQL),
    (jobs.category_fanout_profile, jobs.CATEGORY_FANOUT_PROFILE_SQL),
    (jobs.check_relationships, jobs.CHECK_RELATIONSHIPS_SQL),
    (jobs.profile_null_rates, jobs.PROFILE_NULL_RATES_SQL),
    (jobs.profile_date_parsing, jobs.PROFILE_DATE_PARSING_SQL),
    (jobs.approx_top_categories, jobs.APPROX_TOP_CATEGORIES_SQL),
    (jobs.profile_value_consistency, jobs.PROFILE_VALUE_CONSISTENCY_SQL),
    (jobs.normalize_fields, jobs.NORMALIZE_FIELDS_SQL),
    (jobs.normalized_council_mart, jobs.NORMALIZED_COUNCIL_MART_SQL),
    (jobs.value_synonym_clusters, jobs.VALUE_SYNONYM_CLUSTERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    assert_matches_sql(job(spark, folder), folder, sql)


def test_source_freshness_at_fixed_time(spark, sf001):
    import datetime as dt

    from dalens.operators import profiling

    raw = spark.read.parquet(f"{sf001}/da_applications.parquet")
    row = profiling.source_freshness(raw, as_of=dt.datetime(2026, 4, 1), max_age_hours=1.0).first()
    latest = row["latest"]
    assert row["age_hours"] == pytest.approx((dt.datetime(2026, 4, 1) - latest).total_seconds() / 3600)
    assert row["fresh"] == (row["age_hours"] <= 1.0)
    empty = profiling.source_freshness(raw.limit(0), as_of=dt.datetime(2026, 4, 1)).first()
    assert (empty["latest"], empty["age_hours"], empty["fresh"]) == (None, None, False)
