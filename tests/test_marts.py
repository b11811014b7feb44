import pytest

from dalens.jobs import marts as jobs
from dalens.jobs import quality as quality_jobs
from oracle import assert_matches_sql

CASES = [
    (jobs.stg_applications, jobs.STAGED_APPLICATIONS_SQL),
    (jobs.stg_application_categories, jobs.CATEGORY_ROWS_SQL),
    (jobs.join_categories_applications, jobs.JOIN_CATEGORIES_APPLICATIONS_SQL),
    (jobs.council_mart, jobs.COUNCIL_MART_SQL),
    (jobs.category_mart, jobs.CATEGORY_MART_SQL),
    (jobs.council_mart_since, jobs.COUNCIL_MART_SINCE_SQL),
    (jobs.category_mart_since, jobs.CATEGORY_MART_SINCE_SQL),
    (jobs.mart_row_counts, jobs.MART_ROW_COUNTS_SQL),
    (jobs.counts_by_status, jobs.COUNTS_BY_STATUS_SQL),
    (jobs.counts_by_type, jobs.COUNTS_BY_TYPE_SQL),
    (jobs.status_options, jobs.STATUS_OPTIONS_SQL),
    (jobs.top_councils, jobs.TOP_COUNCILS_SQL),
    (jobs.top_councils_by_status_since, jobs.TOP_COUNCILS_SINCE_SQL),
    (jobs.top_categories, jobs.TOP_CATEGORIES_SQL),
    (jobs.council_detail, jobs.COUNCIL_DETAIL_SQL),
    (jobs.category_detail, jobs.CATEGORY_DETAIL_SQL),
    (jobs.filter_updated_since, jobs.FILTER_UPDATED_SINCE_SQL),
    (jobs.filter_applications, jobs.FILTER_APPLICATIONS_SQL),
]
CASES.append((quality_jobs.approx_category_mart, jobs.APPROX_CATEGORY_MART_SQL))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    assert_matches_sql(job(spark, folder), folder, sql)


def test_filter_applications_with_conditions(spark, sf001):
    got = jobs.filter_applications(
        spark,
        sf001,
        councils=["Dunford Council", "Belcrest Council"],
        statuses=["Determined", "Lodged"],
        categories=["Dwelling"],
        cost_from=10000,
        cost_to=500000,
        updated_from="2025-06-01",
        updated_to="2025-12-31",
    )
    sql = """
    SELECT * FROM da_applications
    WHERE Council.CouncilName IN ('Dunford Council', 'Belcrest Council')
      AND ApplicationStatus IN ('Determined', 'Lodged')
      AND list_contains(list_transform(DevelopmentType, lambda x: x.DevelopmentType), 'Dwelling')
      AND CostOfDevelopment BETWEEN 10000 AND 500000
      AND CAST(DateLastUpdated AS TIMESTAMP) >= TIMESTAMP '2025-06-01'
      AND CAST(DateLastUpdated AS TIMESTAMP) < TIMESTAMP '2026-01-01'
    """
    assert_matches_sql(got, sf001, sql)


def test_filter_by_many_numbers_uses_join(spark, sf001):
    numbers = [f"PAN-{n}" for n in range(100000, 103000)]
    got = jobs.filter_applications(spark, sf001, numbers=numbers)
    sql = "SELECT * FROM da_applications WHERE PlanningPortalApplicationNumber IN (" + ",".join(f"'{n}'" for n in numbers) + ")"
    assert_matches_sql(got, sf001, sql)
