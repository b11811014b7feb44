"""Jobs over the raw application table: staging, marts and dashboard read-outs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dalens.operators import filters, marts, reports, staging
from dalens.sources import tables

DEFAULT_SINCE = "2025-01-01"


def _staged(spark: SparkSession, folder: str):
    raw = tables.applications(spark, folder)
    return staging.stg_applications(raw), staging.stg_application_categories(raw)


def stg_applications(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per raw application record."""
    return staging.stg_applications(tables.applications(spark, folder))


def stg_application_categories(spark: SparkSession, folder: str) -> DataFrame:
    """One row per application and listed development category."""
    return staging.stg_application_categories(tables.applications(spark, folder))


def join_categories_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Category rows joined to the staged records sharing their application number."""
    apps, cats = _staged(spark, folder)
    return staging.join_categories_applications(cats, apps)


def council_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Activity per council, status and type."""
    apps, _ = _staged(spark, folder)
    return marts.mart_activity_by_council(apps)


def category_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Activity per council, development category and status."""
    apps, cats = _staged(spark, folder)
    return marts.mart_activity_by_category(apps, cats)


def council_mart_since(spark: SparkSession, folder: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Council mart over records updated on or after a cut-off date."""
    apps, _ = _staged(spark, folder)
    return marts.mart_activity_by_council(marts.updated_since(apps, since))


def category_mart_since(spark: SparkSession, folder: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Category mart over records updated on or after a cut-off date (filtered before the join)."""
    apps, cats = _staged(spark, folder)
    return marts.mart_activity_by_category(marts.updated_since(apps, since), cats)


def mart_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the two marts."""
    apps, cats = _staged(spark, folder)
    return reports.table_row_counts(
        {
            "mart_application_activity_by_council": marts.mart_activity_by_council(apps),
            "mart_application_activity_by_category": marts.mart_activity_by_category(apps, cats),
        }
    )


def snapshot_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """One-row description of the snapshot the marts come from."""
    apps, _ = _staged(spark, folder)
    return reports.snapshot_metadata(apps)


def counts_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Applications per status, largest first."""
    return reports.counts_by_status(council_mart(spark, folder))


def counts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Applications per application type, largest first."""
    return reports.counts_by_type(council_mart(spark, folder))


def status_options(spark: SparkSession, folder: str) -> DataFrame:
    """Choices of the status filter: All, then every status."""
    return reports.status_options(tables.applications(spark, folder), "ApplicationStatus")


def council_mart_for_status(spark: SparkSession, folder: str, status: str = reports.ALL) -> DataFrame:
    """Council-mart rows for one status, or all rows for All."""
    return reports.filter_status_optional(council_mart(spark, folder), status)


def top_councils(spark: SparkSession, folder: str, status: str = reports.ALL) -> DataFrame:
    """The twenty councils with the most applications."""
    return reports.top_councils(council_mart(spark, folder), status)


def top_categories(spark: SparkSession, folder: str, status: str = reports.ALL) -> DataFrame:
    """The twenty development categories with the most applications."""
    return reports.top_categories(category_mart(spark, folder), status)


def top_councils_by_status_since(
    spark: SparkSession, folder: str, status: str = reports.ALL, since: str = DEFAULT_SINCE
) -> DataFrame:
    """Top twenty councils among records updated since a cut-off, for one status."""
    apps, _ = _staged(spark, folder)
    return reports.top_councils(marts.mart_activity_by_council(marts.updated_since(apps, since)), status)


def council_detail(spark: SparkSession, folder: str, status: str = reports.ALL) -> DataFrame:
    """Council-mart rows for a status, numbered by count descending."""
    return reports.council_detail(council_mart(spark, folder), status)


def category_detail(spark: SparkSession, folder: str, status: str = reports.ALL) -> DataFrame:
    """Category-mart rows for a status, numbered by count descending."""
    return reports.category_detail(category_mart(spark, folder), status)


def public_council_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The council mart reduced to its publishable aggregate columns."""
    return reports.public_projection(council_mart(spark, folder))


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# input tables registered as views under their own names.  The test suite
# compares each job with its statement.

STAGED_APPLICATIONS_SQL = """
SELECT PlanningPortalApplicationNumber AS application_number,
       Council.CouncilName AS council_name,
       ApplicationStatus AS application_status,
       ApplicationType AS application_type,
       CAST(CAST(CostOfDevelopment AS VARCHAR) AS DECIMAL(18,2)) AS development_cost,
       NumberOfNewDwellings AS number_of_new_dwellings,
       NumberOfStoreys AS number_of_storeys,
       CAST(DateLastUpdated AS TIMESTAMP) AS date_last_updated
FROM da_applications
"""

CATEGORY_ROWS_SQL = """
SELECT PlanningPortalApplicationNumber AS application_number,
       UNNEST(DevelopmentType).DevelopmentType AS development_type
FROM da_applications
"""

COUNCIL_MART_SQL = f"""
WITH stg AS ({STAGED_APPLICATIONS_SQL})
SELECT council_name, application_status, application_type,
       COUNT(*) AS application_count,
       CAST(SUM(development_cost) AS DOUBLE) AS total_development_cost,
       CAST(SUM(development_cost) AS DOUBLE) / COUNT(development_cost) AS average_development_cost,
       MAX(date_last_updated) AS latest_source_updated_at
FROM stg
GROUP BY ALL
"""

CATEGORY_MART_SQL_TEMPLATE = """
WITH stg AS ({staged}), cats AS ({categories})
SELECT s.council_name, c.development_type, s.application_status,
       COUNT(DISTINCT c.application_number) AS application_count,
       CAST(SUM(s.development_cost) AS DOUBLE) AS total_development_cost,
       CAST(SUM(s.development_cost) AS DOUBLE) / COUNT(s.development_cost) AS average_development_cost,
       MAX(s.date_last_updated) AS latest_source_updated_at
FROM cats c JOIN stg s ON c.application_number = s.application_number
GROUP BY ALL
"""

CATEGORY_MART_SQL = CATEGORY_MART_SQL_TEMPLATE.format(
    staged=STAGED_APPLICATIONS_SQL, categories=CATEGORY_ROWS_SQL
)

CATEGORY_MART_SINCE_SQL = CATEGORY_MART_SQL_TEMPLATE.format(
    staged=STAGED_APPLICATIONS_SQL + " WHERE CAST(DateLastUpdated AS TIMESTAMP) >= TIMESTAMP '2025-01-01 00:00:00'",
    categories=CATEGORY_ROWS_SQL,
)

COUNCIL_MART_SINCE_SQL = COUNCIL_MART_SQL.replace(
    "FROM stg\n", "FROM stg WHERE date_last_updated >= TIMESTAMP '2025-01-01 00:00:00'\n"
)

JOIN_CATEGORIES_APPLICATIONS_SQL = f"""
WITH stg AS ({STAGED_APPLICATIONS_SQL}), cats AS ({CATEGORY_ROWS_SQL})
SELECT c.application_number, c.development_type, s.council_name, s.application_status,
       s.application_type, s.development_cost, s.date_last_updated
FROM cats c JOIN stg s ON c.application_number = s.application_number
"""

MART_ROW_COUNTS_SQL = f"""
SELECT 'mart_application_activity_by_council' AS table_name, COUNT(*) AS row_count FROM ({COUNCIL_MART_SQL})
UNION ALL
SELECT 'mart_application_activity_by_category', COUNT(*) FROM ({CATEGORY_MART_SQL})
"""

COUNTS_BY_STATUS_SQL = f"""
SELECT application_status, CAST(SUM(application_count) AS BIGINT) AS application_count
FROM ({COUNCIL_MART_SQL}) WHERE application_status IS NOT NULL GROUP BY 1
"""

COUNTS_BY_TYPE_SQL = f"""
SELECT application_type, CAST(SUM(application_count) AS BIGINT) AS application_count
FROM ({COUNCIL_MART_SQL}) WHERE application_type IS NOT NULL GROUP BY 1
"""

STATUS_OPTIONS_SQL = """
SELECT 0 AS ordinal, 'All' AS application_status
UNION ALL
SELECT CAST(ROW_NUMBER() OVER (ORDER BY s) AS INTEGER), s
FROM (SELECT DISTINCT ApplicationStatus AS s FROM da_applications WHERE ApplicationStatus IS NOT NULL)
"""

TOP_COUNCILS_SQL_TEMPLATE = """
WITH stg AS ({staged}),
counts AS (SELECT council_name, COUNT(*) AS application_count FROM stg
           WHERE council_name IS NOT NULL GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY application_count DESC, council_name) AS INTEGER) AS rank,
       council_name, application_count
FROM counts ORDER BY rank LIMIT 20
"""

TOP_COUNCILS_SQL = TOP_COUNCILS_SQL_TEMPLATE.format(staged=STAGED_APPLICATIONS_SQL)

TOP_COUNCILS_SINCE_SQL = TOP_COUNCILS_SQL_TEMPLATE.format(
    staged=STAGED_APPLICATIONS_SQL + " WHERE CAST(DateLastUpdated AS TIMESTAMP) >= TIMESTAMP '2025-01-01 00:00:00'"
)

TOP_CATEGORIES_SQL = f"""
WITH counts AS (SELECT development_type, CAST(SUM(application_count) AS BIGINT) AS application_count
                FROM ({CATEGORY_MART_SQL}) WHERE development_type IS NOT NULL GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY application_count DESC, development_type) AS INTEGER) AS rank,
       development_type, application_count
FROM counts ORDER BY rank LIMIT 20
"""

COUNCIL_DETAIL_SQL = f"""
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY application_count DESC, council_name NULLS LAST,
       application_status NULLS LAST, application_type NULLS LAST) AS INTEGER) AS row_order
FROM ({COUNCIL_MART_SQL})
"""

CATEGORY_DETAIL_SQL = f"""
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY application_count DESC, council_name NULLS LAST,
       development_type NULLS LAST, application_status NULLS LAST) AS INTEGER) AS row_order
FROM ({CATEGORY_MART_SQL})
"""


def filter_updated_since(spark: SparkSession, folder: str, since: str | None = DEFAULT_SINCE) -> DataFrame:
    """Raw records updated on or after a date (2025-01-01 unless given; blank keeps all)."""
    return filters.filter_updated_since(tables.applications(spark, folder), since)


def filter_applications(spark: SparkSession, folder: str, **conditions) -> DataFrame:
    """Raw records selected by the API's documented filters; with none set, every record."""
    return filters.filter_applications(tables.applications(spark, folder), **conditions)


FILTER_UPDATED_SINCE_SQL = """
SELECT * FROM da_applications
WHERE CAST(DateLastUpdated AS TIMESTAMP) >= TIMESTAMP '2025-01-01 00:00:00'
"""

FILTER_APPLICATIONS_SQL = "SELECT * FROM da_applications"

APPROX_CATEGORY_MART_SQL = f"""
SELECT council_name, development_type, application_status,
       CAST(application_count AS DOUBLE) AS approx_application_count,
       total_development_cost, average_development_cost, latest_source_updated_at
FROM ({CATEGORY_MART_SQL})
"""
