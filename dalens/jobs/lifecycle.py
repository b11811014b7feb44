"""Jobs on how applications move from lodgement to decision, and which of them belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dalens.jobs.quality import DATED_SQL
from dalens.operators import profiling, sites, timelines
from dalens.plans.publish import publish_table
from dalens.plans.versions import VersionedTable
from dalens.session import scratch_folder
from dalens.sources import tables

VOLUMES_MART = "mart_volumes_and_timelines"


def decision_time_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of applications still undecided by days since lodgement, per application type."""
    return timelines.decision_time_curve(tables.applications(spark, folder))


def mart_volumes_and_timelines(spark: SparkSession, folder: str, grain: str = "month", root: str | None = None) -> DataFrame:
    """Rebuild the mart of volumes and timelines whole, as a table readable by name, and return it.

    Its versions are kept below ``root``, by default a new folder.
    """
    mart = timelines.volumes_and_timelines(tables.applications(spark, folder), grain)
    return publish_table(mart, VOLUMES_MART, VersionedTable(spark, root or scratch_folder(spark, "volumes-mart")))


def related_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Every application with its group of applications at the same site and its place in it."""
    return sites.related_applications(tables.applications(spark, folder))


def repeated_number_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns differ between records that share an application number."""
    return profiling.repeated_number_causes(tables.applications(spark, folder))


# Reference SQL (DuckDB dialect).

DECISION_TIME_CURVE_SQL = f"""
WITH {DATED_SQL},
seen AS (SELECT CAST(MAX(CAST(DateLastUpdated AS TIMESTAMP)) AS DATE) AS day FROM da_applications),
aged AS (SELECT ApplicationType AS application_type, COALESCE(decided <= day, false) AS done,
                CAST(CASE WHEN decided <= day THEN decided ELSE day END - lodged AS INTEGER) AS age
         FROM reasons, seen WHERE lodged <= day AND reason <> 'negative'),
days AS (SELECT application_type, age, COUNT(*) FILTER (WHERE done) AS decided, COUNT(*) AS records FROM aged GROUP BY ALL),
risk AS (SELECT application_type, age, decided,
                SUM(records) OVER (PARTITION BY application_type ORDER BY age DESC) AS at_risk FROM days)
SELECT application_type, age AS age_days, CAST(at_risk AS BIGINT) AS at_risk, decided,
       PRODUCT(1 - decided / at_risk) OVER (PARTITION BY application_type ORDER BY age) AS undecided_share
FROM risk WHERE decided > 0
"""

MART_VOLUMES_AND_TIMELINES_SQL = f"""
WITH {DATED_SQL},
records AS (SELECT council_label, lodged, reason, CASE WHEN reason = 'valid' THEN days END AS days,
                   CAST(date_trunc('month', lodged) AS DATE) AS month,
                   [c.DevelopmentType FOR c IN COALESCE(DevelopmentType, [])] AS names
            FROM reasons),
listed AS (SELECT records.*, false AS every, UNNEST(CASE WHEN len(names) = 0 THEN [NULL]
             ELSE list_concat(list_distinct(names), CASE WHEN len(list_filter(names, lambda n: n IS NULL)) > 0 THEN [NULL] ELSE [] END) END) AS category
           FROM records
           UNION ALL SELECT *, true, NULL FROM records)
SELECT council_label AS council_name, category AS development_type, month AS period_start,
       GROUPING(council_label) = 1 AS all_councils, every AS all_categories, GROUPING(month) = 1 AS all_periods,
       COUNT(*) AS applications, COUNT(*) FILTER (WHERE lodged < DATE '2021-07-01') AS lodged_before_cutoff,
       COUNT(*) FILTER (WHERE reason = 'valid') AS valid,
       COUNT(*) FILTER (WHERE reason = 'missing_lodgement') AS missing_lodgement,
       COUNT(*) FILTER (WHERE reason = 'missing_decision') AS missing_decision,
       COUNT(*) FILTER (WHERE reason = 'negative') AS negative,
       AVG(days) AS mean_days, CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days
FROM listed
GROUP BY GROUPING SETS ((every, category, council_label, month), (every, category, council_label), (every, category, month), (every, category))
"""

_OTHER_COLUMNS = (
    "Council", "ApplicationStatus", "ApplicationType", "CostOfDevelopment", "NumberOfNewDwellings", "NumberOfStoreys",
    "DateLastUpdated", "LodgementDate", "DeterminationDate", "ExhibitionRequired", "DevelopmentType", "Location",
)
_DIFFERING = ", ".join(f"CASE WHEN COUNT(DISTINCT {c}) + CAST(COUNT({c}) < COUNT(*) AS INTEGER) > 1 THEN '{c}' END" for c in _OTHER_COLUMNS)

REPEATED_NUMBER_CAUSES_SQL = f"""
WITH numbers AS (SELECT concat_ws(',', {_DIFFERING}) AS differing_columns, COUNT(*) AS n
                 FROM da_applications WHERE PlanningPortalApplicationNumber IS NOT NULL
                 GROUP BY PlanningPortalApplicationNumber HAVING COUNT(*) > 1)
SELECT differing_columns, COUNT(*) AS numbers, CAST(SUM(n) AS BIGINT) AS row_count FROM numbers GROUP BY 1
"""
