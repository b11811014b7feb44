"""Data-test and profiling jobs over the raw application table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dalens.operators import approx, coverage, marts, normalize, profiling, quality, staging, timelines
from dalens.sources import tables


def _models(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    raw = tables.applications(spark, folder)
    apps = staging.stg_applications(raw)
    cats = staging.stg_application_categories(raw)
    return {
        quality.APPLICATIONS_MODEL: apps,
        quality.CATEGORIES_MODEL: cats,
        quality.COUNCIL_MART_MODEL: marts.mart_activity_by_council(apps),
        quality.CATEGORY_MART_MODEL: marts.mart_activity_by_category(apps, cats),
    }


def monthly_caseload_by_council(spark: SparkSession, folder: str) -> DataFrame:
    """Applications lodged, decided and still undecided at month end, per council and month."""
    return coverage.monthly_caseload(tables.applications(spark, folder))


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of months since July 2021 without any lodgement, per council."""
    return coverage.coverage_gaps(tables.applications(spark, folder))


def cost_band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Applications per development category and band of cost."""
    return profiling.cost_bands(tables.applications(spark, folder))


def storeys_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Applications per application type and number of storeys."""
    return profiling.storeys_profile(tables.applications(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of every column the data tests require to be filled."""
    return quality.check_not_null(_models(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Application numbers carried by more than one staged record."""
    return quality.check_unique(staging.stg_applications(tables.applications(spark, folder)))


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    """(application, category) pairs listed more than once."""
    return quality.check_unique_combination(staging.stg_application_categories(tables.applications(spark, folder)))


def check_positive_count(spark: SparkSession, folder: str) -> DataFrame:
    """Category-mart groups with a non-positive application count."""
    return quality.check_positive_count(_models(spark, folder)[quality.CATEGORY_MART_MODEL])


def run_checks(spark: SparkSession, folder: str) -> DataFrame:
    """All eighteen data tests with their failure counts."""
    m = _models(spark, folder)
    return quality.run_checks(*m.values())


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicate rows and repeated numbers in the raw extract."""
    return profiling.profile_duplicates(tables.applications(spark, folder))


def profile_null_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of null or blank values per field."""
    return profiling.profile_null_rates(tables.applications(spark, folder))


def profile_date_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """Date values by layout."""
    return profiling.profile_date_parsing(tables.applications(spark, folder))


def profile_date_ordering(spark: SparkSession, folder: str) -> DataFrame:
    """Decisions before lodgement and one-sided dates."""
    return profiling.profile_date_ordering(tables.applications(spark, folder))


def profile_value_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Status, type and category spellings against the documented code lists."""
    return profiling.profile_value_consistency(
        tables.applications(spark, folder), tables.enumerations(spark, folder)
    )


def profile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Councils and date ranges present, either side of the July 2021 mandate."""
    return profiling.profile_coverage(tables.applications(spark, folder))


def category_fanout_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many categories records list."""
    return profiling.category_fanout_profile(tables.applications(spark, folder))


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Age of the newest update now, against a day's allowance."""
    return profiling.source_freshness(tables.applications(spark, folder))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Category rows without an application, and page files without a run."""
    raw = tables.applications(spark, folder)
    return profiling.check_relationships(
        {
            "categories_applications": (
                staging.stg_application_categories(raw),
                "application_number",
                raw,
                "PlanningPortalApplicationNumber",
            ),
            "page_files_runs": (tables.page_files(spark, folder), "run_id", tables.runs(spark, folder), "run_id"),
        }
    )


def normalize_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Staged fields trimmed, standardised and typed."""
    return normalize.normalize_fields(tables.applications(spark, folder), tables.enumerations(spark, folder))


def normalized_council_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Council mart with case, spacing and synonym variants merged."""
    return normalize.normalized_council_mart(tables.applications(spark, folder), tables.enumerations(spark, folder))


def value_synonym_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of raw values linked by normal form or listed synonyms."""
    return normalize.value_synonym_clusters(tables.applications(spark, folder), tables.enumerations(spark, folder))


def decision_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Days from lodgement to decision for every record whose dates allow it."""
    return timelines.decision_timeline(tables.applications(spark, folder))


def timeline_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Records per timeline exclusion reason."""
    return timelines.timeline_exclusions(tables.applications(spark, folder))


def volume_by_period(spark: SparkSession, folder: str, grain: str = "month", dimension: str = "council") -> DataFrame:
    """Applications per lodgement month and council."""
    return timelines.volume_by_period(tables.applications(spark, folder), grain, dimension)


def category_volume_by_period(spark: SparkSession, folder: str, grain: str = "month") -> DataFrame:
    """Applications lodged per month and listed development category."""
    return timelines.volume_by_period(tables.applications(spark, folder), grain, "category")


def dwellings_by_council_month(spark: SparkSession, folder: str) -> DataFrame:
    """New dwellings per council and lodgement month."""
    return timelines.dwellings_by_council_month(tables.applications(spark, folder))


def timeline_by_dimension(spark: SparkSession, folder: str, dimension: str = "council") -> DataFrame:
    """Count, mean and median timeline per council."""
    return timelines.timeline_by_dimension(tables.applications(spark, folder), dimension)


def council_timeline_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per council: valid timelines and exclusions."""
    return timelines.council_timeline_report(tables.applications(spark, folder))


def monthly_volume_by_council(spark: SparkSession, folder: str) -> DataFrame:
    """Applications per council and lodgement month, flagged before the mandate."""
    return timelines.monthly_volume_by_council(tables.applications(spark, folder))


def approx_timeline_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile decision days per council."""
    return timelines.approx_timeline_quantiles(tables.applications(spark, folder))


# Reference SQL (DuckDB dialect) for the jobs above, over the input tables
# registered as views under their own names.

_MARTS = """
stg AS (SELECT PlanningPortalApplicationNumber AS application_number, Council.CouncilName AS council_name,
               ApplicationStatus AS application_status, ApplicationType AS application_type,
               CAST(CAST(CostOfDevelopment AS VARCHAR) AS DECIMAL(18,2)) AS development_cost,
               CAST(DateLastUpdated AS TIMESTAMP) AS date_last_updated
        FROM da_applications),
cats AS (SELECT PlanningPortalApplicationNumber AS application_number,
                UNNEST(DevelopmentType).DevelopmentType AS development_type FROM da_applications),
council_mart AS (SELECT council_name, application_status, application_type, COUNT(*) AS application_count
                 FROM stg GROUP BY ALL),
category_mart AS (SELECT s.council_name, c.development_type, s.application_status,
                         COUNT(DISTINCT c.application_number) AS application_count
                  FROM cats c JOIN stg s ON c.application_number = s.application_number GROUP BY ALL)
"""

CHECK_NOT_NULL_SQL = f"""
WITH {_MARTS}
SELECT 'stg_development_applications' AS model, 'application_number' AS column_name, COUNT(*) - COUNT(application_number) AS failures FROM stg
UNION ALL SELECT 'stg_development_applications', 'council_name', COUNT(*) - COUNT(council_name) FROM stg
UNION ALL SELECT 'stg_development_applications', 'application_status', COUNT(*) - COUNT(application_status) FROM stg
UNION ALL SELECT 'stg_development_applications', 'application_type', COUNT(*) - COUNT(application_type) FROM stg
UNION ALL SELECT 'stg_development_applications', 'date_last_updated', COUNT(*) - COUNT(date_last_updated) FROM stg
UNION ALL SELECT 'stg_development_application_categories', 'application_number', COUNT(*) - COUNT(application_number) FROM cats
UNION ALL SELECT 'stg_development_application_categories', 'development_type', COUNT(*) - COUNT(development_type) FROM cats
UNION ALL SELECT 'mart_application_activity_by_council', 'council_name', COUNT(*) - COUNT(council_name) FROM council_mart
UNION ALL SELECT 'mart_application_activity_by_council', 'application_status', COUNT(*) - COUNT(application_status) FROM council_mart
UNION ALL SELECT 'mart_application_activity_by_council', 'application_type', COUNT(*) - COUNT(application_type) FROM council_mart
UNION ALL SELECT 'mart_application_activity_by_council', 'application_count', COUNT(*) - COUNT(application_count) FROM council_mart
UNION ALL SELECT 'mart_application_activity_by_category', 'council_name', COUNT(*) - COUNT(council_name) FROM category_mart
UNION ALL SELECT 'mart_application_activity_by_category', 'development_type', COUNT(*) - COUNT(development_type) FROM category_mart
UNION ALL SELECT 'mart_application_activity_by_category', 'application_status', COUNT(*) - COUNT(application_status) FROM category_mart
UNION ALL SELECT 'mart_application_activity_by_category', 'application_count', COUNT(*) - COUNT(application_count) FROM category_mart
"""

CHECK_UNIQUE_SQL = """
SELECT PlanningPortalApplicationNumber AS application_number, COUNT(*) AS n_records
FROM da_applications WHERE PlanningPortalApplicationNumber IS NOT NULL
GROUP BY 1 HAVING COUNT(*) > 1
"""

CHECK_UNIQUE_COMBINATION_SQL = f"""
WITH {_MARTS}
SELECT application_number, development_type, COUNT(*) AS duplicate_count
FROM cats GROUP BY ALL HAVING COUNT(*) > 1
"""

CHECK_POSITIVE_COUNT_SQL = f"""
WITH {_MARTS}
SELECT council_name, development_type, application_status, application_count
FROM category_mart WHERE application_count <= 0
"""

RUN_CHECKS_SQL = f"""
WITH nn AS ({CHECK_NOT_NULL_SQL})
SELECT model, 'not_null' AS test, column_name AS columns, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM nn
UNION ALL
SELECT 'stg_development_applications', 'unique', 'application_number', COUNT(*), COUNT(*) = 0 FROM ({CHECK_UNIQUE_SQL})
UNION ALL
SELECT 'stg_development_application_categories', 'unique_combination', 'application_number,development_type', COUNT(*), COUNT(*) = 0
FROM ({CHECK_UNIQUE_COMBINATION_SQL})
UNION ALL
SELECT 'mart_application_activity_by_category', 'positive_count', 'application_count', COUNT(*), COUNT(*) = 0
FROM ({CHECK_POSITIVE_COUNT_SQL})
"""

PROFILE_DUPLICATES_SQL = """
WITH per_number AS (SELECT PlanningPortalApplicationNumber AS n, COUNT(*) AS c FROM da_applications GROUP BY 1)
SELECT (SELECT COUNT(*) FROM da_applications) AS total_rows,
       (SELECT COUNT(*) FROM da_applications) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM da_applications)) AS exact_duplicate_rows,
       (SELECT COUNT(*) FROM per_number WHERE n IS NOT NULL) AS distinct_numbers,
       (SELECT COUNT(*) FROM per_number WHERE n IS NOT NULL AND c > 1) AS repeated_numbers,
       (SELECT COALESCE(SUM(c), 0) FROM per_number WHERE n IS NOT NULL AND c > 1)::BIGINT AS rows_with_repeated_number,
       (SELECT COALESCE(SUM(c), 0) FROM per_number WHERE n IS NULL)::BIGINT AS null_numbers
"""

# A text date as DuckDB reads it under the accepted layouts; used below.
_TRIM = "regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"
_DATE = (
    "CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
    "WHEN regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) "
    "WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T00:00:00') THEN CAST(try_strptime({t}, '%Y-%m-%dT%H:%M:%S') AS DATE) END"
)


def _date_sql(column: str) -> str:
    return _DATE.format(t=_TRIM.format(c=column))


DATED_SQL = f"""
dated AS (SELECT *, {_date_sql('LodgementDate')} AS lodged, {_date_sql('DeterminationDate')} AS decided,
                 Council.CouncilName AS council_label
          FROM da_applications),
reasons AS (SELECT *, CASE WHEN lodged IS NULL THEN 'missing_lodgement' WHEN decided IS NULL THEN 'missing_decision'
                           WHEN decided < lodged THEN 'negative' ELSE 'valid' END AS reason,
                      CAST(decided - lodged AS INTEGER) AS days
            FROM dated)
"""

PROFILE_DATE_ORDERING_SQL = f"""
WITH {DATED_SQL}
SELECT COUNT(*) FILTER (WHERE lodged IS NOT NULL AND decided IS NOT NULL AND decided < lodged) AS decided_before_lodged,
       COUNT(*) FILTER (WHERE lodged IS NULL AND decided IS NOT NULL) AS decision_without_lodgement,
       COUNT(*) FILTER (WHERE lodged IS NOT NULL AND decided IS NULL) AS lodgement_without_decision,
       COUNT(*) FILTER (WHERE lodged IS NULL AND decided IS NULL) AS both_missing,
       COUNT(*) AS total_rows
FROM dated
"""

DECISION_TIMELINE_SQL = f"""
WITH {DATED_SQL}
SELECT PlanningPortalApplicationNumber AS application_number, lodged AS lodgement_date, decided AS decision_date,
       days AS decision_days
FROM reasons WHERE reason = 'valid'
"""

TIMELINE_EXCLUSIONS_SQL = f"""
WITH {DATED_SQL}
SELECT reason, COUNT(*) AS records FROM reasons GROUP BY 1
"""

VOLUME_BY_PERIOD_SQL = f"""
WITH {DATED_SQL}
SELECT CAST(date_trunc('month', lodged) AS DATE) AS period_start, council_label AS dimension_value, COUNT(*) AS applications
FROM dated WHERE lodged IS NOT NULL GROUP BY ALL
"""

TIMELINE_BY_DIMENSION_SQL = f"""
WITH {DATED_SQL}
SELECT council_label AS dimension_value, COUNT(*) AS records, AVG(days) AS mean_days,
       CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days
FROM reasons WHERE reason = 'valid' GROUP BY 1
"""

COUNCIL_TIMELINE_REPORT_SQL = f"""
WITH {DATED_SQL}
SELECT council_label AS council_name,
       COUNT(*) FILTER (WHERE reason = 'valid') AS valid,
       COUNT(*) FILTER (WHERE reason = 'missing_lodgement') AS missing_lodgement,
       COUNT(*) FILTER (WHERE reason = 'missing_decision') AS missing_decision,
       COUNT(*) FILTER (WHERE reason = 'negative') AS negative,
       AVG(days) FILTER (WHERE reason = 'valid') AS mean_days,
       CAST(quantile_cont(days, 0.5) FILTER (WHERE reason = 'valid') AS DOUBLE) AS median_days
FROM reasons GROUP BY 1
"""

CATEGORY_VOLUME_BY_PERIOD_SQL = f"""
WITH {DATED_SQL}, listed AS (SELECT lodged, UNNEST(DevelopmentType).DevelopmentType AS category FROM dated
                          WHERE lodged IS NOT NULL)
SELECT CAST(date_trunc('month', lodged) AS DATE) AS period_start, category AS dimension_value, COUNT(*) AS applications
FROM listed GROUP BY ALL
"""

DWELLINGS_BY_COUNCIL_MONTH_SQL = f"""
WITH {DATED_SQL}
SELECT council_label AS council_name, CAST(date_trunc('month', lodged) AS DATE) AS month_start,
       COUNT(*) AS applications, COUNT(NumberOfNewDwellings) AS reporting,
       CAST(SUM(NumberOfNewDwellings) AS BIGINT) AS new_dwellings
FROM dated WHERE lodged IS NOT NULL GROUP BY ALL
"""

MONTHLY_VOLUME_BY_COUNCIL_SQL = f"""
WITH {DATED_SQL}
SELECT council_label AS council_name, CAST(date_trunc('month', lodged) AS DATE) AS month_start, COUNT(*) AS applications,
       CAST(date_trunc('month', lodged) AS DATE) < DATE '2021-07-01' AS before_cutoff
FROM dated WHERE lodged IS NOT NULL GROUP BY ALL
"""

PROFILE_COVERAGE_SQL = f"""
WITH {DATED_SQL}
SELECT council_label AS council_name, COUNT(*) AS records, MIN(lodged) AS first_lodged, MAX(lodged) AS last_lodged,
       MIN(TRY_CAST(DateLastUpdated AS TIMESTAMP)) AS first_updated, MAX(TRY_CAST(DateLastUpdated AS TIMESTAMP)) AS last_updated,
       COUNT(*) FILTER (WHERE lodged < DATE '2021-07-01') AS lodged_before,
       COUNT(*) FILTER (WHERE lodged >= DATE '2021-07-01') AS lodged_after
FROM dated GROUP BY 1
"""

CATEGORY_FANOUT_PROFILE_SQL = """
SELECT CAST(COALESCE(len(DevelopmentType), 0) AS INTEGER) AS categories, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE DevelopmentType IS NULL) AS null_lists
FROM da_applications GROUP BY 1
"""

CHECK_RELATIONSHIPS_SQL = f"""
WITH {_MARTS}
SELECT 'categories_applications' AS relationship, application_number AS child_key, COUNT(*) AS orphan_rows
FROM cats WHERE application_number IS NOT NULL
  AND application_number NOT IN (SELECT PlanningPortalApplicationNumber FROM da_applications
                                 WHERE PlanningPortalApplicationNumber IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'page_files_runs', run_id, COUNT(*) FROM da_page_files
WHERE run_id NOT IN (SELECT run_id FROM da_runs) GROUP BY 2
"""


def first_extract_checklist(spark: SparkSession, folder: str) -> DataFrame:
    """The seven-point data-quality profile of the extract."""
    return profiling.first_extract_checklist(tables.applications(spark, folder), tables.enumerations(spark, folder))


def approx_snapshot_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot metadata with estimated distinct councils and numbers."""
    return approx.approx_snapshot_metadata(tables.applications(spark, folder))


def approx_category_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Category mart with estimated distinct application counts."""
    raw = tables.applications(spark, folder)
    return approx.approx_category_mart(staging.stg_applications(raw), staging.stg_application_categories(raw))


def approx_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most listed development categories."""
    return approx.approx_top_categories(tables.applications(spark, folder))

_BLANK = "regexp_full_match({c}, '[\\s\\p{{Z}}]*')"

PROFILE_NULL_RATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{field}' AS field, COUNT(*) FILTER (WHERE {expr} IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE {blank}) AS blanks,
       CASE WHEN COUNT(*) = 0 THEN 0.0
            ELSE (COUNT(*) FILTER (WHERE {expr} IS NULL) + COUNT(*) FILTER (WHERE {blank}))::DOUBLE / COUNT(*) END AS rate
FROM da_applications"""
    for field, expr, blank in [
        ("PlanningPortalApplicationNumber", "PlanningPortalApplicationNumber", _BLANK.format(c="PlanningPortalApplicationNumber")),
        ("Council.CouncilName", "Council.CouncilName", _BLANK.format(c="Council.CouncilName")),
        ("ApplicationStatus", "ApplicationStatus", _BLANK.format(c="ApplicationStatus")),
        ("ApplicationType", "ApplicationType", _BLANK.format(c="ApplicationType")),
        ("DateLastUpdated", "DateLastUpdated", _BLANK.format(c="DateLastUpdated")),
        ("LodgementDate", "LodgementDate", _BLANK.format(c="LodgementDate")),
        ("DeterminationDate", "DeterminationDate", _BLANK.format(c="DeterminationDate")),
        ("DevelopmentType", "DevelopmentType", "len(DevelopmentType) = 0"),
    ]
)


def _format_label_sql(column: str) -> str:
    t = _TRIM.format(c=column)
    return (
        f"CASE WHEN {column} IS NULL THEN 'null' WHEN {t} = '' THEN 'blank' "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND try_strptime({t}, '%Y-%m-%d') IS NOT NULL THEN 'YYYY-MM-DD' "
        f"WHEN regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') AND try_strptime({t}, '%d/%m/%Y') IS NOT NULL THEN 'DD/MM/YYYY' "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T00:00:00') AND try_strptime({t}, '%Y-%m-%dT%H:%M:%S') IS NOT NULL "
        f"THEN 'YYYY-MM-DDT00:00:00' ELSE 'unparseable' END"
    )


PROFILE_DATE_PARSING_SQL = f"""
SELECT 'LodgementDate' AS field, {_format_label_sql('LodgementDate')} AS format, COUNT(*) AS values
FROM da_applications GROUP BY 2
UNION ALL
SELECT 'DeterminationDate', {_format_label_sql('DeterminationDate')}, COUNT(*) FROM da_applications GROUP BY 2
"""

APPROX_TOP_CATEGORIES_SQL = """
WITH listed AS (SELECT UNNEST(DevelopmentType).DevelopmentType AS development_type FROM da_applications)
SELECT development_type, COUNT(*) AS approx_occurrences FROM listed WHERE development_type IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
"""

# Comparison form of a text value: trimmed, inner white space collapsed, lower case.
_NF = "lower(regexp_replace(" + _TRIM + ", '[\\s\\p{{Z}}]+', ' ', 'g'))"
_CLEAN = "regexp_replace(" + _TRIM + ", '[\\s\\p{{Z}}]+', ' ', 'g')"


def _nf(column: str) -> str:
    return _NF.format(c=column)


def _clean(column: str) -> str:
    return _CLEAN.format(c=column)


PROFILE_VALUE_CONSISTENCY_SQL = f"""
WITH vals AS (
  SELECT 'ApplicationStatus' AS field, ApplicationStatus AS raw_value FROM da_applications WHERE ApplicationStatus IS NOT NULL
  UNION ALL SELECT 'ApplicationType', ApplicationType FROM da_applications WHERE ApplicationType IS NOT NULL
  UNION ALL SELECT 'DevelopmentType', c FROM (SELECT UNNEST(DevelopmentType).DevelopmentType AS c FROM da_applications)
            WHERE c IS NOT NULL),
per AS (SELECT field, raw_value, COUNT(*) AS rows, {_nf('raw_value')} AS normal_form FROM vals GROUP BY 1, 2),
syn AS (SELECT field_name, {_nf('code_value')} AS normal_form, MIN(maps_to) AS synonym_of
        FROM da_enumerations WHERE maps_to IS NOT NULL GROUP BY 1, 2)
SELECT p.field, p.raw_value, p.rows, p.normal_form,
       COUNT(*) OVER (PARTITION BY p.field, p.normal_form) AS variants,
       EXISTS (SELECT 1 FROM da_enumerations e WHERE e.field_name = p.field AND e.code_value = p.raw_value
               AND e.maps_to IS NULL) AS documented,
       s.synonym_of
FROM per p LEFT JOIN syn s ON s.field_name = p.field AND s.normal_form = p.normal_form
"""


def _lookup_sql(with_synonyms: bool) -> str:
    where = "" if with_synonyms else "WHERE maps_to IS NULL"
    return f"""SELECT field_name, {_nf('code_value')} AS k,
       arg_min(COALESCE(maps_to, code_value), (maps_to IS NOT NULL, COALESCE(maps_to, code_value))) AS v
FROM da_enumerations {where} GROUP BY 1, 2"""


def _normalized_sql(with_synonyms: bool) -> str:
    return f"""
WITH lookup AS ({_lookup_sql(with_synonyms)}),
clean AS (
  SELECT {_clean('PlanningPortalApplicationNumber')} AS application_number,
         upper({_clean('Council.CouncilName')}) AS council_name,
         {_clean('ApplicationStatus')} AS application_status,
         {_clean('ApplicationType')} AS application_type,
         CAST(CAST(CostOfDevelopment AS VARCHAR) AS DECIMAL(18,2)) AS development_cost,
         CAST(DateLastUpdated AS TIMESTAMP) AS date_last_updated,
         CASE WHEN lower({_clean('ExhibitionRequired')}) IN ('y', 'yes') THEN true
              WHEN lower({_clean('ExhibitionRequired')}) IN ('n', 'no') THEN false END AS exhibition_required,
         {_date_sql('LodgementDate')} AS lodgement_date,
         {_date_sql('DeterminationDate')} AS decision_date
  FROM da_applications)
SELECT c.application_number, c.council_name,
       COALESCE(s.v, c.application_status) AS application_status,
       COALESCE(t.v, c.application_type) AS application_type,
       c.development_cost, c.date_last_updated, c.exhibition_required, c.lodgement_date, c.decision_date
FROM clean c
LEFT JOIN lookup s ON s.field_name = 'ApplicationStatus' AND s.k = lower(c.application_status)
LEFT JOIN lookup t ON t.field_name = 'ApplicationType' AND t.k = lower(c.application_type)
"""


NORMALIZE_FIELDS_SQL = _normalized_sql(False)

NORMALIZED_COUNCIL_MART_SQL = f"""
SELECT council_name, application_status, application_type, COUNT(*) AS application_count,
       CAST(SUM(development_cost) AS DOUBLE) AS total_development_cost,
       CAST(SUM(development_cost) AS DOUBLE) / COUNT(development_cost) AS average_development_cost,
       MAX(date_last_updated) AS latest_source_updated_at
FROM ({_normalized_sql(True)}) GROUP BY ALL
"""

_FIELDS = "('ApplicationStatus', 'ApplicationType', 'DevelopmentType')"

VALUE_SYNONYM_CLUSTERS_SQL = f"""
WITH RECURSIVE
nodes AS (
  SELECT 'ApplicationStatus' AS field, ApplicationStatus AS raw_value FROM da_applications WHERE ApplicationStatus IS NOT NULL
  UNION SELECT 'ApplicationType', ApplicationType FROM da_applications WHERE ApplicationType IS NOT NULL
  UNION SELECT 'DevelopmentType', c FROM (SELECT UNNEST(DevelopmentType).DevelopmentType AS c FROM da_applications)
        WHERE c IS NOT NULL
  UNION SELECT field_name, code_value FROM da_enumerations WHERE field_name IN {_FIELDS}),
edges AS (
  SELECT field_name AS field, {_nf('code_value')} AS a, {_nf('maps_to')} AS b
  FROM da_enumerations WHERE (field_name, maps_to) IN (SELECT (field, raw_value) FROM nodes)
  UNION
  SELECT field_name, {_nf('maps_to')}, {_nf('code_value')}
  FROM da_enumerations WHERE (field_name, maps_to) IN (SELECT (field, raw_value) FROM nodes)),
reach(field, src, dst) AS (
  SELECT field, a, a FROM edges
  UNION
  SELECT r.field, r.src, e.b FROM reach r JOIN edges e ON e.field = r.field AND e.a = r.dst),
labels AS (SELECT field, src AS nf, MIN(dst) AS label FROM reach GROUP BY 1, 2),
labelled AS (
  SELECT n.field, n.raw_value, {_nf('n.raw_value')} AS nf, COALESCE(l.label, {_nf('n.raw_value')}) AS component
  FROM nodes n LEFT JOIN labels l ON l.field = n.field AND l.nf = {_nf('n.raw_value')}),
documented AS (SELECT DISTINCT field_name AS field, code_value AS raw_value FROM da_enumerations WHERE maps_to IS NULL),
named AS (
  SELECT l.field, l.component,
         COALESCE(MIN(CASE WHEN d.raw_value IS NOT NULL THEN l.raw_value END), MIN(l.nf)) AS cluster_value
  FROM labelled l LEFT JOIN documented d ON d.field = l.field AND d.raw_value = l.raw_value
  GROUP BY 1, 2)
SELECT l.field, l.raw_value, n.cluster_value FROM labelled l JOIN named n USING (field, component)
"""
