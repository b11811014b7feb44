"""Jobs over landed page files and ingest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dalens.functions import pages as P
from dalens.functions.text import strip_ws
from dalens.operators.inventory import field_inventory
from dalens.plans import ingest as I
from dalens.plans.versions import VersionedTable
from dalens.session import lasting_folder, scratch_folder
from dalens.sources import pages as S
from dalens.sources import tables

SAMPLE_SIZE = 50
SAMPLE_MAX = 100


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.page_files(spark, folder), tables.runs(spark, folder)


def _parsed_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The page files parsed once, for jobs that need both their facts and their records."""
    files, runs = _inputs(spark, folder)
    return S.stored_files(files), runs


def scan_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page each run must read, with its body (null when the file is absent)."""
    files, runs = _inputs(spark, folder)
    reads = S.page_reads(files, runs).select("run_id", "page_number", "file_name")
    bodies = files.select("file_name", "body")
    return reads.join(bodies, "file_name", "left").select("run_id", "page_number", "body")


def validate_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page each run reads, and whether the whole run is ok."""
    files, runs = _inputs(spark, folder)
    return S.page_reads(files, runs).select("run_id", "page_number", "verdict", "run_ok")


def page_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per ok page read: its records, the running total of the run, and the totals reported."""
    files, runs = _inputs(spark, folder)
    return S.page_manifest(S.page_reads(files, runs))


def flatten_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every ok page read, as JSON text in page order, repeats kept."""
    files, runs = _parsed_inputs(spark, folder)
    ok = S.page_reads(files, runs).where(F.col("verdict") == F.lit(P.OK))
    return S.page_records(files, ok).select("run_id", "page_number", "position", "record")


def landed_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every field the landed records of each run carry, with its JSON types and how often it is filled."""
    return field_inventory(flatten_pages(spark, folder))


def run_history_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run: pages expected and read, where and why it stopped, and records loaded."""
    files, runs = _inputs(spark, folder)
    return S.run_outcomes(S.page_reads(files, runs)).select(
        "run_id", "pages_limit", "pages_read", "failed_page", "failure", "loaded", "record_count"
    )


def bounded_sample(spark: SparkSession, folder: str, n: int = SAMPLE_SIZE) -> DataFrame:
    """The first n records (n clamped to 1..100) of every successful run, in source order."""
    files, runs = _parsed_inputs(spark, folder)
    reads = S.page_reads(files, runs)
    # Only the pages that hold a run's first n records are opened.
    first = S.page_manifest(reads.where("run_ok")).where(F.col("records_so_far") - F.col("record_count") < max(1, min(SAMPLE_MAX, n)))
    ok_pages = reads.join(first.select("run_id", "page_number"), ["run_id", "page_number"], "left_semi")
    sample = S.bounded_sample(S.page_records(files, ok_pages), n, SAMPLE_MAX)
    return sample.select("run_id", "page_number", "position", "PlanningPortalApplicationNumber", "DateLastUpdated")


def run_filter_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded run with a last-updated filter: records outside the filter the source returned."""
    files, runs = _inputs(spark, folder)
    since = F.to_date(F.try_to_timestamp(strip_ws(F.col("updated_from")), F.lit("yyyy-MM-dd")))
    filtered = runs.select("run_id", since.alias("updated_from")).where(F.col("updated_from").isNotNull())
    records = S.loaded_records(files, runs).join(filtered, "run_id", "inner")
    updated = F.col("DateLastUpdated").try_cast("timestamp_ntz")
    late = updated.isNull() | (updated < F.col("updated_from").cast("timestamp_ntz"))
    return records.groupBy("run_id", "updated_from").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(late).alias("violations")
    )


def land_raw_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every landed page by run in a new archive, and read the archive back."""
    files, _ = _inputs(spark, folder)
    root = scratch_folder(spark, "page-archive")
    I.land_raw_pages(files, root)
    return I.read_archive(spark, root)


def latest_run_id(runs: DataFrame) -> str | None:
    """The most recently started run."""
    row = runs.orderBy(F.desc("started_at"), F.desc("run_id")).select("run_id").first()
    return None if row is None else row["run_id"]


def ingest_run(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Load one run (the latest started, by default) into a fresh raw table; no rows if it fails."""
    files, runs = _inputs(spark, folder)
    run_id = run_id or latest_run_id(runs)
    root = scratch_folder(spark, "ingest")
    return I.ingest_run(files, runs, run_id, VersionedTable(spark, f"{root}/raw"), f"{root}/archive", VersionedTable(spark, f"{root}/pages"))


def raw_table_after_runs(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The raw table after applying every run in start order; failed or empty runs change nothing.

    The table lasts in ``root``, by default one folder per source, so a later call only reads new runs.
    """
    files, runs = _inputs(spark, folder)
    root = root or lasting_folder(spark, "raw-table", folder)
    table = I.apply_runs(files, runs, VersionedTable(spark, f"{root}/raw"), VersionedTable(spark, f"{root}/progress"))
    if table is None:
        empty = S.page_records(files.limit(0), S.page_reads(files.limit(0), runs.limit(0)))
        return empty.select(*I.RECORD_COLUMNS)
    return table


def load_json_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the current raw table written as JSON lines and read back with an inferred schema."""
    files, runs = _parsed_inputs(spark, folder)
    root = scratch_folder(spark, "json-load")
    table = I.apply_runs(files, runs, VersionedTable(spark, f"{root}/raw"), VersionedTable(spark, f"{root}/progress"))
    reads = S.page_reads(files, runs)
    current = None if table is None else table.select("run_id").distinct()
    ok = reads.where(F.col("verdict") == F.lit(P.OK))
    if current is not None:
        ok = ok.join(current, "run_id", "left_semi")
    else:
        ok = ok.limit(0)
    records = S.page_records(files, ok).select("record")
    path = f"{root}/records-json"
    records.write.mode("errorifexists").text(path)
    return spark.read.json(path)


# Reference SQL (DuckDB dialect) for the page jobs: the run rule stated with
# DuckDB's JSON functions over the page-file and run tables.

_PAGE_READS_SQL = r"""
plan AS (
  SELECT run_id, started_at, mode,
         CASE WHEN mode = 'sample' THEN 1 ELSE LEAST(GREATEST(requested_pages, 1), 50) END AS n
  FROM da_runs),
expected AS (SELECT run_id, n, UNNEST(range(1, n + 1)) AS page_number FROM plan),
files AS (
  SELECT run_id, file_name, body,
         regexp_matches(file_name, '^da_sample_.*_raw\.json$') AS is_sample,
         CASE WHEN regexp_matches(file_name, '^da_sample_.*_raw\.json$') THEN 1
              ELSE COALESCE(TRY_CAST(NULLIF(regexp_extract(file_name, '_page(\d+)_raw\.json$', 1), '') AS BIGINT),
                            page_number) END AS page_number
  FROM da_page_files),
chosen AS (
  SELECT f.run_id, f.page_number, MIN(f.file_name) AS file_name
  FROM files f JOIN plan p USING (run_id)
  WHERE f.is_sample = (p.mode = 'sample') AND f.page_number BETWEEN 1 AND p.n
  GROUP BY 1, 2),
facts AS (
  SELECT c.run_id, c.page_number, c.file_name, f.body,
         CASE WHEN NOT json_valid(f.body) THEN 'invalid_json'
              WHEN json_type(f.body) <> 'OBJECT' OR json_type(f.body, '$.Application') IS DISTINCT FROM 'ARRAY'
                THEN 'no_application_list'
              ELSE 'ok' END AS verdict
  FROM chosen c JOIN files f ON f.file_name = c.file_name),
typed AS (
  SELECT *,
         CASE WHEN verdict = 'ok' THEN TRY_CAST(json_extract(body, '$.TotalPages') AS BIGINT) END AS total_pages,
         CASE WHEN verdict = 'ok' THEN TRY_CAST(json_extract(body, '$.TotalCount') AS BIGINT) END AS total_count,
         CASE WHEN verdict = 'ok' THEN json_array_length(body, '$.Application') END AS record_count
  FROM facts),
pages AS (
  SELECT e.run_id, e.n, e.page_number, t.body, COALESCE(t.verdict, 'missing_page') AS verdict,
         t.total_pages, t.total_count, t.record_count
  FROM expected e LEFT JOIN typed t USING (run_id, page_number)),
ends AS (
  SELECT *,
         MIN(CASE WHEN verdict <> 'ok' THEN page_number END) OVER (PARTITION BY run_id) AS first_bad,
         MIN(CASE WHEN verdict = 'ok' AND total_pages IS NOT NULL AND page_number >= total_pages THEN page_number END)
           OVER (PARTITION BY run_id) AS first_last
  FROM pages),
page_reads AS (
  SELECT *, LEAST(COALESCE(first_bad, n), COALESCE(first_last, n), n) AS pages_read,
         first_bad IS NULL OR first_bad > LEAST(COALESCE(first_bad, n), COALESCE(first_last, n), n) AS run_ok
  FROM ends
  WHERE page_number <= LEAST(COALESCE(first_bad, n), COALESCE(first_last, n), n))
"""

VALIDATE_PAGES_SQL = f"""
WITH {_PAGE_READS_SQL}
SELECT run_id, page_number, verdict, run_ok FROM page_reads
"""

SCAN_PAGES_SQL = f"""
WITH {_PAGE_READS_SQL}
SELECT run_id, page_number, body FROM page_reads
"""

PAGE_MANIFEST_SQL = f"""
WITH {_PAGE_READS_SQL}
SELECT run_id, page_number, CAST(record_count AS BIGINT) AS record_count,
       CAST(SUM(record_count) OVER (PARTITION BY run_id ORDER BY page_number) AS BIGINT) AS records_so_far,
       total_pages, total_count
FROM page_reads WHERE verdict = 'ok'
"""

RUN_HISTORY_REPORT_SQL = f"""
WITH {_PAGE_READS_SQL}
SELECT run_id, CAST(ANY_VALUE(n) AS BIGINT) AS pages_limit, CAST(ANY_VALUE(pages_read) AS BIGINT) AS pages_read,
       CAST(MAX(CASE WHEN NOT run_ok AND page_number = pages_read THEN page_number END) AS BIGINT) AS failed_page,
       MAX(CASE WHEN NOT run_ok AND page_number = pages_read THEN verdict END) AS failure,
       BOOL_AND(run_ok) AND COALESCE(SUM(record_count), 0) > 0 AS loaded,
       CAST(COALESCE(SUM(record_count), 0) AS BIGINT) AS record_count
FROM page_reads GROUP BY run_id
"""

# Records of every ok page read, with the run's outcome and start time.
RECORDS_SQL = _PAGE_READS_SQL + r""",
outcomes AS (
  SELECT run_id, BOOL_AND(run_ok) AS run_ok, COALESCE(SUM(record_count), 0) AS records
  FROM page_reads GROUP BY run_id),
recs AS (
  SELECT p.run_id, p.page_number, p.position, json_extract(p.body, '$.Application[' || p.position || ']') AS rec
  FROM (SELECT *, UNNEST(range(CAST(record_count AS BIGINT))) AS position FROM page_reads WHERE verdict = 'ok') p),
records AS (
  SELECT r.run_id, r.page_number, CAST(r.position AS INTEGER) AS position, d.started_at, o.run_ok,
         o.run_ok AND o.records > 0 AS loaded,
         json_extract_string(r.rec, '$.PlanningPortalApplicationNumber') AS number,
         json_extract_string(r.rec, '$.Council.CouncilName') AS council_name,
         json_extract_string(r.rec, '$.ApplicationStatus') AS status,
         json_extract_string(r.rec, '$.ApplicationType') AS kind,
         TRY_CAST(json_extract(r.rec, '$.CostOfDevelopment') AS DOUBLE) AS cost,
         json_extract_string(r.rec, '$.DateLastUpdated') AS updated_text,
         CAST(json_extract_string(r.rec, '$.DateLastUpdated') AS TIMESTAMP) AS updated
  FROM recs r JOIN outcomes o USING (run_id) JOIN da_runs d USING (run_id))
"""

BOUNDED_SAMPLE_SQL = f"""
WITH {RECORDS_SQL}
SELECT run_id, page_number, position, number AS PlanningPortalApplicationNumber, updated_text AS DateLastUpdated
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY page_number, position) AS k FROM records WHERE run_ok)
WHERE k <= 50
"""

RUN_FILTER_CHECK_SQL = f"""
WITH {RECORDS_SQL},
filters AS (SELECT run_id, CAST(try_strptime(regexp_replace(updated_from, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), '%Y-%m-%d') AS DATE) AS since
            FROM da_runs)
SELECT r.run_id, f.since AS updated_from, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE r.updated IS NULL OR r.updated < CAST(f.since AS TIMESTAMP)) AS violations
FROM records r JOIN filters f USING (run_id)
WHERE r.loaded AND f.since IS NOT NULL
GROUP BY 1, 2
"""

LAND_RAW_PAGES_SQL = "SELECT run_id, file_name, body FROM da_page_files"

# The typed record structure, for DuckDB's json_transform.
_RECORD_STRUCTURE = (
    '{"PlanningPortalApplicationNumber": "VARCHAR", "Council": {"CouncilName": "VARCHAR"}, '
    '"ApplicationStatus": "VARCHAR", "ApplicationType": "VARCHAR", "CostOfDevelopment": "DOUBLE", '
    '"NumberOfNewDwellings": "BIGINT", "NumberOfStoreys": "BIGINT", "DateLastUpdated": "VARCHAR", '
    '"LodgementDate": "VARCHAR", "DeterminationDate": "VARCHAR", "ExhibitionRequired": "VARCHAR", '
    '"DevelopmentType": [{"DevelopmentType": "VARCHAR"}], '
    '"Location": [{"FullAddress": "VARCHAR", "Suburb": "VARCHAR", "Postcode": "VARCHAR", '
    '"Latitude": "DOUBLE", "Longitude": "DOUBLE"}]}'
)

_TYPED_RECORDS_SQL = RECORDS_SQL + f""",
typed_records AS (
  SELECT r.run_id, r.page_number, CAST(r.position AS INTEGER) AS position, started_at,
         o.run_ok AND o.records > 0 AS loaded,
         json_transform(r.rec, '{_RECORD_STRUCTURE}') AS t
  FROM recs r JOIN outcomes o USING (run_id) JOIN da_runs USING (run_id))
"""

_RECORD_FIELDS_SQL = """run_id, page_number, position, t.PlanningPortalApplicationNumber, t.Council, t.ApplicationStatus,
       t.ApplicationType, t.CostOfDevelopment, t.NumberOfNewDwellings, t.NumberOfStoreys, t.DateLastUpdated,
       t.LodgementDate, t.DeterminationDate, t.ExhibitionRequired, t.DevelopmentType, t.Location"""

INGEST_RUN_SQL = f"""
WITH {_TYPED_RECORDS_SQL},
latest AS (SELECT run_id FROM da_runs ORDER BY started_at DESC, run_id DESC LIMIT 1)
SELECT {_RECORD_FIELDS_SQL}
FROM typed_records WHERE loaded AND run_id IN (SELECT run_id FROM latest)
"""

RAW_TABLE_AFTER_RUNS_SQL = f"""
WITH {_TYPED_RECORDS_SQL},
latest AS (SELECT run_id FROM (SELECT DISTINCT run_id, started_at FROM typed_records WHERE loaded)
           ORDER BY started_at DESC, run_id DESC LIMIT 1)
SELECT {_RECORD_FIELDS_SQL}
FROM typed_records WHERE run_id IN (SELECT run_id FROM latest)
"""
