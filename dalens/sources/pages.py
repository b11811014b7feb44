"""Landed page files: the run rule, page verdicts, manifest and records.

An ingest run asked for pages 1..N (N its request clamped to 1..50, or 1
for a sample run).  Reading goes through the pages in order and ends at the
first page that is not ok (the run fails) or after the first page whose
number reaches the ``TotalPages`` it reports.  Files past that page, and
files of other runs, are never read.

A body is parsed once, where it is read, and never takes part in a join.
``parsed_files`` turns each file into narrow facts (verdict, reported totals,
record count) and, where records are wanted, its record array; jobs that need
both write them once with ``stored_files``.  The facts give each run's reading
extent, and ``page_records`` explodes the arrays of the pages inside it.  The
only movement of bodies is a round-robin spread of an input read in fewer
splits than there are cores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dalens.functions import pages as P
from dalens.functions.ordering import broadcast_if_small
from dalens.schemas import RAW_FIELDS
from dalens.session import materialize


def run_plan(runs: DataFrame) -> DataFrame:
    """(run_id, started_at, mode, updated_from, pages_limit) per run."""
    return runs.select(
        "run_id",
        "started_at",
        "mode",
        "updated_from",
        P.pages_limit(F.col("mode"), F.col("requested_pages")).alias("pages_limit"),
    )


def spread_for_parsing(page_files: DataFrame) -> DataFrame:
    """Page files spread over the cluster's cores when their scan yields fewer splits than cores.

    Parsing a body costs far more than moving it, so a few large input
    splits would leave most cores idle; a round-robin repartition fixes that.
    An input already read in enough splits is left alone, so at scale no
    extra shuffle is added.
    """
    try:
        cores = page_files.sparkSession.sparkContext.defaultParallelism
        splits = page_files.rdd.getNumPartitions()
    except Exception:
        return page_files
    if splits >= cores:
        return page_files
    return page_files.repartition(cores)


def parsed_files(page_files: DataFrame, with_records: bool = False) -> DataFrame:
    """One row per file a run could read: its page, verdict, reported totals and record count.

    With ``with_records`` the file's records follow as variants.  No run reads past the
    page cap, so files beyond it are left out before they are parsed.
    """
    P.accept_repeated_members(page_files.sparkSession)
    page = P.page_of_file(F.col("file_name"), F.col("page_number"))
    files = spread_for_parsing(page_files.where(page.between(F.lit(1), F.lit(P.PAGE_CAP))))
    parsed = P.parse_body(F.col("body"))
    apps = P.application_list(parsed)
    return files.select(
        "run_id",
        page.alias("page_number"),
        "file_name",
        P.page_verdict(F.col("body"), parsed, apps).alias("verdict"),
        P.reported_total(parsed, "TotalPages").alias("total_pages"),
        P.reported_total(parsed, "TotalCount").alias("total_count"),
        F.size(apps).cast("bigint").alias("record_count"),
        *([apps.alias("records")] if with_records else []),
    )


def stored_files(page_files: DataFrame) -> DataFrame:
    """``parsed_files`` with records, written once, so that facts and records come from one parse; stored files stay as they are."""
    if "records" in page_files.columns:
        return page_files
    return materialize(parsed_files(page_files, with_records=True), "parsed-pages")


def file_facts(page_files: DataFrame, runs: DataFrame) -> DataFrame:
    """One narrow row per file a run may read: its own kind of file, numbered within 1..pages_limit.

    ``page_files`` are landed files or the result of ``stored_files``.
    """
    parsed = page_files if "verdict" in page_files.columns else parsed_files(page_files)
    facts = parsed.select("run_id", "page_number", "file_name", "verdict", "total_pages", "total_count", "record_count")
    kind_matches = P.is_sample_file(F.col("file_name")) == (F.col("mode") == F.lit(P.SAMPLE_MODE))
    plan = run_plan(runs).select("run_id", "mode", "pages_limit")
    return facts.join(plan, "run_id").where(kind_matches & (F.col("page_number") <= F.col("pages_limit"))).drop("mode", "pages_limit")


def page_facts(facts: DataFrame) -> DataFrame:
    """One row per (run, page) from per-file facts; where two files claim a page, the first by name wins.

    Identical facts delivered twice collapse to one.
    """
    best = F.min_by(
        F.struct("file_name", "verdict", "total_pages", "total_count", "record_count"), F.col("file_name")
    )
    return facts.groupBy("run_id", "page_number").agg(best.alias("_f")).select("run_id", "page_number", "_f.*")


def page_reads(page_files: DataFrame, runs: DataFrame) -> DataFrame:
    """Every page 1..S each run reads, S being where its reading ends.

    Columns: run_id, started_at, page_number, file_name (null when absent),
    verdict, total_pages, total_count, record_count (ok pages only),
    pages_limit, pages_read (= S), failed_page, failure and run_ok.
    """
    return reads_from_facts(file_facts(page_files, runs), runs)


def reads_from_facts(facts: DataFrame, runs: DataFrame) -> DataFrame:
    """``page_reads`` computed from per-file facts gathered earlier (for example by a stream)."""
    plan = run_plan(runs)
    expected = plan.select(
        "run_id",
        "started_at",
        "pages_limit",
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("pages_limit"))).alias("page_number"),
    )
    pages = expected.join(page_facts(facts), ["run_id", "page_number"], "left").withColumn(
        "verdict", F.coalesce(F.col("verdict"), F.lit(P.MISSING_PAGE))
    )
    page = F.col("page_number")
    is_ok = F.col("verdict") == F.lit(P.OK)
    last_reported = is_ok & F.col("total_pages").isNotNull() & (page >= F.col("total_pages"))
    # One window per run: its rows are the run's expected pages, at most the page cap.
    run = Window.partitionBy("run_id")
    ends = pages.withColumn("_first_bad", F.min(F.when(~is_ok, page)).over(run)).withColumn(
        "_first_last", F.min(F.when(last_reported, page)).over(run)
    )
    limit = F.col("pages_limit")
    stop = F.least(F.coalesce("_first_bad", limit), F.coalesce("_first_last", limit), limit)
    read = ends.withColumn("pages_read", stop).where(page <= F.col("pages_read"))
    failed = F.col("_first_bad").isNotNull() & (F.col("_first_bad") == F.col("pages_read"))
    return read.select(
        "run_id",
        "started_at",
        "page_number",
        "file_name",
        "verdict",
        "total_pages",
        "total_count",
        F.when(is_ok, F.col("record_count")).alias("record_count"),
        "pages_limit",
        "pages_read",
        F.when(failed, F.col("_first_bad")).alias("failed_page"),
        (~failed).alias("run_ok"),
    ).withColumn(
        "failure", F.when(F.col("failed_page") == page, F.col("verdict"))
    )


def page_manifest(reads: DataFrame) -> DataFrame:
    """Per ok page read: its records, the running total of the run, and the totals reported."""
    so_far = Window.partitionBy("run_id").orderBy("page_number").rowsBetween(Window.unboundedPreceding, 0)
    return reads.where(F.col("verdict") == F.lit(P.OK)).select(
        "run_id",
        "page_number",
        "record_count",
        F.sum("record_count").over(so_far).cast("bigint").alias("records_so_far"),
        "total_pages",
        "total_count",
    )


def run_outcomes(reads: DataFrame) -> DataFrame:
    """One row per run: limit, extent, failure, record count and whether it loaded."""
    out = reads.groupBy("run_id", "started_at", "pages_limit", "pages_read", "failed_page", "run_ok").agg(
        F.max("failure").alias("failure"),
        F.coalesce(F.sum("record_count"), F.lit(0)).cast("bigint").alias("record_count"),
    )
    return out.withColumn("loaded", F.col("run_ok") & (F.col("record_count") > 0))


def page_records(page_files: DataFrame, pages: DataFrame) -> DataFrame:
    """Records of the given pages, one row per Application element.

    ``page_files`` are landed files or the result of ``stored_files``; ``pages`` names the
    files to read (run_id, page_number, file_name), one row per page.  Columns: run_id,
    page_number, file_name, position (0-based within the page), record (the element as
    JSON text) and the typed fields.
    """
    stored = page_files if "records" in page_files.columns else parsed_files(page_files, with_records=True)
    chosen = pages.select("run_id", "page_number", "file_name")
    arrays = stored.where(F.col("record_count") > 0).select("file_name", "records").join(broadcast_if_small(chosen), "file_name")
    elements = arrays.select("run_id", "page_number", "file_name", F.posexplode("records").alias("position", "_element"))
    return elements.select(
        "run_id",
        "page_number",
        "file_name",
        F.col("position").cast("int").alias("position"),
        F.to_json("_element").alias("record"),
        P.record_fields(F.col("_element")).alias("_r"),
    ).select(
        "run_id", "page_number", "file_name", "position", "record", *[F.col(f"_r.{f}").alias(f) for f in RAW_FIELDS]
    )


def bounded_sample(records: DataFrame, n: int = 50, max_n: int = 100) -> DataFrame:
    """The first ``n`` records of each run (n clamped to 1..max_n) in page and position order.

    ``row_number() <= n`` over each run lets Spark keep only n rows per run
    in every task before the window's shuffle.
    """
    n = max(1, min(max_n, n))
    first = F.row_number().over(Window.partitionBy("run_id").orderBy("page_number", "position"))
    return records.withColumn("_n", first).where(F.col("_n") <= n).drop("_n")


def loaded_records(page_files: DataFrame, runs: DataFrame, reads: DataFrame | None = None) -> DataFrame:
    """Records of every run that read all its pages cleanly and found at least one record."""
    if reads is None:
        page_files = stored_files(page_files)
        reads = page_reads(page_files, runs)
    loaded_runs = run_outcomes(reads).where("loaded").select("run_id")
    ok_pages = reads.where(F.col("verdict") == F.lit(P.OK)).join(loaded_runs, "run_id", "left_semi")
    return page_records(page_files, ok_pages)


def _landed_columns(df: DataFrame) -> DataFrame:
    name = F.col("_metadata.file_name")
    return df.select(
        name.alias("file_name"),
        F.regexp_extract(name, r"^da_(?:snapshot|sample)_([0-9TZ]+)_", 1).alias("run_id"),
        F.when(~P.is_sample_file(name), P.page_of_file(name, F.lit(None).cast("bigint"))).alias("page_number"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def _landed_glob(run_id: str | None) -> str:
    return "*_raw.json" if run_id is None else f"*_{run_id}_*raw.json"


def pages_from_folder(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Page files landed in a folder as ``*_raw.json``, in the shape of the page-file table.

    Each file is read whole as text; the run stamp and page number come from
    the file name and the landing time from the file's modification time.
    With ``run_id`` only that run's files are listed.
    """
    return _landed_columns(spark.read.text(folder, wholetext=True, pathGlobFilter=_landed_glob(run_id)))


def landed_pages_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Page files as they land in a folder, as a stream in the shape of the page-file table."""
    reader = spark.readStream.option("wholetext", "true").option("pathGlobFilter", _landed_glob(None))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _landed_columns(reader.text(folder))
