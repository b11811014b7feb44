"""Expressions over landed page files: page numbers, verdicts and records.

A page is valid when its body is JSON text forming an object whose
``Application`` member is an array (an empty array is valid).  Bodies are
parsed on the executors with Spark's JSON-to-variant parser; only narrow
per-page facts ever leave the task that read a body.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from dalens.schemas import RAW_RECORD

OK = "ok"
INVALID_JSON = "invalid_json"
NO_APPLICATION_LIST = "no_application_list"
MISSING_PAGE = "missing_page"

SAMPLE_MODE = "sample"
PAGE_CAP = 50

_SAMPLE_FILE = r"^da_sample_.*_raw\.json$"
_PAGE_IN_NAME = r"_page(\d+)_raw\.json$"


def pages_limit(mode: Column, requested_pages: Column) -> Column:
    """Pages a run reads at most: its request clamped to 1..50, or 1 for a sample run."""
    clamped = F.least(F.greatest(requested_pages, F.lit(1)), F.lit(PAGE_CAP))
    return F.when(mode == F.lit(SAMPLE_MODE), F.lit(1)).otherwise(clamped).cast("bigint")


def is_sample_file(file_name: Column) -> Column:
    """True for the one-page file a sample run lands."""
    return file_name.rlike(_SAMPLE_FILE)


def page_of_file(file_name: Column, page_number: Column) -> Column:
    """Page a file holds: 1 for a sample file, else the number in its name, else the stored number."""
    from_name = F.regexp_extract(file_name, _PAGE_IN_NAME, 1)
    return (
        F.when(is_sample_file(file_name), F.lit(1))
        .otherwise(F.coalesce(F.nullif(from_name, F.lit("")).try_cast("bigint"), page_number))
        .cast("bigint")
    )


def parse_body(body: Column) -> Column:
    """The body as a variant, or null when it is not exactly one JSON value.

    The parser stops after the first complete value, so the body is parsed
    wrapped in brackets: text left over after the value then either breaks
    the array (``{...}}``, ``{...} junk``) or adds a second element
    (``{...},{...}``), and only a single-element array is accepted.  Text that
    closes the bracket by itself (``{...}] junk``) breaks the body as an
    object's member, so that must parse too.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit("\n]")))
    single = F.try_variant_get(wrapped, "$[0]", "variant").isNotNull() & F.try_variant_get(
        wrapped, "$[1]", "variant"
    ).isNull()
    member = F.try_parse_json(F.concat(F.lit('{"x":'), body, F.lit("\n}")))
    return F.when(single & member.isNotNull(), F.try_variant_get(wrapped, "$[0]", "variant"))


def accept_repeated_members(spark: SparkSession) -> None:
    """Let the session read JSON objects that repeat a member, which the JSON standard allows; the last one counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def application_list(parsed: Column) -> Column:
    """The page's ``Application`` array as variants, or null when absent or not an array."""
    return F.try_variant_get(parsed, "$.Application", "array<variant>")


def page_verdict(body: Column, parsed: Column, applications: Column) -> Column:
    """ok, invalid_json or no_application_list for a present page."""
    return (
        F.when(parsed.isNull(), F.lit(INVALID_JSON))
        .when(applications.isNull(), F.lit(NO_APPLICATION_LIST))
        .otherwise(F.lit(OK))
    )


def reported_total(parsed: Column, member: str) -> Column:
    """``TotalPages`` or ``TotalCount`` as the page reported it, null when absent."""
    return F.try_variant_get(parsed, f"$.{member}", "bigint")


def record_fields(element: Column) -> Column:
    """One Application element as a typed record struct; absent fields are null."""
    return F.try_variant_get(element, "$", RAW_RECORD.simpleString())
