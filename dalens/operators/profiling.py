"""Profiles of a raw extract: grain, completeness, date layouts, value consistency, coverage.

These answer the first questions asked of a new extract before any model is
trusted: is there one row per application, how often are the fields the
measures depend on missing, do dates parse, do decisions precede lodgement,
and do status, type and category values agree with the documented code
lists.  Each profile is one aggregation pass over the raw table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dalens.functions.dates import date_format_label, parse_calendar_date
from dalens.functions.ordering import broadcast_if_small
from dalens.functions.text import is_blank, normal_form
from dalens.functions.staging import cents, lenient_timestamp_ntz
from dalens.operators.timelines import MANDATE_DATE

NUMBER = "PlanningPortalApplicationNumber"
ENUMERATED_FIELDS = ["ApplicationStatus", "ApplicationType", "DevelopmentType"]


def _one_row(parts: list[DataFrame]) -> DataFrame:
    """Combine one-row aggregates into one row (no join needed)."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out.agg(*[F.max(c).alias(c) for c in out.columns])


def profile_duplicates(raw: DataFrame) -> DataFrame:
    """Exact duplicate rows and repeated application numbers, in one row.

    Both distinct counts are hash aggregations with map-side combining, so a
    heavily repeated row or number is collapsed before the shuffle.
    """
    per_number = raw.groupBy(NUMBER).agg(F.count(F.lit(1)).alias("_n"))
    number = F.col(NUMBER)
    numbers = per_number.agg(
        F.sum("_n").alias("total_rows"),
        F.count_if(number.isNotNull()).alias("distinct_numbers"),
        F.count_if(number.isNotNull() & (F.col("_n") > 1)).alias("repeated_numbers"),
        F.coalesce(F.sum(F.when(number.isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0)).alias(
            "rows_with_repeated_number"
        ),
        F.coalesce(F.sum(F.when(number.isNull(), F.col("_n"))), F.lit(0)).alias("null_numbers"),
    )
    distinct_rows = raw.distinct().agg(F.count(F.lit(1)).alias("_distinct_rows"))
    row = _one_row([numbers, distinct_rows])
    return row.select(
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("_distinct_rows")).cast("bigint").alias("exact_duplicate_rows"),
        F.col("distinct_numbers").cast("bigint"),
        F.col("repeated_numbers").cast("bigint"),
        F.col("rows_with_repeated_number").cast("bigint"),
        F.col("null_numbers").cast("bigint"),
    )


def repeated_number_causes(raw: DataFrame) -> DataFrame:
    """Which columns differ between rows that share an application number, and for how many numbers.

    ``differing_columns`` names them in table order, joined by commas; it is empty where all
    rows of a number are copies.  Columns are compared by a 64-bit hash of their value written
    as JSON, which tells null, empty and nested nulls apart, so long values stay out of the
    shuffle and a number on very many rows is combined before it.
    """
    others = [c for c in raw.columns if c != NUMBER]
    written = [F.xxhash64(F.to_json(F.struct(F.col(c)), {"ignoreNullFields": "false"})).alias(c) for c in others]
    hashed = raw.where(F.col(NUMBER).isNotNull()).select(NUMBER, *written)
    numbers = hashed.groupBy(NUMBER).agg(F.count(F.lit(1)).alias("_rows"), *[(F.min(c) != F.max(c)).alias(c) for c in others]).where("_rows > 1")
    differing = F.concat_ws(",", *[F.when(F.col(c), F.lit(c)) for c in others])
    return numbers.groupBy(differing.alias("differing_columns")).agg(F.count(F.lit(1)).alias("numbers"), F.sum("_rows").alias("row_count"))


# Fields the measures and dimensions depend on, with how to read each.
NULL_RATE_FIELDS = [
    NUMBER,
    "Council.CouncilName",
    "ApplicationStatus",
    "ApplicationType",
    "DateLastUpdated",
    "LodgementDate",
    "DeterminationDate",
    "DevelopmentType",
]


def profile_null_rates(raw: DataFrame) -> DataFrame:
    """Per field: nulls, blanks and the share of rows missing it.

    Blank means empty after trimming white space (no-break space included);
    for the category list, an empty list is its blank.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(NULL_RATE_FIELDS):
        col = F.col(field)
        blank = (F.size(col) == 0) if field == "DevelopmentType" else is_blank(col)
        aggs += [F.count_if(col.isNull()).alias(f"_n{i}"), F.count_if(blank).alias(f"_b{i}")]
    row = raw.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(field).alias("field"),
                    F.col(f"_n{i}").cast("bigint").alias("nulls"),
                    F.col(f"_b{i}").cast("bigint").alias("blanks"),
                )
                for i, field in enumerate(NULL_RATE_FIELDS)
            ]
        )
    )
    out = row.select("_rows", stacked.alias("_f")).select("_rows", "_f.*")
    rate = F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise((F.col("nulls") + F.col("blanks")) / F.col("_rows"))
    return out.select("field", "nulls", "blanks", rate.cast("double").alias("rate"))


DATE_FIELDS = ["LodgementDate", "DeterminationDate"]


def profile_date_parsing(raw: DataFrame) -> DataFrame:
    """Values per date field and layout (or null, blank, unparseable)."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(f).alias("field"), date_format_label(F.col(f)).alias("format")) for f in DATE_FIELDS])
    )
    return raw.select(stacked.alias("_d")).groupBy("_d.field", "_d.format").agg(F.count(F.lit(1)).alias("values"))


def profile_date_ordering(raw: DataFrame) -> DataFrame:
    """Decisions before lodgement and records with only one of the two dates, in one row."""
    lodged = parse_calendar_date(F.col("LodgementDate"))
    decided = parse_calendar_date(F.col("DeterminationDate"))
    return raw.agg(
        F.count_if(lodged.isNotNull() & decided.isNotNull() & (decided < lodged)).alias("decided_before_lodged"),
        F.count_if(lodged.isNull() & decided.isNotNull()).alias("decision_without_lodgement"),
        F.count_if(lodged.isNotNull() & decided.isNull()).alias("lodgement_without_decision"),
        F.count_if(lodged.isNull() & decided.isNull()).alias("both_missing"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def enumerated_values(raw: DataFrame) -> DataFrame:
    """(field, raw_value) for every non-null status, type and category occurrence."""
    categories = raw.select(
        F.lit("DevelopmentType").alias("field"), F.explode("DevelopmentType.DevelopmentType").alias("raw_value")
    )
    scalars = raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("ApplicationStatus").alias("field"), F.col("ApplicationStatus").alias("raw_value")),
                F.struct(F.lit("ApplicationType").alias("field"), F.col("ApplicationType").alias("raw_value")),
            )
        ).alias("_v")
    ).select("_v.*")
    return scalars.unionByName(categories).where(F.col("raw_value").isNotNull())


def _code_lists(enumerations: DataFrame) -> DataFrame:
    """The documented code lists, checked to be small before they are broadcast."""
    codes = enumerations.select("field_name", "code_value", "maps_to").distinct()
    return broadcast_if_small(codes)


def profile_value_consistency(raw: DataFrame, enumerations: DataFrame) -> DataFrame:
    """Every distinct status, type and category value with its near-duplicates and code-list standing."""
    per_value = (
        enumerated_values(raw)
        .groupBy("field", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normal_form", normal_form(F.col("raw_value")))
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy("field", "normal_form"))
    codes = _code_lists(enumerations)
    documented = (
        codes.where(F.col("maps_to").isNull())
        .select(F.col("field_name").alias("field"), F.col("code_value").alias("raw_value"), F.lit(True).alias("documented"))
        .distinct()
    )
    synonyms = (
        codes.where(F.col("maps_to").isNotNull())
        .groupBy(F.col("field_name").alias("field"), normal_form(F.col("code_value")).alias("normal_form"))
        .agg(F.min("maps_to").alias("synonym_of"))
    )
    return (
        per_value.withColumn("variants", variants.cast("bigint"))
        .join(documented, ["field", "raw_value"], "left")
        .join(synonyms, ["field", "normal_form"], "left")
        .select(
            "field",
            "raw_value",
            F.col("rows").cast("bigint"),
            "normal_form",
            "variants",
            F.coalesce(F.col("documented"), F.lit(False)).alias("documented"),
            "synonym_of",
        )
    )


def profile_coverage(raw: DataFrame, cutoff: str = MANDATE_DATE) -> DataFrame:
    """Per council: records, lodgement and update ranges, and lodgements either side of the cut-off."""
    lodged = parse_calendar_date(F.col("LodgementDate"))
    updated = lenient_timestamp_ntz(F.col("DateLastUpdated"))
    cut = F.lit(cutoff).cast("date")
    return raw.groupBy(F.col("Council.CouncilName").alias("council_name")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min(lodged).alias("first_lodged"),
        F.max(lodged).alias("last_lodged"),
        F.min(updated).alias("first_updated"),
        F.max(updated).alias("last_updated"),
        F.count_if(lodged < cut).alias("lodged_before"),
        F.count_if(lodged >= cut).alias("lodged_after"),
    )


def category_fanout_profile(raw: DataFrame) -> DataFrame:
    """Records per category-list length (0 for a null or empty list), with null lists counted."""
    listed = F.when(F.col("DevelopmentType").isNull(), F.lit(0)).otherwise(F.size("DevelopmentType"))
    return raw.groupBy(listed.cast("int").alias("categories")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("DevelopmentType").isNull()).alias("null_lists"),
    )


def source_freshness(raw: DataFrame, as_of: datetime | None = None, max_age_hours: float = 24.0) -> DataFrame:
    """Age in hours of the newest update at ``as_of`` (default now, UTC), and whether it is fresh."""
    as_of = as_of or datetime.now(timezone.utc).replace(tzinfo=None)
    latest = raw.agg(F.max(lenient_timestamp_ntz(F.col("DateLastUpdated"))).alias("latest"))
    at = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", F.col("latest"), at)
    age = micros.cast("double") / 3.6e9
    return latest.select(
        "latest",
        age.alias("age_hours"),
        F.coalesce(age <= F.lit(max_age_hours), F.lit(False)).alias("fresh"),
    )


def check_relationships(children: dict[str, tuple[DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Child keys with no parent: (relationship, child_key, orphan_rows) per relationship.

    Each entry maps a relationship name to (child, child key column, parent,
    parent key column).  Child rows are counted per key before the anti-join,
    so a heavily repeated orphan key is one row by then.
    """
    out = None
    for name, (child, ckey, parent, pkey) in children.items():
        counts = child.where(F.col(ckey).isNotNull()).groupBy(F.col(ckey).alias("child_key")).agg(
            F.count(F.lit(1)).alias("orphan_rows")
        )
        parents = parent.where(F.col(pkey).isNotNull()).select(F.col(pkey).alias("child_key")).distinct()
        part = counts.join(parents, "child_key", "left_anti").select(
            F.lit(name).alias("relationship"), "child_key", "orphan_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out



def _measures(point: int, check: str, row: DataFrame, columns: list[str]) -> DataFrame:
    """Stack the named columns of a one-row frame into (point, check, measure, value) rows."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in columns])
    )
    return row.select(stacked.alias("_m")).select(
        F.lit(point).alias("point"), F.lit(check).alias("check"), "_m.measure", "_m.value"
    )


def first_extract_checklist(raw: DataFrame, enumerations: DataFrame) -> DataFrame:
    """The seven-point data-quality profile of a new extract as (point, check, measure, value) rows.

    1 grain and duplicates, 2 required-field null rates, 3 date parsing,
    4 date ordering, 5 category consistency, 6 status consistency, 7 scope
    and coverage against the July 2021 mandate.
    """
    parts = []
    dup = profile_duplicates(raw)
    parts.append(_measures(1, "grain", dup, dup.columns))
    rates = profile_null_rates(raw).select(
        F.lit(2).alias("point"), F.lit("null_rates").alias("check"),
        F.concat(F.col("field"), F.lit(" missing share")).alias("measure"), F.col("rate").alias("value"),
    )
    parts.append(rates)
    dates = profile_date_parsing(raw).select(
        F.lit(3).alias("point"), F.lit("date_parsing").alias("check"),
        F.concat_ws(" ", "field", "format").alias("measure"), F.col("values").cast("double").alias("value"),
    )
    parts.append(dates)
    order = profile_date_ordering(raw)
    parts.append(_measures(4, "date_ordering", order, order.columns))
    consistency = profile_value_consistency(raw, enumerations)
    for point, check, field in ((5, "category_consistency", "DevelopmentType"), (6, "status_consistency", "ApplicationStatus")):
        values = consistency.where(F.col("field") == F.lit(field)).agg(
            F.count(F.lit(1)).alias("distinct_values"),
            F.count_if(F.col("documented")).alias("documented_values"),
            F.count_if(~F.col("documented") & F.col("synonym_of").isNotNull()).alias("synonym_values"),
            F.count_if(~F.col("documented") & F.col("synonym_of").isNull()).alias("undocumented_values"),
            F.count_distinct(F.when(F.col("variants") > 1, F.col("normal_form"))).alias("near_duplicate_groups"),
            F.coalesce(F.sum(F.when(~F.col("documented"), F.col("rows"))), F.lit(0)).alias("rows_not_documented"),
        )
        parts.append(_measures(point, check, values, values.columns))
    coverage = profile_coverage(raw).agg(
        F.count(F.lit(1)).alias("councils"),
        F.min(F.unix_date("first_lodged")).alias("first_lodged_day"),
        F.max(F.unix_date("last_lodged")).alias("last_lodged_day"),
        F.sum("lodged_before").alias("lodged_before_mandate"),
        F.sum("lodged_after").alias("lodged_after_mandate"),
    )
    parts.append(_measures(7, "coverage", coverage, coverage.columns))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def cost_bands(raw: DataFrame, bounds: Sequence[int] = (0, 10_000, 100_000, 1_000_000, 10_000_000, 100_000_000)) -> DataFrame:
    """``development_type, cost_band, applications``: records per listed category and band of cost.

    A band is named by its lower bound in dollars, which belongs to it; null costs are ``missing``
    and those of zero or less ``non_positive``.  A record counts once for each distinct category it
    lists, and under null if it lists none.
    """
    cost = cents(F.col("CostOfDevelopment"))
    band = F.when(cost.isNull(), "missing").when(cost <= 0, "non_positive")
    for bound in sorted(bounds, reverse=True):
        band = band.when(cost >= bound, str(bound))
    listed = F.array_distinct(F.transform("DevelopmentType", lambda c: c["DevelopmentType"]))
    return raw.select(F.explode_outer(listed).alias("development_type"), band.alias("cost_band")).groupBy("development_type", "cost_band").agg(F.count(F.lit(1)).alias("applications"))


def storeys_profile(raw: DataFrame) -> DataFrame:
    """``application_type, number_of_storeys, applications, share`` per type and value, nulls included."""
    counts = raw.groupBy(F.col("ApplicationType").alias("application_type"), F.col("NumberOfStoreys").alias("number_of_storeys")).agg(F.count(F.lit(1)).alias("applications"))
    return counts.withColumn("share", F.col("applications") / F.sum("applications").over(Window.partitionBy("application_type")))
