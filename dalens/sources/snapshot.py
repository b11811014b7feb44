"""Dashboard snapshot files: two ordered mart CSVs and a one-row metadata CSV.

The dialect: header row, comma separator, fields holding a comma, quote or
line break quoted with doubled quotes, nulls as empty fields, no trimming.
Money and averages are written as plain decimals (never ``1.5E7``) and
zone-less timestamps as ``YYYY-MM-DD HH:MM:SS[.fff]``.  Each CSV is one file
in its own folder; the rows are range-sorted by Spark and then concatenated
in partition order into that file, so only the final write is single-task,
and it writes an aggregate, not raw records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dalens.functions.ordering import with_row_order
from dalens.operators.marts import MART_MEASURES
from dalens.schemas import CATEGORY_MART_KEYS, COUNCIL_MART_KEYS

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def plain_decimal(col: Column) -> Column:
    """A double as plain decimal text: the shortest digits that read back as the same double."""
    text = col.cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", "")
    return F.when(col == 0, F.lit("0")).when(col.isNotNull(), trimmed)


def timestamp_text(col: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, with three more digits when there is a fraction."""
    whole = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return F.when(F.date_format(col, "SSS") == "000", whole).otherwise(F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSS"))


def _mart_text(mart: DataFrame, keys: list[str]) -> DataFrame:
    return mart.select(
        *keys,
        F.col("application_count").cast("string").alias("application_count"),
        plain_decimal(F.col("total_development_cost")).alias("total_development_cost"),
        plain_decimal(F.col("average_development_cost")).alias("average_development_cost"),
        timestamp_text(F.col("latest_source_updated_at")).alias("latest_source_updated_at"),
    )


def write_ordered_csv(df: DataFrame, order: list[Column], path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as one CSV file under ``path``, rows in ``order``.

    ``mode`` is Spark's save mode; versioned snapshots pass ``errorifexists``
    since each version folder is new.
    """
    df.repartition(1).sortWithinPartitions(*order).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def write_council_csv(mart: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Council mart, ordered by council, status and type ascending, nulls last."""
    write_ordered_csv(_mart_text(mart, COUNCIL_MART_KEYS), [F.asc_nulls_last(k) for k in COUNCIL_MART_KEYS], path, mode)


def write_category_csv(mart: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Category mart, ordered by council, category and status ascending, nulls last."""
    write_ordered_csv(_mart_text(mart, CATEGORY_MART_KEYS), [F.asc_nulls_last(k) for k in CATEGORY_MART_KEYS], path, mode)


def write_metadata_csv(metadata: DataFrame, path: str, mode: str = "overwrite") -> None:
    """The one-row snapshot metadata."""
    text = metadata.select(
        "export_generated_at",
        "snapshot_record_limit",
        "application_last_updated_from",
        "total_applications",
        "distinct_councils",
        timestamp_text(F.col("date_last_updated_min")).alias("date_last_updated_min"),
        timestamp_text(F.col("date_last_updated_max")).alias("date_last_updated_max"),
    )
    text.coalesce(1).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def _mart_schema(keys: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(k, T.StringType()) for k in keys]
        + [
            T.StructField("application_count", T.LongType()),
            T.StructField("total_development_cost", T.DoubleType()),
            T.StructField("average_development_cost", T.DoubleType()),
            T.StructField("latest_source_updated_at", T.TimestampNTZType()),
        ]
    )


METADATA_SCHEMA = T.StructType(
    [
        T.StructField("export_generated_at", T.TimestampType()),
        T.StructField("snapshot_record_limit", T.LongType()),
        T.StructField("application_last_updated_from", T.StringType()),
        T.StructField("total_applications", T.LongType()),
        T.StructField("distinct_councils", T.LongType()),
        T.StructField("date_last_updated_min", T.TimestampNTZType()),
        T.StructField("date_last_updated_max", T.TimestampNTZType()),
    ]
)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def read_mart_csv(spark: SparkSession, path: str, keys: list[str], with_order: bool = False) -> DataFrame:
    """A mart CSV as a typed table; ``with_order`` adds each row's 1-based position in the file."""
    df = read_csv(spark, path, _mart_schema(keys))
    if not with_order:
        return df
    positioned = df.withColumn("_pos", F.monotonically_increasing_id())
    return with_row_order(positioned, [F.asc("_pos")]).drop("_pos").select(*keys, *MART_MEASURES, "row_order")


def read_metadata_csv(spark: SparkSession, path: str) -> DataFrame:
    """The metadata CSV; only its first row is kept."""
    return read_csv(spark, path, METADATA_SCHEMA).limit(1)
