"""Typed staging of raw record fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def cents(col: Column) -> Column:
    """A dollar amount rounded to cents.

    Spark reads a double through its shortest decimal text and rounds half
    away from zero, so 1.005 gives 1.01 as a person reading the feed expects.
    Sums over cents stay exact.
    """
    return col.cast(CENTS)


def strict_timestamp_ntz(col: Column, what: str = "DateLastUpdated") -> Column:
    """Zone-less timestamp from ISO text; a non-null value that is not a timestamp fails the job.

    The check does not depend on the session's ANSI setting.
    """
    ts = col.try_cast("timestamp_ntz")
    return F.when(
        col.isNotNull() & ts.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} is not a valid timestamp: "), col)),
    ).otherwise(ts)


def lenient_timestamp_ntz(col: Column) -> Column:
    """Zone-less timestamp from ISO text, null when the text is not one."""
    return col.try_cast("timestamp_ntz")
