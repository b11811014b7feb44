"""Calendar dates kept as text in the raw records.

Lodgement and determination dates mix several layouts.  A value counts as a
date only when, after trimming, it has one of the accepted shapes *and* names
a real calendar day (``31/02/2025`` does not).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dalens.functions.text import strip_ws

# Accepted layouts: label, shape of the trimmed text, and the datetime
# pattern that reads it.
DATE_FORMATS = (
    ("YYYY-MM-DD", r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    ("DD/MM/YYYY", r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy"),
    ("YYYY-MM-DDT00:00:00", r"^\d{4}-\d{2}-\d{2}T00:00:00$", "yyyy-MM-dd'T'HH:mm:ss"),
)


def _try_date(text: Column, pattern: str) -> Column:
    return F.to_date(F.try_to_timestamp(text, F.lit(pattern)))


def parse_calendar_date(col: Column) -> Column:
    """The calendar date a text value names, or null when it names none."""
    text = strip_ws(col)
    expr = None
    for _, shape, pattern in DATE_FORMATS:
        branch = F.when(text.rlike(shape), _try_date(text, pattern))
        expr = branch if expr is None else expr.when(text.rlike(shape), _try_date(text, pattern))
    return expr


def date_format_label(col: Column) -> Column:
    """Which accepted layout a value has: a layout label, 'null', 'blank' or 'unparseable'."""
    text = strip_ws(col)
    expr = F.when(col.isNull(), F.lit("null")).when(F.length(text) == 0, F.lit("blank"))
    for label, shape, pattern in DATE_FORMATS:
        expr = expr.when(text.rlike(shape) & _try_date(text, pattern).isNotNull(), F.lit(label))
    return expr.otherwise(F.lit("unparseable"))
