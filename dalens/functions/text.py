"""Text cleaning expressions.

Raw council, status, type and category text arrives with stray case,
leading/trailing or doubled spaces and no-break spaces.  These helpers give
the two cleaned forms the operators use: a display form (trimmed, inner
white space collapsed) and a comparison form (the display form, lower-cased).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as a Java regex class: ASCII white space, every Unicode space
# separator (no-break space included), the next-line control and the
# information separators that Python also treats as white space, and the
# byte-order mark.
WHITE_SPACE = r"[\s\p{Z}\u0085\u001c-\u001f\uFEFF]"


def strip_ws(col: Column) -> Column:
    """Trim white space, no-break space included, from both ends."""
    return F.regexp_replace(col, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def collapse_ws(col: Column) -> Column:
    """Trim, then collapse every inner run of white space to one space."""
    return F.regexp_replace(strip_ws(col), rf"{WHITE_SPACE}+", " ")


def normal_form(col: Column) -> Column:
    """Comparison form: trimmed, inner white space collapsed, case-folded."""
    return F.lower(collapse_ws(col))


def is_blank(col: Column) -> Column:
    """True for a non-null string that is empty after trimming white space."""
    return col.isNotNull() & (F.length(strip_ws(col)) == 0)
