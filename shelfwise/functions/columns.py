"""Small Column expressions. All are native Spark expressions (no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
NEG_INF = float("-inf")

# Any Unicode white space at either end (tabs, no-break spaces, ...).
_EDGE_WS = r"(?U)^\s+|\s+\z"
# Plain text without white space at its ends, which most ids are; this is much quicker to tell.
_TRIMMED = r"^[!-~]([ -~]*[!-~])?\z"
# A business day is written exactly as four-digit year, month and day.
_DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col) -> Column:
    """Remove leading and trailing white space; case is kept, NULL stays NULL."""
    text = _c(col)
    return F.when(text.rlike(_TRIMMED), text).otherwise(F.regexp_replace(text, _EDGE_WS, ""))


def parse_day(col) -> Column:
    """Text ``yyyy-MM-dd`` (white space around allowed) to DATE.

    Anything else -- other layouts, impossible days such as 2023-02-30,
    empty text or NULL -- becomes NULL instead of failing the job.
    """
    text = _c(col)
    bare = F.regexp_replace(text, _EDGE_WS, "")
    return F.when(text.rlike(_DAY_SHAPE), text.try_cast("date")) \
        .when(bare.rlike(_DAY_SHAPE), bare.try_cast("date"))


def is_valid_day(col) -> Column:
    return parse_day(col).isNotNull()


def half_even(col, digits: int = 0) -> Column:
    """Round to ``digits`` places the way NumPy does: rint(x * 10^d) / 10^d.

    Ties go to the even neighbour (0.625 -> 0.62). Spark's ``round`` rounds
    ties away from zero, which is not what the reports promise.
    """
    scale = 10.0 ** digits
    x = _c(col).cast("double")
    if digits == 0:
        return F.rint(x)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def finite(col) -> Column:
    """True for a non-NULL value that is neither infinite nor NaN."""
    x = _c(col)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))
