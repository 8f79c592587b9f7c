"""Strict parsing of text fields into survey types, and percentage arithmetic.

Spark's casts are lenient (they trim spaces and accept ``Infinity``), so each
parser first checks the exact shape of the text and only then casts.  Anything
else becomes NULL; the row itself is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text patterns; \z (not $) so a trailing line break never matches.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
ID_PATTERN = r"^[0-9]{1,26}\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def parse_int(text: Column) -> Column:
    """Optional sign and digits that fit a 32-bit int, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_id(text: Column) -> Column:
    """At most 26 digits as ``decimal(26,0)``, else NULL."""
    return F.when(text.rlike(ID_PATTERN), text.try_cast("decimal(26,0)"))


def parse_double(text: Column) -> Column:
    """A decimal number written with '.', optional exponent, else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double"))


def truncated_percent(part: str, whole: str) -> Column:
    """Percentage of two count columns truncated (not rounded) to two decimals.

    Integer division keeps the truncation exact; NULL when ``whole`` is 0.
    """
    return F.expr(f"({part} * 10000) div nullif({whole}, 0)").cast("double") / 100


def format_percent(pct: Column, decimals: int = 3) -> Column:
    """``pct`` rounded half up and written with ``decimals`` places and a '%' sign; NULL stays NULL."""
    return F.when(pct.isNotNull(), F.format_string(f"%.{decimals}f%%", F.round(pct, decimals)))


def weight_sum(values: Column) -> Column:
    """Sum of survey weights of any size.

    Usual weights carry a few decimals and are summed exactly, so the figure
    doesn't depend on how rows are split into tasks.  If a weight has no exact
    form with nine decimals, all are summed as doubles.
    """
    exact = values.try_cast("decimal(28,9)")
    exact = F.when(exact.cast("double") == values, exact)
    return F.when(F.count(exact) == F.count(values), F.sum(exact).cast("double")).otherwise(F.sum(values.cast("double")))
