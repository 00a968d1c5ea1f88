"""Number rules shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Disposition codes that never count toward the code-based contact rate.
EXCLUDED_CODES = (6, 7, 8, 9, 10, 43)

# A clean integer cell: optional sign, then ASCII digits only (after trimming).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def code_counts(code: Column, excluded=EXCLUDED_CODES) -> Column:
    """1 when the disposition code is present and not excluded, else 0."""
    return F.when(code.isNotNull() & ~code.isin(list(excluded)), F.lit(1)).otherwise(F.lit(0))


def percent_half_up(numerator: Column, denominator: Column) -> Column:
    """Exact 100 * n / d rounded to an integer with halves going up; NULL when d is 0.

    Integer arithmetic avoids the double rounding error: floor((200n + d) / 2d)
    is the half-up rounding of 100n/d for n, d >= 0.
    """
    num = F.lit(200) * numerator.cast("long") + denominator.cast("long")
    den = F.lit(2) * denominator.cast("long")
    return F.when(denominator > 0, F.floor(num / den).cast("long"))


def percent_text(numerator: Column, denominator: Column) -> Column:
    """Whole percent followed by '%'; NULL when the denominator is 0."""
    return F.concat(percent_half_up(numerator, denominator).cast("string"), F.lit("%"))


def strict_integer(text: Column) -> Column:
    """The integer in a cell that passes the clean-integer rule, else NULL.

    The cell text is trimmed first; values outside the bigint range are NULL.
    """
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def passes_integer_rule(text: Column) -> Column:
    return F.coalesce(strict_integer(text).isNotNull(), F.lit(False))


def round_half_even(x: Column) -> Column:
    return F.bround(x, 0).cast("long")


def whole_sum(values: Column) -> Column:
    """Sum of whole numbers; NULL without any, or when it leaves the range of a bigint."""
    return F.sum(values.cast("decimal(38,0)")).try_cast("bigint")
