"""Rounding and ratios.

Reported means and percentages are rounded to two decimals, half away from
zero, after first rounding to eight: going through ``DECIMAL(28,8)`` removes
the binary noise of a double (0.12499999999 becomes 0.125) so that exact ties
round the way a decimal database rounds them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision used to strip floating-point noise before the final rounding.
NOISE_DECIMAL = "decimal(28,8)"


def _rounded_decimal(col: Column, scale: int) -> Column:
    return F.round(col.cast(NOISE_DECIMAL), scale)


def round2(col: Column) -> Column:
    """``col`` rounded to two decimals half away from zero, as a double."""
    return _rounded_decimal(col, 2).cast("double")


def percent_text(col: Column) -> Column:
    """``col`` printed with exactly two decimals and a trailing ``%``.

    A null value prints as a bare ``%``.
    """
    return F.concat(F.coalesce(_rounded_decimal(col, 2).cast("string"), F.lit("")), F.lit("%"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, null when either is null or the denominator is 0."""
    return F.try_divide(numerator, denominator)
