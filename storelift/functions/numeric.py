"""Numeric helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as an exact decimal so that the order in which partitions
# are combined can never move a rounded result.
MONEY = "decimal(18,2)"


def money(col: Column | str) -> Column:
    """Sales value as an exact two-decimal number; null counts as 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast(MONEY), F.lit(0).cast(MONEY))


def zero_if_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0.0))


def round_half_even(col: Column, digits: int = 0) -> Column:
    """Round a double to ``digits`` decimals as rint(x * 10^d) / 10^d (ties to even)."""
    if digits == 0:
        return F.rint(col)
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def percent_change(value: Column, base: Column) -> Column:
    """100 * (value - base) / base, null when base is 0 or null."""
    return F.try_divide(F.lit(100.0) * (value - base), base)
