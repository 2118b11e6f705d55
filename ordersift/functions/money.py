"""Exact money arithmetic.

Revenue is a double.  A double sum depends on the order rows arrive in, so it changes
with partitioning.  Summing as a decimal makes totals exact and repeatable; a total is
turned back into a double only for output, after rounding where a report asks for it.
Six decimals hold every revenue value exactly: prices have two decimals, medians of two
prices three, and quantities are whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,6)"


def as_money(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY_TYPE)


def exact_sum(col: Column | str) -> Column:
    """Exact decimal sum of a double money column; null when every value is null."""
    return F.sum(as_money(col))


def to_double(col: Column) -> Column:
    return col.cast("double")


def rounded(col: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(col, scale).cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when the denominator is null or 0."""
    d = denominator.cast("double")
    return F.when(d != 0, numerator.cast("double") / d)


def percent_change(base: Column, current: Column) -> Column:
    """100 x (current - base) / base; null when base is 0 or either side is null."""
    b = base.cast("double")
    return F.when(b != 0, F.lit(100.0) * (current.cast("double") - b) / b)
