"""Dealing rows out to tasks so that none gets more of them when a table grows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame

# A task that sorts or groups this many whole orders takes a few hundred megabytes.
ROWS_PER_PART = 250_000


def _usual(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def parts_for(df: DataFrame) -> int:
    """The session's shuffle partitions, or more if these would take over ``ROWS_PER_PART`` rows each; counts the rows."""
    return max(_usual(df), math.ceil(df.count() / ROWS_PER_PART))


def deal_out(df: DataFrame, *columns: str) -> DataFrame:
    """Rows with equal ``columns`` together, in the session's shuffle partitions or, for a large table, more of them."""
    parts = parts_for(df)
    # Without a number, Spark may join small partitions.
    return df.repartition(parts, *columns) if parts > _usual(df) else df.repartition(*columns)


def sort_out(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df.orderBy(*order)``, for a large table in more than the session's shuffle partitions."""
    parts = parts_for(df)
    return df.repartitionByRange(parts, *order).sortWithinPartitions(*order) if parts > _usual(df) else df.orderBy(*order)
