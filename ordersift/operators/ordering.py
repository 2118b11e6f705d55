"""Total orders, exact positions and repeatable previews.

``with_positions`` numbers rows 1..n under a total order without a single-partition
window: rows are range-partitioned on the sort keys and sorted within partitions,
each row takes its index inside its partition, the result is checkpointed so that
the layout is fixed, and each partition's offset is the number of rows in the
partitions before it.  Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.operators.dealing import parts_for
from ordersift.session import checkpoint_root

POSITION = "position"


def sort_key(column: str, ascending: bool = True, nulls_first: bool | None = None) -> Column:
    """A sort expression with explicit null placement (default: nulls first ascending, last descending)."""
    c = F.col(column)
    if nulls_first is None:
        nulls_first = ascending
    if ascending:
        return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
    return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()


def total_order(df: DataFrame, keys: Sequence[Column], tie_columns: Sequence[str] | None = None) -> list[Column]:
    """``keys`` followed by the remaining columns ascending, nulls first, so ties are broken."""
    rest = tie_columns if tie_columns is not None else df.columns
    return list(keys) + [F.col(c).asc_nulls_first() for c in rest]


def with_positions(
    df: DataFrame, order: Sequence[Column], name: str = POSITION, partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the exact 1-based position of each row under ``order``."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint()
    )
    counts = {r["_part"]: r["_n"] for r in ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()}
    offsets, running = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    if not offsets:
        return ranged.drop("_part", "_local").withColumn(name, F.lit(None).cast("bigint"))
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_part") + 1)
    return ranged.withColumn(name, offset + F.col("_local") + 1).drop("_part", "_local")


def sort_rows(
    df: DataFrame,
    keys: Sequence[tuple[str, bool, bool | None]] = (("revenue", False, False),),
    tie_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Rows in a total order with their 1-based ``position``.

    ``keys`` are (column, ascending, nulls_first) triples; ties are broken by the other
    columns (``tie_columns``, default all columns) ascending with nulls first.  The
    partitions are already in order, so the rows aren't sorted again by position.
    """
    order = total_order(df, [sort_key(c, a, nf) for c, a, nf in keys], tie_columns)
    return with_positions(df, order, partitions=parts_for(df))


def preview_rows(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows under a repeatable order (given columns, then all columns, nulls first)."""
    first = list(order_by or [])
    rest = [c for c in df.columns if c not in first]
    order = [F.col(c).asc_nulls_first() for c in first + rest]
    return df.orderBy(*order).limit(n)
