"""Telling rows apart that are equal in every column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersift.operators.joins import join_lookup
from ordersift.session import staged

ROW_KEY = "_row_key"


def with_row_key(df: DataFrame) -> DataFrame:
    """Add ``_row_key``, a 64-bit hash of the row's values and of its number among equal rows.

    Equal rows are numbered 0, 1, 2 and so on.  Which of them gets which number makes no
    difference, so the table with its keys doesn't depend on how the rows are partitioned.

    Only rows that have an equal are shuffled.  They are numbered within the partition they were
    read in, and each partition then starts where the ones before it end, so even a row that makes
    up a third of the table is spread over many tasks.
    """
    hashed = df.withColumn(ROW_KEY, F.xxhash64(*[F.col(c) for c in df.columns]))
    counts = hashed.groupBy(ROW_KEY).agg(F.count(F.lit(1)).alias("_count")).where("_count > 1")
    marked = join_lookup(hashed, staged(counts, "repeated-rows"), ROW_KEY)
    repeated = staged(marked.where("_count is not null").withColumn("_part", F.spark_partition_id()), "equal-rows")

    parts = repeated.groupBy(ROW_KEY, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(ROW_KEY).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(ROW_KEY, "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(ROW_KEY, "_part").orderBy(F.lit(0))) - 1
    numbered = repeated.withColumn("_place", place).join(starts, [ROW_KEY, "_part"])
    key = F.xxhash64(ROW_KEY, F.col("_start") + F.col("_place"))
    single = marked.where("_count is null").select(*df.columns, ROW_KEY)
    return single.unionByName(numbered.select(*df.columns, key.alias(ROW_KEY)))
