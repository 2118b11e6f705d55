"""Idempotent per-batch writes and state settings shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersift.schema import RAW_SCHEMA

BATCH = "batch_id"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def row_digest(columns: Sequence[str]) -> Column:
    """16 bytes that stand for a raw row's values in ``columns`` as a stream's state; null equals null."""
    # Adding 0.0 makes a negative zero equal to zero, as it is when whole rows are compared.
    values = [F.col(c) + F.lit(0.0) if RAW_SCHEMA[c].dataType == T.DoubleType() else F.col(c) for c in columns]
    named = F.struct(*[v.alias(c) for v, c in zip(values, columns, strict=True)])
    return F.unhex(F.md5(F.to_json(named, {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"})))


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``folder/batch_id=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH}={int(batch_id)}")


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All batches written to ``folder`` (empty with ``schema`` before the first batch)."""
    try:
        return spark.read.schema(schema).parquet(folder).drop(BATCH)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def add_counts(new: DataFrame, folder: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """Add one micro-batch's ``_rows`` per key to the running totals, and return these.

    Totals are kept for the last two batches, in turns: a batch that is run again starts from the
    totals before it, and a long stream reads and writes one summary per batch, not one for every
    batch so far.
    """
    spark = new.sparkSession
    if batch_id:
        new = spark.read.schema(schema).parquet(f"{folder}/{(batch_id - 1) % 2}").unionByName(new)
    totals = new.groupBy(*[c for c in schema.names if c != "_rows"]).agg(F.sum("_rows").alias("_rows"))
    path = f"{folder}/{batch_id % 2}"
    totals.write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB instead of the executors' heap."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)
