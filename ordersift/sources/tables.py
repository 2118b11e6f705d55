"""Reading the order tables of a data folder, and publishing tables for SQL."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ordersift.schema import RAW_COLUMNS
from ordersift.session import remove_folder

# Folders of published tables that this process wrote, oldest first, by application id and name.
_VERSIONS: dict[tuple[str, str], list[str]] = {}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order export: 11 order columns plus ``exported_at``."""
    return read_table(spark, data_dir, "order_export").select(*RAW_COLUMNS)


def publish_table(
    df: DataFrame,
    name: str,
    location: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as the SQL table ``name`` stored under ``location``, replacing any earlier one.

    The rows go to a new folder, and the name moves to them only once all are written, so a
    failed write leaves the earlier table as it was.  The version before the new one stays for
    queries that still read it; versions before that are deleted if this process wrote them.
    Those of earlier processes are left to whoever runs them.

    The table is partitioned by ``partition_by`` so that queries filtering on those
    columns read only the matching folders.  Returns the table read back by name.
    """
    version = f"version_{uuid.uuid4().hex[:12]}"
    folder = f"{location}/{version}"
    writer = df.write.mode("overwrite").format("parquet").option("path", folder)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    spark = df.sparkSession
    writer.saveAsTable(f"{name}_{version}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {name}_{version} RENAME TO {name}")
    own = _VERSIONS.setdefault((spark.sparkContext.applicationId, name), [])
    own.append(folder)
    while len(own) > 2:
        remove_folder(spark, own.pop(0))
    return spark.table(name)


def query_table(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run SQL text (CTEs and aliases allowed) with DataFrames bound to table names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
