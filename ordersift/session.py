"""Where jobs keep intermediate and output files.

Lineage is cut and job outputs are written under the shared folder named by the
session's checkpoint directory (``spark.checkpoint.dir``), so every executor can
reach them.  A session that runs on one machine may leave it unset; then a fresh
temporary folder is taken.  On a cluster a missing setting is an error, because
executors cannot read each other's local folders.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Folders written by ``staged`` in this process, by application id.
_STAGED: dict[str, list[str]] = {}
# Results of ``shared`` in this process, by application id, name and input files.
_SHARED: dict[str, dict[tuple, DataFrame]] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; a temporary one is set only for a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="ordersift-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder path, unique to this call, under the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/ordersift/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; a failing file system raises instead of answering."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return a reader of it.

    Cuts the lineage like a checkpoint, computes the rows once, and stays columnar:
    later readers prune columns and push filters into the scan.  ``remove_staged``
    deletes the folders when their readers are done.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    _STAGED.setdefault(spark.sparkContext.applicationId, []).append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def files_stamp(spark: SparkSession, path: str) -> tuple:
    """What tells the files under ``path`` from any others: their names, lengths and times of change."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum("length"), F.sum(each)).first())


def shared(spark: SparkSession, name: str, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """``make()``, or what it returned for the same unchanged files earlier in this session.

    For results that rest on staged tables and that several reports start from.  They are
    forgotten when ``remove_staged`` deletes those tables.
    """
    found = _SHARED.setdefault(spark.sparkContext.applicationId, {})
    key = (name, path, *files_stamp(spark, path))
    if key not in found or found[key].sparkSession is not spark:
        found[key] = make()
    return found[key]


def remove_staged(spark: SparkSession) -> int:
    """Delete every folder that ``staged`` wrote in this application; returns their number.

    Call it once results that read them have been written or collected.
    """
    _SHARED.pop(spark.sparkContext.applicationId, None)
    paths = _STAGED.pop(spark.sparkContext.applicationId, [])
    for path in paths:
        remove_folder(spark, path)
    return len(paths)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder.  Only for folders that this process has written itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
