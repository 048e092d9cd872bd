"""Materialising an intermediate result once, in the shared checkpoint folder.

When several passes need the same expensive intermediate (for example the
de-duplicated payments, which feed the quartiles, the median and the output),
Spark would recompute its shuffle for every pass whose column set differs.
``stage`` writes it once as Parquet under ``spark.checkpoint.dir`` and
returns a DataFrame reading it back, so later passes scan only the columns
they need and the lineage is cut (a lost executor re-reads files instead of
recomputing the shuffle).

Callers can release what they staged on the way (``mark`` before, ``release``
after), except what their result still reads: only folders staged by this
thread since the mark are removed.  Values shared with all tasks (``share``) go
with them.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from churnlens.session import run_folder

# Folders staged by each calling thread, so concurrent jobs in one process
# never release each other's intermediates.
_local = threading.local()

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _staged() -> list[tuple[str | None, DataFrame | Broadcast]]:
    if not hasattr(_local, "folders"):
        _local.folders = []
    return _local.folders


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Gives a session setting another value for what runs inside."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shuffles_freed(spark: SparkSession) -> AbstractContextManager[None]:
    """Has Spark delete the shuffle files of queries made and run inside as
    soon as each ends.  By default they stay until the driver collects
    garbage, so a job of many steps fills the disks."""
    return setting(spark, _FREE_SHUFFLES, "true")


def stage(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = run_folder(spark, f"staged/{name}")
    with shuffles_freed(spark):
        df.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    _staged().append((path, stored))
    return stored


def share(spark: SparkSession, value: object) -> Broadcast:
    """Sends a value to each executor once, however many steps use it."""
    sent = spark.sparkContext.broadcast(value)
    _staged().append((None, sent))
    return sent


def mark() -> int:
    """A position in the list of folders staged by the calling thread."""
    return len(_staged())


def release(spark: SparkSession, since: int, *keep: DataFrame) -> None:
    """Remove the folders the calling thread staged after ``since``, except
    those of the DataFrames in ``keep``; call only once nothing reads them any
    more."""
    staged = _staged()
    folders = staged[since:]
    del staged[since:]
    for folder in folders:
        path, stored = folder
        if any(stored is k for k in keep):
            staged.append(folder)
            continue
        if path is None:
            stored.destroy()
            continue
        jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)
