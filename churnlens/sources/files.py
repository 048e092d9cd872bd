"""What lies in storage: fingerprints of input files, and a handle on Hadoop's
FileSystem API (local disk, HDFS or object stores alike)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hadoop_fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def input_fingerprint(spark: SparkSession, paths: list[str], *extra: object) -> str:
    """Hash of the files under ``paths`` (name, size, modification time).

    Spark lists the files and adds up a hash of each, without opening them; one
    row comes back, however many files there are."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    found = files.agg(F.count(F.lit(1)), F.sum(each)).first()
    return hashlib.sha1("\n".join(map(str, (*extra, *found))).encode()).hexdigest()[:20]


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Rows stored as Parquet at ``path``; none if nothing has been written yet.

    The schema is declared because a partitioned table without rows has no file
    that tells it."""
    jpath, fs = hadoop_fs(spark, path)
    none = spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*none.columns) if fs.exists(jpath) else none
