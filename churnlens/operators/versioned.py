"""Stored tables that are replaced in one step.

A table has two folders that take turns.  A write fills the one that is not in use
and then leaves a marker there; readers take the folder with the newest marker.  So
a reader never sees half a table, a write that fails changes nothing, and whoever
still reads the version before is undisturbed until the write after the next one
reuses its folder.  One job at a time may write a table.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnlens.operators.staging import setting
from churnlens.sources.files import hadoop_fs

# Begins with an underscore, so Spark takes it for no data file.
MARKER = "_version="
# Files that a task writes at once; rows of further partitions are sorted.
OPEN_FILES = "50"


class Version(NamedTuple):
    number: int
    made_from: str
    path: str


class VersionedTable:
    """A stored table with a declared schema, partitioned by ``partition_by``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_by: tuple[str, ...] = ()):
        self.spark, self.path, self.schema, self.partition_by = spark, path, schema, partition_by

    def newest(self, before: int | None = None) -> Version | None:
        """The newest complete version, or the newest of those numbered below ``before``."""
        pattern, fs = hadoop_fs(self.spark, f"{self.path}/*/{MARKER}*")
        found = []
        for status in fs.globStatus(pattern) or ():
            number, _, made_from = status.getPath().getName().removeprefix(MARKER).partition("=")
            found.append(Version(int(number), made_from, status.getPath().getParent().toString()))
        return max((v for v in found if before is None or v.number < before), default=None)

    def write(self, df: DataFrame, number: int | None = None, made_from: str = "") -> DataFrame:
        """Stores ``df`` as the next version, or as version ``number``, and returns it.

        A job that may be repeated gives the number: its input then comes from the
        version before it, and the repetition replaces what the first try left."""
        last = self.newest(number)
        folder = f"{self.path}/{'b' if last and last.path.endswith('/a') else 'a'}"
        if self.partition_by:
            # As many files as the rows of a partition need, however many tasks there are.
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        # A task keeps a file open for each of its few partitions; otherwise it would sort all its rows first.
        with setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES):
            (writer.partitionBy(*self.partition_by) if self.partition_by else writer).parquet(folder)
        number = number if number is not None else last.number + 1 if last else 0
        marker, fs = hadoop_fs(self.spark, f"{folder}/{MARKER}{number}={made_from}")
        fs.create(marker).close()
        return self._rows(folder)

    def clear_older(self) -> None:
        """Leaves only the newest version: the other folder then holds no rows."""
        other = "b" if self.newest().path.endswith("/a") else "a"
        none = self.spark.createDataFrame([], self.schema)
        none.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{self.path}/{other}")

    def _rows(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)

    def read(self, before: int | None = None, made_from: str | None = None) -> DataFrame | None:
        """The newest version (below ``before``); None if there is none, or none made from that input."""
        version = self.newest(before)
        if version is None or made_from not in (None, version.made_from):
            return None
        return self._rows(version.path)

    def publish(self, name: str, columns: list[str]) -> None:
        """Lets SQL read these columns of the newest version as ``name``.

        The name is a view on a table entry of the version's folder.  Replacing the
        view is one step, so a query sees the old version or the new one."""
        path = self.newest().path
        entry = f"{name}_{hashlib.sha1(path.encode()).hexdigest()[:12]}"
        stored = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
        parts = f"PARTITIONED BY ({', '.join(self.partition_by)})" if self.partition_by else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {entry}")
        self.spark.sql(f"CREATE TABLE {entry} ({stored}) USING parquet {parts} LOCATION '{path}'")
        if self.partition_by:
            self.spark.sql(f"MSCK REPAIR TABLE {entry}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} FROM {entry}")
