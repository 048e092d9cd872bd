"""Incremental loading of arriving payments into a stored first-copy table
keyed by transaction_id.

Payments are loaded in batches, cut by arrival number.  A batch inserts only keys
not yet stored by a committed batch and is then recorded in a commit log, together
with the last arrival number it covers.  A stop at any point is safe: the output of
an uncommitted batch is replaced when it is loaded again, and the next run goes on
behind the last committed number, so no key is lost or stored twice.  Batches are
loaded in arrival order, so the stored row of every key is its first-arrived copy
and later copies never replace it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators.keyed_store import insert_new_keys
from churnlens.schemas import TRANSACTIONS_RAW
from churnlens.sources.files import read_stored


class FirstCopyTable:
    """A stored first-copy payment table with its commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.rows_path = f"{path}/rows"
        self.commits_path = f"{path}/commits"

    def committed(self) -> list[int]:
        """The last arrival number of each committed batch (one small row per batch)."""
        log = read_stored(self.spark, self.commits_path, "last_seq long")
        return sorted({r.last_seq for r in log.collect()})

    def load(self, batch: DataFrame, last_seq: int) -> bool:
        """Load the payments up to an arrival number that follow the last
        committed batch; returns False when they are committed already.

        Only stored rows of committed batches are compared with (a partition
        filter on the batch)."""
        done = self.committed()
        if done and last_seq <= done[-1]:
            return False
        insert_new_keys(batch, self.rows_path, "last_seq", last_seq, ["transaction_id"], ["ingest_seq"], committed=done)
        self.spark.range(1).select(F.lit(last_seq).cast("long").alias("last_seq"), F.current_timestamp().alias("committed_at")
                                   ).write.mode("append").parquet(self.commits_path)
        return True

    def table(self) -> DataFrame:
        """The stored first copies of committed batches, raw columns verbatim."""
        rows = read_stored(self.spark, self.rows_path, T.StructType([*TRANSACTIONS_RAW, T.StructField("last_seq", T.LongType())]))
        return rows.where(F.col("last_seq").isin(self.committed())).select(*TRANSACTIONS_RAW.names)


def arrival_batches(transactions: DataFrame, period: str = "quarter", after: int | None = None) -> list[tuple[int, DataFrame]]:
    """Payments that arrived behind number ``after``, cut where an arrival period
    ends: (last arrival number, rows) in order.  Only one number per period
    reaches the driver."""
    new = transactions if after is None else transactions.where(F.col("ingest_seq") > after)
    ends = new.groupBy(F.date_trunc(period, "ingested_at").alias("period")).agg(F.max("ingest_seq").alias("last")).collect()
    out = []
    for last in sorted({r.last for r in ends}):
        since = out[-1][0] if out else after
        rows = transactions.where(F.col("ingest_seq") <= last)
        out.append((last, rows if since is None else rows.where(F.col("ingest_seq") > since)))
    return out


def load_incrementally(spark: SparkSession, transactions: DataFrame, path: str,
                       period: str = "quarter") -> DataFrame:
    """Load the payments that arrived since the last run, batch by batch, into the
    table at ``path`` and return the table."""
    table = FirstCopyTable(spark, path)
    done = table.committed()
    for last_seq, batch in arrival_batches(transactions, period, done[-1] if done else None):
        table.load(batch, last_seq)
    return table.table()
