"""Insert-only keyed store: keep the first-arrived row of each key across
batches, safely under retries and restarts.

The store is a Parquet dataset partitioned by a batch column.  Loading batch
``b`` (1) reduces the batch to its first row per key, (2) drops keys already
stored by *earlier* batches (an anti join that reads only the key column of
the store), and (3) writes the remaining rows into partition ``b`` with
dynamic partition overwrite.  Re-running batch ``b`` therefore replaces its
own partition rather than appending, and never sees its own earlier output
as "already stored": a retried or replayed batch changes nothing.

Batches must be loaded in arrival order; within a batch the lowest order
value wins.  A later copy never replaces a stored row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.cleaning import dedup_keep_first
from churnlens.sources.files import read_stored


def insert_new_keys(batch: DataFrame, path: str, batch_col: str, batch_value: int | str,
                    keys: list[str], order_by: list[Column | str],
                    committed: list | None = None) -> DataFrame:
    """Store the first row per key of ``batch`` whose key is not yet stored by
    an earlier batch, as partition ``batch_col=batch_value``.

    Earlier batches are those with a smaller batch value, or, when
    ``committed`` (a list of batch values) is given, exactly those batches
    (a partition filter, so other batches' files are not read).  Returns the rows
    written for this batch, read back from the store so later steps do not
    recompute the batch's lineage."""
    first = dedup_keep_first(batch, keys, order_by)
    partitioned = first.withColumn(batch_col, F.lit(batch_value))
    stored = read_stored(batch.sparkSession, path, partitioned.schema)
    if committed is None:
        earlier = stored.where(F.col(batch_col) < F.lit(batch_value))
    else:
        earlier = stored.where(F.col(batch_col).isin(committed))
    new = first.join(earlier.select(*keys), keys, "left_anti").select(*first.columns)
    return write_batch_partition(new, path, batch_col, batch_value).where(F.col(batch_col) == F.lit(batch_value)).drop(batch_col)


def write_batch_partition(df: DataFrame, path: str, batch_col: str, batch_value: int | str) -> DataFrame:
    """Replace one batch's partition of a partial-results dataset; returns the
    rows of this batch and of those with a smaller value."""
    partitioned = df.withColumn(batch_col, F.lit(batch_value))
    (partitioned.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(batch_col).parquet(path))
    return read_stored(df.sparkSession, path, partitioned.schema).where(F.col(batch_col) <= F.lit(batch_value))
