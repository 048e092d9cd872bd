"""Global ranking without a single-partition window.

A window ordered over a whole table with no partition key runs in one
task.  ``global_row_number`` instead range-partitions the rows by the sort
key (a distributed sort), numbers rows inside each partition, and adds the
count of all rows in earlier partitions.  Only one row per partition (the
partition sizes) is combined centrally, and that table's size is bounded by
the partition count.  The numbered rows are staged once (Parquet in the
checkpoint folder) so the sizes and the numbers come from the same split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.staging import stage


def global_row_number(df: DataFrame, order_by: list[Column], out: str = "rank",
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1..N following ``order_by``, which must be a total order
    (include a unique key as the last sort column)."""
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges of a small input; merged partitions are still contiguous ranges,
    # so partition order remains sort order.
    ranged = (df.repartitionByRange(num_partitions, *order_by) if num_partitions
              else df.repartitionByRange(*order_by))
    ordered = (ranged.sortWithinPartitions(*order_by)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_local", F.monotonically_increasing_id()))
    # monotonically_increasing_id packs the partition id into the upper bits
    # and counts rows of the partition, in iteration order, in the lower 33.
    ordered = ordered.withColumn(
        "_local", F.col("_local") - F.shiftleft(F.col("_pid").cast("long"), 33) + 1)
    # Partition sizes and local numbers must come from the same split of the
    # rows.  Two executions of the range shuffle may sample different bounds,
    # so the numbered rows are staged once and both passes read that copy.
    ordered = stage(ordered, "ranked")
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    ranked = ordered.join(F.broadcast(offsets), "_pid")
    return (ranked.withColumn(out, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
                  .drop("_pid", "_local", "_offset"))
