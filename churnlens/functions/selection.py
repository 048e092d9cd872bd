"""Exact quantiles without gathering every distinct value in one task.

Spark's exact ``percentile`` merges a map of all distinct values in a single
task when it aggregates a whole column.  ``exact_quantiles`` counts the rows
of each value instead, deals these counts out by value range and adds up the
ranges: that tells which ranges hold the wanted ranks, and only these are
walked.  The input is read once, whatever its size and however many quantiles
are asked for; one number per range and the wanted values reach the driver.

The result equals Spark's ``percentile``: linear interpolation at position
p * (n - 1) of the ascending values.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators import staging


def exact_quantiles(df: DataFrame, value: Column | str, probs: list[float]) -> tuple[int, list]:
    """(n, [quantile per p]) over the non-null values; quantiles are None
    when there are no values."""
    n, at = values_at_ranks(df, value, lambda n: {f((n - 1) * p) for p in probs for f in (math.floor, math.ceil)})
    if n == 0:
        return 0, [None] * len(probs)
    return n, [_interpolate(x, at[math.floor(x)], at[math.ceil(x)]) for x in ((n - 1) * p for p in probs)]


def values_at_ranks(df: DataFrame, value: Column | str, ranks_of: Callable[[int], Iterable[int]]) -> tuple[int, dict[int, float]]:
    """(n, value per rank) for the ranks, from 0 in ascending order, that
    ``ranks_of`` names once the number of non-null values is known."""
    values = df.select((F.col(value) if isinstance(value, str) else value).cast("double").alias("v"))
    counts = values.where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    start = staging.mark()
    # Stored once, so that totals and ranks come from the same ranges.
    ranges = staging.stage(counts.repartitionByRange("v").withColumn("part", F.spark_partition_id()), "value_counts")
    try:
        totals = sorted(tuple(r) for r in ranges.groupBy("part").agg(F.sum("c")).collect())
        n = sum(c for _, c in totals)
        if n == 0:
            return 0, {}
        ranks = sorted(set(ranks_of(n)))
        before = dict(zip((part for part, _ in totals), accumulate((c for _, c in totals), initial=0), strict=False))
        wanted = {part: [r - before[part] for r in ranks if before[part] <= r < before[part] + c] for part, c in totals}
        wanted = {part: local for part, local in wanted.items() if local}
        below = F.coalesce(F.sum("c").over(Window.partitionBy("part").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        hit = F.lit(False)
        for part, local in wanted.items():
            for r in local:
                hit = hit | ((F.col("part") == part) & (F.col("below") <= r) & (F.lit(r) < F.col("below") + F.col("c")))
        rows = ranges.where(F.col("part").isin(list(wanted))).withColumn("below", below).where(hit).collect()
    finally:
        staging.release(df.sparkSession, start)
    return n, {r: row.v for row in rows for r in ranks if row.below <= r - before[row.part] < row.below + row.c}


def _interpolate(position: float, low_value: float, high_value: float) -> float:
    lower, higher = math.floor(position), math.ceil(position)
    return low_value if lower == higher else (higher - position) * low_value + (position - lower) * high_value
