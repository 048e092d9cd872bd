"""Scalar statistics as one-row DataFrames.

A statistic is attached to the rows that need it with a broadcast cross join
(one row, so the broadcast size is fixed).  Exact quantiles reach the driver
as a few numbers; approximate ones stay part of the plan.  Exact quantiles use Spark's
``percentile`` semantics (linear interpolation at position p * (n - 1)),
computed by ``functions.selection.exact_quantiles`` so no task holds more
than a bounded number of distinct values.  ``exact=False`` uses
``percentile_approx`` in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.selection import exact_quantiles

APPROX_ACCURACY = 100_000


def quantiles_expr(c: Column, probs: list[float], exact: bool = True,
                   accuracy: int = APPROX_ACCURACY) -> Column:
    """Array of quantiles of ``c`` (nulls skipped)."""
    if exact:
        return F.percentile(c, F.array(*[F.lit(p) for p in probs]))
    return F.percentile_approx(c, F.array(*[F.lit(p) for p in probs]), accuracy)


def iqr_fences(df: DataFrame, value: str, k: float = 3.0, exact: bool = True,
               prefix: str = "") -> DataFrame:
    """One row: n, q1, q3, iqr, lower, upper over the non-null values of ``value``.

    Exact quartiles come from ``exact_quantiles`` (bounded per task at any
    size) and are returned as a one-row DataFrame of constants; approximate
    ones stay a lazy ``percentile_approx`` aggregate."""
    names = [f"{prefix}{c}" for c in ("n", "q1", "q3", "iqr", "lower", "upper")]
    if exact:
        n, (q1, q3) = exact_quantiles(df, value, [0.25, 0.75])
        if q1 is None:
            row = (n, None, None, None, None, None)
        else:
            iqr = q3 - q1
            row = (n, q1, q3, iqr, q1 - k * iqr, q3 + k * iqr)
        schema = ", ".join(f"{c} {'bigint' if i == 0 else 'double'}" for i, c in enumerate(names))
        return df.sparkSession.createDataFrame([row], schema)
    q = quantiles_expr(F.col(value), [0.25, 0.75], exact=False)
    stats = df.agg(F.count(value).alias("n"), q.alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    iqr = q3 - q1
    return stats.select(F.col("n").alias(names[0]), q1.alias(names[1]), q3.alias(names[2]),
                        iqr.alias(names[3]), (q1 - F.lit(k) * iqr).alias(names[4]),
                        (q3 + F.lit(k) * iqr).alias(names[5]))


def median_of(df: DataFrame, value: str, exact: bool = True, alias: str = "median") -> DataFrame:
    """One row: the median of the non-null values (mean of the middle pair
    for an even count when exact), or null when there are none."""
    if exact:
        _, (m,) = exact_quantiles(df, value, [0.5])
        return df.sparkSession.createDataFrame([(m,)], f"{alias} double")
    return df.agg(F.percentile_approx(value, 0.5, APPROX_ACCURACY).cast("double").alias(alias))


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row statistic to every row of ``df``."""
    return df.crossJoin(F.broadcast(one_row))


def count_where(df: DataFrame, predicate: Column, alias: str = "n_rows") -> DataFrame:
    """One row: how many rows meet ``predicate`` (null counts as not met)."""
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).cast("long").alias(alias))


# Rows that one task compares when it looks for distinct ones, at some 250 bytes of memory each.
DISTINCT_ROWS_PER_TASK = 500_000


def distinct_rows(df: DataFrame, n_rows: int) -> DataFrame:
    """The distinct rows of ``df``, which has about ``n_rows``.

    Rows are dealt out by value before they are compared, over as many tasks as
    they need.  A plain distinct also compares them where they are read, and so
    keeps most values of a whole input split in memory if few of them repeat."""
    return df.repartition(n_rows // DISTINCT_ROWS_PER_TASK + 1, *df.columns).distinct()
