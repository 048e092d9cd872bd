"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.staging import mark, release, stage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Links each node's neighbours to the least of them and itself.

    A large star moves only greater neighbours, a small star only smaller
    ones; neither changes what is connected.
    """
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("to"))
    if large:
        both = both.union(edges.select("b", "a"))
    else:
        both = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
    least = both.groupBy("node").agg(F.least(F.col("node"), F.min("to")).alias("least"))
    joined = both.join(least, "node")
    if large:
        moved = joined.where("to > node").select(F.col("to").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("to").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node reachable from each node that has an edge; returns node and component.

    Alternates large and small stars until every edge points at the root of
    its component.  The number of passes grows with the logarithm of the
    largest component, and no component meets in one task.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    last, since = None, mark()
    while True:
        edges = stage(_star(_star(edges, True), False), "stars")
        release(edges.sparkSession, since, edges)
        state = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.countDistinct("a")).first()
        if state == last or not state[0]:
            break
        last = state
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
