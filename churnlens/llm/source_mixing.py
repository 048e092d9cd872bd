"""Mixing sources to target weights by entropy balancing.

Each document gets a rate between 0 and 2, near 1 by default.  Of all rates
whose words meet the source's target, the chosen ones stay closest to the
default in relative entropy, where a document weighs its size plus the mean size
of its source.  So the odds of a copy tilt exponentially with one multiplier per
source, short documents stay near one copy and long ones make up the balance.
Newton's method finds the multipliers on the convex dual.  Rates then become
whole copies so that each source's words stay near its target.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.text import read_table
from churnlens.operators.ranking import global_row_number
from churnlens.operators.staging import stage

WORD = "[^ \\t-\\r]+"
MOST_COPIES = 2


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sources: DataFrame, total: float) -> DataFrame:
    """Adds ``target``: ``total`` dealt by ``weight``, with no source above MOST_COPIES times its ``source_size``.

    A source at its limit gives its excess back to the others by weight.
    The amount per unit of weight only rises, so this ends; each step is one
    aggregate over the sources, whatever their number.
    """
    cap, unit, full = MOST_COPIES * F.col("source_size"), 0.0, -1
    while True:
        above = cap <= F.lit(unit) * F.col("weight")
        capped, held, open_weight = sources.agg(
            F.sum(above.cast("long")), F.sum(F.when(above, cap)), F.sum(F.when(~above, F.col("weight")))).first()
        if capped is None or capped == full or not open_weight:
            break
        full, unit = capped, (total - (held or 0)) / open_weight
    return sources.withColumn("target", F.least(cap.cast("double"), F.lit(float(unit)) * F.col("weight")))


def _rate() -> Column:
    """Copies per document, by its size, its source's mean size and its source's multiplier."""
    weight = F.col("size") + F.col("source_size") / F.col("n_docs")
    odds = F.when(F.col("size") == 0, 0.0).otherwise(F.col("multiplier") * F.col("size") / weight)
    return MOST_COPIES / (1 + F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), odds))))


def multipliers(histogram: DataFrame, targets: DataFrame, steps: int = 50) -> DataFrame:
    """Adds ``multiplier`` to the sources of ``targets``, so that the words taken by ``_rate`` meet each target.

    Each Newton step on the dual is one aggregate over the ``histogram`` (source,
    size and n documents), for all sources together.  Steps act on the log odds of
    the share taken, which are nearly linear in the multiplier.  A source that is
    to be taken whole, or not at all, has an infinite multiplier.
    """
    full = MOST_COPIES * F.col("source_size")
    ends = F.when(F.col("target") >= full * (1 - 1e-9), float("inf")).when(F.col("target") <= 0, float("-inf"))
    state = stage(targets.withColumn("multiplier", F.coalesce(ends, F.lit(0.0))), "multipliers")
    words, half = F.col("size") * F.col("n"), _rate() / MOST_COPIES
    x = F.col("size") / (F.col("size") + F.col("source_size") / F.col("n_docs"))
    for _ in range(steps):
        open_sources = state.where("abs(multiplier) < double('infinity')").withColumnRenamed("source", "_source")
        sums = (histogram.where("size > 0").join(open_sources, F.col("source").eqNullSafe(F.col("_source")))
                .groupBy("source", "source_size", "n_docs", "target", "multiplier")
                .agg(F.sum(words * half).alias("taken"), F.sum(words * half * (1 - half) * x).alias("slope")))
        share = F.greatest(F.lit(1e-15), F.least(F.lit(1 - 1e-15), F.col("taken") / F.col("source_size")))
        miss = F.log(F.col("target") / (full - F.col("target"))) - F.log(share / (1 - share))
        step = miss * share * (1 - share) * F.col("source_size") / F.greatest(F.col("slope"), F.lit(1e-300))
        moved = sums.withColumn("step", step).withColumn("multiplier", F.col("multiplier") + F.col("step")).drop("taken", "slope")
        state = stage(moved.unionByName(state.where("abs(multiplier) = double('infinity')"), allowMissingColumns=True), "multipliers")
        if state.where("abs(step) > 1e-9 * greatest(1, abs(multiplier))").isEmpty():
            break
    # Sums of doubles depend on their order in the last digits, copies must not.
    return state.drop("step").withColumn("multiplier", F.round("multiplier", 8))


def _copies(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for a block of one source, largest documents first; each takes up what rounding left so far."""
    group = group.sort_values(["size", "order", "row_key"], ascending=[False, True, True])
    left, out = 0.0, []
    for size, rate in zip(group["size"], group["rate"], strict=True):
        left += size * rate
        copies = min(MOST_COPIES, max(0, round(left / size))) if size else round(rate)
        left -= copies * size
        out.append(copies)
    return group.assign(copies=out)[["row_key", "doc_id", "size", "source_size", "target", "rate", "copies"]]


def balance(documents: DataFrame, targets: DataFrame, block_rows: int = 1_000) -> DataFrame:
    """Whole copies per document so that each source meets its target number of words.

    ``documents`` has row_key, doc_id, source and size; ``targets`` has
    source, source_size, n_docs and target.  Sources may be null.  Returns
    row_key, doc_id, size, source_size, target, rate and copies (0 to 2), one
    row per input row.  Copies are rounded in blocks of about ``block_rows``
    documents, so no task holds a whole source.
    """
    # Rates depend only on source and size, so the histogram stands for all documents.
    histogram = stage(documents.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "size_histogram")
    solved = multipliers(histogram, targets).withColumnRenamed("source", "_source")
    rates = (histogram.join(solved, F.col("source").eqNullSafe(F.col("_source")))
             .select("source", "size", "source_size", "n_docs", "target", _rate().alias("rate")))
    rates = rates.withColumnsRenamed({"source": "_source", "size": "_size"})
    blocks = F.ceil(F.col("n_docs") / block_rows)
    return (documents.join(rates, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
            .withColumn("order", F.xxhash64("row_key"))
            .withColumn("block", F.pmod("order", blocks))
            .select("source", "block", "order", "row_key", "doc_id", "size", "source_size", "target", "rate")
            .groupBy("source", "block")
            .applyInPandas(_copies, "row_key long, doc_id long, size long, source_size long, target double, rate double, copies int"))


def mix(documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, row_key: str = "doc_id") -> DataFrame:
    """Mixes all documents so that sources share ``share`` times all words by repeating ``weights``.

    Sources take the weights in code point order, null last.  A null text has
    size 0 and takes no words.  Returns what ``balance`` returns and taken,
    the words of a document's copies.  Reruns give the same copies.
    ``row_key`` names a column of whole numbers that tells rows apart where
    doc_id may be null or repeat.
    """
    sizes = stage(documents.select(F.col(row_key).cast("long").alias("row_key"), F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count().alias("size")),
                  "document_sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    ranked = global_row_number(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    total = share * (sizes.agg(F.sum("size")).first()[0] or 0)
    targets = share_out(ranked.withColumn("weight", weight), total)
    return (balance(sizes, targets.select("source", "source_size", "n_docs", "target"))
            .withColumn("taken", F.col("copies") * F.col("size")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of sources takes from every document."""
    return (mix(read_table(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "copies", "rate"))
