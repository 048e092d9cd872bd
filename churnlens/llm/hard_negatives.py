"""Hard negatives for contrastive training: rows of another label that look almost like a positive.

Vectors are packed into blocks and scored block against block by matrix products.
What can still matter is keyed by (anchor, descending score, id), dealt out by
anchor and sorted within partitions.  A pass over the sorted stream then opens a
window at each positive and hands the rows that follow to the windows they fall
into, so no task ever holds the scores of an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.staging import mark, release, stage

# Rows per block of the table and of the anchors.
ROWS, ANCHORS = 4096, 512
# Components are rounded down to steps of one over this, so that scores are whole numbers.
STEPS = 256
_BLOCK = "ids binary, labels binary, vectors binary, wide boolean, width int, positives binary"
_PAIR = "anchor_id long, score long, vec_id long"
_OUT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_NONE = np.iinfo(np.int64).min


def _pack(rows: DataFrame, size: int, positives: int) -> DataFrame:
    """Blocks of at most ``size`` rows with vectors of one length, in order of vec_id.

    Vectors are kept in single precision where products of them stay exact."""
    def blocks(table: pa.Table) -> Iterator[pa.RecordBatch]:
        lengths = np.asarray(table["vector"].combine_chunks().value_lengths())
        for width in np.unique(lengths):
            part = table.filter(pa.array(lengths == width)).sort_by("vec_id")
            vectors = np.floor(STEPS * part["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)).reshape(-1, width)
            wide = bool(len(vectors)) and float(np.square(vectors).sum(1).max(initial=0)) >= 2**24
            cuts = np.full((len(vectors), positives), _NONE)
            for i, scores in enumerate(part["positives"].to_pylist() if positives else ()):
                cuts[i, : len(scores)] = scores
            yield pa.RecordBatch.from_pydict({
                "ids": [part["vec_id"].to_numpy().tobytes()], "labels": [part["label"].to_numpy().tobytes()],
                "vectors": [vectors.astype(np.float64 if wide else np.float32).tobytes()], "wide": [wide],
                "width": pa.array([width], pa.int32()), "positives": [cuts.tobytes()]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                piece = batch.slice(at, size)
                if count + piece.num_rows > size:
                    yield from blocks(pa.Table.from_batches(waiting))
                    waiting, count = [], 0
                waiting.append(piece)
                count += piece.num_rows
        if waiting:
            yield from blocks(pa.Table.from_batches(waiting))

    return rows.mapInArrow(run, _BLOCK)


def _best(anchors: DataFrame, rows: DataFrame, same_label: bool, most: int, low: int = 0, high: int = 0) -> DataFrame:
    """Of each pair of blocks, the ``most`` rows of highest score for each anchor;
    with ``same_label`` unset, for each of its positives, from the scores between
    ``low`` and ``high`` percent of the positive's."""
    def score(a: dict, b: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        def matrix(block: dict) -> np.ndarray:
            return np.frombuffer(block["vectors"], np.float64 if block["wide"] else np.float32).reshape(-1, block["width"])

        ids, others = np.frombuffer(a["ids"], np.int64), np.frombuffer(b["ids"], np.int64)
        # Score and place in one number: of equal scores the smaller id, which comes first in its block, is greater.
        count = len(others)
        keys = (matrix(a) @ matrix(b).T).astype(np.int64) * count + np.arange(count - 1, -1, -1)
        same = np.frombuffer(a["labels"], np.int64)[:, None] == np.frombuffer(b["labels"], np.int64)
        keys[(same != same_label) | (ids[:, None] == others)] = _NONE
        keys.sort(axis=1)
        if same_label:
            picked = [row[-most:] for row in keys]
        else:
            picked = []
            for row, positives in zip(keys, np.frombuffer(a["positives"], np.int64).reshape(len(ids), -1), strict=True):
                windows = []
                for p in positives[positives >= 0]:
                    end = np.searchsorted(row, (high * p // 100 + 1) * count)
                    best = row[max(end - most, 0) : end]
                    windows.append(best[best >= -(-low * p // 100) * count])
                picked.append(np.unique(np.concatenate(windows)) if windows else row[:0])
        found = np.concatenate(picked)
        anchor = np.repeat(ids, [len(x) for x in picked])[found != _NONE]
        found = found[found != _NONE]
        return anchor, found // count, others[count - 1 - found % count]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pair = batch.slice(i, 1).to_pylist()[0]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in score(pair["a"], pair["b"])], ["anchor_id", "score", "vec_id"])

    def block(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.struct(*df.columns).alias(name), F.col("width").alias(f"{name}_width"))

    # A stated set of queries against all rows, a block at a time.
    pairs = block(anchors, "a").crossJoin(block(rows, "b")).where("a_width = b_width").select("a", "b")
    return pairs.mapInArrow(run, _PAIR)


def _open_windows(stream: DataFrame, most: int, low: int, high: int) -> DataFrame:
    """Walks over rows sorted by anchor and falling score.  A positive opens a
    window; a negative goes to all windows that its score falls into."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for who, score, vec_id, negative in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if who != anchor:
                    anchor, windows = who, []
                if not negative:
                    windows.append([vec_id, score, 0])
                    continue
                for window in windows:
                    positive_id, top, given = window
                    if given < most and low * top <= 100 * score <= high * top:
                        window[2] += 1
                        out.append((who, positive_id, given + 1, vec_id, top, score))
            if out:
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)], names)

    return stream.mapInArrow(run, _OUT)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``vectors`` has vec_id, label (whole numbers) and vector (numbers); other
    columns are ignored.  A score is the inner product of two vectors in steps of
    1/256; equal scores are ordered by vec_id.  Positives are the ``positives``
    best rows of the anchor's label, negatives the ``negatives`` best rows of other
    labels that score ``low`` to ``high`` percent of the positive.

    Rows without vec_id, label or vector, with an empty vector, or with a component
    that is null or not finite, take no part.  Vectors of different lengths don't meet.  Rows that
    repeat a vec_id are rows of their own, except that none of them is a partner of
    an anchor with that vec_id, and such an anchor counts once.  Scores are exact
    up to 2**50 divided by the rows of a block.
    """
    spark, since = vectors.sparkSession, mark()
    finite = (F.size("vector") > 0) & F.forall("vector", lambda x: F.abs(x) < float("inf"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"), is_anchor.alias("is_anchor"))
    blocks = stage(_pack(rows.drop("is_anchor"), ROWS, 0), "vector_blocks")
    anchors = stage(rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a"))
                    .select("vec_id", "a.*"), "anchors")

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = stage(_best(_pack(anchors, ANCHORS, 0), blocks, True, positives)
                 .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place"), "positives")
    tops = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("positives"))
    far = _best(_pack(anchors.join(tops, "vec_id"), ANCHORS, positives), blocks, False, negatives, low, high)

    # A negative can score as much as a positive only if both score zero; the positive then comes first.
    keyed = near.withColumn("negative", F.lit(False)).unionByName(far.withColumn("negative", F.lit(True)))
    stream = keyed.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
    found = stage(_open_windows(stream, negatives, low, high), "hard_negatives")
    release(spark, since, found)
    return found
