"""Cross-entropy difference: how much better a model of good text predicts a document than one of all text.

Both bigram models count every word and every pair of neighbouring words of
the corpus, by hash, without a limit on their number.  The hashes are cut
into ranges that grow in number with the corpus.  Documents are read in runs: a
run sends each range its different words and pairs with their counts, once.  The
range adds up what all runs sent and answers each with the totals of just its
keys, so the counts move once and a common pair costs a row per run, not one per
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import slots
from churnlens.llm.text import binary_column, column, filter_batches, read_table, shingle_hashes, word_hashes
from churnlens.operators.staging import mark, release, stage

#: Bytes of text per block of documents, and per range of the hashes.
BLOCK = 1 << 22
RANGE = 1 << 21
_HALF = np.uint64(32)


def lowest_bit(text_bytes: int) -> np.uint64:
    """The lowest bit that keys of a corpus of this size use; the bits below stay zero and cost nothing to store.

    Keys get longer by whole bytes as the corpus grows, so that one in 65,536 at most shares its hash with another."""
    spare = 64 - 8 * min(8, max(6, -(-(text_bytes.bit_length() + 17) // 8)))
    return np.uint64(1 << spare)


def keys_of(texts: list[bytes | None], unit: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words and, with the bit ``unit`` set, of all pairs of some texts, and the text that each word is in.

    Pair i is of words i and i + 1; where these are in different texts, it means nothing.
    """
    found = [word_hashes(raw.lower().split()) if raw else np.zeros(0, np.uint64) for raw in texts]
    flat, above = np.concatenate([np.zeros(0, np.uint64), *found]), ~(unit | (unit - np.uint64(1)))
    return flat & above, shingle_hashes(flat, 2) & above | unit, np.repeat(np.arange(len(found)), [len(x) for x in found])


def _cuts(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The ranges that sorted keys fall in, and where each begins, with the end of the last."""
    place = ((keys >> _HALF) * np.uint64(ranges)) >> _HALF
    starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]]) if len(keys) else np.zeros(0, int)
    return place[starts].astype(np.int64), np.r_[starts, len(keys)]


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers with all first bytes first, then all second ones: the high bytes of small numbers compress to nothing."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(raw: bytes) -> np.ndarray:
    return np.cumsum(unpack(raw).view(np.uint64), dtype=np.uint64)


def _pieces(values: np.ndarray, cuts: np.ndarray, form=pack) -> pa.Array:
    return pa.array([form(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())


def _in_blocks(documents: DataFrame) -> DataFrame:
    """Adds ``block``, runs of about BLOCK bytes of text within a partition, and ``row``, which counts a partition's rows."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, done, row = TaskContext.get().partitionId() << 32, 0, 0
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(column(batch, "text")), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 64
            ends = done + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first + (ends - sizes) // BLOCK, pa.int64()),
                                              pa.array(np.arange(row, row + len(ends)), pa.int64())], names=[*batch.schema.names, "block", "row"])
            done, row = int(ends[-1]) if len(ends) else done, row + len(ends)

    return documents.mapInArrow(number, "doc_id long, text string, good boolean, block long, row long")


def _marked(documents: DataFrame, target: DataFrame) -> DataFrame:
    """Adds ``good``, whether doc_id is in ``target``; the texts of nearly all other documents aren't shuffled for it."""
    ids = target.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct()
    wanted = slots.present(ids.select(F.xxhash64("doc_id").alias("key")))
    keyed = documents.withColumn("key", F.xxhash64("doc_id"))
    likely, others = (filter_batches(keyed, lambda batch, is_in=is_in: wanted.has(column(batch, "key").to_numpy()) == is_in).drop("key")
                      for is_in in (True, False))
    found = likely.join(ids.withColumn("good", F.lit(True)), "doc_id", "left").select("doc_id", "text", F.coalesce("good", F.lit(False)).alias("good"))
    return found.unionByName(others.withColumn("good", F.lit(False)))


def _ask(ranges: int, unit: np.uint64):
    """How often each word and pair occurs in a run, and in its good documents, a row per range.  A block's rows may be read in several runs, which are told apart by their first row."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, list[bytes | None], list[bool]]]:
        block = start = after = None
        texts, good = [], []
        for batch in batches:
            blocks, rows = (column(batch, x).to_numpy() for x in ("block", "row"))
            cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(rows) != 1)) + 1
            edges = [0, *cuts.tolist(), len(rows)] if len(rows) else [0]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if (blocks[a], rows[a]) != (block, after):
                    if texts:
                        yield block, start, texts, good
                    block, start, texts, good = int(blocks[a]), int(rows[a]), [], []
                texts += binary_column(batch.slice(a, b - a), "text")
                good += column(batch, "good")[a:b].to_pylist()
                after = int(rows[b - 1]) + 1
        if texts:
            yield block, start, texts, good

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, start, texts, good in runs(batches):
            words, pairs, owner = keys_of(texts, unit)
            inside = owner[1:] == owner[:-1]
            keys, place = np.unique(np.concatenate([words, pairs[inside]]), return_inverse=True)
            chosen = np.array(good, bool)[np.concatenate([owner, owner[1:][inside]])]
            found, cuts = _cuts(keys, ranges)
            yield pa.RecordBatch.from_pydict({
                "block": np.full(len(found), block, np.int64), "start": np.full(len(found), start, np.int64), "range": found,
                "keys": _pieces(keys, cuts, pack_keys), "background": _pieces(np.bincount(place, minlength=len(keys)), cuts),
                "target": _pieces(np.bincount(place[chosen], minlength=len(keys)), cuts)})

    return ask


def _answer(unit: np.uint64):
    """Adds up a range.  Each run gets both totals of every key that it sent; a row without block has the range's sums."""
    def answer(table: pa.Table) -> pa.Table:
        keys = [unpack_keys(x) for x in table["keys"].to_pylist()]
        ends = np.cumsum([len(x) for x in keys])[:-1]
        known, place = np.unique(np.concatenate(keys), return_inverse=True)
        word, totals, sums = known & unit == 0, {}, {"words": None}
        for name in ("background", "target"):
            total = np.bincount(place, np.concatenate([unpack(x) for x in table[name].to_pylist()]), len(known)).astype(np.int64)
            totals[name] = pa.array([*map(pack, np.split(total[place], ends)), None], pa.binary())
            sums[f"in_{name}"] = total[word].sum()
        sums["words"] = word.sum()
        return pa.table({**{x: pa.array([*table[x].to_pylist(), None], pa.int64()) for x in ("block", "start", "range")}, **totals,
                         **{x: pa.array([None] * len(keys) + [int(n)], pa.int64()) for x, n in sums.items()}})

    return answer


def score(documents: DataFrame, target: DataFrame, prior: float = 100.0) -> DataFrame:
    """Scores every whole text; returns doc_id, n_words, target_loss, background_loss and score.

    The background model counts all documents, the target model those whose
    doc_id is in ``target``, except that it never counts the text that it scores:
    otherwise those documents would look better than equal ones outside.  A loss is the mean negative log probability of the
    words after the first.  Pair counts are smoothed by word probabilities, and the
    target's words by the background's, so what the target lacks is less likely
    there.  ``score`` is the target's loss less the background's: the lower, the
    more a text is like the target.  Texts of fewer than two words, null ones
    included, have null losses.  Each input row gives one row.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    size = int(documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    unit = lowest_bit(size)
    blocks = stage(_in_blocks(_marked(documents, target)), "text_blocks")
    asked = blocks.mapInArrow(_ask(1 + size // RANGE, unit), "block long, start long, range long, keys binary, background binary, target binary")
    totals = stage(asked.groupBy("range").applyInArrow(
        _answer(unit), "block long, start long, range long, background binary, target binary, words long, in_background long, in_target long"), "run_totals")
    words, *sums = (x or 0 for x in totals.agg(F.sum("words"), F.sum("in_background"), F.sum("in_target")).first())
    answers = totals.where("block is not null").select("block", "start", "range", "background", "target")
    return (blocks.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(_losses(sums, words + 1, prior, unit), "doc_id long, n_words long, target_loss double, background_loss double")
            .withColumn("score", F.col("target_loss") - F.col("background_loss")))


def _losses(totals: list[int], size: int, prior: float, unit: np.uint64):
    """Scores a block, run by run as its keys were sent."""
    def own_counts(place: np.ndarray, owner: np.ndarray, good: np.ndarray) -> np.ndarray:
        """How often each key occurs in its own text, for the texts that the target counted."""
        own, chosen = np.zeros(len(place), np.int64), good[owner]
        _, same, times = np.unique(owner[chosen] * len(place) + place[chosen], return_inverse=True, return_counts=True)
        own[chosen] = times[same]
        return own

    def run_losses(texts: list[bytes | None], good: np.ndarray, answers: pa.Table) -> list[np.ndarray]:
        words, pairs, owner = keys_of(texts, unit)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        place, base, out = np.unique(np.concatenate([words, pairs[inside]]), return_inverse=True)[1], None, []
        n_words = np.bincount(owner, minlength=len(texts))
        for name, total in zip(("background", "target"), totals, strict=True):
            found = np.concatenate([np.zeros(0, np.int64), *map(unpack, answers[name].to_pylist())])[place]
            if name == "target":
                found = found - own_counts(place, np.concatenate([owner, owner[inside]]), good)
                total = (total - n_words * good)[owner[inside]]
            single = (found[inside + 1] + (1 if base is None else size * base)) / (total + size)
            base = single if base is None else base
            loss = -np.log((found[len(words) :] + prior * single) / (found[inside] + prior))
            out.append(np.bincount(owner[inside], loss, len(texts)))
        return [n_words, np.bincount(owner[inside], minlength=len(texts)), *out]

    def losses(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, answers = table.sort_by("row"), answers.sort_by([("start", "ascending"), ("range", "ascending")])
        starts = np.unique(answers["start"].to_numpy())
        # A run without words got no answer; its rows go with the run before.
        edges, good = np.searchsorted(table["row"].to_numpy(), starts), np.array(table["good"].to_pylist(), bool)
        first = int(edges[0]) if len(edges) else len(table)
        parts = [run_losses([None] * first, good[:first], answers[:0])]
        for start, a, b in zip(starts, edges, [*edges[1:], len(table)], strict=True):
            texts = table["text"][a:b].cast(pa.large_binary()).to_pylist()
            parts.append(run_losses(texts, good[a:b], answers.filter(pc.equal(answers["start"], int(start)))))
        n_words, n_pairs, background, target = (np.concatenate(x) for x in zip(*parts, strict=True))
        mean = [pa.array(x / np.maximum(n_pairs, 1), pa.float64(), mask=n_pairs == 0) for x in (target, background)]
        return pa.table({"doc_id": table["doc_id"], "n_words": n_words, "target_loss": mean[0], "background_loss": mean[1]})

    return losses


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document against those labelled good and not toxic."""
    documents, since = read_table(spark, data_dir, "documents"), mark()
    good = read_table(spark, data_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
    scores = stage(score(documents, good), "scores")
    release(spark, since, scores)
    return scores
