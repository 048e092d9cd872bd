"""Removal of word runs that an earlier document already has.

Windows of 13 words are compared through suffix automata.  The reference of a
whole corpus is the corpus itself, too large to send to every task, so it is
cut into shards by content: a window belongs to the shard of its anchor, the
word group of least hash in it, which equal windows share.  Each shard's
segments stream through the automaton of the segments from earlier documents.

Most repeats are long, so chunks cut by content go first: all windows of a
chunk that an earlier document has are settled by its digest alone.  They need
no search, nor do others search in them, as the earlier document has the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import slots
from churnlens.llm.text import binary_column, column, covered, filter_batches, map_batches, number_rows, read_table, shingle_hashes, word_hashes
from churnlens.operators.staging import mark, release, stage

WINDOW = 13
ANCHOR = 6
#: Windows in a chunk on average.
CHUNK = 64
#: Windows in a segment at most, as their marks are the bits of one number.
RUN = 60
#: An anchor in more documents than this gives each of its windows a shard key of its own.
COMMON = 4096


class Automaton:
    """Suffix automaton of word sequences, grown one sequence at a time."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, words: list[bytes]) -> None:
        step, link, length, last = self.next, self.link, self.length, 0
        for word in words:
            known = step[last].get(word)
            if known is not None and length[known] == length[last] + 1:
                last = known
                continue
            if known is None:
                state = len(step)
                step.append({})
                length.append(length[last] + 1)
                link.append(0)
            else:
                state = -1
            at = last
            while at >= 0 and word not in step[at]:
                step[at][word] = state
                at = link[at]
            if at >= 0:
                target = step[at][word]
                if length[target] != length[at] + 1:
                    clone = len(step)
                    step.append(step[target].copy())
                    length.append(length[at] + 1)
                    link.append(link[target])
                    link[target] = clone
                    while at >= 0 and step[at].get(word) == target:
                        step[at][word] = clone
                        at = link[at]
                    target = clone
                if state >= 0:
                    link[state] = target
                else:
                    state = target
            last = state

    def matches(self, words: list[bytes], window: int) -> int:
        """Bits of the windows whose matching statistic shows that the automaton has them."""
        step, link, length, state, size, bits = self.next, self.link, self.length, 0, 0, 0
        for i, word in enumerate(words):
            while state and word not in step[state]:
                state = link[state]
                size = length[state]
            if word in step[state]:
                state = step[state][word]
                size += 1
                if size >= window:
                    bits |= 1 << (i - window + 1)
        return bits


def anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window of words, the least hash of the word groups in it."""
    least, width, span = shingle_hashes(hashes, ANCHOR), 1, window - ANCHOR + 1
    while width < span:
        shift = min(width, span - width)
        if len(least) <= shift:
            return least[:0]
        least = np.minimum(least[:-shift], least[shift:])
        width += shift
    return least


def chunks(hashes: np.ndarray, window: int) -> tuple[np.ndarray, list[int]]:
    """Where each chunk's first window starts, and digests of the words in its windows."""
    count = len(hashes) - window + 1
    if count <= 0:
        return np.zeros(0, np.int64), []
    cut = (shingle_hashes(hashes, 2)[:count] >> np.uint64(20)) % np.uint64(CHUNK) == 0
    cut[0] = True
    starts = np.flatnonzero(cut)
    data, ends = hashes.tobytes(), [*starts[1:].tolist(), count]
    return starts, [_digest(data[8 * a : 8 * (b + window - 1)]) for a, b in zip(starts.tolist(), ends, strict=True)]


def settled(hashes: np.ndarray, known: list[int] | None, window: int) -> np.ndarray:
    """Marks the windows in chunks with a digest in ``known``."""
    count = max(0, len(hashes) - window + 1)
    if not known or not count:
        return np.zeros(count, bool)
    starts, digests = chunks(hashes, window)
    known = set(known)
    return np.repeat([x in known for x in digests], np.diff(np.r_[starts, count]))


def _chunk_rows(window: int):
    def rows(batch):
        docs, digests = [], []
        for doc, raw in zip(column(batch, "doc_id").to_pylist(), binary_column(batch, "text"), strict=True):
            if doc is not None and raw:
                found = set(chunks(word_hashes(raw.split()), window)[1])
                digests += found
                docs += [doc] * len(found)
        return {"chunk": digests, "doc_id": docs}

    return rows


def copied_chunks(documents: DataFrame, window: int) -> DataFrame:
    """Per document, the digests of its chunks that a document with a smaller doc_id also has: _doc_id, known."""
    found = stage(map_batches(documents, _chunk_rows(window), "chunk long, doc_id long"), "chunks")
    firsts = (found.groupBy("chunk").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
              .where("first_doc < last_doc").select("chunk", "first_doc"))
    return (found.join(firsts, "chunk").where("doc_id > first_doc")
            .groupBy(F.col("doc_id").alias("_doc_id")).agg(F.collect_set("chunk").alias("known")))


def _attach(rows: DataFrame, doc_id: str, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of documents in ``found`` with its columns, and the other rows with nulls there.

    Only the former are shuffled.  A few others may be among them, with nulls too.
    """
    table = slots.present(found.select(F.xxhash64("_doc_id").alias("key")))

    def part(with_found: bool) -> DataFrame:
        keyed = rows.withColumn("_key", F.xxhash64(F.col(doc_id).cast("long")))
        return filter_batches(keyed, lambda b: table.has(column(b, "_key").to_numpy()) == with_found).drop("_key")

    added = [f for f in found.schema if f.name != "_doc_id"]
    return (part(True).join(found, F.col(doc_id) == F.col("_doc_id"), "left").select(*rows.columns, *(f.name for f in added)),
            part(False).select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in added)))


def _anchor_rows(window: int):
    def rows(batch):
        found = [np.zeros(0, np.uint64)]
        for raw, known in zip(binary_column(batch, "text"), column(batch, "known").to_pylist(), strict=True):
            hashes = word_hashes(raw.split()) if raw else np.zeros(0, np.uint64)
            least = np.sort(anchors(hashes, window)[~settled(hashes, known, window)])
            if len(least):
                found.append(least[np.r_[True, least[1:] != least[:-1]]])
        return {"key": pa.array(np.concatenate(found).view(np.int64))}

    return rows


def _digest(text: bytes) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def _segment_rows(window: int, repeats: slots.KeySet, common: slots.KeySet, mixed: slots.KeySet | None = None):
    """Segments: runs of windows with the same repeated anchor.

    Without ``mixed`` they come as places and digests.  With it, only those
    whose key it marks come, with their words.
    """
    def rows(batch):
        keys, docs, starts, counts, texts = [], [], [], [], []
        for doc, raw, known in zip(column(batch, "doc_id").to_pylist(), binary_column(batch, "text"),
                                   column(batch, "known").to_pylist(), strict=True):
            words = raw.split() if raw else []
            hashes = word_hashes(words)
            least = anchors(hashes, window)
            if doc is None or not len(least):
                continue
            done = settled(hashes, known, window)
            first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (done[1:] != done[:-1])])
            ends = np.r_[first[1:], len(least)]
            first, ends = first[~done[first]], ends[~done[first]]
            keep, often = repeats.has(least[first]), common.has(least[first])
            if mixed is not None:
                keep &= mixed.has(least[first]) & ~often
            key = least.view(np.int64)
            for a, b, single in zip(first[keep].tolist(), ends[keep].tolist(), often[keep].tolist(), strict=True):
                width = 1 if single else RUN
                for at in range(a, b, width):
                    n = min(width, b - at)
                    text = b" ".join(words[at : at + n + window - 1])
                    texts.append(_digest(text) if mixed is None else text)
                    keys.append(texts[-1] if single else int(key[a]))
                    docs.append(doc)
                    starts.append(at)
                    counts.append(n)
        if mixed is not None:
            return {"key": keys, "doc_id": docs, "words": pa.array(texts, pa.binary())}
        return {"key": keys, "segment": texts, "doc_id": docs, "start": starts, "n": counts}

    return rows


def _earlier(window: int, chunk_words: int = 50_000):
    """Marks, for each segment's first document, the windows that still earlier documents have."""
    def marks(chunk: list[tuple]) -> Iterator[tuple]:
        automaton = Automaton()
        chunk.sort(key=itemgetter(1))
        for _, group in groupby(chunk, key=itemgetter(1)):
            split = [(row, row[2].split(b" ")) for row in group]
            for row, words in split:
                if bits := automaton.matches(words, window):
                    yield row[0], _digest(row[2]), bits
            for _, words in split:
                automaton.add(words)

    schema = pa.schema([("key", pa.int64()), ("segment", pa.int64()), ("bits", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size, last = [], 0, None
        for batch in batches:
            out: list[tuple] = []
            for row in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if row[0] != last and size > chunk_words:
                    out += marks(chunk)
                    chunk, size = [], 0
                last = row[0]
                chunk.append(row)
                size += window + 4
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out, strict=True)], schema=schema)
        if out := list(marks(chunk)):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out, strict=True)], schema=schema)

    return run


def repeated_windows(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Runs of windows that a document with a smaller doc_id also has: doc_id, start, and a bit per window.

    ``documents`` has doc_id, text and known, the digests of chunks that are left out.
    """
    repeats, common = slots.repeated(map_batches(documents.select("text", "known"), _anchor_rows(window), "key long"), COMMON)
    found = stage(map_batches(documents, _segment_rows(window, repeats, common),
                              "key long, segment long, doc_id long, start int, n int"), "segments")
    # Copies of a segment meet as one row per task, so a passage of a third of all documents is no hot key.
    distinct = stage(found.groupBy("key", "segment").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")),
                     "distinct_segments")
    # Equal segments need no search.  Different ones with one anchor may still share windows: the automata tell.
    mixed = slots.present(distinct.groupBy("key").agg(F.count(F.lit(1)).alias("m")).where("m > 1").select("key"))
    words = (map_batches(documents, _segment_rows(window, repeats, common, mixed), "key long, doc_id long, words binary")
             .groupBy("key", "words").agg(F.min("doc_id").alias("first_doc")))
    shared = (words.select("key", "first_doc", "words").repartition("key").sortWithinPartitions("key")
              .mapInArrow(_earlier(window), "key long, segment long, bits long"))
    earlier = (distinct.join(shared, ["key", "segment"], "left").where("first_doc < last_doc or bits is not null")
               .select("key", "segment", "first_doc", F.coalesce("bits", F.lit(0)).alias("bits")))
    every = F.expr("shiftleft(1L, n) - 1")
    return (found.join(earlier, ["key", "segment"])
            .select("doc_id", "start", F.when(F.col("doc_id") > F.col("first_doc"), every).otherwise(F.col("bits")).alias("bits"))
            .where("bits != 0"))


def _cut_rows(window: int):
    def rows(batch):
        texts, totals, removed = [], [], []
        for raw, known, found in zip(binary_column(batch, "text"), column(batch, "known").to_pylist(),
                                     column(batch, "spans").to_pylist(), strict=True):
            words = raw.split() if raw else []
            totals.append(len(words))
            if len(words) >= window and (known or found):
                starts = settled(word_hashes(words), known, window)
                for span in found or ():
                    at, bits = span["start"], span["bits"]
                    while bits:
                        low = bits & -bits
                        if at + low.bit_length() <= len(starts):
                            starts[at + low.bit_length() - 1] = True
                        bits ^= low
                words = [w for w, x in zip(words, covered(starts, window).tolist(), strict=False) if not x]
            removed.append(totals[-1] - len(words))
            texts.append(b" ".join(words))
        return {"row": column(batch, "row"), "n_words": totals, "n_removed": removed,
                "kept": pa.array(texts, pa.binary()).cast(pa.string())}

    return rows


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Removes every word in a ``window``-word run that also starts in a document with a smaller doc_id.

    Returns row (a struct of the document's columns but for text), n_words,
    n_removed and kept, the words left joined by one space; one row per input
    row.  Windows are judged on the input, not on what is left.  A null text
    has no words.  If a doc_id is null or repeated, every row is a document of
    its own, and the order in which rows are stored takes the place of doc_id.
    """
    numbered, spark = number_rows(documents), documents.sparkSession
    since, texts = mark(), numbered.select(F.col("number").alias("doc_id"), "row.text")
    known = stage(copied_chunks(texts, window), "copied_chunks")
    release(spark, since, known)
    partly, others = _attach(texts, "doc_id", known)
    spans = (repeated_windows(stage(partly, "partly_copied").union(others), window)
             .groupBy(F.col("doc_id").alias("_doc_id")).agg(F.collect_list(F.struct("start", "bits")).alias("spans")))
    found = stage(known.join(spans, "_doc_id", "full_outer"), "repeats")
    release(spark, since, found)
    rows = numbered.select("number", "row.text", F.struct(*(F.col(f"row.`{c}`") for c in documents.columns if c != "text")).alias("row"))
    losing, whole = _attach(rows, "number", found)
    return map_batches(losing.union(whole), _cut_rows(window),
                       f"row {rows.schema['row'].dataType.simpleString()}, n_words long, n_removed long, kept string", 1000)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document loses to earlier ones, with a digest of what is left."""
    documents = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    return remove_repeats(documents).select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
