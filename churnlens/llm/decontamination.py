"""Benchmark passages in documents, found by q-gram counting and banded alignment.

Of a text, the q-grams at every fourth position are looked up among all those
of the passages.  A passage of m characters that occurs with at most e edits
spans at least (m - e - q + 1) / 4 of these, and each edit spoils q / 4 at most.
The others are shared, all on diagonals (text position less passage position)
within e of each other.  Shared q-grams are counted in overlapping diagonal
bands; bands that reach the bound are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.text import binary_column, column, filter_batches, map_batches, read_table

Q = 8
STEP = 4
BITS = 20
#: A byte that no UTF-8 text has.
OUTSIDE = b"\xff"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def normal(text: bytes | None) -> bytes:
    """Lower case (A to Z) with single spaces, so that layout doesn't hide a passage."""
    return b" ".join((text or b"").lower().split())


def grams(text: bytes) -> np.ndarray:
    """The 8 bytes from each position on, as one number."""
    code = np.frombuffer(text, np.uint8).astype(np.uint64)
    for width in (1, 2, 4):
        code = code[:-width] | (code[width:] << np.uint64(8 * width)) if len(code) > width else code[:0]
    return code


def sampled_grams(text: bytes) -> np.ndarray:
    """The 8 bytes from every fourth position on."""
    parts = np.frombuffer(text, np.uint32, len(text) // STEP).astype(np.uint64)
    return parts[:-1] | (parts[1:] << np.uint64(32))


@dataclass(frozen=True)
class Passages:
    """The passages' q-grams, sorted, with the passage and position of each; ``seen`` is a bit table of their hashes.

    ``short`` has the passages that are only looked for as a whole text."""

    ids: np.ndarray
    texts: list[bytes]
    budgets: np.ndarray
    codes: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    seen: np.ndarray
    short: dict[bytes, list[int]]


def index(ids: list[int], texts: list[bytes | None], error_rate: float, least_chars: int) -> Passages:
    pairs = sorted({(t, i) for i, raw in zip(ids, texts, strict=True) if i is not None and (t := normal(raw))})
    texts, short = [t for t, _ in pairs], {}
    for at, text in enumerate(texts):
        if len(text) < least_chars:
            short.setdefault(text, []).append(at)
    codes = [grams(t if len(t) >= least_chars else b"") for t in texts]
    flat = np.concatenate([*codes, np.zeros(0, np.uint64)])
    owners = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
    places = np.concatenate([*(np.arange(len(c)) for c in codes), np.zeros(0, int)]).astype(int)
    order = np.argsort(flat, kind="stable")
    seen = np.zeros(1 << BITS, bool)
    seen[(flat * _MULTIPLIER) >> np.uint64(64 - BITS)] = True
    budgets = np.array([int(error_rate * len(t)) for t in texts], int)
    return Passages(np.array([i for _, i in pairs], np.int64), texts, budgets, flat[order], owners[order], places[order], seen, short)


def align(passage: bytes, region: bytes, budget: int) -> tuple[int, int] | None:
    """Fewest edits that turn the passage into some part of ``region``, and where it ends; None beyond ``budget``.

    The band is the region's start: a column further right than the budget
    allows on either side of the expected diagonal is never visited.
    """
    if (at := region.find(passage)) >= 0:
        return 0, at + len(passage)
    width = len(region) - len(passage) + 1
    if width <= 0:
        region, width = region + b"\x00" * (1 - width), 1
    text, steps = np.frombuffer(region, np.uint8), np.arange(width)
    row = np.zeros(width, np.int64)  # row[k]: edits for the passage so far against text up to its own length plus k
    for i, char in enumerate(passage):
        change = row + (text[i : i + width] != char)
        drop = np.append(row[1:], budget + 1) + 1
        row = np.minimum(change, drop)
        row = np.minimum.accumulate(row - steps) + steps
        if row.min() > budget:
            return None
    k = int(np.argmin(row))
    return (int(row[k]), len(passage) + k) if row[k] <= budget else None


def search(text: bytes, passages: Passages) -> list[tuple[int, int, int, int]]:
    """(passage number, start, end, edits) of passages in a normalised text, the best region of each passage."""
    whole = [(i, 0, len(text), 0) for i in passages.short.get(text, ())]
    code = sampled_grams(text)
    hits = np.flatnonzero(passages.seen[(code * _MULTIPLIER) >> np.uint64(64 - BITS)])
    low, high = (np.searchsorted(passages.codes, code[hits], side) for side in ("left", "right"))
    times = high - low
    if not times.sum():
        return whole
    at = np.repeat(hits, times) * STEP
    entry = np.repeat(low, times) + np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
    owner, diagonal = passages.owners[entry], at - passages.places[entry]
    lengths = np.array([len(t) for t in passages.texts])
    bound = np.maximum(1, (lengths - passages.budgets - Q + 1) // STEP - Q // STEP * passages.budgets)
    half = passages.budgets[owner] + 1  # bands are two halves wide and overlap by one
    found: dict[int, tuple[int, int, int, int]] = {}
    for shift in (0, 1):
        band = (diagonal + len(text)) // half + shift
        key = owner * (4 * len(text) + 10_000) + band // 2
        order = np.lexsort((passages.places[entry], key))
        fresh = np.r_[True, (np.diff(key[order]) != 0) | (np.diff(passages.places[entry][order]) != 0)]
        keys, first, counts = np.unique(key[order][fresh], return_index=True, return_counts=True)
        for row, count in zip(order[fresh][first], counts, strict=True):
            who = int(owner[row])
            if count < bound[who] or who in found and found[who][3] == 0:
                continue
            budget = int(passages.budgets[who])
            start = int(diagonal[row]) - 2 * budget - 1
            stop = int(diagonal[row]) + len(passages.texts[who]) + 3 * budget + 2
            # Beyond the text's ends the band goes on, so a passage there may lack characters too.
            region = OUTSIDE * -start + text[max(0, start) : stop] + OUTSIDE * (stop - len(text))
            result = align(passages.texts[who], region, budget)
            if result and (who not in found or result[0] < found[who][3]):
                end = min(len(text), start + result[1])
                found[who] = who, max(0, end - len(passages.texts[who])), end, result[0]
    return sorted([*whole, *found.values()])


def passage_blocks(benchmark: DataFrame, error_rate: float = 0.05, least_chars: int = 20,
                   block_bytes: int = 8_000_000) -> Iterator[Passages]:
    """The benchmark's passages in blocks of about ``block_bytes``, so that each fits every task."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    blocks = 1 + int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        yield index(part["item_id"].to_pylist(), part["text"].cast(pa.large_binary()).to_pylist(), error_rate, least_chars)


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages that occur in documents; returns doc_id, item_id, start, stop and edits.

    One row per document and passage, with the best region's place in the
    text after lower-casing A to Z and joining words by single spaces.  At
    most one edit per 20 characters is allowed.  A passage under 20 characters
    can stand in any text by chance, so it counts only where it is the whole
    text.  Null and empty passages are left out.  Each block of passages reads
    the documents once, and each input row is searched, repeated ids included.
    """
    found = None
    for passages in passage_blocks(benchmark):
        hits = map_batches(documents.select(F.col("doc_id").cast("long"), "text"), _rows(passages),
                           "doc_id long, item_id long, start long, stop long, edits int")
        found = hits if found is None else found.unionByName(hits)
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage occurs, with all their columns."""
    for passages in passage_blocks(benchmark):
        documents = filter_batches(documents, _clean(passages))
    return documents


def _clean(passages: Passages):
    return lambda batch: np.array([not (raw and search(normal(raw), passages)) for raw in binary_column(batch, "text")], bool)


def _rows(passages: Passages):
    def rows(batch):
        ids = column(batch, "doc_id").to_pylist()
        hits = [(i, *hit) for i, raw in zip(ids, binary_column(batch, "text"), strict=True)
                if raw for hit in search(normal(raw), passages)]
        docs, owners, starts, stops, edits = zip(*hits, strict=True) if hits else ([],) * 5
        return {"doc_id": docs, "item_id": passages.ids[list(owners)] if owners else [], "start": starts, "stop": stops, "edits": edits}

    return rows


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in every document."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
