"""Quality rules: boosted trees over document statistics decide which documents stay."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import boosting
from churnlens.llm.text import (WHITE_SPACE, binary_column, column, covered, filter_batches, map_batches,
                                read_table, shingle_hashes, word_hashes)

SYMBOLS = b"#*$%&|<>"
DIGITS = b"0123456789"
CAPITALS = bytes(range(65, 91))
PUNCTUATION = b".,;:!?"
REPEAT_WINDOW = 8
#: The score may only fall as these grow; other statistics move it freely.
FALLING = {"symbol_share", "dup_line_share", "repeat_share", "marked_share"}
FEATURES = ["log_words", "mean_word", "symbol_share", "dup_line_share", "repeat_share", "digit_share",
            "capital_share", "punctuation_share", "distinct_share", "top_share", "line_words", "marked_share"]
BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rules:
    """What training learned: the trees, words that mark toxic text, and the score below which a document goes."""

    forest: boosting.Forest
    marks: frozenset[bytes]
    threshold: float


def _count(raw: bytes, characters: bytes) -> int:
    return len(raw) - len(raw.translate(None, characters))


def _plain(word: bytes) -> bytes:
    return word.strip(b".,;:!?\"'()").lower()


def statistics(texts: list[bytes | None], lengths: list[int | None], marks: frozenset[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the BASE_COLUMNS and the FEATURES; ``lengths`` are the texts' code points."""
    base, features = np.zeros((len(texts), 5), np.int64), np.zeros((len(texts), len(FEATURES)))
    for i, raw in enumerate(texts):
        words = raw.split() if raw else []
        if not words:
            continue
        n = len(words)
        lines = [x for x in raw.split(b"\n") if x.strip()]
        chars = lengths[i] - _count(raw, WHITE_SPACE)
        hashes = word_hashes(words)
        windows = shingle_hashes(hashes, REPEAT_WINDOW)
        repeated = 0
        ordered = np.sort(windows)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            repeated = int(covered(np.isin(windows, twice), REPEAT_WINDOW).sum())
        symbols, dup_lines = _count(raw, SYMBOLS), len(lines) - len(set(lines))
        base[i] = n, chars, symbols, dup_lines, repeated
        distinct, commonest = set(words), int(np.unique(hashes, return_counts=True)[1].max())
        found = {x for x in distinct if _plain(x) in marks} if marks else ()
        features[i] = (np.log1p(n), chars / n, symbols / chars, dup_lines / len(lines), repeated / n,
                       _count(raw, DIGITS) / chars, _count(raw, CAPITALS) / chars, _count(raw, PUNCTUATION) / n,
                       len(distinct) / n, commonest / n, n / len(lines),
                       sum(map(words.count, found)) / n if found else 0)
    return base, features


def toxic_marks(texts: list[bytes | None], toxic: np.ndarray, least: float = 0.01, times: float = 10.0) -> frozenset[bytes]:
    """Words in a share of at least ``least`` of the toxic texts, and ``times`` as large a share as of the others."""
    counts: dict[bytes, list[int]] = {}
    for raw, bad in zip(texts, toxic, strict=True):
        for word in set(map(_plain, (raw or b"").split())):
            counts.setdefault(word, [0, 0])[int(bad)] += 1
    bad, good = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    return frozenset(w for w, (g, b) in counts.items() if w and b >= max(3, least * bad) and b / bad >= times * (g + 1) / good)


def fit_rules(documents: DataFrame, labels: DataFrame, most_rows: int = 8000, keep_good: float = 0.995) -> Rules:
    """Learns the rules from at most ``most_rows`` labelled documents.

    A document is good if its quality is 1 and it isn't toxic.  The score
    threshold is at most 0.5 and low enough to keep ``keep_good`` of the good
    training documents.  Without both kinds of labels every document is kept.
    The rows are those with the least hash of doc_id, so reruns agree.
    """
    labelled = (labels.where("doc_id is not null and quality is not null")
                .select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"),
                        (F.coalesce("toxic", F.lit(0)) == 1).alias("bad"))
                .orderBy(F.xxhash64("doc_id"), "doc_id", "good", "bad").limit(most_rows))
    rows = documents.select("doc_id", "text").join(F.broadcast(labelled), "doc_id").toArrow().sort_by("doc_id")
    texts = rows["text"].cast(pa.large_binary()).to_pylist()
    good, bad = (np.array(rows[c].to_pylist(), bool) for c in ("good", "bad"))
    marks = toxic_marks(texts, bad)
    _, x = statistics(texts, pc.utf8_length(rows["text"]).to_pylist(), marks)
    if not len(x) or good.all() or not good.any():
        return Rules(boosting.fit(np.zeros((1, len(FEATURES))), np.ones(1), np.zeros(len(FEATURES)), trees=1), marks, 0.0)
    forest = boosting.fit(x, good.astype(float), np.array([-1 if f in FALLING else 0 for f in FEATURES]))
    return Rules(forest, marks, min(0.5, float(np.quantile(forest.probability(x[good]), 1 - keep_good))))


def _verdicts(batch: pa.RecordBatch, rules: Rules) -> dict:
    lengths = pc.utf8_length(column(batch, "text")).to_pylist()
    base, features = statistics(binary_column(batch, "text"), lengths, rules.marks)
    failed = (base[:, 0] < 20) | (100 * base[:, 4] > 30 * base[:, 0])
    score = rules.forest.probability(features)
    return dict(zip(BASE_COLUMNS, base.T, strict=True)) | {
        "base_failed": failed, "kept": ~failed & (score >= rules.threshold), "score": score}


def judge(documents: DataFrame, rules: Rules) -> DataFrame:
    """Statistics and verdict per document, in one pass without a shuffle.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and score.  A document fails the base
    rules with under 20 words or with over 30 % of its words in repeated
    8-word windows; it is then not kept whatever its score.  A null text
    counts as empty.  Each input row gives one row, repeated ids included.
    """
    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"),
                       lambda batch: _verdicts(batch, rules) | {"doc_id": column(batch, "doc_id")},
                       "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                       "n_repeat_words long, base_failed boolean, kept boolean, score double")


def keep_good(documents: DataFrame, rules: Rules) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""
    return filter_batches(documents, lambda batch: _verdicts(batch, rules)["kept"])


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict and statistics of every document."""
    documents = read_table(spark, data_dir, "documents")
    return judge(documents, fit_rules(documents, read_table(spark, data_dir, "labels")))
