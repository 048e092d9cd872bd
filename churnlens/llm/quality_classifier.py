"""Quality scores by co-training a text classifier and a metadata classifier.

The text view sees a document's words and the look of its text, the metadata
view its source, language and length.  Both count how often their features
occur in good and in bad documents.  Over a few rounds each labels the
documents that it is sure of for the other, which counts them too.  Both are
then calibrated on labelled documents and their log odds added.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.text import binary_column, column, map_batches, read_table, word_hashes
from churnlens.operators.staging import stage

SLOTS = 1 << 16
#: Slots of the text view that hold words; the rest hold the look of the text.
WORD_SLOTS = SLOTS - 256
VIEWS = ("content", "metadata")


def _slots(words: list[bytes], room: int) -> np.ndarray:
    return np.unique(word_hashes(words) % np.uint64(room)).astype(np.uint16)


def content_features(raw: bytes | None) -> np.ndarray:
    """Slots of the distinct words, then of the shares of symbols, capitals, digits, repeats and repeated lines."""
    words = raw.split() if raw else []
    if not words:
        return np.array([SLOTS - 1], np.uint16)
    distinct, lines = set(words), raw.split(b"\n")
    size = len(raw)
    shares = [(size - len(raw.translate(None, kind))) / size for kind in (b"#*$%&|<>!", bytes(range(65, 91)), b"0123456789")]
    shares += [1 - len(distinct) / len(words), 1 - len(set(lines)) / len(lines)]
    look = [WORD_SLOTS + 40 * i + min(39, int(40 * x)) for i, x in enumerate(shares)]
    return np.concatenate([_slots([w.strip(b".,;:!?").lower() for w in distinct], WORD_SLOTS), np.array(look, np.uint16)])


def metadata_features(source: str | None, lang: str | None, length: int) -> np.ndarray:
    """Slots of the source, the language, their pair and the power of two of the length."""
    parts = [f"s{source}", f"l{lang}", f"p{source}/{lang}", f"n{int(length).bit_length()}"]
    return _slots([x.encode() for x in parts], SLOTS)


@dataclass(frozen=True)
class View:
    """Log odds per slot, and the weights that turn their summary into calibrated log odds."""

    counts: np.ndarray  # bad, good by slot
    totals: np.ndarray  # bad, good documents
    weights: np.ndarray

    def summary(self, slots: np.ndarray, own: int | None = None) -> np.ndarray:
        """Constant, mean, least, clearly bad and look of the log odds; ``own`` leaves a counted document's label out of its score."""
        counts, totals = self.counts[:, slots].astype(float), self.totals.astype(float)
        if own is not None:
            counts[own] = np.maximum(counts[own] - 1, 0)
            totals[own] -= 1
        share = totals[1] / max(totals.sum(), 1)
        prior = np.array([1 - share, share])[:, None] * 4 + 1e-3
        odds = np.log((counts[1] + prior[1]) / (counts[0] + prior[0])) - np.log(prior[1] / prior[0])[0]
        look = odds[slots >= WORD_SLOTS]
        return np.array([1.0, odds.mean(), np.sort(odds)[:3].mean(), np.minimum(odds + 2, 0).sum(), look.sum() if len(look) else 0.0])

    def odds(self, slots: np.ndarray) -> float:
        return float(np.clip(self.summary(slots) @ self.weights, -30, 30))


def calibrate(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Logistic regression by Newton steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights += np.linalg.solve(hessian, x.T @ (y - p) - ridge * weights)
    return weights


def _count(views: tuple[View, ...] | None, sure: float):
    """Per slot of each view, documents counted as bad and good: by label, or by what the other view is sure of."""
    schema = pa.schema([("view", pa.int32()), ("slot", pa.int32()), ("bad", pa.int64()), ("good", pa.int64())])

    def run(batches):
        counts = np.zeros((2, 2, SLOTS + 1), np.int64)  # the last slot counts documents
        for batch in batches:
            for label, *raw in zip(*(column(batch, c).to_pylist() for c in ("good", *VIEWS)), strict=True):
                found = [np.frombuffer(x, np.uint16) for x in raw]
                for k in (0, 1):
                    known = label
                    if known is None and views:
                        odds = views[1 - k].odds(found[1 - k])
                        known = odds > 0 if abs(odds) >= sure else None
                    if known is not None:
                        counts[k, int(known), found[k]] += 1
                        counts[k, int(known), SLOTS] += 1
        view, slot = np.nonzero(counts.sum(1))
        yield pa.RecordBatch.from_arrays([pa.array(view, pa.int32()), pa.array(slot, pa.int32()),
                                          pa.array(counts[view, 0, slot]), pa.array(counts[view, 1, slot])], schema=schema)

    return run


def co_train(features: DataFrame, rounds: int = 3, most_rows: int = 4000, sure: float = 4.0) -> tuple[View, ...]:
    """Trains both views over all rows of ``features``; good is null where a document has no label.

    From the second round on, a view also counts unlabelled documents for
    which the other's log odds are at least ``sure`` either way.  Calibration
    uses at most ``most_rows`` labelled documents, those of least hash.
    """
    sample = (features.where("good is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(most_rows)
              .select("good", *VIEWS).toArrow())
    labels = np.array(sample["good"].to_pylist(), int)
    views: tuple[View, ...] | None = None
    for _ in range(rounds):
        rows = (features.select("good", *VIEWS).mapInArrow(_count(views, sure), "view int, slot int, bad long, good long")
                .groupBy("view", "slot").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow())
        counts = np.zeros((2, 2, SLOTS + 1), np.int64)
        view, slot = rows["view"].to_numpy(), rows["slot"].to_numpy()
        counts[view, 0, slot], counts[view, 1, slot] = rows["bad"].to_numpy(), rows["good"].to_numpy()
        trained = []
        for k, name in enumerate(VIEWS):
            raw = View(counts[k, :, :SLOTS], counts[k, :, SLOTS], np.zeros(5))
            x = np.array([raw.summary(np.frombuffer(s, np.uint16), y) for s, y in zip(sample[name].to_pylist(), labels, strict=True)])
            trained.append(View(raw.counts, raw.totals, calibrate(x.reshape(-1, 5), labels)))
        views = tuple(trained)
    return views


def _known(labels: DataFrame, most_labels: int) -> DataFrame:
    """doc_id and good of at most about ``most_labels`` labelled documents, chosen by hash so that reruns agree."""
    known = labels.where("doc_id is not null and quality is not null")
    share = min(1.0, most_labels / max(1, known.count()))
    return (known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
            .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
            .agg(F.min((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good")))


def classify(documents: DataFrame, labels: DataFrame, most_labels: int = 50_000) -> DataFrame:
    """Scores every document; returns doc_id, content_score, metadata_score, score and good (score at least 0.5).

    Good means quality 1 and not toxic.  ``score`` joins both views' log odds
    less the share of good labels, which both contain.  Null texts and null
    metadata are features like any other.  Without labels all scores are 0.5.
    Each input row gives one row.  Both views learn from about ``most_labels``
    labels at most, which are sent to all tasks, and from all other documents by
    what the views are sure of.
    """
    def rows(batch):
        texts = binary_column(batch, "text")
        places = zip(column(batch, "source").to_pylist(), column(batch, "lang").to_pylist(), texts, strict=True)
        return {"doc_id": column(batch, "doc_id"), "content": pa.array([content_features(x).tobytes() for x in texts], pa.binary()),
                "metadata": pa.array([metadata_features(s, g, len(t or b"")).tobytes() for s, g, t in places], pa.binary())}

    found = map_batches(documents.select(F.col("doc_id").cast("long"), "text", "source", "lang"), rows,
                        "doc_id long, content binary, metadata binary")
    features = stage(found.join(F.broadcast(_known(labels, most_labels)), "doc_id", "left"), "views")
    views = co_train(features)
    bad, good = views[0].totals.tolist()
    share = float(np.log(good / bad)) if good and bad else 0.0

    def scores(batch):
        odds = np.array([[v.odds(np.frombuffer(x, np.uint16)) for x in column(batch, c).to_pylist()]
                         for v, c in zip(views, VIEWS, strict=True)]).reshape(2, -1)
        a, b, both = (1 / (1 + np.exp(-x)) for x in (*odds, odds.sum(0) - share))
        return {"doc_id": column(batch, "doc_id"), "content_score": a, "metadata_score": b, "score": both, "good": both >= 0.5}

    return map_batches(features.select("doc_id", *VIEWS), scores,
                       "doc_id long, content_score double, metadata_score double, score double, good boolean")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return classify(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
