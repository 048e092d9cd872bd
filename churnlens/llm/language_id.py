"""Language identification with a string kernel over n-gram presence.

Two texts are alike by the n-grams, of one to four bytes, that both contain
(a blended spectrum kernel).  Training maps texts to their kernel values with
a few landmark texts (the Nystroem method) and fits one ridge regression per
language on that map.  The kernel is linear in the presence vectors, so the
landmarks fold into one weight per n-gram and language, and a batch of texts
is scored by one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.text import column, map_batches, read_table

LENGTHS = (1, 2, 3, 4)
SLOT_BITS = 13
SLOTS = 1 << SLOT_BITS
UNKNOWN = "und"


@dataclass(frozen=True)
class Languages:
    names: list[str]
    weights: np.ndarray  # n-gram slots by languages
    bias: np.ndarray


def presence(texts: list[str]) -> np.ndarray:
    """Per text, which n-gram slots occur in it; each length's part is scaled to unit length."""
    out = np.zeros((len(texts), len(LENGTHS), SLOTS), np.float32)
    for i, text in enumerate(texts):
        raw = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
        code = raw
        for k, n in enumerate(LENGTHS):
            if k:
                code = (code[:-1] << np.uint32(8)) | raw[n - 1 :]
            if not len(code):
                break
            slots = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)
            out[i, k, slots] = 1
    out /= np.sqrt(np.maximum(out.sum(2, keepdims=True), 1) * len(LENGTHS))
    return out.reshape(len(texts), -1)


def fit_languages(texts: list[str], languages: list[str], landmarks: int = 200, ridge: float = 0.1,
                  batch: int = 128) -> Languages:
    """One-versus-rest kernel ridge regression on the landmark map; the first texts of each language are landmarks."""
    names = sorted(set(languages))
    if not names:
        return Languages([], np.zeros((len(LENGTHS) * SLOTS, 0), np.float32), np.zeros(0))
    target = np.array(languages)[:, None] == np.array(names)
    order = np.argsort(np.max(np.where(target, np.cumsum(target, 0), 0), 1), kind="stable")[:landmarks]
    base = presence([texts[i] for i in order])
    values, vectors = np.linalg.eigh((base @ base.T).astype(float))
    keep = values > 1e-6 * values[-1]
    into = (vectors[:, keep] / np.sqrt(values[keep])).astype(np.float32)
    kernel = np.concatenate([presence(texts[i : i + batch]) @ base.T for i in range(0, len(texts), batch)])
    mapped = np.hstack([kernel @ into, np.ones((len(texts), 1))]).astype(float)
    solved = np.linalg.solve(mapped.T @ mapped + ridge * np.eye(mapped.shape[1]), mapped.T @ target)
    return Languages(names, base.T @ (into @ solved[:-1].astype(np.float32)), solved[-1])


def identify(documents: DataFrame, languages: Languages, batch: int = 64) -> DataFrame:
    """Predicts each whole text's language; returns doc_id, lang_pred and score, one row per input row.

    ``score`` is the winning regression's value, cut to 0 to 1.  A text that is
    null or has no letter is ``und`` with score 0, as is every text if no
    language was learned.  Rows that repeat a doc_id are predicted each by its own text.
    """
    def rows(piece):
        texts = [x or "" for x in column(piece, "text").to_pylist()]
        found, scores = [], []
        for at in range(0, len(texts), batch):
            part = texts[at : at + batch]
            values = presence(part) @ languages.weights + languages.bias
            for text, row in zip(part, values, strict=True):
                known = bool(languages.names) and any(map(str.isalpha, text))
                best = int(np.argmax(row)) if known else 0
                found.append(languages.names[best] if known else UNKNOWN)
                scores.append(float(np.clip(row[best], 0, 1)) if known else 0.0)
        return {"doc_id": column(piece, "doc_id"), "lang_pred": found, "score": scores}

    return map_batches(documents.select("doc_id", "text"), rows, "doc_id long, lang_pred string, score double", 512)


def held_out() -> F.Column:
    """A third of the documents, by a checksum of doc_id, that training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str, most_rows: int = 3000) -> DataFrame:
    """Language of every document, learned from at most ``most_rows`` labelled documents that aren't held out."""
    documents = read_table(spark, data_dir, "documents").withColumn("doc_id", F.col("doc_id").cast("long"))
    chosen = (documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & ~held_out())
              .select("doc_id", "lang").orderBy(F.xxhash64("doc_id"), "doc_id", "lang").limit(most_rows))
    rows = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id")
    languages = fit_languages(rows["text"].to_pylist(), rows["lang"].to_pylist())
    return identify(documents, languages).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
