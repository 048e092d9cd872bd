"""Documents whose ids are null or repeated lose nothing to each other.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from churnlens.llm import language_id, substring_dedup

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture
def rows():
    """A unique text shares its doc_id with a copy, others have none."""
    rng = random.Random(2)
    copied, unique = words(rng, 60), [words(rng, 90) for _ in range(3)]
    return [(1, copied, "en", "s", 0), (2, copied, "en", "s", 0), (2, unique[0], "en", "s", 0), (None, unique[1], "en", "s", 0), (None, unique[2], "en", "s", 0),
            (2, None, "en", "s", 0)], unique


def test_unique_texts_keep_every_word(spark, rows):
    table, unique = rows
    found = substring_dedup.remove_repeats(spark.createDataFrame(table, COLUMNS).coalesce(1)).collect()
    assert len(found) == 6 and sum(r.n_removed for r in found) == 60
    assert set(unique) <= {r.kept for r in found}


def test_near_copies_stage_keeps_unique_texts(spark, rows):
    import corpus_pipeline

    table, unique = rows
    left = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(table, COLUMNS).coalesce(1), "")
    assert left.columns == COLUMNS.replace(" long", "").replace(" string", "").split(", ")
    texts = [r.text for r in left.collect()]
    assert len(texts) == 5 and set(unique) <= set(texts)


def test_languages_learned_despite_a_repeated_id_without_text(spark, rows, tmp_path):
    spark.createDataFrame([*rows[0], (4, "½ ² ① 12", "en", "s", 0)], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    found = language_id.document_languages(spark, str(tmp_path)).collect()
    assert len(found) == 7 and sorted(r.lang_pred for r in found) == ["en"] * 5 + ["und"] * 2
