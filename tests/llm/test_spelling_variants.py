"""Spelling variants against a comparison of all words.  All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from churnlens.llm import spelling_variants

SCHEMA = "text string, word string, n int"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])


def compare_all(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    n = {w: c for w, c in Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")).items() if len(w) >= 6 and c >= 5}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {w: top if (top := min(near[w], key=lambda x: (-n[x], x), default=w)) != w and n[top] >= 5 * n[w] else None for w in n}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.fixture
def texts():
    rng = random.Random(4)
    out = [None, "", "12 – ½ ", "ab" * 40_000 + " " + "ab" * 40_000 + "a", "word,word"] + ["ba" * 30_000] * 5 + ["ba" * 29_999 + "b"] * 30
    # Chains of slips, each much rarer than the last, and words of few letters, many of which are near each other.
    for word, n in (("straße", 700), ("strase", 130), ("strasse", 20), ("stresse", 5), ("aaaaaa", 6), ("aaaaaaa", 40), ("aaaaaaaa", 300), ("Überall", 30), ("überall", 5)):
        out += [word] * n
    words = ["".join(rng.choices("abÀ", k=rng.randint(6, 9))) for _ in range(400)]
    out += [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(400)], k=100)) for _ in range(100)]
    rng.shuffle(out)
    return out


def test_equals_a_comparison_of_all_words(spark, texts):
    found = spelling_variants.spelling_variants(spark.createDataFrame([(t, "z", 1) for t in texts], SCHEMA)).collect()
    want = compare_all(texts)
    assert len(found) == len(want)
    assert set(map(tuple, found)) == want
    assert ("stresse", "strasse") not in want and any(form and form != root for _, form, root, *_ in want)


def test_worker_may_start_new_acceptors(spark, texts, monkeypatch):
    monkeypatch.setattr(spelling_variants, "STATES", 3)
    found = spelling_variants.spelling_variants(spark.createDataFrame([(t, "z", 1) for t in texts], SCHEMA)).collect()
    assert set(map(tuple, found)) == compare_all(texts)


def test_no_words(spark):
    for rows in ([], [(None, "z", 1)], [("short words only", "z", 1)]):
        assert spelling_variants.spelling_variants(spark.createDataFrame(rows, SCHEMA)).collect() == []
