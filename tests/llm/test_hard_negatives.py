"""Hard negatives against a search of all rows.  All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>, score string"


def search(rows, anchors, positives=5, negatives=10):
    """All rows in order of score for each anchor."""
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, a_label, a_vector in (r for r in rows if r[0] in anchors):
        scored = sorted((-sum(x * y for x, y in zip(a_vector, v, strict=True)), i, label) for i, label, v in rows if i != a and len(v) == len(a_vector))
        for top, p, _ in [s for s in scored if s[2] == a_label][:positives]:
            fit = [(i, -s) for s, i, label in scored if label != a_label and 30 * -top <= 100 * -s <= 90 * -top][:negatives]
            out |= {(a, p, rank, i, -top, s) for rank, (i, s) in enumerate(fit, 1)}
    return out


def mined(spark, rows, anchors):
    found = hard_negatives.mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(*anchors)).collect()
    assert len(found) == len(set(found))
    return set(map(tuple, found))


@pytest.fixture
def rows():
    rng = np.random.default_rng(3)
    # One label holds most rows; coarse steps make many scores equal, and some vectors are zero.
    vectors = np.round(rng.normal(size=(400, 6)) * 2) / 4
    vectors[::50] = 0
    labels = np.where(rng.random(400) < 0.6, 0, rng.integers(1, 4, 400))
    return [(i, int(label), v.tolist(), "z") for i, (label, v) in enumerate(zip(labels, vectors, strict=True))]


def test_equals_a_search_of_all_rows(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 37)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 5)
    anchors = list(range(0, 400, 10))
    want = search(rows, anchors)
    assert len(want) > 500
    assert mined(spark, rows, anchors) == want


def test_odd_rows(spark, rows):
    odd = [(1000, None, [1.0] * 6, "z"), (1001, 1, None, "z"), (1002, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0], "z"), (1003, 1, [math.nan] * 6, "z"),
           (1004, 1, [math.inf] * 6, "z"), (1005, 1, [1.0, 2.0], "z"), (1006, 1, [2.0, 2.0], "z"), (1007, 2, [1.0, 1.0], "z"), (1008, 2, [], "z"),
           (1009, 1, [1e5] * 6, "z"), (1010, 2, [6e4] * 6, "z"), (1011, 1, [9e4] * 6, "z")]
    anchors = [0, 7, 8, *range(1000, 1012)]
    want = search(rows + odd, anchors)
    assert any(a == 1005 for a, *_ in want) and any(a == 1009 for a, *_ in want)
    assert mined(spark, rows + odd, anchors) == want


def test_repeated_anchor_counts_once_and_is_not_its_own_partner(spark):
    rows = [(1, 0, [1.0], "z"), (1, 0, [1.0], "z"), (2, 0, [1.0], "z"), (3, 1, [0.5], "z"), (3, 1, [0.5], "z")]
    found = sorted(hard_negatives.mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 1).collect())
    assert [tuple(r) for r in found] == [(1, 2, 1, 3, 65536, 32768), (1, 2, 2, 3, 65536, 32768)]


def test_empty_table(spark):
    assert mined(spark, [], [1]) == set()
