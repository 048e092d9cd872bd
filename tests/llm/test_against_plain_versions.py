"""Text operators against plain versions written out here, on random small rows made up for the tests."""

from __future__ import annotations

import html
import random
import re
from collections import Counter

import numpy as np
import pytest

from churnlens.llm import decontamination, html_text, language_id, quality_classifier, quality_rules, source_mixing

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 5))) for _ in range(n))


def fewest_edits(passage: str, text: str) -> int:
    """Edits between the passage and the part of the text most like it."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j - 1] + (a != b), last[j] + 1, row[-1] + 1))
    return min(row)


def edited(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at, kind = rng.randrange(len(text)), rng.randrange(3)
        text = text[:at] + ("Z" if kind else "") + text[at + (kind < 2) :]
    return text


def test_leaked_passages_equal_alignment_with_every_passage(spark):
    rng = random.Random(21)
    items = [(i, words(rng, rng.choice([6, 8, 12, 20, 30]))) for i in range(12)] + [(50, "who, me?"), (51, ""), (52, None)]
    docs = ["who,  ME?", "and who, me? no", None, ""]
    for _ in range(60):
        passage = items[rng.randrange(12)][1]
        docs.append(" ".join([words(rng, rng.randint(0, 20)), edited(rng, passage, rng.randint(0, 3)), words(rng, rng.randint(0, 20))]).strip())
    expected = {(0, 50): 0}
    for i, text in enumerate(docs):
        plain = " ".join((text or "").lower().split())
        for item, passage in items[:12]:
            if len(passage) >= 20 and plain and (edits := fewest_edits(passage, plain)) <= int(0.05 * len(passage)):
                expected[i, item] = edits
    table = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(docs)], COLUMNS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.contaminated(table, benchmark).collect()}
    assert found == expected and len(expected) > 20
    left = {r.doc_id for r in decontamination.without_leaks(table, benchmark).collect()}
    assert left == set(range(len(docs))) - {i for i, _ in expected}


def test_text_statistics_equal_plain_counts():
    rng = random.Random(22)
    for _ in range(200):
        lines = [words(rng, rng.randint(0, 12), "ab#é<") for _ in range(rng.randint(0, 8))]
        text = "\n".join(rng.choice([x, x, lines[0], " \t"]) for x in lines)
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
        times = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 8)}
        full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        base, features = quality_rules.statistics([text.encode()], [len(text)], frozenset())
        assert base[0].tolist() == [len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
                                    len(full) - len(set(full)), len(repeated)]
        top = max(Counter(found).values()) / len(found) if found else 0
        assert features[0][quality_rules.FEATURES.index("top_share")] == pytest.approx(top)


def test_article_text_comes_back_from_generated_pages():
    rng = random.Random(23)
    kept = ["share-price", "search-methods", "social-history", "has-comments", "notice-period", "lead", ""]
    dropped = ["share-buttons", "comments", "ad", "ad-slot", "related-posts", "newsletterSignup", "comment-12"]
    for _ in range(100):
        blocks, parts = [], []
        for _ in range(rng.randint(3, 12)):
            text = words(rng, rng.randint(1, 40), "abc,é&<")
            blocks.append(text)
            tag, name = rng.choice(["p", "h2", "div", "section"]), rng.choice(kept)
            parts.append(f'<{tag} class="{name}">{html.escape(text).replace(" ", rng.choice([" ", chr(10), "  "]))}</{tag}>')
            if rng.random() < 0.4:
                parts.append(f'<div class="x {rng.choice(dropped)}"><p>{words(rng, 30)}, {words(rng, 5)}</p></div>'.replace("x ", "", 1))
        head = words(rng, 4)
        deep = rng.randint(0, 4)
        page = (f'<body><header>Site</header><nav><a href="/">Home</a></nav><div class="widget-sidebar">{words(rng, 20)}</div><article>'
                f'{"<div>" * deep}<header><h1>{head}</h1></header>{"</div>" * deep}{"".join(parts)}<footer>by me</footer></article>'
                f'<section id="comments"><article><p>{words(rng, 60)}, {words(rng, 60)}</p></article></section></body>')
        assert html_text.main_text(page) == "\n".join([head, *blocks])


def test_mix_rates_equal_a_search_for_the_multiplier(spark):
    rng = random.Random(24)
    sizes = {s: [rng.choice([0, 1, 7, 30, 400, 5000]) for _ in range(n)] for s, n in ((None, 60), ("a", 200), ("b", 9), ("c", 30), ("d", 5))}
    shares = {None: 0.3, "a": 1.7, "b": 1.0, "c": 2.0, "d": 0.0}
    targets = [(s, sum(x), len(x), shares[s] * sum(x)) for s, x in sizes.items()]
    histogram = spark.createDataFrame([(s, k, n) for s, x in sizes.items() for k, n in Counter(x).items()], "source string, size long, n long")
    found = source_mixing.multipliers(histogram, spark.createDataFrame(targets, "source string, source_size long, n_docs long, target double"))
    rows = {r.source: r.multiplier for r in found.collect()}
    assert len(rows) == len(targets) and (rows["c"], rows["d"]) == (float("inf"), float("-inf"))
    for source in (None, "a", "b"):
        x = np.array(sizes[source], float)
        low, high = -100.0, 100.0
        for _ in range(100):
            middle = (low + high) / 2
            taken = (x * 2 / (1 + np.exp(-middle * x / (x + x.mean())))).sum()
            low, high = (middle, high) if taken < shares[source] * x.sum() else (low, middle)
        assert rows[source] == pytest.approx(low, abs=1e-6)


def test_both_views_teach_each_other_where_metadata_tells_quality(spark):
    rng = random.Random(25)
    rows, labels = [], []
    for i in range(1200):
        good = i % 2 == 0
        rows.append((i, words(rng, 40, "abcd" if good else "cdef"), "en", "books" if good else "spam", 0))
        if i % 10 < 2:
            labels.append((i, int(good), 0))
    docs, known = spark.createDataFrame(rows, COLUMNS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    scores = quality_classifier.classify(docs, known).toPandas().set_index("doc_id")
    assert ((scores.score >= 0.5) == (scores.index % 2 == 0)).all()
    features = spark.createDataFrame(
        [(i, i % 2 == 0 if i % 10 < 2 else None, bytearray(quality_classifier.content_features(t.encode()).tobytes()),
          bytearray(quality_classifier.metadata_features(s, g, len(t)).tobytes())) for i, t, g, s, _ in rows],
        "doc_id long, good boolean, content binary, metadata binary")
    once, more = (quality_classifier.co_train(features, rounds=n) for n in (1, 3))
    # Each view has counted documents without a label, of which only the other view could be sure.
    assert [int(v.totals.sum()) for v in once] == [len(labels)] * 2
    assert all(v.totals.min() > 2 * len(labels) for v in more)
    assert quality_classifier._known(known, 100).count() < 150


def test_languages_are_not_learned_from_held_out_documents(spark, tmp_path):
    import zlib

    rng = random.Random(26)
    letters = {"aa": "abcde", "bb": "defgh", "cc": "ghijk"}
    rows = [(i, words(rng, 30, letters[k]), k, "s", 0) for i, k in enumerate(list(letters) * 60)] + [(900, None, "aa", "s", 0), (901, "½ ² 7", "aa", "s", 0)]
    held = {r[0] for r in rows if zlib.crc32(str(r[0]).encode()) % 3 == 1}
    results = []
    for name in ("right", "wrong"):
        told = [(i, t, "zz" if name == "wrong" and i in held else k, s, n) for i, t, k, s, n in rows]
        spark.createDataFrame(told, COLUMNS).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        results.append({r.doc_id: (r.held_out, r.lang_pred) for r in language_id.document_languages(spark, f"{tmp_path}/{name}").collect()})
    assert results[0] == results[1]
    assert {i for i, (out, _) in results[0].items() if out} == held
    assert np.mean([results[0][i][1] == k for i, _, k, *_ in rows[:-2] if i in held]) > 0.95
    assert results[0][900][1] == results[0][901][1] == "und"
