"""The text operators on small rows built here, against brute force, round trips or held-out rows.

All texts are made up for the tests, deliberately broken ones included.
"""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from churnlens.llm import (boosting, components, decontamination, html_text, jaccard_join, language_id, lm_scoring,
                           quality_classifier, quality_rules, source_mixing, substring_dedup, text, token_counts)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"
ODD = [None, "", " \n\t ", "word", "a b c", "x" * 50_000, "né é b ﬁ", "one  two \x0b three"]


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 5))) for _ in range(n))


def frame(spark, texts, lang="en", source="s"):
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in enumerate(texts)], COLUMNS)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Odd texts, copies, near copies, shared passages and documents of repeated words."""
    rng = random.Random(5)
    base, passage = [words(rng, n) for n in (30, 80, 200, 15, 17)], words(rng, 40)
    near = []
    for text in base * 6:
        parts = text.split(" ")
        for _ in range(rng.randint(1, 3)):
            parts[rng.randrange(len(parts))] = "changed"
        near.append(" ".join(parts))
    shared = [f"{words(rng, rng.randint(0, 60))} {passage} {words(rng, rng.randint(0, 60))}" for _ in range(15)]
    return [*ODD, *base, *base, *near, *shared, "Ti ti Ti " * 60, "Ti ti Ti " * 61, words(rng, 5000)]


def test_repeated_runs_equal_brute_force(spark, texts):
    found = {r.doc_id: r for r in substring_dedup.remove_repeats(frame(spark, texts)).select("row.doc_id", "n_words", "n_removed", "kept").collect()}
    split = [(t or "").encode().split() for t in texts]
    first: dict[tuple, int] = {}
    for i, w in enumerate(split):
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    assert len(found) == len(texts)
    for i, w in enumerate(split):
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for k in range(j, j + 13)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        assert (found[i].n_words, found[i].n_removed, found[i].kept) == (len(w), len(gone), kept)


def test_similar_groups_equal_brute_force(spark, texts):
    rows = {r.doc_id: r for r in jaccard_join.similar_groups(frame(spark, texts)).collect()}
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    least[i] = least[j] = min(least[i], least[j])
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [rows[i].component_id for i in range(len(texts))] == least


def test_similar_groups_by_another_measure(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = frame(spark, [text, text + " " + " ".join(f"x{i}" for i in range(20))])
    assert {r.component_id for r in jaccard_join.similar_groups(docs).collect()} == {0, 1}
    assert {r.component_id for r in jaccard_join.similar_groups(docs, size=5, percent=80).collect()} == {0}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    found = dict(components.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_token_counts_equal_the_tokenizer(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = [*texts, "a  b<s> \n x ", " ", "▁", "x▁ y", " a", "</s> <unk>"]
    rows = {r.doc_id: r for r in token_counts.count_tokens(frame(spark, odd), path).collect()}
    assert rows == {r.doc_id: r for r in token_counts.count_tokens(frame(spark, odd), path, cache_chars=1).collect()}
    for i, text in enumerate(odd):
        expected = len(tokenizer.encode(text or ""))
        assert (rows[i].n_tokens, rows[i].n_bytes, rows[i].over_limit) == (expected, len((text or "").encode()), expected > 4096)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    letters = {"aa": "abcde", "bb": "defgh", "cc": "ghijk"}
    pairs = [(words(rng, 40, letters[k]), k) for k in letters for _ in range(40)]
    model = language_id.fit_languages([t for t, _ in pairs], [k for _, k in pairs])
    new = [(words(rng, 40, letters[k]), k) for k in letters for _ in range(10)]
    rows = sorted(language_id.identify(frame(spark, [t for t, _ in new] + [None, "", "12 !"]), model).collect())
    assert [r.lang_pred for r in rows] == [k for _, k in new] + ["und"] * 3
    assert all(0 <= r.score <= 1 for r in rows)


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, rng.choice([0, 3, 50, 400])) or None, "en", s, 0)
            for i, s in enumerate([None] * 50 + ["a"] * 400 + ["b"] * 100 + ["c"] * 30)]
    docs = spark.createDataFrame(rows, COLUMNS)
    found = source_mixing.mix(docs).toPandas()
    assert sorted(found.doc_id) == list(range(len(rows)))
    assert (found.taken <= 2 * found["size"]).all()
    found["source"] = [str(rows[i][3]) for i in found.doc_id]
    by = found.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert by.target.sum() == pytest.approx(1.5 * by["size"].sum())
    assert (by.target <= 2 * by["size"] + 1e-6).all()
    assert (abs(by.taken - by.target) <= 50).all()
    again = source_mixing.mix(docs.repartition(7)).toPandas()
    assert dict(zip(found.doc_id, found.taken)) == dict(zip(again.doc_id, again.taken))


def test_benchmark_passages_are_found_with_few_edits(spark):
    rng = random.Random(3)
    items = [(i, words(rng, 40)) for i in range(20)] + [(98, None), (99, "short")]
    edited = items[1][1][:60] + "ZZ" + items[1][1][61:]
    docs = [f"{words(rng, 300)} {items[0][1].upper()} {words(rng, 9)}", f"{words(rng, 100)}\n{edited} end", words(rng, 500), *ODD, items[2][1]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.contaminated(frame(spark, docs), benchmark).collect()}
    assert found == {(0, 0): 0, (1, 1): 2, (len(docs) - 1, 2): 0}
    assert decontamination.without_leaks(frame(spark, docs), benchmark).count() == len(docs) - 3


def test_passages_that_lack_a_character_at_the_edges_of_a_text(spark):
    rng = random.Random(8)
    passage = words(rng, 40)
    short = passage[:50] + passage[51:]
    docs = [f"{short} {words(rng, 200)}", f"{words(rng, 200)} {short}", short, passage[: len(passage) // 2]]
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.contaminated(frame(spark, docs), benchmark).collect()}
    assert {i: r.edits for i, r in rows.items()} == {0: 1, 1: 1, 2: 1}
    assert (rows[0].start, rows[1].stop, rows[2].start, rows[2].stop) == (0, len(docs[1]), 0, len(short))


def test_whole_article_with_short_sections_lists_and_headings():
    part = "<p>One more paragraph, with some commas, and enough words to count.</p>"
    body = f"<section>{part * 100}</section><section><h3>Short</h3>{part * 10}<ul><li>a</li></ul></section>"
    lines = 110 + 2
    for page in (f"<article>{body}</article>", f"<div class='layout has-sidebar'><article>{body}</article></div>",
                 f"<div class='widget'><main>{body}<div class='related'><article>{part}</article></div></main></div>"):
        assert len(html_text.main_text(page).split("\n")) == lines
    beside = html_text.main_text(f"<body><h3>Head</h3><div>{part * 20}</div><ul><li>a</li><li>b</li></ul></body>")
    assert beside.startswith("Head\n") and beside.endswith("\na\nb")


def test_article_text():
    page = """<html><head><title>t</title><style>p{}</style></head><body><nav><a href=/a>Menu, one</a></nav>
      <div class="cookie-notice"><p>We use cookies, many, many cookies, and you, dear reader, must agree.</p></div>
      <article><h1>Head &amp; tail</h1><p>First  block, with <b>bold</b>\n text &lt;here&gt;.<br>More, of it.<p>Second one, longer than before.</article>
      <section id="comments"><p>I think, as a reader, that this is long, really long, and so, so good.</p></section>
      <form><p>Name, please</p></form><footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page) == "Head & tail\nFirst block, with bold text <here>. More, of it.\nSecond one, longer than before."
    assert [html_text.main_text(x) for x in (None, "", "<p>", "just text", "<p>open", "a < b")] == ["", "", "", "just text", "open", "a < b"]


def test_trees_keep_monotonic_signs():
    rng = np.random.default_rng(0)
    x = rng.random((2000, 3))
    y = (x[:, 0] + 0.3 * np.sin(20 * x[:, 1]) + 0.2 * rng.random(2000) < 0.6).astype(float)
    forest = boosting.fit(x, y, np.array([-1, 0, 0]))
    grid = np.repeat(rng.random((50, 1, 3)), 40, 1)
    grid[:, :, 0] = np.linspace(0, 1, 40)
    assert (np.diff(forest.margin(grid.reshape(-1, 3)).reshape(50, 40), axis=1) <= 1e-12).all()
    assert ((forest.probability(x) > 0.5) == y).mean() > 0.85


def judged(spark, count: int = 400):
    """Good texts, texts of symbols, and toxic ones with a marker word, with labels for half of them."""
    rng = random.Random(4)
    kinds = [i % 4 for i in range(count)]
    texts = [words(rng, 60) if k < 2 else words(rng, 60).replace(" ", "&&& ") if k == 2 else words(rng, 30) + " zzyx " + words(rng, 30) for k in kinds]
    labels = spark.createDataFrame([(i, int(k != 2), int(k == 3)) for i, k in enumerate(kinds) if i % 8 < 4], "doc_id long, quality int, toxic int")
    return frame(spark, [*texts, *ODD]), labels, kinds


def test_quality_rules_and_classifier_on_unlabelled_texts(spark):
    docs, labels, kinds = judged(spark)
    verdicts = {r.doc_id: r for r in quality_rules.judge(docs, quality_rules.fit_rules(docs, labels)).collect()}
    scores = {r.doc_id: r for r in quality_classifier.classify(docs, labels).collect()}
    assert len(verdicts) == len(scores) == len(kinds) + len(ODD)
    new = [i for i in range(len(kinds)) if i % 8 >= 4]
    assert np.mean([verdicts[i].kept == (kinds[i] < 2) for i in new]) > 0.95
    assert np.mean([scores[i].good == (kinds[i] < 2) for i in new]) > 0.9
    assert all(verdicts[i].base_failed and not verdicts[i].kept for i in range(len(kinds), len(kinds) + len(ODD)))


def test_statistics_by_hand():
    text = "a b c d e f g h\na b c d e f g h\n\n x# y"
    base, _ = quality_rules.statistics([text.encode(), None], [len(text), None], frozenset())
    assert base.tolist() == [[18, 19, 1, 1, 16], [0, 0, 0, 0, 0]]


def test_language_model_prefers_texts_like_the_target(spark):
    rng = random.Random(6)
    texts = [words(rng, 80, "abc" if i % 2 else "xyz") for i in range(100)]
    docs = frame(spark, [*texts, *ODD])
    target = spark.createDataFrame([(i,) for i in range(1, 60, 2)], "doc_id long")
    rows = {r.doc_id: r for r in lm_scoring.score(docs, target).collect()}
    assert max(rows[i].score for i in range(61, 100, 2)) < min(rows[i].score for i in range(60, 100, 2))
    assert rows[100].score is None and rows[100].n_words == 0


def test_language_model_counts_every_word_and_pair(spark, monkeypatch):
    rng = random.Random(7)
    # More different words than 2**16 and more pairs than 2**18, so tables of a fixed size would merge some.
    texts = [" ".join(f"w{rng.randrange(120_000)}" for _ in range(3000)) for _ in range(120)] + ODD
    docs, good = frame(spark, texts), set(range(0, 120, 3))
    # Small blocks and ranges, so that a text's words are answered by several ranges.
    monkeypatch.setattr(lm_scoring, "BLOCK", 1 << 17)
    monkeypatch.setattr(lm_scoring, "RANGE", 1 << 17)
    target = spark.createDataFrame([(i,) for i in good], "doc_id long")
    rows = {r.doc_id: r for r in lm_scoring.score(docs, target).collect()}
    split = [(t or "").encode().lower().split() for t in texts]
    counts = [Counter(), Counter()]
    for i, w in enumerate(split):
        for model in counts[: 1 + (i in good)]:
            model.update(w)
            model.update(zip(w, w[1:]))
    totals = [sum(n for k, n in c.items() if isinstance(k, bytes)) for c in counts]
    size = 1 + sum(isinstance(k, bytes) for k in counts[0])
    assert len(rows) == len(texts) and size > 1 << 16 and len(counts[0]) > 1 << 18
    for i, w in enumerate(split):
        sums = [0.0, 0.0]
        # A text that the target counted is scored as if it had not.
        own = Counter(w) + Counter(zip(w, w[1:])) if i in good else Counter()
        others = totals[1] - len(w) * (i in good)
        for a, b in zip(w, w[1:]):
            base = (counts[0][b] + 1) / (totals[0] + size)
            for k, single in enumerate((base, (counts[1][b] - own[b] + size * base) / (others + size))):
                less = own if k else Counter()
                sums[k] -= math.log((counts[k][a, b] - less[a, b] + 100 * single) / (counts[k][a] - less[a] + 100))
        expected = [x / (len(w) - 1) for x in sums] if len(w) > 1 else [None, None]
        assert rows[i].n_words == len(w)
        assert [rows[i].background_loss, rows[i].target_loss] == (pytest.approx(expected) if len(w) > 1 else expected)


def test_empty_tables_and_clashing_columns(spark):
    none = frame(spark, []).selectExpr("*", "'x' as node", "1 as start", "2 as label", "3 as size")
    assert substring_dedup.remove_repeats(none).count() == 0
    assert jaccard_join.similar_groups(none).count() == 0
    assert source_mixing.mix(none).count() == 0
    assert lm_scoring.score(none, none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_rules.judge(none, quality_rules.fit_rules(none, labels)).count() == 0
    assert quality_classifier.classify(none, labels).count() == 0
    assert decontamination.contaminated(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    docs, labels, kinds = judged(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, docs.first().text)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, apply in corpus_pipeline.STAGES[:-1]:
        table = apply(spark, table, str(tmp_path))
        assert table.columns == docs.columns
    left = {r.doc_id for r in table.collect()}
    good = {i for i, k in enumerate(kinds) if k < 2}
    assert 0 not in left and len(left & good) > 0.97 * len(good) and len(left - good) < 5


def test_mix_stage_with_null_and_repeated_ids(spark):
    import corpus_pipeline

    rng = random.Random(9)
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else i, f"t{i} {words(rng, 30)}", "en", "ab"[i % 2], 0) for i in range(120)]
    docs = spark.createDataFrame(rows, COLUMNS)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == [*docs.columns, "copies"]
    found = mixed.collect()
    assert len({r.text for r in found}) == len(found) and {r.doc_id for r in found} >= {None, 7}
    assert abs(sum(r.copies * len(r.text.split()) for r in found) - 1.5 * 120 * 31) <= 62


def test_large_group_of_near_copies_writes_no_more_links_than_members(spark):
    rng = random.Random(8)
    base = words(rng, 60).split(" ")
    texts = [" ".join(rng.choice("xyz") + w if rng.random() < 0.03 else w for w in base) for _ in range(400)]
    docs = frame(spark, texts).select("doc_id", "text")
    rows = jaccard_join.map_batches(docs, jaccard_join._set_rows(4, 85), "doc_id long, n long, node long, first binary, sketch binary")
    sets = jaccard_join.stage(rows, "test_sets")
    links = jaccard_join._links(docs, sets, 4, 85).distinct().count()
    nodes = sets.select("node").distinct().count()
    assert 0 < links < 3 * nodes
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(docs).collect()}
    shingles = [frozenset(jaccard_join.shingles(t.encode()).tolist()) for t in texts]
    root = list(range(400))
    for i in range(400):
        for j in range(i):
            if 100 * len(shingles[i] & shingles[j]) >= 85 * len(shingles[i] | shingles[j]) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    assert found == dict(enumerate(root))
    assert len(set(root)) > 5


def test_blocks_read_in_several_runs_are_told_apart(spark):
    texts = [b"a b", b"b c", None, b"a a b"]
    rows = pa.table({"text": pa.array(texts, pa.binary()).cast(pa.string()), "good": [True, False, False, True], "block": [0, 0, 0, 0], "row": [0, 1, 2, 3]})
    # The last two rows are read first, then the first two.
    parts = [rows.slice(2).to_batches()[0], rows.slice(0, 2).to_batches()[0]]
    unit = lm_scoring.lowest_bit(0)
    sent = pa.Table.from_batches(lm_scoring._ask(1, unit)(iter(parts)))
    assert sent["start"].to_pylist() == [2, 0]
    totals = lm_scoring._answer(unit)(sent).to_pydict()
    assert (totals["words"][-1], totals["in_background"][-1], totals["in_target"][-1]) == (3, 7, 5)
    whole = pa.Table.from_batches(lm_scoring._ask(1, unit)(iter(rows.to_batches())))
    table = rows.append_column("doc_id", pa.array(range(4)))
    found = [lm_scoring._losses([7, 5], 4, 100.0, unit)(table, pa.Table.from_pydict(lm_scoring._answer(unit)(x).slice(0, len(x)).to_pydict()))
             for x in (sent, whole)]
    assert found[0].equals(found[1]) and found[0]["n_words"].to_pylist() == [2, 2, 0, 3]


def test_target_documents_score_like_their_equals(spark):
    rng = random.Random(11)
    docs = frame(spark, [words(rng, 60) for _ in range(200)])
    rows = lm_scoring.score(docs, docs.where("doc_id % 2 = 0").select("doc_id")).collect()
    inside, outside = (np.mean([r.score for r in rows if r.doc_id % 2 == x]) for x in (0, 1))
    assert abs(inside - outside) < 0.02


def test_long_texts_reach_workers_in_small_batches(spark):
    docs = spark.range(0, 3000, 1, 1).selectExpr("id", "repeat('word ', 4000) as text")
    sizes = text.map_batches(docs, lambda b: {"n": [b.num_rows], "size": [b.nbytes]}, "n long, size long").collect()
    assert sum(r.n for r in sizes) == 3000 and max(r.size for r in sizes) < 1.1 * text.BATCH_BYTES
    whole = text.filter_batches(docs, lambda b: np.full(b.num_rows, b.nbytes < 1.1 * text.BATCH_BYTES))
    assert whole.count() == 3000
