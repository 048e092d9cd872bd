"""Words grouped with the commoner word that they are a slip of.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  The words of the corpus form a minimal finite-state acceptor; composed
with a transducer that allows one edit, and with itself again, it accepts exactly
the pairs of near words.

The acceptor is dealt out by initial state.  A word enters once for each stretch
of a few characters that an edit may lie in, with the rest of the word in front:
the rest leads to a state, and all words that reach it meet in one partition.  Such
a group holds words that differ in one short stretch only, so none grows large.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.text import column, map_batches
from churnlens.operators.ranking import global_row_number
from churnlens.operators.staging import mark, release, stage

# Most characters that an edit is looked for in at once.
STRETCH = 4
# States after which a worker starts a new acceptor.
STATES = 200_000
# Latin-1 letters, A to Z in lower case; everything else becomes a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def letter_runs(text: str) -> list[bytes]:
    """The runs of the characters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, a byte per character."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, shortest: int, least: int) -> DataFrame:
    """How often each run of at least ``shortest`` letters occurs (word, n), from ``least`` times on."""
    def count(batch: pa.RecordBatch) -> dict:
        found = Counter()
        for text in column(batch, "text").to_pylist():
            found.update(w for w in letter_runs(text or "") if len(w) >= shortest)
        return {"word": [w.decode("latin-1") for w in found], "n": list(found.values())}

    counts = map_batches(docs.select("text"), count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class Acceptor:
    """A minimal acyclic automaton; equal states are kept once, whichever group they come from."""

    def __init__(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple[bool, dict[int, int]]] = []
        self._shared: dict[tuple[int, int], list[bytes]] = {}
        self._near: dict[int, list[tuple[bytes, bytes]]] = {}

    def add(self, words: list[bytes], at: int = 0) -> int:
        """The state that accepts what the sorted words have from position ``at`` on."""
        final = len(words[0]) == at
        arcs = tuple((c, self.add(list(group), at + 1)) for c, group in groupby(words[final:], key=itemgetter(at)))
        if (final, arcs) not in self.numbers:
            self.numbers[final, arcs] = len(self.states)
            self.states.append((final, dict(arcs)))
        return self.numbers[final, arcs]

    def shared(self, a: int, b: int) -> list[bytes]:
        """What both states accept: the paths after the edit, on which the transducer only copies."""
        if (a, b) not in self._shared:
            (final, arcs), (also_final, others) = self.states[a], self.states[b]
            self._shared[a, b] = [b""] * (final and also_final) + [
                bytes([c]) + rest for c in arcs.keys() & others.keys() for rest in self.shared(arcs[c], others[c])]
        return self._shared[a, b]

    def near(self, state: int) -> list[tuple[bytes, bytes]]:
        """All accepted pairs one edit apart, each once: the shorter, or smaller, word first."""
        if state not in self._near:
            arcs = self.states[state][1]
            copied = [(bytes([c]) + a, bytes([c]) + b) for c, to in arcs.items() for a, b in self.near(to)]
            replaced = [(bytes([c]) + rest, bytes([d]) + rest) for c in arcs for d in arcs if c < d for rest in self.shared(arcs[c], arcs[d])]
            # Where a letter repeats, only its last place counts as the inserted one.
            inserted = [(rest, bytes([c]) + rest) for c, to in arcs.items() for rest in self.shared(state, to) if rest[:1] != bytes([c])]
            self._near[state] = copied + replaced + inserted
        return self._near[state]


def _stretches(word: bytes, size: int) -> Iterator[tuple[bytes, bytes, int, bool]]:
    """(initial state, stretch, its length in a word of ``size``, whether it is the last one).

    Words of ``size`` and of one character more are cut alike, a longer word having
    the additional character in the stretch itself.  Digests name the states and
    grow along the word, so very long words take time in proportion."""
    more, parts = len(word) - size, -(-size // STRETCH)
    cuts = [size * i // parts for i in range(parts + 1)]
    after, ends = xxhash.xxh3_128(seed=size), []
    for i in reversed(range(parts)):
        ends.append(after.digest())
        after.update(word[cuts[i] + more : cuts[i + 1] + more])
    before = xxhash.xxh3_128(seed=size)
    for i in range(parts):
        yield before.digest() + ends[-1 - i], word[cuts[i] : cuts[i + 1] + more], cuts[i + 1] - cuts[i], i == parts - 1
        before.update(word[cuts[i] : cuts[i + 1]])


def near_words(vocabulary: DataFrame, shortest: int) -> DataFrame:
    """For each word that has near ones, their number and the commonest of them.

    ``vocabulary`` has id, word and n, with ids in the order of the words; returns
    id, n_near and ``top`` (n, minus id)."""
    def deal(batch: pa.RecordBatch) -> dict:
        out = []
        for word_id, word, n in zip(*(column(batch, c).to_pylist() for c in ("id", "word", "n")), strict=True):
            letters = word.encode("latin-1")
            for size in range(max(len(letters) - 1, shortest), len(letters) + 1):
                out += [(*part, word_id, n) for part in _stretches(letters, size)]
        return dict(zip(("state", "stretch", "width", "last", "id", "n"), zip(*out, strict=True), strict=True)) if out else None

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acceptor = Acceptor()

        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

        out: list[tuple] = []

        def flush() -> pa.RecordBatch:
            columns = [pa.array(x, pa.int64()) for x in zip(*out, strict=True)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, ["id", "n_near", "top_n", "top_id"])

        for _, group in groupby(rows(), key=itemgetter(0)):
            group = list(group)
            if len(group) == 1:
                continue
            width, last = group[0][2:4]
            words = {stretch: (word_id, n) for _, stretch, _, _, word_id, n in group}
            found: dict[int, tuple[int, tuple[int, int]]] = {}
            for a, b in acceptor.near(acceptor.add(list(words))):
                # Two longer words meet again where their own length is cut; a character behind the stretch belongs to the next one.
                if len(a) > width or (not last and b[:-1] == a):
                    continue
                for (one, _), (other, n) in ((words[a], words[b]), (words[b], words[a])):
                    count, top = found.get(one, (0, (0, 0)))
                    found[one] = count + 1, max(top, (n, -other))
            out += [(one, count, n, other) for one, (count, (n, other)) in found.items()]
            if len(out) >= 10_000:
                yield flush()
            if len(acceptor.states) > STATES:
                acceptor = Acceptor()
        if out:
            yield flush()

    dealt = map_batches(vocabulary.select("id", "word", "n"), deal, "state binary, stretch binary, width int, last boolean, id long, n long")
    met = dealt.repartition("state").sortWithinPartitions("state", "stretch").mapInArrow(meet, "id long, n_near long, top_n long, top_id long")
    return met.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max(F.struct("top_n", "top_id")).alias("top"))


def _roots(links: DataFrame) -> DataFrame:
    """Where each chain of links (id, root) ends.  Every pass doubles the steps taken."""
    since = mark()
    while True:
        further = links.select(F.col("id").alias("root"), F.col("root").alias("next"))
        joined = stage(links.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        release(links.sparkSession, since, joined)
        links = joined.select("id", "root")
        if joined.where("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, factor: int = 5) -> DataFrame:
    """The words of all texts, each with the word that it is probably meant to be.

    Words are runs of Latin letters of at least ``shortest`` characters that occur at
    least ``least`` times.  A word's ``form`` is the commonest word near it (the first
    in code-point order if several are), provided that it is ``factor`` times as
    common; ``root`` is the word that the forms lead to in the end, the word itself
    if it has none.  Also returns n, n_near (number of near words) and form_n.

    Only the column text is read; null and empty texts have no words, and repeated
    rows count each time.
    """
    spark, since = docs.sparkSession, mark()
    counted = stage(count_words(docs, shortest, least), "word_counts")
    vocabulary = stage(global_row_number(counted, [F.col("word")], out="id"), "vocabulary")
    near = vocabulary.join(near_words(vocabulary, shortest), "id", "left")
    common = F.col("top.top_n") >= factor * F.col("n")
    words = stage(near.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("top.top_id")).alias("form_id"),
                              F.when(common, F.col("top.top_n")).alias("form_n")), "near_words")
    roots = _roots(words.where("form_id is not null").select("id", F.col("form_id").alias("root")))

    def named(name: str) -> DataFrame:
        return vocabulary.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name))

    ends = roots.withColumnRenamed("root", "root_id").join(named("root"), "root_id").select("id", "root")
    found = stage(words.join(named("form"), "form_id", "left").join(ends, "id", "left")
                  .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"), "spelling_variants")
    release(spark, since, found)
    return found
