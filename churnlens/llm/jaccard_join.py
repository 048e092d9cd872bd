"""Documents linked by similar sets of word n-grams, by a size-aware join.

Small sets are joined by enumeration: two sets are similar if and only if
they share a subset of a size that depends on theirs, so every such subset is
a key and equal keys are links.  Large sets would have too many subsets; their
n-grams are looked up in inverted lists instead, and candidates are compared.
The boundary between the two is where a set's subsets begin to cost more than
its lists.

Only connections are wanted.  Within a list, bit sketches rule out most pairs
for certain; of the others, a tree of the closest pairs is compared first.
Where members stay in different groups, those that may still be similar meet with
their whole sets in the task that holds the list.  It skips members that are joined
by then and writes only the links that join.  This misses nothing, and a group of
near copies never writes out more rows than it has members.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import slots
from churnlens.llm.components import components
from churnlens.llm.text import binary_column, column, map_batches, read_table, shingle_hashes, word_hashes
from churnlens.operators.staging import mark, release, stage

SIZE = 4
PERCENT = 85
#: Sets of up to this many n-grams are stored whole, so the boundary is at most this.
SMALL = 24
#: The part of the hash range whose n-grams are stored for larger sets.
REGION = 0.25
#: N-grams in more documents than this come last in the order of a set.
COMMON = 3
#: Sets of one list, and n-grams in them, that are compared in one task at most, twice over.
BLOCK, GRAMS = 2000, 2_000_000


def needed(a, b, percent: int = PERCENT):
    """The least overlap that links sets of ``a`` and ``b`` n-grams."""
    return -(-percent * (a + b) // (100 + percent))


def shingles(raw: bytes | None, size: int = SIZE) -> np.ndarray:
    """The text's set of n-gram hashes in order; a shorter text's whole word sequence counts as one n-gram."""
    words = raw.translate(LOWER).split() if raw else []
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    found = np.sort(shingle_hashes(word_hashes(words), size))
    return found[np.r_[True, found[1:] != found[:-1]]]


LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def prefix(n: int, percent: int = PERCENT) -> int:
    """So many first n-grams of a set hold one of every set that is similar to it, in any order shared by all."""
    return n - (percent * n + 99) // 100 + 1


def partners(n: int, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Sizes (smaller, larger) of the pairs of similar sets that one of size ``n`` can be part of."""
    return [(n, m) for m in range(n, n * 100 // percent + 1)] + [(m, n) for m in range((percent * n + 99) // 100, n)]


def subset_count(n: int, percent: int = PERCENT) -> int:
    return sum(comb(n, needed(a, b, percent)) for a, b in partners(n, percent))


def boundary(postings: float, percent: int = PERCENT) -> int:
    """The largest set for which subsets cost no more than lists.

    A list of ``postings`` sets costs a comparison with each of them, as many
    steps as the set has n-grams.
    """
    return max((n for n in range(1, SMALL + 1) if subset_count(n, percent) <= prefix(n, percent) * postings * n), default=1)


def node_id(found: np.ndarray) -> int | None:
    """Equal sets are one node, named by a hash; empty sets have none."""
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63) if len(found) else None


def _set_rows(size: int, percent: int):
    def rows(batch):
        sizes, nodes, stored, sketches = [], [], [], []
        for raw in binary_column(batch, "text"):
            found = shingles(raw, size)
            n = len(found)
            sizes.append(n)
            nodes.append(node_id(found))
            low = max(prefix(n, percent), int(np.searchsorted(found, np.uint64(int(REGION * 2**64))))) if n > SMALL else n
            stored.append(found[:low].tobytes())
            sketches.append(sketch(found))
        return {"doc_id": column(batch, "doc_id"), "n": sizes, "node": nodes, "first": pa.array(stored, pa.binary()),
                "sketch": pa.array(sketches, pa.binary())}

    return rows


def _keys(batch):
    found = [np.frombuffer(x, np.int64) for x in batch.column(0).to_pylist()]
    return {"key": pa.array(np.concatenate([*found, np.zeros(0, np.int64)]))}


def _posting_rows(limit: int, repeats: slots.KeySet, common: slots.KeySet, percent: int):
    """Inverted lists of sets that can be similar to one above ``limit``: rare n-grams first, and only repeated ones."""
    least = (percent * (limit + 1) + 99) // 100

    def rows(batch):
        tokens, nodes, sizes = [np.zeros(0, np.int64)], [], []
        for n, node, raw in zip(*(column(batch, x).to_pylist() for x in ("n", "node", "first")), strict=True):
            if n < least:
                continue
            found = np.frombuffer(raw, np.int64)
            high = found.view(np.uint64) >= np.uint64(int(REGION * 2**64))
            rank = np.where(high, 2, common.has(found))
            found = found[np.argsort(rank, kind="stable")[: prefix(n, percent)]]
            found = found[repeats.has(found) | (found.view(np.uint64) >= np.uint64(int(REGION * 2**64)))]
            tokens.append(found)
            nodes.append(np.full(len(found), node))
            sizes.append(np.full(len(found), n))
        return {"key": np.concatenate(tokens), "node": np.concatenate([*nodes, tokens[0]]), "n": np.concatenate([*sizes, tokens[0]])}

    return rows


def _subset_rows(limit: int, percent: int):
    """Keys of the subsets that similar small sets share; ``lead`` marks the smaller size of the pair."""
    def rows(batch):
        keys, nodes, leads = [], [], []
        for n, node, raw in zip(*(column(batch, x).to_pylist() for x in ("n", "node", "first")), strict=True):
            if not 0 < n <= limit:
                continue
            tokens = [raw[i : i + 8] for i in range(0, len(raw), 8)]
            for a, b in partners(n, percent):
                if b > limit or needed(a, b, percent) > a:
                    continue
                start = bytes((a, b))
                for part in combinations(tokens, needed(a, b, percent)):
                    keys.append(xxhash.xxh3_64_intdigest(start + b"".join(part)) - (1 << 63))
                    nodes.append(node)
                    leads.append(n == a)
        return {"key": keys, "node": nodes, "lead": leads}

    return rows


def sketch(found: np.ndarray) -> bytes:
    """The parity of the n-grams in each of 0.75 to 1.5 times as many slots as the set has n-grams, 64 at least.

    Two sets differ in at least as many n-grams as their sketches in bits.
    """
    bits = max(6, int(0.75 * len(found)).bit_length())
    odd = np.bincount((found >> np.uint64(8)).astype(np.int64) & ((1 << bits) - 1), minlength=1 << bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _folded(table: np.ndarray, width: int) -> np.ndarray:
    """Sketches brought to a smaller width, at which they still count as above."""
    while table.shape[1] > width:
        half = table.shape[1] // 2
        table = table[:, :half] ^ table[:, half:]
    return table


def _possible(sizes: np.ndarray, sketches: list[bytes], labels: np.ndarray, least_size: int, percent: int):
    """For each member i, the members (i, others, differing bits) of different labels that may be similar, at least one large."""
    order = np.argsort(sizes, kind="stable")
    sizes, labels = sizes[order], labels[order]
    widths = np.array([len(sketches[i]) for i in order])
    ends = np.searchsorted(sizes, sizes * 100 // percent, "right")
    tables = {w: np.frombuffer(b"".join(sketches[i] for i in order[widths == w]), np.uint64).reshape(-1, w // 8)
              for w in np.unique(widths).tolist()}
    starts = {w: int(np.argmax(widths == w)) for w in tables}
    for i in range(len(order) - 1):
        if ends[i] <= i + 1:
            continue
        w, end = int(widths[i]), int(ends[i])
        same = min(end, starts[w] + len(tables[w]))
        others = tables[w][i + 1 - starts[w] : same - starts[w]]
        if end > same:
            others = np.concatenate([others, _folded(tables[int(widths[same])][: end - same], w // 8)])
        bits = np.bitwise_count(others ^ tables[w][i - starts[w]]).sum(1, dtype=np.int64)
        n = sizes[i + 1 : end]
        fits = (bits <= sizes[i] + n - 2 * needed(sizes[i], n, percent)) & (labels[i + 1 : end] != labels[i]) & (n >= least_size)
        if fits.any():
            yield int(order[i]), order[i + 1 : end][fits], bits[fits]


class Forest:
    """Members and the groups that links have joined them to."""

    def __init__(self) -> None:
        self.root: dict[int, int] = {}

    def find(self, x: int) -> int:
        while (up := self.root.get(x, x)) != x:
            self.root[x] = x = self.root.get(up, up)
        return x

    def join(self, x: int, y: int) -> None:
        self.root[self.find(x)] = self.find(y)


def _closest(least_size: int, percent: int):
    """Pairs of a list to compare: all that are possible, if they are no more than its
    members; otherwise a tree of the closest, and the key in a row of its own as unfinished."""
    def pairs(key, rows):
        nodes, sizes, labels, sketches = zip(*rows, strict=True)
        found = [(b, i, j) for i, others, bits in _possible(np.array(sizes), sketches, np.array(labels), least_size, percent)
                 for j, b in zip(others.tolist(), bits.tolist(), strict=True)]
        out = []
        if len(found) > len(nodes):
            out.append((None, None, key))
            forest, tree = Forest(), []
            for pair in sorted(found):
                if forest.find(pair[1]) != forest.find(pair[2]):
                    forest.join(*pair[1:])
                    tree.append(pair)
            found = tree
        return out + [(min(nodes[i], nodes[j]), max(nodes[i], nodes[j]), None) for _, i, j in found]

    return pairs


def _undecided(least_size: int, percent: int):
    """Members of a list that may be similar to one of another group, each with the key."""
    def pairs(key, rows):
        nodes, sizes, labels, sketches = zip(*rows, strict=True)
        found = np.zeros(len(nodes), bool)
        for i, others, _ in _possible(np.array(sizes), sketches, np.array(labels), least_size, percent):
            found[i] = True
            found[others] = True
        return [(nodes[i], None, key) for i in np.flatnonzero(found).tolist()]

    return pairs


def _joining(least_size: int, percent: int):
    """Links between members of a list that are in different groups until then."""
    def pairs(key, rows):
        nodes, sizes, labels, sketches, sets = zip(*rows, strict=True)
        forest, out = Forest(), []
        for i, others, _ in _possible(np.array(sizes), sketches, np.array(labels), least_size, percent):
            for j in others.tolist():
                if forest.find(labels[i]) != forest.find(labels[j]) and similar(sets[i], sets[j], percent):
                    forest.join(labels[i], labels[j])
                    out.append((min(nodes[i], nodes[j]), max(nodes[i], nodes[j]), None))
        return out

    return pairs


def _by_list(pairs):
    """Applies ``pairs`` to each list (or two blocks of one) of rows that arrive sorted by it."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("key", pa.int64())])

    def run(batches):
        group, last = [], None
        for batch in batches:
            out = set()
            for key, i, j, *row in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if (key, i, j) != last:
                    if len(group) > 1:
                        out.update(pairs(last[0], group))
                    group, last = [], (key, i, j)
                group.append(row)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out, strict=True)], schema=schema)
        if len(group) > 1 and (out := pairs(last[0], group)):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out, strict=True)], schema=schema)

    return run


def _pairs(lists: DataFrame, members: DataFrame, pairs) -> DataFrame:
    """What ``pairs`` gives for the lists of key, node, n and label, with the other columns of ``members``.

    A long list is cut into blocks, and each two blocks meet in a group of their
    own, so no task holds a whole long list.
    """
    long = (lists.groupBy("key").agg(F.count(F.lit(1)).alias("m"), F.sum("n").alias("grams"), F.min("label").alias("low"), F.max("label").alias("high"))
            .where("low != high").select("key", F.ceil(F.greatest(F.col("m") / BLOCK, F.col("grams") / GRAMS)).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    dealt = (lists.join(long, "key").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node", "n", "label"))
    return (dealt.join(members, "node").select("key", "i", "j", "node", "n", "label", *(c for c in members.columns if c != "node"))
            .repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
            .mapInArrow(_by_list(pairs), "a long, b long, key long").distinct())


def _once(lists: DataFrame) -> DataFrame:
    """One of the lists that have the same members; near copies share many such lists."""
    sums = lists.groupBy("key").agg(F.expr("bit_xor(xxhash64(node))").alias("one"), F.expr("bit_xor(xxhash64(node, 1))").alias("other"))
    return lists.join(sums.groupBy("one", "other").agg(F.min("key").alias("key")).select("key"), "key")


def similar(x: bytes, y: bytes, percent: int = PERCENT) -> bool:
    """Whether two whole sets, as sorted hashes, link."""
    both = np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)])
    both.sort(kind="stable")
    return np.count_nonzero(both[1:] == both[:-1]) >= needed(len(x) // 8, len(y) // 8, percent)


def _compare(percent: int):
    """Pairs whose whole sets are similar."""
    def rows(batch):
        pairs = zip(*(column(batch, c).to_pylist() for c in ("a", "b", "set_a", "set_b")), strict=True)
        found = [(a, b) for a, b, x, y in pairs if similar(x, y, percent)]
        return {"a": [a for a, _ in found], "b": [b for _, b in found]}

    return rows


def _whole_sets(nodes: DataFrame, documents: DataFrame, sets: DataFrame, size: int) -> DataFrame:
    """The whole set of each node (node, found), made anew from one of its documents."""
    firsts = stage(sets.join(nodes.distinct(), "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "compared")
    wanted = slots.present(firsts.select(F.xxhash64("doc_id").alias("key")))

    def rows(batch):
        batch = batch.filter(pa.array(wanted.has(column(batch, "key").to_numpy())))
        found = [shingles(x, size) for x in binary_column(batch, "text")]
        return {"doc_id": column(batch, "doc_id"), "node": [node_id(x) for x in found],
                "found": pa.array([x.tobytes() for x in found], pa.binary())}

    whole = map_batches(documents.select("doc_id", "text", F.xxhash64("doc_id").alias("key")).where("doc_id is not null"),
                        rows, "doc_id long, node long, found binary")
    return stage(whole.join(firsts, ["doc_id", "node"]).dropDuplicates(["node"]).select("node", "found"), "whole_sets")


def _linked(pairs: DataFrame, documents: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar."""
    whole = _whole_sets(pairs.select(F.col("a").alias("node")).union(pairs.select("b")), documents, sets, size)
    joined = (pairs.join(whole.select(F.col("node").alias("a"), F.col("found").alias("set_a")), "a")
              .join(whole.select(F.col("node").alias("b"), F.col("found").alias("set_b")), "b"))
    return map_batches(joined.select("a", "b", "set_a", "set_b"), _compare(percent), "a long, b long", 1000)


def similar_groups(documents: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """Groups documents by chains of similar sets; returns doc_id, n_shingles and component_id.

    A document's set holds its distinct runs of ``size`` words with A to Z
    in lower case.  Two documents link when 100 times the overlap is at least
    ``percent`` times the union.  ``component_id`` is the least doc_id that links reach,
    the document's own included.  A null text or one without words has an
    empty set and links with nothing.  Each input row gives one row; rows with
    a null doc_id stay alone with a null component_id.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    sets = stage(map_batches(documents, _set_rows(size, percent), "doc_id long, n long, node long, first binary, sketch binary"), "sets")
    since = mark()
    links = stage(_links(documents, sets.where("doc_id is not null"), size, percent), "all_links")
    release(documents.sparkSession, since, links)
    labels = components(links).withColumnsRenamed({"node": "_node", "component": "label"})
    nodes = (sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
             .join(labels, F.col("node") == F.col("_node"), "left").select("node", "least", F.coalesce("label", "node").alias("label")))
    nodes = stage(nodes, "labelled")
    release(documents.sparkSession, since, nodes)
    groups = nodes.groupBy("label").agg(F.min("least").alias("component_id"))
    named = nodes.join(groups, "label").select(F.col("node").alias("_node"), "component_id")
    return (sets.select("doc_id", "n", "node").join(named, F.col("node") == F.col("_node"), "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def _links(documents: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Enough links between different sets to connect all that similar pairs connect."""
    repeats, common = slots.repeated(map_batches(sets.select("first"), _keys, "key long"), COMMON)
    limit = boundary(COMMON, percent)
    subsets = stage(map_batches(sets.where(F.col("n") <= limit).select("n", "node", "first"), _subset_rows(limit, percent),
                                "key long, node long, lead boolean").distinct(), "subsets")
    leads = subsets.groupBy("key").agg(F.min(F.when(F.col("lead"), F.col("node"))).alias("a"), F.count(F.lit(1)).alias("m"))
    spark, since = documents.sparkSession, mark() - 1
    links = stage(subsets.join(leads.where("m > 1 and a is not null"), "key").where("node != a")
                  .select("a", F.col("node").alias("b")).distinct(), "small_links")
    release(spark, since, links)
    lists = stage(map_batches(sets.select("n", "node", "first"), _posting_rows(limit, repeats, common, percent),
                              "key long, node long, n long").distinct(), "lists")
    shared = lists.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high").select("key")
    lists = stage(lists.join(shared, "key"), "shared_lists")
    release(spark, since, links, lists)
    sketches = stage(sets.select("node", "sketch").join(lists.select("node").distinct(), "node", "left_semi")
                     .dropDuplicates(["node"]), "sketches")
    first = stage(_pairs(lists.withColumn("label", F.col("node")), sketches, _closest(limit + 1, percent)), "closest_pairs")
    closest, unfinished = first.where("a is not null").select("a", "b"), first.where("key is not null").select("key")
    links = stage(links.union(_linked(closest, documents, sets, size, percent)), "links")
    if unfinished.isEmpty():
        return links
    # What matters now is who may be similar to a member of another group.
    labels = components(links).withColumnRenamed("node", "_node")
    lists = stage(_once(lists.join(unfinished.distinct(), "key")).join(labels, F.col("node") == F.col("_node"), "left").select(
        "key", "node", "n", F.coalesce("component", "node").alias("label")), "labelled_lists")
    release(spark, since, links, lists, sketches)
    open_members = stage(_pairs(lists, sketches, _undecided(limit + 1, percent)).select("key", F.col("a").alias("node")), "undecided")
    lists = stage(lists.join(_once(open_members), ["key", "node"]), "undecided_lists")
    whole = _whole_sets(lists.select("node"), documents, sets, size)
    return links.union(_pairs(lists, sketches.join(whole, "node"), _joining(limit + 1, percent)).select("a", "b"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of similar documents that every document belongs to."""
    return similar_groups(read_table(spark, data_dir, "documents"))
