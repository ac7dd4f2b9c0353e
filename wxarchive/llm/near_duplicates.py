"""Near-duplicate documents by chosen-path trees.

Every document is represented by its minima under random hash functions. A tree's node holds
documents that share a chain of chosen minima. Nodes of several groups branch until they are small
enough to compare all pairs, and independent trees make up for pairs that one tree parts. Nodes that
many documents of one template keep large are searched exactly in the end, by rare shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.llm.storage import discard, saved
from wxarchive.llm.text_arrays import SPACE, text_blocks, text_slices
from wxarchive.operators.joins import bounded_broadcast

#: Minwise hash functions, and by how many of them large groups are linked first.
MINIMA, FIRST = 64, 10
#: Only nodes of more documents than this are linked first.
LARGE = 8
#: Independent trees, how many documents a node has at most whose pairs are all compared, and the
#: levels after which larger nodes are searched by their documents' rare shingles.
TREES, SMALL, LEVELS = 12, 32, 4

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_RANDOM = np.random.default_rng(20_240_229)
_BYTE_VALUES = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
_ODD = _RANDOM.integers(0, 1 << 63, MINIMA + 16, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and the row of each."""
    hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for data, starts, rows in text_blocks(texts, SPACE):
        if not len(data):
            continue
        data = _LOWER[data]
        word, first = ~SPACE[data], np.zeros(len(data) + 1, bool)
        first[starts] = True
        begins = np.flatnonzero(word & (first[:-1] | ~np.append(False, word[:-1])))
        ends = np.flatnonzero(word & (first[1:] | ~np.append(word[1:], False))) + 1
        up, down = _powers(max(20, len(data).bit_length()))
        sums = np.append(np.uint64(0), np.cumsum(_BYTE_VALUES[data] * up[: len(data)]))
        hashes.append(_mixed((sums[ends] - sums[begins]) * down[begins]))
        owners.append(rows[np.searchsorted(starts, begins, side="right") - 1])
    return np.concatenate(hashes), np.concatenate(owners)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The distinct hashes of each text's runs of ``words`` words, sorted.

    Letters A to Z count as lower case. A text of fewer words is one shingle; one without
    words has none.
    """
    hashes, rows = word_hashes(texts)
    size = np.bincount(rows, minlength=len(texts))
    begins = np.cumsum(size) - size
    shingles = np.zeros(len(hashes), np.uint64)
    place = np.arange(len(hashes)) - begins[rows]
    for k in range(words):
        there = place + k < size[rows]
        shingles[there] += hashes[np.flatnonzero(there) + k] * _ODD[MINIMA + k]
    shingles = _mixed(shingles)
    n = np.where(size > 0, np.maximum(size - words + 1, 1), 0)
    return [np.unique(shingles[b : b + k]) for b, k in zip(begins.tolist(), n.tolist(), strict=True)]


def minwise_sketches(texts: DataFrame, words: int) -> DataFrame:
    """Per row of ``texts`` (``id``, ``text``): the size of its shingle set, two hashes that
    identify the set, and its minimum under each of the hash functions."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches if whole.num_rows for part in text_slices(whole)):
            sets = shingle_sets(batch.column("text"), words)
            n = np.array(list(map(len, sets)))
            full = np.flatnonzero(n)
            a, b = np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64)
            minima = np.zeros((len(n), MINIMA), np.int32)
            flat, begins = np.concatenate(sets), (np.cumsum(n) - n)[full]
            if len(full):
                a[full], b[full] = np.add.reduceat(flat, begins), np.bitwise_xor.reduceat(_mixed(flat), begins)
                for k in range(MINIMA):
                    least = np.minimum.reduceat((flat * _ODD[k]) >> np.uint64(32), begins)
                    minima[full, k] = least.astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(n, pa.int64()),
                    pa.array(a.view(np.int64)),
                    pa.array(b.view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * MINIMA, minima.ravel()),
                ],
                ["id", "n_shingles", "set_a", "set_b", "minima"],
            )

    return texts.mapInArrow(sketched, "id long, n_shingles long, set_a long, set_b long, minima array<int>")


def meeting_rows(rows: DataFrame) -> DataFrame:
    """``rows`` (``node``, ``id``, ``root``) of the nodes in which different groups meet.

    Adds the node's number of rows, ``n``, the id ``picked`` of a member drawn by hash, and that
    member's group, ``usual``: in a node that is mostly one group, this is likely that group.
    """
    nodes = rows.groupBy("node").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct(F.xxhash64("node", "id").alias("turn"), "id", "root")).alias("drawn"),
        F.min("root").alias("low"),
        F.max("root").alias("high"),
    )
    nodes = nodes.where("low <> high").select("node", "n", F.col("drawn.id").alias("picked"), F.col("drawn.root").alias("usual"))
    return rows.join(nodes, "node")


def pairs_between_groups(rows: DataFrame) -> DataFrame:
    """(``a``, ``b``): all pairs of different groups that meet in a node of ``rows``, which is small.

    At least one of each pair isn't in the node's usual group.
    """
    others = rows.where("root <> usual").select("node", F.col("id").alias("other"), F.col("root").alias("its"))
    once = (F.col("root") == F.col("usual")) | (F.col("id") < F.col("other"))
    met = rows.join(others, (rows["node"] == others["node"]) & (F.col("root") != F.col("its")) & once)
    return met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))


def alike(pairs: DataFrame, minima: DataFrame, min_estimate: float) -> DataFrame:
    """The ``pairs`` that share at least ``min_estimate`` of their minima, with that number in ``same``."""
    same = F.aggregate(F.zip_with("of_a", "of_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
    return (
        pairs.join(minima.select(F.col("id").alias("a"), F.col("minima").alias("of_a")), "a")
        .join(minima.select(F.col("id").alias("b"), F.col("minima").alias("of_b")), "b")
        .select("a", "b", same.alias("same"))
        .where(F.col("same") >= int(min_estimate * MINIMA))
    )


def confirmed_pairs(texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` whose full shingle sets share at least ``percent`` % of their union."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches if whole.num_rows for part in text_slices(whole)):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    active = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "paired-documents")
    sets = saved(texts.join(bounded_broadcast(active), "id", "left_semi").mapInArrow(listed, "id long, shingles array<long>"), "shingle-sets")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
        .where(shared * 100 >= (F.size("of_a") + F.size("of_b") - shared) * percent)
        .select("a", "b")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(``id``, ``root``) for every linked id but the smallest of each component, its root.

    Alternates two steps until every id has one link, to an id without a smaller one: every id
    passes the smallest id it knows to its larger neighbours, then to its smaller ones. Each step
    is a grouped minimum and a join.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = saved(links, "component-links")
    while True:
        ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            links.select("b", F.lit(0), F.lit(1))
        )
        if ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up = 1 and down = 1").isEmpty():
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        moved = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        shorter = saved(moved.union(least.select("a", F.col("m").alias("b"))).distinct(), "component-links")
        discard(links)
        links = shorter


def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The ``groups`` (``id``, ``root``) after more ``links`` (``a``, ``b``) between them.

    Only the roots of linked groups are searched for components, not all members.
    """
    ends = rooted(links.select(F.col("a").alias("id"), "b"), groups).select(F.col("root").alias("a"), F.col("b").alias("id"))
    moved = connected_components(rooted(ends, groups).select("a", F.col("root").alias("b")))
    renamed = groups.join(bounded_broadcast(moved.toDF("root", "new")), "root", "left")
    return saved(renamed.select("id", F.coalesce("new", "root").alias("root")).union(moved), "groups")


def rooted(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the ``root`` of each ``id``, itself if it is in none of the ``groups``."""
    return rows.join(bounded_broadcast(groups), "id", "left").withColumn("root", F.coalesce("root", "id"))


def picked_pairs(rows: DataFrame) -> DataFrame:
    """(``a``, ``b``): each member of a node outside the group of the one picked there, and that one."""
    return rows.where("root <> usual").select(F.col("id").alias("a"), F.col("picked").alias("b"))


def first_groups(texts: DataFrame, minima: DataFrame, words: int, percent: int) -> DataFrame:
    """(``id``, ``root``) of the groups found by linking each member of a large node to the likeliest of
    the members picked there. Most pairs of a large group add nothing to it, so this comes first."""
    nodes = minima.select("id", F.posexplode(F.slice("minima", 1, FIRST)).alias("function", "least"))
    rows = meeting_rows(nodes.select(F.xxhash64("function", "least").alias("node"), "id", F.col("id").alias("root")))
    stars = alike(picked_pairs(rows.where(F.col("n") > LARGE)).distinct(), minima, percent / 100 - 0.2)
    stars = saved(stars.withColumn("rank", F.expr("same * 4294967296L + (xxhash64(b) & 4294967295L)")), "pairs-with-picked")
    best = stars.groupBy("a").agg(F.max("rank").alias("rank"))
    links = confirmed_pairs(texts, saved(stars.join(best, ["a", "rank"]).select("a", "b"), "likeliest"), words, percent)
    return connected_components(links)


def branched(rows: DataFrame, minima: DataFrame) -> DataFrame:
    """The members of nodes in their child nodes, which share one more minimum.

    A node chooses one hash function, and every second node two. A pair that shares three quarters
    of its minima then is in more than one child node on average, however deep the tree, and pairs
    that share less than two thirds die out.
    """
    function = F.pmod(F.xxhash64("node"), F.lit(MINIMA))
    second = F.when(F.pmod(F.xxhash64("node", F.lit(1)), F.lit(2)) == 0, F.pmod(function + 1 + F.pmod(F.xxhash64("node", F.lit(2)), F.lit(MINIMA - 1)), F.lit(MINIMA)))
    chosen = rows.select("id", "node", F.explode(F.array_compact(F.array(function, second))).alias("function"))
    least = F.element_at("minima", F.col("function").cast("int") + 1)
    return chosen.join(minima, "id").select(F.xxhash64("node", "function", least).alias("node"), "id")


def pairs_by_rare_shingles(texts: DataFrame, ids: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """(``a``, ``b``): pairs of different groups among the documents ``ids``, with every linked pair.

    Each set is put in one order, rare shingles first. Two sets that share ``percent`` % of their union
    have one in common among the first shingles of either, so few of the smaller one that it must
    be one which the two don't share with a whole template.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches if whole.num_rows for part in text_slices(whole)):
            sets = shingle_sets(batch.column("text"), words)
            n = np.array(list(map(len, sets)))
            own = batch.column("id").to_numpy()
            columns = [np.repeat(own, n), np.repeat(n, n), np.concatenate(sets).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "size", "node"])

    rows = saved(texts.join(bounded_broadcast(ids), "id", "left_semi").mapInArrow(listed, "id long, size long, node long"), "shingles")
    often = rows.groupBy("node").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    rows = rows.join(often, "node", "left").withColumn("often", F.coalesce("often", F.lit(1)))
    place = F.row_number().over(Window.partitionBy("id").orderBy("often", "node"))
    # The larger set of a pair shares at least percent % of itself, the smaller one more.
    rows = rows.withColumn("place", place).where((F.col("often") > 1) & (F.col("place") <= F.expr(f"size * {100 - percent} div 100 + 1")))
    rows = saved(rooted(rows.select("node", "id", "size", "place"), groups), "rare-shingles")
    early = rows.where(F.expr(f"place <= size * {100 - percent} div {100 + percent} + 1")).select(
        "node", F.col("id").alias("a"), F.col("size").alias("its"), F.col("place").alias("its_place"), F.col("root").alias("of_a")
    )
    larger = (F.col("its") < F.col("size")) | (F.col("its") == F.col("size")) & (F.col("a") != F.col("id"))
    # Where two sets meet first, they share at most what is left of either.
    left = F.least(F.col("size") - F.col("place"), F.col("its") - F.col("its_place")) + 1
    enough = left * (100 + percent) >= (F.col("size") + F.col("its")) * percent
    return early.join(rows, "node").where(larger & enough & (F.col("root") != F.col("of_a"))).select("a", F.col("id").alias("b")).distinct()


def linked_groups(texts: DataFrame, minima: DataFrame, words: int, percent: int) -> DataFrame:
    """(``id``, ``root``) of the groups that links between documents make.

    The trees grow level by level. Nodes within one group are done. Pairs of different groups in
    small nodes, and those with the member picked in larger ones, are compared by their minima, and
    the likely ones on their full sets. Larger nodes branch. Those left after the last level are
    searched exactly. Each level's rows are deleted when the next ones are written.
    """
    groups = first_groups(texts, minima, words, percent)
    rows = minima.select("id", F.posexplode(F.slice("minima", 1, TREES)).alias("tree", "least"))
    rows = rows.select(F.xxhash64("tree", "least").alias("node"), "id")
    small, last = F.col("n") <= SMALL, None
    for depth in range(LEVELS + 1):
        level = saved(meeting_rows(rooted(rows, groups)), "tree-level")
        if last is not None:
            discard(last)
        last = level
        if level.isEmpty():
            break
        if depth < LEVELS:
            met = pairs_between_groups(level.where(small)).union(picked_pairs(level.where(~small))).distinct()
            rows = branched(level.where(~small), minima)
        else:
            met = pairs_by_rare_shingles(texts, level.select("id").distinct(), groups, words, percent)
        # A linked pair falls below this estimate about once in a million times.
        likely = saved(alike(met, minima, percent / 100 - 0.25).select("a", "b"), "likely-pairs")
        if not likely.isEmpty():
            groups = joined(groups, confirmed_pairs(texts, likely, words, percent))
    return groups


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents linked by near-equal texts, one row per document.

    A document's set is its distinct shingles of ``words`` words. Two documents are linked if
    their sets share at least ``percent`` % of their union, and belong to one group if a chain
    of links joins them. Equal sets are one class and only its smallest id is searched with.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (the smallest id of the group) and
    ``kept`` (whether the document is that one). A null text or one without words is a group of
    its own. Rows that repeat an id and text are alike.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = saved(minwise_sketches(texts, words), "minwise-sketches")
    sets = sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("first"))
    sets = saved(sets, "distinct-sets")
    searched = sketches.join(sets.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    roots = linked_groups(texts, saved(searched.select("id", "minima"), "searched"), words, percent)
    groups = sets.join(roots.withColumnRenamed("id", "first"), "first", "left").select(
        "set_a", "set_b", F.coalesce("root", "first").alias("component")
    )
    return (
        sketches.select("id", "n_shingles", *(F.when(F.col("n_shingles") > 0, F.col(c)).alias(c) for c in ("set_a", "set_b")))
        .join(groups, ["set_a", "set_b"], "left")
        .withColumn("component_id", F.coalesce("component", "id"))
        .select(F.col("id").alias(id_col), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
    )
