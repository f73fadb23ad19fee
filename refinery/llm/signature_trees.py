"""Exact Jaccard join of documents' word n-grams with signature trees.

Documents with equal shingle sets form a class, which one document stands for.
Sets are dealt into small groups such that two sets that reach the threshold
meet in one at least, and a tree over each group finds the pairs in it that can
reach it.

* **Groups.**  Hashes are cut into more ranges than two linked sets can have
  differing shingles, so they agree on all shingles of some range, and those
  shingles are the group's key.  The number of ranges follows the size of the sets.
* **Trees.**  A leaf has a set's size and a bitmap of its hashed shingles; a node
  has the bitmaps of its children combined by OR and their range of sizes.  Two
  nodes are compared, then their children, and so on, as long as the bits in
  common allow the overlap that the sizes ask for.  All trees of a task are
  traversed together, level by level.
* **Two passes.**  The first takes one partner per set from the trees and joins
  groups of near copies without pairing their members.  The second one skips nodes whose
  sets are all joined already and returns every other pair that is left.
* Groups that stay large and mixed (a template that thousands of pages share)
  are dealt anew by their rarest shingles before the second pass.

Every pair is confirmed on the full sets, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm import chunks
from refinery.llm.near_duplicates import NearDuplicateSettings, confirmed, rare_keys, shingle_sets, stored
from refinery.operators.components import connected_components

BITS_PER_SHINGLE = 6
CHILDREN = 8
PAIRS_AT_A_TIME = 1 << 16
TREE_BYTES = 4 << 20  # bitmaps and ids of the sets in one task


def size_steps(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """First sizes of the levels: a set's partners are in its own level or a neighbouring one."""
    steps = [1]
    while steps[-1] < largest:
        steps.append(steps[-1] * 100 // percent + 1)
    return np.array(steps)


def bitmap_bytes(size: int) -> int:
    """Length of the bitmaps that sets of about ``size`` shingles are compared with, a power of two."""
    return 1 << max(3, (size * BITS_PER_SHINGLE // 8).bit_length())


def bitmap(shingles: np.ndarray, n_bytes: int) -> bytes:
    """A bit for the low end of every shingle's hash; halves laid over each other give the shorter bitmap."""
    bits = np.zeros(n_bytes * 8, bool)
    bits[(shingles & np.uint64(n_bytes * 8 - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def range_keys(shingles: np.ndarray, percent: int, steps: np.ndarray) -> list[int]:
    """Keys of the groups that a set belongs to.

    At each of two levels, hashes are cut into one range more than linked sets
    can differ in, and some to spare for ranges that are empty in both.  A set with more
    empty ranges than that goes to the groups of its empty ranges too.
    """
    n, out = len(shingles), []
    home = int(np.searchsorted(steps, n, "right")) - 1
    for level in range(max(0, home - 1), home + 1):
        differing = int(steps[level + 1] - 1) * (100 - percent) // percent
        ranges = differing + 1 + (differing + 15) // 16
        # Ranges of the high halves of the hashes, which are sorted.
        edges = np.searchsorted(shingles, (np.arange(1, ranges, dtype=np.uint64) << np.uint64(32)) // np.uint64(ranges) << np.uint64(32))
        edges = np.concatenate([[0], edges, [n]])
        empty = edges[1:] == edges[:-1]
        with_empty = int(empty.sum()) >= ranges - differing
        data = shingles.tobytes()
        for i in (range(ranges) if with_empty else np.flatnonzero(~empty).tolist()):
            out.append(xxhash.xxh3_64_intdigest(data[8 * edges[i] : 8 * edges[i + 1]], level << 40 | i) - (1 << 63))
    return out


def described(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id and n_shingles, and for non-empty sets a digest of the set, its bitmap and its groups' keys."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = size_steps(percent)
        for batch in chunks.small_batches(batches):
            sets = shingle_sets(batch.column("text"), words)
            known: dict[bytes, tuple] = {}
            digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            for digest, s in zip(digests, sets):
                if digest and digest not in known:
                    known[digest] = bitmap(s, bitmap_bytes(len(s))), range_keys(s, percent, steps)
            columns = list(zip(*[known.get(d, (None, None)) for d in digests]))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "bits": pa.array(columns[0], pa.binary()), "keys": pa.array(columns[1], pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles bigint, digest binary, bits binary, keys array<bigint>")


class Level:
    """One level of many trees: the nodes of each tree lie next to each other."""

    def __init__(self, tree: np.ndarray, bits: np.ndarray, least: np.ndarray, most: np.ndarray, lost: np.ndarray,
                 group: np.ndarray):
        self.tree, self.bits, self.least, self.most = tree, bits, least, most
        self.lost = lost  # shingles that share a bit with another one of their set, at most
        self.group = group  # what all sets below are joined to, or -1
        self.first = np.zeros(0, np.int64)  # first child of each node

    def parents(self) -> "Level":
        """The level above, with up to ``CHILDREN`` neighbours of a tree under each node."""
        place = np.arange(len(self.tree)) - np.searchsorted(self.tree, self.tree)
        first = np.flatnonzero(place % CHILDREN == 0)
        low, high = (f.reduceat(self.group, first) for f in (np.minimum, np.maximum))
        above = Level(self.tree[first], np.bitwise_or.reduceat(self.bits, first), np.minimum.reduceat(self.least, first),
                      np.maximum.reduceat(self.most, first), np.maximum.reduceat(self.lost, first), np.where(low == high, low, -1))
        above.first = np.append(first, len(self.tree))
        return above

    def possible(self, x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
        """Whether some sets below nodes ``x`` and ``y`` may reach the threshold and are not joined yet."""
        stay = (100 * self.most[x] >= percent * self.least[y]) & (100 * self.most[y] >= percent * self.least[x])
        stay &= (self.group[x] < 0) | (self.group[x] != self.group[y])
        for at in range(0, len(x), PAIRS_AT_A_TIME):
            part = np.flatnonzero(stay[at : at + PAIRS_AT_A_TIME]) + at
            a, b = x[part], y[part]
            common = np.bitwise_count(self.bits[a] & self.bits[b]).sum(axis=1, dtype=np.int64)
            overlap = common + np.minimum(self.lost[a], self.lost[b])
            stay[part] = (100 + percent) * overlap >= percent * (self.least[a] + self.least[b])
        return stay


def close_pairs(tree: np.ndarray, bits: np.ndarray, sizes: np.ndarray, groups: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (x < y) of rows of one tree that may reach the threshold, by dual traversal from the roots.

    ``tree`` is sorted; rows whose ``groups`` are equal and not negative are joined already.
    """
    set_bits = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    levels = [Level(tree, bits, sizes, sizes, sizes - set_bits, groups)]
    while len(levels[-1].tree) > len(np.unique(tree)):
        levels.append(levels[-1].parents())
    x = y = np.arange(len(levels[-1].tree))
    for above, below in zip(levels[:0:-1], levels[-2::-1]):
        found = []
        for i in range(CHILDREN):
            for j in range(CHILDREN):
                a, b = above.first[x] + i, above.first[y] + j
                real = (a < above.first[x + 1]) & (b < above.first[y + 1]) & (a <= b)
                a, b = a[real], b[real]
                stay = (a == b) | below.possible(a, b, percent)
                if below is not levels[0]:  # nothing is left below a node whose sets are all joined
                    stay &= (a != b) | (below.group[a] < 0)
                found.append((a[stay], b[stay]))
        x, y = (np.concatenate(side) for side in zip(*found))
    return x[x < y], y[x < y]


def folded(bits: list[bytes], n_bytes: int) -> np.ndarray:
    """Bitmaps of one length as rows of 64-bit words; longer ones are laid over themselves."""
    out = np.zeros((len(bits), n_bytes), np.uint8)
    lengths = np.array([len(b) for b in bits])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        whole = np.frombuffer(b"".join([bits[i] for i in rows]), np.uint8).reshape(len(rows), -1, n_bytes)
        out[rows] = np.bitwise_or.reduce(whole, axis=1)
    return out.view(np.uint64)


def tree_pairs(members: DataFrame, classes: DataFrame, percent: int, one_each: bool, block: int = 256) -> DataFrame:
    """Distinct pairs (a, b) of classes that the trees over ``members(key, side, node, component)`` leave.

    A group with more than ``block`` members is cut into blocks.  With ``one_each`` every
    block has its own tree, to which the group's smallest member is added, and every set
    gets one partner.  Else any two blocks have a tree, and all pairs are returned; members of
    side 0 are paired with those of side 1 only, those of side 2 with each other.
    """
    members = members.join(classes.select("node", F.length("bits").alias("width")), "node")
    blocks = [F.ceil(F.count_if(F.col("side") == side) / block).cast("int").alias(f"blocks_{side}") for side in (0, 1, 2)]
    groups = members.groupBy("key").agg(*blocks, F.min("node").alias("hub"), F.min("width").alias("width"))
    count = F.when(F.col("side") == 0, F.col("blocks_0")).when(F.col("side") == 1, F.col("blocks_1")).otherwise(F.col("blocks_2"))
    rows = members.drop("width").join(groups, "key").withColumn("own", F.pmod(F.xxhash64("node"), count).cast("int"))

    def trees_with(blocks: str, tree: Callable[[Column], tuple[Column, Column]]) -> Column:
        others = F.when(F.col(blocks) > 0, F.sequence(F.lit(0), F.col(blocks) - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(others, lambda i: F.struct(*[x.cast("int").alias(n) for x, n in zip(tree(i), "ij")]))

    own = F.col("own")
    if one_each:
        trees = F.when(F.col("node") == F.col("hub"), trees_with("blocks_2", lambda i: (i, i))).otherwise(
            F.array(F.struct(own.alias("i"), own.alias("j"))))
    else:
        trees = F.when(F.col("side") == 0, trees_with("blocks_1", lambda i: (own, i))).when(
            F.col("side") == 1, trees_with("blocks_0", lambda i: (i, own))).otherwise(
            trees_with("blocks_2", lambda i: (F.least(own, i), F.greatest(own, i))))
    rows = stored(rows.select("key", "width", "side", "node", "component", "own", F.inline(trees)), "tree-members")
    tasks = ceil((rows.agg(F.sum(F.col("width") + 100)).first()[0] or 1) / TREE_BYTES)
    rows = rows.join(classes.select("node", "n_shingles", "bits"), "node").withColumn(
        "task", F.pmod(F.xxhash64("key", "i", "j"), F.lit(tasks)).cast("int"))
    kind = members.schema["node"].dataType.simpleString()

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("key", "i", "j", "n_shingles", "node")])
        keys = np.stack([table.column(c).to_numpy().astype(np.int64) for c in ("key", "i", "j")])
        tree = np.append(0, np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        groups = table.column("component").combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        bits = folded(table.column("bits").to_pylist(), table.column("width")[0].as_py())
        x, y = close_pairs(tree, bits, table.column("n_shingles").to_numpy(), groups.astype(np.int64), percent)
        if one_each:  # the set of the tree that it has most in common with
            size = table.column("n_shingles").to_numpy()
            common = np.concatenate([np.bitwise_count(bits[x[i : i + PAIRS_AT_A_TIME]] & bits[y[i : i + PAIRS_AT_A_TIME]]).sum(axis=1)
                                     for i in range(0, len(x), PAIRS_AT_A_TIME)] or [x])
            x, y, alike = np.append(x, y), np.append(y, x), np.tile(common / (size[x] + size[y]), 2)
            order = np.lexsort((x, -alike, y))
            y, at = np.unique(y[order], return_index=True)
            x = x[order][at]
        else:  # two sets of one block meet in several trees, and count in the block's own
            own, side = table.column("own").to_numpy(), table.column("side").to_numpy()
            right = np.where(side[x] == 2, (own[x] != own[y]) | (keys[1][x] == keys[2][x]), side[x] != side[y])
            x, y = x[right], y[right]
        node = table.column("node").combine_chunks()
        return pa.table({"a": node.take(pa.array(x)), "b": node.take(pa.array(y))})

    found = rows.groupBy("width", "task").applyInArrow(run, f"a {kind}, b {kind}")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85, crowded: int = 1_000) -> DataFrame:
    """The group that each document belongs to when all pairs of a similarity of ``percent`` or more are linked.

    One row per row of ``docs``, of which only doc_id and text are read:
    ``n_shingles``, and ``component_id``, the smallest doc_id that can be reached over
    links.  Texts with fewer than ``words`` words are one shingle.  NULL, empty and
    blank texts link with nothing.  Rows that share a doc_id count as one document; a
    row whose doc_id is NULL is not compared and has no component_id.
    ``crowded`` is the size from which mixed groups are dealt anew; results do not depend on it.
    """
    settings = NearDuplicateSettings(shingle_words=words, percent=percent)
    rows = stored(described(docs, words, percent), "described-sets")
    classes = stored(rows.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), *[F.first(c).alias(c) for c in ("n_shingles", "bits")]), "set-classes")

    # One exchange of all keys serves both the search for keys of several sets and their members.
    dealt = rows.where("keys is not null and doc_id is not null").select(
        F.xxhash64("digest").alias("set"), F.explode("keys").alias("key")).repartition("key")
    several = dealt.groupBy("key").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low <> high").select("key")
    members = stored(dealt.join(several, "key"), "shared-keys").distinct().join(
        classes.select(F.xxhash64("digest").alias("set"), "node"), "set").select("key", "node")
    members = stored(members, "set-groups")
    # Near copies share many keys: groups with the same members count once.
    groups = members.groupBy("key").agg(F.count("*").alias("size"), F.min("node").alias("hub"), F.bit_xor(F.xxhash64("node")).alias("mark"))
    groups = groups.groupBy("size", "hub", "mark").agg(F.min("key").alias("key")).select("key", "size", "hub")
    members = stored(members.join(groups, "key"), "set-groups")

    # Every set with the smallest one that it meets anywhere.
    nothing = F.lit(None).cast(members.schema["node"].dataType)
    first = members.groupBy("node").agg(F.min("hub").alias("key"))
    first = first.union(first.select(F.col("key").alias("node"), "key")).distinct().withColumns({"component": nothing, "side": F.lit(2)})
    links = stored(confirmed(stored(tree_pairs(first, classes, percent, one_each=True), "first-pairs"), docs, settings), "first-links")

    groups = connected_components(links)
    members = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    members = stored(members.join(mixed, "key", "left_semi"), "mixed-groups")
    crowd = members.where(F.col("size") >= crowded).select("node", "component").distinct()
    left = members.where(F.col("size") < crowded).select("key", F.lit(2).alias("side"), "node", "component").union(
        rare_keys(crowd, docs, settings).select("key", "side", "node", "component").distinct())
    pairs = stored(tree_pairs(left, classes, percent, one_each=False), "tree-pairs")
    groups = connected_components(links.union(confirmed(pairs, docs, settings)))

    # Copies of one text share their class's group.
    named = classes.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
