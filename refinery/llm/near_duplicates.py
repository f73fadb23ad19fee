"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact verification.

Documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold, and each group of linked documents gets the smallest id in it.

* Documents with equal sets form a class, and one row stands for it.
* Classes that share a band of their MinHash signatures are candidates.  A
  band's classes are first compared with its smallest one only, which joins
  groups of copies without pairing their members.
* Bands whose classes are still in different groups after that are looked at
  again: small ones pair by pair; in crowded ones (a passage that thousands of
  documents share) an exact prefix filter on the rarest shingles finds the
  pairs that can reach the threshold.  No candidate is dropped for its number.
* A candidate's signatures are compared in batches; it is pruned as soon as
  the posterior probability of reaching the threshold falls below ``miss``.
* Every link is confirmed on the full shingle sets.

With 32 bands of 4 rows a pair at similarity 0.75 shares no band with a
probability of 5 in a million, a more similar pair with less.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm import chunks
from refinery.operators.components import connected_components
from refinery.session import new_work_dir

# Whole-number ids, about 20 bytes each in an executor's memory.
BROADCAST_IDS = 2_000_000

# Ratio of the sizes that count as alike when crowded groups are dealt anew.
SIZE_CLASS = 1.05


@dataclass(frozen=True)
class NearDuplicateSettings:
    shingle_words: int = 5
    percent: int = 75  # linked at this similarity or more
    bands: int = 32
    rows: int = 4
    batch: int = 32  # hashes compared at a time
    miss: float = 1e-6  # posterior probability below which a candidate is pruned
    crowded: int = 24  # classes in a band from which the prefix filter takes over


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles.

    A-Z are lower-cased, and words end at ASCII white space.  A text with fewer
    than ``size`` words is one shingle; one without words has none.
    """
    distinct, numbers, bounds = chunks.cut(texts, exact=True)
    words = [p.strip().lower() for p in distinct]
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    real = np.array([bool(w) for w in words], bool)
    out = []
    for a, b in zip(bounds, bounds[1:]):
        run = numbers[a:b]
        run = run[real[run]] if len(run) else run
        n = min(size, len(run))
        rolling = np.full(max(0, len(run) - size) + 1 if n else 0, n, np.uint64)
        for k in range(n):
            rolling = (rolling ^ hashes[run[k : k + len(rolling)]]) * np.uint64(0x9E3779B97F4A7C15)
            rolling ^= rolling >> np.uint64(32)
        out.append(np.unique(rolling))
    return out


def signature(shingles: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` MinHash values of a non-empty set."""
    random = np.random.default_rng(20_011)
    factors = random.integers(1, 1 << 32, n, np.uint32) | np.uint32(1)
    smallest = np.full(n, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 4096):  # long texts in steps
        mixed = (shingles[at : at + 4096] >> np.uint64(32)).astype(np.uint32)[:, None] * factors
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x85EBCA6B)
        np.minimum(smallest, mixed.min(axis=0), out=smallest)
    return smallest


def least_matches(settings: NearDuplicateSettings) -> list[tuple[int, int]]:
    """(hashes compared, equal ones a candidate needs to stay) after each batch.

    With a uniform prior, the posterior probability that the similarity is at
    least t after m of n equal hashes is that of at most m successes in n + 1
    trials with chance t.
    """
    t, total, out = settings.percent / 100, settings.bands * settings.rows, []
    for n in range(settings.batch, total + 1, settings.batch):
        chance, m = 0.0, -1
        while chance < settings.miss:
            m += 1
            chance += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append((n, m))
    return out


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the shared work folder and read them back, which cuts the plan."""
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _chosen(df: DataFrame, column: str, nodes: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` is in ``nodes(node)``.

    Up to ``BROADCAST_IDS`` ids are sent to every executor, so that the rows,
    whole texts among them, stay where they are; more ids are joined by a shuffle.
    """
    nodes = stored(nodes.distinct(), "chosen-ids").withColumnRenamed("node", column)
    if nodes.count() <= BROADCAST_IDS and dict(nodes.dtypes)[column] != "string":
        nodes = F.broadcast(nodes)
    return df.join(nodes, column, "left_semi")


def sketches(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """doc_id, n_shingles, and for non-empty sets a digest of the set, its signature and band keys."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks.small_batches(batches):
            sets = shingle_sets(batch.column("text"), settings.shingle_words)
            digests, signatures, keys, last = [], [], [], {}
            for s in sets:
                digest = xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None
                if digest and digest not in last:  # copies in one batch are hashed once
                    values = signature(s, settings.bands * settings.rows)
                    bands = values.reshape(settings.bands, settings.rows)
                    last[digest] = values.astype("<u2").tobytes(), [
                        xxhash.xxh3_64_intdigest(band.tobytes(), i) - (1 << 63) for i, band in enumerate(bands)]
                found = last.get(digest, (None, None))
                digests.append(digest)
                signatures.append(found[0])
                keys.append(found[1])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array(digests, pa.binary()), "signature": pa.array(signatures, pa.binary()),
                "bands": pa.array(keys, pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles bigint, digest binary, signature binary, bands array<bigint>")


def shingles_of(docs: DataFrame, chosen: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """(node, shingles) of the documents whose ids are in ``chosen(node)``."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks.small_batches(batches):
            sets = shingle_sets(batch.column("text"), settings.shingle_words)
            yield pa.RecordBatch.from_pydict({
                "node": batch.column("doc_id"),
                "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})

    texts = _chosen(docs.select("doc_id", "text"), "doc_id", chosen)
    return texts.mapInArrow(run, f"node {kind}, shingles array<bigint>")


def _promising(pairs: DataFrame, classes: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Candidate pairs (a, b) that length and Bayesian comparison of the signatures leave."""
    classes = _chosen(classes, "node", pairs.select(F.explode(F.array("a", "b")).alias("node")))
    sides = [classes.select(F.col("node").alias(c), F.col("n_shingles").alias(f"n_{c}"),
                            F.col("signature").alias(f"sig_{c}")) for c in "ab"]
    joined = pairs.join(sides[0], "a").join(sides[1], "b").where(
        100 * F.least("n_a", "n_b") >= settings.percent * F.greatest("n_a", "n_b"))
    needed, total = least_matches(settings), settings.bands * settings.rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, total)
                    for c in ("sig_a", "sig_b"))
            alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
            for n, least in needed:
                part = slice(n - settings.batch, n)
                matches = matches + (a[alive, part] == b[alive, part]).sum(axis=1)
                stay = matches >= least
                alive, matches = alive[stay], matches[stay]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    kind = pairs.schema["a"].dataType.simpleString()
    return joined.select("a", "b", "sig_a", "sig_b").mapInArrow(run, f"a {kind}, b {kind}")


def confirmed(pairs: DataFrame, docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    sets = stored(shingles_of(docs, nodes, settings), "shingles")
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b")
    shared = F.size(F.array_intersect("sa", "sb"))
    return both.where(100 * shared >= settings.percent * (F.size("sa") + F.size("sb") - shared)).select("a", "b")


def rare_keys(nodes: DataFrame, docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Keys under which those ``nodes(node, component)`` meet that can reach the threshold.

    With shingles ordered from rare to frequent, two sets this similar share one
    among the first few of each.  How many are needed depends on both sizes, so a
    key is a shingle and two size classes: sets whose rare shingles are all their
    own never meet, however many frequent ones they share.  Returns (key, side, node,
    component, n, at), where ``at`` is the shingle's place among the set's ``n``.  If a key's
    classes differ, sets of side 0 are to meet those of side 1; else all have side 2.
    """
    percent, step = settings.percent, F.lit(SIZE_CLASS)
    rows = shingles_of(docs, nodes, settings).join(nodes, "node").select(
        "node", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("s"))
    rows = stored(rows, "crowded-shingles")
    counts = rows.groupBy("s").agg(F.count("*").alias("df")).where("df > 1")
    # Shingles of one document only cannot be shared: they come first, and need no row.
    common = rows.join(counts, "s").groupBy("node", "component", "n").agg(
        F.array_sort(F.collect_list(F.struct("df", "s"))).alias("common"))

    def size_class(n: Column) -> Column:
        return F.floor(F.log(n) / F.log(step)).cast("int")

    least = F.ceil(F.col("n") * percent / F.lit(100).cast("decimal(3,0)")).cast("long")
    most = F.floor(F.col("n") * 100 / F.lit(percent).cast("decimal(3,0)")).cast("long")
    sized = common.withColumns({"own": F.col("n") - F.size("common"), "class": size_class(F.col("n")), "least": least,
                                "partners": F.sequence(size_class(least), size_class(most))})

    def needed(partner: Column) -> Column:  # the least overlap with a set of that class
        size = F.greatest("least", F.floor(F.pow(step, partner) * (1 - 1e-9)).cast("long"))
        return F.ceil((F.col("n") + size) * percent / F.lit(100 + percent).cast("decimal(3,0)")).cast("long")

    # For each class of partners, the last place that a shared shingle can have.
    sized = sized.withColumn("partners", F.transform("partners", lambda c: F.struct(c.alias("class"), (F.col("n") - needed(c)).alias("last"))))
    placed = sized.select("node", "component", "n", "own", "class", F.explode("partners").alias("p"), "common").select(
        "node", "component", "n", "own", "class", "p", F.posexplode(F.slice(
            "common", 1, F.greatest(F.lit(0), F.col("p.last") - F.col("own") + 1).cast("int"))).alias("i", "x"))
    side = F.when(F.col("class") < F.col("p.class"), 0).when(F.col("class") > F.col("p.class"), 1).otherwise(2)
    return placed.select(
        F.xxhash64("x.s", F.least("class", "p.class"), F.greatest("class", "p.class")).alias("key"), side.alias("side"),
        "node", "component", "n", (F.col("own") + F.col("i")).alias("at"))


def _rare_pairs(nodes: DataFrame, docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Pairs of ``nodes(node, component)`` in different components that can reach the threshold."""
    first = stored(rare_keys(nodes, docs, settings), "rare-keys")
    a, b = first.alias("a"), first.withColumn("side", F.when(F.col("side") < 2, 1 - F.col("side")).otherwise(2)).alias("b")
    bound = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    return a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.side") == F.col("b.side")) & (F.col("a.node") < F.col("b.node"))
                  & (F.col("a.component") != F.col("b.component"))
                  & (bound * (100 + settings.percent) >= settings.percent * (F.col("a.n") + F.col("b.n")))
                  ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    One row per row of ``docs``, of which only doc_id and text are read:
    ``n_shingles``, ``component_id`` (the smallest doc_id that can be reached over
    links) and ``kept`` (whether that is its own).  NULL, empty and blank texts
    link with nothing.  Rows that share a doc_id count as one document; a row whose
    doc_id is NULL is not compared, has no component_id and is kept.
    """
    sketched = stored(sketches(docs, settings), "sketches")
    present = sketched.where("digest is not null and doc_id is not null")
    classes = stored(present.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"), F.first("bands").alias("bands")), "classes")

    band = classes.select("node", F.explode("bands").alias("key"))
    shared = band.groupBy("key").agg(F.count("*").alias("size"), F.min("node").alias("hub")).where("size > 1")
    members = stored(band.join(shared, "key"), "bands")
    stars = stored(members.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct(), "stars")
    links = stored(confirmed(stored(_promising(stars, classes, settings), "hub-pairs"), docs, settings), "links")

    # Bands that still hold several groups.
    groups = connected_components(links)
    members = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    members = stored(members.join(mixed, "key", "left_semi"), "mixed-bands")
    few = members.where(F.col("size") < settings.crowded)
    a, b = few.alias("a"), few.alias("b")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node"))
                   & (F.col("a.component") != F.col("b.component")) & (F.col("a.node") != F.col("a.hub"))
                   ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    crowd = members.where(F.col("size") >= settings.crowded).select("node", "component").distinct()
    pairs = stored(pairs.union(_rare_pairs(crowd, docs, settings)).distinct(), "close-pairs")
    pairs = stored(_promising(pairs, classes, settings), "pairs")
    groups = connected_components(links.union(confirmed(pairs, docs, settings)))

    # Copies of one text share their class's group.
    named = classes.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return sketched.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def keep_one_each(docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()) -> DataFrame:
    """One document of each group of near-duplicates, with the columns of ``docs``.

    The one with the smallest id stays, and one row of it; rows without a doc_id all stay.
    """
    kept = near_duplicates(docs, settings).where("kept and doc_id is not null").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns).union(
        docs.where("doc_id is null"))
