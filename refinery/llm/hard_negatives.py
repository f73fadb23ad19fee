"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are exact integer inner products, computed by table look-ups.  An
anchor's components are taken eight at a time, and for each eight the sums of
all 256 subsets are tabulated.  A candidate's components are split into bit
planes; eight components' bits of one plane are one byte, which is the index of
the subset to add.  Planes are added from the highest to the lowest, doubling
in between; the highest one counts negative, as in two's complement.

Anchors come in blocks and candidates in shards, each pair of which is one task,
so no label's rows ever meet in one place.  Each task returns only the best rows
per anchor, and the tasks' best are merged.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.session import ensure_checkpoint_dir

ANCHORS_AT_A_TIME = 64
ROWS_AT_A_TIME = 4096


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bytes (plane, group of eight components, row) of whole-number vectors; the first plane has the signs."""
    n, size = vectors.shape
    largest = max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)) - 1)
    padded = np.zeros((n, ceil(size / 8) * 8), np.int64)
    padded[:, :size] = vectors
    return np.stack([np.packbits((padded >> p & 1).astype(np.uint8), axis=1).T for p in range(largest.bit_length(), -1, -1)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight components and each byte, the sum of the chosen components of every anchor."""
    n, size = anchors.shape
    padded = np.zeros((n, ceil(size / 8) * 8), np.int64)
    padded[:, :size] = anchors
    tables = np.zeros((padded.shape[1] // 8, 256, n), np.int64)
    for bit in range(8):  # packbits puts the first component in the highest bit
        column = padded[:, 7 - bit :: 8].T[:, None]
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + column
    return tables


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products (row, anchor) from the anchors' tables and the rows' bit planes."""
    total = np.zeros((planes.shape[2], tables.shape[2]), np.int64)
    for p, plane in enumerate(planes):
        total <<= 1
        for table, index in zip(tables, plane):
            if p:
                total += table[index]
            else:
                total -= table[index]
    return total


def _matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    """One row per vector; a vector that is shorter than the longest ends in zeros."""
    flat = vectors.combine_chunks()
    lengths = np.array(flat.value_lengths())
    out = np.zeros((len(lengths), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = np.array(flat.flatten())
    return out


def _blocks(rows: DataFrame, anchors: DataFrame, shard_rows: int, block_anchors: int) -> DataFrame:
    """Rows and anchors dealt so that each pair of a shard and a block is one group."""
    shards, blocks = (max(1, ceil(df.count() / n)) for df, n in ((rows, shard_rows), (anchors, block_anchors)))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.select(F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other), "id", "label", "vector", "bounds")

    plain = rows.withColumn("bounds", F.lit(None).cast("array<struct<id:bigint,low:bigint,high:bigint>>"))
    return dealt(plain, "shard", shards, "block", blocks).unionByName(
        dealt(anchors, "block", blocks, "shard", shards)).groupBy("shard", "block")


def _search(pairs: DataFrame, size: int, k: int) -> DataFrame:
    """The ``k`` best rows of each shard for each of an anchor's bounds: (anchor, bound, id, score).

    Without limits in a bound, rows of the anchor's own label are searched, else those of other labels.
    """
    def run(table: pa.Table) -> pa.Table:
        is_anchor = table.column("bounds").is_valid().to_numpy()
        ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
        vectors = _matrix(table.column("vector"), size)
        bounds = table.column("bounds").to_pylist()
        rows, anchors = np.flatnonzero(~is_anchor), np.flatnonzero(is_anchor)
        rows = rows[np.argsort(ids[rows])]
        planes = bit_planes(vectors[rows])
        out: list[list[np.ndarray]] = [[], [], [], []]
        for at in range(0, len(anchors), ANCHORS_AT_A_TIME):
            some = anchors[at : at + ANCHORS_AT_A_TIME]
            tables = subset_sums(vectors[some])
            total = np.concatenate([scores(tables, planes[:, :, r : r + ROWS_AT_A_TIME]) for r in range(0, len(rows), ROWS_AT_A_TIME)]
                                   or [np.zeros((0, len(some)), np.int64)])
            for anchor, own in zip(some, total.T):
                same = labels[rows] == labels[anchor]
                for bound in bounds[anchor]:
                    if bound["low"] is None:
                        found = np.flatnonzero(same & (ids[rows] != ids[anchor]))
                    else:
                        found = np.flatnonzero(~same & (own >= bound["low"]) & (own <= bound["high"]))
                    if len(found) > k:  # ties at the k-th score stay until they are ordered by id
                        found = found[own[found] >= np.partition(own[found], -k)[-k]]
                    found = found[np.argsort(-own[found], kind="stable")[:k]]
                    for column, values in zip(out, (np.full(len(found), ids[anchor]), np.full(len(found), bound["id"]),
                                                    ids[rows[found]], own[found])):
                        column.append(values)
        return pa.table({name: pa.array(np.concatenate(x) if x else [], pa.int64())
                         for name, x in zip(("anchor", "bound", "id", "score"), out)})

    found = pairs.applyInArrow(run, "anchor bigint, bound bigint, id bigint, score bigint")
    order = Window.partitionBy("anchor", "bound").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                   shard_rows: int = 8_192, block_anchors: int = 8_192) -> DataFrame:
    """Each anchor's best positives, and for each of them the best rows of other labels in a score range.

    ``rows`` and ``anchors`` have ``id`` and ``label`` (long) and ``vector`` (array of long).
    An anchor's positives are its ``positives`` highest-scoring other rows of the same label.
    For each, the ``negatives`` highest-scoring rows of other labels are returned whose score is
    from ``least`` to ``most`` per cent of the positive's: anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score.  Ties go to the smaller id; fewer rows give
    fewer results, an anchor without positives none.  Rows with a NULL take no part.  Of rows that share an
    id the one with the smallest label, then vector, counts.  Shorter vectors are filled up with zeros.
    """
    rows, anchors = (df.where("id is not null and label is not null and vector is not null").groupBy("id").agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("r")).select("id", "r.*") for df in (rows, anchors))
    size = rows.unionByName(anchors).agg(F.max(F.size("vector"))).first()[0] or 0
    no_limits = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(None).cast("long").alias("low"), F.lit(None).cast("long").alias("high")))
    best = _search(_blocks(rows, anchors.withColumn("bounds", no_limits), shard_rows, block_anchors), size, positives).select(
        F.col("anchor").alias("id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    ensure_checkpoint_dir(rows.sparkSession)
    best = best.checkpoint()
    score = F.col("positive_score")
    bound = F.struct(F.col("positive_id").alias("id"), F.ceil(score * least / F.lit(100).cast("decimal(3,0)")).cast("long").alias("low"),
                     F.floor(score * most / F.lit(100).cast("decimal(3,0)")).cast("long").alias("high"))
    limited = anchors.join(best.groupBy("id").agg(F.collect_list(bound).alias("bounds")), "id")
    found = _search(_blocks(rows, limited, shard_rows, block_anchors), size, negatives)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("bound").alias("positive_id"), "rank",
                        F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        best.withColumnRenamed("id", "anchor_id"), ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
