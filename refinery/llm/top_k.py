"""Exact top-k search by inner product, with MaxScore pruning.

Every dimension is a term; an item's postings hold its values.  A term's bound
is the most that any item of a shard can gain from it, which depends on the
sign of the query's weight.  Terms are taken by falling bound.  The last ones,
whose bounds together stay below the k-th best score so far, are
non-essential: an item that gains from no essential term cannot win.  So the
postings of essential terms are traversed, and the other terms are only probed
for items that can still reach the k-th score.  Nothing is approximated.

Items are dealt into shards and queries into blocks; each pair of them is one
task, and the shards' best are merged by query.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def search_shard(query: np.ndarray, postings: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray,
                 own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best (row, score) of one shard for one query, ties to the smaller id.

    ``postings`` has a row for each term with every item's value; ``low`` and
    ``high`` are its extremes; the item whose id is ``own`` is left out.
    """
    n = postings.shape[1]
    bounds = np.maximum(np.maximum(query * low, query * high), 0)
    terms = np.argsort(-bounds, kind="stable")
    remaining = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)  # of the terms from here on
    other = ids != own
    # A first k-th score: the items with the largest gain from the strongest terms, scored in full.
    gain = np.where(other, query[terms[:8]] @ postings[terms[:8]], np.iinfo(np.int64).min)
    first = np.argpartition(-gain, min(4 * k, n - 1))[: 4 * k]
    first = first[other[first]]
    full = query @ postings[:, first]
    worst = np.partition(full, -k)[-k] if len(full) >= k else np.iinfo(np.int64).min
    # The bounds of non-essential terms sum to less than it; if no terms' do, every item can win.
    essential = min(int(np.searchsorted(-remaining, -worst, "right")), len(terms))
    met = np.full(n, remaining[essential] >= worst)
    partial = np.zeros(n, np.int64)
    for i, t in enumerate(terms[:essential]):
        gains = query[t] * postings[t]
        partial += gains
        met |= gains > 0
        if i % 8 == 7 and (partial + remaining[i + 1] >= worst).mean() < 0.25:
            essential = i + 1  # so few can still win that the rest is cheaper to probe
            met |= True
            break
    alive = np.flatnonzero(met & other & (partial + remaining[essential] >= worst))
    scores = partial[alive]
    for i in range(essential, len(terms), 8):
        some = terms[i : i + 8]
        scores = scores + query[some] @ postings[np.ix_(some, alive)]
        stay = scores + remaining[min(i + 8, len(terms))] >= worst
        alive, scores = alive[stay], scores[stay]
    best = np.lexsort((ids[alive], -scores))[:k]
    return alive[best], scores[best]


def top_k(items: DataFrame, queries: DataFrame, k: int = 5, shard_items: int = 65_536,
          block_queries: int = 16_384) -> DataFrame:
    """The ``k`` items with the largest inner product for every query: query_id, rank, item_id, score.

    Both sides have ``id`` (long) and ``vector`` (array of long); an item never
    answers the query with its own id.  All vectors have one length.  Fewer than
    k items give fewer rows; ties go to the smaller id.  Rows that repeat an id
    count once.  The numbers of shards and blocks follow the numbers of rows.
    """
    items, queries = (df.select("id", "vector").dropDuplicates(["id"]) for df in (items, queries))
    shards, blocks = (max(1, ceil(df.count() / size)) for df, size in ((items, shard_items), (queries, block_queries)))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int, is_query: bool) -> DataFrame:
        return df.select(
            F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other),
            F.lit(is_query).alias("is_query"), "id", "vector")

    rows = dealt(items, "shard", shards, "block", blocks, False).unionByName(
        dealt(queries, "block", blocks, "shard", shards, True))

    def search(table: pa.Table) -> pa.Table:
        is_query = table.column("is_query").to_numpy().astype(bool)
        ids = table.column("id").to_numpy()
        vectors = table.column("vector").combine_chunks()
        matrix = vectors.flatten().to_numpy().reshape(len(ids), -1)
        postings, item_ids = np.ascontiguousarray(matrix[~is_query].T), ids[~is_query]
        out: dict[str, list] = {"query_id": [], "item_id": [], "score": []}
        if len(item_ids):
            low, high = postings.min(axis=1), postings.max(axis=1)
            for own, query in zip(ids[is_query], matrix[is_query]):
                found, scores = search_shard(query, postings, item_ids, low, high, own, k)
                out["query_id"] += [own] * len(found)
                out["item_id"] += item_ids[found].tolist()
                out["score"] += scores.tolist()
        return pa.table({c: pa.array(v, pa.int64()) for c, v in out.items()})

    found = rows.groupBy("shard", "block").applyInArrow(search, "query_id bigint, item_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "item_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "item_id", "score")


def whole_vectors(vector, scale: int):
    """floor(scale * x) of every component; NULL if the vector or a component is NULL or not finite."""
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, whole)
