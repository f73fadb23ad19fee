"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.session import new_work_dir


def _stored(edges: DataFrame) -> DataFrame:
    """Write edges to the shared work folder and read them back, which cuts the plan."""
    folder = new_work_dir(edges.sparkSession, "component-edges")
    edges.write.parquet(folder)
    return edges.sparkSession.read.parquet(folder)


def _relinked(edges: DataFrame, keep_own: bool) -> DataFrame:
    """Link all neighbours ``v`` of each node ``u`` to the smallest node among them and ``u``."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    linked = edges.join(smallest, "u").select("u", "v", F.least("u", "m").alias("m"))
    if keep_own:  # u itself is linked too
        linked = linked.select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
    else:
        linked = linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; a component is named by its smallest node.

    Alternates two steps: first each node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones.  Paths shorten by a factor each
    time, so even a long chain is done in about log(length) rounds.  No group of
    neighbours is gathered: a node's smallest neighbour is an aggregate, joined
    back to its edges.  Edges from a node to itself and NULL ends are left out.
    """
    links = _stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    before = state(links)
    while before[0]:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = _stored(_relinked(_relinked(both, keep_own=False), keep_own=True))
        after = state(links)
        if after == before:
            break
        before = after
    # Every node now points to its component's smallest node.
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
