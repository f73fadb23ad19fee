"""Clusters of customers linked by equal contact values.

Two keys are linked when they share a non-empty cleansed email or phone,
directly or through other keys.  Each key is linked to the smallest key with the
same value, so a house phone shared by thousands of keys gives thousands of
links, not millions of pairs.  Most values belong to one key only; these keys
drop out before the components are searched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.operators.components import connected_components


def contact_edges(customers: DataFrame, key: str, value_cols: tuple[str, ...]) -> DataFrame:
    """Edges (a, b) from each key to the smallest other key with the same non-empty value in one of ``value_cols``."""
    held = customers.select(F.col(key).alias("a"), F.explode(F.array(
        *[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in value_cols])).alias("contact"))
    held = held.select("a", "contact.*").where("value <> ''")
    shared = held.groupBy("kind", "value").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last")
    return held.join(shared, ["kind", "value"]).where("a <> b").select("a", "b")


def duplicate_clusters(customers: DataFrame, key: str = "customer_id",
                       value_cols: tuple[str, ...] = ("email", "phone")) -> DataFrame:
    """One row per key in a cluster of two or more: cluster_id (smallest key) and size."""
    labels = connected_components(contact_edges(customers, key, value_cols)).select(
        F.col("node").alias(key), F.col("component").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select(key, "cluster_id", "cluster_size")
