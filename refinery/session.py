"""Session helpers: a tuned SparkSession builder and the shared work folder.

Every job that materialises intermediate data (layer tables, checkpoints,
stream progress) writes under the folder the cluster names in
``spark.checkpoint.dir``.  When that setting is absent the session's
``spark.sql.warehouse.dir`` is used instead, which on a cluster is shared
storage as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans shuffles from
# runtime statistics (partition coalescing, skew-join splitting, broadcast of
# sides that turn out small), and the session clock is pinned to UTC so that
# calendar days and month names never depend on the machine's zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "refinery", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for materialised work: ``spark.checkpoint.dir`` or the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable, shared target."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = f"{shared_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root, unique to this call."""
    return f"{shared_root(spark)}/refinery-work/{purpose}-{uuid.uuid4().hex[:12]}"


def new_namespace(spark: SparkSession, prefix: str = "refinery") -> str:
    """Create a fresh ``spark_catalog.<schema>`` located in the shared work folder."""
    schema = f"{prefix}_{uuid.uuid4().hex[:10]}"
    location = new_work_dir(spark, schema)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS spark_catalog.{schema} LOCATION '{location}'")
    return f"spark_catalog.{schema}"


def is_under_split(scan) -> bool:
    """True when a scan yields fewer partitions than the cluster has cores.

    Call it on a scan (with filters and projections only): for a plan with
    exchanges, asking for its partition count would run those stages.
    """
    return scan.rdd.getNumPartitions() < scan.sparkSession.sparkContext.defaultParallelism


def spread_for_cpu(df, under_split: bool | None = None):
    """Spread rows over all cores before CPU-heavy per-row work (regex parsing).

    A scan of few, large rows (whole pages, whole files) may come back as fewer
    partitions than the cluster has cores.  Only then are the rows
    redistributed; a scan that is already split is left alone, so large inputs
    pay no extra shuffle.  ``under_split`` may be decided on the underlying
    scan (see ``is_under_split``) and the spreading applied after a selective
    join, so that only the selected rows move.
    """
    if under_split is None:
        under_split = is_under_split(df)
    if under_split:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df
