"""Global dense ranking without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by the ordering (a distributed
sort), materialised once with a reliable checkpoint so that partitions and
their order are fixed, and numbered as partition offset + position in the
partition.  Only the per-partition row counts -- one row per partition -- are
combined, by a running sum over that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.session import ensure_checkpoint_dir


def global_rank(spark: SparkSession, df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` over the whole frame."""
    ensure_checkpoint_dir(spark)
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    fixed = sorted_df.checkpoint(eager=True)
    # monotonically_increasing_id = (partition << 33) + index within the partition.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (fixed.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + local + F.lit(1))
            .drop("_pid", "_mid", "_off"))
