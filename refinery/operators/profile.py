"""Profiles of landed records: counts, NULL profiles, duplicate keys, load statistics.

All of them are single aggregations with a partial phase, so each input
partition is reduced before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.dates import utc_day
from refinery.functions.keys import int_key


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """``n`` rows; with ``order_by`` the first ``n`` in that order (a top-k, checkable)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row with the NULL count of each column (empty input gives zeros)."""
    cols = list(columns) if columns is not None else df.columns
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])


def null_profile_by(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Per value of ``group``: rows and NULL counts of ``columns``."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).cast("long").alias(f"null_{c}") for c in columns])


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per raw key text, NULL being one key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_count(df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct keys (NULL counted once) and rows repeating a key."""
    per_key = key_counts(df, key)
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_records"),
        F.count(F.lit(1)).alias("distinct_keys"),
    ).withColumn("duplicate_records", F.col("total_records") - F.col("distinct_keys"))


def top_keys(df: DataFrame, key: str, k: int = 20) -> DataFrame:
    """The ``k`` key texts with most rows; ties by key text, NULL first."""
    per_key = key_counts(df, key)
    top = per_key.orderBy(F.col("rows").desc(), F.col(key).asc_nulls_first()).limit(k)
    # The top-k is a TakeOrderedAndProject over the per-key counts; only its k rows are ranked.
    w = Window.orderBy(F.col("rows").desc(), F.col(key).asc_nulls_first())
    return top.select(F.row_number().over(w).alias("rank"), F.col(key).alias("customer_id_text"),
                      "rows")


def ingestion_stats(df: DataFrame, load_time: str = "landed_at",
                    source: str = "source_file") -> DataFrame:
    """Rows, distinct sources and first and last load time."""
    return df.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct(source).alias("source_files"),
        F.min(load_time).alias("first_ingestion"),
        F.max(load_time).alias("last_ingestion"),
    )


def load_row_counts(df: DataFrame) -> DataFrame:
    """Per UTC landing day: loads, files, rows and distinct records.

    One pre-aggregation to distinct records (with their multiplicity) feeds all
    four counts, so the distinct counts only see the reduced rows.
    """
    records = (df.groupBy("source_file", "landed_at", "line_no")
               .agg(F.count(F.lit(1)).alias("copies"))
               .withColumn("load_day", utc_day("landed_at")))
    loads = (records.groupBy("load_day", "source_file", "landed_at")
             .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")))
    return loads.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_distinct("source_file").alias("files"),
        F.sum("rows").cast("long").alias("rows"),
        F.sum("distinct_rows").cast("long").alias("distinct_rows"),
    )


def key_cast_table(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Every distinct raw key text with its integer key (or NULL) and its rows."""
    return (key_counts(df, key)
            .select(F.col(key).alias("customer_id_text"), int_key(key).alias("customer_id"), "rows"))


def stage_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Union of one-row counts, one per named stage."""
    frames = [frame.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
              for name, frame in stages]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
