"""Reports over the dropped CSV files (``customer_csv``)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.plans.refine import ingest_csv
from refinery.session import new_namespace
from refinery.sources import csv_drops, tables


def ingest_customer_csv(spark: SparkSession, data_dir: str, namespace: str | None = None,
                        run_id: str = "ingest", now: datetime | None = None) -> DataFrame:
    """Replace ``bronze_customers`` from the drops; returns the parsed rows as stored."""
    ns = namespace or new_namespace(spark)
    ingest_csv(spark, csv_drops.records(tables.customer_csv(spark, data_dir)), ns, run_id, now or datetime.now(timezone.utc))
    return spark.read.table(f"{ns}.bronze_customers").select(*csv_drops.RAW_COLUMNS)


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the drops whose field count differs from their file's header."""
    parsed = csv_drops.records(tables.customer_csv(spark, data_dir))
    return csv_drops.malformed(parsed).drop("raw_text")


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dropped file's header against the expected columns."""
    return csv_drops.header_drift(tables.customer_csv(spark, data_dir))


def customer_csv_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, files without data records, loaded and malformed records, landing range.

    A data record is any non-blank record after the header, loadable or not.

    One pass: per-file record counts from the parse, outer-joined to the file
    list (so files without records count), then one global aggregate.
    """
    drops = tables.customer_csv(spark, data_dir)
    # Listings of one file_id are copies: a narrow distinct gives the file list.
    files = drops.select("file_id", "landed_at").distinct()
    parsed = csv_drops.records(drops)
    per_file = parsed.groupBy("file_id").agg(
        F.count_if(F.col("n_fields") == F.col("expected")).alias("loaded"),
        F.count_if(F.col("n_fields") != F.col("expected")).alias("bad"))
    joined = files.select("file_id", "landed_at").join(per_file, "file_id", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.coalesce(F.col("loaded") + F.col("bad"), F.lit(0)) == 0).cast("long")
         .alias("empty_files"),
        F.coalesce(F.sum("loaded"), F.lit(0)).cast("long").alias("loaded_records"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("long").alias("malformed_records"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
