"""The refinement job: CSV drops -> raw -> cleansed -> KPI tables -> checks -> log.

``refine_customers`` is the entry point.  Each layer is written once and read
back, so later steps start from the stored table instead of recomputing its
lineage, and every layer is compacted after it is written.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from refinery.operators import checks, cleanse, combine, coverage
from refinery.session import new_namespace, new_work_dir
from refinery.sources import catalog, csv_drops, csv_files, tables

log = logging.getLogger(__name__)

LAYERS = ("bronze_customers", "silver_customers", "gold_customer_summary", "gold_quality_metrics")
LOG_TABLE = "dq_validation_log"


def add_audit_columns(df: DataFrame, run_id: str, now: datetime, source: str = "path") -> DataFrame:
    """Load time, source path, load date as yyyy-MM-dd text, and run id (one clock read)."""
    return df.withColumns({
        "ingestion_timestamp": F.lit(now).cast("timestamp"),
        "source_file": F.col(source),
        "ingestion_date": F.lit(now.astimezone(timezone.utc).strftime("%Y-%m-%d")),
        "pipeline_run_id": F.lit(run_id),
    })


def ingest_csv(spark: SparkSession, records: DataFrame, namespace: str, run_id: str,
               now: datetime) -> dict[str, object]:
    """Replace ``bronze_customers`` with parsed records and write the quarantine table.

    Returns load statistics gathered by observations on the writes.
    """
    folder = new_work_dir(spark, "parsed-records")  # bodies are parsed once for both tables
    records.write.parquet(folder)
    parsed = spark.read.parquet(folder)
    keep = [c for c in ("encoding",) if c in parsed.columns]
    loaded = Observation("bronze_load")
    raw = add_audit_columns(csv_drops.raw_rows(parsed, keep=keep), run_id, now)
    catalog.replace_table(
        raw.observe(loaded, F.count(F.lit(1)).alias("records"),
                    F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed")),
        f"{namespace}.bronze_customers")
    quarantined = Observation("bronze_quarantine")
    catalog.replace_table(
        csv_drops.malformed(parsed).observe(quarantined, F.count(F.lit(1)).alias("records")),
        f"{namespace}.bronze_quarantine")
    stats = {**loaded.get, "malformed": quarantined.get["records"]}
    log.info("bronze_customers: %s", stats)
    return stats


def compact_layer(spark: SparkSession, table: str) -> None:
    """Rewrite a layer table into few files at a new location and repoint the table."""
    dest = catalog.fresh_location(spark, table)
    catalog.compact_table(spark, spark.read.table(table), dest)
    catalog.relocate_table(spark, table, dest)


def layer_names(namespace: str, raw_table: str | None = None) -> dict[str, str]:
    """The four layer tables of a namespace."""
    return {"bronze": raw_table or f"{namespace}.bronze_customers",
            "silver": f"{namespace}.silver_customers",
            "summary": f"{namespace}.gold_customer_summary",
            "quality": f"{namespace}.gold_quality_metrics"}


def build_layers(spark: SparkSession, raw: DataFrame, namespace: str, now: datetime | None = None,
                 order_by=cleanse.DEFAULT_ORDER, load_time: str = "landed_at",
                 raw_table: str | None = None) -> dict[str, str]:
    """Write silver and gold tables from ``raw``; returns the layer table names."""
    names = layer_names(namespace, raw_table)
    silver = cleanse.cleanse_customers(raw, now, order_by=order_by, load_time=load_time)
    catalog.replace_table(silver, names["silver"])
    stored = spark.read.table(names["silver"])
    catalog.refresh_table(spark, coverage.coverage_summary(stored, now), names["summary"])
    catalog.refresh_table(spark, coverage.completeness_breakdown(stored, now), names["quality"])
    return names


def log_checks(spark: SparkSession, report: DataFrame, namespace: str) -> None:
    """Append check rows to the run's validation log (created on first use)."""
    catalog.append_table(spark, report, f"{namespace}.{LOG_TABLE}")


class Outcome(NamedTuple):
    """A run's check rows, and 'Success' if every table is OK, else 'Failed'."""

    report: DataFrame
    verdict: str


def refine_records(spark: SparkSession, records: DataFrame, namespace: str, run_id: str, now: datetime) -> Outcome:
    """The whole refinement of parsed CSV records, from the raw table to the logged checks."""
    ingest_csv(spark, records, namespace, run_id, now)
    compact_layer(spark, f"{namespace}.bronze_customers")
    bronze = spark.read.table(f"{namespace}.bronze_customers")
    names = build_layers(spark, bronze, namespace, now, order_by=("landed_at", "path", "line_no"))
    for key in ("silver", "summary", "quality"):
        compact_layer(spark, names[key])
    report = checks.table_health(spark, [names[k] for k in ("bronze", "silver", "summary", "quality")], now)
    log_checks(spark, report, namespace)
    v = checks.verdict(report).first()
    log.info("refine_customers %s: %s (%s of %s checks failed)", run_id, v.verdict, v.failed, v.checked)
    return Outcome(report, v.verdict)


def refine_customers(spark: SparkSession, data_dir: str, namespace: str | None = None,
                     run_id: str | None = None, now: datetime | None = None) -> DataFrame:
    """Run the refinement over the drops in ``data_dir``; returns this run's check rows."""
    ns = namespace or new_namespace(spark)
    at = now or datetime.now(timezone.utc)
    rid = run_id or f"refine-{at.strftime('%Y%m%dT%H%M%S')}"
    return refine_records(spark, csv_drops.records(tables.customer_csv(spark, data_dir)), ns, rid, at).report


def ingest_folder(spark: SparkSession, folder: str, namespace: str, run_id: str, now: datetime) -> DataFrame:
    """Replace ``bronze_customers`` from a folder of CSV files in any of three encodings; returns its records.

    Malformed records go to ``bronze_quarantine`` with their file, line and text.
    """
    ingest_csv(spark, csv_files.folder_records(spark, folder, now), namespace, run_id, now)
    return spark.read.table(f"{namespace}.bronze_customers").select(
        F.col("path").alias("file_name"), "encoding", "line_no", *csv_drops.CUSTOMER_FIELDS)


def refine_folder(spark: SparkSession, folder: str, namespace: str, run_id: str, now: datetime) -> DataFrame:
    """Refine a folder of CSV files, whose headers and encodings may differ, and report on the run in one row.

    Of a key's records the one in the greatest file name, then line, is kept.
    The row has the verdict over the four layer tables, record counts, the row
    loss with its warning, contact coverage and freshness.
    """
    outcome = refine_records(spark, csv_files.folder_records(spark, folder, now), namespace, run_id, now)
    raw, bad, silver = (spark.read.table(f"{namespace}.{t}") for t in ("bronze_customers", "bronze_quarantine", "silver_customers"))
    return combine.side_by_side(
        bad.agg(F.count("*").alias("malformed_records")),
        checks.row_loss(raw, silver),
        silver.agg(*[F.count_if(flag).alias(name) for flag, name in (
            ("has_email", "customers_with_email"), ("has_phone", "customers_with_phone"), ("is_complete", "complete_profiles"))]),
        checks.freshness(silver),
    ).select(
        F.lit(outcome.verdict).alias("verdict"), F.lit(csv_files.file_count(spark, folder)).cast("long").alias("files"), F.col("before_records").alias("raw_records"), "malformed_records",
        F.col("after_records").alias("cleansed_records"), "records_dropped", "drop_pct", F.col("warning").alias("drop_warning"),
        "customers_with_email", "customers_with_phone", "complete_profiles",
        F.col("latest_bronze_ingestion").alias("latest_raw_ingestion"),
        F.col("latest_silver_processing").alias("latest_cleansed_processing"))
