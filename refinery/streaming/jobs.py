"""Exactly-once ingestion and keyed upserts, for batch calls and Structured Streaming.

State lives in ordinary catalog tables.  An upsert writes the merged rows to a
new folder and then points the table at it.  An append fills the partitions of its
batch, leaving out what other batches have stored.  So offering the same rows
again changes nothing, and a stream restarted from its checkpoint, which may
replay its last batch, is exactly-once end to end.  The ``run_*`` functions
wire the batch functions to ``foreachBatch``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions.rules import Rule
from refinery.operators import cleanse, extract
from refinery.sources import catalog, csv_drops
from refinery.sources import pages as P
from refinery.session import ensure_checkpoint_dir

ORDER_TYPE = T.StructType([T.StructField("landed_at", T.TimestampType()),
                           T.StructField("source_file", T.StringType()),
                           T.StructField("line_no", T.IntegerType())])

SILVER_STATE = T.StructType([
    T.StructField("customer_id", T.IntegerType()), T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()), T.StructField("phone", T.StringType()),
    T.StructField("has_email", T.BooleanType()), T.StructField("has_phone", T.BooleanType()),
    T.StructField("is_complete", T.BooleanType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("silver_processed_timestamp", T.TimestampType()),
    T.StructField("_order", ORDER_TYPE),
])

CUSTOMER_ROWS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ("customer_id", "customer_name", "email", "phone", "city", "state", "postcode",
      "loyalty_segment", "signup_date", "updated_at", "source_file")]
    + [T.StructField("line_no", T.IntegerType()), T.StructField("landed_at", T.TimestampType())])

PAGE_STATE = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("page_year", T.IntegerType()),
    T.StructField("page_month", T.IntegerType()), T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType())])
ENTRY_STATE = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("feed", T.StringType()),
    T.StructField("page_year", T.IntegerType()), T.StructField("page_month", T.IntegerType()),
    T.StructField("position", T.IntegerType()), T.StructField("anchor", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("date", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("tier", T.IntegerType())])


def _stored(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The table's present rows; none before its first write."""
    if not catalog.table_exists(spark, table):
        return spark.createDataFrame([], schema)
    return catalog.scan_table(spark, table).select(*schema.fieldNames())


def _start(stream: DataFrame, handle, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# -- cleansed customers -------------------------------------------------------------

def _stored_customers(spark: SparkSession, table: str) -> DataFrame:
    """The stored customers with their order; a table built by a whole cleansing has load times only."""
    if not catalog.table_exists(spark, table) or "_order" in spark.read.table(table).columns:
        return _stored(spark, table, SILVER_STATE)
    order = F.struct(F.col("ingestion_timestamp").alias("landed_at"), F.lit(None).cast("string").alias("source_file"),
                     F.lit(None).cast("int").alias("line_no"))
    return catalog.scan_table(spark, table).withColumn("_order", order).select(*SILVER_STATE.fieldNames())


def merge_customers(spark: SparkSession, table: str, batch_rows: DataFrame,
                    now: datetime | None = None) -> DataFrame:
    """Upsert a batch of landed rows into the cleansed table in one atomic step.

    An incoming row replaces the stored one only when it is later by
    (landed_at, source_file, line_no); an equal record leaves the stored row.
    ``table`` may come from ``cleanse.cleanse_customers``: its rows then have a load
    time only, and a record of the same load replaces them.
    Returns one row per valid key of the batch with its action: 'inserted',
    'updated' or 'unchanged'.
    """
    incoming = cleanse.cleanse_with_order(batch_rows, now or datetime.now(timezone.utc)).alias("i")
    stored = _stored_customers(spark, table).alias("s")
    both = stored.join(incoming, F.col("s.customer_id") == F.col("i.customer_id"), "full_outer")
    take_new = F.col("s.customer_id").isNull() | (
        F.col("i.customer_id").isNotNull() & (F.col("i._order") > F.col("s._order")))
    merged = both.select(*[F.when(take_new, F.col(f"i.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
                           for c in SILVER_STATE.fieldNames()],
                         F.when(F.col("i.customer_id").isNull(), F.lit(None))
                          .when(F.col("s.customer_id").isNull(), F.lit("inserted"))
                          .when(take_new, F.lit("updated"))
                          .otherwise(F.lit("unchanged")).alias("_action"))
    # The new files hold the actions as well, so the join runs once and its rows are written once.
    written = spark.read.format(catalog.DEFAULT_FORMAT).load(
        catalog.replace_table(merged, table, files_only=["_action"]))
    return written.where(F.col("_action").isNotNull()).select("customer_id", F.col("_action").alias("action"))


def read_silver(spark: SparkSession, table: str) -> DataFrame:
    """The cleansed customers held by an upsert table."""
    return _stored_customers(spark, table).drop("_order")


def run_silver_stream(spark: SparkSession, rows_stream: DataFrame, table: str,
                      checkpoint: str, available_now: bool = True):
    """Keep the cleansed table up to date from a stream of landed customer rows."""
    return _start(rows_stream, lambda batch, _: merge_customers(spark, table, batch), checkpoint, available_now)


# -- CSV drops, exactly once per file ----------------------------------------------

def ingest_csv_batch(spark: SparkSession, namespace: str, files: DataFrame, batch_id: int) -> None:
    """Parse a batch of files into ``bronze_customers`` and ``bronze_quarantine``.

    Files that another batch has stored are left out, so a second listing of a
    file adds nothing; the same batch offered again replaces itself.
    """
    ensure_checkpoint_dir(spark)
    good, bad = f"{namespace}.bronze_customers", f"{namespace}.bronze_quarantine"
    batch = csv_drops.distinct_files(files)
    for table in (good, bad):
        if catalog.table_exists(spark, table):
            others = catalog.other_batches(files, table, batch_id, "landed_at").select("file_id").distinct()
            batch = batch.join(others, "file_id", "left_anti")
    parsed = csv_drops.records(batch).checkpoint(eager=True)
    catalog.write_batch(csv_drops.raw_rows(parsed), good, batch_id, "landed_at")
    catalog.write_batch(csv_drops.malformed(parsed, keep=["landed_at"]), bad, batch_id, "landed_at")


def run_csv_stream(spark: SparkSession, files_stream: DataFrame, namespace: str, checkpoint: str,
                   available_now: bool = True):
    """Ingest a stream of drop-file rows into the raw table, each file exactly once."""
    return _start(files_stream, lambda batch, i: ingest_csv_batch(spark, namespace, batch, i), checkpoint, available_now)


# -- incremental customer loads -----------------------------------------------------

def append_new_loads(spark: SparkSession, table: str, batch_rows: DataFrame, batch_id: int) -> None:
    """Append the loads of a batch that no other batch has stored; a load is (source_file, landed_at).

    The stored rows themselves tell which loads are there, so the record is
    atomic with the append.  Exact repeated rows (replayed loads) are stored
    once; a file delivered again with a later landed_at is a new load.
    """
    ensure_checkpoint_dir(spark)
    # Rows equal in (source_file, landed_at, line_no) are copies, so whole-row distinct suffices.
    new_rows = batch_rows.distinct()
    if catalog.table_exists(spark, table):
        load = ["source_file", "landed_at"]
        others = catalog.other_batches(batch_rows, table, batch_id, "landed_at").select(*load).distinct()
        new_rows = new_rows.join(others, load, "left_anti").select(batch_rows.columns)
    catalog.write_batch(new_rows.checkpoint(eager=True), table, batch_id, "landed_at")


# -- current release entries ----------------------------------------------------------

def upsert_release_pages(spark: SparkSession, namespace: str, batch_pages: DataFrame, rules: list[Rule]) -> None:
    """Replace a feed month's entries when the batch holds a later successful fetch.

    Later means greater (fetched_at, page_id); older or repeated fetches change
    nothing.  ``current_entries`` is written before ``current_pages``: if a run
    stops in between, the batch offered again does the same work again.
    """
    ensure_checkpoint_dir(spark)
    pages_table, entries_table = f"{namespace}.current_pages", f"{namespace}.current_entries"
    both = P.current_page_ids(batch_pages).alias("b").join(
        _stored(spark, pages_table, PAGE_STATE).alias("s"),
        [F.col(f"b.{k}") == F.col(f"s.{k}") for k in P.FEED_MONTH], "full_outer")
    newer = F.col("s.page_id").isNull() | (
        F.col("b.page_id").isNotNull()
        & (F.struct("b.fetched_at", "b.page_id") > F.struct("s.fetched_at", "s.page_id")))
    state = both.select(*[F.when(newer, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
                          for c in PAGE_STATE.fieldNames()], newer.alias("_new")).checkpoint(eager=True)
    replaced = state.where("_new").select(*P.FEED_MONTH, "page_id")
    fresh = extract.unique_entries(extract.extract_entries(P.pages_by_id(batch_pages, replaced), rules))
    kept = _stored(spark, entries_table, ENTRY_STATE).join(
        replaced.select(*P.FEED_MONTH), list(P.FEED_MONTH), "left_anti")
    catalog.replace_table(kept.select(*ENTRY_STATE.fieldNames()).unionByName(
        fresh.select(*ENTRY_STATE.fieldNames())), entries_table)
    catalog.replace_table(state.drop("_new"), pages_table)


def run_release_stream(spark: SparkSession, pages_stream: DataFrame, namespace: str,
                       checkpoint: str, rules: list[Rule], available_now: bool = True):
    """Keep the current entries up to date from a stream of fetched pages."""
    return _start(pages_stream, lambda batch, _: upsert_release_pages(spark, namespace, batch, rules),
                  checkpoint, available_now)
