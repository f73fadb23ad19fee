"""Data-quality checks: table health, verdict, row loss, freshness, schema validation.

Health checks probe each table with one guarded count, so an unreadable table
gives a failed row and the others are still checked.  Only per-table metadata
(names, counts, messages) is gathered on the driver, never table rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions.metrics import ratio_pct

HEALTH_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("record_count", T.LongType(), False),
    T.StructField("column_count", T.LongType(), False),
    T.StructField("check_timestamp", T.TimestampType(), False),
    T.StructField("error", T.StringType(), True),
])

STATUS_OK = "OK"
STATUS_FAILED = "FAILED"


def now_utc() -> datetime:
    """The current time, time-zone aware."""
    return datetime.now(timezone.utc)


def table_health(spark: SparkSession, tables: Sequence[str], now: datetime | None = None,
                 reader: Callable[[str], DataFrame] | None = None,
                 min_rows: int = 0) -> DataFrame:
    """One row per table: status, row count, column count, check time and error.

    ``reader`` resolves a name to a DataFrame (default: ``spark.read.table``).
    A table with fewer than ``min_rows`` rows fails as well.
    """
    read = reader or spark.read.table
    at = now or now_utc()
    rows = []
    for name in tables:
        try:
            df = read(name)
            n_cols = len(df.columns)
            n_rows = df.count()
            if n_rows < min_rows:
                rows.append((name, STATUS_FAILED, n_rows, n_cols, at,
                             f"{n_rows} rows, fewer than the required {min_rows}"))
            else:
                rows.append((name, STATUS_OK, n_rows, n_cols, at, None))
        except Exception as exc:  # any failure to read counts as an unreadable table
            message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
            rows.append((name, STATUS_FAILED, 0, 0, at, message))
    return spark.createDataFrame(rows, HEALTH_SCHEMA)


def verdict(report: DataFrame) -> DataFrame:
    """checked, failed and 'Success' only when every check row is OK."""
    return report.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("status") != F.lit(STATUS_OK)).cast("long").alias("failed"),
    ).withColumn("verdict", F.when(F.col("failed") == 0, F.lit("Success")).otherwise(F.lit("Failed")))


def combine_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row with the row counts of two frames, as a union plus one aggregate (no join)."""
    tagged = (before.select(F.lit(1).alias("side")).unionByName(after.select(F.lit(2).alias("side"))))
    return tagged.agg(F.count_if(F.col("side") == 1).cast("long").alias("before_records"),
                      F.count_if(F.col("side") == 2).cast("long").alias("after_records"))


def row_loss(before: DataFrame, after: DataFrame, max_pct: float = 10.0) -> DataFrame:
    """Rows dropped between two stages, their unrounded percentage and a warning."""
    counts = combine_counts(before, after)
    dropped = F.col("before_records") - F.col("after_records")
    return counts.select(
        "before_records", "after_records", dropped.alias("records_dropped"),
        F.when(F.col("before_records") == 0, F.lit(0.0))
         .otherwise(ratio_pct(dropped, F.col("before_records"))).alias("drop_pct"),
    ).withColumn("warning", F.col("drop_pct") > F.lit(float(max_pct)))


def freshness(silver: DataFrame, load_col: str = "ingestion_timestamp",
              processed_col: str = "silver_processed_timestamp") -> DataFrame:
    """Latest load time and latest processing time held by a cleansed table."""
    return silver.agg(F.max(load_col).alias("latest_bronze_ingestion"),
                      F.max(processed_col).alias("latest_silver_processing"))


def schema_report(spark: SparkSession, expected: dict[str, list[tuple[str, str]]],
                  actual: dict[str, T.StructType]) -> DataFrame:
    """Per table and column: expected and actual type and the problem, if any."""
    rows = []
    for table, columns in expected.items():
        fields = {f.name: f.dataType.simpleString() for f in actual[table].fields}
        names = [c for c, _ in columns]
        for column, want in columns:
            have = fields.get(column)
            problem = None if have == want else ("missing" if have is None else "type")
            rows.append((table, column, want, have, problem))
        for column, have in fields.items():
            if column not in names:
                rows.append((table, column, None, have, "unexpected"))
    schema = "table_name string, column_name string, expected_type string, actual_type string, problem string"
    return spark.createDataFrame(rows, schema)


def assert_schemas(report: DataFrame) -> None:
    """Stop the run, naming every problem of a schema report."""
    problems = report.where(F.col("problem").isNotNull()).collect()
    if problems:
        listed = "; ".join(f"{r.table_name}.{r.column_name}: {r.problem}" for r in problems)
        raise ValueError(f"input schemas do not match: {listed}")
