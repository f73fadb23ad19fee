"""Input tables of the two applications and their expected schemas.

Inputs are Parquet tables in one folder, one ``<name>.parquet`` per table.
Reads go through ``spark.read.parquet`` so that Catalyst can push filters and
column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Expected input schemas, as Spark simple type names, in column order.
EXPECTED_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "customer_rows": [
        ("customer_id", "string"), ("customer_name", "string"), ("email", "string"),
        ("phone", "string"), ("city", "string"), ("state", "string"),
        ("postcode", "string"), ("loyalty_segment", "string"), ("signup_date", "string"),
        ("updated_at", "string"), ("source_file", "string"), ("line_no", "int"),
        ("landed_at", "timestamp"),
    ],
    "customer_csv": [
        ("file_id", "bigint"), ("path", "string"), ("landed_at", "timestamp"),
        ("body", "string"),
    ],
    "release_pages": [
        ("page_id", "bigint"), ("feed", "string"), ("url", "string"),
        ("page_year", "int"), ("page_month", "int"), ("fetched_at", "timestamp"),
        ("status_code", "int"), ("html", "string"),
    ],
    "category_rules": [
        ("rule_id", "int"), ("priority", "int"), ("label", "string"), ("keyword", "string"),
    ],
    "digest_requests": [
        ("request_id", "bigint"), ("feed", "string"), ("as_of", "date"),
        ("n_months", "int"), ("requested_at", "timestamp"),
    ],
}


def table_path(data_dir: str, name: str) -> str:
    """Path of the input table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_rows")


def customer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_csv")


def release_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "release_pages")


def category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_rules")


def digest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "digest_requests")
