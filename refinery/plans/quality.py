"""Quality checks over the input tables of a data folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from refinery.operators import checks
from refinery.sources import tables

# The landed inputs whose readability decides an input verdict.
VERDICT_TABLES = ("customer_rows", "customer_csv", "release_pages", "digest_requests")


def input_table_health(spark: SparkSession, data_dir: str, names: Sequence[str],
                       now: datetime | None = None) -> DataFrame:
    """Health rows for the named input tables of ``data_dir``."""
    return checks.table_health(spark, list(names), now,
                               reader=lambda name: tables.read_table(spark, data_dir, name))


def quality_verdict(spark: SparkSession, data_dir: str, names: Sequence[str] = VERDICT_TABLES,
                    now: datetime | None = None) -> DataFrame:
    """Checked tables, failures and 'Success' only when every named input table is readable."""
    return checks.verdict(input_table_health(spark, data_dir, names, now))


def layer_schema_check(spark: SparkSession, data_dir: str,
                       expected: dict[str, list[tuple[str, str]]] | None = None) -> DataFrame:
    """Compare input schemas with the expected ones; raise naming any problem."""
    want = expected or tables.EXPECTED_SCHEMAS
    actual = {name: tables.read_table(spark, data_dir, name).schema for name in want}
    report = checks.schema_report(spark, want, actual)
    checks.assert_schemas(report)
    return report
