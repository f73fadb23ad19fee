"""Coverage KPIs of the cleansed customer table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.dates import utc_day
from refinery.functions.metrics import percentage
from refinery.operators.cleanse import (blanks_as_null, clean_contacts, clock, latest_per_key,
                                        presence_flags)

SUMMARY_METRIC = "customer_summary"

SUMMARY_COLUMNS = ("total_customers", "total_records", "customers_with_email",
                   "customers_with_phone", "complete_profiles", "email_coverage_pct",
                   "phone_coverage_pct", "completeness_pct", "snapshot_date", "metric_name")


def quality_summary(silver: DataFrame) -> DataFrame:
    """Rows and rows with email, with phone and with a complete profile."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if("has_email").cast("long").alias("records_with_email"),
        F.count_if("has_phone").cast("long").alias("records_with_phone"),
        F.count_if("is_complete").cast("long").alias("complete_records"),
    )


def coverage_summary(silver: DataFrame, now: datetime | None = None,
                     key: str = "customer_id") -> DataFrame:
    """One row: distinct customers, rows, flag counts and their percentages.

    The denominator is the number of distinct keys, not rows.
    """
    counts = silver.agg(
        F.count_distinct(key).alias("total_customers"),
        F.count(F.lit(1)).alias("total_records"),
        F.count_if("has_email").cast("long").alias("customers_with_email"),
        F.count_if("has_phone").cast("long").alias("customers_with_phone"),
        F.count_if("is_complete").cast("long").alias("complete_profiles"),
    )
    total = F.col("total_customers")
    return counts.select(
        "total_customers", "total_records", "customers_with_email", "customers_with_phone",
        "complete_profiles",
        percentage(F.col("customers_with_email"), total).alias("email_coverage_pct"),
        percentage(F.col("customers_with_phone"), total).alias("phone_coverage_pct"),
        percentage(F.col("complete_profiles"), total).alias("completeness_pct"),
        clock(now).alias("snapshot_date"),
        F.lit(SUMMARY_METRIC).alias("metric_name"),
    )


def status_label(flag) -> F.Column:
    """True gives 'Complete'; false or NULL gives 'Incomplete'."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.when(c, F.lit("Complete")).otherwise(F.lit("Incomplete"))


def completeness_breakdown(silver: DataFrame, now: datetime | None = None) -> DataFrame:
    """Customers per profile status; a status without customers is absent."""
    return (silver.groupBy(status_label("is_complete").alias("profile_status"))
            .agg(F.count(F.lit(1)).alias("customer_count"))
            .withColumn("snapshot_date", clock(now)))


def daily_coverage_history(keyed: DataFrame, order_by=("landed_at", "source_file", "line_no"),
                           blank_as_null: bool = False) -> DataFrame:
    """Coverage of the cleansed table as it stood at the end of every UTC landing day.

    ``keyed`` holds raw rows with their integer key, invalid keys already
    removed; the result has one row of flag deltas per day.  Instead of
    re-cleansing a growing prefix per day, each key's state is tracked as a
    change log: the key's newest record within each day it appears on is its
    state from that day on, because later days always land later.  The
    difference of flags between consecutive states, summed per day and
    accumulated over days, gives the daily counts.
    """
    per_day = latest_per_key(keyed.withColumn("day", utc_day("landed_at")),
                             ["customer_id", "day"], list(order_by),
                             ["customer_name", "email", "phone"])
    cleaned = clean_contacts(per_day)
    if blank_as_null:
        cleaned = blanks_as_null(cleaned)
    flagged = presence_flags(cleaned).select(
        "customer_id", "day",
        F.col("has_email").cast("int").alias("e"),
        F.col("has_phone").cast("int").alias("p"),
        F.col("is_complete").cast("int").alias("c"))
    by_key = Window.partitionBy("customer_id").orderBy("day")
    deltas = flagged.select(
        "day",
        F.when(F.lag("day").over(by_key).isNull(), 1).otherwise(0).alias("d_total"),
        *[(F.col(x) - F.coalesce(F.lag(x).over(by_key), F.lit(0))).alias(f"d_{x}") for x in "epc"])
    return deltas.groupBy("day").agg(*[F.sum(f"d_{x}").alias(f"d_{x}") for x in ("total", "e", "p", "c")])


def accumulate_history(day_deltas: DataFrame, landing_days: DataFrame) -> DataFrame:
    """Running totals of the per-day deltas over every landing day.

    Both inputs have one row per calendar day, so their size is bounded by the
    calendar, not by the data; the running sum is a window over that small table.
    """
    days = landing_days.join(day_deltas, "day", "left").na.fill(0)
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = days.select(
        F.col("day").alias("snapshot_day"),
        *[F.sum(f"d_{x}").over(w).cast("long").alias(n) for x, n in
          (("total", "total_customers"), ("e", "customers_with_email"),
           ("p", "customers_with_phone"), ("c", "complete_profiles"))])
    total = F.col("total_customers")
    return running.select(
        "snapshot_day", "total_customers", "customers_with_email", "customers_with_phone",
        "complete_profiles",
        percentage(F.col("customers_with_email"), total).alias("email_coverage_pct"),
        percentage(F.col("customers_with_phone"), total).alias("phone_coverage_pct"),
        percentage(F.col("complete_profiles"), total).alias("completeness_pct"))
