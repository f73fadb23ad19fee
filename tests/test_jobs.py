"""The refinement job, quality checks, approximate reports and plan shapes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from refinery.functions.keys import int_key
from refinery.plans import csv_ingest, customers, digests, quality, refine, releases
from refinery.session import new_namespace
from refinery.sources import csv_drops, tables

NOW = dt.datetime(2026, 3, 1, 3, 0, tzinfo=dt.timezone.utc)


def test_refine_customers_twice(spark, sf001):
    ns = new_namespace(spark)
    first = {r.table_name: r for r in refine.refine_customers(spark, sf001, ns, "run-1", NOW).collect()}
    assert set(first) == {f"{ns}.{t}" for t in refine.LAYERS}
    assert all(r.status == "OK" and r.error is None for r in first.values())
    cols = {t.split(".")[-1]: r.column_count for t, r in first.items()}
    assert cols == {"bronze_customers": 18, "silver_customers": 9, "gold_customer_summary": 10,
                    "gold_quality_metrics": 3}
    later = NOW + dt.timedelta(days=1)
    second = refine.refine_customers(spark, sf001, ns, "run-2", later).collect()
    assert {r.record_count for r in second} == {r.record_count for r in first.values()}
    log = spark.read.table(f"{ns}.{refine.LOG_TABLE}").collect()
    assert len(log) == 8 and len({r.check_timestamp for r in log}) == 2
    bronze = spark.read.table(f"{ns}.bronze_customers")
    assert bronze.select("pipeline_run_id").distinct().collect()[0][0] == "run-2"
    assert bronze.select("ingestion_date").distinct().collect()[0][0] == "2026-03-02"
    parsed = csv_drops.raw_rows(csv_drops.records(tables.customer_csv(spark, sf001)))
    assert bronze.count() == parsed.count()


def test_customer_quality_check_is_consistent(spark, sf001):
    r = customers.customer_quality_check(spark, sf001, NOW).first()
    loss = customers.customer_row_loss(spark, sf001).first()
    assert (r.verdict, r.tables_ok, r.tables_failed) == ("Success", 4, 0)
    assert (r.raw_records, r.cleansed_records, r.records_dropped) == \
        (loss.before_records, loss.after_records, loss.records_dropped)
    assert r.drop_pct == pytest.approx(loss.drop_pct) and r.drop_warning == loss.warning
    raw = tables.customer_rows(spark, sf001)
    newest_valid = raw.where(int_key("customer_id").isNotNull()).agg(F.max("landed_at")).first()[0]
    assert r.latest_raw_ingestion == newest_valid
    assert r.latest_cleansed_processing.replace(tzinfo=None) == NOW.replace(tzinfo=None)


def test_quality_verdict_and_schema_check(spark, sf001):
    v = quality.quality_verdict(spark, sf001).first()
    assert (v.checked, v.failed, v.verdict) == (4, 0, "Success")
    report = quality.layer_schema_check(spark, sf001)
    assert report.where("problem IS NOT NULL").count() == 0
    bad = {"customer_rows": [("customer_id", "int"), ("nope", "string")]}
    with pytest.raises(ValueError, match="customer_id: type.*nope: missing"):
        quality.layer_schema_check(spark, sf001, bad)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_reports_within_bounds(spark, scale):
    from tests.conftest import data_root

    d = f"{data_root()}/{scale}"
    raw = tables.customer_rows(spark, d)
    exact_keys = raw.select(int_key("customer_id").alias("k")).where("k IS NOT NULL").distinct().count()
    exact_texts = raw.select("customer_id").where("customer_id IS NOT NULL").distinct().count()
    a = customers.approx_distinct_customers(spark, d).first()
    assert abs(a.approx_customers - exact_keys) <= 0.05 * exact_keys
    assert abs(a.approx_key_texts - exact_texts) <= 0.05 * exact_texts
    exact = customers.coverage.coverage_summary(customers.cleansed(spark, d)).first()
    est = customers.approx_coverage_summary(spark, d).first()
    assert abs(est.approx_customers - exact.total_customers) <= 0.05 * exact.total_customers
    for c in ("email_coverage_pct", "phone_coverage_pct", "completeness_pct"):
        assert abs(getattr(est, c) - getattr(exact, c)) <= 1.0


def test_ingest_writes_bronze_with_lineage(spark, sf001):
    ns = new_namespace(spark)
    rows = csv_ingest.ingest_customer_csv(spark, sf001, ns, "run-x", NOW)
    assert rows.columns == list(csv_drops.RAW_COLUMNS)
    stored = spark.read.table(f"{ns}.bronze_customers")
    assert {"ingestion_timestamp", "source_file", "ingestion_date", "pipeline_run_id"} <= set(stored.columns)
    quarantine = spark.read.table(f"{ns}.bronze_quarantine")
    assert quarantine.count() == csv_ingest.csv_malformed_lines(spark, sf001).count()
    assert quarantine.where("raw_text IS NULL").count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, sf001):
    for df in (customers.cleansed(spark, sf001), releases.current_release_entries(spark, sf001),
               digests.release_digest(spark, sf001), csv_ingest.csv_malformed_lines(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_csv_parse_has_one_exchange(spark, sf001):
    plan = _plan(csv_drops.raw_rows(csv_drops.records(tables.customer_csv(spark, sf001))))
    assert plan.count("Exchange") == 1


def test_top_n_windows_limit_before_shuffle(spark, sf001):
    plan = _plan(digests.top_highlights(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_cleanse_prunes_and_combines_map_side(spark, sf001):
    df = customers.cleansed(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    for unused in ("city", "postcode", "signup_date", "updated_at"):
        assert unused not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_entry_extraction_scans_each_page_once(spark, sf001):
    plan = _plan(releases.all_entries(spark, sf001))
    assert plan.count("regexp_extract_all(") == 1


def test_category_digest_limits_groups_before_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(digests.category_digest(spark, sf001))


def test_quality_check_reports_a_layer_that_cannot_be_built(spark, sf0001, monkeypatch):
    broken = F.raise_error(F.lit("made up failure")).cast("double")
    monkeypatch.setattr(refine.coverage, "completeness_breakdown", lambda *a, **k: spark.range(1).select(broken.alias("x")))
    r = customers.customer_quality_check(spark, sf0001).first()
    assert (r.verdict, r.tables_ok, r.tables_failed) == ("Failed", 3, 1) and r.cleansed_records > 0


def test_refined_tables_equal_the_cleansing_of_the_ingested_rows(spark, sf001):
    ns = new_namespace(spark)
    report = refine.refine_customers(spark, sf001, ns, "run-y", NOW)
    assert {r.status for r in report.collect()} == {"OK"}
    columns = ["customer_id", "customer_name", "email", "phone", "is_complete"]
    # The kept record of each key, found by sorting instead of by aggregation.
    rows = csv_ingest.ingest_customer_csv(spark, sf001).select("*", int_key("customer_id").alias("k")).where("k is not null").collect()
    best = {r.k: r for r in sorted(rows, key=lambda r: (r.landed_at, r.path, r.line_no))}
    silver = {r.customer_id: r for r in spark.read.table(f"{ns}.silver_customers").select(columns).collect()}
    assert silver.keys() == best.keys()
    for k, r in silver.items():
        assert r.phone == (None if best[k].phone is None else "".join(c for c in best[k].phone if c in "0123456789"))
        assert r.customer_name == (None if best[k].customer_name is None else best[k].customer_name.strip(" "))
    summary = spark.read.table(f"{ns}.gold_customer_summary").first()
    assert (summary.total_customers, summary.complete_profiles) == (len(silver), sum(r.is_complete for r in silver.values()))
