"""Upserts and exactly-once appends on catalog tables (made-up rows)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.operators import cleanse
from refinery.session import new_namespace
from refinery.sources import catalog
from refinery.streaming import jobs

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def _rows(spark, rows):
    full = [(k, n, e, p, None, None, None, None, None, None, f, ln, t) for k, n, e, p, f, ln, t in rows]
    return spark.createDataFrame(full, jobs.CUSTOMER_ROWS_SCHEMA)


def test_upserts_keep_the_latest_record(spark):
    table = f"{new_namespace(spark)}.silver_customers"
    first = [(str(k), f"n{k}", f"e{k}@x.test", "1", "a.csv", k, T0) for k in range(1, 200)]
    jobs.merge_customers(spark, table, _rows(spark, first), T0)
    actions = jobs.merge_customers(spark, table, _rows(spark, [("7", "new", None, None, "b.csv", 1, T1)]), T1)
    assert [tuple(r) for r in actions.collect()] == [(7, "updated")]
    late = jobs.merge_customers(spark, table, _rows(spark, [("7", "late", None, None, "z.csv", 9, T0)]), T1)
    assert [r.action for r in late.collect()] == ["unchanged"]
    got = {r.customer_id: r for r in jobs.read_silver(spark, table).collect()}
    assert len(got) == 199 and got[7].customer_name == "new" and got[7].email is None


def test_a_batch_is_merged_into_a_table_built_by_a_whole_cleansing(spark):
    table = f"{new_namespace(spark)}.silver_customers"
    rows = _rows(spark, [("1", "a", None, None, "a.csv", 2, T1), ("2", "b", None, None, "a.csv", 3, T0)])
    catalog.replace_table(cleanse.cleanse_customers(rows, T1), table)
    batch = _rows(spark, [("1", "late", None, None, "b.csv", 2, T0), ("2", "new", None, None, "b.csv", 3, T1), ("3", "c", None, None, "b.csv", 4, T0)])
    actions = dict(jobs.merge_customers(spark, table, batch, T1).collect())
    assert actions == {1: "unchanged", 2: "updated", 3: "inserted"}
    assert {r.customer_id: r.customer_name for r in jobs.read_silver(spark, table).collect()} == {1: "a", 2: "new", 3: "c"}


def test_appends_skip_stored_loads_and_replace_a_replayed_batch(spark):
    table = f"{new_namespace(spark)}.bronze_customers"
    load = [("1", "a", None, None, "a.csv", 2, T0), ("2", "b", None, None, "a.csv", 3, T0)]
    redelivered = [("1", "a2", None, None, "a.csv", 2, T1)]
    for batch_id, rows in ((0, load + load), (1, load), (2, redelivered), (2, redelivered), (0, load)):
        jobs.append_new_loads(spark, table, _rows(spark, rows), batch_id)
    stored = spark.read.table(table)
    assert sorted((r.customer_name, r.batch_id) for r in stored.collect()) == [("a", 0), ("a2", 2), ("b", 0)]


def test_a_batch_reads_only_the_days_that_it_holds(spark):
    table = f"{new_namespace(spark)}.bronze_customers"
    days = [T0 + dt.timedelta(days=i, hours=23) for i in range(5)]
    for i, day in enumerate(days):
        jobs.append_new_loads(spark, table, _rows(spark, [(str(i), "x", None, None, "a.csv", 2, day)]), i)
    batch = _rows(spark, [("9", "y", None, None, "b.csv", 2, days[3])])
    others = catalog.other_batches(batch, table, 9, "landed_at")
    assert [r.customer_id for r in others.collect()] == ["3"]
    assert len(others.inputFiles()) == 1
    assert catalog.batch_rows(spark, table).columns == batch.columns


def test_old_rows_stay_readable_when_a_new_schema_fails(spark, monkeypatch):
    table = f"{new_namespace(spark)}.layer"
    catalog.replace_table(spark.range(3), table)
    other = spark.range(2).withColumn("extra", F.lit("x"))

    def refuse(*_args, **_kwargs):
        raise RuntimeError("made up failure")

    with monkeypatch.context() as broken:
        broken.setattr(type(spark.catalog), "createTable", refuse)
        with pytest.raises(RuntimeError):
            catalog.replace_table(other, table)
    assert catalog.scan_table(spark, table).count() == 3
    # A run that ended between setting the old entry aside and creating the new one.
    spark.sql(f"ALTER TABLE {table} RENAME TO {table.removeprefix('spark_catalog.')}__replaced")
    assert catalog.scan_table(spark, table).columns == ["id"]
    catalog.replace_table(other, table)
    assert catalog.scan_table(spark, table).columns == ["id", "extra"]
    assert not catalog.table_exists(spark, f"{table}__replaced")


def test_a_merge_stores_its_rows_once(spark, monkeypatch):
    table = f"{new_namespace(spark)}.silver_customers"
    monkeypatch.delattr(DataFrame, "checkpoint")
    monkeypatch.delattr(type(spark.range(1)), "checkpoint", raising=False)
    jobs.merge_customers(spark, table, _rows(spark, [("7", "old", None, None, "a.csv", 1, T0)]), T0)
    actions = jobs.merge_customers(spark, table, _rows(spark, [("7", "new", None, None, "b.csv", 1, T1)]), T1)
    jobs.merge_customers(spark, table, _rows(spark, [("8", "other", None, None, "b.csv", 2, T1)]), T1)
    assert [tuple(r) for r in actions.collect()] == [(7, "updated")]  # whatever was merged since
    assert spark.read.table(table).columns == jobs.SILVER_STATE.fieldNames()
    assert {r.customer_name for r in jobs.read_silver(spark, table).collect()} == {"new", "other"}
