"""The CSV drop parser against a plain reference reader, on the test tables and on
made-up bodies with BOMs, CRLF, quoted line breaks, blank lines and bad counts."""

from __future__ import annotations

import datetime as dt

import duckdb

from refinery.plans import csv_ingest
from refinery.sources import csv_drops, tables
from tests import csv_reference as ref
from tests.compare import assert_same_rows


def _reference(data_dir: str):
    con = duckdb.connect()
    files = con.execute(f"SELECT DISTINCT ON (file_id) file_id, body FROM "
                        f"read_parquet('{data_dir}/customer_csv.parquet')").fetchall()
    rows, bad, headers = [], [], {}
    for file_id, body in files:
        r, b, h = ref.parse(file_id, body)
        rows += r
        bad += b
        headers[file_id] = h
    return rows, bad, headers


def test_rows_and_malformed_match_reference(spark, dataset):
    rows, bad, _ = _reference(dataset)
    parsed = csv_drops.records(tables.customer_csv(spark, dataset))
    got = [tuple(r) for r in csv_drops.raw_rows(parsed)
           .select("file_id", "line_no", *ref.FIELDS).collect()]
    assert_same_rows(got, rows, "rows")
    got_bad = [tuple(r) for r in csv_drops.malformed(parsed)
               .select("file_id", "line_no", "fields", "expected").collect()]
    assert_same_rows(got_bad, bad, "malformed")


def test_header_drift_matches_reference(spark, dataset):
    _, _, headers = _reference(dataset)
    got = {r.file_id: r.header_columns for r in csv_ingest.csv_schema_drift(spark, dataset).collect()}
    assert got == headers


def test_load_stats_add_up(spark, dataset):
    rows, bad, headers = _reference(dataset)
    stats = csv_ingest.customer_csv_load_stats(spark, dataset).first()
    assert stats.files == len(headers)
    assert stats.loaded_records == len(rows)
    assert stats.malformed_records == len(bad)
    with_data = {r[0] for r in rows} | {b[0] for b in bad}
    assert stats.empty_files == len(set(headers) - with_data)


# Made-up drop files exercising the parsing rules.
EDGE_BODIES = {
    1: "﻿customer_id,customer_name,email,phone\r\n1,Ann,a@x.test,555\r\n2,\"Lee, Bo\",,\r\n",
    2: "Customer_ID , CUSTOMER_NAME,email,phone\n3,\"multi\nline \"\"name\"\"\",e@x.test,1\n\n4,x\n5,a,b,c,d\n",
    3: "customer_id,customer_name,email,phone",
    4: "",
    5: "customer_id,customer_name,email,phone,region\n6,\"\",,\"\",north\n7,\"q\"\"\",z,\"9\r\n9\",south\r\n",
    6: "customer_id,email,customer_name\n8,e@x.test,Name\n",
}


def test_edge_bodies(spark):
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame([(k, f"drop/{k}.csv", at, b) for k, b in EDGE_BODIES.items()],
                                  "file_id long, path string, landed_at timestamp, body string")
    parsed = csv_drops.records(files)
    got = [tuple(r) for r in csv_drops.raw_rows(parsed).select("file_id", "line_no", *ref.FIELDS).collect()]
    expected = []
    for k, b in EDGE_BODIES.items():
        expected += ref.parse(k, b)[0]
    assert_same_rows(got, expected, "edge rows")
    by_key = {(r[0], r[1]): r for r in got}
    assert by_key[(1, 2)][2:6] == ("1", "Ann", "a@x.test", "555")
    assert by_key[(1, 3)][2:6] == ("2", "Lee, Bo", None, None)
    assert by_key[(2, 2)][3] == 'multi\nline "name"'
    assert by_key[(5, 2)][2:6] == ("6", "", None, "")
    assert by_key[(5, 3)][3] == 'q"' and by_key[(5, 3)][5] == "9\r\n9"
    assert by_key[(5, 2)][11] == "north"
    assert by_key[(6, 2)][2:6] == ("8", "Name", "e@x.test", None)
    bad = sorted(tuple(r) for r in csv_drops.malformed(parsed).select("file_id", "line_no", "fields", "expected").collect())
    assert bad == [(2, 5, 2, 4), (2, 6, 5, 4)]


def test_records_and_headers_of_any_width(spark):
    wide = "," * 100_000
    rows = [(1, "a.csv", None, f"customer_id,customer_name,email,phone\n1,n,e,p\n{wide}\n2,n,e,p"),
            (2, "b.csv", None, f"customer_id{wide}\n"), (3, "c.csv", None, "customer_id,customer_name,email,,\n")]
    files = spark.createDataFrame(rows, "file_id long, path string, landed_at timestamp, body string")
    parsed = csv_drops.records(files)
    assert sorted(r.customer_id for r in csv_drops.raw_rows(parsed).collect()) == ["1", "2"]
    assert [(r.file_id, r.fields) for r in csv_drops.malformed(parsed).drop("raw_text").collect()] == [(1, 100_001)]
    drift = {r.file_id: r for r in csv_drops.header_drift(files).collect()}
    assert len(drift[2].header_columns) == 100_001
    assert drift[3].missing_required == ["phone"] and not drift[3].columns_ok
