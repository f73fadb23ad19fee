"""Folders of CSV files with differing headers, encodings and sizes (made-up customers)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from refinery.plans import refine
from refinery.session import new_namespace
from refinery.sources import csv_drops, csv_files
from tests import csv_reference as ref
from tests.compare import assert_same_rows

NOW = dt.datetime(2026, 1, 1, 3, 0, tzinfo=dt.timezone.utc)


def body(n: int, name: str, header: str = "customer_id,customer_name,email,phone", end: str = "\n") -> str:
    random.seed(n)
    lines = [header]
    for i in range(n):
        value = random.choice([name, f'"{name}, B"', f'"two\n{end}lines ""{i}"""', "", '""', '",\n\n,"'])
        lines.append(random.choice([f"{i},{value},e{i}@x.test,55", f"{i},{value},,", "", "1,2", f"{i},{value},a,b,c"]))
    return end.join(lines)


FILES = {
    "a plain.csv": (body(20, "Ann"), "utf-8"),
    "b+1%.csv": (body(20, "Zoë", end="\r\n"), "iso-8859-1"),
    "c.csv": (body(20, "Łucja 😀"), "utf-16"),
    "d.csv": (body(4000, "Zoë", "Email ,customer_id,PHONE,customer_name,region,x\r"), "utf-8"),
    "e.csv": (body(3000, "Zoë", end="\r\n") + "\r\n", "iso-8859-1"),
    "f.csv": (body(1500, "Łucja"), "utf-16"),
    "g.csv": ("customer_id,customer_name,email,phone\n", "utf-8"),
    "h.csv": ("", "utf-8"),
    "i.csv": ('customer_id,"customer\nname",email,phone\n' + "\n".join(f'{i},"a\nb",c,d' for i in range(2000)), "utf-8"),
}


@pytest.fixture
def folder(tmp_path):
    for name, (text, encoding) in FILES.items():
        data = text.encode(encoding)
        (tmp_path / name).write_bytes(data)
    return str(tmp_path)


@pytest.mark.parametrize("part_bytes,split_bytes", [(3_000, 7_000), (20_000, 5_000), (csv_files.PART_BYTES, None)])
def test_records_do_not_depend_on_parts_and_splits(spark, folder, part_bytes, split_bytes):
    settings = {"spark.sql.files.maxPartitionBytes": split_bytes, "spark.sql.files.openCostInBytes": 1} if split_bytes else {}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        parsed = csv_files.folder_records(spark, folder, NOW, part_bytes)
        rows = [tuple(r) for r in csv_drops.raw_rows(parsed).select("file_id", "line_no", *ref.FIELDS).collect()]
        bad = [tuple(r) for r in csv_drops.malformed(parsed).select("file_id", "line_no", "fields", "expected").collect()]
        encodings = dict(parsed.select("path", "encoding").distinct().collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    expected = [ref.parse(name, text) for name, (text, _) in FILES.items()]
    assert_same_rows(rows, [r for rows, _, _ in expected for r in rows], "rows")
    assert_same_rows(bad, [r for _, bad, _ in expected for r in bad], "malformed")
    assert encodings == {n: e.upper() for n, (t, e) in FILES.items() if n not in ("g.csv", "h.csv")}


def test_a_folder_is_refined_whatever_its_encodings(spark, folder):
    ns = new_namespace(spark)
    report = refine.refine_folder(spark, folder, ns, "run", NOW).first()
    expected = [ref.parse(name, text) for name, (text, _) in FILES.items()]
    assert (report.verdict, report.files) == ("Success", len(FILES))
    assert report.raw_records == sum(len(rows) for rows, _, _ in expected)
    assert report.malformed_records == sum(len(bad) for _, bad, _ in expected)
    names = {r.customer_name for r in refine.ingest_folder(spark, folder, ns, "run", NOW).where("encoding <> 'UTF-8'").collect()}
    assert {"Zoë", "Łucja", "Łucja 😀"} <= names
