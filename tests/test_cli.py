"""The command line: listing reports and writing one."""

from __future__ import annotations

from refinery.__main__ import main, reports


def test_list_and_report(spark, sf001, tmp_path, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "daily_coverage_history" in listed and "release_digest" in listed
    assert "publish_digests" not in reports()
    out = str(tmp_path / "counts")
    assert main(["report", "load_row_counts", "--data", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == reports()["load_row_counts"](spark, sf001).count()
    assert main(["report", "no_such_report", "--data", sf001, "--out", out]) == 2
