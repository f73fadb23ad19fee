"""Boundary cases of the operators, on small rows built here (all values are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from refinery.functions.keys import int_key, key_reject_reason
from refinery.functions.rules import Rule, category, release_tier
from refinery.functions.text import clean_email, clean_name, clean_phone, ellipsize
from refinery.operators import checks, cleanse, coverage, digest, extract, profile
from refinery.operators.clusters import contact_edges, duplicate_clusters
from refinery.operators.ranking import global_rank
from refinery.sources import catalog

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
T1 = dt.datetime(2024, 1, 2, tzinfo=UTC)
RAW = ("customer_id string, customer_name string, email string, phone string, "
       "source_file string, line_no int, landed_at timestamp")


def test_key_validity(spark):
    texts = ["42", "0042", " 42", "+42", "-7", "12.0", "1e2", "x123", "N/A", "٤٢",
             "2147483647", "2147483648", "-2147483648", "", "   ", None, "42\n", "\t42"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.k, r.why) for r in df.select("t", int_key("t").alias("k"),
                                                 key_reject_reason("t").alias("why")).collect()}
    assert got["42"] == (42, None) and got["0042"] == (42, None) and got[" 42"] == (42, None)
    assert got["+42"] == (42, None) and got["-7"] == (-7, None)
    assert got["2147483647"] == (2147483647, None) and got["-2147483648"] == (-2147483648, None)
    for bad in ("12.0", "1e2", "x123", "N/A", "٤٢", "2147483648", "42\n", "\t42"):
        assert got[bad] == (None, "invalid"), bad
    for missing in ("", "   ", None):
        assert got[missing] == (None, "missing")


def test_drop_missing_keys_on_integer_keys(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "customer_id int")
    assert sorted(r.customer_id for r in cleanse.drop_missing_keys(df).collect()) == [1, 2]


def test_duplicate_count_null_is_one_key(spark):
    df = spark.createDataFrame([("1",), ("1",), (None,), (None,)], "customer_id string")
    r = profile.duplicate_count(df, "customer_id").first()
    assert (r.total_records, r.distinct_keys, r.duplicate_records) == (4, 2, 2)


def test_contact_cleansing(spark):
    # Made-up contact values.
    df = spark.createDataFrame([(" \tAnn  Lee ", "  Ann@Example.TEST​ ", "+1 (555) 010-1234 x9"),
                                (None, "   ", "n/a"), ("x", None, "５５５")],
                               "n string, e string, p string")
    rows = df.select(clean_name("n").alias("n"), clean_email("e").alias("e"),
                     clean_phone("p").alias("p")).collect()
    assert rows[0] == ("\tAnn  Lee", "ann@example.test​", "155501012349")
    assert rows[1] == (None, "", "")
    assert rows[2] == ("x", None, "")


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_cleanse_latest_record_and_padded_keys(spark):
    # Made-up customers: '42' and '0042' are one key; ties on time go to file, then line.
    rows = [("42", "Old", "old@x.test", "1", "a.csv", 2, T0),
            ("0042", "New", "new@x.test", "2", "a.csv", 3, T1),
            ("42", "Tie", None, None, "a.csv", 1, T1),
            ("7", "Seven", "s@x.test", "n/a", "b.csv", 1, T0),
            ("7", "Seven", "s@x.test", "n/a", "b.csv", 1, T0),
            ("x7", "Bad", "b@x.test", "3", "b.csv", 2, T1),
            (None, "Null", None, None, "b.csv", 3, T1)]
    silver = {r.customer_id: r for r in cleanse.cleanse_customers(_raw(spark, rows), T1).collect()}
    assert set(silver) == {42, 7}
    assert silver[42].customer_name == "New" and silver[42].email == "new@x.test"
    assert silver[7].phone == "" and silver[7].has_phone and silver[7].is_complete
    ref = cleanse.cleanse_dedupe_first(_raw(spark, rows), T1).collect()
    assert sorted((r.key_text, r.customer_id) for r in ref) == [("0042", 42), ("42", 42), ("7", 7), ("x7", None)]


def test_cleanse_fails_early_on_missing_columns(spark):
    df = spark.createDataFrame([("1", "n")], "customer_id string, customer_name string")
    with pytest.raises(ValueError, match="email, phone"):
        cleanse.cleanse_customers(df)


def test_coverage_on_empty_input(spark):
    empty = cleanse.cleanse_customers(_raw(spark, []), T0)
    r = coverage.coverage_summary(empty, T0).first()
    assert (r.total_customers, r.total_records, r.customers_with_email) == (0, 0, 0)
    assert r.email_coverage_pct is None and r.metric_name == "customer_summary"
    assert coverage.completeness_breakdown(empty, T0).count() == 0
    q = coverage.quality_summary(empty).first()
    assert tuple(q) == (0, 0, 0, 0)


def test_blank_as_null_coverage(spark):
    rows = [("1", "A", "   ", "n/a", "f", 1, T0), ("2", "B", "b@x.test", "5", "f", 2, T0)]
    plain = coverage.coverage_summary(cleanse.cleanse_customers(_raw(spark, rows), T0), T0).first()
    strict = coverage.coverage_summary(
        cleanse.cleanse_customers(_raw(spark, rows), T0, blank_as_null=True), T0).first()
    assert plain.email_coverage_pct == 100.0 and strict.email_coverage_pct == 50.0
    assert strict.completeness_pct == 50.0


def test_table_health_and_verdict(spark, tmp_path):
    full = spark.createDataFrame([(1,), (2,)], "a int")
    empty = spark.createDataFrame([], "a int, b string")
    frames = {"full": full, "empty": empty}

    def reader(name):
        if name not in frames:
            raise FileNotFoundError(f"table {name} not found")
        return frames[name]

    report = checks.table_health(spark, ["full", "empty", "missing"], T0, reader=reader)
    got = {r.table_name: (r.status, r.record_count, r.column_count, r.error) for r in report.collect()}
    assert got["full"] == ("OK", 2, 1, None)
    assert got["empty"] == ("OK", 0, 2, None)
    assert got["missing"][:3] == ("FAILED", 0, 0) and got["missing"][3]
    v = checks.verdict(report).first()
    assert (v.checked, v.failed, v.verdict) == (3, 1, "Failed")
    strict = checks.table_health(spark, ["empty"], T0, reader=reader, min_rows=1).first()
    assert strict.status == "FAILED"


@pytest.mark.parametrize("before,after,pct,warn", [(100, 90, 10.0, False), (100, 89, 11.0, True),
                                                    (0, 0, 0.0, False), (100, 110, -10.0, False)])
def test_row_loss(spark, before, after, pct, warn):
    b = spark.range(before)
    a = spark.range(after)
    r = checks.row_loss(b, a).first()
    assert r.records_dropped == before - after
    assert r.drop_pct == pytest.approx(pct) and r.warning == warn


def test_ellipsize_boundary(spark):
    df = spark.createDataFrame([("a" * 95,), ("b" * 96,)], "t string")
    got = [r.x for r in df.select(ellipsize("t", 95).alias("x")).collect()]
    assert got == ["a" * 95, "b" * 95 + "..."]


def test_trailing_months_month_ends(spark):
    req = spark.createDataFrame([(1, "f", dt.date(2025, 3, 1), None), (2, "f", dt.date(2025, 3, 31), 3),
                                 (3, "f", dt.date(2025, 1, 15), 2)],
                                "request_id long, feed string, as_of date, n_months int")
    got = {}
    for r in digest.trailing_months(req).collect():
        got.setdefault(r.request_id, []).append((r.month_index, r.month_label))
    assert sorted(got[1]) == [(1, "January 2025"), (2, "February 2025"), (3, "March 2025")]
    assert sorted(got[2]) == sorted(got[1])
    assert sorted(got[3]) == [(1, "December 2024"), (2, "January 2025")]


def _entries(spark, rows):
    return spark.createDataFrame(rows, "request_id long, month_index int, position int, title string, "
                                       "date string, url string, category string, tier int, month string")


def test_category_digest_limits(spark):
    rows = [(1, 1, i, f"a{i}", "June 3, 2025", "u", "A", 3, "June") for i in range(1, 7)]
    rows += [(1, 1, i, f"b{i}", "June 3, 2025", "u", "B", 3, "June") for i in range(7, 14)]
    out = digest.category_digest(_entries(spark, rows)).collect()
    per = {}
    for r in out:
        per.setdefault(r.category, []).append(r)
    assert len(per["A"]) == 6 and len(per["B"]) == 6
    assert {r.not_shown for r in per["A"]} == {0} and {r.not_shown for r in per["B"]} == {1}
    assert per["B"][0].category_rank == 1 and per["A"][0].category_rank == 2


def test_numbered_listing_dates(spark):
    rows = [(1, 1, 1, "s", "September 5, 2025", "u", "A", 3, "June"),
            (1, 1, 2, "o", "October 1, 2025", "u", "A", 3, "June"),
            (1, 1, 3, "r", "June 3-5, 2025", "u", "A", 3, "June")]
    by_date = sorted((r.n, r.update) for r in digest.numbered_listing(_entries(spark, rows)).collect())
    assert by_date == [(1, "o"), (2, "s"), (3, "r")]
    lexical = sorted((r.n, r.update) for r in digest.numbered_listing(_entries(spark, rows), lexical=True).collect())
    assert lexical[0] == (1, "s")


def test_highlights_differ_when_one_category_dominates(spark):
    rows = [(1, 1, i, f"a{i}", "d", "u", "A", 0, "June") for i in range(1, 7)]
    rows += [(1, 1, 7, "b", "d", "u", "B", 3, "June"), (1, 1, 8, "c", "d", "u", "C", 2, "June")]
    top = [r.title for r in sorted(digest.top_highlights(_entries(spark, rows)).collect(), key=lambda r: r.rank)]
    diverse = [r.title for r in sorted(digest.diverse_highlights(_entries(spark, rows)).collect(), key=lambda r: r.rank)]
    assert top == ["a1", "a2", "a3", "a4", "a5"]
    assert diverse == ["a1", "c", "b", "a2", "a3"]


# A subset of the keyword rules, in rule order.
FX_RULES = [Rule(1, 1, "AI & Agents", "agent"), Rule(2, 2, "Data Engineering", "pipeline"),
            Rule(3, 2, "Data Engineering", "ingest"), Rule(4, 2, "Data Engineering", "flow"),
            Rule(5, 3, "Governance & Sharing", "lineage"), Rule(6, 3, "Governance & Sharing", "policy"),
            Rule(7, 4, "OLTP", "postgres"), Rule(8, 5, "BI & Analytics", "dashboard"),
            Rule(9, 5, "BI & Analytics", "bi"), Rule(10, 6, "Compute & Runtime", "serverless"),
            Rule(11, 6, "Compute & Runtime", "runtime"), Rule(12, 7, "SQL & Functions", "arrow"),
            Rule(13, 7, "SQL & Functions", "sql function"), Rule(14, 8, "Apps & Platform", "web terminal"),
            Rule(15, 8, "Apps & Platform", "apps")]


@pytest.mark.parametrize("title,label,tier", [
    ("Agent dashboard", "AI & Agents", 3), ("Region availability", "BI & Analytics", 3),
    ("Workflow tags", "Data Engineering", 3), ("Arrow batches is generally available", "SQL & Functions", 0),
    ("Arrow batches is generally available (GA)", "SQL & Functions", 3),
    ("Navigation bar is generally available", "Other", 3),
    ("Web terminal (Public Preview) and Beta", "Apps & Platform", 1), ("Postgres (Beta)", "OLTP", 2),
    ("", "Other", 3)])
def test_classification_rules(spark, title, label, tier):
    df = spark.createDataFrame([(title,)], "title string")
    r = df.select(category("title", FX_RULES).alias("c"), release_tier("title").alias("t")).first()
    assert (r.c, r.t) == (label, tier)


@pytest.mark.parametrize("fragment,anchor,title", [
    ("<h2 id=a>T</h2>", "a", "T"), ('<h2 id="a" class="c">T</h2>', '"a" class="c"', "T"),
    ("<h2 id=a data-id=z>T</h2>", "z", "T"), ("<h2>T</h2>", None, None),
    ("<h2 id=a>One</h2><p>no date</p><h2 id=b>Two</h2>", "a", "Oneno dateTwo"),
    ("<h2 id=a>Café &amp; <i>tea</i></h2>", "a", "Caf &amp; tea"),
    ("<h2 id=a>A<!-- x > y -->B</h2>", "a", "A y -->B")])
def test_html_fragments(spark, fragment, anchor, title):
    html = fragment + "<p><strong>June 3, 2025</strong></p><p>x</p>"
    pages = spark.createDataFrame([(1, "f", 2025, 6, "https://releases.example.test/f/2025/june", html)],
                                  "page_id long, feed string, page_year int, page_month int, url string, html string")
    rows = extract.extract_entries(pages, FX_RULES).collect()
    if anchor is None:
        assert rows == []
    else:
        assert len(rows) == 1 and (rows[0].anchor, rows[0].title) == (anchor, title)
        assert rows[0].date == "June 3, 2025" and rows[0].url.endswith("#" + anchor)


def test_duplicate_clusters_follow_chains_and_hot_groups(spark):
    # Made-up cleansed contacts: 1-2 share an email, 2-3 a phone, 4..40 one house phone.
    rows = [(1, "a@x.test", "100"), (2, "a@x.test", "200"), (3, "c@x.test", "200"),
            (5, "", ""), (6, "", ""), (7, "solo@x.test", None)]
    rows += [(k, f"h{k}@x.test", "999") for k in range(4, 41) if k not in (5, 6, 7)]
    silver = spark.createDataFrame(rows, "customer_id int, email string, phone string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in duplicate_clusters(silver).collect()}
    assert got[1] == got[2] == got[3] == (1, 3)
    hot = [k for k in range(4, 41) if k not in (5, 6, 7)]
    assert all(got[k] == (4, len(hot)) for k in hot)
    assert 5 not in got and 6 not in got and 7 not in got


def test_only_keys_with_shared_contacts_are_linked(spark):
    # Made-up cleansed contacts; '7' is an email of one customer and a phone of another.
    rows = [(3, "a@x.test", "100"), (1, "a@x.test", "100"), (2, "b@x.test", "100"), (4, "7", None), (5, "", "7"), (5, "", "7")]
    silver = spark.createDataFrame(rows, "customer_id int, email string, phone string")
    edges = contact_edges(silver, "customer_id", ("email", "phone"))
    assert {tuple(r) for r in edges.collect()} == {(3, 1), (2, 1)}


def test_a_chain_of_5000_keys_converges_in_few_rounds(spark, monkeypatch):
    import random

    from refinery.operators import components

    rounds = []
    stored = components._stored
    monkeypatch.setattr(components, "_stored", lambda edges: rounds.append(1) or stored(edges))
    ids = list(range(5000))
    random.Random(3).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    got = components.connected_components(links).collect()
    assert len(got) == 5000 and {r.component for r in got} == {0}
    assert len(rounds) < 20


def test_a_failed_replace_leaves_the_old_table(spark):
    from refinery.session import new_namespace

    table = f"{new_namespace(spark)}.kept"
    catalog.replace_table(spark.createDataFrame([(1, "x")], "n int, s string"), table)
    with pytest.raises(Exception, match="made up failure"):
        catalog.replace_table(spark.range(5).select(F.raise_error(F.lit("made up failure")).cast("string").alias("other")), table)
    assert [tuple(r) for r in spark.read.table(table).collect()] == [(1, "x")]
    catalog.replace_table(spark.range(2), table)
    assert spark.read.table(table).columns == ["id"] and spark.read.table(table).count() == 2


def test_global_rank_matches_row_number(spark):
    from pyspark.sql import Window

    df = spark.range(5000).select((F.col("id") * 7919 % 1000).alias("v"), F.col("id")).repartition(7)
    ranked = global_rank(spark, df, [F.col("v").desc(), F.col("id")], "r")
    expected = df.select("v", "id", F.row_number().over(Window.orderBy(F.col("v").desc(), "id")).alias("r"))
    assert sorted(map(tuple, ranked.select("v", "id", "r").collect())) == \
        sorted(map(tuple, expected.collect()))


def test_refresh_rejects_schema_change(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS refresh_check")
    table = "refresh_check.summary"
    first = spark.createDataFrame([(1, "x")], "n bigint, s string")
    catalog.refresh_table(spark, first, table)
    catalog.refresh_table(spark, spark.createDataFrame([(2, "y")], "n bigint, s string"), table)
    with pytest.raises(catalog.SchemaChangeError):
        catalog.refresh_table(spark, spark.createDataFrame([("3", "z")], "n string, s string"), table)
    with pytest.raises(catalog.SchemaChangeError):
        catalog.refresh_table(spark, spark.createDataFrame([("z", 3)], "s string, n bigint"), table)
    assert [tuple(r) for r in spark.read.table(table).collect()] == [(2, "y")]


def test_compaction_keeps_rows_and_reduces_files(spark, tmp_path):
    src, dest = str(tmp_path / "src"), str(tmp_path / "dest")
    spark.range(2000).select((F.col("id") % 13).alias("k"), "id").repartition(40).write.parquet(src)
    catalog.compact_table(spark, spark.read.parquet(src), dest)
    assert catalog.file_count(spark, dest) < catalog.file_count(spark, src)
    assert sorted(map(tuple, spark.read.parquet(dest).collect())) == sorted(map(tuple, spark.read.parquet(src).collect()))


def test_compaction_reads_many_small_files_in_few_tasks(spark, tmp_path):
    src, dest = str(tmp_path / "src"), str(tmp_path / "dest")
    spark.range(300).repartition(300).write.parquet(src)
    context = spark.sparkContext
    most = catalog.SCAN_TASKS_PER_CORE * context.defaultParallelism
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")  # a task for each file, unless it is bounded
    context.setJobGroup("compaction", "compaction")
    try:
        catalog.compact_table(spark, spark.read.parquet(src), dest)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("compaction") for s in tracker.getJobInfo(j).stageIds]
    assert 0 < max(s.numTasks for s in stages if s) <= most < 300
    assert spark.conf.get(catalog.MAX_SCAN_TASKS, None) is None
    assert sorted(r.id for r in spark.read.parquet(dest).collect()) == list(range(300))


def test_deprecation_entries(spark):
    # Made-up entries of two feeds.
    rows = [("f", 2025, 5, 1, "Legacy runtime is deprecated", "x", "d", "Other", 3, "u1"),
            ("f", 2025, 6, 2, "New thing", "The old API will be retired soon", "d", "Other", 3, "u2"),
            ("f", 2025, 6, 1, "Plain update", "nothing here", "d", "Other", 3, "u3"),
            ("g", 2025, 1, 1, "Sunset of v1", "", "d", "Other", 3, "u4")]
    df = spark.createDataFrame(rows, "feed string, page_year int, page_month int, position int, title string, "
                                     "description string, date string, category string, tier int, url string")
    got = sorted((r.feed, r.rank, r.url, r.matched_term)
                 for r in extract.deprecation_entries(df, ("deprecat", "retire", "sunset")).collect())
    assert got == [("f", 1, "u2", "retire"), ("f", 2, "u1", "deprecat"), ("g", 1, "u4", "sunset")]


def test_scan_csv_keeps_text_and_lineage(spark, tmp_path):
    from refinery.sources.csv_files import scan_csv, union_batches

    # Made-up customer drops.
    folder = tmp_path / "drops"
    folder.mkdir()
    (folder / "a.csv").write_text('customer_id,customer_name\n0042,"Lee, Bo"\n7,"two\nlines"\n')
    (folder / "b.csv").write_text("customer_id,customer_name\n,Empty key\n")
    df = scan_csv(spark, str(folder))
    rows = sorted((r.customer_id or "", r.customer_name, r.source_file.rsplit("/", 1)[-1]) for r in df.collect())
    assert rows == [("", "Empty key", "b.csv"), ("0042", "Lee, Bo", "a.csv"), ("7", "two\nlines", "a.csv")]
    typed = scan_csv(spark, str(folder), infer_types=True)
    assert dict(typed.dtypes)["customer_id"] == "int"
    assert union_batches(df, df).count() == 6


def test_page_and_entry_urls(spark):
    from refinery.functions.dates import entry_url, page_url

    df = spark.createDataFrame([("https://releases.example.test/f", dt.date(2025, 3, 1), "x-1")],
                               "b string, m date, a string")
    r = df.select(page_url("b", "m").alias("p"), entry_url("b", "m", "a").alias("e")).first()
    assert r.p == "https://releases.example.test/f/2025/march" and r.e == r.p + "#x-1"


def test_preview_is_ordered_top_k(spark):
    df = spark.range(100).repartition(4)
    assert [r.id for r in profile.preview(df, 3, [F.col("id").desc()]).collect()] == [99, 98, 97]


def test_masked_contacts(spark):
    from refinery.plans.customers import masked

    # Made-up contacts.
    rows = [(1, "Ann Lee", "ann@x.test", "5551234567"), (2, "", "at home", "1234"), (3, None, None, None), (4, "B", "", "")]
    silver = spark.createDataFrame(rows, "customer_id int, customer_name string, email string, phone string").selectExpr(
        "*", "true has_email", "true has_phone", "true is_complete", "now() ingestion_timestamp", "now() silver_processed_timestamp")
    got = [tuple(r)[:4] for r in masked(silver).collect()]
    assert got == [(1, "A***", "a***@x.test", "******4567"), (2, "", "***", "****"), (3, None, None, None), (4, "B***", "", "")]


def test_weekly_summary_has_every_entry(spark):
    from refinery.plans.releases import summarise_weeks

    rows = [("f", "June 3, 2025", "Apps", 0), ("f", "June 5, 2025", "Apps", 3), ("f", "soon", "Data", 3)]
    got = {str(r.week_start): r for r in summarise_weeks(
        spark.createDataFrame(rows, "feed string, date string, category string, tier int")).collect()}
    assert got["2025-06-02"].summary == ("Week of June 2, 2025: f published 2 updates, mostly Apps (2); 1 generally available.")
    assert got["None"].summary == "Without a date: f published 1 update, mostly Data (1); 0 generally available."


def test_late_wording_is_found_in_long_descriptions(spark):
    html = f"<h2 id=a>Runtime 9</h2><p><strong>June 3, 2025</strong></p><p>{'x ' * 300}is deprecated</p>"
    pages = spark.createDataFrame([(1, "f", 2025, 6, "u", html)],
                                  "page_id long, feed string, page_year int, page_month int, url string, html string")
    whole = extract.extract_entries(pages, FX_RULES, description_chars=extract.WHOLE_TEXT)
    assert extract.deprecation_entries(whole, ("deprecat",)).count() == 1


def test_pages_of_many_requests_are_chosen_without_pairing_them(spark):
    from refinery.operators import digest

    # Made-up requests and hourly fetches of one feed month.
    fetches = spark.range(2000).selectExpr("id page_id", "'f' feed", "2025 page_year", "6 page_month", "concat('u', id) url",
                                           "timestamp'2025-06-01 00:00:00' + make_interval(0, 0, 0, 0, id) fetched_at", "true ok")
    requests = spark.range(3000).selectExpr("id request_id", "'f' feed", "date_add(date'2025-06-01', cast(id % 20 as int)) as_of",
                                            "if(id < 2999, 1, 0) n_months")
    chosen = digest.window_pages(digest.trailing_months(requests), fetches)
    assert {(r.request_id, r.page_id) for r in chosen.collect()} == {(i, 24 * (i % 20 + 1) - 1) for i in range(2999)}
    plan = chosen._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "Window" in plan
