"""Entries, keyword rules and listings on inputs that grow (all values are made up)."""

from __future__ import annotations

import datetime as dt
import random
import re
import time

from pyspark.sql import functions as F

from refinery.functions.rules import INDEXED_RULES, Rule, matching_rule
from refinery.operators import digest, extract

ENTRY = "<h2 id=a>T</h2><p><strong>May 1</strong></p><p>x</p>"
UNDATED = "<h2 id=u>Undated</h2><p>a paragraph</p>\n"


def test_entries_equal_a_search_of_the_whole_page(spark):
    random.seed(3)
    parts = ["<h2 id=a>", "<h2 class=x id='b c'>", "<h2>", "T", "</h2>", "<p><strong>", "D", "</strong></p>", "<p>", "text", "</p>", " \n",
             "<p><strong>May 1</strong></p> <p>", "</h2>\n<p><strong>", "</strong></p><p>"]
    pages = ["".join(random.choices(parts, k=random.randrange(70))) for _ in range(3000)] + [None]
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    pattern = re.compile(r"<h2[^>]*id=([^>]+)>(.+?)</h2>\s*<p><strong>(.+?)</strong></p>\s*<p>(.+?)</p>", re.DOTALL)
    found = 0
    for r in df.select("html", extract.entry_matches("html").alias("entries")).collect():
        expected = None if r.html is None else [m[0] for m in pattern.finditer(r.html)]
        assert r.entries == expected
        found += len(expected or [])
    assert found > 500


def test_many_undated_headings_take_linear_time(spark):
    for page, entries in ((ENTRY + UNDATED * 100_000, 1), (UNDATED * 100_000, 0), (UNDATED * 100_000 + ENTRY, 1)):
        started = time.monotonic()
        df = spark.createDataFrame([(page,)], "html string")
        assert df.select(F.size(extract.entry_matches("html"))).first()[0] == entries
        assert time.monotonic() - started < 30


def test_thousands_of_rules_are_looked_up(spark):
    random.seed(4)
    letters = "abcde _%"
    rules = [Rule(i, random.randrange(5), f"label {i}", "".join(random.choices(letters, k=random.randrange(3, 9)))) for i in range(10_000)]
    rules.sort(key=lambda r: (r.priority, r.rule_id))
    titles = ["".join(random.choices(letters + "x", k=random.randrange(25))) for _ in range(500)] + [None]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    for some in (rules, rules[: INDEXED_RULES - 1], [*rules[:INDEXED_RULES], Rule(-1, 9, "any", "")]):
        hit = matching_rule("title", some)
        for r in df.select("title", hit.alias("hit")).collect():
            first = next((x for x in some if r.title is not None and x.keyword in r.title), None)
            assert (r.hit and r.hit.rule_id) == (first and first.rule_id)
    assert "CASE WHEN contains" not in df.select(matching_rule("title", rules))._jdf.queryExecution().analyzed().toString()


def test_listing_numbers_entries_across_months_and_dates(spark):
    random.seed(5)
    dates = ["May 3, 2025", "May 12, 2025", "April 30, 2025", "soon", "May 3-5"]
    rows = [(r, m, dt.date(2025, m + 3, 1), p, f"{r}/{m}/{p}", random.choice(dates), "c", "May")
            for r in (1, 2) for m in (1, 2, 3) for p in range(1, 30)]
    entries = spark.createDataFrame(rows, "request_id long, month_index int, month_start date, position int, title string, "
                                          "date string, category string, month string").repartition(5)
    when = {"May 3, 2025": dt.date(2025, 5, 3), "May 12, 2025": dt.date(2025, 5, 12), "April 30, 2025": dt.date(2025, 4, 30)}
    for lexical in (False, True):
        got = {(r.request_id, r.n): r.update for r in digest.numbered_listing(entries, lexical).collect()}
        for request in (1, 2):
            own = sorted([r for r in rows if r[0] == request], key=lambda r: (r[1], r[3]))
            own.sort(key=lambda r: r[5] if lexical else when.get(r[5], dt.date.min), reverse=True)
            assert [got[request, i + 1] for i in range(len(own))] == [r[4] for r in own]
    plan = digest.numbered_listing(entries)._jdf.queryExecution().executedPlan().toString()
    for window in re.findall(r"row_number\(\) windowspecdefinition\((.*?) ASC", plan):
        assert "day_text" in window
