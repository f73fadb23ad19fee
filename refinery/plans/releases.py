"""Release-note reports over ``release_pages`` and ``category_rules``.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.dates import parse_entry_date
from refinery.functions.rules import Rule, load_rules, matching_rule
from refinery.operators import extract
from refinery.operators.ranking import global_rank
from refinery.session import is_under_split, new_namespace, new_work_dir, spread_for_cpu
from refinery.sources import catalog
from refinery.sources import pages as P
from refinery.sources import tables

# Words that mark an entry as announcing a deprecation or retirement, tested
# as lower-case substrings of the title and description.
DEPRECATION_TERMS = ("deprecat", "retire", "end of life", "end-of-life", "sunset",
                     "no longer supported", "removed", "removal")


def _rules(spark: SparkSession, data_dir: str):
    return load_rules(tables.category_rules(spark, data_dir))


def _entries_of(pages: DataFrame, rules) -> DataFrame:
    return extract.unique_entries(extract.extract_entries(pages, rules))


def successful_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful fetches, spread over the cores when the scan is under-split."""
    return spread_for_cpu(P.successful(tables.release_pages(spark, data_dir)))


def all_entries(spark: SparkSession, data_dir: str, rules: list[Rule] | None = None) -> DataFrame:
    """Every entry of every successful page (distinct page_id), as a lazy plan."""
    rules = rules if rules is not None else _rules(spark, data_dir)
    return _entries_of(successful_pages(spark, data_dir), rules).select(*extract.ENTRY_COLUMNS)


def current_entries(spark: SparkSession, data_dir: str, rules: list[Rule] | None = None,
                    whole_text: bool = False) -> DataFrame:
    """Entries of each feed month's latest successful fetch only, as a lazy plan.

    With ``whole_text`` descriptions are not cut.
    """
    rules = rules if rules is not None else _rules(spark, data_dir)
    pages = tables.release_pages(spark, data_dir)
    ok = P.successful(pages)
    current = spread_for_cpu(P.pages_by_id(ok, P.current_page_ids(pages)), is_under_split(ok))
    width = extract.WHOLE_TEXT if whole_text else extract.DESCRIPTION_CHARS
    return extract.unique_entries(extract.extract_entries(current, rules, description_chars=width)).select(
        *extract.ENTRY_COLUMNS)


def extract_release_entries(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Write the ``release_entries`` table of every successful page and return it."""
    table = f"{namespace or new_namespace(spark)}.release_entries"
    catalog.replace_table(all_entries(spark, data_dir), table)
    return spark.read.table(table)


def current_release_entries(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Write the ``current_entries`` table, entries of each feed month's latest successful fetch, and return it."""
    table = f"{namespace or new_namespace(spark)}.current_entries"
    catalog.replace_table(current_entries(spark, data_dir), table)
    return spark.read.table(table)


def classify_entry_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, deciding priority and keyword of every distinct entry title."""
    rules = _rules(spark, data_dir)
    titles = all_entries(spark, data_dir, rules).select("title").distinct()
    return extract.classify_titles(titles, rules)


def release_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release tier (0 generally available, 1 public preview, 2 beta, 3 other) of every distinct title."""
    return all_entries(spark, data_dir, []).select("title", "tier").distinct()


def page_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed month: attempts, successes, failures by kind, latest status and current entries."""
    pages = tables.release_pages(spark, data_dir)
    log = P.fetch_log(pages)
    status = F.col("status_code")
    health = log.groupBy(*P.FEED_MONTH).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("ok").cast("long").alias("ok"),
        F.count_if(status == 404).cast("long").alias("not_found"),
        F.count_if(status.between(500, 599)).cast("long").alias("server_errors"),
        F.count_if(status.isNull()).cast("long").alias("timeouts"),
        F.max(F.struct("fetched_at", "page_id", "status_code")).alias("latest"),
        F.max(F.when(F.col("ok"), F.struct("fetched_at", "page_id")))["page_id"].alias("page_id"))
    pages = P.pages_by_id(tables.release_pages(spark, data_dir), health.where("page_id is not null"))
    entries = pages.select("page_id", F.size(extract.entry_matches("html")).alias("current_entries")).distinct()
    return health.join(entries, "page_id", "left").select(
        *P.FEED_MONTH, "attempts", "ok", "not_found", "server_errors", "timeouts",
        F.col("latest.status_code").alias("latest_status"),
        F.coalesce("current_entries", F.lit(0)).cast("long").alias("current_entries"))


def category_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current entries per feed, page month and category, for trend charts."""
    return (current_entries(spark, data_dir)
            .groupBy(*P.FEED_MONTH, "category").agg(F.count(F.lit(1)).alias("entries")))


def release_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current entries per feed, category and release tier."""
    return (current_entries(spark, data_dir)
            .groupBy("feed", "category", "tier").agg(F.count(F.lit(1)).alias("entries")))


def rule_keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule: current titles containing its keyword, and titles it decides.

    Each title's matching rules come from one ``filter`` over the rule list
    and are exploded -- one row per actual match, never one per title and
    rule -- then counted per rule.  Rules that never match get zeros.
    """
    rules = _rules(spark, data_dir)
    rule_list = F.array(*[F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.keyword).alias("keyword"))
                          for r in rules])
    titles = current_entries(spark, data_dir, []).groupBy(F.lower("title").alias("t")).agg(F.count("*").alias("n"))
    matches = titles.select(
        "n", matching_rule("t", rules, lowered=True)["rule_id"].alias("decides"),
        F.explode(F.filter(rule_list, lambda r: F.contains(F.col("t"), r["keyword"]))["rule_id"]).alias("rule_id"))
    counts = matches.groupBy("rule_id").agg(
        F.sum("n").alias("contained"), F.sum(F.when(F.col("decides") == F.col("rule_id"), F.col("n"))).alias("decided"))
    catalogue = spark.createDataFrame([(r.rule_id, r.priority, r.label, r.keyword) for r in rules],
                                      "rule_id int, priority int, label string, keyword string")
    return (catalogue.join(counts, "rule_id", "left")
            .select("rule_id", "priority", "label", "keyword",
                    F.coalesce("contained", F.lit(0)).cast("long").alias("contained"),
                    F.coalesce("decided", F.lit(0)).cast("long").alias("decided")))


def heading_extraction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per successful page: '<h2' occurrences versus extracted entries."""
    pages = successful_pages(spark, data_dir)
    per_page = pages.select(
        "page_id", *P.FEED_MONTH, extract.heading_count("html").alias("headings"),
        F.size(extract.entry_matches("html")).cast("long").alias("entries"))
    return (per_page.distinct()
            .withColumn("gap", F.greatest(F.col("headings") - F.col("entries"), F.lit(0)).cast("long")))


def entry_date_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current entries whose date text does not parse or falls outside the page's month."""
    entries = current_entries(spark, data_dir)
    parsed = entries.select("page_id", "position", "date", "page_year", "page_month",
                            parse_entry_date("date").alias("parsed_date"))
    problem = (F.when(F.col("parsed_date").isNull(), F.lit("unparsed"))
               .when((F.year("parsed_date") != F.col("page_year"))
                     | (F.month("parsed_date") != F.col("page_month")), F.lit("other_month")))
    return (parsed.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("page_id", "position", "date", "parsed_date", "problem"))


def uncategorised_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles no rule catches, most frequent first, to guide rule maintenance."""
    entries = current_entries(spark, data_dir).where(F.col("category") == "Other")
    per_title = entries.groupBy("title").agg(F.count(F.lit(1)).alias("entries"),
                                             F.count_distinct("feed").alias("feeds"))
    ranked = global_rank(spark, per_title, [F.col("entries").desc(), F.col("title").asc()], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "title", "entries", "feeds")


def deprecation_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current entries announcing a deprecation or retirement, newest page month first."""
    return extract.deprecation_entries(current_entries(spark, data_dir, whole_text=True), DEPRECATION_TERMS)


def weekly_release_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A plain-language weekly summary per feed of the current entries.

    Weeks are ISO weeks (starting Monday) of the entry's parsed date; the
    entries of a feed whose date does not parse share a row without a week.  The
    summary sentence names the entry count, the three largest categories and the
    generally available count.
    """
    return summarise_weeks(current_entries(spark, data_dir))


def summarise_weeks(entries: DataFrame) -> DataFrame:
    """Weekly summary rows of a table of entries."""
    entries = entries.withColumn("week_start", F.date_trunc("week", parse_entry_date("date")).cast("date"))
    per_cat = entries.groupBy("feed", "week_start", "category").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("feed", "week_start").orderBy(F.col("n").desc(), "category")
    top = (per_cat.withColumn("r", F.row_number().over(w)).where("r <= 3")
           .groupBy("feed", "week_start")
           .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("r", "category", "n"))),
                                         lambda s: F.concat(s["category"], F.lit(" ("),
                                                            s["n"].cast("string"), F.lit(")"))),
                             ", ").alias("top_categories")))
    totals = entries.groupBy("feed", "week_start").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.col("tier") == 0).alias("ga_entries"))
    t, c = totals.alias("t"), top.alias("c")
    joined = t.join(c, (F.col("t.feed") == F.col("c.feed")) & F.col("t.week_start").eqNullSafe(F.col("c.week_start"))
                    ).select("t.*", "c.top_categories")
    summary = F.concat(
        F.coalesce(F.concat(F.lit("Week of "), F.date_format("week_start", "MMMM d, yyyy")), F.lit("Without a date")),
        F.lit(": "),
        F.col("feed"), F.lit(" published "), F.col("entries").cast("string"),
        F.when(F.col("entries") == 1, F.lit(" update")).otherwise(F.lit(" updates")),
        F.lit(", mostly "), F.col("top_categories"), F.lit("; "),
        F.col("ga_entries").cast("string"), F.lit(" generally available."))
    return joined.select("feed", "week_start", "entries", "ga_entries", "top_categories",
                         summary.alias("summary"))


def release_entry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per successful fetch: entries added, removed and retitled since the
    previous successful fetch of the same feed month (matched by anchor).

    Shows how a month's notes evolve between fetches: late additions, silent
    removals and renamed entries.  The first fetch of a month has no previous
    fetch, so all its entries count as added.  An anchor repeated within a
    page counts once, with the title of its first position.
    """
    pages = tables.release_pages(spark, data_dir)
    ok = P.fetch_log(pages).where("ok")
    order = Window.partitionBy(*P.FEED_MONTH).orderBy("fetched_at", "page_id")
    fetches = ok.select(*P.FEED_MONTH, "page_id", "fetched_at",
                        F.lag("page_id").over(order).alias("previous_page_id"))
    folder = new_work_dir(spark, "page-anchors")  # pages are extracted once, for both sides
    anchors = (all_entries(spark, data_dir, [])
               .groupBy("page_id", "anchor").agg(F.min(F.struct("position", "title")).alias("f"))
               .select("page_id", "anchor", F.col("f.title").alias("title")))
    anchors.write.parquet(folder)
    now = anchors = spark.read.parquet(folder)
    before = (fetches.where(F.col("previous_page_id").isNotNull()).select("page_id", "previous_page_id")
              .join(anchors.withColumnsRenamed({"page_id": "previous_page_id", "title": "previous_title"}),
                    "previous_page_id")
              .drop("previous_page_id"))
    pairs = now.join(before, ["page_id", "anchor"], "full_outer")
    counts = pairs.groupBy("page_id").agg(
        F.count_if(F.col("title").isNotNull()).alias("entries"),
        F.count_if(F.col("title").isNotNull() & F.col("previous_title").isNull()).alias("added"),
        F.count_if(F.col("title").isNull() & F.col("previous_title").isNotNull()).alias("removed"),
        F.count_if(F.col("title") != F.col("previous_title")).alias("retitled"))
    return (fetches.join(counts, "page_id", "left")
            .select(*P.FEED_MONTH, "page_id", "fetched_at", "previous_page_id",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("entries", "added", "removed", "retitled")]))


# Reference SQL (DuckDB, input tables as views named after them), used to test
# the reports above.  DuckDB's regex engine is RE2, whose \s lacks U+000B, so
# white space is spelled out; the rules are joined as data.

WS_RE2 = r"[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]"
ENTRY_PATTERN_RE2 = (rf"(?s)<h2[^>]*id=([^>]+)>(.+?)</h2>{WS_RE2}*<p><strong>(.+?)</strong></p>"
                     rf"{WS_RE2}*<p>(.+?)</p>")


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{WS_RE2}+|{WS_RE2}+$', '', 'g')"


def _markup_sql(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, '<!--[^>]*-->', '', 'g'), '<[^>]+>', '', 'g')"


def _group_sql(i: int) -> str:
    return f"regexp_extract(m, '{ENTRY_PATTERN_RE2}', {i})"


_TITLE_SQL = _strip_sql(
    f"regexp_replace({_markup_sql(_group_sql(2))}, "
    r"'[\x{80}-\x{FF}\x{200B}-\x{200F}\x{2028}-\x{202E}]', '', 'g')")
_DESCRIPTION_SQL = (f"left(regexp_replace({_strip_sql(_markup_sql(_group_sql(4)))}, "
                    f"'{WS_RE2}+', ' ', 'g'), 250)")

# Entries of the page rows in the CTE named ``pages`` (one row per page_id).
ENTRIES_OF_PAGES_SQL = f"""
matches AS (
  SELECT page_id, feed, page_year, page_month, url,
         unnest(regexp_extract_all(html, '{ENTRY_PATTERN_RE2}', 0)) AS m,
         CAST(generate_subscripts(regexp_extract_all(html, '{ENTRY_PATTERN_RE2}', 0), 1) AS INTEGER) AS position
  FROM pages
), parsed AS (
  SELECT page_id, feed, page_year, page_month, position,
         {_strip_sql(_group_sql(1))} AS anchor,
         {_TITLE_SQL} AS title,
         {_strip_sql(_group_sql(3))} AS date,
         {_DESCRIPTION_SQL} AS description, url AS page_url
  FROM matches
), titled AS (
  SELECT t.title, min(r.priority * 1000000 + r.rule_id) AS best
  FROM (SELECT DISTINCT title FROM parsed) t
  LEFT JOIN category_rules r ON contains(lower(t.title), r.keyword)
  GROUP BY t.title
), entries AS (
  SELECT p.page_id, p.feed, p.page_year, p.page_month, p.position, p.anchor, p.title, p.date,
         p.description, p.page_url || '#' || p.anchor AS url,
         coalesce(r.label, 'Other') AS category,
         CASE WHEN contains(lower(p.title), 'generally available') AND NOT contains(lower(p.title), 'ga') THEN 0
              WHEN contains(lower(p.title), 'public preview') THEN 1
              WHEN contains(lower(p.title), 'beta') THEN 2 ELSE 3 END AS tier,
         r.priority, r.keyword
  FROM parsed p JOIN titled t ON t.title = p.title
  LEFT JOIN category_rules r ON r.priority * 1000000 + r.rule_id = t.best
)"""

OK_PAGES_SQL = """
ok AS (
  SELECT DISTINCT ON (page_id) * FROM release_pages WHERE status_code = 200 AND html IS NOT NULL
)"""

CURRENT_PAGES_SQL = OK_PAGES_SQL + """, pages AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed, page_year, page_month
                                              ORDER BY fetched_at DESC, page_id DESC) AS rn FROM ok)
  WHERE rn = 1
)"""

ENTRY_SELECT = ("SELECT page_id, feed, page_year, page_month, position, anchor, title, date, description, "
                "url, category, tier FROM entries")

EXTRACT_RELEASE_ENTRIES_SQL = f"WITH {OK_PAGES_SQL}, pages AS (SELECT * FROM ok), {ENTRIES_OF_PAGES_SQL}\n{ENTRY_SELECT}"
CURRENT_RELEASE_ENTRIES_SQL = f"WITH {CURRENT_PAGES_SQL}, {ENTRIES_OF_PAGES_SQL}\n{ENTRY_SELECT}"

CLASSIFY_ENTRY_TITLES_SQL = (f"WITH {OK_PAGES_SQL}, pages AS (SELECT * FROM ok), {ENTRIES_OF_PAGES_SQL}\n"
                             "SELECT DISTINCT title, category, priority, keyword FROM entries")
RELEASE_TIERS_SQL = (f"WITH {OK_PAGES_SQL}, pages AS (SELECT * FROM ok), {ENTRIES_OF_PAGES_SQL}\n"
                     "SELECT DISTINCT title, tier FROM entries")

PAGE_FETCH_HEALTH_SQL = f"""
WITH {CURRENT_PAGES_SQL}, {ENTRIES_OF_PAGES_SQL},
log AS (SELECT DISTINCT ON (page_id) * FROM release_pages),
cur AS (SELECT feed, page_year, page_month, count(*) AS n FROM entries GROUP BY ALL),
health AS (
  SELECT feed, page_year, page_month, count(*) AS attempts,
         CAST(count_if(status_code = 200 AND html IS NOT NULL) AS BIGINT) AS ok,
         CAST(count_if(status_code = 404) AS BIGINT) AS not_found,
         CAST(count_if(status_code BETWEEN 500 AND 599) AS BIGINT) AS server_errors,
         CAST(count_if(status_code IS NULL) AS BIGINT) AS timeouts,
         first(status_code ORDER BY fetched_at DESC, page_id DESC) AS latest_status
  FROM log GROUP BY ALL)
SELECT h.*, coalesce(c.n, 0) AS current_entries
FROM health h LEFT JOIN cur c USING (feed, page_year, page_month)
"""

CATEGORY_MONTH_TREND_SQL = (f"WITH {CURRENT_PAGES_SQL}, {ENTRIES_OF_PAGES_SQL}\n"
                            "SELECT feed, page_year, page_month, category, count(*) AS entries "
                            "FROM entries GROUP BY ALL")
RELEASE_STAGE_COUNTS_SQL = (f"WITH {CURRENT_PAGES_SQL}, {ENTRIES_OF_PAGES_SQL}\n"
                            "SELECT feed, category, tier, count(*) AS entries FROM entries GROUP BY ALL")

RULE_KEYWORD_HITS_SQL = f"""
WITH {CURRENT_PAGES_SQL}, {ENTRIES_OF_PAGES_SQL}
SELECT r.rule_id, r.priority, r.label, r.keyword,
       CAST(count_if(contains(lower(e.title), r.keyword)) AS BIGINT) AS contained,
       CAST(count_if(e.priority = r.priority AND e.keyword = r.keyword) AS BIGINT) AS decided
FROM category_rules r, entries e GROUP BY ALL
"""

HEADING_EXTRACTION_GAPS_SQL = f"""
WITH {OK_PAGES_SQL}
SELECT page_id, feed, page_year, page_month,
       CAST((length(html) - length(replace(html, '<h2', ''))) / 3 AS BIGINT) AS headings,
       CAST(len(regexp_extract_all(html, '{ENTRY_PATTERN_RE2}', 0)) AS BIGINT) AS entries,
       CAST(greatest((length(html) - length(replace(html, '<h2', ''))) / 3
                     - len(regexp_extract_all(html, '{ENTRY_PATTERN_RE2}', 0)), 0) AS BIGINT) AS gap
FROM ok
"""

# An entry date such as 'June 3, 2025': full English month name, day, comma, year.
ENTRY_DATE_SQL = ("CASE WHEN regexp_full_match(date, '(January|February|March|April|May|June|July|"
                  "August|September|October|November|December) [0-9]{1,2}, [0-9]{4}') "
                  "THEN CAST(try_strptime(date, '%B %d, %Y') AS DATE) END")

ENTRY_DATE_MISMATCHES_SQL = f"""
WITH {CURRENT_PAGES_SQL}, {ENTRIES_OF_PAGES_SQL},
d AS (SELECT page_id, position, date, page_year, page_month, {ENTRY_DATE_SQL} AS parsed_date FROM entries)
SELECT page_id, position, date, parsed_date,
       CASE WHEN parsed_date IS NULL THEN 'unparsed' ELSE 'other_month' END AS problem
FROM d
WHERE parsed_date IS NULL OR year(parsed_date) <> page_year OR month(parsed_date) <> page_month
"""

UNCATEGORISED_TITLES_SQL = f"""
WITH {CURRENT_PAGES_SQL}, {ENTRIES_OF_PAGES_SQL},
t AS (SELECT title, count(*) AS entries, count(DISTINCT feed) AS feeds FROM entries
      WHERE category = 'Other' GROUP BY title)
SELECT CAST(row_number() OVER (ORDER BY entries DESC, title) AS INTEGER) AS rank, title, entries, feeds FROM t
"""

RELEASE_ENTRY_CHANGES_SQL = f"""
WITH {OK_PAGES_SQL}, pages AS (SELECT * FROM ok), {ENTRIES_OF_PAGES_SQL},
fetches AS (
  SELECT feed, page_year, page_month, page_id, fetched_at,
         lag(page_id) OVER (PARTITION BY feed, page_year, page_month ORDER BY fetched_at, page_id)
           AS previous_page_id
  FROM ok),
anchors AS (SELECT page_id, anchor, arg_min(title, position) AS title FROM entries GROUP BY ALL),
pairs AS (
  SELECT coalesce(n.page_id, b.page_id) AS page_id, n.title, b.previous_title
  FROM anchors n
  FULL OUTER JOIN (SELECT f.page_id, a.anchor, a.title AS previous_title
                   FROM fetches f JOIN anchors a ON a.page_id = f.previous_page_id) b
    ON n.page_id = b.page_id AND n.anchor = b.anchor),
counts AS (
  SELECT page_id, count_if(title IS NOT NULL) AS entries,
         count_if(title IS NOT NULL AND previous_title IS NULL) AS added,
         count_if(title IS NULL AND previous_title IS NOT NULL) AS removed,
         count_if(title <> previous_title) AS retitled
  FROM pairs GROUP BY page_id)
SELECT f.feed, f.page_year, f.page_month, f.page_id, f.fetched_at, f.previous_page_id,
       CAST(coalesce(c.entries, 0) AS BIGINT) AS entries, CAST(coalesce(c.added, 0) AS BIGINT) AS added,
       CAST(coalesce(c.removed, 0) AS BIGINT) AS removed, CAST(coalesce(c.retitled, 0) AS BIGINT) AS retitled
FROM fetches f LEFT JOIN counts c ON c.page_id = f.page_id
"""
