"""Digest reports: one digest per row of ``digest_requests``.

Each function takes ``(spark, data_dir)`` and returns a DataFrame keyed by
``request_id``.  Requests are independent, even when two ask for the same
feed and run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery.functions.rules import load_rules
from refinery.operators import digest as D
from refinery.operators import extract
from refinery.session import is_under_split, new_namespace, spread_for_cpu
from refinery.sources import catalog
from refinery.plans.releases import ENTRIES_OF_PAGES_SQL, ENTRY_DATE_SQL, OK_PAGES_SQL
from refinery.sources import pages as P
from refinery.sources import tables


def months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's window months (request_id, feed, as_of, month_index, month_start, month_label)."""
    return D.trailing_months(tables.digest_requests(spark, data_dir))


def window_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request and window month, the page as it could be fetched on the run date."""
    pages = tables.release_pages(spark, data_dir)
    return D.window_pages(months(spark, data_dir), P.fetch_log(pages))


def window_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of every request's window pages; each selected page is extracted once."""
    pages = tables.release_pages(spark, data_dir)
    chosen = window_pages(spark, data_dir)
    rules = load_rules(tables.category_rules(spark, data_dir))
    ok = P.successful(pages)
    selected = spread_for_cpu(P.pages_by_id(ok, chosen), is_under_split(ok))
    entries = extract.unique_entries(extract.extract_entries(selected, rules))
    return D.window_entries(chosen, entries)


def trailing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's window of calendar months, oldest first."""
    return months(spark, data_dir).select("request_id", "month_index", "month_start", "month_label")


def digest_window_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request and window month, the chosen page and its address."""
    return window_pages(spark, data_dir).select("request_id", "month_index", "month_start",
                                                "page_id", "url")


DIGEST_COLUMNS = ("request_id", "arrival", "title", "date", "description", "category", "tier",
                  "month", "url")


def publish_digests(spark: SparkSession, data_dir: str, namespace: str) -> dict[str, str]:
    """Write the digest entry table, then every per-request chart and listing table.

    The entry table is written once and read back, so page selection and
    entry extraction run a single time; the seven report tables are small
    aggregations and rankings over the stored entries.  Returns the table names.
    """
    entries_table = f"{namespace}.digest_entries"
    catalog.replace_table(D.with_arrival(window_entries(spark, data_dir)), entries_table)
    we = spark.read.table(entries_table)
    m = months(spark, data_dir)
    reports = {
        "category_counts": D.category_counts(we),
        "monthly_counts": D.monthly_counts(m, we).select("request_id", "month_start", "month_label", "entries"),
        "category_share": D.category_share(we),
        "period_summary": D.period_summary(m, we),
        "category_digest": D.category_digest(we),
        "numbered_listing": D.numbered_listing(we),
        "top_highlights": D.top_highlights(we),
    }
    names = {"digest_entries": entries_table}
    for name, df in reports.items():
        names[name] = f"{namespace}.digest_{name}"
        catalog.replace_table(df, names[name])
    return names


def release_digest(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Publish every request's digest tables; returns the digest entry table."""
    names = publish_digests(spark, data_dir, namespace or new_namespace(spark))
    return spark.read.table(names["digest_entries"]).select(*DIGEST_COLUMNS)


def digest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The digest entry table as a lazy plan (nothing written)."""
    return D.with_arrival(window_entries(spark, data_dir)).select(*DIGEST_COLUMNS)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window entries per request and category, ranked largest first."""
    return D.category_counts(window_entries(spark, data_dir))


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window entries per request and month, months without entries included."""
    return D.monthly_counts(months(spark, data_dir), window_entries(spark, data_dir)).select(
        "request_id", "month_start", "month_label", "entries")


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of its request's entries, for the pie chart."""
    return D.category_share(window_entries(spark, data_dir))


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last window month, entry total and run date per request."""
    return D.period_summary(months(spark, data_dir), window_entries(spark, data_dir))


def category_digest(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """First ``n`` entries of every category per request, with totals and the number not shown."""
    return D.category_digest(window_entries(spark, data_dir), n)


def numbered_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All window entries numbered from 1, newest parsed date first."""
    return D.numbered_listing(window_entries(spark, data_dir))


def numbered_listing_lexical(spark: SparkSession, data_dir: str) -> DataFrame:
    """All window entries numbered from 1 by date text, descending."""
    return D.numbered_listing(window_entries(spark, data_dir), lexical=True)


def top_highlights(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each request's first ``k`` entries by tier, category and arrival."""
    return D.top_highlights(window_entries(spark, data_dir), k)


def diverse_highlights(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each request's ``k`` highlights, each category's best entry first."""
    return D.diverse_highlights(window_entries(spark, data_dir), k)


def digest_card_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines of the one-page digest card: shortened titles, date labels, '+n more'."""
    return D.card_lines(category_digest(spark, data_dir))


def highlight_poster_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines of the highlights poster: shortened titles and date labels."""
    return D.poster_lines(top_highlights(spark, data_dir))


def poster_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bar data of the highlights poster, with short month labels."""
    monthly = D.monthly_counts(months(spark, data_dir), window_entries(spark, data_dir))
    return D.monthly_bars(monthly)


# Reference SQL (DuckDB, input tables as views named after them), used to test
# the reports above.  ``we`` holds every request's window entries with arrival.

WINDOW_ENTRIES_SQL = f"""
WITH {OK_PAGES_SQL},
req AS (SELECT request_id, feed, as_of, coalesce(n_months, 3) AS n FROM digest_requests),
months AS (
  SELECT request_id, feed, as_of, n, month_index,
         CAST(date_trunc('month', as_of) - to_months(CAST(n - month_index AS INTEGER)) AS DATE) AS month_start
  FROM (SELECT *, CAST(unnest(range(1, n + 1)) AS INTEGER) AS month_index FROM req)
), cands AS (
  SELECT m.request_id, m.month_index, m.month_start, o.page_id, o.url, o.fetched_at
  FROM months m JOIN ok o ON o.feed = m.feed AND o.page_year = year(m.month_start)
                         AND o.page_month = month(m.month_start)
  WHERE o.fetched_at < timezone('UTC', CAST(m.as_of + INTERVAL 1 DAY AS TIMESTAMP))
), wp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, month_index
                                              ORDER BY fetched_at DESC, page_id DESC) AS rn FROM cands)
  WHERE rn = 1
), pages AS (SELECT * FROM ok WHERE page_id IN (SELECT page_id FROM wp)),
{ENTRIES_OF_PAGES_SQL},
we AS (
  SELECT wp.request_id, wp.month_index, wp.month_start, e.position, e.title, e.date, e.description,
         e.url, e.category, e.tier, strftime(wp.month_start, '%B') AS month,
         row_number() OVER (PARTITION BY wp.request_id ORDER BY wp.month_index, e.position) AS arrival
  FROM wp JOIN entries e ON e.page_id = wp.page_id
), cat AS (
  SELECT request_id, category, count(*) AS entries, min(arrival) AS first FROM we GROUP BY ALL
), counts AS (
  SELECT request_id, category, entries, first,
         CAST(row_number() OVER (PARTITION BY request_id ORDER BY entries DESC, first) AS INTEGER) AS rank
  FROM cat
), digest AS (
  SELECT f.request_id, f.category, c.rank AS category_rank, CAST(f.item_rank AS INTEGER) AS item_rank,
         f.title, f.date, f.url, c.entries AS category_total,
         CAST(greatest(c.entries - 6, 0) AS BIGINT) AS not_shown
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id, category ORDER BY arrival) AS item_rank
        FROM we) f
  JOIN counts c ON c.request_id = f.request_id AND c.category = f.category
  WHERE f.item_rank <= 6
), top5 AS (
  SELECT * FROM (
    SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY tier, category, arrival)
                            AS INTEGER) AS rank, title, category, tier, date, url FROM we)
  WHERE rank <= 5
), monthly AS (
  SELECT m.request_id, m.month_index, m.month_start, strftime(m.month_start, '%B %Y') AS month_label,
         count(we.arrival) AS entries
  FROM months m LEFT JOIN we ON we.request_id = m.request_id AND we.month_index = m.month_index
  GROUP BY ALL
)"""

TRAILING_MONTHS_SQL = WINDOW_ENTRIES_SQL + """
SELECT request_id, month_index, month_start, strftime(month_start, '%B %Y') AS month_label FROM months
"""

DIGEST_WINDOW_PAGES_SQL = WINDOW_ENTRIES_SQL + """
SELECT request_id, month_index, month_start, page_id, url FROM wp
"""

RELEASE_DIGEST_SQL = WINDOW_ENTRIES_SQL + """
SELECT request_id, CAST(arrival AS INTEGER) AS arrival, title, date, description, category, tier, month, url
FROM we
"""

CATEGORY_COUNTS_SQL = WINDOW_ENTRIES_SQL + """
SELECT request_id, category, entries, rank FROM counts
"""

MONTHLY_COUNTS_SQL = WINDOW_ENTRIES_SQL + """
SELECT request_id, month_start, month_label, entries FROM monthly
"""

CATEGORY_SHARE_SQL = WINDOW_ENTRIES_SQL + """
, share AS (
  SELECT request_id, category, entries,
         entries / sum(entries) OVER (PARTITION BY request_id) * 100.0 AS share_pct,
         CAST(row_number() OVER (PARTITION BY request_id ORDER BY first) AS INTEGER) AS first_seen
  FROM cat)
SELECT request_id, category, entries, share_pct,
       CAST(CAST(round_even(share_pct, 0) AS BIGINT) AS VARCHAR) || '%' AS share_label, first_seen
FROM share
"""

PERIOD_SUMMARY_SQL = WINDOW_ENTRIES_SQL + """
SELECT m.request_id,
       strftime(min(m.month_start), '%B %Y') AS first_month,
       strftime(max(m.month_start), '%B %Y') AS last_month,
       CAST(sum(coalesce(mo.entries, 0)) AS BIGINT) AS total_entries,
       any_value(m.as_of) AS generated_on
FROM months m JOIN monthly mo ON mo.request_id = m.request_id AND mo.month_index = m.month_index
GROUP BY m.request_id
"""

CATEGORY_DIGEST_SQL = WINDOW_ENTRIES_SQL + """
SELECT * FROM digest
"""

NUMBERED_LISTING_SQL = WINDOW_ENTRIES_SQL + f"""
SELECT request_id,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY {ENTRY_DATE_SQL} DESC NULLS LAST, arrival)
            AS INTEGER) AS n,
       date, category, title AS "update", month
FROM we
"""

NUMBERED_LISTING_LEXICAL_SQL = WINDOW_ENTRIES_SQL + """
SELECT request_id,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY date DESC, arrival) AS INTEGER) AS n,
       date, category, title AS "update", month
FROM we
"""

TOP_HIGHLIGHTS_SQL = WINDOW_ENTRIES_SQL + """
SELECT * FROM top5
"""

DIVERSE_HIGHLIGHTS_SQL = WINDOW_ENTRIES_SQL + """
, placed AS (
  SELECT *, row_number() OVER (PARTITION BY request_id, category ORDER BY tier, arrival) AS place FROM we)
SELECT * FROM (
  SELECT request_id,
         CAST(row_number() OVER (PARTITION BY request_id ORDER BY place > 1, tier, category, arrival)
              AS INTEGER) AS rank, title, category, tier, date, url
  FROM placed)
WHERE rank <= 5
"""

DIGEST_CARD_LINES_SQL = WINDOW_ENTRIES_SQL + """
SELECT request_id, category, category_rank, item_rank,
       CASE WHEN length(title) > 95 THEN left(title, 95) || '...' ELSE title END AS title_text,
       left(replace(date, ',', ''), 12) AS date_label,
       CASE WHEN not_shown > 0 THEN '+' || CAST(not_shown AS VARCHAR) || ' more' END AS more_label
FROM digest
"""

HIGHLIGHT_POSTER_LINES_SQL = WINDOW_ENTRIES_SQL + """
SELECT request_id, rank,
       CASE WHEN length(title) > 80 THEN left(title, 80) || '...' ELSE title END AS title_text,
       category, left(date, 12) AS date_label
FROM top5
"""

POSTER_MONTHLY_BARS_SQL = WINDOW_ENTRIES_SQL + """
SELECT request_id, month_index AS bar, strftime(month_start, '%b %y') AS short_label, entries FROM monthly
"""
