"""Digests of release entries per request: windows, counts, shares, listings, highlights.

A request digests one feed over the ``n`` calendar months ending with its run
date's month.  Its window entries arrive in (month_index, position) order.
Top-n rankings are windows partitioned by request (and category), whose filters
over ``row_number`` let Spark apply a group limit before the shuffle.  Listings of
all entries are numbered per page and date with running offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.dates import (month_label, month_name, parse_entry_date,
                                      short_month_label, utc_day_start)
from refinery.functions.text import date_label, ellipsize

DEFAULT_MONTHS = 3
ARRIVAL = ("month_index", "position")


def trailing_months(requests: DataFrame, default_n: int = DEFAULT_MONTHS) -> DataFrame:
    """One row per request and window month, oldest first (month_index 1..n); none for n below 1."""
    n = F.coalesce(F.col("n_months"), F.lit(default_n))
    months = requests.where(n >= 1).select(
        "request_id", "feed", "as_of", n.alias("n"),
        F.explode(F.sequence(F.lit(1), n)).alias("month_index"))
    start = F.add_months(F.trunc("as_of", "month"), F.col("month_index") - F.col("n"))
    return months.select("request_id", "feed", "as_of", "month_index",
                         start.alias("month_start")).withColumn("month_label", month_label("month_start"))


def window_pages(months: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per request and window month, the page as it could be fetched on the run date:
    the successful fetch of that feed month before the day after ``as_of`` with the
    greatest (fetched_at, page_id)."""
    month = ["feed", "page_year", "page_month"]
    m = months.select("request_id", "feed", "month_index", "month_start",
                      utc_day_start(F.date_add("as_of", 1)).alias("at"),
                      F.year("month_start").alias("page_year"), F.month("month_start").alias("page_month"))
    # Cutoffs and fetches of a feed month stand in one time line, a cutoff before
    # a fetch of the same moment; the best fetch so far is then a running maximum.
    # Requests with the same run date share a cutoff, and nothing is paired.
    best = F.struct("fetched_at", "page_id", "url")
    cutoffs = m.select(*month, "at").distinct().select("*", F.lit(0).alias("kind"))
    ok = fetches.where("ok").select(*month, F.col("fetched_at").alias("at"), F.lit(1).alias("kind"), best.alias("k"))
    so_far = Window.partitionBy(*month).orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    chosen = (cutoffs.unionByName(ok, allowMissingColumns=True).withColumn("k", F.max("k").over(so_far))
              .where("kind = 0 and k is not null").drop("kind"))
    return m.join(chosen, [*month, "at"]).select(
        "request_id", "month_index", "month_start", F.col("k.page_id").alias("page_id"), F.col("k.url").alias("url"))


def window_entries(pages_of_window: DataFrame, entries: DataFrame) -> DataFrame:
    """Entries of each request's window pages, with the page month's name."""
    e = entries.select("page_id", "position", "title", "date", "description", "url", "category", "tier")
    return (pages_of_window.select("request_id", "month_index", "month_start", "page_id")
            .join(e, "page_id")
            .withColumn("month", month_name(F.month("month_start"))))


def with_arrival(we: DataFrame) -> DataFrame:
    """Dense 1-based arrival within each request.

    Positions are dense within a page, so arrival is the number of entries in
    the request's earlier window months plus the position: a running sum over
    the small per-month counts table instead of a numbering of all entries.
    """
    per_month = we.groupBy("request_id", "month_index").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("request_id").orderBy("month_index").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_month.select("request_id", "month_index",
                               F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return (we.join(offsets, ["request_id", "month_index"])
            .withColumn("arrival", (F.col("offset") + F.col("position")).cast("int"))
            .drop("offset"))


def _category_stats(we: DataFrame) -> DataFrame:
    return we.groupBy("request_id", "category").agg(
        F.count(F.lit(1)).alias("entries"),
        F.min(F.struct(*ARRIVAL)).alias("first"))


def category_counts(we: DataFrame) -> DataFrame:
    """Entries per request and category; rank 1 for the most, ties by first arrival."""
    stats = _category_stats(we)
    w = Window.partitionBy("request_id").orderBy(F.col("entries").desc(), F.col("first"))
    return stats.select("request_id", "category", "entries",
                        F.row_number().over(w).cast("int").alias("rank"))


def monthly_counts(months: DataFrame, we: DataFrame) -> DataFrame:
    """Entries per request and window month, months without entries included as 0."""
    counts = we.groupBy("request_id", "month_index").agg(F.count(F.lit(1)).alias("entries"))
    return (months.select("request_id", "month_index", "month_start", "month_label")
            .join(counts, ["request_id", "month_index"], "left")
            .select("request_id", "month_index", "month_start", "month_label",
                    F.coalesce("entries", F.lit(0)).cast("long").alias("entries")))


def category_share(we: DataFrame) -> DataFrame:
    """Each category's share of its request's entries, with a whole-number label."""
    stats = _category_stats(we)
    per_request = Window.partitionBy("request_id")
    seen = Window.partitionBy("request_id").orderBy("first")
    share = F.col("entries") / F.sum("entries").over(per_request) * F.lit(100.0)
    return stats.select(
        "request_id", "category", "entries", share.alias("share_pct"),
        F.row_number().over(seen).cast("int").alias("first_seen"),
    ).withColumn("share_label", F.concat(F.bround("share_pct", 0).cast("long").cast("string"), F.lit("%"))) \
        .select("request_id", "category", "entries", "share_pct", "share_label", "first_seen")


def period_summary(months: DataFrame, we: DataFrame) -> DataFrame:
    """First and last window month labels, entry total and generation date per request."""
    totals = we.groupBy("request_id").agg(F.count(F.lit(1)).alias("total"))
    span = months.groupBy("request_id", "as_of").agg(
        F.min(F.struct("month_index", "month_label")).alias("first"),
        F.max(F.struct("month_index", "month_label")).alias("last"))
    return span.join(totals, "request_id", "left").select(
        "request_id", F.col("first.month_label").alias("first_month"),
        F.col("last.month_label").alias("last_month"),
        F.coalesce("total", F.lit(0)).cast("long").alias("total_entries"),
        F.col("as_of").alias("generated_on"))


def category_digest(we: DataFrame, n: int = 6) -> DataFrame:
    """Per request and category, its first ``n`` entries by arrival, total and not shown."""
    w = Window.partitionBy("request_id", "category").orderBy(*ARRIVAL)
    firsts = (we.select("request_id", "category", "title", "date", "url", *ARRIVAL,
                        F.row_number().over(w).alias("item_rank"))
              .where(F.col("item_rank") <= n))
    counts = category_counts(we)
    return firsts.join(counts, ["request_id", "category"]).select(
        "request_id", "category", F.col("rank").alias("category_rank"),
        F.col("item_rank").cast("int").alias("item_rank"), "title", "date", "url",
        F.col("entries").alias("category_total"),
        F.greatest(F.col("entries") - F.lit(n), F.lit(0)).cast("long").alias("not_shown"))


def numbered_listing(we: DataFrame, lexical: bool = False) -> DataFrame:
    """All entries of each request numbered from 1: newest parsed date first
    (unparseable dates last), or date text descending when ``lexical``; ties by arrival.

    Entries are numbered among those of one page and date, and the numbers before
    them come from a running sum over counts, so no task orders a whole request.
    """
    day = F.col("date") if lexical else parse_entry_date("date")
    listed = we.select("request_id", "month_index", "position", "date", "category", "title", "month",
                       day.alias("day"), F.coalesce(day.cast("string"), F.lit("")).alias("day_text"))
    group = ["request_id", "month_index", "day_text"]
    counts = listed.groupBy(*group, "day").agg(F.count(F.lit(1)).alias("entries"))
    earlier = Window.partitionBy("request_id").orderBy(
        F.col("day").desc_nulls_last(), "month_index").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*group, F.coalesce(F.sum("entries").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy("position"))
    return listed.withColumn("place", place).join(before, group).select(
        "request_id", (F.col("before") + F.col("place")).cast("int").alias("n"), "date", "category",
        F.col("title").alias("update"), "month")


def top_highlights(we: DataFrame, k: int = 5) -> DataFrame:
    """First ``k`` entries by tier, category name, then arrival."""
    w = Window.partitionBy("request_id").orderBy("tier", "category", *ARRIVAL)
    return (we.select("request_id", "title", "category", "tier", "date", "url",
                      F.row_number().over(w).cast("int").alias("rank"))
            .where(F.col("rank") <= k)
            .select("request_id", "rank", "title", "category", "tier", "date", "url"))


def diverse_highlights(we: DataFrame, k: int = 5) -> DataFrame:
    """Each category's best entry (by tier, arrival) first, then the best of the rest."""
    in_cat = Window.partitionBy("request_id", "category").orderBy("tier", *ARRIVAL)
    placed = (we.select("request_id", "title", "category", "tier", "date", "url", *ARRIVAL,
                        F.row_number().over(in_cat).alias("place"))
              .where(F.col("place") <= k))
    w = Window.partitionBy("request_id").orderBy((F.col("place") > 1), "tier", "category", *ARRIVAL)
    return (placed.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("request_id", "rank", "title", "category", "tier", "date", "url"))


def card_lines(digest: DataFrame, width: int = 95) -> DataFrame:
    """Digest card text: titles cut to ``width`` with '...', comma-free date labels, '+n more'."""
    more = F.when(F.col("not_shown") > 0,
                  F.concat(F.lit("+"), F.col("not_shown").cast("string"), F.lit(" more")))
    return digest.select("request_id", "category", "category_rank", "item_rank",
                         ellipsize("title", width).alias("title_text"),
                         date_label("date", drop_commas=True).alias("date_label"),
                         more.alias("more_label"))


def poster_lines(highlights: DataFrame, width: int = 80) -> DataFrame:
    """Poster text: titles cut to ``width`` with '...', date labels."""
    return highlights.select("request_id", "rank", ellipsize("title", width).alias("title_text"),
                             "category", date_label("date", drop_commas=False).alias("date_label"))


def monthly_bars(monthly: DataFrame) -> DataFrame:
    """Monthly counts as numbered bars with 'Mar 25' labels."""
    return monthly.select("request_id", F.col("month_index").cast("int").alias("bar"),
                          short_month_label("month_start").alias("short_label"), "entries")
