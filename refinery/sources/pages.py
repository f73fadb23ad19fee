"""Landed release-note pages: successful fetches, current pages, pages as of a date.

Page selection works on narrow columns (ids, months, fetch times, status);
the HTML is only touched for the pages that are finally selected, through a
semi-join on ``page_id`` that adaptive execution broadcasts when the selected
side turns out small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED_MONTH = ("feed", "page_year", "page_month")


def is_success(status: str = "status_code", html: str = "html") -> Column:
    """Status 200 with a body."""
    return (F.col(status) == F.lit(200)) & F.col(html).isNotNull()


def successful(pages: DataFrame) -> DataFrame:
    """Fetches with status 200 and a body (repeated copies still included)."""
    return pages.where(is_success())


def fetch_log(pages: DataFrame) -> DataFrame:
    """One narrow row per distinct page_id: feed month, fetch time, status, success.

    Rows sharing a page_id are identical copies, so a whole-row ``distinct`` suffices.
    """
    return (pages.select("page_id", *FEED_MONTH, "url", "fetched_at", "status_code",
                         is_success().alias("ok"))
            .distinct())


def current_page_ids(pages: DataFrame) -> DataFrame:
    """Per feed month, the successful fetch with the greatest (fetched_at, page_id)."""
    ok = pages.where(is_success()).select(*FEED_MONTH, "fetched_at", "page_id")
    latest = ok.groupBy(*FEED_MONTH).agg(F.max(F.struct("fetched_at", "page_id")).alias("k"))
    return latest.select(*FEED_MONTH, F.col("k.page_id").alias("page_id"),
                         F.col("k.fetched_at").alias("fetched_at"))


def pages_by_id(pages: DataFrame, ids: DataFrame) -> DataFrame:
    """Successful page rows whose page_id is in ``ids`` (copies included)."""
    return successful(pages).join(ids.select("page_id").distinct(), "page_id", "left_semi")
