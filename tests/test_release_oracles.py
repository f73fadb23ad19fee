"""Release-entry and digest reports against their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from refinery.plans import digests as G
from refinery.plans import releases as R
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck

CASES = [
    (R.extract_release_entries, R.EXTRACT_RELEASE_ENTRIES_SQL),
    (R.current_release_entries, R.CURRENT_RELEASE_ENTRIES_SQL),
    (R.classify_entry_titles, R.CLASSIFY_ENTRY_TITLES_SQL),
    (R.release_tiers, R.RELEASE_TIERS_SQL),
    (R.page_fetch_health, R.PAGE_FETCH_HEALTH_SQL),
    (R.category_month_trend, R.CATEGORY_MONTH_TREND_SQL),
    (R.release_stage_counts, R.RELEASE_STAGE_COUNTS_SQL),
    (R.rule_keyword_hits, R.RULE_KEYWORD_HITS_SQL),
    (R.heading_extraction_gaps, R.HEADING_EXTRACTION_GAPS_SQL),
    (R.entry_date_mismatches, R.ENTRY_DATE_MISMATCHES_SQL),
    (R.uncategorised_titles, R.UNCATEGORISED_TITLES_SQL),
    (R.release_entry_changes, R.RELEASE_ENTRY_CHANGES_SQL),
    (G.trailing_months, G.TRAILING_MONTHS_SQL),
    (G.digest_window_pages, G.DIGEST_WINDOW_PAGES_SQL),
    (G.release_digest, G.RELEASE_DIGEST_SQL),
    (G.category_counts, G.CATEGORY_COUNTS_SQL),
    (G.monthly_counts, G.MONTHLY_COUNTS_SQL),
    (G.category_share, G.CATEGORY_SHARE_SQL),
    (G.period_summary, G.PERIOD_SUMMARY_SQL),
    (G.category_digest, G.CATEGORY_DIGEST_SQL),
    (G.numbered_listing, G.NUMBERED_LISTING_SQL),
    (G.numbered_listing_lexical, G.NUMBERED_LISTING_LEXICAL_SQL),
    (G.top_highlights, G.TOP_HIGHLIGHTS_SQL),
    (G.diverse_highlights, G.DIVERSE_HIGHLIGHTS_SQL),
    (G.digest_card_lines, G.DIGEST_CARD_LINES_SQL),
    (G.highlight_poster_lines, G.HIGHLIGHT_POSTER_LINES_SQL),
    (G.poster_monthly_bars, G.POSTER_MONTHLY_BARS_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, report, sql):
    df = report(spark, dataset)
    cols = list(df.columns)
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck(dataset), sql, cols), report.__name__)
