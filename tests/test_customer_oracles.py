"""Customer reports against their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from refinery.plans import customers as C
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck

CLOCK = ("silver_processed_timestamp", "snapshot_date", "latest_silver_processing")

CASES = [
    (C.cleansed, C.CLEANSED_CUSTOMERS_SQL),
    (C.customer_coverage_summary, C.COVERAGE_COUNTS_SQL),
    (C.silver_quality_summary, C.SILVER_QUALITY_SUMMARY_SQL),
    (C.customer_load_stats, C.CUSTOMER_LOAD_STATS_SQL),
    (C.customer_null_profile, C.CUSTOMER_NULL_PROFILE_SQL),
    (C.null_profile_by_file, C.NULL_PROFILE_BY_FILE_SQL),
    (C.customer_duplicate_count, C.CUSTOMER_DUPLICATE_COUNT_SQL),
    (C.duplicate_keys_top, C.DUPLICATE_KEYS_TOP_SQL),
    (C.load_row_counts, C.LOAD_ROW_COUNTS_SQL),
    (C.drop_missing_customer_keys, C.DROP_MISSING_CUSTOMER_KEYS_SQL),
    (C.customer_key_cast, C.CUSTOMER_KEY_CAST_SQL),
    (C.customer_key_rejects, C.CUSTOMER_KEY_REJECTS_SQL),
    (C.latest_customer_record, C.LATEST_CUSTOMER_RECORD_SQL),
    (C.clean_contact_fields, C.CLEAN_CONTACT_FIELDS_SQL),
    (C.stage_row_counts, C.STAGE_ROW_COUNTS_SQL),
    (C.customer_row_loss, C.CUSTOMER_ROW_LOSS_SQL),
    (C.daily_coverage_history, C.DAILY_COVERAGE_HISTORY_SQL),
    (C.customer_duplicate_clusters, C.CUSTOMER_DUPLICATE_CLUSTERS_SQL),
    (C.contact_validity_by_file, C.CONTACT_VALIDITY_BY_FILE_SQL),
    (C.customer_preview, C.CUSTOMER_PREVIEW_SQL),
    (C.cleanse_customers_dedupe_first, C.CLEANSED_DEDUPE_FIRST_SQL),
    (C.coverage_blank_as_null, C.COVERAGE_BLANK_AS_NULL_SQL),
    (C.customer_freshness, C.CUSTOMER_FRESHNESS_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, report, sql):
    df = report(spark, dataset)
    cols = [c for c in df.columns if c not in CLOCK]
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck(dataset), sql, cols), report.__name__)
