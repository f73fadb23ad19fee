"""Properties of cleansing and counting on generated rows (all values made up)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from refinery.operators import cleanse, coverage
from refinery.streaming import jobs

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

keys = st.sampled_from(["42", "0042", " 42", "+7", "7", "x7", "", " ", None, "2147483648", "-3"])
texts = st.one_of(st.none(), st.sampled_from(["", "  ", " Ann ", "A@B.test", "n/a", "555-01", "\t x"]))
row = st.tuples(keys, texts, texts, texts, st.sampled_from(["a.csv", "b.csv"]),
                st.integers(1, 5), st.integers(0, 3))


def _frame(spark, rows):
    full = [(k, n, e, p, None, None, None, None, None, None, f, ln, T0 + dt.timedelta(days=d))
            for k, n, e, p, f, ln, d in rows]
    return spark.createDataFrame(full, jobs.CUSTOMER_ROWS_SCHEMA)


SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(row, max_size=25))
def test_cleansed_keys_unique_and_partitioning_free(spark, rows):
    df = _frame(spark, rows)
    one = sorted(map(tuple, cleanse.cleanse_customers(df.coalesce(1), T0).collect()))
    many = sorted(map(tuple, cleanse.cleanse_customers(df.repartition(5), T0).collect()))
    assert one == many
    ids = [r[0] for r in one]
    assert len(ids) == len(set(ids)) and None not in ids


@SLOW
@given(st.lists(row, max_size=25))
def test_cleansing_is_idempotent(spark, rows):
    silver = cleanse.cleanse_customers(_frame(spark, rows), T0)
    again = silver.select("customer_id", "customer_name", "email", "phone")
    twice = cleanse.clean_contacts(again)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, twice.collect()))


@SLOW
@given(st.lists(row, max_size=25))
def test_breakdown_sums_to_rows(spark, rows):
    silver = cleanse.cleanse_customers(_frame(spark, rows), T0)
    total = silver.count()
    assert sum(r.customer_count for r in coverage.completeness_breakdown(silver, T0).collect()) == total
