"""The contact history of customers that are in many loads."""

from __future__ import annotations

import re
from itertools import groupby

from refinery.functions.keys import int_key
from refinery.functions.text import clean_email, clean_phone
from refinery.plans import customers
from refinery.sources import tables


def brute_force_history(rows):
    """(customer, version, email, phone, valid_from, valid_to, source_file, loads) of each version."""
    loads = {}
    for r in sorted(rows, key=lambda r: r.line_no):
        loads.setdefault(r.k, {})[r.landed_at, r.source_file] = (r.email, r.phone)
    for k, contacts in loads.items():
        runs = [(now, [at for at, _ in run]) for now, run in groupby(sorted(contacts.items(), key=lambda x: x[0]), lambda x: x[1])]
        for i, (now, at) in enumerate(runs):
            yield k, i + 1, *now, at[0][0], runs[i + 1][1][0][0] if i + 1 < len(runs) else None, at[0][1], len(at)


def test_history_compares_loads_within_days(spark, sf001):
    history = customers.customer_contact_history(spark, sf001)
    rows = tables.customer_rows(spark, sf001).select(
        int_key("customer_id").alias("k"), "landed_at", "source_file", "line_no",
        clean_email("email").alias("email"), clean_phone("phone").alias("phone")).where("k is not null").collect()
    got = history.select("customer_id", "version", "email", "phone", "valid_from", "valid_to", "source_file", "loads")
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, brute_force_history(rows)))
    # All rows of a customer meet in one task only where there is one for each day.
    plan = history._jdf.queryExecution().optimizedPlan().toString()
    assert set(re.findall(r"\], \[customer_id#\d+\], \[(\w+)#", plan)) == {"day"}
