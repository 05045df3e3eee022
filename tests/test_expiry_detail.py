"""The expiry lists of a provider, put together from parts, equal one sorted list."""

from __future__ import annotations

import random

from kontor.operators import kpis


def test_lists_of_a_large_provider_are_whole_and_in_order(spark):
    rng = random.Random(5)
    ids = rng.sample(range(3 * kpis.LISTED_TOGETHER), 4_000) + [-7, 10**12]
    rows = [(1 + (n % 5 == 0), i, rng.randint(-2, 33), n % 2, int(n % 50 == 0), 0) for n, i in enumerate(ids)]
    expiry = spark.createDataFrame([(p, i, d, "CRITICAL" if d <= 15 else "WARNING", w, e, z) for p, i, d, w, e, z in rows],
                                   "provider_id long, order_id long, days_until_expiry int, expiry_status string, ohne_insurer_invoice int, exported int, deleted int")
    providers = spark.createDataFrame([(1, "K1", "Alpha"), (2, "K2", "Beta")], "provider_id long, customer_no string, company_name string")
    got = {(r.provider_id, r.expiry_status): tuple(r)[4:] for r in kpis.expiry_detail(expiry, providers).collect()}
    want = {}
    for provider in (1, 2):
        for status, low, high in (("CRITICAL", 0, 15), ("WARNING", 16, 30)):
            own = sorted((d, i, w) for p, i, d, w, e, _ in rows if p == provider and low <= d <= high and not e)
            urgent = ", ".join(str(i) for d, i, _ in own if d <= 10)
            want[provider, status] = (len(own), own[0][0], own[-1][0], sum(w for *_, w in own), urgent or None)
    assert got == want
