"""Every warehouse job equals its reference SQL (DuckDB) on the sf0.01 and odd-rows tables."""

from __future__ import annotations

import pytest

from kontor.plans import jobs
from tests.conftest import duck


def test_backlog_is_valued_at_the_mean_of_invoiced_orders(spark, sf001):
    got = jobs.gross_backlog_estimate(spark, sf001).collect()
    (mean,), = duck(sf001).execute("""
        WITH o AS (SELECT invoice_provider_id, count(*) n FROM order_doc
                   WHERE deleted = 0 AND coalesce(correction_id, 0) = 0 GROUP BY 1)
        SELECT sum(gross_amount)::DOUBLE / sum(n) FROM invoice_provider JOIN o USING (invoice_provider_id) WHERE gross_amount > 0""").fetchall()
    assert len(got) == 1 and got[0].durchschnitt_pro_order == pytest.approx(mean)
    assert got[0].estimated_gross_sum == pytest.approx(got[0].d3_gesamt * mean)
