"""Approximate KPIs against exact counts and ranks."""

from __future__ import annotations

import pytest

from basketflow import jobs
from tests.conftest import data_dir
from tests.oracle import run_sql
from basketflow.operators.marts import FACT_ORDERS_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_orders_approx_within_bounds(spark, folder):
    src = data_dir(folder)
    _, exact = run_sql(src, f"""
        WITH f AS ({FACT_ORDERS_SQL})
        SELECT CAST(order_created_at AS DATE), count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM f GROUP BY 1""")
    truth = {r[0]: (r[1], r[2]) for r in exact}
    got = {r["order_date"]: (r["orders_approx"], r["customers_approx"])
           for r in jobs.daily_orders_approx(spark, src).collect()}
    assert set(got) == set(truth)
    close = 0
    for day, (o, c) in got.items():
        for est, true in ((o, truth[day][0]), (c, truth[day][1])):
            if true < 100:
                assert est == true
            assert abs(est - true) <= 0.10 * max(true, 1)
            close += abs(est - true) <= 0.05 * max(true, 1)
    assert close >= 0.95 * 2 * len(got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_value_quantiles_within_one_percent_of_rank(spark, folder):
    src = data_dir(folder)
    _, values = run_sql(src, f"""
        WITH f AS ({FACT_ORDERS_SQL})
        SELECT strftime(order_created_at, '%Y-%m'), list(CAST(order_total AS DOUBLE) ORDER BY order_total)
        FROM f WHERE order_total IS NOT NULL AND order_created_at IS NOT NULL GROUP BY 1""")
    by_month = dict(values)
    for r in jobs.order_value_quantiles(spark, src).collect():
        vals = by_month[r["year_month"]]
        n = len(vals)
        assert r["orders"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert got in vals
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
