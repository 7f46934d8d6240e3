"""Physical plans: no Python in any job, skew-safe shapes where orders meet per-key values,
partial aggregation before shuffles, and scans that read only what they need."""

from __future__ import annotations

import contextlib
import io

import pytest

from basketflow import jobs
from basketflow.operators.versions import changed_versions
from basketflow.schemas import ORDER_FEED
from tests.conftest import data_dir

SRC = "sf0.001"


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


LAZY_JOBS = [
    "stg_orders", "fact_orders_by_status", "customer_metrics", "product_metrics",
    "customer_ltv_90d", "top_products_between", "top_products_by_category_90d",
    "category_contribution", "rolling_customer_revenue", "daily_revenue_calendar",
    "monthly_revenue", "monthly_active_customers", "customer_cohort_ltv", "repeat_purchase_rate",
    "daily_new_vs_returning", "order_status_daily", "revenue_by_weekday", "order_value_quantiles",
    "check_staging_layer", "check_marts_layer", "check_kpi_layer", "duplicate_key_violations",
    "orphan_order_keys", "unexpected_order_statuses", "revenue_rule_violations",
    "kpi_total_reconciliation", "order_feed_type_audit", "landing_freshness",
    "late_arriving_orders", "order_version_stats", "ingest_customer_envelopes",
    "ingest_product_envelopes",
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plan(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir(SRC)))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_dedup_keeps_a_partial_top_one_before_the_shuffle(spark):
    text = plan(jobs.stg_orders(spark, data_dir(SRC)))
    partial = text.index("WindowGroupLimit")
    assert "Partial" in text and text.rindex("Exchange") < text.rindex("WindowGroupLimit")
    assert partial >= 0


def test_lifetime_value_uses_no_window_over_a_customer(spark):
    text = plan(jobs.customer_ltv_90d(spark, data_dir(SRC)))
    windows = [line for line in text.splitlines() if line.strip().startswith("(") and " Window" in line]
    # No window is partitioned by customer: a hot customer never lands in one task.
    assert all("customer_id" not in w for w in windows)


def test_rolling_revenue_windows_daily_sums(spark):
    text = plan(jobs.rolling_customer_revenue(spark, data_dir(SRC)))
    assert "RangeFrame" in text and "HashAggregate" in text


def test_aggregates_combine_before_the_shuffle(spark):
    text = plan(jobs.monthly_revenue(spark, data_dir(SRC)))
    assert "partial_sum" in text


def test_top_k_is_a_bounded_sort(spark):
    text = plan(jobs.top_products_between(spark, data_dir(SRC)))
    assert "TakeOrderedAndProject" in text


def test_scan_reads_only_needed_columns(spark):
    text = plan(jobs.landing_freshness(spark, data_dir(SRC)))
    assert "ReadSchema: struct<landed_at:timestamp>" in text


def test_status_filter_stays_above_the_dedup(spark):
    """Filtering by status before choosing the latest version would change the answer."""
    text = plan(jobs.fact_orders_by_status(spark, data_dir(SRC)))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert all("order_status" not in line for line in pushed)


def test_items_are_summed_before_they_meet_their_category(spark):
    """A best seller reaches the join as one row per month, and the facts aren't joined with each other."""
    from basketflow.operators import kpis, marts
    from basketflow.operators.staging import stg_orders, stg_products
    from basketflow.sources.landing import read_landing

    src = data_dir(SRC)
    orders = stg_orders(read_landing(spark, src, "order_feed"))
    products = marts.dim_products(stg_products(read_landing(spark, src, "product_catalog")))
    for df in (kpis.monthly_revenue_by_category(marts.fact_order_items(orders), products), kpis.kpi_metrics_cube(orders, products)):
        lines = plan(df).split("== Initial Plan ==")[-1].splitlines()
        joins = [n for n, line in enumerate(lines) if "Join" in line and "(" in line]
        assert len({lines[n].strip() for n in joins}) >= 1 and sum("order_id" in lines[n] for n in joins) == 0
        below = "\n".join(lines[joins[0] + 1:])
        assert "HashAggregate" in below and below.count("Window") >= 1


def test_new_versions_leave_other_stored_rows_out_of_the_shuffle(spark):
    def feed(*rows):
        return spark.createDataFrame([(i, "C1", "P1", "1", "1.00", "1.00", status, "2025-05-01", None, None, 1) for i, status in rows], ORDER_FEED)

    stored, incoming = feed(("A", "PAID"), ("B", "PAID"), (None, "PAID"), ("D", "PAID")), feed(("A", "LOST"), ("B", "PAID"), (None, "LOST"), ("E", "PAID"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        changes = changed_versions(stored, incoming)
        assert "SortMergeJoin" not in plan(changes)
        assert {(r.order_id, r.order_status, r._sign) for r in changes.collect()} == {
            ("A", "LOST", 1), ("A", "PAID", -1), (None, "LOST", 1), (None, "PAID", -1), ("E", "PAID", 1)}
    finally:
        spark.conf.set(limit, before)
