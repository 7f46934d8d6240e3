"""Each job against an independent DuckDB statement of what it returns, on the regular
landing folder and on the folder with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from basketflow import jobs
from basketflow.operators import audits, kpis, marts, quality, staging
from basketflow.sources import envelopes
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = {
    "stg_orders": (jobs.stg_orders, staging.STG_ORDERS_SQL),
    "stg_customers": (jobs.stg_customers, staging.STG_CUSTOMERS_SQL),
    "stg_products": (jobs.stg_products, staging.STG_PRODUCTS_SQL),
    "dim_customers": (jobs.dim_customers, marts.DIM_CUSTOMERS_SQL),
    "dim_products": (jobs.dim_products, marts.DIM_PRODUCTS_SQL),
    "dim_date": (jobs.dim_date, marts.DIM_DATE_SQL),
    "fact_order_items": (jobs.fact_order_items, marts.FACT_ORDER_ITEMS_SQL),
    "fact_orders": (jobs.fact_orders, marts.FACT_ORDERS_SQL),
    "fact_orders_from_items": (jobs.fact_orders_from_items, marts.FACT_ORDERS_FROM_ITEMS_SQL),
    "fact_orders_by_status": (jobs.fact_orders_by_status, marts.FACT_ORDERS_BY_STATUS_SQL),
    "customer_metrics": (jobs.customer_metrics, marts.CUSTOMER_METRICS_SQL),
    "product_metrics": (jobs.product_metrics, marts.PRODUCT_METRICS_SQL),
    "daily_revenue_by_date": (jobs.daily_revenue_by_date, kpis.DAILY_REVENUE_BY_DATE_SQL),
    "monthly_revenue": (jobs.monthly_revenue, kpis.MONTHLY_REVENUE_SQL),
    "monthly_active_customers": (jobs.monthly_active_customers, kpis.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    "order_status_daily": (jobs.order_status_daily, kpis.ORDER_STATUS_DAILY_SQL),
    "revenue_by_weekday": (jobs.revenue_by_weekday, kpis.REVENUE_BY_WEEKDAY_SQL),
    "customer_ltv_30d": (jobs.customer_ltv_30d, kpis.CUSTOMER_LTV_30D_SQL),
    "customer_ltv_90d": (jobs.customer_ltv_90d, kpis.CUSTOMER_LTV_90D_SQL),
    "customer_cohort_ltv": (jobs.customer_cohort_ltv, kpis.CUSTOMER_COHORT_LTV_SQL),
    "repeat_purchase_rate": (jobs.repeat_purchase_rate, kpis.REPEAT_PURCHASE_RATE_SQL),
    "daily_new_vs_returning": (jobs.daily_new_vs_returning, kpis.DAILY_NEW_VS_RETURNING_SQL),
    "rolling_customer_revenue": (jobs.rolling_customer_revenue, kpis.ROLLING_CUSTOMER_REVENUE_SQL),
    "daily_revenue_calendar": (jobs.daily_revenue_calendar, kpis.DAILY_REVENUE_CALENDAR_SQL),
    "monthly_revenue_by_category": (jobs.monthly_revenue_by_category,
                                    kpis.MONTHLY_REVENUE_BY_CATEGORY_SQL),
    "category_contribution": (jobs.category_contribution, kpis.CATEGORY_CONTRIBUTION_SQL),
    "top_products_90d": (jobs.top_products_90d, kpis.TOP_PRODUCTS_90D_SQL),
    "top_products_between": (jobs.top_products_between, kpis.TOP_PRODUCTS_BETWEEN_SQL),
    "top_products_by_category_90d": (jobs.top_products_by_category_90d,
                                     kpis.TOP_PRODUCTS_BY_CATEGORY_90D_SQL),
    "check_staging_layer": (jobs.check_staging_layer, quality.CHECK_STAGING_LAYER_SQL),
    "check_marts_layer": (jobs.check_marts_layer, quality.CHECK_MARTS_LAYER_SQL),
    "check_kpi_layer": (jobs.check_kpi_layer, quality.CHECK_KPI_LAYER_SQL),
    "build_staging_layer": (jobs.build_staging_layer, quality.CHECK_STAGING_LAYER_SQL),
    "build_marts_layer": (jobs.build_marts_layer, quality.CHECK_MARTS_LAYER_SQL),
    "build_kpi_layer": (jobs.build_kpi_layer, quality.CHECK_KPI_LAYER_SQL),
    "duplicate_key_violations": (jobs.duplicate_key_violations, quality.DUPLICATE_KEY_VIOLATIONS_SQL),
    "orphan_order_keys": (jobs.orphan_order_keys, quality.ORPHAN_ORDER_KEYS_SQL),
    "unexpected_order_statuses": (jobs.unexpected_order_statuses,
                                  quality.UNEXPECTED_ORDER_STATUSES_SQL),
    "revenue_rule_violations": (jobs.revenue_rule_violations, quality.REVENUE_RULE_VIOLATIONS_SQL),
    "kpi_total_reconciliation": (jobs.kpi_total_reconciliation,
                                 quality.KPI_TOTAL_RECONCILIATION_SQL),
    "quarantine_invalid_orders": (jobs.quarantine_invalid_orders,
                                  quality.QUARANTINE_INVALID_ORDERS_SQL),
    "refresh_all_layers": (jobs.refresh_all_layers, quality.REFRESH_ALL_LAYERS_SQL),
    "landing_row_counts": (jobs.landing_row_counts, audits.LANDING_ROW_COUNTS_SQL),
    "ingest_customer_envelopes": (jobs.ingest_customer_envelopes,
                                  envelopes.INGEST_CUSTOMER_ENVELOPES_SQL),
    "ingest_product_envelopes": (jobs.ingest_product_envelopes,
                                 envelopes.INGEST_PRODUCT_ENVELOPES_SQL),
    "ingest_and_land_envelopes": (jobs.ingest_and_land_envelopes,
                                  envelopes.INGEST_AND_LAND_ENVELOPES_SQL),
    "order_feed_type_audit": (jobs.order_feed_type_audit, audits.ORDER_FEED_TYPE_AUDIT_SQL),
    "landing_freshness": (jobs.landing_freshness, audits.LANDING_FRESHNESS_SQL),
    "late_arriving_orders": (jobs.late_arriving_orders, audits.LATE_ARRIVING_ORDERS_SQL),
    "order_version_stats": (jobs.order_version_stats, audits.ORDER_VERSION_STATS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    src = data_dir(folder)
    assert_same_rows(job(spark, src), src, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_merge_matches_staged_orders(spark, folder, tmp_path):
    from basketflow.plans import incremental
    from basketflow.sources.landing import read_landing

    src = data_dir(folder)
    feed = read_landing(spark, src, "order_feed")
    store = str(tmp_path / "store")
    # Stop after two steps, then resume: the result must not depend on the interruption.
    incremental.merge_batches(spark, feed, store, batches_per_step=1500, max_steps=2)
    result = incremental.merge_batches(spark, feed, store, batches_per_step=1500)
    assert_same_rows(result, src, incremental.INCREMENTAL_ORDER_MERGE_SQL)
    # Applying every batch again changes nothing.
    from basketflow.operators.staging import type_order_versions
    from basketflow.operators.versions import merge_versions

    again = type_order_versions(merge_versions(incremental.OrderStore(spark, store).winners(), feed))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, result.collect()), key=repr)
