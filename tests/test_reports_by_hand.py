"""Reports over the hand-built shop, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from basketflow.operators import audits, kpis, marts, quality, staging
from basketflow.plans.landing import generate_and_land
from basketflow.schemas import ORDER_FEED
from basketflow.sources.landing import read_table
from tests import fixtures as fx


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(f"2025-{text}")


def found(df) -> set[tuple]:
    """All rows, decimals as text."""
    return {tuple(str(v) if isinstance(v, Decimal) else v for v in row) for row in df.collect()}


@pytest.fixture(scope="module")
def shop(spark):
    customers, products, feed = fx.frames(spark)
    orders = staging.stg_orders(feed).cache()
    return {"customers": marts.dim_customers(staging.stg_customers(customers, fx.AS_OF)),
            "products": marts.dim_products(staging.stg_products(products, fx.AS_OF)),
            "orders": orders, "items": marts.fact_order_items(orders), "facts": marts.fact_orders(orders)}


def test_monthly_reports(shop):
    assert found(kpis.monthly_revenue(shop["facts"])) == {
        ("2025-03", 2, "20.01", "10.01"), ("2025-04", 2, "81.00", "40.50"), ("2025-05", 2, "91.04", "45.52"), ("2025-06", 1, "50.00", "50.00")}
    assert found(kpis.monthly_active_customers(shop["facts"])) == {("2025-03", 2, 2), ("2025-04", 1, 2), ("2025-05", 2, 2), ("2025-06", 1, 1)}
    monthly = kpis.monthly_revenue_by_category(shop["items"], shop["products"])
    shares = {(r.year_month, r.category): r.share for r in kpis.category_contribution(monthly).collect()}
    assert shares == {
        ("2025-03", "Apparel"): pytest.approx(10 / 20.01), ("2025-03", "Electronics"): pytest.approx(10.01 / 20.01),
        ("2025-04", "Home Goods"): pytest.approx(51 / 81), ("2025-04", "Apparel"): pytest.approx(30 / 81),
        ("2025-05", "Electronics"): 1.0, ("2025-05", "Home Goods"): None, ("2025-06", "Apparel"): 1.0}


def test_daily_reports(shop):
    assert found(kpis.order_status_daily(shop["facts"])) == {
        (day("03-03"), "SHIPPED", 1, "10.00"), (day("03-03"), "DELIVERED", 1, "10.01"), (day("04-02"), "SHIPPED", 1, "51.00"),
        (day("04-02"), "PROCESSING", 1, "30.00"), (day("05-02"), "DELIVERED", 1, "40.04"), (day("05-10"), "SHIPPED", 1, "51.00"),
        (day("06-05"), "PROCESSING", 1, "50.00")}
    assert found(kpis.revenue_by_weekday(shop["facts"])) == {
        (2, 2, "20.01", 1), (4, 2, "81.00", 1), (5, 1, "50.00", 1), (6, 1, "40.04", 1), (7, 1, "51.00", 1)}
    assert found(kpis.daily_new_vs_returning(shop["facts"])) == {
        (day("03-03"), 2, 0, 0), (day("04-02"), 0, 2, 0), (day("05-02"), 0, 1, 0), (day("05-10"), 1, 0, 0), (day("06-05"), 0, 1, 0)}
    calendar = {r.date: (r.orders, str(r.revenue), r.aov) for r in kpis.daily_revenue_calendar(
        shop["facts"], marts.dim_date(shop["facts"].sparkSession, fx.AS_OF)).where("date BETWEEN '2025-03-01' AND '2025-03-31'").collect()}
    assert len(calendar) == 31 and calendar[day("03-03")] == (2, "20.01", Decimal("10.01")) and calendar[day("03-04")] == (0, "0.00", None)


def test_customer_reports(shop):
    assert found(kpis.customer_cohort_ltv(kpis.customer_ltv_30d(shop["facts"]))) == {
        ("2025-03", 2, "71.01", "35.51"), ("2025-05", 1, "101.00", "101.00")}
    assert found(kpis.repeat_purchase_rate(shop["facts"])) == {("2025-03", 2, 2, 1.0), ("2025-05", 1, 1, 1.0)}
    assert found(kpis.rolling_customer_revenue(shop["facts"])) == {
        ("C1", day("03-03"), "10.00", "10.00"), ("C1", day("04-02"), "81.00", "81.00"), ("C2", day("03-03"), "10.01", "10.01"),
        ("C2", day("05-02"), "40.04", "40.04"), ("C3", day("05-10"), "51.00", "51.00"), ("C3", day("06-05"), "50.00", "101.00")}
    assert found(marts.customer_metrics(shop["customers"], shop["facts"], fx.AS_OF)) == {
        ("C1", 513, 3, "91.00"), ("C2", 0, 2, "50.05"), ("C3", 486, 2, "101.00"), ("C4", 457, 0, "0.00")}


def test_product_reports(shop):
    assert found(marts.product_metrics(shop["products"], shop["items"])) == {
        ("P1", 9, "90.00", 3), ("P2", 5, "50.05", 2), ("P3", 2, "51.00", 2)}
    between = kpis.top_products_between(shop["items"], shop["products"], "2025-04-01 00:00:00", "2025-05-11 00:00:00")
    assert [(r.product_id, str(r.revenue), r.quantity_sold) for r in between.collect()] == [("P3", "51.00", 2), ("P2", "40.04", 4), ("P1", "30.00", 3)]
    assert found(kpis.top_products_by_category_90d(shop["items"], shop["products"], fx.AS_OF)) == {
        ("Apparel", 1, "P1", "Shirt", "90.00", 9), ("Electronics", 1, "P2", "Cable", "40.04", 4), ("Home Goods", 1, "P3", "Lamp", "51.00", 2)}


def test_order_facts(shop):
    rolled = {r.order_id: (r.items_count, r.order_total, r.order_status, r.customer_id) for r in
              marts.fact_orders_from_items(shop["items"], shop["orders"]).collect()}
    assert len(rolled) == 7 and rolled["ORD-3"] == (2, Decimal("51.00"), "SHIPPED", "C1") and rolled["ORD-6"] == (None, None, "SHIPPED", "C3")
    assert {r.order_id for r in marts.fact_orders_by_status(shop["facts"]).collect()} == {"ORD-2", "ORD-5"}


def test_rule_reports(spark):
    bad = [("B1", "C404", "P1", "1", "10.00", "10.00", "shipped", "2025-05-01", None), ("B2", "C404", "P404", "-1", "10.00", "-10.00", "SHIPPED", "2025-05-01", None),
           ("B3", "C1", "P1", "2", "10.00", "10.00", None, None, None), (None, None, None, None, "-1.00", "0.00", "LOST", "2025-05-01", None)]
    customers, products, feed = fx.frames(spark, orders=[*fx.ORDERS, *bad], products=[*fx.PRODUCTS, fx.PRODUCTS[0]])
    orders = staging.stg_orders(feed)
    customers, products = staging.stg_customers(customers, fx.AS_OF), staging.stg_products(products, fx.AS_OF)
    assert found(quality.duplicate_key_violations({"stg_products": products}, [("stg_products", "product_id")])) == {("stg_products", "product_id", "P1", 2)}
    assert found(quality.orphan_order_keys(orders, customers, products)) == {("customer_id", "C404", 2), ("product_id", "P404", 1)}
    assert found(quality.unexpected_order_statuses(orders)) == {("shipped", 1), ("LOST", 1)}
    # ORD-6 and the row without ids have no quantity, B3's total is that of one piece.
    assert found(quality.revenue_rule_violations(orders)) == {("total_matches", 11, 3), ("not_negative", 11, 2)}
    assert {r.order_id: r.rejection_reason for r in quality.with_rejection_reason(orders).where("rejection_reason IS NOT NULL").collect()} == {
        "ORD-6": "bad_quantity", "B2": "bad_quantity", "B3": "null_order_time", None: "null_order_id"}
    items, facts, dim = marts.fact_order_items(orders), marts.fact_orders(orders), marts.dim_products(products)
    totals = found(quality.kpi_total_reconciliation(kpis.daily_revenue_by_date(facts), facts, kpis.monthly_revenue_by_category(items, dim), items, dim))
    # Orders: 242.05 + 10 - 10 + 10 + 0. Items: P1 twice (90 + 10 + 20), P2 50.05, P3 51, P404 -10.
    assert totals == {("daily_revenue_by_date", "252.05", "252.05", True), ("monthly_revenue_by_category", "331.05", "331.05", True)}


def test_landing_reports(spark):
    landed = dt.datetime(2025, 5, 3, 12)
    rows = [("A", "C", "P", " 7 ", "1.00", "1,00", "X", "2025-05-01 12:00:00", None, landed, 1), ("B", "C", "P", "3.0", "-1", "1", "X", None, "2025-05-03", landed, 1),
            ("C", "C", "P", None, "1", "1", "X", "2025-02-30", "2025-05-01", landed, 1)]
    feed = spark.createDataFrame(rows, ORDER_FEED)
    assert found(audits.order_feed_type_audit(feed)) == {
        ("quantity", 1, 1), ("unit_price", 0, 0), ("order_total", 0, 1), ("order_ts", 1, 1), ("created_at", 1, 0)}
    assert found(audits.late_arriving_orders(feed, 24)) == {(day("05-03"), 3, 2, 1, 48.0)}
    assert found(audits.landing_row_counts({"order_feed": feed, "none": feed.where("false")})) == {("order_feed", 3), ("none", 0)}
    assert found(audits.landing_freshness({"order_feed": (feed, "landed_at"), "none": (feed.where("false"), "landed_at")}, "2025-05-04 18:00:00", 24)) == {
        ("order_feed", landed, 30.0, False), ("none", None, None, False)}


def test_generated_tables_are_landed_whole(spark, tmp_path):
    customers, products, _ = fx.frames(spark)
    loaded = found(generate_and_land(spark, customers, products, str(tmp_path), 6, 4, 20))
    assert loaded == {("customers", 6), ("products", 4), ("orders", 20)}
    orders = read_table(spark, f"{tmp_path}/orders")
    for name, key in (("customers", "customer_id"), ("products", "product_id")):
        assert orders.join(read_table(spark, f"{tmp_path}/{name}"), key, "left_anti").isEmpty()
    # Without a catalogue there are no products to order, and no table keeps its old rows.
    assert found(generate_and_land(spark, customers, products.where("false"), str(tmp_path), 6, 4, 20)) == {("customers", 6), ("products", 0), ("orders", 0)}
    assert read_table(spark, f"{tmp_path}/products").isEmpty() and read_table(spark, f"{tmp_path}/orders").isEmpty()
