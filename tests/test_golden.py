"""The hand-built shop: staging, facts and the four KPIs against known rows, plus the dirty
cases, each applied on its own."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from basketflow.operators import kpis, marts, staging
from tests import fixtures as fx
from tests.fixtures import ts


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture()
def shop(spark):
    customers, products, feed = fx.frames(spark)
    stg_o = staging.stg_orders(feed)
    return {
        "stg_customers": staging.stg_customers(customers, fx.AS_OF),
        "stg_products": staging.stg_products(products, fx.AS_OF),
        "stg_orders": stg_o,
        "items": marts.fact_order_items(stg_o),
        "orders": marts.fact_orders(stg_o),
        "products": marts.dim_products(staging.stg_products(products, fx.AS_OF)),
    }


def test_staging_customers_clean_names_and_emails(shop):
    got = {r["customer_id"]: r for r in shop["stg_customers"].collect()}
    assert got["C1"]["full_name"] == "Ada Stone" and got["C1"]["email"] == "ada@example.com"
    assert got["C2"]["full_name"] == "Ruiz" and got["C2"]["created_at"] == ts(fx.AS_OF)
    assert got["C3"]["full_name"] == "Li   Wu"
    assert got["C4"]["full_name"] is None


def test_staging_orders_keep_latest_version(shop):
    got = {r["order_id"]: r for r in shop["stg_orders"].collect()}
    assert len(got) == 7
    assert got["ORD-5"]["quantity"] == 4 and got["ORD-5"]["order_total"] == Decimal("40.04")
    assert got["ORD-6"]["quantity"] is None
    assert got["ORD-6"]["order_created_at"] == ts("2025-05-10 00:00:00")


def test_facts_have_one_row_per_order(shop):
    assert shop["items"].count() == 7 and shop["orders"].count() == 7
    assert {r["items_count"] for r in shop["orders"].collect()} == {1}
    keys = {r["order_item_id"] for r in shop["items"].collect()}
    assert "ORD-5::P2" in keys


def test_dim_date_spans_4016_days(spark):
    cal = marts.dim_date(spark, fx.AS_OF)
    days = cal.collect()
    assert len(days) == 4016
    assert min(r["date"] for r in days) == dt.date(2015, 6, 4)
    last = max(days, key=lambda r: r["date"])
    assert last["date"] == dt.date(2026, 6, 1)
    june_first = [r for r in days if r["date"] == dt.date(2025, 6, 1)][0]
    assert june_first["day_of_week"] == 1 and june_first["year_month"] == "2025-06"


def test_daily_revenue(shop):
    got = rows(kpis.daily_revenue_by_date(shop["orders"]), "order_date", "orders", "revenue", "aov")
    assert got == sorted([
        (dt.date(2025, 3, 3), 2, Decimal("20.01"), Decimal("10.01")),
        (dt.date(2025, 4, 2), 2, Decimal("81.00"), Decimal("40.50")),
        (dt.date(2025, 5, 2), 1, Decimal("40.04"), Decimal("40.04")),
        (dt.date(2025, 5, 10), 1, Decimal("51.00"), Decimal("51.00")),
        (dt.date(2025, 6, 5), 1, Decimal("50.00"), Decimal("50.00")),
    ], key=repr)


def test_monthly_revenue_by_category(shop):
    got = rows(kpis.monthly_revenue_by_category(shop["items"], shop["products"]),
               "year_month", "category", "orders", "revenue")
    assert got == sorted([
        ("2025-06", "Apparel", 1, Decimal("50.00")),
        ("2025-05", "Electronics", 1, Decimal("40.04")),
        ("2025-05", "Home Goods", 1, None),
        ("2025-04", "Apparel", 1, Decimal("30.00")),
        ("2025-04", "Home Goods", 1, Decimal("51.00")),
        ("2025-03", "Apparel", 1, Decimal("10.00")),
        ("2025-03", "Electronics", 1, Decimal("10.01")),
    ], key=repr)


def test_customer_ltv_30d(shop):
    got = rows(kpis.customer_ltv_30d(shop["orders"]), "customer_id", "first_order_at", "revenue_30d")
    assert got == sorted([
        ("C1", ts("2025-03-03 12:00:00"), Decimal("61.00")),
        ("C2", ts("2025-03-03 11:59:59"), Decimal("10.01")),
        ("C3", ts("2025-05-10 00:00:00"), Decimal("101.00")),
    ], key=repr)


def test_top_products_90d(shop):
    got = [tuple(r) for r in kpis.top_products_90d(shop["items"], shop["products"], fx.AS_OF).collect()]
    assert got == [("P1", "Shirt", Decimal("90.00"), 9), ("P3", "Lamp", Decimal("51.00"), 2),
                   ("P2", "Cable", Decimal("40.04"), 4)]


# Dirty cases -----------------------------------------------------------------------------

def _orders_with(extra=(), replace=None):
    orders = [o for o in fx.ORDERS if replace is None or o[0] != replace[0]]
    if replace is not None:
        orders.append(replace)
    return orders + list(extra)


def test_whitespace_email_becomes_null(spark):
    customers = fx.CUSTOMERS + [("C9", "Zed", "Ko", " \t　 ", None)]
    c, _, _ = fx.frames(spark, customers=customers)
    got = {r["customer_id"]: r["email"] for r in staging.stg_customers(c, fx.AS_OF).collect()}
    assert got["C9"] is None


def test_null_order_ids_collapse_to_one(spark):
    extra = [(None, "C1", "P1", "1", "10.00", "10.00", "SHIPPED", "2025-05-01 00:00:00", None),
             (None, "C2", "P2", "1", "10.01", "10.01", "SHIPPED", "2025-05-02 00:00:00", None)]
    _, _, feed = fx.frames(spark, orders=_orders_with(extra))
    got = staging.stg_orders(feed).where("order_id IS NULL").collect()
    assert len(got) == 1 and got[0]["customer_id"] == "C2"


def test_tie_on_time_keeps_smaller_product(spark):
    extra = [("ORD-1", "C1", "P2", "1", "10.01", "10.01", "SHIPPED", "2025-03-03 12:00:00", None)]
    _, _, feed = fx.frames(spark, orders=_orders_with(extra))
    got = staging.stg_orders(feed).where("order_id = 'ORD-1'").collect()
    assert [r["product_id"] for r in got] == ["P1"]


def test_malformed_time_gives_null_without_fallback(spark):
    bad = ("ORD-4", "C1", "P1", "3", "10.00", "30.00", "PROCESSING", "junk", "2025-04-02 12:00:00")
    _, _, feed = fx.frames(spark, orders=_orders_with(replace=bad))
    got = staging.stg_orders(feed).where("order_id = 'ORD-4'").collect()
    assert got[0]["order_created_at"] is None


def test_version_without_times_beats_malformed_one(spark):
    extra = [("ORD-8", "C4", "P1", "1", "10.00", "10.00", "SHIPPED", "not-a-date", None),
             ("ORD-8", "C4", "P1", "2", "10.00", "20.00", "SHIPPED", None, None)]
    _, _, feed = fx.frames(spark, orders=_orders_with(extra))
    stg = staging.stg_orders(feed)
    got = stg.where("order_id = 'ORD-8'").collect()
    assert got[0]["quantity"] == 2 and got[0]["order_created_at"] is None
    ltv = {r["customer_id"]: r for r in kpis.customer_ltv_30d(marts.fact_orders(stg)).collect()}
    assert ltv["C4"]["first_order_at"] is None and ltv["C4"]["revenue_30d"] == Decimal("0.00")


def test_null_customer_gets_zero_lifetime_value(spark):
    extra = [("ORD-9", None, "P1", "1", "10.00", "10.00", "SHIPPED", "2025-05-05 00:00:00", None)]
    _, _, feed = fx.frames(spark, orders=_orders_with(extra))
    ltv = kpis.customer_ltv_30d(marts.fact_orders(staging.stg_orders(feed)))
    got = ltv.where("customer_id IS NULL").collect()
    assert len(got) == 1 and got[0]["revenue_30d"] == Decimal("0.00")


def test_bad_price_on_surviving_order_fails_the_job(spark):
    bad = ("ORD-7", "C3", "P1", "5", "abc", "50.00", "PROCESSING", "2025-0605", None)
    _, _, feed = fx.frames(spark, orders=_orders_with(replace=bad))
    with pytest.raises(Exception, match="not decimal text"):
        staging.stg_orders(feed).collect()


def test_unknown_product_counts_in_months_not_in_top(spark):
    extra = [("ORD-10", "C1", "P404", "1", "5.00", "5.00", "SHIPPED", "2025-05-20 00:00:00", None)]
    c, p, feed = fx.frames(spark, orders=_orders_with(extra))
    stg = staging.stg_orders(feed)
    items, orders = marts.fact_order_items(stg), marts.fact_orders(stg)
    products = marts.dim_products(staging.stg_products(p, fx.AS_OF))
    monthly = kpis.monthly_revenue_by_category(items, products)
    assert monthly.where("category IS NULL").count() == 1
    top = kpis.top_products_90d(items, products, fx.AS_OF)
    assert top.where("product_id = 'P404'").count() == 0


def test_ties_at_rank_fifty_go_to_lower_ids(spark):
    products = [(f"Q{i:03d}", f"Item {i}", "Apparel", Decimal("1.00"), None) for i in range(60)]
    orders = [(f"O{i}", "C1", f"Q{i:03d}", "1", "1.00", "1.00", "SHIPPED", "2025-05-20 00:00:00", None)
              for i in range(60)]
    c, p, feed = fx.frames(spark, products=products, orders=orders)
    stg = staging.stg_orders(feed)
    top = kpis.top_products_90d(marts.fact_order_items(stg),
                                marts.dim_products(staging.stg_products(p, fx.AS_OF)), fx.AS_OF)
    ids = [r["product_id"] for r in top.collect()]
    assert ids == [f"Q{i:03d}" for i in range(50)]


def test_empty_orders_give_empty_facts_and_kpis(spark):
    c, p, feed = fx.frames(spark, orders=[])
    stg = staging.stg_orders(feed)
    orders = marts.fact_orders(stg)
    assert orders.count() == 0
    assert kpis.daily_revenue_by_date(orders).count() == 0
    assert kpis.customer_ltv_30d(orders).count() == 0


def test_repeated_product_row_doubles_item_revenue(spark):
    products = fx.PRODUCTS + [fx.PRODUCTS[0]]
    c, p, feed = fx.frames(spark, products=products)
    stg = staging.stg_orders(feed)
    items, orders = marts.fact_order_items(stg), marts.fact_orders(stg)
    dim = marts.dim_products(staging.stg_products(p, fx.AS_OF))
    top = {r["product_id"]: r for r in kpis.top_products_90d(items, dim, fx.AS_OF).collect()}
    assert top["P1"]["revenue_90d"] == Decimal("180.00")
    monthly = {(r["year_month"], r["category"]): r for r in
               kpis.monthly_revenue_by_category(items, dim).collect()}
    assert monthly[("2025-06", "Apparel")]["revenue"] == Decimal("100.00")
    assert monthly[("2025-06", "Apparel")]["orders"] == 1


def test_money_and_time_normalisation(spark):
    from basketflow.sources.landing import normalize_money, normalize_timestamps

    df = spark.createDataFrame([(1.005, 2.675, "2025-03-04T12:00:00+02:00")], "a double, b double, t string")
    row = normalize_timestamps(normalize_money(df, ["a", "b"]), ["t"]).collect()[0]
    assert row["a"] == Decimal("1.01") and row["b"] == Decimal("2.68")
    assert row["t"] == dt.datetime(2025, 3, 4, 10, 0, 0)
    bad = spark.createDataFrame([("04/03/2025 10:15",)], "t string")
    with pytest.raises(Exception, match="malformed t"):
        normalize_timestamps(bad, ["t"]).collect()


def test_presentation_orders(spark, shop):
    daily = [r["order_date"] for r in kpis.sort_daily(kpis.daily_revenue_by_date(shop["orders"])).collect()]
    assert daily == sorted(daily)
    monthly = kpis.sort_monthly_by_category(
        kpis.monthly_revenue_by_category(shop["items"], shop["products"])).collect()
    keys = [(r["year_month"], r["orders"]) for r in monthly]
    assert keys == sorted(keys, reverse=True)


def test_version_stats_tell_null_positions_apart(spark):
    from basketflow.operators.audits import order_version_stats

    # Two versions at the same time whose only difference is which column holds the NULL.
    rows = [("ORD-1", None, "P1", "1", "1.00", "1.00", "SHIPPED", "2025-01-01 00:00:00", None),
            ("ORD-1", "P1", None, "1", "1.00", "1.00", "SHIPPED", "2025-01-01 00:00:00", None),
            ("ORD-2", "C1", "P1", "1", "1.00", "1.00", "SHIPPED", "2025-01-01 00:00:00", None),
            ("ORD-2", "C1", "P1", "1", "1.00", "1.00", "SHIPPED", "2025-01-01 00:00:00", None)]
    _, _, feed = fx.frames(spark, orders=rows)
    got = {r["order_id"]: r for r in order_version_stats(feed).collect()}
    assert got["ORD-1"]["top_tied"] is True and got["ORD-2"]["top_tied"] is False
    assert got["ORD-1"]["versions"] == 2 and got["ORD-1"]["distinct_times"] == 1
