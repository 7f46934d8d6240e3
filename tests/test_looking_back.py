"""Restated revenue, prices in force and buyers with several accounts, against plain versions and rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from basketflow import jobs
from basketflow.operators import buyers, kpis, marts, restatements, staging
from basketflow.schemas import CUSTOMER_RECORDS, ORDER_FEED, PRODUCT_CATALOG
from basketflow.sources.landing import read_landing
from basketflow.sources.tables import StoredTables
from tests import fixtures as fx
from tests.conftest import data_dir


def rows(df):
    return sorted((tuple(str(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()), key=str)


def test_orders_restate_earlier_months(spark):
    def row(order, total, time, landed):
        return (order, "C1", "P1", "1", total, total, "SHIPPED", time, None, fx.ts(landed), 1)

    feed = spark.createDataFrame([
        row("O1", "10.00", "2025-01-05", "2025-01-05"), row("O2", "5.00", "2025-01-31", "2025-02-01"),
        row("O1", "7.00", "2025-01-06", "2025-02-02"), row("O1", "7.00", "2025-01-06", "2025-02-02"),
        row("O1", "7.00", "2025-04-01", "2025-04-03"), row("O2", None, "2025-02-01", "2025-04-03"), row("O3", "1.00", "2025-04-03", "2025-04-03"),
    ], ORDER_FEED)
    assert rows(restatements.revenue_restatements(feed)) == sorted([
        ("2025-01", "2025-01", 1, "10.00", None), ("2025-02", "2025-01", 2, "12.00", "2.00"),
        ("2025-04", "2025-04", 2, "8.00", None), ("2025-04", "2025-02", 1, None, None)], key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_close_is_the_monthly_revenue_known_then(spark, folder):
    feed = read_landing(spark, data_dir(folder), "order_feed")
    found = restatements.revenue_restatements(feed).cache()
    for close, following in (("2024-03", "2024-04-01"), ("2025-07", "2025-08-01"), (found.agg({"closed_month": "max"}).first()[0], "2100-01-01")):
        known = marts.fact_orders(staging.stg_orders(feed.where(f"landed_at < '{following}'")))
        assert rows(found.where(f"closed_month = '{close}'").select("year_month", "orders", "revenue")) == \
            rows(kpis.monthly_revenue(known).select("year_month", "orders", "revenue"))


def test_price_in_force(spark):
    def listed(price, time, product="P1"):
        return (product, "Shirt", "Apparel", price if price is None else Decimal(price), time and fx.ts(time))

    products = spark.createDataFrame([
        listed("10.00", "2024-11-10"), listed("12.00", "2025-01-20 12:00:00"), listed("11.00", "2025-01-20 12:00:00"), listed(None, "2025-01-20 12:00:00"),
        listed("11.00", "2025-01-20 12:00:00"), listed(None, "2025-03-01"), listed("1.00", None, "P2")], PRODUCT_CATALOG)
    orders = {"A": ("P1", "2024-11-09"), "B": ("P1", "2025-01-20 11:59:59"), "C": ("P1", "2025-01-20 12:00:00"), "D": ("P1", "2025-02-28"),
              "E": ("P1", "2025-05-05"), "F": ("P2", "2025-05-31"), "G": ("P2", "2025-06-02"), "H": ("P9", "2025-01-01"), "I": ("P1", None), "J": (None, "2025-01-01")}
    feed = spark.createDataFrame([(o, "C1", p, "2", "10.50", "21.00", "SHIPPED", t, None, fx.LANDED, 1) for o, (p, t) in orders.items()], ORDER_FEED)
    audit = restatements.order_price_audit(staging.stg_orders(feed), marts.dim_products(staging.stg_products(products, fx.AS_OF)))
    assert {r.order_id: (r.list_price and str(r.list_price), r.revenue_gap and str(r.revenue_gap)) for r in audit.collect()} == {
        "A": (None, None), "B": ("10.00", "1.00"), "C": ("11.00", "-1.00"), "D": ("11.00", "-1.00"), "E": (None, None), "F": (None, None),
        "G": ("1.00", "19.00"), "H": (None, None), "I": (None, None), "J": (None, None)}
    assert {r.order_id for r in audit.where("listed_at IS NOT NULL").collect()} == {"B", "C", "D", "E", "G"}


def test_accounts_that_share_addresses_are_one_buyer(spark, tmp_path):
    """Names and addresses are made up for the test."""
    people = [("C5", "x@a.example"), ("C4", " X@A.example "), ("C4", "y@a.example"), ("C3", "y@a.example"), ("C2", None), ("C1", None), ("C3", None),
              *[(f"K{i}", f"k{i // 2}@a.example") for i in range(41)], *[(f"K{i}", f"k{(i + 1) // 2}@a.example") for i in range(41)]]
    customers = staging.stg_customers(spark.createDataFrame([(c, "n", "n", e, None) for c, e in people], CUSTOMER_RECORDS), fx.AS_OF)
    orders = [("1", "C5", "10.00", "2025-01-01"), ("2", "C3", "5.00", "2025-01-30"), ("3", "C4", "1.00", "2025-01-31"), ("4", "C9", "2.00", "2025-01-01"),
              ("5", None, "2.00", "2025-01-01"), ("6", "C1", "3.00", None)]
    facts = marts.fact_orders(staging.stg_orders(spark.createDataFrame(
        [(o, c, "P1", "1", t, t, "SHIPPED", at, None, fx.LANDED, 1) for o, c, t, at in orders], ORDER_FEED)))
    tables = StoredTables(spark, str(tmp_path))
    found = buyers.account_buyers(customers, facts, lambda df: tables.scan([tables.write("links", df)])).cache()
    assert {r.customer_id: r.buyer_id for r in found.collect()} == {
        "C5": "C3", "C4": "C3", "C3": "C3", "C2": "C2", "C1": "C1", "C9": "C9", **{f"K{i}": "K0" for i in range(41)}}
    assert rows(buyers.unified_customer_ltv(found, facts)) == [
        ("C1", 1, 1, None, "0.00"), ("C3", 3, 3, dt.datetime(2025, 1, 1), "15.00"), ("C9", 1, 1, dt.datetime(2025, 1, 1), "2.00")]


def test_buyers_without_shared_addresses_are_the_customers(spark):
    src = data_dir("odd")
    found = {r.buyer_id: r for r in jobs.unified_customer_ltv(spark, src).collect()}
    single = {i: (r.first_order_at, r.revenue_30d) for i, r in found.items() if r.accounts == 1}
    plain = {r.customer_id: (r.first_order_at, r.revenue_30d) for r in jobs.customer_ltv_30d(spark, src).collect()}
    assert single and all(plain[i] == value for i, value in single.items())
    assert sum(r.orders for r in found.values()) == jobs.fact_orders(spark, src).where("customer_id IS NOT NULL").count()
