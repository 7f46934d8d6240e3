"""Status periods, the metrics cube, contract ingestion and status KPIs, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from functools import reduce
from itertools import product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow import jobs
from basketflow.operators import kpis, marts, staging
from basketflow.operators.history import order_status_history
from basketflow.plans.publication import build_kpis_for_statuses
from basketflow.schemas import ORDER_FEED, PRODUCT_CATALOG
from basketflow.session import FIRST_PARTS, READ_SIZE, SPARKS_READ_SIZE
from basketflow.sources.order_contract import checked_rows, orders_from_valid_rows
from tests import fixtures as fx

LANDED = dt.datetime(2025, 6, 1)


def feed(spark, rows):
    return spark.createDataFrame([(*r, LANDED, 1) for r in rows], ORDER_FEED)


def version(order, status, time, created=None, quantity="1"):
    return (order, "C1", "P1", quantity, "2.00", "2.00", status, time, created)


def test_status_periods(spark):
    rows = [
        version("A", "PROCESSING", "2025-01-01 00:00:00"), version("A", "PROCESSING", "2025-01-01 06:00:00"),
        version("A", "SHIPPED", "2025-01-01 12:30:00"), version("A", "SHIPPED", "2025-01-03"),
        version("A", "PROCESSING", "2025-01-04 00:00:00"), version("A", None, "2025-01-05 00:00:00"),
        version("A", None, "2025-01-06 00:00:00"), version("A", "shipped", "2025-01-07 00:00:00"),
        # At one time the smaller quantity text is preferred, whatever the status.
        version("B", "DELIVERED", "2025-02-01", quantity="1"), version("B", "CANCELLED", "2025-02-01", quantity="2"),
        version("C", "SHIPPED", None, "2025-03-01T00:00:00Z"), version("C", "DELIVERED", "soon", "2025-03-02"),
        version("C", "DELIVERED", None, None), version(None, "SHIPPED", "2025-01-01"),
    ]
    at = dt.datetime
    expected = [
        ("A", "PROCESSING", at(2025, 1, 1), at(2025, 1, 1, 12, 30), 12.5),
        ("A", "SHIPPED", at(2025, 1, 1, 12, 30), at(2025, 1, 4), 59.5),
        ("A", "PROCESSING", at(2025, 1, 4), at(2025, 1, 5), 24.0),
        ("A", None, at(2025, 1, 5), at(2025, 1, 7), 48.0),
        ("A", "shipped", at(2025, 1, 7), None, None),
        ("B", "DELIVERED", at(2025, 2, 1), None, None),
        ("C", "SHIPPED", at(2025, 3, 1), None, None),
    ]
    found = order_status_history(feed(spark, rows + rows[::-1]).repartition(4))
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[2])) == expected


@pytest.fixture()
def shop(spark):
    products = [("P1", "Shirt", "Apparel", Decimal("2.00"), None), ("P1", "Shirt again", "Apparel", Decimal("2.00"), None),
                ("P1", "Shirt as gift", "Gifts", Decimal("2.00"), None), ("P2", "Lamp", None, Decimal("5.00"), None)]
    orders = [
        ("O1", "C1", "P1", "3", "2.00", "6.00", "SHIPPED", "2025-01-01", None),
        ("O2", "C1", "P2", "1", "5.00", "5.00", "SHIPPED", "2025-01-02", None),
        ("O3", None, "P9", "two", "1.00", "1.00", None, "2025-02-01", None),
        (None, "C2", "P2", "2", "5.00", "10.00", "SHIPPED", "2025-02-01", None),
    ]
    return (staging.stg_orders(feed(spark, orders)),
            marts.dim_products(staging.stg_products(spark.createDataFrame(products, PRODUCT_CATALOG), fx.AS_OF)))


def test_cube_tells_null_groups_from_subtotals(shop):
    found = {tuple(r)[:6]: tuple(r)[6:] for r in kpis.kpi_metrics_cube(*shop).collect()}
    money = Decimal
    expected = {
        # O1 is listed twice as apparel and once as a gift, so its units count three times, but it is one order.
        (False, False, False, None, None, None): (3, 2, 12, money("33.00")),
        (False, True, False, None, "Apparel", None): (1, 1, 6, money("12.00")),
        (False, True, False, None, "Gifts", None): (1, 1, 3, money("6.00")),
        (False, True, False, None, None, None): (2, 2, 3, money("15.00")),
        (False, False, True, None, None, "SHIPPED"): (2, 1, 10, money("23.00")),
        (False, False, True, None, None, None): (1, 1, 2, money("10.00")),
        (True, False, False, "2025-01", None, None): (2, 1, 10, money("23.00")),
        (True, False, False, "2025-02", None, None): (1, 0, None, None),
        (True, False, False, None, None, None): (0, 1, 2, money("10.00")),
        (True, True, True, "2025-02", None, None): (1, 0, None, None),
        (True, True, True, None, None, None): (0, 1, 2, money("10.00")),
        (True, True, True, "2025-01", None, "SHIPPED"): (1, 1, 1, money("5.00")),
    }
    assert {key: found.get(key) for key in expected} == expected
    assert len({key[:3] for key in found}) == 8
    assert kpis.kpi_metrics_cube(shop[0].where("false"), shop[1]).collect() == []


def test_cube_counts_customers_without_holding_all_of_them(shop):
    """One customer of every kind of repeat, made up for the test, so that each subtotal counts another number."""
    orders, products = shop
    row = orders.where("order_id = 'O1'")
    more = [row.withColumns({"order_id": F.lit(f"M{n}"), "customer_id": F.lit(customer), "product_id": F.lit(item), "order_status": F.lit(status),
                             "order_created_at": F.lit(time).cast("timestamp")})
            for n, (customer, item, status, time) in enumerate([
                ("C1", "P1", "SHIPPED", "2025-02-01"), ("C1", "P2", None, "2025-02-01"), ("C3", "P1", "LOST", None), ("C3", "P9", "LOST", "2025-01-05"),
                ("C3", "P1", "SHIPPED", "2025-01-05"), (None, "P1", "LOST", "2025-01-05"), ("", "P2", "LOST", "2025-01-05")])]
    orders = reduce(DataFrame.unionByName, more, orders)
    cube = kpis.kpi_metrics_cube(orders, products)
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert "distinct" not in plan and plan.count("RepartitionByExpression") == 1

    category = {"P1": ["Apparel", "Gifts"], "P2": [None]}
    seen = defaultdict(set)
    for r in orders.collect():
        month = r.order_created_at and r.order_id and r.order_created_at.strftime("%Y-%m")
        for listed in category.get(r.product_id, [None]):
            for flags in product((True, False), repeat=3):
                key = (month, listed, r.order_id and r.order_status)
                seen[(*flags, *(k if flag else None for k, flag in zip(key, flags)))] |= {r.customer_id} - {None}
    assert {tuple(r)[:6]: r.customers for r in cube.collect()} == {key: len(customers) for key, customers in seen.items()}


def test_cube_by_month_and_category_is_the_monthly_kpi(shop):
    cube = kpis.kpi_metrics_cube(*shop).where("by_month AND by_category AND NOT by_status")
    monthly = kpis.monthly_revenue_by_category(marts.fact_order_items(shop[0]), shop[1])
    assert sorted(map(tuple, cube.select(*monthly.columns).collect()), key=str) == sorted(map(tuple, monthly.collect()), key=str)


def test_invalid_rows_give_way_to_the_latest_valid_version(spark):
    good = ("O1", "C1", "P1", "1", "2.00", "2.00", "SHIPPED", "2025-01-01", None)
    broken = {
        "null_order_id": (None, *good[1:]), "null_customer_id": ("O1", None, *good[2:]), "null_product_id": ("O1", "C1", None, *good[3:]),
        "null_quantity": (*good[:3], None, *good[4:]), "bad_quantity": (*good[:3], "two", *good[4:]),
        "bad_unit_price": (*good[:4], "1e3", *good[5:]), "bad_order_total": (*good[:5], "99999999999999999.00", *good[6:]),
        "unknown_time": (*good[:7], "later", "2025-01-09"),
    }
    newer = {name: (*row[:7], "2025-05-05" if row[7] != "later" else "later", row[8]) for name, row in broken.items()}
    only_bad = ("O2", "C1", "P1", "1", "2,00", "2.00", "SHIPPED", "2025-01-01", None)
    checked = checked_rows(feed(spark, [good, *newer.values(), newer["bad_quantity"], only_bad]))
    assert sorted(r.broken_rule for r in checked.where("broken_rule IS NOT NULL").collect()) == sorted([*broken, "bad_quantity", "bad_unit_price"])
    assert [tuple(r) for r in orders_from_valid_rows(checked).collect()] == [
        ("O1", "C1", "P1", 1, Decimal("2.00"), Decimal("2.00"), "SHIPPED", dt.datetime(2025, 1, 1), 8)]


def test_kpis_of_delivered_orders(spark, tmp_path):
    _, products, rows = fx.frames(spark)
    # ORD-5 was PROCESSING before it was DELIVERED, so it isn't among the orders in progress.
    dim = marts.dim_products(staging.stg_products(products, fx.AS_OF))
    found = build_kpis_for_statuses(spark, staging.stg_orders(rows), dim, str(tmp_path), fx.AS_OF, ["DELIVERED", "DELIVERED"])
    assert {r.relation: (r.row_count, str(r.revenue)) for r in found.collect()} == {
        "fact_order_items": (2, "50.05"), "fact_orders": (2, "50.05"), "daily_revenue_by_date": (2, "50.05"),
        "monthly_revenue_by_category": (2, "50.05"), "customer_ltv_30d": (1, "10.01"), "top_products_90d": (1, "40.04")}
    none = build_kpis_for_statuses(spark, staging.stg_orders(rows), dim, str(tmp_path), fx.AS_OF, ["delivered"])
    assert {(r.row_count, r.revenue) for r in none.collect()} == {(0, None)}


@pytest.mark.parametrize("job", [jobs.kpi_metrics_cube, jobs.revenue_restatements])
def test_order_reports_read_the_feed_in_small_parts(spark, tmp_path, job):
    spark.createDataFrame([], ORDER_FEED).write.parquet(f"{tmp_path}/order_feed.parquet")
    spark.createDataFrame([], PRODUCT_CATALOG).write.parquet(f"{tmp_path}/product_catalog.parquet")
    before = spark.conf.get(READ_SIZE)
    try:
        for own, expected in ((SPARKS_READ_SIZE, "32m"), ("1m", "1m")):
            spark.conf.set(READ_SIZE, own)
            job(spark, str(tmp_path))
            assert spark.conf.get(READ_SIZE) == expected
    finally:
        spark.conf.set(READ_SIZE, before)


def test_shuffles_begin_with_more_parts_for_a_larger_feed(spark, tmp_path):
    rows = [(f"O{i}", "C1", "P1", "1", "1.00", "1.00", "SHIPPED", "2025-01-05", None, fx.LANDED, 1) for i in range(200)]
    spark.createDataFrame(rows, ORDER_FEED).repartition(20).write.parquet(f"{tmp_path}/order_feed.parquet")
    before = spark.conf.get(READ_SIZE)
    try:
        for own, expected in ((None, 80), ("300", 300)):
            spark.conf.unset(FIRST_PARTS)
            if own:
                spark.conf.set(FIRST_PARTS, own)
            spark.conf.set(READ_SIZE, "4k")
            assert [r.orders for r in jobs.revenue_restatements(spark, str(tmp_path)).collect()] == [200]
            assert int(spark.conf.get(FIRST_PARTS)) == expected
    finally:
        spark.conf.set(READ_SIZE, before)
        spark.conf.unset(FIRST_PARTS)
