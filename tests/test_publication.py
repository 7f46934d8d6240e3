"""Publishing all tables or none, clean refreshes, and KPI tables kept current, on shops made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from basketflow.operators import marts, staging
from basketflow.plans import kpi_refresh, layers
from basketflow.plans.publication import clean_refresh, publish_checked_layers
from basketflow.schemas import ORDER_FEED
from basketflow.sources.landing import read_landing
from basketflow.sources.tables import StoredTables
from tests import fixtures as fx
from tests.conftest import data_dir


def landing(spark, **kw):
    return layers.Landing(*fx.frames(spark, **kw))


def test_readers_keep_the_last_good_tables(spark, tmp_path):
    target = str(tmp_path / "shop")
    tables = StoredTables(spark, target)
    good = publish_checked_layers(spark, landing(spark), target, fx.AS_OF).collect()
    assert len(good) == 25 and all(r.passed and r.published for r in good)
    assert tables.read("fact_orders").count() == 7 and tables.read("stg_products").count() == 3

    orders = [*fx.ORDERS, ("ORD-8", "C404", "P404", "1", "1.00", "1.00", "shipped", "2025-05-01", None)]
    bad = publish_checked_layers(spark, landing(spark, orders=orders), target, fx.AS_OF).collect()
    assert {(r.column_name, r.check_name, r.failures) for r in bad if not r.passed} == {
        ("customer_id", "relationships", 1), ("product_id", "relationships", 1), ("order_status", "accepted_values", 1)}
    assert not any(r.published for r in bad)
    assert tables.read("fact_orders").count() == 7 and tables.unused_folders() == []
    runs = {r.status: r.failed_checks for r in tables.read(layers.RUNS).collect()}
    assert runs["passed"] == [] and "stg_orders.order_status accepted_values" in runs["failed"] and len(runs["failed"]) == 3


def test_clean_refresh_gives_every_row_its_first_reason(spark, tmp_path):
    customers = [*fx.CUSTOMERS, ("C1", "Ada", "Stone", "new@example.com", fx.ts("2025-01-01")), ("C9", "No", "Mail", " ", None)]
    products = [*fx.PRODUCTS, ("P1", "Shirt", "Apparel", Decimal("1.00"), fx.ts("2023-01-01")), ("P5", "Gift", None, Decimal("-1.00"), None),
                ("P6", "Box", None, Decimal("1.00"), None), ("P7", "Free", "Apparel", None, None)]
    orders = [*fx.ORDERS, ("X1", "C9", "P1", "1", "1.00", "1.00", "SHIPPED", "2025-05-01", None),
              ("X2", "C1", "P6", "1", "1.00", "1.00", "LOST", "2025-05-01", None), ("X3", "C1", "P1", "1", "1.00", "1.00", "LOST", "2025-05-01", None),
              ("X4", "C1", "P1", "1", "1.00", "1.00", None, "2025-05-01", None), ("X5", None, "P1", "-1", "1.00", "1.00", "LOST", None, None)]
    target = str(tmp_path / "shop")
    found = {(r.relation, r.reason): r.row_count for r in clean_refresh(
        spark, landing(spark, customers=customers, products=products, orders=orders), target, fx.AS_OF).collect()}
    assert found == {
        ("stg_customers", "kept"): 4, ("stg_customers", "repeated_key"): 1, ("stg_customers", "null_email"): 1,
        ("stg_products", "kept"): 3, ("stg_products", "repeated_key"): 1, ("stg_products", "negative_price"): 1,
        ("stg_products", "null_category"): 1, ("stg_products", "null_price"): 1,
        ("stg_orders", "kept"): 7, ("stg_orders", "bad_quantity"): 1, ("stg_orders", "unknown_customer"): 1,
        ("stg_orders", "unknown_product"): 1, ("stg_orders", "unexpected_status"): 1, ("stg_orders", "null_customer_id"): 1}
    tables = StoredTables(spark, target)
    assert {r.email for r in tables.read("dim_customers").where("customer_id = 'C1'").collect()} == {"new@example.com"}
    assert {r.order_id for r in tables.read("fact_orders").collect()} == {"ORD-1", "ORD-2", "ORD-3", "ORD-4", "ORD-5", "ORD-7", "X4"}
    assert tables.read("stg_orders_quarantine").count() == 5 and tables.read("top_products_90d").count() == 3
    assert [r.status for r in tables.read(layers.RUNS).collect()] == ["passed"] * 3


def test_clean_refresh_stores_checked_orders_once(spark, tmp_path, monkeypatch):
    names, write = [], StoredTables.write
    monkeypatch.setattr(StoredTables, "write", lambda self, name, df: names.append(name) or write(self, name, df))
    clean_refresh(spark, landing(spark), str(tmp_path / "shop"), fx.AS_OF)
    assert names.count("stg_orders_checked") == 1


def test_clean_refresh_looks_up_customers_and_products_in_one_pass(spark, tmp_path, monkeypatch):
    """The made-up order X1 has a product id as its customer and X2 a customer id as its product."""
    names, write = [], StoredTables.write
    monkeypatch.setattr(StoredTables, "write", lambda self, name, df: names.append(name) or write(self, name, df))
    orders = [(order, customer, item, "1", "1.00", "1.00", "SHIPPED", "2025-05-01", None) for order, customer, item in (("X1", "P1", "P1"), ("X2", "C1", "C1"))]
    found = clean_refresh(spark, landing(spark, orders=orders), str(tmp_path / "shop"), fx.AS_OF).where("relation = 'stg_orders'")
    assert {(r.reason, r.row_count) for r in found.collect()} == {("unknown_customer", 1), ("unknown_product", 1)}
    assert [name for name in names if name.startswith("unknown")] == ["unknown_ids"]


def test_only_replaced_orders_are_added_up(spark):
    columns = "order_id string, customer_id string, product_id string, quantity long, unit_price decimal(18,2), order_total decimal(18,2), order_status string, order_created_at timestamp, _sign int"
    changes = spark.createDataFrame([(i, "C1", "P1", 1, None, None, status, None, sign) for i, status, sign in (
        ("A", "PAID", 1), ("A", "PAID", -1), ("A", "LOST", 1), ("B", "PAID", 1), (None, "PAID", 1))], columns)
    orders = kpi_refresh._orders(changes)
    assert "Union" in orders._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(((r.order_id, r.order_status) for r in orders.collect()), key=str) == [("A", "LOST"), ("B", "PAID"), (None, "PAID")]


def test_orders_that_count_again_are_stored_once_for_all_kpis(spark, tmp_path, monkeypatch):
    """Orders made up for the test: an amended one, ones without an id or a customer, and a repeated row."""
    def feed(*rows):
        return spark.createDataFrame([(order, customer, "P1", "1", "2.00", "2.00", status, time, None, None, batch)
                                      for order, customer, status, time, batch in rows], ORDER_FEED)

    old = [("A", "C1", "PAID", "2025-01-01", 1), ("A", "C1", "PAID", "2025-01-01", 1), ("B", "C2", "PAID", "2025-02-01", 1), (None, None, "PAID", None, 1)]
    new = [("A", "C1", "LOST", "2025-03-01", 2), ("C", None, "PAID", None, 2), (None, "C2", "PAID", "2025-02-01", 2)]
    products = marts.dim_products(staging.stg_products(fx.frames(spark)[1], fx.AS_OF))
    names, write = [], StoredTables.write
    monkeypatch.setattr(StoredTables, "write", lambda self, name, df: names.append(name) or write(self, name, df))

    kpi_refresh.refresh_kpis(spark, feed(*old), products, str(tmp_path / "steps"), fx.AS_OF)
    assert "orders_again" not in names
    steps = kpi_refresh.refresh_kpis(spark, feed(*old, *new), products, str(tmp_path / "steps"), fx.AS_OF).tables
    assert names.count("orders_again") == 1
    assert not list((tmp_path / "steps" / "orders_again").glob("*"))
    kpi_refresh.refresh_kpis(spark, feed(*old, *new), products, str(tmp_path / "steps"), fx.AS_OF)
    assert len(list((tmp_path / "steps" / "feed_rows").glob("[!.]*"))) == 2
    whole = kpi_refresh.refresh_kpis(spark, feed(*old, *new), products, str(tmp_path / "whole"), fx.AS_OF).tables
    for name in kpi_refresh.KPI_KEYS:
        assert sorted(map(tuple, steps.read(name).collect()), key=str) == sorted(map(tuple, whole.read(name).collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_kpis_equal_a_full_build(spark, tmp_path, folder):
    feed = read_landing(spark, data_dir(folder), "order_feed")
    products = marts.dim_products(staging.stg_products(read_landing(spark, data_dir(folder), "product_catalog")))

    def full(rows):
        orders = staging.stg_orders(rows)
        facts = {"fact_order_items": marts.fact_order_items(orders), "fact_orders": marts.fact_orders(orders), "dim_products": products}
        return {name: sorted(map(tuple, df.collect()), key=str) for name, df in layers.kpi_relations(facts, None).items()}

    def stored(tables):
        return {name: sorted(map(tuple, tables.read(name).collect()), key=str) for name in kpi_refresh.KPI_KEYS}

    states, frames = [], []
    for last in (-1, 9_000, 16_800, 10**9):
        rows = feed.where(feed.batch_id <= last)
        tables = kpi_refresh.refresh_kpis(spark, rows, products, str(tmp_path), None).tables
        states.append(stored(tables))
        frames.append({name: tables.read(name) for name in kpi_refresh.KPI_KEYS})
        assert states[-1] == full(rows)
    files = tables.folders("daily_revenue_by_date")
    assert kpi_refresh.refresh_kpis(spark, feed, products, str(tmp_path), None).tables.folders("daily_revenue_by_date") == files

    changed = {(r.kpi, r.key_1, r.key_2, r.change) for r in kpi_refresh.kpi_differences(frames[2], frames[3]).collect()}
    expected = set()
    for name, (keys, _) in kpi_refresh.KPI_KEYS.items():
        old, new = ({r[:len(keys)]: r for r in state[name]} for state in (states[2], states[3]))
        for key in old.keys() | new.keys():
            if old.get(key) != new.get(key):
                text = [None if k is None else str(k) for k in key] + [None]
                expected.add((name, text[0], text[1], "added" if key not in old else "removed" if key not in new else "changed"))
    assert changed == expected and expected
    assert kpi_refresh.kpi_differences(frames[3], frames[3]).collect() == []
