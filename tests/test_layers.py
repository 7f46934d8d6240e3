"""Layer builds, the gated refresh and the load helpers."""

from __future__ import annotations

from basketflow.operators.quality import STAGING_CHECKS, check_report
from basketflow.plans import layers
from basketflow.sources.landing import read_table
from basketflow.sources.sinks import EmptyLoadError, load_landing
from tests import fixtures as fx


def landing(spark, **kw):
    c, p, f = fx.frames(spark, **kw)
    return layers.Landing(c, p, f)


def test_clean_shop_passes_all_layers(spark, tmp_path):
    target = str(tmp_path / "wh")
    status = layers.refresh_all_layers(spark, landing(spark), target, fx.AS_OF)
    assert [tuple(r) for r in status.collect()] == [
        ("staging", "passed", 0), ("marts", "passed", 0), ("kpis", "passed", 0)]
    assert read_table(spark, f"{target}/top_products_90d").count() == 3
    assert read_table(spark, f"{target}/dim_date").count() == 4016


def test_failed_staging_stops_later_layers(spark, tmp_path):
    customers = fx.CUSTOMERS + [("C9", "Zed", "Ko", "   ", None)]
    target = str(tmp_path / "wh")
    status = layers.refresh_all_layers(spark, landing(spark, customers=customers), target, fx.AS_OF)
    assert [tuple(r) for r in status.collect()] == [
        ("staging", "failed", 1), ("marts", "skipped", 0), ("kpis", "skipped", 0)]
    assert not (tmp_path / "wh" / "fact_orders").exists()


def test_rerun_resumes_at_the_first_unfinished_layer(spark, tmp_path):
    target = str(tmp_path / "wh")
    # Marts fail on an order without a product (NULL item key); staging passes.
    orders = fx.ORDERS + [("ORD-11", "C1", None, "1", "1.00", "1.00", "SHIPPED", "2025-05-01", None)]
    bad = landing(spark, orders=orders)
    first = layers.refresh_all_layers(spark, bad, target, fx.AS_OF)
    assert [r["status"] for r in first.collect()] == ["passed", "failed", "skipped"]
    marts_before = read_table(spark, f"{target}/fact_orders").inputFiles()
    second = layers.refresh_all_layers(spark, landing(spark), target, fx.AS_OF)
    assert [r["status"] for r in second.collect()] == ["passed", "passed", "passed"]
    assert not set(marts_before) & set(read_table(spark, f"{target}/fact_orders").inputFiles())


def test_rerun_gives_identical_tables(spark, tmp_path):
    target = str(tmp_path / "wh")
    layers.refresh_all_layers(spark, landing(spark), target, fx.AS_OF)
    before = {t: sorted(map(tuple, read_table(spark, f"{target}/{t}").collect()), key=repr)
              for t in layers.MART_TABLES + layers.KPI_TABLES}
    layers.refresh_all_layers(spark, landing(spark), target, fx.AS_OF)
    after = {t: sorted(map(tuple, read_table(spark, f"{target}/{t}").collect()), key=repr)
             for t in layers.MART_TABLES + layers.KPI_TABLES}
    assert before == after


def test_unique_check_counts_duplicated_values(spark):
    customers = fx.CUSTOMERS + [fx.CUSTOMERS[0], fx.CUSTOMERS[0], fx.CUSTOMERS[1]]
    rel = layers.staging_relations(landing(spark, customers=customers), fx.AS_OF)
    report = {(r["relation"], r["column_name"], r["check_name"]): r["failures"]
              for r in check_report(rel, STAGING_CHECKS).collect()}
    assert report[("stg_customers", "customer_id", "unique")] == 2
    assert report[("stg_orders", "order_id", "unique")] == 0


def test_empty_load_is_refused_and_keeps_the_table(spark, tmp_path):
    path = str(tmp_path / "customers")
    c, _, _ = fx.frames(spark)
    assert load_landing(c, path) == 4
    try:
        load_landing(c.where("false"), path)
        raise AssertionError("empty load accepted")
    except EmptyLoadError:
        pass
    assert read_table(spark, path).count() == 4
