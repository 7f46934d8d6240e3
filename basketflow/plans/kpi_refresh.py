"""Keeping the four stored KPI tables up to date with new order batches.

Beside the feed rows, a table holds every change of an order's preferred row: the new row with the sign
1 and the one it replaced with the sign -1. Adding up the signs of some day's, month's or customer's rows
gives its orders of today without ranking any version again. A refresh reads only the days, months and
customers that its changes touch, recomputes their KPI rows and publishes everything at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketflow.functions import plus_days, year_month
from basketflow.operators import kpis, marts
from basketflow.operators.staging import ORDER_COLUMNS, as_of_col, type_order_versions
from basketflow.operators.versions import SIGN, changed_versions, with_likely_match
from basketflow.plans.incremental import ROWS, OrderStore
from basketflow.schemas import ORDER_FEED

CHANGES = "order_changes"
# KPI tables with their key columns and the column that holds their revenue.
KPI_KEYS = {
    "daily_revenue_by_date": (["order_date"], "revenue"),
    "monthly_revenue_by_category": (["year_month", "category"], "revenue"),
    "customer_ltv_30d": (["customer_id"], "revenue_30d"),
    "top_products_90d": (["product_id", "product_name"], "revenue_90d"),
}


def _among(df: DataFrame, value: Column, keys: DataFrame, how: str) -> DataFrame:
    """Rows whose value is (left_semi) or isn't (left_anti) one of ``keys``; NULL is a value like any other."""
    return df.withColumn("_value", value).join(keys, F.col("_value").eqNullSafe(F.col("_key")), how).drop("_value")


def _orders(changes: DataFrame) -> DataFrame:
    """The orders that changes add up to. Only those of replaced rows are added up; the others stand as they are."""
    columns = [c for c in changes.columns if c != SIGN]
    marked = with_likely_match(changes, changes.where(F.col(SIGN) < 0), "order_id", "_replaced")
    added_up = marked.where("_replaced").groupBy(*columns).agg(F.sum(SIGN).alias(SIGN)).where(F.col(SIGN) > 0)
    return marked.where("NOT _replaced").select(*columns).unionByName(added_up.drop(SIGN))


def _counting_again(changes: DataFrame, keys: dict[str, tuple[Column, DataFrame]], recent: Column) -> DataFrame:
    """The changes that are recent or have one of the ``keys`` of some KPI, with a column that tells so for each KPI."""
    for name, (of_order, touched) in keys.items():
        changes = changes.withColumn("_value", of_order).join(
            touched.withColumn(name, F.lit(True)), F.col("_value").eqNullSafe(F.col("_key")), "left").drop("_value", "_key")
    return changes.where(reduce(Column.__or__, map(F.col, keys), recent))


def refresh_kpis(spark: SparkSession, feed: DataFrame, products: DataFrame, store: str, as_of) -> OrderStore:
    """Apply the feed batches above the last applied one to the KPI tables under ``store``.

    The tables end up equal to a full build over all batches applied so far; batches that were applied
    before change nothing. ``products`` (dim_products rows) and ``as_of`` must be those of earlier runs:
    other ones only show in the rows that new orders touch.

    The orders that count again are worked out once and stored for the run, since every KPI reads them.
    """
    orders = OrderStore(spark, store)
    tables, last = orders.tables, orders.tables.mark("last_batch")
    new = feed if last is None else feed.where(F.col("batch_id") > last)
    started = all(name in tables.names() for name in KPI_KEYS)
    seen = Observation()
    rows = tables.write(ROWS, new.select(*ORDER_FEED.names).observe(seen, F.max("batch_id").alias("newest")))
    newest = seen.get["newest"]
    if newest is None and started:
        tables.discard_unpublished()
        return orders
    changed = changed_versions(orders.rows(), tables.scan([rows]))
    added = tables.write(CHANGES, type_order_versions(changed, SIGN))
    touched, everything = tables.scan([added]), tables.scan([*tables.folders(CHANGES), added])

    def touched_keys(of_order: Column) -> tuple[Column, DataFrame]:
        return of_order, touched.select(of_order.alias("_key")).distinct()

    keys = {
        "daily_revenue_by_date": touched_keys(F.to_date("order_created_at")),
        "monthly_revenue_by_category": touched_keys(F.when(F.col("order_id").isNotNull(), year_month(F.col("order_created_at")))),
        "customer_ltv_30d": touched_keys(F.col("customer_id")),
    }
    if tables.folders(ROWS):
        # Any product may enter or leave the top, so all sales of its 90 days count.
        recent = F.col("order_created_at") >= plus_days(as_of_col(as_of), -90)
        counting = _counting_again(everything, keys, recent) if started else everything
        again = tables.scan([tables.write("orders_again", _orders(counting))])
    else:
        again = touched  # the first rows replace none

    def updated(name: str, kpi) -> DataFrame:
        """The KPI's rows that no change touches, and the others computed again."""
        if not started:
            return kpi(again)
        return _among(tables.read(name), F.col(KPI_KEYS[name][0][0]), keys[name][1], "left_anti").unionByName(kpi(again.where(name)))

    results = {
        "daily_revenue_by_date": updated("daily_revenue_by_date", lambda o: kpis.daily_revenue_by_date(marts.fact_orders(o))),
        "monthly_revenue_by_category": updated("monthly_revenue_by_category",
                                               lambda o: kpis.monthly_revenue_by_category(marts.fact_order_items(o), products)),
        "customer_ltv_30d": updated("customer_ltv_30d", lambda o: kpis.customer_ltv_30d(marts.fact_orders(o))),
        "top_products_90d": kpis.top_products_90d(marts.fact_order_items(again), products, as_of),
    }
    written = {name: tables.write(name, df) for name, df in results.items()}
    tables.publish(written, {ROWS: rows, CHANGES: added}, {} if newest is None else {"last_batch": newest})
    tables.discard_unpublished()
    return orders


def kpi_differences(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Every KPI row that is in only one of two states of the KPI tables or differs in any column."""
    def differences(name: str) -> DataFrame:
        keys, revenue = KPI_KEYS[name]
        both = before[name].select(*keys, F.struct("*").alias("old"), F.lit(None).alias("new")).union(
            after[name].select(*keys, F.lit(None), F.struct("*")))
        pairs = both.groupBy(*keys).agg(F.first("old", True).alias("old"), F.first("new", True).alias("new"))
        text = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")]
        change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
        return pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select(
            F.lit(name).alias("kpi"), text[0].alias("key_1"), text[1].alias("key_2"), change.alias("change"),
            F.col(f"old.{revenue}").cast("decimal(38,2)").alias("revenue_before"),
            F.col(f"new.{revenue}").cast("decimal(38,2)").alias("revenue_after"))

    return reduce(DataFrame.unionByName, map(differences, KPI_KEYS))
