"""Reports that look back: revenue as it was known at each month's end, and prices in force at each order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions import line_amount, year_month
from basketflow.operators.kpis import REVENUE
from basketflow.operators.versions import EVENT_TIME, RANK_TIME, TIE_BREAK_COLUMNS, parse_order_total, with_event_times


def _preference() -> Column:
    """A value that is smallest for the preferred version of an order."""
    newest_first = (-F.unix_micros(RANK_TIME)).alias("age")
    return F.struct(F.col(RANK_TIME).isNull().alias("untimed"), newest_first, *[
        part for c in TIE_BREAK_COLUMNS for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])


def revenue_restatements(feed: DataFrame) -> DataFrame:
    """Monthly revenue as known at the end of every month in which feed rows landed, with what changed
    since the close before.

    At a close each order counts with the version preferred among the rows landed so far. Every order is
    first reduced to its best row per landing month; a row then matters only at the closes where it
    displaces another. Those changes are summed per close and order month, and a close is the sum of
    all changes up to it, so the history is never computed once per close.
    """
    landed = with_event_times(feed).select(
        "order_id", year_month(F.col("landed_at")).alias("closed_month"), _preference().alias("rank"),
        F.col(EVENT_TIME).alias("time"), "order_total")
    monthly = landed.groupBy("order_id", "closed_month").agg(F.min(F.struct("rank", "time", "order_total")).alias("version"))
    closes_of_order = Window.partitionBy("order_id").orderBy("closed_month")
    known = monthly.withColumn("new", F.min("version").over(closes_of_order.rowsBetween(Window.unboundedPreceding, 0)))
    moved = known.withColumn("old", F.lag("new").over(closes_of_order)).where(~F.col("new").eqNullSafe(F.col("old")))
    signed = moved.select("order_id", "closed_month", F.inline(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("new").alias("version")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("version")))),
    ).where("version IS NOT NULL")
    total = parse_order_total(F.col("version.order_total"))
    changes = signed.groupBy("closed_month", year_month(F.col("version.time")).alias("year_month")).agg(
        F.sum("sign").alias("rows"), F.sum(F.when(F.col("order_id").isNotNull(), F.col("sign")).otherwise(0)).alias("orders"),
        F.sum(F.when(total.isNotNull(), F.col("sign")).otherwise(0)).alias("totals"),
        F.coalesce(F.sum(total * F.col("sign")), F.lit(0)).alias("revenue"))

    # From here on there is at most one row per close and order month.
    closes = landed.select("closed_month").distinct().select(
        F.col("closed_month").alias("close"), F.row_number().over(Window.orderBy("closed_month")).alias("number"))
    sums = changes.join(F.broadcast(closes), F.col("closed_month") <= F.col("close")).groupBy("close", "number", "year_month").agg(
        *[F.sum(c).alias(c) for c in ("rows", "orders", "totals", "revenue")]).where("rows > 0")
    revenue = F.when(F.col("totals") > 0, F.col("revenue")).cast(REVENUE)
    before = Window.partitionBy("year_month").orderBy("number").rangeBetween(-1, -1)
    return sums.withColumn("revenue", revenue).select(
        F.col("close").alias("closed_month"), "year_month", "orders", "revenue",
        (F.col("revenue") - F.first("revenue").over(before)).cast("decimal(38,2)").alias("change"))


def order_price_audit(stg_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every order's unit price beside the catalogue price in force when it was placed.

    In force is the latest listing that isn't after the order; of several at that time the lowest price,
    NULL last. Orders without one (unknown product, listed later, no time) have no list price.

    Each price is repeated for the months in which it was in force, and orders look it up by product and
    month. So an order never meets a product's whole price history, and a best seller's orders are dealt
    out by month.
    """
    listings = products.where(F.col("product_id").isNotNull()).groupBy("product_id", F.col("product_created_at").alias("listed_at")).agg(
        F.min("price").alias("list_price"))
    following = F.lead("listed_at").over(Window.partitionBy("product_id").orderBy("listed_at"))
    newest = stg_orders.agg(F.max("order_created_at")).first()[0]
    in_force = listings.withColumn("until", following).where(F.col("listed_at") <= F.lit(newest)).withColumn("month", F.explode(F.sequence(
        F.trunc("listed_at", "month"), F.trunc(F.least("until", F.lit(newest)), "month"), F.expr("INTERVAL 1 MONTH"))))
    prices = in_force.withColumnRenamed("product_id", "listed_id")
    at = F.col("order_created_at")
    same = (F.col("product_id") == F.col("listed_id")) & (F.trunc(at, "month") == F.col("month"))
    gap = line_amount(F.col("quantity"), F.col("unit_price") - F.col("list_price"))
    return stg_orders.join(prices, same & (at >= F.col("listed_at")) & (F.col("until").isNull() | (at < F.col("until"))), "left").select(
        "order_id", "product_id", "order_created_at", "unit_price", "list_price", "listed_at", gap.cast("decimal(38,2)").alias("revenue_gap"))
