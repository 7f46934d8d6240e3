"""Marts: dimensions, calendar and facts of the star schema, plus entity metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions import composite_key, day_of_week, line_amount, year_month
from basketflow.operators.staging import (
    STG_CUSTOMERS_SQL,
    STG_ORDERS_SQL,
    STG_PRODUCTS_SQL,
    as_of_col,
    sql_with,
)


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """Staging customers without the payload; no dedup, so an id may repeat."""
    return stg_customers.select(
        "customer_id", "full_name", "email", F.col("created_at").alias("customer_created_at"))


def dim_products(stg_products: DataFrame) -> DataFrame:
    """Staging products without the payload; ids may repeat."""
    return stg_products.select(
        "product_id", F.col("name").alias("product_name"), "category", "price",
        F.col("created_at").alias("product_created_at"))


def calendar_bounds_from_feed(feed: DataFrame) -> DataFrame:
    """One-row frame holding the run time of the last load: the latest ``landed_at``."""
    return feed.agg(F.max("landed_at").alias("as_of"))


def dim_date(spark: SparkSession, as_of=None, back: int = 3650, ahead: int = 365,
             as_of_frame: DataFrame | None = None) -> DataFrame:
    """One row per UTC day from ``as_of - back`` to ``as_of + ahead`` days, both included.

    ``as_of_frame`` (a one-row frame with an ``as_of`` column) lets the reference time come
    from data, for example the latest landing time, without collecting it to the driver.
    """
    if as_of_frame is None:
        as_of_frame = spark.range(1).select(as_of_col(as_of).alias("as_of"))
    day = F.to_date(F.col("as_of"))
    days = as_of_frame.select(
        F.explode(F.sequence(F.date_sub(day, back), F.date_add(day, ahead))).alias("date"))
    return days.select(
        "date",
        F.year("date").cast("bigint").alias("year"),
        F.month("date").cast("bigint").alias("month"),
        F.dayofmonth("date").cast("bigint").alias("day_of_month"),
        day_of_week(F.col("date")).alias("day_of_week"),
        year_month(F.col("date")).alias("year_month"),
    )


def fact_order_items(stg_orders: DataFrame) -> DataFrame:
    """Item fact: one row per deduplicated order with the key ``order_id::product_id``."""
    return stg_orders.select(
        "order_id", "product_id", "customer_id", "quantity", "unit_price", "order_total",
        "order_created_at",
        composite_key(F.col("order_id"), F.col("product_id")).alias("order_item_id"),
    )


def fact_orders(stg_orders: DataFrame) -> DataFrame:
    """Order fact, default mode: the stored total, and ``items_count`` always 1."""
    return stg_orders.select(
        "order_id", F.lit(1).cast("bigint").alias("items_count"), "order_total",
        "order_created_at", "order_status", "customer_id")


def fact_orders_from_items(items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Order fact rolled up from item rows: units, recomputed total and earliest time per
    order, with status and customer from the staging row of the same order id."""
    rollup = items.groupBy("order_id").agg(
        F.sum("quantity").alias("items_count"),
        F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).cast("decimal(18,2)")
        .alias("order_total"),
        F.min("order_created_at").alias("order_created_at"),
    )
    header = stg_orders.where(F.col("order_id").isNotNull()).select(
        "order_id", "order_status", "customer_id")
    return rollup.join(header, "order_id", "left").select(
        "order_id", "items_count", "order_total", "order_created_at", "order_status",
        "customer_id")


def fact_orders_by_status(fact_orders_df: DataFrame, statuses=("DELIVERED",)) -> DataFrame:
    """Orders whose latest version has one of ``statuses`` (exact text)."""
    return fact_orders_df.where(F.col("order_status").isin(list(statuses)))


def customer_metrics(dim_customers_df: DataFrame, fact_orders_df: DataFrame,
                     as_of=None) -> DataFrame:
    """Per customer: days since sign-up, order count and revenue.

    Orders are aggregated per customer before the join, so a customer with a large share
    of all orders reaches the join as one row.
    """
    customers = dim_customers_df.where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id").agg(F.min("customer_created_at").alias("since"))
    per_customer = fact_orders_df.where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue"))
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.datediff(F.to_date(as_of_col(as_of)), F.to_date("since")).alias("tenure_days"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )


def product_metrics(dim_products_df: DataFrame, items: DataFrame) -> DataFrame:
    """Per product id: all-time units, item revenue and distinct orders; repeated product
    rows do not multiply. Items are aggregated per product before the join."""
    products = dim_products_df.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    per_product = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).alias("revenue"),
        F.count("order_id").alias("orders"),  # an order has one item
    )
    return products.join(per_product, "product_id", "left").select(
        "product_id",
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the landing tables), used by the tests.

DIM_CUSTOMERS_BODY = ("SELECT customer_id, full_name, email, created_at AS customer_created_at "
                      "FROM stg_customers")
DIM_PRODUCTS_BODY = ("SELECT product_id, name AS product_name, category, price, "
                     "created_at AS product_created_at FROM stg_products")
FACT_ORDER_ITEMS_BODY = (
    "SELECT order_id, product_id, customer_id, quantity, unit_price, order_total, "
    "order_created_at, order_id || '::' || product_id AS order_item_id FROM stg_orders")
FACT_ORDERS_BODY = (
    "SELECT order_id, CAST(1 AS BIGINT) AS items_count, order_total, order_created_at, "
    "order_status, customer_id FROM stg_orders")

# Sub-queries most statements start from.
ORDER_CTES = [("stg_orders", STG_ORDERS_SQL), ("fact_orders", FACT_ORDERS_BODY)]
ITEM_CTES = [("stg_orders", STG_ORDERS_SQL), ("fact_order_items", FACT_ORDER_ITEMS_BODY),
             ("fact_orders", FACT_ORDERS_BODY), ("stg_products", STG_PRODUCTS_SQL),
             ("dim_products", DIM_PRODUCTS_BODY)]

DIM_CUSTOMERS_SQL = sql_with([("stg_customers", STG_CUSTOMERS_SQL)], DIM_CUSTOMERS_BODY)
DIM_PRODUCTS_SQL = sql_with([("stg_products", STG_PRODUCTS_SQL)], DIM_PRODUCTS_BODY)
FACT_ORDER_ITEMS_SQL = sql_with([("stg_orders", STG_ORDERS_SQL)], FACT_ORDER_ITEMS_BODY)
FACT_ORDERS_SQL = sql_with([("stg_orders", STG_ORDERS_SQL)], FACT_ORDERS_BODY)

DIM_DATE_SQL = """
WITH a AS (SELECT CAST(max(landed_at) AT TIME ZONE 'UTC' AS DATE) AS d FROM order_feed),
days AS (SELECT CAST(d - 3650 + CAST(i AS INTEGER) AS DATE) AS date FROM a, range(0, 4016) r(i))
SELECT date, CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month,
    CAST(day(date) AS BIGINT) AS day_of_month, CAST(dayofweek(date) + 1 AS BIGINT) AS day_of_week,
    strftime(date, '%Y-%m') AS year_month
FROM days
"""

FACT_ORDERS_FROM_ITEMS_SQL = sql_with(
    [("stg_orders", STG_ORDERS_SQL), ("fact_order_items", FACT_ORDER_ITEMS_BODY)], """
SELECT r.order_id, r.items_count, r.order_total, r.order_created_at, s.order_status, s.customer_id
FROM (SELECT order_id, CAST(sum(quantity) AS BIGINT) AS items_count,
             CAST(sum(quantity * unit_price) AS DECIMAL(18,2)) AS order_total,
             min(order_created_at) AS order_created_at
      FROM fact_order_items GROUP BY order_id) r
LEFT JOIN stg_orders s ON r.order_id = s.order_id
""")

FACT_ORDERS_BY_STATUS_SQL = sql_with(ORDER_CTES,
                                     "SELECT * FROM fact_orders WHERE order_status IN ('DELIVERED')")

CUSTOMER_METRICS_SQL = sql_with(ORDER_CTES + [("stg_customers", STG_CUSTOMERS_SQL)], """
SELECT c.customer_id,
    CAST(date_diff('day', CAST(c.since AS DATE), DATE '2026-01-01') AS INTEGER) AS tenure_days,
    CAST(coalesce(a.n, 0) AS BIGINT) AS orders,
    CAST(coalesce(a.r, 0) AS DECIMAL(28,2)) AS revenue
FROM (SELECT customer_id, min(created_at) AS since FROM stg_customers
      WHERE customer_id IS NOT NULL GROUP BY customer_id) c
LEFT JOIN (SELECT customer_id, count(*) AS n, sum(order_total) AS r FROM fact_orders
           WHERE customer_id IS NOT NULL GROUP BY customer_id) a ON c.customer_id = a.customer_id
""")

PRODUCT_METRICS_SQL = sql_with(ITEM_CTES, """
SELECT p.product_id, CAST(coalesce(a.units, 0) AS BIGINT) AS units,
    CAST(coalesce(a.revenue, 0) AS DECIMAL(38,2)) AS revenue,
    CAST(coalesce(a.orders, 0) AS BIGINT) AS orders
FROM (SELECT DISTINCT product_id FROM dim_products WHERE product_id IS NOT NULL) p
LEFT JOIN (SELECT product_id, sum(quantity) AS units, sum(quantity * unit_price) AS revenue,
                  count(DISTINCT order_id) AS orders
           FROM fact_order_items GROUP BY product_id) a ON p.product_id = a.product_id
""")
