"""Staging: typed and cleaned views of the landing tables.

Customers and products are typed row by row with no filter or dedup, so the layer's checks
can see every landed row. Orders keep one preferred version per order id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions import (
    blank_to_null,
    join_name,
    parse_money_strict,
    parse_quantity,
    row_to_json,
    strip_unicode_space,
)
from basketflow.functions.text import UNICODE_WHITESPACE
from basketflow.functions.times import sql_parse_time
from basketflow.operators.versions import EVENT_TIME, keep_latest, with_event_times

DEFAULT_AS_OF = "2026-01-01 00:00:00"


def as_of_col(as_of: str | dt.datetime | None = None) -> Column:
    """Timestamp literal for a run's reference time (UTC). One value per run, so every
    step of a refresh sees the same clock."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        as_of = as_of.isoformat(sep=" ")
    return F.to_timestamp(F.lit(str(as_of)))


def stg_customers(customers: DataFrame, as_of=None) -> DataFrame:
    """One typed row per landed customer row: joined and stripped name, stripped lower-case
    email (blank becomes NULL), missing sign-up time set to ``as_of``, JSON payload."""
    return customers.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        join_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        F.lower(blank_to_null(strip_unicode_space(F.col("email")))).alias("email"),
        F.coalesce(F.col("created_at"), as_of_col(as_of)).alias("created_at"),
        row_to_json(*customers.columns).alias("_raw_payload"),
    )


def stg_products(products: DataFrame, as_of=None) -> DataFrame:
    """One typed row per landed product row; ``product_name`` becomes ``name`` and a missing
    listing time becomes ``as_of``. Category text and prices are kept as landed."""
    return products.select(
        F.col("product_id").cast("string").alias("product_id"),
        F.col("product_name").alias("name"),
        F.col("category"),
        F.col("price").cast("decimal(18,2)").alias("price"),
        F.coalesce(F.col("created_at"), as_of_col(as_of)).alias("created_at"),
        row_to_json(*products.columns).alias("_raw_payload"),
    )


ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "quantity", "unit_price", "order_total",
    "order_status", "order_created_at",
]


def type_order_versions(rows: DataFrame, *more: str) -> DataFrame:
    """Typed order columns of feed rows that already carry their resolved time, and ``more`` columns.

    Quantity parses leniently (bad text is NULL). Money text must be decimal text; anything
    else fails the job, because it is evaluated only on rows that survive dedup.
    """
    return rows.select(
        "order_id", "customer_id", "product_id",
        parse_quantity(F.col("quantity")).alias("quantity"),
        parse_money_strict(F.col("unit_price"), "unit_price").alias("unit_price"),
        parse_money_strict(F.col("order_total"), "order_total").alias("order_total"),
        "order_status",
        F.col(EVENT_TIME).alias("order_created_at"),
        *more,
    )


def latest_order_versions(feed: DataFrame) -> DataFrame:
    """Raw feed rows of the preferred version per order id, with the resolved time."""
    return keep_latest(with_event_times(feed))


def stg_orders(feed: DataFrame) -> DataFrame:
    """The latest version of each order from the text feed, typed, with the winner's
    landing columns as a JSON payload."""
    landing_cols = feed.columns
    winners = latest_order_versions(feed)
    return type_order_versions(winners.withColumn("_raw_payload", row_to_json(*landing_cols)), "_raw_payload")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the landing tables as views). Tests compare the DataFrame
# results above with these independent statements.

def _sql_utc_text(col: str) -> str:
    return f"strftime({col} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')"


STG_ORDERS_SQL = f"""
WITH timed AS (
    SELECT *,
        CASE WHEN order_ts IS NOT NULL THEN {sql_parse_time('order_ts')}
             ELSE {sql_parse_time('created_at')} END AS _t
    FROM order_feed
), ranked AS (
    SELECT *,
        CASE WHEN order_ts IS NULL AND created_at IS NULL THEN TIMESTAMP '1970-01-01 00:00:00'
             ELSE _t END AS _rt
    FROM timed
), winners AS (
    SELECT * FROM ranked
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY _rt DESC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
                 quantity ASC NULLS LAST, unit_price ASC NULLS LAST, order_total ASC NULLS LAST,
                 order_status ASC NULLS LAST, order_ts ASC NULLS LAST, created_at ASC NULLS LAST,
                 landed_at ASC NULLS LAST, batch_id ASC NULLS LAST) = 1
)
SELECT order_id, customer_id, product_id,
    CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+')
         THEN try_cast(trim(quantity, ' ') AS BIGINT) END AS quantity,
    CAST(unit_price AS DECIMAL(18,2)) AS unit_price,
    CAST(order_total AS DECIMAL(18,2)) AS order_total,
    order_status,
    _t AS order_created_at,
    json_object('order_id', order_id, 'customer_id', customer_id, 'product_id', product_id,
                'quantity', quantity, 'unit_price', unit_price, 'order_total', order_total,
                'order_status', order_status, 'order_ts', order_ts, 'created_at', created_at,
                'landed_at', {_sql_utc_text('landed_at')}, 'batch_id', batch_id) AS _raw_payload
FROM winners
"""

_SQL_WHITESPACE = UNICODE_WHITESPACE
_SQL_AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"

STG_CUSTOMERS_SQL = f"""
SELECT customer_id,
    nullif(trim(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), '{_SQL_WHITESPACE}'), '')
        AS full_name,
    lower(nullif(trim(email, '{_SQL_WHITESPACE}'), '')) AS email,
    coalesce(created_at AT TIME ZONE 'UTC', {_SQL_AS_OF}) AS created_at,
    json_object('customer_id', customer_id, 'first_name', first_name, 'last_name', last_name,
                'email', email, 'created_at', {_sql_utc_text('created_at')}) AS _raw_payload
FROM customer_records
"""

STG_PRODUCTS_SQL = f"""
SELECT product_id, product_name AS name, category, CAST(price AS DECIMAL(18,2)) AS price,
    coalesce(created_at AT TIME ZONE 'UTC', {_SQL_AS_OF}) AS created_at,
    json_object('product_id', product_id, 'product_name', product_name, 'category', category,
                'price', price, 'created_at', {_sql_utc_text('created_at')}) AS _raw_payload
FROM product_catalog
"""


def sql_with(ctes: list[tuple[str, str]], body: str) -> str:
    """Compose a statement from named sub-queries and a final SELECT."""
    return "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in ctes) + "\n" + body


def sql_ratio_2dp(num: str, den: str) -> str:
    """DuckDB: num / den rounded half away from zero to 2 places, exactly, in whole cents."""
    return (
        f"CASE WHEN {den} = 0 OR {num} IS NULL THEN NULL ELSE CAST(CAST(sign({num}) * "
        f"((2 * abs(CAST({num} * 100 AS HUGEINT)) + {den}) // (2 * {den})) AS DECIMAL(38,0))"
        f" * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END"
    )
