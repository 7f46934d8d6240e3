"""Explicit schemas of the landing tables and of the stored relations."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CUSTOMER_RECORDS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("created_at", T.TimestampType()),
])

# The order feed lands every order field as text; only arrival time and batch are typed.
ORDER_FEED = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("unit_price", T.StringType()),
    T.StructField("order_total", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_ts", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

RECORD_ENVELOPES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Typed orders as generated or loaded directly (not from the text feed).
ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", MONEY),
    T.StructField("order_total", MONEY),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_ts", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
])

LANDING = {
    "customer_records": CUSTOMER_RECORDS,
    "product_catalog": PRODUCT_CATALOG,
    "order_feed": ORDER_FEED,
    "record_envelopes": RECORD_ENVELOPES,
}

CHECK_REPORT = T.StructType([
    T.StructField("relation", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])
