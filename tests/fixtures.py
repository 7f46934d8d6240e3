"""Small hand-built landing tables with known results.

All names, ids and e-mail addresses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from basketflow.schemas import CUSTOMER_RECORDS, ORDER_FEED, PRODUCT_CATALOG

AS_OF = "2025-06-01 12:00:00"
LANDED = dt.datetime(2025, 6, 10, 0, 0, 0)


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


CUSTOMERS = [
    ("C1", "Ada", "Stone", " Ada@Example.COM ", ts("2024-01-05 09:00:00")),
    ("C2", None, "Ruiz", "ruiz@example.com", None),
    ("C3", " Li ", " Wu", "li@example.com", ts("2024-02-01 00:00:00")),
    ("C4", "", None, "x@example.com", ts("2024-03-01 00:00:00")),
]

PRODUCTS = [
    ("P1", "Shirt", "Apparel", Decimal("10.00"), ts("2024-01-01 00:00:00")),
    ("P2", "Cable", "Electronics", Decimal("10.01"), ts("2024-01-01 00:00:00")),
    ("P3", "Lamp", "Home Goods", Decimal("25.50"), None),
]

# order_id, customer_id, product_id, quantity, unit_price, order_total, status, order_ts, created_at
ORDERS = [
    ("ORD-1", "C1", "P1", "1", "10.00", "10.00", "SHIPPED", "2025-03-03 12:00:00", None),
    ("ORD-2", "C2", "P2", "1", "10.01", "10.01", "DELIVERED", "2025-03-03 11:59:59", None),
    ("ORD-3", "C1", "P3", "2", "25.50", "51.00", "SHIPPED", "2025-04-02 11:59:59", None),
    ("ORD-4", "C1", "P1", "3", "10.00", "30.00", "PROCESSING", "2025-04-02 12:00:00", None),
    ("ORD-5", "C2", "P2", "1", "10.01", "10.01", "PROCESSING", "2025-05-01 08:00:00", None),
    ("ORD-5", "C2", "P2", "4", "10.01", "40.04", "DELIVERED", "2025-05-02 08:00:00", None),
    ("ORD-6", "C3", "P3", "two", "25.50", "51.00", "SHIPPED", None, "2025-05-10 00:00:00"),
    ("ORD-7", "C3", "P1", "5", "10.00", "50.00", "PROCESSING", "2025-06-05 00:00:00", None),
]


def feed_rows(orders=ORDERS):
    return [(*o, LANDED, 1) for o in orders]


def frames(spark, customers=CUSTOMERS, products=PRODUCTS, orders=ORDERS):
    return (spark.createDataFrame(customers, CUSTOMER_RECORDS),
            spark.createDataFrame(products, PRODUCT_CATALOG),
            spark.createDataFrame(feed_rows(orders), ORDER_FEED))
