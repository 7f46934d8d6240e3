"""The landing contract of order rows, checked before an order's version is chosen.

A row that breaks the contract is quarantined with the first rule it breaks. So an invalid latest
version gives way to the latest valid one, and bad money text doesn't fail the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions import DECIMAL_TEXT_PATTERN, parse_quantity
from basketflow.operators.staging import ORDER_COLUMNS, stg_orders
from basketflow.operators.versions import EVENT_TIME, with_event_times


def contract_rules() -> list[tuple[str, Column]]:
    """(rule, condition that breaks it), in the order in which they are tested."""
    def not_money(name: str) -> Column:
        text = F.col(name)
        # The pattern alone would let amounts pass that the output type can't hold.
        return F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("decimal(18,2)")).isNull()

    return [
        *[(f"null_{name}", F.col(name).isNull()) for name in
          ("order_id", "customer_id", "product_id", "quantity", "unit_price", "order_total")],
        ("bad_quantity", parse_quantity(F.col("quantity")).isNull()),
        ("bad_unit_price", not_money("unit_price")),
        ("bad_order_total", not_money("order_total")),
        ("unknown_time", F.col(EVENT_TIME).isNull()),
    ]


def checked_rows(feed: DataFrame) -> DataFrame:
    """Feed rows with ``broken_rule``, NULL where the row keeps the contract."""
    rule = F.coalesce(*[F.when(broken, F.lit(name)) for name, broken in contract_rules()])
    return with_event_times(feed).select(*feed.columns, rule.alias("broken_rule"))


def orders_from_valid_rows(checked: DataFrame) -> DataFrame:
    """The latest valid version of every order, typed, and how many of its rows were quarantined.

    Orders without a valid row are absent. Quarantined rows are counted per order before the join.
    """
    rejected = checked.where("broken_rule IS NOT NULL").groupBy("order_id").agg(F.count("*").alias("rejected_rows"))
    valid = checked.where("broken_rule IS NULL").drop("broken_rule")
    return stg_orders(valid).select(*ORDER_COLUMNS).join(rejected, "order_id", "left").select(
        *ORDER_COLUMNS, F.coalesce("rejected_rows", F.lit(0).cast("long")).alias("rejected_rows"))
