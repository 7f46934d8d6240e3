"""Storing the order feed batch by batch, by adding rows only.

A step writes the rows of its batches and nothing else. Which row of an order counts is decided on
reading; compaction, at a time of its own, leaves only the preferred rows. Rows and the mark of the
last batch are published together, so a stopped run resumes with nothing lost or applied twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators.staging import STG_ORDERS_SQL, type_order_versions
from basketflow.operators.versions import keep_latest, parse_order_total, with_event_times
from basketflow.schemas import ORDER_FEED
from basketflow.sources.tables import StoredTables

ROWS = "feed_rows"


class OrderStore:
    """Feed rows under ``root`` and the preferred version of every order among them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.tables = spark, StoredTables(spark, root)

    def add(self, rows: DataFrame, marks: Mapping[str, object] | None = None) -> None:
        """Add feed rows; rows stored earlier are not touched."""
        self.tables.publish(added={ROWS: self.tables.write(ROWS, rows.select(*ORDER_FEED.names))}, marks=marks)

    def rows(self) -> DataFrame:
        """All stored feed rows, since the last compaction also those that newer ones replace."""
        folders = self.tables.folders(ROWS)
        # With the limit, Spark knows that there is nothing to join and skips reading the other side.
        return self.tables.scan(folders) if folders else self.spark.createDataFrame([], ORDER_FEED).limit(0)

    def winners(self) -> DataFrame:
        """The preferred feed row of every order (NULL ids form one group), with its resolved times."""
        return keep_latest(with_event_times(self.rows()))

    def orders(self) -> DataFrame:
        """The preferred rows, typed."""
        return type_order_versions(self.winners())

    def compact(self) -> None:
        """Keep only the preferred rows. Readers get the same orders before, meanwhile and after, and
        rows added meanwhile stay. Replaced folders that this object wrote are removed; others are
        listed by ``tables.unused_folders``."""
        replaced = self.tables.folders(ROWS)
        if replaced:
            preferred = keep_latest(with_event_times(self.tables.scan(replaced))).select(*ORDER_FEED.names)
            self.tables.publish({ROWS: self.tables.write(ROWS, preferred)}, instead_of=replaced)
            self.tables.discard_unpublished()


def add_batches(spark: SparkSession, feed: DataFrame, store: str, batches_per_step: int = 2160,
                max_steps: int | None = None) -> OrderStore:
    """Add the feed batches above the last stored one, in ascending order and ``batches_per_step``
    consecutive batch ids at a time."""
    orders = OrderStore(spark, store)
    last = orders.tables.mark("last_batch")
    pending = feed if last is None else feed.where(F.col("batch_id") > F.lit(last))
    start, end = pending.agg(F.min("batch_id"), F.max("batch_id")).first()
    steps = 0
    while start is not None and start <= end and steps != max_steps:
        upper = min(start + batches_per_step - 1, end)
        orders.add(feed.where(F.col("batch_id").between(start, upper)), {"last_batch": upper})
        start, steps = upper + 1, steps + 1
    return orders


def merge_batches(spark: SparkSession, feed: DataFrame, store: str, batches_per_step: int = 2160,
                  max_steps: int | None = None) -> DataFrame:
    """Add all new batches and return the typed orders (stg_orders columns without the payload)."""
    return add_batches(spark, feed, store, batches_per_step, max_steps).orders()


def compacted_months(spark: SparkSession, feed: DataFrame, store: str, batches_per_step: int = 2160) -> DataFrame:
    """Add all new batches, compact the store, and report per landing month how many rows were stored
    before, how many stay, and the typed total of those."""
    def monthly(rows: DataFrame, *values) -> DataFrame:
        return rows.groupBy(F.date_format("landed_at", "yyyy-MM").alias("landed_month")).agg(*values)

    orders = add_batches(spark, feed, store, batches_per_step)
    # Counted before the compaction removes the rows; one row per month.
    added = spark.createDataFrame(monthly(orders.rows(), F.count("*").alias("rows_added")).collect(),
                                  "landed_month string, rows_added long")
    orders.compact()
    kept = monthly(orders.winners(), F.count("*").alias("kept"), F.sum(parse_order_total(F.col("order_total"))).alias("total"))
    return added.join(kept.withColumnRenamed("landed_month", "month"), F.col("landed_month").eqNullSafe(F.col("month")), "left").select(
        "landed_month", "rows_added", F.coalesce("kept", F.lit(0).cast("long")).alias("rows_kept"),
        F.col("total").cast("decimal(28,2)").alias("order_total"))


# Reference SQL (DuckDB over the landing tables): after every batch is merged, the stored
# table equals the staged orders over the whole feed, without the payload.
INCREMENTAL_ORDER_MERGE_SQL = (
    "SELECT order_id, customer_id, product_id, quantity, unit_price, order_total, order_status, "
    f"order_created_at FROM ({STG_ORDERS_SQL})"
)
