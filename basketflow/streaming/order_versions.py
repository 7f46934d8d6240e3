"""Keeping the versions of every order, and daily revenue, current from the feed read as a stream.

``foreachBatch`` adds each micro-batch to a store of feed rows. The stream's checkpoint records which
input files each micro-batch covered; the store records the micro-batches it holds, together with
their rows. So one that is replayed after a failure changes nothing, and no row is lost or applied
twice. No watermark is set: a late row counts however late it arrives, and a better version replaces
the one before even when it moves the order to another day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions import ratio_2dp
from basketflow.operators.kpis import DAILY_REVENUE_BY_DATE_SQL
from basketflow.operators.versions import changed_versions, order_contributions
from basketflow.plans.incremental import INCREMENTAL_ORDER_MERGE_SQL, ROWS, OrderStore
from basketflow.schemas import ORDER_FEED


def read_feed_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """The feed folder as a stream; files are taken oldest first."""
    return (spark.readStream.schema(ORDER_FEED).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source))


def apply_order_batch(store: OrderStore, batch: DataFrame, batch_id: int, with_daily: bool = False) -> None:
    """Add one micro-batch of feed rows to the store and, if asked to, bring daily revenue up to date.

    Rows, revenue and the number of the micro-batch are published together. A micro-batch that the
    same stream has stored before changes nothing. Streams are told apart by the identity that their
    checkpoint gives them, so one with a new checkpoint starts afresh on a store that has rows.
    """
    tables, context = store.tables, batch.sparkSession.sparkContext
    stream = f"stream {context.getLocalProperty('sql.streaming.queryId')}"
    if batch_id <= (-1 if tables.mark(stream) is None else tables.mark(stream)):
        return
    rows = tables.write(ROWS, batch.select(*ORDER_FEED.names))
    replaced = {}
    if with_daily:
        parts = order_contributions(changed_versions(store.rows(), tables.scan([rows])))
        if "daily" in tables.names():
            parts = tables.read("daily").unionByName(parts)
        daily = parts.groupBy("order_date").agg(*[
            F.sum(c).cast("decimal(38,2)" if c == "revenue_sum" else "long").alias(c)
            for c in ("orders", "rows", "revenue_sum", "revenue_n")])
        replaced["daily"] = tables.write("daily", daily.where(F.col("rows") > 0))
    tables.publish(replaced, {ROWS: rows}, {stream: batch_id})


def run_order_stream(spark: SparkSession, source: str, store_path: str, checkpoint: str,
                     with_daily: bool, files_per_trigger: int = 1) -> OrderStore:
    """Process every file available in ``source`` and stop (restartable from
    ``checkpoint``)."""
    store = OrderStore(spark, store_path)
    query = (read_feed_stream(spark, source, files_per_trigger).writeStream
             .foreachBatch(lambda df, bid: apply_order_batch(store, df, bid, with_daily))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store


def stream_order_versions(spark: SparkSession, source: str, store_path: str, checkpoint: str,
                          files_per_trigger: int = 1) -> DataFrame:
    """Stream the feed into a store of order versions; returns the preferred ones, typed."""
    return run_order_stream(spark, source, store_path, checkpoint, False, files_per_trigger).orders()


def applied_order_versions(store: OrderStore) -> DataFrame:
    """The preferred version of every order, typed, and how many stored feed rows it was chosen from.

    Rows are counted per order before they meet the orders, so an id with very many rows is one row there.
    """
    counts = store.rows().groupBy(F.col("order_id").alias("counted_id")).agg(F.count("*").alias("rows_applied"))
    return store.orders().join(counts, F.col("order_id").eqNullSafe(F.col("counted_id"))).drop("counted_id")


def stream_daily_revenue(spark: SparkSession, source: str, store_path: str, checkpoint: str,
                         files_per_trigger: int = 1) -> DataFrame:
    """Stream the feed into a stored daily table of orders, revenue and average order
    value, kept equal to the batch KPI over the preferred versions seen so far."""
    daily = run_order_stream(spark, source, store_path, checkpoint, True, files_per_trigger).tables.read("daily")
    revenue = F.when(F.col("revenue_n") > 0, F.col("revenue_sum")).cast("decimal(28,2)")
    return daily.select(
        "order_date", "orders", revenue.alias("revenue"),
        ratio_2dp(revenue, F.col("orders")).cast("decimal(38,2)").alias("aov"))


# Reference SQL (DuckDB over the landing tables) for the state after the whole stream.
STREAM_ORDER_VERSIONS_SQL = INCREMENTAL_ORDER_MERGE_SQL
STREAM_DAILY_REVENUE_SQL = DAILY_REVENUE_BY_DATE_SQL
