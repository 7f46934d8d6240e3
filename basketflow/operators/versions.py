"""Choosing the preferred version of each order among the feed rows.

The feed may carry an order several times: amended later, re-sent unchanged, re-sent at the
same time with another status. The preferred row has the latest order time; a row with
neither time text ranks at 1970-01-01, and a row whose chosen time text is malformed ranks
below every other. Ties go to the smallest landing values, column by column, NULL last, so
the choice never depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions import parse_money_strict, resolve_event_time

ORDER_KEY = "order_id"
# Landing columns compared, in this order, when two versions share the latest time.
TIE_BREAK_COLUMNS = [
    "customer_id", "product_id", "quantity", "unit_price", "order_total", "order_status",
    "order_ts", "created_at", "landed_at", "batch_id",
]
EVENT_TIME = "_event_time"
RANK_TIME = "_rank_time"


def with_event_times(feed: DataFrame) -> DataFrame:
    """Add the resolved order time and the time used for ranking versions."""
    event = resolve_event_time(F.col("order_ts"), F.col("created_at"))
    both_missing = F.col("order_ts").isNull() & F.col("created_at").isNull()
    return feed.withColumn(EVENT_TIME, event).withColumn(
        RANK_TIME, F.when(both_missing, F.timestamp_seconds(F.lit(0))).otherwise(F.col(EVENT_TIME)))


def version_order() -> list[Column]:
    """Sort order that puts the preferred version of an order first."""
    return [F.col(RANK_TIME).desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in TIE_BREAK_COLUMNS]


def keep_latest(ranked: DataFrame, key: str = ORDER_KEY) -> DataFrame:
    """Keep the preferred row per key (all NULL keys form one group).

    Written as ``row_number() == 1`` so that Spark runs a partial top-1 on each input
    partition before the shuffle: a key with many versions sends at most one row per map
    task, however hot it is.
    """
    w = Window.partitionBy(key).orderBy(*version_order())
    return ranked.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def merge_versions(stored: DataFrame, incoming: DataFrame, key: str = ORDER_KEY) -> DataFrame:
    """Stored preferred versions merged with new feed rows: for every key, the row the
    ranking prefers among both. Both inputs carry the feed columns; the result carries the
    feed columns plus the resolved times. Merging the same rows again changes nothing."""
    feed_cols = [c for c in stored.columns if c not in (EVENT_TIME, RANK_TIME)]
    both = stored.select(*feed_cols).unionByName(incoming.select(*feed_cols))
    return keep_latest(with_event_times(both), key)


SIGN = "_sign"
KEY_BITS = 1 << 27  # a bitmap of keys takes 16 MB at most


def with_likely_match(rows: DataFrame, others: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean: false only if no row of ``others`` has the row's key. NULL is a key like any other.

    The keys' hashes are marked in a bitmap that every task gets, so ``rows`` are not shuffled. Of rows
    without a match, as many are true as the bitmap is full, so callers must give right results for them too.
    """
    def place(df: DataFrame) -> Column:
        return F.pmod(F.xxhash64(df[key]), F.lit(KEY_BITS)) + 1

    marked = others.select(place(others).alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    at = F.bitmap_bit_position("_place")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, (at % 8).cast("int")) == 1
    return rows.withColumn("_place", place(rows)).withColumn("_bucket", F.bitmap_bucket_number("_place")).join(
        F.broadcast(marked), "_bucket", "left").select(*rows.columns, F.coalesce(found, F.lit(False)).alias(flag))


def changed_versions(stored: DataFrame, incoming: DataFrame, key: str = ORDER_KEY) -> DataFrame:
    """What new feed rows change about the preferred versions among ``stored`` feed rows.

    A new preferred row has the sign 1, the one that it replaces the sign -1; orders that keep
    their row are absent. Stored rows of orders that don't arrive again are left out before the
    shuffle, so a step's work follows its new rows and not all that was stored before.
    """
    touched = with_likely_match(stored, incoming, key, "_touched").where("_touched").drop("_touched")
    before = keep_latest(with_event_times(touched), key).withColumn(SIGN, F.lit(-1))
    arrived = keep_latest(with_event_times(incoming.select(*stored.columns)), key).withColumn(SIGN, F.lit(1))
    # One or two rows a key; of equal ones the stored row stays.
    place = F.row_number().over(Window.partitionBy(key).orderBy(*version_order(), SIGN))
    return before.unionByName(arrived).withColumn("_place", place).where(
        (F.col("_place") == 1) == (F.col(SIGN) == 1)).drop("_place")


def order_contributions(changes: DataFrame) -> DataFrame:
    """Per UTC order day, what ``changed_versions`` add to or take from the parts of daily
    revenue: distinct (non-NULL) orders, rows, sum and count of known totals.

    Winners are unique per order id, so counting non-NULL ids counts distinct orders, and the
    parts can be added and subtracted as versions change.
    """
    total, sign = parse_order_total(F.col("order_total")), F.col(SIGN).cast("long")
    return changes.groupBy(F.to_date(F.col(EVENT_TIME)).alias("order_date")).agg(
        F.coalesce(F.sum(F.when(F.col("order_id").isNotNull(), sign)), F.lit(0)).alias("orders"),
        F.sum(sign).alias("rows"),
        F.coalesce(F.sum(total * F.col(SIGN)), F.lit(0)).cast("decimal(38,2)").alias("revenue_sum"),
        F.coalesce(F.sum(F.when(total.isNotNull(), sign)), F.lit(0)).alias("revenue_n"),
    )


def parse_order_total(text: Column) -> Column:
    """Strict decimal(18,2) of a feed row's total text."""
    return parse_money_strict(text, "order_total")
