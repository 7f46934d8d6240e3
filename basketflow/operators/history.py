"""The statuses that each order went through, from all its versions in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators.versions import EVENT_TIME, TIE_BREAK_COLUMNS, with_event_times

MICROS_PER_HOUR = 3_600_000_000


def order_status_history(feed: DataFrame) -> DataFrame:
    """One row per period in which an order kept its status, without gaps or overlaps.

    Rows without an order id or a known time are left out. Of several rows at one time the one that
    staging prefers counts. A row with the same status as the row before continues its period (NULL is
    a status like any other); a status can return later. The last period is open: no end, no hours.

    Within a day of an order, rows that continue a status are dropped first. Only what is left of each
    day meets the order's other days, so an order with very many versions doesn't land whole in one task.
    """
    timed = with_event_times(feed).where(F.col("order_id").isNotNull() & F.col(EVENT_TIME).isNotNull())
    rows = timed.withColumn("day", F.to_date(EVENT_TIME))
    at_once = Window.partitionBy("order_id", "day", EVENT_TIME).orderBy(*[F.col(c).asc_nulls_last() for c in TIE_BREAK_COLUMNS])
    preferred = rows.withColumn("place", F.row_number().over(at_once)).where("place = 1").select(
        "order_id", "day", F.col(EVENT_TIME).alias("valid_from"), "order_status")

    def changed(df: DataFrame, *keys: str) -> DataFrame:
        """Rows whose status differs from that of the row before among those with the same keys."""
        before = Window.partitionBy(*keys).orderBy("valid_from")
        return df.withColumn("before", F.lag(F.struct("order_status")).over(before)).where(
            F.col("before").isNull() | ~F.col("before.order_status").eqNullSafe(F.col("order_status"))).drop("before")

    periods = changed(changed(preferred, "order_id", "day"), "order_id")
    valid_to = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("valid_from"))
    return periods.withColumn("valid_to", valid_to).select(
        "order_id", "order_status", "valid_from", "valid_to",
        ((F.unix_micros("valid_to") - F.unix_micros("valid_from")) / MICROS_PER_HOUR).cast("double").alias("hours"))
