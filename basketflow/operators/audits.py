"""Audits of the landing tables: volumes, type conformance, freshness, lateness, versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions import DECIMAL_TEXT_PATTERN, INTEGER_TEXT_PATTERN, parse_time_text
from basketflow.operators.staging import sql_parse_time, as_of_col
from basketflow.operators.versions import (
    EVENT_TIME,
    RANK_TIME,
    TIE_BREAK_COLUMNS,
    with_event_times,
)

MICROS_PER_HOUR = 3_600_000_000.0


def _hours_between(later: F.Column, earlier: F.Column) -> F.Column:
    return ((F.unix_micros(later) - F.unix_micros(earlier)) / MICROS_PER_HOUR).cast("double")


def landing_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per landing table, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def order_feed_type_audit(feed: DataFrame) -> DataFrame:
    """Per typed feed column: NULL values and non-NULL values that do not conform."""
    qty = F.trim(F.col("quantity"))
    conforms = {
        "quantity": qty.rlike(INTEGER_TEXT_PATTERN) & qty.try_cast("bigint").isNotNull(),
        "unit_price": F.col("unit_price").rlike(DECIMAL_TEXT_PATTERN),
        "order_total": F.col("order_total").rlike(DECIMAL_TEXT_PATTERN),
        "order_ts": parse_time_text(F.col("order_ts")).isNotNull(),
        "created_at": parse_time_text(F.col("created_at")).isNotNull(),
    }
    aggs = []
    for i, (col, ok) in enumerate(conforms.items()):
        aggs.append(F.count_if(F.col(col).isNull()).alias(f"n{i}"))
        aggs.append(F.count_if(F.col(col).isNotNull() & ~ok).alias(f"b{i}"))
    stack = ", ".join(f"'{col}', n{i}, b{i}" for i, col in enumerate(conforms))
    return feed.agg(*aggs).selectExpr(
        f"stack({len(conforms)}, {stack}) AS (column_name, null_count, nonconforming)")


def landing_freshness(tables: dict[str, tuple[DataFrame, str]], as_of=None,
                      limit_hours: float = 24) -> DataFrame:
    """Latest arrival per table, its lag behind ``as_of`` in hours, and whether it is within
    the limit. ``tables`` maps a name to (frame, arrival column)."""
    parts = [df.agg(F.max(col).alias("latest_at")).select(F.lit(name).alias("table_name"), "latest_at")
             for name, (df, col) in tables.items()]
    latest = reduce(DataFrame.unionByName, parts)
    lag = _hours_between(as_of_col(as_of), F.col("latest_at"))
    return latest.select(
        "table_name", "latest_at", lag.alias("lag_hours"),
        F.coalesce(lag <= F.lit(float(limit_hours)), F.lit(False)).alias("fresh"))


def late_arriving_orders(feed: DataFrame, limit_hours: float = 24) -> DataFrame:
    """Per UTC landing day: rows, rows with a known order time, rows landing more than
    ``limit_hours`` after their order time, and the largest delay in hours."""
    timed = with_event_times(feed)
    delay = _hours_between(F.col("landed_at"), F.col(EVENT_TIME))
    return timed.groupBy(F.to_date("landed_at").alias("landed_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(EVENT_TIME).alias("timed_rows"),
        F.count_if(delay > F.lit(float(limit_hours))).alias("late_rows"),
        F.max(delay).alias("max_lateness_hours"))


def order_version_stats(feed: DataFrame) -> DataFrame:
    """Per order id with two or more feed rows: versions, distinct known times, and whether
    rows with different content share the highest ranking time.

    Two hash aggregations, both combining partially before their shuffles: first per (order,
    ranking time), counting rows and keeping the smallest and largest 64-bit hash of the row
    content; then per order, taking those of its top ranking time. Rows at the top time differ
    exactly when the two hashes differ (up to a 2^-64 hash collision).
    """
    ranked = with_event_times(feed).where(F.col("order_id").isNotNull())
    # A NULL adds nothing to the hash, so each value goes in with its NULL flag; otherwise
    # (NULL, 'a') and ('a', NULL) in neighbouring columns would hash alike.
    content_cols = [c for c in ["order_id"] + TIE_BREAK_COLUMNS if c not in ("landed_at", "batch_id")]
    content = F.xxhash64(*[x for c in content_cols for x in (F.col(c), F.col(c).isNull())])
    rank = F.coalesce(F.unix_micros(F.col(RANK_TIME)), F.lit(-(2**63 - 1)))
    per_time = ranked.groupBy("order_id", rank.alias("r")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col(EVENT_TIME).isNotNull()).alias("timed"),
        F.min(content).alias("lo"),
        F.max(content).alias("hi"),
    )
    stats = per_time.groupBy("order_id").agg(
        F.sum("n").alias("versions"),
        F.count_if(F.col("timed")).alias("distinct_times"),
        F.max_by(F.col("hi") != F.col("lo"), "r").alias("top_tied"),
    )
    return stats.where(F.col("versions") >= 2).select(
        "order_id", F.col("versions").cast("bigint").alias("versions"),
        F.col("distinct_times").cast("bigint").alias("distinct_times"), "top_tied")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the landing tables), used by the tests.

LANDING_ROW_COUNTS_SQL = """
SELECT 'customer_records' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customer_records
UNION ALL SELECT 'product_catalog', CAST(count(*) AS BIGINT) FROM product_catalog
UNION ALL SELECT 'order_feed', CAST(count(*) AS BIGINT) FROM order_feed
"""


def _audit_part(col: str, conforms: str) -> str:
    return (f"SELECT '{col}' AS column_name, CAST(count_if({col} IS NULL) AS BIGINT) AS null_count, "
            f"CAST(count_if({col} IS NOT NULL AND NOT coalesce({conforms}, false)) AS BIGINT) "
            f"AS nonconforming FROM order_feed")


ORDER_FEED_TYPE_AUDIT_SQL = "\nUNION ALL ".join([
    _audit_part("quantity", "regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+') AND "
                            "try_cast(trim(quantity, ' ') AS BIGINT) IS NOT NULL"),
    _audit_part("unit_price", r"regexp_full_match(unit_price, '-?[0-9]+(\.[0-9]+)?')"),
    _audit_part("order_total", r"regexp_full_match(order_total, '-?[0-9]+(\.[0-9]+)?')"),
    _audit_part("order_ts", f"({sql_parse_time('order_ts')}) IS NOT NULL"),
    _audit_part("created_at", f"({sql_parse_time('created_at')}) IS NOT NULL"),
])

LANDING_FRESHNESS_SQL = """
SELECT table_name, latest_at,
    CAST(epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(latest_at) AS DOUBLE) / 3600000000.0
        AS lag_hours,
    coalesce(CAST(epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(latest_at) AS DOUBLE)
             / 3600000000.0 <= 24, false) AS fresh
FROM (
    SELECT 'customer_records' AS table_name, max(created_at AT TIME ZONE 'UTC') AS latest_at
    FROM customer_records
    UNION ALL SELECT 'product_catalog', max(created_at AT TIME ZONE 'UTC') FROM product_catalog
    UNION ALL SELECT 'order_feed', max(landed_at AT TIME ZONE 'UTC') FROM order_feed)
"""

_FEED_TIMES = f"""
SELECT *, landed_at AT TIME ZONE 'UTC' AS _landed,
    CASE WHEN order_ts IS NOT NULL THEN {sql_parse_time('order_ts')}
         ELSE {sql_parse_time('created_at')} END AS _t
FROM order_feed
"""

LATE_ARRIVING_ORDERS_SQL = f"""
WITH f AS ({_FEED_TIMES}),
d AS (SELECT *, CAST(epoch_us(_landed) - epoch_us(_t) AS DOUBLE) / 3600000000.0 AS delay FROM f)
SELECT CAST(_landed AS DATE) AS landed_date, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(_t) AS BIGINT) AS timed_rows, CAST(count_if(coalesce(delay > 24, false)) AS BIGINT) AS late_rows,
    max(delay) AS max_lateness_hours
FROM d GROUP BY 1
"""

ORDER_VERSION_STATS_SQL = f"""
WITH f AS ({_FEED_TIMES}),
r AS (SELECT *, coalesce(epoch_us(CASE WHEN order_ts IS NULL AND created_at IS NULL
                                       THEN TIMESTAMP '1970-01-01 00:00:00' ELSE _t END),
                         -9223372036854775807) AS _r
      FROM f WHERE order_id IS NOT NULL),
top AS (SELECT order_id, max(_r) AS top_r FROM r GROUP BY 1)
SELECT r.order_id, CAST(count(*) AS BIGINT) AS versions,
    CAST(count(DISTINCT _t) AS BIGINT) AS distinct_times,
    count(DISTINCT CASE WHEN _r = top_r THEN {{'c': customer_id, 'p': product_id, 'q': quantity,
        'u': unit_price, 't': order_total, 's': order_status, 'o': order_ts, 'a': created_at}} END)
        >= 2 AS top_tied
FROM r JOIN top ON r.order_id = top.order_id
GROUP BY r.order_id HAVING count(*) >= 2
"""
