"""Properties of the order dedup on generated feeds: it equals a plain-Python reading of the
ranking rules, it is idempotent, and partitioning changes nothing. Daily revenue adds up to
the order fact's total."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketflow.operators import kpis, marts, staging
from basketflow.operators.versions import keep_latest, with_event_times
from basketflow.schemas import ORDER_FEED
from tests.test_sources import py_time

# Feed values drawn from small pools so that ids, times and tie-break values collide often.
# The texts are made up for the test, including deliberately malformed ones.
TIMES = [None, "2025-03-04 12:00:00", "2025-03-04T12:00:00Z", "2025-03-04T14:00:00+02:00",
         "2025-03-05", "1969-12-31 23:00:00", "junk", "2025-02-30", "2025-03-04 12:00:00.5"]
row = st.tuples(
    st.sampled_from(["O1", "O2", "O3", None]),
    st.sampled_from(["C1", "C2", None]),
    st.sampled_from(["P1", "P2", None]),
    st.sampled_from(["1", " 2", "two", "-3", None]),
    st.sampled_from(["1.00", "2.50"]),
    st.sampled_from(["1.00", "5.00", "-1.00"]),
    st.sampled_from(["SHIPPED", "DELIVERED", " shipped", None]),
    st.sampled_from(TIMES),
    st.sampled_from(TIMES),
    st.sampled_from([dt.datetime(2025, 3, 6), dt.datetime(2025, 3, 7)]),
    st.sampled_from([1, 2]),
)
feeds = st.lists(row, min_size=0, max_size=12)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_dedup(rows):
    """Preferred row per order id by the ranking rules, written out directly."""
    def event(r):
        text = r[7] if r[7] is not None else r[8]
        return None if text is None else py_time(text)

    def rank(r):
        if r[7] is None and r[8] is None:
            t = dt.datetime(1970, 1, 1)
        else:
            t = event(r)
        key = [(0, -(t - dt.datetime(1970, 1, 1)).total_seconds()) if t else (1, 0)]
        for v in r[1:11]:
            key.append((1, "") if v is None else (0, v))
        return key

    best = {}
    for r in rows:
        if r[0] not in best or rank(r) < rank(best[r[0]]):
            best[r[0]] = r
    return sorted(((k, v[1], v[2], event(v)) for k, v in best.items()), key=repr)


@SETTINGS
@given(feeds)
def test_dedup_matches_plain_python(spark, rows):
    feed = spark.createDataFrame(rows, ORDER_FEED)
    got = sorted(((r["order_id"], r["customer_id"], r["product_id"], r["order_created_at"])
                  for r in staging.stg_orders(feed).collect()), key=repr)
    assert got == py_dedup(rows)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@SETTINGS
@given(feeds)
def test_dedup_is_idempotent_and_partition_free(spark, rows):
    feed = spark.createDataFrame(rows, ORDER_FEED)
    once = keep_latest(with_event_times(feed))
    twice = keep_latest(once)
    spread = keep_latest(with_event_times(feed.repartition(5)))
    assert _rows(once) == _rows(twice) == _rows(spread)


@SETTINGS
@given(feeds)
def test_daily_revenue_adds_up_to_the_fact_total(spark, rows):
    feed = spark.createDataFrame(rows, ORDER_FEED)
    facts = marts.fact_orders(staging.stg_orders(feed))
    total = facts.agg({"order_total": "sum"}).collect()[0][0]
    daily = kpis.daily_revenue_by_date(facts).agg({"revenue": "sum"}).collect()[0][0]
    assert (total or Decimal(0)) == (daily or Decimal(0))


# Order facts whose times sit on and around the lifetime-value window's edges.
BASE = dt.datetime(2025, 1, 1, 12, 0, 0)
OFFSETS = [dt.timedelta(0), dt.timedelta(seconds=1), dt.timedelta(days=29, hours=23),
           dt.timedelta(days=30) - dt.timedelta(microseconds=1), dt.timedelta(days=30),
           dt.timedelta(days=30, hours=1), dt.timedelta(days=31), dt.timedelta(hours=-3)]
fact_row = st.tuples(
    st.sampled_from(["C1", "C2", "C3", None]),
    st.one_of(st.none(), st.sampled_from(OFFSETS)),
    st.one_of(st.none(), st.sampled_from([Decimal("1.00"), Decimal("2.50"), Decimal("-4.00")])),
)


def py_ltv(rows, days):
    firsts = {}
    for c, t, _ in rows:
        if t is not None:
            cur = firsts.get(c)
            firsts[c] = t if cur is None else min(cur, t)
        else:
            firsts.setdefault(c, None)
    out = []
    for c, first in firsts.items():
        total = Decimal("0.00")
        if c is not None and first is not None:
            for c2, t, v in rows:
                if c2 == c and t is not None and v is not None and first <= t < first + dt.timedelta(days=days):
                    total += v
        out.append((c, first, total))
    return sorted(out, key=repr)


@SETTINGS
@given(st.lists(fact_row, min_size=0, max_size=14))
def test_lifetime_value_day_split_matches_plain_python(spark, rows):
    facts = [(f"O{i}", 1, v, None if t is None else BASE + t, "SHIPPED", c)
             for i, (c, t, v) in enumerate(rows)]
    df = spark.createDataFrame(facts, "order_id string, items_count bigint, order_total decimal(18,2), "
                                      "order_created_at timestamp, order_status string, customer_id string")
    expected = py_ltv([(c, None if t is None else BASE + t, v) for c, t, v in rows], 30)
    got = sorted((tuple(r) for r in kpis.customer_ltv_30d(df).collect()), key=repr)
    assert got == expected
