"""Comparing a DataFrame with the result of reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb

LANDING_TABLES = ("customer_records", "product_catalog", "order_feed", "record_envelopes")


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, decimal.Decimal):
        return ("num", str(value.normalize()) if value == value else "nan")
    if isinstance(value, float):
        return ("num", "nan" if math.isnan(value) else repr(round(value, 9)))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", str(decimal.Decimal(value).normalize()))
    if isinstance(value, str) and value.startswith("{"):
        try:
            return ("json", json.dumps(json.loads(value, parse_float=decimal.Decimal), sort_keys=True,
                                       default=str))
        except ValueError:
            return ("str", value)
    return (type(value).__name__, value)


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False) -> None:
    """The DataFrame and the SQL return the same columns and the same multiset of rows."""
    cols, expected = run_sql(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        got_n = [tuple(_norm(v) for v in r) for r in got]
        exp_n = [tuple(_norm(v) for v in r) for r in expected]
    else:
        got_n, exp_n = normalized(got), normalized(expected)
    assert len(got_n) == len(exp_n), (len(got_n), len(exp_n))
    diffs = [(g, e) for g, e in zip(got_n, exp_n) if g != e]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
