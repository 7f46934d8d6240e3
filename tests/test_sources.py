"""Envelope ingestion against a plain-Python reading of the same documents, and seeded
generation: determinism under any partitioning, sizes and key validity."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from basketflow.schemas import RECORD_ENVELOPES
from basketflow.sources import envelopes as env
from basketflow.sources import generate as gen
from basketflow.sources.landing import read_landing
from tests.conftest import data_dir

TIME = re.compile(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?))?(Z|[+-]\d{2}:\d{2})?")


def py_time(text):
    m = TIME.fullmatch(text)
    if not m:
        return None
    date, clock, zone = m.groups()
    try:
        value = dt.datetime.fromisoformat(date + "T" + (clock or "00:00:00"))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


def py_ingest(bodies: pd.DataFrame, entity: str, text_fields, number_fields=()):
    """Brute-force reading of the documents: the expected rows."""
    out = []
    for doc_id, body in bodies.drop_duplicates("doc_id")[["doc_id", "body"]].itertuples(index=False):
        try:
            doc = json.loads(body, parse_float=Decimal)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get(entity), list):
            continue
        records = doc[entity]

        def ok(r):
            if not isinstance(r, dict):
                return False
            if any(not isinstance(r.get(f), str) for f in text_fields):
                return False
            for f in number_fields:
                v = r.get(f)
                if isinstance(v, bool) or v is None:
                    return False
                if isinstance(v, str) and not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
                    return False
                if not isinstance(v, (int, Decimal, str)):
                    return False
            return True

        if not all(ok(r) for r in records):
            continue
        for i, r in enumerate(records):
            row = [int(doc_id), i] + [r[f] for f in text_fields if f != "created_at"]
            row += [Decimal(str(r[f])).quantize(Decimal("0.01"), ROUND_HALF_UP) for f in number_fields]
            row.append(py_time(r["created_at"]))
            out.append(tuple(row))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_envelopes_match_plain_python(spark, folder):
    src = data_dir(folder)
    bodies = pd.read_parquet(f"{src}/record_envelopes.parquet")
    envelopes = read_landing(spark, src, "record_envelopes")
    for spec, ingest in ((env.CUSTOMERS, env.ingest_customer_envelopes),
                         (env.PRODUCTS, env.ingest_product_envelopes)):
        expected = py_ingest(bodies[bodies.entity == spec.entity], spec.entity,
                             spec.text_fields, spec.number_fields)
        got = sorted((tuple(r) for r in ingest(envelopes).collect()), key=repr)
        assert got == expected, spec.entity


def test_envelope_rules_on_hand_made_documents(spark):
    # Documents made up for the test, one per rule.
    t0 = dt.datetime(2025, 1, 1)
    rec = '{"customer_id": "C1", "first_name": "A", "last_name": "B", "email": "a@b", "created_at": "2024-01-01"}'
    docs = [
        (1, "customers", t0, '{"customers": [' + rec + "]}"),
        (1, "customers", t0, '{"customers": [' + rec + "]}"),  # a repeated delivery
        (2, "customers", t0, '{"customers": [' + rec.replace('"C1"', "7") + "]}"),
        (3, "customers", t0, '{"customers": [' + rec + ', {"customer_id": null}]}'),
        (4, "customers", t0, '{"customers": []}'),
        (5, "customers", t0, '{"clients": [' + rec + "]}"),
        (6, "customers", t0, '{"customers": [' + rec),
        (7, "customers", t0, "not json at all"),
        (8, "products", t0, '{"products": [{"product_id": "P1", "product_name": "N", "category": "Apparel", '
                            '"price": 10.005, "created_at": "2024-01-01T00:00:00Z", "extra": 1}, '
                            '{"product_id": "P2", "product_name": "N", "category": "Apparel", '
                            '"price": "2.675", "created_at": "2024-01-01 10:00:00+02:00"}]}'),
        (9, "products", t0, '{"products": [{"product_id": "P1", "product_name": "N", "category": "A", '
                            '"price": "about ten", "created_at": "2024-01-01"}]}'),
    ]
    envelopes = spark.createDataFrame(docs, RECORD_ENVELOPES)
    customers = env.ingest_customer_envelopes(envelopes).collect()
    assert [(r["doc_id"], r["record_no"]) for r in customers] == [(1, 0)]
    reasons = {r["doc_id"]: r["reason"] for r in env.check_documents(envelopes, env.CUSTOMERS).collect()}
    assert reasons == {1: None, 2: "invalid_record", 3: "invalid_record", 4: None,
                       5: "missing_record_list", 6: "not_json", 7: "not_json"}
    products = {r["product_id"]: r for r in env.ingest_product_envelopes(envelopes).collect()}
    assert products["P1"]["price"] == Decimal("10.01")
    assert products["P2"]["price"] == Decimal("2.68")
    assert products["P2"]["created_at"] == dt.datetime(2024, 1, 1, 8, 0, 0)


def test_malformed_time_in_accepted_document_fails(spark):
    # Made-up document whose only record has an unreadable time.
    docs = [(1, "customers", dt.datetime(2025, 1, 1),
             '{"customers": [{"customer_id": "C1", "first_name": "A", "last_name": "B", '
             '"email": "a@b", "created_at": "01/02/2024"}]}')]
    with pytest.raises(Exception, match="malformed created_at"):
        env.ingest_customer_envelopes(spark.createDataFrame(docs, RECORD_ENVELOPES)).collect()


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_generation_is_the_same_under_any_partitioning(spark):
    src = data_dir("sf0.01")
    customers = read_landing(spark, src, "customer_records")
    products = read_landing(spark, src, "product_catalog")
    a_c = gen.generate_customers(customers, 50, 7, "2026-01-01 00:00:00")
    b_c = gen.generate_customers(customers.repartition(13), 50, 7, "2026-01-01 00:00:00")
    assert _sorted(a_c) == _sorted(b_c)
    a_p = gen.generate_products(products, 30, 7, "2026-01-01 00:00:00")
    b_p = gen.generate_products(products.repartition(5).coalesce(2), 30, 7, "2026-01-01 00:00:00")
    assert _sorted(a_p) == _sorted(b_p)
    a_o = gen.generate_orders(a_c, a_p, 500, 7, "2026-01-01 00:00:00")
    b_o = gen.generate_orders(b_c.repartition(3), b_p.repartition(7), 500, 7, "2026-01-01 00:00:00")
    assert _sorted(a_o) == _sorted(b_o)
    assert _sorted(a_o) != _sorted(gen.generate_orders(a_c, a_p, 500, 8, "2026-01-01 00:00:00"))


def test_generated_rows_follow_the_rules(spark):
    src = data_dir("odd")
    customers = read_landing(spark, src, "customer_records")
    products = read_landing(spark, src, "product_catalog")
    as_of = dt.datetime(2026, 1, 1)
    c = gen.generate_customers(customers, 1200, 3, "2026-01-01 00:00:00").collect()
    assert len(c) == 1200 and len({r["customer_id"] for r in c}) == 1200
    assert c and all(re.fullmatch(r"CUST-\d{4,}", r["customer_id"]) for r in c)
    assert all(r["email"].count("@") == 1 and r["created_at"] <= as_of for r in c)
    firsts = {(r["first_name"] or "").strip() for r in customers.collect()}
    assert all(r["first_name"] in firsts and r["first_name"] == r["first_name"].strip() for r in c)
    p = gen.generate_products(products, 30, 3, "2026-01-01 00:00:00").collect()
    assert len({r["product_id"] for r in p}) == 30
    assert all(r["category"] in gen.CATEGORIES and r["price"] > 0 for r in p)
    o = gen.generate_orders(customers, products, 500, 3, "2026-01-01 00:00:00").collect()
    assert len(o) == 500 and len({r["order_id"] for r in o}) == 500
    known_c = {r["customer_id"] for r in customers.collect()}
    priced = {r["product_id"] for r in products.collect() if r["price"] is not None}
    for r in o:
        assert re.fullmatch(r"ORD-\d+-[0-9a-f]{8}", r["order_id"])
        assert r["customer_id"] in known_c and r["product_id"] in priced
        assert 1 <= r["quantity"] <= 5 and r["order_total"] == r["unit_price"] * r["quantity"]
        assert as_of - dt.timedelta(days=90) <= r["order_ts"] <= as_of
        assert r["order_status"] in gen.STATUSES and r["created_at"] == as_of


def test_generation_from_empty_tables_is_empty(spark):
    src = data_dir("sf0.001")
    empty_c = read_landing(spark, src, "customer_records").where("false")
    products = read_landing(spark, src, "product_catalog")
    assert gen.generate_customers(empty_c).count() == 0
    assert gen.generate_orders(empty_c, products).count() == 0
