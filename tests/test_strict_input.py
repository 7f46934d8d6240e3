"""Text that only looks valid, late documents and unreadable logs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketflow.functions.amounts import parse_quantity
from basketflow.functions.times import parse_time_text
from basketflow.sources import envelopes
from basketflow.streaming.envelopes import land_envelope_batch
from basketflow.sources.tables import StoredTables

BODY = ('{"customers": [{"customer_id": "CUST-1", "first_name": "a", "last_name": "b", "email": "a@b.example", '
        '"created_at": "2025-01-01"}]}')


def _documents(spark, *rows):
    return spark.createDataFrame(rows, "doc_id long, entity string, received_at timestamp, body string")


def test_a_final_line_break_is_not_ignored(spark):
    row = spark.range(1).select(parse_quantity(F.lit("5\r")).alias("q"), parse_time_text(F.lit("2025-01-01\n")).alias("t")).first()
    assert row.q is None and row.t is None


def test_text_after_a_document_rejects_it(spark):
    at = dt.datetime(2025, 1, 1)
    docs = _documents(spark, (1, "customers", at, BODY), (2, "customers", at, BODY + " more"), (3, "customers", at, BODY + BODY),
                      (4, "customers", at, BODY + ", 1"))
    found = {r.doc_id: r.reason for r in envelopes.check_documents(docs, envelopes.CUSTOMERS).collect()}
    assert found == {1: None, 2: "not_json", 3: "not_json", 4: "not_json"}


def test_late_documents_land_once_and_replays_change_nothing(spark, tmp_path):
    new, late = dt.datetime(2025, 3, 20), dt.datetime(2025, 3, 10)
    target = str(tmp_path / "landing")
    first = _documents(spark, (1, "customers", new, BODY))
    second = _documents(spark, (1, "customers", new, BODY), (2, "customers", late, BODY))
    for number, batch in ((0, first), (1, second), (1, second)):
        land_envelope_batch(batch, number, target)
    assert sorted(r.doc_id for r in spark.read.parquet(f"{target}/customers").collect()) == [1, 2]


def test_an_unreadable_list_is_not_an_empty_store(spark, tmp_path):
    (tmp_path / "_published").mkdir()
    (tmp_path / "_published" / "1.json").write_text("not a list\n")
    with pytest.raises(ValueError):
        StoredTables(spark, str(tmp_path)).mark("last_batch")
    assert StoredTables(spark, str(tmp_path / "new")).mark("last_batch") is None
