"""Stored tables and order stores: what readers see while tables are written, replaced and compacted."""

from __future__ import annotations

import pytest

from basketflow.plans.incremental import OrderStore, compacted_months
from basketflow.schemas import ORDER_FEED
from basketflow.sources.landing import read_table
from basketflow.sources.sinks import materialize_table
from basketflow.sources.tables import StoredTables
from tests.fixtures import ts


def ids(df):
    return sorted(r.id for r in df.collect())


def test_a_failed_write_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "numbers")
    materialize_table(spark.range(5), path)
    with pytest.raises(Exception, match="broken row"):
        materialize_table(spark.range(9).selectExpr("if(id = 7, raise_error('broken row'), id) AS id"), path)
    assert ids(read_table(spark, path)) == [0, 1, 2, 3, 4]


def test_tables_switch_together_and_old_frames_keep_reading(spark, tmp_path):
    tables = StoredTables(spark, str(tmp_path / "shop"))
    tables.publish({"a": tables.write("a", spark.range(1)), "b": tables.write("b", spark.range(2))}, marks={"day": 1})
    before = tables.read("a")
    new = {"a": tables.write("a", spark.range(3)), "b": tables.write("b", spark.range(4))}
    reader = StoredTables(spark, str(tmp_path / "shop"))
    assert (ids(reader.read("a")), ids(reader.read("b")), reader.mark("day")) == ([0], [0, 1], 1)
    tables.publish(new, {"c": tables.write("c", spark.range(1))}, {"day": 2})
    assert (ids(reader.read("a")), ids(reader.read("b")), reader.mark("day")) == ([0, 1, 2], [0, 1, 2, 3], 2)
    assert ids(before) == [0] and reader.names() == ["a", "b", "c"]
    assert len(reader.unused_folders()) == 2
    reader.discard_unpublished()  # it wrote nothing, so nothing goes
    assert len(reader.unused_folders()) == 2
    tables.discard_unpublished()
    assert reader.unused_folders() == [] and ids(reader.read("a")) == [0, 1, 2]
    with pytest.raises(FileNotFoundError):
        reader.read("d")


def test_an_unfinished_list_is_passed_over(spark, tmp_path):
    tables = StoredTables(spark, str(tmp_path))
    tables.replace("a", spark.range(2))
    (tmp_path / "_published" / "2.json").write_text('{"tables": {')
    assert ids(tables.read("a")) == [0, 1]
    tables.replace("a", spark.range(3))
    assert ids(tables.read("a")) == [0, 1, 2]


def feed(spark, *rows):
    """Feed rows (order, status, time, landing time, batch); the other fields are alike."""
    return spark.createDataFrame([(o, "C1", "P1", "2", "1.50", "3.00", s, t, None, ts(landed), b) for o, s, t, landed, b in rows], ORDER_FEED)


ROWS = [
    ("O1", "PROCESSING", "2025-01-10 00:00:00", "2025-01-11", 1),
    ("O1", "SHIPPED", "2025-01-12 00:00:00", "2025-01-12", 2),
    ("O1", "SHIPPED", "2025-01-12 00:00:00", "2025-01-12", 2),
    ("O2", "PROCESSING", "2025-01-20 00:00:00", "2025-01-21", 3),
    ("O1", "DELIVERED", "2025-02-02 00:00:00", "2025-02-03", 8),
    (None, "SHIPPED", "2025-02-02 00:00:00", "2025-02-03", 8),
    (None, "DELIVERED", "2025-02-03 00:00:00", "2025-02-03", 9),
]


@pytest.mark.parametrize("step", [1, 3, 100])
def test_compaction_keeps_the_preferred_rows(spark, tmp_path, step):
    rows, store = feed(spark, *ROWS), str(tmp_path / "orders")
    found = sorted(map(tuple, compacted_months(spark, rows, store, step).collect()))
    assert [tuple(map(str, r)) for r in found] == [("2025-01", "4", "1", "3.00"), ("2025-02", "3", "2", "6.00")]
    orders = OrderStore(spark, store)
    assert sorted((str(r.order_id), r.order_status) for r in orders.orders().collect()) == [
        ("None", "DELIVERED"), ("O1", "DELIVERED"), ("O2", "PROCESSING")]
    assert orders.rows().count() == 3 and orders.tables.unused_folders() == []
    orders.compact()
    assert orders.rows().count() == 3


def test_adding_rows_touches_no_earlier_file_and_survives_a_compaction(spark, tmp_path):
    one, other = OrderStore(spark, str(tmp_path)), OrderStore(spark, str(tmp_path))
    one.add(feed(spark, *ROWS[:3]))
    files = set(one.rows().inputFiles())
    one.add(feed(spark, *ROWS[3:4]))
    assert files < set(one.rows().inputFiles())
    # Another writer adds a row while the store is compacted.
    written = one.tables.write

    def write_and_add(name, df):
        folder = written(name, df)
        other.add(feed(spark, *ROWS[4:5]))
        return folder

    one.tables.write = write_and_add
    one.compact()
    assert {r.order_id: r.order_status for r in one.orders().collect()} == {"O1": "DELIVERED", "O2": "PROCESSING"}
    assert one.rows().count() == 3
