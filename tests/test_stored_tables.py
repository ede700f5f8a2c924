"""Stored tables, updates by column, numbering and features as known at a time, on small rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tessera.operators.corrections import update_from
from tessera.operators.numbering import number_rows
from tessera.operators.timestamps import day_before, shift_to
from tessera.operators.training_sets import History, as_known
from tessera.sources import stored
from tessera.sources.stored import StoredTable


def test_loads_publish_whole_versions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), "id int, name string")
    rows = lambda *ids: spark.createDataFrame([(i, f"n{i}") for i in ids], "id int, name string")
    ids = lambda: sorted(r.id for r in table.read().collect())
    assert ids() == [] and table.append(rows(1, 2)) == 2 and table.append(rows(2)) == 1 and ids() == [1, 2, 2]
    with pytest.raises(PySparkException):
        table.replace(rows(5, 6).withColumn("name", F.when(F.col("id") == 6, F.raise_error(F.lit("broken"))).otherwise("x")))
    assert ids() == [1, 2, 2]
    assert table.replace(table.read().filter("id = 2")) == 2 and ids() == [2, 2]
    rows(7).write.parquet(str(tmp_path / "inbox/a"))
    read = lambda files: spark.read.schema(table.schema).parquet(*files)
    assert table.load(str(tmp_path / "inbox"), read) == 1 and table.load(str(tmp_path / "inbox"), read) == 0
    rows(8).write.parquet(str(tmp_path / "inbox/b"))
    assert table.load(str(tmp_path / "inbox"), read, matching="/b/") == 1 and ids() == [2, 2, 7, 8]
    assert table.load(str(tmp_path / "inbox"), read, force=True) == 2 and ids() == [7, 8]
    assert table.load(str(tmp_path / "inbox"), read) == 0


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path, monkeypatch):
    stored.publish(spark, str(tmp_path), ["a"])
    monkeypatch.setattr(stored, "list_names", lambda *_: [])
    with pytest.raises(Exception, match="exist"):
        stored.publish(spark, str(tmp_path), ["b"])
    monkeypatch.undo()
    assert stored.published(spark, str(tmp_path)) == ["a"]


def test_only_named_columns_of_matching_rows_change(spark):
    rows = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "c", None), (None, "d", 4), (1, "e", 5)], "id int, name string, n int")
    source = spark.createDataFrame([(1, "new", 10), (3, None, None), (None, "never", 0)], "id int, name string, n int")
    found = update_from(rows, source, ["id"], ["name"], changed="changed")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, "new", 1, True), (2, "b", 2, False), (3, None, None, True), (None, "d", 4, False), (1, "new", 5, True)], key=str)
    limited = update_from(rows, source, ["id"], ["name", "n"], where=F.col("n") > 1)
    assert sorted(map(tuple, limited.collect()), key=str) == sorted(
        [(1, "a", 1), (2, "b", 2), (3, "c", None), (None, "d", 4), (1, "new", 10)], key=str)
    with pytest.raises(ValueError, match="2 rows"):
        update_from(rows, source.union(source.filter("id = 1")), ["id"], ["name"])


def test_numbers_follow_the_order_without_gaps(spark):
    random.seed(4)
    rows = [(random.choice(["big"] * 5 + ["b", None]), n, random.choice([None, n])) for n in range(500)]
    random.shuffle(rows)
    table = spark.createDataFrame(rows, "kind string, n int, value int").repartition(7)
    found = number_rows(table, ["n"], totals={"total": "value"}).orderBy("row_no").collect()
    total = 0
    for number, (row, want) in enumerate(zip(found, sorted(rows, key=lambda r: r[1]), strict=True), 1):
        total += want[2] or 0
        assert tuple(row) == (*want, number, 500, total)
    for row in number_rows(table, ["n"], ["kind"], name="place").collect():
        own = sorted(n for kind, n, _ in rows if kind == row.kind)
        assert (row.place, row.place_last) == (own.index(row.n) + 1, len(own))
    assert number_rows(table.limit(0), ["n"]).collect() == []


def test_features_use_nothing_later(spark):
    random.seed(2)
    start = dt.datetime(2025, 1, 1)
    time = lambda: random.choice([None] + [start + dt.timedelta(hours=6 * random.randrange(40))] * 9)
    spine = [(n, random.choice([1, 1, 1, 2, 3, None]), time()) for n in range(60)]
    events = [(random.choice([1, 1, 2, None]), time(), n, random.choice([None, n * 0.5])) for n in range(200)]
    history = spark.createDataFrame(events, "who int, seen timestamp_ntz, n int, amount double")
    found = as_known(spark.createDataFrame(spine, "id int, who int, at timestamp_ntz"), "who", "at", [
        History(history, "who", "seen", {"rows": F.lit(1)}, {"last": F.struct("seen", "n")}),
        History(history.filter("n % 2 = 0"), "who", "seen", {"total": F.col("amount")})]).collect()
    assert len(found) == len(spine)
    for row in found:
        known = [e for e in events if row.who is not None and row.at and e[0] == row.who and e[1] and e[1] <= row.at]
        last = max(((e[1], e[2]) for e in known), default=None)
        assert (row.rows, row.last and tuple(row.last)) == (len(known), last)
        assert row.total == sum(e[3] or 0 for e in known if e[2] % 2 == 0)


def test_times_move_to_another_date(spark):
    times = [dt.datetime(2024, 2, 29, 23, 59, 59, 999999), dt.datetime(2025, 1, 1, 0, 0), None]
    rows = spark.createDataFrame([(t,) for t in times], "at timestamp_ntz")
    as_of = dt.datetime(2026, 6, 30, 12)
    moved = shift_to(rows, "at", as_of, "moved").withColumn("yesterday", day_before("at", as_of)).collect()
    assert {r.moved - r.at for r in moved if r.at} == {dt.timedelta(days=544)}
    assert dt.timedelta(days=1) <= as_of - max(r.moved for r in moved if r.at) < dt.timedelta(days=2)
    assert [r.yesterday for r in moved] == [dt.datetime.combine(dt.date(2026, 6, 29), t.time()) if t else None for t in times]
