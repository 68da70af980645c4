"""The stored tables hold what their loads return, day by day, also when captures change or a load fails."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from enermart.sources.day_store import manifest, publish, read_days, write_days

DAYS = [dt.date(2019, 1, d) for d in (2, 3, 4)]


def _rows(df) -> Counter:
    return Counter(map(str, df.collect()))


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "tables")


def _table(spark, rows):
    return spark.createDataFrame(rows, "hub string, day date, price int").repartition(2)


def _load(spark, root, rows, name="prices"):
    publish(spark, root, {name: write_days(_table(spark, rows), root, name, "day")})


def test_changed_and_emptied_days(spark, root):
    _load(spark, root, [("a", DAYS[0], 1), ("a", DAYS[1], 2), ("a", DAYS[1], 2), ("b", DAYS[2], None), ("c", None, 3)])
    old = {r["day"]: r["folder"] for r in manifest(spark, root).collect()}
    reader = read_days(spark, root, "prices")
    _load(spark, root, [("a", DAYS[0], 1), ("a", DAYS[1], 2), ("c", None, 3)])
    new = {r["day"]: r["folder"] for r in manifest(spark, root).collect()}
    assert set(new) == {DAYS[0], DAYS[1], None}
    assert [new[d] == old[d] for d in (DAYS[0], DAYS[1], None)] == [True, False, True]
    assert reader.count() == 5  # a reader that began before the load sees what it saw
    assert read_days(spark, root, "prices").count() == 3
    assert [r["price"] for r in read_days(spark, root, "prices", [DAYS[1], DAYS[2]]).collect()] == [2]
    _load(spark, root, [])
    empty = read_days(spark, root, "prices")
    assert empty.count() == 0 and empty.columns == ["hub", "day", "price"]


def test_two_loads_do_not_publish_the_same_version(spark, root, monkeypatch):
    _load(spark, root, [("a", DAYS[0], 1)])
    monkeypatch.setattr("enermart.sources.day_store._versions", lambda spark, root: [])
    with pytest.raises(Exception, match="already exists"):
        _load(spark, root, [("a", DAYS[0], 2)])


def test_small_days_are_written_by_several_tasks(spark, root):
    # Made-up prices: a few kilobytes for each of 40 days.
    day = F.date_add(F.lit(DAYS[0]), (F.col("id") % 40).cast("int")).alias("day")
    table = spark.range(8000).select(F.sha2(F.col("id").cast("string"), 256).alias("hub"), day, F.col("id").alias("price"))
    entries = write_days(table, root, "prices", "day")
    parts = {name.split("-")[1] for e in entries for name in os.listdir(e.folder) if name.startswith("part-")}
    assert len(entries) == 40 and len(parts) > 1
