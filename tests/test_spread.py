"""Spreading inputs over the cores before CPU-heavy work."""

from __future__ import annotations

import os

from enermart.plans import lmp
from enermart.sources.tables import spread_by, spread_evenly


def test_narrow_input_is_hash_partitioned_into_a_fixed_count(spark, tmp_path):
    path = os.path.join(tmp_path, "one_file")
    spark.range(0, 1000).selectExpr("id", "id % 7 AS k").coalesce(1).write.parquet(path)
    narrow = spark.read.parquet(path)
    assert narrow.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism
    spread = spread_by(narrow, "k")
    assert spread.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Every key lands in exactly one partition, and no row is lost or repeated.
    per_part = spread.rdd.mapPartitions(lambda rows: [sorted({r["k"] for r in rows})]).collect()
    keys = [k for part in per_part for k in part]
    assert sorted(keys) == list(range(7))
    assert sorted(r["id"] for r in spread.collect()) == list(range(1000))


def test_wide_input_gets_the_same_plan(spark, tmp_path):
    path = os.path.join(tmp_path, "many_files")
    parts = spark.sparkContext.defaultParallelism * 2
    spark.range(0, 1000, numPartitions=parts).selectExpr("id", "id % 7 AS k").write.parquet(path)
    spread = spread_by(spark.read.parquet(path), "k")
    assert spread.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_more_rows_get_more_tasks(spark):
    least = spark.sparkContext.defaultParallelism
    few, many = spark.range(100).selectExpr("id", "id % 50 AS k"), spark.range(10_000).selectExpr("id", "id % 50 AS k")
    assert spread_evenly(few, "k", rows_each=100).rdd.getNumPartitions() == least
    spread = spread_evenly(many, "k", rows_each=100)
    assert spread.rdd.getNumPartitions() == 101
    assert sorted(r["id"] for r in spread.collect()) == list(range(10_000))


def test_inventory_spreads_lines_by_their_number(spark, tmp_path, monkeypatch):
    asked = []
    monkeypatch.setattr(lmp, "spread_evenly", lambda df, *keys: asked.append(keys) or spread_evenly(df, *keys, rows_each=2))
    # Made-up lines of one archive; each comes twice.
    spark.sql("""SELECT 'a' AS doc_id, concat('m', id % 2) AS member, concat('n', id % 10) AS node, timestamp_ntz'2019-01-01 08:00:00' AS interval_start_gmt,
                 date'2019-01-01' AS opr_date, timestamp_ntz'2019-01-03 00:00:00' AS captured_at FROM range(20)""").write.parquet(f"{tmp_path}/lmp_rows.parquet")
    found = lmp.lmp_archive_inventory(spark, str(tmp_path)).collect()
    assert [(r["members"], r["rows"], r["duplicate_rows"], r["lag_days"]) for r in found] == [(2, 20, 10, 2)]
    assert asked == [("doc_id", "member", "node")]
