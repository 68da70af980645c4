"""Streaming jobs equal their batch counterparts whatever the arrival order and batch boundaries."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from enermart.plans import lmp
from enermart.sources.tables import market_docs
from enermart.streaming import captures as scap
from enermart.streaming import prices


def _split_into_files(df, folder: str, parts: int, seed: int) -> None:
    """Write ``df`` as ``parts`` files whose modification order is shuffled."""
    tagged = df.withColumn("_part", (F.abs(F.hash(*df.columns[:1], F.rand(seed))) % parts).cast("int"))
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    for i, part in enumerate(order):
        (tagged.filter(F.col("_part") == part).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"in-{i:03d}")))


def _stream_parts(spark, folder, schema, parts):
    # Each written part is moved under one input folder so the file source sees them in order.
    src = os.path.join(folder, "input")
    os.makedirs(src, exist_ok=True)
    n = 0
    for i in range(parts):
        part_dir = os.path.join(folder, f"in-{i:03d}")
        for f in sorted(os.listdir(part_dir)):
            if f.endswith(".parquet"):
                os.link(os.path.join(part_dir, f), os.path.join(src, f"{n:05d}.parquet"))
                n += 1
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="enermart-stream-")


def _stream_parts_again(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(folder, "input"))


def test_stream_lmp_latest_equals_batch(spark, sf001, run_dir):
    rows = lmp.lmp_rows(spark, sf001)
    _split_into_files(rows, run_dir, 4, seed=11)
    stream = _stream_parts(spark, run_dir, rows.schema, 4)
    prices.run_lmp_latest(stream, f"{run_dir}/table", f"{run_dir}/ck")
    cols = lmp.PRICE_KEY + ["mw", "doc_id", "captured_at"]
    got = spark.read.parquet(f"{run_dir}/table").select(*cols)
    want = lmp.lmp_latest_prices(spark, sf001).select(*cols)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def _in_turn(spark, folder, batches):
    """A stream that brings each of ``batches`` in a micro-batch of its own."""
    for i, batch in enumerate(batches):
        batch.coalesce(1).write.parquet(os.path.join(folder, f"in-{i:03d}"))
    return _stream_parts(spark, folder, batches[0].schema, len(batches))


def _same_rows(got, want):
    assert want.count() > 0
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*want.columns)).count() == 0


def test_day_without_rows_is_emptied(spark, run_dir):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "source string, n int") \
        .withColumn("day", F.date_add(F.lit("2019-01-08").cast("date"), F.col("n")))
    days = [r["day"] for r in rows.orderBy("n").collect()]
    scap.replace_days(rows, days, f"{run_dir}/t", "day", f"{run_dir}/staging")
    scap.replace_days(rows.filter("n > 2"), days[:1], f"{run_dir}/t", "day", f"{run_dir}/staging")
    assert [r["source"] for r in scap.loaded_table(spark, run_dir, "t", "day").collect()] == ["b"]


def test_archived_captures_are_never_rewritten(spark, sf0001, run_dir):
    docs = market_docs(spark, sf0001)
    archive = f"{run_dir}/archive"
    files = lambda: {os.path.join(d, f) for d, _, found in os.walk(archive) for f in found if f.endswith(".parquet")}
    scap.archive_captures(docs.filter("feed != 'ice_xml'"), archive)
    first = files()
    scap.archive_captures(docs, archive)
    both = files()
    scap.archive_captures(docs, archive)
    assert first < both == files()
    assert sorted(r[0] for r in spark.read.parquet(archive).select("doc_id").collect()) == sorted(r[0] for r in docs.select("doc_id").collect())
