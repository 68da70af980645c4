"""Tables stored by day under one root, with a manifest that says which days and folders make them up.

A load writes its days to a new folder that no reader knows yet.  ``publish`` then puts out a new
version of the manifest, for all tables of the load at once and as a single file, so readers see
either the state before the load or the state after it::

    <root>/<table>/<load>/_day=2019-01-08/...   rows of one day, as one load has written them
    <root>/_manifest/<version>/...              one row per table and day

Days whose rows are as they were keep their old folder, and if no day has changed, nothing is
published.  A day that is not in the new load is not in the new manifest.  Folders that only older
versions name stay, so readers that began before a load can finish.  One load publishes at a
time: a second one that has read the same version fails when it tries to publish the next.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enermart.streaming.merge import folder_names, path_exists, remove_own

SMALLEST_SHARE = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
MANIFEST = "table_name string, day date, rows bigint, digest string, folder string, columns string, failure string"


class StoredDay(NamedTuple):
    """One row of the manifest.

    A table without rows has one entry without a folder, which keeps its columns.  ``failure``
    is set in one more entry of a table whose latest load failed.
    """

    table_name: str
    day: object
    rows: int
    digest: str | None
    folder: str | None
    columns: str | None
    failure: str | None = None


def _versions(spark: SparkSession, root: str) -> list[str]:
    folder = f"{root}/_manifest"
    return [v for v in folder_names(spark, folder) if path_exists(spark, f"{folder}/{v}/_SUCCESS")]


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """The latest published manifest; without rows if there is none."""
    found = _versions(spark, root)
    return spark.read.schema(MANIFEST).parquet(f"{root}/_manifest/{found[-1]}") if found else spark.createDataFrame([], MANIFEST)


@contextmanager
def _small_shares(spark: SparkSession) -> Iterator[None]:
    """Let adaptive execution share out even a few kilobytes over all cores."""
    before = spark.conf.get(SMALLEST_SHARE)
    spark.conf.set(SMALLEST_SHARE, "16KB")
    try:
        yield
    finally:
        spark.conf.set(SMALLEST_SHARE, before)


def write_days(table: DataFrame, root: str, name: str, day_column: str) -> list[StoredDay]:
    """Write a whole table by day to a new folder; the entries are for ``publish``.

    Their number is that of the days.  Large days are shared out over several files.  Small
    days are shared out over all tasks, since each takes a file and files take longer than bytes.
    """
    spark, folder, columns = table.sparkSession, f"{root}/{name}/{uuid.uuid4().hex}", table.schema.json()
    rows = table.withColumn("_day", F.col(day_column))
    with _small_shares(spark):
        rows.hint("rebalance", "_day").write.partitionBy("_day").parquet(folder)
    written = spark.read.schema(rows.schema).parquet(folder)
    digest = F.sum(F.xxhash64(*table.columns).cast("decimal(20,0)")).cast("string")
    days = written.groupBy(F.col(day_column).alias("day")).agg(F.count(F.lit(1)).alias("rows"), digest.alias("digest")).collect()
    part = lambda day: "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
    found = [StoredDay(name, d["day"], d["rows"], d["digest"], f"{folder}/_day={part(d['day'])}", columns) for d in days]
    return found or [StoredDay(name, None, 0, None, None, columns)]


def publish(spark: SparkSession, root: str, loaded: dict[str, list[StoredDay]], failures: dict[str, str] | None = None) -> None:
    """Replace the tables in ``loaded`` by their new days; failed ones keep what they had, with the reason."""
    failures = failures or {}
    before = [StoredDay(*row) for row in manifest(spark, root).collect()]
    old = {(e.table_name, e.day, e.rows, e.digest, e.columns): e for e in before if e.failure is None}
    after = [e for e in before if e.table_name not in loaded and (e.failure is None or e.table_name not in failures)]
    after += [StoredDay(name, None, 0, None, None, None, reason) for name, reason in failures.items()]
    for entry in (e for entries in loaded.values() for e in entries):
        same = old.get((entry.table_name, entry.day, entry.rows, entry.digest, entry.columns))
        if same and entry.folder:
            remove_own(spark, entry.folder)
        after.append(same or entry)
    if set(after) != set(before):
        version = len(_versions(spark, root))
        spark.createDataFrame(after, MANIFEST).coalesce(1).write.parquet(f"{root}/_manifest/{version:08d}")


def read_days(spark: SparkSession, root: str, name: str, days: Iterable | None = None) -> DataFrame:
    """A table as last published, or only some of its days; other days are not opened."""
    entries = [StoredDay(*row) for row in manifest(spark, root).where((F.col("table_name") == name) & F.col("failure").isNull()).collect()]
    if not entries:
        raise ValueError(f"no table {name} has been published under {root}")
    schema = T.StructType.fromJson(json.loads(entries[0].columns))
    wanted = None if days is None else set(days)
    folders = [e.folder for e in entries if e.folder and (wanted is None or e.day in wanted)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
