"""Streaming jobs over arriving report captures.

``run_capture_dedupe`` keeps, per path, the earliest capture seen so far in a
table partitioned by feed and file date; ``run_late_restatement`` logs, for
every capture, the days it affects (its own day and the business days on
either side) and has the loaded tables restated; ``run_load_tables`` archives
every capture and rebuilds, from the archive, each table's days whose rows
depend on the new captures, however far those days are from the file date.  All are ``foreachBatch`` merges with checkpoints, so a restart after
a stop neither loses nor repeats rows, whatever the arrival order.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enermart.functions.dates import bd_offset
from enermart.operators.latest import latest_per_key
from enermart.plans import exchange, spot_gas, spot_power
from enermart.plans.futures import gas_futures
from enermart.plans.settlements import basis_swaps, nodal_gas_prices
from enermart.sources.tables import MARKET_DOCS, market_docs, store_by_day
from enermart.streaming.merge import merge_into_partitions, path_exists, remove_own, run_folder, stream_table

DAY_PARTS = ["feed", "file_date"]


def _first_per_path(df: DataFrame) -> DataFrame:
    return latest_per_key(df, ["path"], ["captured_at", "doc_id"], earliest=True)


def run_capture_dedupe(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Drive the de-duplication stream to completion over what has arrived (``availableNow``)."""
    meta = stream.select("path", "doc_id", "source", "feed", "file_date", "captured_at")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_partitions(batch, table, DAY_PARTS, _first_per_path, f"{checkpoint}/staging/{batch_id}")

    (meta.writeStream.foreachBatch(merge).option("checkpointLocation", f"{checkpoint}/state")
         .trigger(availableNow=True).start().awaitTermination())


def stream_dedupe_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming capture de-duplication: one row per path, the earliest capture."""
    run = run_folder(spark, "stream_dedupe_captures")
    schema = market_docs(spark, folder).schema
    run_capture_dedupe(stream_table(spark, folder, MARKET_DOCS, schema), f"{run}/table", run)
    return spark.read.parquet(f"{run}/table").select("path", "doc_id", "captured_at")


def affected_days(captures: DataFrame) -> DataFrame:
    """For each capture, its file date and the business days just before and after it."""
    days = F.array(bd_offset("file_date", -1), F.col("file_date"), bd_offset("file_date", 1))
    return captures.select("doc_id", "source", "feed", "captured_at", F.explode(days).alias("day"))


def restatement_summary(log: DataFrame) -> DataFrame:
    return (log.groupBy("source", "feed", "day")
            .agg(F.count_distinct("doc_id").alias("restatements"),
                 F.max("captured_at").alias("last_captured_at")))


def run_late_restatement(stream: DataFrame, log_table: str, checkpoint: str,
                         restate: Callable[[DataFrame, int], None] | None = None) -> None:
    """Log affected days of every capture; ``restate`` gets each batch and its number to rewrite the loaded tables."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = affected_days(batch.select("doc_id", "source", "feed", "file_date", "captured_at"))
        merge_into_partitions(rows, log_table, ["feed", "day"], lambda d: d.dropDuplicates(["doc_id", "day"]),
                              f"{checkpoint}/staging/{batch_id}")
        if restate is not None:
            restate(batch, batch_id)

    (stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{checkpoint}/state")
           .trigger(availableNow=True).start().awaitTermination())


def stream_late_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Days restated by arriving captures, with how many captures affected each and the latest one."""
    run = run_folder(spark, "stream_late_restatement")
    schema = market_docs(spark, folder).schema
    run_late_restatement(stream_table(spark, folder, MARKET_DOCS, schema), f"{run}/log", run,
                         table_loader(f"{run}/tables", run))
    return restatement_summary(spark.read.parquet(f"{run}/log"))


# --- loading tables from a stream of captures ------------------------------------

def report_days(docs: DataFrame) -> DataFrame:
    """The dates that captures are loaded by, where these are not the file date: one row per dated capture."""
    none = F.lit(None).cast("date")
    gas = spot_gas.report_dates(docs).select("doc_id", none.alias("report_day"), "trade_date", "flow_date")
    power = spot_power.delivery_dates(docs).select("doc_id", F.col("delivery_date").alias("report_day"))
    nodal = exchange.nodal_sale_dates(docs).select("doc_id", F.col("sale_date").alias("report_day"))
    ice = docs.filter(F.col("feed") == "ice_xml").select("doc_id", exchange.file_sale_date().alias("report_day"))
    return gas.unionByName(power.unionByName(nodal).unionByName(ice), allowMissingColumns=True)


def archive_captures(batch: DataFrame, archive: str) -> None:
    """Add every capture that is not in the archive yet, with its content and report days.

    Repeated captures of a path stay, since the tables differ in which one they load.  Stored
    captures are never rewritten, and a batch that is replayed adds only what is missing.  Files
    are divided by feed and sorted by file date, so that a few days can be read without the rest.
    """
    spark = batch.sparkSession
    docs = batch.select("doc_id", "source", "feed", "file_date", "captured_at", "path", "content")
    if path_exists(spark, archive):
        stored = spark.read.parquet(archive).select(F.col("doc_id").alias("stored_id"))
        docs = docs.join(stored, F.col("doc_id").eqNullSafe(F.col("stored_id")), "left_anti")
    (docs.join(report_days(docs), "doc_id", "left").dropDuplicates(["doc_id"])
         .sortWithinPartitions("feed", "file_date").write.mode("append").partitionBy("feed").parquet(archive))


def near_days(captures: DataFrame, *feeds: str) -> DataFrame:
    """Days of a table whose rows depend on files at most one business day away, which is up to three days."""
    used = captures.filter(F.col("feed").isin(*feeds)) if feeds else captures
    return used.select("doc_id", F.explode(F.sequence(F.date_sub("file_date", 3), F.date_add("file_date", 3)))
                       .alias("day"))


def exchange_days(captures: DataFrame) -> DataFrame:
    kept = _first_per_path(captures.filter(F.col("feed") == "ice_xml"))
    return kept.select("doc_id", F.col("report_day").alias("day"))


def nodal_days(captures: DataFrame) -> DataFrame:
    kept = latest_per_key(captures.filter(F.col("feed") == "nodal_xml"), ["source", "file_date"],
                          ["captured_at", "doc_id"], earliest=True)
    first = kept.withColumn("first", exchange.first_of_sale_date("report_day")).filter("first")
    return first.select("doc_id", F.col("report_day").alias("day"))


def power_days(captures: DataFrame) -> DataFrame:
    dated = captures.filter((F.col("feed") == "power_spot_html") & F.col("report_day").isNotNull())
    return (latest_per_key(dated, ["source", "report_day"], ["captured_at", "doc_id"])
            .select("doc_id", F.col("report_day").alias("day")))


def gas_days(captures: DataFrame) -> DataFrame:
    reports = latest_per_key(captures.filter(F.col("feed") == "gas_spot_html"), ["source", "file_date"],
                             ["captured_at", "doc_id"])
    return spot_gas.loaded_slots(reports).withColumn("day", F.col("slot_date"))


class LoadedTable(NamedTuple):
    """A table loaded from captures.

    ``days`` turns archived captures (without content) into rows of
    ``doc_id``, ``day`` and whatever else that day's rows depend on.  A day is
    rebuilt when these rows change, from the captures they name.
    """

    build: Callable[..., DataFrame]
    day_column: str
    days: Callable[[DataFrame], DataFrame] = near_days
    #: Whether ``build`` takes the rows of ``days`` after the captures.
    takes_days: bool = False


def _among(column: str, days: list[dt.date | None]) -> F.Column:
    found = F.col(column).isin([d for d in days if d is not None])
    return F.coalesce(found, F.lit(None in days))


def _distinct_days(df: DataFrame, column: str) -> list[dt.date | None]:
    """Distinct days of a column; their number is bounded by the calendar."""
    return [r[0] for r in df.select(column).distinct().collect()]


def replace_days(rows: DataFrame, days: list[dt.date | None], target: str, day_column: str, staging: str) -> None:
    """Replace ``days`` of the table at ``target`` by the rows that ``rows`` has for them.

    A day that has lost all its rows is replaced by one row that holds only
    the day; :func:`loaded_table` leaves such rows out.
    """
    spark = rows.sparkSession
    stage = f"{staging}/{uuid.uuid4().hex}"
    rows.filter(_among(day_column, days)).write.parquet(stage)
    built = spark.read.parquet(stage)
    full = _distinct_days(built, day_column)
    stored = _distinct_days(spark.read.parquet(target), day_column) if path_exists(spark, target) else []
    emptied = (set(days) & set(stored)) - set(full)
    if emptied:
        only_days = spark.createDataFrame([(d,) for d in emptied], f"{day_column} date")
        built = built.unionByName(only_days, allowMissingColumns=True)
    if full or emptied:
        store_by_day(built, target, day_column)
    remove_own(spark, stage)


def loaded_table(spark: SparkSession, root: str, name: str, day_column: str) -> DataFrame:
    """A table as the streams have loaded it."""
    stored = spark.read.parquet(f"{root}/{name}")
    return stored.dropna("all", subset=[c for c in stored.columns if c != day_column])


def rebuild_days(arrived: DataFrame, archive: str, tables: dict[str, tuple], root: str, staging: str) -> None:
    """Rebuild from the archive every day whose rows depend on the captures that ``arrived``.

    Which days these are follows from comparing the archive with and without
    the new captures, so a batch that is replayed rebuilds the same days.
    """
    spark = arrived.sparkSession
    docs = spark.read.parquet(archive)
    new = arrived.select("doc_id", F.lit(True).alias("new")).distinct()
    captures = docs.drop("content").join(new, "doc_id", "left").persist()
    for name, spec in tables.items():
        table = LoadedTable(*spec)
        now, before = table.days(captures), table.days(captures.filter(F.col("new").isNull()))
        days = _distinct_days(now.subtract(before).union(before.subtract(now)), "day")
        if not days:
            continue
        used = now.filter(_among("day", days))
        ids = used.select("doc_id").distinct()
        # Archive files are sorted by file date, so only the parts in use are read.
        files = _distinct_days(captures.join(ids, "doc_id", "left_semi"), "file_date")
        read = docs.filter(F.col("file_date").isin(files)).join(ids, "doc_id", "left_semi")
        rows = table.build(read, used) if table.takes_days else table.build(read)
        replace_days(rows, days, f"{root}/{name}", table.day_column, staging)
    captures.unpersist()


def default_tables() -> dict[str, LoadedTable]:
    return {
        "gas_futures": LoadedTable(gas_futures, "sale_date", lambda c: near_days(c, "futures_json")),
        "basis_swaps": LoadedTable(basis_swaps, "sales_date", lambda c: near_days(c, "futures_json", "settle_csv")),
        "nodal_gas_prices": LoadedTable(nodal_gas_prices, "sales_date", lambda c: near_days(c, "settle_csv")),
        "exchange_settlements": LoadedTable(exchange.exchange_settlements, "sale_date", exchange_days),
        "nodal_futures": LoadedTable(exchange.nodal_futures, "sale_date", nodal_days),
        "megawatt_daily": LoadedTable(spot_power.megawatt_daily, "delivery_date", power_days),
        "gas_daily": LoadedTable(spot_gas.gas_daily, "report_date", gas_days, takes_days=True),
    }


def table_loader(root: str, checkpoint: str,
                 tables: dict[str, tuple] | None = None) -> Callable[[DataFrame, int], None]:
    """A function that archives a batch of captures and rebuilds the days of every table that it affects."""
    tables = tables or default_tables()
    archive = f"{root}/_archive"

    def load(batch: DataFrame, batch_id: int) -> None:
        archive_captures(batch, archive)
        rebuild_days(batch, archive, tables, root, f"{checkpoint}/staging/{batch_id}")

    return load


def run_load_tables(stream: DataFrame, root: str, checkpoint: str, tables: dict[str, tuple] | None = None) -> None:
    """Archive every arriving capture and rebuild the affected days of every table."""
    (stream.writeStream.foreachBatch(table_loader(root, checkpoint, tables))
           .option("checkpointLocation", f"{checkpoint}/state")
           .trigger(availableNow=True).start().awaitTermination())


def table_summary(spark: SparkSession, root: str, tables: dict[str, tuple]) -> DataFrame:
    """Rows per table and day of the loaded tables."""
    parts = []
    for name, spec in tables.items():
        day_col = LoadedTable(*spec).day_column
        if path_exists(spark, f"{root}/{name}"):
            parts.append(loaded_table(spark, root, name, day_col).groupBy(F.col(day_col).alias("day"))
                         .agg(F.count(F.lit(1)).alias("rows")).withColumn("table", F.lit(name)))
    if not parts:
        return spark.createDataFrame([], "table string, day date, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table", "day", "rows")


def stream_load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every capture into its table; returns rows per table and day of the loaded tables."""
    run = run_folder(spark, "stream_load_tables")
    schema = market_docs(spark, folder).schema
    tables = default_tables()
    run_load_tables(stream_table(spark, folder, MARKET_DOCS, schema), f"{run}/tables", run, tables)
    return table_summary(spark, f"{run}/tables", tables)
