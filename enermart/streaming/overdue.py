"""Alerts for report files that are not there by the end of their due day, from a stream of captures.

Two tables keep the state between batches and restarts: ``arrivals`` has one row for each file that
has come, with its earliest capture, and ``notices`` has every alert and closing that was given out.
A batch merges its captures into the first, works out which files are overdue as of the latest
capture, and gives out what is not yet among the notices of earlier batches.  A batch that is
replayed after a failure rewrites its own notices, so each is given once.

Captures may arrive in any order.  A file whose timely capture is only seen after its alert is
closed like a late one, and is no longer among the overdue files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enermart.functions.dates import bd_offset
from enermart.plans.captures import DEFAULT_LOAD_LAG_BD, LOAD_LAG_BD, bd_sql, expected_files, file_keys
from enermart.sources.tables import MARKET_DOCS, market_docs
from enermart.streaming.merge import merge_into_partitions, path_exists, run_folder, stream_table

FILE = ["source", "feed", "symbol", "file_date"]
NOTICES = "source string, feed string, symbol string, file_date date, notice string, arrived_at timestamp_ntz, batch int"


def first_arrivals(rows: DataFrame) -> DataFrame:
    """One row per file: when it arrived, and when it was last captured."""
    return rows.groupBy("month", *FILE).agg(F.min("arrived_at").alias("arrived_at"), F.max("last_captured_at").alias("last_captured_at"))


def arrivals_of(captures: DataFrame) -> DataFrame:
    seen = file_keys(captures).select(*FILE, F.trunc("file_date", "month").alias("month"), F.col("captured_at").alias("arrived_at"), F.col("captured_at").alias("last_captured_at"))
    return first_arrivals(seen)


def overdue_files(arrivals: DataFrame) -> DataFrame:
    """Expected files that had not arrived when their due day ended, as of the latest capture of any file."""
    today = arrivals.agg(F.to_date(F.max("last_captured_at")).alias("d")).first()["d"]
    lag = F.lit(DEFAULT_LOAD_LAG_BD)
    for feed, days in LOAD_LAG_BD.items():
        lag = F.when(F.col("feed") == feed, F.lit(days)).otherwise(lag)
    expected = expected_files(arrivals).withColumn("due_date", bd_offset("file_date", lag)).where(F.col("due_date") < F.lit(today))
    came = arrivals.select(*[F.col(c).alias(f"_{c}") for c in FILE], "arrived_at")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) if c == "symbol" else F.col(c) == F.col(f"_{c}") for c in FILE]
    late = expected.join(came, same, "left").where(F.col("arrived_at").isNull() | (F.to_date("arrived_at") > F.col("due_date")))
    return late.select(*FILE, "due_date", "arrived_at", F.when(F.col("arrived_at").isNull(), "open").otherwise("closed").alias("status"))


def new_notices(arrivals: DataFrame, given: DataFrame) -> DataFrame:
    """Alerts for overdue files without one, and closings for alerts, new ones too, whose file has come."""
    known = given.select(*FILE, F.col("notice"))
    alerts = overdue_files(arrivals).select(*FILE)
    # Nulls are equal in set operations, as for the symbol of most feeds.
    fresh = alerts.subtract(known.where("notice = 'alert'").select(*FILE))
    alerted = known.where("notice = 'alert'").select(*FILE).union(fresh)
    closed = alerted.intersect(arrivals.select(*FILE)).subtract(known.where("notice = 'closed'").select(*FILE))
    return fresh.withColumn("notice", F.lit("alert")).union(closed.withColumn("notice", F.lit("closed")))


def run_overdue_files(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Drive the stream to completion over what has arrived; state and notices are below ``root``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merge_into_partitions(arrivals_of(batch), f"{root}/arrivals", ["month"], first_arrivals, f"{checkpoint}/staging/{batch_id}")
        notices = f"{root}/notices"
        given = spark.read.schema(NOTICES).parquet(notices) if path_exists(spark, notices) else spark.createDataFrame([], NOTICES)
        found = new_notices(spark.read.parquet(f"{root}/arrivals"), given.where(F.col("batch") < batch_id))
        found.write.mode("overwrite").parquet(f"{notices}/batch={batch_id}")

    (stream.select("source", "feed", "file_date", "path", "captured_at").writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{checkpoint}/state").trigger(availableNow=True).start().awaitTermination())


def stream_overdue_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file that was overdue, with its late arrival, after the stream has read all captures."""
    run = run_folder(spark, "stream_overdue_files")
    run_overdue_files(stream_table(spark, folder, MARKET_DOCS, market_docs(spark, folder).schema), run, run)
    return overdue_files(spark.read.parquet(f"{run}/arrivals"))


# --- reference SQL (DuckDB) used by the tests ------------------------------------

OVERDUE_FILES_SQL = f"""
WITH d AS (SELECT source, feed, file_date, min(captured_at) AS arrived_at,
                  CASE WHEN feed = 'ice_xml' THEN split_part(split_part(path, '/', -1), '_', 1) END AS symbol
           FROM market_docs GROUP BY ALL),
days AS (SELECT source, CAST(unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY)) AS DATE) AS file_date FROM d GROUP BY source),
feeds AS (SELECT DISTINCT source, f.feed, CAST(NULL AS VARCHAR) AS symbol
          FROM d, (VALUES ('futures_json'), ('settle_csv'), ('gas_spot_html'), ('power_spot_html'), ('nodal_xml')) f(feed)
          UNION SELECT DISTINCT source, feed, symbol FROM d WHERE feed = 'ice_xml'),
due AS (SELECT source, feed, symbol, file_date, {bd_sql('file_date', "CASE WHEN feed = 'ice_xml' THEN 3 ELSE 1 END")} AS due_date
        FROM days JOIN feeds USING (source) WHERE isodow(file_date) <= 5)
SELECT due.*, d.arrived_at, CASE WHEN d.arrived_at IS NULL THEN 'open' ELSE 'closed' END AS status
FROM due LEFT JOIN d ON due.source = d.source AND due.feed = d.feed AND due.file_date = d.file_date AND due.symbol IS NOT DISTINCT FROM d.symbol
WHERE due_date < (SELECT CAST(max(captured_at) AS DATE) FROM market_docs)
  AND (d.arrived_at IS NULL OR CAST(d.arrived_at AS DATE) > due_date)
"""
