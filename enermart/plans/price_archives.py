"""Load the day-ahead price table straight from downloaded archives."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enermart.plans.lmp import TRADING_HUBS, day_ahead_hub_prices
from enermart.sources.day_store import publish, read_days, write_days
from enermart.sources.zipped_csv import read_archives
from enermart.streaming.merge import remove_own

PRICES, AUDIT = "lmp_day_ahead", "lmp_archive_audit"


def archive_audit(rows: DataFrame) -> DataFrame:
    """What couldn't be read, in the columns of the load audit, with the archive and member."""
    return rows.where("error is not null").select(
        F.lit("lmp_archive").alias("feed"), F.to_date("captured_at").alias("day"), F.lit("unreadable").alias("outcome"),
        F.col("error").alias("reason"), F.lit(1).cast("bigint").alias("rows"), "doc_id", "member")


def store_archive_prices(archives: DataFrame, root: str) -> DataFrame:
    """Publish the prices of all ``archives`` by day under ``root``, with the audit of what was damaged; returns the prices as stored.

    Every archive is decoded once.
    """
    spark, stage = archives.sparkSession, f"{root}/_staged/{uuid.uuid4().hex}"
    read_archives(archives, only={"market_run_id": ["DAM"], "node": TRADING_HUBS}).write.parquet(stage)
    rows = spark.read.parquet(stage)
    prices = day_ahead_hub_prices(rows.where("error is null"))
    publish(spark, root, {PRICES: write_days(prices, root, PRICES, "day"), AUDIT: write_days(archive_audit(rows), root, AUDIT, "day")})
    remove_own(spark, stage)
    return read_days(spark, root, PRICES)
