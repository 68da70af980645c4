"""Streaming current LMP prices: later captures replace earlier ones, in any arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enermart.operators.latest import latest_per_key
from enermart.plans.lmp import PRICE_KEY
from enermart.sources.tables import LMP_ROWS, lmp_rows
from enermart.streaming.merge import merge_into_partitions, run_folder, stream_table

PRICE_COLUMNS = PRICE_KEY + ["opr_date", "mw", "doc_id", "captured_at"]


def _latest(df: DataFrame) -> DataFrame:
    return latest_per_key(df, PRICE_KEY + ["interval_day"], ["captured_at", "doc_id"])


def run_lmp_latest(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Upsert each micro-batch's latest prices into the stored table, partitioned by operating day.

    The latest version per key is taken once, over the stored prices and the
    batch together, so prices are shuffled once for it.
    """
    # The partition column derives from the key, so a key always lives in exactly one partition.
    rows = stream.select(*PRICE_COLUMNS, F.to_date("interval_start_gmt").alias("interval_day"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_partitions(batch, table, ["interval_day"], _latest, f"{checkpoint}/staging/{batch_id}", within=True)

    (rows.writeStream.foreachBatch(merge).option("checkpointLocation", f"{checkpoint}/state")
         .trigger(availableNow=True).start().awaitTermination())


def stream_lmp_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current price per node, market, type and interval, maintained from a stream of archive rows."""
    run = run_folder(spark, "stream_lmp_latest")
    schema = lmp_rows(spark, folder).schema
    run_lmp_latest(stream_table(spark, folder, LMP_ROWS, schema), f"{run}/table", run)
    return spark.read.parquet(f"{run}/table").select(*PRICE_KEY, "mw", "doc_id", "captured_at")
