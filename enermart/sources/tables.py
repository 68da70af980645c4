"""Reading the stored input tables and writing date-partitioned outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enermart.session import table_path

MARKET_DOCS = "market_docs"
LMP_ROWS = "lmp_rows"
SITE_PAGES = "site_pages"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def market_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MARKET_DOCS)


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """Spread rows by ``keys`` over ``spark.sql.shuffle.partitions`` tasks before CPU-heavy work on them.

    Decoding costs far more than moving the raw rows.  The count is explicit, so
    adaptive execution keeps it instead of merging partitions that are small in
    bytes but slow to decode, and a following aggregate or window on ``keys``
    reuses the partitioning.  The plan is the same for every size of input.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def spread_evenly(df: DataFrame, *keys: str, rows_each: int = 500_000) -> DataFrame:
    """Spread rows by ``keys`` over as many tasks as it takes for each to get about ``rows_each`` rows.

    For aggregates that keep nearly every row: what one task holds stays the same as the input grows.
    The rows are counted first, which for stored tables reads only the ends of their files.
    """
    return df.repartition(max(df.count() // rows_each + 1, df.sparkSession.sparkContext.defaultParallelism), *keys)


def lmp_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LMP_ROWS)


def site_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SITE_PAGES)


def store_by_day(df: DataFrame, path: str, day_column: str, *, extra_partitions: tuple[str, ...] = ()) -> None:
    """Write ``df`` partitioned by day, replacing only the days present in ``df``.

    Dynamic partition overwrite makes a rerun of the same days idempotent:
    every day partition that ``df`` holds is rewritten whole, every other day
    is left alone.  ``df`` must therefore hold complete days.  The days are
    spread over a set number of tasks: many small files take long to write
    however few bytes they hold.
    """
    cols = [*extra_partitions, day_column]
    (spread_by(df, *cols)
       .sortWithinPartitions(*cols)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*cols)
       .parquet(path))
