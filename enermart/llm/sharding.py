"""Shards that each match the corpus mixture, by proportional stratified interleaving.

Rows are shuffled within their source by a seeded hash and get the fractional
rank (rank - 1/2) / size of the source.  Sorting all rows by that fraction
interleaves the sources in proportion; cutting the order into equal parts gives
shards whose row counts differ by at most one and whose mixture is the corpus's.

Both rankings are exact and spread: rows fall into buckets by hash or fraction,
are numbered within the bucket, and take the number of rows in earlier buckets
as their start.  No source and no shard is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 50_000


def _before(counts: DataFrame, within: list[str], bucket: str) -> DataFrame:
    """Rows in earlier buckets, from the number of rows in each."""
    order = Window.partitionBy(*within).orderBy(bucket)
    return counts.withColumn("before", F.sum("n").over(order) - F.col("n"))


def cut(position: Column, total: int, parts: int) -> tuple[Column, Column]:
    """Part and place in it of each position, for parts of sizes that differ by at most one."""
    small, larger = divmod(total, parts)
    edge = larger * (small + 1)
    early = position < edge
    at = position - edge
    part = F.when(early, F.floor(position / (small + 1))).otherwise(larger + F.floor(at / max(1, small)))
    slot = F.when(early, position % (small + 1)).otherwise(at % max(1, small))
    return part.cast("int"), slot.cast("long")


def interleave(rows: DataFrame, shards: int, source: str = "source", identity: tuple[str, ...] = ("doc_id",), seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row; columns of these names are replaced.

    ``identity`` names the columns that tell rows apart; rows equal in all of
    them may swap places.  Rows without a source form a source of their own.
    An empty table stays empty.
    """
    total = rows.count()
    buckets = max(1, -(-total // BUCKET_ROWS))
    width = -(-(1 << 63) // buckets)
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 1)
    named = rows.select(F.struct(*rows.columns).alias("row"), F.concat(F.lit("="), F.col(source).cast("string")).alias("stratum"), key.alias("h"), *[F.col(c).alias(f"i{k}") for k, c in enumerate(identity)])
    ties = [f"i{k}" for k in range(len(identity))]
    dealt = named.fillna("", ["stratum"]).withColumn("bucket", F.expr(f"h div {width}") if buckets > 1 else F.lit(0).cast("long"))
    counts = _before(dealt.groupBy("stratum", "bucket").agg(F.count("*").alias("n")), ["stratum"], "bucket")
    counts = counts.select("stratum", "bucket", "before", F.sum("n").over(Window.partitionBy("stratum")).alias("size"))
    ranked = (
        dealt.withColumn("k", F.row_number().over(Window.partitionBy("stratum", "bucket").orderBy("h", *ties)))
        .join(counts, ["stratum", "bucket"])
        .withColumn("odd", 2 * (F.col("before") + F.col("k")) - 1)
        .select("row", "stratum", "h", *ties, (F.col("odd") / F.col("size")).alias("fraction"), F.expr(f"odd * {buckets} div (2 * size)").alias("range"))
    )
    starts = _before(ranked.groupBy("range").agg(F.count("*").alias("n")), [], "range").select("range", "before")
    placed = (
        ranked.withColumn("k", F.row_number().over(Window.partitionBy("range").orderBy("fraction", F.xxhash64("stratum"), "stratum", "h", *ties)))
        .join(starts, "range")
        .withColumn("position", F.col("before") + F.col("k") - 1)
    )
    shard, slot = cut(F.col("position"), total, shards)
    return placed.select(*[F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")], shard.alias("shard"), slot.alias("slot"))
