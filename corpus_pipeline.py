"""A training corpus from raw documents, in stages that each read what the one before has written.

Every stage but the last takes documents and returns documents, with the same columns.
A stage's Python steps run when its result is written.  Whole texts make large rows, so
each stage sets the session to hand few of them to Python at once, and leaves it so.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enermart.llm import decontamination, jaccard_join, packing, quality_rules, suffix_dedup
from enermart.llm.common import BATCH_ROWS, ROWS_SETTING, read_table, stored

POLICY = "web-2"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    @wraps(stage)
    def begun(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(ROWS_SETTING, BATCH_ROWS)
        return stage(spark, docs, sf_dir)

    return begun


@in_small_batches
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality policy rejects."""
    judged = quality_rules.ledger(docs.select(F.struct(*docs.columns).alias("doc"), "text"))
    return judged.where(quality_rules.passes(POLICY, F.col("ledger.failures"))).select("doc.*")


@in_small_batches
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return jaccard_join.link_documents(docs).where("is_first").select("doc.*")


@in_small_batches
def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long strings that occur more than once; a document of nothing else goes.

    A character of which a cut leaves only some bytes is removed whole, and null texts become empty.
    """
    cut = suffix_dedup.remove_repeated_bytes(docs)
    left = cut.withColumn("text", suffix_dedup.kept_text()).where((F.size("spans") == 0) | (F.length("text") > 0))
    new = {"text": F.col("text"), "n_chars": F.when(F.size("spans") == 0, F.col("doc.n_chars")).otherwise(F.length("text")) if "n_chars" in docs.columns else None}
    return left.select(*[(new[c] if c in new else F.col("doc")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


@in_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    found = decontamination.find_passages(docs.select(F.struct(*docs.columns).alias("doc"), "text"), read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("found.spans") == 0).select("doc.*")


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences that follow the mixture of their sources."""
    return packing.pack(docs, packing.vocabulary(spark))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("repeated strings", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
