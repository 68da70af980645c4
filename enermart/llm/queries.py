"""The corpus operators applied to whole tables of a folder: documents, pages, benchmark and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enermart.llm import circulant_minhash, compression_classifier, decontamination, jaccard_join, packing, periodic_runs, quality_rules, recompression_dedup, sharding, suffix_dedup, url_filters, vector_codes, web_archive
from enermart.llm.common import read_table, shared_folder, stored, utf8

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SHARDS = 40
ROW_OVERHEAD = 16


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL, judged by the list of rules or else by rules mined from the pages whose id has a label."""
    pages, labels = read_table(spark, folder, "pages").select("page_id", "url"), read_table(spark, folder, "labels")
    labelled = pages.join(labels, F.col("page_id") == F.col("doc_id")).select("url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked"))
    judged = url_filters.judge_urls(pages, URL_RULES, labelled)
    return judged.select("page_id", "host", "path", "rule", "verdict", F.col("mined.needs").alias("mined_rule"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, with row counts that differ by at most one."""
    docs = read_table(spark, folder, "documents")
    rows = docs.select("doc_id", "source", (F.length(utf8("text")) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(utf8("text")).alias("text_crc32"))
    placed = sharding.interleave(rows, SHARDS, identity=("doc_id", "text_crc32", "size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in sequences of 2048 tokens."""
    pieces = packing.pack(read_table(spark, folder, "documents"), packing.vocabulary(spark))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that lie in passages of the benchmark, and the items they come from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, folder, "benchmark")).select("doc_id", "found.*")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    items = F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict under the newest policy."""
    judged = quality_rules.ledger(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "ledger.*")
    kept = quality_rules.passes("web-2")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~quality_rules.passes("base-1")).alias("base_failed"), kept.alias("kept"), "failures")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; one in five labels is held out of the fit."""
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = compression_classifier.fit(docs, labels.where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), compression_classifier.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as an archive, read it back and list its records."""
    archive = shared_folder(spark)
    pages = read_table(spark, folder, "pages")
    web_archive.write_archive(pages, archive)
    kind = pages.schema["page_id"].dataType
    index = web_archive.read_index(spark, archive)
    return index.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of near-duplicates."""
    linked = jaccard_join.link_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    return linked.select("doc.doc_id", "n_shingles", F.col("component").alias("component_id"))


def near_copies_to_keep(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates, of which the smallest id is kept."""
    linked = circulant_minhash.link_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    return linked.select("doc.doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc.doc_id") == F.col("component")).alias("kept"))


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 20 words that occurred before."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return recompression_dedup.remove_repeated_words(docs).select("doc.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 200 bytes that occur anywhere else."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cut = suffix_dedup.remove_repeated_bytes(docs)
    return cut.select("doc.doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector's code and error, with the error of all vectors that bear its label."""
    vectors = vector_codes.whole_numbers(read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    books = vector_codes.fit(vectors)
    coded = stored(vector_codes.encode(vectors, books))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    rows = coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return rows.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))


def run_table(docs: DataFrame) -> DataFrame:
    """Every document's longest run of repeated words, with digests of all its runs and of what is left without the repetitions."""
    found = docs.select("doc_id", periodic_runs.collapse_runs("text").alias("found")).select("doc_id", "found.*")
    first = F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], b["length"] - a["length"]).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"]).cast("int"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = found.select("*", F.get(first, F.lit(0)).alias("longest"), F.array_join(lines, "").alias("lines"))
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.floor(F.lit(1000) * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
