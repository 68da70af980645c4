"""A content-addressed web archive: payload bytes are stored once, exact WARC record headers beside them.

An archive is a folder with two tables.  ``payloads`` holds each distinct payload
under its SHA-256 digest; ``headers`` holds one row per record with the exact bytes
before the payload and that digest.  Joining both gives the original records.  Of
records with equal payloads the one with the largest id is the response and the
others are revisits that refer to it.  Readers check every payload against its digests.

A null payload is an empty one.  Rows without an id have no record id to refer to;
rows that repeat an id are records of the same id.  An empty table gives an empty archive.
"""

from __future__ import annotations

import base64

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enermart.llm.common import utf8

#: Records carry this date unless the caller knows when the pages were fetched.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def _encoded(digests: pa.Array) -> pa.Array:
    return pa.array([base64.b32encode(x).decode() for x in digests.to_pylist()], pa.string())


def _base32(digest: Column | str) -> Column:
    return F.arrow_udf(_encoded, "string")(digest)


def _line(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _urn(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_bytes: int = 0, date: str = UNKNOWN_DATE) -> None:
    """Write one record per row; payloads under ``min_bytes`` bytes are always stored as responses."""
    payload = utf8(payload_col)
    records = pages.select(F.col(id_col).alias("id"), F.regexp_replace(F.col(url_col), r"[\x00-\x20]", "%20").alias("url"), F.sha2(payload, 256).alias("address"), F.unhex(F.sha1(payload)).alias("sha1"), F.length(payload).alias("size"))
    keepers = records.where(F.col("size") >= min_bytes).groupBy("address").agg(F.max("id").alias("keeper"))
    revisit = F.col("keeper").isNotNull() & ~F.col("id").eqNullSafe(F.col("keeper"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _urn(F.col("id"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32("sha1"))),
        _line("WARC-Refers-To", F.when(revisit, _urn(F.col("keeper")))),
        _line("WARC-Profile", F.when(revisit, PROFILE)),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _line("Content-Length", (F.length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string")),
        F.lit("\r\n"),
        http,
    )
    records.join(keepers, "address", "left").select("id", "address", header.cast("binary").alias("header")).write.parquet(f"{folder}/headers")
    stored = pages.select(F.sha2(payload, 256).alias("address"), payload.alias("payload"))
    stored.groupBy("address").agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads")


def _field(name: str) -> Column:
    """A field of the WARC header; null if the record has none."""
    found = F.regexp_extract(F.col("header").cast("string"), rf"^WARC/1\.0\r\n(?:[^\r\n]+\r\n)*?{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def _read(spark: SparkSession, folder: str, *of_payload: Column) -> DataFrame:
    payloads = spark.read.parquet(f"{folder}/payloads")
    sound = F.assert_true(F.sha2("payload", 256) == F.col("address"), F.lit("a stored payload does not match its digest"))
    return spark.read.parquet(f"{folder}/headers").join(payloads.where(sound.isNull()).select("address", *of_payload), "address")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's ``id`` and exact bytes as ``record``, and the full ``payload``, also of revisits."""
    block = F.when(_field("WARC-Type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    return _read(spark, folder, F.col("payload")).select("id", F.concat("header", block, F.lit("\r\n\r\n").cast("binary")).alias("record"), "payload")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """What each record's header says, with the size and SHA-1 digest of its full payload as stored."""
    read = _read(spark, folder, F.length("payload").cast("long").alias("payload_bytes"), _base32(F.unhex(F.sha1("payload"))).alias("payload_digest"))
    return read.select(
        "id",
        "payload_bytes",
        "payload_digest",
        _field("WARC-Type").alias("record_type"),
        F.regexp_extract(_field("WARC-Refers-To"), "^<urn:page:(.*)>$", 1).alias("refers_to"),
        _field("WARC-Target-URI").alias("url"),
    )
