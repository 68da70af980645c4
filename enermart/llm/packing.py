"""Pack tokenised documents into training sequences that follow a token mixture.

Each source is a queue of documents, cut into packets of at most PACKET tokens.
Deficit round-robin serves the queues: in every round, which is one window of
tokens, a source is credited with its share of the window and sends packets
while its credit covers them; what is left over is carried to the next round.
A source's share is its part of all tokens, so all queues end together and
nothing is dropped or repeated.  The packets follow each other without gaps and
are cut where a sequence ends, so only the last sequence has padding.

The rounds need no sequential pass.  The credit after r rounds is r times the
source's share, so a packet leaves in the first round whose credit covers the
tokens sent up to its end.  Running sums of tokens, exact over all partitions,
give that round and then the place in the sequences.

Null texts are empty; a document without tokens consists of the end token.
Documents without a source form a source of their own.  Repeated rows are packed
once for each row.  An empty table gives no sequences.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from enermart.llm.common import by_pieces, stored, values

SEQUENCE = 2048
PACKET = 512
END_TOKEN = 1
BUCKET_ROWS = 50_000
#: Words whose ids one Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
#: What may follow a word's letters; a run of these is a piece of its own for the tokenizer.
STOPS = ",.;:!?#$%&*"


PIECES = "array<struct<start: long, length: long, sequence_id: long, offset: long, ids: binary>>"
_IDS_ARROW = pa.struct([("n", pa.int64()), ("ids", pa.binary())])
_PIECE_ARROW = pa.struct([*[(n, pa.int64()) for n in ("start", "length", "sequence_id", "offset")], ("ids", pa.binary())])


class _ByteLetters(dict):
    """The characters that stand for a character's UTF-8 bytes in a byte-level vocabulary, by code point."""

    _split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        found = self[code] = self._split.pre_tokenize_str(chr(code))[0][0]
        return found


class WordIds(dict):
    """Token ids of words, packed in bytes; the vocabulary's tokens never reach across white space."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model, self.letters = self.tokenizer.model, _ByteLetters()
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        small = word.lower()
        if small == word and word.isalpha() and max(word) < "\u0250":  # small Latin letters are one piece, which goes to the merges as it is
            pieces = self.model.tokenize(word if word.isascii() else word.translate(self.letters))
            found = array("H" if self.kind == "<u2" else "I", [t.id for t in pieces]).tobytes()
        elif "<|" in word:  # special tokens are found only as they are written
            found = self.encode(word)
        elif small != word and "\u0130" not in word and "\u03a3" not in word:  # these two depend on what follows
            found = self[small]
        elif (stem := word.rstrip(STOPS)) != word and stem[-1:].lower().isalpha():  # letters and stops never share a token; \u0130 ends in a mark once lower-cased
            found = self[stem] + self[word[len(stem) :]]
        else:
            found = self.encode(word)
        self[word] = found
        return found

    def of(self, text: str | None) -> bytes:
        """All ids of a text, with the end token."""
        text = text or ""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space for split(), not for the tokenizer
            ids = self.encode(text)
        else:
            if not any(c in text for c in ("<|", "\u0130", "\u03a3")):
                text = text.lower()
            ids = b"".join(map(self.__getitem__, text.split()))
        return ids + np.array([END_TOKEN], self.kind).tobytes()


@lru_cache(1)
def _word_ids(vocabulary: str) -> WordIds:
    return WordIds(vocabulary)


def vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer's file, sent to every executor; by default the word vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _tokenised(text: Column, held: Broadcast) -> Column:
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids = _word_ids(held.value)
        width = np.dtype(ids.kind).itemsize
        for batch in batches:
            yield by_pieces(lambda texts: pa.array([{"n": len(x) // width, "ids": x} for x in map(ids.of, texts)], _IDS_ARROW), batch)
        ids.clear()  # the worker goes on to other tasks, which need the memory

    return F.arrow_udf(ids_of, "n long, ids binary")(text)


def _running(rows: DataFrame, within: list[str], bucket: str, order: list[str], amount: str, into: str) -> DataFrame:
    """Add the sum of ``amount`` over all earlier rows: earlier buckets' totals, and earlier rows of the bucket."""
    totals = rows.groupBy(*within, bucket).agg(F.sum(amount).alias("total"))
    before = F.sum("total").over(Window.partitionBy(*within).orderBy(bucket)) - F.col("total")
    inside = F.sum(amount).over(Window.partitionBy(*within, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - F.col(amount)
    return rows.withColumn("inside", inside).join(totals.select(*within, bucket, before.alias("before")), [*within, bucket]).withColumn(into, F.col("before") + F.col("inside")).drop("inside", "before")


def place(docs: DataFrame, sequence: int = SEQUENCE, packet: int = PACKET) -> DataFrame:
    """Where each packet goes: rows of ``row``, ``stratum`` and ``n_tokens`` give ``row``, ``start``, ``length`` and ``position``."""
    rows, tokens = docs.agg(F.count("*"), F.sum("n_tokens")).first()
    windows = (tokens or 0) / sequence
    buckets = max(1, -(-rows // BUCKET_ROWS))
    shares = docs.groupBy("stratum").agg(F.sum("n_tokens").alias("of_source"))
    queued = docs.withColumn("h", F.xxhash64(F.lit("queue"), "row")).withColumn("bucket", F.pmod("h", F.lit(buckets)))
    queued = _running(queued, ["stratum"], "bucket", ["h", "row"], "n_tokens", "sent").join(shares, "stratum")
    cuts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(packet).cast("long")))
    packets = queued.select("row", "stratum", "sent", "of_source", "n_tokens", cuts.alias("start")).withColumn("length", F.least(F.lit(packet), F.col("n_tokens") - F.col("start")))
    ended = (F.col("sent") + F.col("start") + F.col("length")) / F.col("of_source")
    served = packets.withColumn("round", F.ceil(ended * windows)).withColumn("at", F.col("sent") + F.col("start"))
    per_bucket = max(1, BUCKET_ROWS * packet // (2 * sequence))
    served = served.withColumn("rounds", F.expr(f"round div {per_bucket}"))
    return _running(served, [], "rounds", ["round", "stratum", "at"], "length", "position").select("row", "start", "length", "position")


def pack(docs: DataFrame, held: Broadcast, source_col: str = "source", text_col: str = "text", keep: tuple[str, ...] = ("doc_id",), sequence: int = SEQUENCE, packet: int = PACKET) -> DataFrame:
    """One row per piece: the columns to keep, ``doc_tokens``, ``start``, ``length``, ``sequence_id``, ``offset`` and the token ``ids``.

    ``held`` is what ``vocabulary`` returns.  Texts are tokenised once and their ids stored; the placing reads only counts.
    """
    stratum = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    table = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("kept"), stratum.alias("stratum"), _tokenised(F.col(text_col), held).alias("t")).select("row", "kept", "stratum", F.col("t.n").alias("n_tokens"), F.col("t.ids").alias("ids")))
    placed = place(table.select("row", "stratum", "n_tokens"), sequence, packet)
    by_row = placed.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "position"))).alias("packets"))

    def cut(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in columns:
            yield by_pieces(partial(_pieces, sequence=sequence), *batch, lists=False)

    pieces = table.join(by_row, "row").select("kept", "n_tokens", F.explode(F.arrow_udf(cut, PIECES)("ids", "n_tokens", "packets")).alias("piece"))
    return pieces.select("kept.*", F.col("n_tokens").alias("doc_tokens"), "piece.*")


def _pieces(ids: pa.Array, counts: pa.Array, packets: pa.Array, sequence: int) -> pa.Array:
    """Join packets that follow each other in the sequences too, and cut them where a sequence ends.

    ``packets`` hold each document whole and in order, so the pieces' ids follow each other as the documents' ids do.
    """
    docs, flat = np.repeat(np.arange(len(packets)), packets.value_lengths().to_numpy()), packets.flatten()
    start, length, position = (flat.field(name).to_numpy() for name in ("start", "length", "position"))
    leads = np.ones(len(docs), bool)
    leads[1:] = (docs[1:] != docs[:-1]) | (position[1:] != position[:-1] + length[:-1])
    runs = np.flatnonzero(leads)
    docs, start, position, length = docs[runs], start[runs], position[runs], np.add.reduceat(length, runs) if len(runs) else length
    parts = (position + length - 1) // sequence - position // sequence + 1
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)  # of a part in its run
    docs, start, position, end = (np.repeat(x, parts) for x in (docs, start, position, position + length))
    at = np.where(number == 0, position, (position // sequence + number) * sequence)
    length = np.minimum(end, (at // sequence + 1) * sequence) - at
    data = b"".join(values(ids))
    wide = np.frombuffer(data, f"<u{len(data) // max(1, int(length.sum()))}").astype("<u4") if data else np.zeros(0, "<u4")
    ends = np.concatenate([[0], 4 * np.cumsum(length)]).astype(np.int64)
    held = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(wide)]).cast(pa.binary())
    columns = [*map(pa.array, (start + at - position, length, at // sequence, at % sequence)), held]
    return pa.ListArray.from_arrays(np.searchsorted(docs, np.arange(len(packets) + 1)).astype(np.int32), pa.StructArray.from_arrays(columns, fields=list(_PIECE_ARROW)))
