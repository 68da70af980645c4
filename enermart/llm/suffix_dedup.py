"""Remove byte strings that occur more than once, found by hashes of chosen suffixes over all documents.

Sorting every suffix of a corpus would multiply it.  A suffix is taken only where
its first bytes have the least hash of some window of LENGTH bytes; each repeated
string then holds such a suffix in all its occurrences.  Suffixes are named by a
hash of their leading bytes.  Spark range-partitions and sorts them by that name,
not alphabetically, and those with one name are compared to both sides.  Equal names
never straddle a boundary between partitions.

Every occurrence is removed, also within one document, and matches never cross
documents.  Null and empty texts have no bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enermart.llm.common import by_pieces, merge_spans, mix, unpack_text
from enermart.llm.repeats import Windows, find_repeats

LENGTH = 200
#: Half a window: the shorter a name, the more texts of a growing corpus share it by chance.
LEADING = 100

_VALUE_OF_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_CUT_ARROW = pa.struct([("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), ("kept", pa.binary())])


def _bytes_reader():
    return lambda text: np.frombuffer(text, np.uint8)


def _widen(symbols: np.ndarray) -> np.ndarray:
    return _VALUE_OF_BYTE[symbols]


def _without(texts: list[bytes], spans: list[list[dict]]) -> pa.Array:
    out = []
    for text, found in zip(map(unpack_text, texts), spans, strict=True):
        found, kept, at = merge_spans(found), [], 0
        for start, stop in found:
            kept.append(text[at:start])
            at = stop
        out.append({"spans": [{"start": a, "stop": b} for a, b in found], "kept": b"".join([*kept, text[at:]])})
    return pa.array(out, _CUT_ARROW)


def _cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for batch in columns:
        yield by_pieces(_without, *batch)


def _texts(kept: list[bytes], spans: list[list[dict]]) -> pa.Array:
    out = []
    for data, found in zip(kept, spans, strict=True):
        parts, at, stop = [], 0, 0
        for span in found:
            parts.append(data[at : at + span["start"] - stop])
            at, stop = at + span["start"] - stop, span["stop"]
        # Each part was valid text, so only the bytes of a cut character at its edges are ignored.
        out.append("".join(part.decode(errors="ignore") for part in [*parts, data[at:]]))
    return pa.array(out, pa.string())


def _read(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for batch in columns:
        yield by_pieces(_texts, *batch)


def kept_text(kept: str | Column = "kept", spans: str | Column = "spans") -> Column:
    """The kept bytes as text; a character of which a cut leaves only some bytes goes whole."""
    return F.arrow_udf(_read, "string")(kept, spans)


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, leading: int = LEADING, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``doc`` (a document's columns but the text), ``n_bytes``, the removed ``spans`` and the ``kept`` bytes."""
    windows = Windows(length, leading, 0, _bytes_reader, _widen, np.uint8)
    repeats = find_repeats(docs, windows, keep_first=False, by_range=True, id_col=id_col, text_col=text_col)
    cut = F.arrow_udf(_cut, "spans array<struct<start: int, stop: int>>, kept binary")("packed", "spans")
    return repeats.select("doc", F.col("size").cast("long").alias("n_bytes"), cut.alias("cut")).select("doc", "n_bytes", "cut.*")
