"""Remove passages of words that occurred before, found by recompression.

Recompression names pairs of neighbouring symbols, round after round.  Names are
hashes of what they stand for, so they agree over all documents without a shared
dictionary, and each round splits the names in two halves: a pair is made only of a
left and a right name, so pairs never compete for a word.  Equal passages thus get
equal symbols inside, whatever stands around them.  A run of one word is left as it
is, since a longer name would hide where a passage begins in it.

After ROUNDS rounds, the borders of a symbol depend on MARGIN words around them.  Every
window of LENGTH words therefore holds whole symbols that its copies have too;
one of them, with the words that follow it, brings the copies together to be compared word by word.

The first occurrence, by id and then by place, is kept.  Null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enermart.llm.common import WordHashes, by_pieces, merge_spans, mix, unpack_text
from enermart.llm.repeats import Windows, find_repeats

LENGTH = 20
NAMED = 6
ROUNDS = 2
MARGIN = 3

_CUT_ARROW = pa.struct([("n_removed", pa.int64()), ("kept", pa.binary())])


def symbol_starts(words: np.ndarray) -> np.ndarray:
    """Which words begin a symbol after all rounds."""
    starts, names = np.arange(len(words)), words
    for number in range(ROUNDS):
        left = mix(names + np.uint64(number + 1)) >> np.uint64(63) == 0
        pairs = np.flatnonzero(left[:-1] & ~left[1:])
        names = names.copy()
        names[pairs] = mix(names[pairs] * np.uint64(0x9E3779B97F4A7C15) + names[pairs + 1])
        kept = np.ones(len(names), bool)
        kept[pairs + 1] = False
        starts, names = starts[kept], names[kept]
    out = np.zeros(len(words), bool)
    out[starts] = True
    return out


def _words_reader():
    hashes = WordHashes()
    return lambda text: hashes.of(text.split())


def _same(symbols: np.ndarray) -> np.ndarray:
    return symbols


def _without(texts: list[bytes], spans: list[list[dict]]) -> pa.Array:
    out = []
    for text, found in zip(map(unpack_text, texts), spans, strict=True):
        words, kept, at = text.split(), [], 0
        for start, stop in merge_spans(found):
            kept += words[at:start]
            at = stop
        kept += words[at:]
        out.append({"n_removed": len(words) - len(kept), "kept": b" ".join(kept)})
    return pa.array(out, _CUT_ARROW)


def _cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for batch in columns:
        yield by_pieces(_without, *batch)


def remove_repeated_words(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``doc`` (a document's columns but the text), ``n_words``, ``n_removed`` and the ``kept`` words joined by spaces."""
    windows = Windows(length, NAMED, MARGIN, _words_reader, _same, np.uint64, symbol_starts)
    repeats = find_repeats(docs, windows, keep_first=True, id_col=id_col, text_col=text_col)
    cut = F.arrow_udf(_cut, "n_removed long, kept binary")("packed", "spans")
    return repeats.select("doc", F.col("size").cast("long").alias("n_words"), cut.alias("cut")).select("doc", "n_words", "cut.*")
