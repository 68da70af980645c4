"""Helpers shared by the corpus operators: text batches, word hashes, shared scratch tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enermart.session import checkpoint_dir

#: Words whose hashes one Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 200_000

#: Rows that Spark hands to a Python worker at once while ``stored`` writes; whole texts make large rows.
BATCH_ROWS = 500
ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

_MIX_A = np.uint64(0x9E3779B97F4A7C15)
_MIX_B = np.uint64(0xBF58476D1CE4E5B9)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def utf8(text: str | Column) -> Column:
    """The text's bytes; a null text has none."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def values(column: pa.Array | pa.ChunkedArray, at_once: int = 256) -> Iterator[bytes]:
    """A column's values as Python objects, a few at a time, so that long texts don't pile up."""
    for start in range(0, len(column), at_once):
        yield from column.slice(start, at_once).to_pylist()


def by_pieces(convert: Callable[..., pa.Array], *columns: pa.Array, at_once: int = 256, lists: bool = True) -> pa.Array:
    """Convert columns a few rows at a time, so that only Arrow data is held for the whole batch; ``convert`` gets lists or arrays."""
    pieces = ([c.slice(k, at_once) for c in columns] for k in range(0, max(1, len(columns[0])), at_once))
    parts = [convert(*(c.to_pylist() if lists else c for c in piece)) for piece in pieces]
    whole = pa.concat_arrays(parts)
    del parts
    pa.default_memory_pool().release_unused()
    return whole


class WordHashes(dict):
    """64-bit hashes of words; each distinct word is hashed once until the table is full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order says nothing about how they were made."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_B
    x = (x ^ (x >> np.uint64(27))) * _MIX_A
    return x ^ (x >> np.uint64(31))


def run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` symbols along the last axis (of all of them, if there are fewer)."""
    size = symbols.shape[-1]
    length = min(length, size)
    if not length:
        return symbols[..., :0]
    block, width, factor = symbols, 1, _MIX_A  # hashes of all runs of ``width`` symbols
    total, done = None, 0  # hashes of the first ``done`` symbols of each run
    with np.errstate(over="ignore"):
        while True:
            if length & width:
                total = block if total is None else total[..., : size - done - width + 1] * factor + block[..., done:]
                done += width
            if done == length:
                return mix(total)
            block = block[..., :-width] * factor + block[..., width:]
            factor, width = factor * factor, 2 * width


def sliding(reduce: np.ufunc, x: np.ndarray, length: int) -> np.ndarray:
    """The minimum or maximum of every run of ``length`` values."""
    width = 1
    while 2 * width <= length:
        x = reduce(x[:-width], x[width:])
        width *= 2
    return x if width == length else reduce(x[: len(x) - (length - width)], x[length - width :])


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the runs of ``length`` that begin at ``starts``."""
    edges = np.zeros(size + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + length, size), -1)
    return np.cumsum(edges[:-1]) > 0


def shared_folder(spark: SparkSession) -> str:
    """A new folder that driver and executors share, below the session's checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"


_made: ContextVar[list[str] | None] = ContextVar("folders made by stored()", default=None)


def stored(df: DataFrame) -> DataFrame:
    """Write the rows to a shared folder and read them back: later steps don't repeat the work, and lost executors take nothing along."""
    folder = shared_folder(df.sparkSession)
    if (made := _made.get()) is not None:
        made.append(folder)
    conf = df.sparkSession.conf
    before = conf.get(ROWS_SETTING)
    conf.set(ROWS_SETTING, BATCH_ROWS)
    try:
        df.write.parquet(folder, compression="zstd")
    finally:
        conf.set(ROWS_SETTING, before)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """What ``stored`` writes inside goes at the end; results must be stored outside before that, with ``stored_for_good``."""
    token = _made.set(made := [])
    try:
        yield
    finally:
        _made.reset(token)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored_for_good(df: DataFrame) -> DataFrame:
    """``stored``, for a result that outlives ``passing_tables``."""
    token = _made.set(None)
    try:
        return stored(df)
    finally:
        _made.reset(token)


def pack_text(text: bytes) -> bytes:
    """Texts move between tasks compressed."""
    return zstandard.compress(text, 1)


unpack_text = zstandard.decompress


def merge_spans(spans: Iterable[dict]) -> list[tuple[int, int]]:
    """Spans that touch or overlap become one; the result is in order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out
