"""Compress vectors to short codes: each part of a vector becomes the index of its nearest codebook entry.

``fit`` learns one codebook for each part position.  All vectors take part in every round:
tasks sum their own parts by entry, Spark adds the sums up, and only the new codebooks, which
have a fixed size, reach the driver.  Components are whole numbers, so that results don't
depend on the order of rows or tasks.

The nearest entry is found by a walk over sorted neighbour lists (Orchard's search).  Each
entry lists the others by distance.  A part begins at some entry and goes down that entry's
list; as soon as another entry is nearer, it continues on that one's list.  It stops where the
listed entries are more than twice as far from the current entry as the part is, since no
later one can be nearer.  Entries seen once are marked and not measured again.

Vectors that are null, or hold a component that is null, not finite or at least LARGEST in
size, are left out (squares of larger ones don't fit 64 bits), and so are vectors of another
length than the one with the smallest id, or which can't be cut into equal parts.  With fewer
vectors than ENTRIES, each one starts an entry.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enermart.llm.common import stored

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components are multiplied by this and rounded down.
SCALE = 4096
LARGEST = 1 << 14

_CODED = pa.struct([("code", pa.string()), ("error", pa.int64())])


class Codebook:
    """The entries of one part position, each with the others sorted by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        np.fill_diagonal(between, -1)  # an entry comes first in its own list, which leaves it out
        self.order = np.argsort(between, axis=1, kind="stable")[:, 1:]
        self.away = np.take_along_axis(between, self.order, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each part, the index of the nearest entry (of equally near ones the lowest) and the squared distance."""
        current = np.zeros(len(parts), np.int64)
        best = ((parts - self.entries[0]) ** 2).sum(axis=1)
        seen = np.zeros((len(parts), len(self.entries)), bool)
        seen[:, 0] = True
        place = np.zeros(len(parts), np.int64)
        walking = np.arange(len(parts) if len(self.entries) > 1 else 0)
        while len(walking):
            at, step = current[walking], place[walking]
            near = self.away[at, step] <= 4 * best[walking]
            walking, at, step = walking[near], at[near], step[near]
            other = self.order[at, step]
            place[walking] += 1
            new = ~seen[walking, other]
            asking, other, at = walking[new], other[new], at[new]
            seen[asking, other] = True
            distance = ((parts[asking] - self.entries[other]) ** 2).sum(axis=1)
            better = (distance < best[asking]) | ((distance == best[asking]) & (other < at))
            moved = asking[better]
            current[moved], best[moved], place[moved] = other[better], distance[better], 0
            walking = walking[place[walking] < self.order.shape[1]]
        return current, best


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as numbers by row, part and position."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(column), parts, -1)


def whole_numbers(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS) -> DataFrame:
    """The rows that can be coded, as ``row`` (all columns), ``id`` and ``numbers``, the scaled components."""
    usable = F.forall(vector_col, lambda x: F.coalesce((F.abs(x) < LARGEST) & ~F.isnan(x), F.lit(False)))
    numbers = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    found = vectors.where(usable & (F.size(vector_col) > 0) & (F.size(vector_col) % parts == 0))
    found = stored(found.select(F.struct(*[c for c in vectors.columns if c != vector_col]).alias("row"), F.col(id_col).alias("id"), numbers.alias("numbers")))
    first = found.orderBy("id", "numbers").select(F.size("numbers")).first()
    return found.where(F.size("numbers") == first[0]) if first else found


def _sums(books: list[Codebook]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = (len(books), *books[0].entries.shape)
        totals, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            vectors = _matrix(batch["numbers"], len(books))
            for k, book in enumerate(books):
                entry, _ = book.nearest(vectors[:, k])
                np.add.at(totals[k], entry, vectors[:, k])
                counts[k] += np.bincount(entry, minlength=shape[1])
        part, entry, place = np.indices(shape).reshape(3, -1)
        columns = [part, entry, place, totals.ravel(), np.repeat(counts.ravel(), shape[2])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "place", "total", "n"])

    return summed


def fit(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) for the rows of ``whole_numbers``; they start as the vectors with the smallest ids."""
    first = [row["numbers"] for row in vectors.orderBy("id", "numbers").select("numbers").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array(first, np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):
        summed = vectors.select("numbers").mapInArrow(_sums([Codebook(b) for b in books]), "part long, entry long, place long, total long, n long")
        used = summed.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0")
        part, entry, place, total, n = np.array(used.collect(), np.int64).T
        books = books.copy()
        books[part, entry, place] = total // n
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """The columns of each row, its ``code`` (two hex digits for each part) and its ``error``, the squared distance to what the code stands for.

    Columns that already bear one of these two names are replaced.
    """
    ready = [Codebook(b) for b in books] if books.size else []

    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            numbers = _matrix(batch, len(ready))
            found = [book.nearest(numbers[:, k]) for k, book in enumerate(ready)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            errors = sum(error for _, error in found)
            yield pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)], fields=list(_CODED))

    others = [F.col("row")[c].alias(c) for c in vectors.schema["row"].dataType.names if c not in ("code", "error")]
    return vectors.select("row", F.arrow_udf(coded, "code string, error long")("numbers").alias("c")).select(*others, "c.code", "c.error")


def digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
