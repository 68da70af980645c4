"""Near-duplicate documents by MinHash signatures from two permutations.

A document is the set of its SHINGLE-word shingles.  A first permutation scatters the shingles
over CELLS cells.  A second one ranks the cells; shifted round by 0, 1, 2, ... places, it gives
all COORDINATES ranks of a shingle in one stretch of memory, and a signature holds the least of
each.  (A document with about as many shingles as there are cells gets small ranks
everywhere, and so more partners to be compared with, never fewer.)

Documents with equal sets are one member from the start.  Members that agree in one band of
BAND coordinates form a group around the member with the smallest number; two with a Jaccard
similarity of SIMILAR per cent have no band in common with a probability of 5e-8.  Groups are
cut into blocks of limited size that all hold the central member.  Within a block, members of
which too few coordinates agree are passed over, and the others are compared on their whole
sets, but only until their components are joined.  Members of a larger group that have not
joined its main component then visit its other blocks.  Nothing is left out of a group, however
large it is, and its main component, most of a group of copies, is never compared pair by pair.

Documents without words or text have an empty set and link with nothing.  Repeated rows are
documents of their own, with equal sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enermart.llm.common import WordHashes, by_pieces, mix, passing_tables, run_hashes, stored, stored_for_good, utf8, values
from enermart.llm.components import connected_components

SHINGLE = 4
SIMILAR = 80
CELLS = 1 << 20
BANDS, BAND = 32, 4
COORDINATES = BANDS * BAND
#: Of two members that are similar enough, fewer coordinates agree with a probability of 1e-9.
AGREE = 75
#: Shingles in a block, about; each member counts as at least LEAST of them.
BLOCK, LEAST = 1 << 20, 512

_SKETCH = "n int, a long, b long, bands array<long>"
_SKETCH_ARROW = pa.struct([("n", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("bands", pa.list_(pa.int64()))])
_SET = "tokens binary, marks binary"
_SET_ARROW = pa.struct([("tokens", pa.binary()), ("marks", pa.binary())])
_EDGE_ARROW = pa.schema([("a", pa.int64()), ("b", pa.int64())])


@cache
def _ranks() -> np.ndarray:
    """For each cell, its rank under every shift of the second permutation."""
    order = np.argsort(mix(np.arange(1, CELLS + 1, dtype=np.uint64))).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.append(order, order[: COORDINATES - 1]), COORDINATES)


def shingles(text: bytes, hashes: WordHashes) -> np.ndarray:
    """Hashes of a text's distinct shingles, in order; A-Z count as a-z."""
    return np.unique(run_hashes(hashes.of(text.lower().split()), SHINGLE))


def signature(tokens: np.ndarray) -> np.ndarray:
    cells = (mix(tokens + np.uint64(1)) % np.uint64(CELLS)).astype(np.int64)
    ranks, least = _ranks(), np.full(COORDINATES, CELLS, np.uint32)
    for k in range(0, len(cells), 2048):
        np.minimum(least, ranks[cells[k : k + 2048]].min(axis=0), out=least)
    return least


def _sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hashes, number = WordHashes(), np.arange(BANDS, dtype=np.uint64)

    def sketched(texts: list[bytes]) -> pa.Array:
        out = []
        for text in texts:
            tokens = shingles(text, hashes)
            spread = mix(tokens)
            bands = mix(run_hashes(signature(tokens).astype(np.uint64).reshape(BANDS, BAND), BAND)[:, 0] + number) if len(tokens) else tokens
            out.append({"n": len(tokens), "a": int(spread.sum().view(np.int64)), "b": int(np.bitwise_xor.reduce(spread).view(np.int64)), "bands": bands.view(np.int64)})
        return pa.array(out, _SKETCH_ARROW)

    for batch in batches:
        yield by_pieces(sketched, batch)


def _sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hashes = WordHashes()

    def whole(texts: list[bytes]) -> pa.Array:
        found = [shingles(text, hashes) for text in texts]
        return pa.array([{"tokens": x.tobytes(), "marks": signature(x).astype(np.uint8).tobytes()} for x in found], _SET_ARROW)

    for batch in batches:
        yield by_pieces(whole, batch)


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sets, as numbers in order, are similar enough."""
    if len(x) > len(y):
        x, y = y, x
    if 100 * len(x) < SIMILAR * len(y):
        return False
    common = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x)
    return 100 * common >= SIMILAR * (len(x) + len(y) - common)


class Block:
    """Members of a group, with labels that are equal where they are known to be connected."""

    def __init__(self):
        self.tokens, self.marks, self.labels = [], np.empty((64, COORDINATES), np.uint8), np.empty(64, np.int64)

    def add(self, tokens: np.ndarray, marks: np.ndarray, label: int) -> None:
        if (n := len(self.tokens)) == len(self.labels):
            self.marks, self.labels = np.concatenate([self.marks] * 2), np.concatenate([self.labels] * 2)
        self.marks[n], self.labels[n] = marks, label
        self.tokens.append(tokens)

    def links(self, tokens: np.ndarray, marks: np.ndarray, label: int) -> Iterator[tuple[int, int]]:
        """Edges that join a visitor to every component with a similar member."""
        labels = self.labels[: len(self.tokens)]
        agree = np.count_nonzero(self.marks[: len(labels)] == marks, axis=1)
        near = np.flatnonzero((agree >= AGREE) & (labels != label))
        for k in near[np.argsort(-agree[near], kind="stable")].tolist():
            if labels[k] != label and similar(tokens, self.tokens[k]):
                yield label, int(labels[k])
                labels[labels == labels[k]] = label


def _open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the rows of blocks, those that only stay first, to edges between labels."""
    name, block = None, Block()
    for batch in batches:
        found = []
        for at, visits, stays, label, tokens, marks in zip(*(values(batch[c]) for c in ("block", "visits", "stays", "label", "tokens", "marks")), strict=True):
            if at != name:
                name, block = at, Block()
            tokens, marks = np.frombuffer(tokens, np.uint64), np.frombuffer(marks, np.uint8)
            if visits:
                found += block.links(tokens, marks, label)
            if stays:
                block.add(tokens, marks, label)
        yield pa.record_batch([pa.array([e[k] for e in found], pa.int64()) for k in (0, 1)], schema=_EDGE_ARROW)


def _edges(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """rows: ``row``, its ``label``, a ``block``, and whether it ``visits`` that block and ``stays`` there."""
    whole = rows.join(sets.drop("n"), "row").select("block", "visits", "stays", "label", "tokens", "marks")
    return stored(whole.repartition("block").sortWithinPartitions("block", "visits").mapInArrow(_open, "a long, b long"))


def _link_members(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """``row`` and ``root`` of members in groups (``centre``, ``row``) that link with others."""
    yes, no, block = F.lit(True), F.lit(False), F.xxhash64("centre", "part")
    weights = groups.join(sets.select("row", "n"), "row").groupBy("centre").agg(F.ceil(F.sum(F.greatest("n", F.lit(LEAST))) / BLOCK).cast("int").alias("parts"))
    placed = stored(groups.join(weights, "centre").withColumn("part", F.pmod(F.xxhash64("row"), "parts").cast("int")))
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    central = placed.where("row = centre and parts > 1").withColumn("own", F.col("part")).withColumn("part", others).where("part != own").drop("own")
    edges = _edges(placed.union(central).select("row", F.col("row").alias("label"), block.alias("block"), yes.alias("visits"), yes.alias("stays")), sets)
    roots = stored(connected_components(edges))

    large = placed.where("parts > 1")
    if large.isEmpty():
        return roots.withColumnRenamed("node", "row")
    large = stored(large.join(roots.withColumnRenamed("node", "row"), "row", "left").withColumn("label", F.coalesce("root", "row")).drop("root"))
    main = large.groupBy("centre", "label").agg(F.count("*").alias("n")).groupBy("centre").agg(F.max_by("label", F.struct("n", "label")).alias("main"))
    apart = large.join(main, "centre").where("label != main").withColumn("own", F.col("part")).withColumn("part", others).where("part != own")
    visitors = apart.select("row", "label", block.alias("block"), yes.alias("visits"), no.alias("stays"))
    residents = large.select("row", "label", block.alias("block"), no.alias("visits"), yes.alias("stays"))
    joined = edges.union(_edges(residents.union(visitors), sets))
    return connected_components(joined).withColumnRenamed("node", "row")


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``doc`` (all columns of a document), ``n_shingles``, ``component`` (its smallest id) and ``is_first``.

    ``is_first`` holds for exactly one row of each component, one with the smallest id; null ids come last.
    """
    sketch = F.arrow_udf(_sketches, _SKETCH)(utf8(text_col))
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc"), sketch.alias("s")).select("row", "doc", "s.*"))
    alone = F.when(F.col("n") == 0, F.col("row")).otherwise(F.lit(-1))
    rows = texts.select("row", F.col("doc")[id_col].alias("id"), F.struct("n", "a", "b", alone.alias("alone")).alias("set"))
    heads = rows.groupBy("set").agg(F.min("row").alias("head"))

    with passing_tables(docs.sparkSession):
        bands = texts.join(heads.where("set.n > 0").select(F.col("head").alias("row")), "row").select("row", F.explode("bands").alias("band"))
        shared = stored(bands.groupBy("band").agg(F.min("row").alias("centre"), F.count("*").alias("members")).where("members > 1").drop("members"))
        groups = stored(bands.join(shared, "band").select("centre", "row").distinct())
        wanted = texts.join(stored(groups.select("row").distinct()), "row").select("row", "n", F.arrow_udf(_sets, _SET)(utf8(F.col("doc")[text_col])).alias("s"))
        roots = stored_for_good(_link_members(groups, stored(wanted.select("row", "n", "s.*"))))

    placed = rows.join(heads, "set").join(roots.withColumnRenamed("row", "head"), "head", "left").select("row", "id", F.coalesce("root", "head").alias("root"))
    firsts = placed.groupBy("root").agg(F.min("id").alias("component"), F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    found = placed.join(firsts, "root").select("row", "component", (F.col("row") == F.col("first.row")).alias("is_first"))
    return texts.select("row", "doc", F.col("n").cast("long").alias("n_shingles")).join(found, "row").drop("row")
