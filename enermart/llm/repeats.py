"""Find every window of fixed length that occurs more than once, without listing all windows.

The callers choose anchors in each text: places that depend only on the window
around them, at least one in every window, so equal windows have equal anchors.
Anchors are named by the symbols that follow.  Names that occur once are dropped,
which leaves little of a clean corpus.  For the others, a hash says which anchors have
equal surroundings, as nearly all in a copied passage do; these are repeats of each other.
Only surroundings that differ under one name, at a passage's ends, are brought together,
one of each, and their windows compared by 64-bit hashes.

An anchor's name that thousands of different surroundings share is compared by Spark
over all tasks instead of within one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enermart.llm.common import by_pieces, mix, pack_text, run_hashes, sliding, stored, unpack_text, utf8

#: Surroundings that one task compares at once, about.
TOGETHER = 2048
#: A name with more surroundings than this is compared by Spark over all tasks.
COMMON = 32_768

_ANCHORS = "size int, names array<long>, wholes array<long>, places array<int>, packed binary"
_ANCHORS_ARROW = pa.struct([("size", pa.int32()), ("names", pa.list_(pa.int64())), ("wholes", pa.list_(pa.int64())), ("places", pa.list_(pa.int32())), ("packed", pa.binary())])
_SPAN = "row long, start int, stop int"
_SPAN_ARROW = pa.schema([("row", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` symbols.  An anchor's name covers ``named`` symbols, and it depends on ``margin`` symbols before it.

    ``reader`` makes a function from a text's bytes to its symbols, and ``widen`` turns
    symbols into 64-bit values; ``candidates`` says which places may be anchors.
    """

    length: int
    named: int
    margin: int
    reader: Callable[[], Callable[[bytes], np.ndarray]]
    widen: Callable[[np.ndarray], np.ndarray]
    symbol: type
    candidates: Callable[[np.ndarray], np.ndarray] | None = None

    @property
    def before(self) -> int:
        return self.length - self.named

    def anchors(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Names and places of the least candidate of every window."""
        if len(symbols) < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.int32)
        symbols = self.widen(symbols)
        names = run_hashes(symbols, self.named)
        rank = (names >> np.uint64(33)).astype(np.uint32)
        if self.candidates is not None:
            rank[~self.candidates(symbols)[: len(rank)]] = np.iinfo(np.uint32).max
        span = self.before - self.margin + 1
        least = sliding(np.minimum, rank[self.margin :], span)
        padded = np.concatenate([np.zeros(span - 1, np.uint32), least, np.zeros(span - 1, np.uint32)])
        places = np.flatnonzero(sliding(np.maximum, padded, span) == rank[self.margin :]) + self.margin
        return names[places].view(np.int64), places.astype(np.int32)

    def wholes(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """A hash of each anchor's surroundings, which also tells where the text ends in them."""
        if not len(places):
            return np.zeros(0, np.int64)
        room = np.zeros(self.length, np.uint64)
        around = run_hashes(np.concatenate([room, self.widen(symbols), room]), 2 * self.length - self.margin - self.named)
        return around[places + self.named].view(np.int64)

    def find_anchors(self, texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read = self.reader()

        def found(texts: list[bytes]) -> pa.Array:
            out = []
            for text in texts:
                symbols = read(text)
                names, places = self.anchors(symbols)
                out.append({"size": len(symbols), "names": names, "wholes": self.wholes(symbols, places), "places": places, "packed": pack_text(text)})
            return pa.array(out, _ANCHORS_ARROW)

        for batch in texts:
            yield by_pieces(found, batch)

    def surroundings(self, columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        """The symbols of all windows around each wanted anchor, with zeros beyond the text's ends."""
        read, room = self.reader(), np.zeros(self.length, self.symbol)

        def around(texts: list[bytes], wanted: list[list[int]]) -> pa.Array:
            out = []
            for text, places in zip(texts, wanted, strict=True):
                data, width = np.concatenate([room, read(unpack_text(text)), room]).tobytes(), room.itemsize
                out.append([data[width * (p + self.named) : width * (p + 2 * self.length - self.margin)] for p in places])
            return pa.array(out, pa.list_(pa.binary()))

        for batch in columns:
            yield by_pieces(around, *batch, at_once=64)

    def _windows(self, places: np.ndarray, sizes: np.ndarray, around: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash and start of each window around each anchor, and whether it lies in the text."""
        symbols = np.frombuffer(b"".join(around), self.symbol).reshape(len(around), -1)
        found = run_hashes(self.widen(symbols), self.length)
        starts = places[:, None].astype(np.int64) - self.before + np.arange(found.shape[1])
        return found, starts, (starts >= 0) & (starts <= sizes[:, None] - self.length)

    def comparer(self, keep_first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Makes a function from surroundings sorted by name to the spans of repeated windows."""

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[pa.RecordBatch] = []
            for part in (b.slice(k, TOGETHER) for b in batches for k in range(0, b.num_rows, TOGETHER)):
                held.append(part)
                if sum(b.num_rows for b in held) >= TOGETHER:
                    table = pa.Table.from_batches(held).combine_chunks()
                    names = table["name"].to_numpy()
                    complete = int(np.searchsorted(names, names[-1]))
                    held = table.slice(complete).to_batches()
                    if complete:
                        yield self._repeated(table.slice(0, complete), keep_first)
            if held:
                yield self._repeated(pa.Table.from_batches(held), keep_first)

        return compare

    def _repeated(self, table: pa.Table, keep_first: bool) -> pa.RecordBatch:
        ids, rows, places, sizes = (table[c].to_numpy() for c in ("id", "row", "place", "size"))
        found, starts, inside = self._windows(places, sizes, table["around"].to_pylist())
        anchor, column = np.nonzero(inside)
        window, start = found[anchor, column], starts[anchor, column]
        if keep_first:
            order = np.lexsort((start, rows[anchor], ids[anchor], window))
        else:
            order = np.argsort(window)
        window, anchor, start = window[order], anchor[order], start[order]
        firsts = np.flatnonzero(np.concatenate([[True], window[1:] != window[:-1]])) if len(window) else np.zeros(0, int)
        lengths = np.diff(np.append(firsts, len(window)))
        if keep_first:  # repeated is what differs from the first occurrence
            lead = np.repeat(firsts, lengths)
            repeated = (rows[anchor] != rows[anchor[lead]]) | (start != start[lead])
        elif len(window):  # the same occurrence may stand here twice, by way of two anchors
            place = mix(rows[anchor].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start.astype(np.uint64))
            repeated = np.repeat(np.minimum.reduceat(place, firsts) != np.maximum.reduceat(place, firsts), lengths)
        else:
            repeated = np.zeros(0, bool)
        low, high = np.full(len(rows), np.iinfo(np.int64).max), np.full(len(rows), -1)
        np.minimum.at(low, anchor[repeated], start[repeated])
        np.maximum.at(high, anchor[repeated], start[repeated])
        some = high >= 0  # all windows around an anchor overlap, so the repeated ones make one span
        return pa.record_batch([pa.array(rows[some]), pa.array(low[some].astype(np.int32)), pa.array((high[some] + self.length).astype(np.int32))], schema=_SPAN_ARROW)


def find_repeats(docs: DataFrame, windows: Windows, keep_first: bool, by_range: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``doc`` (a document's columns but the text), ``packed`` text, ``size`` in symbols and ``spans`` that repeated windows cover.

    With ``keep_first``, the first occurrence of a window by id, row and place is no repeat; ids are then whole numbers,
    and a null id comes first.  Repeated rows are documents of their own.  ``by_range`` sorts the names over all partitions.
    """
    found = F.arrow_udf(windows.find_anchors, _ANCHORS)(utf8(text_col))
    whole = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))) if keep_first else F.lit(0).cast("long")
    rest = F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c != text_col])
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), whole.alias("id"), rest.alias("doc"), found.alias("found")).select("row", "id", "doc", "found.*"))
    bodies = texts.select("row", "packed")
    anchors = texts.select("row", "id", "size", F.explode(F.arrays_zip("names", "wholes", "places")).alias("a"))
    anchors = anchors.select("row", "id", "size", F.col("a.names").alias("name"), F.col("a.wholes").alias("whole"), F.col("a.places").alias("place"))
    shared = stored(anchors.groupBy("name").agg(F.count("*").alias("n")).where("n > 1"))
    known = _by_surroundings(anchors.join(shared.where(F.col("n") <= COMMON).select("name"), "name"), keep_first, together=True)
    if not (often := shared.where(F.col("n") > COMMON).select("name")).isEmpty():
        # At most one name for COMMON anchors, so the names go to the anchors and not all anchors to the names.
        known = known.union(_by_surroundings(stored(anchors.join(F.broadcast(often), "name")), keep_first, together=False))
    known = stored(known)

    def surroundings(leads: DataFrame) -> DataFrame:
        wanted = leads.groupBy("row").agg(F.first("id").alias("id"), F.first("size").alias("size"), F.collect_list(F.struct("place", "name")).alias("wanted"))
        around = F.arrow_udf(windows.surroundings, "array<binary>")("packed", F.col("wanted.place"))
        listed = bodies.join(wanted, "row").select("row", "id", "size", F.explode(F.arrays_zip("wanted", around.alias("around"))).alias("a"))
        return listed.select("row", "id", "size", "a.wanted.*", "a.around")

    dealt = surroundings(known.where(F.col("wholes").between(2, COMMON)))
    dealt = (dealt.repartitionByRange("name") if by_range else dealt.repartition("name")).sortWithinPartitions("name")
    spans = dealt.mapInArrow(windows.comparer(keep_first), _SPAN)
    common = known.where(F.col("wholes") > COMMON)
    if not common.isEmpty():
        spans = spans.union(_common_repeats(stored(surroundings(common)), windows, keep_first))
    start, stop = F.greatest(F.lit(0), F.col("place") - windows.before), F.least("size", F.col("place") + windows.length - windows.margin)
    spans = spans.union(known.where(F.col("repeated") & (stop - start >= windows.length)).select("row", start, stop))
    # Not stored: within one plan, Spark shuffles the texts once for the surroundings and for the result.
    by_row = spans.groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    none = F.array().cast("array<struct<start: int, stop: int>>")
    judged = texts.select("row", "doc", "size").join(by_row, "row", "left").select("row", "doc", "size", F.coalesce("spans", none).alias("spans"))
    return bodies.join(judged, "row").drop("row")


def _by_surroundings(places: DataFrame, keep_first: bool, together: bool) -> DataFrame:
    """Which anchors are ``repeated`` with all their surroundings, and how many different ``wholes`` their name has.

    Only the first anchor of each whole has that number, others have 0.  ``together`` reads a name's anchors in one task.
    """
    at, whole = F.struct("id", "row", "place"), ["name", "whole"]
    if together:
        same = Window.partitionBy(*whole)
        judged = places.withColumn("lead", F.min(at).over(same)).withColumn("n", F.count("*").over(same))
        judged = judged.withColumn("wholes", F.sum((at == F.col("lead")).cast("long")).over(Window.partitionBy("name")))
    else:
        groups = stored(places.groupBy(*whole).agg(F.min(at).alias("lead"), F.count("*").alias("n")))
        judged = places.join(groups.join(groups.groupBy("name").agg(F.count("*").alias("wholes")), "name"), whole)
    leads = at == F.col("lead")
    repeated = (F.col("n") > 1) & ~(leads & F.lit(keep_first))
    judged = judged.select("row", "id", "size", "name", "place", F.when(leads, F.col("wholes")).otherwise(0).alias("wholes"), repeated.alias("repeated"))
    return judged.where("repeated or wholes > 1")


def _common_repeats(places: DataFrame, windows: Windows, keep_first: bool) -> DataFrame:
    """The same comparison for names that too many places share, with ranges of windows in place of single ones.

    A range's windows all hold its core and lie in its whole.  Equal wholes are repeats of each other, so one place
    stands for them from there on.  It is compared further, by halves of the range, only while a different whole has the same core.
    """
    width, before = np.dtype(windows.symbol).itemsize, windows.before

    def content(begin: Column, end: Column) -> Column:
        """The symbols from ``begin`` to ``end`` of the surroundings, and how many of them lie outside the text."""
        outside = [F.greatest(F.lit(0), before - F.col("place") - begin), F.greatest(F.lit(0), F.col("place") + end - before - F.col("size"))]
        return F.xxhash64("name", "low", "high", *outside, F.substring("around", begin * width + 1, (end - begin) * width))

    low, high, at = F.col("low"), F.col("high"), F.struct("id", "row", "place")
    middle = F.expr("(low + high) div 2").cast("int")
    halves = F.explode(F.array(F.struct(low.alias("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), high.alias("high"))))
    start, stop = F.greatest(F.lit(0), F.col("place") - before + low), F.least("size", F.col("place") - before + high + windows.length)
    ranges, spans = places.withColumn("low", F.lit(0)).withColumn("high", F.lit(before - windows.margin)), []
    while not ranges.isEmpty():
        ranges = ranges.withColumn("core", content(high, low + windows.length)).withColumn("whole", content(low, high + windows.length))
        wholes = stored(ranges.groupBy("core", "whole").agg(F.min(at).alias("lead"), F.count("*").alias("n")))
        equal = ranges.drop("around", "core").join(wholes.where("n > 1").select("whole", "lead"), "whole")
        spans.append((equal.where(at != F.col("lead")) if keep_first else equal).select("row", start.alias("start"), stop.alias("stop")))
        differ = wholes.groupBy("core").agg(F.count("*").alias("wholes")).where("wholes > 1")
        leads = wholes.join(differ, "core").select("whole", "lead.row", "lead.place")
        ranges = stored(ranges.join(leads, ["whole", "row", "place"]).select(*places.columns, halves.alias("half")).select(*places.columns, "half.*"))
    return reduce(DataFrame.union, spans).where(F.col("stop") - F.col("start") >= windows.length)
