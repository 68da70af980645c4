"""Near-duplicate documents by a similarity join on word shingles, with a token-group matrix.

Documents link when their sets of SHINGLE-word shingles have a Jaccard similarity of at
least SIMILAR per cent.  Equal sets are one member from the start.  A member whose least
shingle hashes hardly occur elsewhere can't link and is left out, which is most of a corpus.

The others are divided into groups of similar members: those whose least shared hash is
the same, at most GROUP at a time.  The matrix says which groups hold a token in any
member, and of what sizes these members are.  Members are first linked within their group.  Then a
member visits the groups that share one of its rarest tokens with another component, if the sizes
there let the sets link; a group is opened only if the union of its tokens holds enough of the
visitor's, and each comparison is exact on whole sets.

Rare tokens are told by a sketch, a set's least hashes: first a short one of every set, then a
longer one of the sets that are left.  Of two sets that are similar enough, the stated number of
these agree except with a probability below 1e-10; sets that a sketch holds whole are never
missed.  Since so many must agree, each set needs only its rarest tokens to be found, and
passages that many documents share bring none together.  Shingles are known by 64-bit hashes.

Documents without words or text have an empty set and link with nothing.  Repeated rows are
documents of their own, with equal sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enermart.llm.common import WordHashes, by_pieces, mix, passing_tables, run_hashes, stored, stored_for_good, utf8, values
from enermart.llm.components import connected_components

SHINGLE = 5
SIMILAR = 80
#: Least hashes in a sketch, and how many of them agree at least: of every set, then of those left.
SKETCH, AGREE = 48, 18
LONG_SKETCH, LONG_AGREE = 256, 156
GROUP = 256

_SKETCH = "n int, a long, b long, least array<long>"
_SKETCH_ARROW = pa.struct([("n", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("least", pa.list_(pa.int64()))])
_SETS_ARROW = pa.struct([("n", pa.int32()), ("least", pa.list_(pa.int64())), ("tokens", pa.binary())])
_EDGE_ARROW = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingles(text: bytes, hashes: WordHashes) -> np.ndarray:
    """The distinct shingles of a text, in the order of their hashes; A-Z count as a-z."""
    return np.unique(run_hashes(hashes.of(text.lower().split()), SHINGLE) >> np.uint64(1)).view(np.int64)


def _sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hashes = WordHashes()

    def sketched(texts: list[bytes]) -> pa.Array:
        out = []
        for text in texts:
            found = shingles(text, hashes)
            spread = mix(found.view(np.uint64))
            out.append({"n": len(found), "a": int(spread.sum().view(np.int64)), "b": int(np.bitwise_xor.reduce(spread).view(np.int64)), "least": found[:SKETCH]})
        return pa.array(out, _SKETCH_ARROW)

    for batch in batches:
        yield by_pieces(sketched, batch)


def _sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hashes = WordHashes()

    def whole(texts: list[bytes]) -> pa.Array:
        found = [shingles(text, hashes) for text in texts]
        return pa.array([{"n": len(x), "least": x[:LONG_SKETCH], "tokens": x.tobytes()} for x in found], _SETS_ARROW)

    for batch in batches:
        yield by_pieces(whole, batch)


class Group:
    """One group's row of the matrix, the union of its members' tokens, with the members that hold each."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(tokens, kind="stable")
        self.owners = owners[order]
        self.union, self.begin = np.unique(tokens[order], return_index=True)
        self.end = np.append(self.begin[1:], len(tokens))

    def linked(self, visitor: np.ndarray) -> np.ndarray:
        """Members that are similar enough to the visitor."""
        at = np.minimum(np.searchsorted(self.union, visitor), len(self.union) - 1)
        at = at[self.union[at] == visitor]
        if 100 * len(at) < SIMILAR * len(visitor):
            return at[:0]
        begin, lengths = self.begin[at], self.end[at] - self.begin[at]
        places = np.arange(lengths.sum()) + np.repeat(begin - np.cumsum(lengths) + lengths, lengths)
        common = np.bincount(self.owners[places], minlength=len(self.sizes))
        return np.flatnonzero(100 * common >= SIMILAR * (self.sizes + len(visitor) - common))


class _Merged(dict):
    """Which components have been joined so far in this group."""

    def root(self, x: int) -> int:
        while (up := self.get(x, x)) != x:
            x = up
        return x

    def join(self, x: int, y: int) -> bool:
        x, y = self.root(x), self.root(y)
        self[max(x, y)] = min(x, y)
        return x != y


def _opener(within: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes a function from groups, each with its members before its visitors, to edges that join components."""

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        name, sets, labels, group, merged = None, [], [], None, _Merged()

        def inside() -> Iterator[tuple[int, int]]:
            if within and len(sets) > 1:
                whole = Group(sets)
                for label, own in zip(labels, sets, strict=True):
                    yield from ((label, labels[k]) for k in whole.linked(own).tolist() if merged.join(label, labels[k]))

        for batch in batches:
            for at, visits, label, tokens in zip(*(values(batch[c]) for c in ("group", "visits", "label", "tokens")), strict=True):
                tokens = np.frombuffer(tokens, np.int64)
                if at != name:
                    yield from inside()
                    name, sets, labels, group, merged = at, [], [], None, _Merged()
                if not visits:
                    sets.append(tokens)
                    labels.append(label)
                    continue
                group = group or Group(sets)
                yield from ((label, labels[k]) for k in group.linked(tokens).tolist() if merged.join(label, labels[k]))
        yield from inside()

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(edges(batches))
        yield pa.record_batch([pa.array([e[k] for e in found], pa.int64()) for k in (0, 1)], schema=_EDGE_ARROW)

    return opened


def _open(rows: DataFrame, within: bool) -> DataFrame:
    """rows: ``group``, ``visits``, ``label`` and ``tokens``."""
    return rows.repartition("group").sortWithinPartitions("group", "visits").mapInArrow(_opener(within), "a long, b long")


def _relabel(members: DataFrame, edges: DataFrame) -> DataFrame:
    roots = connected_components(edges)
    return members.join(roots.withColumnRenamed("node", "label"), "label", "left").withColumn("label", F.coalesce("root", "label")).drop("root")


def _link_members(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Each row's root; ``members``: ``row``, ``size``, ``least`` and ``rare``."""
    counts = members.groupBy("least").agg(F.count("*").alias("n"))
    part = F.pmod(F.xxhash64("row"), F.ceil(F.col("n") / GROUP))
    grouped = stored(members.join(counts, "least").select("row", F.col("row").alias("label"), "least", F.xxhash64("least", part).alias("group"), "n", "size", "rare"))
    first = _open(grouped.join(sets, "row").select("group", F.lit(False).alias("visits"), "label", "tokens"), within=True)
    labelled = stored(_relabel(grouped, first))
    leaders = labelled.where((F.col("n") > GROUP) & (F.col("row") == F.col("label")))
    while True:  # join the parts of large groups by way of one member for each component
        counts = leaders.groupBy("least").agg(F.count("*").alias("left"))
        again = leaders.join(counts, "least").withColumn("part", F.xxhash64("least", F.pmod(F.xxhash64(F.lit("again"), "row"), F.ceil(F.col("left") / GROUP))))
        rows = again.join(sets, "row").select(F.col("part").alias("group"), F.lit(False).alias("visits"), "label", "tokens")
        edges = stored(_open(rows, within=True))
        if edges.isEmpty():
            break
        labelled = stored(_relabel(labelled, edges))
        leaders = labelled.where((F.col("n") > GROUP) & (F.col("row") == F.col("label")))
    tokens = labelled.select("row", "label", "group", "size", F.explode("rare").alias("token"))
    # For each token and group, the members that hold it: their sizes, and labels that are equal if they are one component.
    matrix = tokens.groupBy("token", "group").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.min("size").alias("least_size"), F.max("size").alias("most"))
    held = tokens.groupBy("token", "label").agg(F.count("*").alias("n")).groupBy("token").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.count("*").alias("labels")).where("labels > 1")
    asking = tokens.join(held, "token").where("label != main").select("token", "row", "label", "size")
    may_link = (100 * F.col("size") >= SIMILAR * F.col("least_size")) & (100 * F.col("most") >= SIMILAR * F.col("size"))
    visits = stored(asking.join(matrix, "token").where(may_link & F.expr("label != low or label != high")).select("group", "row", "label").distinct())
    guests = visits.join(sets, "row").select("group", F.lit(True).alias("visits"), "label", "tokens")
    hosts = labelled.join(visits.select("group").distinct(), "group", "left_semi").join(sets, "row").select("group", F.lit(False).alias("visits"), "label", "tokens")
    return _relabel(labelled, _open(hosts.union(guests), within=False)).select("row", F.col("label").alias("root"))


def _rare(tokens: DataFrame, size: int, agree: int) -> DataFrame:
    """Sets that could link, with their ``size``, their ``least`` shared token and their ``rare`` ones, of which linked sets have one in common.

    tokens: ``row``, ``n`` (the set's size) and each ``token`` of a sketch of ``size``.
    """
    shared = tokens.groupBy("token").agg(F.count("*").alias("held")).where("held > 1")
    needed = F.when(100 * F.col("n") <= SIMILAR * size, F.ceil(F.col("n") * SIMILAR / 100)).otherwise(agree).cast("int")
    found = tokens.join(shared, "token").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("held", "token"))).alias("found"), F.min("token").alias("least"), F.first("n").alias("n"))
    return found.where(F.size("found") >= needed).select("row", "least", F.col("n").alias("size"), F.slice("found", 1, F.size("found") - needed + 1)["token"].alias("rare"))


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``doc`` (all columns of a document), ``n_shingles``, ``component`` (its smallest id) and ``is_first``.

    ``is_first`` holds for exactly one row of each component, one with the smallest id.
    """
    sketch = F.arrow_udf(_sketches, _SKETCH)(utf8(text_col))
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc"), sketch.alias("s")).select("row", "doc", "s.*"))
    alone = F.when(F.col("n") == 0, F.col("row")).otherwise(F.lit(-1))
    rows = texts.select("row", F.col("doc")[id_col].alias("id"), F.struct("n", "a", "b", alone.alias("alone")).alias("set"))
    heads = rows.groupBy("set").agg(F.min("row").alias("head"))

    with passing_tables(docs.sparkSession):
        single = texts.join(heads.where("set.n > 0").select(F.col("head").alias("row")), "row")
        left = stored(_rare(single.select("row", "n", F.explode("least").alias("token")), SKETCH, AGREE).select("row"))
        sets = F.arrow_udf(_sets, "n int, least array<long>, tokens binary")("text")
        sets = stored(texts.select("row", utf8(F.col("doc")[text_col]).alias("text")).join(left, "row").select("row", sets.alias("s")).select("row", "s.*"))
        members = stored(_rare(sets.select("row", "n", F.explode("least").alias("token")), LONG_SKETCH, LONG_AGREE))
        sets = sets.select("row", "tokens")
        roots = stored_for_good(_link_members(members, sets))

    placed = rows.join(heads, "set").join(roots.withColumnRenamed("row", "head"), "head", "left").select("row", "id", F.coalesce("root", "head").alias("root"))
    firsts = placed.groupBy("root").agg(F.min("id").alias("component"), F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    found = placed.join(firsts, "root").select("row", "component", (F.col("row") == F.col("first.row")).alias("is_first"))
    return texts.select("row", "doc", F.col("n").cast("long").alias("n_shingles")).join(found, "row").drop("row")
