"""Find benchmark passages in documents by Wu-Manber search over words.

A test string is a window of WINDOW consecutive words of a benchmark item; an
item with fewer words is one test string.  For test strings of one length, a
shift table says for each block of two words how far the search may jump, so
that most of a clean text is never looked at.  Where no jump is allowed, the
last and first blocks select the test strings to compare word by word.

The benchmark is searched in parts of bounded size, one after the other over the
same rows, so it may be of any size.  Null and empty texts have no words and no
hits; null and empty items match nothing.  An item that has no id marks words but can't be named.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enermart.llm.common import merge_spans, utf8, values

WINDOW = 10
#: Words of the benchmark that are searched for at once, about; longer items are cut with an overlap.
PART_WORDS = 200_000
CUT_WORDS = 4096

#: A-Z become a-z; digits, a-z and all bytes of other characters are kept; the rest separates words.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

FOUND = "struct<n_words: long, spans: array<struct<start: int, stop: int>>, items: array<string>>"
_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), ("items", pa.list_(pa.string()))])


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


class Search:
    """Wu-Manber search for test strings of one length, at least two words."""

    def __init__(self, length: int, strings: dict[tuple[bytes, ...], set]):
        self.length = length
        self.shift: dict[tuple[bytes, bytes], int] = {}
        self.select: dict[tuple, dict[tuple[bytes, ...], set]] = defaultdict(dict)
        for string, items in strings.items():
            for end in range(1, length):
                block = string[end - 1 : end + 1]
                self.shift[block] = min(self.shift.get(block, length), length - 1 - end)
            self.select[string[-2:] + string[:2]][string] = items

    def hits(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        length, shift, select = self.length, self.shift.get, self.select.get
        at, jump = length - 1, length - 1
        while at < len(words):
            if step := shift((words[at - 1], words[at]), jump):
                at += step
                continue
            first = at - length + 1
            if (strings := select((words[at - 1], words[at], words[first], words[first + 1]))) and (items := strings.get(tuple(words[first : at + 1]))) is not None:
                yield first, items
            at += 1


class Benchmark:
    """Test strings of all lengths."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]]):
        by_length: dict[int, dict[tuple[bytes, ...], set]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = words_of(text)
            length = min(WINDOW, len(words))
            for k in range(len(words) - length + 1 if length else 0):
                by_length[length][tuple(words[k : k + length])].add(item)
        self.single = by_length.pop(1, {})
        self.searches = [Search(length, strings) for length, strings in by_length.items()]

    def find(self, words: list[bytes]) -> tuple[list[dict], set]:
        spans, found = [], set()
        for search in self.searches:
            for first, items in search.hits(words):
                spans.append({"start": first, "stop": first + search.length})
                found |= items
        if self.single:
            for k, word in enumerate(words):
                if items := self.single.get((word,)):
                    spans.append({"start": k, "stop": k + 1})
                    found |= items
        return spans, found


def _cut(texts: pa.Array) -> pa.Array:
    """Long items in pieces that overlap, so that each window lies in one of them."""
    out = []
    for text in values(texts):
        words = words_of(text)
        starts = range(0, max(1, len(words) - WINDOW + 1), CUT_WORDS - WINDOW + 1)
        out.append([b" ".join(words[k : k + CUT_WORDS]) for k in starts] if words else [])
    return pa.array(out, pa.list_(pa.binary()))


def _searcher(items: Broadcast):
    def search(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        test = Benchmark(items.value)
        for texts, before in columns:
            out = []
            for text, known in zip(values(texts), values(before), strict=True):
                words = words_of(text)
                spans, found = test.find(words)
                if known:
                    spans += known["spans"]
                    found |= set(known["items"])
                out.append({"n_words": len(words), "spans": [{"start": a, "stop": b} for a, b in merge_spans(spans)], "items": sorted(found - {None})})
            yield pa.array(out, _FOUND_ARROW)

    return F.arrow_udf(search, FOUND)


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", into: str = "found") -> DataFrame:
    """Add one struct column: the number of words, the spans of words that are hit, and the ids of the items found.

    The other columns stay as they are; one that already bears the name ``into`` is replaced.
    """
    spark = docs.sparkSession
    pieces = benchmark.select(F.col(item_col).cast("string").alias("item"), F.explode(F.arrow_udf(_cut, "array<binary>")(utf8(item_text_col))).alias("words"))
    total = pieces.agg(F.sum(F.size(F.split(F.col("words").cast("string"), " ")))).first()[0] or 0
    parts = max(1, -(-total // PART_WORDS))
    out = docs.withColumn(into, F.lit(None).cast(FOUND))
    for part in range(parts):
        rows = pieces.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == part).collect()
        search = _searcher(spark.sparkContext.broadcast([(r["item"], bytes(r["words"])) for r in rows]))
        out = out.withColumn(into, search(utf8(text_col), F.col(into)))
    return out
