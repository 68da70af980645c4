"""Find stretches of a text in which the same words come again and again, and keep one period of each.

A run is a stretch of at least SHORTEST words that holds its smallest period at least twice and
can't be extended by a neighbouring word.  Every word of a run occurs in it at least twice, so a
word that occurs once in a segment splits that segment; the parts are split in the same way until
nothing changes, and parts shorter than SHORTEST go.  Most texts end there.

What is left is searched lag by lag.  Words that match the one ``lag`` places on form stretches of
at least ``lag`` words within a run, so for each lag only every ``lag``-th word has to be looked at:
n log n places in all.  Equal strings of 1, 2, 4, ... words get equal numbers, which tell in a few
steps how far a match reaches.  All comparisons are exact.

Null and empty texts have no words and no runs.  Each row is judged on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from enermart.llm.common import utf8, values

SHORTEST = 12
#: Texts are searched together until they hold so many bytes.
TOGETHER = 1 << 20

RUNS = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUNS = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


class _Numbers(dict):
    """Each distinct word's number."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _segments(places: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Numbers the stretches of neighbouring places in one text."""
    begins = np.diff(places, prepend=places[:1]) > 1
    begins[1:] |= text[places[1:]] != text[places[:-1]]
    return np.cumsum(begins)


def _common_places(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Places that are left when segments have been split at words that occur once in them, until none does."""
    places, steady = np.arange(len(words)), [np.arange(0)]
    while len(places):
        segment = _segments(places, text)
        long = np.bincount(segment)[segment] >= SHORTEST
        places, segment = places[long], segment[long]
        _, same, times = np.unique(segment * (words.max() + 1) + words[places], return_inverse=True, return_counts=True)
        once = times[same] == 1
        split = np.isin(segment, segment[once])
        steady.append(places[~split])
        places = places[split & ~once]
    return np.sort(np.concatenate(steady))


def _strings(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For strings of 1, 2, 4, ... words: a number for the one that begins at each place, equal for equal strings."""
    numbers = [np.unique(words, return_inverse=True)[1]]
    while (width := 1 << len(numbers)) <= longest:
        first, second = numbers[-1][: -width // 2], numbers[-1][width // 2 :]
        numbers.append(np.unique(first * len(words) + second, return_inverse=True)[1])
    return numbers


def _extend(strings: list[np.ndarray], place: np.ndarray, lag: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``place`` on (or before it) equal those ``lag`` places later."""
    reach = np.zeros(len(place), np.int64)
    for k in reversed(range(len(strings))):
        width = 1 << k
        at = place - reach - width if back else place + reach
        inside = np.flatnonzero((at >= 0) & (at + lag < len(strings[k])))
        equal = strings[k][at[inside]] == strings[k][at[inside] + lag[inside]]
        reach[inside[equal]] += width
    return reach


def _changes(rows: np.ndarray, columns: int) -> np.ndarray:
    """The rows that differ from the one before in the first columns."""
    return rows[np.append(True, (rows[1:, :columns] != rows[:-1, :columns]).any(axis=1))[: len(rows)]]


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows of start, length and smallest period, in order, for the runs of numbered words; no run leaves its ``text``."""
    places = _common_places(words, text)
    if not len(places):
        return np.zeros((0, 3), np.int64)
    segment = _segments(places, text)
    longest = np.bincount(segment).max()
    row, place_of = words.max() + 1 + np.arange(len(places) + segment[-1]), np.zeros(len(places) + segment[-1], np.int64)
    at = np.arange(len(places)) + segment  # one word that occurs nowhere else stands between segments
    row[at], place_of[at] = words[places], places
    strings, found, lag = _strings(row, longest), [], 1
    while lag <= longest // 2:
        lags = np.arange(lag, min(2 * lag, longest // 2 + 1))
        counts = (len(row) - 1) // lags
        each = np.repeat(lags, counts)
        looked = (np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)) * each
        match = row[looked] == row[looked + each]
        looked, each = looked[match], each[match]
        before = _extend(strings, looked, each, back=True)
        length = before + _extend(strings, looked, each, back=False) + each
        runs = length >= np.maximum(SHORTEST, 2 * each)
        found.append(_changes(np.stack([looked - before, length, each], axis=1)[runs], 3))
        lag *= 2
    runs = np.concatenate(found)
    runs = _changes(runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))], 2)  # the smallest period comes first
    runs[:, 0] = place_of[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: list[bytes]) -> pa.Array:
    split, numbers = [text.split() for text in texts], _Numbers()
    words = np.fromiter((numbers[w] for text in split for w in text), np.int64)
    sizes = np.array([len(text) for text in split])
    begin = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(texts)), sizes)
    runs = find_runs(words, text)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    repeated = np.cumsum(edges) > 0
    of = text[runs[:, 0]] if len(runs) else runs[:, 0]
    out = []
    for k, own in enumerate(split):
        mine = runs[np.searchsorted(of, k) : np.searchsorted(of, k, side="right")]
        if len(mine):
            own = [own[i] for i in np.flatnonzero(~repeated[begin[k] : begin[k] + sizes[k]])]
        named = [{"start": start - begin[k], "length": length, "period": period} for start, length, period in mine]
        out.append({"n_words": sizes[k], "runs": named, "collapsed": b" ".join(own).decode()})
    return pa.array(out, _RUNS)


def _groups(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= TOGETHER:
            yield held
            held, size = [], 0
    if held:
        yield held


def _found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.concat_arrays([_collapse(texts) for texts in _groups(values(batch))])


def collapse_runs(text: str | Column = "text") -> Column:
    """A struct for each text: ``n_words``, its ``runs`` by start and period, and the ``collapsed`` text.

    The collapsed text lacks every word that lies in a run after the run's first period; the
    words that stay are joined by one space.
    """
    return F.arrow_udf(_found, RUNS)(utf8(text))
