"""Text quality from compression: a text is like the class whose dictionary compresses it better.

One zstandard dictionary is built from good texts and one from bad texts.  Texts
are compressed in consecutive blocks, each with both dictionaries, since a
dictionary helps little once a compressor has seen a few kB of the text.  A
text's size with the bad dictionary minus its size with the good one, divided
by their sum, says which class it resembles; how far a text compresses at all
says how repetitive it is.  A logistic curve through both, fitted on texts that
no dictionary has seen, turns them into the probability that a text is good.

The model is fitted on a bounded number of labelled texts.  The dictionaries are made from blocks spread
over each text; the curve is fitted on whole texts, and every text is scored whole.
Empty and null texts get the score of a text that both dictionaries compress alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enermart.llm.common import utf8, values

#: Labelled texts of each class in the sample, at most, and the blocks of one text that a dictionary is made from.
SAMPLE_TEXTS = 3000
SAMPLE_BLOCKS = 5
BLOCK_BYTES = 4096
DICTIONARY_BYTES = 112_640
LEVEL = 3


@dataclass(frozen=True)
class Model:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False) for d in (self.good, self.bad)]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ np.array(self.weights), -30, 30)))


def _blocks(text: bytes) -> list[bytes]:
    return [text[k : k + BLOCK_BYTES] for k in range(0, len(text), BLOCK_BYTES)]


def _spread_blocks(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Up to SAMPLE_BLOCKS blocks of each text, evenly spread."""
    for batch in texts:
        out = []
        for blocks in map(_blocks, values(batch)):
            n = min(SAMPLE_BLOCKS, len(blocks))
            out.append([blocks[k * len(blocks) // n] for k in range(n)])
        yield pa.array(out, pa.list_(pa.binary()))


def _features(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> tuple[float, ...]:
    blocks = _blocks(text) or [text]
    a, b = (sum(len(with_dictionary.compress(block)) for block in blocks) for with_dictionary in (good, bad))
    difference, rest = (b - a) / (a + b), min(a, b) / (len(text) + 20 * len(blocks))
    return 1.0, difference, rest, difference * rest


def _dictionary(texts: list[bytes]) -> bytes:
    """A dictionary trained on the texts, or their plain bytes where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(texts)[:DICTIONARY_BYTES] or b"        "


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton's method, with a slight pull towards 0."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curvature = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w))
        step = np.linalg.solve(curvature, x.T @ (weight * (y - p)) - 1e-3 * w)
        w = w + np.clip(step, -20, 20)
    return w


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Model:
    """Fit on at most SAMPLE_TEXTS labelled texts of each class, those with the smallest hash of their id.

    Half of the sample makes the dictionaries and the other half the curve, weighted by how common each class is.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    shares = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    drawn = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64(F.lit("sample"), "id"), "id").limit(SAMPLE_TEXTS)
        drawn = part if drawn is None else drawn.union(part)
    texts = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text")).where(F.length("text") > 0)
    blocks = F.arrow_udf(_spread_blocks, "array<binary>")("text")
    rows = texts.join(F.broadcast(drawn), "id").select("id", "label", blocks.alias("blocks")).collect()
    keys = sorted({(r["id"], r["label"]) for r in rows})
    first, second = set(keys[0::2]), keys[1::2]
    seen = sorted((r["id"], r["label"], [bytes(b) for b in r["blocks"]]) for r in rows if (r["id"], r["label"]) in first)
    model = Model(*[_dictionary([b for _, label, found in seen if label == k for b in found]) for k in (1, 0)], weights=())
    if {label for _, label in second} != {0, 1}:
        return Model(model.good, model.bad, (0.0, 20.0, 0.0, 0.0))
    unseen = docs.sparkSession.createDataFrame(second, drawn.schema)
    measured = sorted((r["label"], r["x"]) for r in texts.join(F.broadcast(unseen), "id").select("label", _measured(model)("text").alias("x")).collect())
    x = np.array([features for _, features in measured])
    y = np.array([label for label, _ in measured], float)
    weight = np.where(y == 1, shares[1] / y.sum(), shares[0] / (1 - y).sum())
    return Model(model.good, model.bad, tuple(_logistic(x, y, weight * len(y) / weight.sum())))


def _measured(model: Model):
    def features_of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        good, bad = model.compressors()
        for batch in texts:
            yield pa.array([_features(text, good, bad) for text in values(batch)], pa.list_(pa.float64()))

    return F.arrow_udf(features_of, "array<double>")


def score(text: str | Column, model: Model) -> Column:
    """The probability that a text is good, between 0 and 1."""

    @F.arrow_udf("double")
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        good, bad = model.compressors()
        for batch in texts:
            yield pa.array(model.score(np.array([_features(t, good, bad) for t in values(batch)]).reshape(-1, 4)))

    return scored(utf8(text))
