"""Vector codes against a plain version with full distance tables."""

from __future__ import annotations

import random

import numpy as np

from enermart.llm import vector_codes

SCHEMA = "vec_id long, label int, embedding array<float>, row string, code string, numbers int"


def plain_codes(vectors: list[list[float]], parts: int, entries: int, rounds: int) -> tuple[list[str], list[int], np.ndarray]:
    numbers = np.array([[int(np.floor(np.float64(np.float32(x)) * 4096)) for x in v] for v in vectors]).reshape(len(vectors), parts, -1)
    books = numbers[:entries].swapaxes(0, 1).copy()
    for k in range(rounds + 1):
        distances = ((numbers[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = distances.argmin(axis=2)
        for part, entry in np.ndindex(books.shape[:2]) if k < rounds else ():
            mine = numbers[nearest[:, part] == entry, part]
            if len(mine):
                books[part, entry] = mine.sum(axis=0) // len(mine)
    return ["".join(f"{e:02x}" for e in row) for row in nearest], distances.min(axis=2).sum(axis=1).tolist(), books


def test_codes_equal_those_of_full_distance_tables(spark):
    draw = random.Random(3)
    good = [[draw.choice([-1.5, -0.25, 0.0, 0.3, draw.gauss(0, 1)]) for _ in range(12)] for _ in range(150)]
    good[20:60] = [good[0]] * 40  # copies, also among the first vectors
    good[3] = good[2]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf"), *[0.0] * 11], [1e9] * 12, [0.5] * 8, [0.5] * 3]
    rows = [(k, None if k % 3 else k % 2, v, "x", "y", 1) for k, v in enumerate(good + odd)]
    draw.shuffle(rows)
    ready = vector_codes.whole_numbers(spark.createDataFrame(rows, SCHEMA).repartition(4), parts=4)
    books = vector_codes.fit(ready, parts=4, entries=6, rounds=3)
    found = vector_codes.encode(ready, books).orderBy("vec_id").collect()
    codes, errors, plain_books = plain_codes(good, 4, 6, 3)
    assert [r["vec_id"] for r in found] == list(range(len(good)))
    assert [r["code"] for r in found] == codes
    assert [r["error"] for r in found] == errors
    assert (books == plain_books).all()


def test_few_and_no_vectors(spark):
    two = vector_codes.whole_numbers(spark.createDataFrame([(1, 0, [0.0, 1.0], "x", "y", 1), (2, 0, [1.0, 0.0], "x", "y", 1)], SCHEMA), parts=2)
    books = vector_codes.fit(two, parts=2)
    assert sorted(r["code"] for r in vector_codes.encode(two, books).collect()) == ["0000", "0101"]
    none = vector_codes.whole_numbers(spark.createDataFrame([], SCHEMA))
    assert vector_codes.encode(none, vector_codes.fit(none)).count() == 0
