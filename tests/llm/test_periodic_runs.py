"""Runs of repeated words against a plain search of every lag."""

from __future__ import annotations

import hashlib
import random

from enermart.llm import queries


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, period and length of every run, in order."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def made_up_texts() -> list[str | None]:
    """Invented words over small vocabularies, with stretches that repeat, and odd texts."""
    draw = random.Random(5)
    texts = [None, "", " \t\n", "one", "same " * 11, "same " * 12, "a b " * 400, "é " * 20, "x y z " * 3 + "\n" + "x y z " * 3]
    for k in range(300):
        words = []
        while len(words) < k % 90:
            part = [str(draw.randrange(1 + k % 7)) for _ in range(draw.randint(1, 15))]
            words += (part * draw.randint(1, 5))[: draw.randint(1, 60)]
        texts.append(" ".join(words))
    return texts


def test_runs_equal_those_of_every_lag(spark):
    texts = made_up_texts()
    rows = [(k, text, "x", 1) for k, text in enumerate(texts)]
    found = queries.run_table(spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(3)).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(len(texts)))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in found:
        words = (texts[r["doc_id"]] or "").split()
        runs = plain_runs(words)
        again = {k for start, period, length in runs for k in range(start + period, start + length)}
        start, period, length = min(runs, key=lambda x: (-x[2], x[0], x[1])) if runs else (None, None, None)
        assert (r["n_runs"], r["start"], r["length"], r["period"]) == (len(runs), start, length, period)
        assert r["exponent_milli"] == (1000 * length // period if runs else None)
        assert r["runs_sha256"] == sha("".join(f"{s},{n},{p}\n" for s, p, n in runs))
        assert r["collapsed_sha256"] == sha(" ".join(w for k, w in enumerate(words) if k not in again))


def test_no_documents(spark):
    assert queries.run_table(spark.createDataFrame([], "doc_id long, text string")).count() == 0
