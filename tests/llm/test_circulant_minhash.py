"""Groups of near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from enermart.llm import circulant_minhash

SCHEMA = "doc_id long, text string, row long, label int, block string, n int, doc string"


def made_up_texts() -> list[str | None]:
    """Invented texts: copies that were edited again and again, copies of copies, a shared passage and odd ones."""
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("abcdefghijklmnopqrsé", k=4))
    edited = lambda text, share: " ".join(word() if draw.random() < share else w for w in text.split())
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage, chain = text(150), text(60), [text(200)]
    for _ in range(15):
        chain.append(edited(chain[-1], 0.02))
    odd = [None, None, "", " \n", "one", "One", "two words", "two\twords", "same " * 50, "same " * 90, text(3000)]
    return [*odd, base.upper(), base, base, *[edited(base, draw.choice([0.01, 0.03, 0.05])) for _ in range(60)], *chain, *[f"{text(30)} {passage}" for _ in range(10)]]


def plain_components(texts: list[str | None]) -> tuple[list[int], list[int]]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)) for t in texts]
    sets = [{tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set() for w in words]
    root = list(range(len(sets)))
    for x, own in enumerate(sets):
        for y in range(x):
            if root[x] != root[y] and own and 100 * len(own & sets[y]) >= 80 * len(own | sets[y]):
                old, new = max(root[x], root[y]), min(root[x], root[y])
                root = [new if r == old else r for r in root]
    return [len(s) for s in sets], root


@pytest.mark.parametrize("block", [circulant_minhash.BLOCK, 8_000])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(circulant_minhash, "BLOCK", block)
    texts = made_up_texts()
    sizes, roots = plain_components(texts)
    assert len(set(roots)) < len(roots) - 30
    docs = spark.createDataFrame([(k, t, 1, 2, "x", 3, "y") for k, t in enumerate(texts)], SCHEMA).repartition(3)
    found = sorted(circulant_minhash.link_documents(docs).select("doc.doc_id", "n_shingles", "component", "is_first").collect())
    assert [tuple(r) for r in found] == [(k, sizes[k], roots[k], roots[k] == k) for k in range(len(texts))]


def test_repeated_and_missing_ids(spark):
    text = " ".join(map(str, range(40)))
    rows = [(7, text), (7, text), (None, text + " more"), (None, None), (9, "")]
    found = circulant_minhash.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc"]["doc_id"]), str(r["component"])) for r in found) == [("7", "7"), ("7", "7"), ("9", "9"), ("None", "7"), ("None", "None")]
    assert sum(r["is_first"] for r in found) == 3
    assert circulant_minhash.link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_texts_fill_the_cells_without_losing_links(monkeypatch):
    monkeypatch.setattr(circulant_minhash, "CELLS", 1 << 8)
    circulant_minhash._ranks.cache_clear()
    hashes = circulant_minhash.WordHashes()
    whole = " ".join(map(str, range(5000))).encode()
    first, second = (circulant_minhash.shingles(t, hashes) for t in (whole, whole[: int(len(whole) * 0.85)]))
    assert circulant_minhash.similar(first, second)
    assert (circulant_minhash.signature(first) == circulant_minhash.signature(second)).sum() >= circulant_minhash.AGREE
    circulant_minhash._ranks.cache_clear()
