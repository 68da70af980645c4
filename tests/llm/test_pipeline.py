"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from enermart.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _docs(spark, texts):
    return spark.createDataFrame([(k, t, "en", None if k % 3 else "web", len(t or "")) for k, t in enumerate(texts)], SCHEMA)


def _text(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnopq", k=draw.randint(3, 8))) for _ in range(n))


def _kept(stage, spark, docs, folder=""):
    found = stage(spark, docs, folder)
    assert found.schema.simpleString() == docs.schema.simpleString()
    assert stage(spark, docs.limit(0), folder).count() == 0
    return {r["doc_id"]: r["text"] for r in found.collect()}


def test_rejected_documents_go(spark):
    assert set(_kept(corpus_pipeline.keep_good, spark, _docs(spark, [_text(1, 80), "too short", None, "same " * 200]))) == {0}


def test_one_document_of_each_group_stays(spark):
    text = _text(2, 200)
    assert set(_kept(corpus_pipeline.keep_one_of_each, spark, _docs(spark, [text, text, text + " end", _text(3, 90), None, ""]))) == {0, 3, 4, 5}


def test_cuts_leave_whole_characters(spark):
    """A replacement character that was there before stays; halves of characters at the edges of a cut go."""
    shared = "é" * 150
    first, second = "a� è" + shared + " end �", "ê" + shared + "à other"
    found = _kept(corpus_pipeline.cut_repeats, spark, _docs(spark, [first, second, "whole �", _text(4, 60), _text(4, 60), None]))
    # Within the row of é, a repeated string may begin between the bytes of a character; it takes the first byte of à along.
    assert found == {0: "a� è end �", 1: "ê other", 2: "whole �", 5: ""}


def test_documents_with_benchmark_passages_go(spark, tmp_path):
    item = _text(5, 30)
    spark.createDataFrame([("i1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = _docs(spark, [_text(6, 50) + " " + item.upper() + " end", _text(7, 60), None])
    assert set(_kept(corpus_pipeline.drop_contaminated, spark, docs, str(tmp_path))) == {1, 2}


def test_ids_of_words_equal_those_of_the_tokenizer(spark):
    ids = packing.WordIds(packing.vocabulary(spark).value)
    for text in ("Xİ. y", "İ, İ.İ", "AΣ. b", "ÉCOLE, end.", "a.b,c ..", "<|x|>, ǅ."):
        assert ids.of(text) == ids.encode(text) + ids.of("")


def test_small_latin_letters_go_to_the_merges_at_once(spark, monkeypatch):
    ids = packing.WordIds(packing.vocabulary(spark).value)
    text = "Unheard wörterbücher, été!! ÿŀªº naïveté; co\u0301te \u01c6x don't it's."
    expected = ids.encode(text) + ids.of("")
    asked = []
    monkeypatch.setattr(ids, "encode", lambda word, encode=ids.encode: asked.append(word) or encode(word))
    assert ids.of(text) == expected
    assert set(asked) == {",", "!!", ";", ".", "co\u0301te", "don't", "it's"}


def test_stages_hand_few_texts_to_python_at_once(spark):
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(rows)
    try:
        spark.conf.set(rows, 10_000)
        corpus_pipeline.keep_good(spark, _docs(spark, [_text(8, 60)]), "")
        assert int(spark.conf.get(rows)) == 500
    finally:
        spark.conf.set(rows, before)
