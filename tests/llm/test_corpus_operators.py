"""Every corpus operator against a plain version of itself, on small rows with odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from enermart.llm import compression_classifier, decontamination, jaccard_join, packing, quality_rules, recompression_dedup, repeats, sharding, suffix_dedup, url_filters, web_archive

SCHEMA = "doc_id long, text string, source string, row long, size int, found string, ledger int, shard int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Invented texts: exact and near copies, a shared passage, repeated lines, one word again and again, and odd ones."""
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("abcdefghijké", k=draw.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage, base = text(60), text(150).split()
    near = [" ".join(w if draw.random() > 0.01 else "edited" for w in base) for _ in range(12)]
    odd = [None, "", " \n\t ", "one", "One", "two words", "same " * 300, "line of text here\n" * 30, text(3000), "ÉCOLE école x", "\x1c\x1d a,b. <|endoftext|> \U0001f600"]
    return [*odd, *[text(80) for _ in range(10)], *near, " ".join(base), " ".join(base), *[f"{text(30)} {passage} {text(20)}" for _ in range(8)], odd[8], "a <|ENDOFTEXT|> b"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The columns after ``source`` bear names that the operators use themselves."""
    return spark.createDataFrame([(k, t, None if k % 9 == 0 else f"s{k % 3}", 1, 2, "x", 3, 4) for k, t in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def covered(starts, length: int) -> set[int]:
    return {k for s in starts for k in range(s, s + length)}


def test_quality_measurements(docs, empty, texts):
    rows = quality_rules.ledger(docs).select("doc_id", "row", "ledger.*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = len(covered([k for k, w in enumerate(windows) if often[w] > 1], 5))
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), repeated)
        assert bool(r["failures"] & quality_rules.mask_of(("too_short",))) == (len(words) < 10)
    counts = quality_rules.ablation(quality_rules.ledger(docs).select("ledger.failures"), "web-1")
    assert {r["rule"]: r["n_failed"] for r in counts.collect()}["too_short"] == sum(len(WORD.findall(t or "")) < 10 for t in texts)
    assert quality_rules.ledger(empty).count() == 0


def test_shards_match_the_mixture(docs, empty, texts):
    rows = sharding.interleave(docs.drop("text"), 4).collect()
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r["shard"]].append(r["slot"])
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    for source in ("s0", "s1", "s2"):
        n = Counter(r["shard"] for r in rows if r["source"] == source)
        assert max(n.values()) - min(n[k] for k in range(4)) <= 2
    assert sharding.interleave(empty, 4).count() == 0


def test_sequences_hold_every_token_once(spark, docs, empty, texts):
    held = packing.vocabulary(spark)
    tokenizer = packing.WordIds(held.value).tokenizer
    pieces = packing.pack(docs.union(docs.where("doc_id = 5")), held, sequence=64, packet=16).collect()
    sequences, tokens = defaultdict(list), Counter()
    for p in pieces:
        ids = np.array([*tokenizer.encode(texts[p["doc_id"]] or "", add_special_tokens=False).ids, 1], "<u4")
        assert bytes(p["ids"]) == ids[p["start"] : p["start"] + p["length"]].tobytes()
        assert p["doc_tokens"] == len(ids)
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        tokens[p["doc_id"]] += p["length"]
    for number, parts in sequences.items():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] == 64 or number == max(sequences)
    assert all(tokens[k] == (1 + (k == 5)) * (len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1) for k, t in enumerate(texts))
    assert packing.pack(empty, held).count() == 0


@pytest.mark.parametrize("part_words", [200_000, 40])
def test_benchmark_passages(spark, docs, empty, texts, monkeypatch, part_words):
    monkeypatch.setattr(decontamination, "PART_WORDS", part_words)
    items = [(1, texts[15]), (1, texts[15]), (2, "two words"), (3, None), (4, ""), (None, texts[16]), (5, "ONE")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: [w.decode() for w in decontamination.words_of((t or "").encode())]
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[k : k + n])].add(item)
    for r in decontamination.find_passages(docs, benchmark).select("doc_id", "found.*").collect():
        words = split(texts[r["doc_id"]])
        hits = [(k, len(w), i) for w, i in windows.items() for k in range(len(words) - len(w) + 1) if tuple(words[k : k + len(w)]) == w]
        assert {k for s in r["spans"] for k in range(s["start"], s["stop"])} == {k for a, n, _ in hits for k in range(a, a + n)}
        assert set(r["items"]) == {str(i) for *_, found in hits for i in found if i is not None}
    assert decontamination.find_passages(empty, benchmark).count() == 0


@pytest.mark.parametrize("group", [256, 3])
def test_near_duplicates(docs, empty, texts, monkeypatch, group):
    monkeypatch.setattr(jaccard_join, "GROUP", group)
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    rows = jaccard_join.link_documents(docs).select("doc.doc_id", "doc.row", "n_shingles", "component", "is_first").collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component"]) for r in rows) == [(k, len(s), root[k]) for k, s in enumerate(sets)]
    assert {r["doc_id"] for r in rows if r["is_first"]} == set(root)
    assert jaccard_join.link_documents(empty).count() == 0


@pytest.mark.parametrize("common", [32_768, 2])
def test_only_the_ends_of_copied_passages_are_compared(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    rng = random.Random(5)
    passage, *own = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n)) for n in (300, 30, 30, 30)]
    docs = spark.createDataFrame([(k, f"{x} {passage}") for k, x in enumerate(own)], "doc_id long, text string")
    judged, judge = [], repeats._by_surroundings
    monkeypatch.setattr(repeats, "_by_surroundings", lambda *a, **b: judged.append(judge(*a, **b)) or judged[-1])
    assert {r["n_removed"] for r in recompression_dedup.remove_repeated_words(docs).collect()} == {0, 300}
    compared, repeated = (sum(x.where(what).count() for x in judged) for what in ("wholes > 1", "repeated"))
    assert 0 < compared < 30 < repeated


@pytest.mark.parametrize("common", [32_768, 2])
def test_repeated_words_and_bytes(docs, empty, texts, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    seen, kept = set(), []
    for text in texts:
        words, repeated = WORD.findall(text or ""), []
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            repeated += [k] if window in seen else []
            seen.add(window)
        gone = covered(repeated, 20)
        kept.append(" ".join(w for k, w in enumerate(words) if k not in gone))
    found = {r["doc_id"]: bytes(r["kept"]).decode() for r in recompression_dedup.remove_repeated_words(docs).select("doc.doc_id", "kept").collect()}
    assert found == dict(enumerate(kept))

    data = [(t or "").encode() for t in texts]
    often = Counter(b[k : k + 200] for b in data for k in range(len(b) - 199))
    cut = []
    for b in data:
        gone = covered([k for k in range(len(b) - 199) if often[b[k : k + 200]] > 1], 200)
        cut.append(bytes(c for k, c in enumerate(b) if k not in gone))
    found = {r["doc_id"]: bytes(r["kept"]) for r in suffix_dedup.remove_repeated_bytes(docs).select("doc.doc_id", "kept").collect()}
    assert found == dict(enumerate(cut))
    assert suffix_dedup.remove_repeated_bytes(empty).count() == recompression_dedup.remove_repeated_words(empty).count() == 0


@pytest.mark.parametrize("remove", [recompression_dedup.remove_repeated_words, suffix_dedup.remove_repeated_bytes])
def test_repeats_move_texts_and_anchors_only_once(spark, docs, monkeypatch, remove):
    """The result takes the texts from the shuffle that served the comparison, and names of many places go to the anchors."""
    setting, plans, store = "spark.sql.autoBroadcastJoinThreshold", [], repeats.stored
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(repeats, "COMMON", 20)
    monkeypatch.setattr(repeats, "stored", lambda df: plans.append(plan(df)) or store(df))
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, -1)
        found = remove(docs)
        found.collect()
        assert "ReusedExchange" in plan(found)
        assert any("BroadcastHashJoin" in p for p in plans)
    finally:
        spark.conf.set(setting, before)


def test_archive_round_trip(spark, docs, empty, texts, tmp_path):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.when(F.col("doc_id") > 3, F.concat(F.lit("http://a.example/ x"), "doc_id")).alias("url"), F.col("text").alias("html"), "row")
    web_archive.write_archive(pages, f"{tmp_path}/a")
    last = {(t or "").encode(): k for k, t in enumerate(texts)}
    for r in web_archive.read_index(spark, f"{tmp_path}/a").collect():
        payload = (texts[r["id"]] or "").encode()
        refers = str(last[payload]) if last[payload] != r["id"] else None
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == ("revisit" if refers else "response", refers)
    for r in web_archive.read_records(spark, f"{tmp_path}/a").collect():
        head, _, rest = bytes(r["record"]).partition(b"\r\n\r\n")
        assert len(rest) == int(re.search(rb"\r\nContent-Length: (\d+)", head)[1]) + 4
        assert bytes(r["payload"]) == (texts[r["id"]] or "").encode()
    web_archive.write_archive(empty.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html")), f"{tmp_path}/b")
    assert web_archive.read_index(spark, f"{tmp_path}/b").count() == 0


def test_url_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}
    urls = [None, "", "no scheme", "http://A.Example.NET/en/1?q", "http://example.net/fr/", "https://b.example.com/de/2#x", "http://badexample.com/de/", "http://x.org/casino/7", "http://x.org/casino/7", "http://y.org/news/"]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, tokens string")
    labelled = spark.createDataFrame([("http://q.org/casino/1", True)] * 9 + [("http://q.org/news/1", False)] * 9 + [(None, True), ("http://q.org/", None)], "url string, blocked boolean")
    found = {r["page_id"]: r for r in url_filters.judge_urls(pages, rules, labelled).collect()}
    assert [found[k]["rule"] for k in range(10)] == [None, None, None, "example.net/en/", "net/", "example.com/de/", None, None, None, None]
    assert [found[k]["verdict"] for k in range(10)] == ["allow", "allow", "allow", "allow", "block", "block", "allow", "block", "block", "allow"]
    assert (found[3]["host"], found[3]["path"]) == ("a.example.net", "/en/1")
    assert url_filters.judge_urls(pages.limit(0), rules, labelled.limit(0)).count() == 0


def test_scores_tell_held_out_texts_apart(spark, empty):
    draw = random.Random(3)
    good, bad = (["".join(draw.choices(letters, k=5)) for _ in range(60)] for letters in ("abcdef", "uvwxyz"))
    rows = [(k, " ".join(draw.choices(good if k % 2 else bad, k=60)), k % 2) for k in range(400)]
    docs = spark.createDataFrame([*rows, (400, "", None), (401, None, None)], "doc_id long, text string, quality int")
    model = compression_classifier.fit(docs.drop("quality"), docs.where("doc_id < 300").select("doc_id", "quality"))
    scored = docs.where("doc_id >= 300").select("quality", compression_classifier.score("text", model).alias("score")).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert np.mean([(r["score"] >= 0.5) == bool(r["quality"]) for r in scored if r["quality"] is not None]) > 0.95
    none = compression_classifier.fit(empty, empty.select("doc_id", F.lit(1).alias("quality")))
    assert empty.select(compression_classifier.score("text", none)).count() == 0


def test_long_texts_keep_the_signal_of_the_dictionaries(spark):
    draw = random.Random(5)
    good, bad = (["".join(draw.choices(letters, k=7)) for _ in range(900)] for letters in ("abcdefgh", "stuvwxyz"))
    rows = [(k, " ".join(draw.choices(good if k // 2 % 2 else bad, k=8000)), k // 2 % 2) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = compression_classifier.fit(docs.drop("quality"), docs.select("doc_id", "quality"))
    assert model.weights != (0.0, 20.0, 0.0, 0.0)  # the curve was fitted, so long texts took part
    unseen = " ".join(draw.choices(good, k=8000)).encode()
    whole, start = (compression_classifier._features(text, *model.compressors())[1] for text in (unseen, unseen[:4096]))
    assert whole > 0.8 * start > 0


def test_distinct_words_are_judged_alike_in_long_texts(spark):
    draw = random.Random(9)
    vocabulary = [f"w{k}" for k in range(3000)]
    varied, poor = " ".join(draw.choices(vocabulary, k=60_000)), " ".join(draw.choices(vocabulary[:50], k=60_000))
    rows = quality_rules.ledger(spark.createDataFrame([(0, varied), (1, poor)], "doc_id long, text string")).select("doc_id", "ledger.failures").collect()
    few = quality_rules.mask_of(("few_distinct_words",))
    assert {r["doc_id"]: bool(r["failures"] & few) for r in rows} == {0: False, 1: True}
