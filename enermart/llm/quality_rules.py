"""Quality rules kept as a ledger: each rule is judged once per document, policies choose among the results later.

``ledger`` measures every document and stores one bit for each rule that it
fails.  A policy is a named, versioned set of rules; applying it is a bitwise
``and``, so a new policy needs no new pass over the texts.  ``ablation`` counts,
for each rule of a policy, the documents that only this rule rejects.

Null and empty texts have no words: all measurements are 0 and ``too_short`` fails.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enermart.llm.common import WordHashes, covered, run_hashes, utf8, values

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
#: Distinct words are counted in consecutive blocks of so many words, as their share of a whole text falls with its length.
DISTINCT_BLOCK = 1000

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words")
_MEASURES_ARROW = pa.struct([(name, pa.int64()) for name in MEASURES])

#: Rule names in the order of their bits, each with its failure condition.  Ratios are compared as whole numbers.
RULES: dict[str, str] = {
    "too_short": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 40 * n_lines",
    "long_words": "word_chars > 15 * n_words",
    "few_distinct_words": "n_words >= 50 and 100 * n_distinct_words < 10 * n_words",
}

#: Versioned policies: the rules that each applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("too_short", "repeated_windows"),
    "web-1": ("too_short", "repeated_windows", "symbol_heavy", "repeated_lines"),
    "web-2": tuple(RULES),
}


def measure(text: bytes, hashes: WordHashes) -> tuple[int, ...]:
    words = text.split()
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    repeated = 0
    if len(words) > REPEAT_WINDOW:
        windows = run_hashes(hashes.of(words), REPEAT_WINDOW)
        ordered = np.sort(windows)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            starts = np.flatnonzero(np.isin(windows, twice))
            repeated = int(covered(starts, REPEAT_WINDOW, len(words)).sum())
    joined = b"".join(words)
    chars = len(joined) if joined.isascii() else len(joined.decode())
    distinct = sum(len(set(words[k : k + DISTINCT_BLOCK])) for k in range(0, len(words), DISTINCT_BLOCK))
    return len(words), chars, symbols, len(lines), len(lines) - len(set(lines)), repeated, distinct


def _measures(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hashes = WordHashes()
    for batch in texts:
        yield pa.array([dict(zip(MEASURES, measure(text, hashes), strict=True)) for text in values(batch)], _MEASURES_ARROW)


def mask_of(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def passes(policy: str, failures: str | Column = "failures") -> Column:
    """Whether the stored failure bits satisfy a policy."""
    bits = F.col(failures) if isinstance(failures, str) else failures
    return bits.bitwiseAND(F.lit(mask_of(POLICIES[policy]))) == 0


def ledger(docs: DataFrame, text_col: str = "text", into: str = "ledger") -> DataFrame:
    """Add one struct column with all measurements and the failure bits; the other columns stay as they are.

    A column that already bears the name ``into`` is replaced.
    """
    measures = F.arrow_udf(_measures, ", ".join(f"{name} long" for name in MEASURES))
    measured = docs.withColumn(into, measures(utf8(text_col)))
    bits = F.lit(0)
    for k, condition in enumerate(RULES.values()):
        for name in MEASURES:
            condition = condition.replace(name, f"`{into}`.{name}")
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)))
    return measured.withColumn(into, F.struct(*[F.col(into)[name].alias(name) for name in MEASURES], bits.alias("failures")))


def ablation(failures: DataFrame, policy: str, column: str = "failures") -> DataFrame:
    """Per rule of a policy: the documents that fail it, and those that fail no other rule of the policy."""
    mask = mask_of(POLICIES[policy])
    failed = F.col(column).bitwiseAND(F.lit(mask))
    counted = failures.groupBy(failed.alias("failed")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask_of((r,))).alias("bit")) for r in POLICIES[policy]]))
    return (
        counted.select("failed", "count", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_this"),
        )
    )
