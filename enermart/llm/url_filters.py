"""URL filters: an explicit list of host and path rules, and association rules mined from judged URLs.

A listed rule such as ``example.net/en/`` fits its host, all subdomains and
every path that starts with the rule's; the longest fitting rule decides.  For
the other URLs, FP-growth finds combinations of URL tokens that go with blocked
URLs.  Rules of enough support and confidence are kept, unless a shorter one says
the same as surely.  An inverted index holds each rule under one of its tokens,
so a URL is compared only with rules that share a token with it.

Null URLs, and URLs without ``://``, have an empty host and path and no tokens: they are allowed.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.6

_BLOCKED, _ALLOWED = "=block", "=allow"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str | Column) -> Column:
    found = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str | Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest listed rule that fits, as a struct of its length, text and verdict; null if none does."""
    fits = []
    for rule, verdict in rules.items():
        rule_host, slash, rest = rule.partition("/")
        fit = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        fits.append(F.when(fit, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def tokens_of(host: Column, path: Column) -> Column:
    """Distinct host labels and path parts; digits count as one kind, so numbered pages look alike."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, "[0-9]+", "0")))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, parts), lambda x: ~x.isin("host:", "path:"))))


def mine_rules(judged: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (tokens, confidence, support) that predict blocking, from rows of ``tokens`` and ``blocked``."""
    items = judged.where("tokens is not null and blocked is not null").select(F.concat("tokens", F.array(F.when(F.col("blocked"), _BLOCKED).otherwise(_ALLOWED))).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items).associationRules
    rules = found.where(F.col("consequent") == F.array(F.lit(_BLOCKED))).select(F.array_sort("antecedent").alias("tokens"), "confidence", "support")
    shorter = rules.select(F.col("tokens").alias("of"), F.col("confidence").alias("surely"))
    parts = rules.select("tokens", "confidence", F.explode("tokens").alias("less"))
    implied = parts.join(shorter, (F.array_except("tokens", F.array("less")) == F.col("of")) & (F.col("surely") >= F.col("confidence")), "left_semi")
    return rules.join(implied.select("tokens").distinct(), "tokens", "left_anti")


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The surest rule for each distinct set in ``tokens``; sets that no rule fits are left out."""
    index = rules.select(F.array_max("tokens").alias("token"), F.col("tokens").alias("needs"), "confidence", "support")
    postings = token_sets.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
    fitting = postings.join(index, "token").where(F.size(F.array_except("needs", "tokens")) == 0)
    return fitting.groupBy("tokens").agg(F.max(F.struct("confidence", "support", "needs")).alias("mined"))


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``mined`` (the association rule that blocks an unlisted URL).

    ``labelled`` has rows of ``url`` and ``blocked``, from which the association rules are mined;
    rows where either is null are left out.  Columns of the added names are replaced.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "mined", "tokens", "listed")]
    read = pages.select(*kept, host_of(url_col).alias("host"), path_of(url_col).alias("path"))
    read = read.select("*", listed_rule(F.col("host"), F.col("path"), rules).alias("listed"), tokens_of(F.col("host"), F.col("path")).alias("tokens"))
    mined = mine_rules(labelled.where("url is not null").select(tokens_of(host_of("url"), path_of("url")).alias("tokens"), "blocked"))
    matched = match_rules(read.where("listed is null"), mined)
    verdict = F.coalesce(F.col("listed.verdict"), F.when(F.col("mined").isNotNull(), "block").otherwise("allow"))
    return read.join(matched, "tokens", "left").select(*kept, "host", "path", F.col("listed.rule").alias("rule"), verdict.alias("verdict"), F.when(F.col("listed").isNull(), F.col("mined")).alias("mined"))
