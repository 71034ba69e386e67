"""Decide which URLs to keep: rules written by hand, and rules mined from labelled URLs.

A rule by hand names a host, with all its subdomains, and the start of a path;
the longest one that fits a URL decides.  For all others, frequent-pattern
growth finds sets of tokens that labelled URLs share.  Those sets that nearly
always go with one verdict become rules too.  An inverted index files each
mined rule under its rarest token, so a URL is compared only with rules that
its own tokens lead to.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdict, host and start of the path; a host stands for its subdomains too.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: Labelled URLs that patterns are mined from, at most, and tokens read of each.
LEARNED_URLS, LEARNED_TOKENS = 100_000, 10
#: Share of the learned URLs that hold a mined rule's tokens and its verdict, at least.
LEAST_SUPPORT = 0.005
#: Share of the URLs with a mined rule's tokens that have its verdict, at least.
LEAST_CONFIDENCE = 0.9
#: Rows of the inverted index; tokens share them by their hash.
INDEX_ROWS = 4096
#: The verdict on URLs that no rule fits.
DEFAULT = "allow"

_VERDICTS = ("block", "allow")
_MARK = "="  # no token holds it, so a verdict can stand among tokens
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What lies between ``://`` and the path, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path with its first slash, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def tokens_of(host: Column, path: Column) -> Column:
    """Distinct tokens: parts of the host's names, and words of the path, marked by a slash."""
    words = lambda text: F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(r"[^\x00-,./:-@\[-`{-\x7F-]+"), 0)
    return F.array_distinct(F.concat(words(host), F.transform(words(path), lambda w: F.concat(F.lit("/"), w))))


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """Name and verdict of the longest rule by hand that fits, else null."""
    out = F.lit(None).cast("struct<name:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(name + start).alias("name"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def mine_rules(labelled: DataFrame) -> list[dict]:
    """Token sets of ``labelled`` (tokens, verdict) that nearly always have one verdict.

    Up to ``LEARNED_URLS`` rows are read, chosen by their tokens' hash.  With
    at most ``LEARNED_TOKENS`` tokens a row and the least support, the number
    of sets is bounded whatever the data.  A set is left out if one of its
    parts is as sure of the same verdict.
    """
    tokens = F.slice(F.array_sort("tokens"), 1, LEARNED_TOKENS)
    some = labelled.where(F.size("tokens") > 0).orderBy(F.xxhash64("tokens"), "tokens", "verdict").limit(LEARNED_URLS)
    items = some.select(F.array_append(tokens, F.concat(F.lit(_MARK), "verdict")).alias("items"))
    if items.isEmpty():
        return []
    model = FPGrowth(minSupport=LEAST_SUPPORT, minConfidence=LEAST_CONFIDENCE).fit(items)
    verdict = F.col("consequent")[0]
    found = model.associationRules.where(verdict.startswith(_MARK) & ~F.exists("antecedent", lambda x: x.startswith(_MARK)))
    rows = found.select(F.array_sort("antecedent").alias("tokens"), F.substring(verdict, 2, 99).alias("verdict"), "confidence", "support").collect()
    kept: dict[tuple[str, ...], tuple[str, float]] = {}
    rules = []
    for row in sorted(rows, key=lambda r: (len(r.tokens), r.tokens)):
        own = set(row.tokens)
        shorter = (kept.get(tuple(t for t in row.tokens if t != x)) for x in own)
        sure = max((c for v, c in filter(None, shorter) if v == row.verdict), default=0.0)
        kept[tuple(row.tokens)] = (row.verdict, max(sure, row.confidence))
        if row.confidence > sure:
            rules.append(row.asDict())
    return rules


def _index(spark: SparkSession, rules: list[dict]) -> Column:
    """The inverted index as a constant: a row of rules for each class of token hashes."""
    uses: dict[str, int] = {}
    for rule in rules:
        for token in rule["tokens"]:
            uses[token] = uses.get(token, 0) + 1
    rows = spark.createDataFrame([(t,) for t in sorted(uses)], "token string").select("token", _row(F.col("token"))).collect() if uses else []
    place = dict(map(tuple, rows))
    index: list[list[dict]] = [[] for _ in range(INDEX_ROWS)]
    for rule in rules:
        index[place[min(rule["tokens"], key=lambda t: (uses[t], t))]].append(rule)
    return F.from_json(F.lit(json.dumps(index)), "array<array<struct<tokens:array<string>,verdict:string,confidence:double,support:double>>>")


def _row(token: Column) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(INDEX_ROWS)).cast("int")


def _best(index: Column, tokens: Column) -> Column:
    """The surest mined rule whose tokens are all there, else null; ties go to more support, then more tokens."""
    near = F.flatten(F.transform(F.array_distinct(F.transform(tokens, _row)), lambda row: index[row]))
    fits = F.filter(near, lambda rule: F.size(F.array_except(rule["tokens"], tokens)) == 0)
    order = lambda r: F.struct(r["confidence"], r["support"], F.size(r["tokens"]), F.array_join(r["tokens"], " ").alias("tokens"), r["verdict"].alias("verdict"))
    return F.array_max(F.transform(fits, order))


def judge_urls(pages: DataFrame, labels: DataFrame | None = None, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Host, path, rule and verdict for every row of ``pages`` (page_id, url).

    ``labels`` (url, verdict) teaches the mined rules; without it, the URLs of
    ``pages`` that a rule by hand fits do.  ``rule`` names the rule by hand
    that decided, else it is null and ``mined`` has the tokens of the mined
    rule, if any fits.  URLs that no rule fits are allowed.

    A null URL, or one without ``://``, has an empty host and path and no
    tokens.  Repeated rows are judged alike; an empty table gives no rows.
    """
    parts = lambda url: (host_of(url), path_of(url))
    host, path = F.col("host"), F.col("path")
    read = pages.select("page_id", *(c.alias(n) for c, n in zip(parts(F.col("url")), ("host", "path"))))
    read = read.withColumn("by_hand", rule_of(host, path, rules)).withColumn("tokens", tokens_of(host, path))
    if labels is None:
        # All labelled URLs are on the rules' hosts, so the names of these hosts say nothing about others.
        named = F.lit([t for _, name, _ in rules for t in name.split(".")])
        labelled = read.where("by_hand IS NOT NULL").select(F.array_except("tokens", named).alias("tokens"), "by_hand.verdict")
    else:
        labelled = labels.where(F.col("verdict").isin(*_VERDICTS)).select(tokens_of(*parts(F.col("url"))).alias("tokens"), "verdict")
    mined = mine_rules(labelled)
    best = F.when(F.col("by_hand").isNull(), _best(_index(pages.sparkSession, mined), F.col("tokens"))) if mined else F.lit(None).cast("struct<tokens:string,verdict:string>")
    judged = read.withColumn("found", best)
    return judged.select(
        "page_id", "host", "path", F.col("by_hand.name").alias("rule"),
        F.coalesce("by_hand.verdict", "found.verdict", F.lit(DEFAULT)).alias("verdict"), F.col("found.tokens").alias("mined"),
    )


def judge_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
