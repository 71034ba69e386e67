"""Quality rules: plain counts of a text, and how much it reads like trusted text.

The second rule compares two multinomials over hashed n-grams, one counted in
trusted documents and one in the whole corpus.  A document's score is the mean
log ratio of its n-grams' probabilities, so length doesn't matter, and every
document is held against the same threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.words import WORD_PATTERN

#: Buckets for the hashes of n-grams (single tokens and pairs).
BUCKETS = 1 << 14
#: Trusted documents that the target multinomial is counted in, at most.
TRUSTED_DOCUMENTS = 20_000
#: Least mean log ratio of a document that is kept.
LEAST_SCORE = -0.5
#: Words in a window that counts as repeated text.
WINDOW = 5

_TOKENS = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\x20\x09-\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row."""
    return F.transform(F.array(value), use)[0]


def _covered(windows: Column) -> Column:
    """Words in windows that occur twice or more, given each window's hash."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(all_: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(all_, k)["h"] == x["h"], F.lit(False))
        return F.filter(F.transform(all_, lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["i"])), lambda i: i.isNotNull())

    state = lambda last, words: F.struct(last.cast("int").alias("last"), words.cast("int").alias("words"))
    add = lambda s, i: state(i, s["words"] + F.least(F.lit(WINDOW), i - s["last"]))
    return F.aggregate(F.sort_array(_let(placed, repeated)), state(F.lit(-WINDOW), F.lit(0)), add, lambda s: s["words"])


def text_counts(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text, as a struct.

    Null counts as empty.  Lines without a word don't count as repeated.
    """
    text = F.coalesce(text, F.lit(""))

    def windows(words: Column) -> Column:
        starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*(words[i + k] for k in range(WINDOW))))

    def repeats(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _covered(hashes)).otherwise(0)

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _let(windows(words), repeats).cast("long").alias("n_repeat_words"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return F.struct(
        _let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), counts).alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )


def _grams(text: Column) -> Column:
    """The bucket of each token and each pair of neighbours."""
    bucket = lambda *x: F.pmod(F.xxhash64(*x), F.lit(BUCKETS)).cast("int")
    single = lambda tokens: F.transform(tokens, lambda x: bucket(x))
    pairs = lambda tokens: F.transform(tokens, lambda x, i: bucket(x, F.get(tokens, i + 1)))
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKENS), 0)
    return _let(tokens, lambda x: F.concat(single(x), pairs(x)))


def _log_ratios(docs: DataFrame, trusted: DataFrame) -> Column:
    """log(target / corpus) of each bucket, as a constant array."""
    order = F.xxhash64("doc_id")
    few = trusted.select("doc_id").where(F.col("doc_id").isNotNull()).orderBy(order, "doc_id").limit(TRUSTED_DOCUMENTS)
    marked = docs.join(F.broadcast(few.distinct().withColumn("trusted", F.lit(1))), "doc_id", "left")
    counts = marked.select(F.explode(_grams(F.col("text"))).alias("bucket"), "trusted").groupBy("bucket").agg(F.count("trusted").alias("target"), F.count(F.lit(1)).alias("corpus"))
    target, corpus = [1.0] * BUCKETS, [1.0] * BUCKETS
    for row in counts.collect():  # one row a bucket
        target[row["bucket"]] += row["target"]
        corpus[row["bucket"]] += row["corpus"]
    if sum(target) == BUCKETS:  # nothing is trusted: nothing can be told apart
        target = corpus
    scale = sum(corpus) / sum(target)
    text = ",".join(repr(math.log(t * scale / c)) for t, c in zip(target, corpus))
    return F.split(F.lit(text), ",").cast("array<double>")  # folded into a constant


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rules' counts and verdict for every row of ``docs`` (doc_id, text).

    ``trusted`` has the doc_id of documents to learn the target from; up to
    ``TRUSTED_DOCUMENTS`` of them are read.  The result has ``row`` (all
    columns of ``docs``), the counts, base_failed (under ten words, or over a
    fifth of them in repeated windows), score and kept.  A null text is empty
    and so fails.  Without trusted documents all scores are 0.  Repeated rows
    are judged alike.
    """
    ratios = _log_ratios(docs.select("doc_id", "text"), trusted)
    gathered = lambda grams: F.aggregate(grams, F.lit(0.0), lambda total, g: total + ratios[g]) / F.greatest(F.size(grams), F.lit(1))
    rows = docs.select(F.struct("*").alias("row"), text_counts(F.col("text")).alias("c"), _let(_grams(F.col("text")), gathered).alias("score"))
    n, repeated = F.col("c.words.n_words"), F.col("c.words.n_repeat_words")
    failed = (n < 10) | (100 * repeated > 20 * n)
    return rows.select(
        "row", "c.words.n_words", "c.words.word_chars", "c.n_symbols", "c.n_dup_lines", "c.words.n_repeat_words",
        failed.alias("base_failed"), "score", (~failed & (F.col("score") >= LEAST_SCORE)).alias("kept"),
    )


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Documents that people found good and not toxic."""
    return labels.where((F.col("quality") == 1) & (F.col("toxic") == 0)).select("doc_id")


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of the corpus by the quality rules."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    judged = judge(docs, trusted_documents(spark.read.parquet(f"{data_dir}/labels.parquet")))
    return judged.select("row.doc_id", *judged.columns[1:])
