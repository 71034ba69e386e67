"""Phrases that occur together more often than their parts suggest, by stripes.

A stripe belongs to a prefix: it maps each word that follows the prefix to how
often it does.  Stripes of the same prefix merge by adding them up, so tasks
send one small map for each prefix instead of every phrase.  The stripe of the
empty prefix counts single words.

Nearly all phrases are rare, so stripes leave them out.  A turn for each length
tallies phrases by a short hash, and a bitmap of fixed size notes the places of
those that may be frequent.  A phrase can only be frequent if it is so without
its last word and without its first, so later turns tally few others.  False
hits on the map cost some counting but change no result.  The longest phrases
need no turn: hardly any is rare if both phrases of one word less are frequent.

The merged stripes give everything: phrases with their counts, the totals of
their parts, and for each phrase the most frequent longer one that contains it.
"""

from __future__ import annotations

import functools
import itertools
import posixpath
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.words import LOWER, hash_spans, mix, pieces, text_bytes
from farebox.session import run_folder

#: Words in a phrase, at most.
LONGEST = 5
#: Occurrences of a phrase, at least.
LEAST_COUNT = 100
#: Phrases that are reported for each language.
REPORTED = 2000
#: Bits of a map of frequent phrases, and of the hashes that phrases are tallied by.
MAP_BITS, PLACE_BITS = 1 << 25, 40
#: Tallies that a task gathers before it sends them.
TALLIES = 500_000
#: Phrases of stripes that a task gathers before it adds up equal ones.
ENTRIES = 500_000
#: Different phrases that a task keeps in its stripes before it sends them.
KEPT = 300_000
#: Bytes of text that a task handles at once.
PIECE = 1 << 20
#: Parts that a stripe is cut into by its next words; that of the empty prefix has every word.
STRIPE_PARTS, WORD_PARTS = 8, 4096
#: Parts that a language's phrases are ranked in before its whole ranking.
RANK_PARTS = 64

_BREAKS = b".,;:!?\n\v\f\r"
_IN_WORD = bytes(b not in b" \t" + _BREAKS for b in range(256))
_IN_PIECE = bytes(b not in _BREAKS for b in range(256))


class Phrases:
    """Words of a batch of texts, and the hashes of the phrases that start at each."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        data, offsets = text_bytes(texts)
        data = np.frombuffer(data.tobytes().translate(LOWER), np.uint8)
        inside = np.concatenate([[False], np.frombuffer(data.tobytes().translate(_IN_WORD), bool), [False]])
        begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        cut = edges[inside[edges] & inside[edges + 1]]  # a word also ends where its text ends
        begins[cut] = stops[cut] = True
        starts, ends = np.flatnonzero(begins[:-1]), np.flatnonzero(stops)
        first = np.searchsorted(starts, offsets)
        self.langs = langs
        self.text = np.repeat(np.arange(len(texts)), np.diff(first))
        breaks = np.concatenate([[0], np.cumsum(~np.frombuffer(data.tobytes().translate(_IN_PIECE), bool))])[starts]
        changes = np.flatnonzero((np.diff(breaks) != 0) | (np.diff(self.text) != 0)) + 1
        piece_ends = np.append(changes, len(starts))
        #: Words from each one to the end of its piece.
        self.left = np.repeat(piece_ends, np.diff(piece_ends, prepend=0)) - np.arange(len(starts)) if len(starts) else starts
        own = text_hashes(langs)
        self.words = hash_spans(data, starts, ends)
        #: Hashes of the phrases of so many words as ``size`` says; language is part of them.
        self.size, self.hashes = 0, own[self.text]
        lengths = np.concatenate([[0], np.cumsum(ends - starts)])
        letters = data[inside[1:-1]]
        self.strings = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(lengths.astype(np.int64)), pa.py_buffer(letters)])

    def longer(self) -> np.ndarray:
        """Make phrases one word longer; return the hashes they had."""
        before = self.hashes
        following = np.append(self.words[self.size :], np.zeros(min(self.size, len(self.words)), np.uint64))
        self.size, self.hashes = self.size + 1, mix(before * np.uint64(0x9E3779B97F4A7C15) + following)
        return before

    def text_of(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words at these places, their words joined by spaces."""
        if not size:
            return pa.array([""] * len(at), pa.large_string())
        parts = [self.strings.take(pa.array(at + k)) for k in range(size)]
        return pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))


def text_hashes(column: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(column)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _known(places: np.ndarray, frequent: bytes) -> np.ndarray:
    """Whether the map of frequent phrases has these places' bits."""
    bit = (places % MAP_BITS).astype(np.int64)
    return (np.frombuffer(frequent, np.uint8)[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def _places(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def _tallies(size: int, shorter: bytes | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often phrases of ``size`` words fall on each place; ``shorter`` maps those of one word less."""

    def summed(held: list[np.ndarray]) -> np.ndarray:
        places, counts = np.concatenate(held, axis=1)
        order = np.argsort(places)
        places, counts = places[order], counts[order]
        heads = np.flatnonzero(np.append(True, np.diff(places) != 0)[: len(places)])
        return np.stack([places[heads], np.add.reduceat(counts, heads)]) if len(heads) else np.empty((2, 0), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty((2, 0), np.int64)]
        for batch in itertools.chain(pieces(batches, size=PIECE), [None]):
            if batch is not None:
                phrases = Phrases(batch.column("lang"), batch.column("text"))
                for _ in range(size):
                    before = phrases.longer()
                use = phrases.left >= size
                if shorter is not None:
                    use &= _within_known(before, shorter)
                held.append(np.stack(np.unique(_places(phrases.hashes[use]), return_counts=True)))
            if batch is None or sum(x.shape[1] for x in held) > TALLIES:
                held = [summed(held)]
                if batch is None or held[0].shape[1] > TALLIES // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(held[0][0]), pa.array(held[0][1])], ["place", "count"])
                    held = [np.empty((2, 0), np.int64)]

    return run


def _map(tallies: DataFrame) -> bytes:
    """The bitmap of places with enough phrases: ``MAP_BITS`` bits, however many there are."""
    places = tallies.groupBy("place").agg(F.sum("count").alias("count")).where(F.col("count") >= LEAST_COUNT)
    bit = F.col("place") % MAP_BITS + 1  # buckets count from 1
    out = bytearray(MAP_BITS // 8)
    found = places.select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("bit"))
    for bucket, bits in found.groupBy("bucket").agg(F.bitmap_construct_agg("bit")).collect():
        out[(bucket - 1) * len(bits) : bucket * len(bits)] = bits
    return bytes(out)


def _within_known(prefixes: np.ndarray, shorter: bytes) -> np.ndarray:
    """Whether phrases may be frequent without their last word, and without their first."""
    maybe = _known(_places(prefixes), shorter)
    return maybe & np.append(maybe[1:], False)[: len(maybe)]


def _found(phrases: Phrases, prefixes: np.ndarray, frequent: bytes | None, shorter: bytes | None) -> pa.Table:
    """The phrases that are on the map of their size, if it has one, each once: prefix, next word and count."""
    size = phrases.size
    use = phrases.left >= size
    if frequent is not None:
        use &= _known(_places(phrases.hashes), frequent)
    if shorter is not None:  # drops most false hits
        use &= _within_known(prefixes, shorter)
    at = np.flatnonzero(use)
    own, first, counts = np.unique(phrases.hashes[at], return_index=True, return_counts=True)
    at = at[first]
    part = phrases.words[at + size - 1] % np.uint64(STRIPE_PARTS if size > 1 else WORD_PARTS)
    return _entries(phrases.langs.take(pa.array(phrases.text[at])), phrases.text_of(at, size - 1), phrases.strings.take(pa.array(at + size - 1)), part, prefixes[at], own, counts)


def _totals(phrases: Phrases) -> pa.Table:
    """Each language's number of words, which stands as that of the empty prefix without a next word."""
    own, first, counts = np.unique(phrases.hashes, return_index=True, return_counts=True)  # no words yet: one hash a language
    none = pa.nulls(len(own), pa.large_string())
    return _entries(phrases.langs.take(pa.array(phrases.text[first])), pa.array([""] * len(own)), none, np.full(len(own), -1), own, own, counts)


def _entries(lang: pa.Array, prefix: pa.Array, next_word: pa.Array, part: np.ndarray, *numbers: np.ndarray) -> pa.Table:
    texts = {"lang": lang.cast(pa.large_string()), "prefix": prefix.cast(pa.large_string()), "next": next_word}
    return pa.table(texts | {"part": part.astype(np.int32)} | dict(zip(("stripe", "phrase", "count"), numbers)))


def _stripes(maps: list[bytes | None]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stripes of all prefixes, with the next words that make a phrase on the map of its size.

    The last map may be None: then the one before alone decides.
    """

    def summed(held: list[pa.Table]) -> pa.Table:
        """Each phrase once, its counts added up."""
        entries = pa.concat_tables(held)
        _, first, same = np.unique(entries["phrase"].to_numpy(), return_index=True, return_inverse=True)
        counts = np.bincount(same, entries["count"].to_numpy()).astype(np.int64)
        return entries.drop_columns("count").take(pa.array(first)).append_column("count", pa.array(counts))

    def gathered(entries: pa.Table) -> pa.RecordBatch:
        """The different phrases of each prefix and part in one stripe."""
        stripe, part = entries["stripe"].to_numpy(), entries["part"].to_numpy()
        order = np.lexsort((part, stripe))
        stripe, part = stripe[order], part[order]
        heads = np.flatnonzero(np.append(True, (np.diff(part) != 0) | (stripe[1:] != stripe[:-1])))
        texts = entries.select(["lang", "prefix"]).take(pa.array(order[heads])).combine_chunks()
        offsets = pa.array(np.append(heads, len(order)).astype(np.int32))
        next_words, counts = (entries[c].take(pa.array(order)).combine_chunks() for c in ("next", "count"))
        lists = [pa.ListArray.from_arrays(offsets, x) for x in (next_words.cast(pa.string()), counts)]
        columns = [*(c.combine_chunks().cast(pa.string()) for c in texts.columns), pa.array(part[heads]), *lists]
        return pa.RecordBatch.from_arrays(columns, ["lang", "prefix", "part", "next", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in pieces(batches, size=PIECE):
            phrases = Phrases(batch.column("lang"), batch.column("text"))
            held.append(_totals(phrases))
            for shorter, frequent in zip([None, *maps], maps):
                prefixes = phrases.longer()
                held.append(_found(phrases, prefixes, frequent, shorter))
            if sum(x.num_rows for x in held) > ENTRIES:
                held = [summed(held)]
                if held[0].num_rows > KEPT:
                    yield gathered(held[0])
                    held = []
        if sum(x.num_rows for x in held):
            yield gathered(summed(held))

    return run


def _merged(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add up stripes of one prefix and part, which follow each other; returns totals, and phrases that occur ``least`` times."""
    key = ["lang", "prefix", "part"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in itertools.chain(batches, [None]):
            if batch is not None and not batch.num_rows:
                continue
            if batch is not None:
                owners = pc.list_parent_indices(batch.column("next"))
                columns = [batch.column(c).take(owners) for c in key] + [pc.list_flatten(batch.column(c)) for c in ("next", "count")]
                held.append(pa.table(columns, [*key, "next", "count"]))
            if not held:
                continue
            summed = pa.concat_tables(held).group_by([*key, "next"]).aggregate([("count", "sum")]).rename_columns([*key, "next", "count"])
            held = []
            if batch is not None:  # the last stripe may go on in the next batch
                last = functools.reduce(pc.and_, (pc.equal(summed[c], batch.column(c)[-1]) for c in key))
                summed, held = summed.filter(pc.invert(last)), [summed.filter(last)]
            use = pc.or_(pc.greater_equal(summed["count"], least), pc.is_null(summed["next"]))
            yield from summed.filter(use).select(["lang", "prefix", "next", "count"]).to_batches()

    return run


def _counted(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merged stripes as rows lang, prefix, phrase and count, and lang with its number of words, ``n``."""
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    maps: list[bytes | None] = []
    for size in range(1, LONGEST):
        maps.append(_map(rows.mapInArrow(_tallies(size, maps[-1] if maps else None), "place long, count long")))
        if not any(maps[-1]):
            break
    else:
        maps.append(None)
    sent = rows.mapInArrow(_stripes(maps), "lang string, prefix string, part int, next array<string>, count array<long>")
    key = ["lang", "prefix", "part"]
    merged = sent.repartition(*key).sortWithinPartitions(*key).mapInArrow(_merged(LEAST_COUNT), "lang string, prefix string, next string, count long")
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat(F.col("prefix"), F.lit(" "), F.col("next")))
    path = posixpath.join(run_folder(docs.sparkSession, "collocations", "stripes"), "merged")
    merged.select("lang", "prefix", phrase.alias("phrase"), "count").write.parquet(path)
    stripes = docs.sparkSession.read.parquet(path)
    return stripes.where("phrase IS NOT NULL"), stripes.where("phrase IS NULL").select("lang", F.col("count").alias("n"))


def collocations(docs: DataFrame) -> DataFrame:
    """The strongest phrases of two to five words in each language of ``docs`` (lang, text).

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; phrases
    don't cross such cuts.  ``a`` counts a phrase with at least
    ``LEAST_COUNT`` occurrences.  Of all ways to cut it into two parts, with
    counts ``l`` and ``r``, the one with the lowest ``score``, 1000 * a * n /
    (l * r) rounded down, counts (the shortest first part, if several are);
    ``n`` is the number of all words.  A phrase that never occurs outside a
    longer one is left out.  Returns the first ``REPORTED`` of each language:
    lang, rank, phrase, a, l, r, n and score.

    A null lang is ``und``; null and empty texts say nothing; repeated rows
    count each; an empty table gives no rows.
    """
    phrases, totals = _counted(docs)
    counts = phrases.select("lang", "phrase", "count")
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    found = phrases.where("prefix <> ''")
    # A phrase lies in a longer one as its beginning, the longer one's prefix, or as its end.
    inner = found.select("lang", F.explode(F.array("prefix", part(F.lit(2), F.size(words) - 1))).alias("phrase"), "count")
    longer = inner.groupBy("lang", "phrase").agg(F.max("count").alias("within"))
    alone = found.join(longer, ["lang", "phrase"], "left").where("within IS NULL OR within < count").select("lang", "phrase", F.col("count").alias("a"))
    cuts = alone.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("one"), part(F.col("k") + 1, F.size(words) - F.col("k")).alias("two"))
    known = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    scored = cuts.join(known("one", "l"), ["lang", "one"]).join(known("two", "r"), ["lang", "two"]).join(F.broadcast(totals), "lang")  # one row a language
    big = lambda c: f"CAST({c} AS DECIMAL(19, 0))"
    score = F.expr(f"CAST(1000 * {big('a')} * {big('n')} AS DECIMAL(38, 0)) div CAST({big('l')} * {big('r')} AS DECIMAL(38, 0))")
    lowest = F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("cut")
    best = scored.groupBy("lang", "phrase").agg(lowest).select("lang", "phrase", "cut.*")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*order)
    first = best.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= REPORTED)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= REPORTED).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of the corpus, by language."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "text"))
