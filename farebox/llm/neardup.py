"""Near-duplicate documents by MinHash sketches of word shingles, confirmed on full sets.

A document's shingles are dealt into buckets, and each bucket keeps the
smallest hash as a 16-bit register: its number of leading zeros and ten bits
after them.  Documents that agree on all registers of a band are candidates.

Copies with equal sets are one class from the start.  Candidates that hang
together form a family, found without listing its pairs.  A task then links
the documents of a family exactly: it walks from each document to those not
reached yet, skips pairs whose estimated similarity is clearly too low and
compares the full sets of the others.  Large families are cut into blocks,
and each two blocks meet in a task of their own.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import components
from farebox.llm.families import families, in_blocks, likely, walk
from farebox.llm.words import mix, pieces, shingles, words_of
from farebox.session import run_folder

#: Shingles of a family that one task compares with as many others.
BLOCK_SHINGLES = 1_000_000
#: Chance that two documents right at the threshold share no band.
MISSED = 1e-6
_EMPTY = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class Likeness:
    """What counts as near: words in a shingle, and the least share (in percent) of common shingles."""

    words: int = 5
    percent: int = 80
    rows: int = 5

    @property
    def bands(self) -> int:
        return math.ceil(math.log(MISSED) / math.log(1 - (self.percent / 100) ** self.rows))

    @property
    def registers(self) -> int:
        return self.bands * self.rows


def sketch(hashes: np.ndarray, first: np.ndarray, registers: int) -> np.ndarray:
    """The registers of each set of hashes; a set's empty buckets repeat its others at random."""
    texts = len(first) - 1
    spread = mix(hashes + np.uint64(1))
    bucket = (spread % np.uint64(registers)).astype(np.int64)
    least = np.full(texts * registers, _EMPTY)
    np.minimum.at(least, np.repeat(np.arange(texts), np.diff(first)) * registers + bucket, spread // np.uint64(registers))
    least = least.reshape(texts, registers)
    filled = least != _EMPTY
    out = ((least.astype(np.float64).view(np.uint64) >> np.uint64(42)) & np.uint64(0xFFFF)).astype(np.uint16)
    open_ = np.flatnonzero(filled.any(1) & ~filled.all(1))
    missing, draws = ~filled[open_], np.random.default_rng(0)  # the same donors for every text
    while len(open_):
        donor = draws.integers(registers, size=registers)
        give = missing & filled[open_][:, donor]
        row, column = np.nonzero(give)
        out[open_[row], column] = out[open_[row], donor[column]]
        missing &= ~give
        left = missing.any(1)
        open_, missing = open_[left], missing[left]
    return out


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity from equal registers, less those that are equal by chance."""
    chance = 1 / 3 / 1024  # equal leading zeros, then ten equal bits
    return ((others == one).mean(1) - chance) / (1 - chance)


def _sketches(like: Likeness) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            hashes, first = shingles(words_of(batch.column("text")), like.words)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(salt)))]) for salt in (0x5EED, 0xFACE)]
            prints = [(s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums]
            registers = sketch(hashes, first, like.registers)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), *map(pa.array, prints), pa.array([r.tobytes() for r in registers], pa.binary())],
                ["doc_id", "n_shingles", "print_a", "print_b", "registers"],
            )

    return run


def _bands(like: Likeness) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            registers = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(-1, like.bands, like.rows)
            keys = np.broadcast_to(np.arange(1, like.bands + 1, dtype=np.uint64), registers.shape[:2])
            for k in range(like.rows):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + registers[:, :, k])
            docs = np.repeat(batch.column("doc_id").to_numpy(), like.bands)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(docs)], ["key", "node"])

    return run


def link_family(sets: list[np.ndarray], registers: np.ndarray, like: Likeness) -> np.ndarray:
    """For each set, the first set of its connected group, by exact comparison."""
    sizes = np.array([len(s) for s in sets])
    level = like.percent / 100
    doubt = level - 5 * math.sqrt(level * (1 - level) / like.registers)
    small = sizes <= 2 * like.registers  # too few registers of their own for an estimate

    def near(at: int, others: np.ndarray) -> np.ndarray:
        size = sizes[others]
        others = others[100 * np.minimum(size, sizes[at]) >= like.percent * np.maximum(size, sizes[at])]
        return others if small[at] else others[small[others] | (estimate(registers[at], registers[others]) >= doubt)]

    def linked(at: int, others: np.ndarray, common: np.ndarray) -> np.ndarray:
        return others[100 * common >= like.percent * (sizes[others] + sizes[at] - common)]

    return walk(sets, near, linked)


def _links(like: Likeness) -> Callable[[pa.Table], pa.Table]:
    def run(family: pa.Table) -> pa.Table:
        docs, sets, registers = [], [], []
        for batch in pieces(iter(family.to_batches())):
            hashes, first = shingles(words_of(batch.column("text")), like.words)
            docs.append(batch.column("doc_id").to_numpy())
            sets += [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
            registers.append(sketch(hashes, first, like.registers))
        ids = np.concatenate(docs)
        root = link_family(sets, np.concatenate(registers), like)
        linked = root != np.arange(len(root))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    return run


def group_near_duplicates(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """Each row's shingle count and its group of near duplicates.

    ``docs`` needs doc_id and text.  Words are runs without white space, A-Z
    as a-z; a text with fewer words than a shingle is one shingle.  Documents
    are linked if their sets share at least ``like.percent`` percent of their
    union, and groups are connected by links.  Returns doc_id, n_shingles,
    component_id (the group's smallest doc_id) and kept (it is the smallest).

    A null or empty text has no shingles and no links.  Rows with one doc_id
    count as one document.  Rows without doc_id take no part: component_id is
    null, and they are kept.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "neardup", "sketches")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts.mapInArrow(_sketches(like), "doc_id long, n_shingles long, print_a long, print_b long, registers binary").write.parquet(folder)
    sketches = spark.read.parquet(folder)
    same = ["n_shingles", "print_a", "print_b"]
    known = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = known.groupBy(*same).agg(F.min("doc_id").alias("first"))
    ones = known.join(classes.select(F.col("first").alias("doc_id"), *same), ["doc_id", *same], "left_semi").dropDuplicates(["doc_id", *same])
    bands = ones.select("doc_id", "registers").mapInArrow(_bands(like), "key long, node long")
    members = families(bands).join(ones.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size")), "node")
    placed = in_blocks(members, BLOCK_SHINGLES).withColumnRenamed("node", "doc_id")
    links = likely(texts, placed).join(placed, "doc_id").groupBy("family", "one", "two").applyInArrow(_links(like), "a long, b long")
    groups = components(links)
    # Classes by what their documents share; only those that aren't their own smallest document alone matter.
    named = classes.join(groups, F.col("first") == F.col("node"), "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    rows = sketches.select("doc_id", *same).join(named, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest doc_id."""
    dropped = group_near_duplicates(docs, like).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the corpus by near copies: three-word shingles, 85 percent in common."""
    return group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), Likeness(words=3, percent=85))
