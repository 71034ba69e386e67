"""Align the tokens of two tokenizers, and count which tokens end together.

Both tokenizers cut the same bytes.  Where a token of each ends at one byte,
the two are linked, and these places cut a text into the smallest groups that
both tokenizers agree on.  How often each pair of ids is linked in the whole
corpus says which token of one vocabulary stands for one of the other.

Counting is external: tasks gather (pair, document) records and spill them as
sorted runs, split by the second tokenizer's id and compressed.  A heap merge
of the runs' pairs counts each pair.  As all pairs of one id follow each other,
the same pass finds each id's highest count.  The counts then stream back
along the runs' records to the documents.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import math
import os
import posixpath
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.encoding import ChunkEncoder, Encoder
from farebox.llm.words import hash_spans, pieces, text_bytes
from farebox.session import run_folder

#: Links that a task gathers before it spills them as runs.
SPILL_LINKS = 4_000_000
#: Parts that ids of the second tokenizer are dealt into.
PARTS = 32
_ID_BITS, _DOC_BITS = 16, 24

_TEXTS = "chunk long, doc int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_RUNS = "part int, pairs binary, records binary"


class PieceEncoder(ChunkEncoder):
    """Encodes texts that start with a space with a SentencePiece model.

    No piece of the model goes on after a space that follows another
    character, so such spaces start chunks.  The model adds a space to what it
    encodes, which stands for the chunk's own.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.space = self.model.piece_to_id("▁")
        super().__init__(self.model.get_piece_size())

    def _ids(self, chunks: list[str]) -> list[list[int]]:
        return [ids if len(c) > 1 else [self.space] for c, ids in zip(chunks, self.model.encode([c[1:] for c in chunks], num_threads=1))]

    def _chunks(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = text_bytes(column)
        space = data == ord(" ")
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        return data, starts, ends, np.searchsorted(starts, offsets), hash_spans(data, starts, ends)

    def sizes(self) -> np.ndarray:
        """Bytes of each piece in a text."""
        pieces_ = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        return np.array([1 if self.model.is_byte(i) else len(p.replace("▁", " ").encode()) for i, p in enumerate(pieces_)])


@lru_cache(maxsize=1)
def _encoders(folder: str) -> tuple[tuple[ChunkEncoder, np.ndarray], tuple[ChunkEncoder, np.ndarray]]:
    one = Encoder(os.path.join(folder, "byte_bpe_50k.json"), plain=True)
    sizes = np.zeros(one.tokenizer.get_vocab_size(), np.int64)
    for entry, i in one.tokenizer.get_vocab().items():
        sizes[i] = len(entry)  # byte-level: a character a byte
    two = PieceEncoder(os.path.join(folder, "piece_bpe_32k.model"))
    return (one, sizes), (two, two.sizes())


def _tokens(encode: ChunkEncoder, sizes: np.ndarray, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all texts without end ids, each text's first, where tokens end in their text, and the texts' sizes."""
    ids, offsets = encode.encode(column)
    inside = np.ones(len(ids), bool)
    inside[offsets[1:] - 1] = False
    ids, first = ids[inside].astype(np.int64), offsets - np.arange(len(offsets))
    ends = np.concatenate([[0], np.cumsum(sizes[ids])])
    return ids, first, ends[1:] - np.repeat(ends[first[:-1]], np.diff(first)), np.diff(ends[first])


def _kept(ids: np.ndarray, first: np.ndarray, ends: np.ndarray, keep: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same without the tokens of texts not in ``keep``; ends now count over all texts."""
    counts = np.diff(first)
    mine = np.repeat(keep, counts)
    return ids[mine], np.concatenate([[0], np.cumsum(counts * keep)]), (ends + np.repeat(starts, counts))[mine]


def _written(parts: np.ndarray, marks: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Decimal numbers below 100,000, each followed by its mark, and where each one ends."""
    digits = 1 + sum((parts >= 10**k).astype(np.int64) for k in range(1, 5))
    ends = np.cumsum(digits + 1)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    out[ends - 1] = marks
    for k in range(5):
        has = digits > k
        out[ends[has] - 2 - k] = parts[has] // 10**k % 10 + ord("0")
    return out.tobytes(), ends


class Aligned:
    """Tokens and links of a batch of texts."""

    def __init__(self, column: pa.Array, folder: str):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        sizes = pc.binary_length(column).to_numpy(zero_copy_only=False)
        space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
        spaced = pc.binary_join_element_wise(space, column, nothing)
        (one, one_sizes), (two, two_sizes) = _encoders(folder)
        *a, a_size = _tokens(one, one_sizes, spaced)
        *b, b_size = _tokens(two, two_sizes, spaced)
        # Pieces can only lose bytes (of letters that the model reads as a space), so equal sizes mean equal bytes.
        keep = (sizes > 0) & (a_size == sizes + 1) & (b_size == sizes + 1)
        starts = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
        self.a, self.a_first, a_ends = _kept(*a, keep, starts)
        self.b, self.b_first, b_ends = _kept(*b, keep, starts)
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        self.a_last, self.b_last = np.searchsorted(a_ends, common), np.searchsorted(b_ends, common)
        self.first = np.searchsorted(self.a_last, self.a_first)  # each text's first group

    def groups(self) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        n_a, n_b = np.diff(self.a_last, prepend=-1), np.diff(self.b_last, prepend=-1)
        a_at = np.arange(len(self.a)) + np.repeat(np.cumsum(n_b) - n_b, n_a)
        b_at = np.arange(len(self.b)) + np.repeat(np.cumsum(n_a), n_b)
        ids, marks = np.empty(len(a_at) + len(b_at), np.int64), np.full(len(a_at) + len(b_at), ord(","), np.uint8)
        ids[a_at], ids[b_at] = self.a, self.b
        marks[a_at[self.a_last]], marks[b_at[self.b_last]] = ord("|"), ord(";")
        text, ends = _written(ids, marks)
        bounds = np.concatenate([[0], ends])[self.a_first + self.b_first]
        return [hashlib.sha256(text[x : y - 1]).hexdigest() if y > x else "" for x, y in itertools.pairwise(bounds.tolist())]


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers of equal length, compressed."""
    rows = np.stack(columns).astype("<i8") if columns[0].size else np.empty((len(columns), 0), "<i8")
    rows[0] = np.diff(rows[0], prepend=0)
    # Byte by byte, so that the many zero bytes lie together.
    return zstandard.compress(np.ascontiguousarray(rows.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpack(data: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    rows = np.ascontiguousarray(planes.T).view("<i8").reshape(columns, -1).copy()
    rows[0] = np.cumsum(rows[0])
    return rows


def _spill(links: np.ndarray, chunk: int) -> pa.RecordBatch:
    """Runs of (pair, document) records, one a part; pairs are in the order of the second tokenizer's ids."""
    records, counts = np.unique(links, return_counts=True)
    pairs, docs = records >> _DOC_BITS, records & ((1 << _DOC_BITS) - 1)
    part = (pairs >> _ID_BITS) % PARTS
    order = np.argsort(part, kind="stable")
    pairs, docs, counts = pairs[order], docs[order], counts[order]
    bounds = np.searchsorted(part[order], np.arange(PARTS + 1))
    rows: dict[str, list] = {"part": [], "pairs": [], "records": []}
    for i, (x, y) in enumerate(itertools.pairwise(bounds)):
        if x < y:
            heads = np.flatnonzero(np.diff(pairs[x:y], prepend=-1))
            rows["part"].append(i)
            rows["pairs"].append(_pack(pairs[x:y][heads], np.add.reduceat(counts[x:y], heads), np.diff(heads, append=y - x)))
            rows["records"].append(_pack(docs[x:y], counts[x:y]))
    return pa.RecordBatch.from_pydict({"chunk": pa.array([chunk] * len(rows["part"]), pa.int64()), "part": pa.array(rows["part"], pa.int32()), "pairs": rows["pairs"], "records": rows["records"]})


def _align(folder: str):
    text_names, run_names = ([c.split()[0] for c in s.split(", ")] for s in (_TEXTS, _RUNS))
    schema = pa.schema([("chunk", pa.int64()), ("doc", pa.int32()), *((c, pa.int64()) for c in text_names[2:-1]), ("groups_sha256", pa.string()), ("part", pa.int32()), ("pairs", pa.binary()), ("records", pa.binary())])

    def filled(batch: pa.RecordBatch) -> pa.RecordBatch:
        """The batch with all columns of the table, those it lacks as nulls."""
        columns = [batch.column(f.name).cast(f.type) if f.name in batch.schema.names else pa.nulls(batch.num_rows, f.type) for f in schema]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, docs, held, size = TaskContext.get().partitionId() << 32, 0, [], 0
        for batch in pieces(batches):
            texts = Aligned(batch.column("text"), folder)
            per_text = np.diff(texts.first)
            if held and (size + per_text.sum() > SPILL_LINKS or docs + len(per_text) > 1 << _DOC_BITS):
                yield filled(_spill(np.concatenate(held), chunk))
                chunk, docs, held, size = chunk + 1, 0, [], 0
            doc = docs + np.repeat(np.arange(len(per_text)), per_text)
            held.append(((texts.b[texts.b_last] << _ID_BITS | texts.a[texts.a_last]) << _DOC_BITS) | doc)
            counts = [np.diff(texts.a_first), np.diff(texts.b_first), per_text, per_text]
            columns = [np.full(len(per_text), chunk), docs + np.arange(len(per_text)), batch.column("doc_id"), *counts, texts.groups()]
            yield filled(pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], text_names))
            docs, size = docs + len(per_text), size + int(per_text.sum())
        if held:
            yield filled(_spill(np.concatenate(held), chunk))

    return run, f"{_TEXTS}, {_RUNS}"


def merge_runs(runs: list[bytes]) -> bytes:
    """Heap merge of runs of pairs: each pair once, with its count and the highest count of its second id."""
    streams = (zip(*_unpack(run, 3)[:2].tolist()) for run in runs)
    pairs, counts, best = [], [], []
    for _, one in itertools.groupby(heapq.merge(*streams), lambda x: x[0] >> _ID_BITS):
        start = len(pairs)
        for pair, same in itertools.groupby(one, lambda x: x[0]):
            pairs.append(pair)
            counts.append(sum(n for _, n in same))
        best += [max(counts[start:])] * (len(counts) - start)
    return _pack(np.array(pairs, np.int64), np.array(counts, np.int64), np.array(best, np.int64))


def _merge(key: tuple, group: pa.Table) -> pa.Table:
    return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "pairs": [merge_runs(group["pairs"].to_pylist())]})


def _contributions(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """What each document gains from its records in these runs, given the part's counted pairs."""
    out: list[np.ndarray] = [np.empty((4, 0), np.int64)]
    if totals.num_rows:
        pairs, counts, best = _unpack(totals["pairs"][0].as_py(), 3)
        for run in runs.select(["chunk", "pairs", "records"]).to_pylist():
            mine, _, lengths = _unpack(run["pairs"], 3)
            at = np.repeat(np.searchsorted(pairs, mine), lengths)
            records = zstandard.decompress(run["records"])
            docs, n = _unpack(run["records"], 2) if records else np.empty((2, 0), np.int64)
            _, doc = np.unique(docs, return_inverse=True)
            found = np.zeros((4, doc.max(initial=-1) + 1), np.int64)
            found[0] = run["chunk"]
            found[1][doc] = docs
            np.add.at(found[2], doc, n * (counts[at] == best[at]))
            np.add.at(found[3], doc, n * counts[at])
            out.append(found)
    rows = np.concatenate(out, axis=1)
    return pa.table({"chunk": rows[0], "doc": rows[1].astype(np.int32), "n_best": rows[2], "count_sum": rows[3]})


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in every row of ``docs`` (doc_id, text).

    Tokenizer A is byte-level, B has pieces that start with a space, so both
    encode the text with a space before it, by the files in ``tokenizer_dir``
    (by default ``TOKENIZER_DIR``).  Added tokens in a text are plain text.
    Columns: doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens
    that end together), n_best (links whose pair is the most frequent one of
    its B id in all documents, ties included), count_sum (the sum of the
    links' counts in all documents) and groups_sha256.

    A text that is null or empty, or that B can't give back byte by byte, has
    no tokens: zeros and an empty groups_sha256.  Repeated rows count each.
    """
    spark, folder = docs.sparkSession, tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = posixpath.join(run_folder(spark, "alignment", "runs"), "table")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.mapInArrow(*_align(folder)).write.parquet(path)
    table = spark.read.parquet(path)
    texts = table.where("doc IS NOT NULL").select(*(c.split()[0] for c in _TEXTS.split(", ")))
    runs = table.where("part IS NOT NULL").select("chunk", "part", "pairs", "records")
    # Runs of one part are merged in two steps of about equal size, whatever their number.
    legs = max(1, math.isqrt(runs.agg(F.count_distinct("chunk")).first()[0]))
    leg = F.pmod(F.xxhash64("chunk"), F.lit(legs)).cast("int")
    merged = runs.select("part", leg.alias("leg"), "pairs").groupBy("part", "leg").applyInArrow(_merge, "part int, pairs binary")
    total_path = posixpath.join(posixpath.dirname(path), "totals")
    merged.groupBy("part").applyInArrow(_merge, "part int, pairs binary").write.parquet(total_path)
    totals = spark.read.parquet(total_path).withColumn("leg", F.explode(F.sequence(F.lit(0), F.lit(legs - 1))))
    both = runs.withColumn("leg", leg).groupBy("part", "leg").cogroup(totals.groupBy("part", "leg"))
    gained = both.applyInArrow(_contributions, "chunk long, doc int, n_best long, count_sum long")
    sums = gained.groupBy("chunk", "doc").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return texts.join(sums, ["chunk", "doc"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256"
    )


def align_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of every document of the corpus."""
    return align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
