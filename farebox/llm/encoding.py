"""Token ids of whole texts by a ready-made tokenizer, and flat token files.

The tokenizers split a text at white space before they look up subwords, so a
text's ids are those of its space-separated chunks in order.  Most chunks of a
batch repeat: each distinct one is encoded once and its ids are copied.  Only
texts that hold one of the tokenizer's added tokens, such as an end mark, are
encoded as they stand.

Token files hold the ids of one task's documents: ``.bin`` the ids as unsigned
16-bit integers (32-bit for a vocabulary over 65,536), ``.idx`` the documents'
64-bit offsets in it and ``.doc`` their ids.  The table of files, one row a
file, gives each its place in the whole by a prefix sum of their totals.
Files of lost or repeated tasks are in no table and so are never read.
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.words import hash_spans, pieces, text_bytes, words_of
from farebox.session import run_folder

#: The id that closes every document.
END_ID = 1
#: Chunks whose ids an encoder remembers from one batch to the next.
REMEMBERED = 1_000_000
#: Tokens that a reader holds at once, beyond one document.
READ_TOKENS = 4_000_000
_NO_ID = np.iinfo(np.int64).min

#: Kinds of bytes: white space, white space other than the space, printed
#: characters, and first bytes of characters that surely aren't white space.
_SPACE, _BREAK, _PRINTED, _OPENS = 1, 2, 4, 8
_KINDS = bytes(
    _SPACE * (b in b" \t\n\v\f\r") | _BREAK * (b in b"\t\n\v\f\r") | _PRINTED * (0x21 <= b < 0x7F) | _OPENS * (0x21 <= b < 0x7F or b == 0xC3)
    for b in range(256)
)


def cut_chunks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks start: at text starts, and where no token can span the white space.

    White space after a printed character starts a chunk, as do the last
    white space before a word, which a tokenizer may join to it, and the word
    itself after anything but a space.
    """
    kinds = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8).copy()
    heads = offsets[:-1][offsets[:-1] < len(data)]
    cut = np.zeros(len(data), bool)
    if len(data) > 1:
        before, here = kinds[:-1], kinds[1:]
        cut[1:] = ((here & _SPACE) & (before >> 2)) | ((before & _BREAK) & (here >> 2))
        opens = kinds >> 3
        opens[heads] = 0  # the next text's start follows nothing
        cut[:-1] |= (kinds[:-1] & opens[1:] & 1).view(bool)
    cut[heads] = True
    return np.flatnonzero(cut)


class ChunkEncoder:
    """Encodes columns of texts chunk by chunk; subclasses say what a chunk is and give its ids."""

    def __init__(self, vocabulary: int):
        self.dtype = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")
        self._forget()

    def _ids(self, chunks: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def _chunks(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The column's bytes, each chunk's start and end in them, each text's first chunk, and the chunks' hashes."""
        raise NotImplementedError

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)  # sorted hashes of chunks
        self.places = np.empty((0, 2), np.int64)  # start and length of their ids in the pool
        self.pool = np.empty(0, self.dtype)

    def _learn(self, hashes: np.ndarray, chunks: list[str]) -> None:
        if len(self.known) + len(hashes) > REMEMBERED:
            self._forget()
        ids = self._ids(chunks)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        starts = len(self.pool) + np.cumsum(lengths) - lengths
        self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(ids), self.dtype, lengths.sum())])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known)
        self.known = known[order]
        self.places = np.concatenate([self.places, np.stack([starts, lengths], 1)])[order]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by ``END_ID``, and the texts' offsets in them."""
        data, starts, ends, chunks_before, hashes = self._chunks(column)
        codes, hashes = pd.factorize(hashes)
        first = np.empty(len(hashes), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        new = np.ones(len(hashes), bool)
        if len(self.known):
            new = self.known[np.searchsorted(self.known, hashes).clip(max=len(self.known) - 1)] != hashes
        if len(self.known) + new.sum() > REMEMBERED:
            self._forget()
            new[:] = True
        if new.any():
            self._learn(hashes[new], [data[starts[i] : ends[i]].tobytes().decode() for i in first[new]])
        places = self.places[np.searchsorted(self.known, hashes)] if len(hashes) else self.places
        at, lengths = places[codes, 0], places[codes, 1]
        # One end id after each text: room for it follows the ids of the text's last chunk.
        texts = len(chunks_before) - 1
        ids_before = np.concatenate([[0], np.cumsum(lengths)])[chunks_before] + np.arange(texts + 1)
        out = np.full(ids_before[-1], END_ID, self.dtype)
        shift = np.repeat(np.arange(texts), np.diff(chunks_before))
        target = np.cumsum(lengths) - lengths + shift
        steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        out[np.repeat(target, lengths) + steps] = self.pool[np.repeat(at, lengths) + steps]
        return out, ids_before


class Encoder(ChunkEncoder):
    """Encodes with one file of the tokenizers library.

    Added tokens in a text get their own ids, as in a plain call, unless
    ``plain`` makes them ordinary text.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task a core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        super().__init__(self.tokenizer.get_vocab_size())
        upper, lower = self._ids([" A\nB ", "a b"])
        self.folds = upper == lower  # lower case, white space dropped: whole words are chunks
        added = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = "|".join(map(re.escape, added))

    def _ids(self, chunks: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def _chunks(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        if self.folds:
            words = words_of(column)
            return words.data, words.starts, words.ends, words.first, words.hashes
        data, offsets = text_bytes(column)
        starts = cut_chunks(data, offsets)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        return data, starts, ends, np.searchsorted(starts, offsets), hash_spans(data, starts, ends)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # In any case of letters: cutting a text into folded words could make an added token of it.
        marked = pc.match_substring_regex(column, self.added, ignore_case=True).fill_null(False) if self.added else pa.array([False])
        if not pc.any(marked).as_py():
            return super().encode(column)
        ids, offsets = super().encode(pc.if_else(marked, "", column))
        rows = np.flatnonzero(marked.to_numpy(zero_copy_only=False))
        whole = [np.array(x, self.dtype) for x in self._ids(column.take(pa.array(rows)).to_pylist())]
        more = np.zeros(len(offsets), np.int64)
        more[rows + 1] = [len(x) for x in whole]
        ids = np.insert(ids, np.repeat(offsets[rows], more[rows + 1]), np.concatenate(whole))
        return ids, offsets + np.cumsum(more)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder a file and Python worker."""
    return Encoder(path)


def arrow_path(path: str) -> str:
    """Arrow's name for a path of Spark's: object stores lose the suffix of Hadoop's client, ``dbfs:`` is a mount."""
    scheme, _, rest = path.partition(":")
    if scheme in ("s3a", "s3n"):
        return f"s3:{rest}"
    return f"/dbfs/{rest.lstrip('/')}" if scheme == "dbfs" else path


def _file(uri: str, ending: str) -> tuple[fs.FileSystem, str]:
    path = arrow_path(uri) + ending
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _writer(folder: str, tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, name, out, at, docs = encoder(tokenizer), posixpath.join(folder, uuid.uuid4().hex), None, 0, 0
        for batch in pieces(batches):
            ids, offsets = encode.encode(batch.column("text"))
            if out is None:
                where, path = _file(name, "")
                where.create_dir(posixpath.dirname(path), recursive=True)
                out = [where.open_output_stream(path + x) for x in (".bin", ".idx", ".doc")]
                out[1].write(np.zeros(1, "<i8").tobytes())
            out[0].write(ids.tobytes())
            out[1].write((at + offsets[1:]).astype("<i8").tobytes())
            out[2].write(batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            at, docs = at + len(ids), docs + batch.num_rows
        if out is not None:
            for f in out:
                f.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int64()), "file": [name], "width": pa.array([encode.dtype.itemsize], pa.int32()), "docs": pa.array([docs], pa.int64()), "tokens": pa.array([at], pa.int64())})

    return write


def write_tokens(docs: DataFrame, tokenizer: str, by_id: bool = True) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files; return the table of files.

    ``by_id`` orders all documents by ascending doc_id (missing ids first),
    by ranges of ids and a sort within each; otherwise they stay in the order
    and tasks they come in, without a shuffle.  A null text is empty and has
    just the end id.  Repeated ids are written each.  Columns: ``part``
    (order of the file), ``file``, ``width`` (bytes an id), ``docs``,
    ``tokens`` and ``base`` (ids in all files before it).
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "tokens", "files")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if by_id:
        tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
        rows = rows.repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id")
    written = rows.mapInArrow(_writer(folder, tokenizer), "part long, file string, width int, docs long, tokens long")
    table = posixpath.join(folder, "table")
    written.write.parquet(table)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return spark.read.parquet(table).withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _array(uri: str, ending: str, dtype: str) -> np.ndarray:
    where, path = _file(uri, ending)
    if isinstance(where, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with where.open_input_file(path) as f:
        return np.frombuffer(f.read_buffer(), dtype)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = _array(row["file"], ".bin", f"<u{row['width']}")
            offsets, docs = _array(row["file"], ".idx", "<i8"), _array(row["file"], ".doc", "<i8")
            at = 0
            while at < len(docs):
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + READ_TOKENS, side="right")) - 1)
                part = ids[offsets[at] : offsets[to]].astype("<u4")
                bounds = ((offsets[at : to + 1] - offsets[at]) * 4).astype(np.int64)
                values = pa.Array.from_buffers(pa.large_binary(), to - at, [None, pa.py_buffer(bounds), pa.py_buffer(part)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[at:to], mask=docs[at:to] == _NO_ID), pa.array(row["base"] + offsets[at:to]), values.cast(pa.binary())],
                    ["doc_id", "start", "ids"],
                )
                at = to


def read_tokens(files: DataFrame) -> DataFrame:
    """Each document of a table of token files: doc_id, start (its place in the whole), ids.

    ``ids`` holds unsigned little-endian 32-bit integers.  Files are
    memory-mapped where they lie in a file system of the machine.
    """
    tasks = max(1, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return files.select("file", "width", "base").repartition(tasks, "file").mapInArrow(_read, "doc_id long, start long, ids binary")


def token_files_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files in document order and report each document as read back.

    Returns doc_id, start, n_tokens and the CRC-32 of the document's ids.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_tokens(write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path))
    return docs.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
