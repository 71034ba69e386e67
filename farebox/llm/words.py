"""Words of whole texts as 64-bit hashes, computed over Arrow columns with numpy.

A word is a run of bytes other than space and the control characters tab to
carriage return.  In UTF-8 those bytes never occur inside another character,
so words can be cut from the column's bytes without decoding them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: The same words for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Text handled at once; only one longer text makes a larger piece.
PIECE_BYTES = 3 << 20

LOWER = bytes(range(256)).lower()
_IN_WORD = bytes(b not in b" \t\n\v\f\r" for b in range(256))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD = 4096


@dataclass
class Words:
    """Words of a run of texts: those of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]

    def only(self, texts: np.ndarray) -> Words:
        """The words of those texts that are marked."""
        counts = np.diff(self.first)
        own = np.repeat(texts, counts)
        return Words(self.hashes[own], np.append(0, np.cumsum(counts[texts])), self.starts[own], self.ends[own], self.data)

    def owners(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self)), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each text's offsets in them; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and len(column) else np.empty(0, np.uint8)
    return data, offsets - (offsets[0] if len(offsets) else 0)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, read eight bytes at a time."""
    lengths = ends - starts
    out = mix(lengths.astype(np.uint64) * _MULTIPLIER)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))
    active, at, left = slice(None), starts, lengths
    while len(at) and left.max() > 0 and left.max() <= _LONG_WORD:
        lane = lanes[at]
        short = left < 8
        lane[short] &= (np.uint64(1) << (left[short].clip(0).astype(np.uint64) * np.uint64(8))) - np.uint64(1)
        out[active] = mix((out[active] ^ lane) * _MULTIPLIER + np.uint64(1))
        more = np.flatnonzero(left > 8)
        active = more if isinstance(active, slice) else active[more]
        at, left = at[more] + 8, left[more] - 8
    if len(at) and left.max() > _LONG_WORD:  # very long words: one digest each, the others as above
        long = lengths > _LONG_WORD
        out[~long] = hash_spans(data, starts[~long], ends[~long])
        for i in np.flatnonzero(long):
            digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
    return out


def words_of(column: pa.Array, table: bytes = LOWER) -> Words:
    """Find and hash the words of each text, its bytes translated first (by default A-Z to a-z)."""
    return words_between(*text_bytes(column), table)


def words_between(data: np.ndarray, offsets: np.ndarray, table: bytes = LOWER) -> Words:
    """The same for texts given by their offsets in ``data``."""
    data = np.frombuffer(data.tobytes().translate(table), np.uint8)
    inside = np.concatenate([[False], np.frombuffer(data.tobytes().translate(_IN_WORD), bool), [False]])
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]  # a word also ends where its text ends
    edges = edges[(edges > 0) & (edges < len(data))]
    cut = edges[inside[edges] & inside[edges + 1]]
    begins[cut] = stops[cut] = True
    starts, ends = np.flatnonzero(begins[:-1]), np.flatnonzero(stops)
    return Words(hash_spans(data, starts, ends), np.searchsorted(starts, offsets), starts, ends, data)


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, so that memory stays bounded."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` words of each text, as (hashes, offsets), sorted within a text.

    A text with fewer words has all its words as its only shingle; a text
    without words has none.
    """
    n, first = len(words.hashes), words.first
    counts = np.diff(first)
    out = np.zeros(n, np.uint64)
    at, stop = np.arange(n), np.repeat(first[1:], counts)
    for k in range(size):
        here = at + k < stop
        value = np.where(here, words.hashes[np.minimum(at + k, max(n - 1, 0))], np.uint64(0))
        out = mix(out * _MULTIPLIER + value + np.uint64(here + 1))
    whole = at + size <= stop
    heads = first[:-1][(counts > 0) & (counts < size)]
    whole[heads] = True
    out = out[whole]
    bounds = np.concatenate([[0], np.cumsum(whole)])[first]
    new = np.ones(len(out), bool)
    for a, b in zip(bounds[:-1], bounds[1:]):
        out[a:b].sort()
    new[1:] = out[1:] != out[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return out[new], np.concatenate([[0], np.cumsum(new)])[bounds]
