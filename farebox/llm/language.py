"""Language identification by a small convolutional network over bytes.

Filters of several widths run over windows of fixed length; each keeps its
largest response, and a softmax over those gives the window's languages.  A
filter is a table of weights for each place and kind of byte, so running it
means looking up and adding rows.  A text's languages are the mean over all
its windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.words import pieces, text_bytes

#: Bytes in a window, widths of filters and filters of each width.
WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 8
#: Documents of each language to learn from, at most; one window of each is read.
LEARNED = 2000
#: Tasks among which a language's documents are dealt before the last choice.
SALTS = 64
EPOCHS, BATCH, RATE = 12, 64, 0.02
UNKNOWN = "und"
_KINDS = 64
_WINDOWS = 1024

# Letters by case-folded letter, digits, white space and other signs as one
# kind each, and bytes of longer characters by their last five bits.
_KIND = bytes(
    1 + (b | 32) - 97 if chr(b).isalpha() and b < 128 else 27 if 48 <= b < 58 else 0 if b in b" \t\n\v\f\r" else 28 if b < 128 else 32 + b % 32 for b in range(256)
)


@dataclass
class Network:
    languages: list[str]
    tables: np.ndarray  # place, kind of byte, filter; zero beyond a filter's width
    bias: np.ndarray
    dense: np.ndarray  # filter, language
    shift: np.ndarray


def _filters() -> np.ndarray:
    """Which places each filter covers."""
    return np.arange(max(WIDTHS))[:, None] < np.repeat(WIDTHS, FILTERS)[None, :]


def responses(net: Network, kinds: np.ndarray) -> np.ndarray:
    """Every filter's response at every place of the windows, two bytes a lookup."""
    length = kinds.shape[1] - max(WIDTHS) + 1
    pairs = kinds[:, :-1].astype(np.int64) * _KINDS + kinds[:, 1:]
    table = lambda k: (net.tables[k][:, None, :] + net.tables[k + 1][None, :, :]).reshape(_KINDS**2, -1)
    out = table(0)[pairs[:, :length]]
    wide = FILTERS  # the narrowest filters end within the first pair
    out[:, :, wide:] += table(2)[:, wide:].copy()[pairs[:, 2 : length + 2]]
    return out


def probabilities(net: Network, pooled: np.ndarray) -> np.ndarray:
    scores = np.maximum(pooled + net.bias, 0) @ net.dense + net.shift
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end of text and text of each window; every text has one at least."""
    lengths = np.diff(offsets)
    number = np.maximum(-(-lengths // WINDOW), 1)
    texts = np.repeat(np.arange(len(lengths)), number)
    place = np.arange(len(texts)) - np.repeat(np.cumsum(number) - number, number)
    return offsets[texts] + place * WINDOW, offsets[texts + 1], texts


def kinds_at(kinds: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The windows' kinds of bytes, white space beyond a text's end."""
    at = starts[:, None] + np.arange(WINDOW + max(WIDTHS) - 1)
    inside = (at < ends[:, None]) & (at < starts[:, None] + WINDOW)
    return np.where(inside, kinds[np.where(inside, at, 0)], 0).astype(np.uint8) if len(kinds) else np.zeros(at.shape, np.uint8)


def _kinds(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(_KIND), np.uint8)


def train(texts: list[str], languages: list[str], seed: int = 0) -> Network:
    """Fit the network to one window of each text by stochastic gradients (Adam)."""
    names = sorted(set(languages))
    wanted = np.searchsorted(names, languages)
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    draws = np.random.default_rng(seed)
    lengths = np.diff(offsets).clip(max=WINDOW)
    short = draws.random(len(texts)) < 0.3  # short texts must be told apart too
    lengths = np.where(short, np.minimum(lengths, draws.integers(8, 100, len(texts))), lengths)
    kinds = kinds_at(_kinds(data), offsets[:-1], offsets[:-1] + lengths)
    covers, n = _filters(), len(WIDTHS) * FILTERS
    tables = draws.normal(0, 0.3, (len(covers), _KINDS, n)) * covers[:, None, :]
    values = [tables.astype(np.float32), np.zeros(n, np.float32), draws.normal(0, 0.3, (n, len(names))).astype(np.float32), np.zeros(len(names), np.float32)]
    means, squares, turn = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(EPOCHS):
        order = draws.permutation(len(texts))
        for rows in (order[i : i + BATCH] for i in range(0, len(order), BATCH)):
            net, turn = Network(names, *values), turn + 1
            seen = responses(net, kinds[rows])
            best = seen.argmax(1)
            pooled = np.take_along_axis(seen, best[:, None, :], 1)[:, 0]
            error = probabilities(net, pooled)
            error[np.arange(len(rows)), wanted[rows]] -= 1
            error /= len(rows)
            active = np.maximum(pooled + net.bias, 0)
            back = (error @ net.dense.T) * (active > 0)
            change = np.zeros_like(net.tables)
            for k in range(len(covers)):
                np.add.at(change[k], (kinds[rows[:, None], best + k], np.arange(n)[None, :]), back)
            changes = [change * covers[:, None, :], back.sum(0), active.T @ error, error.sum(0)]
            for value, mean, square, g in zip(values, means, squares, changes):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                value -= RATE * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
    return Network(names, *values)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(c.isalpha() for c in text)


def _predict(net: Network) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            column = batch.column("text")
            data, offsets = text_bytes(column)
            kinds = _kinds(data)
            starts, ends, texts = windows(data, offsets)
            sums = np.zeros((batch.num_rows, len(net.languages)))
            for i in range(0, len(texts), _WINDOWS):
                part = slice(i, i + _WINDOWS)
                pooled = responses(net, kinds_at(kinds, starts[part], ends[part])).max(1)
                np.add.at(sums, texts[part], probabilities(net, pooled))
            shares = sums / sums.sum(1, keepdims=True)
            known = [_has_letter(x.as_py()) for x in column]
            names = [net.languages[k] if y else UNKNOWN for k, y in zip(shares.argmax(1), known)]
            scores = np.where(known, shares.max(1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(names), pa.array(scores)], ["doc_id", "held_out", "lang_pred", "score"])

    return run


def identify(docs: DataFrame, held_out: Column) -> DataFrame:
    """The language of every text of ``docs`` (doc_id, text, lang).

    The network learns from rows that aren't ``held_out`` and have a text and
    a language: up to ``LEARNED`` documents a language, chosen by a hash, and
    one window of each, placed by that hash.  Returns doc_id, held_out,
    lang_pred (one of the languages learned) and score (0 to 1).  A text that
    is null or has no letter gets ``UNKNOWN`` and 0, as do all texts if there
    is nothing to learn from.  Repeated rows get the same answer.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string").alias("text"), F.col("lang").alias("lang"))
    place = F.xxhash64("doc_id", F.lit("window"))
    begin = 1 + F.pmod(place, F.greatest(F.char_length("text") - WINDOW, F.lit(1)))
    usable = rows.where(~F.col("held_out") & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", place.alias("place"), F.substring("text", begin.cast("int"), F.lit(WINDOW)).alias("text"))
    nth = lambda *group: F.row_number().over(Window.partitionBy(*group).orderBy("place", "text"))
    # The first of every salt hold the first of all, so one language's last task sees SALTS * LEARNED rows at most.
    salted = usable.withColumn("salt", F.pmod("place", F.lit(SALTS)))
    few = salted.withColumn("nth", nth("lang", "salt")).where(F.col("nth") <= LEARNED)
    chosen = few.withColumn("nth", nth("lang")).where(F.col("nth") <= LEARNED).orderBy("lang", "nth").select("lang", "text").toArrow()
    if not len(chosen):
        return rows.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    net = train(chosen.column("text").to_pylist(), chosen.column("lang").to_pylist())
    return rows.select("doc_id", "held_out", "text").mapInArrow(_predict(net), "doc_id long, held_out boolean, lang_pred string, score double")


def identify_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of the whole corpus, learning from four fifths of it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return identify(spark.read.parquet(f"{data_dir}/documents.parquet"), held_out)
