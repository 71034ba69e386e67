"""Hidden Markov language model over whole texts.

Latent states emit word classes, and a class emits its words.  Frequent words
are classes of their own; others are classed by their last letters.  Each
Baum-Welch step adds up expected counts in tasks over all training text and
sums them by cell, so only the model's own size reaches the driver.  The
scaled forward recursion then gives every text's exact likelihood.

A word has the probability (c + 0.1) / (N + 0.1 (V + 1)) within its class, as
in the plain word model over all words, which is the baseline.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.words import Words, mix, pieces, words_of
from farebox.session import run_folder

STATES, STEPS = 8, 6
#: Frequent words with a class of their own, and classes for all others.
OWN_CLASSES, ENDINGS = 1000, 1024
#: Frequent words whose counts every task holds; those of others come by a join.
HELD_WORDS = 200_000
#: Training text is cut into runs of so many tokens; scoring never cuts.
RUN_TOKENS = 256
ADDED = 0.1
_END = np.uint64(0x454E44)  # stands for the end of a text


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's words and end, the ending of each, and the texts' offsets."""
    texts, n = len(words), len(words.hashes)
    at = np.arange(n) + words.owners()
    hashes, endings = np.full(n + texts, _END), np.zeros(n + texts, np.int64)
    last = np.zeros(n, np.uint64)
    for k in range(1, 4):
        place = words.ends - k
        last = last * np.uint64(257) + np.where(place >= words.starts, words.data[np.maximum(place, 0)].astype(np.uint64) + np.uint64(1), np.uint64(0)) if n else last
    hashes[at], endings[at] = words.hashes, (mix(last) % np.uint64(ENDINGS)).astype(np.int64)
    return hashes, endings, words.first + np.arange(texts + 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        hashes, endings, _ = _tokens(words_of(batch.column("text")))
        found, first, times = np.unique(hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(endings[first].astype(np.int32)), pa.array(times)], ["token", "ending", "n"])


@dataclass
class Lexicon:
    """Counts of the training text that a task needs: frequent words and all classes."""

    tokens: np.ndarray  # sorted hashes
    logs: np.ndarray  # log10(c + 0.1) of each
    classes: np.ndarray  # class of each, or -1 for that of its ending
    class_logs: np.ndarray  # log10(N + 0.1 (V + 1)) of each class
    shares: np.ndarray  # each class's share of all tokens
    total: int
    distinct: int


def learn_lexicon(counts: DataFrame) -> Lexicon:
    """Read the frequent words and the sizes of all classes from ``counts``."""
    most = counts.orderBy(F.desc("n"), "token").limit(HELD_WORDS).select("token", "n").toArrow()
    top = np.stack([most.column(c).to_numpy() for c in ("token", "n")], 1)
    own = np.where(np.arange(len(top)) < OWN_CLASSES, np.arange(len(top)) + ENDINGS, -1)
    sizes, kinds = np.zeros(ENDINGS + OWN_CLASSES), np.zeros(ENDINGS + OWN_CLASSES)
    held = counts.where(~F.col("token").isin(top[:OWN_CLASSES, 0].tolist())) if len(top) else counts
    for row in held.groupBy("ending").agg(F.sum("n").alias("size"), F.count(F.lit(1)).alias("kinds")).collect():
        sizes[row["ending"]], kinds[row["ending"]] = row["size"], row["kinds"]
    n = min(len(top), OWN_CLASSES)
    sizes[ENDINGS : ENDINGS + n], kinds[ENDINGS : ENDINGS + n] = top[:n, 1], 1
    tokens = top[:, 0].copy().view(np.uint64)
    order = np.argsort(tokens)
    shares = (sizes + 0.5) / (sizes + 0.5).sum()
    return Lexicon(tokens[order], np.log10(top[order, 1] + ADDED), own[order], np.log10(sizes + ADDED * (kinds + 1)), shares, int(sizes.sum()), int(kinds.sum()))


def _classify(lexicon: Lexicon) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in pieces(batches):
            hashes, endings, first = _tokens(words_of(batch.column("text")))
            at = np.searchsorted(lexicon.tokens, hashes).clip(max=max(len(lexicon.tokens) - 1, 0))
            held = lexicon.tokens[at] == hashes if len(lexicon.tokens) else np.zeros(len(hashes), bool)
            classes = endings.copy()
            classes[held] = np.where(lexicon.classes[at[held]] >= 0, lexicon.classes[at[held]], endings[held])
            logs = np.zeros(len(hashes))
            logs[held] = lexicon.logs[at[held]]
            sums = lambda x: np.add.reduceat(x, first[:-1])  # every text has an end token
            owner = np.repeat(np.arange(batch.num_rows), np.diff(first))[~held]
            rare = hashes[~held]
            order = np.lexsort((rare, owner))
            rare, owner = rare[order], owner[order]
            new = np.flatnonzero(np.concatenate([[True], (rare[1:] != rare[:-1]) | (owner[1:] != owner[:-1])])[: len(rare)])
            lists = pa.array(np.searchsorted(owner[new], np.arange(batch.num_rows + 1)).astype(np.int32))
            data = classes.astype("<u2")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row + np.arange(batch.num_rows)), batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(first)), pa.array(sums(held.astype(np.int64))), pa.array(sums(logs)),
                    pa.array(sums(lexicon.class_logs[classes])), pa.array([data[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary()),
                    pa.ListArray.from_arrays(lists, pa.array(rare[new].view(np.int64))), pa.ListArray.from_arrays(lists, pa.array(np.diff(new, append=len(rare)))),
                ],
                ["row", "doc_id", "held_out", "n_tokens", "n_held", "logs", "class_logs", "classes", "rare", "times"],
            )
            row += batch.num_rows

    return run


@dataclass
class Model:
    start: np.ndarray  # states
    move: np.ndarray  # from, to
    emit: np.ndarray  # class, state


def first_model(shares: np.ndarray, seed: int = 1) -> Model:
    """States that stay put and differ from the overall shares at random."""
    draws = np.random.default_rng(seed)
    emit = shares[:, None] * np.exp(draws.normal(0, 0.5, (len(shares), STATES)))
    return Model(np.full(STATES, 1 / STATES), 0.9 * np.eye(STATES) + 0.1 / STATES, emit / emit.sum(0))


def by_time(classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All sequences' first items, then their second ones and so on, and where each place starts.

    Sequences are sorted by falling length, so those still running lead each place.
    """
    lengths = np.diff(first)
    running = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    bounds = np.concatenate([[0], np.cumsum(running)])
    time = np.repeat(np.arange(len(running)), running)
    return classes[first[np.arange(bounds[-1]) - bounds[time]] + time], bounds


def forward(model: Model, classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For items by time: the states given all so far, their scales, and the chances to emit each item.

    A sequence's likelihood is the product of its scales.
    """
    emitted = model.emit[classes]
    states, scales = np.empty_like(emitted), np.empty(len(emitted), emitted.dtype)
    now = None
    for a, b in zip(bounds[:-1], bounds[1:]):
        now = emitted[a:b] * (model.start if now is None else now[: b - a] @ model.move)
        scale = scales[a:b] = now.sum(1)
        now = np.divide(now, scale[:, None], out=states[a:b])
    return states, scales, emitted


def likelihoods(model: Model, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural log likelihood of each sequence, longest first."""
    classes, bounds = by_time(classes, first)
    result, now = np.zeros(len(first) - 1), None
    for a, b in zip(bounds[:-1], bounds[1:]):  # keeps one place's states only
        now = model.emit[classes[a:b]] * (model.start if now is None else now[: b - a] @ model.move)
        scale = now.sum(1)
        now /= scale[:, None]
        result[: b - a] += np.log(scale)
    return result


def expected_counts(model: Model, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Baum-Welch: expected starts, moves and emissions, in one flat array."""
    classes, bounds = by_time(classes, first)
    states, scales, emitted = forward(model, classes, bounds)
    emitted /= scales[:, None]
    moves, after, back_moves = np.zeros((STATES, STATES)), None, model.move.T.copy()
    for a, b in zip(bounds[-2::-1], bounds[:0:-1]):
        here = emitted[a:b]
        if after is not None:
            m = len(after)
            moves += states[a : a + m].T @ after
            back = after @ back_moves
            here[:m] *= back
            states[a : a + m] *= back
        after = here
    emissions = np.stack([np.bincount(classes, states[:, k], minlength=len(model.emit)) for k in range(STATES)], 1)
    return np.concatenate([states[: bounds[1]].sum(0), (moves * model.move).ravel(), emissions.ravel()])


def _sequences(batch: pa.RecordBatch, most: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes, offsets and texts of a batch's sequences, longest first, cut into runs of ``most``."""
    values = batch.column("classes").to_pylist()
    lengths = np.array([len(x) // 2 for x in values], np.int64)
    classes, begins, texts = np.frombuffer(b"".join(values), "<u2").astype(np.int64), np.cumsum(lengths) - lengths, np.arange(len(lengths))
    if most:
        runs = -(-lengths // most)
        texts = np.repeat(texts, runs)
        number = np.arange(len(texts)) - np.repeat(np.cumsum(runs) - runs, runs)
        begins, lengths = begins[texts] + number * most, np.minimum(lengths[texts] - number * most, most)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[order], lengths[order]
    first = np.concatenate([[0], np.cumsum(lengths)])
    return classes[np.arange(first[-1]) + np.repeat(begins - first[:-1], lengths)], first, texts[order]


def _step(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    model = Model(*(x.astype(np.float32) for x in (model.start, model.move, model.emit)))  # enough for counts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                classes, first, _ = _sequences(batch.slice(at, 2000), RUN_TOKENS)
                total = total + expected_counts(model, classes, first)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    return run


def train(texts: DataFrame, shares: np.ndarray, steps: int = STEPS) -> Model:
    """Fit the model to the ``classes`` of all rows of ``texts``."""
    model = first_model(shares)
    for _ in range(steps):
        counts = np.zeros(STATES + STATES**2 + STATES * len(shares))
        for row in texts.select("classes").mapInArrow(_step(model), "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect():
            counts[row["cell"]] = row["value"]
        start, moves, emitted = np.split(counts, [STATES, STATES + STATES**2])
        start, moves = start + 1, moves.reshape(STATES, STATES) + 1
        emitted = emitted.reshape(-1, STATES) + 10 * shares[:, None]  # no class is impossible in any state
        model = Model(start / start.sum(), moves / moves.sum(1, keepdims=True), emitted / emitted.sum(0))
    return model


def _score(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                classes, first, texts = _sequences(batch, None)
                logs = np.empty(batch.num_rows)
                logs[texts] = likelihoods(model, classes, first) / np.log(10)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in batch.schema.names if c != "classes"), pa.array(logs)], [*(c for c in batch.schema.names if c != "classes"), "states"])

    return run


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by a model of those that aren't ``held_out``.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    seen in training), train_tokens, base_score (the plain word model) and
    score, both log10 probabilities.  A null text is empty and has just its
    end.  Repeated rows are scored each.  Without training text all words are
    unknown, and the states say nothing.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "hmm", "texts")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string").alias("text"))
    partial = texts.where("NOT held_out").select("text").mapInArrow(_count, "token long, ending int, n long")
    partial.groupBy("token").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")).write.parquet(posixpath.join(folder, "counts"))
    counts = spark.read.parquet(posixpath.join(folder, "counts"))
    lexicon = learn_lexicon(counts)
    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_held long, logs double, class_logs double, classes binary, rare array<long>, times array<long>"
    texts.mapInArrow(_classify(lexicon), schema).write.parquet(posixpath.join(folder, "classes"))
    classed = spark.read.parquet(posixpath.join(folder, "classes"))
    model = train(classed.where("NOT held_out"), lexicon.shares)
    rare = classed.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", F.col("r.rare").alias("token"), F.col("r.times").alias("times"))
    log = F.log10(F.coalesce("n", F.lit(0)) + ADDED)
    found = rare.join(counts.select("token", "n"), "token", "left").groupBy("row").agg(F.sum(log * F.col("times")).alias("rare_logs"), F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("n_rare"))
    scored = classed.drop("rare", "times").mapInArrow(_score(model), "row long, doc_id long, held_out boolean, n_tokens long, n_held long, logs double, class_logs double, states double")
    words = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_held") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(lexicon.total).cast("long").alias("train_tokens"),
        (words - F.col("n_tokens") * float(np.log10(lexicon.total + ADDED * (lexicon.distinct + 1)))).alias("base_score"), (words - F.col("class_logs") + F.col("states")).alias("score"),
    )


def score_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the corpus by a model learned from nine tenths of it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), held_out)
