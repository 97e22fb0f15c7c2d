"""Log-probabilities of texts under a log-bilinear model trained by noise contrast.

Tokens that are frequent in the corpus have vectors of their own; all others
are one more token, the rest. A corpus of N tokens gives a vector to those that
occur at least sqrt(N) / 4 times. So the vocabulary grows with the corpus, and
never has more than 4 sqrt(N) tokens.

The model predicts the next token from the last two with vectors before it:
their vectors, each through its matrix, add up to a predicted vector. Its
products with the vectors of token classes give the class, and those with the
vectors of the tokens in that class the token. Both steps are normalised, at a
cost that grows with the square root of the vocabulary.

Training tells real continuations from noise drawn by frequency. It reads
counts of (context, next token), a table of the whole corpus. In each round all
tasks start from the same vectors and improve them on their part of the table,
and the mean of their results starts the next round.

A token of the rest gets the rest's probability times its own share of it, from
smoothed counts in which all unseen tokens have one place. So the probabilities
of all tokens after any context add up to one.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchkit.llm.tables import fold, written
from batchkit.llm.words import hash_words, mix, slices
from batchkit.tables import read_table

#: The token that ends every text.
_END = mix(np.array([0x656E64], np.uint64))[0]


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts in order, each text closed by the end token, and where each begins."""
    words = hash_words(texts)
    tokens = np.full(len(words.hashes) + len(texts), _END)
    tokens[np.arange(len(words.hashes)) + words.texts] = words.hashes
    return tokens, words.offsets + np.arange(len(texts) + 1)


def contexts(numbers: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """For every token, the last two numbers other than 0 before it in its text; ``end`` where there are none."""
    frequent = np.concatenate([[end, end], numbers[numbers > 0]])
    before = np.cumsum(numbers > 0) - (numbers > 0)
    last, second = frequent[before + 1], frequent[before]
    return last, np.where(last == end, end, second)


def first_state(counts: np.ndarray, size: int = 16) -> dict[str, np.ndarray]:
    """Vectors to start with, for tokens that occur ``counts`` times each.

    Token ``i`` is the ``i % width``-th of class ``i // width``. The biases are
    the logarithms of the frequencies from which noise is drawn.
    """
    width = math.ceil(math.sqrt(len(counts)))
    classes = -(-len(counts) // width)
    frequency = np.zeros(classes * width)
    frequency[:len(counts)] = counts + 0.5
    frequency = frequency.reshape(classes, width)
    of_class = frequency.sum(axis=1, keepdims=True)
    within = np.log(np.maximum(frequency / of_class, 1e-300))
    rng = np.random.default_rng(5)
    draw = lambda *shape: rng.normal(0, 0.1, shape)
    state = {"words": draw(len(counts), size), "last": np.eye(size), "second": np.eye(size),
             "classes": draw(classes, size), "class_bias": np.log(of_class[:, 0] / of_class.sum()),
             "tokens": draw(classes, width, size), "token_bias": within}
    return {name: value.astype(np.float32) for name, value in state.items()}


def _contrast(scores: np.ndarray, frequency: np.ndarray, real: np.ndarray, weights: np.ndarray, noise: int) -> np.ndarray:
    """Slope of the noise-contrastive objective by ``scores``, where ``real`` came and ``noise`` others were drawn.

    The expected number of each draw is used, not a sample. ``frequency`` holds logarithms.
    """
    believed = 1 / (1 + np.exp(np.clip(frequency + np.float32(math.log(noise)) - scores, -30, 30)))
    slope = -believed * (noise * np.exp(frequency)) * weights[:, None]
    rows = np.arange(len(real))
    slope[rows, real] += weights * (1 - believed[rows, real])
    return slope


def improve(state: dict[str, np.ndarray], start: dict[str, np.ndarray], table: np.ndarray, *, rate: float,
            noise: int = 8, batch: int = 8192, steps: int = 256) -> None:
    """Train ``state`` in place on the rows ``(second, last, next, count)`` of ``table``.

    Rows are dealt to ``steps`` batches or more. One that would outweigh a
    batch counts in all of them, each time with its part.
    """
    steps = max(steps, -(-len(table) // batch))
    share = table[:, 3] * (steps / table[:, 3].sum())
    common = np.flatnonzero(share >= 1)
    order = np.random.default_rng(len(table)).permutation(np.flatnonzero(share < 1))
    width = state["tokens"].shape[1]
    squares = {name: np.zeros_like(value) for name, value in state.items()}

    def adjust(name: str, at, slope: np.ndarray) -> None:
        squares[name][at] += slope * slope
        state[name][at] += rate * slope / (np.sqrt(squares[name][at]) + 1e-10)

    for part in np.array_split(order, steps):
        rows = np.concatenate([common, part])
        rows = rows[np.argsort(table[rows, 2], kind="stable")]
        second, last, following = table[rows, 0], table[rows, 1], table[rows, 2]
        weights = np.where(share[rows] >= 1, share[rows] / steps, share[rows]).astype(np.float32)
        of_last, of_second = state["words"][last], state["words"][second]
        vectors = of_last @ state["last"] + of_second @ state["second"]
        slope = _contrast(vectors @ state["classes"].T + state["class_bias"], start["class_bias"], following // width, weights, noise)
        of_vectors = slope @ state["classes"]
        adjust("classes", ..., slope.T @ vectors)
        adjust("class_bias", ..., slope.sum(axis=0))
        for c, own in _by_class(following // width):
            slope = _contrast(vectors[own] @ state["tokens"][c].T + state["token_bias"][c], start["token_bias"][c],
                              following[own] % width, weights[own], noise)
            of_vectors[own] += slope @ state["tokens"][c]
            adjust("tokens", c, slope.T @ vectors[own])
            adjust("token_bias", c, slope.sum(axis=0))
        words = np.concatenate([last, second])
        of_words = np.concatenate([of_vectors @ state["last"].T, of_vectors @ state["second"].T])
        adjust("last", ..., of_last.T @ of_vectors)
        adjust("second", ..., of_second.T @ of_vectors)
        by_word = np.argsort(words, kind="stable")
        words, begins = np.unique(words[by_word], return_index=True)
        adjust("words", words, np.add.reduceat(of_words[by_word], begins, axis=0))


def _by_class(classes: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each of the sorted ``classes`` with its rows."""
    begins = np.flatnonzero(np.diff(classes, prepend=-1))
    for begin, stop in zip(begins, np.append(begins[1:], len(classes))):
        yield int(classes[begin]), slice(begin, stop)


def log_probabilities(state: dict[str, np.ndarray], second: np.ndarray, last: np.ndarray, following: np.ndarray,
                      block: int = 2048) -> np.ndarray:
    """Natural logarithm of the probability that ``following`` comes after ``second`` and ``last``."""
    width = state["tokens"].shape[1]
    of_last, of_second = state["words"] @ state["last"], state["words"] @ state["second"]
    order = np.argsort(following // width, kind="stable")
    out = np.zeros(len(order))

    def chosen(scores: np.ndarray, which: np.ndarray) -> np.ndarray:
        # One column for each token: numpy adds up whole rows faster.
        scores -= scores.max(axis=0)
        own = scores[which, np.arange(len(which))]
        return own - np.log(np.exp(scores, out=scores).sum(axis=0))

    for at in range(0, len(order), block):
        rows = order[at:at + block]
        vectors = of_last[last[rows]] + of_second[second[rows]]
        classes, within = following[rows] // width, following[rows] % width
        found = chosen(state["classes"] @ vectors.T + state["class_bias"][:, None], classes)
        for c, own in _by_class(classes):
            found[own] += chosen(state["tokens"][c] @ vectors[own].T + state["token_bias"][c][:, None], within[own])
        out[rows] = found
    return out


def train(table: DataFrame, counts: np.ndarray, *, rounds: int = 2, rate: float = 0.15, rows: int = 1 << 20,
          piece: int = 1024) -> dict[str, np.ndarray]:
    """Fit the model to ``table(second, last, next, n)``, for tokens that occur ``counts`` times each.

    A task trains on ``rows`` rows at a time and returns its vectors in pieces
    of ``piece`` numbers, so that the mean of each piece is a small group.
    """
    start = state = first_state(counts)
    for number in range(rounds):
        sent = table.sparkSession.sparkContext.broadcast((start, state))

        def run(batches: Iterator[pa.RecordBatch], speed=rate / (number + 1), sent=sent) -> Iterator[pa.RecordBatch]:
            start, before = sent.value
            state = {name: value.copy() for name, value in before.items()}
            held, size, total = [], 0, 0
            for batch in itertools.chain(batches, [None]):
                if batch is not None and batch.num_rows:
                    held.append(np.stack([c.to_numpy() for c in batch.columns], axis=1))
                    size += batch.num_rows
                if held and (batch is None or size >= rows):
                    part = np.concatenate(held)
                    total += int(part[:, 3].sum())
                    improve(state, start, part, rate=speed)
                    held, size = [], 0
            if total:
                flat = np.concatenate([value.ravel() for value in state.values()])
                pieces = [flat[i:i + piece].tobytes() for i in range(0, len(flat), piece)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int64()), pa.array([float(total)] * len(pieces)),
                                                  pa.array(pieces, pa.binary())], ["piece", "weight", "values"])

        def mean(group: pa.Table) -> pa.Table:
            values = np.stack([np.frombuffer(v, np.float32) for v in group.column("values").to_pylist()])
            average = np.average(values, axis=0, weights=group.column("weight").to_numpy()).astype(np.float32)
            return pa.table({"piece": group.column("piece")[:1], "values": pa.array([average.tobytes()], pa.binary())})

        trained = table.select(*(F.col(c).cast("long") for c in ("second", "last", "next", "n"))).mapInArrow(
            run, "piece long, weight double, values binary")
        found = trained.groupBy("piece").applyInArrow(mean, "piece long, values binary").toArrow().sort_by("piece")
        if not found.num_rows:
            break
        flat = np.frombuffer(b"".join(found.column("values").to_pylist()), np.float32)
        ends = np.cumsum([value.size for value in state.values()])
        state = {name: part.reshape(value.shape) for (name, value), part in zip(state.items(), np.split(flat, ends[:-1]))}
    return state


@dataclass(frozen=True)
class Vocabulary:
    """Frequent tokens of the corpus by hash, with their counts, and totals of all tokens.

    ``numbers`` count the tokens with vectors from 1, the most frequent first; others have 0.
    """

    hashes: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    tokens: int
    distinct: int

    @property
    def end(self) -> int:
        return int(self.numbers[np.searchsorted(self.hashes, _END)])

    @property
    def model_counts(self) -> np.ndarray:
        """How often each token of the model occurs, the rest first."""
        own = self.numbers > 0
        counts = np.zeros(int(self.numbers.max()) + 1, np.int64)
        counts[self.numbers[own]] = self.counts[own]
        counts[0] = self.tokens - counts.sum()
        return counts

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each token is known here, and its place."""
        places = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        return self.hashes[places] == tokens, places


def count_tokens(docs: DataFrame) -> DataFrame:
    """``(token, n)`` for every distinct token hash of ``docs(text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens, n = np.unique(text_tokens(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(n)], ["token", "n"])

    return docs.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def frequent_tokens(counts: DataFrame, spread: float, most: int) -> Vocabulary:
    """The tokens with vectors, and others that occur at least so often that there are at most ``most`` of them.

    Tokens that occur ``sqrt(N) / spread`` times among all N have vectors; the end token always has one.
    """
    rows = counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count("*").alias("distinct"), F.sum("n").alias("n")).collect()
    least, room, total = 63, most, sum(r.n for r in rows)
    for row in sorted(rows, key=lambda r: -r.power):
        room -= row.distinct
        if room < 0:
            break
        least = row.power
    own = math.sqrt(total) / spread
    end = int(np.int64(_END.view(np.int64)))
    table = counts.where((F.floor(F.log2("n")) >= least) | (F.col("n") >= own) | (F.col("token") == end)).toArrow()
    hashes, n = table.column("token").to_numpy().view(np.uint64), table.column("n").to_numpy()
    if not len(hashes):
        hashes, n = np.array([_END]), np.zeros(1, np.int64)
    order = np.argsort(hashes)
    hashes, n = hashes[order], n[order]
    ranked = np.lexsort((hashes, -n))
    ranked = ranked[(n[ranked] >= own) | (hashes[ranked] == _END)]
    numbers = np.zeros(len(hashes), np.int64)
    numbers[ranked] = np.arange(1, len(ranked) + 1)
    return Vocabulary(hashes, n, numbers, total, sum(r.distinct for r in rows))


def context_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(second, last, next, n)``: how often each token of the model follows each context in ``docs(text)``."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, places = sent.value.find(text_tokens(batch.column("text"))[0])
            numbers = np.where(found, sent.value.numbers[places], 0)
            last, second = contexts(numbers, sent.value.end)
            # Equal ones stand together; if the product overflows, some may be split, and are added up later.
            size = np.int64(len(sent.value.model_counts))
            order = np.argsort((second * size + last) * size + numbers)
            columns = [x[order] for x in (second, last, numbers)]
            begins = np.flatnonzero(np.any([np.diff(x, prepend=-1) != 0 for x in columns], axis=0))
            yield pa.RecordBatch.from_arrays([*(pa.array(x[begins], pa.int32()) for x in columns),
                                              pa.array(np.diff(np.append(begins, len(order))))], ["second", "last", "next", "n"])

    return (docs.select("text").mapInArrow(run, "second int, last int, next int, n long")
            .groupBy("second", "last", "next").agg(F.sum("n").alias("n")))


def score_texts(docs: DataFrame, training: DataFrame, *, spread: float = 4, frequent: int = 500_000) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` by a model of the texts of ``training``.

    Tokens are words between blanks, ASCII letters in lower case, and one end
    for each text; a null or empty text is its end alone. Returns ``(doc_id,
    n_tokens, n_known, train_tokens, base_score, score)``: tokens, tokens that
    occur in ``training``, tokens there, and the log10 probability of the text
    by smoothed token frequencies and by the model.

    Tokens that occur ``sqrt(train_tokens) / spread`` times have vectors.
    Counts of these and of the ``frequent`` most frequent tokens at most are
    sent to the tasks; those of all others are joined.
    """
    counts = written(count_tokens(training), "token-counts")
    vocabulary = frequent_tokens(counts, spread, frequent)
    model = train(written(context_counts(training, vocabulary), "context-counts"), vocabulary.model_counts)
    own = vocabulary.numbers > 0
    base_size = vocabulary.tokens + vocabulary.distinct + 1
    rest_size = base_size - int(vocabulary.counts[own].sum()) - int((vocabulary.counts[own] > 0).sum())
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, state = sent.value
        logs = np.log10(vocabulary.counts + 1)
        for batch in slices(batches):
            tokens, offsets = text_tokens(batch.column("text"))
            found, places = vocabulary.find(tokens)
            numbers = np.where(found, vocabulary.numbers[places], 0)
            last, second = contexts(numbers, vocabulary.end)
            log_count = np.where(found, logs[places], 0.0)
            total = lambda values: np.add.reduceat(values.astype(np.float64), offsets[:-1])
            rest = numbers == 0
            model = total(log_probabilities(state, second, last, numbers)) / np.log(10) + total(log_count * rest) - total(rest) * np.log10(rest_size)
            others = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(~found)])[offsets], pa.int32()),
                                              pa.array(tokens[~found].view(np.int64)))
            known = total(found & (vocabulary.counts[places] > 0)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(known),
                 pa.array(total(log_count)), pa.array(model), others],
                ["doc_id", "n_tokens", "n_known", "log_counts", "model", "others"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, n_known long, log_counts double, model double, others array<long>")
    scored = written(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    # A token that never occurs in training adds log10(1), so it needs no partner here.
    rare = (scored.select("row", F.explode("others").alias("token")).join(counts, "token")
            .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    more = lambda name: F.coalesce(name, F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + more("more_known")).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + more("more_logs") - F.col("n_tokens") * F.lit(float(np.log10(base_size)))).alias("base_score"),
        (F.col("model") + more("more_logs")).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each of ``documents``, learned from six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 7) == 2
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
