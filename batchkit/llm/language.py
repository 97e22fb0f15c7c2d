"""Language of a text by error-correcting output codes.

Every language has a codeword of +1 and -1. For each bit of the code a binary
classifier over byte trigrams learns which side a text is on. A new text gets
the language whose codeword agrees best with all classifiers, each counted by
its logistic loss, so one weak or wrong bit is outvoted by the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchkit.llm.tables import fold
from batchkit.llm.words import runs_of, slices, text_bytes
from batchkit.tables import read_table

UNDETERMINED = "und"
_BUCKETS = 2048


def trigram_profiles(texts: pa.Array) -> np.ndarray:
    """A row of unit length for each text: roots of its hashed byte trigram counts.

    ASCII letters count in lower case, digits and marks as blanks.
    """
    data, offsets = text_bytes(texts)
    folded = _FOLDED[data]
    starts = runs_of(offsets, 3)
    rows = np.repeat(np.arange(len(texts)), np.maximum(np.diff(offsets) - 2, 0))
    grams = folded[starts] | folded[starts + 1] << np.uint32(8) | folded[starts + 2] << np.uint32(16)
    buckets = (grams * np.uint32(2654435761)) >> np.uint32(21)
    counts = np.bincount(rows * _BUCKETS + buckets, minlength=len(texts) * _BUCKETS).reshape(-1, _BUCKETS)
    roots = np.sqrt(counts, dtype=np.float32)
    return roots / np.maximum(np.sqrt(counts.sum(axis=1, keepdims=True)), 1).astype(np.float32)


_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32
_FOLDED[:65] = _FOLDED[91:97] = _FOLDED[123:128] = 32


def codewords(classes: int) -> np.ndarray:
    """A row of +1 and -1 for each class: all distinct splits of few classes, else well separated draws."""
    if classes <= 5:
        splits = np.arange(max(1, 2 ** (classes - 1) - 1))
        rest = (splits[None, :] >> np.arange(classes - 1)[:, None]) & 1
        return np.vstack([np.ones(len(splits)), 2 * rest - 1]).astype(np.float32)
    rng = np.random.default_rng(11)
    bits = int(np.ceil(10 * np.log2(classes)))
    draws = [rng.choice(np.array([-1, 1], np.float32), (classes, bits)) for _ in range(100)]
    return max(draws, key=lambda code: -np.max(code @ code.T - 2 * bits * np.eye(classes)))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray  #: a column for each bit; the last row is the constant

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the best language, its probability, and the second best one's."""
        outputs = profiles @ self.weights[:-1] + self.weights[-1]
        loss = np.stack([np.logaddexp(0, -outputs * code).sum(axis=1) for code in self.codes], axis=1)
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        share /= share.sum(axis=1, keepdims=True)
        ranked = np.sort(share, axis=1)
        return share.argmax(axis=1), ranked[:, -1], ranked[:, -2] if share.shape[1] > 1 else np.zeros(len(share))


def fit(profiles: np.ndarray, languages: list[str], steps: int = 300) -> LanguageModel:
    """Fit the classifiers of all bits by accelerated gradient descent; languages count alike."""
    names, number, counts = np.unique(np.array(languages, object), return_inverse=True, return_counts=True)
    codes = codewords(len(names))
    target = codes[number]
    share = (1 / counts[number] / len(names)).astype(np.float32)[:, None]
    inputs = np.hstack([profiles, np.ones((len(profiles), 1), np.float32)])
    weights = ahead = np.zeros((inputs.shape[1], codes.shape[1]), np.float32)
    for step in range(steps):
        slope = inputs.T @ (-target * share / (1 + np.exp(np.clip(target * (inputs @ ahead), -30, 30)))) + 1e-5 * ahead
        last, weights = weights, ahead - 2 * slope
        ahead = weights + step / (step + 3) * (weights - last)
    return LanguageModel(list(names), codes, weights)


def learn_languages(docs: DataFrame, max_docs: int = 4000) -> LanguageModel | None:
    """Learn from ``docs(doc_id, text, lang)``; null if no row has both text and language.

    At most about ``max_docs`` documents are used, as many of each language
    where there are enough, chosen by a hash of their id.
    """
    usable = docs.where("text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000))
    chosen = F.lit(False)
    for lang, count in counts.items():
        chosen |= (F.col("lang") == lang) & (draw <= int(1_000_000 * max_docs / len(counts) / count))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1 << 21):
            profiles = trigram_profiles(batch.column("text")).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([p.tobytes() for p in profiles], pa.binary())],
                                             ["lang", "profile"])

    sample = usable.where(chosen).select("lang", "text").mapInArrow(run, "lang string, profile binary").limit(2 * max_docs).toArrow()
    if not sample.num_rows:
        return None
    sample = sample.sort_by([("lang", "ascending"), ("profile", "ascending")])
    profiles = np.frombuffer(b"".join(sample.column("profile").to_pylist()), np.float16).reshape(-1, _BUCKETS)
    return fit(profiles.astype(np.float32), sample.column("lang").to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel | None, *, margin: float = 0.2) -> DataFrame:
    """``(doc_id, lang_pred, score, ambiguous)`` for every row of ``docs(doc_id, text)``.

    ``score`` is the probability of the language; ``ambiguous`` marks texts
    whose second best language comes within ``margin`` of it. A text that is
    null or has no letter is ``und`` with score 0, as is every text without a
    model.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in slices(batches, max_bytes=1 << 21):
            known = np.array([model is not None and any(c.isalpha() for c in text or "") for text in batch.column("text").to_pylist()])
            names, score, second = np.full(batch.num_rows, UNDETERMINED, object), np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            if known.any():
                best, score, second = model.predict(trigram_profiles(batch.column("text")))
                names = np.where(known, np.array(model.languages, object)[best], UNDETERMINED)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0), pa.float64()),
                 pa.array(known & (score - second < margin))], ["doc_id", "lang_pred", "score", "ambiguous"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")


def _held_out(doc_id: Column) -> Column:
    return fold(doc_id, 3) == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each of ``documents``, learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~_held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select("doc_id", _held_out(F.col("doc_id")).alias("held_out"),
                                                  "lang_pred", "score", "ambiguous")
