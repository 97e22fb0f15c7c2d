"""Quality of documents by a sparse ensemble of rules over text statistics.

Shallow trees are grown on the statistics of labelled documents. Every path
from a root to a node is a rule, such as "few distinct words and many marks".
A logistic model with a lasso penalty then gives most rules no weight, and the
remaining ones become a Spark column expression that scores any document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from batchkit.llm.tables import fold, fresh_name, written
from batchkit.llm.words import hash_words, slices, text_bytes
from batchkit.tables import read_table

STATISTICS = {
    "log_words": "logarithm of the number of words and one",
    "word_bytes": "mean bytes of a word",
    "capitals": "share of ASCII letters that are capitals",
    "marks": "share of bytes that are ASCII marks",
    "rare_marks": "share of bytes that are ASCII marks other than . , ; : ' \" ? - ( )",
    "digits": "share of bytes that are digits",
    "line_words": "words for each line",
    "distinct": "distinct words for each word",
    "repeats": "share of words equal to the one before",
    "top": "share of the most frequent word",
    "short": "share of words of up to three bytes",
}

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _CAPITAL | ((_BYTES >= 97) & (_BYTES <= 122))
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT
_RARE_MARK = _MARK & ~np.isin(_BYTES, np.frombuffer(b".,;:'\"?-()", np.uint8))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of :data:`STATISTICS` for each text; an empty one has zeros."""
    data, offsets = text_bytes(texts)
    words = hash_words(texts)
    rows, n = len(texts), np.maximum(words.counts, 1)
    sizes = np.maximum(np.diff(offsets), 1)

    def count(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets])

    of = words.texts
    order = np.lexsort((words.hashes, of))
    new = np.ones(len(of), bool)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (of[order][1:] != of[order][:-1])
    begins = np.flatnonzero(new)
    top = np.zeros(rows)
    np.maximum.at(top, of[order][begins], np.diff(np.concatenate([begins, [len(of)]])))
    same = np.zeros(len(of), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1])
    blank = count((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
    solid = np.concatenate([[0], np.cumsum(~((data == 32) | ((data >= 9) & (data <= 13))))])
    bounds = np.append(words.starts, len(data))
    lengths = np.diff(solid[bounds])
    total = lambda values: np.bincount(of, values, rows)
    return np.stack([
        np.log1p(words.counts), (np.diff(offsets) - blank) / n, count(_CAPITAL) / np.maximum(count(_LETTER), 1),
        count(_MARK) / sizes, count(_RARE_MARK) / sizes, count(_DIGIT) / sizes, words.counts / (1 + count(_BYTES == 10)),
        total(new[np.argsort(order)]) / n, total(same) / n, top / n, total(lengths <= 3) / n], axis=1)


def with_statistics(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a struct of text statistics, and the name of that column."""
    columns, name = docs.columns, fresh_name(docs, "statistics")
    kind = StructType.fromDDL(", ".join(f"{s} double" for s in STATISTICS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = text_statistics(batch.column(columns.index("text")))
            struct = pa.StructArray.from_arrays([pa.array(v) for v in values.T], list(STATISTICS))
            yield pa.RecordBatch.from_arrays([*batch.columns, struct], [*columns, name])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(name, kind)])), name


@dataclass(frozen=True)
class RuleModel:
    """Rules as lists of (statistic, is above, bound), each with its weight."""

    constant: float
    rules: list[tuple[float, list[tuple[str, bool, float]]]]

    def score(self, statistics: str) -> Column:
        """Probability of good quality from the struct column of that name."""
        terms = [F.when(_holds(conditions, statistics), F.lit(weight)).otherwise(F.lit(0.0)) for weight, conditions in self.rules]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(self.constant))))


def _holds(conditions: list[tuple[str, bool, float]], statistics: str | None = None) -> Column:
    value = lambda name: F.col(f"{statistics}.{name}" if statistics else name)
    return reduce(lambda a, b: a & b, [value(n) > bound if above else value(n) <= bound for n, above, bound in conditions])


def tree_rules(description: str, names: list[str]) -> list[tuple[tuple[str, bool, float], ...]]:
    """The conditions on the way to every node of the trees that Spark describes."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth, number, sign, bound = found.groups()
            while path and path[-1][0] >= len(depth):
                path.pop()
            path.append((len(depth), (names[int(number)], sign == ">", float(bound))))
            rules.add(tuple(sorted({condition for _, condition in path})))
        elif line.lstrip().startswith("Tree"):
            path = []
    return sorted(rules)


def learn_quality(examples: DataFrame, *, trees: int = 16, depth: int = 3, penalty: float = 0.001) -> RuleModel:
    """Learn from all rows of ``examples``, which hold the statistics and ``label`` (0 or 1).

    With labels of one kind only, the model has no rules and gives their share
    as a constant; without any, it gives one half.
    """
    names = list(STATISTICS)
    counts = {int(r.label): r["count"] for r in examples.groupBy("label").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    constant = float(np.log((good + 0.5) / (bad + 0.5)))
    if not good or not bad:
        return RuleModel(constant, [])
    inputs = VectorAssembler(inputCols=names, outputCol="features").transform(examples)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=3, featureSubsetStrategy="sqrt").fit(inputs)
    rules = tree_rules(forest.toDebugString, names)
    if not rules:
        return RuleModel(constant, [])
    held = examples.select("label", F.array(*[_holds(list(rule)).cast("double") for rule in rules]).alias("held"))
    columns = held.select("label", *[F.col("held")[i].alias(f"r{i}") for i in range(len(rules))])
    rows = VectorAssembler(inputCols=columns.columns[1:], outputCol="features").transform(columns).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=40, standardization=False).fit(rows)
    return RuleModel(float(lasso.intercept), [(float(w), list(rule)) for w, rule in zip(lasso.coefficients, rules) if abs(w) > 1e-6])


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> RuleModel:
    """Learn from all ``docs`` with a ``quality`` of 0 or 1 in ``labels(doc_id, quality)``."""
    named = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    labelled = docs.select("doc_id", "text").join(named.select("doc_id").distinct(), "doc_id", "left_semi")
    measured, name = with_statistics(labelled)
    return learn_quality(written(measured.select("doc_id", f"{name}.*").join(named, "doc_id").drop("doc_id"), "examples"))


def document_quality(spark: SparkSession, tables_dir: str, *, threshold: float = 0.3) -> DataFrame:
    """Quality score of each of ``documents``, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    measured, name = with_statistics(docs)
    measured = written(measured.select("doc_id", name), "statistics")
    labels = read_table(spark, tables_dir, "labels").where("quality in (0, 1)").where(fold(F.col("doc_id"), 5) != 0)
    examples = measured.join(labels.select("doc_id", F.col("quality").cast("double").alias("label")), "doc_id").select("label", f"{name}.*")
    score = learn_quality(written(examples, "examples")).score(name)
    return measured.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, *, threshold: float = 0.3) -> DataFrame:
    """The documents whose quality score reaches the threshold, learned from ``labels``."""
    model = fit_on_labels(docs, labels)
    measured, name = with_statistics(docs)
    return measured.where(model.score(name) >= threshold).select(*docs.columns)
