"""Text drawn from a weighted word distribution."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from batchkit.operators.weighted_text import weighted_text
from batchkit.plans import text as tp
from tests.conftest import tables


def assert_as_frequent(texts: list[str], weights: dict[str, int]) -> None:
    """Every word occurs about as often as its weight says, and no other does."""
    counts = Counter(word for text in texts for word in text.split(" ") if text)
    assert counts.keys() <= weights.keys()
    for word, weight in weights.items():
        assert abs(counts[word] - weight) <= 6 * math.sqrt(weight) + 6, word


@pytest.mark.parametrize("frequent,per_bucket", [(1 << 16, 1 << 20), (40, 300), (1, 5000)])
def test_words_are_as_frequent_as_their_weights(spark, frequent, per_bucket):
    """With few frequent words, most draws are looked up in buckets of rare ones."""
    weights = {f"w{i}": 20000 // i for i in range(1, 900)}
    total = sum(weights.values())
    lengths = {i: length for i, length in enumerate([0, 1, total // 2, total - total // 2 - 1 - 50 * 40, *[40] * 50, 0])}
    lines = spark.createDataFrame([(i, n, "extra") for i, n in lengths.items()], "line_id long, words int, text string")
    table = spark.createDataFrame([*weights.items(), ("never", 0)], "word string, weight long")
    options = dict(frequent=frequent, draws_per_bucket=per_bucket)
    got = {r.line_id: (r.words, r.text) for r in weighted_text(lines, table, seed=3, **options).collect()}
    assert {i: words for i, (words, _) in got.items()} == lengths
    assert all(len(text.split()) == words for words, text in got.values())
    assert_as_frequent([text for _, text in got.values()], weights)
    again = weighted_text(lines.repartition(7), table.repartition(5).orderBy(F.desc("word")), seed=3, **options)
    assert {r.line_id: (r.words, r.text) for r in again.collect()} == got
    other = weighted_text(lines, table, seed=4, **options)
    assert {r.line_id: (r.words, r.text) for r in other.collect()} != got


def test_nothing_to_draw_from(spark):
    lines = spark.createDataFrame([(1, 3)], "line_id long, words int")
    nothing = spark.createDataFrame([], "word string, weight long")
    assert [tuple(r) for r in weighted_text(lines, nothing, seed=1).collect()] == [(1, 0, "")]
    assert weighted_text(lines.limit(0), spark.createDataFrame([("a", 1)], nothing.schema), seed=1).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_the_text_inputs(spark, scale):
    words = {r.line_id: r.n for r in tp.tokenize(spark, tables(scale)).groupBy("line_id").agg(F.count("*").alias("n")).collect()}
    weights = {r.word: r["count"] for r in tp.word_count_all_inputs(spark, tables(scale)).collect()}
    got = tp.gen_weighted_text(spark, tables(scale)).collect()
    assert len(got) == spark.read.parquet(f"{tables(scale)}/text_inputs.parquet").count()
    assert all(r.words == words.get(r.line_id, 0) for r in got)
    assert_as_frequent([r.text for r in got], weights)
