from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchkit.llm.exact_search import embedding_neighbours, nearest_vectors
from batchkit.llm.language import codewords, document_languages, identify_languages, learn_languages
from batchkit.llm.source_mix import document_mix, in_mixed_order, mix_sources, one_period, plan_phases
from tests.conftest import tables


def test_without_weights_every_source_lasts_to_the_end(spark):
    rows = [(i, f"text {i}", "large" if i % 4 else f"small {i % 3}") for i in range(6000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_docs=10).collect()
    late = [r.source for r in mixed if r.place >= 480]  # of 600 blocks
    assert set(late) == {"large", "small 0", "small 1", "small 2"}
    assert abs(late.count("large") / len(late) - 0.75) < 0.08


def best_by_all_products(rows, k=5):
    """``rows``: (vec_id, vector) of all that take part; the same rows as the search returns."""
    whole = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows]
    out = []
    for n, (query, q) in enumerate(whole):
        if query % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for m, (i, v) in enumerate(whole) if m != n and len(v) == len(q))
            out += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_neighbours_of_the_embeddings_table(spark):
    base = tables("sf0.001")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()]
    assert sorted(map(tuple, embedding_neighbours(spark, base).collect())) == best_by_all_products(rows)


@pytest.mark.parametrize("blocks", [(1024, 16384), (2, 7)])
def test_neighbours_with_ties_repeats_and_odd_vectors(spark, blocks):
    rng = random.Random(3)
    vector = lambda d: [float(np.float32(rng.choice([-0.5, 0.25, 1.0, 3.0]))) for _ in range(d)]
    good = [(i % 60, vector(20)) for i in range(90)] + [(100, [1e5] * 20), (150, [0.5, 0.5]), (7, [1.0, 1.0]), (200, [0.1] * 3)]
    bad = [(50, None), (50, [1.0] * 19 + [None]), (0, [float("nan")] * 20), (2, [float("inf")] * 20), (None, vector(20))]
    df = spark.createDataFrame([(i, v, "x") for i, v in good + bad], "vec_id long, embedding array<float>, score string")
    got = nearest_vectors(df, F.col("vec_id") % 50 == 0, query_block=blocks[0], candidate_block=blocks[1])
    assert sorted(map(tuple, got.collect())) == best_by_all_products(good)
    assert nearest_vectors(df.limit(0), F.col("vec_id") % 50 == 0).collect() == []


@pytest.mark.parametrize("weights", [[1], [1, 1], [5, 3, 2], [7, 1, 1, 1], [100, 33, 1], [3, 3, 3, 2]])
def test_every_prefix_is_less_than_one_block_off(weights):
    order, total = one_period(weights), sum(weights)
    for source, weight in enumerate(weights):
        for place in range(total + 1):
            assert abs(order[:place].count(source) - place * weight / total) < 1


def test_phases_use_every_block_once():
    blocks, shares = [17, 0, 250, 3], [0.5, 1.0, 0.3, 0.2]
    places = []
    for row in plan_phases(blocks, shares, 100):
        for block in range(row["phase_from"], row["phase_to"]):
            since = block - row["phase_from"]
            places.append(row["base"] + since // row["weight"] * row["period"] + row["places"][since % row["weight"]])
    assert sorted(places) == list(range(sum(blocks)))


def test_mixing_keeps_all_rows_in_proportion(spark):
    rows = [(i, f"text {i}", "ab"[i % 4 == 0] if i % 10 else None, i) for i in range(4000)] + [(None, None, "a", 1), (8, "text 8", "b", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, place long")
    mixed = mix_sources(docs, {"a": 3, "b": 1, None: 1}, block_docs=10)
    assert mixed.columns == ["doc_id", "text", "source", "place", "block", "place_"]
    got = mixed.collect()
    assert sorted((r.doc_id or -1) for r in got) == sorted((r[0] or -1) for r in rows)
    taken = [s for _, s in sorted({(r.place_, r.source) for r in got if r.place_ < 200})]  # before a source runs out
    assert abs(taken.count("a") / len(taken) - 0.6) < 0.05
    kept = in_mixed_order(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows)
    assert mix_sources(docs.limit(0)).collect() == []
    assert document_mix(spark, tables("sf0.001")).count() == spark.read.parquet(tables("sf0.001") + "/documents.parquet").count()


def test_codewords_differ_in_many_bits():
    for classes in (2, 3, 5, 6, 40):
        codes = codewords(classes)
        distance = (codes.shape[1] - codes @ codes.T) / 2
        assert distance[~np.eye(classes, dtype=bool)].min() >= min(2 ** (classes - 2), 0.3 * codes.shape[1])


def test_languages_of_held_out_documents(spark):
    base = tables("sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{base}/documents.parquet").where("length(text) > 100").collect()}
    got = [r for r in document_languages(spark, base).collect() if r.held_out and truth.get(r.doc_id)]
    assert len(got) > 200
    assert sum(r.lang_pred == truth[r.doc_id] for r in got) / len(got) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_languages_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "the cat", "en"), (2, "der Hund", "de"), (3, None, "de"), (4, "12 !?", None), (5, "", "en"), (None, "é", None)],
                                 "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(docs, learn_languages(docs)).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["en", "de", "und", "und", "und"]
    assert got[None].lang_pred in ("en", "de")
    assert learn_languages(docs.where("lang is null")) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}
    only = identify_languages(docs, learn_languages(docs.where("lang = 'en'"))).collect()
    assert {r.lang_pred for r in only} == {"en", "und"}
