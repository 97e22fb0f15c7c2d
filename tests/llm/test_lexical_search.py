from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from batchkit.llm import lexical_search
from batchkit.llm.lexical_search import benchmark_matches, ranked_documents
from tests.conftest import tables


def terms_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force(docs: list[tuple], items: list[tuple], count: int = 10) -> list[tuple]:
    """Scores every document for every item by the plain formula."""
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n_docs = sum(bool(c) for _, c in counted)
    n_terms = sum(c.total() for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    asked = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(terms_of(text))
    out = []
    for item_id, terms in asked.items():
        scored = []
        for doc_id, c in counted:
            score = 0
            for term in terms & c.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                m = 10 + 90 * c.total() * n_docs // n_terms
                score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * m))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in
                enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:count], 1)]
    return sorted(out, key=str)


def made_up_tables() -> tuple[list[tuple], list[tuple]]:
    """Texts of skewed random words with copies and odd rows, invented for the test."""
    rng = random.Random(8)
    word = lambda: f"W{int(rng.paretovariate(0.6)) % 3000}" if rng.random() < 0.5 else f"w{int(rng.paretovariate(0.9)) % 3000}"
    docs = [(i, " ".join(word() for _ in range(rng.choice([3, 40, 200])))) for i in range(600)]
    docs += [(1000 + i, rng.choice(docs)[1]) for i in range(60)]
    docs += [(None, "w1 w2 w3"), (2000, None), (2001, ""), (2002, "-- !!"), (3, "w5 w7"), (3, "w5 w7"), (2003, "w1 " * 50000 + "w99")]
    items = [(f"i{i}", " ".join(word() for _ in range(rng.choice([1, 8, 40])))) for i in range(200)]
    items += [("i3", "w77 w78"), ("none", None), ("empty", ""), ("unknown", "zzz"), (None, "w5 w7"), ("two", "w5-W7 w5")]
    rng.shuffle(docs)
    return docs, items


@pytest.mark.parametrize("most_sent", [1 << 18, 10])
def test_results_equal_scoring_every_document(spark, monkeypatch, most_sent):
    monkeypatch.setattr(lexical_search, "MOST_SENT_TERMS", most_sent)
    monkeypatch.setattr(lexical_search, "_BLOCK_BYTES", 20000)
    docs, items = made_up_tables()
    got = ranked_documents(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, block int").repartition(4),
                           spark.createDataFrame(items, "item_id string, text string"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(docs, items)


def test_the_benchmark_items(spark):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{tables('sf0.001')}/{name}.parquet").select(*columns).collect()]
    got = sorted((tuple(r) for r in benchmark_matches(spark, tables("sf0.001")).collect()), key=str)
    assert got == brute_force(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"))


def test_empty_tables(spark):
    no_docs = spark.createDataFrame([], "doc_id long, text string")
    no_items = spark.createDataFrame([], "item_id string, text string")
    one_doc, one_item = spark.createDataFrame([(1, "a b")], no_docs.schema), spark.createDataFrame([("x", "a")], no_items.schema)
    assert ranked_documents(no_docs, one_item).collect() == []
    assert ranked_documents(one_doc, no_items).collect() == []
    assert [r.doc_id for r in ranked_documents(one_doc, one_item).collect()] == [1]
