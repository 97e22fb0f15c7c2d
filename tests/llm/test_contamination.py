from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from batchkit.llm.contamination import document_contamination, drop_contaminated, find_passages
from tests.conftest import tables


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text: str | None, items: list[tuple[object, str | None]], window: int) -> tuple[int, set[int], set[str]]:
    doc, hit, ids = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(window, len(item))
        patterns = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i:i + size]) in patterns:
                hit.update(range(i, i + size))
                if item_id is not None:
                    ids.add(str(item_id))
    return len(doc), hit, ids


@pytest.mark.parametrize("max_item_chars", [10**6, 300])
def test_finds_what_comparing_every_place_finds(spark, max_item_chars):
    """Few distinct words, so that windows and blocks recur; also in several passes."""
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice(["A", "b", "çé", "7"]) for _ in range(n))
    items = [(i, say(rng.choice([0, 1, 2, 5, 9, 10, 11, 14]))) for i in range(2, 12)]
    items = [x for x in items if len(words(x[1])) not in (1, 2)] + [(1, say(12)), (1, say(11)), (None, say(10)), (20, None), (21, "b b b")]
    texts = [None, "", "b", "b b", *(say(rng.randrange(4, 60)).replace(" b", ",\nB") for _ in range(40)), say(3000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_ids string")
    found = find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), max_item_chars=max_item_chars)
    assert found.columns == ["doc_id", "text", "item_ids", "n_words", "passages", "item_ids_"]
    rows = found.collect()
    assert len(rows) == len(texts)
    for row in rows:
        n, hit, ids = brute_force(row.text, items, 10)
        inside = {i for s in row.passages for i in range(s.first_word, s.first_word + s.n_words)}
        assert (row.n_words, inside, set(row.item_ids_)) == (n, hit, ids)
        assert sum(s.n_words for s in row.passages) == len(hit)


def test_documents_table(spark):
    """The query's columns against comparing every place, on documents with and without passages."""
    base = tables("sf0.001")
    items = [tuple(r) for r in spark.read.parquet(f"{base}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    got = document_contamination(spark, base).collect()
    assert len(got) == len(texts)
    for row in got:
        n, hit, ids = brute_force(texts[row.doc_id], items, 10)
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert tuple(row) == (row.doc_id, n, len(hit), len(ids), digest, bool(hit))


def test_dropping_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, None), (3, "four")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Two, three"), (2, "")], "item_id long, text string")
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [2, 3]
    assert drop_contaminated(docs, items.limit(0)).count() == 3
    assert find_passages(docs.where(F.lit(False)), items).collect() == []
