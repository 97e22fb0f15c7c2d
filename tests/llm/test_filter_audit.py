from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from batchkit.llm.filter_audit import (document_failures, document_filter_audit, filter_orders, filter_states, survivors)
from tests.conftest import tables


def failures_of(rows: list[tuple]) -> list[tuple[str, set[str], int | None]]:
    """Part, failed filters and doc_id of every (doc_id, text, source), by the plain rules."""
    first = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    out = []
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {name for name, fails in [
            ("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)), ("D", bool(re.search(r"[#$%&*|]", text))),
            ("E", doc_id is not None and first[text] < doc_id)] if fails}
        out.append((source or "", failed, doc_id))
    return out


def brute_force(rows: list[tuple], labels: list[tuple]) -> set[tuple]:
    """Applies every order of the filters to every document."""
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, bad in labels if bad == 1 and i is not None}
    judged = failures_of(rows)
    steps = {}
    for part in {x[0] for x in judged}:
        for order in permutations("ABCDE"):
            left = [x for x in judged if x[0] == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                fails = sum(name in x[1] for x in everyone)
                steps[part, "".join(order), step] = [
                    len(left), len(gone), fails - len(gone), sum(x[1] == {name} for x in everyone),
                    sum(x[2] in good for x in gone), sum(x[2] in toxic for x in gone)]
    shapley = {}
    for (part, order, step), values in steps.items():
        shapley[part, order[step - 1]] = shapley.get((part, order[step - 1]), 0) + values[1]
    return {(*key, *values, shapley[key[0], key[1][key[2] - 1]]) for key, values in steps.items()}


def made_up_corpus() -> list[tuple]:
    """Random texts around each filter's limit, with copies and odd rows, invented for the test."""
    rng = random.Random(3)
    rows = [(None, "x y", "a"), (None, "x y", None), (7, None, "a"), (8, "", ""), (9, "é É" * 20, None), (9, "é É" * 20, "b"),
            (10, "w " * 60000, "b"), (11, "\v".join(f"w{i}" for i in range(50)), "b")]
    texts = []
    for i in range(300):
        vocabulary = [f"w{j}" for j in range(rng.choice([10, 32, 34, 100, 400]))]
        words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 49, 50, 51, 90]))]
        words = [word.upper() if rng.random() < rng.choice([0, 0.1, 0.2]) else word for word in words]
        if rng.random() < 0.2:
            words.append(rng.choice("#$%&*|@"))
        texts.append(rng.choice([" ", "\n"]).join(words) if rng.random() < 0.7 or not texts else rng.choice(texts))
        rows.append((20 + i, texts[-1], rng.choice(["a", "b", None])))
    rng.shuffle(rows)
    return rows


def test_all_orders_equal_filtering_every_document(spark):
    rows = made_up_corpus()
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 300, 2)] + [(21, None, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, source string, failed int")
    states = filter_states(document_failures(docs.repartition(5)), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert states.count() == 3 * 32
    got = {tuple(row) for row in filter_orders(states).collect()}
    assert len(got) == 3 * 120 * 5
    assert got == brute_force(rows, labels)


def test_the_documents_table(spark):
    docs = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = spark.read.parquet(f"{tables('sf0.001')}/labels.parquet").select("doc_id", "quality", "toxic").collect()
    got = {tuple(row) for row in document_filter_audit(spark, tables("sf0.001")).collect()}
    assert got == brute_force([tuple(r) for r in docs], [tuple(r) for r in labels])


def test_survivors_of_every_set():
    rng = np.random.default_rng(1)
    failed, counts = np.arange(8), rng.integers(0, 100, (8, 2))
    states = survivors(failed, counts, filters=3)
    for active in range(8):
        assert states[active].tolist() == counts[(failed & active) == 0].sum(axis=0).tolist()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_orders(filter_states(document_failures(docs), labels)).collect() == []
