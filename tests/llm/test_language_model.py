from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from batchkit.llm.language_model import contexts, document_scores, first_state, frequent_tokens, log_probabilities, score_texts, train
from tests.conftest import tables


def tokens(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().lower().split()] + ["</end>"]


def smoothed(texts: list[str | None], rows: dict[object, str | None]) -> dict[object, tuple]:
    """n_tokens, n_known, train_tokens and base score worked out word by word."""
    counts = Counter(t for text in texts for t in tokens(text))
    total, size = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    return {i: (len(tokens(t)), sum(w in counts for w in tokens(t)), total, sum(math.log10((counts[w] + 1) / size) for w in tokens(t)))
            for i, t in rows.items()}


def test_documents_table(spark):
    base = tables("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    expected = smoothed([t for i, t in texts.items() if i not in held], texts)
    got = document_scores(spark, base).collect()
    assert len(got) == len(texts)
    for row in got:
        assert row.held_out == (row.doc_id in held)
        assert (row.n_tokens, row.n_known, row.train_tokens) == expected[row.doc_id][:3]
        assert row.base_score == pytest.approx(expected[row.doc_id][3], rel=1e-9)
    model, by_count = (sum(getattr(r, c) for r in got if r.held_out) for c in ("score", "base_score"))
    assert by_count < model < 0.9 * by_count


def test_odd_rows_and_rare_tokens(spark):
    """With room for a few tokens only, most counts are joined."""
    rows = [(1, "A b a"), (2, None), (3, "c c d"), (3, "b"), (None, "unseen A")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    training = docs.where("doc_id < 4")
    expected = smoothed([t for i, t in rows if i], dict(enumerate(t for _, t in rows)))
    got = sorted(score_texts(docs, training, spread=1, frequent=2).collect(), key=lambda r: r.base_score)
    assert [tuple(r)[1:4] for r in got] == [v[:3] for v in sorted(expected.values(), key=lambda v: v[3])]
    assert [r.base_score for r in got] == pytest.approx(sorted(v[3] for v in expected.values()))
    assert all(r.score < 0 for r in got)
    assert score_texts(docs.limit(0), training).collect() == []
    untrained = score_texts(docs, docs.limit(0)).collect()
    assert {(r.n_known, r.train_tokens, r.base_score) for r in untrained} == {(0, 0, 0.0)}


def test_probabilities_add_up_and_follow_contexts(spark):
    rows = [(1, 2, 3, 500), (1, 3, 2, 500), (2, 1, 1, 300)]
    table = spark.createDataFrame(rows, "second int, last int, next int, n long")
    model = train(table, np.array([0, 300, 500, 500]))
    after = lambda second, last: np.exp(log_probabilities(model, *(np.full(4, x) for x in (second, last)), np.arange(4)))
    for second in range(4):
        for last in range(4):
            assert after(second, last).sum() == pytest.approx(1, abs=1e-5)
    assert after(1, 2)[3] > 0.8 and after(1, 3)[2] > 0.8


def test_probabilities_of_a_vocabulary_that_leaves_its_last_class_open():
    counts = np.arange(50, 0, -1)
    found = log_probabilities(first_state(counts), np.full(50, 3), np.full(50, 7), np.arange(50), block=9)
    assert np.exp(found).sum() == pytest.approx(1, abs=1e-5)


def test_vocabulary_grows_with_the_corpus(spark):
    """Made-up counts: each corpus has ten times the tokens of the one before."""
    def size(scale: int) -> int:
        counts = spark.range(1, 2000).selectExpr("id AS token", f"CAST({scale} / id AS long) AS n").where("n > 0")
        found = frequent_tokens(counts, 4, 10)
        assert found.model_counts.sum() == found.tokens and (found.model_counts[1:] >= found.tokens**0.5 / 4).all()
        return len(found.model_counts)

    assert size(1_000) < size(10_000) < size(100_000)


def test_contexts_stay_within_a_text():
    end = 5
    last, second = contexts(np.array([1, 0, 2, 3, end, 0, 4, 4, end]), end)
    assert last.tolist() == [end, 1, 1, 2, 3, end, end, 4, 4]
    assert second.tolist() == [end, end, end, 1, 2, end, end, end, 4]
