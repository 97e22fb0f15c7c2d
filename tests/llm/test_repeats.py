from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from batchkit.llm.repeats import compare_neighbours, repeated_passages


def covered_by_shared_windows(rows: list[tuple], passage: int) -> dict[int, set[int]]:
    """Words inside any window of ``passage`` words that another row has too."""
    places = defaultdict(list)
    for number, (_, text) in enumerate(rows):
        words = (text or "").lower().split()
        for i in range(len(words) - passage + 1):
            places[tuple(words[i:i + passage])].append((number, i))
    out = defaultdict(set)
    for found in places.values():
        if len({number for number, _ in found}) > 1:
            for number, i in found:
                out[number].update(range(i, i + passage))
    return dict(out)


def made_up_rows(seed: int) -> list[tuple]:
    """Random texts that share passages of many lengths, invented for the test."""
    rng = random.Random(seed)
    say = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    shared = [say(n) for n in (20, 49, 50, 51, 75, 120, 300)]
    rows = [(0, None), (1, ""), (2, " ".join(["again"] * 400)), (3, " ".join(say(50)))]
    for i in range(60):
        words = say(rng.randrange(0, 90))
        for _ in range(rng.randrange(3)):
            words += rng.choice(shared) + say(rng.randrange(1, 60))
        rows.append((i + 4, (" " if i % 2 else "\n").join(words)))
    return rows + [rows[10], (10, rows[11][1]), (None, rows[12][1])]


def test_finds_exactly_the_shared_windows(spark):
    for seed in (1, 2):
        rows = made_up_rows(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        got = sorted((str(r.doc_id), r.n_words, sum(p.n_words for p in r.passages)) for r in repeated_passages(docs).collect())
        expected = covered_by_shared_windows(rows, 50)
        assert got == sorted((str(rows[n][0]), len(rows[n][1].split()), len(hit)) for n, hit in expected.items())


def test_a_passage_in_very_many_documents(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    docs = spark.createDataFrame([(i, f"a{i} b{i} {passage} c{i}" if i % 3 else f"only {i} " * 40) for i in range(900)],
                                 "doc_id long, text string")
    got = {r.doc_id: [tuple(p) for p in r.passages] for r in repeated_passages(docs).collect()}
    assert got.keys() == {i for i in range(900) if i % 3}
    assert all(spans == [(2, 60)] for spans in got.values())


def test_longer_matches_around_a_phrase_of_very_many_documents(spark):
    """12,000 documents have a phrase of 45 words; 30 pairs of them share five more, before it or on both sides."""
    phrase = [f"p{i}" for i in range(45)]

    def text(i: int) -> str:
        shared = [f"s{i % 6000}x{j}" for j in range(5)] if i % 6000 < 30 else []
        before = 2 if i % 2 else 5
        return " ".join([f"a{i}", *shared[:before], *phrase, *shared[before:], *(f"b{i}x{j}" for j in range(9))])

    docs = spark.createDataFrame([(i, text(i)) for i in range(12_000)], "doc_id long, text string")
    got = {r.doc_id: [tuple(p) for p in r.passages] for r in repeated_passages(docs).collect()}
    assert got == {i: [(1, 50)] for i in range(12_000) if i % 6000 < 30}


def test_other_lengths(spark):
    rows = made_up_rows(3)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for passage in (1, 7, 150):
        got = sorted((str(r.doc_id), sum(p.n_words for p in r.passages)) for r in repeated_passages(docs, passage=passage).collect())
        assert got == sorted((str(rows[n][0]), len(hit)) for n, hit in covered_by_shared_windows(rows, passage).items())


def test_no_documents(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_what_neighbours_tell():
    """Passages of four words: two behind a shared pair at the place, up to two before it."""
    def row(key: int, before: int, after: list[int], windows: list[int], number: int) -> dict:
        return {"key": key, "before": before, "after": np.array(after, np.uint32).tobytes(), "windows": windows,
                "least": number, "most": number}

    rows = pa.RecordBatch.from_pylist([
        row(1, 2, [5, 6], [10, 11, 12], 1),
        row(1, 1, [5, 7], [11, 13], 2),  # one word more to the right, and the same word before the place
        row(1, 1, [5, 7], [14, 15], 2),  # as far to the right, but in the same text and behind another word
        row(2, 0, [5, 7], [16], 3)])
    found, possible = compare_neighbours(rows, 4, first=False, last=False)
    assert found.tolist() == [0b010, 0b01, 0, 0]
    assert possible.tolist() == [0b011, 0b11, 0b11, 0]
    assert compare_neighbours(rows, 4, first=False, last=True)[1].tolist() == [0b011, 0b11, 0b11, 1]
