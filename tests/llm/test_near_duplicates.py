from __future__ import annotations

import random

import pytest

from batchkit.llm.components import connected_components
from batchkit.llm.near_duplicates import drop_near_duplicates, near_duplicates


def brute_force(rows: list[tuple[int, str | None]], length: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        sets[doc_id] = ({tuple(words[i:i + length]) for i in range(len(words) - length + 1)}
                        or ({tuple(words)} if words else set()))
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * common >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(s), group[i]) for i, s in sets.items()}


def made_up_corpus(seed: int) -> list[tuple[int, str | None]]:
    """Random texts with copies at several distances, invented for the test."""
    rng = random.Random(seed)
    word = lambda: "w" + str(rng.randrange(3000))
    texts: list[str | None] = [None, "", "  \n", "one", "ONE", "one two", "one two", "x " * 50]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([12, 60, 200]))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(8)):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 9)):
                copy[rng.randrange(len(copy))] = word()
            texts.append("\t".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("length,seed", [(2, 1), (5, 2)])
def test_groups_equal_those_of_all_comparisons(spark, length, seed):
    rows = made_up_corpus(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, shingle=length).collect()}
    assert got == brute_force(rows, length)


@pytest.mark.parametrize("length,seed", [(2, 3), (5, 4)])
def test_large_groups_around_the_threshold_lose_no_link(spark, length, seed):
    """Copies of one made-up text, some changed alike, some apart from all others."""
    rng = random.Random(seed)
    base = [f"w{i}" for i in range(90)]

    def changed(text: list[str], most: int) -> list[str]:
        copy = list(text)
        for _ in range(rng.randrange(most + 1)):
            at = rng.randrange(len(copy))
            copy[at:at + 1] = rng.choice([[], [f"v{rng.randrange(40)}"], [copy[at], f"v{rng.randrange(40)}"]])
        return copy

    most = 18 // length
    texts = [changed(base, most) for _ in range(60)]
    for _ in range(8):
        variant = changed(changed(base, most), most)
        texts += [changed(variant, 2) for _ in range(6)]
    rows = list(enumerate(map(" ".join, texts)))
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=length).collect()}
    expected = brute_force(rows, length)
    assert len({component for _, component in expected.values()}) > 1
    assert got == expected


def test_a_chain_of_copies_is_one_group(spark):
    """Neighbours are similar, the ends are not; all buckets are shared by many."""
    words = [f"w{i}" for i in range(140)]
    rows = [(i, " ".join(words[i * 4:i * 4 + 80])) for i in range(15)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=2).collect()
    assert {r.component_id for r in got} == {0}
    assert [r.doc_id for r in got if r.kept] == [0]


def test_odd_rows(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame(
        [(3, text, 1), (3, text, 2), (5, text, 3), (None, text, 4), (None, None, 5), (9, None, 6)],
        "doc_id long, text string, class int")
    got = sorted(near_duplicates(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got if r.doc_id == 5] == [(5, 3, False)]
    assert all(r.kept for r in got if r.doc_id != 5)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 3, 9]


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    """Texts a, b and c are unrelated; capitals and blanks make copies that differ as text."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(12)) for x in "abc")
    rows = [(3, b), (5, a), (5, b.upper()), (8, c), (8, c.replace(" ", "  ")), (8, c + " more"), (9, "z"), (9, "z")]
    docs = spark.createDataFrame([(*row, i) for i, row in enumerate(rows)], "doc_id long, text string, digest int").repartition(3)
    kept = sorted((r.doc_id, r.text.lower().split()[0]) for r in drop_near_duplicates(docs).collect())
    assert kept == [(3, "b0"), (5, "a0"), (8, "c0"), (9, "z")]


def test_lower_similarities_are_refused(spark):
    with pytest.raises(ValueError):
        near_duplicates(spark.createDataFrame([], "doc_id long, text string"), percent=79)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == []
    assert drop_near_duplicates(docs).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (50, 50)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}
