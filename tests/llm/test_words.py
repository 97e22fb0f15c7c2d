from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies as st

from batchkit.llm import words as w

PATTERNS = [(w.UNSPACED, r"[^\x20\x09-\x0D]+"), (w.ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")]


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.none() | st.text("aAbZz09 .,\n\t\x0b\x1c\x85 éİß日", max_size=20), max_size=8))
def test_equal_words_have_equal_hashes_and_others_differ(texts):
    for word_bytes, pattern in PATTERNS:
        expected = [re.findall(pattern, lower(t or "")) for t in texts]
        got = w.hash_words(pa.array(texts, pa.string()), word_bytes)
        assert got.counts.tolist() == [len(x) for x in expected]
        flat = [x for words in expected for x in words]
        assert len(set(zip(flat, got.hashes.tolist()))) == len(set(flat)) == len(set(got.hashes.tolist()))


def test_a_word_hashes_alike_wherever_it_stands():
    """Also across the windows in which long texts are read."""
    long_word = "x" * 300_000
    texts = ["b" * 131_070 + " needle " + long_word, "needle", long_word + " y", "a " * 70_000 + "needle"]
    got = w.hash_words(pa.array(texts))
    part = [got.hashes[got.offsets[i]:got.offsets[i + 1]] for i in range(4)]
    assert part[0][1] == part[1][0] == part[3][-1]
    assert part[0][2] == part[2][0]
    assert got.counts.tolist() == [3, 1, 2, 70_001]


def test_slices_are_bounded_and_complete():
    batch = pa.RecordBatch.from_pydict({"text": ["ab", None, "c" * 50, "", "de", "f"], "n": list(range(6))})
    parts = list(w.slices(iter([batch]), max_bytes=4))
    assert [x for p in parts for x in p.column("n").to_pylist()] == list(range(6))
    assert max(p.num_rows for p in parts) < 6


def test_runs_stay_within_a_text():
    assert w.runs_of(np.array([0, 3, 3, 4, 8]), 3).tolist() == [0, 4, 5]
