from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from batchkit.llm.token_files import (Encoder, default_tokenizer, document_tokens, pack, read_token_blocks,
                                      token_blocks, unpack)
from tests.conftest import tables


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 5), min_size=0, max_size=80))
def test_packing_round_trip(ids):
    assert unpack(*pack(np.array(ids, "<u4")), len(ids)).tolist() == ids


def test_ranks_of_all_sizes():
    ids = np.repeat(np.arange(70_000, dtype="<u4")[::-1], 2)
    table, control, data = pack(ids)
    assert len(data) == 2 * (256 + 2 * (65_536 - 256) + 3 * (70_000 - 65_536))
    assert (unpack(table, control, data, len(ids)) == ids).all()


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    with open(default_tokenizer(), encoding="utf-8") as file:
        return Encoder(file.read(), slots=50, most_ids=500)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text("ab's.,19  \n\t\x0b\x1c\x85 　éß日😀<|>", max_size=14), max_size=5))
def test_encoding_by_pieces_equals_encoding_whole(encoder, texts):
    whole = Tokenizer.from_file(default_tokenizer())
    texts = texts + ["a <|endoftext|>b", "it's  fine \n ok "]
    assert encoder.by_piece
    assert [x.tolist() for x in encoder.encode(pa.array(texts))] == [
        whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_a_special_token_in_a_text_has_its_own_id(encoder):
    assert encoder.encode(pa.array(["a <|endoftext|>b"]))[0].tolist() == [64, 220, 50256, 65]


def test_documents_table(spark):
    """Starts, lengths and checksums against encoding every text whole, in order of doc_id."""
    base = tables("sf0.001")
    whole = Tokenizer.from_file(default_tokenizer())
    start, expected = 0, []
    for row in spark.read.parquet(f"{base}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array(whole.encode(row.text or "", add_special_tokens=False).ids + [0], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, document_tokens(spark, base).collect())) == expected


def test_odd_rows_and_another_order(spark):
    rows = [(5, "b", 1), (None, None, 3), (5, "b", 2), (5, "", 0), (2, "a b", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int")
    got = sorted(map(tuple, read_token_blocks(token_blocks(docs, default_tokenizer(), end_id=7)).collect()), key=lambda r: r[1])
    assert [(r[0], r[1], r[2]) for r in got][:2] == [(None, 0, 1), (2, 1, 3)]
    assert sorted(r[2] for r in got[2:]) == [1, 2, 2] and got[-1][1] + got[-1][2] == 9
    assert np.frombuffer(got[0][3], "<u4").tolist() == [7]
    by_part = read_token_blocks(token_blocks(docs, default_tokenizer(), order=[-F.col("part")])).collect()
    assert [r.doc_id for r in sorted(by_part, key=lambda r: r.start)] == [2, None, 5, 5, 5]
    assert read_token_blocks(token_blocks(docs.limit(0), default_tokenizer())).collect() == []
