from __future__ import annotations

import hashlib
import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from batchkit.llm.merge_automaton import MergeAutomaton, decode_documents, document_encodings, encode_documents
from tests.conftest import tables


@pytest.fixture(scope="module")
def definition() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def automaton(definition) -> MergeAutomaton:
    with open(definition, encoding="utf-8") as file:
        return MergeAutomaton(file.read())


def made_up_words(count: int) -> list[str]:
    """Random letters, repeated symbols, glued vocabulary-like parts and rare characters, invented for the test."""
    rng = random.Random(5)
    parts = ["th", "ing", "er", "on", "the", "token", "aa", "ss", "ea", "st", "!!", "..", "'s", "'ll", "42"]
    kinds = [lambda: "".join(rng.choice("abcdeinrsth") for _ in range(rng.randrange(1, 30))),
             lambda: rng.choice("ae.!=-") * rng.randrange(1, 70),
             lambda: "".join(rng.choice(parts) for _ in range(rng.randrange(1, 7))),
             lambda: "".join(chr(rng.choice([rng.randrange(1, 0x600), rng.randrange(0x600, 0xD800), rng.randrange(0x1F000, 0x1FAFF)]))
                             for _ in range(rng.randrange(1, 9)))]
    return [rng.choice(kinds)() for _ in range(count)]


def test_words_have_the_ids_of_the_tokenizers_library(automaton, definition):
    words = made_up_words(8000)
    expected = [x.ids for x in Tokenizer.from_file(definition).encode_batch(words, add_special_tokens=False)]
    got = [[token for part in word.split() for token in automaton.encode_piece(part)] if word.isascii()
           else automaton.encode_piece(word) for word in words]
    assert got == expected


def test_every_accepted_pair_of_tokens_is_an_encoding(automaton, definition):
    """An arc exists exactly where the merges leave two tokens side by side."""
    library = Tokenizer.from_file(definition)
    rng = random.Random(6)
    tokens = [(label, token) for label, token in library.get_vocab().items() if label.isascii() and label.isalpha()]
    endings = [(label[:-4], token) for label, token in library.get_vocab().items() if label.endswith("</w>") and label[:-4].isascii()
               and label[:-4].isalpha()]
    allowed = 0
    for _ in range(20000):
        (left, a), (right, b) = rng.choice(tokens), rng.choice(endings)
        ids = [token.id for token in library.model.tokenize(left + right)]
        assert automaton.allows(a, b) == (ids == [a, b])
        allowed += ids == [a, b]
    assert 0 < allowed < 20000


def test_texts_make_the_round_trip_of_the_library(spark, definition):
    texts = [None, "", " \n\t ", "Hello,  World!", "ΟΔΟΣ İstanbul é x", "a<|endoftext|>b <|startoftext|>", "don't  WE'LL",
             "x" * 30000, "word " * 20000, *made_up_words(300)]
    docs = spark.createDataFrame([(i % 300, text, "extra") for i, text in enumerate(texts)], "doc_id int, text string, token_ids string")
    rows = decode_documents(encode_documents(docs, definition), definition).collect()
    library = Tokenizer.from_file(definition)
    expected = []
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i % 300, ids, library.decode(ids, skip_special_tokens=False)))
    assert sorted((r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist(), r.decoded) for r in rows) == sorted(expected)


def test_the_documents_table(spark, definition):
    library = Tokenizer.from_file(definition)
    got = {r.doc_id: r for r in document_encodings(spark, tables("sf0.001")).collect()}
    docs = spark.read.parquet(os.path.join(tables("sf0.001"), "documents.parquet")).collect()
    assert len(got) == len(docs)
    for doc in docs:
        ids = library.encode(doc.text or "", add_special_tokens=False).ids
        row = got[doc.doc_id]
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_no_documents(spark, definition):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_documents(encode_documents(docs, definition), definition).collect() == []


def test_other_tokenizers_are_refused(definition):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            MergeAutomaton(file.read())
    with open(definition, encoding="utf-8") as file:
        rules = json.load(file)
    rules["model"]["merges"].reverse()
    with pytest.raises(ValueError):
        MergeAutomaton(json.dumps(rules))
