"""Byte-pair encoding with a tokenization automaton.

The automaton reads tokens. It accepts exactly the token sequences that a list
of merges gives for some word, so a word has one accepted path, and the labels
along it are its encoding.

It is built merge by merge. At first every symbol may follow every other. The
gadget for merge ``(u, v) -> w`` then changes two things:

* ``w`` leads where ``v`` has led so far, from every state that lets ``u`` in;
* the state after ``u`` is replaced by a copy without the arc ``v``.

Tokens are numbered so that ``v`` and all tokens that later merges build at its
end form one interval. An arc taken away is therefore one interval, and a state
is a short sorted list of them: a transition is a binary search in a flat table.

Words are cut out of a text by the tokenizer's own normalizer and splitter. A
path is found by trying the tokens spelled at each position. Every position is
reached by one token only, because a prefix of a word has one accepted path too;
so one that leads nowhere needn't be tried twice.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from batchkit.llm.recent import Recent
from batchkit.llm.words import slices
from batchkit.tables import read_table

_START = -1  #: the state before the first token, which lets every token in


def arc_labels(rules: dict) -> list[bytes]:
    """What each id of a tokenizer definition stands for, in UTF-8."""
    labels = rules["model"]["vocab"] | {x["content"]: x["id"] for x in rules["added_tokens"]}
    out = [b""] * (1 + max(labels.values()))
    for label, token in labels.items():
        out[token] = label.encode()
    return out


class MergeAutomaton:
    """The automaton of a tokenizer that marks the last symbol of each word.

    ``definition`` is a definition file's content in the format of the
    tokenizers library. The splitter must separate words at white space and
    drop it, and the vocabulary must hold every byte; others end in a
    ``ValueError``.
    """

    def __init__(self, definition: str):
        rules = json.loads(definition)
        model = rules["model"]
        self.end_mark = model.get("end_of_word_suffix") or ""
        vocabulary: dict[str, int] = model["vocab"]
        if not self.end_mark or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError("the tokenizer doesn't mark the ends of words")
        self.splitter = Tokenizer.from_str(definition)
        if self._split("a") == [] or any(self._split(f"a{blank}b") != self._split("a") + self._split("b")
                                         for blank in " \t\n\r\v\f"):
            raise ValueError("the tokenizer doesn't drop white space between words")
        self._add_special(rules["added_tokens"])
        self.labels = arc_labels(rules)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._compile(vocabulary, [(vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in merges])

    def _split(self, text: str) -> list[str]:
        """The words of a text, spelled in the characters of the vocabulary."""
        if self.splitter.normalizer:
            text = self.splitter.normalizer.normalize_str(text)
        return [word for word, _ in self.splitter.pre_tokenizer.pre_tokenize_str(text)]

    def _add_special(self, added: list[dict]) -> None:
        if any(x["normalized"] or x["lstrip"] or x["rstrip"] or x["single_word"] or re.search(r"\s", x["content"])
               for x in added):
            raise ValueError("added tokens must stand for their exact text, without white space")
        self.special = {x["content"]: x["id"] for x in added}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_text = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None

    def _compile(self, vocabulary: dict[str, int], merges: list[tuple[int, int, int]]) -> None:
        born = {w: k for k, (_, _, w) in enumerate(merges)}
        if len(born) < len(merges) or any(max(born.get(u, -1), born.get(v, -1)) >= k for k, (u, v, _) in enumerate(merges)):
            raise ValueError("a merge uses a token that only a later one makes, or makes one again")
        symbols = [token for token in vocabulary.values() if token not in born]
        made_from: dict[int, list[int]] = {}
        for u, _, w in merges:
            made_from.setdefault(u, []).append(w)

        # Number the tokens: each is followed by those built on it, the latest merge first.
        self.place = np.full(len(self.labels), -1, np.int64)
        beyond = np.zeros(len(self.labels), np.int64)
        number, open_tokens = 0, [(token, False) for token in symbols]
        while open_tokens:
            token, numbered = open_tokens.pop()
            if numbered:
                beyond[token] = number
                continue
            self.place[token] = number
            number += 1
            open_tokens.append((token, True))
            open_tokens.extend((w, False) for w in made_from.get(token, []))
        self.place, beyond = self.place.tolist(), beyond.tolist()

        # A state is its predecessor less one interval of arcs; None has them all.
        after: list[tuple | None] = [None] * len(self.labels)
        newest = dict[int, int]()
        for u, v, w in merges:
            after[w] = after[v]
            after[u] = (after[u], self.place[v], self.place[newest[v]] if v in newest else beyond[v])
            newest[u] = w

        # Flat table: the sorted bounds of each state's missing intervals, overlapping ones joined.
        self.bounds, self.first = [], [0]
        for state in after:
            missing = []
            while state:
                state, low, high = state
                missing.append((low, high))
            reached = -1
            for low, high in sorted(missing):
                if low > reached:
                    self.bounds += [low, high]
                elif high > reached:
                    self.bounds[-1] = high
                reached = max(reached, high)
            self.first.append(len(self.bounds))
        self.place, self.bounds, self.first = (array("i", numbers) for numbers in (self.place, self.bounds, self.first))

        self.spelled = {vocabulary_text[:i]: -1 for vocabulary_text in vocabulary if not vocabulary_text.endswith(self.end_mark)
                        for i in range(1, len(vocabulary_text))}
        self.spelled |= {label: token for label, token in vocabulary.items() if not label.endswith(self.end_mark)}
        self.ending = {label[:-len(self.end_mark)]: token for label, token in vocabulary.items() if label.endswith(self.end_mark)}
        self.longest_ending = max(map(len, self.ending))
        every_byte = set(_byte_characters())
        if every_byte - self.spelled.keys() or every_byte - self.ending.keys():
            raise ValueError("the vocabulary lacks bytes")

    def allows(self, last: int, token: int) -> bool:
        """Whether the state after the token ``last`` has an arc for ``token``."""
        if last == _START:
            return True
        low, high = self.first[last], self.first[last + 1]
        # An odd number of bounds at or before the token's place: it lies in a missing interval.
        return (bisect_right(self.bounds, self.place[token], low, high) - low) % 2 == 0

    def encode_word(self, word: str) -> list[int]:
        """The labels along the accepted path of one word.

        From every position the longest tokens are tried first. A position from
        which no path goes on is never entered again.
        """
        spelled, ending, allows, length = self.spelled.get, self.ending.get, self.allows, len(word)
        at, last, path, closed = 0, _START, [], set()
        choices = []  # for each position on the path, the tokens of 1, 2, ... symbols not tried yet
        while True:
            if length - at <= self.longest_ending:
                token = ending(word[at:])
                if token is not None and allows(last, token):
                    path.append(token)
                    return path
            here = []
            for to in range(at + 1, length):
                token = spelled(word[at:to])
                if token is None:
                    break
                here.append(token)
            choices.append((at, last, here))
            to = 0
            while not to:
                at, last, here = choices[-1]
                while here:
                    token = here.pop()
                    if token >= 0 and allows(last, token) and at + len(here) + 1 not in closed:
                        to = at + len(here) + 1
                        break
                else:
                    closed.add(at)
                    choices.pop()
                    path.pop()
            path.append(token)
            at, last = to, token

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of a text without white space: words, marks and special tokens."""
        parts = self.special_text.split(piece) if self.special_text else [piece]
        ids = []
        for i, part in enumerate(parts):
            if i % 2:
                ids.append(self.special[part])
            elif part:
                ids += [token for word in self._split(part) for token in self.encode_word(word)]
        return ids


def decode(labels: list[bytes], ids: np.ndarray) -> bytes:
    """The labels of the arcs, joined by single spaces, in UTF-8."""
    return b" ".join(map(labels.__getitem__, ids.tolist()))


def _byte_characters() -> list[str]:
    """The character that byte-level vocabularies write for each byte: itself if it can be printed, else one from 256 on."""
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printed else next(others)) for byte in range(256)]


class Encoder:
    """Encodes pieces of UTF-8 text with an automaton and remembers pieces and words met lately.

    Most pieces are a word of Latin letters, with a mark after it or without.
    They are split here, if a probe shows that the tokenizer does it alike.
    """

    _WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")

    def __init__(self, automaton: MergeAutomaton):
        self.automaton = automaton
        self.characters = dict(enumerate(_byte_characters()))
        letters = [chr(x) for x in range(256) if self._WORD.fullmatch(chr(x))]
        self.plain = all(automaton._split(f"{x}a{x},") == [self._spelled(f"{x}a{x}"), ","] for x in letters)
        self.marks = {mark: self._packed(mark) for mark in ["", ".", ","]}
        self.words = Recent(self._packed, 1 << 18)
        self.pieces = Recent(self._ids_of, 1 << 17)

    def _spelled(self, word: str) -> str:
        word = word.lower()
        return word if word.isascii() else word.encode().decode("latin-1").translate(self.characters)

    def _packed(self, word: str) -> bytes:
        return np.array(self.automaton.encode_word(word) if word else [], "<u4").tobytes()

    def _ids_of(self, piece: bytes) -> bytes:
        text = piece.decode()
        if self.plain and (found := self._WORD.fullmatch(text)):
            return self.words[self._spelled(found[1])] + self.marks[found[2]]
        return np.array(self.automaton.encode_piece(text), "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        """The ids of a text as 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, text.split()))


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, token_ids)`` of every row of ``docs(doc_id, text)``.

    ``tokenizer`` is the path of a definition file of the tokenizers library,
    read and compiled here and sent to the tasks. ``token_ids`` holds 32-bit
    little-endian integers. A null or empty text has none. Other columns are
    ignored, and rows that repeat a ``doc_id`` are encoded like any other.
    """
    with open(tokenizer, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(Encoder(MergeAutomaton(file.read())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sent.value
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            ids = [encoder.encode(text or b"") for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "token_ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, token_ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded(doc_id, token_ids)`` with the column ``decoded``, the text that its ids stand for.

    White space and case are gone from an encoding, so the text shows tokens
    with spaces between, as the tokenizers library decodes without a decoder.
    """
    with open(tokenizer, encoding="utf-8") as file:
        sent = encoded.sparkSession.sparkContext.broadcast(arc_labels(json.load(file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = sent.value
        for batch in slices(batches, "token_ids", 1 << 20):
            texts = [decode(labels, np.frombuffer(ids, "<u4")) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())],
                                             [*batch.schema.names, "decoded"])

    encoded = encoded.select("doc_id", "token_ids")
    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(run, f"doc_id {id_type}, token_ids binary, decoded string")


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every text in ``documents``.

    The tokenizer is the lower-casing one in the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), tokenizer)
    return decode_documents(encoded, tokenizer).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
