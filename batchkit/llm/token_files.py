"""Documents as token ids in compact binary blocks, and back.

A token file is a Parquet folder with one row per block, so that it can lie in
any store Spark reads and is committed as a whole. A block holds the ids of
consecutive documents:

==============  ==============================================================
``part``        number of the partition; blocks are ordered by part and block
``block``       number within the part
``first_token`` ids of the part that stand before this block
``n_tokens``    ids in the block
``doc_ids``     its documents in order
``lengths``     ids of each of them, the end id included
``id_table``    ids that occur, the most frequent first, as 32-bit integers
``control``     two bits for each id: the bytes its rank takes, less one
``data``        the ranks, each in as few bytes as it needs, smallest first
==============  ==============================================================

Ids are numbered by their frequency within the block, so common ones take one
byte, whatever the language of the block's documents, and a reader needs
nothing but the block. All integers are little-endian.
"""

from __future__ import annotations

import ctypes
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from batchkit.llm.tables import written
from batchkit.llm.words import hash_words, slices, text_bytes
from batchkit.tables import read_table

BLOCK_SCHEMA = ("part int, block long, first_token long, n_tokens long, doc_ids array<long>, lengths array<long>, "
                "id_table binary, control binary, data binary")

#: For each control byte, how many bytes its four ranks take.
_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + np.uint8(1)
_PLACES = np.arange(4, dtype=np.uint8)
#: 1 for white space of one byte, 2 for first bytes of any other white space.
_BLANKS = np.zeros(256, np.uint8)
_BLANKS[[*range(9, 14), *range(28, 33)]] = 1
_BLANKS[[0xC2, 0xE1, 0xE2, 0xE3]] = 2


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The id table, control bytes and data bytes of a block."""
    if len(ids) and ids.max() < 1 << 20:
        counts = np.bincount(ids)
        present = np.flatnonzero(counts)
        counts, places = counts[present], np.zeros(len(counts), np.uint32)
        places[present] = np.arange(len(present))
        number = places[ids]
    else:
        present, number, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), "<u4")
    rank[order] = np.arange(len(order))
    ranks = rank[number]
    sizes = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[:len(ids)] = sizes
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = ranks.view(np.uint8).reshape(-1, 4)[_PLACES <= sizes[:, None]]
    return present[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack(id_table: bytes, control: bytes, data: bytes, n_tokens: int) -> np.ndarray:
    """The ids of a block: sizes by table lookup, bytes put in their places, ranks looked up."""
    sizes = _SIZES[np.frombuffer(control, np.uint8)].ravel()[:n_tokens]
    ranks = np.zeros((n_tokens, 4), np.uint8)
    ranks[_PLACES < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return np.frombuffer(id_table, "<u4")[ranks.view("<u4").ravel()]


class Encoder:
    """Encodes texts with a tokenizer and remembers what pieces of them give.

    A byte-level tokenizer splits a text at every single blank between two
    other characters before it looks for tokens, so the pieces between such
    blanks can be encoded one by one, each distinct piece once. Pieces are
    found, looked up and put together as arrays. A piece that is a word with or
    without a mark after it, as most are, or two of them around a line's end,
    goes straight to the tokenizer's model. Texts with other white space, and all
    texts for tokenizers of other kinds, are encoded whole.

    Pieces are kept in a table of ``slots`` places, where a new one takes the
    place of an older one, until their ids fill ``most_ids``.
    """

    _UNEVEN = re.compile(r"\s\s|\A\s|\s\Z")
    _WORD = re.compile(r"( [A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)(?:(\n)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?))?")
    _FIRST = np.uint64(0x8000000080000001)

    def __init__(self, definition: str, slots: int = 1 << 21, most_ids: int = 16 << 20):
        rules = json.loads(definition)
        before = rules.get("pre_tokenizer") or {}
        self.by_piece = (before.get("type") == "ByteLevel" and not before.get("add_prefix_space")
                         and before.get("use_regex", True) and not rules.get("normalizer")
                         and not any(re.search(r"\s|\A\w+\Z", x["content"]) or x["lstrip"] or x["rstrip"]
                                     for x in rules["added_tokens"]))
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        # Known pieces, each at the place that its hash gives: where its ids end and how many they are.
        self.hashes, self.ends, self.sizes = np.zeros(slots, np.uint64), np.zeros(slots, np.uint32), np.zeros(slots, np.uint32)
        self.ids, self.used = np.zeros(most_ids, "<u4"), 0
        # Byte-level models write bytes that can't be printed as characters from 256 on.
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.characters = {byte: chr(256 + i) for i, byte in enumerate(sorted(set(range(256)).difference(printed)))}
        self.marks = {mark: self._of_word(mark) for mark in ".,\n"} if self.by_piece else {}

    def _forget(self) -> None:
        self.sizes[:] = 0
        self.used = 0

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _of_word(self, part: str) -> list[int]:
        """The ids of a word, a mark or a line's end, spelled in the characters that stand for its bytes."""
        if part.isascii():
            part = part.replace(" ", self.characters[32]).replace("\n", self.characters[10])
        else:
            part = part.encode().decode("latin-1").translate(self.characters)
        return [token.id for token in self.model.tokenize(part)]

    def _ids_of(self, pieces: list[str]) -> list[list[int]]:
        out, others = [], []
        for i, piece in enumerate(pieces):
            if word := self._WORD.fullmatch(piece):
                out.append([i for part in word.groups() if part for i in self.marks.get(part) or self._of_word(part)])
            else:
                others.append(i)
                out.append([])
        for i, ids in zip(others, self._encoded([pieces[i] for i in others])):
            out[i] = ids
        return out

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces and keep them; returns where the ids of each end, and how many they are."""
        ids = self._ids_of(pieces)
        sizes = np.fromiter(map(len, ids), np.uint32, len(ids))
        ends = self.used + np.cumsum(sizes, dtype=np.uint32)
        total = self.used + int(sizes.sum())
        if total > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(total - self.used, "<u4")])
        self.ids[self.used:total] = np.fromiter(chain.from_iterable(ids), "<u4", total - self.used)
        self.used = total
        # Of pieces with the same place the last one stays, in all three columns.
        slots = hashes % np.uint64(len(self.hashes))
        self.hashes[slots], self.ends[slots], self.sizes[slots] = hashes, ends, sizes
        return ends, sizes

    def _may_be_uneven(self, texts: pa.Array) -> np.ndarray:
        """False only for texts without white space at the ends, next to other, or outside ASCII."""
        data, offsets = text_bytes(texts)
        kind = _BLANKS[data]
        doubtful = kind > 1
        doubtful[1:] |= (kind[1:] & kind[:-1] & 1).astype(bool)
        sizes = np.diff(offsets)
        marked = np.diff(np.concatenate([[0], np.cumsum(doubtful)])[offsets]) > 0
        filled = np.flatnonzero(sizes)
        marked[filled] |= (kind[offsets[filled]] | kind[offsets[filled + 1] - 1]) > 0
        return marked | (sizes == 0) | (not self.by_piece)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        whole = [i for i in np.flatnonzero(self._may_be_uneven(texts)) if not self.by_piece
                 or not texts[i].as_py() or self._UNEVEN.search(texts[i].as_py())]
        out: list[np.ndarray] = [np.zeros(0, "<u4")] * len(texts)
        for i, ids in zip(whole, self._encoded([texts[i].as_py() or "" for i in whole])):
            out[i] = np.array(ids, "<u4")
        even = np.setdiff1d(np.arange(len(texts)), whole)
        if not len(even):
            return out
        texts = texts.take(pa.array(even))
        pieces = hash_words(texts, np.arange(256) != 32, lower=False)
        data, offsets = text_bytes(texts)
        stops = np.concatenate([pieces.starts[1:] - 1, [len(data)]])
        stops[pieces.offsets[1:] - 1] = offsets[1:]
        pieces.hashes[pieces.offsets[:-1]] ^= self._FIRST
        distinct, where, number = np.unique(pieces.hashes, return_index=True, return_inverse=True)
        if self.used + len(data) > len(self.ids):  # a text has no more ids than bytes
            self._forget()
        slots = distinct % np.uint64(len(self.hashes))
        ends_at, sizes = self.ends[slots], self.sizes[slots]
        new = (self.hashes[slots] != distinct) | (sizes == 0)
        first = np.isin(where[new], pieces.offsets[:-1])
        raw = data.tobytes()
        ends_at[new], sizes[new] = self._learn(distinct[new], [
            ("" if at_start else " ") + raw[a:b].decode() for at_start, a, b in
            zip(first, pieces.starts[where[new]], stops[where[new]])])
        sizes = sizes[number]
        ends = np.cumsum(sizes, dtype=np.int64)
        ids = self.ids[np.repeat(ends_at[number] - ends, sizes) + np.arange(ends[-1])]
        for i, part in zip(even, np.split(ids, ends[pieces.offsets[1:-1] - 1])):
            out[i] = part
        return out


def _return_memory() -> None:
    """Give freed memory back to the system, where the C library can.

    Workers live on after a task, and arrays of changing sizes leave gaps.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


#: Encoders of this worker process, so that later tasks find known pieces.
_ENCODERS: dict[str, Encoder] = {}


def token_blocks(docs: DataFrame, tokenizer: str, *, end_id: int = 0, order: list[Column | str] | None = None) -> DataFrame:
    """Encode ``docs(doc_id, text)`` as the blocks of a token file.

    ``tokenizer`` is the path of a definition file of the tokenizers library,
    read here and sent to the tasks. Every document ends with ``end_id``; a
    null or empty text has that id alone. Documents stand in ascending order
    of the ``order`` expressions, by default their ``doc_id``, nulls first.
    """
    with open(tokenizer, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    keys = order or ["doc_id"]
    ordered = docs.select(*[F.col(k).alias(f"key{i}") if isinstance(k, str) else k.alias(f"key{i}") for i, k in enumerate(keys)],
                          F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    names = [f"key{i}" for i in range(len(keys))]
    # The text's hash spreads rows that repeat a key over several partitions.
    ordered = (ordered.withColumn("tie", F.xxhash64("text")).repartitionByRange(*names, "tie")
               .sortWithinPartitions(*names, "tie").select("doc_id", "text"))
    end = np.array([end_id], "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks run side by side already; threads of the tokenizer would only keep memory of their own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        definition = sent.value
        if definition not in _ENCODERS:
            _ENCODERS[definition] = Encoder(definition)
        encoder = _ENCODERS[definition]
        before = 0
        for number, batch in enumerate(slices(batches)):
            encoded = encoder.encode(batch.column("text"))
            ids = np.concatenate([part for x in encoded for part in (x, end)])
            lengths = [len(x) + 1 for x in encoded]
            row = {"part": TaskContext.get().partitionId(), "block": number, "first_token": before, "n_tokens": len(ids),
                   "doc_ids": batch.column("doc_id").to_pylist(), "lengths": lengths}
            row |= dict(zip(("id_table", "control", "data"), pack(ids)))
            before += len(ids)
            yield pa.RecordBatch.from_pylist([row], schema=_ARROW_SCHEMA)
            del encoded, ids, row
            _return_memory()

    return ordered.mapInArrow(run, BLOCK_SCHEMA)


_ARROW_SCHEMA = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
                           ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                           ("id_table", pa.binary()), ("control", pa.binary()), ("data", pa.binary())])


def read_token_blocks(blocks: DataFrame) -> DataFrame:
    """Decode blocks to ``(doc_id, start, n_tokens, token_ids)``.

    ``start`` counts the ids of all documents before this one; ``token_ids``
    holds the ids as 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                packed = [row[name].as_py() for name in ("id_table", "control", "data", "n_tokens")]
                ids = unpack(*packed)
                lengths = row["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(lengths), row["part"].as_py(), np.int32)), row["doc_ids"].values,
                     pa.array(starts + row["first_token"].as_py()), pa.array(lengths),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["part", "doc_id", "start", "n_tokens", "token_ids"])

    docs = blocks.select("part", "first_token", "n_tokens", "doc_ids", "lengths", "id_table", "control", "data").mapInArrow(
        run, "part int, doc_id long, start long, n_tokens long, token_ids binary")
    # One row for each partition that wrote the file, so a broadcast is small and the ids needn't be shuffled.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return docs.join(F.broadcast(parts), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "token_ids")


def file_order(docs: DataFrame) -> list[Column | str]:
    """Keys that keep the order in which a Parquet folder was written; ``doc_id`` for other tables."""
    if not docs.inputFiles():
        return ["doc_id"]
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    return [F.coalesce(part.try_cast("int"), F.lit(0)), F.col("_metadata.file_name"), F.col("_metadata.row_index")]


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``documents`` as a token file in order of ``doc_id`` and return what it holds of each."""
    blocks = written(token_blocks(read_table(spark, tables_dir, "documents"), default_tokenizer()), "tokens")
    return read_token_blocks(blocks).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
