"""Benchmark passages in documents: Wu-Manber multi-pattern search over words.

Every window of ten consecutive words of a benchmark item is a pattern. The
search looks at the last two words of a possible occurrence first. A shift
table tells for each such block how far the search may move on because no
pattern has the block nearer to its end. Where the shift is zero, the block
selects the bucket of patterns that end with it, and a comparison of all words
confirms an occurrence. Many documents advance at once, each at its own pace.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from batchkit.llm.tables import fresh_name, written
from batchkit.llm.words import ALPHANUMERIC, Words, hash_words, runs_of, slices
from batchkit.tables import read_table

#: A searcher takes its place in the text in stretches of this many words.
_STRETCH = 1024
_FOUND = "n_words long, passages array<struct<first_word: long, n_words: long>>, item_ids array<string>"


@dataclass(frozen=True)
class Patterns:
    """Search tables for distinct patterns of the same number of words."""

    words: np.ndarray  #: a row of word hashes for each pattern, ordered by last block
    items: np.ndarray  #: item numbers, those of each pattern together
    item_offsets: np.ndarray
    shifts: np.ndarray  #: by block
    buckets: np.ndarray  #: by block, where the patterns that end with it begin

    @property
    def length(self) -> int:
        return self.words.shape[1]


def _blocks(last: np.ndarray, before: np.ndarray, size: int) -> np.ndarray:
    """The table index of the block that ends with ``last``."""
    return ((last + before * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - size)).astype(np.int64)


def _block_at(words: np.ndarray, ends: np.ndarray, length: int, bits: int) -> np.ndarray:
    return _blocks(words[ends], words[ends - 1] if length > 1 else np.uint64(0), bits)


def build_patterns(texts: pa.Array, window: int) -> list[Patterns]:
    """Search tables for all windows of the items; a shorter item is one pattern."""
    words = hash_words(texts, ALPHANUMERIC)
    counts = words.counts
    found = []
    for length in sorted({min(int(n), window) for n in counts if n}):
        chosen = np.where((counts == length) | ((counts > length) & (length == window)), counts, 0)
        keep = np.repeat(chosen > 0, counts)
        part = Words(words.hashes[keep], np.concatenate([[0], np.cumsum(chosen)]))
        starts = runs_of(part.offsets, length)
        rows, number = np.unique(part.hashes[starts[:, None] + np.arange(length)], axis=0, return_inverse=True)
        pairs = np.unique(np.stack([number.ravel(), part.texts[starts]], axis=1), axis=0)
        bits = min(22, max(10, math.ceil(math.log2(8 * rows.size))))
        last = _blocks(rows[:, -1], rows[:, -2] if length > 1 else np.uint64(0), bits)
        order = np.argsort(last, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        pairs = pairs[np.argsort(place[pairs[:, 0]], kind="stable")]
        shifts = np.full(1 << bits, max(1, length - 1), np.int16)
        for end in range(min(1, length - 1), length):
            block = _blocks(rows[:, end], rows[:, end - 1] if length > 1 else np.uint64(0), bits)
            shifts[block] = np.minimum(shifts[block], length - 1 - end)
        found.append(Patterns(rows[order], pairs[:, 1], np.searchsorted(place[pairs[:, 0]], np.arange(len(rows) + 1)),
                              shifts, np.searchsorted(last[order], np.arange((1 << bits) + 1))))
    return found


def occurrences(words: Words, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """First words and pattern numbers of all occurrences."""
    length, bits = patterns.length, int(math.log2(len(patterns.shifts)))
    long_enough = words.counts >= length
    first, stop = words.offsets[:-1][long_enough] + length - 1, words.offsets[1:][long_enough]
    pieces = -(-(stop - first) // _STRETCH)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    ends = np.repeat(first, pieces) + within * _STRETCH
    stops = np.minimum(ends + _STRETCH, np.repeat(stop, pieces))
    candidates = [np.zeros(0, np.int64)]
    while len(ends):
        shifts = patterns.shifts[_block_at(words.hashes, ends, length, bits)]
        candidates.append(ends[shifts == 0])
        ends = ends + np.maximum(shifts, 1)
        ends, stops = ends[ends < stops], stops[ends < stops]
    ends = np.concatenate(candidates)
    block = _block_at(words.hashes, ends, length, bits)
    sizes = patterns.buckets[block + 1] - patterns.buckets[block]
    number = np.repeat(patterns.buckets[block], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts = np.repeat(ends, sizes) - length + 1
    for i in range(length):
        same = words.hashes[starts + i] == patterns.words[number, i]
        starts, number = starts[same], number[same]
    return starts, number


def _search(batch: pa.RecordBatch, text: str, tables: list[Patterns], names: list[str | None],
            earlier: tuple[pa.Array, pa.Array] | None) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Word count, merged spans and item ids of each text, with what was found earlier."""
    words = hash_words(batch.column(text), ALPHANUMERIC)
    change = np.zeros(len(words.hashes) + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(batch.num_rows)]
    if earlier:
        for row, (spans, ids) in enumerate(zip(earlier[0].to_pylist(), earlier[1].to_pylist())):
            items[row].update(ids)
            for span in spans:
                change[words.offsets[row] + span["first_word"]] += 1
                change[words.offsets[row] + span["first_word"] + span["n_words"]] -= 1
    for patterns in tables:
        starts, number = occurrences(words, patterns)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + patterns.length, -1)
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        for row, pattern in np.unique(np.stack([rows, number], axis=1), axis=0):
            found = patterns.items[patterns.item_offsets[pattern]:patterns.item_offsets[pattern + 1]]
            items[row].update(names[i] for i in found if names[i] is not None)
    inside = np.cumsum(change)[:-1] > 0
    edge = np.zeros(len(inside) + 1, bool)
    edge[words.offsets] = True
    first = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    last = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]])))
    offsets = np.searchsorted(first, words.offsets)
    rows = np.searchsorted(words.offsets, first, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(first - words.offsets[rows]), pa.array(last - first + 1)],
                                       ["first_word", "n_words"])
    return (pa.array(words.counts), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
            pa.array([sorted(x) for x in items], pa.list_(pa.string())))


def find_passages(docs: DataFrame, items: DataFrame, *, window: int = 10, text: str = "text",
                  max_item_chars: int = 64_000_000) -> DataFrame:
    """Find windows of benchmark ``items(item_id, text)`` in the texts of ``docs``.

    Words are runs of digits, letters and characters outside ASCII; ASCII
    letters count in lower case. Returns the columns of ``docs`` and
    ``n_words``, ``passages`` (the stretches of words inside any occurrence,
    merged) and ``item_ids`` (as sorted distinct strings). A name that ``docs``
    has already gets an underscore.

    A null text has no words. An item without words is found nowhere; one
    without an ``item_id`` marks words but isn't listed.

    The search tables of at most ``max_item_chars`` of item text are sent to
    the tasks at once. Larger benchmarks take further passes over the
    documents, each with its own share of the items.
    """
    named = items.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    chars = named.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = max(1, -(-chars // max_item_chars))
    columns = docs.columns
    found = StructType.fromDDL(_FOUND)
    names = [fresh_name(docs, name) for name in found.names]
    schema = StructType([*docs.schema, *(StructField(name, field.dataType) for name, field in zip(names, found))])
    for i in range(passes):
        share = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).toArrow()
        tables = build_patterns(share.column("text").combine_chunks(), window)
        sent = docs.sparkSession.sparkContext.broadcast((tables, share.column("item_id").to_pylist()))

        def run(batches: Iterator[pa.RecordBatch], sent=sent, again=i > 0) -> Iterator[pa.RecordBatch]:
            tables, ids = sent.value
            for batch in slices(batches, text):
                earlier = (batch.column(names[1]), batch.column(names[2])) if again else None
                found = _search(batch, text, tables, ids, earlier)
                kept = [batch.column(c) for c in range(len(columns))]
                yield pa.RecordBatch.from_arrays([*kept, *found], columns + names)

        docs = docs.mapInArrow(run, schema)
        if i + 1 < passes:
            docs = written(docs, "passages")
    return docs


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each of ``documents`` repeats items of ``benchmark``, and which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda total, span: total + span["n_words"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.size("passages") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents in which no window of a benchmark item occurs."""
    found = find_passages(docs, items, **options)
    passages = found.columns[len(docs.columns) + 1]
    return found.where(F.size(passages) == 0).select(*docs.columns)
