"""Long passages that occur in several documents, found with a sparse suffix array.

A word belongs to a repeated passage if some window of 50 words around it stands
in another document too. Each window belongs to the place in it whose next 25
words have the smallest hash. Equal windows choose the same place, so only the
suffixes that begin at such places have to be kept, and of those only the ones
whose first 25 words several documents have.

The kept suffixes are sorted across the cluster and compared with their
neighbours. A match is extended to the right along the suffix and to the left
by the windows that begin before the place. No other suffix agrees with more
words to the right than a neighbour does, which rules out most windows that
match nothing. What can stay open is a window whose words to the right match
while the neighbours have other words before the place, as around a phrase of
very many documents. Those windows are compared by a grouped aggregation with
all windows at equal places, so what is found depends neither on the order of
the texts nor on how many share a stretch.

Stretches are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchkit.llm.tables import written
from batchkit.llm.words import Words, hash_words, mix, runs_of, slices
from batchkit.tables import read_table

#: Windows of one run at most, so that a long can mark which of them are repeated.
_RUN = 63
#: Bits of the largest filter, as a power of two. A fuller one lets more windows through, but never drops one.
_FILTER_POWER = 29
_BASE = 0x9E3779B97F4A7C15
_MERGED = "n_words long, passages array<struct<first_word: long, n_words: long>>"


def _stretches(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on, as far as there are so many."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    out, done, power, size = np.zeros(len(words), np.uint64), 0, words, 1
    while True:
        shift = np.uint64(pow(_BASE, size, 1 << 64))
        if length & size:
            n = len(words) - done - size + 1
            out = out[:n] * shift + power[done:done + n]
            done += size
        if done == length:
            return mix(out)
        power = power[:-size] * shift + power[size:]
        size *= 2


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Where the lowest of the ``width`` values from each place on stands, the first of equal ones."""
    lower = lambda a, b: np.where(values[b] < values[a], b, a)
    places, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        places = lower(places[:-step], places[step:])
        size += step
    return places


def _runs(words: Words, passage: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where windows begin, which of them begin a run, each run's place, and the hash of the words there."""
    starts = runs_of(words.offsets, passage)
    if not len(starts):
        return starts, starts, starts, np.zeros(0, np.uint64)
    half = (passage + 1) // 2
    keys = _stretches(words.hashes, half)
    places = _lowest(keys, passage - half + 1)[starts]
    begins = np.concatenate([[True], places[1:] != places[:-1]])
    within = np.arange(len(starts)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]
    firsts = np.flatnonzero(within % _RUN == 0)
    return starts, firsts, places[firsts], keys[places[firsts]]


def _shared_stretches(docs: DataFrame, passage: int) -> np.ndarray:
    """A filter of one bit for each hash, set for the stretches at windows' places that several rows have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1 << 21):
            words = hash_words(batch.column("text"))
            starts, firsts, _, keys = _runs(words, passage)
            rows = np.searchsorted(words.offsets, starts[firsts], "right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("row").take(pa.array(rows))], ["key", "row"])

    keys = docs.select("row", "text").mapInArrow(run, "key long, row long")
    shared = written(_in_several(keys.select("key", F.col("row").alias("least"), F.col("row").alias("most")), "key"), "shared-stretches")
    bits = 1 << min(_FILTER_POWER, max(10, (16 * shared.count()).bit_length()))
    bit = F.col("key").bitwiseAND(F.lit(bits - 1))
    table = shared.groupBy(F.shiftright(bit, 6).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits")).toArrow()
    out = np.zeros(bits // 64, np.uint64)
    out[table.column("at").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    return out


def _in_several(table: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that stand in more than one row of the texts."""
    return table.groupBy(key).agg(F.min("least").alias("least"), F.max("most").alias("most")).where("least < most").select(key)


def _windows(docs: DataFrame, passage: int, kind: str) -> DataFrame:
    """Runs of windows whose places have a shared stretch, with a hash of each run's content and of each window."""
    sent = docs.sparkSession.sparkContext.broadcast(_shared_stretches(docs, passage))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = sent.value
        for batch in slices(batches, max_bytes=1 << 21):
            words = hash_words(batch.column("text"))
            starts, firsts, places, keys = _runs(words, passage)
            bit = keys & np.uint64(64 * len(shared) - 1)
            kept = (shared[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
            sizes = np.diff(np.append(firsts, len(starts)))
            windows = _stretches(words.hashes, passage)[starts[np.repeat(kept, sizes)]]
            firsts, sizes, places, keys = starts[firsts[kept]], sizes[kept], places[kept], keys[kept]
            ends = np.cumsum(sizes)
            # The first and the last window of a run overlap, so they hold all its words.
            content = mix(windows[ends - sizes] + mix(windows[ends - 1] + sizes.astype(np.uint64)))
            rows = np.searchsorted(words.offsets, firsts, "right") - 1
            # The suffix goes on to the end of the run's last window, so that equal runs have equal suffixes.
            after = places[:, None] + np.arange((passage + 1) // 2, passage)
            inside = after < (firsts + sizes - 1 + passage)[:, None]
            after = np.where(inside, words.hashes[np.where(inside, after, 0)] if len(firsts) else 0, 0).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(content.view(np.int64)), batch.column("row").take(pa.array(rows)), batch.column("doc_id").take(pa.array(rows)),
                 pa.array(words.counts[rows]), pa.array(firsts - words.offsets[rows]),
                 pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(windows.view(np.int64))),
                 pa.array(keys.view(np.int64)), pa.array(places - firsts), pa.array([x.tobytes() for x in after], pa.binary())],
                ["content", "row", "doc_id", "n_words", "first", "windows", "key", "before", "after"])

    return docs.mapInArrow(run, f"content long, row long, doc_id {kind}, n_words long, first long, windows array<long>, "
                                "key long, before long, after binary")


def compare_neighbours(suffixes: pa.RecordBatch, passage: int, *, first: bool, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """For sorted suffixes, bits of the windows that a neighbour has too, and of those that another suffix may have.

    ``first`` and ``last`` tell that the suffixes before and after these aren't
    known, so that the outer ones may match anything there.
    """
    column = lambda name: suffixes.column(name).to_numpy(zero_copy_only=False)
    key, before, least, most = (column(name) for name in ("key", "before", "least", "most"))
    rest = passage - (passage + 1) // 2
    after = np.frombuffer(b"".join(suffixes.column("after").to_pylist()), np.uint32).reshape(len(key), rest)
    # To the right: words that neighbours have in common behind those of the key, or -1.
    common = np.where(key[1:] == key[:-1], np.cumprod(after[1:] == after[:-1], axis=1).sum(axis=1), -1)
    edge = lambda unknown: [rest if unknown else -1]
    common = np.maximum(np.concatenate([edge(first), common]), np.concatenate([common, edge(last)]))
    # To the left: windows by the number of their words before the place.
    sizes = suffixes.column("windows").value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(key)), sizes)
    at = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    windows, stands = np.zeros((len(key), rest + 1), np.int64), np.zeros((len(key), rest + 1), bool)
    windows[rows, before[rows] - at] = suffixes.column("windows").flatten().to_numpy()
    stands[rows, before[rows] - at] = True
    elsewhere = (key[1:] == key[:-1]) & (np.minimum(least[1:], least[:-1]) < np.maximum(most[1:], most[:-1]))
    same = (windows[1:] == windows[:-1]) & stands[1:] & stands[:-1] & elsewhere[:, None]
    found = np.repeat((least < most)[:, None], rest + 1, axis=1) & stands
    found[1:] |= same
    found[:-1] |= same
    possible = found | stands & (common >= 0)[:, None] & (np.arange(rest + 1) >= (rest - common)[:, None])

    def bits(marks: np.ndarray) -> np.ndarray:
        out = np.zeros(len(key), np.int64)
        row, words_before = np.nonzero(marks)
        np.add.at(out, row, np.int64(1) << (before[row] - words_before))
        return out

    return bits(found), bits(possible)


def _compared(contents: DataFrame, passage: int) -> DataFrame:
    """The distinct runs in the order of their suffixes, with what their neighbours tell about their windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: pa.RecordBatch, last: bool) -> pa.RecordBatch:
            found, possible = compare_neighbours(rows, passage, first=begun == 0, last=last)
            out = pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), pa.array(found), pa.array(possible)],
                                             [*kept, "found", "possible"])
            return out.slice(min(begun, 1), len(rows) - min(begun, 1) - (not last))

        # The last two rows are held back: one still lacks its next neighbour, the other is that one's neighbour.
        held, begun = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks().to_batches()[0]
            if len(rows) > 1:
                yield result(rows, last=False)
                begun = 1
            held = rows.slice(max(0, len(rows) - 2))
        if held:
            yield result(held, last=True)

    kept = ["content", "key", "least", "most", "windows"]
    order = contents.repartitionByRange("key", "after").sortWithinPartitions("key", "after")
    return order.mapInArrow(run, "content long, key long, least long, most long, windows array<long>, found long, possible long")


def _merged(found: DataFrame, passage: int, kind: str) -> DataFrame:
    """One row for each document, its overlapping and touching windows joined."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs")
            numbers = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy())
            first, repeated = (x.to_numpy() for x in runs.flatten().flatten())
            which, bit = np.nonzero(repeated[:, None] >> np.arange(_RUN) & 1)
            numbers, starts = numbers[which], first[which] + bit
            order = np.lexsort((starts, numbers))
            numbers, starts = numbers[order], starts[order]
            begins = np.flatnonzero(np.concatenate([[True], (numbers[1:] != numbers[:-1]) | (starts[1:] > starts[:-1] + passage)]))
            lasts = np.append(begins[1:], len(starts)) - 1
            passages = pa.StructArray.from_arrays([pa.array(starts[begins]), pa.array(starts[lasts] - starts[begins] + passage)],
                                                  ["first_word", "n_words"])
            offsets = np.searchsorted(numbers[begins], np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"),
                                              pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), passages)],
                                             ["doc_id", "n_words", "passages"])

    return found.mapInArrow(run, f"doc_id {kind}, {_MERGED}")


def repeated_passages(docs: DataFrame, *, passage: int = 50) -> DataFrame:
    """Stretches of ``passage`` words or more that a document shares with another one.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``(doc_id, n_words,
    passages)`` for the documents that have such stretches; ``passages`` holds
    their first words, counted from 0, and lengths. Words are separated by
    blanks and ASCII letters count in lower case.

    Texts that are null or shorter than ``passage`` have none, nor do
    repetitions within one document count. Rows that repeat a ``doc_id`` are
    different documents.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    runs = written(_windows(docs, passage, kind), "window-runs")
    contents = runs.groupBy("content").agg(F.min("row").alias("least"), F.max("row").alias("most"),
                                           *(F.first(c).alias(c) for c in ("windows", "key", "before", "after")))
    compared = written(_compared(contents, passage), "compared-suffixes")
    unsettled = compared.where("found != possible").select("key").distinct()
    windows = (compared.join(unsettled, "key", "left_semi").select("content", "least", "most", "possible", F.posexplode("windows").alias("at", "window"))
               .where(F.call_function("getbit", "possible", "at") == 1))
    repeated = written(_in_several(windows, "window"), "repeated-windows")
    marks = windows.join(repeated, "window").select(
        "content", F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at")).alias("found"))
    marks = written(marks.union(compared.where("found != 0").select("content", "found")).groupBy("content").agg(
        F.bit_or("found").alias("repeated")), "repeated-runs")
    found = runs.select("content", "row", "doc_id", "n_words", "first").join(marks, "content").groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.collect_list(F.struct("first", "repeated")).alias("runs"))
    return _merged(found.drop("row"), passage, kind)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that ``documents`` share with each other."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
