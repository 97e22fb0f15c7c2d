"""How document filters interact: what each one removes in any order of all of them.

Filters are judged once for each document, as bits of a mask of the filters it
fails. Documents with equal masks behave alike, so each part of the corpus comes
down to 32 cells of counts for five filters, however many documents it has.

A walk in Gray-code order then visits every set of active filters by switching
one filter at a time. Each cell counts its active failures, and the running
survivors change only for cells whose counter leaves or reaches zero. The 32
states hold the survivors of every set; a step of any order is the difference
between two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchkit.llm.tables import written
from batchkit.llm.words import UNSPACED, hash_words, slices, text_bytes
from batchkit.tables import read_table

#: The filters in bit order: few words, repeated words, capital letters, code marks, copies.
FILTERS = "ABCDE"
#: What is counted of the documents in a cell and of the survivors of a set of filters.
COUNTS = ["docs", "good", "toxic"]
_MARKS = np.zeros(256, bool)
_MARKS[list(b"#$%&*|")] = True
_STATES = "part string, active int, docs long, good long, toxic long"
_STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_failures(texts: pa.Array) -> np.ndarray:
    """For each text a mask of the filters A to D that it fails.

    A: fewer than 50 words. B: fewer than 65 of 100 words distinct. C: more
    than 5 of 100 characters are capital letters A-Z. D: holds one of
    ``#$%&*|``. Words are separated by blanks and case-sensitive; a null text
    is empty.
    """
    words = hash_words(texts, UNSPACED, lower=False)
    counts, rows = words.counts, words.texts
    order = np.lexsort((words.hashes, rows))
    hashes, rows = words.hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    distinct = np.bincount(rows[new], minlength=len(counts))
    data, offsets = text_bytes(texts)

    def per_text(chosen: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(chosen), offsets))

    characters = np.diff(offsets) - per_text((data & 0xC0) == 0x80)
    fails = [counts < 50, 100 * distinct < 65 * counts,
             100 * per_text((data >= 65) & (data <= 90)) > 5 * characters, per_text(_MARKS[data]) > 0]
    return sum(fail.astype(np.int32) << bit for bit, fail in enumerate(fails))


def document_failures(docs: DataFrame, part: Column | str = "source") -> DataFrame:
    """``(doc_id, part, failed)`` of every row of ``docs(doc_id, text, ...)``.

    ``failed`` is the mask of the filters a document fails. It fails E if a
    smaller ``doc_id`` has an identical text anywhere in the table. A row
    without ``doc_id`` never fails E and makes no other fail it; rows that
    repeat the smallest ``doc_id`` of a text all pass. A null part is ''.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            masks = pa.array(text_failures(batch.column("text")), pa.int32())
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("doc_id", "part", "digest")), masks],
                                             ["doc_id", "part", "digest", "failed"])

    text = F.coalesce("text", F.lit(""))
    part = F.col(part) if isinstance(part, str) else part
    id_type = docs.schema["doc_id"].dataType.simpleString()
    judged = docs.select("doc_id", F.coalesce(part.cast("string"), F.lit("")).alias("part"),
                         F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), text.alias("text")).mapInArrow(
        run, f"doc_id {id_type}, part string, digest binary, failed int")
    judged = written(judged, "failures")
    # A text's copies are many, but a digest together with a doc_id is not, so no task gets a whole group.
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return judged.join(firsts, ["digest", "doc_id"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0)).alias("failed"))


def survivors(failed: np.ndarray, counts: np.ndarray, filters: int = len(FILTERS)) -> np.ndarray:
    """For every set of active filters, as a mask, the sums of ``counts`` of the cells that pass it.

    ``failed`` holds the mask of each cell and ``counts`` a row for each.
    """
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    active_failures = np.zeros(len(failed), np.int64)
    running, active = counts.sum(axis=0), 0
    states[0] = running
    for i in range(1, 1 << filters):
        switched = i & -i  # consecutive Gray codes differ in the lowest set bit of their number
        active ^= switched
        failing = (failed & switched) > 0
        if active & switched:
            running = running - counts[failing & (active_failures == 0)].sum(axis=0)
            active_failures += failing
        else:
            active_failures -= failing
            running = running + counts[failing & (active_failures == 0)].sum(axis=0)
        states[active] = running
    return states


def filter_states(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, active, docs, good, toxic)``: what survives each of the 32 sets of filters.

    ``failures`` is the result of :func:`document_failures`; ``labels(doc_id,
    quality, toxic)`` tells which documents are good or toxic. A document with
    several labels is good or toxic if any of them says so.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    cells = failures.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))

    def walk(part: pd.DataFrame) -> pd.DataFrame:
        states = pd.DataFrame(survivors(part["failed"].to_numpy(), part[COUNTS].to_numpy()), columns=COUNTS)
        return states.assign(part=part["part"].iloc[0], active=range(len(states)))[["part", "active", *COUNTS]]

    return cells.groupBy("part").applyInPandas(walk, _STATES)


def order_steps(states: np.ndarray, filters: str = FILTERS) -> pd.DataFrame:
    """Every step of every order of the filters, as differences between states."""
    bits = {name: 1 << i for i, name in enumerate(filters)}
    docs, everything = states[:, 0], len(states) - 1
    rows = []
    for order in permutations(filters):
        active = 0
        for step, name in enumerate(order, 1):
            before, active = active, active | bits[name]
            removed, good, toxic = states[before] - states[active]
            fails = docs[0] - docs[bits[name]]
            unique = docs[everything ^ bits[name]] - docs[everything]
            rows.append(("".join(order), step, name, docs[active], removed, fails - removed, unique, good, toxic))
    steps = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails",
                                        "good_lost", "toxic_lost"])
    steps["shapley"] = steps.groupby("filter")["removed"].transform("sum")
    return steps.drop(columns="filter")


def filter_orders(states: DataFrame) -> DataFrame:
    """What each filter removes at its step, for every part and each of the 120 orders.

    ``removed`` documents leave at this step, ``redundant`` ones fail its
    filter but left earlier, and ``unique_fails`` fail no other. ``shapley`` is
    the sum of what the filter removes over all orders.
    """
    def steps(part: pd.DataFrame) -> pd.DataFrame:
        found = order_steps(part.sort_values("active")[COUNTS].to_numpy())
        return found.assign(part=part["part"].iloc[0])[[name.split()[0] for name in _STEPS.split(", ")]]

    return states.groupBy("part").applyInPandas(steps, _STEPS)


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interaction of all filters over ``documents``, for each source."""
    failures = document_failures(read_table(spark, tables_dir, "documents"))
    return filter_orders(filter_states(failures, read_table(spark, tables_dir, "labels")))
