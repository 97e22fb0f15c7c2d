"""Ranked search of documents by the words of many queries at once.

Documents are indexed in blocks. A posting row holds one term of one block: the
documents with it and how often each has it. Terms are divided among a few
owners by how common they are, rare ones first.

Queries travel in bundles. A bundle meets every block, and for each of these
pairs it carries the scores so far, a sparse list of documents for each query.
It passes through the owners one after the other: each stage brings the pair
together with the owner's postings of that block (a cogroup) and adds their
contributions as whole numbers. After the last stage each pair has its best
documents, of which the best of all blocks remain.

A stage drops a document's score if the terms still to come can't lift it to
the k-th best of its block. Those k documents stay ahead, so no result changes.

Work and memory of a task are bounded by the size of a block and of a bundle,
whatever the number of documents, of queries, or of documents with a common word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchkit.llm.tables import written
from batchkit.llm.words import ALPHANUMERIC, hash_words, slices
from batchkit.tables import read_table

#: A term belongs to the first owner for which ``df * share < documents``; the last one has the rest.
OWNER_SHARES = (50, 6)
#: About so many queries make a bundle.
BUNDLE = 128
#: Up to so many query terms are sent to all tasks; beyond it every term is indexed and joined.
MOST_SENT_TERMS = 1 << 18
_BLOCK_BYTES = 1 << 23
#: No occurrences of a term contribute more than its weight times this.
_MOST_FOR_TERM = 1_000_000
_PAIRS = ("bundle int, block long, doc_ids array<long>, lengths binary, reserves array<array<long>>, "
          "places binary, scores binary")
_PAIR_SCHEMA = pa.schema([("bundle", pa.int32()), ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.binary()),
                          ("reserves", pa.list_(pa.list_(pa.int64()))), ("places", pa.binary()), ("scores", pa.binary())])


def _item_terms(items: DataFrame) -> DataFrame:
    """``(item_id, term)`` for each different term of each item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = hash_words(batch.column("text"), ALPHANUMERIC)
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(words.texts)),
                                              pa.array(words.hashes.view(np.int64))], ["item_id", "term"])

    id_type = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(run, f"item_id {id_type}, term long").distinct()


def index_terms(docs: DataFrame, terms: np.ndarray | None = None) -> DataFrame:
    """An inverted index of ``docs(doc_id, text)`` in blocks of consecutive rows.

    A row ``(block, term, n_docs, n_terms, docs, counts, doc_ids)`` has the
    places within the block of the documents with a term, and its occurrences
    in each, as 32-bit integers. The row without a term has the block's
    documents and their lengths in terms. With ``terms``, sorted hashes, only
    these are indexed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches, max_bytes=_BLOCK_BYTES)):
            words = hash_words(batch.column("text"), ALPHANUMERIC)
            lengths = words.counts
            sought = np.unique(words.hashes) if terms is None else terms
            at = np.searchsorted(sought, words.hashes)
            found = np.flatnonzero(at < len(sought))
            found = found[sought[at[found]] == words.hashes[found]]
            pairs, counts = np.unique(at[found] * batch.num_rows + words.texts[found], return_counts=True)
            which, places = np.divmod(pairs, max(batch.num_rows, 1))
            starts = np.flatnonzero(np.diff(which, prepend=-1))
            sizes = np.diff(np.append(starts, len(which)))
            ends = np.append(starts, len(which)) * 4

            def packed(values: np.ndarray) -> pa.Array:
                buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values.astype("<u4"))]
                return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

            block = TaskContext.get().partitionId() << 32 | number
            yield pa.RecordBatch.from_pydict(
                {"block": [block], "term": [None], "n_docs": [int((lengths > 0).sum())], "n_terms": [int(lengths.sum())],
                 "docs": [b""], "counts": [lengths.astype("<u4").tobytes()], "doc_ids": [batch.column("doc_id").to_pylist()]},
                schema=_POSTINGS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(starts), block)), pa.array(sought[which[starts]].view(np.int64)), pa.array(sizes),
                 pa.array(np.add.reduceat(counts, starts) if len(starts) else sizes), packed(places), packed(counts),
                 pa.nulls(len(starts), pa.list_(pa.int64()))], schema=_POSTINGS)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "block long, term long, n_docs long, n_terms long, docs binary, counts binary, doc_ids array<long>")


_POSTINGS = pa.schema([("block", pa.int64()), ("term", pa.int64()), ("n_docs", pa.int64()), ("n_terms", pa.int64()),
                       ("docs", pa.binary()), ("counts", pa.binary()), ("doc_ids", pa.list_(pa.int64()))])


def _best(scores: np.ndarray, count: int) -> np.ndarray:
    """For each row of scores the ``count``-th highest, 0 if there aren't so many."""
    if scores.shape[1] < count:
        return np.zeros(len(scores), np.int64)
    return np.partition(scores, scores.shape[1] - count, axis=1)[:, -count]


def _add_stage(pair: pa.Table, postings: pa.Table, documents: int, terms: int) -> tuple[dict, np.ndarray]:
    """One pair of bundle and block, and its scores with the postings' contributions added."""
    row = pair.to_pylist()[0]
    lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
    scores = np.zeros((len(row["reserves"][0]), len(lengths)), np.int64)
    scores.reshape(-1)[np.frombuffer(row["places"], "<i8")] = np.frombuffer(row["scores"], "<i8")
    spread = 10 + 90 * lengths * documents // max(terms, 1)
    for docs, counts, items, weight in zip(*(postings.column(name) for name in ("docs", "counts", "items", "weight"))):
        docs, counts = (np.frombuffer(x.as_buffer(), "<u4").astype(np.int64) for x in (docs, counts))
        gained = weight.as_py() * (1_000_000_000 * counts // (1000 * counts + 8 * spread[docs]))
        scores[items.values.to_numpy()[:, None], docs] += gained
    return row, scores


def _later_at(stage: int) -> Callable[[Column], Column]:
    return lambda item: item["later"][stage]


def ranked_documents(docs: DataFrame, items: DataFrame, *, count: int = 10) -> DataFrame:
    """The ``count`` best documents for each item: ``(item_id, rank, doc_id, score)``.

    ``docs`` needs ``doc_id``, a whole number, and ``text``; ``items`` needs
    ``item_id`` and ``text``. Terms are runs of letters, digits and characters
    outside ASCII, with A-Z lower-cased. With N documents that have a term, L
    terms in all of them and df documents with a term, its weight is
    ``floor(1000 ln((2N + 2) / (2df + 1)))``. A document of n terms, tf of them
    this one, gains ``weight * (10^9 tf div (1000 tf + 8m))``, where m is
    ``10 + (90 n N div L)``.

    Only scores above 0 count; equal ones are ordered by ``doc_id``, nulls last.
    Rows that repeat an ``item_id`` are one item with the terms of all. Items
    and documents without terms, empty and null texts among them, have no
    results. Every row of ``docs`` is a document, repeated ones too.
    """
    item_terms = written(_item_terms(items), "item-terms")
    names = item_terms.select("item_id").distinct()
    bundles = -(-max(names.count(), 1) // BUNDLE)
    bundle = F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int")
    place = F.row_number().over(Window.partitionBy("bundle").orderBy("item_id")) - 1
    names = written(names.withColumn("bundle", bundle).withColumn("item", place), "items")

    sought = item_terms.select("term").distinct()
    few = sought.limit(MOST_SENT_TERMS + 1).count() <= MOST_SENT_TERMS
    hashes = np.sort(np.array([r.term for r in sought.collect()], np.int64).view(np.uint64)) if few else None
    index = written(index_terms(docs, hashes), "postings")
    documents, terms = index.where("term is null").agg(F.coalesce(F.sum("n_docs"), F.lit(0)),
                                                       F.coalesce(F.sum("n_terms"), F.lit(0))).first()

    df, total = F.sum("n_docs"), F.lit(documents)
    owner = F.coalesce(*[F.when(df * share < total, i) for i, share in enumerate(OWNER_SHARES)], F.lit(len(OWNER_SHARES)))
    weights = index.where("term is not null").groupBy("term").agg(
        F.floor(1000 * F.log((2 * total + 2) / (2 * df + 1))).alias("weight"), owner.alias("owner"))
    weighed = item_terms.join(weights, "term").alias("t").join(
        names.alias("n"), F.col("t.item_id").eqNullSafe(F.col("n.item_id"))).select("bundle", "item", "term", "weight", "owner")
    weighed = written(weighed.where("weight > 0"), "weights")
    owned = weighed.groupBy("bundle", "term", "weight", "owner").agg(F.collect_list("item").alias("items"))
    postings = index.where("term is not null").join(F.broadcast(owned) if few else owned, "term").select(
        "bundle", "block", "docs", "counts", "items", "weight", "owner").toDF("bundle", "block", "docs", "counts", "items", "weight", "owner")

    # What the owners after each stage can still add to each item of a bundle.
    later = [F.coalesce(F.sum(F.when(F.col("owner") > stage, F.col("weight"))), F.lit(0)) * _MOST_FOR_TERM
             for stage in range(len(OWNER_SHARES) + 1)]
    reserves = names.join(weighed, ["bundle", "item"], "left").groupBy("bundle", "item").agg(F.array(*later).alias("later"))
    reserves = reserves.groupBy("bundle").agg(F.array_sort(F.collect_list(F.struct("item", "later"))).alias("all")).select(
        "bundle", F.array(*[F.transform("all", _later_at(stage)) for stage in range(len(later))]).alias("reserves"))

    nothing = F.lit(b"")
    pairs = (index.where("term is null").withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))))
             .join(reserves, "bundle").select("bundle", "block", "doc_ids", F.col("counts").alias("lengths"), "reserves",
                                              nothing.alias("places"), nothing.alias("scores")))

    def stage_of(number: int):
        def add(pair: pa.Table, owned_postings: pa.Table) -> pa.Table:
            row, scores = _add_stage(pair, owned_postings, documents, terms)
            reserve = np.array(row["reserves"][number])
            open_scores = (scores > 0) & (scores + reserve[:, None] >= _best(scores, count)[:, None])
            places = np.flatnonzero(open_scores)
            row |= {"places": places.astype("<i8").tobytes(), "scores": scores.reshape(-1)[places].astype("<i8").tobytes()}
            return pa.Table.from_pylist([row], schema=_PAIR_SCHEMA)
        return add

    def select(pair: pa.Table, owned_postings: pa.Table) -> pa.Table:
        row, scores = _add_stage(pair, owned_postings, documents, terms)
        item, place = np.nonzero((scores > 0) & (scores >= _best(scores, count)[:, None]))
        ids = pair.column("doc_ids").combine_chunks().values.take(pa.array(place))
        order = np.lexsort((ids.fill_null(np.iinfo(np.int64).max).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False),
                            -scores[item, place], item))
        rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        order = order[rank < count]
        return pa.table({"bundle": pa.array(np.full(len(order), row["bundle"], np.int32)), "item": pa.array(item[order], pa.int32()),
                         "doc_id": ids.take(pa.array(order)), "score": pa.array(scores[item, place][order])})

    key = ["bundle", "block"]
    last = len(OWNER_SHARES)
    for number in range(last + 1):
        both = pairs.groupBy(*key).cogroup(postings.where(F.col("owner") == number).groupBy(*key))
        pairs = (both.applyInArrow(stage_of(number), _PAIRS) if number < last
                 else both.applyInArrow(select, "bundle int, item int, doc_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("bundle", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    best = pairs.withColumn("rank", rank).where(F.col("rank") <= count)
    return best.join(names, ["bundle", "item"]).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each ``benchmark`` item best, of all ``documents``."""
    return ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
