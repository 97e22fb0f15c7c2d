"""Exact search for the vectors with the largest inner products, by branch and bound.

Vectors are compared as integers, so scores are exact. A task takes one block
of queries and one block of candidates, the latter with one row per dimension.
It adds up the products a few dimensions at a time. What the dimensions still
to come can add is at most the product of the two remaining lengths
(Cauchy-Schwarz), so candidates that can't reach the best ``k`` any more are
dropped and the rest are packed together for the next dimensions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchkit.llm.tables import written
from batchkit.tables import read_table

_STEP = 16


def best_products(queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, ids: np.ndarray,
                  k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the numbers and scores of its ``k`` best candidates, ties to smaller ``ids``.

    ``own`` is the number of the candidate that is the query itself, or -1.
    """
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    if largest < 2**53:  # whole numbers that float64 adds exactly, and faster
        queries, candidates = queries.astype(np.float64), candidates.astype(np.float64)
    order = np.argsort(-np.square(candidates.astype(np.float64)).sum(axis=0), kind="stable")
    parts = [order[i:i + _STEP] for i in range(0, len(order), _STEP)]
    columns = [np.ascontiguousarray(candidates[:, p].T) for p in parts]

    def remaining(vectors: np.ndarray) -> np.ndarray:
        squares = [np.square(vectors[:, p].astype(np.float64)).sum(axis=1) for p in parts]
        return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])

    of_queries, of_candidates = remaining(queries), remaining(candidates)
    found = []
    for q, query in enumerate(queries):
        alive = np.arange(len(candidates))
        if own[q] >= 0:
            alive = np.delete(alive, own[q])
        scores = np.zeros(len(alive), candidates.dtype)
        for step, part in enumerate(parts):
            whole = len(alive) > len(candidates) // 2
            products = query[part] @ columns[step] if whole else query[part] @ columns[step][:, alive]
            scores = scores + (products[alive] if whole else products)
            if step + 1 < len(parts) and len(alive) > k:
                open_part = of_queries[step + 1, q] * of_candidates[step + 1, alive] * (1 + 1e-9) + 1e-6
                reached = np.partition(scores - open_part, len(alive) - k)[len(alive) - k]
                keep = scores + open_part >= reached
                alive, scores = alive[keep], scores[keep]
        if len(alive) > k:
            keep = scores >= np.partition(scores, len(alive) - k)[len(alive) - k]
            alive, scores = alive[keep], scores[keep]
        best = np.lexsort((ids[alive], -scores))[:k]
        found.append((alive[best], scores[best].astype(np.int64)))
    return found


def nearest_vectors(vectors: DataFrame, is_query: Column, *, k: int = 5, scale: int = 256,
                    query_block: int = 1024, candidate_block: int = 16384) -> DataFrame:
    """The ``k`` best partners of every query among all other rows of ``vectors(vec_id, embedding)``.

    Each component ``x`` counts as ``floor(scale * x)``. Returns ``(query_id,
    rank, vec_id, score)`` with ranks from 1; equal scores go to the smaller
    ``vec_id``, and there are fewer rows where fewer partners exist.

    Rows whose vector is null or holds null or non-finite components take no
    part, nor do rows without a ``vec_id``. Vectors are compared with those of
    their own length. Rows that repeat a ``vec_id`` are separate vectors and
    can be each other's partners. Scores have to fit a long.

    Queries and candidates are dealt to blocks by row, whatever their values;
    every pair of blocks is a task's work of bounded size.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = written(vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
                   .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
                           F.size("embedding").alias("dims"), whole.alias("vector"), is_query.alias("is_query")), "vectors")
    counts = rows.agg(F.count("*"), F.count_if("is_query")).first()
    candidate_blocks, query_blocks = -(-counts[0] // candidate_block) or 1, -(-counts[1] // query_block) or 1
    number = F.xxhash64("row")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["row", "vec_id", "vector", "dims"]
    queries = rows.where("is_query").select(*columns, F.pmod(number, F.lit(query_blocks)).cast("int").alias("q"),
                                            every(candidate_blocks).alias("c"))
    candidates = rows.select(*columns, F.pmod(number, F.lit(candidate_blocks)).cast("int").alias("c"),
                             every(query_blocks).alias("q"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows and right.num_rows:
            a, b = (np.stack(t.column("vector").to_numpy()) for t in (left, right))
            order = np.argsort(right.column("row").to_numpy())
            places = np.searchsorted(right.column("row").to_numpy(), left.column("row").to_numpy(), sorter=order)
            places = order[np.minimum(places, len(order) - 1)]
            own = np.where(right.column("row").to_numpy()[places] == left.column("row").to_numpy(), places, -1)
            ids = right.column("vec_id").to_numpy()
            found = best_products(a, b, own, ids, k)
            sizes = [len(x) for x, _ in found]
            result = [np.repeat(left.column("row").to_numpy(), sizes), np.repeat(left.column("vec_id").to_numpy(), sizes),
                      ids[np.concatenate([x for x, _ in found])], np.concatenate([s for _, s in found])]
        else:
            result = [np.zeros(0, np.int64)] * 4
        return pa.table(result, names=["row", "query_id", "vec_id", "score"])

    keys = ["dims", "q", "c"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(
        search, "row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of every 50th of the ``embeddings``, among all of them."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
