"""Interleave the documents of several sources in the proportions of target weights.

Documents are dealt to blocks within their source. With weight ``w``, block
``k`` of a source (from 0) may not come before place ``k / w`` and must come
before place ``(k + 1) / w``. Taking at every place the released block whose
deadline is earliest meets all deadlines (Pfair scheduling), so at every point
each source is less than one block away from its target.

With whole-number weights that order repeats after as many places as the
weights add up to. One period is worked out here; every document's place then
follows from its block number in a column expression.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchkit.llm.tables import fresh_name
from batchkit.tables import read_table


def one_period(weights: list[int]) -> list[int]:
    """The source at each of the ``sum(weights)`` places of a period."""
    total = sum(weights)
    waiting = [(0, -(-total // w), i, 0) for i, w in enumerate(weights) if w]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    order = []
    for place in range(total):
        while waiting and waiting[0][0] <= place:
            _, deadline, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, source, block))
        _, source, block = heapq.heappop(ready)
        order.append(source)
        if (block := block + 1) < weights[source]:
            heapq.heappush(waiting, (block * total // weights[source], -(-(block + 1) * total // weights[source]), source, block))
    return order


def plan_phases(blocks: list[int], shares: list[float], resolution: int) -> list[dict]:
    """Where the blocks of each source go: a row for each source in each phase.

    A phase ends when a source has no blocks left; the others go on in their
    proportions. Block ``b`` of a row stands at ``base + (b - first) // weight *
    period + places[(b - first) % weight]``.
    """
    left, done, base, rows = list(blocks), [0] * len(blocks), 0, []
    while any(left):
        total = sum(s for s, n in zip(shares, left) if n)
        weights = [max(1, round(resolution * s / total)) if n else 0 for s, n in zip(shares, left)]
        order, places = one_period(weights), [[] for _ in weights]
        for place, source in enumerate(order):
            places[source].append(place)
        length = 1 + min((n - 1) // w * len(order) + p[(n - 1) % w] for n, w, p in zip(left, weights, places) if n)
        for i, (weight, own) in enumerate(zip(weights, places)):
            taken = length // len(order) * weight + sum(p < length % len(order) for p in own)
            if taken:
                rows.append({"number": i, "phase_from": done[i], "phase_to": done[i] + taken, "weight": weight,
                             "period": len(order), "base": base, "places": own})
                done[i] += taken
                left[i] -= taken
        base += length
    return rows


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, *, block_docs: int = 64,
                resolution: int = 1000, source: str = "source") -> DataFrame:
    """Give every document its place in a mix of sources with the target ``weights``.

    Returns the columns of ``docs`` with ``block`` (within its source) and
    ``place`` (of that block in the whole mix); a name that ``docs`` has
    already gets an underscore. Sorting by ``place`` gives the mix.

    Weights are relative and rounded to parts of ``resolution``. Without
    ``weights`` each source has its number of documents as weight, so that all
    last to the end of the mix; a source that isn't named gets the smallest
    weight given. Documents with a null source form a source of their
    own. Every document has exactly one place: when a source runs out, the
    others go on in their proportions.

    A hash of ``doc_id`` and ``text`` deals documents to blocks of
    ``block_docs`` on average, so a source of any size is numbered without
    being gathered or sorted. The plan holds a period for each time a source
    runs out; it grows with the number of sources, not of documents.
    """
    counts = docs.groupBy(F.col(source).alias("of")).count().collect()
    counts.sort(key=lambda r: (r["of"] is not None, r["of"]))
    blocks = [-(-r["count"] // block_docs) for r in counts]
    weights = weights or {r["of"]: r["count"] for r in counts}
    least = min(weights.values(), default=1.0)
    shares = [float(weights.get(r["of"], least)) for r in counts]
    if min(shares, default=1.0) <= 0:
        raise ValueError("weights have to be greater than zero")
    spark = docs.sparkSession
    phases = [(counts[r["number"]]["of"], blocks[r["number"]], *list(r.values())[1:]) for r in plan_phases(blocks, shares, resolution)]
    kind = docs.schema[source].dataType.simpleString()
    plan = spark.createDataFrame(phases, f"of {kind}, blocks long, phase_from long, phase_to long, weight long, period long, "
                                         "base long, places array<long>")
    names = fresh_name(docs, "block"), fresh_name(docs, "place")
    draw = fresh_name(docs, "draw")
    own = docs.withColumn(draw, F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 31))).alias("docs")
    drawn = F.floor(F.col(f"docs.{draw}") * F.col("plan.blocks") / F.lit(1 << 31))
    joined = own.join(F.broadcast(plan.alias("plan")), F.col(f"docs.{source}").eqNullSafe(F.col("plan.of"))
                      & (drawn >= F.col("plan.phase_from")) & (drawn < F.col("plan.phase_to")))
    since = drawn - F.col("plan.phase_from")
    place = (F.col("plan.base") + F.floor(since / F.col("plan.weight")) * F.col("plan.period")
             + F.get("plan.places", (since % F.col("plan.weight")).cast("int")))
    return joined.select(*[F.col(f"docs.{c}") for c in docs.columns], drawn.alias(names[0]), place.alias(names[1]))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each of ``documents`` in a mix in which each source keeps its share of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", "block", "place")


def in_mixed_order(docs: DataFrame, weights: Mapping[str | None, float] | None = None, **options) -> DataFrame:
    """``docs`` sorted by place in the mix, and within a block by a hash; files written from it keep the order."""
    mixed = mix_sources(docs, weights, **options)
    place, within = mixed.columns[-1], fresh_name(mixed, "within")
    return (mixed.withColumn(within, F.xxhash64("doc_id", "text")).repartitionByRange(place, within)
            .sortWithinPartitions(place, within).select(*docs.columns))
