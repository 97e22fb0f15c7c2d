"""Stand-in text whose words are as frequent as in a given distribution.

Drawing from a distribution is a lookup: a number between 0 and the sum of all
weights falls into the stretch of one word. A corpus has more different words
than one task can hold, so the stretches are kept in two tables:

* Frequent words, of which there can't be more than ``frequent``, because each
  has at least that share of all weight. Their bounds are sent to every task.
* Buckets of all other words, each with a stretch as long as the weights in it.
  Numbers that fall into one are looked up where the bucket's words are.

Most draws are settled without a shuffle, and no group grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchkit.functions.draws import hash_bits
from batchkit.tables import stored

#: Words with at least this share of all weight (one in so many) are sent to every task.
FREQUENT = 1 << 16
#: Draws that a bucket of rare words gets, on average.
DRAWS_PER_BUCKET = 1 << 20


def weighted_text(lines: DataFrame, weights: DataFrame, *, seed: int, frequent: int = FREQUENT,
                  draws_per_bucket: int = DRAWS_PER_BUCKET) -> DataFrame:
    """``(line_id, words, text)``: for each line as many drawn words as it asks for.

    ``lines`` has ``line_id``, which must be unique, and ``words``, the number of
    words to draw. ``weights`` has each ``word`` once, with its ``weight``, a
    whole number; words of weight 0 are never drawn. Draws depend on the seed,
    the line and the place in it alone, so the order and partitions of either
    table don't change a text. Without any weight, all texts are empty.
    """
    weights = weights.where("weight > 0")
    total = weights.agg(F.sum("weight")).first()[0] or 0
    if not total:
        return lines.select("line_id", F.lit(0).cast("long").alias("words"), F.lit("").alias("text"))
    is_frequent = F.col("weight") * frequent >= total
    common = weights.where(is_frequent).collect()
    common.sort(key=lambda r: (-r["weight"], r["word"]))
    rest = total - sum(r["weight"] for r in common)
    buckets = -(-rest // draws_per_bucket)
    bucket = F.pmod(F.xxhash64("word"), F.lit(max(buckets, 1))).cast("int")
    rare = weights.where(~is_frequent).select(bucket.alias("bucket"), "word", "weight")
    sizes = np.zeros(buckets, np.int64)
    for row in rare.groupBy("bucket").agg(F.sum("weight").alias("weight")).collect():
        sizes[row["bucket"]] = row["weight"]
    bounds = np.cumsum(np.concatenate([np.array([r["weight"] for r in common], np.int64), sizes]))
    sent = lines.sparkSession.sparkContext.broadcast((bounds, pa.array([r["word"] for r in common], pa.string())))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds, words = sent.value
        for batch in batches:
            draws = batch.column("draws")
            numbers = draws.flatten().to_numpy()
            found = np.searchsorted(bounds, numbers, "right")
            buckets = found - len(words)
            chosen = words.take(pa.array(found, mask=buckets >= 0))
            offsets = pa.array(draws.offsets.to_numpy() - draws.offsets[0].as_py())
            before = np.concatenate([[0], bounds])[found]
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in
                     (chosen, np.maximum(buckets, -1).astype(np.int32), numbers - before)]
            yield pa.RecordBatch.from_arrays([batch.column("line_id"), *lists], ["line_id", "chosen", "buckets", "places"])

    id_type = lines.schema["line_id"].dataType.simpleString()
    number = F.sequence(F.lit(1), F.col("words").cast("int"))
    draws = F.when(F.col("words") > 0, F.transform(number, lambda i: F.pmod(hash_bits(seed, "word", F.col("line_id"), i), F.lit(total))))
    drawn = lines.select("line_id", F.coalesce(draws, F.array().cast("array<long>")).alias("draws")).mapInArrow(
        look_up, f"line_id {id_type}, chosen array<string>, buckets array<int>, places array<long>")
    if not buckets:
        return drawn.select("line_id", F.size("chosen").cast("long").alias("words"), F.array_join("chosen", " ").alias("text"))

    def look_up_rare(draws: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("word")
        at = np.searchsorted(np.cumsum(words.column("weight").to_numpy()), draws.column("place").to_numpy(), "right")
        return pa.table({"line_id": draws.column("line_id"), "position": draws.column("position"),
                         "word": words.column("word").take(pa.array(at))})

    drawn = stored(drawn, "drawn-words")
    open_draws = drawn.select("line_id", F.posexplode(F.arrays_zip("buckets", "places")).alias("position", "draw")).select(
        "line_id", "position", F.col("draw.buckets").alias("bucket"), F.col("draw.places").alias("place")).where("bucket >= 0")
    looked_up = open_draws.groupBy("bucket").cogroup(rare.groupBy("bucket")).applyInArrow(
        look_up_rare, f"line_id {id_type}, position int, word string")
    ordered = F.array_sort(F.collect_list(F.struct("position", "word")))
    rest_of_line = looked_up.groupBy("line_id").agg(F.transform(ordered, lambda x: x["word"]).alias("rare"))
    both = drawn.select("line_id", "chosen").join(rest_of_line, "line_id", "left")
    return both.mapInArrow(_fill_gaps, f"line_id {id_type}, chosen array<string>").select(
        "line_id", F.size("chosen").cast("long").alias("words"), F.array_join("chosen", " ").alias("text"))


def _fill_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the words of ``rare`` in the places where ``chosen`` has none, in order."""
    for batch in batches:
        chosen, words = batch.column("chosen"), batch.column("chosen").flatten()
        words = pc.replace_with_mask(words, words.is_null(), batch.column("rare").flatten())
        offsets = pa.array(chosen.offsets.to_numpy() - chosen.offsets[0].as_py())
        yield pa.RecordBatch.from_arrays([batch.column("line_id"), pa.ListArray.from_arrays(offsets, words)], ["line_id", "chosen"])
