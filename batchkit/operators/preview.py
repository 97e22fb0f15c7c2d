"""Part/part-supplier join and bounded previews per bucket.

The join emits the part's text once per supplier row (not a semi join).
Previews keep the first ``n`` items of each bucket in code-point order of
their text: a per-partition top-n runs before the shuffle
(``WindowGroupLimit``), so each bucket's exchange carries at most ``n`` rows
per task however large the bucket is.

Numbering every row of a bucket (:func:`number_within_groups`) does not put
a bucket in one task either: rows are range-partitioned on (bucket, text),
each partition numbers its own rows, and a small table of per-partition
counts gives every partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchkit.functions.render import pipe_line
from batchkit.functions.text import char_length
from batchkit.session import checkpoint_root

PART_COLUMNS = ["p_partkey", "p_name", "p_mfgr", "p_brand", "p_type", "p_size",
                "p_container", "p_retailprice", "p_comment"]


def part_text(columns: list[str] | None = None) -> Column:
    """A part's columns in table order joined by ``|``, null as an empty field."""
    return pipe_line([F.col(c) for c in (columns or PART_COLUMNS)])


def join_part_partsupp(parts: DataFrame, partsupp: DataFrame,
                       text: Column | None = None) -> DataFrame:
    """One ``(p_partkey, text)`` row per matching (part, part-supplier) pair."""
    rendered = parts.select("p_partkey", (text if text is not None else part_text()).alias("text"))
    keys = partsupp.select("ps_partkey")
    return rendered.join(keys, rendered["p_partkey"] == keys["ps_partkey"], "inner").select(
        "p_partkey", "text")


def keep_containing(df: DataFrame, text_col: str, needle: str = "a") -> DataFrame:
    """Rows whose text contains ``needle`` (case-sensitive), with ``length`` in code points."""
    return df.where(F.col(text_col).contains(needle)).withColumn(
        "length", char_length(F.col(text_col)))


def bucket_of(key: Column, buckets: int = 4) -> Column:
    """Bucket ``key mod buckets`` in ``0..buckets-1``."""
    return F.pmod(key, F.lit(buckets)).cast("int")


def first_n_per_group(df: DataFrame, group_col: str, order_col: str, n: int = 5,
                      seq_col: str = "seq") -> DataFrame:
    """The ``n`` first rows of each group by ``order_col``, numbered 1..n in ``seq_col``."""
    w = Window.partitionBy(group_col).orderBy(F.col(order_col).asc())
    return df.withColumn(seq_col, F.row_number().over(w).cast("bigint")).where(
        F.col(seq_col) <= n)


def range_sorted(df: DataFrame, group_col: str, order_col: str, partitions: int) -> DataFrame:
    """Rows range-partitioned and sorted on (group, order, seeded tie-breaker).

    Adds ``_part`` (partition index) and ``_row`` (increasing within a
    partition, in sorted order). The draws are checkpointed before the shuffle:
    a retried task could otherwise draw others and send rows elsewhere.
    """
    checkpoint_root(df.sparkSession)
    salted = df.select("*", F.rand(seed=7).alias("_tie")).checkpoint(eager=True)
    ordered = (salted.repartitionByRange(partitions, F.col(group_col), F.col(order_col),
                                         F.col("_tie"))
               .sortWithinPartitions(group_col, order_col, "_tie"))
    return ordered.select(*df.columns, F.spark_partition_id().alias("_part"),
                          F.monotonically_increasing_id().alias("_row"))


def number_within_groups(df: DataFrame, group_col: str, order_col: str,
                         seq_col: str = "seq", partitions: int | None = None) -> DataFrame:
    """Number all rows of each group 1, 2, ... in ascending ``order_col``.

    Equal values take consecutive numbers in an arbitrary order, so a seeded
    draw is added as the last range key: one value repeated on a large share
    of the rows is spread over many partitions instead of landing in one.
    The sorted, tagged rows are checkpointed to the session's checkpoint
    folder so the per-partition counts and the rows they are applied to come
    from one materialisation, which also survives the loss of executors.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = range_sorted(df, group_col, order_col, n)
    tagged = tagged.checkpoint(eager=True)
    starts = tagged.groupBy("_part", group_col).agg(F.min("_row").alias("_first"),
                                                     F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group_col).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = starts.select("_part", group_col, "_first",
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(offsets, on=["_part", group_col], how="inner")
    seq = F.col("_offset") + (F.col("_row") - F.col("_first")) + F.lit(1)
    return numbered.select(*df.columns, seq.cast("bigint").alias(seq_col))


def preview_item(text_col: str = "text", length_col: str = "length") -> Column:
    """``(text,length)`` without escaping."""
    return F.concat(F.lit("("), F.col(text_col), F.lit(","), F.col(length_col).cast("string"),
                    F.lit(")"))


def previews(head_rows: DataFrame, group_col: str, seq_col: str, item: Column,
             groups: DataFrame) -> DataFrame:
    """One ``[item, item, ...]`` line per group of ``groups``; ``[]`` for an empty one.

    ``head_rows`` holds at most a few numbered rows per group (the output of
    :func:`first_n_per_group`), so collecting a group's items is bounded.
    """
    collected = head_rows.groupBy(group_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col(seq_col).alias("k"), item.alias("v"))))
        .alias("items"))
    joined = groups.join(collected, on=group_col, how="left")
    listed = F.array_join(F.transform(F.coalesce(F.col("items"), F.array()), lambda x: x["v"]), ", ")
    return joined.select(group_col, F.concat(F.lit("["), listed, F.lit("]")).alias("preview"))


def bucket_previews(rows: DataFrame, key_col: str, text_col: str, *, needle: str = "a",
                    buckets: int = 4, n: int = 5) -> DataFrame:
    """Per bucket ``0..buckets-1``: the first ``n`` texts containing ``needle``."""
    kept = keep_containing(rows, text_col, needle).withColumn(
        "bucket", bucket_of(F.col(key_col), buckets))
    head = first_n_per_group(kept, "bucket", text_col, n)
    spark = rows.sparkSession
    all_buckets = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return previews(head, "bucket", "seq", preview_item(text_col, "length"), all_buckets)


def supplier_counts(parts: DataFrame, partsupp: DataFrame) -> DataFrame:
    """Per part: supplier rows and distinct suppliers, 0 and 0 for a part with none.

    Supplier rows are aggregated per part key before the join, so the join
    sees one row per key on each side.
    """
    per_pair = partsupp.groupBy("ps_partkey", "ps_suppkey").agg(F.count(F.lit(1)).alias("rows"))
    per_part = per_pair.groupBy("ps_partkey").agg(
        F.sum("rows").alias("matches"), F.count("ps_suppkey").alias("suppliers"))
    joined = parts.select("p_partkey").join(
        per_part, parts["p_partkey"] == per_part["ps_partkey"], "left")
    return joined.select("p_partkey",
                         F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"),
                         F.coalesce(F.col("suppliers"), F.lit(0)).cast("bigint").alias("suppliers"))
