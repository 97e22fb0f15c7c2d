"""The part preview job and its parts over a folder of tables.

Tables: ``part_rows`` and ``partsupp_rows`` (typed TPC-H part and
part-supplier rows), or the shared ``part`` table with the distinct
(part, supplier) pairs of ``lineitem`` standing in for part suppliers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchkit.operators import preview as pv
from batchkit.session import scratch_dir
from batchkit.sinks import text as sinks
from batchkit.tables import read_table, stored

_PART_TEXT_SQL = ("concat_ws('|', p_partkey, coalesce(p_name, ''), coalesce(p_mfgr, ''), "
                  "coalesce(p_brand, ''), coalesce(p_type, ''), coalesce(CAST(p_size AS VARCHAR), ''), "
                  "coalesce(p_container, ''), coalesce(CAST(p_retailprice AS VARCHAR), ''), "
                  "coalesce(p_comment, ''))")

# Reference SQL (DuckDB): part names containing 'a' with their length.
NAMES_WITH_A_SQL = """
SELECT p_partkey, p_name, CAST(length(p_name) AS INTEGER) AS length
FROM part WHERE contains(p_name, 'a')
"""

# Reference SQL (DuckDB): how many supplier rows and distinct suppliers each part has.
PART_SUPPLIER_COUNTS_SQL = """
SELECT p_partkey, CAST(COUNT(ps_partkey) AS BIGINT) AS matches,
       CAST(COUNT(DISTINCT ps_suppkey) AS BIGINT) AS suppliers
FROM part_rows LEFT JOIN partsupp_rows ON p_partkey = ps_partkey
GROUP BY p_partkey
"""

# Reference SQL (DuckDB): first five names containing 'a' per key bucket.
NAME_PREVIEWS_SQL = """
WITH kept AS (
  SELECT CAST(p_partkey % 4 AS INTEGER) AS bucket, p_name,
         row_number() OVER (PARTITION BY p_partkey % 4 ORDER BY p_name) AS rn
  FROM part WHERE contains(p_name, 'a'))
SELECT b.bucket, '[' || coalesce(string_agg('(' || p_name || ',' || length(p_name) || ')', ', '
                                            ORDER BY rn), '') || ']' AS preview
FROM (SELECT CAST(range AS INTEGER) AS bucket FROM range(4)) b
LEFT JOIN kept k ON k.bucket = b.bucket AND k.rn <= 5
GROUP BY b.bucket
"""

# Reference SQL (DuckDB): the shared-table preview with match counts.
SHARED_PREVIEWS_SQL = """
WITH pairs AS (SELECT DISTINCT l_partkey, l_suppkey FROM lineitem
               WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL),
kept AS (
  SELECT CAST(p_partkey % 4 AS INTEGER) AS bucket, p_name,
         row_number() OVER (PARTITION BY p_partkey % 4 ORDER BY p_name) AS rn
  FROM part JOIN pairs ON p_partkey = l_partkey WHERE contains(p_name, 'a'))
SELECT b.bucket, CAST(COUNT(k.bucket) AS BIGINT) AS matches,
       '[' || coalesce(string_agg(CASE WHEN rn <= 5 THEN '(' || p_name || ',' || length(p_name) || ')' END,
                                  ', ' ORDER BY rn), '') || ']' AS preview
FROM (SELECT CAST(range AS INTEGER) AS bucket FROM range(4)) b
LEFT JOIN kept k ON k.bucket = b.bucket
GROUP BY b.bucket
"""


def _parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "part_rows")


def _partsupp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "partsupp_rows")


def fn_row_to_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every part rendered as one pipe-separated line."""
    return _parts(spark, tables_dir).select("p_partkey", pv.part_text().alias("text"))


def join_part_partsupp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every part-supplier match as the part's text, once per match."""
    return pv.join_part_partsupp(_parts(spark, tables_dir), _partsupp(spark, tables_dir))


def filter_contains(spark: SparkSession, tables_dir: str, needle: str = "a") -> DataFrame:
    """Parts whose name contains ``needle``, with the name's length."""
    kept = pv.keep_containing(read_table(spark, tables_dir, "part"), "p_name", needle)
    return kept.select("p_partkey", "p_name", F.col("length").cast("int"))


def _matches_with_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    joined = join_part_partsupp(spark, tables_dir)
    kept = pv.keep_containing(joined, "text", "a")
    return kept.select(pv.bucket_of(F.col("p_partkey")).alias("bucket"), "text", "length")


def sort_within_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches containing 'a' numbered by text order inside each of four buckets."""
    return pv.number_within_groups(_matches_with_a(spark, tables_dir), "bucket", "text").select(
        "bucket", "seq", "text", "length")


def head_per_partition(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` matches containing 'a' of each bucket, by text order."""
    return pv.first_n_per_group(_matches_with_a(spark, tables_dir), "bucket", "text", n).select(
        "bucket", "seq", "text", "length")


def collect_partition_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One preview line per bucket of part names containing 'a'."""
    parts = read_table(spark, tables_dir, "part")
    return pv.bucket_previews(parts, "p_partkey", "p_name")


def part_supplier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier rows and distinct suppliers per part, zero for parts with none."""
    return pv.supplier_counts(_parts(spark, tables_dir), _partsupp(spark, tables_dir))


def job_part_preview_shared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview job on the shared part table, suppliers taken from line items."""
    parts = read_table(spark, tables_dir, "part")
    pairs = (read_table(spark, tables_dir, "lineitem")
             .where(F.col("l_partkey").isNotNull() & F.col("l_suppkey").isNotNull())
             .select(F.col("l_partkey").alias("ps_partkey"), F.col("l_suppkey").alias("ps_suppkey"))
             .distinct())
    matches = pv.join_part_partsupp(parts, pairs, text=F.col("p_name"))
    kept = pv.keep_containing(matches, "text").withColumn("bucket", pv.bucket_of(F.col("p_partkey")))
    counts = kept.groupBy("bucket").agg(F.count(F.lit(1)).alias("matches"))
    head = pv.first_n_per_group(kept, "bucket", "text", 5)
    buckets = spark.range(4).select(F.col("id").cast("int").alias("bucket"))
    shown = pv.previews(head, "bucket", "seq", pv.preview_item("text", "length"), buckets)
    return (shown.join(counts, on="bucket", how="left")
            .select("bucket", F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"),
                    "preview"))


def run_part_preview(parts: DataFrame, partsupp: DataFrame, join_out: str,
                     preview_out: str) -> DataFrame:
    """The whole join job: all join texts to ``join_out``, four previews to one file.

    The join runs once and is stored with its key as a column; both outputs are
    made from that, so a part's text may hold any character. A lost executor
    only costs a re-read.
    """
    matches = stored(pv.join_part_partsupp(parts, partsupp), "part-matches")
    sinks.write_lines(matches, "text", join_out)
    shown = stored(pv.bucket_previews(matches, "p_partkey", "text"), "previews")
    sinks.write_single_file(shown.orderBy("bucket"), "preview", preview_out)
    return shown


def job_part_preview(spark: SparkSession, tables_dir: str, join_out: str | None = None,
                     preview_out: str | None = None) -> DataFrame:
    """Join job over ``part_rows`` and ``partsupp_rows``; returns (bucket, preview)."""
    join_out = join_out or scratch_dir(spark, "part-matches")
    preview_out = preview_out or scratch_dir(spark, "part-previews")
    return run_part_preview(_parts(spark, tables_dir), _partsupp(spark, tables_dir),
                            join_out, preview_out)


def sink_text(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Join texts written in parallel as lines (overwriting), then read back."""
    target = target or scratch_dir(spark, "part-matches")
    sinks.write_lines(join_part_partsupp(spark, tables_dir), "text", target)
    return sinks.read_lines_back(spark, target)


def sink_text_single(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The four previews gathered into exactly one file, then read back."""
    target = target or scratch_dir(spark, "part-previews")
    join_out = scratch_dir(spark, "part-matches")
    run_part_preview(_parts(spark, tables_dir), _partsupp(spark, tables_dir), join_out, target)
    files = sinks.data_files(spark, target)
    if len(files) != 1:
        raise RuntimeError(f"expected one preview file, found {len(files)}")
    return sinks.read_lines_back(spark, target)
