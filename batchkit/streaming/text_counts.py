"""The text job's counters kept up to date as new text arrives.

Two forms. :func:`start_text_counts` watches a folder of text files, where
every file is one input.

The file source hands each micro-batch whole files, and every input is one
file, so a file's line and word counts are complete within the batch that
reads it: the counters need no streaming state. Each batch's counts are
written to their own ``batch=<id>`` folder with overwrite, so a batch that is
replayed after a failure replaces its earlier attempt instead of adding to
it, and the checkpoint records which files were read.

:func:`start_line_table_counts` watches a table of lines (``path``,
``value``) whose files may each hold lines of many inputs, so one input's
lines can arrive over several batches. Its counts are streaming state: one
grouped count keyed by (path, kind, word), kept in the checkpoint folder,
and each batch writes the keys it changed with their new totals
(update mode). Since totals only grow, the latest total of a key is its
largest written value. State and written totals are unscaled; a
replication factor is applied when totals are read, so runs over one
checkpoint may use different factors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchkit.functions.text import drop_trailing_cr, words
from batchkit.operators import text_counts as tc
from batchkit.session import scratch_dir
from batchkit.tables import stream_table

COUNT_COLUMNS = ["path", "kind", "word", "count"]


def counts_of_batch(lines: DataFrame, factor: int = 1) -> DataFrame:
    """Rows ``(path, kind, word, count)``: one ``lines`` row per file, one ``word`` row per word."""
    line_rows = tc.line_counts(lines, "path", factor).select(
        "path", F.lit("lines").alias("kind"), F.lit(None).cast("string").alias("word"),
        F.col("line_count").alias("count"))
    word_rows = tc.word_counts(lines, "path", "value", factor).select(
        "path", F.lit("word").alias("kind"), "word", "count")
    return line_rows.unionByName(word_rows)


def start_text_counts(spark: SparkSession, source_dir: str, output_dir: str,
                      checkpoint_dir: str, *, factor: int = 1,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Start counting lines and words of every file that appears in ``source_dir``.

    With ``available_now`` the query processes what is there and stops;
    otherwise it keeps watching the folder.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(source_dir).select(
        F.col("_metadata.file_path").alias("path"),
        drop_trailing_cr(F.col("value")).alias("value"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts_of_batch(batch, factor).write.mode("overwrite").parquet(
            f"{output_dir}/batch={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation",
                                                                checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def read_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """All counts written so far."""
    return spark.read.parquet(output_dir).select(*COUNT_COLUMNS)


def count_items(lines: DataFrame) -> DataFrame:
    """One ``(path, kind, word)`` item per line (kind ``lines``) and per word of it (``word``)."""
    line_item = F.array(F.struct(F.lit("lines").alias("kind"),
                                 F.lit(None).cast("string").alias("word")))
    word_items = F.transform(words(F.col("value")),
                             lambda w: F.struct(F.lit("word").alias("kind"), w.alias("word")))
    return lines.select("path", F.explode(F.concat(line_item, word_items)).alias("item")).select(
        "path", "item.kind", "item.word")


def start_line_table_counts(lines: DataFrame, output_dir: str, checkpoint_dir: str, *,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stateful counters over a streaming table of lines.

    The grouped count is combined within each task before the state
    shuffle, so a hot word or a large input adds one partial row per task.
    """
    totals = count_items(lines).groupBy("path", "kind", "word").agg(
        F.count(F.lit(1)).alias("n"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    writer = (totals.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def read_latest_counts(spark: SparkSession, output_dir: str, factor: int = 1) -> DataFrame:
    """Current totals written by :func:`start_line_table_counts`, every line taken ``factor`` times.

    With ``factor`` 0 or less lines count 0 and no word is left.
    """
    updates = spark.read.parquet(output_dir)
    latest = updates.groupBy("path", "kind", "word").agg(F.max("n").alias("n"))
    if factor <= 0:
        latest = latest.where(F.col("kind") == F.lit("lines"))
    return latest.select("path", "kind", "word",
                         (F.col("n") * F.lit(max(factor, 0))).cast("bigint").alias("count"))


# Reference SQL (DuckDB): line and word counts of every path of text_inputs.
INPUT_LINE_AND_WORD_COUNTS_SQL = """
SELECT path, 'lines' AS kind, CAST(NULL AS VARCHAR) AS word, COUNT(*) AS count
FROM text_inputs GROUP BY path
UNION ALL
SELECT path, 'word' AS kind, word, CAST(COUNT(*) AS BIGINT) AS count
FROM (SELECT path, unnest(list_filter(regexp_split_to_array(
          lower(replace(value, chr(304), 'i' || chr(775))), '[^A-Za-z0-9_]+'),
          lambda x: x <> '')) AS word
      FROM text_inputs) t
GROUP BY path, word
"""


def text_counts_incremental(spark: SparkSession, tables_dir: str, factor: int = 1,
                            root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-path line and word counts of ``text_inputs``, kept by a streaming query.

    Runs the stateful counters over every file of the table now present and
    returns the totals. ``root`` (default: a new folder in shared scratch)
    holds the written updates and the checkpoint; running again with the
    same root reads only files that arrived since and updates the totals.
    """
    root = root or scratch_dir(spark, "text-counts-stream")
    lines = stream_table(spark, tables_dir, "text_inputs", max_files_per_trigger)
    query = start_line_table_counts(lines.select("path", "value"), f"{root}/updates",
                                    f"{root}/checkpoint")
    query.awaitTermination()
    return read_latest_counts(spark, f"{root}/updates", factor)
