"""Text jobs: line counts and word counts per input, and the string functions.

Two table shapes feed them:

* ``text_inputs``: one row per line of a text file (``line_id``, ``path``,
  ``line_no``, ``value``); each distinct path is one input.
* ``documents``: one row per multi-line text (``doc_id``, ``text``,
  ``source``); each distinct source, null included, is one input.

The file-based form of the job, :func:`run_text_counts`, reads text files
named in a comma-separated list and writes one output folder per input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchkit.functions import text as tx
from batchkit.functions.render import tuple_text
from batchkit.operators import text_counts as tc
from batchkit.operators.weighted_text import weighted_text
from batchkit.session import new_run_id, scratch_dir
from batchkit.sinks import text as sinks
from batchkit.sources.text_files import input_list, read_inputs
from batchkit.tables import read_table, stored

# DuckDB lower-cases U+0130 to a plain 'i'; Unicode's default full mapping
# (used by Spark) gives 'i' followed by U+0307. The SQL below applies that
# one special mapping first so both engines cut the same words.
_LOWER_SQL = "lower(replace({col}, chr(304), 'i' || chr(775)))"
_WORDS_SQL = ("list_filter(regexp_split_to_array(" + _LOWER_SQL
              + ", '[^A-Za-z0-9_]+'), lambda x: x <> '')")

# Reference SQL (DuckDB): words of every line with their 1-based position.
TOKENS_SQL = f"""
SELECT line_id, CAST(pos AS INTEGER) AS pos, arr[pos] AS word
FROM (SELECT line_id, {_WORDS_SQL.format(col='value')} AS arr FROM text_inputs) t,
     LATERAL (SELECT unnest(generate_series(1, len(arr))) AS pos) g
"""

# Reference SQL (DuckDB): pieces between separator runs, empty pieces kept.
SPLIT_PIECES_SQL = """
SELECT line_id, regexp_split_to_array(value, '[^A-Za-z0-9_]+') AS pieces FROM text_inputs
"""

# Reference SQL (DuckDB): lengths in code points and UTF-16 units.
LINE_LENGTHS_SQL = """
SELECT line_id, CAST(length(value) AS INTEGER) AS chars,
       CAST(length(value) + length(regexp_replace(value, '[^\\x{10000}-\\x{10FFFF}]', '', 'g'))
            AS INTEGER) AS utf16_units
FROM text_inputs
"""

# Reference SQL (DuckDB): lines per document source.
SOURCE_LINE_COUNTS_SQL = """
SELECT source, CAST(SUM(CASE WHEN text IS NULL OR text = '' THEN 0
                        ELSE len(string_split(text, chr(10)))
                             - CASE WHEN suffix(text, chr(10)) THEN 1 ELSE 0 END END)
               AS BIGINT) AS line_count
FROM documents GROUP BY source
"""

# Reference SQL (DuckDB): word occurrences per document source.
SOURCE_WORD_COUNTS_SQL = f"""
SELECT source, word, CAST(COUNT(*) AS BIGINT) AS count
FROM (SELECT source, unnest({_WORDS_SQL.format(col='text')}) AS word FROM documents) t
GROUP BY source, word
"""

# Reference SQL (DuckDB): line count and its printed form per path.
PATH_LINE_COUNTS_SQL = """
SELECT path, COUNT(*) AS line_count, '(' || path || ',' || COUNT(*) || ')' AS rendered
FROM text_inputs GROUP BY path
"""

# Reference SQL (DuckDB): every line three times, numbered.
LINE_COPIES_SQL = """
SELECT line_id, CAST(c.copy_no AS INTEGER) AS copy_no, path, value
FROM text_inputs, (SELECT range AS copy_no FROM range(1, 4)) c
"""

# Reference SQL (DuckDB): lines per path.
INPUT_LINE_COUNTS_SQL = """
SELECT path, COUNT(*) AS line_count FROM text_inputs GROUP BY path
"""

# Reference SQL (DuckDB): word occurrences per path.
INPUT_WORD_COUNTS_SQL = f"""
SELECT path, word, CAST(COUNT(*) AS BIGINT) AS count
FROM (SELECT path, unnest({_WORDS_SQL.format(col='value')}) AS word FROM text_inputs) t
GROUP BY path, word
"""

# Reference SQL (DuckDB): both counters with every line taken three times.
INPUT_COUNTS_TRIPLED_SQL = f"""
SELECT path, 'lines' AS kind, CAST(NULL AS VARCHAR) AS word, 3 * COUNT(*) AS count
FROM text_inputs GROUP BY path
UNION ALL
SELECT path, 'word' AS kind, word, CAST(3 * COUNT(*) AS BIGINT) AS count
FROM (SELECT path, unnest({_WORDS_SQL.format(col='value')}) AS word FROM text_inputs) t
GROUP BY path, word
"""

# Reference SQL (DuckDB): corpus-wide word frequencies and input counts.
CORPUS_WORD_FREQUENCIES_SQL = f"""
SELECT word, CAST(COUNT(*) AS BIGINT) AS count, CAST(COUNT(DISTINCT path) AS BIGINT) AS inputs
FROM (SELECT path, unnest({_WORDS_SQL.format(col='value')}) AS word FROM text_inputs) t
GROUP BY word
"""

# Reference SQL (DuckDB): the 'word count' lines of the corpus-wide frequencies.
CORPUS_WORD_COUNT_LINES_SQL = f"""
SELECT word || ' ' || COUNT(*) AS line
FROM (SELECT unnest({_WORDS_SQL.format(col='value')}) AS word FROM text_inputs) t
GROUP BY word
"""

# Reference SQL (DuckDB): 'word count' lines of each path.
INPUT_WORD_COUNT_LINES_SQL = f"""
SELECT path, word || ' ' || COUNT(*) AS line
FROM (SELECT path, unnest({_WORDS_SQL.format(col='value')}) AS word FROM text_inputs) t
GROUP BY path, word
"""

# Reference SQL (DuckDB): every line both counters of the text job write, by path.
INPUT_COUNTER_LINES_SQL = f"""
SELECT 'lines' AS counter, path, '(' || path || ',' || COUNT(*) || ')' AS line
FROM text_inputs GROUP BY path
UNION ALL
SELECT 'words' AS counter, path, word || ' ' || COUNT(*) AS line
FROM (SELECT path, unnest({_WORDS_SQL.format(col='value')}) AS word FROM text_inputs) t
GROUP BY path, word
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_inputs")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def agg_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per document source: texts cut at LF, blank lines included."""
    return tc.text_line_counts(_documents(spark, tables_dir), "source", "text")


def agg_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word within each document source.

    LF and CR are themselves word separators, so cutting a text into lines
    first would give the same words; the whole text is tokenized at once.
    """
    return tc.word_counts(_documents(spark, tables_dir), "source", "text")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case words of every line with their position in the line."""
    return tc.tokenize(_lines(spark, tables_dir), "value", keep=("line_id",))


def fn_lower(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line lower-cased by locale-free Unicode rules."""
    return _lines(spark, tables_dir).select("line_id", tx.lower_text(F.col("value")).alias("lowered"))


def fn_regex_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line cut at runs of non-word characters, empty pieces kept."""
    return _lines(spark, tables_dir).select("line_id", tx.split_non_word(F.col("value")).alias("pieces"))


def fn_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of every line in code points and in UTF-16 units."""
    v = F.col("value")
    return _lines(spark, tables_dir).select("line_id", tx.char_length(v).alias("chars"),
                                            tx.utf16_length(v).alias("utf16_units"))


def fn_tag_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each input's line count paired with its path, as ``(path,count)`` text."""
    counts = tc.line_counts(_lines(spark, tables_dir), "path")
    return counts.select("path", "line_count",
                         tuple_text([F.col("path"), F.col("line_count")]).alias("rendered"))


def replicate_rows(spark: SparkSession, tables_dir: str, factor: int = 3) -> DataFrame:
    """Every line ``factor`` times, numbered by ``copy_no``."""
    copies = tc.replicate_rows(_lines(spark, tables_dir), factor)
    return copies.select("line_id", F.col("copy_no").cast("int"), "path", "value")


def _write_line_counts(counts: DataFrame, prefix: str | None, run_id: str | None) -> str:
    root = sinks.per_input_root(prefix or scratch_dir(counts.sparkSession, "line-counter"), run_id)
    sinks.write_per_input(counts, "path", tuple_text([F.col("path"), F.col("line_count")]), root)
    return root


def _write_word_counts(counts: DataFrame, prefix: str | None, run_id: str | None) -> str:
    root = sinks.per_input_root(prefix or scratch_dir(counts.sparkSession, "word-counter"), run_id)
    sinks.write_per_input(counts, "path", word_count_line(), root)
    return root


def read_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(path, line_count)`` from the ``(path,count)`` lines under ``root``."""
    count = F.regexp_extract("line", r"(?s),([0-9]+)\)\z", 1).cast("long")
    return sinks.read_per_input_back(spark, root, "path").select("path", count.alias("line_count"))


def read_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(path, word, count)`` from the ``word count`` lines under ``root``."""
    pieces = F.split("line", " ")
    return sinks.read_per_input_back(spark, root, "path").select(
        "path", F.get(pieces, 0).alias("word"), F.get(pieces, 1).cast("long").alias("count"))


def job_text_line_counts(spark: SparkSession, tables_dir: str, factor: int = 1, prefix: str | None = None,
                         run_id: str | None = None) -> DataFrame:
    """Line branch of the text job: lines per input path, times the factor.

    Written as ``(path,count)`` lines, each path in its own folder under
    ``<prefix>--<run id>``, by default in shared scratch, and returned as read
    from there.
    """
    counts = tc.line_counts(_lines(spark, tables_dir), "path", factor)
    return read_line_counts(spark, _write_line_counts(counts, prefix, run_id))


def job_text_word_counts(spark: SparkSession, tables_dir: str, factor: int = 1, prefix: str | None = None,
                         run_id: str | None = None) -> DataFrame:
    """Word branch of the text job: occurrences of each word per input path, written and returned likewise."""
    counts = tc.word_counts(_lines(spark, tables_dir), "path", "value", factor)
    return read_word_counts(spark, _write_word_counts(counts, prefix, run_id))


def job_text_counts_exploded(spark: SparkSession, tables_dir: str, factor: int = 3) -> DataFrame:
    """Both counters with every line replicated ``factor`` times, written apart and returned as one table."""
    line_rows = job_text_line_counts(spark, tables_dir, factor).select(
        "path", F.lit("lines").alias("kind"), F.lit(None).cast("string").alias("word"),
        F.col("line_count").alias("count"))
    word_rows = job_text_word_counts(spark, tables_dir, factor).select(
        "path", F.lit("word").alias("kind"), "word", "count")
    return line_rows.unionByName(word_rows)


def word_count_all_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus-wide word frequencies with the number of inputs each word occurs in."""
    return tc.word_frequencies(_lines(spark, tables_dir), "path", "value")


def gen_weighted_text(spark: SparkSession, tables_dir: str, seed: int = 11) -> DataFrame:
    """Stand-in text for every line: as many words, each as frequent as in all inputs together."""
    lines = _lines(spark, tables_dir).select("line_id", tx.words(F.col("value")).alias("words"))
    weights = lines.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("weight"))
    return weighted_text(lines.select("line_id", F.size("words").alias("words")), stored(weights, "word-weights"), seed=seed)


def word_count_line(word_col: str = "word", count_col: str = "count"):
    """``word count`` text, one space between."""
    return F.concat_ws(" ", F.col(word_col), F.col(count_col).cast("string"))


def sink_space_delimited(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Corpus word counts written as ``word count`` lines, then read back."""
    target = target or scratch_dir(spark, "word-counts")
    freqs = word_count_all_inputs(spark, tables_dir)
    sinks.write_lines(freqs, word_count_line(), target)
    return sinks.read_lines_back(spark, target)


def sink_per_input(spark: SparkSession, tables_dir: str, prefix: str | None = None,
                   run_id: str | None = None) -> DataFrame:
    """Word counts written to one folder per input under ``prefix--<run id>``, read back."""
    counts = tc.word_counts(_lines(spark, tables_dir), "path", "value")
    return sinks.read_per_input_back(spark, _write_word_counts(counts, prefix, run_id), "path")


def job_text_counts(spark: SparkSession, tables_dir: str, factor: int = 1,
                    line_prefix: str | None = None, word_prefix: str | None = None,
                    run_id: str | None = None) -> DataFrame:
    """The whole text job over ``text_inputs``: both counters written, then read back.

    Line counts go out as ``(path,count)`` lines and word counts as
    ``word count`` lines, each input path in its own folder under
    ``<prefix>--<run id>``; both branches share the run id. The result is
    every written line with its counter (``lines`` or ``words``) and path.
    """
    run_id = run_id or new_run_id()
    lines = _lines(spark, tables_dir)
    line_root = _write_line_counts(tc.line_counts(lines, "path", factor), line_prefix, run_id)
    word_root = _write_word_counts(tc.word_counts(lines, "path", "value", factor), word_prefix, run_id)
    written_lines = sinks.read_per_input_back(spark, line_root, "path")
    written_words = sinks.read_per_input_back(spark, word_root, "path")
    return (written_lines.select(F.lit("lines").alias("counter"), "path", "line")
            .unionByName(written_words.select(F.lit("words").alias("counter"), "path", "line")))


def run_text_counts(spark: SparkSession, paths: str | list[str], *, factor: int = 1,
                    line_prefix: str | None = None, word_prefix: str | None = None,
                    run_id: str | None = None) -> dict[str, str]:
    """The text job over files: per-input line and/or word counts.

    ``paths`` is a comma-separated list; each entry is its own input, even a
    repeated one. Line counts are written as ``(path,count)`` lines and word
    counts as ``word count`` lines, each input in its own folder
    ``input_id=<n>`` under ``<prefix>--<run id>``. Returns the roots written.
    """
    run_id = run_id or new_run_id()
    lines = read_inputs(spark, paths)
    written = {}
    if line_prefix:
        inputs = input_list(spark, paths)
        counts = tc.line_counts_with_empty(lines, inputs.select("input_id"), "input_id", factor)
        counts = counts.join(inputs, on="input_id")
        root = sinks.per_input_root(line_prefix, run_id)
        sinks.write_per_input(counts, "input_id",
                              tuple_text([F.col("path"), F.col("line_count")]), root)
        written["lines"] = root
    if word_prefix:
        counts = tc.word_counts(lines, "input_id", "value", factor)
        root = sinks.per_input_root(word_prefix, run_id)
        sinks.write_per_input(counts, "input_id", word_count_line(), root)
        written["words"] = root
    return written
