"""Text sinks.

All writers go through Spark's file commit protocol: tasks write to a
temporary attempt folder and only committed tasks are moved into place, so a
job that is stopped and run again leaves one complete output, never a mix.
Strings are written byte for byte: nothing is trimmed, quoted or escaped,
which is why these writers use the text source rather than the CSV one.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchkit.functions.render import delimited
from batchkit.session import new_run_id


def _line(df: DataFrame, line: Column | str) -> DataFrame:
    col = F.col(line) if isinstance(line, str) else line
    return df.select(col.alias("value"))


def write_lines(df: DataFrame, line: Column | str, path: str, mode: str = "overwrite") -> None:
    """Write one LF-terminated UTF-8 line per row, in parallel (one file per task)."""
    _line(df, line).write.mode(mode).option("lineSep", "\n").text(path)


def write_delimited(df: DataFrame, columns: list[Column | str], path: str, sep: str = "|",
                    trailing: bool = False, mode: str = "overwrite") -> None:
    """Write rows as ``sep``-separated lines; null is an empty field.

    ``trailing`` ends each line with one more separator, as ``.tbl`` extracts do.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    write_lines(df, delimited(cols, sep, "", trailing), path, mode)


def write_single_file(df: DataFrame, line: Column | str, path: str,
                      mode: str = "overwrite") -> None:
    """Gather all rows into exactly one output file.

    ``repartition(1)`` adds one exchange and keeps the upstream stage
    parallel; ``coalesce(1)`` would run the whole upstream in one task. Use
    this only for outputs of bounded size, such as previews.
    """
    _line(df, line).repartition(1).write.mode(mode).option("lineSep", "\n").text(path)


def append_lines(df: DataFrame, line: Column | str, path: str) -> None:
    """Add lines to a growing output; earlier files are never removed."""
    write_lines(df, line, path, mode="append")


def per_input_root(prefix: str, run_id: str | None = None) -> str:
    """``prefix--<run id>``: one new root folder per run, so runs never collide."""
    return f"{prefix}--{run_id or new_run_id()}"


def write_per_input(df: DataFrame, input_col: str, line: Column | str, root: str,
                    mode: str = "overwrite") -> None:
    """Write each input's lines under its own sub-folder ``<input_col>=<value>`` of ``root``.

    Lines are gathered by input first, and large inputs split again, so the
    number of files follows the size of the data.
    """
    col = F.col(line) if isinstance(line, str) else line
    (df.select(col.alias("value"), F.col(input_col)).hint("rebalance", input_col)
     .write.mode(mode).partitionBy(input_col).option("lineSep", "\n").text(root))


def read_lines_back(spark: SparkSession, path: str, name: str = "line") -> DataFrame:
    """Every line of every data file under ``path`` as one row."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", name)


def read_per_input_back(spark: SparkSession, root: str, input_col: str,
                        input_type: str = "string", name: str = "line") -> DataFrame:
    """Lines written by :func:`write_per_input` with the input they were found under."""
    return (spark.read.schema(f"value string, {input_col} {input_type}")
            .option("lineSep", "\n").option("basePath", root).text(root)
            .select(F.col(input_col), F.col("value").alias(name)))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in an output folder (markers and hidden files excluded)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def print_lines(df: DataFrame, line: Column | str,
                out: Callable[[str], object] | None = None) -> None:
    """Print every line on the console.

    Rows reach the client one partition at a time, so memory on the client
    is bounded by the largest partition rather than the whole result.
    """
    emit = out or (lambda s: sys.stdout.write(s + "\n"))
    for row in _line(df, line).toLocalIterator():
        emit(row["value"])
