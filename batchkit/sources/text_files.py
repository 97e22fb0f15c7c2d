"""Reading plain text files as lines, several inputs at once.

Lines end at LF only; one carriage return at the end of a line is dropped
and a carriage return inside a line stays. Each entry of an input list is a
separate input, numbered by its list position, even when a path repeats.

However many inputs there are, one scan reads them all. Its files are listed
once, each is matched with the entries that cover it, and this listing is
joined to the lines by their file.
"""

from __future__ import annotations

import posixpath
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from batchkit.functions.text import drop_trailing_cr

#: Listings of up to so many files are sent to every task; longer ones are joined by a shuffle.
MOST_SENT_FILES = 500_000
_INPUT_SCHEMA = "input_id int, path string, value string"


def split_paths(paths: str | list[str]) -> list[str]:
    """A comma-separated path list (or a list) as a list, empty entries dropped."""
    if isinstance(paths, str):
        return [p for p in paths.split(",") if p]
    return list(paths)


def read_text_lines(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Lines of one text input (a file, folder or glob) as ``value``.

    With ``folder`` the input's sub-folders are named ``<folder>=<text>``, and
    that text is a column too.
    """
    schema = "value string" + (f", {folder} string" if folder else "")
    lines = spark.read.schema(schema).option("lineSep", "\n").text(path)
    return lines.withColumn("value", drop_trailing_cr(F.col("value")))


def input_list(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The inputs as a small table: ``input_id`` (list position) and ``path``."""
    entries = split_paths(paths)
    schema = StructType([StructField("input_id", IntegerType(), False),
                         StructField("path", StringType(), False)])
    return spark.createDataFrame(list(enumerate(entries)), schema)


class _FullPaths:
    """Full names of paths, as ``scheme://host/folder/file`` or ``file:/folder/file``."""

    def __init__(self, spark: SparkSession):
        self.path = spark._jvm.org.apache.hadoop.fs.Path
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.known: dict[str, str] = {}

    def _start(self, place: str) -> str:
        """The full name of the root folder of a file system, or of the working folder for '.'."""
        if place not in self.known:
            path = self.path(place)
            self.known[place] = path.getFileSystem(self.conf).makeQualified(path).toString().rstrip("/")
        return self.known[place]

    def of(self, path: str) -> str:
        scheme, host, rest = re.fullmatch(r"(?s)(?:([A-Za-z][A-Za-z0-9+.-]*):)?(//[^/]*)?(.*)", path).groups()
        if host and host != "//":
            start = f"{scheme}:{host}"
        elif scheme or rest.startswith("/"):
            start = self._start(f"{scheme}:/" if scheme else "/")
        else:
            start = self._start(".")
        return start + posixpath.normpath("/" + rest).replace("//", "/").rstrip("/")

    def matching(self, entry: str) -> list[str]:
        """What an entry names: the files and folders that a glob matches, or its own path."""
        if not re.search(r"[{}\[\]*?\\]", entry):
            return [self.of(entry)]
        path = self.path(entry)
        found = path.getFileSystem(self.conf).globStatus(path)
        if not found:
            raise FileNotFoundError(f"no input matches {entry}")
        return [self.of(status.getPath().toString()) for status in found]


def _with_parents(path: str) -> list[str]:
    """A path and all folders above it."""
    out = [path]
    while "/" in path:
        path = path.rsplit("/", 1)[0]
        out.append(path)
    return out


def read_inputs(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of every input: ``input_id``, ``path`` and ``value``.

    An entry is a file, a folder with all its sub-folders, or a glob. Each
    entry has every line it covers once, whatever the others cover, and an
    entry that is listed several times has them at each of its positions.
    """
    entries = split_paths(paths)
    if not entries:
        return spark.createDataFrame([], _INPUT_SCHEMA)
    full = _FullPaths(spark)
    positions: dict[str, list[int]] = {}
    for position, entry in enumerate(entries):
        positions.setdefault(entry, []).append(position)
    covering: dict[str, set[str]] = {}
    for entry in positions:
        for root in full.matching(entry):
            covering.setdefault(root, set()).add(entry)
    # Folders within other inputs are read with these, so that no file is read twice.
    outermost = [re.sub(r"([{}\[\]*?\\])", r"\\\1", root) for root in covering if not covering.keys() & _with_parents(root)[1:]]
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(outermost)
    listing = []
    for file in lines.inputFiles():
        file = re.sub("^([^:/]+):///", r"\1:/", file)
        listed = {entry for path in _with_parents(full.of(unquote(file))) for entry in covering.get(path, ())}
        if not listed:
            raise ValueError(f"can't tell which input has the file {file}")
        listing.append((file, [(position, entry) for entry in sorted(listed) for position in positions[entry]]))
    files = spark.createDataFrame(listing, "file string, inputs array<struct<input_id: int, path: string>>")
    if len(listing) <= MOST_SENT_FILES:
        files = F.broadcast(files)
    found = lines.select(drop_trailing_cr(F.col("value")).alias("value"), F.col("_metadata.file_path").alias("file")).join(files, "file")
    return found.select("value", F.explode("inputs").alias("input")).select("input.input_id", "input.path", "value")
