"""Helpers shared by the corpus operators: written intermediates, folds, fresh names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchkit.session import scratch_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and return it as read from there.

    What follows reads the files, so a lost executor never causes the steps
    before them to run again, and a table that is used several times is
    computed once.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold 0..folds-1 of a document, from its id alone; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % folds


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
