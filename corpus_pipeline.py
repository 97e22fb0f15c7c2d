"""From raw documents to training tokens, in five stages.

Each stage takes the documents its predecessor kept and returns a table that is
written as Parquet and read again before the next one. The last stage returns
the blocks of a token file, in the order of the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchkit.llm.contamination import drop_contaminated
from batchkit.llm.near_duplicates import drop_near_duplicates
from batchkit.llm.quality import keep_good
from batchkit.llm.source_mix import in_mixed_order
from batchkit.llm.tables import written
from batchkit.llm.token_files import default_tokenizer, file_order, token_blocks
from batchkit.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learned from ``labels`` doesn't reject."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles have a similarity of 0.8 or more."""
    return drop_near_duplicates(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a ``benchmark`` item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order that spreads each source evenly from start to end."""
    return in_mixed_order(docs)


def training_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as blocks of token ids, in the order they were written in."""
    return token_blocks(docs, default_tokenizer(), order=file_order(docs))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("source mix", mixed_documents),
    ("token files", training_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
