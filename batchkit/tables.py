"""Loading the typed tables a job reads, by name, from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchkit.session import scratch_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; columns are pruned by the plan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_rows(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Row count of a table (answered from Parquet footers)."""
    return read_table(spark, tables_dir, name).count()


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a streaming source of its files.

    A table stored as a folder is watched as that folder; a table stored as
    one file is watched through its parent folder, filtered to the file's
    name. The schema is taken from the table as it is now.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared scratch space and return it as read from there.

    For results that several steps use: they are computed once, and a lost
    executor only causes files to be read again.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
