"""Shared fixtures: a local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders (and ``odd``)
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from batchkit.session import build_session, checkpoint_root


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


def tables(name: str) -> str:
    """Path of one scale's table folder, e.g. ``tables('sf0.01')``."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("batchkit-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session
    session.stop()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of the folder as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{tables_dir}/{f}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float("%.12g" % v)
    if isinstance(v, decimal.Decimal):
        return float("%.12g" % float(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def as_bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalised tuples (an order-insensitive bag)."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


def assert_matches_sql(df, sql: str, tables_dir: str) -> None:
    """The DataFrame holds exactly the rows the DuckDB SQL returns (as a bag)."""
    got = as_bag(df.collect())
    want = as_bag(duck(tables_dir).execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
