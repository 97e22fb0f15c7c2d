"""Incremental text counters over a folder that receives new files."""

from __future__ import annotations

import pytest

from batchkit.streaming import text_counts as st
from tests.conftest import assert_matches_sql, tables


def test_counts_follow_new_files(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "a.txt").write_bytes(b"Hello hello\r\nworld\n")
    (src / "b.txt").write_bytes(b"x y\n\nx\n")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    st.start_text_counts(spark, str(src), out, ckpt).awaitTermination()
    (src / "c.txt").write_bytes(b"last word\n")
    st.start_text_counts(spark, str(src), out, ckpt).awaitTermination()
    got = {(r.path.rsplit("/", 1)[-1], r.kind, r.word): r["count"]
           for r in st.read_counts(spark, out).collect()}
    assert got == {("a.txt", "lines", None): 2, ("a.txt", "word", "hello"): 2,
                   ("a.txt", "word", "world"): 1, ("b.txt", "lines", None): 3,
                   ("b.txt", "word", "x"): 2, ("b.txt", "word", "y"): 1,
                   ("c.txt", "lines", None): 1, ("c.txt", "word", "last"): 1,
                   ("c.txt", "word", "word"): 1}


def test_stateful_counts_span_batches(spark, tmp_path):
    # Lines of one input spread over three files, so its totals grow across batches.
    src = tmp_path / "lines"
    src.mkdir()
    batches = [[("a", "Hello world"), ("b", "x")], [("a", "hello"), ("a", "")], [("b", "X x")]]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "path string, value string").coalesce(1).write.parquet(
            str(src / f"part{i}"))
    schema = "path string, value string"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(
        str(src / "*"))
    st.start_line_table_counts(stream, out, ckpt).awaitTermination()
    got = {(r.path, r.kind, r.word): r["count"] for r in st.read_latest_counts(spark, out).collect()}
    assert got == {("a", "lines", None): 3, ("a", "word", "hello"): 2, ("a", "word", "world"): 1,
                   ("b", "lines", None): 2, ("b", "word", "x"): 3}
    assert len(list((tmp_path / "out").glob("batch=*"))) == 3


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_incremental_table_counts_match_sql(spark, scale, tmp_path):
    got = st.text_counts_incremental(spark, tables(scale), root=str(tmp_path / "r"))
    assert_matches_sql(got, st.INPUT_LINE_AND_WORD_COUNTS_SQL, tables(scale))
    again = st.text_counts_incremental(spark, tables(scale), root=str(tmp_path / "r"))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, got.collect()), key=str)


def test_factor_applies_when_reading_so_reruns_may_change_it(spark, tmp_path):
    src = tmp_path / "lines"
    src.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = "path string, value string"

    def add_and_run(i, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(src / f"part{i}"))
        stream = spark.readStream.schema(schema).parquet(str(src / "*"))
        st.start_line_table_counts(stream, out, ckpt).awaitTermination()

    add_and_run(0, [("a", "one two"), ("b", "two")])
    tripled = {(r.path, r.kind, r.word): r["count"]
               for r in st.read_latest_counts(spark, out, factor=3).collect()}
    assert tripled == {("a", "lines", None): 3, ("a", "word", "one"): 3, ("a", "word", "two"): 3,
                       ("b", "lines", None): 3, ("b", "word", "two"): 3}
    add_and_run(1, [("a", "two")])
    once = {(r.path, r.kind, r.word): r["count"]
            for r in st.read_latest_counts(spark, out, factor=1).collect()}
    assert once == {("a", "lines", None): 2, ("a", "word", "one"): 1, ("a", "word", "two"): 2,
                    ("b", "lines", None): 1, ("b", "word", "two"): 1}
    none = {(r.path, r.kind): r["count"] for r in st.read_latest_counts(spark, out, factor=0).collect()}
    assert none == {("a", "lines"): 0, ("b", "lines"): 0}
