"""Text jobs: tokenizing, lower-casing, lengths, per-input counts and files."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from batchkit.functions import text as tx
from batchkit.plans import text as tp
from batchkit.sources.text_files import read_inputs
from tests.conftest import assert_matches_sql, tables

A_TXT = ["Hello, hello WORLD_1", "", "don't Größe 1995-03-12|0.05"]


def test_special_lower_case_and_pieces(spark):
    df = spark.createDataFrame([("İstanbul ΣΑΣ",), ("",), ("-a-",), ("café",)], "v string")
    got = df.select(tx.lower_text(F.col("v")).alias("l"), tx.split_non_word(F.col("v")).alias("p"),
                    tx.words(F.col("v")).alias("w")).collect()
    assert got[0].l == "i̇stanbul σας"
    assert got[0].w == ["i", "stanbul"]
    assert got[1].p == [""] and got[1].w == []
    assert got[2].p == ["", "a", ""]
    assert got[3].w == ["caf"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (tp.tokenize, tp.TOKENS_SQL), (tp.fn_regex_split, tp.SPLIT_PIECES_SQL),
    (tp.fn_length, tp.LINE_LENGTHS_SQL), (tp.agg_line_count, tp.SOURCE_LINE_COUNTS_SQL),
    (tp.agg_word_count, tp.SOURCE_WORD_COUNTS_SQL), (tp.fn_tag_source, tp.PATH_LINE_COUNTS_SQL),
    (tp.replicate_rows, tp.LINE_COPIES_SQL), (tp.job_text_line_counts, tp.INPUT_LINE_COUNTS_SQL),
    (tp.job_text_word_counts, tp.INPUT_WORD_COUNTS_SQL),
    (tp.job_text_counts_exploded, tp.INPUT_COUNTS_TRIPLED_SQL),
    (tp.word_count_all_inputs, tp.CORPUS_WORD_FREQUENCIES_SQL),
])
def test_matches_reference_sql(spark, scale, fn, sql):
    assert_matches_sql(fn(spark, tables(scale)), sql, tables(scale))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lower_and_lengths_equal_python(spark, scale):
    lowered = {r.line_id: r.lowered for r in tp.fn_lower(spark, tables(scale)).collect()}
    lengths = {r.line_id: (r.chars, r.utf16_units) for r in tp.fn_length(spark, tables(scale)).collect()}
    pieces = {r.line_id: r.pieces for r in tp.fn_regex_split(spark, tables(scale)).collect()}
    for r in spark.read.parquet(f"{tables(scale)}/text_inputs.parquet").collect():
        assert lowered[r.line_id] == r.value.lower()
        assert lengths[r.line_id] == (len(r.value), len(r.value.encode("utf-16-le")) // 2)
        assert pieces[r.line_id] == re.split(r"[^A-Za-z0-9_]+", r.value)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_text_job_writes_both_counters(spark, scale, tmp_path):
    got = tp.job_text_counts(spark, tables(scale), line_prefix=str(tmp_path / "lc"),
                             word_prefix=str(tmp_path / "wc"), run_id="r7")
    assert_matches_sql(got, tp.INPUT_COUNTER_LINES_SQL, tables(scale))
    assert sorted(p.name for p in tmp_path.iterdir()) == ["lc--r7", "wc--r7"]
    assert all(p.name.startswith("path=") for p in (tmp_path / "lc--r7").iterdir()
               if p.is_dir())


def test_text_job_over_files(spark, tmp_path):
    a = tmp_path / "a.txt"
    a.write_bytes("Hello world\r\nhello\rthere\n\nlast".encode())
    empty = tmp_path / "empty.txt"
    empty.write_bytes(b"")
    paths = f"{a},{empty},{a}"
    roots = tp.run_text_counts(spark, paths, line_prefix=str(tmp_path / "lc"),
                               word_prefix=str(tmp_path / "wc"), run_id="r1")
    assert roots == {"lines": str(tmp_path / "lc--r1"), "words": str(tmp_path / "wc--r1")}
    lines = spark.read.text(roots["lines"]).collect()
    assert sorted((r.input_id, r.value) for r in lines) == [
        (0, f"({a},4)"), (1, f"({empty},0)"), (2, f"({a},4)")]
    words = spark.read.text(roots["words"]).collect()
    per_input = sorted((r.input_id, r.value) for r in words)
    assert per_input == sorted((i, w) for i in (0, 2)
                               for w in ["hello 2", "world 1", "there 1", "last 1"])


def test_many_inputs_take_one_scan(spark, tmp_path):
    """Names with special characters, nested inputs and repeated entries among hundreds of files."""
    names = ["a b.txt", "p%41.txt", "q+r.txt", "é.txt", "k=v.txt", "x#y.txt", *[f"n{i}.txt" for i in range(300)]]
    (tmp_path / "sub").mkdir()
    for i, name in enumerate(names):
        (tmp_path / "sub" / name).write_text(f"{i}\r\n")
    entries = [str(tmp_path / "sub" / name) for name in names]
    alone = read_inputs(spark, entries)
    assert sorted((r.input_id, r.path, r.value) for r in alone.collect()) == [(i, entries[i], str(i)) for i in range(len(names))]
    listed = read_inputs(spark, [*entries, str(tmp_path), f"file://{tmp_path}/sub/q*", entries[0]])
    assert listed._jdf.queryExecution().executedPlan().toString().count("FileScan text") == 1
    got = {}
    for row in listed.collect():
        got.setdefault(row.input_id, []).append(row.value)
    first = len(entries)
    assert sorted(got[first], key=int) == [str(i) for i in range(len(names))]
    assert (got[first + 1], got[first + 2], got[1]) == (["2"], ["0"], ["1"])


def test_an_input_that_is_missing_ends_the_job(spark, tmp_path):
    (tmp_path / "a.txt").write_text("x")
    for missing in ("b.txt", "b*.txt"):
        with pytest.raises(Exception, match=r"b\.txt|b\*\.txt"):
            read_inputs(spark, [f"{tmp_path}/a.txt", f"{tmp_path}/{missing}"]).collect()
