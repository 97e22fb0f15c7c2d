"""Part preview job: join fan-out, bucket numbering, top-n and preview lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from batchkit.operators import preview as pv
from batchkit.plans import preview as pp
from batchkit.sinks import text as sinks
from tests.conftest import assert_matches_sql, tables


def small_parts(spark):
    parts = spark.createDataFrame([(4, "axle"), (8, "gear"), (1, "bolt"), (2, "nail")],
                                  "p_partkey long, p_name string")
    supp = spark.createDataFrame([(k, s) for k in (4, 8, 1) for s in range(4)],
                                 "ps_partkey long, ps_suppkey long")
    return parts, supp


def test_hand_made_preview(spark):
    parts, supp = small_parts(spark)
    joined = pv.join_part_partsupp(parts, supp, text=F.col("p_name"))
    assert joined.count() == 12
    assert pv.keep_containing(joined, "text").count() == 8
    got = {r.bucket: r.preview for r in pv.bucket_previews(joined, "p_partkey", "text").collect()}
    assert got == {0: "[(axle,4), (axle,4), (axle,4), (axle,4), (gear,4)]", 1: "[]", 2: "[]",
                   3: "[]"}


def test_numbering_equals_sorting_whatever_the_partitioning(spark):
    rows = [(i % 3, f"t{(i * 7919) % 50:03d}") for i in range(400)]
    want = {}
    for g in range(3):
        ordered = sorted(t for gg, t in rows if gg == g)
        want[g] = ordered
    for parts in (1, 5):
        df = spark.createDataFrame(rows, "g int, text string").repartition(parts)
        got = pv.number_within_groups(df, "g", "text", partitions=7).collect()
        for g in range(3):
            seqd = sorted((r.seq, r.text) for r in got if r.g == g)
            assert [s for s, _ in seqd] == list(range(1, len(want[g]) + 1))
            assert [t for _, t in seqd] == want[g]


def test_head_and_full_numbering_agree(spark):
    d = tables("sf0.01")
    full = pp.sort_within_partitions(spark, d).where("seq <= 5").collect()
    head = pp.head_per_partition(spark, d).collect()
    assert sorted(tuple(r) for r in full) == sorted(tuple(r) for r in head)
    texts = [r.text for r in pp.join_part_partsupp(spark, d).collect() if "a" in r.text]
    assert pp.sort_within_partitions(spark, d).count() == len(texts)


def test_head_plan_limits_before_the_shuffle(spark):
    plan = pp.head_per_partition(spark, tables("sf0.01"))._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_job_previews_equal_brute_force(spark, tmp_path):
    d = tables("sf0.01")
    got = {r.bucket: r.preview for r in pp.job_part_preview(
        spark, d, str(tmp_path / "j"), str(tmp_path / "p")).collect()}
    texts = [(r.p_partkey % 4, r.text) for r in pp.join_part_partsupp(spark, d).collect()
             if "a" in r.text]
    for b in range(4):
        top = sorted(t for bb, t in texts if bb == b)[:5]
        assert got[b] == "[" + ", ".join(f"({t},{len(t)})" for t in top) + "]"
    files = sinks.data_files(spark, str(tmp_path / "p"))
    assert len(files) == 1
    lines = spark.read.text(str(tmp_path / "j")).count()
    assert lines == pp.join_part_partsupp(spark, d).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (pp.filter_contains, pp.NAMES_WITH_A_SQL),
    (pp.part_supplier_counts, pp.PART_SUPPLIER_COUNTS_SQL),
    (pp.collect_partition_preview, pp.NAME_PREVIEWS_SQL),
    (pp.job_part_preview_shared, pp.SHARED_PREVIEWS_SQL),
])
def test_matches_reference_sql(spark, scale, fn, sql):
    assert_matches_sql(fn(spark, tables(scale)), sql, tables(scale))


def test_row_text_renders_nulls_empty(spark):
    d = tables("odd")
    for r in pp.fn_row_to_string(spark, d).collect():
        assert r.text.startswith(f"{r.p_partkey}|")
    row = spark.createDataFrame([(1, "n", None, "b", "t", 5, "c", 12345678.9, None)],
                                ",".join(f"{c} {t}" for c, t in zip(
                                    pv.PART_COLUMNS, ["long", "string", "string", "string",
                                                      "string", "int", "string", "double",
                                                      "string"])))
    assert row.select(pv.part_text().alias("t")).first().t == "1|n||b|t|5|c|1.23456789E7|"


def test_numbering_spreads_one_repeated_text(spark):
    rows = [(0, "same")] * 3000 + [(0, f"t{i:04d}") for i in range(1000)]
    df = spark.createDataFrame(rows, "g int, text string")
    got = pv.number_within_groups(df, "g", "text", partitions=8)
    seqs = sorted(r.seq for r in got.collect())
    assert seqs == list(range(1, 4001))
    spread = pv.range_sorted(df, "g", "text", 8).where("text = 'same'")
    assert spread.select("_part").distinct().count() > 1
    same = sorted(r.seq for r in got.where("text = 'same'").collect())
    assert same == list(range(1, 3001))


def test_part_texts_may_hold_line_feeds_and_bars(spark, tmp_path):
    row = (5, "name a", "m", "b", "t", 1, "c", 9.5, "first\nsecond | third")
    parts = spark.createDataFrame([row, (6, *row[1:])], "p_partkey long, p_name string, p_mfgr string, p_brand string, p_type string, "
                                  "p_size int, p_container string, p_retailprice double, p_comment string")
    partsupp = spark.createDataFrame([(5,), (5,), (7,)], "ps_partkey long")
    shown = pp.run_part_preview(parts, partsupp, str(tmp_path / "all"), str(tmp_path / "previews"))
    text = "5|name a|m|b|t|1|c|9.5|first\nsecond | third"
    item = f"({text},{len(text)})"
    assert {r.bucket: r.preview for r in shown.collect()} == {0: "[]", 1: f"[{item}, {item}]", 2: "[]", 3: "[]"}
    written = [line for file in (tmp_path / "all").glob("part-*") for line in file.read_text().splitlines()]
    assert sorted(written) == sorted(text.split("\n") * 2)
