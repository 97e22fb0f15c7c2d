"""Generated TPC-H tables: counts, keys, value rules and slice independence."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from batchkit.plans import generate as pg
from batchkit.sources import tpch_gen as gen
from tests.conftest import tables

SCALE = 0.01


@pytest.fixture(scope="module")
def t(spark):
    return {name: gen.generate(spark, name, SCALE, 3).cache() for name in gen.TABLE_ORDER}


def test_row_counts(t):
    assert t["region"].count() == 5 and t["nation"].count() == 25
    assert t["supplier"].count() == 100 and t["customer"].count() == 1500
    assert t["part"].count() == 2000 and t["partsupp"].count() == 8000
    assert t["orders"].count() == 15000
    per_order = t["lineitem"].groupBy("l_orderkey").count()
    assert per_order.agg(F.min("count"), F.max("count")).first() == (1, 7)
    assert per_order.count() == 15000


def test_fixed_tables(t):
    assert [r.r_name for r in t["region"].orderBy("r_regionkey").collect()] == gen.REGIONS
    got = [(r.n_name, r.n_regionkey) for r in t["nation"].orderBy("n_nationkey").collect()]
    assert got == gen.NATIONS
    assert all(len(r.n_comment) <= 152 for r in t["nation"].collect())


def test_keys_and_formulas(t):
    for r in t["part"].collect():
        k = r.p_partkey
        assert r.p_retailprice == (90000 + (k // 10) % 20001 + 100 * (k % 1000)) / 100
        names = r.p_name.split(" ")
        assert len(names) == 5 and len(set(names)) == 5 and set(names) <= set(gen.COLORS)
        assert r.p_brand.startswith("Brand#" + r.p_mfgr[-1])
    s = 100
    for r in t["partsupp"].collect():
        k = r.ps_partkey
        options = {(k + i * (s // 4 + (k - 1) // s)) % s + 1 for i in range(4)}
        assert r.ps_suppkey in options
    keys = sorted(r.o_orderkey for r in t["orders"].collect())
    assert keys == [(j // 8) * 32 + j % 8 + 1 for j in range(15000)]
    assert t["orders"].where(F.col("o_custkey") % 3 == 0).count() == 0
    assert t["orders"].agg(F.min("o_custkey"), F.max("o_custkey")).first()[1] <= 1500


def test_foreign_keys_resolve(t):
    assert t["lineitem"].join(t["orders"], F.col("l_orderkey") == F.col("o_orderkey"),
                              "left_anti").count() == 0
    assert t["orders"].join(t["customer"], F.col("o_custkey") == F.col("c_custkey"),
                            "left_anti").count() == 0
    assert t["lineitem"].join(t["part"], F.col("l_partkey") == F.col("p_partkey"),
                              "left_anti").count() == 0
    assert t["supplier"].join(t["nation"], F.col("s_nationkey") == F.col("n_nationkey"),
                              "left_anti").count() == 0


def test_line_rules_and_order_totals(t):
    li, o = t["lineitem"], t["orders"]
    joined = li.join(o, F.col("l_orderkey") == F.col("o_orderkey"))
    parts = {r.p_partkey: r.p_retailprice for r in t["part"].collect()}
    today = dt.date(1995, 6, 17)
    for r in joined.collect():
        assert 1 <= r.l_quantity <= 50 and 0 <= r.l_discount <= 0.10 and 0 <= r.l_tax <= 0.08
        assert abs(r.l_extendedprice - r.l_quantity * parts[r.l_partkey]) < 1e-6
        assert 1 <= (r.l_shipdate - r.o_orderdate).days <= 121
        assert 30 <= (r.l_commitdate - r.o_orderdate).days <= 90
        assert 1 <= (r.l_receiptdate - r.l_shipdate).days <= 30
        assert r.l_returnflag in (("R", "A") if r.l_receiptdate <= today else ("N",))
        assert r.l_linestatus == ("O" if r.l_shipdate > today else "F")
        assert dt.date(1992, 1, 1) <= r.o_orderdate <= dt.date(1998, 8, 2)
    sums = li.groupBy("l_orderkey").agg(
        F.sum(F.col("l_extendedprice") * (1 + F.col("l_tax")) * (1 - F.col("l_discount"))).alias("t"),
        F.max(F.when(F.col("l_linestatus") == "O", 1).otherwise(0)).alias("any_o"),
        F.min(F.when(F.col("l_linestatus") == "O", 1).otherwise(0)).alias("all_o"))
    for r in o.join(sums, F.col("o_orderkey") == F.col("l_orderkey")).collect():
        assert abs(r.o_totalprice - r.t) <= 0.005 + 1e-6
        assert r.o_orderstatus == ("O" if r.all_o else "F" if not r.any_o else "P")


def test_same_rows_on_any_slice_count(spark):
    for name in ("customer", "partsupp", "lineitem"):
        a = gen.generate(spark, name, 0.001, 1)
        b = gen.generate(spark, name, 0.001, 5)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_parameters_are_checked(spark):
    with pytest.raises(ValueError):
        gen.generate(spark, "part", 0, 1)
    with pytest.raises(ValueError):
        gen.generate(spark, "part", 0.01, 0)
    with pytest.raises(ValueError):
        gen.generate_partitioned(spark, "part", 0.01, 5, 4)
    with pytest.raises(ValueError):
        gen.generate_partitioned(spark, "part", 0.01, 1, 0)
    assert gen.rows_at_scale("supplier", 0.00001) == 1


def test_slices_partition_the_rows(spark):
    df = gen.generate_partitioned(spark, "lineitem", 0.001, 4, 8)
    got = {r.slice for r in df.select("slice").distinct().collect()}
    assert got == {1, 2, 3, 4}


def test_generate_job_writes_tbl_lines(spark, tmp_path):
    counts = {r.table_name: r.row_count
              for r in pg.run_generate_tpch(spark, 0.001, 2, str(tmp_path)).collect()}
    assert counts["region"] == 5 and counts["nation"] == 25 and counts["supplier"] == 10
    assert counts["part"] == 200 and counts["partsupp"] == 800 and counts["orders"] == 1500
    first = spark.read.text(str(tmp_path / "region")).first().value
    assert first.endswith("|") and first.count("|") == 3
    # The written extracts load back completely through the strict typed loaders.
    from batchkit.plans.shipping import load_table
    from batchkit.sources import delimited as tbl
    for name, layout in [("lineitem", tbl.LINEITEM_ALL), ("orders", tbl.ORDERS_ALL),
                         ("customer", tbl.CUSTOMER_ALL)]:
        lines = tbl.read_lines(spark, str(tmp_path / name))
        assert load_table(lines, layout, str(tmp_path / f"{name}-loaded")).count() == counts[name]
    quantities = {r.value.split("|")[4] for r in spark.read.text(str(tmp_path / "lineitem")).collect()}
    assert quantities <= {str(q) for q in range(1, 51)}


def test_scale_follows_the_tables(spark):
    assert pg.gen_customer(spark, tables("sf0.001")).count() == 150


def test_comment_words_follow_their_weights(spark):
    """The first word of a comment is an adjective; longer ones than the shortest comment aren't cut."""
    texts = [r.o_comment for r in gen.orders(spark, 0.02, 3).select("o_comment").collect()]
    total = sum(gen.WORD_WEIGHTS.get(w, 1) for w in gen.ADJECTIVES)
    counts = Counter(text.split(" ")[0] for text in texts)
    assert counts.keys() <= set(gen.ADJECTIVES)
    for word in gen.ADJECTIVES:
        expected = len(texts) * gen.WORD_WEIGHTS.get(word, 1) / total
        assert abs(counts[word] - expected) <= 6 * expected ** 0.5 + 6, word
