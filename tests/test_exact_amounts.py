"""Amounts, totals, inputs and generated sizes at values where shortcuts go wrong."""

from __future__ import annotations

import pytest

from batchkit.operators.shipping import revenue_by_order
from batchkit.operators.stats import summary_stats
from batchkit.plans import generate
from batchkit.sinks.text import data_files, write_per_input
from batchkit.sources.text_files import read_inputs


def revenue(spark, prices):
    customers = spark.createDataFrame([(1, "AUTOMOBILE")], "c_custkey long, c_mktsegment string")
    orders = spark.createDataFrame([(7, 1, "1995-01-01", 0)], "o_orderkey long, o_custkey long, o_orderdate string, o_shippriority int")
    lines = spark.createDataFrame([(7, p, 0.0, "1995-06-01") for p in prices],
                                  "l_orderkey long, l_extendedprice double, l_discount double, l_shipdate string")
    return revenue_by_order(customers, orders, lines).collect()[0].revenue


def test_large_prices_count(spark):
    assert revenue(spark, [1e13, 5.0]) == 30000000000015.0
    assert revenue(spark, [None, 5.0]) == 15.0


@pytest.mark.parametrize("price", [float("nan"), float("inf"), 1e25])
def test_what_is_no_amount_ends_the_job(spark, price):
    with pytest.raises(Exception, match="not an amount of money"):
        revenue(spark, [price, 5.0])


def test_small_values_add_up(spark):
    row = summary_stats(spark.createDataFrame([(1e-7,), (1e-7,), (None,), (4e-7,)], "v double"), "v").first()
    assert (row.n, row.mean, row.total) == (3, pytest.approx(2e-7), pytest.approx(6e-7))


def test_every_entry_has_its_lines_once(spark, tmp_path):
    (tmp_path / "in/deep").mkdir(parents=True)
    (tmp_path / "in/a.txt").write_text("x\ny\n")
    (tmp_path / "in/deep/b.txt").write_text("z\n")
    entries = [f"{tmp_path}/in", f"{tmp_path}/in/a.txt", f"{tmp_path}/in/../in/a.txt", f"{tmp_path}/in/*.txt", f"{tmp_path}/in/a.txt"]
    got = sorted((r.input_id, r.value) for r in read_inputs(spark, entries).collect())
    assert got == [(0, "x"), (0, "y"), (0, "z")] + [(i, v) for i in range(1, 5) for v in "xy"]


def test_files_follow_the_data_not_the_tasks(spark, tmp_path):
    lines = spark.range(0, 700, 1, 16).selectExpr("id % 7 AS input", "cast(id AS string) AS line")
    write_per_input(lines, "input", "line", str(tmp_path / "out"))
    assert sum(len(data_files(spark, f"{tmp_path}/out/input={i}")) for i in range(7)) == 7


@pytest.mark.parametrize("rows", [7, 29, 1999])
def test_generated_tables_match_row_counts(spark, tmp_path, rows):
    for name in ("customer", "orders"):
        spark.range(rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert generate.gen_customer(spark, str(tmp_path)).count() == rows
    assert generate.gen_orders(spark, str(tmp_path)).count() == rows
