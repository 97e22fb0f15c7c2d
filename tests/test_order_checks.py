"""Order checks and reports over the extracts and typed tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from batchkit.operators import order_checks as oc
from batchkit.plans import order_checks as op
from tests.conftest import assert_matches_sql, tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (op.job_reconcile_orders, op.ORDER_PROBLEMS_SQL), (op.job_waiting_orders, op.WAITING_ORDERS_SQL),
    (op.job_local_supplier_volume, op.LOCAL_SUPPLIER_VOLUME_SQL), (op.job_brand_profit, op.BRAND_PROFIT_SQL),
])
def test_matches_reference_sql(spark, scale, fn, sql):
    assert_matches_sql(fn(spark, tables(scale)), sql, tables(scale))


def money(text: str) -> Decimal:
    return Decimal(text)


def test_every_problem_of_an_order_is_found(spark):
    orders = spark.createDataFrame(
        [(1, 10, money("106.00")), (2, 10, money("5.00")), (3, 99, money("5.00")), (3, 10, money("5.00")), (4, 99, money("9.97")),
         (5, 10, money("9.97"))], "o_orderkey long, o_custkey long, o_totalprice decimal(15,2)")
    lines = spark.createDataFrame(
        [(1, money("100.00"), money("0.06"), money("0.00")), (3, money("5.00"), money("0.00"), money("0.00")),
         (4, money("10.00"), money("0.00"), money("0.00")), (4, money("0.00"), money("0.00"), money("0.00")),
         (5, money("10.00"), money("0.00"), money("0.00")), (5, money("0.00"), money("0.00"), money("0.00")),
         (5, money("0.00"), money("0.00"), money("0.00")), (6, money("1.00"), money("0.00"), money("0.00"))],
        "l_orderkey long, l_extendedprice decimal(15,2), l_tax decimal(15,2), l_discount decimal(15,2)")
    customers = spark.createDataFrame([(10,), (10,)], "c_custkey long")
    got = sorted(tuple(r) for r in oc.order_problems(lines, orders, customers).collect())
    assert got == [(2, "no_lines", 1, 0, None), (3, "no_customer", 2, 1, None), (3, "repeated_order", 2, 1, None),
                   (4, "no_customer", 1, 2, None), (4, "total", 1, 2, -0.03), (6, "no_order", 0, 1, None)]


def test_only_a_supplier_that_was_late_alone_is_counted(spark):
    orders = spark.createDataFrame([(k, "P" if k == 5 else "F") for k in range(1, 6)] + [(1, "F")], "o_orderkey long, o_orderstatus string")
    late, timely = ("1995-01-02", "1995-01-01"), ("1995-01-01", "1995-01-01")
    rows = [(1, 7, *late), (1, 7, *late), (1, 8, *timely), (2, 7, *late), (2, 8, *late), (3, 7, *late), (3, 7, *timely),
            (4, 8, *late), (4, 7, *timely), (4, 9, *timely), (5, 7, *late), (5, 8, *timely), (6, 7, *late), (6, 8, *timely)]
    lines = spark.createDataFrame(rows, "l_orderkey long, l_suppkey long, l_receiptdate string, l_commitdate string")
    got = sorted(tuple(r) for r in oc.waiting_orders(lines.union(lines), orders).collect())
    assert got == [(7, 1), (8, 1)]


def test_a_supplier_of_most_line_items_reaches_its_join_as_sums(spark):
    """Line items are grouped by supplier, customer nation and year before suppliers are joined."""
    plan = op.job_local_supplier_volume(spark, tables("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    supplier_scan = plan.index("s_suppkey")
    grouped = plan.index("Aggregate [l_suppkey")
    assert grouped > plan.index("(c_nationkey") and supplier_scan < grouped
    assert "Python" not in plan


def test_repeated_keys_multiply_on_both_sides_of_the_part_join(spark):
    lines = spark.createDataFrame([(1, 5, 7, money("10.00"), money("0.10"), money("2.00"))],
                                  "l_orderkey long, l_partkey long, l_suppkey long, l_extendedprice decimal(15,2), "
                                  "l_discount decimal(15,2), l_quantity decimal(15,2)")
    orders = spark.createDataFrame([(1, "1995-05-05"), (1, "1995-06-06")], "o_orderkey long, o_orderdate string")
    parts = spark.createDataFrame([(5, "B")], "p_partkey long, p_brand string")
    partsupp = spark.createDataFrame([(5, 7, 1.0), (5, 7, 2.5), (5, 8, 100.0)], "ps_partkey long, ps_suppkey long, ps_supplycost double")
    got = [tuple(r) for r in oc.brand_profit(lines.union(lines), orders, parts, partsupp).collect()]
    # Two line items in two orders' rows, each with both charges.
    assert got == [("B", 1995, 4 * ((9.0 - 2.0) + (9.0 - 5.0)))]
