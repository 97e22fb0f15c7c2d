"""Shipping-priority job: hand-made extracts, reference SQL and plan shape."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from batchkit.operators import shipping as ops
from batchkit.plans import shipping as sp
from tests.conftest import assert_matches_sql, tables

CUSTOMER_TBL = ["1|c1|a|1|p|1.00|AUTOMOBILE|x|", "2|c2|a|1|p|1.00|BUILDING|x|"]
ORDERS_TBL = ["10|1|O|1.00|1995-03-11|5-LOW|k|7|x|", "11|1|O|1.00|1995-03-12|5-LOW|k|0|x|",
              "12|2|O|1.00|1995-03-01|5-LOW|k|0|x|", "13|9|O|1.00|1995-03-01|5-LOW|k|0|x|"]
LINEITEM_TBL = [
    "10|1|1|1|1|100.00|0.10|0.00|N|O|1995-03-13|1995-04-01|1995-04-02|NONE|AIR|x|",
    "10|1|1|2|1|50.00|0.00|0.00|N|O|1995-03-20|1995-04-01|1995-04-02|NONE|AIR|x|",
    "10|1|1|3|1|10.00|0.00|0.00|N|O|1995-03-12|1995-04-01|1995-04-02|NONE|AIR|x|",
    "11|1|1|1|1|20.00|0.05|0.00|N|O|1995-03-20|1995-04-01|1995-04-02|NONE|AIR|x|",
    "12|1|1|1|1|30.00|0.00|0.00|N|O|1995-03-20|1995-04-01|1995-04-02|NONE|AIR|x|",
    "13|1|1|1|1|40.00|0.00|0.00|N|O|1995-03-20|1995-04-01|1995-04-02|NONE|AIR|x|",
    "99|1|1|1|1|60.00|0.00|0.00|N|O|1995-03-20|1995-04-01|1995-04-02|NONE|AIR|x|",
]


def lines(spark, values):
    return spark.createDataFrame([(i, "f.tbl", v) for i, v in enumerate(values)],
                                 "line_id long, src_file string, value string")


def run(spark, **options):
    return sp.shipping_priority_from_lines(lines(spark, LINEITEM_TBL), lines(spark, CUSTOMER_TBL),
                                           lines(spark, ORDERS_TBL), **options)


def test_filtered_job_on_hand_made_extracts(spark):
    assert [tuple(r) for r in run(spark).collect()] == [(10, 420.0, "1995-03-11", 7)]


def test_unfiltered_job_on_hand_made_extracts(spark):
    got = sorted(tuple(r) for r in run(spark, filters=False).collect())
    assert got == [(10, 450.0, "1995-03-11", 7), (11, 57.0, "1995-03-12", 0),
                   (12, 90.0, "1995-03-01", 0)]


def test_copies_scale_revenue_and_zero_copies_give_nothing(spark):
    assert [r.revenue for r in run(spark, copies=1).collect()] == [140.0]
    assert run(spark, copies=0).count() == 0


def test_bad_date_is_skipped_or_fails_the_job(spark):
    bad = ORDERS_TBL + ["14|1|O|1.00|1995-02-30|5-LOW|k|0|x|"]
    frame = sp.shipping_priority_from_lines(lines(spark, LINEITEM_TBL), lines(spark, CUSTOMER_TBL),
                                            lines(spark, bad))
    assert frame.count() == 1
    failing = sp.shipping_priority_from_lines(lines(spark, LINEITEM_TBL),
                                              lines(spark, CUSTOMER_TBL), lines(spark, bad),
                                              fail_on_bad_date=True)
    with pytest.raises(Exception, match="unparseable date"):
        failing.collect()


@pytest.mark.parametrize("scale,rows,total", [("sf0.001", 9, 6868058.9457),
                                              ("sf0.01", 81, 45082669.0113)])
def test_flagship_counts_and_totals(spark, scale, rows, total):
    got = sp.agg_revenue(spark, tables(scale)).collect()
    assert len(got) == rows
    assert round(sum(r.revenue for r in got), 4) == total


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (sp.agg_revenue, sp.REVENUE_BY_ORDER_SQL),
    (sp.agg_revenue_unfiltered, sp.REVENUE_BY_ORDER_UNFILTERED_SQL),
    (sp.revenue_by_order_date, sp.REVENUE_BY_ORDER_DATE_SQL),
    (sp.filter_segment, sp.SEGMENT_CUSTOMERS_SQL),
    (sp.filter_date_before, sp.ORDERS_BEFORE_SQL),
    (sp.filter_date_after, sp.LINEITEMS_AFTER_SQL),
    (sp.union_all, sp.LINEITEM_COPIES_SQL),
    (sp.join_customer_orders, sp.CUSTOMER_ORDERS_SQL),
    (sp.join_orders_lineitem, sp.ORDER_LINE_REVENUE_SQL),
    (sp.fn_discounted_price, sp.DISCOUNTED_PRICE_SQL),
    (sp.invalid_lines_by_file, sp.INVALID_LINES_BY_FILE_SQL),
])
def test_matches_reference_sql(spark, scale, fn, sql):
    assert_matches_sql(fn(spark, tables(scale)), sql, tables(scale))


def test_revenue_by_date_adds_up_to_the_job(spark):
    by_order = sp.agg_revenue(spark, tables("sf0.01")).collect()
    by_date = sp.revenue_by_order_date(spark, tables("sf0.01")).collect()
    assert sum(r.orders for r in by_date) == len(by_order)
    assert round(sum(r.revenue for r in by_date), 2) == round(sum(r.revenue for r in by_order), 2)
    for r in by_date:
        assert abs(r.revenue - 3 * r.single_count_revenue) <= 1e-9 * abs(r.revenue)
    assert sp.agg_revenue(spark, tables("sf0.001"), copies=0).count() == 0
    assert sp.revenue_by_order_date(spark, tables("sf0.001"), copies=0).count() == 0


def test_top10_is_exact_order_of_the_job(spark):
    d = tables("sf0.01")
    full = sp.shipping_priority_from_lines(sp.extract_lines(spark, d, "lineitem"),
                                           sp.extract_lines(spark, d, "customer"),
                                           sp.extract_lines(spark, d, "orders"), keep_exact=True)
    rows = full.collect()
    rows.sort(key=lambda r: (-(r.revenue_exact or Decimal("-1e30")), r.o_orderdate, r.l_orderkey))
    want = [(i + 1, r.l_orderkey, r.revenue, r.o_orderdate, r.o_shippriority)
            for i, r in enumerate(rows[:10])]
    got = [tuple(r) for r in sp.job_shipping_priority_top10(spark, d).orderBy("rank").collect()]
    assert got == want


def test_job_writes_pipe_lines_and_rerun_overwrites(spark, tmp_path):
    out = str(tmp_path / "q3")
    d = tables("sf0.001")
    sp.job_shipping_priority(spark, d, output=out)
    sp.job_shipping_priority(spark, d, output=out)
    written = sorted(r.value for r in spark.read.text(out).collect())
    want = sorted(f"{r.l_orderkey}|{r.revenue!r}|{r.o_orderdate}|{r.o_shippriority}"
                  for r in sp.job_shipping_priority(spark, d).collect())
    assert written == want


def test_console_lines_are_printed_tuples(spark, capsys):
    d = tables("sf0.001")
    frame = sp.sink_console(spark, d, echo=True)
    printed = sorted(capsys.readouterr().out.splitlines())
    assert printed == sorted(r.line for r in frame.collect())
    assert all(line.startswith("(") and line.endswith(",0)") for line in printed)


def test_flagship_plan_pushes_filters_and_stays_in_the_jvm(spark):
    plan = sp.agg_revenue(spark, tables("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(c_mktsegment,AUTOMOBILE)" in plan
    assert "LessThan(o_orderdate" in plan and "GreaterThanOrEqual(l_shipdate" in plan
    assert "partial_sum" in plan
    assert "Python" not in plan
    # Copies are counted by multiplying sums, never generated as rows.
    assert "Generate" not in plan
    assert ("ReadSchema: struct<l_orderkey:bigint,l_extendedprice:double,l_discount:double,"
            "l_shipdate:timestamp_ntz>") in plan


def test_union_copies_keeps_duplicates(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    got = sorted(tuple(r) for r in ops.union_copies(df, 2).collect())
    assert got == [(1, 1), (1, 1), (1, 2), (2, 1), (2, 1), (2, 2)]
    assert ops.union_copies(df, 0).count() == 0


def test_date_filters_on_text_timestamp_and_date(spark):
    df = spark.createDataFrame([("1995-03-11",), ("1995-03-12",), ("1995-03-13",), ("1995-3-1",),
                                (None,)], "d string")
    assert [r.d for r in ops.filter_date_before(df, col="d").collect()] == ["1995-03-11"]
    assert [r.d for r in ops.filter_date_after(df, col="d").collect()] == ["1995-03-13"]
    ts = spark.sql("select explode(array(timestamp_ntz'1995-03-11 10:00:00', "
                   "timestamp_ntz'1995-03-12 00:00:00', timestamp_ntz'1995-03-12 23:59:59', "
                   "timestamp_ntz'1995-03-13 00:00:00')) as t")
    assert ops.filter_date_before(ts, col="t").count() == 1
    assert ops.filter_date_after(ts, col="t").count() == 1
    days = ts.select(F.to_date("t").alias("t"))
    assert ops.filter_date_before(days, col="t").count() == 1
    assert ops.filter_date_after(days, col="t").count() == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_invalid_line_report_matches_reference_sql(spark, scale, tmp_path):
    report = sp.job_invalid_line_report(spark, tables(scale), quarantine=str(tmp_path / "q"))
    assert_matches_sql(report, sp.INVALID_LINES_SQL, tables(scale))
