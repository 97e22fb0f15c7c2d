"""Delimited extract readers: validity rules, masks, typed loads and quarantine."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from batchkit.plans import shipping as sp
from batchkit.sources import delimited as tbl
from tests.conftest import tables

# Lines of a customer extract, in order: valid, bad key, too short, bad value
# in a skipped field, empty key, stray quote, empty segment, no trailing pipe.
DIRTY_CUSTOMER = ["1|n|a|1|p|1.0|AUTOMOBILE|c|", "x|n|a|1|p|1.0|AUTOMOBILE|c|", "3|n|a",
                  "4|n|a|BAD|p|1.0|BUILDING|c|", "|n|a|1|p|1.0|AUTOMOBILE|c|",
                  '6|"n|a|1|p|1.0|AUTOMOBILE|c|', "7|n|a|1|p|1.0||c|",
                  "8|n|a|1|p|1.0|automobile|c"]


def lines(spark, values):
    return spark.createDataFrame([(i, "f.tbl", v) for i, v in enumerate(values)],
                                 "line_id long, src_file string, value string")


def test_dirty_customer_scan_and_segment_filter(spark):
    scanned = tbl.scan_lines(lines(spark, DIRTY_CUSTOMER), tbl.CUSTOMER_SEGMENT)
    assert sorted(r.c_custkey for r in scanned.collect()) == [1, 4, 6, 7, 8]
    auto = scanned.where("c_mktsegment = 'AUTOMOBILE'")
    assert sorted(r.c_custkey for r in auto.collect()) == [1, 6]


def test_numbers_must_be_exact_text(spark):
    values = ["1|x|x|x|x|1.5|0.1|x|x|x|d|", " 2|x|x|x|x|1.5|0.1|x|x|x|d|",
              "3|x|x|x|x|1e3|0.1|x|x|x|d|", "4|x|x|x|x|12,5|0.1|x|x|x|d|",
              "5|x|x|x|x|1.2.3|0.1|x|x|x|d|", "6|x|x|x|x||0.1|x|x|x|d|",
              "+7|x|x|x|x|.5|-0.1|x|x|x|d|", "99999999999999999999|x|x|x|x|1|1|x|x|x|d|",
              "9|x|x|x|x|N/A|0.1|x|x|x|d|"]
    got = tbl.scan_lines(lines(spark, values), tbl.LINEITEM_REVENUE).collect()
    assert [(r.l_orderkey, r.l_extendedprice, r.l_discount) for r in got] == [
        (1, 1.5, 0.1), (7, 0.5, -0.1)]


def test_reasons_of_invalid_lines(spark):
    values = ["1|2|O|1.0|1995-01-01|p|c|0|x|", "1|2|O|1.0|1995-02-30|p|c|0|x|",
              "1|x|O|1.0|1995-01-01|p|c|0|x|", "1|2|O", "", "1|2|O|1.0|1995-1-1|p|c|0|x|",
              "1|2|O|1.0|07/03/1995|p|c|0|x|", "1|2|O|1.0|19950307|p|c|0|x|"]
    got = tbl.invalid_lines(lines(spark, values), tbl.ORDERS_DATE, check_dates=True).collect()
    assert sorted((r.line_id, r.reason) for r in got) == [
        (1, "date"), (2, "number"), (3, "short"), (4, "short"), (5, "date"), (6, "date"),
        (7, "date")]


def test_project_mask_keeps_short_lines_with_nulls(spark):
    got = tbl.project_mask(lines(spark, ["a|b|c|d|e", "a|b", ""]), "11010000",
                           keep=("line_id",)).orderBy("line_id").collect()
    assert [tuple(r) for r in got] == [(0, "a", "b", "d"), (1, "a", "b", None),
                                       (2, "", None, None)]


def test_layout_masks():
    assert tbl.LINEITEM_REVENUE.mask == "1000011000100000"
    assert tbl.CUSTOMER_SEGMENT.mask == "10000010"
    assert tbl.ORDERS_DATE.mask == "110010010"
    rebuilt = tbl.layout_from_mask("orders", "110010010",
                                   ["o_orderkey", "o_custkey", "o_orderdate", "o_shippriority"],
                                   ["long", "long", "date", "long"])
    assert rebuilt == tbl.ORDERS_DATE


def _brute_scan(value):
    pieces = value.split("|")
    if len(pieces) < 11:
        return None
    if not re.fullmatch(r"[+-]?[0-9]+", pieces[0]):
        return None
    key = int(pieces[0])
    if not -2 ** 63 <= key < 2 ** 63:
        return None
    dec = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
    if not (re.fullmatch(dec, pieces[5]) and re.fullmatch(dec, pieces[6])):
        return None
    return (key, float(pieces[5]), float(pieces[6]), pieces[10])


def test_lineitem_scan_equals_brute_force_parse(spark):
    d = tables("sf0.01")
    raw = [r.value for r in sp.extract_lines(spark, d, "lineitem").collect()]
    want = sorted(x for x in map(_brute_scan, raw) if x is not None)
    got = sorted(tuple(r) for r in sp.scan_lineitem_tbl(spark, d).collect())
    assert got == want
    counts = {r.src_file: (r.kept, r.skipped) for r in sp.scan_skip_invalid(spark, d).collect()}
    assert sum(k for k, _ in counts.values()) == len(want)
    assert sum(k + s for k, s in counts.values()) == len(raw)


def test_typed_customer_load_rules(spark, tmp_path):
    values = ["1|n|a|3|p|-1.25|AUTOMOBILE |c|", "2|n|a|3|p|1.255|X|c|", "3|n|a|3|p|1|X|c\r",
              "4|n|a|3|p|1|X|c|extra|", "5|n|a|3|p|1|X|c||", "6|n|a|x|p|1|X|c|"]
    out = str(tmp_path / "t")
    typed = tbl.scan_lines(lines(spark, values), tbl.CUSTOMER_ALL, check_dates=True,
                           exact_width=True, strip_cr=True)
    got = sorted((r.c_custkey, r.c_acctbal, r.c_mktsegment, r.c_comment) for r in typed.collect())
    assert got == [(1, Decimal("-1.25"), "AUTOMOBILE ", "c"), (3, Decimal("1.00"), "X", "c")]
    for _ in range(2):
        loaded = sp.load_table(lines(spark, values), tbl.CUSTOMER_ALL, out)
        assert loaded.schema.names == typed.schema.names
        assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, typed.collect()))
    rejected = sorted((r.line_id, r.value, r.reason) for r in sp.rejected_lines(spark, out).collect())
    assert rejected == [(i, values[i], reason) for i, reason in [(1, "number"), (3, "long"), (4, "long"), (5, "number")]]


def test_a_load_without_rejected_lines_has_an_empty_quarantine(spark, tmp_path):
    assert sp.load_table(lines(spark, ["1|n|a|3|p|1|X|c|"]), tbl.CUSTOMER_ALL, str(tmp_path)).count() == 1
    assert sp.rejected_lines(spark, str(tmp_path)).collect() == []


def test_typed_lineitem_load_keeps_dates_and_decimals(spark):
    d = tables("sf0.001")
    loaded = sp.load_lineitem_table(spark, d)
    assert dict(loaded.dtypes)["l_shipdate"] == "date"
    assert dict(loaded.dtypes)["l_extendedprice"] == "decimal(15,2)"
    raw = sp.extract_lines(spark, d, "lineitem").count()
    bad = tbl.invalid_lines(sp.extract_lines(spark, d, "lineitem"), tbl.LINEITEM_ALL,
                            check_dates=True, exact_width=True, strip_cr=True).count()
    assert loaded.count() + bad == raw
    row = loaded.orderBy("l_orderkey", "l_linenumber").first()
    assert isinstance(row.l_shipdate, dt.date)


def test_invalid_line_report_covers_every_skipped_line(spark, tmp_path):
    d = tables("sf0.01")
    report = sp.job_invalid_line_report(spark, d, quarantine=str(tmp_path / "bad"))
    rows = report.collect()
    assert {r.table_name for r in rows} <= {"lineitem", "customer", "orders"}
    assert {r.reason for r in rows} <= {"short", "number", "date"}
    for name, layout in (("lineitem", tbl.LINEITEM_REVENUE), ("orders", tbl.ORDERS_DATE),
                         ("customer", tbl.CUSTOMER_SEGMENT)):
        ext = sp.extract_lines(spark, d, name)
        valid = tbl.scan_lines(ext, layout, check_dates=True).count()
        assert valid + sum(1 for r in rows if r.table_name == name) == ext.count()


def test_parse_date_strictness(spark):
    got = sp.fn_parse_date(spark, tables("sf0.01")).collect()
    for r in got:
        ok = r.raw is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", r.raw)
        if ok:
            try:
                want = dt.date.fromisoformat(r.raw)
            except ValueError:
                want = None
        else:
            want = None
        assert r.parsed == want
