"""Text sinks: exact bytes, nulls, overwrite, append, one file and per-input folders."""

from __future__ import annotations

import decimal
import math

from pyspark.sql import functions as F

from batchkit.sinks import text as sinks


def test_delimited_lines_are_written_byte_for_byte(spark, tmp_path):
    df = spark.createDataFrame([(1, " pad ", 12345678.9, None), (2, 'q"uote', -17.23, "x,y")],
                               "k long, s string, d double, t string")
    out = str(tmp_path / "o")
    sinks.write_delimited(df, ["k", "s", "d", "t"], out)
    data = b"".join(p.read_bytes() for p in sorted((tmp_path / "o").glob("part-*")))
    assert sorted(data.decode("utf-8").splitlines()) == ['1| pad |1.23456789E7|',
                                                          '2|q"uote|-17.23|x,y']
    assert data.endswith(b"\n")
    sinks.write_delimited(df.limit(1), ["k"], out)
    assert [r.value for r in spark.read.text(out).collect()] == ["1"]


def test_trailing_separator(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "k long, s string")
    sinks.write_delimited(df, ["k", "s"], str(tmp_path / "o"), trailing=True)
    assert spark.read.text(str(tmp_path / "o")).first().value == "1|a|"


def test_append_never_removes(spark, tmp_path):
    df = spark.createDataFrame([("a",), ("b",)], "v string")
    for _ in range(3):
        sinks.append_lines(df, "v", str(tmp_path / "o"))
    assert spark.read.text(str(tmp_path / "o")).count() == 6


def test_single_file(spark, tmp_path):
    df = spark.range(100).repartition(7).select(F.col("id").cast("string").alias("v"))
    sinks.write_single_file(df, "v", str(tmp_path / "o"))
    assert len(sinks.data_files(spark, str(tmp_path / "o"))) == 1
    assert spark.read.text(str(tmp_path / "o")).count() == 100


def test_per_input_folders_and_new_roots(spark, tmp_path):
    df = spark.createDataFrame([("/p/a.txt", "x 1"), ("/p/b,c.txt", "y 2"), ("/p/a.txt", "z 3")],
                               "path string, line string")
    root = sinks.per_input_root(str(tmp_path / "wc"))
    other = sinks.per_input_root(str(tmp_path / "wc"))
    assert root != other and root.startswith(str(tmp_path / "wc") + "--")
    sinks.write_per_input(df, "path", "line", root)
    back = sorted(tuple(r) for r in sinks.read_per_input_back(spark, root, "path").collect())
    assert back == sorted(tuple(r) for r in df.collect())


def test_print_lines(spark):
    seen = []
    sinks.print_lines(spark.createDataFrame([("a",), ("b",)], "v string"), "v", seen.append)
    assert sorted(seen) == ["a", "b"]


def _jvm_double_text(x: float) -> str:
    """Shortest round-trip text of a double in the JVM's layout, built from Python's repr."""
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    value = decimal.Decimal(repr(abs(x))).normalize()
    digits = "".join(map(str, value.as_tuple().digits))
    exp10 = len(digits) + value.as_tuple().exponent - 1
    if 1e-3 <= abs(x) < 1e7:
        plain = format(value, "f")
        return sign + (plain if "." in plain else plain + ".0")
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp10}"


def test_jvm_double_text_helper():
    assert [_jvm_double_text(v) for v in (901.0, -17.23, 12345678.9, 0.0001, 1e7, 0.5)] == [
        "901.0", "-17.23", "1.23456789E7", "1.0E-4", "1.0E7", "0.5"]
    assert _jvm_double_text(-0.0) == "-0.0" and _jvm_double_text(-2.5e-7) == "-2.5E-7"


def test_customer_lines_round_trip(spark, tmp_path):
    from batchkit.plans import shipping
    from tests.conftest import tables

    target = tmp_path / "customers"
    target.mkdir()
    (target / "stale.txt").write_text("left over\n")
    got = [r.line for r in shipping.sink_pipe_delimited(spark, tables("odd"), str(target)).collect()]
    assert not (target / "stale.txt").exists()
    rows = spark.read.parquet(f"{tables('odd')}/customer.parquet").collect()

    def field(v):
        if v is None:
            return ""
        return _jvm_double_text(v) if isinstance(v, float) else str(v)

    want = ["|".join(field(r[c]) for c in shipping.CUSTOMER_LINE_COLUMNS) for r in rows]
    assert sorted(got) == sorted(want)
