"""Strict parsers against plain-Python versions of the same rules, on generated text.

Each example is a batch of strings evaluated in one Spark job.
"""

from __future__ import annotations

import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchkit.functions import parse

_BATCH = st.lists

_date_like = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(0, 9999),
              st.integers(0, 13), st.integers(0, 32)),
    st.builds(lambda y, m, d, sep: f"{y}{sep}{m}{sep}{d}", st.integers(0, 99999),
              st.integers(0, 99), st.integers(0, 99), st.sampled_from(["-", "/", "", " - "])),
    st.text(alphabet="0123456789-/ +.T:\r\n", max_size=14),
    st.builds(lambda d, end: d + end, st.sampled_from(["1995-03-12", "2000-02-29"]),
              st.sampled_from(["\n", "\r", "\r\n", " ", "\u2028", "\u0085"])),
)

_number_like = st.one_of(
    st.integers(-2**70, 2**70).map(str),
    st.builds(lambda sign, whole, frac: f"{sign}{whole}{frac}", st.sampled_from(["", "+", "-"]),
              st.sampled_from(["", "0", "7", "00012", "9999999999999", "12345678901234"]),
              st.sampled_from(["", ".", ".5", ".05", ".123", ".10", ".999"])),
    st.text(alphabet="0123456789+-. e\r\n", max_size=22),
    st.builds(lambda n, end: n + end, st.sampled_from(["12", "-7.5", ".05", "+3."]),
              st.sampled_from(["\n", "\r", "\r\n", "\u2028", "\u0085"])),
)


def _days_in_month(year: int, month: int) -> int:
    leap = year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)
    return [31, 29 if leap else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month - 1]


def _date_rule(text: str):
    """The date text itself when it names a proleptic Gregorian day, else None."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    year, month, day = (int(p) for p in text.split("-"))
    if not 1 <= month <= 12 or not 1 <= day <= _days_in_month(year, month):
        return None
    return text


def _long_rule(text: str):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -2**63 <= value < 2**63 else None


def _cents_rule(text: str):
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})", text):
        return None
    value = decimal.Decimal(text)
    return value.quantize(decimal.Decimal("0.01")) if abs(value) < 10**13 else None


def _double_rule(text: str):
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
        return None
    return float(text)


@settings(max_examples=12, deadline=None)
@given(_BATCH(_date_like, min_size=1, max_size=300))
def test_parse_date_follows_the_calendar(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", parse.parse_date(F.col("t")).cast("string").alias("d"))
           .collect()}
    assert got == {i: _date_rule(t) for i, t in enumerate(texts)}


@settings(max_examples=12, deadline=None)
@given(_BATCH(_number_like, min_size=1, max_size=300))
def test_number_parsers_follow_their_patterns(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    t = F.col("t")
    rows = df.select("i", parse.parse_long(t).alias("l"), parse.parse_cents(t).alias("c"),
                     parse.parse_double(t).alias("d")).collect()
    got = {r.i: (r.l, r.c, r.d) for r in rows}
    assert got == {i: (_long_rule(s), _cents_rule(s), _double_rule(s)) for i, s in enumerate(texts)}
