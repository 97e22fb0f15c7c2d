"""Rendering rows as text the way the jobs write them.

Numbers follow the JVM's shortest round-trip form: ``901.0``, ``-17.23``,
``1.23456789E7`` from 10^7 up. Spark's cast of a double to string produces
exactly that, so rendering stays a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_text(value: Column) -> Column:
    """Text form of one value; dates as ``yyyy-MM-dd``; null stays null."""
    return value.cast("string")


def delimited(values: list[Column], sep: str, null_as: str = "",
              trailing: bool = False) -> Column:
    """Join values with a separator; a null is written as ``null_as``.

    Nulls are filled before joining, because ``concat_ws`` would otherwise
    skip them and shift every later field.
    """
    parts = [F.coalesce(value_text(v), F.lit(null_as)) for v in values]
    if trailing:
        parts.append(F.lit(""))
    return F.concat_ws(sep, *parts)


def pipe_line(values: list[Column], trailing: bool = False) -> Column:
    """A pipe-separated line, null as an empty field."""
    return delimited(values, "|", "", trailing)


def tuple_text(values: list[Column]) -> Column:
    """``(a,b,c)`` as tuples are printed for text output; null as ``null``."""
    return F.concat(F.lit("("), delimited(values, ",", "null"), F.lit(")"))
