"""Strict parsing of numbers and dates held as text.

``try_cast`` alone is too forgiving for extracts: it trims spaces, accepts
exponents and rounds extra decimals. Each parser here first checks the text
against an exact pattern and only then casts, so a bad field becomes null.
Patterns end in ``\\z`` (the very end of the text): ``$`` would also match
before a final line break, which the cast then trims away.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers: optional sign, digits only, not empty.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Decimal numbers: optional sign, digits with at most one point, not empty.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# Money amounts: as DECIMAL_TEXT with at most two digits after the point.
CENTS_TEXT = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})\z"
# Calendar dates: four-digit year, two-digit month and day.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_long(text: Column) -> Column:
    """64-bit integer from text, or null when it is not exactly an integer."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """32-bit integer from text, or null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Double from plain decimal text (no exponent, no spaces), or null."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def parse_cents(text: Column, precision: int = 15) -> Column:
    """Exact decimal with two places from money text, or null."""
    return F.when(text.rlike(CENTS_TEXT), text.try_cast(f"decimal({precision},2)"))


def parse_date(text: Column) -> Column:
    """Date from strict ``yyyy-MM-dd`` text naming a real calendar day, or null.

    ``1995-02-30``, ``1995-3-7``, ``07/03/1995`` and ``19950307`` give null.
    """
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def parse_date_or_fail(text: Column) -> Column:
    """As :func:`parse_date`, but a non-null text that does not parse fails the job."""
    parsed = parse_date(text)
    return (F.when(text.isNull(), F.lit(None).cast("date"))
            .when(parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparseable date: "), text)).cast("date"))
            .otherwise(parsed))


def date_text(value: Column) -> Column:
    """Render a date or timestamp as ``yyyy-MM-dd`` text (null stays null)."""
    return F.date_format(value, "yyyy-MM-dd")
