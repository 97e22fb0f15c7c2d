"""Text expressions: lines, lower-casing, word splitting and lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A separator between words: a run of characters other than ASCII letters,
# ASCII digits and underscore (what ``\W+`` means without Unicode classes).
NON_WORD_RUN = "[^A-Za-z0-9_]+"
# A word: a run of ASCII letters, digits and underscore.
WORD_RUN = "[A-Za-z0-9_]+"


def drop_trailing_cr(line: Column) -> Column:
    """Remove one carriage return at the very end of a line, if present."""
    return F.regexp_replace(line, "\r\\z", "")


def lower_text(text: Column) -> Column:
    """Locale-free Unicode lower case (full mapping: ``İ`` gives ``i`` plus a dot)."""
    return F.lower(text)


def split_non_word(text: Column) -> Column:
    """Pieces between separator runs, empty pieces kept (``''`` gives ``['']``)."""
    return F.split(text, NON_WORD_RUN, -1)


def words(text: Column) -> Column:
    """Lower-cased words of a text as an array, in order.

    The same as splitting the lower-cased text at separator runs and dropping
    empty pieces, but matching word runs directly needs no filtering step.
    """
    return F.regexp_extract_all(lower_text(text), F.lit(WORD_RUN), 0)


def char_length(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(text)


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: characters outside the basic plane count two."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")


def line_count(text: Column) -> Column:
    """Number of LF-terminated lines in a text.

    A final LF does not start another line; an empty or null text has none.
    """
    lf = F.length(text) - F.length(F.regexp_replace(text, "\n", ""))
    unterminated = F.when(text.endswith("\n"), 0).otherwise(1)
    return (F.when(text.isNull() | (text == ""), F.lit(0))
            .otherwise(lf + unterminated)).cast("bigint")
