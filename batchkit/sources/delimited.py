"""Reading headerless pipe-delimited extracts by field position.

A line is cut at every ``|``; pieces are numbered from 0. A :class:`Layout`
names the pieces a reader keeps, with the kind of value each must hold.
Lines are read as plain text and split with built-in expressions rather than
with the CSV reader, whose malformed-line handling depends on which columns
a query happens to read.

Every reader classifies each line once: the typed fields plus a ``reason``
that is null for a valid line and otherwise ``short`` (too few pieces),
``long`` (too many, for exact-width loads), ``number`` or ``date``. Valid
rows and quarantined rows are two filters of the same classification.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchkit.functions import parse
from batchkit.functions.text import drop_trailing_cr

# Kinds of field: how a piece is validated and what type it becomes.
#   long, int     whole numbers                       -> bigint, int
#   whole_cents   whole number held as money          -> decimal(15,2)
#   cents         at most two decimal places          -> decimal(15,2)
#   decimal       plain decimal number                -> double
#   date          strict yyyy-MM-dd calendar date     -> date (text when unchecked)
#   text          anything, unchanged                 -> string
NUMERIC_KINDS = ("long", "int", "whole_cents", "cents", "decimal")


@dataclass(frozen=True)
class Field:
    name: str
    position: int
    kind: str = "text"


@dataclass(frozen=True)
class Layout:
    """The pieces of a delimited line that a reader keeps."""

    table: str
    width: int
    fields: tuple[Field, ...]

    @property
    def min_pieces(self) -> int:
        return max(f.position for f in self.fields) + 1

    @property
    def mask(self) -> str:
        kept = {f.position for f in self.fields}
        return "".join("1" if i in kept else "0" for i in range(self.width))


def layout_from_mask(table: str, mask: str, names: list[str], kinds: list[str]) -> Layout:
    """Build a layout from a ``1``/``0`` mask and names and kinds of the kept fields."""
    positions = [i for i, flag in enumerate(mask) if flag == "1"]
    if len(positions) != len(names) or len(names) != len(kinds):
        raise ValueError("mask, names and kinds disagree in length")
    fields = tuple(Field(n, p, k) for n, p, k in zip(names, positions, kinds))
    return Layout(table, len(mask), fields)


# The fields the shipping-priority job keeps from each extract.
LINEITEM_REVENUE = Layout("lineitem", 16, (
    Field("l_orderkey", 0, "long"), Field("l_extendedprice", 5, "decimal"),
    Field("l_discount", 6, "decimal"), Field("l_shipdate", 10, "date")))
CUSTOMER_SEGMENT = Layout("customer", 8, (
    Field("c_custkey", 0, "long"), Field("c_mktsegment", 6, "text")))
ORDERS_DATE = Layout("orders", 9, (
    Field("o_orderkey", 0, "long"), Field("o_custkey", 1, "long"),
    Field("o_orderdate", 4, "date"), Field("o_shippriority", 7, "long")))

# Every column of each extract, in TPC-H file order, for typed loads.
LINEITEM_ALL = Layout("lineitem", 16, (
    Field("l_orderkey", 0, "long"), Field("l_partkey", 1, "long"),
    Field("l_suppkey", 2, "long"), Field("l_linenumber", 3, "int"),
    Field("l_quantity", 4, "whole_cents"), Field("l_extendedprice", 5, "cents"),
    Field("l_discount", 6, "cents"), Field("l_tax", 7, "cents"),
    Field("l_returnflag", 8), Field("l_linestatus", 9),
    Field("l_shipdate", 10, "date"), Field("l_commitdate", 11, "date"),
    Field("l_receiptdate", 12, "date"), Field("l_shipinstruct", 13),
    Field("l_shipmode", 14), Field("l_comment", 15)))
ORDERS_ALL = Layout("orders", 9, (
    Field("o_orderkey", 0, "long"), Field("o_custkey", 1, "long"),
    Field("o_orderstatus", 2), Field("o_totalprice", 3, "cents"),
    Field("o_orderdate", 4, "date"), Field("o_orderpriority", 5),
    Field("o_clerk", 6), Field("o_shippriority", 7, "long"), Field("o_comment", 8)))
CUSTOMER_ALL = Layout("customer", 8, (
    Field("c_custkey", 0, "long"), Field("c_name", 1), Field("c_address", 2),
    Field("c_nationkey", 3, "long"), Field("c_phone", 4),
    Field("c_acctbal", 5, "cents"), Field("c_mktsegment", 6), Field("c_comment", 7)))


def _typed(piece: Column, kind: str, check_dates: bool) -> Column:
    if kind == "long":
        return parse.parse_long(piece)
    if kind == "int":
        return parse.parse_int(piece)
    if kind == "whole_cents":
        return F.when(piece.rlike(parse.INTEGER_TEXT), piece.try_cast("decimal(15,2)"))
    if kind == "cents":
        return parse.parse_cents(piece)
    if kind == "decimal":
        return parse.parse_double(piece)
    if kind == "date":
        return parse.parse_date(piece) if check_dates else piece
    return piece


def classify_lines(lines: DataFrame, layout: Layout, *, value_col: str = "value",
                   check_dates: bool = False, exact_width: bool = False,
                   strip_cr: bool = False) -> DataFrame:
    """All input columns plus the layout's typed fields and a ``reason`` column.

    ``exact_width`` requires ``layout.width`` pieces, or one more when the
    extra piece is empty (the trailing pipe); otherwise at least enough
    pieces for the kept positions are needed and extra pieces are ignored.
    With ``check_dates`` off, date fields pass through as unparsed text.

    The line is split once into a column, and the typed fields and the
    reason are computed from column references in separate projections, so
    each piece is parsed once per line rather than once per use.
    """
    text = F.col(value_col)
    if strip_cr:
        text = drop_trailing_cr(text)
    split = lines.select("*", F.split(text, r"\|", -1).alias("_pieces"))
    pieces = F.col("_pieces")
    typed = split.select(
        *lines.columns,
        *[_typed(F.get(pieces, f.position), f.kind, check_dates).alias(f.name)
          for f in layout.fields],
        F.size(pieces).alias("_n"),
        (F.get(pieces, layout.width) == "").alias("_last_empty"),
        F.col(value_col).isNull().alias("_no_line"))
    n = F.col("_n")
    if exact_width:
        width_ok = (n == layout.width) | ((n == layout.width + 1) & F.col("_last_empty"))
        width_reason = F.when(n < layout.width, F.lit("short")).otherwise(F.lit("long"))
    else:
        width_ok = n >= layout.min_pieces
        width_reason = F.lit("short")
    number_ok = F.lit(True)
    for f in layout.fields:
        if f.kind in NUMERIC_KINDS:
            number_ok = number_ok & F.col(f.name).isNotNull()
    date_ok = F.lit(True)
    if check_dates:
        for f in layout.fields:
            if f.kind == "date":
                date_ok = date_ok & F.col(f.name).isNotNull()
    reason = (F.when(F.col("_no_line") | ~width_ok, width_reason)
              .when(~number_ok, F.lit("number"))
              .when(~date_ok, F.lit("date")))
    return typed.select(*lines.columns, *[f.name for f in layout.fields],
                        reason.alias("reason"))


def _rows_where(classified: DataFrame, columns: list[str], valid: bool) -> DataFrame:
    """The rows whose ``reason`` is null (``valid``) or not, with ``columns``.

    The choice is made inside a generator rather than by a filter: a filter
    would be pushed below the projections and inline the parsing once per
    reference, while the generator evaluates each field once.
    """
    fields = list(dict.fromkeys([*columns, "reason"]))
    row = F.struct(*[F.col(c) for c in fields])
    keep = F.col("reason").isNull() if valid else F.col("reason").isNotNull()
    return classified.select(F.inline(F.when(keep, F.array(row)))).select(*columns)


def scan_lines(lines: DataFrame, layout: Layout, *, value_col: str = "value",
               check_dates: bool = False, exact_width: bool = False,
               strip_cr: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """The valid lines as typed rows with the layout's fields (plus ``keep`` columns)."""
    source = lines.select(*dict.fromkeys([*keep, value_col]))
    classified = classify_lines(source, layout, value_col=value_col,
                                check_dates=check_dates, exact_width=exact_width,
                                strip_cr=strip_cr)
    return _rows_where(classified, [*keep, *[f.name for f in layout.fields]], valid=True)


def invalid_lines(lines: DataFrame, layout: Layout, *, value_col: str = "value",
                  check_dates: bool = False, exact_width: bool = False,
                  strip_cr: bool = False) -> DataFrame:
    """The lines a scan would skip: the input columns plus ``reason``."""
    classified = classify_lines(lines, layout, value_col=value_col,
                                check_dates=check_dates, exact_width=exact_width,
                                strip_cr=strip_cr)
    bad = _rows_where(classified, [*lines.columns, "reason"], valid=False)
    return bad


def project_mask(lines: DataFrame, mask: str, *, value_col: str = "value",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Pieces marked ``1`` in ``mask`` as text columns ``f<i>``, without validation.

    A piece missing from a short line is null; every line gives a row.
    """
    pieces = F.split(F.col(value_col), r"\|", -1)
    kept = [F.get(pieces, i).alias(f"f{i}") for i, flag in enumerate(mask) if flag == "1"]
    return lines.select(*[F.col(k) for k in keep], *kept)


def count_kept_and_skipped(lines: DataFrame, layout: Layout, group_col: str,
                           **options) -> DataFrame:
    """Per value of ``group_col``: how many lines a scan keeps and skips."""
    classified = classify_lines(lines, layout, **options)
    valid = F.col("reason").isNull()
    return classified.groupBy(group_col).agg(
        F.count(F.when(valid, 1)).alias("kept"),
        F.count(F.when(~valid, 1)).alias("skipped"))


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files as ``value`` with the file they came from as ``src_file``.

    Lines end at LF only, so a carriage return inside a line does not split it.
    """
    if isinstance(paths, str):
        paths = [p for p in paths.split(",") if p]
    return (spark.read.option("lineSep", "\n").text(paths)
            .select("value", F.col("_metadata.file_path").alias("src_file")))
