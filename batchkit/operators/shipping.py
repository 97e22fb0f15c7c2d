"""Shipping-priority revenue: TPC-H Q3 with line items counted several times.

Inputs are three DataFrames with at least these columns:

* customers: ``c_custkey`` bigint, ``c_mktsegment`` string
* orders: ``o_orderkey``, ``o_custkey``, ``o_orderdate``, ``o_shippriority``
* line items: ``l_orderkey``, ``l_extendedprice``, ``l_discount``, ``l_shipdate``

Dates may be ``date``, ``timestamp``/``timestamp_ntz`` or ``yyyy-MM-dd`` text.
For typed columns the date tests compare the column itself with a literal, so
Parquet scans receive them as pushed filters; text is parsed strictly.

Revenue is summed exactly: each term ``extendedprice * (1 - discount)`` is
taken on the values as two-decimal numbers and summed as decimals, and each
group's sum is converted to double once, so results do not depend on the order
rows arrive in. An amount that can't be represented ends the job; only terms
with a null price or discount are left out.
Counting every line item ``copies`` times multiplies each exact sum by
``copies``; the copies are therefore never materialised before a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from batchkit.functions.parse import date_text, parse_date, parse_date_or_fail

DEFAULT_SEGMENT = "AUTOMOBILE"
DEFAULT_CUTOFF = "1995-03-12"
DEFAULT_COPIES = 3
RESULT_COLUMNS = ["l_orderkey", "revenue", "o_orderdate", "o_shippriority"]


def _calendar_test(df: DataFrame, col: str, op: str, cutoff: str,
                   fail_on_bad_date: bool = False) -> Column:
    """``calendar date of col <op> cutoff`` for op ``<`` or ``>``; null dates fail it."""
    day = dt.date.fromisoformat(cutoff)
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        type_name = "timestamp_ntz" if isinstance(dtype, TimestampNTZType) else "timestamp"
        if op == "<":
            bound = F.lit(f"{day.isoformat()} 00:00:00").cast(type_name)
            return c < bound
        bound = F.lit(f"{(day + dt.timedelta(days=1)).isoformat()} 00:00:00").cast(type_name)
        return c >= bound
    if isinstance(dtype, DateType):
        return c < F.lit(day) if op == "<" else c > F.lit(day)
    if isinstance(dtype, StringType):
        parsed = parse_date_or_fail(c) if fail_on_bad_date else parse_date(c)
        return parsed < F.lit(day) if op == "<" else parsed > F.lit(day)
    raise TypeError(f"column {col} has no calendar date: {dtype}")


def _as_date_text(df: DataFrame, col: str) -> Column:
    """``yyyy-MM-dd`` text of a date column; text columns are kept as they stand."""
    if isinstance(df.schema[col].dataType, StringType):
        return F.col(col)
    return date_text(F.col(col))


def filter_segment(customers: DataFrame, segment: str = DEFAULT_SEGMENT,
                   col: str = "c_mktsegment") -> DataFrame:
    """Customers whose segment equals ``segment`` exactly (case and spaces matter)."""
    return customers.where(F.col(col) == F.lit(segment))


def filter_date_before(orders: DataFrame, cutoff: str = DEFAULT_CUTOFF,
                       col: str = "o_orderdate", fail_on_bad_date: bool = False) -> DataFrame:
    """Rows whose calendar date in ``col`` is strictly before ``cutoff``."""
    return orders.where(_calendar_test(orders, col, "<", cutoff, fail_on_bad_date))


def filter_date_after(lineitems: DataFrame, cutoff: str = DEFAULT_CUTOFF,
                      col: str = "l_shipdate", fail_on_bad_date: bool = False) -> DataFrame:
    """Rows whose calendar date in ``col`` is strictly after ``cutoff``."""
    return lineitems.where(_calendar_test(lineitems, col, ">", cutoff, fail_on_bad_date))


def union_copies(df: DataFrame, copies: int = DEFAULT_COPIES,
                 copy_col: str = "copy_no") -> DataFrame:
    """Bag union of ``copies`` copies of ``df``, told apart by ``copy_col`` 1..copies.

    Built from one scan with a generator rather than ``copies`` scans and
    unions; zero or fewer copies give no rows.
    """
    if copies <= 0:
        return df.where(F.lit(False)).select(F.lit(0).alias(copy_col), "*")
    return df.select(F.explode(F.sequence(F.lit(1), F.lit(copies))).alias(copy_col), "*")


def discounted_price(price: Column, discount: Column) -> Column:
    """``price * (1 - discount)`` in double precision; null if either is null."""
    return price * (F.lit(1.0) - discount)


def money(value: Column) -> Column:
    """A number as an exact two-decimal amount, rounded half away from zero.

    Null stays null; a value that no such amount can hold (NaN, infinity or
    one of more than 20 digits before the point) ends the job.
    """
    failed = F.raise_error(F.concat(F.lit("not an amount of money: "), value.cast("string"))).cast("decimal(22,2)")
    return F.coalesce(value.try_cast("decimal(22,2)"), F.when(value.isNotNull(), failed))


def exact_discounted_price(price: Column, discount: Column) -> Column:
    """``price * (1 - discount)`` exactly, with four decimals; null if either is null."""
    return money(price) * (F.lit(1).cast("decimal(3,2)") - money(discount))


def amount_of_copies(amount: Column, copies: int = 1) -> Column:
    """An exact sum times ``copies``, as ``decimal(38,4)``."""
    return (amount * F.lit(copies)).cast("decimal(38,4)")


def _prepare(customers: DataFrame, orders: DataFrame, lineitems: DataFrame, *,
             filters: bool, segment: str, cutoff: str,
             fail_on_bad_date: bool) -> tuple[DataFrame, DataFrame, DataFrame]:
    c = customers.select("c_custkey", "c_mktsegment")
    o = orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_shippriority")
    li = lineitems.select("l_orderkey", "l_extendedprice", "l_discount", "l_shipdate")
    if filters:
        c = filter_segment(c, segment)
        o = filter_date_before(o, cutoff, fail_on_bad_date=fail_on_bad_date)
        li = filter_date_after(li, cutoff, fail_on_bad_date=fail_on_bad_date)
    return c, o, li


def customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join of customers and orders on customer key.

    Gives ``o_orderkey``, ``o_orderdate`` as text and ``o_shippriority``.
    """
    joined = customers.join(orders, customers["c_custkey"] == orders["o_custkey"], "inner")
    return joined.select("o_orderkey", _as_date_text(orders, "o_orderdate").alias("o_orderdate"),
                         F.col("o_shippriority").cast("bigint").alias("o_shippriority"))


def join_customer_orders(customers: DataFrame, orders: DataFrame, *, filters: bool = True,
                         segment: str = DEFAULT_SEGMENT,
                         cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """First join of the job: matching orders with a revenue placeholder of 0.0."""
    c = customers.select("c_custkey", "c_mktsegment")
    o = orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_shippriority")
    if filters:
        c = filter_segment(c, segment)
        o = filter_date_before(o, cutoff)
    co = customer_orders(c, o)
    return co.select("o_orderkey", F.lit(0.0).alias("revenue"), "o_orderdate", "o_shippriority")


def join_orders_lineitem(customers: DataFrame, orders: DataFrame, lineitems: DataFrame, *,
                         filters: bool = True, segment: str = DEFAULT_SEGMENT,
                         cutoff: str = DEFAULT_CUTOFF,
                         copies: int = DEFAULT_COPIES) -> DataFrame:
    """Second join: one row per matching line item and copy, revenue in double.

    The copies are made after the join, so the shuffle carries each line once.
    """
    c, o, li = _prepare(customers, orders, lineitems, filters=filters, segment=segment,
                        cutoff=cutoff, fail_on_bad_date=False)
    co = customer_orders(c, o)
    joined = co.join(li, co["o_orderkey"] == li["l_orderkey"], "inner")
    rows = joined.select(
        "l_orderkey",
        discounted_price(F.col("l_extendedprice"), F.col("l_discount")).alias("revenue"),
        "o_orderdate", "o_shippriority")
    return union_copies(rows, copies).drop("copy_no")


def revenue_by_order(customers: DataFrame, orders: DataFrame, lineitems: DataFrame, *,
                     filters: bool = True, segment: str = DEFAULT_SEGMENT,
                     cutoff: str = DEFAULT_CUTOFF, copies: int = DEFAULT_COPIES,
                     fail_on_bad_date: bool = False, keep_exact: bool = False) -> DataFrame:
    """Revenue per (l_orderkey, o_orderdate, o_shippriority); the job's result.

    Line items are first summed per order key (combined on the map side, so
    the shuffle carries one partial sum per key and task instead of every
    line). The per-order sums then join the customer-orders rows; the join's
    output is already partitioned by order key, so the final grouping needs
    no further exchange. With ``keep_exact`` the decimal sum is kept as
    ``revenue_exact`` for exact ordering.
    """
    c, o, li = _prepare(customers, orders, lineitems, filters=filters, segment=segment,
                        cutoff=cutoff, fail_on_bad_date=fail_on_bad_date)
    co = customer_orders(c, o)
    if copies <= 0:
        co = co.where(F.lit(False))
    per_order = li.groupBy("l_orderkey").agg(
        F.sum(exact_discounted_price(F.col("l_extendedprice"), F.col("l_discount")))
        .alias("order_revenue"))
    joined = co.join(per_order, co["o_orderkey"] == per_order["l_orderkey"], "inner")
    grouped = joined.groupBy("l_orderkey", "o_orderdate", "o_shippriority").agg(
        amount_of_copies(F.sum("order_revenue"), max(copies, 0)).alias("revenue_exact"))
    cols = [F.col("l_orderkey"), F.col("revenue_exact").cast("double").alias("revenue"),
            F.col("o_orderdate"), F.col("o_shippriority")]
    if keep_exact:
        cols.append(F.col("revenue_exact"))
    return grouped.select(*cols)


def top_revenue(result_with_exact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows of highest exact revenue, then earliest date, then lowest key.

    Planned as a per-partition top-n followed by one merge of at most
    ``n`` rows per partition; ``rank`` numbers the final rows 1..n.
    """
    order = [F.col("revenue_exact").desc_nulls_last(), F.col("o_orderdate").asc_nulls_last(),
             F.col("l_orderkey").asc_nulls_last()]
    top = result_with_exact.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *RESULT_COLUMNS)


def revenue_by_date(result_with_exact: DataFrame, copies: int = DEFAULT_COPIES) -> DataFrame:
    """Per order date: result orders, revenue with lines counted once, and ``copies`` times.

    ``result_with_exact`` is :func:`revenue_by_order` run with ``copies=1``
    and ``keep_exact``. Dates are few and the sums combine on the map side,
    so a date holding most orders still costs one partial row per task.
    """
    per_date = result_with_exact.groupBy("o_orderdate").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("revenue_exact").alias("single_exact"))
    if copies <= 0:
        # With no copies the job itself has no rows, so no date has orders.
        per_date = per_date.where(F.lit(False))
    return per_date.select(
        "o_orderdate", "orders",
        (F.col("single_exact") * F.lit(max(copies, 0))).cast("double").alias("revenue"),
        F.col("single_exact").cast("double").alias("single_count_revenue"))
