"""Shipping-priority jobs and their building blocks over a folder of tables.

Typed tables: ``customer``, ``orders``, ``lineitem``. The orders table has
no ship priority column, so its TPC-H value 0 is supplied.

Extracts as lines: ``lineitem_tbl``, ``orders_tbl``, ``customer_tbl``, each
with ``line_id``, ``src_file`` and ``value`` (one pipe-delimited line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchkit.functions.parse import date_text, parse_date
from batchkit.functions.render import pipe_line, tuple_text
from batchkit.operators import shipping as ops
from batchkit.session import scratch_dir
from batchkit.sinks import text as sinks
from batchkit.sources import delimited as tbl
from batchkit.tables import read_table

# Reference SQL (DuckDB) for the flagship result over the typed tables.
# Line items are counted three times; sums are exact on two-decimal values.
REVENUE_BY_ORDER_SQL = """
SELECT l_orderkey,
       CAST(SUM(CAST(l_extendedprice AS DECIMAL(15,2))
                * (1 - CAST(l_discount AS DECIMAL(15,2)))) AS DOUBLE) AS revenue,
       strftime(o_orderdate, '%Y-%m-%d') AS o_orderdate,
       CAST(0 AS BIGINT) AS o_shippriority
FROM customer
JOIN orders ON c_custkey = o_custkey
JOIN (SELECT * FROM lineitem UNION ALL SELECT * FROM lineitem
      UNION ALL SELECT * FROM lineitem) l ON l_orderkey = o_orderkey
WHERE c_mktsegment = 'AUTOMOBILE'
  AND CAST(o_orderdate AS DATE) < DATE '1995-03-12'
  AND CAST(l_shipdate AS DATE) > DATE '1995-03-12'
GROUP BY 1, 3, 4
"""

# Reference SQL (DuckDB): the same with the segment and date filters off.
REVENUE_BY_ORDER_UNFILTERED_SQL = """
SELECT l_orderkey,
       CAST(SUM(CAST(l_extendedprice AS DECIMAL(15,2))
                * (1 - CAST(l_discount AS DECIMAL(15,2)))) AS DOUBLE) AS revenue,
       strftime(o_orderdate, '%Y-%m-%d') AS o_orderdate,
       CAST(0 AS BIGINT) AS o_shippriority
FROM customer
JOIN orders ON c_custkey = o_custkey
JOIN (SELECT * FROM lineitem UNION ALL SELECT * FROM lineitem
      UNION ALL SELECT * FROM lineitem) l ON l_orderkey = o_orderkey
GROUP BY 1, 3, 4
"""

# Reference SQL (DuckDB): the flagship result summed per order date, beside
# the same sums with every line item counted once.
REVENUE_BY_ORDER_DATE_SQL = """
WITH per_order AS (
  SELECT l_orderkey, strftime(o_orderdate, '%Y-%m-%d') AS o_orderdate,
         SUM(CAST(l_extendedprice AS DECIMAL(15,2))
             * (1 - CAST(l_discount AS DECIMAL(15,2)))) AS single
  FROM customer
  JOIN orders ON c_custkey = o_custkey
  JOIN lineitem ON l_orderkey = o_orderkey
  WHERE c_mktsegment = 'AUTOMOBILE'
    AND CAST(o_orderdate AS DATE) < DATE '1995-03-12'
    AND CAST(l_shipdate AS DATE) > DATE '1995-03-12'
  GROUP BY 1, 2
)
SELECT o_orderdate, COUNT(*) AS orders, CAST(3 * SUM(single) AS DOUBLE) AS revenue,
       CAST(SUM(single) AS DOUBLE) AS single_count_revenue
FROM per_order GROUP BY o_orderdate
"""

# Reference SQL (DuckDB): AUTOMOBILE customers exactly.
SEGMENT_CUSTOMERS_SQL = """
SELECT c_custkey, c_mktsegment FROM customer WHERE c_mktsegment = 'AUTOMOBILE'
"""

# Reference SQL (DuckDB): orders placed strictly before the cutoff day.
ORDERS_BEFORE_SQL = """
SELECT o_orderkey, o_custkey, strftime(o_orderdate, '%Y-%m-%d') AS o_orderdate,
       CAST(0 AS BIGINT) AS o_shippriority
FROM orders WHERE CAST(o_orderdate AS DATE) < DATE '1995-03-12'
"""

# Reference SQL (DuckDB): line items shipped strictly after the cutoff day.
LINEITEMS_AFTER_SQL = """
SELECT l_orderkey, l_extendedprice, l_discount, strftime(l_shipdate, '%Y-%m-%d') AS l_shipdate
FROM lineitem WHERE CAST(l_shipdate AS DATE) > DATE '1995-03-12'
"""

# Reference SQL (DuckDB): three tagged copies of every line item.
LINEITEM_COPIES_SQL = """
SELECT c.copy_no, l.* FROM lineitem l, (SELECT CAST(range AS INTEGER) AS copy_no
                                        FROM range(1, 4)) c
"""

# Reference SQL (DuckDB): first join of the job.
CUSTOMER_ORDERS_SQL = """
SELECT o_orderkey, 0.0::DOUBLE AS revenue, strftime(o_orderdate, '%Y-%m-%d') AS o_orderdate,
       CAST(0 AS BIGINT) AS o_shippriority
FROM customer JOIN orders ON c_custkey = o_custkey
WHERE c_mktsegment = 'AUTOMOBILE' AND CAST(o_orderdate AS DATE) < DATE '1995-03-12'
"""

# Reference SQL (DuckDB): second join, one row per matching line item copy.
ORDER_LINE_REVENUE_SQL = """
SELECT l_orderkey, l_extendedprice * (1 - l_discount) AS revenue,
       strftime(o_orderdate, '%Y-%m-%d') AS o_orderdate, CAST(0 AS BIGINT) AS o_shippriority
FROM customer JOIN orders ON c_custkey = o_custkey
JOIN (SELECT * FROM lineitem UNION ALL SELECT * FROM lineitem
      UNION ALL SELECT * FROM lineitem) l ON l_orderkey = o_orderkey
WHERE c_mktsegment = 'AUTOMOBILE' AND CAST(o_orderdate AS DATE) < DATE '1995-03-12'
  AND CAST(l_shipdate AS DATE) > DATE '1995-03-12'
"""

# Reference SQL (DuckDB): discounted price of every line item in double precision.
DISCOUNTED_PRICE_SQL = """
SELECT l_orderkey, l_linenumber, l_extendedprice * (1 - l_discount) AS price FROM lineitem
"""


def shared_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Customers, orders (with ship priority 0) and line items from typed tables."""
    customers = read_table(spark, tables_dir, "customer")
    orders = read_table(spark, tables_dir, "orders").withColumn(
        "o_shippriority", F.lit(0).cast("bigint"))
    lineitems = read_table(spark, tables_dir, "lineitem")
    return customers, orders, lineitems


def extract_lines(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The lines of one extract table (``<table>_tbl``)."""
    return read_table(spark, tables_dir, f"{table}_tbl")


def agg_revenue(spark: SparkSession, tables_dir: str, copies: int = ops.DEFAULT_COPIES) -> DataFrame:
    """Flagship result over the typed tables: revenue per order, line items tripled."""
    c, o, li = shared_tables(spark, tables_dir)
    return ops.revenue_by_order(c, o, li, copies=copies)


def agg_revenue_unfiltered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship revenue with the segment and date filters switched off."""
    c, o, li = shared_tables(spark, tables_dir)
    return ops.revenue_by_order(c, o, li, filters=False)


def revenue_by_order_date(spark: SparkSession, tables_dir: str,
                          copies: int = ops.DEFAULT_COPIES) -> DataFrame:
    """Flagship revenue per order date, beside the same sum with each line counted once."""
    c, o, li = shared_tables(spark, tables_dir)
    return ops.revenue_by_date(ops.revenue_by_order(c, o, li, copies=1, keep_exact=True), copies)


def filter_segment(spark: SparkSession, tables_dir: str,
                   segment: str = ops.DEFAULT_SEGMENT) -> DataFrame:
    """Customers of one market segment, compared exactly."""
    customers = read_table(spark, tables_dir, "customer")
    return ops.filter_segment(customers, segment).select("c_custkey", "c_mktsegment")


def filter_date_before(spark: SparkSession, tables_dir: str,
                       cutoff: str = ops.DEFAULT_CUTOFF) -> DataFrame:
    """Orders placed strictly before ``cutoff``."""
    _, orders, _ = shared_tables(spark, tables_dir)
    kept = ops.filter_date_before(orders, cutoff)
    return kept.select("o_orderkey", "o_custkey", date_text(F.col("o_orderdate")).alias("o_orderdate"),
                       "o_shippriority")


def filter_date_after(spark: SparkSession, tables_dir: str,
                      cutoff: str = ops.DEFAULT_CUTOFF) -> DataFrame:
    """Line items shipped strictly after ``cutoff``."""
    lineitems = read_table(spark, tables_dir, "lineitem")
    kept = ops.filter_date_after(lineitems, cutoff)
    return kept.select("l_orderkey", "l_extendedprice", "l_discount",
                       date_text(F.col("l_shipdate")).alias("l_shipdate"))


def union_all(spark: SparkSession, tables_dir: str, copies: int = ops.DEFAULT_COPIES) -> DataFrame:
    """Every line item ``copies`` times, with ``copy_no`` telling the copies apart."""
    return ops.union_copies(read_table(spark, tables_dir, "lineitem"), copies)


def join_customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of AUTOMOBILE customers placed before the cutoff, revenue placeholder 0.0."""
    c, o, _ = shared_tables(spark, tables_dir)
    return ops.join_customer_orders(c, o)


def join_orders_lineitem(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line item revenue rows for those orders, each line counted three times."""
    c, o, li = shared_tables(spark, tables_dir)
    return ops.join_orders_lineitem(c, o, li)


def fn_discounted_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``extendedprice * (1 - discount)`` for every line item row."""
    li = read_table(spark, tables_dir, "lineitem")
    return li.select("l_orderkey", "l_linenumber",
                     ops.discounted_price(F.col("l_extendedprice"), F.col("l_discount")).alias("price"))


def fn_parse_date(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Order date text (piece 4) of every order line with its strict parse.

    With ``strict`` the first unparseable date fails the job instead.
    """
    from batchkit.functions.parse import parse_date_or_fail
    lines = extract_lines(spark, tables_dir, "orders")
    pieces = F.split(F.col("value"), r"\|", -1)
    with_raw = lines.where(F.size(pieces) >= 5).select("line_id", F.get(pieces, 4).alias("raw"))
    parser = parse_date_or_fail if strict else parse_date
    return with_raw.select("line_id", "raw", parser(F.col("raw")).alias("parsed"))


def fn_tuple_to_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders rendered as ``(key,totalprice,priority)`` text."""
    orders = read_table(spark, tables_dir, "orders")
    return orders.select("o_orderkey", tuple_text(
        [F.col("o_orderkey"), F.col("o_totalprice"), F.col("o_orderpriority")]).alias("text"))


def render_result_tuples(result: DataFrame) -> DataFrame:
    """Result rows as ``(a,b,c,d)`` lines, the way the job prints them."""
    return result.select(tuple_text([F.col(c) for c in ops.RESULT_COLUMNS]).alias("line"))


def sink_console(spark: SparkSession, tables_dir: str, echo: bool = True) -> DataFrame:
    """The flagship result as printed lines; also prints them when ``echo``."""
    lines = render_result_tuples(agg_revenue(spark, tables_dir))
    if echo:
        sinks.print_lines(lines, "line")
    return lines


CUSTOMER_LINE_COLUMNS = ["c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment"]


def sink_pipe_delimited(spark: SparkSession, tables_dir: str,
                        target: str | None = None) -> DataFrame:
    """Customer rows written as pipe-separated lines, then read back.

    One task per input split writes its own file, replacing whatever the
    target held; null is an empty field and doubles take their shortest
    round-trip text. The default target is a new folder in shared scratch.
    """
    target = target or scratch_dir(spark, "customer-lines")
    customers = read_table(spark, tables_dir, "customer").select(*CUSTOMER_LINE_COLUMNS)
    sinks.write_delimited(customers, CUSTOMER_LINE_COLUMNS, target, sep="|")
    return sinks.read_lines_back(spark, target)


# --- readers of the extracts -------------------------------------------------

def scan_lineitem_tbl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line item lines keeping order key, price, discount and ship date text by position."""
    return tbl.scan_lines(extract_lines(spark, tables_dir, "lineitem"), tbl.LINEITEM_REVENUE)


def scan_customer_tbl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer lines keeping customer key and segment by position."""
    return tbl.scan_lines(extract_lines(spark, tables_dir, "customer"), tbl.CUSTOMER_SEGMENT)


def scan_orders_tbl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines keeping order key, customer key, date text and ship priority."""
    return tbl.scan_lines(extract_lines(spark, tables_dir, "orders"), tbl.ORDERS_DATE)


def scan_skip_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file, how many line item lines the masked read keeps and skips."""
    return tbl.count_kept_and_skipped(extract_lines(spark, tables_dir, "lineitem"),
                                      tbl.LINEITEM_REVENUE, "src_file")


def project_field_mask(spark: SparkSession, tables_dir: str, mask: str = "11010000") -> DataFrame:
    """Customer lines with the pieces marked in ``mask`` kept as text."""
    return tbl.project_mask(extract_lines(spark, tables_dir, "customer"), mask, keep=("line_id",))


# --- the job ---------------------------------------------------------------------

def shipping_priority_from_lines(lineitem_lines: DataFrame, customer_lines: DataFrame,
                                 orders_lines: DataFrame, *, filters: bool = True,
                                 copies: int = ops.DEFAULT_COPIES,
                                 segment: str = ops.DEFAULT_SEGMENT,
                                 cutoff: str = ops.DEFAULT_CUTOFF,
                                 fail_on_bad_date: bool = False,
                                 keep_exact: bool = False) -> DataFrame:
    """The whole job over three DataFrames of pipe-delimited lines (column ``value``).

    Lines with too few pieces or unparseable kept numbers are skipped. With
    the filters on, a kept date that is not a strict calendar date drops the
    line too, or fails the job when ``fail_on_bad_date`` is set.
    """
    li = tbl.scan_lines(lineitem_lines, tbl.LINEITEM_REVENUE)
    c = tbl.scan_lines(customer_lines, tbl.CUSTOMER_SEGMENT)
    o = tbl.scan_lines(orders_lines, tbl.ORDERS_DATE)
    return ops.revenue_by_order(c, o, li, filters=filters, copies=copies, segment=segment,
                                cutoff=cutoff, fail_on_bad_date=fail_on_bad_date,
                                keep_exact=keep_exact)


def write_result(result: DataFrame, output: str | None) -> None:
    """Write pipe-delimited result lines (overwriting), or print tuples without a path."""
    if output:
        sinks.write_delimited(result, ops.RESULT_COLUMNS, output, sep="|")
    else:
        sinks.print_lines(render_result_tuples(result), "line")


def read_result(spark: SparkSession, output: str) -> DataFrame:
    """The result lines under ``output`` as typed rows, without running the job again."""
    pieces = F.split("line", r"\|", -1)
    types = ["long", "double", "string", "long"]
    return sinks.read_lines_back(spark, output).select(
        *[F.get(pieces, i).try_cast(kind).alias(name) for i, (name, kind) in enumerate(zip(ops.RESULT_COLUMNS, types))])


def run_shipping_priority(spark: SparkSession, lineitem: str, customer: str, orders: str,
                          output: str | None = None, **options) -> DataFrame:
    """Command-line form of the job: three ``.tbl`` paths (comma-separated lists allowed)."""
    result = shipping_priority_from_lines(tbl.read_lines(spark, lineitem),
                                          tbl.read_lines(spark, customer),
                                          tbl.read_lines(spark, orders), **options)
    write_result(result, output)
    return result


def job_shipping_priority(spark: SparkSession, tables_dir: str, output: str | None = None, **options) -> DataFrame:
    """The whole job over the three extract tables.

    Writes pipe-delimited result lines to ``output``, by default a new folder in
    shared scratch, and returns the rows written there. ``options`` are those of
    :func:`shipping_priority_from_lines`.
    """
    output = output or scratch_dir(spark, "shipping-priority")
    write_result(shipping_priority_from_lines(
        extract_lines(spark, tables_dir, "lineitem"), extract_lines(spark, tables_dir, "customer"),
        extract_lines(spark, tables_dir, "orders"), **options), output)
    return read_result(spark, output)


def job_shipping_priority_unfiltered(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The job with the segment and date filters off; dates are never parsed."""
    return job_shipping_priority(spark, tables_dir, output, filters=False)


def job_shipping_priority_top10(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten orders of highest exact revenue from the job, ranked."""
    result = shipping_priority_from_lines(
        extract_lines(spark, tables_dir, "lineitem"), extract_lines(spark, tables_dir, "customer"),
        extract_lines(spark, tables_dir, "orders"), keep_exact=True)
    return ops.top_revenue(result, n)


def invalid_line_report(lineitem_lines: DataFrame, customer_lines: DataFrame,
                        orders_lines: DataFrame) -> DataFrame:
    """Every line the filtered job would skip, with its table name and reason."""
    parts = []
    for name, lines, layout in (("lineitem", lineitem_lines, tbl.LINEITEM_REVENUE),
                                ("customer", customer_lines, tbl.CUSTOMER_SEGMENT),
                                ("orders", orders_lines, tbl.ORDERS_DATE)):
        bad = tbl.invalid_lines(lines, layout, check_dates=True)
        parts.append(bad.select(F.lit(name).alias("table_name"), "line_id", "src_file",
                                "value", "reason"))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def job_invalid_line_report(spark: SparkSession, tables_dir: str,
                            quarantine: str | None = None) -> DataFrame:
    """Quarantine the invalid lines of the three extracts.

    The lines are written as Parquet under ``quarantine`` (a new folder under
    the checkpoint folder by default) and the written table is returned.
    """
    report = invalid_line_report(extract_lines(spark, tables_dir, "lineitem"),
                                 extract_lines(spark, tables_dir, "customer"),
                                 extract_lines(spark, tables_dir, "orders"))
    target = quarantine or scratch_dir(spark, "invalid-lines")
    report.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# --- typed loads -------------------------------------------------------------------

#: A line is held to its whole layout in a typed load: exact width, numbers, money and dates.
STRICT = dict(check_dates=True, exact_width=True, strip_cr=True)


def extract_rows(spark: SparkSession, tables_dir: str, layout: tbl.Layout, keep: tuple[str, ...] = ()) -> DataFrame:
    """The valid lines of an extract as typed rows, without storing them."""
    return tbl.scan_lines(extract_lines(spark, tables_dir, layout.table), layout, keep=keep, **STRICT)


def load_table(lines: DataFrame, layout: tbl.Layout, output: str) -> DataFrame:
    """Load extract lines into a typed table under ``output``, and quarantine the malformed ones there.

    One trailing CR is dropped; a line needs exactly the layout's pieces (or
    one more, empty, from a trailing pipe), integer keys, money with at most
    two decimals and strict dates. Every line is parsed once, in one job that
    replaces both outputs: rows go to ``output/outcome=loaded``, and rejected
    lines with their reason to ``output/outcome=rejected``, with ``line_id``
    and ``src_file`` where the input has them. Returns the loaded rows.
    """
    origin = [c for c in ("line_id", "src_file", "value") if c in lines.columns]
    rejected = F.col("reason").isNotNull()
    parsed = tbl.classify_lines(lines.select(*origin), layout, **STRICT)
    parsed.select(*[f.name for f in layout.fields], *[F.when(rejected, F.col(c)).alias(c) for c in origin], "reason",
                  F.when(rejected, "rejected").otherwise("loaded").alias("outcome")
                  ).write.mode("overwrite").partitionBy("outcome").parquet(output)
    schema = parsed.select(*[f.name for f in layout.fields]).schema.add("outcome", "string")
    return lines.sparkSession.read.schema(schema).parquet(output).where("outcome = 'loaded'").drop("outcome")


def rejected_lines(spark: SparkSession, output: str) -> DataFrame:
    """The lines that :func:`load_table` put into quarantine under ``output``, with their reason."""
    schema = "line_id long, src_file string, value string, reason string, outcome string"
    return spark.read.schema(schema).parquet(output).where("outcome = 'rejected'").drop("outcome")


def _load_extract(spark: SparkSession, tables_dir: str, layout: tbl.Layout, output: str | None) -> DataFrame:
    return load_table(extract_lines(spark, tables_dir, layout.table), layout, output or scratch_dir(spark, f"{layout.table}-load"))


def load_lineitem_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Line item extract lines loaded into a typed table of all sixteen columns."""
    return _load_extract(spark, tables_dir, tbl.LINEITEM_ALL, output)


def load_orders_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Order extract lines loaded into a typed table of all nine columns."""
    return _load_extract(spark, tables_dir, tbl.ORDERS_ALL, output)


def load_customer_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Customer extract lines loaded into a typed table of all eight columns."""
    return _load_extract(spark, tables_dir, tbl.CUSTOMER_ALL, output)


_INT = "regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL"
_DEC = "regexp_full_match({x}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')"
_DAY = ("regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        "AND TRY_CAST({x} AS DATE) IS NOT NULL")


def _reason_sql(table: str, name: str, min_pieces: int, numbers: list[tuple[str, int]],
                dates: list[int]) -> str:
    num = " AND ".join((_INT if kind == "int" else _DEC).format(x=f"coalesce(p[{i + 1}], '')")
                       for kind, i in numbers)
    day = " AND ".join(_DAY.format(x=f"coalesce(p[{i + 1}], '')") for i in dates) or "TRUE"
    return f"""
SELECT '{name}' AS table_name, line_id, src_file, value,
       CASE WHEN len(p) < {min_pieces} THEN 'short' WHEN NOT ({num}) THEN 'number'
            WHEN NOT ({day}) THEN 'date' END AS reason
FROM (SELECT line_id, src_file, value, string_split(value, '|') AS p FROM {table})"""


# Reference SQL (DuckDB): every extract line the filtered job skips, with its reason.
INVALID_LINES_SQL = "SELECT * FROM (" + " UNION ALL ".join([
    _reason_sql("lineitem_tbl", "lineitem", 11, [("int", 0), ("dec", 5), ("dec", 6)], [10]),
    _reason_sql("customer_tbl", "customer", 7, [("int", 0)], []),
    _reason_sql("orders_tbl", "orders", 8, [("int", 0), ("int", 1), ("int", 7)], [4]),
]) + ") WHERE reason IS NOT NULL"

# Reference SQL (DuckDB): skipped extract lines per table, file and reason.
INVALID_LINES_BY_FILE_SQL = f"""
SELECT table_name, src_file, reason, COUNT(*) AS lines
FROM ({INVALID_LINES_SQL}) GROUP BY table_name, src_file, reason
"""


def invalid_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each extract file the filtered job skips, by reason.

    A quick view of which extract files are damaged and how; it aggregates
    the invalid-line report per (table, file, reason).
    """
    report = invalid_line_report(extract_lines(spark, tables_dir, "lineitem"),
                                 extract_lines(spark, tables_dir, "customer"),
                                 extract_lines(spark, tables_dir, "orders"))
    return report.groupBy("table_name", "src_file", "reason").agg(
        F.count(F.lit(1)).alias("lines"))
