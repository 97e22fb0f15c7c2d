"""Order checks and reports over a folder of tables, with reference SQL for each.

The extract-based ones read ``lineitem_tbl``, ``orders_tbl`` and ``customer_tbl``
as the typed loads do: invalid lines don't count, repeated ones do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchkit.operators import order_checks as oc
from batchkit.plans.shipping import extract_rows
from batchkit.sources import delimited as tbl
from batchkit.tables import read_table

_WHOLE = "regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS {type}) IS NOT NULL"
_VALID = {
    "long": (_WHOLE, "BIGINT"), "int": (_WHOLE, "INTEGER"), "whole_cents": (_WHOLE, "DECIMAL(15,2)"),
    "cents": ("regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]{{0,2}})?|\\.[0-9]{{1,2}})') AND TRY_CAST({x} AS {type}) IS NOT NULL",
              "DECIMAL(15,2)"),
    "date": ("regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({x} AS {type}) IS NOT NULL", "DATE"),
    "text": ("TRUE", "VARCHAR")}


def typed_rows_sql(layout: tbl.Layout) -> str:
    """DuckDB SQL for the valid lines of an extract as typed rows, with ``line_id`` and ``src_file``."""
    fields = [(f"p[{f.position + 1}]", f.name, *_VALID[f.kind]) for f in layout.fields]
    columns = ", ".join(f"TRY_CAST({x} AS {kind}) AS {name}" for x, name, _, kind in fields)
    valid = " AND ".join(f"({test.format(x=x, type=kind)})" for x, _, test, kind in fields)
    width = layout.width
    return f"""
SELECT line_id, src_file, {columns}
FROM (SELECT line_id, src_file, string_split(regexp_replace(value, '\\r$', ''), '|') AS p FROM {layout.table}_tbl)
WHERE (len(p) = {width} OR (len(p) = {width + 1} AND p[{width + 1}] = '')) AND {valid}"""


_LOADED_SQL = f"""lineitem_rows AS ({typed_rows_sql(tbl.LINEITEM_ALL)}),
orders_rows AS ({typed_rows_sql(tbl.ORDERS_ALL)}),
customer_rows AS ({typed_rows_sql(tbl.CUSTOMER_ALL)})"""

# Reference SQL (DuckDB): every problem of every order key.
ORDER_PROBLEMS_SQL = f"""
WITH {_LOADED_SQL},
own AS (SELECT o_orderkey AS order_key, COUNT(*) AS order_rows, max(o_totalprice) AS total,
               bool_or(o_custkey NOT IN (SELECT c_custkey FROM customer_rows)) AS unknown
        FROM orders_rows GROUP BY 1),
lines AS (SELECT l_orderkey AS order_key, COUNT(*) AS line_rows,
                 SUM(CAST(l_extendedprice * (1 + l_tax) * (1 - l_discount) AS DECIMAL(38,6))) AS amount
          FROM lineitem_rows GROUP BY 1),
keys AS (SELECT order_key, coalesce(order_rows, 0) AS order_rows, coalesce(line_rows, 0) AS line_rows, unknown, total - amount AS difference
         FROM own FULL JOIN lines USING (order_key)),
problems AS (
  SELECT *, 'no_order' AS problem FROM keys WHERE order_rows = 0
  UNION ALL SELECT *, 'no_lines' FROM keys WHERE line_rows = 0
  UNION ALL SELECT *, 'no_customer' FROM keys WHERE unknown
  UNION ALL SELECT *, 'repeated_order' FROM keys WHERE order_rows > 1
  UNION ALL SELECT *, 'total' FROM keys WHERE order_rows = 1 AND line_rows > 0 AND abs(difference) > 0.01 * line_rows)
SELECT order_key, problem, order_rows, line_rows, CASE WHEN problem = 'total' THEN CAST(difference AS DOUBLE) END AS difference
FROM problems
"""

# Reference SQL (DuckDB): orders that one supplier alone kept waiting.
WAITING_ORDERS_SQL = f"""
WITH {_LOADED_SQL},
late AS (SELECT DISTINCT l_orderkey, l_suppkey FROM lineitem_rows WHERE l_receiptdate > l_commitdate)
SELECT l_suppkey, COUNT(*) AS waiting_orders
FROM late a
WHERE l_orderkey IN (SELECT o_orderkey FROM orders_rows WHERE o_orderstatus = 'F')
  AND EXISTS (SELECT 1 FROM lineitem_rows l WHERE l.l_orderkey = a.l_orderkey AND l.l_suppkey <> a.l_suppkey)
  AND NOT EXISTS (SELECT 1 FROM late b WHERE b.l_orderkey = a.l_orderkey AND b.l_suppkey <> a.l_suppkey)
GROUP BY l_suppkey
"""

# Reference SQL (DuckDB): yearly revenue per nation between its own customers and suppliers.
LOCAL_SUPPLIER_VOLUME_SQL = """
SELECT r_name AS region, n_name AS nation, CAST(year(o_orderdate) AS INTEGER) AS order_year,
       CAST(SUM(CAST(l_extendedprice AS DECIMAL(15,2)) * (1 - CAST(l_discount AS DECIMAL(15,2)))) AS DOUBLE) AS revenue
FROM customer JOIN orders ON c_custkey = o_custkey JOIN lineitem ON l_orderkey = o_orderkey
JOIN supplier ON l_suppkey = s_suppkey AND c_nationkey = s_nationkey
JOIN nation ON s_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
GROUP BY 1, 2, 3
"""

# Reference SQL (DuckDB): yearly profit per part brand, every match counted.
BRAND_PROFIT_SQL = f"""
WITH {_LOADED_SQL}
SELECT p_brand, CAST(year(o_orderdate) AS INTEGER) AS order_year,
       CAST(SUM(CAST(l_extendedprice * (1 - l_discount) - CAST(ps_supplycost AS DECIMAL(15,2)) * l_quantity AS DECIMAL(38,4))) AS DOUBLE)
         AS profit
FROM lineitem_rows JOIN orders_rows ON l_orderkey = o_orderkey JOIN part_rows ON l_partkey = p_partkey
JOIN partsupp_rows ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey
GROUP BY 1, 2
"""


def job_reconcile_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order whose rows are missing, incomplete, repeated or at odds in the three extracts."""
    return oc.order_problems(extract_rows(spark, tables_dir, tbl.LINEITEM_ALL), extract_rows(spark, tables_dir, tbl.ORDERS_ALL),
                             extract_rows(spark, tables_dir, tbl.CUSTOMER_ALL))


def job_waiting_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers who alone kept finished orders waiting, with the number of such orders."""
    return oc.waiting_orders(extract_rows(spark, tables_dir, tbl.LINEITEM_ALL), extract_rows(spark, tables_dir, tbl.ORDERS_ALL))


def job_local_supplier_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly revenue per nation from line items sold by its suppliers to its customers."""
    names = ["region", "nation", "supplier", "customer", "orders", "lineitem"]
    return oc.local_supplier_volume(*(read_table(spark, tables_dir, name) for name in names))


def job_brand_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly profit per part brand, from the extracts and both part tables."""
    return oc.brand_profit(extract_rows(spark, tables_dir, tbl.LINEITEM_ALL), extract_rows(spark, tables_dir, tbl.ORDERS_ALL),
                           read_table(spark, tables_dir, "part_rows"), read_table(spark, tables_dir, "partsupp_rows"))
