"""Checks and reports over orders, their line items and the customers and suppliers behind them.

Conditions on all rows of an order are written as aggregates that combine
before the shuffle. Tables are summed to the keys of a join before it, so a
customer or supplier on a large share of the rows costs one row for each task.

Amounts are exact decimals throughout. Typed columns hold them as
``decimal(15,2)``, or as doubles that :func:`~batchkit.operators.shipping.money`
converts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchkit.operators.shipping import exact_discounted_price, money


def _small(amount: str) -> Column:
    return F.lit(amount).cast("decimal(3,2)")


def order_problems(lineitems: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``(order_key, problem, order_rows, line_rows, difference)`` for each problem of an order.

    * ``no_order``: it has line items but no row of its own;
    * ``no_lines``: it has a row but no line items;
    * ``no_customer``: a row of it names a customer that isn't there;
    * ``repeated_order``: it has more than one row;
    * ``total``: its only row has a total that differs by more than 0.01 per
      line item from what these add up to; ``difference`` is that total less the sum.

    The three tables meet in one grouped pass over the order keys.
    """
    known = customers.select("c_custkey").distinct()
    no_number = F.lit(None).cast("decimal(15,2)")
    own = orders.join(known, orders["o_custkey"] == known["c_custkey"], "left").select(
        F.col("o_orderkey").alias("order_key"), F.lit(1).alias("order_row"), F.lit(0).alias("line_row"),
        F.col("c_custkey").isNull().alias("unknown"), F.col("o_totalprice").alias("total"), no_number.cast("decimal(38,6)").alias("amount"))
    amount = F.col("l_extendedprice") * (_small("1") + F.col("l_tax")) * (_small("1") - F.col("l_discount"))
    lines = lineitems.select(F.col("l_orderkey").alias("order_key"), F.lit(0).alias("order_row"), F.lit(1).alias("line_row"),
                             F.lit(False).alias("unknown"), no_number.alias("total"), amount.cast("decimal(38,6)").alias("amount"))
    found = own.unionByName(lines).groupBy("order_key").agg(
        F.sum("order_row").alias("order_rows"), F.sum("line_row").alias("line_rows"), F.max("unknown").alias("unknown"),
        (F.max("total") - F.sum("amount")).alias("difference"))
    rows, line_rows = F.col("order_rows"), F.col("line_rows")
    wrong_total = (rows == 1) & (line_rows > 0) & (F.abs("difference") > _small("0.01") * line_rows)

    def problem(name: str, applies: Column) -> Column:
        return F.when(applies, F.lit(name))

    problems = F.array(problem("no_order", rows == 0), problem("no_lines", line_rows == 0), problem("no_customer", F.col("unknown")),
                       problem("repeated_order", rows > 1), problem("total", wrong_total))
    listed = found.select("order_key", F.explode(F.array_compact(problems)).alias("problem"), "order_rows", "line_rows", "difference")
    return listed.withColumn("difference", F.when(F.col("problem") == "total", F.col("difference").cast("double")))


def waiting_orders(lineitems: DataFrame, orders: DataFrame, status: str = "F") -> DataFrame:
    """``(l_suppkey, waiting_orders)``: for how many orders a supplier alone was late.

    Counts orders of the given status with line items from several suppliers,
    of which exactly one received any after its commit date. That there is one
    is told from the smallest and largest late supplier key of the order, so
    rows combine before the shuffle and repeated ones change nothing.
    """
    supplier = F.col("l_suppkey")
    late = F.when(F.col("l_receiptdate") > F.col("l_commitdate"), supplier)
    lines = lineitems.select(F.col("l_orderkey").alias("order_key"), supplier.alias("supplier"), late.alias("late"), F.lit(False).alias("has_status"))
    nobody = F.lit(None).cast("long")
    own = orders.where(F.col("o_orderstatus") == status).select(
        F.col("o_orderkey").alias("order_key"), nobody.alias("supplier"), nobody.alias("late"), F.lit(True).alias("has_status"))
    per_order = own.unionByName(lines).groupBy("order_key").agg(
        F.max("has_status").alias("has_status"), F.min("supplier").alias("low"), F.max("supplier").alias("high"),
        F.min("late").alias("l_suppkey"), F.max("late").alias("last_late"))
    blamed = per_order.where("has_status and low < high and l_suppkey = last_late")
    return blamed.groupBy("l_suppkey").agg(F.count("*").alias("waiting_orders"))


def local_supplier_volume(regions: DataFrame, nations: DataFrame, suppliers: DataFrame, customers: DataFrame,
                          orders: DataFrame, lineitems: DataFrame) -> DataFrame:
    """``(region, nation, order_year, revenue)`` from line items whose customer and supplier share a nation.

    Line items are summed for each order and supplier, and joined orders for
    each supplier, customer nation and year, before the suppliers' nations are
    looked up. That is what a supplier with a large share of all line items
    comes down to, and no table is broadcast unless Spark finds it small.
    """
    sold = lineitems.groupBy("l_orderkey", "l_suppkey").agg(
        F.sum(exact_discounted_price(F.col("l_extendedprice"), F.col("l_discount"))).alias("revenue"))
    placed = orders.join(customers, orders["o_custkey"] == customers["c_custkey"]).select(
        "o_orderkey", "c_nationkey", F.year("o_orderdate").alias("order_year"))
    per_supplier = sold.join(placed, sold["l_orderkey"] == placed["o_orderkey"]).groupBy(
        "l_suppkey", "c_nationkey", "order_year").agg(F.sum("revenue").alias("revenue"))
    same = (F.col("l_suppkey") == F.col("s_suppkey")) & (F.col("c_nationkey") == F.col("s_nationkey"))
    per_nation = per_supplier.join(suppliers.select("s_suppkey", "s_nationkey"), same).groupBy("s_nationkey", "order_year").agg(
        F.sum("revenue").alias("revenue"))
    named = nations.join(regions, nations["n_regionkey"] == regions["r_regionkey"]).select(
        "n_nationkey", F.col("r_name").alias("region"), F.col("n_name").alias("nation"))
    return per_nation.join(named, per_nation["s_nationkey"] == named["n_nationkey"]).groupBy("region", "nation", "order_year").agg(
        F.sum("revenue").cast("double").alias("revenue"))


def brand_profit(lineitems: DataFrame, orders: DataFrame, parts: DataFrame, partsupp: DataFrame) -> DataFrame:
    """``(p_brand, order_year, profit)``: discounted sales less what the parts' suppliers charged.

    Sales and quantities are summed for each part, supplier and year, and
    charges for each part and supplier, before these two meet. Repeated keys
    multiply as in a plain join: with ``n`` charges ``c`` for a pair, its sales
    count ``n`` times and its quantity costs the sum of all ``c``.
    """
    sold = lineitems.groupBy("l_orderkey", "l_partkey", "l_suppkey").agg(
        F.sum(exact_discounted_price(F.col("l_extendedprice"), F.col("l_discount"))).alias("sales"), F.sum("l_quantity").alias("quantity"))
    dated = orders.select("o_orderkey", F.year("o_orderdate").alias("order_year"))
    per_pair = sold.join(dated, sold["l_orderkey"] == dated["o_orderkey"]).groupBy("l_partkey", "l_suppkey", "order_year").agg(
        F.sum("sales").cast("decimal(38,4)").alias("sales"), F.sum("quantity").cast("decimal(30,2)").alias("quantity"))
    charged = partsupp.groupBy("ps_partkey", "ps_suppkey").agg(
        F.count("*").alias("charges"), F.sum(money(F.col("ps_supplycost"))).cast("decimal(30,2)").alias("cost"))
    pair = (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey"))
    profit = F.col("sales") * F.col("charges") - F.col("quantity") * F.col("cost")
    per_part = per_pair.join(charged, pair).groupBy("l_partkey", "order_year").agg(F.sum(profit).alias("profit"))
    return per_part.join(parts.select("p_partkey", "p_brand"), F.col("l_partkey") == F.col("p_partkey")).groupBy(
        "p_brand", "order_year").agg(F.sum("profit").cast("double").alias("profit"))
