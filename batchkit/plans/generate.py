"""TPC-H generation jobs.

The scale of a generated table can be given directly, or taken from an
existing table so that a regenerated stand-in matches its size: the
scale is the table's row count over its TPC-H base count.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from batchkit.session import scratch_dir
from batchkit.sinks import text as sinks
from batchkit.sources import tpch_gen as gen
from batchkit.tables import table_rows

#: Generated orders (each with its line items) that one task makes.
ORDERS_PER_SLICE = 500_000

# Base rows per unit of scale of each table a scale can be read from.
_SCALE_BASE = gen.BASE_ROWS | {"partsupp_rows": 800_000, "lineitem": 6_000_000}


def scale_of(spark: SparkSession, tables_dir: str, table: str) -> Fraction:
    """Scale factor implied by a table's row count, exactly."""
    return Fraction(table_rows(spark, tables_dir, table), _SCALE_BASE[table])


def slices_for(scale: float | Fraction) -> int:
    """How many tasks generate a table at this scale: eight, or more as the data grows."""
    return max(8, -(-gen.rows_at_scale("orders", scale) // ORDERS_PER_SLICE))


def gen_region(spark: SparkSession, tables_dir: str, slices: int | None = None) -> DataFrame:
    """The five regions, once each at any scale and slice count."""
    scale = scale_of(spark, tables_dir, "orders")
    return gen.generate(spark, "region", scale, slices or slices_for(scale))


def gen_nation(spark: SparkSession, tables_dir: str, slices: int | None = None) -> DataFrame:
    """The 25 nations, once each at any scale."""
    scale = scale_of(spark, tables_dir, "orders")
    return gen.generate(spark, "nation", scale, slices or slices_for(scale))


def gen_supplier(spark: SparkSession, tables_dir: str, slices: int | None = None) -> DataFrame:
    """Suppliers at the scale of the ``supplier`` table."""
    scale = scale_of(spark, tables_dir, "supplier")
    return gen.supplier(spark, scale, slices or slices_for(scale))


def gen_customer(spark: SparkSession, tables_dir: str, slices: int | None = None) -> DataFrame:
    """Customers at the scale of the ``customer`` table."""
    scale = scale_of(spark, tables_dir, "customer")
    return gen.customer(spark, scale, slices or slices_for(scale))


def gen_part(spark: SparkSession, tables_dir: str, slices: int | None = None) -> DataFrame:
    """Parts at the scale of the ``part`` table."""
    scale = scale_of(spark, tables_dir, "part")
    return gen.part(spark, scale, slices or slices_for(scale))


def gen_partsupp(spark: SparkSession, tables_dir: str, slices: int | None = None) -> DataFrame:
    """Part-supplier rows at the scale of the ``partsupp_rows`` table."""
    scale = scale_of(spark, tables_dir, "partsupp_rows")
    return gen.partsupp(spark, scale, slices or slices_for(scale))


def gen_orders(spark: SparkSession, tables_dir: str, slices: int | None = None) -> DataFrame:
    """Orders at the scale of the ``orders`` table."""
    scale = scale_of(spark, tables_dir, "orders")
    return gen.orders(spark, scale, slices or slices_for(scale))


def gen_lineitem(spark: SparkSession, tables_dir: str, slices: int | None = None) -> DataFrame:
    """Line items of the orders generated at the scale of the ``orders`` table."""
    scale = scale_of(spark, tables_dir, "orders")
    return gen.lineitem(spark, scale, slices or slices_for(scale))


def gen_partitioned(spark: SparkSession, tables_dir: str, slices: int = 4,
                    parallelism: int = 8) -> DataFrame:
    """Line items in ``slices`` tagged slices at the scale of the ``lineitem`` table."""
    return gen.generate_partitioned(spark, "lineitem", scale_of(spark, tables_dir, "lineitem"),
                                    slices, parallelism)


def gen_comment_text(spark: SparkSession, tables_dir: str,
                     slices: int | None = None) -> DataFrame:
    """The free-text comments of generated parts, customers, orders and line items."""
    scale = scale_of(spark, tables_dir, "orders")
    slices = slices or slices_for(scale)
    parts = gen.part(spark, scale, slices).select(
        F.lit("part").alias("table_name"), F.col("p_partkey").cast("string").alias("row_key"),
        F.col("p_comment").alias("comment"))
    customers = gen.customer(spark, scale, slices).select(
        F.lit("customer").alias("table_name"), F.col("c_custkey").cast("string").alias("row_key"),
        F.col("c_comment").alias("comment"))
    orders = gen.orders(spark, scale, slices).select(
        F.lit("orders").alias("table_name"), F.col("o_orderkey").cast("string").alias("row_key"),
        F.col("o_comment").alias("comment"))
    lines = gen.lineitem(spark, scale, slices).select(
        F.lit("lineitem").alias("table_name"),
        F.concat_ws("|", F.col("l_orderkey"), F.col("l_linenumber")).alias("row_key"),
        F.col("l_comment").alias("comment"))
    return parts.unionByName(customers).unionByName(orders).unionByName(lines)


# Columns held as doubles that extracts carry as whole numbers (``17``, not ``17.0``).
WHOLE_NUMBER_COLUMNS = {"l_quantity"}


def run_generate_tpch(spark: SparkSession, scale: float, slices: int, output: str,
                      seed: int = gen.DEFAULT_SEED) -> DataFrame:
    """Generate the eight tables and write each as ``.tbl`` lines under ``output/<table>``.

    Lines are headerless, pipe-separated, with a trailing pipe. Returns the
    row count of each table, observed while it was written.
    """
    gen.check_parameters(scale, slices)
    counts = []
    for name in gen.TABLE_ORDER:
        df = gen.generate(spark, name, scale, slices, seed)
        columns = [F.col(c).cast("bigint") if c in WHOLE_NUMBER_COLUMNS else F.col(c)
                   for c in df.columns]
        written = Observation()
        sinks.write_delimited(df.observe(written, F.count(F.lit(1)).alias("rows")), columns, f"{output}/{name}", sep="|", trailing=True)
        counts.append((name, written.get["rows"]))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def job_generate_tpch(spark: SparkSession, tables_dir: str, output: str | None = None, slices: int | None = None,
                      scale: float | None = None, seed: int = gen.DEFAULT_SEED) -> DataFrame:
    """All eight tables written as ``.tbl`` files, by default at the scale of the ``orders`` table."""
    size = scale_of(spark, tables_dir, "orders") if scale is None else scale
    return run_generate_tpch(spark, size, slices or slices_for(size), output or scratch_dir(spark, "tpch"), seed)
