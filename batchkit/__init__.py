"""batchkit: batch analytics jobs on Spark DataFrames.

The library covers four families of work:

* the shipping-priority revenue job (TPC-H Q3 shape) over typed tables or
  pipe-delimited ``.tbl`` extracts, with strict line validation;
* line and word counts for many text inputs at once;
* a part/part-supplier join with a bounded per-bucket preview;
* parallel generation of the eight TPC-H tables, and turning benchmark
  client logs into run tables.

Every operator is a function from DataFrames to DataFrames built from
built-in Spark expressions, so Catalyst plans, prunes and pushes down.
"""

__version__ = "0.1.0"
