"""Hot keys: one key holding a third or more of the rows gives exact results
and is combined or spread before it reaches a single task."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from batchkit.operators import preview as pv
from batchkit.operators import shipping as ops


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_order_revenue_is_exact_and_combined_before_the_shuffle(spark):
    customers = spark.createDataFrame([(1, "AUTOMOBILE"), (2, "AUTOMOBILE"), (3, "BUILDING")],
                                      "c_custkey long, c_mktsegment string")
    day = dt.date(1995, 1, 1)
    orders = spark.createDataFrame([(k, 1 + k % 3, day, 0) for k in range(1, 61)],
                                   "o_orderkey long, o_custkey long, o_orderdate date, "
                                   "o_shippriority long")
    ship = dt.date(1995, 6, 1)
    # Order 7 holds half of all line items.
    rows = [(7, 10.01 + i, 0.05, ship) for i in range(300)]
    rows += [(1 + i % 60, 3.5, 0.1, ship) for i in range(300)]
    lineitems = spark.createDataFrame(rows, "l_orderkey long, l_extendedprice double, "
                                            "l_discount double, l_shipdate date").repartition(6)
    result = ops.revenue_by_order(customers, orders, lineitems)
    want = Counter()
    for key, price, disc, _ in rows:
        if 1 + key % 3 in (1, 2):
            want[key] += 3 * round(price * 100) * (100 - round(disc * 100))
    got = {r.l_orderkey: r.revenue for r in result.collect()}
    assert got == {k: v / 10000 for k, v in want.items()}
    assert "partial_sum" in _plan(result)


def test_hot_bucket_with_repeated_text_is_numbered_across_partitions(spark):
    # Bucket 0 holds two thirds of the rows, nearly all with the same text.
    rows = [(0, "same")] * 400 + [(0, f"t{i:03d}") for i in range(40)] + \
           [(b, f"t{i:03d}") for b in (1, 2) for i in range(110)]
    df = spark.createDataFrame(rows, "bucket int, text string")
    tagged = pv.range_sorted(df, "bucket", "text", 8)
    per_part = Counter(r._part for r in tagged.where(F.col("text") == "same").collect())
    assert len(per_part) > 1
    numbered = pv.number_within_groups(df, "bucket", "text", partitions=8).collect()
    by_bucket = {}
    for r in numbered:
        by_bucket.setdefault(r.bucket, []).append((r.seq, r.text))
    for bucket, items in by_bucket.items():
        items.sort()
        assert [s for s, _ in items] == list(range(1, len(items) + 1))
        texts = [t for _, t in items]
        assert texts == sorted(texts)
    assert sorted(len(v) for v in by_bucket.values()) == [110, 110, 440]


def test_hot_part_key_join_keeps_every_match(spark):
    parts = spark.createDataFrame([(k, f"part {k}") for k in range(1, 21)],
                                  "p_partkey long, p_name string")
    keys = [5] * 100 + [k for k in range(1, 21) for _ in range(10)]
    partsupp = spark.createDataFrame([(k,) for k in keys], "ps_partkey long").repartition(4)
    joined = pv.join_part_partsupp(parts, partsupp, F.col("p_name"))
    got = Counter(r.p_partkey for r in joined.collect())
    assert got == Counter(keys)
