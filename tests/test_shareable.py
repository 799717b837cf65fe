"""Invented data keeps totals and no real row or id."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from salescope.operators.shareable import dealt_out, invented_customers, invented_orders
from salescope.sources import read_table


def test_columns_are_dealt_out_whole(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 7).alias("a"), (F.col("id") * 2).alias("b"), F.col("id").alias("c"))
    mixed = dealt_out(rows, "id", ["b", "c"], seed=1, group=100).collect()
    assert sorted(r.id for r in mixed) == sorted(r.c for r in mixed) == list(range(5000))
    assert all(r.a == r.id % 7 for r in mixed)
    assert sum(r.b == 2 * r.id for r in mixed) < 200 and sum(r.b == 2 * r.c for r in mixed) < 200


def test_same_rows_however_spread(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for invented, table in ((invented_orders, "order_lines"), (invented_customers, "shoppers")):
        real = read_table(spark, d, table)
        once, again, other = (
            Counter(map(tuple, invented(rows, seed).collect())) for rows, seed in ((real, 3), (real.repartition(13), 3), (real, 4))
        )
        assert once == again and once != other
