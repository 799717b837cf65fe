"""Profiles, quantiles and distinct-count estimates against brute force."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from salescope.operators import customers, profile, trends
from salescope.sources import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(spark, data_root, request):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        d = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return read_table(spark, d, "order_lines")


def test_quartiles_within_rank_error(feed):
    values = sorted(r.quantity for r in feed.select("quantity").collect() if r.quantity is not None)
    n = len(values)
    rows = profile.approx_quantiles(feed, "quantity", (0.25, 0.5, 0.75), 0.01).collect()
    assert [r.prob for r in rows] == [0.25, 0.5, 0.75]
    for r in rows:
        first = values.index(r.value)
        last = n - 1 - values[::-1].index(r.value)
        target = r.prob * n
        assert first - 0.01 * n <= target <= last + 1 + 0.01 * n


def test_approx_distinct_within_five_percent(feed):
    exact = customers.unique_customers(feed).first()[0]
    approx = customers.approx_unique_customers(feed).first()[0]
    assert abs(approx - exact) <= 0.05 * exact
    exact_by_month = {
        r.month: r.n
        for r in feed.groupBy(trends.month_start("order_date").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    for r in trends.approx_monthly_customers(feed).collect():
        assert abs(r.approx_customers - exact_by_month[r.month]) <= 0.05 * exact_by_month[r.month]


def test_null_counts_and_describe(spark, feed):
    pdf = feed.toPandas()
    counts = profile.null_counts(feed).first().asDict()
    assert counts == {f"{c}_nulls": int(pdf[c].isna().sum()) for c in feed.columns}
    row = profile.describe_columns([(feed, "quantity")]).first()
    q = pdf["quantity"].dropna().astype(float)
    assert row["count"] == len(q)
    assert math.isclose(row.mean, q.mean(), rel_tol=1e-12)
    assert math.isclose(row.stddev, q.std(ddof=1), rel_tol=1e-9)
    assert (row.min, row.max) == (q.min(), q.max())


def test_table_shapes(spark, feed):
    shapes = profile.table_shapes({"a": feed, "b": feed.select("order_id")}).collect()
    n = feed.count()
    assert [(r.table_name, r.row_count, r.column_count) for r in shapes] == [("a", n, 6), ("b", n, 1)]


def test_quartiles_of_no_values(spark):
    empty = spark.createDataFrame([(None,), (None,)], "quantity bigint")
    rows = profile.approx_quantiles(empty, "quantity").collect()
    assert [(r.prob, r.value) for r in rows] == [(0.25, None), (0.5, None), (0.75, None)]
