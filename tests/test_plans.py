"""Physical plans: pushed filters, pruned columns, top-n without a full sort,
a catalog join chosen by size, and no pair-forming joins."""

from __future__ import annotations

import os

from salescope.operators import customers, sales
from salescope.sources import read_table
from tests.plans import formatted_plan


def test_date_filter_reaches_the_scan(spark, data_root):
    orders = read_table(spark, os.path.join(data_root, "sf0.001"), "order_lines")
    plan = formatted_plan(sales.orders_since(orders, "2025-06-01"))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2025-06-01T00:00)]" in plan


def test_top_customers_reads_three_columns_and_keeps_n_rows(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    top = customers.top_customers_by_revenue(read_table(spark, d, "order_lines"), read_table(spark, d, "products"))
    plan = formatted_plan(top)
    assert "ReadSchema: struct<customer_id:string,product_id:bigint,quantity:bigint>" in plan
    assert "ReadSchema: struct<product_id:bigint,price:double>" in plan
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan
    assert "partial_sum" in plan


def test_catalog_size_decides_the_join(spark, data_root):
    """Spark's own statistics choose, and building a report runs no job."""
    d = os.path.join(data_root, "sf0.001")
    orders, products = read_table(spark, d, "order_lines"), read_table(spark, d, "products")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("plan-only", "building a report")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        assert "BroadcastHashJoin" in formatted_plan(sales.enrich_orders(orders, products))
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
        plan = formatted_plan(sales.enrich_orders(orders, products))
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert not tracker.getJobIdsForGroup("plan-only")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.sparkContext._jsc.clearJobGroup()


def test_top_products_limit_runs_before_the_shuffle(spark, data_root):
    from salescope.operators import categories

    d = os.path.join(data_root, "sf0.001")
    top = categories.top_products_by_category(read_table(spark, d, "order_lines"), read_table(spark, d, "products"))
    plan = formatted_plan(top)
    assert "WindowGroupLimit" in plan and "Partial" in plan
