"""Jobs that write: quarantine split, write verification, CSV conversion,
dataset generation, format footprint, and the batch report."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salescope.operators import profile
from salescope.plans import dataset_reports, sales_jobs, table_io
from salescope.sources import (
    CUSTOMERS_SCHEMA,
    MissingColumnsError,
    MissingTablesError,
    ORDER_LINES_SCHEMA,
    PRODUCTS_SCHEMA,
    read_table,
    scan_csv,
    scan_parquet,
    write_csv,
)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    d = os.path.join(data_root, "odd")
    return d if os.path.isdir(d) else os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_verify_writes(spark, data_root):
    rows = table_io.verify_writes(spark, os.path.join(data_root, "sf0.001")).collect()
    assert [r.format for r in rows] == ["parquet", "orc", "csv", "json"]
    assert all(r.written_rows == r.source_rows and r.schema_matches for r in rows)


def test_csv_to_parquet(spark, odd_dir, workdir):
    sources = {}
    for name, schema in (("shoppers", CUSTOMERS_SCHEMA), ("products", PRODUCTS_SCHEMA), ("order_lines", ORDER_LINES_SCHEMA)):
        path = os.path.join(workdir, "csv", name)
        write_csv(read_table(spark, odd_dir, name), path)
        sources[name] = (path, schema)
    shapes = table_io.csv_to_parquet(spark, sources, os.path.join(workdir, "pq")).collect()
    for r in shapes:
        source = read_table(spark, odd_dir, r.table_name)
        assert (r.row_count, r.column_count) == (source.count(), len(source.columns))
        back = scan_parquet(spark, os.path.join(workdir, "pq", f"{r.table_name}.parquet"))
        assert _multiset(back) == _multiset(source)


def test_shapes_count_columns_as_stored(spark, data_root, workdir):
    data_dir = os.path.join(data_root, "sf0.001")
    names = ("shoppers", "products", "order_lines", "flat_txns")
    for name in names:
        table = read_table(spark, data_dir, name)
        table.withColumn("added", F.lit(1)).write.parquet(os.path.join(workdir, f"{name}.parquet"))
    stored = {n: len(read_table(spark, data_dir, n).columns) + 1 for n in names}
    for job in (dataset_reports.table_shapes, table_io.load_sales_dataset):
        shapes = {r.table_name: r.column_count for r in job(spark, workdir).collect()}
        assert shapes == {n: stored[n] for n in shapes} and len(shapes) >= 3


def test_a_missing_column_is_named(spark, data_root, workdir):
    orders = read_table(spark, os.path.join(data_root, "sf0.001"), "order_lines")
    orders.drop("customer_id", "quantity").write.parquet(os.path.join(workdir, "order_lines.parquet"))
    for job in (dataset_reports.conform_order_schema, dataset_reports.unique_customers):
        with pytest.raises(MissingColumnsError, match="customer_id, quantity"):
            job(spark, workdir)


def test_load_sales_dataset_fails_naming_all_missing(spark, workdir):
    with pytest.raises(MissingTablesError, match="shoppers, products, order_lines"):
        table_io.load_sales_dataset(spark, workdir)


def test_sales_report_writes_all_three_reports(spark, data_root, workdir):
    data_dir = os.path.join(data_root, "sf0.001")
    reports = sales_jobs.sales_report(spark, data_dir, workdir)
    expected = {
        "top_customers": dataset_reports.top_customers_by_revenue,
        "sales_by_category": dataset_reports.sales_by_category,
        "monthly_trends": dataset_reports.monthly_trends,
    }
    assert set(reports) == set(expected)
    for name, report in expected.items():
        back = scan_csv(spark, os.path.join(workdir, name), schema=reports[name].schema)
        assert [tuple(r) for r in back.collect()] == [tuple(r) for r in report(spark, data_dir).collect()]
    files = [f for f in os.listdir(os.path.join(workdir, "monthly_trends")) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(workdir, "monthly_trends", files[0]), encoding="utf-8") as handle:
        assert handle.readline().strip().startswith("month,current_revenue")


def test_sum_by_key_closed_form(spark):
    rows = spark.range(100_000).select(
        "id", (F.col("id") % 1000).alias("customer_id"), (F.col("id") % 1000 + 100).alias("amount")
    )
    sums = profile.sum_by_key(rows, "customer_id", "amount").collect()
    assert len(sums) == 1000
    assert all(r.total_amount == 100 * (r.customer_id + 100) for r in sums)


def test_revenue_has_one_total_on_untidy_data(spark, odd_dir):
    from salescope.operators import categories, customers, trends

    orders, products = read_table(spark, odd_dir, "order_lines"), read_table(spark, odd_dir, "products")
    cents = lambda values: round(sum(v for v in values if v is not None) * 100)
    total = round(categories.total_revenue(orders, products).first()[0] * 100)
    by_customer = cents(r.total_revenue for r in customers.customer_revenue(orders, products, n=None).collect())
    by_category = cents(r.total_revenue for r in categories.sales_by_category(orders, products).collect())
    by_month = cents(r.current_revenue for r in trends.monthly_trends(orders, products).collect())
    by_quarter = cents(r.quarterly_revenue for r in trends.quarterly_revenue(orders, products).collect())
    running = round(trends.cumulative_revenue(orders, products).collect()[-1].cumulative_revenue * 100)
    all_categories = [r.category for r in categories.distinct_categories(orders, products).collect() if r.category]
    pivot = customers.customer_category_pivot(orders, products, all_categories).collect()
    nulls = sum(r.total_revenue or 0 for r in categories.sales_by_category(orders, products).collect() if r.category is None)
    by_pivot = cents(sum(r[1:]) for r in pivot) + round(nulls * 100)
    assert by_customer == by_category == by_month == by_quarter == running == by_pivot == total


def test_cli_fails_with_status_one_naming_missing_tables(workdir):
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(
        os.environ,
        PYTHONPATH=root,
        PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell",
    )
    done = subprocess.run(
        [sys.executable, "-m", "salescope.plans.cli", "sales-report", os.path.join(workdir, "absent"), workdir],
        capture_output=True,
        text=True,
        env=env,
        timeout=300,
    )
    assert done.returncode == 1
    assert "order_lines, products" in done.stderr


def test_analytics_run_logs_table_shapes(spark, data_root, caplog):
    import logging

    with caplog.at_level(logging.INFO, logger="salescope.plans.sales_jobs"):
        rows = sales_jobs.analytics_run(spark, os.path.join(data_root, "sf0.001")).collect()
    assert [r.report for r in rows] == ["top_customers", "sales_by_category", "monthly_trends"]
    logged = " ".join(r.getMessage() for r in caplog.records)
    for table in ("shoppers", "products", "order_lines"):
        assert f"loaded {table}:" in logged
