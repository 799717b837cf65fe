"""The batch sales report and the analytics runner.

Both compute three reports from the same priced lines: top customers, sales
by category and monthly trends. The lines are not cached: each report reads
only the columns it needs from Parquet, joins the broadcast catalog and
aggregates inside each task before its shuffle, which at large scale costs
less than materialising the joined feed to executor disks (where a lost
executor would lose it anyway).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.money import amount_from_cents
from salescope.operators import categories as cat
from salescope.operators import customers as cust
from salescope.operators import profile as prof
from salescope.operators import trends as tr
from salescope.operators.sales import sales_lines
from salescope.plans.workspace import run_folder
from salescope.sources import sinks
from salescope.sources.tables import load_dataset, scan_csv

log = logging.getLogger(__name__)


def three_reports(orders: DataFrame, products: DataFrame, top_n: int = 10) -> dict[str, DataFrame]:
    """Top customers, sales by category and monthly trends, each keeping an
    exact ``_cents`` revenue column for totals."""
    lines = sales_lines(orders, products)
    top = cust.top_customers_from_lines(lines, top_n, keep_cents=True)
    categories = cat.category_report_from_sums(cat.category_sums(lines)).orderBy(
        F.desc_nulls_last("_cents"), F.asc_nulls_first("category")
    )
    trends = tr.trends_from_sums(tr.monthly_sums(lines)).orderBy(F.asc_nulls_first("month"))
    return {"top_customers": top, "sales_by_category": categories, "monthly_trends": trends}


def sales_report(
    spark: SparkSession, data_dir: str, out_dir: str, top_n: int = 10
) -> dict[str, DataFrame]:
    """Load orders and products, run the three reports and export each to
    ``<out_dir>/<report>`` as one CSV file with a header, replacing earlier output.

    Raises :class:`salescope.sources.MissingTablesError` naming every absent
    table before any work starts. Returns the three reports as written.
    """
    tables = load_dataset(spark, data_dir, ("order_lines", "products"))
    reports = three_reports(tables["order_lines"], tables["products"], top_n)
    written = {}
    for name, report in reports.items():
        report, path = report.drop("_cents"), f"{out_dir.rstrip('/')}/{name}"
        sinks.write_n_files(report, path, "csv", 1)
        written[name] = scan_csv(spark, path, schema=report.schema)
    return written


def sales_report_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`sales_report` into a fresh run folder and return the
    exported trends CSV as read back."""
    return sales_report(spark, data_dir, run_folder(spark, "sales-report"))["monthly_trends"]


def analytics_run(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Load customers, products and orders, log each table's shape, run the
    three reports and summarise each with its row count and revenue total.

    The customer registry must be present but changes no figure.
    """
    tables = load_dataset(spark, data_dir, ("shoppers", "products", "order_lines"))
    for row in prof.table_shapes(tables).collect():
        log.info("loaded %s: %d rows, %d columns", row.table_name, row.row_count, row.column_count)
    reports = three_reports(tables["order_lines"], tables["products"], n)
    parts = [
        frame.agg(
            F.count(F.lit(1)).alias("row_count"),
            amount_from_cents(F.sum("_cents")).alias("total_revenue"),
        ).select(F.lit(name).alias("report"), "row_count", "total_revenue")
        for name, frame in reports.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
