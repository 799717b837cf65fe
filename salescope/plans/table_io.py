"""Jobs that write tables and read them back.

Each writes to a fresh run folder (see :mod:`salescope.plans.workspace`) and
returns the table as read back, so the result shows exactly what a later
reader of that format would get.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.dates import month_start
from salescope.operators import customers as cust
from salescope.operators import profile as prof
from salescope.operators import quality as qual
from salescope.plans.workspace import run_folder
from salescope.sources import feather, sinks
from salescope.sources.tables import (
    load_dataset,
    read_table,
    scan_csv,
    scan_json,
    scan_orc,
    scan_parquet,
    table_path,
)

log = logging.getLogger(__name__)


def scan_parquet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order feed exactly as stored, with the schema in its files: no
    filter, cast or deduplication."""
    return scan_parquet(spark, table_path(data_dir, "order_lines"))


def write_parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order feed twice to one folder; the second write replaces the first."""
    orders = read_table(spark, data_dir, "order_lines")
    out = run_folder(spark, "parquet-overwrite")
    sinks.write_parquet(orders, out)
    sinks.write_parquet(orders, out)
    return scan_parquet(spark, out)


def write_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as ORC (twice, the second replacing) and read it back."""
    products = read_table(spark, data_dir, "products")
    out = run_folder(spark, "orc")
    sinks.write_orc(products, out)
    sinks.write_orc(products, out)
    return scan_orc(spark, out)


def write_partitioned_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed with one folder per ``order_month`` and read it back.

    A filter on ``order_month`` against the result reads only the matching
    folders (Spark lists them as partition filters).
    """
    orders = read_table(spark, data_dir, "order_lines")
    monthly = orders.withColumn("order_month", month_start("order_date"))
    out = run_folder(spark, "by-month")
    sinks.write_parquet_partitioned(monthly, out, ["order_month"])
    return spark.read.schema(monthly.schema).parquet(out)


def write_csv_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer registry as CSV with headers and read it back typed."""
    shoppers = read_table(spark, data_dir, "shoppers")
    out = run_folder(spark, "csv")
    sinks.write_csv(shoppers, out)
    sinks.write_csv(shoppers, out)
    return scan_csv(spark, out, schema=shoppers.schema)


def write_single_file_report(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Write the top-customers report as one CSV file and read it back in order."""
    orders = read_table(spark, data_dir, "order_lines")
    products = read_table(spark, data_dir, "products")
    top = cust.top_customers_by_revenue(orders, products, n)
    out = run_folder(spark, "report")
    sinks.write_n_files(top, out, "csv", 1)
    return scan_csv(spark, out, schema=top.schema)


def write_feather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the order feed as Feather files written by the executors and
    read every file back."""
    orders = read_table(spark, data_dir, "order_lines")
    out = run_folder(spark, "feather")
    feather.write_feather(orders, out)
    feather.write_feather(orders, out)
    return feather.scan_feather(spark, out, orders.schema)


def write_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payment export as JSON Lines and read it back with its schema."""
    txns = read_table(spark, data_dir, "flat_txns")
    out = run_folder(spark, "json")
    sinks.write_json(txns, out)
    sinks.write_json(txns, out)
    return scan_json(spark, out, txns.schema)


def _same_shape(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def verify_write(df: DataFrame, path: str, fmt: str) -> tuple[DataFrame, bool]:
    """Write ``df`` in ``fmt`` to ``path`` and read it back.

    Returns the table read back and whether its column names, order and
    types equal the source. Text formats are read with the source schema.
    """
    spark = df.sparkSession
    if fmt == "parquet":
        sinks.write_parquet(df, path)
        back = scan_parquet(spark, path)
    elif fmt == "orc":
        sinks.write_orc(df, path)
        back = scan_orc(spark, path)
    elif fmt == "csv":
        sinks.write_csv(df, path)
        back = scan_csv(spark, path, schema=df.schema)
    elif fmt == "json":
        sinks.write_json(df, path)
        back = scan_json(spark, path, df.schema)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return back, _same_shape(df.schema, back.schema)


def verify_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order feed as Parquet, ORC, CSV and JSON and compare each
    read-back's row count and schema with the source."""
    orders = read_table(spark, data_dir, "order_lines")
    source_rows = orders.count()
    root = run_folder(spark, "verify")
    parts = []
    for fmt in ("parquet", "orc", "csv", "json"):
        back, matches = verify_write(orders, f"{root}/{fmt}", fmt)
        parts.append(
            back.agg(F.count(F.lit(1)).alias("written_rows")).select(
                F.lit(fmt).alias("format"),
                F.lit(source_rows).cast("long").alias("source_rows"),
                "written_rows",
                F.lit(matches).alias("schema_matches"),
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def append_batches(batches: Iterable[DataFrame], path: str) -> None:
    """Append each batch to the Parquet table at ``path``, in order.

    The first batch creates the table. Earlier files are never touched and
    nothing is deduplicated, so a row delivered twice is stored twice.
    """
    for batch in batches:
        sinks.write_parquet_append(batch, path)


def csv_to_parquet(
    spark: SparkSession,
    sources: Mapping[str, tuple[str, T.StructType]],
    out_dir: str,
) -> DataFrame:
    """Convert CSV exports to Parquet tables with declared schemas.

    ``sources`` maps a table name to its CSV folder and schema. Each table
    becomes ``<out_dir>/<name>.parquet``; the result lists the row and column
    counts of the Parquet outputs.
    """
    written = {}
    for name, (path, schema) in sources.items():
        target = f"{out_dir.rstrip('/')}/{name}.parquet"
        sinks.write_parquet(scan_csv(spark, path, schema=schema), target)
        written[name] = scan_parquet(spark, target)
    return prof.table_shapes(written)


def load_sales_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open customers, products and orders and report their shapes.

    Fails with one error naming every absent table before any work starts.
    """
    tables = load_dataset(spark, data_dir, ("shoppers", "products", "order_lines"))
    return prof.table_shapes(tables)


def quarantine_invalid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into a clean table and a quarantine with reasons;
    return the quarantined rows."""
    orders = read_table(spark, data_dir, "order_lines")
    products = read_table(spark, data_dir, "products")
    root = run_folder(spark, "quarantine")
    return qual.quarantine_invalid_orders(orders, products, f"{root}/clean", f"{root}/quarantine")
