"""Readers and writers for the sales tables."""

from salescope.sources.tables import (
    CUSTOMERS_SCHEMA,
    FLAT_TXNS_SCHEMA,
    ORDER_LINES_SCHEMA,
    ORDERS_SCHEMA,
    PRODUCTS_SCHEMA,
    MissingColumnsError,
    MissingTablesError,
    conform_schema,
    load_dataset,
    read_table,
    scan_csv,
    scan_json,
    scan_orc,
    scan_parquet,
    scan_parquet_nanos,
    table_path,
)
from salescope.sources.sinks import (
    write_csv,
    write_json,
    write_n_files,
    write_orc,
    write_parquet,
    write_parquet_append,
    write_parquet_partitioned,
)

__all__ = [
    "CUSTOMERS_SCHEMA",
    "FLAT_TXNS_SCHEMA",
    "ORDER_LINES_SCHEMA",
    "ORDERS_SCHEMA",
    "PRODUCTS_SCHEMA",
    "MissingColumnsError",
    "MissingTablesError",
    "conform_schema",
    "load_dataset",
    "read_table",
    "scan_csv",
    "scan_json",
    "scan_orc",
    "scan_parquet",
    "scan_parquet_nanos",
    "table_path",
    "write_csv",
    "write_json",
    "write_n_files",
    "write_orc",
    "write_parquet",
    "write_parquet_append",
    "write_parquet_partitioned",
]
