"""Table readers, declared schemas and schema conformance.

A dataset is a folder holding one ``<table>.parquet`` file or folder per
table. Readers are lazy: nothing is scanned until an action runs, so filters
and column selections of later operators reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from salescope.sources.text_options import CSV_READ_OPTIONS, JSON_READ_OPTIONS

# Order feed as delivered: one product per line, no price.
ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

# Declared orders schema the reports bind to after conformance.
ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("order_date", T.DateType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("stock", T.LongType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("registration_date", T.DateType()),
        T.StructField("age", T.LongType()),
    ]
)

FLAT_TXNS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("category", T.StringType()),
    ]
)


# Declared schemas of the dataset tables: the columns that reports may use.
DECLARED_SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "shoppers": CUSTOMERS_SCHEMA,
    "flat_txns": FLAT_TXNS_SCHEMA,
}


class MissingTablesError(FileNotFoundError):
    """Raised once, naming every table a dataset folder lacks."""

    def __init__(self, data_dir: str, missing: Sequence[str]):
        self.data_dir = data_dir
        self.missing = list(missing)
        super().__init__(f"dataset {data_dir!r} lacks table(s): {', '.join(self.missing)}")


class MissingColumnsError(ValueError):
    """Raised once, naming every required column a table lacks."""

    def __init__(self, table: str, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__(f"{table} lacks required column(s): {', '.join(self.missing)}")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a dataset folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with the schema stored in its footers.

    Zone-less timestamps load as ``timestamp_ntz`` and keep their wall-clock
    value whatever the session time zone.
    """
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str, needs: Iterable[str] = ()) -> DataFrame:
    """Read one table of a dataset folder with the schema it is stored with.

    A :class:`MissingColumnsError` names all columns of ``needs`` that the table lacks.
    """
    table = scan_parquet(spark, table_path(data_dir, name))
    present = {c.lower() for c in table.columns}
    missing = [c for c in needs if c.lower() not in present]
    if missing:
        raise MissingColumnsError(table_path(data_dir, name), missing)
    return table


def _try_read(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Open a dataset table, or return None when it does not exist."""
    try:
        return read_table(spark, data_dir, name)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def load_dataset(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str] = ("shoppers", "products", "order_lines"),
) -> dict[str, DataFrame]:
    """Open the named tables of a dataset folder.

    All tables are checked before any is opened, and one
    :class:`MissingTablesError` names every absent table.
    """
    opened = {n: _try_read(spark, data_dir, n) for n in tables}
    missing = [n for n, df in opened.items() if df is None]
    if missing:
        raise MissingTablesError(data_dir, missing)
    return opened


def scan_parquet_nanos(
    spark: SparkSession, path: str, schema: T.StructType
) -> DataFrame:
    """Read Parquet whose zone-less timestamps are stored in nanoseconds.

    Spark refuses nanosecond timestamps, so the timestamp columns of
    ``schema`` are read as 64-bit integers and converted to microsecond
    ``timestamp_ntz`` values (floor division by 1,000), added to the epoch as
    wall-clock time. The session's time zone and settings are not involved.
    """
    ts_types = (T.TimestampNTZType, T.TimestampType)
    raw_fields = [
        T.StructField(f.name, T.LongType(), f.nullable) if isinstance(f.dataType, ts_types) else f
        for f in schema.fields
    ]
    raw = spark.read.schema(T.StructType(raw_fields)).parquet(path)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, ts_types):
            nanos = F.col(f.name)
            micros = F.expr(f"(`{f.name}` - pmod(`{f.name}`, 1000)) div 1000")
            value = F.when(nanos.isNotNull(), F.timestamp_add("MICROSECOND", micros, epoch))
            cols.append(value.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return raw.select(*cols)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    sampling_ratio: float = 1.0,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV with a header row.

    With ``schema`` the text is parsed straight into those types. Without it,
    types are inferred (one extra pass over ``sampling_ratio`` of the rows;
    pass a schema for large inputs), then the text is read a second time
    with the inferred types, adjusted in two ways. Zone-less timestamp text
    becomes ``timestamp_ntz``, so wall-clock values never pass through the
    session time zone. Inferred integers widen to 64 bits, so a larger value
    outside the sample still fits. Quoted fields may hold line breaks,
    so by default each file is read by one task; write many files for
    parallel reads, or pass ``multi_line=False`` for exports known to have
    no line breaks inside fields, which Spark then splits across tasks.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower())
    if schema is None:
        inferred = (
            reader.option("inferSchema", "true")
            .option("samplingRatio", str(sampling_ratio))
            .option("timestampFormat", CSV_READ_OPTIONS["timestampNTZFormat"])
            .csv(path)
            .schema
        )
        widened = {T.TimestampType: T.TimestampNTZType(), T.IntegerType: T.LongType()}
        schema = T.StructType(
            [
                T.StructField(f.name, widened.get(type(f.dataType), f.dataType), f.nullable)
                for f in inferred.fields
            ]
        )
    return reader.schema(schema).csv(path)


def scan_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines with a declared schema (absent keys read as NULL)."""
    return spark.read.options(**JSON_READ_OPTIONS).schema(schema).json(path)


def scan_orc(spark: SparkSession, path: str) -> DataFrame:
    """Read ORC with the schema stored in its files."""
    return spark.read.orc(path)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bring a table to a declared schema, matching columns by name.

    Extra columns are dropped and each declared column is cast to its type;
    a timestamp becomes the calendar day of its stored wall-clock time. A
    ``ValueError`` names every declared column the input lacks.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        source = F.col(f"`{present[f.name.lower()]}`")
        cols.append(source.cast(f.dataType).alias(f.name))
    return df.select(*cols)
