"""Streaming ingest, deduplication and live reports for the order feed.

Order-line files land in a folder; :func:`read_order_stream` picks up new
files as they arrive. Every query keeps its progress in a checkpoint
folder, so a stopped query restarts where it left off, and each sink is
exactly-once across restarts:

* ingest writes through Spark's Parquet file sink, whose commit log lists
  exactly the files of committed micro-batches;
* dedupe compares each micro-batch with what earlier ones wrote for the same
  days of arrival;
* the live reports keep exact running sums per group in Spark's state store,
  which is part of the checkpoint, and read them from there. They write nothing else.

Late lines (ordered weeks before they arrive) update the state of their
month like any other line: month and category keys are few, so that state
stays small without a watermark. Per-customer state grows with the number
of customers and is spread over the shuffle partitions of the stateful
operator; use the RocksDB state store provider for large registries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salescope.operators import categories as cat
from salescope.operators import customers as cust
from salescope.operators import trends as tr
from salescope.operators.sales import sales_lines
from salescope.sources.arrival_days import DAY_COLUMN, by_day, days_of, scan_days
from salescope.sources.tables import ORDER_LINES_SCHEMA

BATCH_COLUMN = "_batch"


def read_order_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType = ORDER_LINES_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of order lines from Parquet files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _start(writer, trigger: dict | None):
    if trigger is None:
        trigger = {"processingTime": "1 minute"}
    return writer.trigger(**trigger).start()


def ingest_orders(
    stream: DataFrame, sink_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every arriving line to the Parquet table at ``sink_dir``, once.

    Repeated input rows stay repeated; late rows are written like any other.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", sink_dir)
    )
    return _start(writer, trigger)


def _write_new_lines(sink_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.dropDuplicates(["order_id"])
        key = T.StructType([batch.schema["order_id"], T.StructField(BATCH_COLUMN, T.LongType())])
        written = scan_days(batch.sparkSession, sink_dir, days_of(batch), key)
        if written is not None:
            earlier = written.where(F.col(BATCH_COLUMN) != F.lit(batch_id))
            lines = lines.join(earlier.select("order_id"), "order_id", "left_anti")
        (
            by_day(lines.select(*batch.columns, F.lit(batch_id).cast("long").alias(BATCH_COLUMN)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY_COLUMN, BATCH_COLUMN)
            .parquet(sink_dir)
        )

    return write


def start_dedupe(
    stream: DataFrame, sink_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write one row per distinct order line to the Parquet table at ``sink_dir``.

    Copies of a line share ``order_id`` and ``ingested_at``. The table has a folder per day
    of arrival, so each micro-batch is compared with the days it touches and no others,
    whatever order files arrive in. No line is ever too late, and there is no state to
    outgrow. A replayed micro-batch replaces what it wrote before. Read the table with
    :func:`read_deduped`.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(_write_new_lines(sink_dir))
    return _start(writer, trigger)


def read_deduped(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The order lines written by :func:`start_dedupe`, without its folder columns."""
    return spark.read.parquet(sink_dir).drop(DAY_COLUMN, BATCH_COLUMN)


def maintain_sums(sums: DataFrame, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a streaming aggregate up to date in the state store below ``checkpoint_dir``.

    Each micro-batch changes only the groups its lines touch; a replayed one starts from
    the state before it, so nothing counts twice. Read the groups with :func:`current_sums`.
    """
    writer = sums.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint_dir)
    return _start(writer, trigger)


def current_sums(spark: SparkSession, checkpoint_dir: str, columns: Sequence[str]) -> DataFrame:
    """All groups as of the last finished micro-batch of :func:`maintain_sums`.

    ``columns`` are the aggregate's column names, keys first. Sums and counts are stored as
    they are; other aggregates, such as averages, have a state of several columns.
    """
    state = spark.read.format("statestore").load(checkpoint_dir)
    names, parts = iter(columns), []
    for part in ("key", "value"):
        # Several fields of a state can share a name such as "count", so they are renamed by place.
        fields = [T.StructField(next(names), f.dataType) for f in state.schema[part].dataType]
        parts.append(F.col(part).cast(T.StructType(fields)).alias(part))
    return state.select(*parts).select("key.*", "value.*")


MONTHLY = ("month", "_cents", "transaction_count", "_priced")
PER_CUSTOMER = ("customer_id", "_cents", "order_count", "_priced")
PER_CATEGORY = ("category", "_cents", "total_units_sold", "order_count", "_priced", "_qty_n")


def start_monthly_trends(
    stream: DataFrame, products: DataFrame, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep exact revenue and line counts per month up to date."""
    sums = tr.monthly_sums(sales_lines(stream, products, cols=("price",)))
    return maintain_sums(sums.select(*MONTHLY), checkpoint_dir, trigger)


def monthly_trends_report(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The monthly trends report from the maintained monthly sums."""
    trends = tr.trends_from_sums(current_sums(spark, checkpoint_dir, MONTHLY))
    return trends.orderBy(F.asc_nulls_first("month")).select(*tr.TREND_COLUMNS)


def start_top_customers(
    stream: DataFrame, products: DataFrame, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep exact revenue and line counts per customer up to date."""
    sums = cust.customer_sums(sales_lines(stream, products, cols=("price",)))
    return maintain_sums(sums.select(*PER_CUSTOMER), checkpoint_dir, trigger)


def top_customers_report(spark: SparkSession, checkpoint_dir: str, n: int = 10) -> DataFrame:
    """The current top-n customers from the maintained per-customer sums."""
    return cust.top_from_sums(current_sums(spark, checkpoint_dir, PER_CUSTOMER), n)


def start_category_sales(
    stream: DataFrame, products: DataFrame, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep exact revenue, units and line counts per category up to date."""
    sums = cat.category_sums(sales_lines(stream, products))
    return maintain_sums(sums.select(*PER_CATEGORY), checkpoint_dir, trigger)


def category_sales_report(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The sales-by-category report from the maintained per-category sums."""
    report = cat.category_report_from_sums(current_sums(spark, checkpoint_dir, PER_CATEGORY))
    return report.orderBy(F.desc_nulls_last("_cents"), F.asc_nulls_first("category")).drop("_cents")
