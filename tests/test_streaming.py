"""Streaming jobs over a made-up feed arriving in three batches, with a
restart between batches: nothing is lost or doubled, copies are dropped
once, and late lines update their month."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from salescope import streaming
from salescope.operators import categories, customers, trends
from salescope.sources import ORDER_LINES_SCHEMA, read_table, scan_parquet
from salescope.streaming import orders as live

D = dt.datetime
ONCE = {"availableNow": True}

# Made-up feed; batch 3 holds a copy of a batch-2 line and a line ordered
# two months before it arrived.
BATCHES = [
    [
        ("o1", "c1", 1, 2, D(2024, 1, 5), D(2024, 1, 5, 1)),
        ("o2", "c2", 2, 1, D(2024, 1, 6), D(2024, 1, 6, 1)),
        ("o3", None, 1, 1, D(2024, 1, 7), D(2024, 1, 7, 1)),
    ],
    [
        ("o4", "c1", 2, 3, D(2024, 2, 1), D(2024, 2, 1, 1)),
        ("o5", "c3", 9, 1, D(2024, 2, 2), D(2024, 2, 2, 1)),
        ("o6", "c2", 1, None, None, D(2024, 2, 3, 1)),
    ],
    [
        ("o4", "c1", 2, 3, D(2024, 2, 1), D(2024, 2, 1, 1)),
        ("o7", "c3", 1, 4, D(2024, 1, 20), D(2024, 3, 20, 1)),
        ("o8", "c1", 2, -1, D(2024, 3, 21), D(2024, 3, 21, 1)),
    ],
]


@pytest.fixture()
def feed(spark, workdir):
    landing = os.path.join(workdir, "landing")

    def arrive(i):
        spark.createDataFrame(BATCHES[i], ORDER_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    everything = spark.createDataFrame([r for b in BATCHES for r in b], ORDER_LINES_SCHEMA)
    return landing, arrive, everything


@pytest.fixture()
def catalog(spark):
    return spark.createDataFrame(
        [(1, "A", "X", 10.0), (2, "B", "Y", 2.5)], "product_id bigint, product_name string, category string, price double"
    )


def _run(spark, landing, arrive, start):
    for i in range(len(BATCHES)):
        arrive(i)
        query = start(streaming.read_order_stream(spark, landing))
        query.awaitTermination()
        assert query.exception() is None


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ingest_survives_restarts(spark, workdir, feed):
    landing, arrive, everything = feed
    sink, ckpt = os.path.join(workdir, "sink"), os.path.join(workdir, "ckpt")
    _run(spark, landing, arrive, lambda s: streaming.ingest_orders(s, sink, ckpt, ONCE))
    assert _rows(scan_parquet(spark, sink)) == _rows(everything)


def test_dedupe_keeps_lines_however_late_their_files_arrive(spark, workdir, data_root):
    """Files in mixed time order, a restart between them, and a replayed batch."""
    orders = read_table(spark, os.path.join(data_root, "sf0.001"), "order_lines")
    landing, sink = os.path.join(workdir, "landing"), os.path.join(workdir, "sink")
    parts = orders.withColumn("_part", F.pmod(F.xxhash64("order_id", "quantity", F.monotonically_increasing_id()), F.lit(2)))
    for part in (0, 1):
        parts.where(F.col("_part") == part).drop("_part").repartition(6).write.mode("append").parquet(landing)
        stream = streaming.read_order_stream(spark, landing, max_files_per_trigger=3)
        query = streaming.start_dedupe(stream, sink, os.path.join(workdir, "ckpt"), trigger=ONCE)
        query.awaitTermination()
        assert query.exception() is None
    written = streaming.read_deduped(spark, sink)
    assert written.columns == orders.columns
    assert _rows(written) == _rows(orders.distinct())
    live._write_new_lines(sink)(orders.limit(200), 0)  # another content for batch 0 replaces what it wrote
    assert written.sparkSession.read.parquet(sink).groupBy("order_id").count().where("count > 1").isEmpty()


def test_dedupe_makes_one_file_per_day_however_many_tasks_it_takes(spark, workdir, data_root):
    orders = read_table(spark, os.path.join(data_root, "sf0.001"), "order_lines")
    sink = os.path.join(workdir, "sink")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        live._write_new_lines(sink)(orders, 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = [os.path.dirname(f) for f in spark.read.parquet(sink).inputFiles()]
    assert len(files) == len(set(files)) > 1


def test_live_reports_equal_batch_reports(spark, workdir, feed, catalog):
    landing, arrive, everything = feed
    cases = [
        (streaming.start_monthly_trends, streaming.monthly_trends_report, trends.monthly_trends),
        (streaming.start_category_sales, streaming.category_sales_report, categories.sales_by_category),
        (streaming.start_top_customers, streaming.top_customers_report, customers.top_customers_by_revenue),
    ]
    for k, (start, report, batch) in enumerate(cases):
        ckpt = os.path.join(workdir, f"c{k}")
        land = os.path.join(workdir, f"land{k}")

        def arrive_here(i, land=land):
            spark.createDataFrame(BATCHES[i], ORDER_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(land)

        _run(spark, land, arrive_here, lambda s: start(s, catalog, ckpt, ONCE))
        current = report(spark, ckpt).collect()
        assert [tuple(r) for r in current] == [tuple(r) for r in batch(everything, catalog).collect()]
    months = {r.month: r.current_revenue for r in streaming.monthly_trends_report(spark, os.path.join(workdir, "c0")).collect()}
    assert months[dt.date(2024, 1, 1)] == 20.0 + 2.5 + 10.0 + 40.0


def test_cli_ingest_and_live_report(spark, workdir, feed, catalog):
    from salescope.plans import cli
    from salescope.sources import write_parquet

    landing, arrive, everything = feed
    arrive(0)
    arrive(1)
    data_dir = os.path.join(workdir, "data")
    write_parquet(catalog, os.path.join(data_dir, "products.parquet"))
    sink, checkpoint = os.path.join(workdir, "sink"), os.path.join(workdir, "c2")
    assert cli.main(["ingest", landing, sink, os.path.join(workdir, "c1"), "--once"]) == 0
    assert cli.main(["live", "categories", landing, data_dir, checkpoint, "--once"]) == 0
    arrive(2)
    assert cli.main(["ingest", landing, sink, os.path.join(workdir, "c1"), "--once"]) == 0
    assert _rows(scan_parquet(spark, sink)) == _rows(everything)
    assert cli.main(["live", "categories", landing, data_dir, checkpoint, "--once"]) == 0
    current = [tuple(r) for r in streaming.category_sales_report(spark, checkpoint).collect()]
    assert current == [tuple(r) for r in categories.sales_by_category(everything, catalog).collect()]


def test_replayed_micro_batch_is_not_counted_twice(spark, workdir, feed, catalog):
    """A batch whose commit was lost, as after a crash, runs again from the state before it."""
    landing, arrive, everything = feed
    checkpoint = os.path.join(workdir, "ckpt")
    start = lambda s: streaming.start_category_sales(s, catalog, checkpoint, ONCE)
    _run(spark, landing, arrive, start)
    last = max(int(name) for name in os.listdir(os.path.join(checkpoint, "commits")) if name.isdigit())
    assert last >= 2
    for name in (f"{last}", f".{last}.crc"):
        os.remove(os.path.join(checkpoint, "commits", name))
    query = start(streaming.read_order_stream(spark, landing))
    query.awaitTermination()
    assert os.path.exists(os.path.join(checkpoint, "commits", str(last)))
    current = [tuple(r) for r in streaming.category_sales_report(spark, checkpoint).collect()]
    assert current == [tuple(r) for r in categories.sales_by_category(everything, catalog).collect()]
