"""Command line: run the batch report or the analytics runner.

    python -m salescope.plans.cli sales-report DATA_DIR OUT_DIR [--top-n 10]
    python -m salescope.plans.cli analytics-run DATA_DIR [--top-n 10]
    python -m salescope.plans.cli ingest LANDING SINK CHECKPOINT [--dedupe] [--once]
    python -m salescope.plans.cli live {monthly,categories,customers} LANDING DATA_DIR CHECKPOINT [--once]
    python -m salescope.plans.cli report {monthly,categories,customers} CHECKPOINT [--top-n 10]

``ingest`` and ``live`` run until stopped, one micro-batch a minute, or with
``--once`` process what has landed and exit; their checkpoint folders let a
later start resume where the last one stopped. ``report`` prints the current
report from the checkpoint folder of ``live``.

Uses the session that ``spark-submit`` or the environment provides. Any
failure (a missing table, a failed job) is printed and ends the process with
status 1.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from salescope import streaming
from salescope.plans.sales_jobs import analytics_run, sales_report
from salescope.sources.tables import read_table

# Live reports: how to keep their sums and how to read the current report.
LIVE_REPORTS = {
    "monthly": (streaming.start_monthly_trends, streaming.monthly_trends_report),
    "categories": (streaming.start_category_sales, streaming.category_sales_report),
    "customers": (streaming.start_top_customers, streaming.top_customers_report),
}


def _wait(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def main(argv: list[str] | None = None) -> int:
    """Run one command; return the process status (0 on success, 1 on failure)."""
    parser = argparse.ArgumentParser(prog="salescope")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("sales-report", help="top customers, categories and trends; trends to CSV")
    rep.add_argument("data_dir")
    rep.add_argument("out_dir")
    rep.add_argument("--top-n", type=int, default=10)
    run = sub.add_parser("analytics-run", help="three reports summarised by rows and revenue")
    run.add_argument("data_dir")
    run.add_argument("--top-n", type=int, default=10)
    ing = sub.add_parser("ingest", help="append arriving order-line files to a Parquet table")
    ing.add_argument("landing")
    ing.add_argument("sink")
    ing.add_argument("checkpoint")
    ing.add_argument("--dedupe", action="store_true", help="write each order line once")
    ing.add_argument("--once", action="store_true", help="process what has landed, then stop")
    live = sub.add_parser("live", help="keep a report's sums up to date from arriving files")
    live.add_argument("kind", choices=sorted(LIVE_REPORTS))
    live.add_argument("landing")
    live.add_argument("data_dir", help="dataset folder holding the products catalog")
    live.add_argument("checkpoint")
    live.add_argument("--once", action="store_true", help="process what has landed, then stop")
    rep_now = sub.add_parser("report", help="print the current state of a live report")
    rep_now.add_argument("kind", choices=sorted(LIVE_REPORTS))
    rep_now.add_argument("checkpoint")
    rep_now.add_argument("--top-n", type=int, default=10)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")

    spark = SparkSession.builder.appName(f"salescope-{args.command}").getOrCreate()
    try:
        if args.command == "sales-report":
            reports = sales_report(spark, args.data_dir, args.out_dir, args.top_n)
            for name, frame in reports.items():
                print(f"== {name}")
                frame.show(50, truncate=False)
        elif args.command == "analytics-run":
            analytics_run(spark, args.data_dir, args.top_n).show(truncate=False)
        elif args.command == "ingest":
            stream = streaming.read_order_stream(spark, args.landing)
            trigger = {"availableNow": True} if args.once else None
            if args.dedupe:
                query = streaming.start_dedupe(stream, args.sink, args.checkpoint, trigger=trigger)
            else:
                query = streaming.ingest_orders(stream, args.sink, args.checkpoint, trigger)
            _wait(query)
        elif args.command == "live":
            start, _ = LIVE_REPORTS[args.kind]
            stream = streaming.read_order_stream(spark, args.landing)
            products = read_table(spark, args.data_dir, "products")
            trigger = {"availableNow": True} if args.once else None
            _wait(start(stream, products, args.checkpoint, trigger))
        else:
            _, report = LIVE_REPORTS[args.kind]
            top = [args.top_n] if args.kind == "customers" else []
            frame = report(spark, args.checkpoint, *top)
            frame.show(100, truncate=False)
    except Exception as err:
        print(f"salescope {args.command} failed: {err}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
