"""Structured Streaming jobs over an arriving order feed."""

from salescope.streaming.orders import (
    read_deduped,
    ingest_orders,
    current_sums,
    maintain_sums,
    read_order_stream,
    start_category_sales,
    start_dedupe,
    start_monthly_trends,
    start_top_customers,
    category_sales_report,
    monthly_trends_report,
    top_customers_report,
)

__all__ = [
    "read_deduped",
    "ingest_orders",
    "current_sums",
    "maintain_sums",
    "read_order_stream",
    "start_category_sales",
    "start_dedupe",
    "start_monthly_trends",
    "start_top_customers",
    "category_sales_report",
    "monthly_trends_report",
    "top_customers_report",
]
