"""Order lines priced from the catalog, and row filters on the feed.

A *line* is an order-feed row whose ``product_id`` matches a catalog row.
NULL or unknown products drop out; repeated rows count again; zero and
negative quantities (returns) count as given.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.money import amount_from_cents, revenue_cents
from salescope.operators.joins import join_dimension


def enrich_orders(
    orders: DataFrame, products: DataFrame, cols: Sequence[str] = ("category", "price")
) -> DataFrame:
    """Attach catalog columns ``cols`` to every order line (inner join)."""
    dim = products.select("product_id", *cols)
    return join_dimension(orders, dim, "product_id")


def sales_lines(
    orders: DataFrame,
    products: DataFrame,
    cols: Sequence[str] = ("category", "price"),
) -> DataFrame:
    """Lines with ``revenue_cents``: exact price x quantity in cents.

    Reports aggregate ``revenue_cents`` so their sums do not depend on how
    rows are spread over tasks; see :mod:`salescope.functions.money`.
    """
    needed = list(dict.fromkeys([*cols, "price"]))
    dim = products.select("product_id", *needed)
    lines = join_dimension(orders, dim, "product_id", "inner", keep_fact_order=False)
    return lines.withColumn("revenue_cents", revenue_cents("price", "quantity"))


def line_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with its category, price and ``revenue = price x quantity``.

    No discount or tax applies; revenue is NULL when price or quantity is.
    """
    lines = enrich_orders(orders, products)
    return lines.withColumn("revenue", amount_from_cents(revenue_cents("price", "quantity")))


def _as_start(start: str | dt.date | dt.datetime) -> Column:
    """A start bound as a zone-less timestamp literal (a date means midnight)."""
    if isinstance(start, dt.datetime):
        return F.lit(start).cast("timestamp_ntz")
    if isinstance(start, dt.date):
        return F.lit(start).cast("timestamp_ntz")
    return F.lit(str(start)).cast("timestamp_ntz")


def orders_since(orders: DataFrame, start: str | dt.date | dt.datetime) -> DataFrame:
    """Lines placed on or after ``start``; NULL dates never match.

    The bare column is compared with a typed literal, so the predicate is
    pushed into the Parquet scan and skips row groups.
    """
    return orders.filter(F.col("order_date") >= _as_start(start))


def large_orders(orders: DataFrame, min_quantity: int = 5) -> DataFrame:
    """Lines with ``quantity >= min_quantity`` (inclusive)."""
    return orders.filter(F.col("quantity") >= F.lit(min_quantity))


def recent_large_orders(
    orders: DataFrame, above: int, start: str | dt.date | dt.datetime
) -> DataFrame:
    """Lines with ``quantity > above`` (strict) placed on or after ``start``."""
    return orders.filter((F.col("quantity") > F.lit(above)) & (F.col("order_date") >= _as_start(start)))


def products_by_id(products: DataFrame, ids: Iterable[int]) -> DataFrame:
    """Catalog rows whose id is in ``ids``; absent and repeated ids add nothing."""
    wanted = sorted({int(i) for i in ids})
    return products.filter(F.col("product_id").isin(wanted))


def in_category(df: DataFrame, category: str) -> DataFrame:
    """Rows whose ``category`` equals ``category`` exactly (case and spaces matter)."""
    return df.filter(F.col("category") == F.lit(category))


def products_matching(products: DataFrame, pattern: str) -> DataFrame:
    """Catalog rows whose name contains a match of the Java regular expression."""
    return products.filter(F.col("product_name").rlike(pattern))
