"""Category reports.

Categories are compared as stored: 'Books' and 'Books  ' are two groups and
NULL is one. The number of categories is small, so whole-table windows over
the aggregated categories run on one task over a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.money import amount_from_cents, mean_from_cents
from salescope.functions.rates import round_half_up, share_pct
from salescope.operators.sales import in_category, sales_lines

def _revenue_order():
    return (F.desc_nulls_last("_cents"), F.asc_nulls_first("category"))


def category_sums(lines: DataFrame) -> DataFrame:
    """Exact per-category sums from priced lines (one shuffle on ``category``)."""
    return lines.groupBy("category").agg(
        F.sum("revenue_cents").alias("_cents"),
        F.sum("quantity").alias("total_units_sold"),
        F.count(F.lit(1)).alias("order_count"),
        F.count("revenue_cents").alias("_priced"),
        F.count("quantity").alias("_qty_n"),
    )


def _avg_units(sum_col: str = "total_units_sold", n_col: str = "_qty_n"):
    return round_half_up(
        F.try_divide(F.col(sum_col).cast("double"), F.col(n_col).cast("double")), 2
    )


def category_report_from_sums(sums: DataFrame) -> DataFrame:
    """Report columns from :func:`category_sums` output (also used by streaming)."""
    return sums.select(
        "category",
        amount_from_cents("_cents").alias("total_revenue"),
        "total_units_sold",
        "order_count",
        mean_from_cents("_cents", "_priced").alias("avg_order_value"),
        _avg_units().alias("avg_units_per_order"),
        "_cents",
    )


def sales_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units, lines and averages per category, largest revenue first.

    ``avg_order_value`` is the mean non-NULL line revenue;
    ``avg_units_per_order`` the mean non-NULL quantity, rounded to 2 decimals.
    """
    report = category_report_from_sums(category_sums(sales_lines(orders, products)))
    return report.orderBy(*_revenue_order()).drop("_cents")


def categories_by_order_count(orders: DataFrame, products: DataFrame) -> DataFrame:
    """The category report ordered by line count, ties by category (NULL first)."""
    report = category_report_from_sums(category_sums(sales_lines(orders, products)))
    return report.orderBy(F.desc("order_count"), F.asc_nulls_first("category")).drop("_cents")


def major_categories(orders: DataFrame, products: DataFrame, above: float = 100_000) -> DataFrame:
    """Categories whose total revenue exceeds ``above`` (a HAVING filter)."""
    report = category_report_from_sums(category_sums(sales_lines(orders, products)))
    return (
        report.filter(F.col("total_revenue") > F.lit(float(above)))
        .orderBy(*_revenue_order())
        .drop("_cents")
    )


def category_revenue_share(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's percentage of all revenue, beside revenue, units and lines."""
    sums = category_sums(sales_lines(orders, products))
    everything = Window.partitionBy()
    return (
        sums.withColumn("_total", F.sum("_cents").over(everything))
        .orderBy(*_revenue_order())
        .select(
            "category",
            amount_from_cents("_cents").alias("total_revenue"),
            share_pct(F.col("_cents"), F.col("_total")).alias("revenue_pct"),
            "total_units_sold",
            "order_count",
        )
    )


def category_detail(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Category report with mean line price and distinct products sold.

    Lines are first reduced per (category, product): every row of that
    result is one distinct product, so ``unique_products`` is a plain count
    of a small table instead of a distinct aggregate over all lines.
    """
    lines = sales_lines(orders, products).withColumn(
        "_price_cents", F.round(F.col("price") * 100).cast("long")
    )
    per_product = lines.groupBy("category", "product_id").agg(
        F.sum("revenue_cents").alias("_cents"),
        F.sum("quantity").alias("_qty"),
        F.count(F.lit(1)).alias("_lines"),
        F.count("quantity").alias("_qty_n"),
        F.sum("_price_cents").alias("_price_cents"),
        F.count("_price_cents").alias("_price_n"),
    )
    per_category = per_product.groupBy("category").agg(
        F.sum("_cents").alias("_cents"),
        F.sum("_qty").alias("total_quantity"),
        F.sum("_lines").alias("order_count"),
        F.sum("_qty_n").alias("_qty_n"),
        F.sum("_price_cents").alias("_price_cents"),
        F.sum("_price_n").alias("_price_n"),
        F.count("product_id").alias("unique_products"),
    )
    return per_category.orderBy(*_revenue_order()).select(
        "category",
        amount_from_cents("_cents").alias("total_revenue"),
        "total_quantity",
        "order_count",
        mean_from_cents("_price_cents", "_price_n").alias("avg_price"),
        _avg_units("total_quantity", "_qty_n").alias("avg_units_per_order"),
        "unique_products",
    )


def top_products_by_category(orders: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The n products with the most revenue in each category.

    ``rank`` is 1..n within a category (ties by the smaller ``product_id``);
    NULL revenue ranks last and the NULL category is one group. Products
    are aggregated first, and the per-category limit is applied inside
    each task before the shuffle (a partial window group limit), so a
    category never sends all of its products to one task.
    """
    lines = sales_lines(orders, products, cols=("category", "product_name", "price"))
    per_product = lines.groupBy("category", "product_id", "product_name").agg(
        F.sum("revenue_cents").alias("_cents"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )
    order = Window.partitionBy("category").orderBy(F.desc_nulls_last("_cents"), F.asc("product_id"))
    ranked = per_product.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.orderBy(F.asc_nulls_first("category"), "rank").select(
        "category",
        "rank",
        "product_id",
        "product_name",
        amount_from_cents("_cents").alias("revenue"),
        "units",
        "lines",
    )


def distinct_categories(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Category values that have at least one line (NULL once, if present)."""
    return sales_lines(orders, products).select("category").distinct()


def category_buyers(orders: DataFrame, products: DataFrame, category: str = "Electronics") -> DataFrame:
    """Distinct customers with a line in ``category`` (exact match).

    The category test is on a catalog column, so Spark applies it to the
    catalog before the join and only matching products are broadcast.
    """
    lines = in_category(sales_lines(orders, products), category)
    return lines.select("customer_id").distinct()


def units_by_product(orders: DataFrame) -> DataFrame:
    """Units per ``product_id`` straight from the feed (unknown ids included)."""
    return orders.groupBy("product_id").agg(F.sum("quantity").alias("total_quantity"))


def total_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Grand total revenue over all lines (NULL revenue skipped)."""
    lines = sales_lines(orders, products, cols=("price",))
    return lines.agg(amount_from_cents(F.sum("revenue_cents")).alias("total_revenue"))
