"""Report jobs over a dataset folder of order_lines, products and shoppers.

Each function opens the tables it needs from ``data_dir`` and returns the
report as a lazy DataFrame. Parameters default to the values used by the
standard reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import baskets
from salescope.operators import categories as cat
from salescope.operators import customers as cust
from salescope.operators import identities
from salescope.operators import products as prod
from salescope.operators import profile as prof
from salescope.operators import quality as qual
from salescope.operators import sales
from salescope.operators import trends as tr
from salescope.sources.tables import conform_schema, ORDERS_SCHEMA, read_table

# The five catalog categories, in report column order.
CATEGORIES = ("Electronics", "Clothing", "Home", "Sports", "Books")


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines", needs=ORDERS_SCHEMA.names)


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products", needs=("product_id", "category", "price"))


def _both(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _orders(spark, data_dir), _products(spark, data_dir)


# Customer reports


def top_customers_by_revenue(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top n customers by total line revenue, with line count and mean line revenue."""
    return cust.top_customers_by_revenue(*_both(spark, data_dir), n=n)


def top_customers_named(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The top-customers report with each customer's registry name; no ranked customer is lost."""
    o, p = _both(spark, data_dir)
    return cust.top_customers_named(o, p, read_table(spark, data_dir, "shoppers"), n=n)


def customer_revenue_top(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Revenue per customer with orders counted by non-NULL order id, top n."""
    return cust.customer_revenue(*_both(spark, data_dir), n=n)


def customer_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and lines for every (customer, category) pair, largest revenue first."""
    return cust.customer_category_sales(*_both(spark, data_dir))


def customer_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer with a revenue column for each of the five catalog categories."""
    return cust.customer_category_pivot(*_both(spark, data_dir), categories=CATEGORIES)


def customer_profit(spark: SparkSession, data_dir: str, margin: str = "0.3") -> DataFrame:
    """Estimated profit per customer at a fixed margin on revenue."""
    return cust.customer_profit(*_both(spark, data_dir), margin=margin)


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and mean line size per customer, straight from the feed."""
    return cust.customer_order_summary(_orders(spark, data_dir))


def top_customers_detail(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top n customers with count, mean, largest and smallest line revenue."""
    return cust.top_customers_detail(*_both(spark, data_dir), n=n)


def rank_customers(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Top n customers numbered 1..n."""
    return cust.rank_customers(*_both(spark, data_dir), n=n)


def unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct customers in the feed."""
    return cust.unique_customers(_orders(spark, data_dir))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers estimated with a HyperLogLog sketch (1% standard error)."""
    return cust.approx_unique_customers(_orders(spark, data_dir))


def high_value_customers(
    spark: SparkSession, data_dir: str, n: int = 10, above: float = 50_000
) -> DataFrame:
    """Top n customers whose spend exceeds a threshold."""
    return cust.high_value_customers(*_both(spark, data_dir), n=n, above=above)


def format_top_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The top-customers report formatted for display."""
    return cust.format_top_customers(*_both(spark, data_dir), n=n)


# Category reports


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units, lines and averages per category, largest revenue first."""
    return cat.sales_by_category(*_both(spark, data_dir))


def category_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category report with mean line price and distinct products sold."""
    return cat.category_detail(*_both(spark, data_dir))


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's percentage of all revenue."""
    return cat.category_revenue_share(*_both(spark, data_dir))


def categories_by_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category report ordered by line count."""
    return cat.categories_by_order_count(*_both(spark, data_dir))


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values that have sales."""
    return cat.distinct_categories(*_both(spark, data_dir))


def category_buyers(spark: SparkSession, data_dir: str, category: str = "Electronics") -> DataFrame:
    """Distinct customers who bought in one category."""
    return cat.category_buyers(*_both(spark, data_dir), category=category)


def major_categories(spark: SparkSession, data_dir: str, above: float = 100_000) -> DataFrame:
    """Categories whose revenue exceeds a threshold."""
    return cat.major_categories(*_both(spark, data_dir), above=above)


def top_products_by_category(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n products with most revenue in each category."""
    return cat.top_products_by_category(*_both(spark, data_dir), n=n)


def units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product id, straight from the feed."""
    return cat.units_by_product(_orders(spark, data_dir))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand total revenue over all lines."""
    return cat.total_revenue(*_both(spark, data_dir))


# Lines and filters


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with their product's category and price."""
    return sales.enrich_orders(*_both(spark, data_dir))


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with category, price and revenue."""
    return sales.line_revenue(*_both(spark, data_dir))


def orders_since(spark: SparkSession, data_dir: str, start: str = "2025-06-01") -> DataFrame:
    """Lines placed on or after a start date."""
    return sales.orders_since(_orders(spark, data_dir), start)


def large_orders(spark: SparkSession, data_dir: str, min_quantity: int = 5) -> DataFrame:
    """Lines with at least a minimum quantity."""
    return sales.large_orders(_orders(spark, data_dir), min_quantity)


def recent_large_orders(
    spark: SparkSession, data_dir: str, above: int = 2, start: str = "2025-01-01"
) -> DataFrame:
    """Lines above a quantity and on or after a start date."""
    return sales.recent_large_orders(_orders(spark, data_dir), above, start)


def products_by_id(spark: SparkSession, data_dir: str, ids=None) -> DataFrame:
    """Products in ``ids``; by default the five smallest ids plus 42.

    The default list is found with a top-5 query on the catalog, so only
    five ids reach the driver.
    """
    products = _products(spark, data_dir)
    if ids is None:
        smallest = [r[0] for r in products.select("product_id").orderBy("product_id").limit(5).collect()]
        ids = [*smallest, 42]
    return sales.products_by_id(products, ids)


def products_in_category(spark: SparkSession, data_dir: str, category: str = "Electronics") -> DataFrame:
    """Catalog products of one category (exact match)."""
    return sales.in_category(_products(spark, data_dir), category)


def products_matching(spark: SparkSession, data_dir: str, pattern: str = "^[A-M]") -> DataFrame:
    """Catalog products whose name matches a regular expression."""
    return sales.products_matching(_products(spark, data_dir), pattern)


# Trends


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, lines, mean and growth over the previous month with sales."""
    return tr.monthly_trends(*_both(spark, data_dir))


def monthly_trends_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trends computed separately per category."""
    return tr.monthly_trends_by_category(*_both(spark, data_dir))


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of monthly revenue."""
    return tr.cumulative_revenue(*_both(spark, data_dir))


def calendar_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue keyed by calendar year and month number, with growth."""
    return tr.calendar_trends(*_both(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month against the same month one year earlier."""
    return tr.year_over_year(*_both(spark, data_dir))


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month with the highest revenue."""
    return tr.peak_month(*_both(spark, data_dir))


def growth_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose revenue grew over the previous month with sales."""
    return tr.growth_months(*_both(spark, data_dir))


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per quarter number, pooling years."""
    return tr.quarterly_revenue(*_both(spark, data_dir))


def avg_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean month-over-month growth rate."""
    return tr.avg_monthly_growth(*_both(spark, data_dir))


def monthly_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per month straight from the feed."""
    return tr.monthly_order_counts(_orders(spark, data_dir))


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per month, estimated with HyperLogLog sketches."""
    return tr.approx_monthly_customers(_orders(spark, data_dir))


# Profiling and cleaning


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the four dataset tables."""
    names = ("order_lines", "products", "shoppers", "flat_txns")
    return prof.table_shapes({n: read_table(spark, data_dir, n) for n in names})


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every order-feed column, in one pass."""
    return prof.null_counts(_orders(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of quantity and price."""
    o, p = _both(spark, data_dir)
    return prof.describe_columns([(o, "quantity"), (p, "price")])


def order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest order time."""
    return prof.order_date_range(_orders(spark, data_dir))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the feed's lines and quantities."""
    return prof.order_summary(_orders(spark, data_dir))


def quantity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of quantity within 1% rank error."""
    return prof.approx_quantiles(_orders(spark, data_dir), "quantity", (0.25, 0.5, 0.75), 0.01)


def conform_order_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed brought to the declared orders schema."""
    return conform_schema(_orders(spark, data_dir), ORDERS_SCHEMA)


def dedupe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with re-delivered copies removed."""
    return qual.dedupe_order_lines(_orders(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month, how many lines arrived late and the longest delay."""
    return qual.late_arrival_report(_orders(spark, data_dir))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registration cohort, the share of buyers who bought in two or more months."""
    o, p = _both(spark, data_dir)
    return cust.repeat_purchase_rate(o, p, read_table(spark, data_dir, "shoppers"))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and active customers per registration cohort and order month."""
    o, p = _both(spark, data_dir)
    return cust.customer_cohorts(o, p, read_table(spark, data_dir, "shoppers"))


def redelivery_revenue_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, reported revenue with and without re-delivered copies."""
    return qual.redelivery_revenue_effect(*_both(spark, data_dir))


def dataset_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each table that break a data rule."""
    o, p = _both(spark, data_dir)
    return qual.dataset_quality_report(o, p, read_table(spark, data_dir, "shoppers"))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, lines and buyers per customer country."""
    o, p = _both(spark, data_dir)
    return cust.revenue_by_country(o, p, read_table(spark, data_dir, "shoppers"))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and revenue scores of every buying customer."""
    return cust.customer_rfm_scores(*_both(spark, data_dir))


def customer_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers who buy again within a number of days, to tell when one is lost."""
    return cust.customer_return_curve(*_both(spark, data_dir))


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a category sold far more or fewer units than usual."""
    return tr.unusual_sales_days(*_both(spark, data_dir))


def product_popularity_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of units taken by the most popular 1% and 10% of products."""
    return prod.product_popularity_skew(*_both(spark, data_dir))


def stock_cover_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that each product's stock will last at its sales rate of the last 90 days."""
    return prod.stock_cover_report(*_both(spark, data_dir))


def shopping_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baskets that order lines were bought in, with their size and value."""
    return baskets.shopping_baskets(*_both(spark, data_dir))


def frequently_bought_together(spark: SparkSession, data_dir: str, min_share: float = 0.001) -> DataFrame:
    """Pairs of products that many of the same customers buy, with the strength of each link."""
    return baskets.frequently_bought_together(*_both(spark, data_dir), min_share=min_share)


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind each account of the registry."""
    return identities.resolve_customer_identities(read_table(spark, data_dir, "shoppers"))


def recommend_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each customer, the products they have not bought yet that similar customers bought."""
    return baskets.recommend_products(*_both(spark, data_dir), n=n)


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each product expected in the coming four weeks, beside the last four weeks' forecast and sales."""
    return prod.forecast_product_demand(*_both(spark, data_dir))
