"""Customer reports: top spenders, per-category breakdowns, profit.

Grouping by customer shuffles once on ``customer_id``. Spark aggregates each
task's rows before the shuffle, so a very active account (or the NULL guest
group) sends one partial row per task, not all of its lines, and no single
task has to hold a hot customer's rows. Top-n reports keep ``orderBy`` next
to ``limit`` so Spark keeps only n rows per task instead of sorting the
whole result.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.money import amount_from_cents, mean_from_cents
from salescope.functions.rates import round_half_up
from salescope.operators.reuse import reuse
from salescope.operators.sales import sales_lines


def _rank_order():
    return (F.desc_nulls_last("_cents"), F.asc_nulls_first("customer_id"))


def customer_sums(lines: DataFrame, extra=()) -> DataFrame:
    """Per-customer exact sums from priced lines: ``_cents``, ``order_count``
    (lines) and ``_priced`` (lines with a revenue), plus ``extra`` aggregates."""
    return lines.groupBy("customer_id").agg(
        F.sum("revenue_cents").alias("_cents"),
        F.count(F.lit(1)).alias("order_count"),
        F.count("revenue_cents").alias("_priced"),
        *extra,
    )


def top_customers_from_lines(lines: DataFrame, n: int = 10, keep_cents: bool = False) -> DataFrame:
    """The top-customers report from priced lines (see :func:`top_customers_by_revenue`)."""
    top = customer_sums(lines).orderBy(*_rank_order()).limit(n)
    cols = [
        "customer_id",
        amount_from_cents("_cents").alias("total_spend"),
        "order_count",
        mean_from_cents("_cents", "_priced").alias("avg_order_value"),
    ]
    return top.select(*cols, *(["_cents"] if keep_cents else []))


def top_customers_by_revenue(orders: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the largest total spend.

    ``total_spend`` sums line revenue (NULL revenue skipped), ``order_count``
    counts lines, ``avg_order_value`` is the mean of non-NULL line revenue.
    NULL spend sorts last; ties go to the smaller ``customer_id``, NULL first.
    """
    return top_customers_from_lines(sales_lines(orders, products, cols=("price",)), n)


def rank_customers(orders: DataFrame, products: DataFrame, n: int = 100) -> DataFrame:
    """Top n customers with a distinct ``rank`` 1..n in report order.

    The window numbers at most n rows, so it runs on one task over a bounded
    input.
    """
    top = top_customers_by_revenue(orders, products, n)
    order = Window.orderBy(
        F.desc_nulls_last("total_spend"), F.asc_nulls_first("customer_id")
    )
    return top.withColumn("rank", F.row_number().over(order)).orderBy("rank")


def high_value_customers(
    orders: DataFrame, products: DataFrame, n: int = 10, above: float = 50_000
) -> DataFrame:
    """Top n customers whose spend exceeds ``above`` (the limit applies first)."""
    top = top_customers_by_revenue(orders, products, n)
    return top.filter(F.col("total_spend") > F.lit(float(above)))


def format_top_customers(orders: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Top n customers for display: ``Spend`` as text like '1,234,567.89'
    and ``Avg_Order`` rounded half up to 2 decimals."""
    top = top_customers_by_revenue(orders, products, n)
    return top.select(
        "customer_id",
        F.format_number(round_half_up("total_spend", 2), 2).alias("Spend"),
        "order_count",
        round_half_up("avg_order_value", 2).alias("Avg_Order"),
    )


def customer_revenue(orders: DataFrame, products: DataFrame, n: int | None = 10) -> DataFrame:
    """Revenue per customer, optionally the top n.

    Unlike the top-customers report, ``order_count`` counts lines with a
    non-NULL ``order_id`` and ``avg_order_value`` divides total revenue by
    that count, so a line with NULL revenue still enters the divisor.
    """
    lines = sales_lines(orders, products, cols=("price",))
    totals = lines.groupBy("customer_id").agg(
        F.sum("revenue_cents").alias("_cents"),
        F.count("order_id").alias("order_count"),
    )
    if n is not None:
        totals = totals.orderBy(*_rank_order()).limit(n)
    return totals.select(
        "customer_id",
        amount_from_cents("_cents").alias("total_revenue"),
        "order_count",
        mean_from_cents("_cents", "order_count").alias("avg_order_value"),
    )


def top_customers_detail(orders: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Top n customers with count, mean, largest and smallest line revenue."""
    totals = customer_sums(
        sales_lines(orders, products, cols=("price",)),
        extra=(F.max("revenue_cents").alias("_max"), F.min("revenue_cents").alias("_min")),
    )
    return (
        totals.orderBy(*_rank_order())
        .limit(n)
        .select(
            "customer_id",
            amount_from_cents("_cents").alias("total_revenue"),
            "order_count",
            mean_from_cents("_cents", "_priced").alias("avg_order_value"),
            amount_from_cents("_max").alias("max_order_value"),
            amount_from_cents("_min").alias("min_order_value"),
        )
    )


def top_customers_named(
    orders: DataFrame, products: DataFrame, customers: DataFrame, n: int = 10
) -> DataFrame:
    """The top-customers report with ``customer_name`` from the registry.

    Registry copies of one customer are identical and count once. Every ranked
    customer is kept; the name is NULL when none matches.
    """
    top = top_customers_by_revenue(orders, products, n)
    names = customers.select("customer_id", F.col("name").alias("customer_name"))
    return (
        top.join(names, "customer_id", "left")
        .dropDuplicates(["customer_id"])
        .select("customer_id", "total_spend", "order_count", "avg_order_value", "customer_name")
        .orderBy(F.desc_nulls_last("total_spend"), F.asc_nulls_first("customer_id"))
    )


def customer_category_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and lines per (customer, category), largest revenue first."""
    lines = sales_lines(orders, products)
    grouped = lines.groupBy("customer_id", "category").agg(
        F.sum("revenue_cents").alias("_cents"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("orders"),
    )
    return grouped.orderBy(
        F.desc_nulls_last("_cents"), F.asc_nulls_first("customer_id"), F.asc_nulls_first("category")
    ).select(
        "customer_id", "category", amount_from_cents("_cents").alias("revenue"), "units", "orders"
    )


def customer_category_pivot(
    orders: DataFrame, products: DataFrame, categories: Sequence[str] | None = None
) -> DataFrame:
    """One row per customer, one revenue column per category, 0 where empty.

    With ``categories`` given, each column is a conditional sum in a single
    aggregation: one shuffle of per-task partial rows on ``customer_id``.
    Without it, Spark's ``pivot`` first runs a job to find the categories
    (refusing more than 10,000) and aggregates twice. Lines of other category
    values (case variants, NULL) feed no column but still give their
    customer a row.
    """
    lines = sales_lines(orders, products)
    if categories is None:
        pivoted = lines.groupBy("customer_id").pivot("category").agg(F.sum("revenue_cents"))
        cats = pivoted.columns[1:]
        pivoted = pivoted.toDF("customer_id", *[f"_c{i}" for i in range(len(cats))])
    else:
        cats = list(categories)
        pivoted = lines.groupBy("customer_id").agg(
            *[
                F.sum(F.when(F.col("category") == F.lit(c), F.col("revenue_cents"))).alias(f"_c{i}")
                for i, c in enumerate(cats)
            ]
        )
    # Categories that differ only in case ('Clothing', 'CLOTHING') name the
    # output columns but are never resolved by name.
    return pivoted.select(
        "customer_id",
        *[amount_from_cents(F.coalesce(F.col(f"_c{i}"), F.lit(0))).alias(c) for i, c in enumerate(cats)],
    )


def customer_profit(
    orders: DataFrame, products: DataFrame, margin: Decimal | str | float = Decimal("0.3")
) -> DataFrame:
    """Estimated profit per customer: the sum of line revenue x ``margin``.

    The margin is taken as an exact decimal fraction, so profit is one
    division of an exact integer and matches the revenue figures.
    """
    m = Decimal(str(margin))
    sign, digits, exponent = m.as_tuple()
    numerator = int(m.scaleb(-exponent)) if exponent < 0 else int(m)
    denominator = 10 ** (-exponent) if exponent < 0 else 1
    lines = sales_lines(orders, products, cols=("price",))
    grouped = lines.groupBy("customer_id").agg(F.sum("revenue_cents").alias("_cents"))
    profit = F.try_divide(
        (F.col("_cents").cast("decimal(38,0)") * F.lit(numerator)).cast("double"),
        F.lit(float(denominator * 100)),
    )
    return grouped.select("customer_id", profit.alias("total_profit"))


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Lines, units and mean line size per customer, straight from the feed.

    No catalog join: unknown products and NULL prices count too.
    """
    grouped = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("quantity").alias("total_quantity"),
        F.try_divide(F.sum("quantity").cast("double"), F.count("quantity").cast("double")).alias(
            "avg_order_size"
        ),
    )
    return grouped.orderBy(F.desc("order_count"), F.asc_nulls_first("customer_id"))


def unique_customers(orders: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL customer ids."""
    return orders.agg(F.count_distinct("customer_id").alias("unique_customers"))


def approx_unique_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers estimated with HyperLogLog++ (relative std. error ``rsd``).

    Each task builds a fixed-size sketch and only sketches are shuffled, so
    memory does not grow with the number of customers or with skew.
    """
    return orders.agg(F.approx_count_distinct("customer_id", rsd).alias("approx_unique_customers"))


def customer_cohorts(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and active customers per registration cohort and order month.

    A customer's cohort is the month of their registration date; customers
    absent from the registry, or registered without a date, form the NULL
    cohort; guest lines (no customer) are left out. Lines are first reduced
    to one row per (customer, month), so a very active account adds one row
    per month to the join with the registry, not its lines.
    """
    lines = sales_lines(orders, products, cols=("price",)).where(F.col("customer_id").isNotNull())
    monthly = lines.groupBy("customer_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.sum("revenue_cents").alias("_cents")
    )
    cohorts = customers.groupBy("customer_id").agg(
        F.trunc(F.min("registration_date"), "month").alias("cohort_month")
    )
    joined = monthly.join(cohorts, "customer_id", "left")
    return (
        joined.groupBy("cohort_month", "order_month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            amount_from_cents(F.sum("_cents")).alias("revenue"),
        )
        .orderBy(F.asc_nulls_first("cohort_month"), F.asc_nulls_first("order_month"))
    )


def repeat_purchase_rate(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per registration cohort: customers who bought, those who bought in two
    or more calendar months, and that share in percent.

    Lines are reduced to one row per (customer, month) before anything else
    is shuffled, so a very active account costs one row per month. Only lines of
    at least one unit are purchases: returns and guests are left out. Customers absent
    from the registry form the NULL cohort.
    """
    lines = sales_lines(orders, products, cols=("price",)).where("customer_id IS NOT NULL AND quantity > 0")
    months = lines.groupBy("customer_id").agg(
        F.count_distinct(F.trunc("order_date", "month")).alias("_months")
    )
    cohorts = customers.groupBy("customer_id").agg(
        F.trunc(F.min("registration_date"), "month").alias("cohort_month")
    )
    grouped = months.join(cohorts, "customer_id", "left").groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("_months") >= 2).alias("repeat_buyers"),
    )
    return grouped.select(
        "cohort_month",
        "buyers",
        "repeat_buyers",
        F.round(F.col("repeat_buyers") * 100.0 / F.col("buyers"), 2).alias("repeat_pct"),
    ).orderBy(F.asc_nulls_first("cohort_month"))


def customer_return_curve(orders: DataFrame, products: DataFrame, numbers: int = 3) -> DataFrame:
    """Share of customers who buy again within a number of days, after their first, second and later purchases.

    It tells from which silence on a customer is unlikely to come back. A purchase is a day
    on which a customer bought at least one unit of a known product. Each one starts a wait
    for the next. Waits that are still open on the feed's last day count for as
    long as they have lasted (the Kaplan-Meier estimate), so recent customers do not look lost.

    Returns a row for each ``purchase_number``, whose largest value ``numbers`` includes all later
    purchases, and each ``days`` after which someone came back: how many were still ``waiting`` then,
    how many ``returned`` on that day, and the ``return_share`` up to it. A very active account
    adds one row a day to the windows, not its lines.
    """
    usable = "customer_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0"
    lines = sales_lines(orders.where(usable), products, cols=("price",))
    purchases = lines.select("customer_id", F.col("order_date").cast("date").alias("day")).distinct()
    own = Window.partitionBy("customer_id").orderBy("day")
    waits = purchases.select(
        F.least(F.row_number().over(own), F.lit(numbers)).alias("purchase_number"),
        F.date_diff(F.lead("day").over(own), "day").alias("_closed"),
        "day",
    )
    # From here on there is a row for each length of a wait and each day on which an open one began.
    opened = F.when(F.col("_closed").isNull(), F.col("day")).alias("_opened")
    counted = waits.groupBy("purchase_number", "_closed", opened).agg(F.count("*").alias("_n"))
    # The latest purchase of all has no next one, so it is among the open waits.
    last_day = F.max("_opened").over(Window.partitionBy())
    lengths = counted.withColumn("days", F.coalesce("_closed", F.date_diff(last_day, "_opened")))
    by_length = lengths.groupBy("purchase_number", "days").agg(
        F.sum("_n").alias("_ended"),
        F.coalesce(F.sum(F.when(F.col("_closed").isNotNull(), F.col("_n"))), F.lit(0)).alias("returned"),
    )
    number = Window.partitionBy("purchase_number")
    curve = by_length.withColumn("waiting", F.sum("_ended").over(number.orderBy(F.desc("days"))))
    stayed_away = F.product(1 - F.col("returned") / F.col("waiting")).over(number.orderBy("days"))
    return (
        curve.withColumn("return_share", 1 - stayed_away)
        .where("returned > 0")
        .select("purchase_number", "days", "waiting", "returned", "return_share")
        .orderBy("purchase_number", "days")
    )


def revenue_by_country(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, lines and buying customers per customer country, largest revenue first.

    Lines are summed per customer before they meet the registry, so a very active account
    adds one row to the join. Guests, customers absent from the registry and those
    without a country form the NULL row.
    """
    sums = customer_sums(sales_lines(orders, products, cols=("price",)))
    countries = customers.groupBy("customer_id").agg(F.min("country").alias("country"))
    grouped = sums.join(countries, "customer_id", "left").groupBy("country").agg(
        F.sum("_cents").alias("_cents"),
        F.sum("order_count").alias("order_count"),
        F.count("customer_id").alias("customer_count"),
    )
    return grouped.orderBy(F.desc_nulls_last("_cents"), F.asc_nulls_first("country")).select(
        "country", amount_from_cents("_cents").alias("total_revenue"), "order_count", "customer_count"
    )


RANGES = 200


def _scored(customers: DataFrame, measure: str, score: str, worse_is_larger: bool = False) -> DataFrame:
    """Add ``score`` from 1 to 5: five times the share of customers that are strictly worse, plus 1.

    The distinct values are split into ranges of about equal size. Counts per range say how
    many customers lie in worse ranges, so no task has to see more than its own range. The
    bounds are fixed numbers, so a value is in the same range whenever it is computed.
    """
    order = F.desc("_value") if worse_is_larger else F.asc("_value")
    counts = customers.groupBy(F.col(measure).alias("_value")).agg(F.count("*").alias("_n"))
    shares = [i / RANGES for i in range(1, RANGES)]
    bounds = counts.agg(F.percentile_approx("_value", shares, 10 * RANGES)).first()[0] or []
    below = F.filter(F.array(*map(F.lit, sorted(set(bounds)))), lambda bound: bound < F.col("_value"))
    ranges = counts.withColumn("_range", F.size(below) * (-1 if worse_is_larger else 1))
    earlier = (Window.unboundedPreceding, -1)
    totals = ranges.groupBy("_range").agg(F.sum("_n").alias("_in_range"))
    totals = totals.select(
        "_range",
        F.coalesce(F.sum("_in_range").over(Window.orderBy("_range").rowsBetween(*earlier)), F.lit(0)).alias("_before"),
        F.sum("_in_range").over(Window.partitionBy()).alias("_all"),
    )
    inside = F.sum("_n").over(Window.partitionBy("_range").orderBy(order).rowsBetween(*earlier))
    worse = ranges.withColumn("_inside", F.coalesce(inside, F.lit(0))).join(totals, "_range")
    value = F.expr("CAST(1 + 5 * (_before + _inside) DIV _all AS int)").alias(score)
    return customers.join(worse.select("_value", value), F.col(measure) == F.col("_value")).drop("_value")


def customer_rfm_scores(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Recency, frequency and revenue of every buying customer, each scored from 1 to 5.

    A purchase is a distinct order line of at least one unit with a customer, a date and a
    known product; a missing price adds nothing. Recency counts days back from the
    latest purchase of all.
    """
    usable = "customer_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0"
    lines = sales_lines(orders.where(usable), products, cols=("price",)).dropDuplicates(["order_id"])
    bought = reuse(
        lines.groupBy("customer_id").agg(
            F.max(F.col("order_date").cast("date")).alias("_last"),
            F.count("*").alias("order_count"),
            F.coalesce(F.sum("revenue_cents"), F.lit(0)).alias("_cents"),
        )
    )
    latest = F.lit(bought.agg(F.max("_last")).first()[0]).cast("date")
    result = bought.withColumn("recency_days", F.date_diff(latest, "_last"))
    result = _scored(result, "recency_days", "recency_score", worse_is_larger=True)
    result = _scored(_scored(result, "order_count", "frequency_score"), "_cents", "monetary_score")
    return result.select(
        "customer_id",
        "recency_days",
        "order_count",
        amount_from_cents("_cents").alias("total_revenue"),
        "recency_score",
        "frequency_score",
        "monetary_score",
    )


def customer_totals_from_sums(sums: DataFrame) -> DataFrame:
    """Report columns from per-customer ``_cents``, ``order_count``, ``_priced``."""
    return sums.select(
        "customer_id",
        amount_from_cents("_cents").alias("total_spend"),
        "order_count",
        mean_from_cents("_cents", "_priced").alias("avg_order_value"),
    )


def top_from_sums(sums: DataFrame, n: int = 10) -> DataFrame:
    """The top-n report from per-customer running sums (used by streaming)."""
    return customer_totals_from_sums(sums.orderBy(*_rank_order()).limit(n)).orderBy(
        F.desc_nulls_last("total_spend"), F.asc_nulls_first("customer_id")
    )


__all__ = [
    "approx_unique_customers",
    "customer_cohorts",
    "customer_sums",
    "customer_category_pivot",
    "customer_category_sales",
    "customer_order_summary",
    "customer_profit",
    "customer_rfm_scores",
    "customer_return_curve",
    "customer_revenue",
    "format_top_customers",
    "high_value_customers",
    "rank_customers",
    "repeat_purchase_rate",
    "revenue_by_country",
    "top_customers_by_revenue",
    "top_customers_detail",
    "top_customers_from_lines",
    "top_from_sums",
    "top_customers_named",
    "unique_customers",
]
