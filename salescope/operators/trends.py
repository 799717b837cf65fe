"""Monthly trend reports.

Lines are first reduced to one row per month (or per series and month); the
windows that follow (previous month, running total, same month last year)
run on that small table, never on the order feed. "Previous month" means the
nearest earlier month that has lines. The NULL month (lines without a date)
is its own window partition, so it is never anyone's predecessor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.dates import month_start
from salescope.functions.money import amount_from_cents, mean_from_cents
from salescope.functions.rates import growth_pct
from salescope.operators.sales import enrich_orders, sales_lines


def monthly_sums(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact sums per (``by``..., month) from priced lines.

    Without ``by`` the result has one row per calendar month (a few hundred
    at most), so after the parallel aggregation it is gathered into a single
    partition: its windows and final sort then run in one task with no
    further exchanges. With ``by`` the series stay spread over partitions.
    """
    sums = lines.groupBy(*by, month_start("order_date").alias("month")).agg(
        F.sum("revenue_cents").alias("_cents"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.count("revenue_cents").alias("_priced"),
    )
    return sums if by else sums.repartition(1)


def trends_from_sums(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Month-over-month columns from :func:`monthly_sums` output.

    Keeps the exact ``_cents`` column for callers that rank months.
    """
    series = Window.partitionBy(*by, F.col("month").isNull()).orderBy("month")
    prev = F.lag("_cents").over(series)
    return sums.select(
        *by,
        "month",
        amount_from_cents("_cents").alias("current_revenue"),
        "transaction_count",
        mean_from_cents("_cents", "_priced").alias("avg_transaction_value"),
        amount_from_cents(prev).alias("prev_revenue"),
        growth_pct(F.col("_cents"), prev).alias("mom_growth_pct"),
        "_cents",
    )


TREND_COLUMNS = (
    "month",
    "current_revenue",
    "transaction_count",
    "avg_transaction_value",
    "prev_revenue",
    "mom_growth_pct",
)


def _trend_frame(orders: DataFrame, products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    cols = tuple(dict.fromkeys([*by, "price"]))
    return trends_from_sums(monthly_sums(sales_lines(orders, products, cols=cols), by), by)


def _month_order(by: Sequence[str] = ()) -> list[Column]:
    return [*[F.asc_nulls_first(b) for b in by], F.asc_nulls_first("month")]


def monthly_trends(orders: DataFrame, products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Monthly revenue, lines, mean line revenue and growth over the previous
    month with sales, ascending by month (the NULL month first).

    ``by`` gives one independent series per value, e.g. ``("category",)``.
    """
    frame = _trend_frame(orders, products, by)
    return frame.orderBy(*_month_order(by)).select(*by, *TREND_COLUMNS)


def monthly_trends_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly trends computed separately for each category, sorted by
    category then month; growth never crosses categories."""
    return monthly_trends(orders, products, by=("category",))


def peak_month(orders: DataFrame, products: DataFrame) -> DataFrame:
    """The trend row with the highest revenue; ties go to the earliest month."""
    frame = _trend_frame(orders, products)
    return (
        frame.orderBy(F.desc_nulls_last("_cents"), F.asc_nulls_first("month"))
        .limit(1)
        .select(*TREND_COLUMNS)
    )


def growth_months(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Trend rows whose rounded growth is above 0 (0 and NULL excluded)."""
    frame = _trend_frame(orders, products)
    return (
        frame.filter(F.col("mom_growth_pct") > 0)
        .orderBy(F.asc_nulls_first("month"))
        .select(*TREND_COLUMNS)
    )


def avg_monthly_growth(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Mean of the non-NULL rounded month-over-month growth rates.

    Rates carry two decimals, so they are summed exactly as hundredths and
    divided once.
    """
    frame = _trend_frame(orders, products)
    hundredths = F.round(F.col("mom_growth_pct") * 100).cast("long")
    return frame.agg(
        F.try_divide(
            F.sum(hundredths).cast("double"), (F.count(hundredths) * 100).cast("double")
        ).alias("avg_monthly_growth")
    )


def cumulative_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Running total of monthly revenue in month order; the NULL month first,
    so the last value is all revenue."""
    sums = monthly_sums(sales_lines(orders, products, cols=("price",)))
    running = Window.orderBy(F.asc_nulls_first("month")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sums.select(
        "month",
        amount_from_cents("_cents").alias("current_revenue"),
        amount_from_cents(F.sum("_cents").over(running)).alias("cumulative_revenue"),
    ).orderBy(F.asc_nulls_first("month"))


def calendar_trends(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue keyed by calendar ``year`` and ``month`` number with
    'yyyy-MM' text, the previous month with sales and growth."""
    lines = sales_lines(orders, products, cols=("price",))
    sums = (
        lines.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.sum("revenue_cents").alias("_cents"))
        .repartition(1)
    )
    series = Window.partitionBy(F.col("year").isNull()).orderBy("year", "month")
    prev = F.lag("_cents").over(series)
    year_month = F.when(
        F.col("year").isNotNull(), F.format_string("%04d-%02d", F.col("year"), F.col("month"))
    )
    return sums.select(
        "year",
        "month",
        year_month.alias("year_month"),
        amount_from_cents("_cents").alias("monthly_revenue"),
        amount_from_cents(prev).alias("previous_month_revenue"),
        growth_pct(F.col("_cents"), prev).alias("mom_growth_pct"),
    ).orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))


def year_over_year(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each month beside the same calendar month one year earlier.

    ``prev_year_revenue`` is NULL when that month had no lines; there is no
    fallback to older years.
    """
    sums = monthly_sums(sales_lines(orders, products, cols=("price",)))
    keyed = sums.select(
        "month",
        "_cents",
        F.year("month").alias("year"),
        F.month("month").alias("month_num"),
    )
    last_year = Window.partitionBy("month_num").orderBy("year").rangeBetween(-1, -1)
    prev = F.when(F.col("year").isNotNull(), F.sum("_cents").over(last_year))
    return keyed.select(
        "month",
        amount_from_cents("_cents").alias("current_revenue"),
        "year",
        "month_num",
        amount_from_cents(prev).alias("prev_year_revenue"),
        growth_pct(F.col("_cents"), prev).alias("yoy_growth_pct"),
    ).orderBy(F.asc_nulls_first("month"))


def quarterly_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per quarter number 1..4, pooling years (NULL date: NULL quarter)."""
    lines = sales_lines(orders, products, cols=("price",))
    return lines.groupBy(F.quarter("order_date").alias("quarter")).agg(
        amount_from_cents(F.sum("revenue_cents")).alias("quarterly_revenue")
    )


def monthly_order_counts(orders: DataFrame) -> DataFrame:
    """Lines with an ``order_id`` per month, straight from the feed; ``month``
    is the first instant of the month as a zone-less timestamp."""
    month = month_start("order_date").cast("timestamp_ntz")
    return (
        orders.groupBy(month.alias("month"))
        .agg(F.count("order_id").alias("order_count"))
        .orderBy(F.asc_nulls_first("month"))
    )


def approx_monthly_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per month, estimated with HyperLogLog++."""
    return (
        orders.groupBy(month_start("order_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
        .orderBy(F.asc_nulls_first("month"))
    )


def _median(values: Column) -> Column:
    """The median of an array of numbers."""
    ordered, last = F.array_sort(values), F.size(values) - 1
    middle = F.get(ordered, F.floor(last / 2).cast("int")) + F.get(ordered, F.ceil(last / 2).cast("int"))
    return middle / F.lit(2.0)


def unusual_sales_days(
    orders: DataFrame, products: DataFrame, weeks: int = 4, least_score: float = 5.0, least_usual: int = 20
) -> DataFrame:
    """Days on which a category sold far more or far fewer units than is usual for the weekday and season.

    ``usual_units`` is the median of the same weekday from ``weeks`` weeks before to ``weeks`` weeks
    after, so neither weekends, holiday seasons nor the odd day itself disturb it. ``score`` is the
    distance from it in standard deviations, and days from ``least_score`` on are returned. The deviation comes
    from the median distance of those days, but is at least that of random arrivals (the root of
    the usual units). Days on which fewer than ``least_usual`` units are usual are not judged,
    because a single order stands out there.

    Copies of a line count once and returns subtract. A day without lines has 0 units if it lies
    between a category's first and last one. Lines without a date are left out.
    """
    lines = enrich_orders(orders.where("order_date IS NOT NULL"), products, cols=("category",))
    lines = lines.select("order_id", "category", "quantity", F.col("order_date").cast("date").alias("day"))
    sold = lines.dropDuplicates(["order_id"]).groupBy("category", "day").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")
    )
    # Windows and sorting see one row for each category and day.
    next_day = F.lead("day").over(Window.partitionBy("category").orderBy("day"))
    until = F.coalesce(F.date_sub(next_day, 1), F.col("day"))
    days = sold.withColumn("_until", until).withColumn("_on", F.explode(F.sequence("day", "_until")))
    units = F.when(F.col("_on") == F.col("day"), F.col("units")).otherwise(0)
    daily = days.select("category", F.col("_on").alias("day"), units.alias("units"))
    near = Window.partitionBy("category", F.weekday("day")).orderBy("day").rowsBetween(-weeks, weeks)
    usual = daily.withColumn("_near", F.collect_list("units").over(near))
    usual = usual.withColumn("usual_units", _median(F.col("_near"))).where(F.col("usual_units") >= least_usual)
    distances = F.transform("_near", lambda units: F.abs(units - F.col("usual_units")))
    # A normal distribution's standard deviation is 1.4826 times its median distance from the middle.
    deviation = F.greatest(_median(distances) * 1.4826, F.sqrt("usual_units"))
    return (
        usual.withColumn("score", (F.col("units") - F.col("usual_units")) / deviation)
        .where(F.abs("score") >= least_score)
        .select("category", "day", "units", "usual_units", "score")
        .orderBy("day", F.asc_nulls_first("category"))
    )
