"""Product reports for buyers: how skewed demand is, how long stock lasts and what will sell."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.operators.reuse import reuse


def product_popularity_skew(orders: DataFrame, products: DataFrame, top_pcts: Sequence[int] = (1, 10)) -> DataFrame:
    """Share of all units taken by the most popular ``top_pcts`` percent of products.

    A product without lines has 0 units and counts towards the number of products.
    Products are first counted per number of units, so the running count that finds
    the top ones covers distinct numbers, not products.
    """
    sold = orders.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    units = products.select("product_id").join(sold, "product_id", "left")
    counted = units.groupBy(F.coalesce("units", F.lit(0)).alias("units")).agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("units")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = counted.select(
        "units", "n", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above"), F.sum("n").over(everything).alias("all")
    )
    pcts = ranked.withColumn("top_pct", F.explode(F.array(*map(F.lit, top_pcts))))
    wanted = F.expr("(all * top_pct + 99) DIV 100")
    taken = F.greatest(F.lit(0), F.least("n", wanted - F.col("above")))
    result = pcts.groupBy("top_pct").agg(
        F.max(wanted).alias("product_count"),
        F.sum(taken * F.col("units")).alias("top_units"),
        F.sum(F.col("n") * F.col("units")).alias("total_units"),
    )
    share = F.try_divide(F.col("top_units").cast("double"), F.col("total_units").cast("double"))
    return result.withColumn("unit_share", share).orderBy("top_pct")


def stock_cover_report(orders: DataFrame, products: DataFrame, days: int = 90) -> DataFrame:
    """Days that each product's stock lasts at its sales rate of the last ``days`` days.

    The period ends with the day of the latest order. Copies of a line count once and
    returns subtract. Cover is NULL for unknown stock and for products without net sales;
    those come last.
    """
    latest = orders.agg(F.max("order_date").cast("date")).first()[0]
    start = F.date_sub(F.lit(latest).cast("date"), days - 1).cast("timestamp_ntz")
    recent = orders.where(F.col("order_date") >= start).select("order_id", "product_id", "quantity")
    sold = recent.dropDuplicates(["order_id"]).groupBy("product_id").agg(F.sum("quantity").alias("_units"))
    units = F.coalesce("_units", F.lit(0)).cast("bigint")
    cover = F.when(units > 0, (F.col("stock") * days).cast("double") / units.cast("double"))
    return (
        products.join(sold, "product_id", "left")
        .select("product_id", "product_name", "category", "stock", units.alias("units_sold"), cover.alias("days_of_cover"))
        .orderBy(F.asc_nulls_last("days_of_cover"), "product_id")
    )


PERIODS_A_YEAR = 13  # of 28 days


def _expected_units(totals: dict[int, int], first: int) -> float:
    """The units of all products in the period before ``first``, periods being numbered back in time.

    It is the last period's total, changed halfway as a year ago: by the root of the growth from
    the same period of last year to the next. The oldest period may be incomplete.
    """
    ago, then = totals.get(first + PERIODS_A_YEAR, 0), totals.get(first + PERIODS_A_YEAR - 1, 0)
    growth = math.sqrt(then / ago) if min(ago, then) > 0 and first + PERIODS_A_YEAR < max(totals) else 1.0
    return max(totals.get(first, 0), 0) * growth


def forecast_product_demand(
    orders: DataFrame, products: DataFrame, days: int = 28, fading: float = 0.97
) -> DataFrame:
    """Units that each product should sell in the next ``days`` days, and in the last ones, which tests the forecast.

    A product gets its share of the units that all products should sell. Its share is taken
    over the whole history, because one period's sales of a single product are mostly chance;
    each period counts ``fading`` times as much as the next. A period's forecast uses earlier lines only.

    Returns ``product_id``, ``period_start``, ``forecast_units`` and ``units_sold``, null for the
    next period. Copies of a line count once and returns subtract. Without any dated line of a known
    product there is no period, and no rows.
    """
    lines = orders.where("order_date IS NOT NULL").join(products.select("product_id"), "product_id", "left_semi")
    latest = lines.agg(F.max(F.col("order_date").cast("date"))).first()[0]
    back = F.floor(F.date_diff(F.lit(latest).cast("date"), F.col("order_date").cast("date")) / days).cast("int")
    lines = lines.select("order_id", "product_id", "quantity", back.alias("back")).dropDuplicates(["order_id"])
    sold = reuse(lines.groupBy("product_id", "back").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
    # One number for each period of the history.
    totals = {r.back: r.units for r in sold.groupBy("back").agg(F.sum("units").alias("units")).collect()}

    columns = {}
    for period, first in (("last", 1), ("next", 0)):
        weights = {k: fading ** (k - first) for k in totals if k >= first}
        everything = sum(w * totals[k] for k, w in weights.items())
        scale = _expected_units(totals, first) / everything if everything > 0 else 0.0
        faded = F.sum(F.when(F.col("back") >= first, F.col("units") * F.pow(F.lit(fading), F.col("back") - first)))
        columns[period] = F.greatest(F.coalesce(faded, F.lit(0.0)) * scale, F.lit(0.0))
    of_product = sold.groupBy("product_id").agg(
        *(column.alias(period) for period, column in columns.items()),
        F.sum(F.when(F.col("back") == 0, F.col("units"))).alias("units"),
    )
    start = F.date_sub(F.lit(latest).cast("date"), days - 1)
    none = F.lit(0.0)
    last = F.struct(
        start.alias("period_start"),
        F.coalesce("last", none).alias("forecast_units"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units_sold"),
    )
    following = F.struct(
        F.date_add(start, days).alias("period_start"),
        F.coalesce("next", none).alias("forecast_units"),
        F.lit(None).cast("bigint").alias("units_sold"),
    )
    rows = products.select("product_id").join(of_product, "product_id", "left")
    rows = rows.select("product_id", F.explode(F.array(last, following)).alias("period")).select("product_id", "period.*")
    return rows.where("period_start IS NOT NULL")
