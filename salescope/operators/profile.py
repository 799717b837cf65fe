"""Profiling: table shapes, NULL counts, column statistics, quantiles.

Each profile is one aggregation pass per table; only the one-row results
reach the driver when a caller collects them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count, column_count`` per table (all rows counted)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    if not parts:
        raise ValueError("no tables given")
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def null_counts(df: DataFrame) -> DataFrame:
    """One row with ``<column>_nulls`` per column, in one pass.

    Only SQL NULL counts; empty strings and NaN do not.
    """
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"{c}_nulls") for c in df.columns])


def describe_columns(columns: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per numeric column.

    ``columns`` pairs a table with one of its column names; each pair gives
    one typed row (``DataFrame.describe`` would return text). Statistics are
    over non-NULL values; ``stddev`` is NULL below two values.
    """
    parts = []
    for df, name in columns:
        c = F.col(f"`{name}`").cast("double")
        parts.append(
            df.agg(
                F.count(c).alias("count"),
                F.avg(c).alias("mean"),
                F.stddev_samp(c).alias("stddev"),
                F.min(c).alias("min"),
                F.max(c).alias("max"),
            ).select(F.lit(name).alias("column_name"), "count", "mean", "stddev", "min", "max")
        )
    if not parts:
        raise ValueError("no columns given")
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def order_date_range(orders: DataFrame) -> DataFrame:
    """Earliest and latest ``order_date`` (both NULL when every date is NULL)."""
    return orders.agg(
        F.min("order_date").alias("earliest_order"), F.max("order_date").alias("latest_order")
    )


def order_summary(orders: DataFrame) -> DataFrame:
    """One row: lines, units, and mean, min and max of non-NULL quantity.

    With no rows the count is 0 and every other value NULL.
    """
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("quantity").alias("total_units"),
        F.try_divide(F.sum("quantity").cast("double"), F.count("quantity").cast("double")).alias(
            "avg_quantity"
        ),
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
    )


def sum_by_key(df: DataFrame, key: str, value: str, alias: str | None = None) -> DataFrame:
    """Sum of ``value`` per ``key`` (NULL key is one group)."""
    return df.groupBy(key).agg(F.sum(value).alias(alias or f"total_{value}"))


def approx_quantiles(
    df: DataFrame,
    column: str,
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    rel_error: float = 0.01,
) -> DataFrame:
    """``prob, value`` rows: values whose rank is within ``rel_error x N`` of
    ``p x N``, from Spark's mergeable quantile sketch (one pass, bounded
    memory per task). NULLs are ignored; each value occurs in the data."""
    accuracy = int(math.ceil(1.0 / rel_error))
    probs = [float(p) for p in probs]
    dtype = df.schema[column].dataType.simpleString()
    # With no non-NULL value the sketch has no answer: one NULL per probability.
    values = F.coalesce(
        F.percentile_approx(F.col(column), probs, accuracy),
        F.array(*[F.lit(None).cast(dtype) for _ in probs]),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("prob"), values.alias("value"))
    return (
        df.agg(pairs.alias("_pairs"))
        .select(F.inline("_pairs"))
        .select(F.col("prob"), F.col("value").cast(dtype).alias("value"))
    )
