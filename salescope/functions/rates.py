"""Growth rates, shares and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round half away from zero on the shortest decimal form of the value.

    Spark's ``round`` reads a double through its shortest decimal text, so
    1.005 becomes 1.01, which is the behaviour the reports promise.
    """
    return F.round(F.col(c) if isinstance(c, str) else c, scale)


def growth_pct(current_cents: Column, previous_cents: Column) -> Column:
    """(current - previous) / previous x 100, rounded to 2 decimals.

    Both inputs are exact cent sums; the difference times 100 is computed
    exactly in 38-digit decimals (it can pass the 64-bit range for very
    large sums) and the ratio is one division. NULL when previous is NULL
    or 0.
    """
    scaled = (current_cents.cast("decimal(38,0)") - previous_cents.cast("decimal(38,0)")) * 100
    ratio = F.try_divide(
        scaled.cast("double"),
        F.when(previous_cents != 0, previous_cents).cast("double"),
    )
    return round_half_up(ratio, 2)


def share_pct(part_cents: Column, total_cents: Column) -> Column:
    """part / total x 100 rounded to 2 decimals; NULL when total is 0 or NULL.

    The part times 100 is exact in 38-digit decimals, then divided once.
    """
    ratio = F.try_divide(
        (part_cents.cast("decimal(38,0)") * 100).cast("double"),
        F.when(total_cents != 0, total_cents).cast("double"),
    )
    return round_half_up(ratio, 2)
