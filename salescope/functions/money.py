"""Money as exact integer cents.

Prices carry two decimals but are stored as doubles. Summing doubles gives
results that depend on the order rows meet in each partition, so the same
query can differ in its last bits between runs and cluster sizes. Instead,
every price is turned into whole cents once, line revenue is cents times
quantity in 64-bit integers (overflow raises under ANSI mode rather than
wrapping), sums are exact, and each reported amount is one correctly rounded
division back to a double. A sum of cents stays below 2**63 for about 10**13
lines of average value, far beyond a single report's input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def price_cents(price: Column | str) -> Column:
    """Unit price in whole cents (half away from zero); NULL and NaN give NULL."""
    p = F.col(price) if isinstance(price, str) else price
    return F.round(F.when(~F.isnan(p), p) * 100).cast("long")


def revenue_cents(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """Line revenue in cents: price x quantity, NULL if either is NULL."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return price_cents(price) * q.cast("long")


def amount_from_cents(cents: Column | str) -> Column:
    """Cents back to a currency amount as a double (one rounding)."""
    c = F.col(cents) if isinstance(cents, str) else cents
    return c.cast("double") / F.lit(100.0)


def mean_from_cents(sum_cents: Column | str, count: Column | str) -> Column:
    """Mean amount from a cents sum and a count; NULL when the count is 0."""
    s = F.col(sum_cents) if isinstance(sum_cents, str) else sum_cents
    n = F.col(count) if isinstance(count, str) else count
    return F.try_divide(s.cast("double"), (n * 100).cast("double"))
