"""Column expressions shared by the operators."""

from salescope.functions.money import (
    amount_from_cents,
    mean_from_cents,
    price_cents,
    revenue_cents,
)
from salescope.functions.rates import growth_pct, round_half_up, share_pct

__all__ = [
    "amount_from_cents",
    "mean_from_cents",
    "price_cents",
    "revenue_cents",
    "growth_pct",
    "round_half_up",
    "share_pct",
]
