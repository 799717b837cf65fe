"""The 500-order demo dataset with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from salescope.operators import categories, customers, trends
from tests.fixtures import demo_orders, demo_products


@pytest.fixture(scope="module")
def demo(spark):
    return demo_orders(spark), demo_products(spark)


def test_top_five_customers(demo):
    rows = customers.top_customers_by_revenue(*demo, n=5).collect()
    got = [(r.customer_id, round(r.total_spend, 2), r.order_count, round(r.avg_order_value, 2)) for r in rows]
    assert got == [
        (4, 60973.75, 25, 2438.95),
        (8, 52719.00, 25, 2108.76),
        (12, 36584.25, 25, 1463.37),
        (16, 26359.50, 25, 1054.38),
        (9, 19948.75, 25, 797.95),
    ]


def test_sales_by_category(demo):
    rows = categories.sales_by_category(*demo).collect()
    got = [(r.category, round(r.total_revenue, 2), r.total_units_sold, r.order_count) for r in rows]
    assert got == [
        ("Electronics", 247194.39, 561, 187),
        ("Clothing", 30174.34, 566, 188),
        ("Books", 3383.27, 373, 125),
    ]
    assert round(sum(r[1] for r in got), 2) == 280752.00
    assert sum(r[2] for r in got) == 1500


def test_monthly_trends(demo):
    rows = trends.monthly_trends(*demo).collect()
    got = [(r.month, round(r.current_revenue, 2), r.transaction_count, r.mom_growth_pct) for r in rows]
    assert got == [
        (dt.date(2023, 1, 1), 88210.35, 155, None),
        (dt.date(2023, 2, 1), 76962.80, 140, -12.75),
        (dt.date(2023, 3, 1), 88707.35, 155, 15.26),
        (dt.date(2023, 4, 1), 26871.50, 50, -69.71),
    ]


def test_revenue_has_one_total(demo):
    """Customers, categories, months, the pivot and the running total agree."""
    total = categories.total_revenue(*demo).first()[0]
    by_customer = sum(r.total_revenue for r in customers.customer_revenue(*demo, n=None).collect())
    by_category = sum(r.total_revenue for r in categories.sales_by_category(*demo).collect())
    by_month = sum(r.current_revenue for r in trends.monthly_trends(*demo).collect())
    pivot = customers.customer_category_pivot(*demo, categories=["Electronics", "Clothing", "Books"])
    by_pivot = sum(sum(r[1:]) for r in pivot.collect())
    running = trends.cumulative_revenue(*demo).collect()[-1].cumulative_revenue
    for value in (by_customer, by_category, by_month, by_pivot, running):
        assert value == pytest.approx(total, rel=1e-12)
    assert total == pytest.approx(280752.00)
