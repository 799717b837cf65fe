"""How soon customers return and which days are unusual, on invented orders."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from salescope.operators.customers import customer_return_curve
from salescope.operators.trends import unusual_sales_days

ORDERS = "order_id string, customer_id string, product_id bigint, quantity bigint, order_date timestamp_ntz"
START = dt.datetime(2025, 1, 6, 9)


def _orders(spark, rows):
    return spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)], ORDERS)


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [(1, "Books", 2.0), (2, None, 3.0)]
    return spark.createDataFrame(rows, "product_id bigint, category string, price double")


def test_open_waits_count_as_long_as_they_lasted(spark, catalog):
    days = {"a": [0, 2], "b": [0, 6], "c": [5], "d": [0]}
    rows = [(c, 1, 1, START + dt.timedelta(days=d)) for c, on in days.items() for d in on]
    rows += [("a", 1, 1, START + dt.timedelta(hours=3)), (None, 1, 1, START), ("c", 1, -1, START), ("c", 9, 1, START)]
    rows += [("c", 1, 1, None), ("d", 2, None, START + dt.timedelta(days=1)), ("c", 1, 1, START + dt.timedelta(days=5))]
    rows += [("e", 1, 1, START + dt.timedelta(days=10))]
    got = customer_return_curve(_orders(spark, rows), catalog).collect()
    # Waits after the first purchase: 2 and 6 days until the next, and 5, 10 and 0 days that are still open.
    assert [tuple(r)[:4] for r in got] == [(1, 2, 4, 1), (1, 6, 2, 1)]
    assert [r.return_share for r in got] == pytest.approx([0.25, 1 - 0.75 * 0.5])


def test_later_purchases_share_the_last_number(spark, catalog):
    rows = [("a", 1, 1, START + dt.timedelta(days=d)) for d in (0, 1, 3, 6, 10)]
    got = [tuple(r) for r in customer_return_curve(_orders(spark, rows), catalog, numbers=2).collect()]
    assert [r[:4] for r in got] == [(1, 1, 1, 1), (2, 2, 3, 1), (2, 3, 2, 1), (2, 4, 1, 1)]
    assert got[-1][4] == 1.0
    assert customer_return_curve(_orders(spark, []), catalog).count() == 0


def test_only_planted_days_are_unusual(spark, catalog):
    """Weekends sell three times as much, which is usual; one day has a rush and one has no sales."""
    draw, rows = random.Random(1), []
    for n in range(140):
        day = START + dt.timedelta(days=n)
        units = (900 if day.weekday() > 4 else 300) + draw.randint(-15, 15)
        units = {50: 700, 80: 0}.get(n, units)
        if units:
            rows += [("a", 1, units - 100, day), (None, 1, 100, day + dt.timedelta(hours=14))]
        if n in (3, 100):
            rows.append(("a", 2, 9, day))  # a category that hardly ever sells
    rows += [("a", 1, 10_000, None), ("a", 9, 10_000, START)]
    orders = _orders(spark, rows)
    got = unusual_sales_days(orders.union(orders), catalog).collect()
    assert [(r.category, (r.day - START.date()).days, r.units) for r in got] == [("Books", 50, 700), ("Books", 80, 0)]
    assert got[0].score > 5 and got[1].score < -5
    assert all(math.isclose(r.usual_units, 300, abs_tol=15) for r in got)
    assert unusual_sales_days(_orders(spark, []), catalog).count() == 0
