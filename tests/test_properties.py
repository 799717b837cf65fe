"""Random small feeds against a plain-Python statement of the reports.

Feeds mix NULL customers, products, quantities and dates, returns (zero and
negative quantities), repeated rows and products missing from the catalog.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salescope.operators import categories, customers, trends
from tests.fixtures import orders, products

CATALOG = [(1, "A", "X", 10.25), (2, "B", "Y", 3.99), (3, "C", None, 0.0), (4, "D", "x", None), (5, "E", "X", 499.99)]

line = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.integers(1, 7)),
    st.one_of(st.none(), st.integers(-2, 9)),
    st.one_of(st.none(), st.dates(dt.date(2023, 11, 1), dt.date(2024, 6, 30))),
)
feed = st.lists(line, min_size=0, max_size=40).flatmap(
    lambda rows: st.just(rows + rows[: len(rows) // 3])
)


def _lines(rows):
    prices = {p[0]: (p[2], p[3]) for p in CATALOG}
    out = []
    for cust, prod, qty, day in rows:
        if prod in prices:
            category, price = prices[prod]
            revenue = None if price is None or qty is None else Decimal(str(price)) * qty
            out.append((cust, category, qty, day, revenue))
    return out


def _spark_feed(spark, rows):
    data = [
        (i, c, p, q, None if d is None else dt.datetime(d.year, d.month, d.day, 12))
        for i, (c, p, q, d) in enumerate(rows)
    ]
    return orders(spark, data)


def _mean(values):
    values = [v for v in values if v is not None]
    return float(sum(values) / len(values)) if values else None


def _round2(x):
    return None if x is None else float(Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP))


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=feed)
def test_top_customers(spark, rows):
    lines = _lines(rows)
    groups = {}
    for cust, _, _, _, revenue in lines:
        groups.setdefault(cust, []).append(revenue)
    expected = []
    for cust, revs in groups.items():
        known = [r for r in revs if r is not None]
        total = sum(known) if known else None
        expected.append((cust, None if total is None else float(total), len(revs), _mean(revs)))
    expected.sort(key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is not None, r[0] or 0))
    got = [tuple(r) for r in customers.top_customers_by_revenue(_spark_feed(spark, rows), products(spark, CATALOG), 3).collect()]
    assert got == expected[:3]


@SETTINGS
@given(rows=feed)
def test_sales_by_category(spark, rows):
    groups = {}
    for _, category, qty, _, revenue in _lines(rows):
        groups.setdefault(category, []).append((qty, revenue))
    expected = {}
    for category, items in groups.items():
        revs = [r for _, r in items if r is not None]
        qtys = [q for q, _ in items if q is not None]
        expected[category] = (
            float(sum(revs)) if revs else None,
            sum(qtys) if qtys else None,
            len(items),
            _mean([r for _, r in items]),
            _round2(sum(qtys) / len(qtys)) if qtys else None,
        )
    got = {r[0]: tuple(r[1:]) for r in categories.sales_by_category(_spark_feed(spark, rows), products(spark, CATALOG)).collect()}
    assert got == expected


@SETTINGS
@given(rows=feed)
def test_monthly_trends(spark, rows):
    months = {}
    for _, _, _, day, revenue in _lines(rows):
        key = None if day is None else dt.date(day.year, day.month, 1)
        months.setdefault(key, []).append(revenue)
    expected = []
    prev = None
    for key in sorted(months, key=lambda m: (m is not None, m or dt.date.min)):
        revs = months[key]
        known = [r for r in revs if r is not None]
        current = sum(known) if known else None
        before = None if key is None else prev
        growth = None
        if current is not None and before not in (None, 0):
            growth = _round2(float((current - before) * 100) / float(before))
        expected.append(
            (key, None if current is None else float(current), len(revs), _mean(revs),
             None if before is None else float(before), growth)
        )
        if key is not None:
            prev = current
    got = [tuple(r) for r in trends.monthly_trends(_spark_feed(spark, rows), products(spark, CATALOG)).collect()]
    assert got == expected


@SETTINGS
@given(rows=feed)
def test_cumulative_revenue(spark, rows):
    months = {}
    for _, _, _, day, revenue in _lines(rows):
        key = None if day is None else dt.date(day.year, day.month, 1)
        months.setdefault(key, []).append(revenue)
    expected, running = [], Decimal(0)
    for key in sorted(months, key=lambda m: (m is not None, m or dt.date.min)):
        known = [r for r in months[key] if r is not None]
        current = sum(known) if known else None
        running += current or 0
        seen_any = any(r is not None for k in months if (k is None or (key is not None and k <= key)) for r in months[k])
        expected.append((key, None if current is None else float(current), float(running) if seen_any else None))
    got = [tuple(r) for r in trends.cumulative_revenue(_spark_feed(spark, rows), products(spark, CATALOG)).collect()]
    assert got == expected


@SETTINGS
@given(rows=feed)
def test_category_revenue_share(spark, rows):
    groups = {}
    for _, category, qty, _, revenue in _lines(rows):
        groups.setdefault(category, []).append((qty, revenue))
    sums = {c: sum((r for _, r in items if r is not None), Decimal(0)) for c, items in groups.items()}
    known = {c: any(r is not None for _, r in items) for c, items in groups.items()}
    total = sum(sums.values(), Decimal(0))
    expected = {}
    for category, items in groups.items():
        revenue = float(sums[category]) if known[category] else None
        share = None
        if known[category] and any(known.values()) and total != 0:
            share = _round2(float(sums[category] * 100) / float(total))
        qtys = [q for q, _ in items if q is not None]
        expected[category] = (revenue, share, sum(qtys) if qtys else None, len(items))
    got = {
        r[0]: tuple(r[1:])
        for r in categories.category_revenue_share(_spark_feed(spark, rows), products(spark, CATALOG)).collect()
    }
    assert got == expected
