"""Reports over nine made-up order lines, with results worked out by hand.

The feed holds a guest's line twice, a return, an unknown product, a missing price, a
line without a date and one that arrives two days late.
"""

from __future__ import annotations

import datetime as dt

import pytest

from salescope.plans import dataset_reports
from salescope.sources import CUSTOMERS_SCHEMA, ORDER_LINES_SCHEMA, PRODUCTS_SCHEMA

JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))
DEC = dt.date(2023, 12, 1)


def _line(order, customer, product, quantity, day, delay=dt.timedelta(minutes=5)):
    placed = day and dt.datetime(2024, *day)
    return order, customer, product, quantity, placed, (placed or dt.datetime(2024, 4, 1)) + delay


O1 = _line("o1", "c1", 1, 2, (1, 5))  # 20.00
O2 = _line("o2", "c1", 2, 4, (1, 20))  # 10.00
O3 = _line("o3", "c2", 1, 1, (2, 1), dt.timedelta(days=2))  # 10.00
O4 = _line("o4", None, 2, 2, (2, 10))  # 5.00, delivered twice
O5 = _line("o5", "c2", 3, 1, (2, 11))  # no price
O6 = _line("o6", "c3", 9, 1, (2, 12))  # unknown product
O7 = _line("o7", "c1", 1, -1, (3, 2))  # -10.00
O8 = _line("o8", "c3", 4, 3, None)  # 3.00
ORDERS = [O1, O2, O3, O4, O4, O5, O6, O7, O8]
LAMP = (1, "Lamp", "Electronics", 10.0, 7, None)
NOVEL = (2, "Novel", "Books", 2.5, None, 4.0)
RADIO = (3, "Radio", "Electronics", None, 1, 1.0)
MISC = (4, "Misc", None, 1.0, 0, None)
BO = ("c2", "Bo", "b@x.org", "Y", "Spain", dt.date(2023, 12, 31), 31)
SHOPPERS = [
    ("c1", "Ann", "A@x.org", "Y", "France", dt.date(2024, 1, 2), 30),
    BO,
    BO,
    ("c4", "Di", " a@x.ORG", "Y", None, None, None),
]

EXPECTED = {
    "large_orders": ({"min_quantity": 4}, [O2]),
    "recent_large_orders": ({"above": 1, "start": "2024-02-01"}, [O4, O4]),
    "orders_since": ({"start": "2024-02-12"}, [O6, O7]),
    "products_by_id": ({"ids": [3, 1, 8]}, [LAMP, RADIO]),
    "products_in_category": ({"category": "Electronics"}, [LAMP, RADIO]),
    "products_matching": ({"pattern": "^[A-M]"}, [LAMP, MISC]),
    "high_value_customers": ({"above": 9}, [("c1", 20.0, 3, 20 / 3), (None, 10.0, 2, 5.0), ("c2", 10.0, 2, 10.0)]),
    "major_categories": ({"above": 10}, [("Books", 20.0, 8, 3, 20 / 3, 2.67), ("Electronics", 20.0, 3, 4, 20 / 3, 0.75)]),
    "format_top_customers": ({"n": 2}, [("c1", "20.00", 3, 6.67), (None, "10.00", 2, 5.0)]),
    "top_customers_named": (
        {},
        [("c1", 20.0, 3, 20 / 3, "Ann"), (None, 10.0, 2, 5.0, None), ("c2", 10.0, 2, 10.0, "Bo"), ("c3", 3.0, 1, 3.0, None)],
    ),
    "customer_category_sales": (
        {},
        [
            (None, "Books", 10.0, 4, 2),
            ("c1", "Books", 10.0, 4, 1),
            ("c1", "Electronics", 10.0, 1, 2),
            ("c2", "Electronics", 10.0, 2, 2),
            ("c3", None, 3.0, 3, 1),
        ],
    ),
    "customer_profit": ({"margin": "0.3"}, [(None, 3.0), ("c1", 6.0), ("c2", 3.0), ("c3", 0.9)]),
    "category_buyers": ({}, [("c1",), ("c2",)]),
    "top_customers_detail": ({"n": 2}, [("c1", 20.0, 3, 20 / 3, 20.0, -10.0), (None, 10.0, 2, 5.0, 5.0, 5.0)]),
    "category_detail": (
        {},
        [("Books", 20.0, 8, 3, 2.5, 2.67, 1), ("Electronics", 20.0, 3, 4, 10.0, 0.75, 2), (None, 3.0, 3, 1, 1.0, 3.0, 1)],
    ),
    "calendar_trends": (
        {},
        [
            (None, None, None, 3.0, None, None),
            (2024, 1, "2024-01", 30.0, None, None),
            (2024, 2, "2024-02", 20.0, 30.0, -33.33),
            (2024, 3, "2024-03", -10.0, 20.0, -150.0),
        ],
    ),
    "peak_month": ({}, [(JAN, 30.0, 2, 15.0, None, None)]),
    "categories_by_order_count": (
        {},
        [("Electronics", 20.0, 3, 4, 20 / 3, 0.75), ("Books", 20.0, 8, 3, 20 / 3, 2.67), (None, 3.0, 3, 1, 3.0, 3.0)],
    ),
    "order_date_range": ({}, [(dt.datetime(2024, 1, 5), dt.datetime(2024, 3, 2))]),
    "late_arrival_report": ({}, [(None, 1, 0, 0.0, None), (JAN, 2, 0, 0.0, 0.08), (FEB, 5, 1, 20.0, 48.0), (MAR, 1, 0, 0.0, 0.08)]),
    "customer_cohorts": ({}, [(None, None, 1, 3.0), (DEC, FEB, 1, 10.0), (JAN, JAN, 1, 30.0), (JAN, MAR, 1, -10.0)]),
    "top_products_by_category": (
        {},
        [
            (None, 1, 4, "Misc", 3.0, 3, 1),
            ("Books", 1, 2, "Novel", 20.0, 8, 3),
            ("Electronics", 1, 1, "Lamp", 20.0, 2, 3),
            ("Electronics", 2, 3, "Radio", None, 1, 1),
        ],
    ),
    # The return in March is no second purchase.
    "repeat_purchase_rate": ({}, [(None, 1, 0, 0.0), (DEC, 1, 0, 0.0), (JAN, 1, 0, 0.0)]),
    "revenue_by_country": ({}, [("France", 20.0, 3, 1), (None, 13.0, 3, 1), ("Spain", 10.0, 2, 1)]),
    "redelivery_revenue_effect": (
        {},
        [(None, 3.0, 3.0, 1, 0), (JAN, 30.0, 30.0, 2, 0), (FEB, 20.0, 15.0, 4, 1), (MAR, -10.0, -10.0, 1, 0)],
    ),
    "product_popularity_skew": ({}, [(1, 1, 8, 14, 8 / 14), (10, 1, 8, 14, 8 / 14)]),
    "stock_cover_report": (
        {},
        [
            (3, "Radio", "Electronics", 1, 1, 90.0),
            (1, "Lamp", "Electronics", 7, 2, 315.0),
            (2, "Novel", "Books", None, 6, None),
            (4, "Misc", None, 0, 0, None),
        ],
    ),
    "customer_rfm_scores": ({}, [("c1", 22, 2, 30.0, 1, 1, 3), ("c2", 0, 2, 10.0, 3, 1, 1)]),
    "dataset_quality_report": (
        {},
        [
            ("order_lines", "missing_order_date", 9, 1),
            ("order_lines", "missing_product", 9, 0),
            ("order_lines", "missing_quantity", 9, 0),
            ("order_lines", "non_positive_quantity", 9, 1),
            ("order_lines", "repeated_row", 9, 1),
            ("order_lines", "unknown_customer", 9, 2),
            ("order_lines", "unknown_product", 9, 1),
            ("products", "missing_category", 4, 1),
            ("products", "missing_price", 4, 1),
            ("products", "non_positive_price", 4, 0),
            ("products", "odd_category", 4, 0),
            ("shoppers", "repeated_row", 4, 1),
            ("shoppers", "shared_email", 4, 2),
        ],
    ),
}
# Reports whose order of rows is not part of the result.
UNORDERED = {
    "large_orders",
    "recent_large_orders",
    "orders_since",
    "products_by_id",
    "products_in_category",
    "products_matching",
    "customer_profit",
    "category_buyers",
    "customer_rfm_scores",
    "dataset_quality_report",
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    tables = {
        "order_lines": (ORDERS, ORDER_LINES_SCHEMA),
        "products": ([LAMP, NOVEL, RADIO, MISC], PRODUCTS_SCHEMA),
        "shoppers": (SHOPPERS, CUSTOMERS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("report", EXPECTED)
def test_report(spark, shop, report):
    options, expected = EXPECTED[report]
    got = [tuple(r) for r in getattr(dataset_reports, report)(spark, shop, **options).collect()]
    if report in UNORDERED:
        got, expected = sorted(got, key=str), sorted(expected, key=str)
    assert [len(r) for r in got] == [len(r) for r in expected]
    for row, wanted in zip(got, expected):
        assert all(v == pytest.approx(w) if isinstance(w, float) else v == w for v, w in zip(row, wanted)), (row, wanted)
