"""Edge cases: unknown and NULL keys, duplicate catalog rows, NULL measures,
ties, gaps between months, empty input and key types."""

from __future__ import annotations

import datetime as dt

import pytest

from salescope.operators import categories, customers, profile, sales, trends
from salescope.sources import ORDERS_SCHEMA, conform_schema
from tests.fixtures import orders, products

D = dt.datetime


@pytest.fixture(scope="module")
def catalog(spark):
    return products(
        spark,
        [(1, "A", "X", 10.0), (2, "B", "Y", 5.0), (3, "C", None, 2.5), (4, "D", "X", None)],
    )


def test_unknown_and_null_products_drop_from_lines_only(spark, catalog):
    o = orders(
        spark,
        [(1, 1, 1, 1, D(2024, 1, 1)), (2, 1, 99, 2, D(2024, 1, 2)), (3, 2, None, 3, D(2024, 1, 3))],
    )
    assert sales.line_revenue(o, catalog).count() == 1
    summary = {r.customer_id: r.order_count for r in customers.customer_order_summary(o).collect()}
    assert summary == {1: 2, 2: 1}
    assert profile.order_summary(o).first().total_orders == 3
    assert trends.monthly_order_counts(o).first().order_count == 3


def test_duplicate_catalog_key_doubles_lines(spark):
    cat = products(spark, [(1, "A", "X", 10.0), (1, "A2", "X", 10.0)])
    o = orders(spark, [(1, 1, 1, 2, D(2024, 1, 1))])
    assert sales.enrich_orders(o, cat).count() == 2
    assert categories.total_revenue(o, cat).first()[0] == 40.0


def test_null_price_and_quantity(spark, catalog):
    o = orders(
        spark,
        [(1, 1, 1, 2, D(2024, 1, 1)), (2, 1, 4, 3, D(2024, 1, 2)), (3, 1, 1, None, D(2024, 1, 3))],
    )
    top = customers.top_customers_by_revenue(o, catalog).first()
    assert (top.total_spend, top.order_count, top.avg_order_value) == (20.0, 3, 20.0)
    bench = customers.customer_revenue(o, catalog).first()
    assert (bench.total_revenue, bench.order_count) == (20.0, 3)
    assert bench.avg_order_value == pytest.approx(20.0 / 3)


def test_null_order_id_counts_in_lines_not_in_order_counts(spark, catalog):
    o = orders(spark, [(None, 1, 1, 1, D(2024, 1, 1)), (2, 1, 1, 1, D(2024, 1, 1))])
    assert customers.top_customers_by_revenue(o, catalog).first().order_count == 2
    assert customers.customer_revenue(o, catalog).first().order_count == 1
    assert trends.monthly_order_counts(o).first().order_count == 1


def test_null_groups(spark, catalog):
    o = orders(
        spark,
        [(1, None, 1, 1, D(2024, 1, 1)), (2, 5, 3, 2, None), (3, 5, 1, 1, D(2024, 2, 1))],
    )
    cust = {r.customer_id for r in customers.top_customers_by_revenue(o, catalog, 10).collect()}
    assert cust == {None, 5}
    cats = {r.category for r in categories.sales_by_category(o, catalog).collect()}
    assert cats == {"X", None}
    months = [r.month for r in trends.monthly_trends(o, catalog).collect()]
    assert months[0] is None and months[1:] == [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    first_real = trends.monthly_trends(o, catalog).collect()[1]
    assert first_real.prev_revenue is None
    assert customers.unique_customers(o).first()[0] == 1
    pivot = customers.customer_category_pivot(o, catalog, ["X", "Y"]).collect()
    assert {r.customer_id for r in pivot} == {None, 5}


def test_ties_at_the_cut_go_to_the_smaller_key(spark, catalog):
    o = orders(spark, [(i, c, 1, 1, D(2024, 1, 1)) for i, c in enumerate([7, 3, 5, 9], 1)])
    top = [r.customer_id for r in customers.top_customers_by_revenue(o, catalog, 2).collect()]
    assert top == [3, 5]
    ranked = customers.rank_customers(o, catalog, 4).collect()
    assert [(r.customer_id, r.rank) for r in ranked] == [(3, 1), (5, 2), (7, 3), (9, 4)]


def test_growth_skips_months_without_sales(spark, catalog):
    o = orders(spark, [(1, 1, 1, 1, D(2024, 1, 5)), (2, 1, 1, 3, D(2024, 3, 5))])
    rows = trends.monthly_trends(o, catalog).collect()
    assert [(r.month, r.prev_revenue, r.mom_growth_pct) for r in rows] == [
        (dt.date(2024, 1, 1), None, None),
        (dt.date(2024, 3, 1), 10.0, 200.0),
    ]


def test_zero_revenue_month_gives_null_growth(spark, catalog):
    o = orders(
        spark,
        [(1, 1, 1, 0, D(2024, 1, 5)), (2, 1, 1, 3, D(2024, 2, 5)), (3, 1, 1, 3, D(2024, 3, 5))],
    )
    rows = trends.monthly_trends(o, catalog).collect()
    assert [r.mom_growth_pct for r in rows] == [None, None, 0.0]
    assert trends.growth_months(o, catalog).count() == 0
    assert trends.avg_monthly_growth(o, catalog).first()[0] == 0.0


def test_quarters_pool_years_and_yoy_needs_the_previous_year(spark, catalog):
    o = orders(
        spark,
        [(1, 1, 1, 1, D(2021, 2, 1)), (2, 1, 1, 2, D(2023, 2, 1)), (3, 1, 1, 4, D(2024, 2, 9))],
    )
    quarters = trends.quarterly_revenue(o, catalog).collect()
    assert [(r.quarter, r.quarterly_revenue) for r in quarters] == [(1, 70.0)]
    yoy = trends.year_over_year(o, catalog).collect()
    assert [(r.year, r.prev_year_revenue, r.yoy_growth_pct) for r in yoy] == [
        (2021, None, None),
        (2023, None, None),
        (2024, 20.0, 100.0),
    ]


def test_empty_input(spark, catalog):
    o = orders(spark, [])
    assert customers.top_customers_by_revenue(o, catalog).count() == 0
    assert trends.monthly_trends(o, catalog).count() == 0
    summary = profile.order_summary(o).first()
    assert summary.total_orders == 0
    assert summary.total_units is None and summary.avg_quantity is None


@pytest.mark.parametrize(
    "ddl,when",
    [
        ("order_id string, customer_id string, product_id string, quantity bigint, order_date date", dt.date(2024, 1, 2)),
        ("order_id string, customer_id string, product_id string, quantity bigint, order_date timestamp", D(2024, 1, 2, 3)),
        ("order_id string, customer_id string, product_id string, quantity bigint, order_date timestamp_ntz", D(2024, 1, 2, 3)),
    ],
)
def test_key_and_date_types_give_the_same_measures(spark, ddl, when):
    cat = products(spark, [("p1", "A", "X", 2.5)], "product_id string, product_name string, category string, price double")
    o = spark.createDataFrame([("o1", "c1", "p1", 4, when)], ddl)
    row = trends.monthly_trends(o, cat).first()
    assert (row.month, row.current_revenue) == (dt.date(2024, 1, 1), 10.0)
    assert customers.top_customers_by_revenue(o, cat).first().total_spend == 10.0


def test_missing_column_is_named(spark):
    o = spark.createDataFrame([("o1", 1)], "order_id string, quantity int")
    with pytest.raises(ValueError, match="customer_id.*product_id.*order_date"):
        conform_schema(o, ORDERS_SCHEMA)


def test_pivot_on_categories_differing_only_in_case(spark):
    cat = products(spark, [(1, "A", "Clothing", 1.0), (2, "B", "CLOTHING", 2.0), (3, "C", None, 4.0)])
    o = orders(spark, [(1, 1, 1, 1, D(2024, 1, 1)), (2, 1, 2, 1, D(2024, 1, 1)), (3, 2, 3, 1, D(2024, 1, 1))])
    for values in (["Clothing", "CLOTHING"], None):
        pivot = customers.customer_category_pivot(o, cat, values)
        assert pivot.columns[0] == "customer_id"
        assert {"Clothing", "CLOTHING"} <= set(pivot.columns[1:])
        rows = {r[0]: dict(zip(pivot.columns[1:], r[1:])) for r in pivot.collect()}
        assert rows[1]["Clothing"] == 1.0 and rows[1]["CLOTHING"] == 2.0
        assert rows[2]["Clothing"] == 0.0 and rows[2]["CLOTHING"] == 0.0
