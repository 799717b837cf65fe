"""Baskets, products bought together, recommendations and forecasts on hand-made and given orders."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from salescope.operators.products import forecast_product_demand
from salescope.plans import dataset_reports

ORDERS = "order_id string, customer_id string, product_id bigint, quantity bigint, order_date timestamp_ntz"
CATALOG = "product_id bigint, price double"


def _orders(spark, rows):
    return spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)], ORDERS)


def _catalog(spark, ids, price=2.5):
    return spark.createDataFrame([(i, price) for i in ids], CATALOG)


def test_forecast_uses_earlier_lines_only_and_beats_the_last_period(spark, data_root):
    products = dataset_reports._products(spark, os.path.join(data_root, "sf0.01"))
    orders = dataset_reports._orders(spark, os.path.join(data_root, "sf0.01"))
    rows = forecast_product_demand(orders, products).collect()
    last = {r.product_id: r for r in rows if r.units_sold is not None}
    start = min(r.period_start for r in rows)
    assert {r.period_start for r in rows} == {start, start + dt.timedelta(days=28)} and len(rows) == 2 * len(last)
    lines = orders.dropDuplicates(["order_id"]).where("order_date IS NOT NULL").collect()
    sold, before = Counter(), Counter()
    for r in lines:
        age = (r.order_date.date() - start).days
        (sold if age >= 0 else before)[r.product_id] += (r.quantity or 0) * (age >= -28)
    assert {p: r.units_sold for p, r in last.items()} == {p: sold[p] for p in last}
    error = sum(abs(r.forecast_units - r.units_sold) for r in last.values())
    assert error < 0.9 * sum(abs(before[p] - sold[p]) for p in last)
    # Without the last period's lines, what was its forecast is the next one's.
    earlier = forecast_product_demand(orders.where(f"order_date < '{start}'"), products).where("units_sold IS NULL")
    again = {r.product_id: r.forecast_units for r in earlier.collect()}
    assert again == pytest.approx({p: r.forecast_units for p, r in last.items()})
