"""Small inputs built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

DEMO_PRODUCTS = [
    (1, "Laptop", "Electronics", 999.99),
    (2, "Mouse", "Electronics", 29.99),
    (3, "T-Shirt", "Clothing", 19.99),
    (4, "Jeans", "Clothing", 59.99),
    (5, "Book", "Books", 14.99),
    (6, "Monitor", "Electronics", 299.99),
    (7, "Shoes", "Clothing", 79.99),
    (8, "Pen", "Books", 2.99),
]

PRODUCTS_DDL = "product_id int, product_name string, category string, price double"
ORDERS_DDL = "order_id int, customer_id int, product_id int, quantity int, order_date timestamp"


def demo_products(spark: SparkSession) -> DataFrame:
    """The eight-product demo catalog."""
    return spark.createDataFrame(DEMO_PRODUCTS, PRODUCTS_DDL)


def demo_orders(spark: SparkSession) -> DataFrame:
    """500 demo orders: customer (i-1) mod 20 + 1, product i mod 8 + 1,
    quantity i mod 5 + 1, one day per five orders from 2023-01-01."""
    start = dt.datetime(2023, 1, 1)
    rows = [
        (i, (i - 1) % 20 + 1, i % 8 + 1, i % 5 + 1, start + dt.timedelta(days=(i - 1) // 5))
        for i in range(1, 501)
    ]
    return spark.createDataFrame(rows, ORDERS_DDL)


def orders(spark: SparkSession, rows, ddl: str = ORDERS_DDL) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


def products(spark: SparkSession, rows, ddl: str = PRODUCTS_DDL) -> DataFrame:
    return spark.createDataFrame(rows, ddl)
