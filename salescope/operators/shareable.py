"""Invented customers and orders that behave like real ones.

Every column of the real rows is dealt out anew: rows are put into small groups at random,
and within a group each column is put into an order of its own. So an invented line has one
real line's customer, another's product, a third one's day, and so on. All totals per value stay
exactly as they are, while no row, and no customer's list of products, is a real one.

Ids are hashes that only the seed can link to real ones: keep the seed as secret as the real data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions import draws
from salescope.operators.generate import FIRST_NAMES, LAST_NAMES, MAIL_DOMAINS

GROUP = 1000  # rows whose columns are dealt out among each other


def invented_id(seed: int, kind: str, real: Column) -> Column:
    """A version-4 UUID for each real id; null stays null."""
    digits = F.md5(F.concat(F.lit(f"{seed}:{kind}:"), real))
    variant = F.translate(F.substring(digits, 17, 1), "0123456789abcdef", "89ab" * 4)
    parts = [F.substring(digits, 1, 8), F.substring(digits, 9, 4), F.concat(F.lit("4"), F.substring(digits, 14, 3))]
    parts += [F.concat(variant, F.substring(digits, 18, 3)), F.substring(digits, 21, 12)]
    return F.when(real.isNotNull(), F.concat_ws("-", *parts))


def dealt_out(rows: DataFrame, key: str, columns: list[str], seed: int, group: int = GROUP) -> DataFrame:
    """``rows`` with the values of each of ``columns`` moved to other rows; the other columns stay together.

    ``key`` is unique. The result depends on the rows and the seed only, not on how they are spread.
    """
    groups = max(1, math.ceil(rows.count() / group))
    own = [c for c in rows.columns if c not in columns]
    place = F.pmod(F.xxhash64(F.lit(seed), F.lit("group"), key), F.lit(groups))
    gathered = rows.groupBy(place.alias("_group")).agg(F.collect_list(F.struct(*rows.columns)).alias("_rows"))

    def in_order_of(name: str, values: list[str]) -> Column:
        def entry(row: Column) -> Column:
            by = F.xxhash64(F.lit(seed), F.lit(name), row[key])
            return F.struct(by.alias("by"), row[key].alias("key"), F.struct(*(row[v].alias(v) for v in values)).alias("v"))

        return F.array_sort(F.transform("_rows", entry))["v"].alias(name)

    mixed = gathered.select(in_order_of("_own", own), *(in_order_of(c, [c]) for c in columns))
    mixed = mixed.select(F.explode(F.arrays_zip("_own", *columns)).alias("row"))
    return mixed.select(*(F.col(f"row._own.{c}") if c in own else F.col(f"row.{c}.{c}") for c in rows.columns))


def invented_orders(orders: DataFrame, seed: int) -> DataFrame:
    """As many order lines as there are, with the same shares of months, products, quantities and late arrivals.

    Copies of a line stay copies. Invented customers buy as often as real ones.
    """
    lines = orders.groupBy(*orders.columns).agg(F.count("*").alias("_copies"))
    day = F.coalesce("order_date", "ingested_at").cast("date").cast("timestamp_ntz")
    lines = lines.select(
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        F.struct(day.alias("day"), F.col("order_date").isNull().alias("unknown")).alias("_day"),
        (F.coalesce("order_date", "ingested_at") - day).alias("_time"),
        (F.col("ingested_at") - F.coalesce("order_date", "ingested_at")).alias("_delay"),
        "_copies",
    )
    mixed = dealt_out(lines, "order_id", ["product_id", "quantity", "_day", "_time", "_delay", "_copies"], seed)
    placed = F.col("_day.day") + F.col("_time")
    columns = {
        "order_id": invented_id(seed, "order", F.col("order_id")),
        "customer_id": invented_id(seed, "customer", F.col("customer_id")),
        "order_date": F.when(~F.col("_day.unknown"), placed),
        "ingested_at": placed + F.col("_delay"),
    }
    copies = mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies")))
    return copies.select(*(columns.get(c, F.col(c)).alias(c) for c in orders.columns))


def invented_customers(customers: DataFrame, seed: int) -> DataFrame:
    """As many registry rows as there are, with invented ids, names and emails.

    A customer keeps the real one's country, which goes with how much they buy. City, age and
    day of registration come from other customers.
    """
    people = customers.groupBy(*customers.columns).agg(F.count("*").alias("_copies"))
    people = people.withColumns({"name": F.col("name").isNotNull(), "email": F.col("email").isNotNull()})
    mixed = dealt_out(people, "customer_id", ["name", "email", "city", "registration_date", "age", "_copies"], seed)
    new_id = invented_id(seed, "customer", F.col("customer_id"))
    first, last = (draws.pick(seed, f, new_id, names) for f, names in (("first", FIRST_NAMES), ("last", LAST_NAMES)))
    number = F.replace(new_id, F.lit("-"), F.lit(""))
    address = F.concat(F.lower(first), F.lit("."), number, F.lit("@"), draws.pick(seed, "domain", new_id, MAIL_DOMAINS))
    columns = {
        "customer_id": new_id,
        "name": F.when(F.col("name"), F.concat_ws(" ", first, last)),
        "email": F.when(F.col("email"), address),
    }
    copies = mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies")))
    return copies.select(*(columns.get(c, F.col(c)).alias(c) for c in customers.columns))
