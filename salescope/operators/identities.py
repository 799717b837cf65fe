"""Finding the accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.operators.reuse import reuse


def connected_groups(links: DataFrame) -> DataFrame:
    """The group of each node that ``links`` (``a, b``) lead to: ``node`` and ``least``, the least node in it.

    In each turn every node's neighbours are linked to the least of them, first those
    larger than the node, then the others. Links shorten until all lead straight to the least
    node, in a number of turns that grows with the logarithm of the longest chain.
    A node's neighbours are never gathered, only their minimum is.

    Set a checkpoint folder: turns build on each other, and stored links cut the lineage.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = reuse(links.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.toDF("node", "least")
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = reuse(larger.distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = reuse(smaller.union(least.select("a", "least")).distinct())


def _tidied(column: str) -> Column:
    """Lower case without spaces at either end; null if nothing is left."""
    text = F.lower(F.trim(column))
    return F.when(text != "", text)


def _near_names(name: Column) -> Column:
    """Marks of a name that two names share if at most one character differs.

    A name has a mark for each character replaced by a gap, which names that differ
    there share. It also has its own text and its text less each character: a name and
    a longer one with one more character share the shorter one's text. ``whole`` tells
    a name's own text from texts with a character less.
    """

    def mark(kind: Column, text: Column, whole: bool) -> Column:
        return F.struct(kind.alias("gap"), text.alias("text"), F.lit(whole).alias("whole"))

    places = F.sequence(F.lit(1), F.length(name))
    without = F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    gaps = F.transform(without, lambda text, i: mark(i, text, True))
    shorter = F.transform(F.array_distinct(without), lambda text: mark(F.lit(-1), text, False))
    return F.concat(F.array(mark(F.lit(-1), name, True)), gaps, shorter)


def account_links(customers: DataFrame) -> DataFrame:
    """Links ``a, b`` between accounts with the same email or nearly the same name, place and age.

    No pairs are compared. Accounts meet under the marks of their names, and each links to
    the least account whose mark stands for a whole name; those with one character less
    than it are all near that name, and so need no links among themselves.
    """
    by_email = customers.select("customer_id", _tidied("email").alias("email")).where("email IS NOT NULL")
    first = by_email.groupBy("email").agg(F.min("customer_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    by_email = by_email.join(first, "email").select(F.col("customer_id").alias("a"), "b")

    profile = ["city", "country", "age", "name"]
    people = customers.where("city != '' AND country != '' AND age IS NOT NULL")
    people = people.withColumn("name", _tidied("name")).where("name IS NOT NULL")
    same = people.groupBy(*profile).agg(F.min("customer_id").alias("b"))
    equal = people.join(same, profile).select(F.col("customer_id").alias("a"), "b")
    marks = same.select("b", "city", "country", "age", F.explode(_near_names(F.col("name"))).alias("m"))
    key = [F.xxhash64(F.lit(i), "city", "country", "age", "m.gap", "m.text").alias(f"key{i}") for i in range(2)]
    marks = reuse(marks.select("b", *key, "m.whole"))
    hubs = marks.groupBy("key0", "key1").agg(F.min(F.when(F.col("whole"), F.col("b"))).alias("hub"), F.count("*").alias("n"))
    near = marks.join(hubs.where("n > 1 AND hub IS NOT NULL"), ["key0", "key1"]).select(F.col("b").alias("a"), F.col("hub").alias("b"))
    return by_email.union(equal).union(near).where("a != b")


def resolve_customer_identities(customers: DataFrame) -> DataFrame:
    """The person behind each account of the registry: ``customer_id, person_id, account_count``.

    Accounts are one person's if their emails are equal, or if city, country and age are
    equal and the names differ by one character at most. Case and edge spaces of names and
    emails do not count; missing or empty values never link. Links chain. ``person_id`` is the
    person's least ``customer_id``.
    """
    accounts = reuse(
        customers.select("customer_id", "name", "email", "city", "country", "age").dropDuplicates(["customer_id"])
    )
    groups = connected_groups(account_links(accounts))
    person = F.coalesce("least", "customer_id").alias("person_id")
    people = accounts.join(groups, F.col("customer_id") == F.col("node"), "left").select("customer_id", person)
    people = reuse(people)
    counts = people.groupBy("person_id").agg(F.count("*").alias("account_count"))
    return people.join(counts, "person_id").select("customer_id", "person_id", "account_count")
