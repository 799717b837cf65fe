"""Accounts of one person against comparing every pair. All people are made up."""

from __future__ import annotations

import random

from salescope.operators.identities import connected_groups, resolve_customer_identities

ACCOUNTS = "customer_id string, name string, email string, city string, country string, age bigint"


def _near(a, b):
    """Whether at most one character is inserted, removed or replaced."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[at + (len(a) == len(b)) :] == b[at + 1 :]


def _groups(nodes, linked):
    group = {n: n for n in nodes}
    while True:
        new = {n: min(group[m] for m in nodes if m == n or linked(n, m)) for n in nodes}
        if new == group:
            return group
        group = new


def test_accounts_equal_comparing_all_pairs(spark):
    draw = random.Random(3)
    rows = []
    for i in range(250):
        name = "".join(draw.choices("abé🙂", k=draw.randint(0, 4)))
        rows.append(
            (
                f"id{i:03}",
                draw.choice([name, name.upper() + " ", None]) if i % 5 == 0 else name,
                draw.choice([None, "", " ", f"m{draw.randrange(200)}@x.org", f" M{draw.randrange(200)}@X.org"]),
                draw.choice(["Rom", "Oslo", None, ""]),
                draw.choice(["Italy", "Norway"]),
                draw.choice([30, 31, 32, None]),
            )
        )

    def linked(a, b):
        (_, n1, e1, *p1), (_, n2, e2, *p2) = by_id[a], by_id[b]
        n1, n2, e1, e2 = ((x or "").strip(" ").lower() for x in (n1, n2, e1, e2))
        return bool(e1 and e1 == e2 or p1 == p2 and all(p1) and n1 and n2 and _near(n1, n2))

    by_id = {r[0]: r for r in rows}
    expected = _groups(list(by_id), linked)
    assert 20 < len(set(expected.values())) < 230
    accounts = spark.createDataFrame(rows + rows[:50], ACCOUNTS)
    got = resolve_customer_identities(accounts).collect()
    assert {r.customer_id: r.person_id for r in got} == expected and len(got) == len(rows)
    assert all(r.account_count == list(expected.values()).count(r.person_id) for r in got)


def test_long_chains_are_one_group(spark):
    order = list(range(3000))
    random.Random(1).shuffle(order)
    links = list(zip(order, order[1:])) + [(5000, 5001), (5001, 5001), (6000, 6000)]
    found = {r.node: r.least for r in connected_groups(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {n: 0 for n in range(1, 3000)} | {5001: 5000}


def test_no_accounts(spark):
    assert resolve_customer_identities(spark.createDataFrame([], ACCOUNTS)).collect() == []
