"""Near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from salescope.llm.near_duplicates import (
    _links_between,
    _rare_shingles,
    components,
    group_near_duplicates,
    shingle_set,
    sketches,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs):
    sets = [(i, shingles(t)) for i, t in docs]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return sorted((i, len(s), find(i), find(i) == i) for i, s in sets)


def copies(rng, count, words=150, most_edits=9):
    """Copies of one text with up to so many words changed, some in chains."""
    base = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    for _ in range(count):
        text = list(base)
        for _ in range(rng.randrange(most_edits)):
            text[rng.randrange(words)] = f"x{rng.randrange(10**6)}"
        yield " ".join(text)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_groups_equal_all_pairs(table):
    rng = random.Random(2)
    texts = [t for n in (1, 2, 3, 60, 60) for t in copies(rng, n)]
    texts += [t.upper() for t in texts[:3]] + ["short text", "short  TEXT", "short text more"] + [None, "", " \n", ""]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    expected = brute_force(docs)
    assert rows(group_near_duplicates(table(docs))) == expected
    # Blocks far smaller than the groups, so that bands and hubs must hold them together.
    got = rows(group_near_duplicates(table(docs), block=25))
    assert sum(g != e for g, e in zip(got, expected)) <= 2


def test_edited_copies_that_only_the_original_links(table):
    """Each copy is 88 % like the original and 78 % like the others; one band holds many blocks of them."""
    rng = random.Random(8)
    original = [f"w{i}" for i in range(400)]
    texts = [" ".join(original)]
    for copy in range(400):
        text = list(original)
        for at in rng.sample(range(5, 395, 6), 5):
            text[at] = f"x{copy}-{at}"
        texts.append(" ".join(text))
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    expected = brute_force(docs)
    assert {component for _, _, component, _ in expected} == {0}
    assert rows(group_near_duplicates(table(docs), block=40)) == expected


def test_copies_without_their_original_stay_apart(table):
    """Some documents of a crowded band are linked with nothing, others through few copies."""
    rng = random.Random(9)
    original = [f"w{i}" for i in range(400)]
    texts = []
    for copy in range(150):
        text = list(original)
        for at in rng.sample(range(5, 395, 6), 4):
            text[at] = f"x{copy}-{at}"
        texts.append(" ".join(text))
    docs = list(enumerate(texts))
    expected = brute_force(docs)
    assert len({component for _, _, component, _ in expected}) > 10
    assert rows(group_near_duplicates(table(docs), block=20)) == expected


def test_pages_of_one_template_are_not_compared_in_pairs(spark, table):
    """70 % of each page is the template. None are linked but one pair, and only those two keep shingles to meet by."""
    rng = random.Random(10)
    template = [f"w{i}" for i in range(700)]
    texts = [" ".join(template + [f"x{page}-{i}" for i in range(200)]) for page in range(300)]
    texts.append(texts[0] + " the end")
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    assert rows(group_near_duplicates(table(docs), block=20)) == brute_force(docs)
    sets = [(i, i, shingle_set(t).view(np.int64).tolist()) for i, t in docs]
    sets = spark.createDataFrame(sets, "node bigint, component bigint, shingles array<bigint>")
    kept = _rare_shingles(sets, 85)
    assert {r.node for r in kept.select("node").distinct().collect()} == {0, 300}
    assert [tuple(r) for r in _links_between(sets, 85).collect()] == [(0, 300)]


def test_odd_rows(table):
    long = "a b c d e f g " * 20_000
    docs = [(1, long), (2, long), (2, long), (3, None), (None, "a b c d e f"), (4, "a b c d e f")]
    got = group_near_duplicates(table([(*d, 9) for d in docs], "doc_id bigint, text string, component_id int"))
    assert sorted(got.collect(), key=str) == sorted(
        [(1, 7, 1, True), (2, 7, 1, False), (2, 7, 1, False), (3, 0, 3, True), (None, 2, None, True), (4, 2, 4, True)],
        key=str,
    )
    assert group_near_duplicates(table([])).count() == 0


def test_sketch_fills_and_estimates_similarity():
    rng = np.random.default_rng(4)
    a = rng.integers(0, 2**63, 400, dtype=np.uint64)
    b = np.concatenate([a[:300], rng.integers(0, 2**63, 100, dtype=np.uint64)])
    filled = sketches([a, b, a[:1], a[:0]], 1000)
    assert (filled[:3] != 2**64 - 1).all() and (filled[3] == 2**64 - 1).all()
    assert abs((filled[0] == filled[1]).mean() - 300 / 500) < 0.06


def test_components_of_a_chain_and_a_star(table):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200)]
    got = {r.node: r.component for r in components(table(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}
