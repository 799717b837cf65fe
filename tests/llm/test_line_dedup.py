"""Repeated runs of lines against a search over all pairs of runs."""

from __future__ import annotations

import random

from salescope.llm.line_dedup import delete_repeated_lines, repeated_lines


def brute_force(docs, min_words):
    """Delete each line in a run of enough words whose lines also occur earlier."""
    texts = [(k, t, [(at, x) for at, x in enumerate(t.split("\n")) if x.split()]) for k, t in docs if t is not None]
    places = sorted((k, n) for k, _, lines in texts for n in range(len(lines)))
    by_key = {k: lines for k, _, lines in texts}
    gone = {k: set() for k in by_key}
    for i, (a, x) in enumerate(places):
        for b, y in places[:i]:
            size = words = 0
            while x + size < len(by_key[a]) and y + size < len(by_key[b]) and by_key[a][x + size][1] == by_key[b][y + size][1]:
                words += len(by_key[a][x + size][1].split())
                size += 1
            if words >= min_words:
                gone[a].update(by_key[a][n][0] for n in range(x, x + size))
    return {k: "\n".join(x for at, x in enumerate(t.split("\n")) if at not in gone[k]) for k, t, _ in texts}


def test_random_texts(table):
    rng = random.Random(6)
    pool = [" ".join(rng.choices("abcdefgh", k=rng.choice((1, 1, 2, 5)))) for _ in range(12)]
    passages = [[rng.choice(pool) for _ in range(rng.randrange(2, 9))] for _ in range(5)]
    docs = []
    for key in range(40):
        lines = []
        for _ in range(rng.randrange(5)):
            lines += rng.choice(passages) if rng.random() < 0.5 else [rng.choice([*pool, "", " \t"])]
        docs.append((key, "\n".join(lines)))
    for min_words in (1, 4, 9):
        got = delete_repeated_lines(table(docs), min_words=min_words)
        assert {r.doc_id: r.text for r in got.collect()} == brute_force(docs, min_words)


def test_odd_rows(table):
    long = "\n".join(f"line {i} of a very long text" for i in range(3000))
    docs = [(1, None, 5), (2, "", 5), (3, long, 5), (4, long, 5), (4, long, 5), (None, "x " * 60, 5), (9, "x " * 60, 5)]
    got = delete_repeated_lines(table(docs, "doc_id bigint, text string, deleted_lines int"))
    assert got.columns == ["doc_id", "text", "deleted_lines"]
    rows = sorted(((str(r.doc_id), r.text, r.deleted_lines) for r in got.collect()), key=str)
    assert rows == sorted(
        [("1", None, 0), ("2", "", 0), ("3", long, 0), ("4", "", 3000), ("4", "", 3000), ("9", "", 1), ("None", "x " * 60, 0)],
        key=str,
    )
    assert delete_repeated_lines(table([])).count() == 0


def test_runs_without_python(table):
    plan = repeated_lines(table([(1, "a b"), (2, "a b")]), min_words=2)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
