"""Benchmark passages against a word-by-word search."""

from __future__ import annotations

import hashlib
import random
import re

from salescope.llm.decontaminate import contamination, find_passages, original_span

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        for i in range(max(1, len(w) - window + 1)) if w else ():
            part = w[i : i + window]
            for j in range(len(doc) - len(part) + 1):
                if doc[j : j + len(part)] == part:
                    hit.update(range(j, j + len(part)))
                    found.add(str(item))
    return len(doc), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def assert_same(table, docs, items, window, **options):
    benchmark = table(items, "item_id bigint, text string")
    rows = table(docs)
    got = contamination(rows, benchmark, window).collect() if not options else None
    if options:
        found = find_passages(rows, benchmark, window, **options).collect()
        counts = [(r.doc_id, r.n_words, sum(s.last - s.first + 1 for s in r.runs), len(r["items"])) for r in found]
        assert sorted(counts, key=str) == sorted(
            ((i, *brute_force(t, items, window)[:3]) for i, t in docs), key=str
        )
        return
    assert sorted(((r[0], *r[1:5]) for r in got), key=str) == sorted(
        ((i, *brute_force(t, items, window)) for i, t in docs), key=str
    )
    assert all(r.contaminated == (r.n_hit > 0) for r in got)


def test_random_texts(table):
    rng = random.Random(11)
    make = lambda n: "".join(rng.choice(["a", "B", "é", "9"]) + rng.choice([" ", ", ", "--", "\n"]) for _ in range(n))
    items = [(i, make(rng.randrange(8))) for i in range(25)]
    docs = [(i, make(rng.randrange(40))) for i in range(60)]
    assert_same(table, docs, items, 4)
    assert_same(table, docs, items, 4, block_chars=300)  # several automata


def test_odd_rows(table):
    items = [(1, "one two three"), (1, "one two three"), (2, None), (3, ""), (10, "two three"), (9, "tw")]
    docs = [(1, None), (2, ""), (2, ""), (None, "One, TWO; three"), (5, "x " * 50_000 + "two three"), (6, "two")]
    assert_same(table, docs, items, 10)
    assert contamination(table([]), table(items, "item_id bigint, text string")).count() == 0
    assert_same(table, docs, [], 10)


def test_hits_lead_back_to_the_text(table):
    text = "Été: One  two\nthree è four"
    found = find_passages(table([(1, text)]), table([(7, "one two three")], "item_id bigint, text string")).first()
    (run,) = found.runs
    start, end = original_span(text, run.first, run.last)
    assert text[start:end] == "One  two\nthree"


def test_words_with_any_letter(table):
    """Bytes of these letters would be white space if they were characters."""
    letters = "à Å 中 文 \u0085 \u00a0 Ġ"
    texts = ["voilà l'été à Ålesund", "中文 \u4e05\u5160 文字", "a\u0085b c\u00a0d", letters]
    items = list(enumerate(texts))
    docs = [(i, f"vorher {t} nachher") for i, t in items]
    assert_same(table, docs, items, 10)
    assert_same(table, docs, items, 2)
    assert all(r.contaminated for r in contamination(table(docs), table(items, "item_id bigint, text string")).collect())
