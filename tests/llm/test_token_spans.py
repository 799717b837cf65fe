"""Token counts of sections against a walk over the tokens."""

from __future__ import annotations

import random

import pytest

from salescope.llm.token_spans import BYTE_RANKS, RULES, attribute_tokens, encoded, encoding

TEXTS = ["Größe\n\n\nA  b c\n", "one", "日本語🙂 text\r\nñandú   \n  x", "\n", "", None, "word " * 30_000]


def walk(text, spans, rule):
    """The tokens of each span of code points, found token by token."""
    tokenizer, _ = encoding(BYTE_RANKS)
    counts, at = [[0, 0] for _ in spans], 0
    bounds = [(len(text[:s].encode()), len(text[: max(s, e)].encode())) for s, e in spans]
    for token in tokenizer.encode_ordinary(text):
        size = len(tokenizer.decode_single_token_bytes(token))
        place = at + {"first": 0, "middle": (size - 1) // 2, "last": size - 1}[rule]
        for count, (start, end) in zip(counts, bounds):
            if start <= place < end:
                count[0] += 1
                count[1] += at < start or at + size > end
        at += size
    return counts


@pytest.mark.parametrize("rule", RULES)
def test_lines_and_given_sections(table, rule):
    got = {}
    for r in attribute_tokens(table(list(enumerate(TEXTS))), rule=rule).orderBy("doc_id", "section").collect():
        got.setdefault(r.doc_id, []).append(r)
    assert sorted(got) == [0, 1, 2, 3, 6]
    for i, rows in got.items():
        text = TEXTS[i]
        assert "".join(text[r.start : r.end] for r in rows) == text
        assert [[r.n_tokens, r.n_shared] for r in rows] == walk(text, [(r.start, r.end) for r in rows], rule)
        assert sum(r.n_tokens for r in rows) == len(encoding(BYTE_RANKS)[0].encode_ordinary(text))


def test_random_sections(table):
    rng = random.Random(12)
    docs = []
    for i in range(60):
        text = "".join(rng.choices("ab é\n🙂", k=rng.randrange(30)))
        docs.append((i, text, [tuple(sorted(rng.choices(range(35), k=2))) for _ in range(4)]))
    frame = table(docs, "doc_id bigint, text string, parts array<struct<start: int, end: int>>")
    for rule in RULES:
        got = {(r.doc_id, r.section): [r.n_tokens, r.n_shared] for r in attribute_tokens(frame, "parts", rule).collect()}
        for i, text, parts in docs:
            assert [got[i, s] for s in range(4)] == walk(text, parts, rule)


def test_odd_sections(table):
    parts = [(3, 1), None, (None, 2), (1, None), (0, 99)]
    frame = table([(1, "a b c", parts), (2, "a", None)], "doc_id bigint, text string, parts array<struct<start: int, end: int>>")
    got = sorted((r.section, r.start, r.end, r.n_tokens) for r in attribute_tokens(frame, "parts").collect())
    assert got == [(0, 3, 3, 0), (1, 0, 0, 0), (2, 0, 2, 2), (3, 1, 1, 0), (4, 0, 5, 3)]


def test_odd_rows(table):
    rows = [(None, "a b", 1), (1, "a b", 1), (1, "a b", 1)]
    got = attribute_tokens(table(rows, "doc_id bigint, text string, section int")).collect()
    assert sorted((str(r.doc_id), r.section, r.n_tokens) for r in got) == [("1", 0, 2), ("1", 0, 2), ("None", 0, 2)]
    assert attribute_tokens(table([])).count() == 0
    with pytest.raises(ValueError):
        attribute_tokens(table([]), rule="all")


@pytest.mark.parametrize("space", [" ", "\n ", "\u3000\x85"])
def test_long_white_space(space):
    """Runs that the tokenizer can still encode at once show that cutting them out changes nothing."""
    run = space * 20_000
    for text in (run, f"a{run}b", f"{run}1\x1c{run[1:]}\n", f"x {run}\tÄ{run[:10_001]} y"):
        assert encoded(text).tolist() == encoding(BYTE_RANKS)[0].encode_ordinary(text)


def test_two_million_spaces(table):
    text = "a" + " " * 2_000_000 + "b\n"
    (row,) = attribute_tokens(table([(1, text)])).collect()
    assert (row.end, row.n_tokens) == (len(text), 2_000_002)
