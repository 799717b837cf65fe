"""Fingerprints and their groups against plain Python."""

from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64_intdigest

from salescope.llm import simhash
from salescope.llm.simhash import fingerprint, group_by_fingerprint, links, shingles


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two words",
    "the cat sat on the mat the cat sat on the mat",
    "Äpfel über alles\x0bÉCOLE zoë\x1cx " * 7,
    "a b " * 500,
]


@pytest.mark.parametrize("piece", [5, 1 << 20])
def test_fingerprints(monkeypatch, piece):
    monkeypatch.setattr(simhash, "PIECE", piece)
    assert [fingerprint(t) for t in TEXTS] == [plain_fingerprint(t) for t in TEXTS]


def test_long_texts_come_in_pieces(monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", 100)
    text = b" ".join(b"w%d" % i for i in range(1000))
    assert max(map(len, shingles(text))) < 60
    assert sum(map(len, shingles(text))) == 998


def test_links_are_all_pairs_within_three_bits(spark):
    draw = random.Random(4)
    values = {0, 2**64 - 1}
    for _ in range(40):
        base = draw.getrandbits(64)
        for _ in range(8):
            flips = draw.sample(range(64), draw.randint(0, 6))
            values.add(base ^ sum(1 << f for f in flips))
    values = sorted(v - 2**64 if v >> 63 else v for v in values)
    found = links(spark.createDataFrame(list(enumerate(values)), "rep bigint, bits bigint")).collect()
    expected = {
        (i, j)
        for i, a in enumerate(values)
        for j, b in enumerate(values)
        if i < j and ((a ^ b) & (2**64 - 1)).bit_count() <= 3
    }
    assert len(expected) > 100
    assert {(r.a, r.b) for r in found} == expected


def test_groups(table):
    long = [f"w{i}" for i in range(4000)]
    texts = [*TEXTS, " ".join(long), " ".join(long[:-1]), " ".join(long[1:]), "other words altogether", "OTHER words altogether"]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(None, "one", 7), (3, "one", 7)]
    found = group_by_fingerprint(table(rows, "doc_id bigint, text string, bits int")).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            near = [group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3]
            group[i] = min(near)
    assert len(found) == len(rows)
    for r in found:
        i = 3 if r.doc_id is None else r.doc_id
        assert (r.fingerprint, r.component_id) == (f"{prints[i]:016x}", group[i])
    assert group[1] == group[2] == 0 and group[12] == 11


def test_no_documents(table):
    assert group_by_fingerprint(table([])).collect() == []
