"""Packing against a plain best-fit decreasing and direct tokenisation."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.llm.packing import (
    WORD_TOKENIZER,
    Cache,
    WordIds,
    pack,
    pack_documents,
    plan_sequences,
    token_pieces,
    word_ids,
)


def best_fit_decreasing(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= n]
        if fitting:
            rooms[min(fitting)[1]] -= n
        else:
            rooms.append(capacity - n)
    return sorted(rooms)


def test_plan_equals_one_by_one_packing():
    rng = random.Random(3)
    for _ in range(150):
        capacity = rng.choice([1, 7, 16, 50])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randrange(120))]
        counts = Counter(lengths)
        plan, opened = plan_sequences(counts, capacity)
        used = defaultdict(list)
        for length, count in counts.items():
            rows = plan[plan[:, 0] == length]
            for rank in range(count):
                _, first, sequence, each, offset = rows[np.searchsorted(rows[:, 1], rank, side="right") - 1]
                nth = rank - first
                used[sequence + nth // each].append((offset + nth % each * length, length))
        assert sorted(used) == list(range(opened))
        for parts in used.values():
            end = 0
            for offset, length in sorted(parts):
                assert offset == end
                end += length
            assert end <= capacity
        rooms = sorted(capacity - sum(n for _, n in parts) for parts in used.values())
        assert rooms == best_fit_decreasing(lengths, capacity)


TEXTS = [
    "The quick-brown fox, it's DON'T 12.5% <|endoftext|> x",
    "Größe ÉTÉ naïve ÿ × ÷ ª µ ñandú café́ Å ﬁ İstanbul ΣΑΣ",
    "a\tb\r\nc d e\x1cf\x85g  --== ''s 's !!! 日本語 🙂🙂 ½²",
    "",
    None,
    " ",
    "word " * 5000,
]


def test_ids_equal_direct_tokenisation(table):
    from tokenizers import Tokenizer

    direct = Tokenizer.from_file(os.path.expandvars(WORD_TOKENIZER))
    got = defaultdict(list)
    for r in token_pieces(table(list(enumerate(TEXTS))), WORD_TOKENIZER).orderBy("doc_id", "piece").collect():
        assert r.start == len(got[r.doc_id]) and r.length == len(r.ids) // 4 <= 2048
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    for i, text in enumerate(TEXTS):
        assert got[i] == direct.encode(text or "", add_special_tokens=False).ids + [0]


def test_words_of_real_texts(spark, data_root):
    from tokenizers import Tokenizer

    direct = Tokenizer.from_file(os.path.expandvars(WORD_TOKENIZER))
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()
    for (text,) in docs:
        ids = np.frombuffer(word_ids(WORD_TOKENIZER).text(text), "<u4").tolist()
        assert ids == direct.encode(text, add_special_tokens=False).ids


def test_sequences_are_full_and_whole(table):
    rng = random.Random(8)
    docs = [(i % 90, " ".join(["cat"] * rng.randrange(5000))) for i in range(100)] + [(None, None), (None, None)]
    packed = pack_documents(table(docs)).collect()
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    lengths = [r.length for r in packed]
    assert sum(lengths) == sum(len((t or "").split()) + 1 for _, t in docs)
    assert len(sequences) == len(best_fit_decreasing(lengths, 2048))


def test_odd_input(table):
    assert pack_documents(table([])).count() == 0
    clash = table([(1, 3), (1, 3), (2, 4)], "offset bigint, length bigint")
    assert sorted((r.length, r.offset) for r in pack(clash, 10).collect()) == [(3, 4), (3, 7), (4, 0)]
    with pytest.raises(ValueError):
        pack(table([(1, 11)], "doc_id bigint, length bigint"), 10)
    assert pack(table([(1, 2)], "doc_id bigint, length bigint"), 10).select(F.max("sequence_id")).first()[0] == 0


def test_word_cache_is_bounded_in_bytes(monkeypatch):
    words = WordIds(os.path.expandvars(WORD_TOKENIZER))
    expected = words.text("one two, three! 中文 " * 3)
    monkeypatch.setattr(Cache, "LIMIT", 2000)
    for i in range(300):
        words.text(f"w{i} x-{i} " + "段落" * 100)
        assert max(words.held, words.runs.held) <= 2000 and max(len(words), len(words.runs)) < 12
    assert max(map(len, words)) <= WordIds.LONGEST
    assert words.text("one two, three! 中文 " * 3) == expected
