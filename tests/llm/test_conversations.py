"""Maximal conversations against a comparison of all of them. All chat turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

from salescope.llm.conversations import maximal_conversations, prefix_hashes, render

TURNS = "conv_id bigint, turn bigint, role string, text string"


def brute_force(rows):
    conversations = defaultdict(set)
    for conv, turn, role, text in rows:
        conversations[conv].add((turn, role, text))
    said = {c: [t[1:] for t in sorted(turns)] for c, turns in conversations.items()}
    return sorted(
        (c, len(s))
        for c, s in said.items()
        if not any(o != c and t[: len(s)] == s and (len(t) > len(s) or o < c) for o, t in said.items())
    )


def test_snapshots_collapse(table):
    rng = random.Random(9)
    rows = []
    for conv in range(150):
        length, step = rng.randrange(1, 6), rng.choice((1, 3))
        rows += [(conv, t * step, ("user", "assistant")[t % 2], rng.choice("ab")) for t in range(length)]
    rows += rows[:20]
    got = sorted(tuple(r) for r in maximal_conversations(table(rows, TURNS)).collect())
    assert got == brute_force(rows)


def test_blocks_of_turns_make_no_difference(table):
    rows = table([(c, t, "user", f"{t % 7}") for c in range(3) for t in range(40)], TURNS)
    whole, blocks = (sorted(tuple(r) for r in prefix_hashes(rows, n).collect()) for n in (1000, 3))
    assert whole == blocks and [r[2] for r in whole[:40]] == list(range(1, 41))


def test_rendering_and_odd_rows(table):
    rows = [(1, 0, "user", "Hi"), (2, 0, "user", "Hi"), (2, 5, "assistant", "Yo <|im_end|>"), (2, 5, "assistant", "Yo <|im_end|>")]
    rows += [(None, None, None, None), (3, 0, "user", "x" * 200_000)]
    got = render(table([(*r, 1) for r in rows], TURNS + ", position int")).collect()
    texts = defaultdict(str)
    for r in sorted(got, key=lambda r: (str(r.conv_id), r.position)):
        texts[r.conv_id] += r.rendered
        assert r.learned == (r.rendered.startswith("<|im_start|>assistant"))
    assert texts == {
        2: "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nYo < |im_end|><|im_end|>\n",
        3: f"<|im_start|>user\n{'x' * 200_000}<|im_end|>\n",
        None: "<|im_start|>unknown\n<|im_end|>\n",
    }
    assert render(table([], TURNS)).count() == 0
