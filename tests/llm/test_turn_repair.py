"""Conversation repair against a search over whole repairs. All chat turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from salescope.llm.turn_repair import repair, transcript_hashes

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def cheapest(turns):
    """Faults, cost, edits and text of the best repair, by trying repairs from the cheapest on."""
    faults, seen = "", set()
    for role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults += "b" if not end else "d" if (role, text) in seen else "k" if end in ".!?" else "t"
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, roles, said = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return faults, cost, edits, "\n".join(said)
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        options = [(3, "I", i, "user", ""), (3, "I", i, "assistant", "")]
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, roles, said))
            if faults[i] in "kt":
                worse = 3 * (faults[i] == "t")
                options += [(worse, "K", i + 1, role, text)]
                options += [(3 + worse, "R", i + 1, new, text) for new in ("user", "assistant")]
        for more, edit, after, role, text in options:
            now = roles + (role[:1] or "-")
            if re.fullmatch("s?(ua)*u?", now):
                heapq.heappush(heap, (cost + more, edits + edit, after, now, (*said, f"{role}:{text}")))


def results(turns, **options):
    edited, repairs = repair(turns, **options)
    hashes = {r.conv_id: r.sha256 for r in transcript_hashes(edited).collect()}
    return {r.conv_id: (r, hashes.get(r.conv_id)) for r in repairs.collect()}


def check(rows, found):
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    assert set(found) == set(conversations)
    for conv_id, turns in conversations.items():
        row, digest = found[conv_id]
        turns = [t[2:] for t in sorted(turns)]
        faults, cost, edits, said = cheapest(turns)
        assert (row.cost, row.audit) == (cost, edits)
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, "bdt"))
        roles = [role[:1] for role, _ in turns]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        assert digest == (hashlib.sha256(said.encode()).hexdigest() if set(edits) - {"D"} else None)


@pytest.mark.parametrize("block", [2, 1024])
def test_random_conversations(table, block):
    draw = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "I thought", "", " \n", "Fine. ", None, "A.", "B.", "C."]
    rows = [
        (conv, turn, draw.choice(roles), draw.choice(texts))
        for conv in range(60)
        for turn in range(draw.randint(1, 12))
    ]
    check(rows, results(table(rows, SCHEMA), block=block))


def test_long_conversation_crosses_blocks(table):
    draw = random.Random(6)
    rows = [(1, i, draw.choice(["user", "assistant"]), f"{i}" + draw.choice(["", ".", "."])) for i in range(700)]
    check(rows, results(table(rows, SCHEMA), block=64))


def test_odd_rows(table):
    rows = [
        (None, None, "user", "No number."),
        (None, 4, "assistant", "No conversation."),
        (7, 2, "user", "Same."),
        (7, 2, "user", "Same."),
        (7, 9, "assistant", "Gap."),
        (8, None, "user", "Alone."),
    ]
    found = results(table([(*r, 1, 2) for r in rows], SCHEMA + ", place int, first int"))
    check(rows, found)
    assert found[7][0].audit == "KDK" and found[7][0].gaps == 6
    assert found[8][0].gaps == 0 and found[None][0].audit == "KK"


def test_edited_turns(table):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Anyone?"), (1, 2, "assistant", "Yes."), (1, 3, "assistant", "")]
    edited, _ = repair(table(rows, SCHEMA))
    assert [tuple(r)[3:] for r in edited.orderBy("first", "nth").collect()] == [
        ("I", "assistant", "") if r == "I" else r
        for r in [("K", "user", "Hello."), "I", ("K", "user", "Anyone?"), ("K", "assistant", "Yes."), ("D", "assistant", "")]
    ]


def test_no_rows(table):
    edited, repairs = repair(table([], SCHEMA))
    assert edited.count() == repairs.count() == transcript_hashes(edited).count() == 0
