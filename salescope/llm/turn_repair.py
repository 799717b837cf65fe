"""Repairing damaged chat logs at the least cost.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn. Each turn of a damaged one is kept, given another role or deleted, and
empty turns may be inserted. Of the cheapest repairs, the one whose edits come first in
the alphabet is taken.

Both aims are one integer. Its high digits are the cost. Below them every turn has two
octal digits for the edits made at it: an inserted turn's, if any, then its own, then a
zero where there was nothing to insert. A repair's weight is the sum of its steps', so
plain minimum search over an acyclic graph finds cost and edits at once.

Numbers stay short because turns are searched in blocks of at most ``BLOCK``: a block is
solved for each state in which it can begin, and the blocks of a conversation are then
single steps of the same search. So a very long conversation is spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.staging import stored

BLOCK = 1024
STATES = "-sua"  # no turn yet, or the last turn's role
FOLLOWS = {"-s", "-u", "su", "ua", "au"}
SPACE = " \t\n\x0b\x0c\r"
RETITLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
EDITS = "DIKR"  # delete, insert, keep, new role: octal digits 1 to 4, in the order of the alphabet
LETTERS = str.maketrans({"0": None} | {str(i): e for i, e in enumerate(EDITS, 1)})
ROLES = {"u": "user", "a": "assistant"}
#: The turns inserted at the end, by the state before them.
ENDINGS = {"-": "", "a": "", "u": "I", "s": "II"}

Ways = dict[tuple[str, str], tuple[int, int]]


def _digits(edits: str) -> int:
    return int("".join(str(EDITS.index(e) + 1) for e in edits).ljust(2, "0"), 8)


@lru_cache(maxsize=None)
def turn_ways(role: str, fault: str) -> Ways:
    """From each state to each next one over one turn: the least cost and its two digits.

    ``role`` is an initial in ``sua`` or ``x``; ``fault`` is ``b`` or ``d`` for a blank
    or duplicate turn, which has to go, ``t`` for a truncated one and ``k`` for none.
    """
    ways: Ways = {}
    for before in STATES:
        for state in (before, *(r for r in ROLES if before + r in FOLLOWS)):
            inserted = "" if state == before else "I"
            edits = [("D", DELETE, state)]
            if fault in "kt":
                worse = UNFINISHED if fault == "t" else 0
                edits += [("K", worse, role)] + [("R", RETITLE + worse, r) for r in ROLES]
            for edit, cost, after in edits:
                if edit == "D" or state + after in FOLLOWS:
                    way = cost + INSERT * len(inserted), _digits(inserted + edit)
                    ways[before, after] = min(way, ways.get((before, after), way))
    return ways


def least(steps: list[Ways], width: int, start: str) -> dict[str, int]:
    """The least weight with which the steps lead from ``start`` to each state.

    A weight is the cost followed by ``width`` bits for each step.
    """
    best, place = {start: 0}, width * len(steps)
    cost_unit = place
    for step in steps:
        place -= width
        reached: dict[str, int] = {}
        for (before, after), (cost, digits) in step.items():
            if before in best:
                weight = best[before] + (cost << cost_unit) + (digits << place)
                if after not in reached or weight < reached[after]:
                    reached[after] = weight
        best = reached
    return best


@lru_cache(maxsize=2000)
def block_weights(outline: str) -> dict[tuple[str, str], int]:
    """The least weight between any two states over a block, given as role and fault of each turn."""
    steps = [turn_ways(*outline[i : i + 2]) for i in range(0, len(outline), 2)]
    return {(start, end): weight for start in STATES for end, weight in least(steps, 6, start).items()}


def block_ways(outline: str) -> list[int]:
    """The block as one step: 32 x cost + rank of its edits, or -1, for each pair of states."""
    weights, digits = block_weights(outline), 3 * len(outline)
    low = {pair: weight & ((1 << digits) - 1) for pair, weight in weights.items()}
    rank = {edits: i for i, edits in enumerate(sorted(set(low.values())))}
    return [
        32 * (weights[a, b] >> digits) + rank[low[a, b]] if (a, b) in weights else -1 for a in STATES for b in STATES
    ]


def cheapest_path(blocks: list[list[int]]) -> tuple[int, list[str]]:
    """The least cost of a conversation, and the states before, between and after its blocks."""
    pairs = [(a, b) for a in STATES for b in STATES]
    steps = [{pair: divmod(way, 32) for pair, way in zip(pairs, block) if way >= 0} for block in blocks]
    ends = {(state, "a"): (INSERT * len(inserted), len(inserted)) for state, inserted in ENDINGS.items()}
    weight = min(least([*steps, ends], 5, "-").values())
    states = ["-"]
    for i, step in enumerate(steps):
        rank = weight >> 5 * (len(steps) - i) & 31
        # From a given state, edits lead to one state only.
        states.append(next(b for (a, b), (_, r) in step.items() if a == states[-1] and r == rank))
    return weight >> 5 * (len(steps) + 1), states


def block_edits(outline: str, start: str, end: str, last: bool) -> list[tuple[int, str, str | None]]:
    """The edits of a block in order: the turn's number in it, the edit and a new role."""
    turns = len(outline) // 2
    octal = f"{block_weights(outline)[start, end] & ((1 << 6 * turns) - 1):0{2 * turns}o}"
    edits, state = [], start
    for i in range(turns + last):
        for edit in octal[2 * i : 2 * i + 2].translate(LETTERS) if i < turns else ENDINGS[end]:
            role = None
            if edit in "IR":
                state = "a" if state == "u" else "u"
                role = ROLES[state]
            elif edit == "K":
                state = outline[2 * i]
            edits.append((i, edit, role))
    return edits


def in_order(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of all turns with their ``place``, a number in reading order.

    Turns are ordered by number, nulls first; those with the same number by role and
    text. Null roles and texts are empty.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.withColumns({"said_a": F.xxhash64(F.lit(1), "role", "text"), "said_b": F.xxhash64(F.lit(2), "role", "text")})
    ordered = rows.orderBy("conv_id", "turn", "role", F.substring("text", 1, 100), "said_a", "said_b")
    return stored(ordered.withColumn("place", F.monotonically_increasing_id()), "turns")


def outlines(ordered: DataFrame, block: int = BLOCK) -> DataFrame:
    """Blocks of up to ``block`` neighbouring turns of one conversation.

    Returns ``conv_id``, ``first`` (the place of the first turn), ``outline`` and the
    numbers of ``blank``, ``duplicate`` and ``truncated`` turns, each turn counting for its
    first fault.
    """
    ending = F.rtrim("text", F.lit(SPACE))
    rows = ordered.select(
        "conv_id",
        "place",
        F.when(F.substring("role", 1, 1).isin(*"sua"), F.substring("role", 1, 1)).otherwise("x").alias("role"),
        F.when(ending == "", "b").when(F.right(ending, F.lit(1)).isin(*".!?"), "k").otherwise("t").alias("fault"),
    )
    said_first = ordered.groupBy("conv_id", "said_a", "said_b").agg(F.min("place").alias("place"))
    rows = rows.join(said_first.select("place", F.lit(True).alias("new")), "place", "left")
    fault = F.when((F.col("fault") != "b") & F.col("new").isNull(), "d").otherwise(F.col("fault"))
    rows = rows.select("conv_id", "place", "role", fault.alias("fault"))
    marks = F.array_sort(F.collect_list(F.struct("place", F.concat("role", "fault").alias("mark"))))
    return rows.groupBy("conv_id", F.floor(F.col("place") / block).alias("block")).agg(
        F.min("place").alias("first"),
        F.array_join(marks["mark"], "").alias("outline"),
        *(F.count_if(F.col("fault") == k[0]).alias(k) for k in ("blank", "duplicate", "truncated")),
    ).drop("block")


def _solve_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ways = [block_ways(o.as_py()) for o in batch.column("outline")]
        yield batch.append_column("ways", pa.array(ways, pa.list_(pa.int64())))


def _solve_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        solved = [cheapest_path([b["ways"] for b in blocks]) for blocks in batch.column("blocks").to_pylist()]
        states = pa.array([states for _, states in solved], pa.list_(pa.string()))
        yield batch.append_column("cost", pa.array([cost for cost, _ in solved], pa.int64())).append_column("states", states)


def _write_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("nth", pa.int64()), ("edit", pa.string()), ("role", pa.string())]))
    for batch in batches:
        edits = [block_edits(*row.values()) for row in batch.select(["outline", "start", "end", "last"]).to_pylist()]
        edits = [[dict(zip(("nth", "edit", "role"), e)) for e in block] for block in edits]
        yield batch.select(["conv_id", "first"]).append_column("edits", pa.array(edits, kind))


def _with(df: DataFrame, column: str) -> str:
    return ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in df.schema), column])


def repair(turns: DataFrame, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of every conversation in ``turns`` (``conv_id, turn, role, text``).

    Returns two tables. The first has a row for each edit: ``conv_id``, ``first`` and ``nth``,
    which give their order, ``edit`` and the ``role`` and ``text`` of the turn after it;
    deleted turns keep theirs. The second has a row for each conversation:

    - ``gaps``: numbers missing between its least and greatest turn;
    - ``blank``, ``duplicate``, ``truncated``: turns by their first fault;
    - ``illegal``: neighbouring turns whose roles may not follow each other;
    - ``cost`` and ``audit``: of the repair, one letter of ``DIKR`` for each edit.

    Turns without a ``conv_id`` are one conversation. A role counts by its initial; other
    initials than s, u and a, and empty roles, follow nothing. An empty table gives two.
    """
    ordered = in_order(turns)
    outlined = outlines(ordered, block)
    blocks = stored(outlined.mapInArrow(_solve_blocks, _with(outlined, "ways array<bigint>")), "outlines")

    paths = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "ways"))).alias("blocks"))
    solved = paths.mapInArrow(_solve_conversations, _with(paths, "cost bigint, states array<string>"))
    solved = solved.select("conv_id", "cost", "states", F.posexplode("blocks").alias("i", "block"))
    solved = solved.select(
        F.col("block.first").alias("first"),
        F.when(F.col("i") == 0, F.col("cost")).otherwise(0).alias("cost"),
        F.get("states", F.col("i")).alias("start"),
        F.get("states", F.col("i") + 1).alias("end"),
        (F.col("i") + 2 == F.size("states")).alias("last"),
    )
    solved = stored(blocks.drop("ways").join(solved, "first"), "repairs")
    edited = solved.select("conv_id", "first", "outline", "start", "end", "last")
    edits = "edits array<struct<nth bigint, edit string, role string>>"
    edited = edited.mapInArrow(_write_edits, _with(solved.select("conv_id", "first"), edits))
    edited = stored(edited, "edits")

    listed = edited.select("conv_id", "first", F.posexplode("edits").alias("nth", "e"))
    # An inserted turn has no text to find; numbers below zero match none and spread evenly.
    place = F.when(F.col("e.edit") == "I", -1 - F.col("first") - F.col("nth")).otherwise(F.col("first") + F.col("e.nth"))
    said = ordered.select("place", F.col("role").alias("old_role"), F.col("text").alias("old_text"))
    listed = listed.withColumn("place", place).join(said, "place", "left").select(
        "conv_id",
        "first",
        "nth",
        F.col("e.edit").alias("edit"),
        F.coalesce("e.role", "old_role").alias("role"),
        F.coalesce("old_text", F.lit("")).alias("text"),
    )
    return listed, _summary(ordered, solved, edited)


def _summary(ordered: DataFrame, solved: DataFrame, edited: DataFrame) -> DataFrame:
    counts = ["blank", "duplicate", "truncated", "cost"]
    distinct = ordered.groupBy("conv_id", "turn").agg(F.lit(0))
    numbers = distinct.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("bigint").alias("gaps")
    )
    # Marks of all blocks in a row: one short text for each conversation, about as long as its audit.
    marks = F.array_sort(F.collect_list(F.struct("first", "outline")))
    roles = F.regexp_replace(F.array_join(marks["outline"], ""), "(.).", "$1")
    pairs = F.greatest(F.length(roles) - 1, F.lit(0)) - F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    sums = solved.groupBy("conv_id").agg(pairs.cast("bigint").alias("illegal"), *(F.sum(c).alias(c) for c in counts))
    letters = F.array_sort(F.collect_list(F.struct("first", F.array_join("edits.edit", "").alias("letters"))))
    audits = edited.groupBy("conv_id").agg(F.array_join(letters["letters"], "").alias("audit"))
    # The three tables have the same conversations; a union and a group keep one without an id.
    parts = numbers.unionByName(sums, allowMissingColumns=True).unionByName(audits, allowMissingColumns=True)
    columns = ["gaps", *counts[:3], "illegal", "cost", "audit"]
    return parts.groupBy("conv_id").agg(*(F.max(c).alias(c) for c in columns))


def transcript_hashes(edited: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its repaired turns, each ``role:text``, joined by line breaks.

    ``edited`` is the first table of ``repair``. The hash runs over a conversation's text in
    order, so one task reads all of it, a batch at a time; it never holds more than that.
    Conversations without turns left have no row.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, state, names = None, None, ["conv_id", "sha256"]
        for batch in batches:
            keys, hashes = [], []
            for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if state is None or key != of:
                    if state is not None:
                        keys.append(of)
                        hashes.append(state.hexdigest())
                    of, state = key, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            key_type = batch.schema.field("conv_id").type
            yield pa.RecordBatch.from_arrays([pa.array(keys, key_type), pa.array(hashes, pa.string())], names)
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([of], key_type), pa.array([state.hexdigest()])], names)

    left = edited.where("edit != 'D'").repartition("conv_id").sortWithinPartitions("conv_id", "first", "nth")
    return left.select("conv_id", "role", "text").mapInArrow(digest, _with(edited.select("conv_id"), "sha256 string"))
