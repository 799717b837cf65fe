"""Packing tokenised documents into training sequences.

Best-fit decreasing puts each document, longest first, into the open sequence
with the least room that still holds it. Documents of equal length are
interchangeable, so the packing is planned on counts per length: at most
``capacity`` rows, however many documents there are. Each document then looks up
its place by its rank among those of its length.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.staging import stored

ROWS = 1000  # documents in one batch of token ids


class Cache(dict):
    """Token ids of short texts; it starts afresh when it would pass ``LIMIT`` bytes.

    Long texts are not kept: in scripts without spaces a "word" can be a paragraph.
    """

    LIMIT = 110_000_000
    LONGEST = 40  # characters

    held = 0

    def keep(self, text: str, ids: bytes) -> None:
        if len(text) <= self.LONGEST:
            self.held += 180 + 4 * len(text) + len(ids)  # both objects and their place in the table
            if self.held > self.LIMIT:
                self.clear()
                self.held = 0
            self[text] = ids


class WordIds(Cache):
    """The packed token ids of words, each computed when first asked for.

    For tokenizers that drop white space and lower-case their input: the ids of a
    text are then those of its words in a row. Ids are unsigned 32-bit,
    little-endian.
    """

    # Words of these letters and signs are runs of letters and runs of signs, and
    # need no normalisation but lower case.
    PLAIN = re.compile(r"[!-&(-/:-@\[-`{-~A-Za-zÀ-ÖØ-öø-ÿ]+")
    RUNS = re.compile(r"[a-zß-öø-ÿ]+|[^a-zß-öø-ÿ]+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_letters = {c: to_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.runs = Cache()

    def __missing__(self, word: str) -> bytes:
        if self.PLAIN.fullmatch(word) and "<|" not in word:
            ids = b"".join(map(self.run, self.RUNS.findall(word.lower())))
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self.keep(word, ids)
        return ids

    def run(self, run: str) -> bytes:
        ids = self.runs.get(run)
        if ids is None:
            found = [token.id for token in self.model.tokenize(run.translate(self.byte_letters))]
            ids = struct.pack(f"<{len(found)}I", *found)
            self.runs.keep(run, ids)
        return ids

    def text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_WORD_IDS: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The word cache of this Python process for the tokenizer at ``path``."""
    path = os.path.expandvars(path)
    if path not in _WORD_IDS:
        _WORD_IDS[path] = WordIds(path)
    return _WORD_IDS[path]


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each text's token ids and ``end_id``, cut into pieces of ``capacity`` ids.

    Returns ``key``, ``piece`` (from 0), ``start``, ``length`` and ``ids``
    (unsigned 32-bit, little-endian). A null text counts as empty and has the one
    id ``end_id``. Each row of ``docs`` has its own pieces, repeated rows
    included. ``tokenizer`` is a file path on every executor and may hold
    environment variables; the tokenizer must drop white space and lower-case.
    """
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    key_field = source.schema["key"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, last = word_ids(tokenizer), struct.pack("<I", end_id)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row, value in enumerate(part.column("text")):
                    found = words.text(value.as_py() or "") + last
                    for piece, start in enumerate(range(0, len(found) // 4, capacity)):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        ids.append(found[4 * start : 4 * (start + capacity)])
                        lengths.append(len(ids[-1]) // 4)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key").take(pa.array(rows, pa.int64())),
                        pa.array(pieces, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["key", "piece", "start", "length", "ids"],
                )

    pieces = source.mapInArrow(encode, f"key {key_field}, piece int, start bigint, length bigint, ids binary")
    return pieces.withColumnRenamed("key", key)


class OpenSequences:
    """Sequences with room left, found by the least room that suffices.

    A segment tree over the possible amounts of room holds in each node whether
    any sequence below it is open, so the tightest fit is one descent. Sequences
    with equal room are kept as ranges of ids.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = bytearray(2 * self.leaves)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(self.leaves)]

    def put(self, room: int, first: int, count: int) -> None:
        if room == 0 or count == 0:
            return
        self.ranges[room].append((first, count))
        node = self.leaves + room
        while node and not self.open[node]:
            self.open[node] = 1
            node //= 2

    def take(self, room: int) -> tuple[int, int]:
        found = self.ranges[room].pop()
        if not self.ranges[room]:
            node = self.leaves + room
            self.open[node] = 0
            while node > 1 and not self.open[node ^ 1]:
                node //= 2
                self.open[node] = 0
        return found

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length``, if any sequence has it."""
        node = self.leaves + length
        while not self.open[node]:
            while node & 1:  # a right child: what comes next is above it
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        return node - self.leaves


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Best-fit decreasing for ``counts`` documents of each length.

    Returns the number of sequences and rows of ``length, first rank, first
    sequence, documents per sequence, offset``: from its first rank on, a row
    fills sequence after sequence with so many documents of its length, starting
    at its offset. Rows are sorted by length and rank.
    """
    sequences, rows = OpenSequences(capacity), []
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = sequences.tightest(length)
            if room is None:
                room, each = capacity, capacity // length
                first, there = opened, -(-left // each)
                opened += there
            else:
                each = room // length
                first, there = sequences.take(room)
            # After one document goes in, its sequence is the tightest until it is full.
            full = min(there, left // each)
            rows.append((length, rank, first, each, capacity - room))
            rank, left = rank + full * each, left - full * each
            sequences.put(room - full // max(full, 1) * each * length, first, full)
            if full < there and 0 < left < each:
                sequences.put(room - left * length, first + full, 1)
                rank, left, full = rank + left, 0, full + 1
            sequences.put(room, first + full, there - full)
    return np.array(sorted(rows), np.int64).reshape(-1, 5), opened


def pack(pieces: DataFrame, capacity: int = 2048, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each row of ``pieces``.

    Sequences hold at most ``capacity`` tokens, without gaps, and are numbered
    from 0. Every ``length`` must be from 1 to ``capacity``; otherwise the job
    fails with an error. Columns named like the two new ones are replaced.
    ``pieces`` is read several times, so pass a stored table.

    Ranks within a length come from two steps: counts per length and block of
    rows, then positions inside each block, so a frequent length is spread over
    many tasks.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}  # at most capacity rows
    if any(n is None or not 1 <= n <= capacity for n in counts):
        raise ValueError(f"{length} must be from 1 to {capacity}")
    plan, _ = plan_sequences(counts, capacity)
    spark = pieces.sparkSession
    shipped = spark.sparkContext.broadcast(plan)

    order = [F.col(c) for c in names]
    blocks = max(1, sum(counts.values()) // 1000)
    marked = pieces.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = (
        marked.groupBy(length, "_block")
        .count()
        .withColumn("_before", F.sum("count").over(Window.partitionBy(length).orderBy("_block")) - F.col("count"))
        .drop("count")
    )
    inside = F.row_number().over(Window.partitionBy(length, "_block").orderBy(*order)) - 1
    ranked = (
        marked.withColumn("_inside", inside)
        .join(before, [length, "_block"])
        .withColumn("_rank", F.col("_before") + F.col("_inside"))
        .select(*names, "_rank")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shipped.value
        keys = (plan[:, 0] << 44) + plan[:, 1]
        for batch in batches:
            size, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (length, "_rank"))
            row = plan[np.searchsorted(keys, (size << 44) + rank, side="right") - 1]
            nth = rank - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in names),
                    pa.array(row[:, 2] + nth // row[:, 3]),
                    pa.array(row[:, 4] + nth % row[:, 3] * size),
                ],
                [*names, "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


WORD_TOKENIZER = "$TOKENIZER_DIR/word_bpe_49k.json"


def pack_documents(docs: DataFrame, tokenizer: str = WORD_TOKENIZER, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "pieces"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
