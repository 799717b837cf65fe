"""Attributing tokens to the sections of a document.

A section's token count depends on its surroundings: encoding sections one by one gives
other tokens than encoding the document. So the document is encoded once, whole.
The tokens of a byte-level vocabulary follow each other without gaps, so running sums of
their lengths are their places in the text, and sections are looked up among these.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BYTE_RANKS = "$TOKENIZER_DIR/byte_bpe_50k.tiktoken"
# How the vocabulary's texts were split into words before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "middle", "last")
BATCH = 500

# The pattern's search for the end of white space fails on runs of a million characters.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

ONE_WORD = "(?s).+"

_ENCODINGS: dict[tuple[str, str], tuple] = {}


def encoding(path: str, pattern: str = PATTERN):
    """The tokenizer of a rank file and the byte length of each token, loaded once per process."""
    if (path, pattern) not in _ENCODINGS:
        import tiktoken

        with open(os.path.expandvars(path), "rb") as ranks:
            tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks)}
        sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        for token, rank in tokens.items():
            sizes[rank] = len(token)
        tokenizer = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=tokens, special_tokens={})
        _ENCODINGS[path, pattern] = tokenizer, sizes
    return _ENCODINGS[path, pattern]


def encoded(text: str, ranks: str = BYTE_RANKS) -> np.ndarray:
    """The token ids of a text.

    A run of white space is one word but for its last character, which belongs to what
    follows. Long runs are cut out as such words, so the ids are those of the whole text.
    """
    whole, ids, at = encoding(ranks)[0], [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids.append(whole.encode_to_numpy(text[at : run.start()], disallowed_special=()))
        one_word = encoding(ranks, ONE_WORD)[0]
        ids.append(one_word.encode_to_numpy(text[run.start() : end], disallowed_special=()))
        at = end
    ids.append(whole.encode_to_numpy(text[at:], disallowed_special=()))
    return np.concatenate(ids)


def line_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte (exclusive) of each line, its line break included."""
    ends = np.flatnonzero(raw == 10) + 1
    if len(raw) and (not len(ends) or ends[-1] < len(raw)):
        ends = np.append(ends, len(raw))
    return np.concatenate(([0], ends[:-1])).astype(np.int64)[: len(ends)], ends


def count_tokens(
    sizes: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str = "middle"
) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of them reach beyond it.

    ``sizes`` are the byte lengths of the document's tokens in order. A token belongs
    to the sections that hold its first, middle or last byte, by ``rule``; of an even
    number of bytes, the earlier one is the middle.
    """
    after = np.cumsum(sizes)
    before = after - sizes
    place = {"first": before, "middle": before + (sizes - 1) // 2, "last": after - 1}[rule]
    low, high = np.searchsorted(place, starts), np.searchsorted(place, ends)
    # Of the tokens placed inside, the first few may begin before the section and the
    # last few may end after it; the rest lie within.
    begins = np.clip(np.searchsorted(before, starts), low, high)
    ends_late = np.clip(np.searchsorted(after, ends, side="right"), low, high)
    return high - low, (high - low) - np.maximum(ends_late - begins, 0)


def attribute_tokens(
    docs: DataFrame,
    sections: str | None = None,
    rule: str = "middle",
    ranks: str = BYTE_RANKS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The number of tokens in each section of each document.

    ``sections`` names a column of arrays of ``start, end`` in code points, end
    exclusive; they may leave gaps or overlap, and are cut to the text. A null bound is 0,
    and a section that ends before it starts is empty. Without the column,
    sections are lines with their line breaks, so that their counts add up to the
    document's. A token across a boundary counts for the section with its middle byte, or
    its ``first`` or ``last`` by ``rule``.

    Returns ``key``, ``section`` (from 0), ``start``, ``end``, ``n_tokens`` and
    ``n_shared`` (those of them that reach beyond the section). Documents without
    sections, null and empty texts among them, have no rows.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    columns = {"key": docs[key], "text": docs[text]} | ({"sections": docs[sections]} if sections else {})
    source = docs.select(*(column.alias(name) for name, column in columns.items()))
    key_type = source.schema["key"].dataType.simpleString()
    names = ["key", "section", "start", "end", "n_tokens", "n_shared"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_sizes = encoding(ranks)[1]
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH):
                batch = whole.slice(first, BATCH)
                found = []
                for row, value in enumerate(batch.column("text")):
                    value = value.as_py() or ""
                    raw = np.frombuffer(value.encode(), np.uint8)
                    places = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))  # byte of each character
                    if sections:
                        given = [s or {} for s in batch.column("sections")[row].as_py() or []]
                        bounds = [(s.get("start") or 0, s.get("end") or 0) for s in given]
                        spans = np.clip(np.array(bounds, np.int64).reshape(-1, 2), 0, len(value))
                        spans[:, 1] = spans.max(axis=1)
                        starts, ends = places[spans[:, 0]], places[spans[:, 1]]
                    else:
                        starts, ends = line_bounds(raw)
                        spans = np.stack((np.searchsorted(places, starts), np.searchsorted(places, ends)), 1)
                    if not len(starts):
                        continue
                    ids = encoded(value, ranks)
                    tokens, shared = count_tokens(token_sizes[ids], starts, ends, rule)
                    number = np.arange(len(starts))
                    found.append(np.stack((np.full(len(starts), row), number, *spans.T, tokens, shared)))
                if found:
                    rows, *values = np.concatenate(found, 1)
                    keys = batch.column("key").take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([keys, *map(pa.array, values)], names)

    counts = ", ".join(f"{name} bigint" for name in names[1:])
    return source.mapInArrow(count, f"key {key_type}, {counts}").withColumnRenamed("key", key)


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of every line of every document."""
    return attribute_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
