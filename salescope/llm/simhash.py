"""Grouping documents whose fingerprints nearly agree.

A fingerprint has 64 bits, each the majority vote of the text's word shingles. Documents
are linked if at most ``DISTANCE`` bits differ, so at most one differs in the first or in
the last 31 bits. For each of these two parts, the words of a Hamming code are anchors:
every part is one bit at most from exactly one anchor, its home, so two parts that differ
in one bit at most are both within two bits of either's home. Each fingerprint is copied to
the anchors within two bits, at most 16 a part, and compared there with those at home.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.near_duplicates import components
from salescope.llm.staging import sifted, stored

SHINGLE = 3
DISTANCE = 3
SEED = 42
PIECE = 1 << 20  # bytes of a long text that are cut into words at once

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_GAP = re.compile(rb"[\x20\x09-\x0D]")


def shingles(text: bytes, size: int = SHINGLE) -> Iterator[list[bytes]]:
    """All word shingles of a text, repeats included, words joined by a space.

    They come in lists that each cover about ``PIECE`` bytes. Fewer words than ``size`` are
    one shingle; no words are none.
    """
    start, words, some = 0, [], False
    while start < len(text):
        gap = _GAP.search(text, start + PIECE)
        end = gap.start() if gap else len(text)
        words += text[start:end].translate(_LOWER).split()
        start = end
        if len(words) >= size:
            some = True
            line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]).tolist()
            yield [line[a : b - 1] for a, b in zip([0, *ends], ends[size - 1 :])]
            words = words[len(words) - size + 1 :]
    if words and not some:
        yield [b" ".join(words)]


def fingerprint(text: str | None) -> int:
    """The majority vote of the shingles' XXH64 hashes on each bit; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    total, votes = 0, 0
    for some in shingles(text.encode() if text else b""):
        hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in some), ">u8", len(some))
        total += len(some)
        votes = votes + np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes()) if total else 0


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``bits``, the fingerprint as a signed 64-bit number, of each document."""
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py()) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(bits.view(np.int64))], ["key", "bits"])

    return source.mapInArrow(sign, f"key {source.schema['key'].dataType.simpleString()}, bits bigint")


def _bit(position: Column) -> Column:
    """The number with that bit of 1 to 31 set, and 0 for position 0."""
    return F.shiftright(F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int")), 1)


def _syndrome(part: Column) -> Column:
    """The position that turns a 31-bit part into its home anchor, or 0."""
    checks = (sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1) for k in range(5))
    parities = (F.bit_count(part.bitwiseAND(F.lit(mask))) % 2 * (1 << k) for k, mask in enumerate(checks))
    return sum(parities, F.lit(0))


def _anchors(part: Column, syndrome: Column) -> Column:
    """All anchors within two bits of a part: two positions lead to one if they differ by the syndrome."""
    positions = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda p: p <= p.bitwiseXOR(syndrome))
    flipped = F.transform(positions, lambda p: part.bitwiseXOR(_bit(p)).bitwiseXOR(_bit(p.bitwiseXOR(syndrome))))
    return F.array_distinct(flipped)


def links(nodes: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of nodes (``rep``, distinct ``bits``) that differ in up to ``DISTANCE`` bits.

    However many documents there are, a fingerprint has fewer than 44,000 others so near it.
    """
    bits = F.col("bits")
    first = F.struct(F.lit(0).alias("half"), bits.bitwiseAND(F.lit(2**31 - 1)).alias("part"))
    last = F.struct(F.lit(1).alias("half"), F.shiftrightunsigned(bits, 33).alias("part"))
    parts = nodes.select("rep", "bits", F.explode(F.array(first, last)).alias("p")).select("rep", "bits", "p.*")
    parts = parts.withColumn("syndrome", _syndrome(F.col("part")))

    def at(anchor: Column) -> Column:
        return (anchor * 2 + F.col("half")).alias("anchor")

    home = F.col("part").bitwiseXOR(_bit(F.col("syndrome")))
    homes = parts.select(at(home), F.col("rep").alias("a"), F.col("bits").alias("at_home"))
    near = parts.select("rep", "bits", "half", F.explode(_anchors(F.col("part"), F.col("syndrome"))).alias("near"))
    near = near.select(at(F.col("near")), F.col("rep").alias("b"), "bits")
    met = homes.join(sifted(near, homes, "anchor"), "anchor")
    apart = F.bit_count(F.col("at_home").bitwiseXOR(F.col("bits")))
    return met.where((F.col("at_home") < F.col("bits")) & (apart <= DISTANCE)).select("a", "b")


def group_by_fingerprint(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of each document that links between fingerprints lead to.

    Returns one row for each row of ``docs``: ``key``, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the least key reachable, its own included. Texts that are null or
    without words have fingerprint 0, which links like any other. Rows without a key link
    nothing and have no ``component_id`` of their own: they take that of their fingerprint.
    """
    rows = stored(fingerprints(docs, key, text), "fingerprints")
    nodes = rows.where("key IS NOT NULL").groupBy("bits").agg(F.min("key").alias("rep"))
    nodes = stored(nodes, "distinct-fingerprints")
    groups = components(links(nodes))
    of_bits = nodes.join(groups, nodes.rep == groups.node, "left")
    of_bits = of_bits.select("bits", F.coalesce("component", "rep").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return rows.join(of_bits, "bits", "left").select(F.col("key").alias(key), digits.alias("fingerprint"), "component_id")


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and group of every document."""
    return group_by_fingerprint(spark.read.parquet(f"{data_dir}/documents.parquet"))
