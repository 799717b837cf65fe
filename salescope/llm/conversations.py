"""Keeping maximal chat logs and rendering them for training.

Chat services often log a conversation anew after every turn, so the log holds each
conversation many times, each time a little longer. A hash of the turns so far,
updated turn by turn, names every beginning of every conversation. A conversation whose
own hash is the beginning of a longer one is dropped by an anti-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.staging import stored

TURNS_PER_BLOCK = 1000
HASHES = ("hash_a", "hash_b")


def _running(turns: DataFrame, totals: dict[str, Column], inside: dict[str, Column]) -> DataFrame:
    """Add running values over each conversation, a block of turns at a time.

    ``inside`` are windowed values within ``_block``; ``totals`` the same over a whole
    block. Only block totals cross blocks, so a long conversation is spread over tasks.
    The result has both parts, ``<name>`` and ``<name>_before``.
    """
    blocks = turns.groupBy("conv_id", "_block").agg(*(v.alias(f"_{k}") for k, v in totals.items()))
    earlier = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    combine = {"position": F.sum, "hash_a": F.bit_xor, "hash_b": F.bit_xor}
    before = blocks.select(
        F.col("conv_id").alias("_conv"),
        F.col("_block").alias("_of"),
        *(F.coalesce(combine[k](f"_{k}").over(earlier), F.lit(0)).alias(f"{k}_before") for k in totals),
    )
    rows = turns.withColumns(inside)
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_block") == F.col("_of"))
    return rows.join(before, same).drop("_conv", "_of")


def prefix_hashes(turns: DataFrame, block: int = TURNS_PER_BLOCK) -> DataFrame:
    """Each turn's ``position`` in its conversation, from 1, and the hash of all turns up to it.

    ``turns`` has ``conv_id, turn, role, text``. Turns are ordered by ``turn``; the
    numbers may have gaps, and nulls come first. Rows equal in all four columns count
    once. The hash is a pair of 64-bit numbers, ``hash_a`` and ``hash_b``.
    """
    said = F.struct("role", "text")
    rows = turns.select(
        "conv_id", "turn", F.xxhash64(F.lit(1), said).alias("said_a"), F.xxhash64(F.lit(2), said).alias("said_b")
    ).distinct()
    rows = rows.withColumn("_block", F.coalesce(F.floor(F.col("turn") / block), F.lit(-(2**62))))
    in_block = Window.partitionBy("conv_id", "_block").orderBy("turn", "said_a", "said_b")
    rows = _running(rows, {"position": F.count("*")}, {"position": F.row_number().over(in_block)})
    rows = rows.withColumn("position", F.col("position") + F.col("position_before")).drop("position_before")
    rows = rows.withColumns({c: F.xxhash64("position", c) for c in ("said_a", "said_b")})
    in_order = Window.partitionBy("conv_id", "_block").orderBy("position")
    inside = {n: F.bit_xor(s).over(in_order) for n, s in zip(HASHES, ("said_a", "said_b"))}
    rows = _running(rows, {n: F.bit_xor(s) for n, s in zip(HASHES, ("said_a", "said_b"))}, inside)
    so_far = [F.col(n).bitwiseXOR(F.col(f"{n}_before")).alias(n) for n in HASHES]
    return rows.select("conv_id", "turn", "position", *so_far)


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conversations that no longer one begins with: ``conv_id`` and ``n_turns``.

    Of conversations equal in all turns, that with the least id stays; rows without an
    id form one conversation.
    """
    prefixes = stored(prefix_hashes(turns), "prefixes")
    lengths = prefixes.groupBy("conv_id").agg(F.max("position").alias("n_turns")).withColumnRenamed("conv_id", "_conv")
    marked = prefixes.join(lengths, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
    whole = marked.where("position = n_turns").groupBy("position", *HASHES).agg(
        F.min(F.struct("conv_id")).alias("first")
    )
    longer = marked.where("position < n_turns").select("position", *HASHES).distinct()
    return whole.join(longer, ["position", *HASHES], "left_anti").select(
        "first.conv_id", F.col("position").cast("bigint").alias("n_turns")
    )


def render(turns: DataFrame, answered_by: str = "assistant") -> DataFrame:
    """One row per turn of each maximal conversation, as a chat model reads it.

    Returns ``conv_id``, ``position`` from 1, ``rendered`` and ``learned`` (whether the
    model is trained on this turn). The conversation is its rows in a row, which
    are left apart so that a long one never has to fit into one task. A null role reads
    ``unknown``, a null text is empty, and control marks inside a text are broken up.
    """
    kept = stored(maximal_conversations(turns), "maximal").withColumnRenamed("conv_id", "_conv")
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    rows = rows.join(kept, F.col("conv_id").eqNullSafe(F.col("_conv")), "left_semi")
    rows = rows.withColumn("_block", F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(-(2**62))))
    said = F.struct("role", "text")
    order = ["turn", F.xxhash64(F.lit(1), said), F.xxhash64(F.lit(2), said)]
    in_block = Window.partitionBy("conv_id", "_block").orderBy(*order)
    rows = _running(rows, {"position": F.count("*")}, {"position": F.row_number().over(in_block)})
    role, text = (F.replace(F.coalesce(c, F.lit(d)), F.lit("<|"), F.lit("< |")) for c, d in (("role", "unknown"), ("text", "")))
    return rows.select(
        "conv_id",
        (F.col("position") + F.col("position_before")).cast("bigint").alias("position"),
        F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n")).alias("rendered"),
        F.coalesce(F.col("role") == answered_by, F.lit(False)).alias("learned"),
    )


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All maximal conversations, rendered turn by turn."""
    return render(spark.read.parquet(f"{data_dir}/conversations.parquet"))
