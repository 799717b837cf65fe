"""Tables that a job writes once and reads several times."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder that the session names for data shared by all executors.

    A session that runs in one process may leave it unset and then gets a
    temporary folder. On a cluster an unset folder is an error, because files on
    one machine's disk are out of reach for the others.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    return context.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path below the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/corpus-tables/{label}-{uuid.uuid4().hex}"


SLOTS = 1 << 20


def sifted(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``keys``.

    This goes before a join with a table too large to broadcast, so that only rows with a
    chance of a match are shuffled. Keys are hashed to 64 bits in each of ``SLOTS``
    slots; that table has at most ``SLOTS`` rows however many keys there are, so it is
    safe to broadcast. Every row with a key in ``keys`` stays.
    """
    hashed = F.xxhash64(key)
    slot, bit = F.pmod(hashed, F.lit(SLOTS)), F.lit(1).cast("bigint")
    place = F.shiftrightunsigned(hashed, 58).cast("int")
    used = keys.select(slot.alias("_slot"), F.call_function("shiftleft", bit, place).alias("_bit"))
    used = used.groupBy("_slot").agg(F.bit_or("_bit").alias("_bits"))
    found = rows.withColumns({"_at": slot, "_place": place}).join(F.broadcast(used), F.col("_at") == F.col("_slot"))
    return found.where(F.call_function("shiftright", "_bits", "_place").bitwiseAND(F.lit(1)) == 1).select(rows.columns)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage, so a lost executor costs a reread, and tells the
    planner the true size of the table.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
