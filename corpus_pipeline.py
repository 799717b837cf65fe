"""Turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, data_dir)`` that reads the documents its
predecessor kept. ``run`` writes every stage's result as Parquet and rereads it, so a
lost executor or a failed stage costs one stage, not the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.decontaminate import find_passages
from salescope.llm.line_dedup import delete_repeated_lines
from salescope.llm.near_duplicates import group_near_duplicates
from salescope.llm.packing import pack_documents
from salescope.llm.quality import judge_by_own_languages
from salescope.llm.staging import new_folder, stored

NEAR_COPY = 80  # per cent of their word shingles that near copies share at least


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less those whose ``doc_id`` is in ``rejected``; a null id matches null."""
    ids = stored(rejected.select(F.col("doc_id").alias("_rejected")), "rejected")
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_rejected")), "left_anti")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are long enough, not repetitive, and look like their language."""
    return without(docs, judge_by_own_languages(docs).where("NOT kept"))


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those left without a word go."""
    cut = delete_repeated_lines(docs).where(r"deleted_lines = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'")
    changed = F.when(F.col("deleted_lines") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", changed).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without(docs, group_near_duplicates(docs, similarity=NEAR_COPY).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return without(docs, found.where(F.size("runs") > 0))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line deduplication", delete_repeated_passages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents in ``data_dir``."""
    folder = new_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
