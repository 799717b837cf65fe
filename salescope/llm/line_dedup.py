"""Deleting runs of lines that an earlier text already holds.

Each text is a sequence of line ids, and every line starts a suffix of it. Prefix
doubling sorts the suffixes: ranks by 2n lines follow from pairs of ranks by n lines.
Suffixes that share a run of lines form one interval of the sorted order, whose
first member in document order keeps the run while the others lose it.

Only lines that occur twice take part, and only suffixes that still share their
beginning with another are ranked further. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.staging import stored

MIN_WORDS = 50
_WORD = r"[^\x20\x09-\x0D]+"


def _numbered_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each line with a word: its document, place among such lines (``n``) and in the text (``at``)."""
    lines = F.transform(F.split(text, "\n", -1), lambda line, at: F.struct(at.alias("at"), line.alias("line")))
    with_words = F.filter(lines, lambda x: x["line"].rlike(_WORD))
    return docs.select(
        F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")).alias("doc"),
        F.posexplode(with_words).alias("n", "entry"),
    ).select(
        "doc",
        "n",
        "entry.at",
        F.unhex(F.md5("entry.line")).alias("id"),
        F.regexp_count("entry.line", F.lit(_WORD)).alias("words"),
    )


def _ranked(rows: DataFrame, by: list[str], name: str) -> DataFrame:
    """Add ``name``, the rank of each row's ``by`` among those that occur more than once, else null."""
    repeated = rows.where(" AND ".join(f"{c} IS NOT NULL" for c in by)).groupBy(*by).count().where("count > 1")
    order = repeated.drop("count").repartitionByRange(*by).sortWithinPartitions(*by)
    return rows.join(stored(order.withColumn(name, F.monotonically_increasing_id()), "ranks"), by, "left")


def _run(lines: Column, least: int) -> Column:
    """How many of ``lines``, an array of ``away, words``, hold ``least`` words together; null if all hold fewer.

    Lines count from the nearest on and must follow each other without a gap.
    """
    start = F.struct(F.lit(0).alias("lines"), F.lit(0).cast("bigint").alias("words"))
    total = F.aggregate(
        lines,
        start,
        lambda run, line: F.when(
            (run["words"] < least) & (line["away"] == run["lines"]),
            F.struct((run["lines"] + 1).alias("lines"), (run["words"] + line["words"]).alias("words")),
        ).otherwise(run),
    )
    return F.when(total["words"] >= least, total["lines"])


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The lines that lie in a later copy of a run of at least ``min_words`` words.

    Returns ``doc`` (``key`` and a hash of the text) and ``lines``, the sorted line
    numbers from 0. A run is made of whole lines; lines without words neither count
    nor interrupt it. Of the copies, the one with the least key, and in a text the
    first one, is not listed.

    Every repeated run is the union of the shortest runs with enough words that
    start or end at its lines, so only those are looked up. A run of that kind has at
    most ``min_words`` lines, which bounds the doubling.
    """
    rows = _ranked(_numbered_lines(docs, key, text), ["id"], "rank0").where("rank0 IS NOT NULL").drop("id")
    rows = stored(rows, "lines")
    in_text = Window.partitionBy("doc").orderBy("n")
    levels = 1
    while 2**levels <= min_words:
        half = 2 ** (levels - 1)
        paired = rows.withColumn("next", F.max(f"rank{levels - 1}").over(in_text.rangeBetween(half, half)))
        longer = _ranked(paired, [f"rank{levels - 1}", "next"], f"rank{levels}").drop("next")
        longer = stored(longer, "lines")
        if longer.where(f"rank{levels} IS NOT NULL").isEmpty():
            break
        rows, levels = longer, levels + 1

    def gathered(first: int, last: int) -> Column:
        away = F.struct("n", "words")
        return F.collect_list(away).over(in_text.rangeBetween(first, last))

    ahead = F.transform(
        gathered(0, min_words - 1), lambda x: F.struct((x["n"] - F.col("n")).alias("away"), x["words"].alias("words"))
    )
    behind = F.transform(
        F.reverse(gathered(1 - min_words, 0)),
        lambda x: F.struct((F.col("n") - x["n"]).alias("away"), x["words"].alias("words")),
    )
    near = rows.select("doc", "n", ahead.alias("ahead"), behind.alias("behind"))
    runs = near.select("doc", F.col("n").alias("first"), _run(F.col("ahead"), min_words).alias("length")).union(
        near.select("doc", F.col("n") - _run(F.col("behind"), min_words) + 1, _run(F.col("behind"), min_words))
    )
    # Two ranks by a power of two lines, one from each end, name a run of any length.
    level = F.floor(F.log2("length")).cast("int")
    runs = runs.where("length IS NOT NULL").distinct().withColumn("level", level).where(F.col("level") < levels)
    runs = runs.withColumn("second", F.expr("first + length - shiftleft(1, level)"))
    ranks = rows.select("doc", "n", F.array(*(f"rank{i}" for i in range(levels))).alias("ranks"))
    head = ranks.select("doc", F.col("n").alias("first"), F.col("ranks").alias("head"))
    tail = ranks.select("doc", F.col("n").alias("second"), F.col("ranks").alias("tail"))
    named = (
        runs.join(head, ["doc", "first"])
        .join(tail, ["doc", "second"])
        .select("doc", "first", "length", F.expr("head[level]").alias("head"), F.expr("tail[level]").alias("tail"))
        .where("head IS NOT NULL AND tail IS NOT NULL")
    )
    named = stored(named, "runs")
    name = ["length", "head", "tail"]
    keeper = named.groupBy(*name).agg(F.min(F.struct("doc", "first")).alias("keeper"), F.count("*").alias("copies"))
    # Stored, it meets the runs in a join that Spark can split where one run has many copies.
    keeper = stored(keeper.where("copies > 1"), "keepers")
    later = named.join(keeper, name).where(F.struct("doc", "first") != F.col("keeper"))
    gone = later.select("doc", F.explode(F.expr("sequence(first, first + length - 1)")).alias("n")).distinct()
    return gone.join(rows.select("doc", "n", "at"), ["doc", "n"]).groupBy("doc").agg(
        F.sort_array(F.collect_set("at")).alias("lines")
    )


def delete_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """``docs`` without the later copies of repeated runs of lines.

    All rows and columns stay; ``text`` changes and ``deleted_lines`` is added, or
    replaced if there is one. A text whose lines all go becomes empty; a null text
    stays null. Rows equal in key and text count as one document, so they lose the
    same lines. Rows with a null key come first in document order.
    """
    gone = repeated_lines(docs, key, text, min_words).select(
        F.col("doc.key").alias("_key"), F.col("doc.text").alias("_hash"), F.col("lines").alias("_lines")
    )
    columns = [c for c in docs.columns if c != "deleted_lines"]
    joined = docs.select(*columns).join(
        gone, F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_hash")), "left"
    )

    def left(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_lines"))
        return F.array_join(F.transform(numbers, lambda at: F.get(lines, at)), "\n")

    # Mapping an array of one text splits it once, however many of its lines are looked up.
    short = F.transform(F.array(F.split(text, "\n", -1)), left)[0]
    cut = F.when(F.col("_lines").isNull(), F.col(text)).otherwise(short)
    return joined.select(
        *(cut.alias(c) if c == text else F.col(c) for c in columns),
        F.coalesce(F.size("_lines"), F.lit(0)).alias("deleted_lines"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without repeated passages of 50 words or more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return delete_repeated_lines(docs).select("doc_id", "deleted_lines", "text")
