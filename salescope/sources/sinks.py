"""Writers.

Every writer goes through Spark's file commit protocol: tasks write to a
staging area and files appear only when the job commits, so a lost executor
or a retried task leaves neither partial nor duplicate files. ``overwrite``
replaces the target's earlier content; ``append`` adds files and leaves the
existing ones untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.sources.text_options import CSV_WRITE_OPTIONS, JSON_WRITE_OPTIONS


def write_parquet(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Replace the Parquet table at ``path``."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def write_parquet_append(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Add the rows of ``df`` to the Parquet table at ``path`` (no deduplication).

    The first call creates the table. Earlier files are never rewritten.
    """
    df.write.mode("append").option("compression", compression).parquet(path)


def write_parquet_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    compression: str = "snappy",
    files_per_value: int | None = None,
) -> None:
    """Replace a Parquet table written as one folder per value of ``by``.

    Filters on ``by`` later read only the matching folders. By default rows
    are not moved: each task sorts its own rows by the partition columns and
    writes one file per value it holds. A feed that arrives roughly in time
    order therefore gives each task one or two month folders. With
    ``files_per_value`` the rows are first shuffled on the partition columns
    plus a hash salt, so every value is spread over that many files and no
    single task writes a whole busy month.
    """
    cols = list(by)
    if files_per_value:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_value))
        df = df.repartition(*[F.col(c) for c in cols], salt)
    (
        df.sortWithinPartitions(*cols)
        .write.mode("overwrite")
        .option("compression", compression)
        .partitionBy(*cols)
        .parquet(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Replace a CSV table at ``path``, with a header row in every file.

    NULL is written as an empty field and the empty string as ``""``; edge
    spaces, quotes, commas and line breaks are kept by quoting, and
    timestamps keep microseconds. Read it back with
    :func:`salescope.sources.scan_csv`.
    """
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Replace a JSON Lines table: one object per row, NULL fields kept."""
    df.write.mode("overwrite").options(**JSON_WRITE_OPTIONS).json(path)


def write_orc(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Replace the ORC table at ``path``."""
    df.write.mode("overwrite").option("compression", compression).orc(path)


def write_n_files(df: DataFrame, path: str, fmt: str = "csv", n: int = 1) -> None:
    """Replace a table written as exactly ``n`` data files.

    ``n = 1`` is for small reports that people open by hand: the rows are
    merged into one partition (without a shuffle) and keep their order.
    Larger ``n`` spreads a big table evenly over ``n`` files with a shuffle.
    Only call this with ``n = 1`` on bounded results such as a top-n report.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    shaped = df.coalesce(1) if n == 1 else df.repartition(n)
    writer = shaped.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    elif fmt == "json":
        writer.options(**JSON_WRITE_OPTIONS).json(path)
    elif fmt in ("parquet", "orc"):
        writer.format(fmt).save(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
