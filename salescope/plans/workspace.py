"""Where jobs put the tables they write.

Jobs that write and read back take a fresh folder under the shared location
the session names in ``spark.checkpoint.dir``, which every executor can reach
on a cluster. Each run gets its own uniquely named folder, so concurrent runs never collide and no
earlier output has to be removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for intermediate tables."""
    candidates = [spark.conf.get("spark.checkpoint.dir", None)]
    try:
        candidates.append(spark.sparkContext.getCheckpointDir())
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) have only confs.
        pass
    for value in candidates:
        if value:
            return value.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, uniquely named folder path for one run of job ``label``."""
    return f"{shared_root(spark)}/salescope-runs/{label}-{uuid.uuid4().hex}"
