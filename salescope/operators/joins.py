"""Joining the order feed to a dimension table.

No side is marked for broadcast: Spark's size statistics ship a small dimension to
every task, and a large one goes through a sort-merge join, where adaptive execution
splits partitions made large by popular keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(
    fact: DataFrame, dim: DataFrame, key: str, how: str = "inner", keep_fact_order: bool = True
) -> DataFrame:
    """Equi-join ``fact`` to ``dim`` on ``key``.

    NULL keys never match. A key listed twice in ``dim`` multiplies its fact
    rows, as an inner join does. With ``keep_fact_order`` the fact columns
    come first in their own order, then the dimension's; otherwise ``key``
    leads, as in any join on a column name.
    """
    joined = fact.join(dim, key, how)
    if not keep_fact_order:
        return joined
    dim_cols = [c for c in dim.columns if c != key]
    return joined.select(*[F.col(f"`{c}`") for c in fact.columns], *[F.col(f"`{c}`") for c in dim_cols])
