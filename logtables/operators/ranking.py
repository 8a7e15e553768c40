"""Exact top-n per group without sending a whole group to one task.

``row_number() <= n`` over a window partitioned by the group is planned by
Spark with a partial group limit before the shuffle: every task keeps at most n
rows per group, so a group's final ranking sees at most n rows per map task,
however many rows the group holds (visible as ``WindowGroupLimit`` on both
sides of the exchange in the physical plan).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n in ``rank_col``.

    ``order`` must end in a tie-breaker that makes the order total, so the
    result is exact and deterministic.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= n)
