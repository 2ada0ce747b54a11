"""Counting and deterministic ranking.

Rankings are deterministic: ties are broken by the key columns ascending in
code-point order (Spark compares strings as UTF-8 bytes), nulls last, so the
rows that make a cut never depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key combination (nulls are keys). Partial counts are combined
    map-side before the shuffle, so a hot key costs one row per task."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def ranking_order(order_col: str, keys: Sequence[str]) -> list[Column]:
    return [F.desc(order_col)] + [F.asc_nulls_last(k) for k in keys]


def top_k(df: DataFrame, order_col: str, keys: Sequence[str], k: int | None) -> DataFrame:
    """The k rows with the largest ``order_col``, ties by keys ascending, nulls last.

    ``limit`` after ``orderBy`` plans as TakeOrderedAndProject: each task keeps
    its own k best and only those reach the final merge.
    """
    ordered = df.orderBy(*ranking_order(order_col, keys))
    return ordered if k is None else ordered.limit(k)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order_col: str,
    keys: Sequence[str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The k best rows of each group, with their 1-based rank.

    ``row_number() <= k`` is planned with a partial WindowGroupLimit: every
    task keeps only its k best rows per group before the shuffle, so a large
    group reaches its final ranking as at most k rows per task.
    """
    w = Window.partitionBy(*groups).orderBy(*ranking_order(order_col, keys))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
