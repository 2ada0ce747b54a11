"""Approximate aggregates with stated error bounds.

* ``approx_distinct_by``: a HyperLogLog sketch per group, exact for small groups.
* ``frequent_items``: Spark's mergeable sketch of the most frequent values.
* ``rate_percentiles``: ``percentile_approx`` (mergeable quantile summaries).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(
    df: DataFrame, groups: Sequence[str], value_col: str, out: str, extra_aggs: Sequence = (), log2_registers: int = 14
) -> DataFrame:
    """Estimated distinct non-null ``value_col`` per group, in one aggregation.

    The standard error is 0.8% with 2^14 registers. The sketch lists the values
    of small groups one by one, so groups of a few hundred are exact."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value_col, log2_registers))
    return df.groupBy(*groups).agg(estimate.alias(out), *extra_aggs)


def frequent_items(df: DataFrame, key_col: str, k: int, tracked: int = 10_000) -> DataFrame:
    """One row: ``n_rows`` and ``items``, the ``k`` most frequent values with estimated counts.

    The sketch keeps ``tracked`` counters per task; values that are rare compared
    with the rest may be left out, so there can be fewer than ``k``. Rows with a
    null value count in ``n_rows`` only.
    """
    top = F.expr(f"approx_top_k(`{key_col}`, {k + 1}, {tracked})")
    return df.agg(F.count("*").alias("n_rows"), F.filter(top, lambda t: t.item.isNotNull()).alias("items"))


def rate_percentiles(counts: DataFrame, value_col: str, accuracy: int = 10_000) -> DataFrame:
    """One row: pairs, p50, p90, p99, max_count over ``value_col``."""
    pct = F.percentile_approx(value_col, [0.5, 0.9, 0.99], accuracy)
    return counts.agg(
        F.count(F.lit(1)).alias("pairs"),
        pct.alias("__p"),
        F.max(value_col).cast("long").alias("max_count"),
    ).select(
        "pairs",
        F.col("__p")[0].cast("long").alias("p50"),
        F.col("__p")[1].cast("long").alias("p90"),
        F.col("__p")[2].cast("long").alias("p99"),
        "max_count",
    )
