"""Values carried forward along a total order, without ordering all rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.storage import materialize


def carry_forward(rows: DataFrame, order: Sequence[str], states: Sequence[str]) -> DataFrame:
    """Add ``{state}_now`` and ``{state}_before``: the latest non-null value of each state
    column up to a row, and up to the row before it.

    Rows are cut into slices along ``order`` (which must be unique) and swept slice by
    slice; only the last values of each slice, one row per slice, are put in order together.
    """
    rows = materialize(rows.repartitionByRange(*order).withColumn("__slice", F.spark_partition_id()))
    last = [F.max(F.when(F.col(s).isNotNull(), F.struct(*order, F.col(s).alias("__value")))).getField("__value").alias(f"__{s}") for s in states]
    earlier = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("__slice").agg(*last).select("__slice", *(F.last(f"__{s}", True).over(earlier).alias(f"__{s}") for s in states))
    here = Window.partitionBy("__slice").orderBy(*order)
    added = {}
    for name, until in (("now", 0), ("before", -1)):
        window = here.rowsBetween(Window.unboundedPreceding, until)
        added |= {f"{s}_{name}": F.coalesce(F.last(s, True).over(window), F.col(f"__{s}")) for s in states}
    return rows.join(F.broadcast(carried), "__slice").withColumns(added).drop("__slice", *(f"__{s}" for s in states))
