"""Traffic anomalies: minutes whose volume jumps far above the preceding hour.

Each minute is compared with the mean and population standard deviation of the
60 minutes before it, minutes without requests counting 0. Only minutes with
traffic can stand out, so only these are stored: sums over the preceding minute
values give both figures, and the span of time covered costs nothing.

The trailing window is computed per UTC day, not over one global ordering:
each day's partition also receives the last ``history`` minutes of the day
before as context rows, so a window never crosses a partition edge and no
single task has to hold the whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.time import utc_wall_clock
from loglens.storage import materialize


def minute_counts(events: DataFrame, ts_col: str = "event_ts") -> DataFrame:
    """(minute, requests) for every minute with traffic, ``minute`` being minutes since the epoch."""
    minute = F.floor(F.unix_seconds(ts_col) / 60).alias("minute")
    return events.filter(F.col(ts_col).isNotNull()).groupBy(minute).agg(F.count(F.lit(1)).alias("requests"))


def anomalous_minutes(
    events: DataFrame,
    ts_col: str = "event_ts",
    history: int = 60,
    min_z: float = 4.0,
    partition_minutes: int = 1440,
) -> DataFrame:
    """(minute_bucket, requests, baseline_mean, baseline_std, z) for minutes
    with ``history`` earlier minutes since the first one with traffic, a non-zero
    spread and z >= ``min_z`` (above 0)."""
    if min_z <= 0:
        raise ValueError("min_z must be above 0")
    counts = materialize(minute_counts(events, ts_col))
    first = F.lit(counts.agg(F.min("minute")).first()[0]).cast("long")
    day = F.floor(F.col("minute") / partition_minutes)
    own = counts.withColumns({"part": day, "own": F.lit(True)})
    context = counts.filter(F.pmod("minute", F.lit(partition_minutes)) >= partition_minutes - history).withColumns(
        {"part": day + 1, "own": F.lit(False)}
    )
    w = Window.partitionBy("part").orderBy("minute").rangeBetween(-history, -1)
    n = F.col("requests").cast("decimal(18,0)")  # sums of squares stay exact
    sums = own.unionByName(context).withColumns({"total": F.sum(n).over(w), "squares": F.sum(n * n).over(w)})
    mean = F.col("total").cast("double") / history
    std = F.sqrt((F.col("squares") * history - F.col("total") * F.col("total")).cast("double")) / history
    scored = sums.filter(F.col("own") & (F.col("minute") >= first + history)).withColumns({"baseline_mean": mean, "baseline_std": std})
    z = F.when(F.col("baseline_std") > 0, (F.col("requests") - F.col("baseline_mean")) / F.col("baseline_std"))
    label = F.substring(utc_wall_clock(F.timestamp_seconds(F.col("minute") * 60)).cast("string"), 1, 16)
    return scored.withColumn("z", z).filter(F.col("z") >= min_z).select(
        label.alias("minute_bucket"), "requests", "baseline_mean", "baseline_std", "z"
    )
