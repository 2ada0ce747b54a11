"""Streaming jobs: transformations of streaming DataFrames plus their sinks."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.time import minute_label, parse_log_time, utc_wall_clock
from loglens.operators import logs
from loglens.operators.geo import CountryLookup
from loglens.operators.words import tokens
from loglens.sources.text import lines_of_files


# ------------------------------------------------------------------ sinks

def start_running_counts(
    counts: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run an aggregating stream in update mode, logging changed rows per batch
    under ``{out_dir}/log``."""
    out = out_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes the same rows again under a new attempt
        # folder; readers take each key's largest count, so copies are harmless
        # and nothing written earlier is ever removed.
        batch.write.parquet(f"{out}/log/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_running_counts(spark: SparkSession, out_dir: str, keys: Sequence[str], count_col: str, schema: str) -> DataFrame:
    """Current value of every key: its largest count in the latest snapshot
    (see ``compact_running_counts``) and the change-log batches after it.
    Older batches are skipped by partition pruning."""
    out = out_dir.rstrip("/")
    parts = []
    since = -1
    snaps = _read_or_none(spark, f"{out}/snapshot", f"{schema}, upto long")
    if snaps is not None:
        latest = snaps.agg(F.max("upto")).collect()[0][0]
        if latest is not None:
            since = latest
            parts.append(snaps.filter(F.col("upto") == latest).select(*keys, count_col))
    changes = _read_or_none(spark, f"{out}/log", f"{schema}, batch_id long")
    if changes is not None:
        parts.append(changes.filter(F.col("batch_id") > since).select(*keys, count_col))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy(*keys).agg(F.max(count_col).cast("long").alias(count_col))


def compact_running_counts(spark: SparkSession, out_dir: str, keys: Sequence[str], count_col: str, schema: str) -> None:
    """Store the current value of every key as a snapshot covering the change
    log up to its newest batch, so later reads skip the batches before it.
    Runs alongside the stream; nothing is rewritten or removed."""
    out = out_dir.rstrip("/")
    changes = _read_or_none(spark, f"{out}/log", f"{schema}, batch_id long")
    if changes is None:
        return
    upto = changes.agg(F.max("batch_id")).collect()[0][0]
    if upto is None:
        return
    current = read_running_counts(spark, out, keys, count_col, schema)
    # Rows of batches newer than ``upto`` may already be in ``current``; they
    # are also in the log after the snapshot, and readers take maxima.
    current.write.parquet(f"{out}/snapshot/upto={upto}/attempt={uuid.uuid4().hex}")


def start_append(
    rows: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet folder (exactly-once file sink)."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(out_dir)


# ------------------------------------------------------------ transforms

def ip_count_stream(log: DataFrame) -> DataFrame:
    """Running requests per exact ip text."""
    return log.groupBy("ip").agg(F.count(F.lit(1)).alias("count"))


def bot_flag_stream(log: DataFrame, threshold: int = logs.DEFAULT_BOT_THRESHOLD) -> DataFrame:
    """Running (ip, minute_bucket) counts with at least ``threshold`` requests.

    Rows of any lateness count, so state covers every (ip, minute) seen; see
    ``bot_flag_streams`` for a bounded-state form."""
    counts = log.select("ip", minute_label(parse_log_time("timestamp")).alias("minute_bucket")).groupBy(
        "ip", "minute_bucket"
    ).agg(F.count(F.lit(1)).alias("request_count"))
    return counts.filter(F.col("request_count") >= threshold)


def bot_flag_streams(
    log: DataFrame, threshold: int = logs.DEFAULT_BOT_THRESHOLD, max_lateness: str | None = None
) -> dict[str, DataFrame]:
    """The bot-flag aggregation as one or two streams, by name.

    Without ``max_lateness`` this is ``bot_flag_stream``. With it, rows whose
    time parses are counted per event-time minute under a watermark of that
    lateness, so a minute's state is dropped once no row can reach it any
    more; rows whose time doesn't parse (the null minute) are counted per
    address. Rows later than ``max_lateness`` behind the newest event time
    are not counted, so choose it above the longest delivery delay.
    """
    if max_lateness is None:
        return {"all": bot_flag_stream(log, threshold)}
    timed = log.select("ip", parse_log_time("timestamp").alias("event_ts"))
    on_time = (
        timed.filter(F.col("event_ts").isNotNull())
        .withWatermark("event_ts", max_lateness)
        .groupBy("ip", F.window("event_ts", "1 minute"))
        .agg(F.count(F.lit(1)).alias("request_count"))
        .filter(F.col("request_count") >= threshold)
        .select(
            "ip",
            F.substring(utc_wall_clock(F.col("window.start")).cast("string"), 1, 16).alias("minute_bucket"),
            "request_count",
        )
    )
    untimed = (
        timed.filter(F.col("event_ts").isNull())
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("request_count"))
        .filter(F.col("request_count") >= threshold)
        .select("ip", F.lit(None).cast("string").alias("minute_bucket"), "request_count")
    )
    return {"timed": on_time, "untimed": untimed}


def country_count_stream(log: DataFrame, lookup: CountryLookup) -> DataFrame:
    """Running requests per country (stream-static join with the ranges)."""
    return lookup.enrich(log.select("ip")).groupBy("country").agg(F.count(F.lit(1)).alias("count"))


def dedupe_stream(log: DataFrame, id_col: str = "record_id", arrival_col: str = "arrival_ts", horizon: str | None = None) -> DataFrame:
    """Each record id once, when first seen.

    Records count however late they come, so state keeps every id. With
    ``horizon`` ids expire that long after their arrival time; records that then
    reach the stream further out of arrival order are dropped. Copies of a record
    must carry the same arrival time in that form."""
    if horizon is None:
        return log.dropDuplicates([id_col])
    return log.withWatermark(arrival_col, horizon).dropDuplicates([id_col, arrival_col])


def sorted_lines_stream(lines: DataFrame) -> DataFrame:
    """Raw log lines as requests or quarantined lines, told apart by ``table``; partition the sink by it."""
    return logs.sorted_log_lines(lines)


def minute_count_stream(log: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Requests per UTC minute, each minute emitted once after the event-time
    watermark (largest event time minus ``lateness``) passes its end; rows
    behind the watermark are dropped."""
    events = log.select(parse_log_time("timestamp").alias("event_ts")).filter(F.col("event_ts").isNotNull())
    counts = (
        events.withWatermark("event_ts", lateness)
        .groupBy(F.window("event_ts", "1 minute"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    label = F.substring(utc_wall_clock(F.col("window.start")).cast("string"), 1, 16)
    return counts.select(label.alias("minute_bucket"), "requests")


def word_count_stream(files: DataFrame) -> DataFrame:
    """Running word counts over arriving corpus files."""
    return tokens(lines_of_files(files.select("path", "body"))).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
