"""What a cache in front of the servers would save."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cache_savings(requests: DataFrame, ttl: int = 3600) -> DataFrame:
    """Requests, cache hits and saved bytes of each URI, for one cache of unlimited size.

    ``requests`` has record_id, arrival_ts, uri, event_ts (whole seconds) and bytes; copies
    of a record count once. An answer is kept for ``ttl`` seconds from the request that
    fetched it; hits don't prolong that. Requests are reduced to one row per URI and second.
    A task then reads each URI's seconds in order and remembers only the latest fetch, so the
    busiest URI costs at most one short row per second of the log.
    """
    if ttl < 1:
        raise ValueError("ttl must be at least one second")
    timed = requests.where("uri is not null and event_ts is not null").select("uri", F.unix_seconds("event_ts").alias("second"), "arrival_ts", "record_id", "bytes")
    records = timed.repartition("uri", "second").distinct()  # one shuffle serves the copies and the counts
    first = F.min_by("bytes", F.struct("arrival_ts", "record_id"))
    counts = [F.count("*").alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"), F.coalesce(first, F.lit(0)).cast("long").alias("first_bytes")]
    seconds = records.groupBy("uri", "second").agg(*counts)

    def fetches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uri, fresh_until = None, 0
        for batch in batches:
            second, fetched = batch["second"].to_numpy(), np.zeros(len(batch), bool)
            starts = np.flatnonzero(batch["uri"].ne(batch["uri"].shift()).to_numpy())
            for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
                at = start
                if batch["uri"].iat[start] == uri:
                    at += np.searchsorted(second[start:end], fresh_until)
                uri = batch["uri"].iat[start]
                while at < end:
                    fetched[at], fresh_until = True, second[at] + ttl
                    at += np.searchsorted(second[at:end], fresh_until)
            yield batch.assign(fetched=fetched)

    in_order = seconds.repartition("uri").sortWithinPartitions("uri", "second")
    marked = in_order.mapInPandas(fetches, "uri string, second long, requests long, bytes long, first_bytes long, fetched boolean")
    saved = F.col("bytes") - F.when(F.col("fetched"), F.col("first_bytes")).otherwise(0)
    return marked.groupBy("uri").agg(F.sum("requests").alias("requests"), F.sum(F.col("requests") - F.col("fetched").cast("int")).alias("hits"), F.sum(saved).alias("bytes_saved"))
