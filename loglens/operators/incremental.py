"""Incremental per-key totals kept in a stored table, merged batch by batch.

Layout under a store folder:

* ``totals/version=N/attempt=...`` - what the N-th committed batch added
  (Parquet): its own counts or, now and then, the totals of all batches so far;
* ``ledger`` - an append-only table of committed batches (batch key,
  version, attempt folder, whether the folder holds totals).

Merging a batch writes its counts to a new attempt folder and only then appends
the batch to the ledger. Its cost follows the batch, not the number of keys seen
so far; readers add up the folders since the latest totals. A batch already in the
ledger is skipped, so re-running a batch changes nothing; a stop before the ledger
append leaves an attempt folder that nothing references, so there is no loss
and no double counting, and no file is ever rewritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.StringType(), False),
        T.StructField("version", T.LongType(), False),
        T.StructField("folder", T.StringType(), False),
        T.StructField("is_total", T.BooleanType(), True),  # null in stores that only hold totals
    ]
)
#: Batches after which totals are written again, so that readers open few folders.
TOTALS_EVERY = 16


class TotalsStore:
    """Per-key request totals (requests, last_arrival) with idempotent merges."""

    def __init__(self, spark: SparkSession, folder: str, key: str = "ip"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.key = key

    @property
    def _ledger_path(self) -> str:
        return f"{self.folder}/ledger"

    def _ledger(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self._ledger_path)
        except Exception as err:  # no batch committed yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], LEDGER_SCHEMA)
            raise

    def committed(self) -> list[Row]:
        """The ledger in order of version: one small row per merged batch."""
        return sorted(self._ledger().collect(), key=lambda r: r.version)

    def _current(self, ledger: list[Row]) -> list[str]:
        """The latest totals and the batches since."""
        totals = [n for n, r in enumerate(ledger) if r.is_total is not False]
        return [r.folder for r in ledger[totals[-1] if totals else 0 :]]

    def _summed(self, folders: list[str]) -> DataFrame:
        schema = f"`{self.key}` string, requests long, last_arrival timestamp"
        if not folders:
            return self.spark.createDataFrame([], schema)
        parts = self.spark.read.schema(schema).parquet(*folders)
        return parts.groupBy(self.key).agg(F.sum("requests").alias("requests"), F.max("last_arrival").alias("last_arrival"))

    def totals(self) -> DataFrame:
        return self._summed(self._current(self.committed()))

    def merge(self, batch_key: str, batch: DataFrame, arrival_col: str = "arrival_ts") -> bool:
        """Merge one batch of distinct records; returns False when it was already merged."""
        ledger = self.committed()
        if batch_key in {r.batch for r in ledger}:
            return False
        version = ledger[-1].version + 1 if ledger else 1
        folder = f"{self.folder}/totals/version={version}/attempt={uuid.uuid4().hex}"
        batch.groupBy(self.key).agg(F.count(F.lit(1)).alias("requests"), F.max(arrival_col).alias("last_arrival")).write.parquet(folder)
        since = [*self._current(ledger), folder]
        is_total = len(since) > TOTALS_EVERY
        if is_total:
            folder = f"{self.folder}/totals/version={version}/attempt={uuid.uuid4().hex}"
            self._summed(since).write.parquet(folder)
        self.spark.createDataFrame([(batch_key, version, folder, is_total)], LEDGER_SCHEMA).write.mode("append").parquet(self._ledger_path)
        return True
