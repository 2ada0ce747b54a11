"""Access to the stored input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_TABLES = (
    "access_log",
    "log_lines",
    "json_log_files",
    "text_files",
    "geo_blocks",
    "geo_countries",
    "ip_reviews",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet``.

    Parquet scans prune columns and push filters down, so callers should select
    and filter before anything else and let the optimizer carry it to the scan.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
