"""Questions about the shop's visitors, answered from ``access_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.time import parse_log_time
from loglens.operators import caching, visits
from loglens.sources.tables import read_table


def also_viewed_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each product page, the ``k`` other products that most of its visitors opened too."""
    log = read_table(spark, data_dir, "access_log").select("ip", visits.page("uri").alias("product"))
    return visits.opened_together(log.where(F.col("ip").isNotNull() & F.col("product").startswith(visits.PRODUCT)).distinct(), k)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many visits open a product page, then the cart, then the checkout."""
    log = read_table(spark, data_dir, "access_log").select("ip", parse_log_time("timestamp").alias("event_ts"), "uri")
    return visits.funnel(visits.visit_steps(log))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each first-visit day, the share of its clients seen again on every later day."""
    log = read_table(spark, data_dir, "access_log")
    return visits.retention(log.select("ip", parse_log_time("timestamp").alias("event_ts")))


def _timed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log").withColumn("event_ts", parse_log_time("timestamp"))


def traffic_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which referring sites bring visits, and how many of those visits open the checkout."""
    return visits.traffic_sources(_timed_requests(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where visitors go next from each page, entries and exits included."""
    return visits.page_transitions(_timed_requests(spark, data_dir))


def search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What visitors search for, and how often they look at a product within half an hour."""
    return visits.search_phrases(_timed_requests(spark, data_dir))


def cache_savings(spark: SparkSession, data_dir: str, ttl: int = 3600) -> DataFrame:
    """Requests and bytes per URI that a cache keeping answers for ``ttl`` seconds would take off the servers."""
    answers = _timed_requests(spark, data_dir).where((F.upper("method") == "GET") & (F.col("status") == 200))
    return caching.cache_savings(answers, ttl)
