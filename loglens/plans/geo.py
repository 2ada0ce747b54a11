"""Country jobs: the IP-to-country database itself and traffic per country.

Two plan shapes are used:

* per address text (counts) - requests are first counted per ip text
  (partial aggregation absorbs busy clients and the shuffle carries distinct
  texts per task), each distinct text is parsed and looked up once, and the
  counts are regrouped by country. Measured faster than probing every row;
* per request (enrichment) - every log row is parsed and probed against the
  broadcast bucketed ranges with no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.ip import with_ip_fields
from loglens.functions.time import parse_log_time, utc_hour
from loglens.operators import geo, geo_changes, logs, sketches
from loglens.operators.counting import count_by, top_k_per_group
from loglens.sources.json import json_array_records
from loglens.sources.tables import read_table


_LOOKUPS: dict[str, tuple[tuple, geo.CountryLookup]] = {}


def lookup(spark: SparkSession, data_dir: str) -> geo.CountryLookup:
    """Validated, bucketed and size-checked lookup over the stored database,
    prepared again whenever the application or a file of the database changes."""
    tables = [read_table(spark, data_dir, name) for name in ("geo_blocks", "geo_countries")]
    files = tables[0].select("_metadata").union(tables[1].select("_metadata")).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    version = (spark.sparkContext.applicationId, *sorted(map(tuple, files.distinct().collect())))
    if data_dir not in _LOOKUPS or _LOOKUPS[data_dir][0] != version:
        _LOOKUPS[data_dir] = (version, geo.CountryLookup(*tables))
    return _LOOKUPS[data_dir][1]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def _per_text(df: DataFrame, lk: geo.CountryLookup, count_name: str = "n", ip_col: str = "ip") -> DataFrame:
    """Requests per ip text with family, addr and country of each text."""
    per = count_by(df.select(F.col(ip_col).alias("ip")), ["ip"], count_name)
    parsed = with_ip_fields(per)
    return lk.country_of_keys(parsed, "family", "ip_key")


def _country_requests(df: DataFrame, lk: geo.CountryLookup, out: str = "count", extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows per country (and ``extra`` keys), resolving each distinct ip text once."""
    per = count_by(df.select("ip", *extra), ["ip", *extra], "__n")
    located = lk.country_of_keys(with_ip_fields(per, addr=False), "family", "ip_key")
    return located.groupBy("country", *extra).agg(F.sum("__n").cast("long").alias(out))


# --------------------------------------------------------------- database

def ip_range_table(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = lookup(spark, data_dir)
    return lk.ranges.select(
        "network", F.col("family").cast("int").alias("family"), "range_start", "range_end", "country"
    )


def validate_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.validate_ip_ranges(read_table(spark, data_dir, "geo_blocks"), read_table(spark, data_dir, "geo_countries"))


def coalesce_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent same-country networks merged into maximal ranges."""
    return geo.coalesce_ranges(lookup(spark, data_dir).ranges)


def geo_database_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address ranges whose country changes from ``geo_blocks`` to ``geo_ranges``, with their requests."""
    old = geo_changes.network_bounds(read_table(spark, data_dir, "geo_blocks"))
    new = geo_changes.range_bounds(read_table(spark, data_dir, "geo_ranges"))
    counts = with_ip_fields(count_by(_log(spark, data_dir).select("ip"), ["ip"], "n"), addr=False)
    runs = geo_changes.with_requests(geo_changes.country_changes(old, new), counts)
    bounds = [F.unhex("first").alias("range_start"), F.unhex("last").alias("range_end")]
    return runs.select(F.col("family").cast("int").alias("family"), *bounds, "old_geo_id", "new_geo_id", "requests")


# ------------------------------------------------------------- per request

def enrich_country(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = lookup(spark, data_dir)
    return lk.enrich(_log(spark, data_dir).select("record_id", "ip")).select("record_id", "ip", "country")


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _country_requests(_log(spark, data_dir), lookup(spark, data_dir))


def country_counts_ranges_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per country by a database of start/end address ranges (``geo_ranges``)."""
    countries = read_table(spark, data_dir, "geo_countries").select("geo_id", F.col("country_name").alias("country"))
    ranges = read_table(spark, data_dir, "geo_ranges").join(countries, "geo_id", "left")
    return _country_requests(_log(spark, data_dir), geo.CountryLookup(*geo.networks_from_ranges(ranges)))


def country_counts_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same counts through the vectorised scalar lookup function."""
    lk = lookup(spark, data_dir)
    return count_by(lk.enrich(_log(spark, data_dir).select("ip"), strategy="udf"), ["country"])


def country_counts_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = lookup(spark, data_dir)
    return lk.counts_per_partition(_log(spark, data_dir).select("ip"), count_col="request_count")


def country_counts_text(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = lookup(spark, data_dir)
    lines = read_table(spark, data_dir, "log_lines").select(logs.text_line_ip("value").alias("ip"))
    return _country_requests(lines, lk)


def country_counts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = lookup(spark, data_dir)
    files = read_table(spark, data_dir, "json_log_files").filter(F.col("path").endswith(".json"))
    records = json_array_records(files, keep_others=True).select("ip")
    return _country_requests(records, lk)


def hourly_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = lookup(spark, data_dir)
    log = _log(spark, data_dir).select("ip", utc_hour(parse_log_time("timestamp")).alias("hour"))
    return _country_requests(log, lk, "requests", ("hour",))


# ----------------------------------------------------------- per address text

def ip_country_map(spark: SparkSession, data_dir: str) -> DataFrame:
    per = _per_text(_log(spark, data_dir), lookup(spark, data_dir))
    return (
        per.filter(F.col("addr").isNotNull())
        .groupBy("addr")
        .agg(F.first("family").cast("int").alias("family"), F.first("country").alias("country"), F.sum("n").cast("long").alias("requests"))
    )


def distinct_ips_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    per = _per_text(_log(spark, data_dir), lookup(spark, data_dir))
    return per.groupBy("country").agg(
        F.sum("n").cast("long").alias("requests"), F.countDistinct("addr").alias("distinct_ips")
    )


def approx_distinct_ips_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    per = _per_text(_log(spark, data_dir), lookup(spark, data_dir))
    requests = F.sum("n").cast("long").alias("requests")
    return sketches.approx_distinct_by(per, ["country"], "addr", "approx_ips", extra_aggs=[requests]).select("country", "requests", "approx_ips")


def top_ips_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    per = _per_text(_log(spark, data_dir), lookup(spark, data_dir)).filter(F.col("addr").isNotNull())
    per_addr = per.groupBy("country", "addr").agg(F.sum("n").cast("long").alias("requests"))
    return top_k_per_group(per_addr, ["country"], "requests", ["addr"], 5).select(
        "country", "addr", "requests", F.col("rank").cast("int").alias("rank")
    )


def bot_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = lookup(spark, data_dir)
    flagged = logs.detect_bots(_log(spark, data_dir).select("ip", "timestamp")).filter(F.col("ip").isNotNull())
    per_ip = flagged.groupBy("ip").agg(F.sum("request_count").cast("long").alias("flagged_requests"))
    located = lk.country_of_keys(with_ip_fields(per_ip, addr=False), "family", "ip_key")
    return located.groupBy("country").agg(
        F.count(F.lit(1)).alias("bot_ips"), F.sum("flagged_requests").cast("long").alias("flagged_requests")
    )


def bot_traffic_share(spark: SparkSession, data_dir: str, threshold: int = logs.DEFAULT_BOT_THRESHOLD) -> DataFrame:
    """Requests per country and the share that comes from clients flagged in any minute."""
    profiles = logs.client_profiles(_log(spark, data_dir).select("ip", "timestamp"), threshold).select("ip", "total_requests", "is_bot")
    located = lookup(spark, data_dir).country_of_keys(with_ip_fields(profiles, addr=False), "family", "ip_key")
    from_bots = F.sum(F.when(F.col("is_bot"), F.col("total_requests")).otherwise(0))
    per_country = located.groupBy("country").agg(F.sum("total_requests").alias("requests"), from_bots.alias("bot_requests"))
    return per_country.withColumn("bot_share", F.col("bot_requests") / F.col("requests"))
