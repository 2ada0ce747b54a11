"""Access-log traffic jobs over ``access_log`` and ``log_lines``: per-key
counts, rankings, time series, bot flags and address statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.ip import with_ip_fields
from loglens.functions.time import minute_label, utc_date
from loglens.functions.time import parse_log_time as parse_time
from loglens.operators import anomaly, blocklist, classifier, logs, sketches
from loglens.operators.counting import count_by, top_k, top_k_per_group
from loglens.operators.words import report_lines
from loglens.sources.tables import read_table
from loglens.storage import materialize

TOP_IPS = 50


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


# ------------------------------------------------------------------ parsing

def parse_log_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record_id, event_ts, minute_bucket) for every row."""
    log = _log(spark, data_dir).select("record_id", "timestamp")
    return log.select(
        "record_id",
        parse_time("timestamp").alias("event_ts"),
    ).withColumn("minute_bucket", minute_label("event_ts"))


def ip_to_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ip, family, addr) for every distinct non-null address text."""
    texts = _log(spark, data_dir).select("ip").filter(F.col("ip").isNotNull()).distinct()
    return with_ip_fields(texts).select("ip", F.col("family").cast("int").alias("family"), "addr")


# ------------------------------------------------------------------- counts

def ip_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by(_log(spark, data_dir).select("ip"), ["ip"])


def top_ips_text(spark: SparkSession, data_dir: str, k: int = TOP_IPS) -> DataFrame:
    """The ``k`` busiest first fields of the raw text log."""
    keys = _lines(spark, data_dir).select(logs.text_line_ip("value").alias("ip"))
    return top_k(count_by(keys, ["ip"]), "count", ["ip"], k)


def ip_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_lines(top_ips_text(spark, data_dir), "ip", "ip")


def ip_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.ip_minute_counts(_log(spark, data_dir))


def requests_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    log = logs.with_minute_bucket(_log(spark, data_dir).select("ip", "timestamp"))
    return log.groupBy("minute_bucket").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("ip").alias("distinct_ips")
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir).select("status", "bytes")
    per = log.groupBy("status").agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("long").alias("total_bytes"))
    total = log.agg(F.count(F.lit(1)).alias("__all"))
    return per.crossJoin(F.broadcast(total)).select(
        "status", "requests", "total_bytes", (F.col("requests") / F.col("__all")).alias("share")
    )


def bytes_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir).groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").cast("long").alias("total_bytes"),
        F.max("bytes").alias("max_bytes"),
    )


def top_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    per = _log(spark, data_dir).groupBy("uri").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("ip").alias("distinct_ips")
    )
    return top_k(per, "requests", ["uri"], 50)


def top_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_k(count_by(_log(spark, data_dir).select("userAgent"), ["userAgent"], "requests"), "requests", ["userAgent"], 50)


def error_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    s = F.col("status")
    per = _log(spark, data_dir).groupBy("ip").agg(
        F.count(F.when((s >= 400) & (s <= 499), 1)).alias("errors_4xx"),
        F.count(F.when((s >= 500) & (s <= 599), 1)).alias("errors_5xx"),
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(s >= 400, 1)).alias("__any"),
    )
    return per.filter(F.col("__any") > 0).select(
        "ip", "errors_4xx", "errors_5xx", "requests",
        ((F.col("errors_4xx") + F.col("errors_5xx")) / F.col("requests")).alias("error_rate"),
    )


def _per_text_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per (UTC day, ip text), addresses parsed once per pair."""
    log = _log(spark, data_dir).select("ip", utc_date(parse_time("timestamp")).alias("day"))
    per = count_by(log, ["day", "ip"], "n")
    return with_ip_fields(per)


def daily_unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    per = _per_text_day(spark, data_dir)
    return per.groupBy("day").agg(
        F.sum("n").cast("long").alias("requests"),
        F.countDistinct("addr").alias("unique_ips"),
        F.coalesce(F.sum(F.when(F.col("addr").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("invalid_ip_rows"),
    )


def approx_daily_unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = F.sum("n").cast("long").alias("requests")
    per_day = sketches.approx_distinct_by(_per_text_day(spark, data_dir), ["day"], "addr", "approx_unique_ips", extra_aggs=[requests])
    return per_day.select("day", "requests", "approx_unique_ips")


def ip_family_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    per = with_ip_fields(count_by(_log(spark, data_dir).select("ip"), ["ip"], "n"))
    label = F.when(F.col("family") == 4, "ipv4").when(F.col("family") == 6, "ipv6").otherwise("invalid")
    return (
        per.withColumns({"family": label, "__k": F.coalesce("addr", "ip")})
        .groupBy("family")
        .agg(F.sum("n").cast("long").alias("requests"), F.countDistinct("__k").alias("distinct_addrs"))
    )


def top_ips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir).select("ip", utc_date(parse_time("timestamp")).alias("day"))
    per = count_by(log.filter(F.col("day").isNotNull() & F.col("ip").isNotNull()), ["day", "ip"], "requests")
    return top_k_per_group(per, ["day"], "requests", ["ip"], 10).select(
        "day", "ip", "requests", F.col("rank").cast("int").alias("rank")
    )


def traffic_anomaly_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _log(spark, data_dir).select(parse_time("timestamp").alias("event_ts"))
    return anomaly.anomalous_minutes(events)


def approx_request_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.rate_percentiles(logs.ip_minute_counts(_log(spark, data_dir)), "request_count")


def approx_heavy_hitter_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPs with at least 1% of requests, by estimated counts from one scan. At most
    111 clients can reach the reporting line of 0.9%."""
    found = sketches.frequent_items(_log(spark, data_dir).select("ip"), "ip", 111)
    each = found.select("n_rows", F.explode("items").alias("i"))
    return each.filter(F.col("i.count") >= 0.009 * F.col("n_rows")).select(F.col("i.item").alias("ip"), F.col("i.count").alias("approx_count"))


# --------------------------------------------------------------------- bots

def bot_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each requests-per-minute threshold would flag, against the analysts' verdicts."""
    return logs.threshold_report(logs.address_peaks(_log(spark, data_dir)), read_table(spark, data_dir, "ip_reviews"))


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each client address text: requests with no silence over 30 minutes."""
    events = _log(spark, data_dir).select("ip", parse_time("timestamp").alias("event_ts"))
    return logs.client_sessions(events)


def bot_detection(spark: SparkSession, data_dir: str, threshold: int = logs.DEFAULT_BOT_THRESHOLD) -> DataFrame:
    return logs.detect_bots(_log(spark, data_dir).select("ip", "timestamp"), threshold)


def bot_detection_tz(spark: SparkSession, data_dir: str, tz: str = "Asia/Seoul") -> DataFrame:
    return logs.detect_bots(_log(spark, data_dir).select("ip", "timestamp"), tz=tz)


def bot_detection_text(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir).select(
        logs.text_line_ip("value").alias("ip"), logs.text_line_time("value").alias("timestamp")
    )
    return logs.detect_bots(lines)


def bot_detection_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _log(spark, data_dir).select("ip", parse_time("timestamp").alias("event_ts"))
    return logs.sliding_bots(events)


def bot_ip_summary(spark: SparkSession, data_dir: str, threshold: int = logs.DEFAULT_BOT_THRESHOLD) -> DataFrame:
    """Profile of every client with a flagged minute."""
    profiles = logs.client_profiles(_log(spark, data_dir).select("ip", "timestamp"), threshold)
    return profiles.filter(F.col("flagged_minutes") > 0).select(
        "ip", "flagged_minutes", "max_per_minute", "first_flagged", "last_flagged", "total_requests"
    )


def bot_blocklist(spark: SparkSession, data_dir: str, threshold: int = logs.DEFAULT_BOT_THRESHOLD) -> DataFrame:
    """The shortest firewall blocklist that covers all bots and no other client."""
    return blocklist.bot_blocklist(read_table(spark, data_dir, "access_log"), threshold)


def address_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour features of every valid canonical address of the access log. Each address text is parsed once."""
    log = _log(spark, data_dir).select("ip", "timestamp", "status", "uri", "userAgent", "referrer", "method")
    texts = materialize(with_ip_fields(log.select("ip").distinct()).filter(F.col("addr").isNotNull()).select("ip", "addr"))
    parsed = log.join(texts, "ip").withColumn("event_ts", parse_time("timestamp"))
    parsed = parsed.withColumn("minute_bucket", F.floor(F.unix_seconds("event_ts") / 60))
    return classifier.address_features(parsed)


def review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(addr, label) from the latest decided review of each address."""
    reviews = with_ip_fields(read_table(spark, data_dir, "ip_reviews")).filter(F.col("addr").isNotNull())
    return classifier.latest_verdicts(reviews)


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot likelihood per valid canonical address, learned from reviews."""
    return classifier.score_addresses(address_features(spark, data_dir), review_labels(spark, data_dir))


# DuckDB statements of what the traffic jobs return, over the table access_log
# (and log_lines). A time parses only in the exact access-log shape.
EVENT_TS_SQL = (
    "CASE WHEN regexp_full_match(\"timestamp\", "
    "'[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{4}') "
    "THEN try_strptime(\"timestamp\", '%d/%b/%Y:%H:%M:%S %z') END"
)
_MINUTE_SQL = f"strftime(timezone('UTC', {EVENT_TS_SQL}), '%Y-%m-%d %H:%M')"

IP_REQUEST_COUNTS_SQL = "SELECT ip, count(*)::BIGINT AS count FROM access_log GROUP BY ip"

TOP_IPS_TEXT_SQL = """
SELECT split_part(value, ' ', 1) AS ip, count(*)::BIGINT AS count
FROM log_lines GROUP BY 1 ORDER BY count DESC, ip ASC NULLS LAST LIMIT 50
"""

IP_MINUTE_COUNTS_SQL = f"""
SELECT ip, {_MINUTE_SQL} AS minute_bucket, count(*)::BIGINT AS request_count
FROM access_log GROUP BY 1, 2
"""

BOT_DETECTION_SQL = f"SELECT * FROM ({IP_MINUTE_COUNTS_SQL}) WHERE request_count >= 10"

REQUESTS_PER_MINUTE_SQL = f"""
SELECT {_MINUTE_SQL} AS minute_bucket, count(*)::BIGINT AS requests, count(DISTINCT ip)::BIGINT AS distinct_ips
FROM access_log GROUP BY 1
"""

STATUS_COUNTS_SQL = """
SELECT status, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS total_bytes,
       count(*) / (SELECT count(*) FROM access_log)::DOUBLE AS share
FROM access_log GROUP BY status
"""

BYTES_PER_IP_SQL = """
SELECT ip, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS total_bytes, max(bytes)::BIGINT AS max_bytes
FROM access_log GROUP BY ip
"""

TOP_URIS_SQL = """
SELECT uri, count(*)::BIGINT AS requests, count(DISTINCT ip)::BIGINT AS distinct_ips
FROM access_log GROUP BY uri ORDER BY requests DESC, uri ASC NULLS LAST LIMIT 50
"""

TOP_USER_AGENTS_SQL = """
SELECT "userAgent", count(*)::BIGINT AS requests
FROM access_log GROUP BY 1 ORDER BY requests DESC, "userAgent" ASC NULLS LAST LIMIT 50
"""

ERROR_IPS_SQL = """
SELECT ip,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499)::BIGINT AS errors_4xx,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS errors_5xx,
       count(*)::BIGINT AS requests,
       (count(*) FILTER (WHERE status BETWEEN 400 AND 599)) / count(*)::DOUBLE AS error_rate
FROM access_log GROUP BY ip HAVING count(*) FILTER (WHERE status >= 400) > 0
"""

TOP_IPS_PER_DAY_SQL = f"""
SELECT day, ip, requests, rank::INTEGER AS rank FROM (
  SELECT day, ip, requests, row_number() OVER (PARTITION BY day ORDER BY requests DESC, ip ASC) AS rank
  FROM (SELECT CAST(timezone('UTC', {EVENT_TS_SQL}) AS DATE) AS day, ip, count(*)::BIGINT AS requests
        FROM access_log GROUP BY 1, 2) t
  WHERE day IS NOT NULL AND ip IS NOT NULL)
WHERE rank <= 10
"""

BOT_DETECTION_TEXT_SQL = f"""
SELECT ip, minute_bucket, count(*)::BIGINT AS request_count FROM (
  SELECT split_part(value, ' ', 1) AS ip,
         {_MINUTE_SQL.replace('"timestamp"', 't')} AS minute_bucket
  FROM (SELECT value, regexp_extract(value, '^[^\\[]*\\[([^\\]]*)\\]', 1) AS t FROM log_lines))
GROUP BY 1, 2 HAVING count(*) >= 10
"""
