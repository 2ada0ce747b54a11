"""Access-log operators: request times, per-key counts, bot flags, raw-line
parsing, deduplication and quarantine.

All of them are declarative DataFrame plans: filters and projections reach the
Parquet scan, counts are partially aggregated before each shuffle (so a client
making a tenth of all requests costs one row per task, not a hot partition),
and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.ip import addr_of_hex, family_of_hex, with_ip_fields, with_ip_hex
from loglens.functions.time import minute_label, parse_log_time, utc_date

DEFAULT_BOT_THRESHOLD = 10

# Combined log format: IP - - [TIME] "METHOD URI PROTOCOL" STATUS BYTES "REFERRER" "AGENT"
COMBINED_LOG_RE = (
    r'^([^ ]+) - - \[([^\]]+)\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"\z'
)


def with_event_time(log: DataFrame, ts_col: str = "timestamp", out: str = "event_ts") -> DataFrame:
    """Add the parsed request instant (null when the text doesn't parse)."""
    return log.withColumn(out, parse_log_time(ts_col))


def with_minute_bucket(log: DataFrame, ts_col: str = "timestamp", tz: str = "UTC", out: str = "minute_bucket") -> DataFrame:
    """Add the ``yyyy-MM-dd HH:mm`` minute of the request time in zone ``tz``."""
    return log.withColumn(out, minute_label(parse_log_time(ts_col), tz))


def ip_minute_counts(log: DataFrame, tz: str = "UTC", ip_col: str = "ip", ts_col: str = "timestamp") -> DataFrame:
    """Requests per (exact ip text, minute), nulls being values."""
    return (
        log.select(F.col(ip_col).alias("ip"), minute_label(parse_log_time(ts_col), tz).alias("minute_bucket"))
        .groupBy("ip", "minute_bucket")
        .agg(F.count(F.lit(1)).alias("request_count"))
    )


def detect_bots(
    log: DataFrame,
    threshold: int = DEFAULT_BOT_THRESHOLD,
    tz: str = "UTC",
    ip_col: str = "ip",
    ts_col: str = "timestamp",
) -> DataFrame:
    """(ip, minute_bucket, request_count) groups with at least ``threshold``
    requests in one fixed clock minute of zone ``tz``."""
    return ip_minute_counts(log, tz, ip_col, ts_col).filter(F.col("request_count") >= threshold)


def client_profiles(log: DataFrame, threshold: int = DEFAULT_BOT_THRESHOLD) -> DataFrame:
    """One row per exact ip text, from one pass over the log: total_requests,
    is_bot (``threshold`` requests in some minute; requests without a readable
    time count as one minute), and the number, greatest count, first and last of
    its flagged minutes with a readable time."""
    n, minute = F.col("request_count"), F.col("minute_bucket")
    flagged = (n >= threshold) & F.col("ip").isNotNull()
    readable = flagged & minute.isNotNull()
    return ip_minute_counts(log).groupBy("ip").agg(
        F.sum(n).cast("long").alias("total_requests"),
        F.bool_or(flagged).alias("is_bot"),
        F.count_if(readable).alias("flagged_minutes"),
        F.max(F.when(readable, n)).alias("max_per_minute"),
        F.min(F.when(readable, minute)).alias("first_flagged"),
        F.max(F.when(readable, minute)).alias("last_flagged"),
    )


def sliding_bots(
    events: DataFrame,
    threshold: int = DEFAULT_BOT_THRESHOLD,
    window_seconds: int = 60,
    bucket_seconds: int = 3600,
    ip_col: str = "ip",
    ts_col: str = "event_ts",
) -> DataFrame:
    """Clients with ``threshold`` requests within some ``window_seconds`` span
    [t, t + window) starting at one of their request times t.

    Returns (ip, first_burst_start, max_in_window). A busy client is not
    ranked in one task: its requests are cut into time buckets, and each
    bucket also receives the first ``window_seconds`` of the next bucket as
    look-ahead rows, so every window is complete inside one
    (ip, bucket) partition. Windows are only opened at a bucket's own rows.
    """
    if window_seconds > bucket_seconds:
        raise ValueError("bucket_seconds must be at least window_seconds")
    bucket_us = bucket_seconds * 1_000_000
    window_us = window_seconds * 1_000_000
    t = F.unix_micros(F.col(ts_col))
    # Log times are whole seconds, so a client's hour has at most 3600 rows once requests are counted per time.
    timed = events.filter(F.col(ip_col).isNotNull() & F.col(ts_col).isNotNull())
    base = timed.groupBy(F.col(ip_col).alias("ip"), t.alias("t")).agg(F.count(F.lit(1)).alias("requests"))
    bucket = F.floor(F.col("t") / bucket_us)
    # Each row belongs to its own bucket; rows in a bucket's first window also
    # serve the previous bucket as look-ahead.
    copies = F.when(
        F.pmod(F.col("t"), F.lit(bucket_us)) < window_us,
        F.array(F.struct(bucket.alias("bucket"), F.lit(True).alias("own")), F.struct((bucket - 1).alias("bucket"), F.lit(False).alias("own"))),
    ).otherwise(F.array(F.struct(bucket.alias("bucket"), F.lit(True).alias("own"))))
    placed = base.select("ip", "t", "requests", F.explode(copies).alias("c")).select("ip", "t", "requests", "c.bucket", "c.own")
    w = Window.partitionBy("ip", "bucket").orderBy("t").rangeBetween(0, window_us - 1)
    counted = placed.withColumn("n", F.sum("requests").over(w)).filter(F.col("own"))
    per_ip = counted.groupBy("ip").agg(
        F.max("n").alias("max_in_window"),
        F.min(F.when(F.col("n") >= threshold, F.col("t"))).alias("first_t"),
    )
    return per_ip.filter(F.col("max_in_window") >= threshold).select(
        "ip",
        F.timestamp_micros("first_t").alias("first_burst_start"),
        F.col("max_in_window").cast("long").alias("max_in_window"),
    )


# ----------------------------------------------------------------- raw lines

def text_line_ip(value_col: str = "value"):
    """Text before the first space of a raw line (the whole line without one)."""
    return F.substring_index(F.col(value_col), " ", 1)


def text_line_time(value_col: str = "value"):
    """Text between the first ``[`` and the next ``]``, empty when absent."""
    return F.regexp_extract(F.col(value_col), r"^[^\[]*\[([^\]]*)\]", 1)


def sorted_log_lines(lines: DataFrame, value_col: str = "value", id_col: str = "line_id") -> DataFrame:
    """Every raw line with its ``table``: ``requests``, or ``quarantine`` if it doesn't fit.

    A line is well-formed only if it is exactly the combined log format with
    single spaces; fields are copied verbatim. Requests carry line_id, the nine
    fields (bytes null for ``-``) and event_ts; quarantined lines line_id and value.
    A line is matched once and then cut at the spaces and quotes that the format fixes.
    """
    v = F.col(value_col)
    ip = F.substring_index(v, " ", 1)
    fits = F.coalesce(v.rlike(COMBINED_LOG_RE), F.lit(False))
    after_ip = F.substring(v, F.length(ip) + len(" - - [") + 1, F.length(v))
    cut = lines.select(F.col(id_col).alias("line_id"), F.when(~fits, v).alias("value"), fits.alias("fits"), F.when(fits, ip).alias("ip"), F.when(fits, after_ip).alias("rest"))
    cut = cut.withColumn("timestamp", F.substring_index("rest", "]", 1))
    request = F.substring(F.col("rest"), F.length("timestamp") + len('] "') + 1, F.length("rest"))
    cut = cut.withColumn("parts", F.split(request, " ", 6)).withColumn("quoted", F.split(F.get("parts", F.lit(5)), '"'))
    method, uri, protocol, status, size = (F.get("parts", F.lit(n)) for n in range(5))
    return cut.select(
        F.when(F.col("fits"), "requests").otherwise("quarantine").alias("table"),
        "line_id",
        "ip",
        "timestamp",
        method.alias("method"),
        uri.alias("uri"),
        F.substring(protocol, F.lit(1), F.length(protocol) - 1).alias("protocol"),
        status.cast("long").alias("status"),
        F.when(size != "-", size.try_cast("long")).alias("bytes"),
        F.get("quoted", F.lit(1)).alias("referrer"),
        F.get("quoted", F.lit(3)).alias("user_agent"),
        parse_log_time("timestamp").alias("event_ts"),
        "value",
    )


def parse_log_lines(lines: DataFrame, value_col: str = "value", id_col: str = "line_id") -> tuple[DataFrame, DataFrame]:
    """(parsed requests, quarantined lines) of raw lines, see ``sorted_log_lines``."""
    found = sorted_log_lines(lines, value_col, id_col)
    return found.where("table = 'requests'").drop("table", "value"), found.where("table = 'quarantine'").select("line_id", "value")


# ------------------------------------------------------------ record hygiene

def dedupe_records(log: DataFrame) -> DataFrame:
    """One row per record id. Copies of a record are identical, so whole rows are
    compared, which needs no sort."""
    return log.distinct()


def duplicate_records(log: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Record ids delivered more than once, with their number of copies."""
    return (
        log.groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def record_faults(log: DataFrame, ip_valid_col: str = "ip_valid", id_col: str = "record_id") -> DataFrame:
    """Adds ``reason``: ``bad_ip``, ``bad_time``, ``bad_ip,bad_time`` or null.

    Expects a boolean column telling whether the address is valid."""
    bad_ip = ~F.coalesce(F.col(ip_valid_col), F.lit(False))
    bad_time = parse_log_time("timestamp").isNull()
    return log.withColumn(
        "reason",
        F.when(bad_ip & bad_time, "bad_ip,bad_time").when(bad_ip, "bad_ip").when(bad_time, "bad_time"),
    )


def late_row_counts(log: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Per (server, UTC event date): records, late records (arrival more than
    ``late_after_seconds`` after the event) and the largest delay in whole
    seconds, over distinct records with a parsed time."""
    records = dedupe_records(
        log.select("record_id", "server", "timestamp", "arrival_ts")
    ).withColumn("event_ts", parse_log_time("timestamp")).filter(F.col("event_ts").isNotNull())
    delay_us = F.unix_micros("arrival_ts") - F.unix_micros("event_ts")
    return (
        records.withColumns({"event_date": utc_date("event_ts"), "__delay_us": delay_us})
        .groupBy("server", "event_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("__delay_us") > late_after_seconds * 1_000_000, 1)).alias("late_records"),
            F.max(F.floor(F.col("__delay_us") / 1_000_000)).cast("long").alias("max_delay_seconds"),
        )
    )


def client_sessions(events: DataFrame, gap_seconds: int = 1800, ip_col: str = "ip", ts_col: str = "event_ts") -> DataFrame:
    """Sessions per client: runs of requests with no silence longer than
    ``gap_seconds``. Returns (ip, session_start, session_end, requests,
    duration_seconds).

    Requests are first reduced to (ip, minute) rows holding the first and last
    request time of the minute, which is exact for any gap of a minute or
    more: a busy client becomes at most one row per active minute before its
    timeline is ordered, instead of one row per request.
    """
    if gap_seconds < 60:
        raise ValueError("gap_seconds must be at least 60")
    t = F.unix_micros(F.col(ts_col))
    minutes = (
        events.filter(F.col(ip_col).isNotNull() & F.col(ts_col).isNotNull())
        .select(F.col(ip_col).alias("ip"), t.alias("t"))
        .groupBy("ip", F.floor(F.col("t") / 60_000_000).alias("minute"))
        .agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("ip").orderBy("minute")
    gap = F.col("first_t") - F.lag("last_t").over(w)
    marked = minutes.withColumn("__new", F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0))
    numbered = marked.withColumn("__session", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = numbered.groupBy("ip", "__session").agg(
        F.min("first_t").alias("s"), F.max("last_t").alias("e"), F.sum("n").cast("long").alias("requests")
    )
    return sessions.select(
        "ip",
        F.timestamp_micros("s").alias("session_start"),
        F.timestamp_micros("e").alias("session_end"),
        "requests",
        F.floor((F.col("e") - F.col("s")) / 1_000_000).cast("long").alias("duration_seconds"),
    )


def address_peaks(log: DataFrame) -> DataFrame:
    """(addr, peak): each valid address's most requests in one UTC clock minute, over all its spellings."""
    minute = F.floor(F.unix_seconds(parse_log_time("timestamp")) / 60).alias("minute")
    texts = log.select("ip", minute).where("ip is not null and minute is not null").groupBy("ip", "minute").agg(F.count("*").alias("n"))
    minutes = with_ip_fields(texts).where("addr is not null").groupBy("addr", "minute").agg(F.sum("n").alias("n"))
    return minutes.groupBy("addr").agg(F.max("n").alias("peak"))


def threshold_report(peaks: DataFrame, reviews: DataFrame) -> DataFrame:
    """What each bot threshold would flag, measured against reviews (review_id, ip, verdict, reviewed_at).

    One row per threshold from 1 to the greatest peak. An address's latest decided
    review counts. Peaks are first counted by height; all thresholds then come from one
    running sum over these few rows.
    """
    decided = with_ip_fields(reviews.where("verdict is not null")).where("addr is not null")
    labels = decided.groupBy("addr").agg(F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias("verdict"))
    heights = peaks.join(labels, "addr", "left").groupBy("peak").agg(
        F.count("*").alias("flagged_ips"),
        F.count_if(F.col("verdict") == "bot").alias("flagged_bots"),
        F.count_if(F.col("verdict") == "human").alias("flagged_humans"),
    )
    higher = Window.orderBy(F.desc("peak")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = F.coalesce(F.lag("peak").over(Window.orderBy("peak")), F.lit(0))
    sums = {c: F.sum(c).over(higher) for c in ("flagged_ips", "flagged_bots", "flagged_humans")}
    summed = heights.withColumns({"below": below, **sums}).withColumn("threshold", F.explode(F.sequence(F.col("below") + 1, F.col("peak"))))
    bots = labels.agg(F.count_if(F.col("verdict") == "bot").alias("bots"))
    return summed.crossJoin(F.broadcast(bots)).select(
        "threshold",
        *sums,
        F.try_divide("flagged_bots", F.col("flagged_bots") + F.col("flagged_humans")).alias("precision"),
        F.try_divide("flagged_bots", "bots").alias("recall"),
    )


def anonymised(log: DataFrame) -> DataFrame:
    """Requests without anything that names a client: networks (/24 or /48) for addresses, pages without queries."""
    timed = with_ip_hex(log, "ip", "__h").withColumn("event_ts", parse_log_time("timestamp"))
    h, four = F.col("__h"), family_of_hex(F.col("__h")) == 4
    network = F.concat(addr_of_hex(F.when(four, F.concat(F.left(h, F.lit(30)), F.lit("00"))).otherwise(F.rpad(F.left(h, F.lit(12)), 32, "0"))), F.when(four, "/24").otherwise("/48"))
    return timed.select("server", "event_ts", network.alias("client_network"), "method", F.substring_index("uri", "?", 1).alias("page"), "status", "bytes")
