"""Request-time parsing and session-zone-independent time labels.

Access-log times look like ``11/Apr/2025:13:52:40 +0900``. A value parses
only if the whole text has exactly that shape (two-digit day, English month
abbreviation, four-digit year, two-digit 24-hour fields, one space, sign and
four offset digits) and names a real date; anything else is null. The result
is an instant (``TimestampType``): the local time minus the offset.

Labels (minute, hour, date) are computed from epoch seconds on the
timezone-free ``TIMESTAMP_NTZ`` type, so they never depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
_LOG_TIME_RE = (
    r"^[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}"
    r":([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{4}\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_log_time(c: Column | str) -> Column:
    """Instant of an access-log time text, null unless it has the exact shape."""
    text = _col(c)
    return F.when(text.rlike(_LOG_TIME_RE), F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT)))


def utc_wall_clock(ts: Column | str) -> Column:
    """The instant as a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    t = _col(ts)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.unix_micros(t) / F.lit(1_000_000).cast("decimal(18,6)")
    )


def local_wall_clock(ts: Column | str, tz: str) -> Column:
    """The instant as a TIMESTAMP_NTZ holding its wall-clock time in zone ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ts))


def minute_label(ts: Column | str, tz: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm`` of the instant in zone ``tz`` (default UTC)."""
    wall = utc_wall_clock(ts) if tz == "UTC" else local_wall_clock(ts, tz)
    return F.substring(wall.cast("string"), 1, 16)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of the instant."""
    return F.to_date(utc_wall_clock(ts))


def utc_hour(ts: Column | str) -> Column:
    """Instant truncated to the start of its UTC hour (hours are whole in every
    zone offset used by logs, and truncation of epoch seconds is zone-free)."""
    t = _col(ts)
    return F.timestamp_seconds(F.floor(F.unix_seconds(t) / 3600) * 3600)
