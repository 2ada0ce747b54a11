"""Bot rules, raw-line parsing and record hygiene."""

from __future__ import annotations

import re
import datetime as dt

from pyspark.sql import functions as F

from loglens.functions.time import parse_log_time
from loglens.operators import logs


def log_of(spark, rows):
    return spark.createDataFrame(rows, "ip string, timestamp string")


def test_threshold_is_inclusive_and_minutes_are_fixed(spark):
    rows = [("a", "11/Apr/2025:13:52:%02d +0900" % s) for s in range(9)]
    rows += [("b", "11/Apr/2025:13:52:%02d +0900" % s) for s in range(10)]
    rows += [("c", "11/Apr/2025:13:52:%02d +0900" % s) for s in range(11)]
    rows += [("d", "11/Apr/2025:13:52:59 +0900")] * 9 + [("d", "11/Apr/2025:13:53:00 +0900")] * 9
    rows += [("e", "x")] * 10
    got = {(r.ip, r.minute_bucket): r.request_count for r in logs.detect_bots(log_of(spark, rows)).collect()}
    assert got == {("b", "2025-04-11 04:52"): 10, ("c", "2025-04-11 04:52"): 11, ("e", None): 10}


def brute_sliding(times: list[int], threshold: int, window: int = 60):
    best, first = 0, None
    for t in sorted(times):
        n = sum(1 for u in times if t <= u < t + window)
        best = max(best, n)
        if n >= threshold and first is None:
            first = t
    return best, first


def test_sliding_window_matches_brute_force(spark):
    base = int(dt.datetime(2026, 4, 24, tzinfo=dt.timezone.utc).timestamp())
    # Made-up request times around bucket edges (hour boundaries) and in bursts.
    times = {
        "a": [base + 3590 + i for i in range(12)],
        "b": [base + 59] * 9 + [base + 60] * 9,
        "c": [base + i * 7 for i in range(30)],
        "d": [base + 7200 - 30 + i * 6 for i in range(10)],
    }
    rows = [(ip, dt.datetime.fromtimestamp(t, dt.timezone.utc)) for ip, ts in times.items() for t in ts]
    df = spark.createDataFrame(rows, "ip string, event_ts timestamp")
    got = {r.ip: (r.max_in_window, int(r.first_burst_start.timestamp())) for r in logs.sliding_bots(df).collect()}
    want = {}
    for ip, ts in times.items():
        best, first = brute_sliding(ts, 10)
        if best >= 10:
            want[ip] = (best, first)
    assert got == want


def test_parse_log_lines(spark):
    # Made-up raw lines: good ones, a 304 with "-" bytes, and malformed ones.
    lines = [
        (1, '1.2.3.4 - - [24/Apr/2026:01:09:12 +0000] "GET /a?q=1 HTTP/1.1" 200 2134 "-" "Agent/1.0 (x)"'),
        (2, '::1 - - [24/Apr/2026:01:09:12 +0900] "get / HTTP/2.0" 304 - "https://r/" "A"'),
        (3, ' 1.2.3.4 - - [24/Apr/2026:01:09:12 +0000] "GET / HTTP/1.1" 200 1 "-" "A"'),
        (4, '1.2.3.4\t- - [24/Apr/2026:01:09:12 +0000] "GET / HTTP/1.1" 200 1 "-" "A"'),
        (5, '1.2.3.4 - - [24/Apr/2026:01:09:12 +0000] "GET / HTTP/1.1" 200 1 "-"'),
        (6, ""),
    ]
    df = spark.createDataFrame(lines, "line_id long, value string")
    parsed, quarantine = logs.parse_log_lines(df)
    p = {r.line_id: r for r in parsed.collect()}
    assert set(p) == {1, 2}
    assert (p[1].uri, p[1].status, p[1].bytes, p[1].user_agent) == ("/a?q=1", 200, 2134, "Agent/1.0 (x)")
    assert (p[2].method, p[2].bytes, p[2].referrer) == ("get", None, "https://r/")
    assert p[1].event_ts is not None
    assert {r.line_id for r in quarantine.collect()} == {3, 4, 5, 6}


def test_parsed_fields_of_odd_lines(spark):
    # Made-up raw lines with quotes, brackets and line ends where the format allows them.
    lines = [
        '[a"] - - [24 Apr [x] "G"T /"a"]?q=[1] H"" 200 99999999999999999999 "" " - - [] "',
        'é - - [ ] "GET /é\n HTTP/1.1" 404 - "a b c" "x\ny"',
        'a - - [t] "GET / b HTTP/1.1" 200 1 "-" "-"',
        'a - - [t] "GET / HTTP/1.1" 200 1 "-" "-"\n',
        None,
    ]
    parsed, quarantine = logs.parse_log_lines(spark.createDataFrame(list(enumerate(lines)), "line_id int, value string"))
    pattern = re.compile(r'([^ ]+) - - \[([^\]]+)\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"')
    expected = {n: m.groups() for n, line in enumerate(lines) if line is not None and (m := pattern.fullmatch(line))}
    assert set(expected) == {0, 1}
    assert {r.line_id: (*r[1:6], str(r.status), *r[8:10]) for r in parsed.collect()} == {n: (*g[:6], *g[7:]) for n, g in expected.items()}
    assert {tuple(r) for r in quarantine.collect()} == {(n, line) for n, line in enumerate(lines) if n not in expected}


def test_dedupe_and_duplicates(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "c"), (3, "c")]
    df = spark.createDataFrame(rows, "record_id long, ip string")
    assert logs.dedupe_records(df).count() == 3
    assert {(r.record_id, r.copies) for r in logs.duplicate_records(df).collect()} == {(1, 2), (3, 3)}


def test_event_time_is_an_instant(spark):
    df = spark.createDataFrame([("11/Apr/2025:13:52:40 +0900",)], "t string")
    ts = df.select(F.unix_seconds(parse_log_time("t"))).collect()[0][0]
    assert ts == int(dt.datetime(2025, 4, 11, 4, 52, 40, tzinfo=dt.timezone.utc).timestamp())
