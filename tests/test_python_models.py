"""Jobs against plain-Python models of the same rules, on the small tables."""

from __future__ import annotations

import bisect
import ipaddress
import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from loglens.plans import corpus, geo, traffic

V4 = re.compile(r"[0-9]{1,3}(\.[0-9]{1,3}){3}")
TIME = re.compile(
    r"[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{4}"
)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_addr(text):
    if text is None:
        return None
    if V4.fullmatch(text):
        parts = [int(p) for p in text.split(".")]
        return None if max(parts) > 255 else ipaddress.IPv4Address(".".join(map(str, parts)))
    if ":" not in text or not re.fullmatch(r"[0-9A-Fa-f:.]+", text):
        return None
    try:
        a = ipaddress.IPv6Address(text)
    except ValueError:
        return None
    return a.ipv4_mapped or a


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.01"])
def sf_small(request, data_root):
    """The data sets these models are checked on (shadows the shared fixture)."""
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def country_model(sf_small):
    names = {r["geo_id"]: r["country_name"] for r in table(sf_small, "geo_countries")}
    nets = {4: [], 6: []}
    for r in table(sf_small, "geo_blocks"):
        n = ipaddress.ip_network(r["network"])
        nets[n.version].append((int(n.network_address), int(n.broadcast_address), names.get(r["geo_id"]) if r["geo_id"] is not None else None))
    for v in nets.values():
        v.sort()

    def country(text):
        a = parse_addr(text)
        if a is None:
            return "Unknown"
        ranges = nets[a.version]
        i = bisect.bisect_right([s for s, _, _ in ranges], int(a)) - 1
        if i >= 0 and ranges[i][0] <= int(a) <= ranges[i][1]:
            return ranges[i][2]
        return "Unknown"

    return country


def test_country_counts_match_model(spark, sf_small, country_model):
    want = Counter(country_model(r["ip"]) for r in table(sf_small, "access_log"))
    got = {r.country: r["count"] for r in geo.country_counts(spark, sf_small).collect()}
    assert got == dict(want)


def test_ip_country_map_matches_model(spark, sf_small, country_model):
    want = Counter()
    where = {}
    for r in table(sf_small, "access_log"):
        a = parse_addr(r["ip"])
        if a is not None:
            want[str(a)] += 1
            where[str(a)] = country_model(r["ip"])
    got = {r.addr: (r.requests, r.country) for r in geo.ip_country_map(spark, sf_small).collect()}
    assert got == {k: (n, where[k]) for k, n in want.items()}


def json_records(data_dir):
    out = []
    for f in table(data_dir, "json_log_files"):
        if f["path"].endswith(".jsonl"):
            for line in f["body"].split("\n"):
                line = line[:-1] if line.endswith("\r") else line
                if not line:
                    continue
                try:
                    obj = json.loads(line)
                except ValueError:
                    obj = None
                out.append((f["path"], obj if isinstance(obj, dict) else None))
        elif f["path"].endswith(".json"):
            try:
                doc = json.loads(f["body"])
            except ValueError:
                doc = None
            if isinstance(doc, list):
                out.extend((f["path"], e) for e in doc if isinstance(e, dict))
            else:
                out.append((f["path"], None))
    return out


def test_scan_text_matches_model(spark, sf_small):
    want = Counter()
    for f in table(sf_small, "text_files"):
        body = f["body"]
        if body:
            lines = re.split(r"\r\n|\r|\n", re.sub(r"(\r\n|\r|\n)\Z", "", body))
            for line in lines:
                want[(f["path"], line.lstrip("﻿"))] += 1
    got = Counter((r.path, r.value.lstrip("﻿")) for r in corpus.scan_text(spark, sf_small).collect())
    assert got == want


def test_daily_unique_ips_match_model(spark, sf_small):
    import datetime as dt

    per_day = {}
    for r in table(sf_small, "access_log"):
        t = r["timestamp"]
        day = None
        if t is not None and TIME.fullmatch(t):
            try:
                day = dt.datetime.strptime(t, "%d/%b/%Y:%H:%M:%S %z").astimezone(dt.timezone.utc).date()
            except ValueError:
                day = None
        a = parse_addr(r["ip"])
        d = per_day.setdefault(day, [0, set(), 0])
        d[0] += 1
        if a is None:
            d[2] += 1
        else:
            d[1].add(str(a))
    want = {k: (v[0], len(v[1]), v[2]) for k, v in per_day.items()}
    got = {r.day: (r.requests, r.unique_ips, r.invalid_ip_rows) for r in traffic.daily_unique_ips(spark, sf_small).collect()}
    assert got == want


def event_seconds(text):
    import datetime as dt

    if text is None or not TIME.fullmatch(text):
        return None
    try:
        return int(dt.datetime.strptime(text, "%d/%b/%Y:%H:%M:%S %z").timestamp())
    except ValueError:
        return None


def test_sliding_bots_match_model(spark, sf_small):
    times = {}
    for r in table(sf_small, "access_log"):
        t = event_seconds(r["timestamp"])
        if r["ip"] is not None and t is not None:
            times.setdefault(r["ip"], []).append(t)
    want = {}
    for ip, ts in times.items():
        ts.sort()
        best, first = 0, None
        for i, t in enumerate(ts):
            n = bisect.bisect_left(ts, t + 60) - bisect.bisect_left(ts, t)
            best = max(best, n)
            if n >= 10 and first is None:
                first = t
        if best >= 10:
            want[ip] = (first, best)
    got = {r.ip: (int(r.first_burst_start.timestamp()), r.max_in_window) for r in traffic.bot_detection_sliding(spark, sf_small).collect()}
    assert got == want


def test_anomaly_minutes_match_model(spark, sf_small):
    import statistics

    counts = Counter(t // 60 for t in (event_seconds(r["timestamp"]) for r in table(sf_small, "access_log")) if t is not None)
    lo, hi = min(counts), max(counts)
    series = [counts.get(m, 0) for m in range(lo, hi + 1)]
    want = {}
    for i in range(60, len(series)):
        prev = series[i - 60 : i]
        mean, std = statistics.fmean(prev), statistics.pstdev(prev)
        if std > 0 and (series[i] - mean) / std >= 4:
            want[lo + i] = series[i]
    got = {}
    for r in traffic.traffic_anomaly_minutes(spark, sf_small).collect():
        import datetime as dt

        m = int(dt.datetime.strptime(r.minute_bucket, "%Y-%m-%d %H:%M").replace(tzinfo=dt.timezone.utc).timestamp()) // 60
        got[m] = r.requests
    assert got == want


def test_top_ips_per_country_match_model(spark, sf_small, country_model):
    per = Counter()
    for r in table(sf_small, "access_log"):
        a = parse_addr(r["ip"])
        if a is not None:
            per[(country_model(r["ip"]), str(a))] += 1
    by_country = {}
    for (c, a), n in per.items():
        by_country.setdefault(c, []).append((-n, a))
    want = set()
    for c, rows in by_country.items():
        for rank, (n, a) in enumerate(sorted(rows)[:5], start=1):
            want.add((c, a, -n, rank))
    got = {tuple(r) for r in geo.top_ips_per_country(spark, sf_small).collect()}
    assert got == want


def test_coalesced_ranges_keep_coverage(spark, sf_small):
    rows = geo.coalesce_ip_ranges(spark, sf_small).collect()
    assert sum(r.networks for r in rows) == len(table(sf_small, "geo_blocks"))
    spans = sorted((bytes(r.range_start), bytes(r.range_end), r.geo_id) for r in rows)
    for (s1, e1, g1), (s2, e2, g2) in zip(spans, spans[1:]):
        assert e1 < s2
        adjacent = int.from_bytes(e1, "big") + 1 == int.from_bytes(s2, "big")
        assert not (adjacent and g1 is not None and g1 == g2)
    covered = sum(int.from_bytes(e, "big") - int.from_bytes(s, "big") + 1 for s, e, _ in spans)
    nets = sum(ipaddress.ip_network(r["network"]).num_addresses for r in table(sf_small, "geo_blocks"))
    assert covered == nets


def test_approximations_within_bounds(spark, sf_small):
    exact = {r.country: r.distinct_ips for r in geo.distinct_ips_per_country(spark, sf_small).collect()}
    for r in geo.approx_distinct_ips_per_country(spark, sf_small).collect():
        e = exact[r.country]
        assert r.approx_ips == e if e < 100 else abs(r.approx_ips - e) <= 0.05 * e
    counts = {r.ip: r["count"] for r in traffic.ip_request_counts(spark, sf_small).collect()}
    n = sum(counts.values())
    hh = {r.ip: r.approx_count for r in traffic.approx_heavy_hitter_ips(spark, sf_small).collect()}
    for ip, c in counts.items():
        if ip is not None and c >= 0.01 * n:
            assert ip in hh
    for ip, a in hh.items():
        assert counts[ip] >= 0.005 * n and counts[ip] - 0.001 * n <= a <= counts[ip] + 0.001 * n
    words = {r.word: r["count"] for r in corpus.word_count(spark, sf_small).collect()}
    total = sum(words.values())
    top = {r.word: r.approx_count for r in corpus.approx_top_words(spark, sf_small).collect()}
    assert len(top) == min(50, len(words))
    c50 = sorted(words.values(), reverse=True)[min(50, len(words)) - 1]
    for w, c in words.items():
        if c > c50 + 0.002 * total:
            assert w in top
    for w, a in top.items():
        assert abs(a - words[w]) <= 0.001 * total
    vocab = corpus.vocabulary_size(spark, sf_small).collect()[0]
    approx = corpus.approx_distinct_words(spark, sf_small).collect()[0]
    assert approx.total_words == vocab.total_words
    assert abs(approx.approx_distinct_words - vocab.distinct_words) <= 0.02 * vocab.distinct_words


def test_rate_percentiles_and_daily_estimates_within_bounds(spark, sf_small):
    counts = sorted(r.request_count for r in traffic.ip_minute_counts(spark, sf_small).collect())
    p = len(counts)
    row = traffic.approx_request_rate_percentiles(spark, sf_small).collect()[0]
    assert row.pairs == p and row.max_count == counts[-1]
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        lo, hi = bisect.bisect_left(counts, v), bisect.bisect_right(counts, v)
        assert lo <= q * p + 0.01 * p and hi >= q * p - 0.01 * p
    exact = {r.day: (r.requests, r.unique_ips) for r in traffic.daily_unique_ips(spark, sf_small).collect()}
    for r in traffic.approx_daily_unique_ips(spark, sf_small).collect():
        n, u = exact[r.day]
        assert r.requests == n
        assert r.approx_unique_ips == u if u < 100 else abs(r.approx_unique_ips - u) <= 0.05 * u


def test_client_sessions_match_model(spark, sf_small):
    times = {}
    for r in table(sf_small, "access_log"):
        t = event_seconds(r["timestamp"])
        if r["ip"] is not None and t is not None:
            times.setdefault(r["ip"], []).append(t)
    want = set()
    for ip, ts in times.items():
        ts.sort()
        start = prev = ts[0]
        n = 0
        for t in ts:
            if t - prev > 1800:
                want.add((ip, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        want.add((ip, start, prev, n))
    got = {
        (r.ip, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.requests)
        for r in traffic.client_sessions(spark, sf_small).collect()
    }
    assert got == want


def test_bot_jobs_match_model(spark, sf_small, country_model):
    import datetime as dt

    def label(minute):
        return dt.datetime.fromtimestamp(minute * 60, dt.timezone.utc).strftime("%Y-%m-%d %H:%M")

    log = [(r["ip"], event_seconds(r["timestamp"])) for r in table(sf_small, "access_log")]
    total = Counter(ip for ip, _ in log)
    minutes = Counter((ip, None if t is None else t // 60) for ip, t in log)
    flagged = {k: n for k, n in minutes.items() if n >= 10 and k[0] is not None}
    bots = {ip for ip, _ in flagged}

    want = set()
    for ip in bots:
        own = {m: n for (i, m), n in flagged.items() if i == ip and m is not None}
        if own:
            want.add((ip, len(own), max(own.values()), label(min(own)), label(max(own)), total[ip]))
    assert {tuple(r) for r in traffic.bot_ip_summary(spark, sf_small).collect()} == want

    requests, from_bots = Counter(), Counter()
    for ip, n in total.items():
        requests[country_model(ip)] += n
        from_bots[country_model(ip)] += n if ip in bots else 0
    got = {r.country: (r.requests, r.bot_requests, r.bot_share) for r in geo.bot_traffic_share(spark, sf_small).collect()}
    assert got == {c: (n, from_bots[c], from_bots[c] / n) for c, n in requests.items()}

    clients, hits = Counter(country_model(ip) for ip in bots), Counter()
    for (ip, _), n in flagged.items():
        hits[country_model(ip)] += n
    assert {tuple(r) for r in geo.bot_countries(spark, sf_small).collect()} == {(c, n, hits[c]) for c, n in clients.items()}


def test_other_country_jobs_match_model(spark, sf_small, country_model):
    def counts(job):
        return {r.country: r["count"] for r in job(spark, sf_small).collect()}

    assert counts(geo.country_counts_udf) == dict(Counter(country_model(r["ip"]) for r in table(sf_small, "access_log")))
    assert counts(geo.country_counts_text) == dict(Counter(country_model(r["value"].split(" ")[0]) for r in table(sf_small, "log_lines")))

    names = {r["geo_id"]: r["country_name"] for r in table(sf_small, "geo_countries")}
    ranges = {4: [], 6: []}
    for r in table(sf_small, "geo_ranges"):
        low, high = ipaddress.ip_address(r["range_start"]), ipaddress.ip_address(r["range_end"])
        ranges[low.version].append((int(low), int(high), names.get(r["geo_id"])))
    starts = {v: [low for low, _, _ in sorted(rows, key=lambda x: x[0])] for v, rows in ranges.items()}
    ranges = {v: sorted(rows, key=lambda x: x[0]) for v, rows in ranges.items()}
    want = Counter()
    for r in table(sf_small, "access_log"):
        a = parse_addr(r["ip"])
        i = bisect.bisect_right(starts[a.version], int(a)) - 1 if a else -1
        want[ranges[a.version][i][2] if i >= 0 and int(a) <= ranges[a.version][i][1] else "Unknown"] += 1
    assert counts(geo.country_counts_ranges_table) == dict(want)


def test_corpus_text_jobs_match_model(spark, sf_small):
    words = Counter()
    for f in table(sf_small, "text_files"):
        words.update((f["path"], w.lower()) for w in re.findall("[A-Za-z0-9_]+", f["body"]))
    assert Counter(map(tuple, corpus.tokenize_lines(spark, sf_small).select("path", "word").collect())) == words
    lines = Counter(r.value for r in corpus.scan_text(spark, sf_small).collect())
    assert Counter(r[0] for r in corpus.copy_text_lines(spark, sf_small).collect()) == lines

    by_file, overall = {}, Counter()
    for (path, word), n in words.items():
        by_file.setdefault(path, []).append((-n, word))
        overall[word] += n
    want = {(p, w, -n, i) for p, rows in by_file.items() for i, (n, w) in enumerate(sorted(rows)[:5], start=1)}
    assert {tuple(r) for r in corpus.top_words_per_file(spark, sf_small).collect()} == want
    top = sorted(overall.items(), key=lambda kv: (-kv[1], kv[0]))[:50]
    assert [r[1] for r in sorted(corpus.word_report_lines(spark, sf_small).collect())] == [f"word : {w} count : {n}" for w, n in top]
    fields = Counter(r["value"].split(" ")[0] for r in table(sf_small, "log_lines"))
    top = sorted(fields.items(), key=lambda kv: (-kv[1], kv[0]))[:50]
    assert [r[1] for r in sorted(traffic.ip_report_lines(spark, sf_small).collect())] == [f"ip : {ip} count : {n}" for ip, n in top]


def busy_minutes(requests, hours=0):
    """(ip, minute, requests) of at least 10 requests, minutes labelled ``hours`` ahead of UTC."""
    import datetime as dt

    def label(text):
        t = event_seconds(text)
        return None if t is None else dt.datetime.fromtimestamp(t + 3600 * hours, dt.timezone.utc).strftime("%Y-%m-%d %H:%M")

    return {(*key, n) for key, n in Counter((ip, label(time)) for ip, time in requests).items() if n >= 10}


def test_bots_by_local_minute_match_model(spark, sf_small):
    want = busy_minutes(((r["ip"], r["timestamp"]) for r in table(sf_small, "access_log")), hours=9)
    assert {tuple(r) for r in traffic.bot_detection_tz(spark, sf_small, "Asia/Seoul").collect()} == want


def test_every_address_gets_one_bot_score(spark, sf_small):
    addresses = {str(a) for r in table(sf_small, "access_log") if (a := parse_addr(r["ip"]))}
    rows = traffic.bot_classifier(spark, sf_small).collect()
    assert sorted(r.addr for r in rows) == sorted(addresses)
    assert all(0 <= r.bot_score <= 1 for r in rows)
