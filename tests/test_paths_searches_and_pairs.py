"""Visit paths, searches, caching, blocklists, word pairs and the word index against plain-Python models."""

from __future__ import annotations

import ipaddress
import math
import re
from collections import Counter, defaultdict
from urllib.parse import unquote_to_bytes

import pytest
from pyspark.sql import functions as F

from loglens.operators import blocklist, caching, visits
from loglens.operators.word_index import find_phrase
from loglens.plans import corpus, shop, traffic
from tests.test_python_models import event_seconds, parse_addr, table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def distinct_requests(data_dir: str) -> list[dict]:
    """One request per record id with a readable time, in order of time."""
    rows = {r["record_id"]: r | {"second": event_seconds(r["timestamp"])} for r in table(data_dir, "access_log")}
    return sorted((r for r in rows.values() if r["second"] is not None), key=lambda r: (r["second"], r["arrival_ts"], r["record_id"]))


def visits_of(requests: list[dict]) -> list[list[dict]]:
    found, latest = [], {}
    for r in requests:
        if r["ip"] is None:
            continue
        visit = latest.get(r["ip"])
        if visit is None or r["second"] - visit[-1]["second"] > 1800:
            visit = latest[r["ip"]] = []
            found.append(visit)
        visit.append(r)
    return found


def transitions_of(found: list[list[dict]]) -> dict:
    steps = Counter()
    for visit in found:
        pages = [r["uri"].split("?")[0] for r in visit if r["uri"] is not None]
        if pages:
            steps.update(zip([None, *pages], [*pages, None], strict=True))
    totals = Counter()
    for (page, _), n in steps.items():
        totals[page] += n
    return {(a, b): (n, n / totals[a]) for (a, b), n in steps.items()}


def test_page_transitions(spark, data_dir):
    got = {(r.page, r.next_page): (r.transitions, r.share) for r in shop.page_transitions(spark, data_dir).collect()}
    assert got == transitions_of(visits_of(distinct_requests(data_dir)))


def test_transitions_of_a_visit_over_many_hours(spark):
    made_up = [("a", k * 1700, f"/{k % 5}" if k % 3 else None) for k in range(40)] + [("a", 39 * 1700 + 1801, "/x"), ("b", 5, None), ("b", 3601, "/y")]
    rows = [{"record_id": n, "ip": ip, "second": s, "uri": uri} for n, (ip, s, uri) in enumerate(made_up)]
    requests = spark.createDataFrame([(r["record_id"], r["ip"], r["second"], r["uri"]) for r in rows] * 2, "record_id long, ip string, s long, uri string")
    requests = requests.withColumns({"event_ts": F.timestamp_seconds("s"), "arrival_ts": F.timestamp_seconds("s")})
    got = {(r.page, r.next_page): (r.transitions, r.share) for r in visits.page_transitions(requests).collect()}
    assert got == transitions_of(visits_of(rows))


def test_transition_tasks_follow_the_log(spark, monkeypatch):
    monkeypatch.setattr(visits, "REQUESTS_PER_TASK", 10)
    requests = spark.range(95).selectExpr("id record_id", "timestamp_seconds(id) event_ts", "timestamp_seconds(id) arrival_ts", "cast(id % 7 as string) ip", "'/x' uri")
    plan = visits.page_transitions(requests)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression \[ip#[^]]*\], 10\b", plan)


def test_traffic_sources(spark, data_dir):
    expected = defaultdict(list)
    for visit in visits_of(distinct_requests(data_dir)):
        host = re.match(r"(?s).*?://([^/?#]*)", visit[0]["referrer"] or "")
        site = re.sub("[A-Z]+", lambda m: m[0].lower(), host[1]) if host else None
        expected[site or None].append((visit[0]["ip"], any((r["uri"] or "").split("?")[0] == "/checkout" for r in visit)))
    got = {tuple(r) for r in shop.traffic_sources(spark, data_dir).collect()}
    assert got == {(site, len(v), len({ip for ip, _ in v}), sum(paid for _, paid in v)) for site, v in expected.items()}


def phrase_of(uri: str) -> str | None:
    raw = next((p[2:] for p in uri.partition("?")[2].split("&") if p.startswith("q=")), None)
    if raw is None or re.search("%(?![0-9A-Fa-f]{2})", raw):
        return None
    try:
        text = unquote_to_bytes(raw.replace("+", " ")).decode()
    except UnicodeDecodeError:
        return None
    return re.sub(" +", " ", re.sub("[A-Z]+", lambda m: m[0].lower(), text)).strip(" ") or None


def searched(requests: list[dict]) -> set[tuple]:
    views, found = defaultdict(set), defaultdict(list)
    usable = [r for r in requests if r["ip"] is not None and r["uri"] is not None]
    for r in usable:
        if r["uri"].startswith("/p/"):
            views[r["ip"]].add(r["second"])
    for r in usable:
        if (phrase := phrase_of(r["uri"])) is not None:
            found[phrase].append((r["ip"], any(r["second"] < v <= r["second"] + 1800 for v in views[r["ip"]])))
    return {(phrase, len(v), len({ip for ip, _ in v}), sum(followed for _, followed in v)) for phrase, v in found.items()}


def test_search_phrases(spark, data_dir):
    assert {tuple(r) for r in shop.search_phrases(spark, data_dir).collect()} == searched(distinct_requests(data_dir))


def test_odd_searches(spark):
    uris = ["/s?q=Red+Shoes", "/s?a=1&q=red%20%20shoes+", "/s?q=%C3%89t%c3%a9&q=x", "/s?q=%C3", "/s?q=5%", "/s?q=+", "/s?q=&q=a", "/s", "/s?xq=1", "/s?q=a%2Bb?c", "/p/1?q=Z", "/p/2", "/s?q=É\n"]
    made_up = [("a", s, uri) for s, uri in enumerate(uris)] + [("b", 1799, "/s?q=z"), ("b", 3599, "/p/1"), ("c", 1799, "/s?q=z"), ("c", 3600, "/p/1"), ("d", 7, "/s?q=z"), ("d", 7, "/p/1")]
    rows = [{"ip": ip, "second": s, "uri": uri} for ip, s, uri in made_up]
    requests = spark.createDataFrame([(n, *r.values()) for n, r in enumerate(rows)], "record_id long, ip string, s long, uri string").withColumn("event_ts", F.timestamp_seconds("s"))
    assert {tuple(r) for r in visits.search_phrases(requests).collect()} == searched(rows)


def saved(requests: list[dict], ttl: int) -> set[tuple]:
    found, fetched = defaultdict(lambda: [0, 0, 0]), {}
    for r in requests:
        uri = r["uri"]
        found[uri][0] += 1
        if uri in fetched and r["second"] - fetched[uri] < ttl:
            found[uri][1] += 1
            found[uri][2] += r["bytes"] or 0
        else:
            fetched[uri] = r["second"]
    return {(uri, *v) for uri, v in found.items()}


@pytest.mark.parametrize("ttl", [1, 3600, 10**6])
def test_cache_savings(spark, data_dir, ttl):
    usable = [r for r in distinct_requests(data_dir) if (r["method"] or "").upper() == "GET" and r["status"] == 200 and r["uri"] is not None]
    assert {tuple(r) for r in shop.cache_savings(spark, data_dir, ttl).collect()} == saved(usable, ttl)


def test_cache_of_a_busy_page_across_batches(spark):
    rows = [{"uri": "/busy" if k % 4 else f"/{k % 12}", "second": k // 2 * 3, "bytes": k if k % 7 else None} for k in range(3000)]
    requests = spark.createDataFrame([(n, *r.values()) for n, r in enumerate(rows)], "record_id long, uri string, s long, bytes long")
    requests = requests.withColumns({"event_ts": F.timestamp_seconds("s"), "arrival_ts": F.timestamp_seconds("s")})
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        assert {tuple(r) for r in caching.cache_savings(requests, 50).collect()} == saved(rows, 50)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def blocked(bots: dict, spared: set) -> set[tuple]:
    """Widen each bot's network until it would hold a client to spare."""
    found = defaultdict(list)
    for bot, requests in bots.items():
        net = ipaddress.ip_network(bot)
        while net.prefixlen > (24 if bot.version == 4 else 48) and not any(a in net.supernet() for a in spared if a.version == bot.version):
            net = net.supernet()
        found[str(net)].append(requests)
    return {(net, len(r), sum(r)) for net, r in found.items()}


def test_bot_blocklist(spark, data_dir):
    flagged = {r.ip for r in traffic.bot_detection(spark, data_dir).collect()}
    requests, bots = Counter(), set()
    for r in table(data_dir, "access_log"):
        if (address := parse_addr(r["ip"])) is not None:
            requests[address] += 1
            if r["ip"] in flagged:
                bots.add(address)
    got = {tuple(r) for r in traffic.bot_blocklist(spark, data_dir).collect()}
    assert got == blocked({a: requests[a] for a in bots}, set(requests) - bots)


def test_blocklist_spares_neighbours(spark):
    bots = ["10.0.0.1", "10.0.0.200", "10.0.1.7", "10.0.1.6", "255.255.255.255", "2001:db8::1", "2001:db8::ffff:0:0:1", "ffff::1", "::1"]
    spared = ["10.0.0.3", "10.0.0.127", "2001:db8::2", "2001:db8:0:0:8000::", "ffff:0:0:1::", "10.0.2.1"]
    log = spark.createDataFrame([(a, None) for a in bots * 10 + spared], "ip string, timestamp string")
    expected = blocked({ipaddress.ip_address(a): 10 for a in bots}, {ipaddress.ip_address(a) for a in spared})
    assert {tuple(r) for r in blocklist.bot_blocklist(log).collect()} == expected


def file_words(data_dir: str) -> dict[str, list[str]]:
    return {r["path"]: [w.lower() for w in re.findall("[A-Za-z0-9_]+", r["body"])] for r in table(data_dir, "text_files")}


def test_collocations(spark, data_dir):
    pairs = Counter(p for found in file_words(data_dir).values() for p in zip(found, found[1:], strict=False))
    firsts, seconds, total = Counter(), Counter(), sum(pairs.values())
    for (a, b), n in pairs.items():
        firsts[a] += n
        seconds[b] += n
    scored = []
    for (first, second), n in pairs.items():
        a, b = firsts[first], seconds[second]
        cells = ((n, a * b), (a - n, a * (total - b)), (b - n, (total - a) * b), (total - a - b + n, (total - a) * (total - b)))
        if n * total > a * b:
            scored.append((-round(2 * sum(o * math.log(o / (e / total)) for o, e in cells if o), 3), first, second, n))
    got = [tuple(r) for r in corpus.collocations(spark, data_dir).collect()]
    expected = sorted(scored)[:50]
    assert [r[:3] for r in got] == [(a, b, n) for _, a, b, n in expected]
    assert [r[3] for r in got] == pytest.approx([-s for s, *_ in expected], abs=2e-3)


def test_word_index(spark, data_dir, tmp_path):
    files = file_words(data_dir)
    expected = defaultdict(list)
    for path, found in files.items():
        for n, word in enumerate(found):
            expected[word, path].append(n)
    index = corpus.word_index(spark, data_dir, str(tmp_path / "index"))
    assert {(r.word, r.path): r.positions for r in index.collect()} == expected

    longest = max(files.values(), key=len)
    for phrase in (longest[:1], longest[3:5], longest[7:11], longest[:2] * 2):
        places = {path: [n for n in range(len(found)) if found[n : n + len(phrase)] == phrase] for path, found in files.items()}
        got = find_phrase(spark, str(tmp_path / "index"), " ".join(phrase).upper())
        assert {r.path: r.positions for r in got.collect()} == {path: n for path, n in places.items() if n}
    assert find_phrase(spark, str(tmp_path / "index"), " - ").isEmpty()
    plan = find_phrase(spark, str(tmp_path / "index"), longest[0])._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(shard" in plan and "EqualTo(word," in plan
