"""Shop visitors, database changes, keywords, thresholds and exports against plain-Python models."""

from __future__ import annotations

import datetime as dt
import ipaddress
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loglens.operators import geo_changes, visits
from loglens.operators.geo import InvalidRangeTable
from loglens.plans import corpus, geo, shop, traffic
from loglens.storage import publish, read_published
from tests.test_python_models import event_seconds, parse_addr, table

DAY = 86_400


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def date_of(second: int) -> dt.date:
    return dt.datetime.fromtimestamp(second, dt.timezone.utc).date()


def together(seen: set[tuple]) -> set[tuple]:
    clients, by_client = Counter(), defaultdict(set)
    for ip, product in seen:
        by_client[ip].add(product)
    for products in by_client.values():
        clients.update((a, b) for a in products for b in products if a != b)
    others = defaultdict(list)
    for (a, b), n in clients.items():
        others[a].append((-n, b.encode(), b))
    return {(a, rank, b, -n) for a, found in others.items() for rank, (n, _, b) in enumerate(sorted(found)[:5], 1)}


def test_products_viewed_together(spark, data_dir, monkeypatch):
    rows = table(data_dir, "access_log")
    seen = {(r["ip"], r["uri"].split("?")[0]) for r in rows if r["ip"] is not None and (r["uri"] or "").startswith("/p/")}
    assert {tuple(r) for r in shop.also_viewed_products(spark, data_dir).collect()} == together(seen)


def test_products_of_a_very_busy_client(spark, monkeypatch):
    monkeypatch.setattr(visits, "PAIRED_PRODUCTS", 7)
    seen = {("busy", f"/p/{k}") for k in range(100)} | {(f"c{k}", f"/p/{k * j % 50}") for k in range(30) for j in range(4)}
    found = visits.opened_together(spark.createDataFrame(sorted(seen), "ip string, product string"), 5)
    assert {tuple(r) for r in found.collect()} == together(seen)


def test_funnel(spark, data_dir):
    by_client = defaultdict(list)
    for r in table(data_dir, "access_log"):
        second = event_seconds(r["timestamp"])
        if r["ip"] is not None and second is not None:
            by_client[r["ip"]].append((second, (r["uri"] or "").split("?")[0]))
    expected = defaultdict(Counter)
    for requests in by_client.values():
        requests.sort()
        visit = []
        for at in [*requests, (math.inf, "")]:
            if visit and at[0] - visit[-1][0] > 1800:
                products = [t for t, p in visit if p.startswith("/p/")]
                carts = [t for t, p in visit if p == "/cart" and products and t >= products[0]]
                paid = [t for t, p in visit if p == "/checkout" and carts and t >= carts[0]]
                expected[date_of(visit[0][0])].update(n for n, reached in enumerate((visit, products, carts, paid)) if reached)
                visit = []
            visit.append(at)
    assert {tuple(r) for r in shop.conversion_funnel(spark, data_dir).collect()} == {(d, *(c[n] for n in range(4))) for d, c in expected.items()}


def test_steps_of_one_second_count_in_any_order(spark):
    made_up = [("a", 60, "/checkout"), ("a", 60, "/cart?x"), ("a", 60, "/p/1"), ("b", 60, "/cart"), ("b", 61, "/p/1"), ("b", 1862, "/cart"), ("b", 1861, None), ("c", 0, "/Cart")]
    requests = spark.createDataFrame(made_up, "ip string, s long, uri string").withColumn("event_ts", F.timestamp_seconds("s"))
    assert sorted((r.ip, r.step) for r in visits.visit_steps(requests).collect()) == [("a", 3), ("b", 2), ("c", 0)]


def test_retention(spark, data_dir):
    days = defaultdict(set)
    for r in table(data_dir, "access_log"):
        address, second = parse_addr(r["ip"]), event_seconds(r["timestamp"])
        if address is not None and second is not None:
            days[address].add(date_of(second))
    counts = Counter((min(d), (day - min(d)).days) for d in days.values() for day in d)
    assert {tuple(r) for r in shop.visitor_retention(spark, data_dir).collect()} == {(d, n, c, c / counts[d, 0]) for (d, n), c in counts.items()}


def countries(bounds: list[tuple], points: list[int]) -> list:
    """Country at each point, by looking at every entry."""
    return [next((geo_id for first, last, geo_id in bounds if first <= p <= last), None) for p in points]


def test_database_changes(spark, data_dir):
    old, new = {4: [], 6: []}, {4: [], 6: []}
    for r in table(data_dir, "geo_blocks"):
        net = ipaddress.ip_network(r["network"])
        old[net.version].append((int(net[0]), int(net[-1]), r["geo_id"]))
    for r in table(data_dir, "geo_ranges"):
        first, last = (ipaddress.ip_address(r[c]) for c in ("range_start", "range_end"))
        new[first.version].append((int(first), int(last), r["geo_id"]))
    requests = Counter(a for r in table(data_dir, "access_log") if (a := parse_addr(r["ip"])) is not None)
    expected = set()
    for family in (4, 6):
        borders = sorted({p for a, b, _ in old[family] + new[family] for p in (a, b + 1)})
        runs = []
        for start, end, x, y in zip(borders, borders[1:], countries(old[family], borders), countries(new[family], borders), strict=False):
            if x != y:
                if runs and runs[-1][1] == start - 1 and runs[-1][2:] == [x, y]:
                    runs[-1][1] = end - 1
                else:
                    runs.append([start, end - 1, x, y])
        offset = 0xFFFF << 32 if family == 4 else 0
        for a, b, x, y in runs:
            n = sum(c for address, c in requests.items() if address.version == family and a <= int(address) <= b)
            expected.add((family, (a + offset).to_bytes(16), (b + offset).to_bytes(16), x, y, n))
    assert {(r[0], bytes(r[1]), bytes(r[2]), *r[3:]) for r in geo.geo_database_changes(spark, data_dir).collect()} == expected


def test_database_changes_at_the_ends_of_the_address_space(spark):
    make = lambda rows: geo_changes.range_bounds(spark.createDataFrame(rows, "range_start string, range_end string, geo_id long"))
    last = "ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff"
    old = make([("0.0.0.0", "255.255.255.255", 1), ("ff00::", last, 2)])
    new = make([("0.0.0.0", "9.255.255.255", 1), ("10.0.0.0", "255.255.255.255", 3), ("ff00::", "ff00::1", None)])
    found = {(r.family, r.first, r.last, r.old_geo_id, r.new_geo_id) for r in geo_changes.country_changes(old, new).collect()}
    assert found == {(4, "0" * 20 + "ffff0a000000", "0" * 20 + "ffffffffffff", 1, 3), (6, "ff00" + "0" * 28, "f" * 32, 2, None)}
    for faulty in ([("1.1.1.1", "1.1.1.9", 1), ("1.1.1.9", "1.1.1.9", 1)], [("1.1.1.1", "1.1.1.0", 1)], [("1.1.1", "1.1.1.0", 1)], [("1.1.1.1", "::2", 1)], [("1.1.1.1", "1.1.1.1", 1)] * 2):
        with pytest.raises(InvalidRangeTable):
            geo_changes.country_changes(old, make(faulty))


def test_keywords(spark, data_dir):
    counts = {r["path"]: Counter(re.sub(r"[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[A-Za-z0-9_]+", r["body"])) for r in table(data_dir, "text_files")}
    files = Counter(w for c in counts.values() for w in c)
    expected = set()
    for path, words in counts.items():
        scored = sorted((-round(n * math.log(len(counts) / files[w]), 6), w, n) for w, n in words.items() if files[w] < len(counts))
        expected |= {(path, rank, w, n, files[w], -score) for rank, (score, w, n) in enumerate(scored[:10], 1)}
    assert {tuple(r) for r in corpus.file_keywords(spark, data_dir).collect()} == expected


def test_threshold_report(spark, data_dir):
    minutes, labels = Counter(), {}
    for r in table(data_dir, "access_log"):
        address, second = parse_addr(r["ip"]), event_seconds(r["timestamp"])
        if address is not None and second is not None:
            minutes[address, second // 60] += 1
    for r in sorted(table(data_dir, "ip_reviews"), key=lambda r: (r["reviewed_at"], r["review_id"])):
        if r["verdict"] is not None:
            labels[parse_addr(r["ip"])] = r["verdict"]
    peaks = defaultdict(int)
    for (address, _), n in minutes.items():
        peaks[address] = max(peaks[address], n)
    bots = sum(v == "bot" for v in labels.values())
    expected = set()
    for t in range(1, max(peaks.values()) + 1):
        verdicts = Counter(labels.get(a) for a, n in peaks.items() if n >= t)
        b, h = verdicts["bot"], verdicts["human"]
        expected.add((t, verdicts.total(), b, h, b / (b + h) if b + h else None, b / bots if bots else None))
    assert {tuple(r) for r in traffic.bot_threshold_report(spark, data_dir).collect()} == expected


def test_published_tables_show_the_latest_version(spark, tmp_path):
    for n in (3, 5, 0):
        publish(spark.range(n), str(tmp_path / "t"))
        assert read_published(spark, str(tmp_path / "t")).count() == n
