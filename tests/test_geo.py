"""Range table validation and country lookup on a small made-up database."""

from __future__ import annotations

import ipaddress

import pytest
from pyspark.sql import functions as F

from loglens.operators import geo

# Made-up networks and countries for the tests.
BLOCKS = [
    ("10.0.0.0/8", 1),
    ("192.0.2.0/24", 2),
    ("198.51.100.0/25", None),
    ("198.51.100.128/25", 3),
    ("203.0.113.7/32", 4),
    ("2001:db8::/32", 2),
    ("2001:db9:1200::/40", 5),
    ("2400::/12", 1),
]
COUNTRIES = [(1, "AA", "Alpha", "EU"), (2, "BB", "Beta", "AS"), (3, "CC", None, "AF"), (4, "DD", "Delta", "NA"), (5, "EE", "Écho", "SA")]


@pytest.fixture(scope="module")
def tables(spark):
    blocks = spark.createDataFrame(BLOCKS, "network string, geo_id bigint")
    countries = spark.createDataFrame(COUNTRIES, "geo_id bigint, iso_code string, country_name string, continent string")
    return blocks, countries


def brute_force(ip: str | None) -> str | None:
    """Linear scan over the made-up networks with Python's ipaddress."""
    names = {g: n for g, _, n, _ in COUNTRIES}
    try:
        addr = ipaddress.ip_address(ip) if ip is not None and ip.strip() == ip else None
    except ValueError:
        addr = None
    if addr is None:
        return "Unknown"
    if addr.version == 6 and addr.ipv4_mapped is not None:
        addr = addr.ipv4_mapped
    for net, gid in BLOCKS:
        n = ipaddress.ip_network(net)
        if n.version == addr.version and addr in n:
            return names.get(gid) if gid is not None else None
    return "Unknown"


PROBES = [
    "10.0.0.0", "10.255.255.255", "9.255.255.255", "11.0.0.0", "192.0.2.1", "192.0.2.1\n", " 192.0.2.1",
    "198.51.100.5", "198.51.100.200", "203.0.113.7", "203.0.113.8", "2001:db8::1",
    "2001:0db8:0000:0000:0000:0000:0000:0001", "2001:DB8::FFFF", "::ffff:192.0.2.1", "::ffff:10.1.2.3",
    "2001:db9:1200::1", "2001:db9:1300::1", "2400:1::1", "240f:ffff::1", "2410::1", "999.1.1.1", "1.2",
    "example.com", "", "-", "unknown", "10.0.0.1, 192.0.2.1", None,
]


@pytest.mark.parametrize("strategy", ["join", "udf"])
def test_lookup_matches_linear_scan(spark, tables, strategy):
    lk = geo.CountryLookup(*tables)
    df = spark.createDataFrame([(i, p) for i, p in enumerate(PROBES)], "id int, ip string")
    got = {r.id: r.country for r in lk.enrich(df, strategy=strategy).collect()}
    assert len(got) == len(PROBES)
    for i, p in enumerate(PROBES):
        assert got[i] == brute_force(p), p


def test_partition_lookup_counts_agree(spark, tables):
    lk = geo.CountryLookup(*tables)
    df = spark.createDataFrame([(p,) for p in PROBES * 3], "ip string").repartition(3)
    by_join = {r.country: r["count"] for r in lk.enrich(df).groupBy("country").count().collect()}
    by_part = {r.country: r["count"] for r in lk.counts_per_partition(df).collect()}
    assert by_join == by_part
    assert sum(by_part.values()) == len(PROBES) * 3


def test_range_table_bounds(spark, tables):
    ranges = {r.network: r for r in geo.ip_range_table(*tables).collect()}
    r = ranges["192.0.2.0/24"]
    assert r.family == 4 and r.country == "Beta"
    assert bytes(r.range_start) == ipaddress.IPv6Address("::ffff:192.0.2.0").packed
    assert bytes(r.range_end) == ipaddress.IPv6Address("::ffff:192.0.2.255").packed
    assert ranges["198.51.100.0/25"].country is None
    assert ranges["198.51.100.128/25"].country is None


def test_bad_databases_are_reported_and_rejected(spark, tables):
    _, countries = tables
    # Made-up faulty networks: a bad prefix, host bits, an overlap and an unknown country.
    bad = spark.createDataFrame(
        [("10.0.0.0/8", 1), ("10.1.0.0/16", 2), ("1.2.3.4/24", 1), ("1.2.3.0/33", 1), ("x/8", 1), ("5.0.0.0/8", 99),
         ("2001:db8::/32", 1), ("2001:db8:1::/48", 1), ("7.0.0.0/8", 1), ("7.0.0.0/8", 2)],
        "network string, geo_id bigint",
    )
    faults = {(r.network, r.problem, r.other) for r in geo.validate_ip_ranges(bad, countries).collect()}
    assert faults == {
        ("10.0.0.0/8", "overlap", "10.1.0.0/16"),
        ("2001:db8:1::/48", "overlap", "2001:db8::/32"),
        ("7.0.0.0/8", "overlap", "7.0.0.0/8"),
        ("1.2.3.4/24", "host_bits", None),
        ("1.2.3.0/33", "bad_cidr", None),
        ("x/8", "bad_cidr", None),
        ("5.0.0.0/8", "unknown_geo_id", None),
    }
    with pytest.raises(geo.InvalidRangeTable):
        geo.ip_range_table(bad, countries)


def test_lookup_plan_is_a_broadcast_hash_join(spark, tables):
    lk = geo.CountryLookup(*tables)
    df = spark.createDataFrame([("1.2.3.4",)], "ip string")
    plan = lk.enrich(df)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "Python" not in plan


def test_real_database_is_valid(spark, sf_small):
    from loglens.sources.tables import read_table

    faults = geo.validate_ip_ranges(read_table(spark, sf_small, "geo_blocks"), read_table(spark, sf_small, "geo_countries"))
    assert faults.count() == 0


def test_country_counts_sum_to_rows(spark, sf_small):
    from loglens.plans import geo as plans

    counts = plans.country_counts(spark, sf_small)
    part = {r.country: r.request_count for r in plans.country_counts_partitioned(spark, sf_small).collect()}
    assert {r.country: r["count"] for r in counts.collect()} == part
    from loglens.sources.tables import read_table

    assert counts.agg(F.sum("count")).collect()[0][0] == read_table(spark, sf_small, "access_log").count()


def test_coalesce_merges_adjacent_same_country(spark, tables):
    _, countries = tables
    # Made-up networks: a chain of three adjacent blocks of one country crossing
    # a /16 edge, a gap, a country change, a null country and IPv6 neighbours.
    blocks = spark.createDataFrame(
        [
            ("10.0.255.0/24", 1), ("10.1.0.0/24", 1), ("10.1.1.0/24", 1),
            ("10.1.3.0/24", 1),
            ("10.1.4.0/24", 2),
            ("10.1.5.0/24", None), ("10.1.6.0/24", None),
            ("2001:db8::/33", 2), ("2001:db8:8000::/33", 2),
        ],
        "network string, geo_id bigint",
    )
    got = geo.coalesce_ranges(geo.ip_range_table(blocks, countries)).collect()
    as_text = sorted(
        (
            r.family,
            str(ipaddress.IPv6Address(bytes(r.range_start))),
            str(ipaddress.IPv6Address(bytes(r.range_end))),
            r.geo_id,
            r.networks,
        )
        for r in got
    )
    assert sorted(as_text, key=str) == sorted(
        [
            (4, "::ffff:10.0.255.0", "::ffff:10.1.1.255", 1, 3),
            (4, "::ffff:10.1.3.0", "::ffff:10.1.3.255", 1, 1),
            (4, "::ffff:10.1.4.0", "::ffff:10.1.4.255", 2, 1),
            (4, "::ffff:10.1.5.0", "::ffff:10.1.5.255", None, 1),
            (4, "::ffff:10.1.6.0", "::ffff:10.1.6.255", None, 1),
            (6, "2001:db8::", "2001:db8:ffff:ffff:ffff:ffff:ffff:ffff", 2, 2),
        ],
        key=str,
    )


def test_range_form_database(spark):
    # Made-up inclusive ranges that are not prefix-aligned, IPv4 as numbers.
    def v4(a):
        return int(ipaddress.IPv4Address(a))

    rows = [(v4("1.0.0.5"), v4("1.0.3.17"), "Alpha"), (v4("1.0.3.18"), v4("1.0.3.18"), None), (v4("9.0.0.0"), v4("9.0.0.255"), "Beta")]
    ranges = spark.createDataFrame(rows, "range_start bigint, range_end bigint, country string")
    lk = geo.CountryLookup(*geo.networks_from_ranges(ranges))
    probes = ["1.0.0.4", "1.0.0.5", "1.0.2.200", "1.0.3.17", "1.0.3.18", "1.0.3.19", "9.0.0.128", "8.255.255.255"]
    df = spark.createDataFrame([(p,) for p in probes], "ip string")
    got = {r.ip: r.country for r in lk.enrich(df).collect()}
    assert got == {
        "1.0.0.4": "Unknown", "1.0.0.5": "Alpha", "1.0.2.200": "Alpha", "1.0.3.17": "Alpha",
        "1.0.3.18": None, "1.0.3.19": "Unknown", "9.0.0.128": "Beta", "8.255.255.255": "Unknown",
    }
    v6 = spark.createDataFrame(
        [(ipaddress.IPv6Address("2001:db8::10").packed, ipaddress.IPv6Address("2001:db8::1:0").packed, "Gamma")],
        "range_start binary, range_end binary, country string",
    )
    lk6 = geo.CountryLookup(*geo.networks_from_ranges(v6))
    df6 = spark.createDataFrame([("2001:db8::f",), ("2001:db8::10",), ("2001:db8::ffff",), ("2001:db8::1:0",), ("2001:db8::1:1",)], "ip string")
    got6 = {r.ip: r.country for r in lk6.enrich(df6).collect()}
    assert got6 == {"2001:db8::f": "Unknown", "2001:db8::10": "Gamma", "2001:db8::ffff": "Gamma", "2001:db8::1:0": "Gamma", "2001:db8::1:1": "Unknown"}


def test_range_form_rejects_inverted_and_overlapping(spark):
    bad = spark.createDataFrame([(10, 5, "X")], "range_start bigint, range_end bigint, country string")
    with pytest.raises(geo.InvalidRangeTable):
        geo.networks_from_ranges(bad)
    overlap = spark.createDataFrame([(0, 100, "X"), (50, 200, "Y")], "range_start bigint, range_end bigint, country string")
    with pytest.raises(geo.InvalidRangeTable):
        geo.CountryLookup(*geo.networks_from_ranges(overlap))


@pytest.mark.parametrize("low,high", [("1.0.0.9", "1.0.0.5"), ("1.0.0.1", "2001:db8::1"), ("1.0.0", "1.0.0.5"), ("1.0.0.1", None)])
def test_faulty_range_literals_are_rejected(spark, low, high):
    # Made-up faults: inverted, of two families, malformed, open.
    bad = spark.createDataFrame([(low, high, "X")], "range_start string, range_end string, country string")
    with pytest.raises(geo.InvalidRangeTable):
        geo.networks_from_ranges(bad)
