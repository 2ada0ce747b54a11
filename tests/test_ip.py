"""Address parsing against Python's ipaddress module."""

from __future__ import annotations

import ipaddress
import random
import re

from pyspark.sql import functions as F

from loglens.functions.ip import with_ip_fields

EDGE_CASES = [
    "1.2.3.4", "255.255.255.255", "256.1.1.1", "1.2.3", "1.2", "1.2.3.4 ", " 1.2.3.4", "1.2.3.4\n",
    "::", "::1", "1::", "2001:db8::1", "2001:0DB8:0000:0000:0000:0000:0000:0001", "::ffff:192.0.2.1",
    "::FFFF:c000:0201", "::1.2.3.4", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8:9", "1::2::3", ":::",
    "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1:2:3:4:5:6:1.2.3.4", "1.2.3.4::", "fe80::1%eth0",
    "1.2.3.0/24", "1.2.3.4, 5.6.7.8", "-", "unknown", "", "example.com", "1:0:0:2:0:0:0:3",
    "0:0:1:0:0:1:0:0", "1:0:0:1:0:0:1:1", "12345::", "::ffff:1.2.3.256", "2001:db8:0:0:1:0:0:1",
    "1:2:3:4:5:6:7:8::", "::1:2:3:4:5:6:7", "1:2:3:4:5:6:7::8", "192.0.2.1\n",
]


def expected(text: str):
    if re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", text):
        parts = [int(x) for x in text.split(".")]
        if any(p > 255 for p in parts):
            return None
        return 4, ".".join(map(str, parts))
    if ":" not in text or not re.fullmatch(r"[0-9A-Fa-f:.]+", text):
        return None
    try:
        addr = ipaddress.IPv6Address(text)
    except ValueError:
        return None
    if addr.ipv4_mapped is not None:
        return 4, str(addr.ipv4_mapped)
    return 6, str(addr)


def random_cases(n: int, seed: int = 7) -> list[str]:
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        k = rnd.random()
        if k < 0.35:
            groups = [f"{rnd.getrandbits(16):x}" if rnd.random() > 0.45 else "0" for _ in range(8)]
            addr = ipaddress.IPv6Address(":".join(groups))
            out.append(rnd.choice([str(addr), addr.exploded, str(addr).upper()]))
        elif k < 0.55:
            out.append(str(ipaddress.IPv4Address(rnd.getrandbits(32))))
        elif k < 0.65:
            out.append("::ffff:" + str(ipaddress.IPv4Address(rnd.getrandbits(32))))
        else:
            out.append("".join(rnd.choice("0123456789abcdefABCDEF:.:") for _ in range(rnd.randint(0, 20))))
    return out


def test_parse_matches_ipaddress(spark):
    cases = EDGE_CASES + random_cases(2000)
    df = spark.createDataFrame([(c,) for c in cases], "ip string")
    rows = with_ip_fields(df).select("ip", "family", "addr", "ip_key").collect()
    for r in rows:
        want = expected(r.ip)
        got = None if r.family is None else (r.family, r.addr)
        assert got == want, r.ip
        if want is not None:
            assert len(r.ip_key) == 16
            assert int.from_bytes(r.ip_key, "big") == int(ipaddress.ip_address(r.addr if r.family == 6 else "::ffff:" + r.addr))


def test_binary_keys_sort_in_address_order(spark):
    addrs = ["0.0.0.1", "1.2.3.4", "255.255.255.255", "::1", "2001:db8::", "ffff::1", "10.0.0.0"]
    df = spark.createDataFrame([(a,) for a in addrs], "ip string")
    got = [r.ip for r in with_ip_fields(df).orderBy("ip_key").collect()]
    want = sorted(addrs, key=lambda a: int(ipaddress.ip_address(a if ":" in a else "::ffff:" + a)))
    assert got == want


def test_null_ip_is_invalid(spark):
    df = spark.createDataFrame([(None,)], "ip string")
    r = with_ip_fields(df).collect()[0]
    assert r.family is None and r.addr is None and r.ip_key is None
    assert with_ip_fields(df).filter(F.col("addr").isNull()).count() == 1
