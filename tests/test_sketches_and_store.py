"""Sketch error bounds and the idempotent totals store."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from loglens.operators import incremental, sketches
from loglens.operators.incremental import TotalsStore


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(3)
    keys = ["hot"] * 3000 + ["warm%d" % (i % 5) for i in range(2000)] + ["k%d" % rnd.randrange(20000) for _ in range(15000)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "ip string").repartition(6)
    row = sketches.frequent_items(df, "ip", 50, tracked=1000).first()
    n = len(keys)
    assert row.n_rows == n
    truth = Counter(keys)
    got = {i["item"]: i["count"] for i in row["items"]}
    assert all(abs(truth[k] - c) <= 0.005 * n for k, c in got.items())
    assert all(k in got for k, c in truth.items() if c > 0.01 * n)


def test_approx_distinct_exact_for_small_groups(spark):
    rows = [("small", "a%d" % (i % 37)) for i in range(500)] + [("big", "b%d" % i) for i in range(20000)]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {r.g: r.n for r in sketches.approx_distinct_by(df, ["g"], "v", "n").collect()}
    assert got["small"] == 37
    assert abs(got["big"] - 20000) <= 0.05 * 20000


def test_totals_store_is_idempotent(spark, tmp_path):
    store = TotalsStore(spark, str(tmp_path / "store"))
    day1 = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "ip string, t long").withColumn(
        "arrival_ts", F.timestamp_seconds("t")
    )
    day2 = spark.createDataFrame([("a", 10), ("b", 11)], "ip string, t long").withColumn("arrival_ts", F.timestamp_seconds("t"))
    assert store.merge("d1", day1)
    assert not store.merge("d1", day1)
    assert store.merge("d2", day2)
    assert not store.merge("d2", day2)
    got = {r.ip: (r.requests, int(r.last_arrival.timestamp())) for r in store.totals().collect()}
    assert got == {"a": (3, 10), "b": (1, 11), None: (1, 3)}


def test_totals_store_over_many_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "TOTALS_EVERY", 2)
    store, expected = TotalsStore(spark, str(tmp_path / "store")), {}
    for day in range(6):
        rows = [(ip, 10 * day + n) for n, ip in enumerate(["a", None, f"b{day % 2}", "a"])]
        assert store.merge(f"d{day}", spark.createDataFrame(rows, "ip string, t long").withColumn("arrival_ts", F.timestamp_seconds("t")))
        for ip, t in rows:
            expected[ip] = (expected.get(ip, (0, 0))[0] + 1, t)
        assert {r.ip: (r.requests, int(r.last_arrival.timestamp())) for r in store.totals().collect()} == expected
    assert [r.is_total for r in store.committed()] == [False, False, True, False, True, False]
