"""Streaming jobs restart from their checkpoints and compacted change logs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from loglens.streaming import jobs

SCHEMA = "ip string, timestamp string"


def write_batch(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(str(folder / name))


def test_running_counts_survive_restart_and_compaction(spark, tmp_path):
    inbox = tmp_path / "inbox"
    os.makedirs(inbox)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Made-up requests in three deliveries.
    deliveries = [
        [("a", "x"), ("b", "x"), ("a", "x")],
        [("a", "x"), (None, "x")],
        [("c", "x"), ("b", "x")],
    ]
    seen = []
    for i, rows in enumerate(deliveries):
        write_batch(spark, inbox, f"d{i}", rows)
        seen += rows
        stream = spark.readStream.schema(SCHEMA).parquet(str(inbox / "*"))
        jobs.start_running_counts(jobs.ip_count_stream(stream), out, ckpt).awaitTermination()
        if i == 1:
            jobs.compact_running_counts(spark, out, ["ip"], "count", "ip string, count long")
        got = {r.ip: r["count"] for r in jobs.read_running_counts(spark, out, ["ip"], "count", "ip string, count long").collect()}
        want = {}
        for ip, _ in seen:
            want[ip] = want.get(ip, 0) + 1
        assert got == want
    assert os.path.isdir(os.path.join(out, "snapshot"))


def test_minute_counts_emit_each_minute_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    os.makedirs(inbox)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Made-up requests: two minutes, then a much later one that moves the watermark.
    write_batch(spark, inbox, "d0", [("a", "11/Apr/2025:13:52:10 +0000"), ("b", "11/Apr/2025:13:53:10 +0000")])
    write_batch(spark, inbox, "d1", [("a", "11/Apr/2025:14:30:00 +0000")])
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(inbox / "*"))
    jobs.start_append(jobs.minute_count_stream(stream), out, ckpt).awaitTermination()
    got = {r.minute_bucket: r.requests for r in spark.read.parquet(out).collect()}
    assert got == {"2025-04-11 13:52": 1, "2025-04-11 13:53": 1}
    assert spark.read.parquet(out).filter(F.col("minute_bucket") == "2025-04-11 14:30").count() == 0


def test_late_first_deliveries_pass_stream_deduplication(spark, tmp_path):
    # Made-up deliveries: record 2 reaches the stream after one that arrived a day later.
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    for record, arrival in ((1, 86_400), (2, 0), (1, 86_400)):
        rows = spark.createDataFrame([(record, arrival)], "record_id long, s long").selectExpr("record_id", "timestamp_seconds(s) AS arrival_ts")
        rows.write.mode("append").parquet(folder)
        stream = spark.readStream.schema(rows.schema).parquet(folder)
        jobs.start_append(jobs.dedupe_stream(stream), out, str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(r.record_id for r in spark.read.parquet(out).collect()) == [1, 2]
