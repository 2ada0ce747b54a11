"""Physical plans: pruned scans, partial aggregation, hash joins, no Python in
JVM-only jobs, top-k without a global sort."""

from __future__ import annotations

from loglens.plans import corpus, geo, traffic


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bot_detection_reads_two_columns_and_aggregates_partially(spark, sf_small):
    plan = plan_of(traffic.bot_detection(spark, sf_small))
    assert "ReadSchema: struct<ip:string,timestamp:string>" in plan
    assert "partial_count" in plan
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_words_is_take_ordered(spark, sf_small):
    plan = plan_of(corpus.top_words(spark, sf_small))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<body:string>" in plan


def test_country_counts_use_hash_joins_only(spark, sf_small):
    for job in (geo.country_counts, geo.enrich_country, geo.distinct_ips_per_country):
        plan = plan_of(job(spark, sf_small))
        assert "BroadcastHashJoin" in plan
        assert "NestedLoop" not in plan and "Cartesian" not in plan
        assert "Python" not in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, sf_small):
    plan = plan_of(traffic.top_ips_per_day(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_enrichment_adds_no_shuffle(spark, sf_small):
    plan = plan_of(geo.enrich_country(spark, sf_small))
    assert "Exchange hashpartitioning" not in plan


def test_results_ignore_partitioning_and_session_zone(spark, sf_small):
    jobs = [
        traffic.bot_detection, traffic.top_ips_per_day, geo.hourly_country_counts, geo.country_counts,
        corpus.top_words, traffic.traffic_anomaly_minutes, traffic.daily_unique_ips,
    ]
    base = {job.__name__: sorted(map(str, job(spark, sf_small).collect())) for job in jobs}
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        for job in jobs:
            rows = job(spark, sf_small).collect()
            # Timestamps print in the session zone; compare instants instead of text.
            spark.conf.set("spark.sql.session.timeZone", old_zone)
            assert sorted(map(str, rows)) == base[job.__name__], job.__name__
            spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)


def test_client_profiles_and_estimates_read_the_log_once(spark, sf_small):
    for job in (traffic.bot_ip_summary, traffic.approx_daily_unique_ips):
        assert plan_of(job(spark, sf_small)).count("FileScan") == 1


def test_one_old_request_does_not_stretch_the_anomaly_series(spark):
    from loglens.operators.anomaly import anomalous_minutes

    # Made-up traffic: a request dated 1970, an hour of one or two requests a minute, then a burst.
    seconds = [0] + [1_777_000_020 + 60 * m for m in range(60) for _ in range(1 + m % 2)] + [1_777_003_620] * 30
    events = spark.createDataFrame([(s,) for s in seconds], "s long").selectExpr("timestamp_seconds(s) AS event_ts")
    found = [r for r in anomalous_minutes(events).collect() if r.requests == 30]
    assert [(r.baseline_mean, r.baseline_std, r.z) for r in found] == [(1.5, 0.5, 57.0)]
