"""Request-time parsing, minute labels, line splitting and word tokens."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglens.functions.text import split_lines, words
from loglens.functions.time import minute_label, parse_log_time


def labels(spark, texts, tz="UTC"):
    df = spark.createDataFrame([(t,) for t in texts], "ts string")
    return [r.m for r in df.select(minute_label(parse_log_time("ts"), tz).alias("m")).collect()]


def test_offset_is_honoured(spark):
    assert labels(spark, ["11/Apr/2025:13:52:40 +0900"]) == ["2025-04-11 04:52"]
    assert labels(spark, ["11/Apr/2025:13:52:40 +0900"], "Asia/Seoul") == ["2025-04-11 13:52"]


def test_near_misses_are_null(spark):
    bad = ["1/Apr/2025:13:52:40 +0900", "31/Apr/2025:13:52:40 +0900", "11/Apr/2025:13:52:40 +09:00",
           "[11/Apr/2025:13:52:40 +0900]", "11/Apr/2025:13:52:40", "2025-04-11T13:52:40Z", "-", "",
           "11/apr/2025:13:52:40 +0900", None]
    assert labels(spark, bad) == [None] * len(bad)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_labels_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = labels(spark, ["09/Mar/2025:02:30:00 +0000", "02/Nov/2025:06:30:00 +0000"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2025-03-09 02:30", "2025-11-02 06:30"]


def test_words_split_before_lower_casing(spark):
    df = spark.createDataFrame([("Don't stop_me, café 42 홍길동 well-met",), ("İx",)], "t string")
    got = [r.w for r in df.select(words("t").alias("w")).collect()]
    assert got == [["don", "t", "stop_me", "caf", "42", "well", "met"], ["x"]]


def test_lines(spark):
    df = spark.createDataFrame([("a\r\nb\rc\n\nd",), ("",), ("x\n",), ("\n",), ("a\r\n",)], "b string")
    got = [r.l for r in df.select(split_lines("b").alias("l")).collect()]
    assert got == [["a", "b", "c", "", "d"], [], ["x"], [""], ["a"]]


def test_words_match_a_python_model(spark):
    # Made-up text covering mixed scripts, digits, underscores and line ends.
    text = "The_cat's 3 dogs\r\nÉté\tdon't  STOP\rstop 42x İx ёж\n"
    df = spark.createDataFrame([(text,)], "t string")
    got = Counter(df.select(F.explode(words("t"))).toPandas().iloc[:, 0])
    want = Counter(w.lower() for w in re.split(r"[^A-Za-z0-9_]+", text, flags=re.ASCII) if w)
    assert got == want


def test_spreading_lines_keeps_word_counts(spark, sf_small):
    from loglens.operators import words as ops
    from loglens.sources.tables import read_table

    files = read_table(spark, sf_small, "text_files")
    plain = {tuple(r) for r in ops.word_count(files).collect()}
    spread = {tuple(r) for r in ops.word_count(files, spread=7).collect()}
    assert plain == spread
