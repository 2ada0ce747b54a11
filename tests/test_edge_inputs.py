"""Inputs on which a job once lost rows: trailing text, odd array elements, equal words, replaced databases."""

from __future__ import annotations

import datetime as dt

import pytest

from loglens.operators.geo import CountryLookup
from loglens.plans import corpus, geo
from loglens.sources.tables import read_table

WRITTEN = dt.datetime(2026, 5, 1)


def write(spark, folder, name, rows, schema, mode="error"):
    spark.createDataFrame(rows, schema).write.mode(mode).parquet(f"{folder}/{name}.parquet")


def test_equally_frequent_words(spark, tmp_path):
    write(spark, tmp_path, "text_files", [("corpus/a.txt", " ".join(f"w{i}" for i in range(9000)))], "path string, body string")
    assert corpus.approx_top_words(spark, str(tmp_path)).count() == 50


def test_country_counts_above_the_broadcast_bound(spark, sf_small):
    log = read_table(spark, sf_small, "access_log").select("ip")
    large = CountryLookup(read_table(spark, sf_small, "geo_blocks"), read_table(spark, sf_small, "geo_countries"), max_broadcast_ranges=0)
    expected = {tuple(r) for r in geo.country_counts(spark, sf_small).collect()}
    assert {tuple(r) for r in large.counts_per_partition(log).collect()} == expected
    assert {tuple(r) for r in large.enrich(log, strategy="udf").groupBy("country").count().collect()} == expected


def test_a_replaced_database_is_read_again(spark, tmp_path):
    write(spark, tmp_path, "geo_blocks", [("1.0.0.0/24", 1)], "network string, geo_id long")
    write(spark, tmp_path, "geo_countries", [(1, "AA", "Aland", "EU")], "geo_id long, iso_code string, country_name string, continent string")
    assert geo.ip_range_table(spark, str(tmp_path)).count() == 1
    write(spark, tmp_path, "geo_blocks", [("1.0.0.0/24", 1), ("1.0.0.0/25", 1)], "network string, geo_id long", mode="overwrite")
    with pytest.raises(Exception, match="(?i)overlap"):
        geo.ip_range_table(spark, str(tmp_path)).count()
