"""A stored positional index: finds words and phrases without reading the files again.

Words are dealt over shards by hash, each shard being a folder, and sorted within its
files. Looking up a word opens one shard and skips the row groups that can't hold it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import WORD_SEPARATOR, words
from loglens.storage import publish, read_published

SHARDS = 64


def _shard(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SHARDS)).cast("int")


def word_positions(files: DataFrame, pattern: str = WORD_SEPARATOR) -> DataFrame:
    """word, path and the ascending positions of the word among the words of that file, from 0."""
    placed = files.select("path", F.posexplode(words("body", pattern)).alias("position", "word"))
    return placed.groupBy("word", "path").agg(F.sort_array(F.collect_list(F.col("position").cast("long"))).alias("positions"))


def build_index(files: DataFrame, index_dir: str, pattern: str = WORD_SEPARATOR) -> DataFrame:
    """Store the index of ``files`` at ``index_dir``, in place of an earlier one, and return it."""
    rows = word_positions(files, pattern).withColumn("shard", _shard(F.col("word"))).hint("rebalance", F.col("shard"))
    return publish(rows.sortWithinPartitions("shard", "word", "path"), index_dir, ("shard",)).drop("shard")


def find_phrase(spark: SparkSession, index_dir: str, phrase: str) -> DataFrame:
    """Where a word, or several words in a row, stand: path and the ascending positions of the first word.

    Letter case doesn't matter. A phrase without words stands nowhere.
    """
    wanted = spark.range(1).select(F.explode(words(F.lit(phrase))).alias("word")).select("word", _shard(F.col("word")).alias("shard")).collect()
    index = read_published(spark, index_dir)
    if not wanted:
        return index.select("path", "positions").limit(0)

    def starts(offset: int) -> DataFrame:
        found = index.where((F.col("shard") == wanted[offset].shard) & (F.col("word") == wanted[offset].word))
        return found.select("path", F.transform("positions", lambda p: p - offset).alias(f"p{offset}"))

    joined = reduce(lambda a, b: a.join(b, "path"), map(starts, range(len(wanted))))
    common = reduce(F.array_intersect, [F.col(f"p{n}") for n in range(len(wanted))])
    return joined.select("path", F.sort_array(common).alias("positions")).where(F.size("positions") > 0)
