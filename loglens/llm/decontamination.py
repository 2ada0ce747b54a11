"""Benchmark decontamination with spaced seeds.

A spaced seed hashes the words of a window but ignores some fixed positions, so
a replaced word costs only the seeds that look at it. Documents and benchmark
items that share a seed are aligned there, and every stretch of words that holds
the seed is compared. Items shorter than a stretch are cut into one more part than
they may have replaced words, so one part is always whole and serves as seed. All steps are Spark SQL expressions and joins.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from itertools import pairwise, product
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.components import split_by_keys, stored
from loglens.sources.tables import read_table

#: Window positions that count; the others are ignored. Wherever two words of a stretch are replaced, one of these fits in between.
MASKS = ((0, 1, 2, 3, 5, 6), (0, 1, 2, 4, 7, 8))
#: Words of a stretch, and how many of them must agree.
STRETCH = 13
AGREE = 0.8
#: Seeds broadcast at a time (about 400 bytes each); a larger benchmark is matched in several parts.
MAX_SEEDS = 500_000


def _words(text: Column) -> Column:
    return F.split(F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r")), "[\\x20\\x09-\\x0D]+")


def _seeded(texts: DataFrame, mask: tuple[int, ...]) -> DataFrame:
    """One row per window of each text: its seed (a hash) and its first word (``at``)."""
    at = texts.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("at"))
    return at.where(F.col("at") + mask[-1] < F.size("words")).withColumn("seed", F.xxhash64(*(F.get("words", F.col("at") + k) for k in mask)))


def _parts(size: int) -> list[tuple[int, int]]:
    """First word and length of each part of an item shorter than a stretch."""
    parts = size - ceil(size * AGREE) + 1
    cuts = [size * k // parts for k in range(parts + 1)]
    return [(start, end - start) for start, end in pairwise(cuts)]


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that hold passages of benchmark items (item_id, text).

    Returns one row per document and item: doc_id, text_hash, item_id, the first
    agreeing word in the document (``at``, from 0) and the largest number of
    agreeing words in a stretch of 13, or in the whole item if it is shorter. Case
    is ignored. At least 80% of the stretch must agree, so items under 5 words match
    exact copies only; an item of one common word matches every document with that
    word. Null and blank texts match nothing; rows that repeat a document appear once.
    """
    items = benchmark.where("text is not null").select("item_id", _words(F.col("text")).alias("words")).where(F.get("words", F.lit(0)) != "")
    sizes = dict(items.groupBy(F.least(F.size("words"), F.lit(STRETCH))).agg(F.sum(F.size("words"))).collect())
    whole = F.size("words") >= STRETCH
    masks = [(mask, whole) for mask in MASKS]
    places_of = defaultdict(list)  # of parts by their length: item size and first word in one number
    for size in sorted(sizes.keys() - {STRETCH}):
        for start, length in _parts(size):
            places_of[length].append(size * STRETCH + start)
    masks += [(tuple(range(length)), ~whole & (F.size("words") * STRETCH + F.col("at")).isin(places)) for length, places in places_of.items()]
    parts = -(-sum(sizes.values()) // MAX_SEEDS) or 1
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), _words(F.col(text_col)).alias("words"))
    starts = STRETCH - min(mask[-1] for mask in MASKS)
    same = [F.shiftleft(F.coalesce((F.get("words", F.col("begin") + k) == F.get("around", F.lit(k))).cast("int"), F.lit(0)), k) for k in range(STRETCH + starts - 1)]
    found = []
    for (mask, used), part in product(masks, range(parts)):
        seeds = _seeded(items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part), mask).where(used)
        # All that a comparison needs is worked out here, once per seed of the benchmark: the loop over all windows stays small.
        first = F.greatest(F.col("at") + (mask[-1] + 1 - STRETCH), F.lit(0))
        around = F.slice("words", first + 1, F.least(F.col("at") + STRETCH, F.size("words")) - first)
        needed = F.least(F.lit(STRETCH), F.size("words")) * AGREE
        index = seeds.select("item_id", "seed", (first - F.col("at")).alias("shift"), needed.alias("needed"), around.alias("around")).distinct()  # a repeated word counts once
        hits = _seeded(texts, mask).join(F.broadcast(index), "seed").withColumn("begin", F.col("at") + F.col("shift"))
        # One bit per agreeing word. Exploding keeps the optimizer from repeating the comparison for every stretch.
        # Compared before the union, where rows are copied: these hold no words any more.
        found.append(hits.select("doc_id", "text_hash", "item_id", "begin", "needed", F.explode(F.array(reduce(Column.bitwiseOR, same))).alias("same")))
    compared = reduce(DataFrame.unionAll, found)
    agreeing = [F.bit_count(F.shiftright("same", k).bitwiseAND(2**STRETCH - 1)) for k in range(starts)]
    at = F.coalesce(*(F.when((n >= F.col("needed")) & (F.getbit("same", F.lit(k)) == 1), F.col("begin") + k) for k, n in enumerate(agreeing)))
    return (
        compared.select("doc_id", "text_hash", "item_id", at.alias("at"), F.greatest(*agreeing).alias("agreeing"))
        .where("at is not null")
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.min("at").alias("at"), F.max("agreeing").alias("agreeing"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, null texts included."""
    found = benchmark_overlaps(docs, benchmark).select(F.struct("doc_id", "text_hash").alias("held"), F.xxhash64("doc_id", "text_hash").alias("key")).distinct()
    found = stored(found, "contaminated")
    held = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    touched, rest = split_by_keys(docs, F.xxhash64("doc_id", F.xxhash64("text")), found.select("key"))
    whole = touched.select(F.struct(*touched.columns).alias("doc"), held.alias("held"))
    return rest.union(whole.join(found.select("held"), whole.held.eqNullSafe(found.held), "left_anti").select("doc.*"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with benchmark passages: doc_id, item_id, at, agreeing."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("text_hash")
