"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Among all document rates that meet
the targets, the ones closest to "take every document once" (in relative
entropy) are exponentially tilted: rate = exp(multiplier * size), up to the
largest number of copies. The multipliers maximise a concave dual, solved by
Newton iterations over counts of (source, length band, size); a source's target
is shared among its length bands by their words, so the mix keeps each source's
spread of lengths. Rates are then rounded into whole copies.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from loglens.llm.components import stored
from loglens.sources.tables import read_table

MAX_COPIES = 3
WEIGHTS = (5.0, 2.0, 1.0)
#: Documents rounded together; each such group meets its own share of the target.
GROUP_DOCUMENTS = 2000
TOLERANCE = 1e-6
_MAX_STEPS = 40


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than space, tab and line breaks. Null: 0."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), "[^\\x20\\x09-\\x0D]+", "x")
    return F.length(F.translate(marked, " \t\n\x0b\f\r", "")).cast("long")


def ranked_weights(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources in code-point order, null last.

    ``sizes`` has one row per source. Rows are ranked within ranges of names,
    and only one count per range is put in order by a single task.
    """
    ordered = stored(sizes.repartitionByRange(F.col("source").asc_nulls_last()).withColumn("range", F.spark_partition_id()), "sources")
    before = F.coalesce(F.sum("rows").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = ordered.groupBy("range").agg(F.count("*").alias("rows")).withColumn("before", before).drop("rows")
    rank = F.row_number().over(Window.partitionBy("range").orderBy(F.col("source").asc_nulls_last())) + F.col("before") - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    return ordered.join(starts, "range").withColumn("weight", weight).drop("range", "before")


def capped_targets(sources: DataFrame, most: float = MAX_COPIES) -> DataFrame:
    """Add ``target``: the total of all sizes shared by ``weight``, at most ``most`` times a source's size.

    What capped sources can't take is shared again among the others, until none
    is above its cap. Sources without words get 0.
    """
    sources = stored(sources, "weights")
    cap = F.col("source_size") * F.lit(float(most))
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        taken, open_weight = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (taken or 0.0)) / open_weight if open_weight else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap))


def tilted_rates(sizes: DataFrame, targets: DataFrame, most: float = MAX_COPIES) -> DataFrame:
    """Multiplier of each (source, band), so that exp(multiplier * x) meets the band's target.

    ``sizes`` has source, size (above 0); x is the size relative to the band's
    lower end, from 1 to 2. Bands at the cap or without a target need no
    iterations. Steps are taken on the logarithm of the dual's gradient and kept
    inside a bracket.
    """
    histogram = sizes.groupBy("source", "size").agg(F.count("*").alias("n")).withColumns({"band": F.floor(F.log2("size")).cast("int")})
    histogram = histogram.withColumn("x", F.col("size") / F.pow(F.lit(2.0), "band"))
    share = targets.select(F.col("source").alias("s"), F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).alias("share"))
    histogram = stored(histogram.join(share, F.col("source").eqNullSafe(F.col("s"))).drop("s"), "sizes")

    keys = ["source", "band"]
    state = histogram.select(*keys, "share").distinct().withColumns({"tilt": F.log(F.col("share")) / 1.5, "low": F.least(F.log("share"), F.lit(0.0)), "high": F.greatest(F.lit(0.0), F.log(F.lit(float(most))))})
    state = stored(state.withColumn("off", F.lit(1.0)), "tilts")
    for _ in range(_MAX_STEPS):
        s = state.select(F.col("source").alias("s"), F.col("band").alias("b"), "tilt", "low", "high")
        joined = histogram.join(s, F.col("source").eqNullSafe(F.col("s")) & (F.col("band") == F.col("b")))
        rate = F.exp(F.col("tilt") * F.col("x"))
        words = F.col("n") * F.col("size")
        sums = joined.groupBy(*keys, "share", "tilt", "low", "high").agg(
            F.sum(words * F.least(rate, F.lit(float(most)))).alias("got"),
            F.sum(F.when(rate < most, words * F.col("x") * rate).otherwise(0.0)).alias("slope"),
            (F.sum(words) * F.col("share")).alias("wanted"),
        )
        above = F.col("got") > F.col("wanted")
        low, high = F.when(above, F.col("low")).otherwise(F.col("tilt")), F.when(above, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") + (F.log("wanted") - F.log("got")) * F.col("got") / F.col("slope")
        inside = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        off = F.abs(F.col("got") / F.col("wanted") - 1)
        state = stored(sums.select(*keys, "share", F.when(off <= TOLERANCE, F.col("tilt")).otherwise(inside).alias("tilt"), low.alias("low"), high.alias("high"), off.alias("off")), "tilts")
        if (state.agg(F.max("off")).first()[0] or 0.0) <= TOLERANCE:
            break
    return state.select(*keys, F.round("tilt", 9).alias("tilt"))  # sums of doubles differ in their last digits between runs


def _whole_copies(most: int):
    def round_group(rows: pd.DataFrame) -> pd.DataFrame:
        """Largest documents first; each takes the copies that bring the group nearest to its words so far."""
        rows = rows.sort_values(["size", "row_hash"], ascending=False, kind="stable")
        ahead, copies = 0.0, []
        for size, rate in zip(rows["size"].to_numpy(), rows["rate"].to_numpy(), strict=True):
            ahead += size * rate
            take = min(most, max(0, round(ahead / size)))
            ahead -= take * size
            copies.append(take)
        return rows.assign(copies=copies)[["doc_id", "row_hash", "source", "size", "source_size", "target", "copies"]]

    return round_group


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """How often to take each document so that sources meet their target shares.

    Returns one row per row of ``docs`` (doc_id, text, source): doc_id, row_hash
    (of doc_id and text), source, size, source_size, target and copies (0 to
    ``most``). A null source is a
    source of its own and comes last; documents without words are taken once,
    which adds nothing. Reruns on the same rows agree, rows that repeat a
    document may differ in copies.
    """
    table = stored(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_hash"), F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size")), "document-sizes")
    sources = table.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = stored(capped_targets(ranked_weights(sources, weights), most), "targets")
    tilts = tilted_rates(table.where("size > 0").select("source", "size"), targets, most)

    by_source = table.join(F.broadcast(targets).withColumnRenamed("source", "s") if targets.count() <= 100_000 else targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    band = F.floor(F.log2("size")).cast("int")
    t = tilts.select(F.col("source").alias("s"), F.col("band").alias("b"), "tilt")
    rated = by_source.where("size > 0").join(t, F.col("source").eqNullSafe(F.col("s")) & (band == F.col("b")))
    rate = F.least(F.exp(F.col("tilt") * F.col("size") / F.pow(F.lit(2.0), "b")), F.lit(float(most)))
    part = F.pmod(F.col("row_hash"), F.ceil(F.col("documents") / GROUP_DOCUMENTS)).alias("part")
    schema = T.StructType([table.schema["doc_id"]]).simpleString()[7:-1].replace(":", " ") + ", row_hash long, source string, size long, source_size long, target double, copies int"
    taken = rated.withColumn("rate", rate).groupBy("source", part).applyInPandas(_whole_copies(most), schema)
    empty = by_source.where("size = 0").select("doc_id", "row_hash", "source", "size", "source_size", "target", F.lit(1).alias("copies"))
    return taken.union(empty)


def apply_mix(docs: DataFrame) -> DataFrame:
    """``docs`` with every document repeated as often as the mix takes it, columns unchanged."""
    copies = mix_sources(docs).groupBy("row_hash").agg(F.max("copies").alias("copies"))
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", "text").alias("row_hash"))
    return whole.join(copies, "row_hash").select(F.explode(F.array_repeat("doc", F.col("copies"))).alias("doc")).select("doc.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document: doc_id, size, source_size, target, taken."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
