"""Connected components of a large graph, and tables that jobs store on the way."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.storage import new_output_dir

#: Folders written by the innermost running function that keeps only its result, with their tables.
_folders: ContextVar[dict[str, DataFrame] | None] = ContextVar("folders", default=None)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each action in this block as it ends, not when the driver next collects its garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back."""
    path = new_output_dir(df.sparkSession, name)
    folders = _folders.get()
    if folders is not None:
        folders[path] = df
    with shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    if folders is not None:
        folders[path] = table
    return table


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def discard(table: DataFrame) -> None:
    """Remove a table as soon as the function that stored it, and keeps only its result, needs it no more."""
    folders = _folders.get() or {}
    for folder in [f for f, own in folders.items() if own is table]:
        _remove(table.sparkSession, folder)
        del folders[folder]


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store what ``job`` returns, then remove the tables that it stored on the way."""

    @wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        own: dict[str, DataFrame] = {}
        outer = _folders.set(own)
        try:
            result = job(*args, **kwargs)
            _folders.reset(outer)
            outer = None
            return stored(result, job.__name__.replace("_", "-"))
        finally:
            if outer is not None:
                _folders.reset(outer)
            for folder, table in own.items():
                _remove(table.sparkSession, folder)

    return run


def split_by_keys(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` (long) may be among ``keys`` (one long column), and all others.

    The keys are reduced to bits of at most 2**20 words, which are broadcast whatever the
    number of keys. So only rows that may have a partner need to move for an exact join.
    """

    def word(value: Column) -> Column:
        return F.pmod(value, F.lit(1 << 20))

    def bit(value: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(value, 20), F.lit(64)).cast("int"))

    value = keys[keys.columns[0]]
    words = keys.select(word(value).alias("word"), bit(value).alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    packed = rows.select(F.struct(*(rows[c] for c in rows.columns)).alias("row"), F.coalesce(key, F.lit(0)).alias("key"))
    marked = packed.join(F.broadcast(stored(words, "key-bits")), word(F.col("key")) == F.col("word"), "left")
    found = F.coalesce(F.col("bits").bitwiseAND(bit(F.col("key"))) != 0, F.lit(False))
    return marked.where(found).select("row.*"), marked.where(~found).select("row.*")


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge.

    ``edges`` has two long columns ``a`` and ``b``; the result has ``node`` and
    ``component``, a node of the component that all its nodes agree on. Each
    round sends every node to its smallest neighbour and keeps the edges between
    what is left, so with ids that are hashes the graph shrinks by a constant
    factor a round. No edges: an empty table.
    """
    steps = []
    edges = stored(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("parent")), "parents")
        steps.append(up)
        edges = stored(
            edges.join(up.withColumnsRenamed({"node": "a", "parent": "pa"}), "a")
            .join(up.withColumnsRenamed({"node": "b", "parent": "pb"}), "b")
            .where("pa != pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct(),
            "edges",
        )
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop().withColumnRenamed("parent", "component")
    while steps:
        top = found.withColumnsRenamed({"node": "parent"})
        found = stored(steps.pop().join(top, "parent", "left").select("node", F.coalesce("component", "parent").alias("component")), "components")
    return found
