"""Exact top-k search by inner product, as a Voronoi join.

A bounded sample of the vectors serves as pivots. Every vector belongs to the
cell of its nearest pivot, and a query q can score at most q.p + |q| * d with a
vector at distance d from pivot p. The k-th best score among the pivots
themselves is a floor for each query, so a group of queries needs from a cell
only vectors beyond some distance. Queries of neighbouring cells share a group,
so a vector is sent once for about a thousand queries, however many cells they
lie in. Vectors travel in blocks, each block is solved locally for its group and
the best k of all blocks remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.llm.components import stored
from loglens.sources.tables import read_table

#: Bounds the tables of pivots and of cell pairs, whatever the number of vectors.
MAX_PIVOTS = 256
_BLOCK = 4096
_QUERIES = 1024


def _matrix(vectors: list | pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; exact also where doubles would round."""
    if not queries.size or not data.size or np.abs(queries).max() * np.abs(data).max() * data.shape[1] < 2.0**53:
        return (queries @ data.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(queries) @ whole(data).T, -(2**63), 2**63 - 1).astype(np.int64)


def _cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the nearest pivot (``cell``) and the distance from it."""
    width = pivots.shape[1]
    squares = (pivots**2).sum(axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("v").to_pylist(), width)
            cell = np.argmin(squares - 2 * rows @ pivots.T, axis=1) if len(rows) else np.zeros(0, np.int64)
            apart = np.sqrt(((rows - pivots[cell]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(apart)], ["id", "v", "is_query", "cell", "apart"])

    return vectors.mapInArrow(assign, "id long, v array<double>, is_query boolean, cell int, apart double")


def _groups(centres: np.ndarray, queries: dict[int, int]) -> list[int]:
    """A group for each cell: neighbouring cells share one until it has ``_QUERIES`` queries."""
    groups, group, held = [0] * len(centres), 0, 0
    left, cell = set(range(len(centres))), 0
    while left:
        cell = min(left, key=lambda c: ((centres[c] - centres[cell]) ** 2).sum())
        left.remove(cell)
        if held and held + queries.get(cell, 0) > _QUERIES:
            group, held = group + 1, 0
        groups[cell] = group
        held += queries.get(cell, 0)
    return groups


def _needs(queries: DataFrame, ids: np.ndarray, pivots: np.ndarray, k: int) -> DataFrame:
    """(from_group, cell, beyond): queries of from_group need the vectors of cell that lie at least so far out."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = _matrix(batch.column("v").to_pylist(), pivots.shape[1])
            scores = rows @ pivots.T
            others = np.where(batch.column("id").to_numpy()[:, None] == ids[None, :], -np.inf, scores)
            floor = np.sort(others, axis=1)[:, -k] if len(ids) >= k else np.full(len(rows), -np.inf)
            length = np.maximum(np.sqrt((rows**2).sum(axis=1)), 1e-9)
            beyond = (floor[:, None] - scores) / length[:, None]
            beyond -= 1e-6 * (1 + np.abs(beyond))  # rounding must not cost a vector on the edge
            for group, need in zip(batch.column("from_group").to_pylist(), beyond, strict=True):
                least[group] = np.fmin(least.get(group, np.inf), need)
        for group, need in least.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(need), group, np.int32)), pa.array(np.arange(len(need), dtype=np.int32)), pa.array(need)], ["from_group", "cell", "beyond"])

    found = queries.select("id", "v", "from_group").mapInArrow(summarise, "from_group int, cell int, beyond double")
    return found.groupBy("from_group", "cell").agg(F.min("beyond").alias("beyond"))


def top_k_inner_product(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, itself left out.

    Components become floor(scale * x) first, so scores are whole numbers. Ties
    go to the smaller id. Returns query_id, rank (from 1), id and score; fewer
    than ``k`` rows if there are fewer vectors. Vectors that are null or hold a
    null, NaN or infinity take no part, nor do rows without an id; a shorter
    vector counts as filled up with zeros. All rows with a query's id are its
    own; a query given twice is answered once.
    """
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    usable = vectors.where(F.col(vector_col).isNotNull() & finite & F.col(id_col).isNotNull())
    usable = stored(usable.select(F.col(id_col).cast("long").alias("id"), whole.alias("v"), is_query.alias("is_query")), "vectors")
    count, width = usable.agg(F.count("*"), F.max(F.size("v"))).first()
    drawn = usable.select("id").orderBy(F.xxhash64("id"), "id").limit(min(MAX_PIVOTS, max(1, count // _BLOCK))).collect()
    pivots = usable.where(F.col("id").isin([p.id for p in drawn])).dropDuplicates(["id"]).select("id", "v").collect()
    centres = _matrix([p.v for p in pivots], width or 0)
    placed = stored(_cells(usable, centres), "cells")

    queries = placed.where("is_query").dropDuplicates(["id"])
    groups = _groups(centres, {r.cell: r["count"] for r in queries.groupBy("cell").count().collect()}) or [0]  # a row per pivot at most
    queries = queries.withColumn("from_group", F.get(F.array(*map(F.lit, groups)), F.col("cell"))).drop("cell")
    needs = _needs(queries, np.array([p.id for p in pivots]), centres, k)
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    crowds = queries.groupBy("from_group").agg(F.ceil(F.count("*") / _QUERIES).cast("int").alias("crowds"))
    routes = stored(needs.join(sizes, "cell").join(crowds, "from_group"), "routes")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def dealt(n: str) -> Column:
        return F.pmod(F.xxhash64("id"), n).cast("int")

    keys = ["from_group", "crowd", "cell", "block"]
    data = placed.join(F.broadcast(routes), "cell").where("apart >= beyond").withColumn("block", dealt("blocks")).select("*", every("crowds").alias("crowd"))
    asked = queries.join(F.broadcast(routes), "from_group").withColumn("crowd", dealt("crowds")).select("*", every("blocks").alias("block"))

    def solve(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        right = right.sort_values("id", kind="stable")
        ids, out = right["id"].to_numpy(), []
        if len(left) and len(right):
            scores = _scores(_matrix(left["v"], width), _matrix(right["v"], width))
            for query, row in zip(left["id"].to_numpy(), scores, strict=True):
                other = np.flatnonzero(ids != query)
                if len(other) > k:
                    other = other[row[other] >= np.partition(row[other], -k)[-k]]
                best = other[np.argsort(-row[other], kind="stable")][:k]
                out.append(pd.DataFrame({"query_id": query, "id": ids[best], "score": row[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    sides = [side.select(*keys, "id", "v").toDF(*keys, "id", "v").groupBy(keys) for side in (asked, data)]
    local = sides[0].cogroup(sides[1]).applyInPandas(solve, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best matches of each hundredth embedding among all others: query_id, rank, vec_id, score."""
    found = top_k_inner_product(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
