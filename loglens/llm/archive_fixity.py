"""Fixity audit of web-archive replicas with Merkle trees.

Each record of an archive is hashed, records are gathered by ranges of offsets,
and ranges of ranges up to one root per archive. Two replicas are compared from
the roots down: only branches whose hashes differ are followed, so an audit of
sound archives reads one hash per archive and damage is located without
comparing the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import stored

#: Bytes of an archive under one lowest node, and nodes under one node of the next level.
RANGE_BYTES = 1 << 20
FANOUT = 16


def record_hashes(records: DataFrame) -> DataFrame:
    """Hash every record of ``records`` (archive, offset, content).

    Returns archive, offset and hash. A null content counts as empty; rows
    without an archive or offset belong to no place and are left out; rows that
    repeat an offset are all kept, and hashed in the order of their hashes.
    """
    content = F.coalesce(F.col("content").cast("binary"), F.lit("").cast("binary"))
    placed = records.where("archive is not null and offset is not null")
    return placed.select("archive", F.col("offset").cast("long").alias("offset"), F.sha2(content, 256).alias("hash"))


def merkle_levels(hashes: DataFrame) -> list[DataFrame]:
    """Nodes (archive, node, hash) of each level, lowest first; the last level has one node per archive."""

    def parents(children: DataFrame, node: str, place: str) -> DataFrame:
        ordered = F.sort_array(F.collect_list(F.struct(place, "hash")))
        joined = F.array_join(F.transform(ordered, lambda c: F.concat_ws(":", c[place], c["hash"])), ",")
        return children.groupBy("archive", F.expr(node).alias("parent")).agg(F.sha2(joined, 256).alias("hash")).withColumnRenamed("parent", "node")

    levels = [stored(parents(hashes, f"offset div {RANGE_BYTES}", "offset"), "merkle")]
    while (levels[-1].agg(F.max("node")).first()[0] or 0) > 0:
        levels.append(stored(parents(levels[-1], f"node div {FANOUT}", "node"), "merkle"))
    return levels


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Where ``replica`` differs from ``original`` (both archive, offset, content).

    Returns archive, offset and ``damage``: "changed", "missing" (from the
    replica) or "extra". Equal replicas give no rows.
    """
    sides = [stored(record_hashes(side), "record-hashes") for side in (original, replica)]
    trees = [merkle_levels(side) for side in sides]
    for tree in trees:  # a replica cut short has a lower tree: its root stands at node 0 of each level above
        while len(tree) < max(map(len, trees)):
            tree.append(tree[-1].select("archive", "node", F.sha2(F.concat(F.lit("0:"), "hash"), 256).alias("hash")))

    suspect = None
    for ours, theirs in zip(*(reversed(tree) for tree in trees), strict=True):
        if suspect is not None:
            above = suspect.withColumnRenamed("node", "above")
            ours, theirs = (side.withColumn("above", F.expr(f"node div {FANOUT}")).join(above, ["archive", "above"], "left_semi").drop("above") for side in (ours, theirs))
        both = ours.join(theirs.withColumnRenamed("hash", "other"), ["archive", "node"], "full")
        suspect = stored(both.where("not (hash <=> other)").select("archive", "node"), "suspect")

    ours, theirs = (
        side.withColumn("node", F.expr(f"offset div {RANGE_BYTES}")).join(suspect, ["archive", "node"], "left_semi").groupBy("archive", "offset").agg(F.sort_array(F.collect_list("hash")).alias("hashes"))
        for side in sides
    )
    both = ours.join(theirs.withColumnRenamed("hashes", "others"), ["archive", "offset"], "full").where("not (hashes <=> others)")
    damage = F.when(F.col("others").isNull(), "missing").when(F.col("hashes").isNull(), "extra").otherwise("changed")
    return both.select("archive", "offset", damage.alias("damage"))
