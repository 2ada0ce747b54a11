"""Near-duplicate documents: exact Jaccard join over word shingles by partition signatures.

Two documents are linked when their sets of distinct word shingles overlap by
80% or more of their union. Sets that may be linked differ in a bounded number
of shingles, k. The hash domain of the shingles is cut into more than k parts,
so linked sets agree on the whole content of some part: equal contents are the
signatures that bring candidates together. Sizes are banded so that k, and with
it the number of parts, follows the size; a set signs for its own band and the
one below. Small sets cut the domain at their own elements instead and sign
runs of neighbouring elements, of which k differences must leave one intact.

Only sets whose shingles occur in other sets often enough sign at all. In a large
corpus these can be nearly all sets, so shingles are looked up and signatures are
compared in two turns, each of which moves half of them.
Candidates of a signature are first compared with one leader; only those that
this leaves in different groups are compared with each other, behind a bound from
512-bit parity maps. Every comparison that decides a link uses the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.components import connected_components, discard, keeps_only_result, split_by_keys, stored
from loglens.llm.count_sketch import maybe_repeated, repeated_hashes
from loglens.llm.hashing import mix, multipliers, sequence_hashes, text_slices, word_hashes
from loglens.llm.shared_hashes import shared_hashes
from loglens.sources.tables import read_table

_SET_SCHEMA = "id long, n long, key long, parity binary, shingles binary"
#: Shingles that are looked up in other sets first, as a multiple of those that a link may leave unmatched.
_LOOKED_UP = 1.5
#: Turns in which hashes are moved. Signatures go by their band, of which a set signs for an even and an odd one.
_TURNS = 2
#: Bands whose sizes stay below this sign runs of elements.
_SMALL = 64
#: Members of one signature that a task compares with each other at a time.
_BLOCK = 2048
#: Pairs of one leader beyond which they are shared out, and the number of shares.
_BUSY, _SHARES = 500, 64


def _pack(values: np.ndarray) -> bytes:
    """Sorted 48-bit values as six byte planes, which compress better than whole numbers."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(6, -1)
    whole = np.zeros((planes.shape[1], 8), np.uint8)
    whole[:, 2:] = planes.T
    return whole.view(">u8").ravel().astype(np.uint64)


def _parity(values: np.ndarray) -> bytes:
    """Bit i tells whether an odd number of elements falls on i; unequal bits bound the difference from below."""
    return np.packbits(np.bincount((values & np.uint64(511)).astype(np.int64), minlength=512) & 1).tobytes()


def shingle_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5) -> DataFrame:
    """One row per document: id, number of distinct shingles, set key and packed shingle hashes.

    A-Z are lower-cased. A text of fewer than ``words`` words has one shingle,
    the whole of it; one without words, or null, has none. Equal sets have equal
    keys.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                hashes, offsets = word_hashes(part.column("text"), lower=True)
                runs, at = sequence_hashes(hashes, offsets, words)
                cuts = np.searchsorted(at, offsets)
                out: dict[str, list] = {"n": [], "key": [], "parity": [], "shingles": []}
                for i in range(part.num_rows):
                    found = runs[cuts[i] : cuts[i + 1]]
                    if not len(found) and (n := int(offsets[i + 1] - offsets[i])):
                        found, _ = sequence_hashes(hashes[offsets[i] : offsets[i + 1]], np.array([0, n]), n, seed=n)
                    found = np.unique(found)
                    short = found >> np.uint64(16)
                    out["n"].append(len(found))
                    out["key"].append(int(mix(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True))[0].astype(np.int64)) if len(found) else None)
                    out["parity"].append(_parity(short))
                    out["shingles"].append(_pack(short))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(out["n"], pa.int64()), pa.array(out["key"], pa.int64()), pa.array(out["parity"], pa.binary()), pa.array(out["shingles"], pa.binary())],
                    ["id", "n", "key", "parity", "shingles"],
                )

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(build, _SET_SCHEMA)


class Signatures:
    """Signatures that two sets share whenever their Jaccard similarity is at least ``percent``."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        low = [1]
        while low[-1] < 1 << 40:
            low.append(low[-1] * 100 // percent + 1)
        self.low = np.array(low)

    def of(self, values: np.ndarray, turn: int | None = None) -> np.ndarray:
        """Signatures of one set, given as sorted 48-bit values: all, or those of one turn."""
        return self.with_spare(values, turn)[0]

    def with_spare(self, values: np.ndarray, turn: int | None = None) -> tuple[np.ndarray, int]:
        """Signatures of one set, and how many of them every similar set shares beyond the one that is needed."""
        n, out, spare = len(values), [np.zeros(0, np.uint64)], []
        if not n or self.percent >= 100:
            return np.zeros(0, np.uint64), 0
        band = int(np.searchsorted(self.low, n, side="right")) - 1
        spread = mix(values)
        for joint in {max(band - 1, 0), band}:
            largest = int(self.low[joint + 1]) - 1  # of the smaller set of a pair
            if largest >= _SMALL and turn in (None, joint % _TURNS):
                own, more = self._parts(values, spread, joint, (100 - self.percent) * largest // self.percent)
                out.append(own)
                spare.append(more)
        if self.low[max(band - 1, 0) + 1] - 1 < _SMALL:
            runs = self._runs(spread)
            out.append(runs if turn is None else runs[runs % np.uint64(_TURNS) == turn])
            spare.append(0)
        return np.concatenate(out), min(spare, default=0)

    def _parts(self, values: np.ndarray, spread: np.ndarray, band: int, k: int) -> tuple[np.ndarray, int]:
        """Contents of each part. With over k + 1 parts more than one is untouched by k differences; a set
        with so many empty parts that these could all be empty signs its empty parts too."""
        parts = k + 1 + 4 + (3 * k) // 20
        edges = np.searchsorted(((values >> np.uint64(16)) * np.uint64(parts)) >> np.uint64(32), np.arange(parts + 1))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread, dtype=np.uint64)])
        content = sums[edges[1:]] - sums[edges[:-1]]
        full = edges[1:] > edges[:-1]
        signed = np.arange(parts) if np.count_nonzero(~full) >= parts - k else np.flatnonzero(full)
        sigs = mix(content[signed] + (signed.astype(np.uint64) + np.uint64(1)) * multipliers(1, 1000 + band))
        return sigs, max(0, parts - k - 1 - int(np.count_nonzero(~full)))

    def _runs(self, spread: np.ndarray) -> np.ndarray:
        length = -(-self.percent // (100 - self.percent))
        if len(spread) < length:
            return np.zeros(0, np.uint64)
        around = np.concatenate([spread, spread[: length - 1]])
        return np.unique(mix(sum(around[i : i + len(spread)] for i in range(length)) + np.uint64(length)))


def _linkable(sets: DataFrame, percent: int) -> DataFrame:
    """One row of each distinct set that may be linked with a different one; a few others may come too.

    Linked sets share at least ``percent`` of their own shingles. So a set drops out once
    more than the rest of them occur in no other set; a fixed part of all shingles is looked up.
    """
    part = int(min(1.0, _LOOKED_UP * (100 - percent) / 100) * (1 << 16))
    cuts = [part * turn // _TURNS for turn in range(_TURNS + 1)]
    lowest = F.coalesce("id", F.lit(0))
    first = stored(sets.groupBy("key").agg(F.min(lowest).alias("id"), F.first("n").alias("n")).select(F.xxhash64("key", "id").alias("key"), "n"), "first-of-set")
    count, total = first.agg(F.count("*"), F.sum("n")).first()
    chosen = _filter_of(first.select("key"), count)
    rows = sets.withColumn("row", F.xxhash64("key", lowest))

    def looked_up(data: pa.Scalar, least: int, end: int) -> np.ndarray:
        spread = mix(_unpack(data.as_py()))
        place = spread & np.uint64(0xFFFF)
        return spread[(place >= least) & (place < end)]

    def matched_between(least: int, end: int) -> DataFrame:
        def some_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            batch = batch.filter(pa.array(chosen(batch.column("row"))))
            for key, data in zip(batch.column("key"), batch.column("shingles"), strict=True):
                own = looked_up(data, least, end)
                yield np.full(len(own), key.as_py(), np.int64), own

        found = shared_hashes(rows.select("key", "row", "shingles"), some_of, int(total or 0) * (end - least) >> 16)
        return stored(found.groupBy("id").agg(F.count("*").alias("matched")), "matched-shingles")

    matched = reduce(DataFrame.union, map(matched_between, cuts, cuts[1:])).groupBy("id").agg(F.sum("matched").alias("matched"))

    def unmatched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(chosen(batch.column("row"))))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("n"), pa.array([len(looked_up(data, 0, part)) for data in batch.column("shingles")], pa.int64())], ["key", "n", "asked"])

    asked = rows.select("key", "row", "n", "shingles").mapInArrow(unmatched, "key long, n long, asked long")
    alone = F.col("asked") - F.coalesce("matched", F.lit(0))
    linkable = stored(asked.join(matched.withColumnRenamed("id", "key"), "key", "left").where(alone * 100 <= F.col("n") * (100 - percent)).select("key"), "linkable-keys")
    wanted = _filter_of(linkable, linkable.count())

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(chosen(batch.column("row")) & wanted(batch.column("key")))).select(["id", "n", "key", "parity", "shingles"])

    return rows.mapInArrow(kept, _SET_SCHEMA)


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """(sig, key, common) of signatures that at least two sets share; ``common`` counts a set's such signatures.

    Similar sets share more signatures than the one that brings them together, so each set
    leaves out as many as it can spare, the most frequent first. The rarest one that two
    similar sets share always stays, and common passages don't bring all their texts together.
    """
    signatures = Signatures(percent)
    signed = F.when(F.col("n") < 2 * _SMALL, F.col("n")).otherwise(F.col("n") * 0.7 + 10)

    def shared_in(turn: int) -> DataFrame:
        def signing(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for key, data in zip(batch.column("key"), batch.column("shingles"), strict=True):
                own = signatures.of(_unpack(data.as_py()), turn)
                yield np.full(len(own), key.as_py(), np.int64), own

        found = shared_hashes(sets, signing, expected // _TURNS)
        return stored(found.select(F.col("hash").alias("sig"), F.col("id").alias("key")).distinct(), "shared-by-sets")

    def sparing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(sharing(batch.column("key"))))
            spare = [signatures.with_spare(_unpack(data.as_py()))[1] for data in batch.column("shingles")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(spare, pa.int32())], ["key", "spare"])

    sets = sets.select("key", "n", "shingles")
    expected = int(sets.agg(F.sum(signed)).first()[0] or 0)
    shared = reduce(DataFrame.union, map(shared_in, range(_TURNS)))
    keys = stored(shared.select("key").distinct(), "sharing-sets")
    sharing = _filter_of(keys, keys.count())
    spare = sets.select("key", "shingles").mapInArrow(sparing, "key long, spare int").groupBy("key").agg(F.first("spare").alias("spare"))
    counted = shared.join(shared.groupBy("sig").agg(F.count("*").alias("sets")), "sig").join(spare, "key")
    own = Window.partitionBy("key")
    ranked = counted.select("sig", "key", "spare", F.count("*").over(own).cast("int").alias("common"), F.row_number().over(own.orderBy(F.desc("sets"), "sig")).alias("rank"))
    return ranked.where("rank > spare").select("sig", "key", "common")


def _may_overlap(left: pa.RecordBatch, percent: int) -> np.ndarray:
    """Whether the parity maps and sizes of each row's two sets allow a similarity of ``percent``."""
    maps = [np.frombuffer(b"".join(left.column(c).to_pylist()), np.uint64).reshape(-1, 8) for c in ("pa", "pb")]
    sizes = left.column("na").to_numpy() + left.column("nb").to_numpy()
    return np.bitwise_count(maps[0] ^ maps[1]).sum(axis=1, dtype=np.int64) * (100 + percent) <= sizes * (100 - percent)


def _filter_of(keys: DataFrame, expected: int) -> Callable[[pa.Array], np.ndarray]:
    """A test for tasks: which keys are among the column ``key`` of ``keys``, with few false alarms."""

    def all_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield mix(batch.column("key").to_numpy().view(np.uint64))

    table, bits = repeated_hashes(keys, all_of, expected, least=1)
    return lambda column: maybe_repeated(mix(column.to_numpy().view(np.uint64)), table.value, bits)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys whose sets are similar enough.

    Sizes and parity maps rule out most pairs; only sets of the others travel whole.
    """

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["a", "b"]).filter(pa.array(_may_overlap(batch, percent)))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("left"), batch.column("right"), strict=True):
                both = np.sort(np.concatenate([_unpack(x.as_py()), _unpack(y.as_py())]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    marks = _marks(sets)
    sized = pairs.join(marks.toDF("b", "nb", "pb"), "b").join(marks.toDF("a", "na", "pa"), "a")
    fits = F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent
    pairs = stored(sized.where(fits).mapInArrow(bound, "a long, b long"), "likely-pairs")
    wanted = _filter_of(pairs.select(F.explode(F.array("a", "b")).alias("key")), 2 * pairs.count())
    busy = stored(pairs.groupBy("a").agg(F.count("*").alias("n")).where(F.col("n") > _BUSY).select(F.col("a").alias("key")), "busy-leaders")
    crowded = _filter_of(busy, busy.count())

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A leader of many pairs is spread over several shares of them."""
        for batch in batches:
            shares = batch.column("b").to_numpy() % _SHARES * crowded(batch.column("a"))
            yield batch.append_column("share", pa.array(shares, pa.int64()))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted(batch.column("key"))))
            yield batch.append_column("shares", pa.array(np.where(crowded(batch.column("key")), _SHARES, 1), pa.int64()))

    whole = sets.select("key", "shingles").mapInArrow(chosen, "key long, shingles binary, shares long").groupBy("key").agg(F.first("shingles").alias("shingles"), F.first("shares").alias("shares"))
    left = whole.select(F.col("key").alias("a"), F.col("shingles").alias("left"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"))
    right = whole.select(F.col("key").alias("b"), F.col("shingles").alias("right"))
    return pairs.mapInArrow(dealt, "a long, b long, share long").join(right, "b").join(left, ["a", "share"]).mapInArrow(test, "a long, b long")


def _marks(sets: DataFrame) -> DataFrame:
    """Size and parity map of every distinct set."""
    return sets.groupBy("key").agg(F.first("n").alias("n"), F.first("parity").alias("parity"))


def _across(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a signature, lie in different groups and pass the parity bound.

    A signature's members are dealt into blocks, and blocks are compared two at a
    time, so no task holds many members together however many there are.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["sig", "low", "high"], kind="stable")
        key, group, n, own, low, high = (rows[c].to_numpy() for c in ("key", "component", "n", "own", "low", "high"))
        maps = np.frombuffer(b"".join(rows.parity), np.uint64).reshape(-1, 8)
        new = np.flatnonzero(np.any(np.diff(rows[["sig", "low", "high"]].to_numpy(), axis=0), axis=1)) + 1
        found = [np.zeros((0, 2), np.int64)]
        for start, end in zip([0, *new], [*new, len(rows)], strict=True):
            second = start + np.flatnonzero(own[start:end] == high[start:end])
            for i in start + np.flatnonzero(own[start:end] == low[start:end]):
                other = second[group[second] != group[i]]
                apart = np.bitwise_count(maps[other] ^ maps[i]).sum(axis=1, dtype=np.int64)
                near = key[other[apart * (100 + percent) <= (n[other] + n[i]) * (100 - percent)]]
                found.append(np.column_stack([np.minimum(near, key[i]), np.maximum(near, key[i])]))
        return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])

    members = stored(members, "members")
    tasks = max(1, members.count() // 20_000)
    blocks = members.groupBy("sig").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    dealt = members.join(blocks, "sig").withColumn("own", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = dealt.select("*", other).withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other", "blocks")
    return paired.groupBy(F.pmod(F.xxhash64("sig", "low", "high"), F.lit(tasks))).applyInPandas(compare, "a long, b long").distinct()


@keeps_only_result
def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Returns one row per row of ``docs``: ``id``, ``n_shingles`` and
    ``component``, the smallest id of the group. Documents without words are
    linked with nothing and form groups of their own. Rows that repeat a text
    belong to one group, whatever their ids; other columns of ``docs`` play no
    part. Set keys have 64 bits, shingles are compared by 48 bits.
    """
    whole = stored(shingle_sets(docs, id_col, text_col, words), "shingle-sets")
    sets = stored(whole.select("id", "n", "key"), "set-keys")
    linkable = stored(_linkable(whole.where("n > 0"), percent), "linkable-sets")
    discard(whole)
    candidates = stored(_candidates(linkable, percent), "signatures")
    # The set with most signatures in common leads: a text leads its copies, which differ more from each other than from it.
    leader = F.max(F.struct("common", "key")).getField("key").alias("a")
    leaders = candidates.groupBy("sig").agg(leader, F.min("key").alias("first"), F.max("key").alias("last")).where("first != last").select("sig", "a")
    shared = stored(candidates.join(leaders, "sig").where("key != a").select("sig", "key", "a").distinct(), "shared-signatures")
    links = stored(_verified(shared.select("a", F.col("key").alias("b")).distinct(), linkable, percent), "links")

    groups = connected_components(links)
    grouped = shared.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    split = grouped.groupBy("sig").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("sig")
    members = grouped.join(split, "sig", "left_semi").drop("a").join(_marks(linkable), "key")
    more = _verified(_across(members, percent), linkable, percent)
    groups = connected_components(groups.select(F.col("component").alias("a"), F.col("node").alias("b")).union(more))

    ids = sets.where("n > 0").groupBy("key").agg(F.min("id").alias("first")).join(groups.withColumnRenamed("node", "key"), "key", "left")
    linked = ids.where("component is not null").groupBy("component").agg(F.min("first").alias("lowest"))
    named = ids.join(linked, "component", "left").select("key", F.coalesce("lowest", "first").alias("lowest"))
    return sets.join(named, "key", "left").select("id", F.col("n").alias("n_shingles"), F.coalesce("lowest", "id").alias("component"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is the smallest of their near-duplicate group.

    Rows without an id are kept; rows that share an id stay or go together.
    """
    others = stored(near_duplicate_groups(docs).where("id != component").select(F.col("id").alias("doc_id")).distinct(), "repeated-documents")
    touched, rest = split_by_keys(docs, F.col("doc_id"), others)
    return rest.union(touched.join(others, "doc_id", "left_anti").select(docs.columns))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, n_shingles, component_id."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
