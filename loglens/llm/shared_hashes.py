"""Which 64-bit hashes do several rows hold? Found exactly, at a cost that grows with the number of hashes.

Every task packs its hashes by ranges of their values, and one task at a time then
sorts a range. A hash that many rows of a task hold is settled there for all but one
or two of them, so frequent hashes don't pile up in one range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Hashes that a task packs at a time, and those expected in one range.
_FLUSH, _RANGE = 1_000_000, 2_000_000
_MOST_RANGES = 1 << 15


def _pack(ids: np.ndarray) -> bytes:
    """Steps between neighbouring ids as eight byte planes, of which most are zeros."""
    return np.diff(ids, prepend=np.int64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: pa.Buffer) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel())


def _in_order(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the distinct (hash, id) in that order, and how many smaller ids hold the same hash."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    equal = ordered[1:] == ordered[:-1]
    several = np.flatnonzero(np.append(equal, False) | np.insert(equal, 0, False))
    order[several] = order[several][np.lexsort((ids[order[several]], ordered[several]))]
    fresh = np.ones(len(order), bool)
    fresh[1:] = ~equal | (np.diff(ids[order]) != 0)
    order = order[fresh]
    at = np.arange(len(order))
    starts = np.ones(len(order), bool)
    starts[1:] = np.diff(hashes[order]) != 0
    return order, at - np.maximum.accumulate(np.where(starts, at, 0))


def shared_hashes(rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]], expected: int, later: bool = False) -> DataFrame:
    """(id, hash) of every hash that rows of at least two ids hold.

    ``hashes`` draws arrays of ids and hashes from each batch of ``rows``; about
    ``expected`` hashes come in all. With ``later`` the smallest id of each hash is left
    out. A pair may come twice if several rows have its id.
    """
    ranges = min(_MOST_RANGES, max(1, -(-expected // _RANGE)))
    sent = 1 if later else 2

    def packed(ids: np.ndarray, own: np.ndarray) -> Iterator[tuple[int, bool, bytes, bytes]]:
        order, before = _in_order(ids, own)
        settled = np.sort(order[before >= sent])
        if len(settled):
            yield int(own[settled[0]] % np.uint64(ranges)), True, own[settled].tobytes(), _pack(ids[settled])
        left = np.sort(order[before < sent])
        part = (((own[left] >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.uint16)
        by_part = np.argsort(part, kind="stable")
        left, part = left[by_part], part[by_part]
        cuts = [*np.flatnonzero(np.diff(part.astype(np.int32), prepend=-1)), len(part)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield int(part[a]), False, own[left[a:b]].tobytes(), _pack(ids[left[a:b]])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            columns = zip(*packed(*(np.concatenate(c) for c in zip(*held, strict=True))), strict=True)
            types = (pa.int32(), pa.bool_(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["part", "settled", "hashes", "ids"])

        held, n = [], 0
        for batch in batches:
            for ids, own in hashes(batch):
                held.append((ids, own))
                n += len(own)
                if n >= _FLUSH:
                    yield flush()
                    held, n = [], 0
        if n:
            yield flush()

    def found(ids: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(own.view(np.int64))], ["id", "hash"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by range, so the hashes of one range are held at a time."""
        packs = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for _, same in groupby(packs, lambda row: row[0].as_py()):
            held = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
            for _, settled, own, ids in same:
                pair = _unpack(ids.as_buffer()), np.frombuffer(own.as_buffer(), np.uint64)
                if settled.as_py():
                    yield found(*pair)
                else:
                    held.append(pair)
            ids, own = (np.concatenate(c) for c in zip(*held, strict=True))
            order, before = _in_order(ids, own)
            shared = before > 0
            if not later:
                shared[:-1] |= shared[1:] & (before[1:] == 1)
            yield found(ids[order[shared]], own[order[shared]])

    packs = rows.mapInArrow(build, "part int, settled boolean, hashes binary, ids binary")
    return packs.repartition(ranges, "part").sortWithinPartitions("part").mapInArrow(merge, "id long, hash long")
