"""Count-min sketch of 64-bit hashes, reduced to one question: was a hash seen twice?

Every task counts its hashes in two rows of counters (0, 1, "2 or more"), and
the partition sketches are merged counter by counter. Counters only
overestimate, so each hash that occurs twice passes the filter; a hash that
occurs once passes only if it shares a counter with others in both rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from loglens.llm.components import shuffles_removed
from loglens.llm.hashing import mix

ROWS = 2
#: A row has at most 2**28 counters, so the filter that tasks receive stays below 64 MB at any corpus
#: size. Beyond about a billion hashes it passes more of them; none is ever lost.
MAX_BITS = 28
_BLOCK = 1 << 16
_FLUSH = 1_000_000


def row_bits(expected: int) -> int:
    """Counters per row (as a power of two) for an expected number of hashes."""
    return min(MAX_BITS, max(16, int(4 * expected).bit_length()))


def _slots(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    spread = mix(hashes + np.uint64(0x632BE59BD9B4E019)) if row else hashes
    return (spread >> np.uint64(64 - bits)).astype(np.uint32)


def _gaps(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted slots as gaps within their blocks, in bytes: 255 adds to the gap, anything less ends it.

    Returns the bytes and the end of each slot's bytes.
    """
    low = (slots & (_BLOCK - 1)).astype(np.int64)
    gaps = np.diff(low, prepend=0)
    starts = np.diff(slots >> 16, prepend=np.int64(-1)) != 0
    gaps[starts] = low[starts]
    ends = np.cumsum(gaps // 255 + 1)
    coded = np.full(ends[-1] if len(ends) else 0, 255, np.uint8)
    coded[ends - 1] = gaps % 255
    return coded, ends


def _slots_of(coded: pa.Buffer) -> np.ndarray:
    values = np.frombuffer(coded, np.uint8)
    return np.cumsum(values, dtype=np.int64)[values != 255]


def _blocks(parts: list[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """One row per touched block: the counters at 1 and those at 2 or more."""
    hashes = np.concatenate(parts)
    for row in range(ROWS):
        slots = np.sort(_slots(hashes, row, bits))
        first = np.flatnonzero(np.diff(slots, prepend=np.int64(-1)))
        repeated = np.diff(first, append=len(slots)) > 1
        slots = slots[first]
        touched = np.unique(slots >> 16)
        columns = []
        for chosen in (slots[~repeated], slots[repeated]):
            coded, ends = _gaps(chosen)
            data, ends = coded.tobytes(), np.concatenate([[0], ends])
            cuts = ends[np.searchsorted(chosen >> 16, np.append(touched, touched[-1] + 1))]
            columns.append(pa.array([data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()))
        yield pa.RecordBatch.from_arrays([pa.array(touched.astype(np.int64) * ROWS + row), *columns], ["block", "once", "twice"])


def repeated_hashes(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], expected: int, least: int = 2) -> tuple[Broadcast, int]:
    """Sketch the hashes that ``hashes`` draws from each batch of ``df``.

    Returns the broadcast filter and its row size, for :func:`maybe_repeated`.
    With ``least=1`` the filter passes hashes that were seen at all.
    """
    bits = row_bits(expected)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for part in hashes(batch):
                held.append(part)
                n += len(part)
                if n >= _FLUSH:
                    yield from _blocks(held, bits)
                    held, n = [], 0
        if n:
            yield from _blocks(held, bits)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by block, so the counters of one block are held at a time."""
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for block, same in groupby(rows, lambda row: row[0].as_py()):
            counts = np.zeros(_BLOCK, np.uint8)
            for _, once, twice in same:
                at = _slots_of(once.as_buffer())
                counts[at] = np.minimum(counts[at] + 1, 2)
                counts[_slots_of(twice.as_buffer())] = 2
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([np.packbits(counts >= least, bitorder="little").tobytes()], pa.binary())], ["block", "bits"])

    merged = df.mapInArrow(build, "block long, once binary, twice binary").repartition("block").sortWithinPartitions("block").mapInArrow(merge, "block long, bits binary")
    table = np.zeros((ROWS, max(1, (1 << bits) // _BLOCK), _BLOCK // 8), np.uint8)
    with shuffles_removed(df.sparkSession):
        blocks = merged.collect()
    for row in blocks:
        table[row.block % ROWS, row.block // ROWS] = np.frombuffer(row.bits, np.uint8)
    return df.sparkSession.sparkContext.broadcast(table.reshape(ROWS, -1)), bits


def maybe_repeated(hashes: np.ndarray, table: np.ndarray, bits: int) -> np.ndarray:
    """Which hashes were seen at least twice, or share their counters with others."""
    passed = np.ones(len(hashes), bool)
    for row in range(ROWS):
        slots = _slots(hashes, row, bits)
        passed &= (table[row][slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
    return passed
