"""Repair of conversations so that roles alternate, by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user's
and an assistant's turn. Each turn can be kept, given another role or deleted, and empty
turns can be inserted. The states "so many turns read, this role last" and the edits
between them form a lattice; Dijkstra's search runs over it from both ends until no
cheaper and no equally cheap path can cross. Of these the audit that comes first in ASCII
order is taken: D deletes, I inserts, K keeps, R changes the role.

Long conversations are searched in segments, from every state to every state, and only
the best way into each state is carried on. Rows are read as a sorted stream, so memory
doesn't grow with a conversation, apart from its audit.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

BLANKS = " \t\n\x0b\f\r"
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
SEGMENT = 1000
#: States by the last role: nothing yet, system, user, assistant. What may follow each, and where it leads.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_EXPECTED = {_START: ("u", _USER), _SYSTEM: ("u", _USER), _USER: ("a", _ASSISTANT), _ASSISTANT: ("u", _USER)}
_ROLES = {"u": "user", "a": "assistant"}
_FINAL = (_START, _ASSISTANT)
Node = tuple[int, int]


def _edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn in a state: initial, cost, next state. A turn is its role's initial, in upper
    case if its text is truncated, or ``-`` if it must go."""
    yield "D", DELETE, state
    if turn != "-":
        more = TRUNCATED if turn.isupper() else 0
        role, after = _EXPECTED[state]
        yield "R", REROLE + more, after
        if turn.lower() == role:
            yield "K", more, after
        elif turn.lower() == "s" and state == _START:
            yield "K", more, _SYSTEM


def _neighbours(turns: str) -> tuple[dict[Node, list], dict[Node, list]]:
    """Edges of the lattice from each node, and to each node: (initial, cost, other node)."""
    ahead: dict[Node, list] = {(i, s): [] for i in range(len(turns) + 1) for s in range(4)}
    back: dict[Node, list] = {node: [] for node in ahead}
    for i, state in ahead:
        edges = [("I", INSERT, (i, _EXPECTED[state][1]))]
        if i < len(turns):
            edges += [(edit, cost, (i + 1, after)) for edit, cost, after in _edits(turns[i], state)]
        ahead[i, state] = edges
        for edit, cost, node in edges:
            back[node].append((edit, cost, (i, state)))
    return ahead, back


@lru_cache(maxsize=20_000)
def cheapest_edits(turns: str, entry: int, exit: int) -> tuple[int, str] | None:
    """Least cost and, of all audits at that cost, the first in ASCII order, between two states.

    Free edits always read a turn, so nodes of equal cost are settled in the order of
    their turns and every label is final when its node is settled.
    """
    edges = _neighbours(turns)
    ends = ((0, entry), (len(turns), exit))
    labels = ({ends[0]: (0, "")}, {ends[1]: (0, "")})
    heaps = ([(0, 0, ends[0])], [(0, 0, ends[1])])
    settled: tuple[set, set] = (set(), set())
    best = 0 if ends[0] == ends[1] else None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        side = 0 if heaps[0][0] <= heaps[1][0] else 1
        cost, _, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side].add(node)
        audit = labels[side][node][1]
        for edit, more, other in edges[side][node]:
            label = (cost + more, audit + edit if side == 0 else edit + audit)
            if other not in settled[side] and (other not in labels[side] or label < labels[side][other]):
                labels[side][other] = label
                heapq.heappush(heaps[side], (label[0], other[0] if side == 0 else len(turns) - other[0], other))
            if other in labels[1 - side]:
                total = label[0] + labels[1 - side][other][0]
                best = total if best is None else min(best, total)
    if best is None:
        return None
    final = settled[1] | {ends[1]}
    crossings = []
    for node in settled[0]:
        cost, audit = labels[0][node]
        for edit, more, other in [("", 0, node), *edges[0][node]]:
            if other in final and cost + more + labels[1][other][0] == best:
                crossings.append(audit + edit + labels[1][other][1])
    return best, min(crossings)


def _extended(ways: dict[int, tuple[int, str]], turns: str) -> dict[int, tuple[int, str]]:
    """Best way into each state after more turns, from the best ways so far."""
    found: dict[int, tuple[int, str]] = {}
    for entry, (cost, audit) in ways.items():
        for exit in range(4):
            if (more := cheapest_edits(turns, entry, exit)) and (exit not in found or cost + more[0] <= found[exit][0]):
                way = (cost + more[0], audit + more[1])
                found[exit] = min(found.get(exit, way), way)
    return found


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """Sorted rows as one lazy group per conversation."""
    return groupby((row for batch in batches for part in _pieces(batch) for row in part.to_pylist()), lambda row: row["conv_id"])


def _pieces(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def _written(rows: Iterator[dict], schema: pa.Schema, most: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _arrow(schema: T.StructType) -> pa.Schema:
    types = {"long": pa.int64(), "bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.schema([(f.name, types[f.dataType.simpleString()]) for f in schema])


def _ordered(turns: DataFrame) -> DataFrame:
    """The columns used, with nulls of role and text as empty texts, and a hash that orders turns of one number."""
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))).withColumn("text_hash", F.md5("text"))


def repair_plan(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Returns conv_id (bigint, int or string), gaps (turn numbers missing between the
    first and the last), blank, duplicate and truncated (turns by their first fault),
    illegal (neighbouring roles that may not follow each other), cost and audit. Turns
    go by number, nulls first; turns with one number by role and a hash of their text.
    A null role or text counts as empty. Other columns play no part. No turns: no row.
    """
    marks = _ordered(turns).withColumn("last", F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))).drop("text").repartition("conv_id")
    marked = marks.withColumn("seen", F.row_number().over(Window.partitionBy("conv_id", "role", "text_hash").orderBy("turn")) > 1)
    fault = F.when(F.col("last") == "", "blank").when(F.col("seen"), "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    marked = marked.withColumns({"initial": F.left("role", F.lit(1)), "fault": fault})
    stream = marked.sortWithinPartitions("conv_id", "turn", "role", "text_hash", "seen").select("conv_id", "turn", "initial", "fault")
    schema = T.StructType([stream.schema["conv_id"], *(T.StructField(n, T.LongType()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), T.StructField("audit", T.StringType())])
    arrow = _arrow(schema)

    def plan(key: object, rows: Iterator[dict]) -> dict:
        counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        first = last = previous = None
        distinct, segment, ways = 0, [], {_START: (0, "")}
        for row in rows:
            turn, initial, fault = row["turn"], row["initial"], row["fault"]
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            if previous is not None and previous + initial not in ("su", "ua", "au"):
                counts["illegal"] += 1
            previous = initial
            if fault:
                counts[fault] += 1
            known = initial if initial in ("s", "u", "a") else "o"
            segment.append("-" if fault in ("blank", "duplicate") else known.upper() if fault else known)
            if len(segment) == SEGMENT:
                ways, segment = _extended(ways, "".join(segment)), []
        ways = _extended(ways, "".join(segment))
        cost, audit = min(ways[s] for s in _FINAL if s in ways)
        return {"conv_id": key, "gaps": last - first + 1 - distinct if distinct else 0, **counts, "cost": cost, "audit": audit}

    return stream.mapInArrow(lambda batches: _written((plan(*group) for group in _by_conversation(batches)), arrow), schema)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that the audits of ``plans`` leave or insert: conv_id, position (from 0), role, text.

    Conversations stay together and in order within a partition.
    """
    rows = _ordered(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text_hash", "text")
    audits = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text_hash"), F.col("audit").alias("text"))
    stream = rows.union(audits).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "text_hash").select("conv_id", "role", "text")
    schema = T.StructType([stream.schema["conv_id"], T.StructField("position", T.LongType()), T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    arrow = _arrow(schema)

    def repaired(key: object, rows: Iterator[dict]) -> Iterator[dict]:
        state, position = _START, 0
        for edit in next(rows)["text"]:
            turn = {"role": None, "text": ""} if edit == "I" else next(rows)
            if edit == "D":
                continue
            expected, after = _EXPECTED[state]
            role = turn["role"] if edit == "K" else _ROLES[expected]
            state = _SYSTEM if edit == "K" and role.startswith("s") else after
            yield {"conv_id": key, "position": position, "role": role, "text": turn["text"]}
            position += 1

    return stream.mapInArrow(lambda batches: _written((row for group in _by_conversation(batches) for row in repaired(*group)), arrow), schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256 of ``role:text`` lines; reads the result of :func:`repaired_turns` as it comes."""
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])
    arrow = _arrow(schema)

    def digest(key: object, rows: Iterator[dict]) -> dict:
        sha = hashlib.sha256()
        for row in rows:
            sha.update(f"{chr(10) if row['position'] else ''}{row['role']}:{row['text']}".encode())
        return {"conv_id": key, "repaired_sha256": sha.hexdigest()}

    return repaired.mapInArrow(lambda batches: _written((digest(*group) for group in _by_conversation(batches)), arrow), schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair plan and checksum of every conversation in ``conversations`` (conv_id, one row each).

    Conversations without turns have zeros, an empty audit and the checksum of an empty text.
    """
    plans = repair_plan(turns)
    found = plans.join(conversation_digests(repaired_turns(turns, plans)), "conv_id", "left")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    texts = [F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")]
    return conversations.select("conv_id").join(found, "conv_id", "left").select("conv_id", *numbers, *texts)
