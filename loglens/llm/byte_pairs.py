"""Byte-level BPE: texts to token ids and back, without regular expressions.

A text is split first: letters, digits and other characters with an optional space
before them, English contractions, and white space that leaves its last character to
what follows. Every code point becomes a symbol, and every symbol a transition function
on the eight states of the splitter. Composing functions is associative, so blocks of a
text are reduced side by side, a scan over their functions gives each block's first state,
and a piece starts wherever a state and a symbol say so. Pieces are merged by the ranks
of a vocabulary file, once each while they stay in a cache.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.hashing import text_slices
from loglens.sources.tables import read_table

#: Vocabulary file of the default tokenizer, in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

_LETTER, _NUMBER, _OTHER, _SPACE, _BLANK, _END = range(6)  # classes of code points; _BLANK is U+0020, _END stands between texts
_WHITE_SPACE = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_TEXT_END = 0x110000
#: Letters and digits new in Unicode 16 (first and last code point of each range), which unicodedata may not know yet.
_NEW_LETTERS = (
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4),
    (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3),
    (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
)
_NEW_DIGITS = ((0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA))

#: More symbols: white space before more of it or before the end, and apostrophes before one or two letters of a contraction.
_MORE, _SHORT, _LONG = range(6, 9)
#: States: nothing open; within letters, digits, others; after a leading space; within white space; one or two contraction letters to come.
_FREE, _LETTERS, _NUMBERS, _OTHERS, _LED, _WHITE, _ONE, _TWO = range(8)
_OPENS = {_LETTER: _LETTERS, _NUMBER: _NUMBERS, _OTHER: _OTHERS, _SPACE: _FREE, _BLANK: _LED, _END: _FREE, _MORE: _WHITE, _SHORT: _ONE, _LONG: _TWO}
_CONTINUES = {
    (_LETTERS, _LETTER): _LETTERS,
    (_NUMBERS, _NUMBER): _NUMBERS,
    **{(state, symbol): _OTHERS for state in (_OTHERS, _LED) for symbol in (_OTHER, _SHORT, _LONG)},
    (_LED, _LETTER): _LETTERS,
    (_LED, _NUMBER): _NUMBERS,
    (_WHITE, _MORE): _WHITE,
    (_ONE, _LETTER): _FREE,
    (_TWO, _LETTER): _ONE,
}
_NEXT = np.array([[_CONTINUES.get((state, symbol), _OPENS[symbol]) for state in range(8)] for symbol in range(9)], np.uint8)
_STARTS = np.array([[symbol != _END and (state, symbol) not in _CONTINUES for state in range(8)] for symbol in range(9)])
_BLOCK = 128


def _closed(functions: np.ndarray) -> np.ndarray:
    """All compositions of the given functions on states, the identity first and the given ones next."""
    known = {f: None for f in (tuple(range(8)), *map(tuple, functions.tolist()))}
    todo = list(known)
    while todo:
        f = todo.pop()
        made = [tuple(int(g[s]) for s in f) for g in functions]
        todo += [h for h in dict.fromkeys(made) if h not in known]
        known.update(dict.fromkeys(made))
    return np.array(list(known), np.uint8)


#: Every function that a stretch of text can have on the states, and the number of f-then-g for each two of them.
_FUNCTIONS = _closed(_NEXT)
_NUMBER_OF = {tuple(f): i for i, f in enumerate(_FUNCTIONS.tolist())}
_THEN = np.array([[_NUMBER_OF[tuple(g[f].tolist())] for g in _FUNCTIONS] for f in _FUNCTIONS])
_OF_SYMBOL = np.array([_NUMBER_OF[tuple(f)] for f in _NEXT.tolist()])
_CACHED_BYTES, _CACHED_PIECES = 64, 200_000
#: Pieces up to this length are merged in a plain list.
_LISTED = 200
#: Bytes of text encoded at a time; working arrays take about 100 times as much.
_SLICE = 1 << 18


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(_TEXT_END)] + [_END], np.uint8)
    for kind, ranges in ((_LETTER, _NEW_LETTERS), (_NUMBER, _NEW_DIGITS)):
        for first, last in ranges:
            table[first : last + 1] = kind
    table[_WHITE_SPACE] = _SPACE
    table[0x20] = _BLANK
    return table


def _symbols(points: np.ndarray) -> np.ndarray:
    """Symbols of code points; the last one must be an end of text."""
    symbols = _classes()[points]
    white = (symbols == _SPACE) | (symbols == _BLANK)
    more = white.copy()
    more[:-1] &= white[1:] | (symbols[1:] == _END)
    at = np.flatnonzero(points == ord("'"))
    ahead = np.append(points, [_TEXT_END, _TEXT_END])
    first, second = ahead[at + 1], ahead[at + 2]
    symbols[at[np.isin(first, [ord(c) for c in "stmd"])]] = _SHORT
    for a, b in ("re", "ve", "ll"):
        symbols[at[(first == ord(a)) & (second == ord(b))]] = _LONG
    symbols[more] = _MORE
    return symbols


def piece_starts(points: np.ndarray) -> np.ndarray:
    """Index of the first code point of every piece; each text ends with the code point 0x110000."""
    if not len(points):
        return np.zeros(0, np.int64)
    symbols = _symbols(points)
    padded = np.full(-(-len(symbols) // _BLOCK) * _BLOCK, _END, np.uint8)
    padded[: len(symbols)] = symbols
    steps = np.ascontiguousarray(padded.reshape(-1, _BLOCK).T)
    function = np.zeros(steps.shape[1], np.int64)
    for step in steps:  # all blocks at once: what a block makes of each state
        function = _THEN[function, _OF_SYMBOL[step]]
    reach = 1
    while reach < len(function):  # compose each block's function with those before it
        function[reach:] = _THEN[function[:-reach], function[reach:]]
        reach *= 2
    state = np.concatenate([[np.uint8(_FREE)], _FUNCTIONS[function[:-1], _FREE]])
    starts = np.empty(steps.shape, bool)
    for i, step in enumerate(steps):
        starts[i] = _STARTS[step, state]
        state = _NEXT[step, state]
    return np.flatnonzero(starts.T.ravel()[: len(points)])


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary of a rank file: a token in base64 and its id on every line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergedPieces(dict):
    """Token ids of pieces, worked out when first asked for; short pieces are kept, up to a fixed number."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> tuple[int, ...]:
        ids = (self.ranks[piece],) if piece in self.ranks else self._merge(piece) if len(piece) <= _LISTED else self._merge_long(piece)
        if len(piece) <= _CACHED_BYTES:
            if len(self) >= _CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def _merge(self, piece: bytes) -> tuple[int, ...]:
        """Join neighbouring parts, lowest rank first and leftmost among equals, until no pair has a rank."""
        rank_of, none = self.ranks.get, len(self.ranks) + 1
        cuts = [*range(len(piece) + 1)]
        pairs = [rank_of(piece[i : i + 2], none) for i in range(len(piece) - 1)]
        while pairs and (least := min(pairs)) < none:
            i = pairs.index(least)
            del pairs[i], cuts[i + 1]
            if i:
                pairs[i - 1] = rank_of(piece[cuts[i - 1] : cuts[i + 1]], none)
            if i < len(pairs):
                pairs[i] = rank_of(piece[cuts[i] : cuts[i + 2]], none)
        return tuple(self.ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:]))

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same with a heap, whose time hardly grows faster than the piece."""
        ranks, size = self.ranks, len(piece)
        after, before = [*range(1, size + 1), -1], [*range(-1, size)]
        pairs = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(size - 1) if piece[i : i + 2] in ranks]
        heapq.heapify(pairs)
        while pairs:
            _, start, end = heapq.heappop(pairs)
            middle = after[start]
            if middle < 0 or middle >= size or after[middle] != end:
                continue  # a part of this pair was merged since
            after[start], after[middle], before[end] = end, -1, start
            for a, b in ((before[start], end), (start, after[end] if end < size else -1)):
                if a >= 0 and b >= 0 and (rank := ranks.get(piece[a:b])) is not None:
                    heapq.heappush(pairs, (rank, a, b))
        ids, at = [], 0
        while at < size:
            ids.append(ranks[piece[at : after[at]]])
            at = after[at]
        return tuple(ids)


def encode_batch(texts: pa.Array, pieces: MergedPieces) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in one row, and the number of tokens of each text. Null: none."""
    texts = pc.fill_null(texts, "")
    data = "".join(texts.to_pylist())
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    points = np.insert(np.frombuffer(data.encode("utf-32-le"), np.uint32), ends, _TEXT_END)
    starts = piece_starts(points)
    width = (1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)).astype(np.int64)
    width[points == _TEXT_END] = 0
    cuts = np.append((np.cumsum(width) - width)[starts], width.sum()).tolist()
    coded = data.encode()
    found = [pieces[coded[a:b]] for a, b in zip(cuts, cuts[1:])]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    ids = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
    before = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, ends + np.arange(len(ends)))]
    return ids, np.diff(before, prepend=0)


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text.

    Returns one row per row of ``docs``: ``id``, ``tokens`` (ids as little-endian
    unsigned 32-bit integers, as training shards hold them) and ``ends`` (where in the
    text's UTF-8 bytes each token ends, packed likewise). Null and empty texts have no
    tokens. Marks such as ``<|endoftext|>`` are ordinary text. ``ranks_path`` is read
    where this is called and sent to the tasks.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = MergedPieces(ranks.value)
        length = np.zeros(max(ranks.value.values()) + 1, np.uint32)
        for token, i in ranks.value.items():
            length[i] = len(token)
        for batch in batches:
            for part in text_slices(batch, most=_SLICE):
                ids, counts = encode_batch(part.column("text"), pieces)
                cuts = np.concatenate([[0], np.cumsum(counts)])
                tokens = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
                columns = [[t.astype("<u4").tobytes() for t in tokens], [np.cumsum(length[t], dtype="<u4").tobytes() for t in tokens]]
                yield pa.RecordBatch.from_arrays([part.column("id"), *(pa.array(c, pa.binary()) for c in columns)], ["id", "tokens", "ends"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(encode, "id long, tokens binary, ends binary")


def decode_tokens(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``tokens`` stand for, to the rows of :func:`encode_texts`.

    ``ends`` places every token, so all bytes of a text are fetched in one step.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.zeros(max(ranks.value.values()) + 1, np.int64)
        at = 0
        for token, i in ranks.value.items():
            first[i], at = at, at + len(token)
        vocabulary = np.frombuffer(b"".join(ranks.value), np.uint8)
        for batch in batches:
            for part in text_slices(batch, "tokens"):
                texts = []
                for tokens, ends in zip(part.column("tokens"), part.column("ends"), strict=True):
                    ids, end = (np.frombuffer(c.as_buffer(), "<u4").astype(np.int64) for c in (tokens, ends))
                    size = np.diff(end, prepend=0)
                    texts.append(vocabulary[np.arange(size.sum()) + np.repeat(first[ids] - end + size, size)].tobytes())
                yield part.append_column("decoded", pa.array(texts, pa.binary()))

    return encoded.select("id", "tokens", "ends").mapInArrow(decode, "id long, tokens binary, ends binary, decoded binary")


def token_digests(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Number of tokens of every document, and checksums of its token ids and of the text decoded from them."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    decoded = decode_tokens(encode_texts(read_table(spark, data_dir, "documents"), ranks_path), ranks_path)
    return decoded.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
