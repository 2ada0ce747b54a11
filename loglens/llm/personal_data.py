"""Personal data in texts, found by patterns and a semi-Markov conditional random field.

Strict patterns find well-formed e-mail and IP addresses, payment cards and
phone numbers. The random field scores whole candidate spans (digits, grouping,
check digit, neighbours) and chooses boundaries and types together, which also
catches forms that the patterns leave out, such as numbers with unusual
separators. It is trained here, on stretches of a bounded sample of documents
labelled by the patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Time grows in proportion to a text's length: numbers are tried from their first digit only, and never given back.
_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_PIECES = re.compile(r"[0-9]+|[A-Za-z]+|[^0-9A-Za-z]")
_TRIGGER = re.compile(r"[0-9@]")
_SPACE = re.compile(r"[\x20\x09-\x0D]")
#: Longest entity, in pieces (runs of digits, runs of letters, other characters).
MAX_PIECES = 16
#: Documents whose pattern matches train the random field.
SAMPLE_DOCUMENTS = 500
_FEATURES = 15


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _octets(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(p.isdigit() and int(p[-4:]) <= 255 and not p[:-3].strip("0") for p in parts)


def _valid(kind: str, text: str) -> bool:
    digits = "".join(c for c in text if "0" <= c <= "9") if kind in ("card", "phone") else ""
    return {"ip": kind == "ip" and _octets(text), "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, leftmost first: from each "@" back over mailbox characters, at most to the last match."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_MAILBOX))
        domain = _DOMAIN.match(text, at)
        if start < at and domain:
            yield start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every well-formed entity; matches of one kind never overlap."""
    if not _TRIGGER.search(text):
        return []
    found = [(start, 0, end) for start, end in _addresses(text)]
    for number, kind in enumerate(KINDS[1:], 1):
        if kind != "phone" or "+" in text:
            found += [(m.start(), number, m.end()) for m in _PATTERNS[kind].finditer(text) if _valid(kind, m[0])]
    return sorted(found)


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring words that hold digits or "@"; nothing else can be an entity."""
    at, length = 0, len(text)
    while hit := _TRIGGER.search(text, at):
        start = hit.start()
        while start > at and text[start - 1] not in " \t\n\x0b\f\r":
            start -= 1
        end = hit.end()
        while True:
            space = _SPACE.search(text, end)
            end = space.start() if space else length
            following = _SPACE.search(text, end + 1)
            if end >= length or not _TRIGGER.search(text, end + 1, following.start() if following else length):
                break
            end += 1
        yield start, end
        at = end


def _features(span: str, before: str, after: str) -> np.ndarray:
    digits = "".join(c for c in span if c.isdigit())
    local, _, domain = span.partition("@")
    plain = not re.search(r"[^0-9 ().+-]", span)
    return np.array(
        [
            1,
            "@" in span and bool(local) and "." in domain.strip(".") and " " not in span,
            span.count("@") == 1,
            _octets(span),
            plain and span.count(".") == 3 and not _octets(span),
            plain and 14 <= len(digits) <= 19 and luhn(digits),
            plain and 14 <= len(digits) <= 19,
            plain and 10 <= len(digits) <= 15 and span[0] in "+(",
            span[0] == "+",
            plain and len(digits) < 10,
            len(digits) > 19,
            not plain and "@" not in span,
            before.isalnum() or before in ("+", "@", ".", "-", "_"),
            after.isalnum() or after in ("@", "-", "_"),
            "  " in span or "--" in span or ".." in span,
        ],
        np.float64,
    )


class EntityField:
    """Semi-Markov conditional random field over the pieces of a stretch.

    Entities span up to ``MAX_PIECES`` pieces; every other piece is a segment of
    its own with score 0. ``weights`` has a row per kind, ``follow`` the score of
    an entity straight after another.
    """

    def __init__(self) -> None:
        self.weights = np.zeros((len(KINDS), _FEATURES))
        self.weights[:, 0] = -4.0
        self.follow = -2.0

    @staticmethod
    def candidates(text: str) -> tuple[list[int], list[tuple[int, int]], np.ndarray]:
        """Piece boundaries, candidate spans by piece, and their features."""
        pieces = list(_PIECES.finditer(text))
        cuts = [0, *(p.end() for p in pieces)]
        digits = np.cumsum([0, *(len(p[0]) if p[0].isdigit() else 0 for p in pieces)])
        ats = np.cumsum([0, *(p[0] == "@" for p in pieces)])
        spans, features = [], []
        for i, piece in enumerate(pieces):
            if not (piece[0].isalnum() or piece[0] in "+("):
                continue
            for j in range(i + 1, min(i + MAX_PIECES, len(pieces)) + 1):
                if pieces[j - 1][0].isalnum() and (digits[j] - digits[i] >= 7 or ats[j] > ats[i] or j - i == 7):
                    spans.append((i, j))
                    features.append(_features(text[cuts[i] : cuts[j]], text[cuts[i] - 1 : cuts[i]] if i else "", text[cuts[j] : cuts[j] + 1]))
        return cuts, spans, np.array(features).reshape(-1, _FEATURES)

    def best(self, text: str) -> list[tuple[int, int, int]]:
        """(start, kind number, end) of the entities of the most likely segmentation."""
        cuts, spans, features = self.candidates(text)
        if not spans:
            return []
        scores = features @ self.weights.T
        ending: dict[int, list[int]] = {}
        for k, (_, j) in enumerate(spans):
            ending.setdefault(j, []).append(k)
        outside, inside, back = [0.0], [-np.inf], [None]
        for j in range(1, len(cuts)):
            outside.append(max(outside[-1], inside[-1]))
            best, choice = -np.inf, None
            for k in ending.get(j, ()):
                i, kind = spans[k][0], int(np.argmax(scores[k]))
                score = scores[k, kind] + max(outside[i], inside[i] + self.follow)
                if score > best:
                    best, choice = score, (i, kind)
            inside.append(best)
            back.append(choice)
        found, j = [], len(cuts) - 1
        entity = inside[j] > outside[j]
        while j > 0:
            if entity:
                i, kind = back[j]
                found.append((cuts[i], kind, cuts[j]))
                entity, j = inside[i] + self.follow > outside[i], i
            else:
                j -= 1
                entity = inside[j] > outside[j]
        return found[::-1]

    def fit(self, examples: list[tuple[str, list[tuple[int, int, int]]]], rounds: int = 15, rate: float = 0.5) -> EntityField:
        """Maximise the likelihood of labelled stretches by gradient steps over all of them."""
        prepared = []
        for text, entities in examples:
            cuts, spans, features = self.candidates(text)
            named = {(cuts[i], cuts[j]): k for k, (i, j) in enumerate(spans)}
            truth = [(named[s, e], kind) for s, kind, e in entities if (s, e) in named]
            if spans:
                prepared.append((len(cuts), spans, features, truth))
        squares = np.full_like(self.weights, 1e-6)
        for _ in range(rounds):
            gradient = -0.01 * self.weights
            for size, spans, features, truth in prepared:
                for k, kind in truth:
                    gradient[kind] += features[k]
                gradient -= self._chances(size, spans, features @ self.weights.T).T @ features
            squares += gradient**2
            self.weights += rate * gradient / np.sqrt(squares)
        return self

    def _chances(self, size: int, spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
        """Probability of each candidate span and kind, by a forward and a backward pass."""
        total = np.logaddexp.reduce(scores, axis=1)
        ahead, behind = np.full((size, 2), -np.inf), np.full((size, 2), -np.inf)
        ahead[0, 0] = 0.0
        ending, starting = [[] for _ in range(size)], [[] for _ in range(size)]
        for k, (i, j) in enumerate(spans):
            ending[j].append(k)
            starting[i].append(k)
        for j in range(1, size):
            ahead[j, 0] = np.logaddexp(*ahead[j - 1])
            for k in ending[j]:
                i = spans[k][0]
                ahead[j, 1] = np.logaddexp(ahead[j, 1], total[k] + np.logaddexp(ahead[i, 0], ahead[i, 1] + self.follow))
        behind[-1] = 0.0
        for i in range(size - 2, -1, -1):
            behind[i] = behind[i + 1, 0]
            for k in starting[i]:
                on = total[k] + behind[spans[k][1], 1]
                behind[i] = np.logaddexp(behind[i], on + np.array([0.0, self.follow]))
        chances = np.zeros_like(scores)
        for k, (i, j) in enumerate(spans):
            into = np.logaddexp(ahead[i, 0], ahead[i, 1] + self.follow)
            chances[k] = np.exp(into + scores[k] + behind[j, 1] - behind[0, 0])
        return chances


def train_entity_field(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE_DOCUMENTS) -> EntityField:
    """Learn from ``sample`` documents with digits or "@", chosen by hash.

    Their stretches of under 200 characters are labelled by the patterns; twice
    as many stretches as documents are used at most.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"part": [text[a:b] for text in batch["text"] for a, b in stretches(text) if b - a < 200]}, dtype=object)

    texts = docs.select(F.col(text_col).cast("string").alias("text")).withColumn("hash", F.xxhash64("text"))
    # Only hashes are put in order; then the chosen texts are cut where they lie.
    hashes = texts.where(F.regexp_like("text", F.lit("[0-9]{4}|@|[0-9][.][0-9]"))).select("hash").orderBy("hash").limit(sample).collect()
    chosen = texts.where(F.col("hash").isin([r.hash for r in hashes])).select("text")
    rows = chosen.mapInPandas(cut, "part string").distinct().orderBy(F.xxhash64("part")).limit(2 * sample).collect()
    examples = []
    for row in rows:
        truth, taken = [], 0
        for start, kind, end in pattern_spans(row.part):
            if start >= taken:
                truth.append((start, kind, end))
                taken = end
        examples.append((row.part, truth))
    return EntityField().fit(examples)


def find_personal_data(docs: DataFrame, field: EntityField, text_col: str = "text") -> DataFrame:
    """Add ``entities`` to ``docs``: an array of (start, kind, end, base), by start and kind.

    Characters are counted from 0, ends are exclusive. ``base`` tells pattern
    matches from those that only the random field finds, which never overlap a
    pattern match. A null text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("array<struct<start:long,kind:int,end:long,base:boolean>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = []
            for text in texts:
                base = pattern_spans(text) if text else []
                spans = [(*s, True) for s in base]
                if text:
                    ends, at = sorted((e, s) for s, _, e in base), 0
                    for start, end in stretches(text):
                        for s, kind, e in shared.value.best(text[start:end]):
                            while at < len(ends) and ends[at][0] <= start + s:
                                at += 1
                            if not any(b < start + e for _, b in ends[at : at + len(KINDS)]):
                                spans.append((start + s, kind, start + e, False))
                found.append([{"start": s, "kind": k, "end": e, "base": b} for s, k, e, b in sorted(spans)])
            yield pd.Series(found, dtype=object)

    return docs.withColumn("entities", scan(F.col(text_col).cast("string")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of pattern matches by kind, their checksum, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_entity_field(docs)).select("doc_id", "entities")
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("entities", lambda s: s.base & (s.kind == kind))).cast("long").alias(f"n_{KINDS[kind]}")

    base = F.filter("entities", lambda s: s.base)
    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("entities")).alias("spans"))
