"""Line splitting and word tokenising as column expressions.

A word is a maximal run of the ASCII characters A-Z, a-z, 0-9 and
underscore. Every other character separates words, so ``don't`` gives
``don`` and ``t`` and ``cafe`` with an accent gives ``caf``. Text is split
before it is lower-cased, so a dotted capital I never turns into an ASCII
``i``.

Line ends are ``\\n``, ``\\r\\n`` or ``\\r``; a terminator at the very end
doesn't start another line and an empty text has no lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SEPARATOR = r"[^A-Za-z0-9_]+"
LINE_END = r"\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_lines(c: Column | str) -> Column:
    """Array of the lines of a text, without their terminators."""
    body = _col(c)
    trimmed = F.regexp_replace(body, r"(\r\n|\r|\n)\z", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, LINE_END, -1)
    )


def words(c: Column | str, pattern: str = WORD_SEPARATOR) -> Column:
    """Array of lower-cased words of a text (split first, then lower-case)."""
    parts = F.split(_col(c), pattern, -1)
    return F.transform(F.filter(parts, lambda w: w != ""), lambda w: F.lower(w))


def word_total(c: Column | str, pattern: str = WORD_SEPARATOR) -> Column:
    """Number of words in a text, without building the lower-cased array."""
    return F.size(F.filter(F.split(_col(c), pattern, -1), lambda w: w != ""))
