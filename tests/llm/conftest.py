"""Small documents made up for the tests: copies, shared passages, odd rows."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id long, score double"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("abcdefghij") + rng.choice("aeiou") + rng.choice("klmnop") + rng.choice(["", "e", "st"]) for _ in range(n))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """(doc_id, text, lang, source, n_chars) with two columns whose names clash with the operators' own."""
    rng = random.Random(3)
    shared = sentence(rng, 60)
    texts = [sentence(rng, rng.randint(1, 200)) for _ in range(40)]
    texts += [shared + " " + sentence(rng, 30), sentence(rng, 30) + "\n" + shared, shared]
    long = sentence(rng, 120).split()
    for k in range(8):  # a chain of near copies
        copy = list(long)
        copy[5 * k] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(long), " ".join(long).upper(), None, None, "", " \t\n", "one", "one", "two words", "spam " * 3000, "é b \x1c c", "?!"]
    return [(i, t, "en" if i % 3 else None, None if i % 7 == 0 else f"s{i % 4}", 0, 5, 0.5) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
