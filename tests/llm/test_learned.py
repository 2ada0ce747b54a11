"""Language identification, personal data and source mixing."""

from __future__ import annotations

import random
import re
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loglens.llm.language_id import document_languages, keep_identified, language_prototypes, predict_language
from loglens.llm.mixing import apply_mix, mix_sources
from loglens.llm.personal_data import KINDS, find_personal_data, luhn, pattern_spans, train_entity_field
from loglens.sources.tables import read_table
from tests.llm.conftest import sentence


def test_held_out_documents_get_their_language(spark, sf_medium):
    labels = read_table(spark, sf_medium, "documents").where("text is not null").select("doc_id", "lang")
    held = document_languages(spark, sf_medium).where("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_are_undetermined(docs, no_docs):
    found = {r.text: r for r in predict_language(docs, language_prototypes(docs)).collect()}
    assert all(found[t].lang_pred == "und" and found[t].score == 0 for t in (None, "", "?!"))
    assert found["one"].lang_pred == "en"
    assert {r.text for r in keep_identified(docs).collect()} == set(found) - {None, "", " \t\n", "?!"}
    assert predict_language(docs, language_prototypes(no_docs)).where("lang_pred != 'und'").count() == 0


def test_every_label_is_learned(spark):
    rng = random.Random(5)
    texts = {f"l{k}": sentence(rng, 30) for k in range(1100)}
    docs = spark.createDataFrame([(text, lang) for lang, text in texts.items()] * 2, "text string, lang string").repartition(4)
    prototypes = language_prototypes(docs)
    assert prototypes.keys() == texts.keys()
    assert predict_language(docs, prototypes).where("lang = lang_pred").count() == 2 * len(texts)


def test_mix_meets_targets(docs, rows, no_docs):
    mix = mix_sources(docs).collect()
    assert len(mix) == len(rows)
    sizes = {r[0]: len((r[1] or "").encode().split()) for r in rows}
    assert {r.doc_id: r.size for r in mix} == sizes
    taken, targets, totals, largest = defaultdict(int), {}, defaultdict(int), defaultdict(int)
    for r in mix:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        totals[r.source] += r.size
        targets[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-6
    for source, target in targets.items():
        assert target <= 3 * totals[source] + 1e-6
        assert abs(taken[source] - target) <= largest[source] / 2  # whole documents can't come nearer than that for sure
    assert sorted(map(tuple, mix_sources(docs.repartition(5)).collect()), key=str) == sorted(map(tuple, mix), key=str)
    assert apply_mix(docs).count() == sum(r.copies for r in mix)
    assert mix_sources(no_docs).count() == 0


def test_personal_data(spark, sf_medium):
    # All addresses and numbers are made up for the test.
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    texts = [
        "write to a.b@mail.example.com, now",
        "from 10.0.0.1 and 300.1.1.1",
        "card 4111 1111 1111 1111 or 4111111111111112",
        "call +1 (555) 123-4567",
        "two 4111111111111111 4111111111111111 cards",
        None,
        "",
        "plain words",
    ]
    docs = spark.createDataFrame([(t, 1) for t in texts * 20], "text string, entities int")
    found = {r.text: r.entities for r in find_personal_data(docs, train_entity_field(read_table(spark, sf_medium, "documents"))).collect()}
    named = {t: [(KINDS[e.kind], t[e.start : e.end], e.base) for e in found[t]] for t in texts if t}
    assert named[texts[0]] == [("email", "a.b@mail.example.com", True)]
    assert named[texts[1]] == [("ip", "10.0.0.1", True)]
    assert named[texts[2]] == [("card", "4111 1111 1111 1111", True)]
    assert named[texts[3]] == [("phone", "+1 (555) 123-4567", True)]
    assert pattern_spans(texts[4]) == []  # the pattern takes both numbers as one, which is too long
    assert named[texts[4]] == [("card", "4111111111111111", False)] * 2
    assert found[None] == found[""] == found["plain words"] == []


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plainly_valid(kind: str, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    return kind == "email" or (14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15)


def test_pattern_spans_match_plain_patterns():
    rng = random.Random(6)
    parts = ["a", "b.c", "@", "@x.yz", ".", "1", "25", "256.1", ".0", " ", "-", "+", "+1 (555) ", "4111111111111111", "é", "_", "1.2.3.4", "000", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        expected = sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(PLAIN[kind], text) if plainly_valid(kind, m[0]))
        assert pattern_spans(text) == expected, text


@pytest.mark.parametrize("text", ["7" * 1_000_000, "a" * 1_000_000 + "@", "x@" * 500_000, "1." * 500_000, "+1" + " " * 1_000_000])
def test_very_long_texts_take_seconds(text):
    start = time.perf_counter()
    pattern_spans(text)
    assert time.perf_counter() - start < 10
