"""The whole corpus pipeline on documents with planted copies, passages, credentials and a foreign language."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tests.llm.conftest import sentence


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(7)
    passage = sentence(rng, 40)
    languages = {"en": "the and with that from have", "it": "che della sono questo anche nella"}

    def text(lang: str) -> str:
        common = languages[lang].split()
        return " ".join(rng.choice(common) if k % 2 else sentence(rng, 1) for k in range(80))

    rows = [(i, text("en"), "en", f"s{i % 2}") for i in range(60)]
    rows += [(100 + i, text("it"), "it", "s0") for i in range(40)]
    rows += [(200 + i, rows[i][1], "en", "s1") for i in range(10)]  # copies
    rows += [(300, text("en") + " " + passage, "en", "s0"), (301, None, None, None), (302, "?! 12", None, "s0")]
    secret = "password = 'abcdefghijkl99'"  # made up for the test
    rows += [(400 + i, f"{text('en')} {secret} end", "en", "s1") for i in range(5)]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), 1, 2, 3) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, copies int, i int, key int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert mix.columns == docs.columns
    taken = Counter()
    for r in mix.collect():
        taken[r.doc_id] += 1
        assert (r.copies, r.i, r.key) == (1, 2, 3)
        assert "abcdefghijkl99" not in r.text and (r.doc_id < 400 or "[secret]" in r.text)
    assert max(taken.values()) <= 3
    assert taken.keys() <= {*range(60), *range(400, 405)}
    words = {source: sum(n * len(rows[i][1].split()) for i, n in taken.items() if i < 60 and rows[i][3] == source) for source in ("s0", "s1")}
    assert words["s0"] > words["s1"]  # the first source weighs more
    assert not any(sum(taken[i] for i in range(60) if i % 2 == k) == 0 for k in (0, 1))
