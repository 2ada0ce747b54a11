"""Token ids, repaired conversations and spelling variants against plain models."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from loglens.llm import spelling_variants as spelling
from loglens.llm.byte_pairs import VOCABULARY, decode_tokens, encode_texts, read_ranks
from loglens.llm.conversation_repair import SEGMENT, cheapest_edits, repair_plan, repair_report, repaired_turns

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, VOCABULARY)


def test_tokens_equal_tiktoken_and_decode_to_the_text(spark, ranks_path, docs, no_docs):
    rng = random.Random(1)
    parts = ["'s", "'re", "'ll", "'", "a", "Ab", "é", "12", " ", "  ", "\n", "\t", "\xa0", ".", "!?", "中文", "́", "😀", "re", "\x1c", "　", "\U000105c0", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["a" * 100_000, "=" * 30_000, " " * 2000 + "x", "", None, *(r.text for r in docs.collect())]
    rows = spark.createDataFrame([(i, t, b"1") for i, t in enumerate(texts)], "doc_id long, text string, tokens binary").repartition(4)
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=read_ranks(ranks_path), special_tokens={})
    found = decode_tokens(encode_texts(rows, ranks_path), ranks_path).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.id] or ""
        ids = plain.encode_ordinary(text)
        assert np.frombuffer(r.tokens, "<u4").tolist() == ids
        assert r.decoded == text.encode()
        assert np.frombuffer(r.ends, "<u4").tolist() == np.cumsum([len(plain.decode_single_token_bytes(i)) for i in ids], dtype=int).tolist()
    assert decode_tokens(encode_texts(no_docs, ranks_path), ranks_path).count() == 0


def least_edits(turns: str, entry: str, wanted: set[str]) -> tuple[int, str]:
    """Cheapest audit by trying every edit in every place; a state is the last role."""

    @lru_cache(maxsize=None)
    def best(i: int, last: str, inserts: int) -> tuple[int, str]:
        options = [(0, "")] if i == len(turns) and last in wanted else []
        role = "a" if last == "u" else "u"
        follow = [("I", 3, i, role, inserts - 1)] if inserts else []
        if i < len(turns):
            follow.append(("D", 4, i + 1, last, inserts))
            if turns[i] != "-":
                more = 3 * turns[i].isupper()
                follow.append(("R", 3 + more, i + 1, role, inserts))
                if turns[i].lower() == role or (turns[i].lower() == "s" and last == ""):
                    follow.append(("K", more, i + 1, turns[i].lower(), inserts))
        for edit, cost, *state in follow:
            rest = best(*state)
            options.append((cost + rest[0], edit + rest[1]))
        return min(options, default=(10**9, ""))

    return best(0, entry, len(turns) + 2)


def test_cheapest_edits_match_a_full_search():
    rng = random.Random(2)
    states = ["", "s", "u", "a"]
    for _ in range(400):
        turns = "".join(rng.choice("uasoUAS-ua") for _ in range(rng.randint(0, 9)))
        entry, exit = rng.randrange(4), rng.randrange(4)
        expected = least_edits(turns, states[entry], {states[exit]})
        assert cheapest_edits(turns, entry, exit) == (expected if expected[0] < 10**9 else None)


def conversation_rows() -> list[tuple]:
    """Made-up turns with faults of every kind, in short conversations and one of several segments."""
    rng = random.Random(3)
    texts = ["Fine.", "Why?", "no end", " \t\n", "", None, "Yes! ", "ends here.\n", "é. x"]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "tool", None, ""]), rng.choice(texts)) for c in range(60) for _ in range(rng.randint(1, 9))]
    rows += [(99, t, "user" if rng.random() < 0.5 else "assistant", f"turn {t}.") for t in range(0, 2 * SEGMENT + 600, 1)]
    return rows + rows[:10]


def test_repaired_conversations(spark):
    rows = conversation_rows()
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, kind int").repartition(5)
    report = {r.conv_id: r for r in repair_report(turns, spark.createDataFrame([(i,) for i in [*range(61), 99]], "conv_id long")).collect()}
    repaired = defaultdict(list)
    for r in sorted(repaired_turns(turns, repair_plan(turns)).collect(), key=lambda r: (r.conv_id, r.position)):
        repaired[r.conv_id].append(r)
    by_conversation = defaultdict(list)
    for conv, turn, role, text in rows:
        by_conversation[conv].append((turn is not None, turn or 0, role or "", hashlib.md5((text or "").encode()).hexdigest(), text or ""))
    for conv, own in by_conversation.items():
        codes, seen, faults = "", set(), Counter()
        own.sort()
        for _, _, role, _, text in own:
            end = text.rstrip(" \t\n\x0b\f\r")[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
            seen.add((role, text))
            faults[fault] += 1
            initial = role[0] if role[:1] in ("u", "a", "s") and role else "o"
            codes += "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
        r = report[conv]
        assert (r.blank, r.duplicate, r.truncated) == (faults["blank"], faults["duplicate"], faults["truncated"])
        assert r.illegal == sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:], strict=False))
        numbers = {t for given, t, *_ in own if given}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        if conv != 99:
            assert (r.cost, r.audit) == least_edits(codes, "", {"", "a"})
        initials = "".join(t.role[0] for t in repaired[conv]).removeprefix("s")
        assert initials == "ua" * (len(initials) // 2)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{t.role}:{t.text}" for t in repaired[conv]).encode()).hexdigest()
    assert (report[60].cost, report[60].audit, report[60].repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    costs = {"K": 0, "R": 3, "I": 3, "D": 4}
    assert report[99].cost == sum(costs[e] for e in report[99].audit)
    assert repair_plan(turns.limit(0)).count() == 0


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


@pytest.mark.parametrize("crowd", [200, 3])
def test_spelling_variants(spark, monkeypatch, crowd):
    monkeypatch.setattr(spelling, "CROWD", crowd)
    rng = random.Random(4)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randint(6, 10))) for _ in range(60)]
    for _ in range(300):  # made-up misspellings, and misspellings of these
        word = list(rng.choice(words))
        at = rng.randrange(len(word))
        word[at : at + rng.choice([0, 1, 1])] = rng.choice(["", "x", "a"])
        words.append("".join(word))
    counts = Counter({w: rng.choice([1, 2, 3, 25, 40, 500]) for w in set(words)})
    texts = [(i, f"{w.upper() if i % 2 and 'é' not in w else w}, " * n + "short") for i, (w, n) in enumerate(counts.items())] + [(-1, None), (-2, ""), (-3, "1 2_3")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("n", F.lit("x")).withColumn("word", F.lit(1)).repartition(4)
    known = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in known if one_edit_apart(w, v)] for w in known}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-known[v], v), default=None)
        form[w] = best if best and known[best] >= 10 * known[w] else None
    found = {r.word: r for r in spelling.spelling_variants(docs).collect()}
    assert found.keys() == known.keys()
    for w, r in found.items():
        root = w
        while form[root]:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form[w], root, known[w], len(near[w]), known.get(form[w]))
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
