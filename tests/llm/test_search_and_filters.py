"""Secrets, benchmark overlaps, vector search, URL rules and archive fixity."""

from __future__ import annotations

import time
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from loglens.llm import knn_join
from loglens.llm.archive_fixity import damaged_records
from loglens.llm.decontamination import benchmark_overlaps, drop_contaminated
from loglens.llm.knn_join import top_k_inner_product
from loglens.llm.secrets import redact_secrets, secret_spans
from loglens.llm.url_filters import judge_urls, template_purity


def test_secrets(spark, tmp_path):
    # The credentials are made up for the test.
    key, token = "AKIA" + "ABCDEFGH12345678", "Zx9Kq2Lm5Np8Rt1Vw4Yb7"
    texts = {
        1: f"é password = 'abcdefghijkl' and {key}",
        2: f"user: alice uses {token} at https://db.example.com/x",
        3: f"only {token} here",
        4: f"user: alice {'.' * 400} {token}",
        5: "token=short 0123456789abcdef0",
        6: None,
        7: "",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in secret_spans(spark, str(tmp_path)).collect()}
    assert found[1].spans == "assign:2:26,access:32:52"
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 1, 0)
    assert [s.split(":")[0] for s in found[2].spans.split(",")] == ["account", "opaque", "endpoint"]
    assert all(found[i].spans == "" for i in (3, 4, 6, 7))
    assert found[5].spans == "hex:12:29"
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert clean[1] == "é [secret]' and [secret]"
    assert token not in clean[2] and [clean[i] for i in (3, 4, 6, 7)] == [texts[i] for i in (3, 4, 6, 7)]


def test_benchmark_overlaps(spark, docs, no_docs, rows):
    words = rows[2][1].split() if len(rows[2][1].split()) > 40 else max((r[1] or "" for r in rows[:40]), key=len).split()
    passage = words[5:35]
    replaced = [w if k % 9 != 4 else "other" for k, w in enumerate(passage)]
    items = [(1, " ".join(passage)), (2, " ".join(replaced).upper()), (3, " ".join(words[3:9])), (4, "never seen words " * 6), (5, "one"), (6, None), (7, " ")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    holders = {r[0] for r in rows if r[1] and " ".join(passage) in r[1]}
    found = benchmark_overlaps(docs, benchmark).collect()
    one = {r[0] for r in rows if r[1] and "one" in r[1].split()}
    assert one and {(r.doc_id, r.item_id) for r in found} == {(d, i) for d in holders for i in (1, 2, 3)} | {(d, 5) for d in one}
    assert {r.at for r in found if r.item_id == 1} == {5}
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - holders - one
    assert benchmark_overlaps(no_docs, benchmark).count() == 0
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_repeated_words_and_many_secrets_take_seconds(spark):
    # A text and an item of one repeated word, and a text full of made-up keys.
    keys = " ".join(f"{k:040x}" for k in range(20_000))
    docs = spark.createDataFrame([(1, "word " * 20_000), (2, keys)], "doc_id long, text string")
    start = time.perf_counter()
    found = benchmark_overlaps(docs, spark.createDataFrame([(1, "word " * 2000)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.at, r.agreeing) for r in found] == [(1, 0, 13)]
    assert {r.text for r in redact_secrets(docs).where("doc_id = 2").collect()} == {" ".join(["[secret]"] * 20_000)}
    assert time.perf_counter() - start < 120


def test_stretches_with_two_replaced_words_are_found(spark):
    words = [f"w{k}" for k in range(40)]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    texts = {}
    for size, replaced in ((13, 2), (14, 2), (13, 3)):
        for gone in combinations(range(size), replaced):
            texts[size, gone] = " ".join(["before"] * 3 + ["other" if k in gone else words[20 + k] for k in range(size)] + ["after"] * 3)
    found = {r.doc_id: r for r in benchmark_overlaps(spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string"), benchmark).collect()}
    for i, (size, gone) in enumerate(texts):
        agreeing = max(13 - len([k for k in gone if start <= k < start + 13]) for start in range(size - 12))
        if agreeing < 11:
            assert i not in found
        else:
            assert (found[i].at, found[i].agreeing) == (3 + min(set(range(size)) - set(gone)), agreeing)


def test_short_items_are_found_with_a_fifth_of_their_words_replaced(spark):
    items = {size: [f"w{size}x{k}" for k in range(size)] for size in range(1, 13)}
    benchmark = spark.createDataFrame([(size, " ".join(words)) for size, words in items.items()], "item_id long, text string")
    cases = [(size, gone) for size in items for n in range(size // 5 + 2) for gone in combinations(range(size), n)]
    texts = [" ".join(["before", *("other" if k in gone else w for k, w in enumerate(items[size])), "after"]) for size, gone in cases]
    found = benchmark_overlaps(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark).collect()
    expected = {(i, size, 1 + min(set(range(size)) - set(gone)), size - len(gone)) for i, (size, gone) in enumerate(cases) if 5 * len(gone) <= size}
    assert {(r.doc_id, r.item_id, r.at, r.agreeing) for r in found} == expected


def test_top_k_against_all_scores(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in np.round(rng.normal(size=8), 1)]) for i in range(300)]
    vectors += [(i, vectors[7][1]) for i in range(300, 400)]  # copies: ties
    odd = [(500, None), (501, [1.0, None]), (502, [float("nan")] * 8)]
    found = top_k_inner_product(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, k=5)
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors}
    expected = set()
    for q in range(0, 400, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected


def test_top_k_over_many_cells_and_groups(spark, monkeypatch):
    monkeypatch.setattr(knn_join, "_BLOCK", 25)
    monkeypatch.setattr(knn_join, "_QUERIES", 7)
    rng = np.random.default_rng(2)
    places = rng.normal(size=(6, 5)) * 4
    vectors = np.round(places[rng.integers(6, size=500)] + rng.normal(size=(500, 5)) / 4, 2)
    found = top_k_inner_product(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, k=5)
    whole = np.floor(1024 * vectors).astype(int)
    expected = set()
    for q in range(0, 500, 10):
        scores = whole @ whole[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_url_rules_and_templates(spark):
    urls = ["https://A.Example.org/es/1?x", "http://example.org/en/12", "http://x.org/en/1", "http://shop.com/de/5", "http://shop.com", "no url", None, "http://x.net/a/b/c/d/e/f#t"]
    urls += [f"http://bad.com/de/{i}" for i in range(60)] + [f"http://bad.net/de/{i}" for i in range(3)]
    found = {r.id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [found[i].verdict for i in range(4)] == ["block", "block", "allow", "block"]
    assert [found[i].rule for i in range(5)] == ["example.org/es/", "example.org/en/1", "org/", "com/de/", None]
    assert (found[0].host, found[0].path, found[5].host, found[6].path) == ("a.example.org", "/es/1", "", "")
    assert found[7].template == "/a/b/c/d/e/f"
    assert found[len(urls) - 1].verdict == "block"  # the template is bad wherever it is labelled


def test_deep_url_branches_are_judged_apart(spark):
    deep = "http://x.com/a/b/c/d/e"
    urls = [f"{deep}/{kind}/{k}" for kind in ("good", "bad") for k in range(10, 30)]
    urls += [f"{deep}/names/{a}{b}/end" for a in "abcde" for b in "vwxyz"]
    rules = (("allow", "x.com/a/b/c/d/e/good/1"), ("block", "x.com/a/b/c/d/e/bad/1"))
    found = {r.id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules=rules).collect()}
    assert len(found) == len(urls)
    assert [found[i].verdict for i in range(40)] == ["allow"] * 20 + ["block"] * 20
    assert {found[i].template for i in range(40, 65)} == {"/a/b/c/d/e/names/*/end"}


def test_damage_is_located(spark):
    records = [(a, k * 300_000, f"record {a} {k}") for a in range(3) for k in range(80)] + [(0, 0, "record 0 0"), (1, 5, None)]
    replica = [(a, o, "broken" if (a, o) == (1, 600_000) else c) for a, o, c in records if (a, o) != (2, 79 * 300_000)] + [(9, 4, "new")]
    make = lambda r: spark.createDataFrame(r, "archive long, offset long, content string")
    assert {tuple(r) for r in damaged_records(make(records), make(replica)).collect()} == {(1, 600_000, "changed"), (2, 79 * 300_000, "missing"), (9, 4, "extra")}
    assert damaged_records(make(records), make(records[::-1])).count() == 0


def test_whole_branches_merge(spark):
    # Made-up pages: one bad page under /p/a, many under /p/b, good ones elsewhere on the host.
    pages = [("/p/a/x", True)] + 40 * [("/p/b/y", True)] + 60 * [("/q/c/z", False)] + [("", None)]
    rows = spark.createDataFrame([("h", *page) for page in pages], "host string, template string, bad boolean")
    shares = {r.template: r.bad_share for r in template_purity(rows).collect()}
    assert min(shares["/p/a/x"], shares["/p/b/y"]) > 0.9
    assert shares["/q/c/z"] < 0.1
    assert 0.3 < shares[""] < 0.5
