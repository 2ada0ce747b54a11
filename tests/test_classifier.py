"""Bot scoring: trained on one data set, evaluated on another."""

from __future__ import annotations

from loglens.operators import classifier
from loglens.plans import traffic
from loglens.storage import materialize


def auc(pairs: list[tuple[float, float]]) -> float:
    pos = [s for s, y in pairs if y == 1.0]
    neg = [s for s, y in pairs if y == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_scorer_generalises(spark, data_root):
    train_dir, test_dir = str(data_root / "sf0.01"), str(data_root / "sf0.1")
    train = materialize(traffic.address_features(spark, train_dir))
    model = classifier.fit_scorer(train, traffic.review_labels(spark, train_dir))
    scores = classifier.apply_scorer(model, traffic.address_features(spark, test_dir))
    labelled = scores.join(traffic.review_labels(spark, test_dir), "addr").collect()
    assert len(labelled) > 20
    assert all(0.0 <= r.bot_score <= 1.0 for r in labelled)
    assert auc([(r.bot_score, r.label) for r in labelled]) >= 0.85


def test_each_address_text_is_parsed_once(spark, data_root):
    features = traffic.address_features(spark, str(data_root / "sf0.001"))
    plan = features._jdf.queryExecution().optimizedPlan().toString()
    assert "lpad" not in plan  # part of parsing an address, which must not happen for every request
