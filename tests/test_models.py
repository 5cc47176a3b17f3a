"""Model properties with small settings: early stopping, learning curves, probabilities, determinism."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from stresslab.operators.boosting import BoostConfig, fit_boosted, fit_fixed_rounds
from stresslab.operators.metrics import auc_and_logloss
from stresslab.operators.models import probability_of_one
from stresslab.plans import scoring


@pytest.fixture(scope="module")
def frames(spark, sf001):
    train_f, test_f = scoring.full_features(spark, sf001, flow_trends=False)
    return scoring.model_inputs(train_f, test_f, "target")


def test_early_stopping_law_and_curve(frames):
    cfg = BoostConfig("small", max_depth=3, learning_rate=0.1, rounds=40, seed=44, metric="auc", patience=6)
    model = fit_boosted(frames["train"], cfg, frames["valid"], track_train_loss=True)
    best = model.kept - 1
    assert len(model.trees) == min(cfg.rounds, best + cfg.patience + 1)
    assert [r["iteration"] for r in model.curve] == list(range(len(model.trees)))
    aucs = [r["valid_auc_num"] for r in model.curve]
    assert aucs.index(max(aucs)) == best
    for k in (1, model.kept, len(model.trees)):
        scored = model.predict(frames["valid"], k=k)
        m = auc_and_logloss(scored, "y", "probability").first()
        row = model.curve[k - 1]
        assert m["auc"] == pytest.approx(row["valid_auc"], abs=1e-9)
        assert m["logloss"] == pytest.approx(row["valid_logloss"], abs=1e-9)
        train_m = auc_and_logloss(model.predict(frames["train"], k=k), "y", "probability").first()
        assert train_m["logloss"] == pytest.approx(row["train_logloss"], abs=1e-9)


def test_probabilities_in_unit_interval(frames):
    cfg = BoostConfig("tiny", max_depth=2, learning_rate=0.3, rounds=5, patience=None)
    model = fit_boosted(frames["train"], cfg)
    lo, hi = model.predict(frames["test"]).agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= lo <= hi <= 1.0


def test_log_loss_metric_stops_on_log_loss(frames):
    cfg = BoostConfig("ll", max_depth=2, learning_rate=0.2, rounds=30, metric="logloss", patience=4)
    model = fit_boosted(frames["train"], cfg, frames["valid"])
    losses = [r["valid_logloss"] for r in model.curve]
    assert losses.index(min(losses)) == model.kept - 1


def test_fixed_rounds_are_deterministic(frames):
    cfg = replace(scoring.FAST[0], rounds=3, max_depth=3)
    a = fit_fixed_rounds(frames["train"], cfg).transform(frames["test"]).select("ID", probability_of_one().alias("p"))
    b = fit_fixed_rounds(frames["train"], cfg).transform(frames["test"]).select("ID", probability_of_one().alias("p"))
    assert sorted(a.collect()) == sorted(b.collect())
