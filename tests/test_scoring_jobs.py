"""The ensemble and raw-feed scoring jobs with a few rounds a model: their reports agree and keep their laws."""

from __future__ import annotations

from dataclasses import replace

import pytest

from stresslab.plans import common, scoring


@pytest.fixture
def few_rounds(monkeypatch):
    monkeypatch.setattr(scoring, "ENSEMBLE", [replace(c, max_depth=3, rounds=5, patience=2) for c in scoring.ENSEMBLE])
    monkeypatch.setattr(scoring, "MIN_ROUNDS", 3)
    monkeypatch.setattr(common, "_KEPT", {})


def test_ensemble_and_raw_feed_scores(spark, sf001, few_rounds):
    scores = scoring.score_three_model_ensemble(spark, sf001).collect()
    assert len({r["ID"] for r in scores}) == len(scores) > 0
    assert all(0 < r["TargetLogLoss"] < 1 and 0 < r["TargetRAUC"] < 1 for r in scores)

    blend = scoring.ensemble_blend_report(spark, sf001).first()
    assert blend["w1"] + blend["w2"] + blend["w3"] == pytest.approx(1)
    assert 0.05 - 1e-9 <= blend["w3"] <= 0.85 + 1e-9
    assert 0 <= blend["rank_blend_auc"] <= 1 and blend["stacked_logloss"] > 0

    third = {r["model"]: r for r in scoring.best_iteration(spark, sf001).collect()}["m3"]
    found = scoring.score_ledger_customers_rounds(spark, sf001).first()
    assert (found["best_iteration"], found["trees_fitted"], found["rounds"]) == (
        third["best_iteration"], third["trees_fitted"], third["reported"])
    assert found["trees_fitted"] == min(5, found["best_iteration"] + 3)

    customers = scoring.score_ledger_customers(spark, sf001).collect()
    profiled = spark.read.parquet(f"{sf001}/customer_profiles.parquet").count()
    assert len({r["customer_id"] for r in customers}) == len(customers) == profiled
    assert all(0 <= r["stress_probability"] <= 1 for r in customers)


@pytest.fixture
def fitted(monkeypatch):
    """Names of the models in the order of their fits."""
    names, fit = [], scoring.fit_boosted
    monkeypatch.setattr(scoring, "fit_boosted", lambda train, config, *rest, **named: names.append(config.name) or fit(train, config, *rest, **named))
    return names


def test_learning_curve_fits_only_its_own_model(spark, sf001, few_rounds, fitted):
    curve = scoring.boosting_learning_curve(spark, sf001).collect()
    assert fitted == ["m3"]
    assert [r["iteration"] for r in curve] == list(range(len(curve))) and all(r["train_logloss"] > 0 for r in curve)


def test_scores_of_one_model_fit_only_that_model(spark, sf001, few_rounds, fitted, monkeypatch):
    monkeypatch.setattr(scoring, "FULL", [(replace(c, max_depth=3, rounds=3, patience=2, min_rows_per_leaf=1), e) for c, e in scoring.FULL])
    tests = spark.read.parquet(f"{sf001}/test_snapshots.parquet").count()
    for query, names in ((scoring.boosted_sampled_scores, ["model_2"]), (scoring.boosted_early_stop_scores, ["model_2", "model_1"])):
        scores = query(spark, sf001).collect()
        assert fitted == names
        assert len({r["ID"] for r in scores}) == len(scores) == tests
        assert all(0 <= r["probability"] <= 1 and 1 <= r["trees"] <= 3 for r in scores)
    assert scoring.score_full_stack(spark, sf001).count() == tests and len(fitted) == 2
