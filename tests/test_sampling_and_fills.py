"""Feature sampling of boosted trees, median fills, counterparty estimates and permutation importance."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from stresslab import layout
from stresslab.operators.boosting import BoostConfig, fit_boosted, tree_features
from stresslab.operators.ledger import monthly_channel_rollup
from stresslab.plans import baseline, preparation


def test_each_tree_splits_only_on_its_own_features(spark):
    rows = [(Vectors.dense([float((i * k) % 11 - 5) for k in (1, 2, 3, 5)]), float(i % 11 > 5)) for i in range(66)]
    config = BoostConfig("half", max_depth=3, rounds=5, patience=None, row_share=0.9, feature_share=0.5)
    model = fit_boosted(spark.createDataFrame(rows, ["features", "y"]), config)
    for i, tree in enumerate(model.trees):
        used = {int(k) for k in re.findall(r"feature (\d+)", tree.toDebugString)}
        assert used and used <= set(tree_features(config, i, 4))
    assert len({tuple(tree_features(config, i, 4)) for i in range(5)}) > 1


def test_both_snapshot_tables_are_filled(spark, sf001, tmp_path):
    paths = preparation.fill_snapshots_job(spark, sf001, str(tmp_path))
    medians = preparation.fitted_medians(spark.read.parquet(f"{sf001}/train_snapshots.parquet"))
    for name, path in paths.items():
        before, after = spark.read.parquet(f"{sf001}/{name}.parquet"), spark.read.parquet(path)
        assert after.count() == before.count()
        pairs = before.select("ID", F.col("arpu").alias("old")).join(after.select("ID", F.col("arpu").alias("new")), "ID").collect()
        for r in pairs:
            missing = r["old"] is None or not math.isfinite(r["old"])
            assert r["new"] == pytest.approx(medians["arpu"] if missing else r["old"])


def test_estimated_counterparties_are_near_the_exact_counts(spark):
    ledger = spark.range(9000).selectExpr(
        "id AS txn_id", "IF(id < 8000, 'many', IF(id < 8990, 'few', 'none')) AS customer_id", f"'{layout.CHANNEL_NAMES[0]}' AS channel",
        "1D AS amount", "CASE WHEN id < 8000 THEN concat('p', id % 5000) WHEN id < 8990 THEN concat('p', id % 7) END AS counterparty_id",
        "TIMESTAMP '2026-06-10 12:00:00' AS txn_ts")
    got = {r["customer_id"]: r["counterparties"] for r in monthly_channel_rollup(ledger, sketch_bits=14).collect()}
    assert got["few"] == 7 and got["none"] == 0 and got["many"] == pytest.approx(5000, rel=0.05)


def test_unused_inputs_have_no_importance(spark, sf001):
    """An input with a zero coefficient never changes a prediction; the strongest input does."""
    model, valid, _ = baseline.split_fit(spark, sf001)
    fit = model.fit
    strongest = max(range(len(fit.features)), key=lambda j: abs(fit.coefficients[j]))
    alone = [b if j == strongest else 0.0 for j, b in enumerate(fit.coefficients)]
    lone = baseline.Baseline(model.medians, model.cols, model.dummies, model.scale,
                             baseline.LogisticFit(fit.features, alone, 0.0), model.names)
    got = {r["feature"]: r for r in baseline.permutation_importance_table(lone, valid, repeats=3).collect()}
    assert len(got) == len(fit.features)
    name = model.names[fit.features[strongest]]
    assert all(r["importance"] == pytest.approx(0, abs=1e-12) for f, r in got.items() if f != name)
    assert got[name]["importance_std"] > 0
