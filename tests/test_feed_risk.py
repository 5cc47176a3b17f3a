"""Risk of raw-feed customers over time and retraining, with a few rounds a model."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from oracle_support import assert_matches, duck
from pyspark.sql import functions as F

from stresslab import layout
from stresslab.operators.ledger import period_bounds, period_index
from stresslab.plans import feed_risk, scoring
from stresslab.plans.common import snapshots


@pytest.fixture(scope="module")
def model(spark, sf001):
    return scoring.fit_snapshot_model(scoring.snapshot_features(snapshots(spark, sf001)[0]), rounds=3)


def test_periods_run_from_the_day_of_the_snapshot(spark):
    def months_back(day: dt.date, date: dt.date):
        later = [k for k in range(1, 7) if day >= period_bounds_of(date, k)]
        return later[0] if later and day < date else None

    def period_bounds_of(date: dt.date, k: int) -> dt.date:
        month = date.year * 12 + date.month - 1 - k
        for day in range(date.day, 0, -1):
            try:
                return dt.date(month // 12, month % 12 + 1, day)
            except ValueError:
                continue

    days = [dt.date(2025, 8, 1) + dt.timedelta(days=i) for i in range(400)]
    frame = spark.createDataFrame([(d,) for d in days], "d date")
    for date in (dt.date(2026, 6, 24), dt.date(2026, 7, 1), dt.date(2026, 3, 31), dt.date(2026, 8, 30)):
        got = {r["d"]: r["k"] for r in frame.select("d", period_index("d", date).alias("k")).collect()}
        assert got == {d: months_back(d, date) for d in days}
        assert period_bounds(date) == (min(d for d in days if got[d]), date)


def test_risk_movement_uses_only_what_was_known(spark, sf001, model, tmp_path):
    moved = feed_risk.risk_movement_job(spark, sf001, str(tmp_path / "out"), model).cache()
    assert moved.columns == ["customer_id", "transactions_before", "transactions_now", "balance_before", "balance_now",
                             "probability_before", "probability_now", "change"]
    for side, day in (("before", "2026-06-24"), ("now", "2026-07-01")):
        found = moved.select("customer_id", F.col(f"transactions_{side}").alias("transactions"), F.col(f"balance_{side}").alias("balance"))
        assert_matches(found, duck(sf001), feed_risk.FEED_MEASURES_SQL.format(day=day), ["customer_id"])
        assert spark.read.parquet(str(tmp_path / "out" / f"scores_{side}")).count() == moved.count()
    rows = moved.collect()
    assert all(0 <= r["probability_now"] <= 1 and r["change"] == r["probability_now"] - r["probability_before"] for r in rows)


def test_retraining_learns_from_the_customers_not_held_out(spark, sf001, model, tmp_path):
    report = {r["model"]: r for r in feed_risk.retraining_job(spark, sf001, str(tmp_path / "out"), model, rounds=3).collect()}
    labelled = snapshots(spark, sf001)[0].count()
    observed = (spark.read.parquet(os.path.join(sf001, "feed_outcomes.parquet"))
                .join(spark.read.parquet(os.path.join(sf001, "customer_profiles.parquet")), "customer_id").count())
    held_out = -(-observed // 5)
    current, retrained = report["current"], report["retrained"]
    assert (current["train_rows"], retrained["train_rows"]) == (labelled, labelled + observed - held_out)
    assert current["held_out"] == retrained["held_out"] == held_out
    assert retrained["selected"] == (retrained["logloss"] < current["logloss"]) and current["selected"] != retrained["selected"]
    scores = spark.read.parquet(str(tmp_path / "out" / "scores"))
    assert scores.columns == ["customer_id", "stress_probability"] and scores.count() >= observed
