"""Exact medians by bracketed selection, densities of narrow kernels and month-wise balance merges."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from stresslab.operators.prep import exact_medians, median_brackets
from stresslab.operators.profile import density_curves
from stresslab.plans.ledger import BALANCE_COLUMNS, month_folders, read_current, upsert_daily_balances_job


def test_medians_of_every_shape(spark):
    rng = random.Random(1)
    columns = {"even": [rng.gauss(0, 5) for _ in range(6000)], "odd": [rng.random() for _ in range(5999)] + [None],
               "tied": [float(rng.choice([0, 0, 0, 1])) for _ in range(6000)], "halves": [0.0] * 3000 + [1.0] * 3000,
               "one": [7.5] + [None] * 5999, "none": [None] * 6000, "tiny": [rng.random() * 1e-7 for _ in range(6000)],
               "odd values": [float("nan"), float("inf"), float("-inf")] * 1000 + [rng.choice([-3.0, 2.0, 9.0]) for _ in range(3000)]}
    table = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{c}` double" for c in columns))
    got = {r["column_name"]: r["median"] for r in exact_medians(table, list(columns)).collect()}
    finite = {c: [x for x in v if x is not None and math.isfinite(x)] for c, v in columns.items()}
    assert got == {c: statistics.median(v) if v else None for c, v in finite.items()}
    _, low, high = median_brackets(table, ["even"])["even"]
    assert sum(low <= x <= high for x in columns["even"]) < 60  # of 6,000


def test_densities_of_a_narrow_kernel(spark):
    rng = random.Random(2)
    values = [rng.gauss(0, 1) for _ in range(500)] + [1e5]
    spread = statistics.stdev(values)
    curves = density_curves(spark.createDataFrame([(v,) for v in values], "x double"), ["x"], points=4000).collect()
    width, low, high = spread * len(values) ** -0.2, min(values), max(values)
    assert len(curves) == 4000 and sum(r["density"] == 0 for r in curves) > 0
    for r in rng.sample(curves, 50):
        want = sum(math.exp(-0.5 * ((r["x"] - v) / width) ** 2) for v in values) / math.sqrt(2 * math.pi) / len(values) / width
        assert r["density"] == pytest.approx(want, rel=1e-9, abs=1e-300) and low <= r["x"] <= high


def test_merges_rewrite_only_the_months_they_touch(spark, tmp_path):
    def batch(*rows):
        return spark.createDataFrame(rows, "customer_id string, day string, balance double, at string").selectExpr(
            "customer_id", "CAST(day AS DATE) AS balance_date", "balance", "CAST(at AS TIMESTAMP_NTZ) AS recorded_at")
    table = str(tmp_path / "balances")
    assert read_current(spark, table).schema.simpleString() == spark.createDataFrame([], BALANCE_COLUMNS).schema.simpleString()
    first = batch(("a", "2026-01-30", 1.0, "2026-02-01"), ("a", "2026-02-01", 2.0, "2026-02-02"), ("b", "2026-02-01", 5.0, "2026-02-02"))
    later = batch(("a", "2026-02-01", None, "2026-03-01"), ("b", "2026-02-01", 9.0, "2026-01-01"), ("c", "2026-02-03", 4.0, "2026-02-04"))
    upsert_daily_balances_job(spark, first, table)
    before = month_folders(spark, table)
    upsert_daily_balances_job(spark, later, table)
    after = month_folders(spark, table)
    assert after["month=2026-01"] == before["month=2026-01"] and after["month=2026-02"] != before["month=2026-02"]
    want = {("a", "2026-01-30", 1.0), ("a", "2026-02-01", None), ("b", "2026-02-01", 5.0), ("c", "2026-02-03", 4.0)}
    for again in (None, later, first):
        if again is not None:
            upsert_daily_balances_job(spark, again, table)
        rows = [(r["customer_id"], str(r["balance_date"]), r["balance"]) for r in read_current(spark, table).collect()]
        assert len(rows) == 4 and set(rows) == want
