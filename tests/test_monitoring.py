"""Late arrivals against SQL; drift, calibration, positions and backtests against hand-worked or brute-force results."""

from __future__ import annotations

import os

import pytest

from oracle_support import assert_matches, duck
from pyspark.sql import functions as F
from stresslab.operators.monitoring import calibration, decile_backtest, drift
from stresslab.operators.models import risk_drivers
from stresslab.operators.ranking import row_positions
from stresslab.plans import monitoring


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_arrivals_match_sql(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    assert_matches(monitoring.ledger_late_arrivals(spark, data_dir), duck(data_dir), monitoring.LATE_ARRIVALS_SQL, ["month_idx"])


def test_drift_distances(spark):
    schema = "a double, t string, e double"
    inf, nan = float("inf"), float("nan")
    base = spark.createDataFrame([(1.0, "x", None), (2.0, "x", None), (inf, "y ", nan), (None, None, None)], schema)
    same = base.unionByName(base)
    moved = spark.createDataFrame([(1.0000001, "x", 1.0), (1.0, "z", 1.0), (nan, "z", None), (None, "", 2.0)], schema)
    rows = {(r["population"], r["feature"]): r for r in drift(base, {"same": same, "moved": moved}, ["a", "t", "e"], ["t"]).collect()}
    assert len(rows) == 6
    assert rows["same", "a"]["distance"] == 0 and rows["same", "t"]["distance"] == pytest.approx(0)
    assert rows["same", "e"]["distance"] is None and rows["moved", "e"]["distance"] is None
    assert rows["moved", "e"]["missing_train"] == 1 and rows["moved", "e"]["missing_scored"] == 0.25
    assert rows["moved", "a"]["distance"] == pytest.approx(2 / 3) and rows["moved", "a"]["missing_scored"] == 0.5
    assert rows["moved", "t"]["distance"] == pytest.approx((abs(2 / 3 - 1 / 4) + 1 / 3 + 2 / 4 + 1 / 4) / 2)


def test_calibration_keeps_null_and_raw_levels(spark):
    df = spark.createDataFrame([("A", 1, 0.5), ("A", 0, 0.7), ("a", 1, 0.2), (None, 0, 0.1)], "g string, y int, p double")
    rows = {r["g"]: r for r in calibration(df, "g", "y", "p").collect()}
    assert set(rows) == {"A", "a", None}
    assert rows["A"]["gap"] == pytest.approx(0.1) and rows["a"]["gap"] == pytest.approx(-0.8)


def test_positions_follow_the_order_over_many_partitions(spark):
    df = spark.range(0, 5000, 1, 13).select("id", (F.col("id") % 7).alias("k"))
    rows = row_positions(df, [F.col("k").desc(), F.col("id").asc()]).collect()
    expected = sorted(((r["k"], r["id"]) for r in rows), key=lambda r: (-r[0], r[1]))
    assert [(r["k"], r["id"]) for r in sorted(rows, key=lambda r: r["position"])] == expected
    assert sorted(r["position"] for r in rows) == list(range(1, 5001))


def test_risk_drivers_list_positive_terms_in_order(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0, -1.0), ("b", -1.0, 0.0, 3.0), ("c", 4.0, 1.0, -2.0)], "ID string, x double, y double, z double")
    rows = risk_drivers(df, "ID", {"x": ("x", 1.0), "y": ("balance", 0.5), "z": ("z", -2.0)}, top=2).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("a", 1, "z", 2.0), ("a", 2, "balance", 1.0), ("c", 1, "x", 4.0), ("c", 2, "z", 4.0)]


def test_backtest_deciles(spark):
    people = [(f"c{i:02d}", round(0.9 - (i // 3) * 0.05, 2), int(i in (0, 2, 5, 20))) for i in range(23)]
    df = spark.createDataFrame(people, "id string, p double, y int")
    rows = sorted(decile_backtest(df, "id", "p", "y").collect(), key=lambda r: r["decile"])
    groups: dict[int, list] = {}
    for i, person in enumerate(sorted(people, key=lambda r: (-r[1], r[0])), start=1):
        groups.setdefault(-(-10 * i // 23), []).append(person[2])
    assert [(r["decile"], r["customers"], r["stressed"]) for r in rows] == [(d, len(g), sum(g)) for d, g in sorted(groups.items())]
    assert rows[-1]["captured"] == 1 and all(a["captured"] <= b["captured"] for a, b in zip(rows, rows[1:]))
    wins = sum((a[1] > b[1]) + (a[1] == b[1]) / 2 for a in people if a[2] for b in people if not b[2])
    assert rows[0]["auc"] == pytest.approx(wins / (4 * 19))
