"""Small inputs with values worked out by hand from the definitions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from stresslab.operators import metrics as M
from stresslab.operators import prep as P
from stresslab.operators.features import flow_exprs, trend_blocks
from stresslab.operators.ranking import percentile_rank

NAN = float("nan")
INF = float("inf")


def _family_frame(spark, rows):
    cols = [f"m{k}_x" for k in range(1, 7)]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, " + ", ".join(f"{c} double" for c in cols)), cols


def test_trend_statistics(spark):
    rows = [
        (60.0, 50.0, 40.0, 30.0, 20.0, 10.0),
        (0.0,) * 6,
        (None, 4.0, None, -2.0, None, -4.0),
        (7.0, None, None, None, None, None),
        (None,) * 6,
    ]
    df, cols = _family_frame(spark, rows)
    out, names = trend_blocks(df, [("x", cols)])
    got = {r["id"]: r for r in out.select("id", *names).collect()}
    expected = [
        (35, 18.708287, 10, 60, 50, 50, 20, 30, 2.380952),
        (0, 0, 0, 0, 0, 0, 0, 0, 0),
        (-0.666667, 4.163332, -4, 4, None, 4, -3, 7, 1),
        (7, None, 7, 7, None, 7, None, None, None),
        (None,) * 9,
    ]
    for i, exp in enumerate(expected):
        for name, value in zip(names, exp):
            v = got[i][name]
            if value is None:
                assert v is None, (i, name, v)
            else:
                assert v == pytest.approx(value, abs=1e-6), (i, name, v)


def test_nan_is_missing_and_infinity_follows_ieee(spark):
    df, cols = _family_frame(spark, [(NAN, 1.0, 3.0, INF, -INF, None)])
    out, names = trend_blocks(df, [("x", cols)])
    r = out.first()
    assert r["x__mean6"] is None
    assert r["x__max6"] == INF and r["x__min6"] == -INF
    assert r["x__recent3_mean"] == 2.0
    assert r["x__old3_mean"] is None


def test_short_families_and_high_months_are_ignored(spark):
    from stresslab.operators.families import month_families

    fams = month_families(["m1_a", "m2_a", "m1_b", "m2_b", "m3_b", "m7_b", "m10_b", "m4_c", "m5_c", "m6_c"])
    assert [(f, m) for f, m, _ in fams] == [("b", [1, 2, 3]), ("c", [4, 5, 6])]


def test_flows(spark):
    from stresslab import layout

    cols = [f"m1_{c}_total_value" for c in layout.CHANNEL_NAMES]
    rows = [
        {"transfer_from_bank": 100.0, "received": 50.0, "deposit": None, "paybill": 20.0, "merchantpay": 30.0,
         "mm_send": 0.0, "withdraw": 49.0},
        {"transfer_from_bank": 10.0, "received": 0.0, "deposit": 0.0, "paybill": 0.0, "merchantpay": 0.0,
         "mm_send": 0.0, "withdraw": 0.0},
        {c: None for c in layout.CHANNEL_NAMES},
    ]
    data = [tuple(r[c] for c in layout.CHANNEL_NAMES) for r in rows]
    df = spark.createDataFrame(data, ", ".join(f"{c} double" for c in cols))
    exprs = flow_exprs(df.columns)
    out = df.selectExpr(*[f"{e} AS `{n}`" for n, e in exprs]).collect()
    assert [(r["m1_net_total_value"], r["m1_inflow_to_outflow_value_ratio"]) for r in out] == [
        (51.0, 1.5), (10.0, 10.0), (0.0, 0.0)]


def test_cleaning(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([(1.5,), (NAN,), (INF,), (-INF,), (None,)], "x double")
    assert [r[0] for r in P.zero_non_finite_columns(df, ["x"]).collect()] == [1.5, 0.0, 0.0, 0.0, 0.0]
    text = spark.createDataFrame([("1e3",), (" 2 ",), ("F",), ("1d",), ("",)], T.StructType([T.StructField("t", T.StringType())]))
    assert [r[0] for r in P.coerce_numeric(text, ["t"]).collect()] == [1000.0, 2.0, 0.0, 0.0, 0.0]
    med = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert P.exact_medians(med, ["x"]).first()["median"] == 2.5


def test_one_hot_levels_from_train_only(spark):
    train = spark.createDataFrame([("1", "b"), ("2", None), ("3", "a"), ("4", "c")], "ID string, k string")
    test = spark.createDataFrame([("5", "z")], "ID string, k string")
    dummies = P.one_hot_levels(train, ["k"])
    assert dummies == [("k", "b"), ("k", "c")]
    got = {r["ID"]: tuple(r[1:]) for r in P.one_hot(train.unionByName(test), dummies, ["ID"]).collect()}
    assert got == {"1": (1, 0), "2": (0, 0), "3": (0, 0), "4": (0, 1), "5": (0, 0)}


SCORES = [
    (1, 0, 0.1, 0.2, 0.3), (2, 0, 0.4, 0.1, 0.2), (3, 1, 0.4, 0.7, 0.5), (4, 0, 0.2, 0.5, 0.6),
    (5, 1, 0.8, 0.4, 0.7), (6, 0, 0.6, 0.3, 0.1), (7, 1, 0.3, 0.6, 0.4), (8, 1, 0.9, 0.8, 0.5),
]


@pytest.fixture()
def scores(spark):
    return spark.createDataFrame(SCORES, "id int, y int, p1 double, p2 double, p3 double")


def test_percentile_rank_ties(scores):
    got = {r["id"]: r["pr"] for r in percentile_rank(scores, "p1", "pr").collect()}
    assert got == {1: 0.125, 2: 0.5625, 3: 0.5625, 4: 0.25, 5: 0.875, 6: 0.75, 7: 0.375, 8: 1.0}


def test_auc_logloss_confusion(scores):
    for s, auc, ll in (("p1", 0.78125, 0.525549), ("p2", 0.9375, 0.423158), ("p3", 0.8125, 0.532591)):
        r = M.auc_and_logloss(scores, "y", s).first()
        assert r["auc"] == pytest.approx(auc, abs=1e-12)
        assert r["logloss"] == pytest.approx(ll, abs=1e-6)
    pred = scores.withColumn("pred", (F.col("p1") >= 0.5).cast("int"))
    cm = {(r["actual"], r["predicted"]): r["rows"] for r in M.confusion_matrix(pred, "y", "pred").collect()}
    assert cm == {(0, 0): 3, (0, 1): 1, (1, 0): 2, (1, 1): 2}


def test_classification_report_zero_division(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0)], "y int, pred int")
    rows = {r["row"]: r for r in M.classification_report(df, "y", "pred").collect()}
    assert rows["1"]["precision"] == 0.0 and rows["1"]["f1"] == 0.0
    assert rows["accuracy"]["f1"] == pytest.approx(2 / 3) and rows["accuracy"]["precision"] is None
    assert rows["weighted avg"]["support"] == 3
    assert not math.isnan(rows["macro avg"]["f1"])
