"""Queries without reference SQL, checked against independent NumPy and pandas computations
and against the laws they promise."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from stresslab import layout
from stresslab.plans import baseline, features, preparation, profiling


@pytest.fixture(scope="module")
def train_pd(sf001):
    return pd.read_parquet(os.path.join(sf001, "train_snapshots.parquet"))


def _finite(series: pd.Series) -> np.ndarray:
    v = series.astype(float).to_numpy()
    return v[np.isfinite(v)]


def test_histograms_match_numpy(spark, sf001, train_pd):
    """Width min(Sturges, Freedman-Diaconis), Sturges alone when the IQR is 0; counts from NumPy."""
    got = profiling.feature_histograms(spark, sf001).toPandas()
    for col in profiling.KEY_COLUMNS:
        x = _finite(train_pd[col])
        rng = x.max() - x.min()
        q75, q25 = np.percentile(x, [75, 25])
        sturges = rng / (np.log2(len(x)) + 1)
        width = min(sturges, 2 * (q75 - q25) * len(x) ** (-1 / 3)) if q75 > q25 else sturges
        k = int(np.ceil(rng / width)) if rng > 0 else 1
        counts, edges = np.histogram(x, bins=k, range=(x.min(), x.max()))
        mine = got[got.column_name == col].sort_values("bin")
        assert len(mine) == len(counts), col
        assert mine["rows"].tolist() == counts.tolist(), col
        assert np.allclose(mine["lower"].to_numpy(), edges[:-1])


def test_density_curves_match_direct_sum(spark, sf001, train_pd):
    got = profiling.feature_density_curves(spark, sf001).toPandas()
    for col in profiling.KEY_COLUMNS:
        x = _finite(train_pd[col])
        if len(x) < 2 or x.std(ddof=1) == 0:
            assert (got.column_name == col).sum() == 0
            continue
        bw = x.std(ddof=1) * len(x) ** (-0.2)
        grid = np.linspace(x.min(), x.max(), 200)
        want = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / bw) ** 2).sum(axis=1) / (len(x) * bw * math.sqrt(2 * math.pi))
        mine = got[got.column_name == col].sort_values("point")
        assert np.allclose(mine["density"].to_numpy(), want, rtol=1e-9, atol=1e-15)
        assert np.allclose(mine["x"].to_numpy(), grid)


def test_trend_statistics_by_hand(spark):
    """Months 1 to 6 of one family: complete, with a gap, with an infinity, and empty."""
    from stresslab.operators.features import month_trend_stats

    inf = math.inf
    rows = [("full", 6.0, 5.0, 4.0, 3.0, 2.0, 1.0), ("gap", None, 4.0, math.nan, 1.0, None, 3.0),
            ("endless", inf, 1.0, 1.0, 1.0, 1.0, 1.0), ("empty", *[None] * 6)]
    table = spark.createDataFrame(rows, "ID string, " + ", ".join(f"m{k}_x double" for k in range(1, 7)))
    got = {r["ID"]: [r[f"x__{s}"] for s in layout.TREND_STATS] for r in month_trend_stats(table).collect()}
    # mean, deviation, least, most, first - last, newer half, older half, their gap, their ratio
    assert got["full"] == pytest.approx([3.5, math.sqrt(3.5), 1, 6, 5, 5, 2, 3, 5 / 3])
    assert got["gap"][:4] == pytest.approx([8 / 3, math.sqrt(7 / 3), 1, 4]) and got["gap"][4] is None
    assert got["gap"][5:] == pytest.approx([4, 2, 2, 4 / 3])
    assert got["endless"] == [inf, None, 1, inf, inf, inf, 1, inf, inf]
    assert got["empty"] == [None] * 9


def test_feature_tables_have_all_rows(spark, sf001):
    t467 = features.feature_table_467(spark, sf001)
    t503 = features.feature_table_503(spark, sf001)
    ids = t467.select("ID").distinct().count()
    assert t467.count() == 468 * ids
    assert t503.count() == 504 * ids


def test_clean_feature_table_is_finite(spark, sf001):
    df = features.clean_feature_table(spark, sf001).toPandas()
    feats = df[(df.feature != layout.LABEL) & df.text.isna()]
    assert np.isfinite(feats["value"].astype(float)).all()
    assert not df[df.feature.isin(layout.CATEGORICAL)]["text"].isna().any()


def test_coerce_laws(spark, sf001, train_pd):
    df = preparation.coerce_numeric_features(spark, sf001).toPandas()
    assert np.isfinite(df["value"]).all()
    arpu = df[df.feature == "arpu"].set_index("ID")["value"]
    raw = train_pd.set_index("ID")["arpu"].astype(float)
    keep = np.isfinite(raw)
    assert np.allclose(arpu.reindex(raw.index)[keep], raw[keep])
    assert set(df[df.feature == "gender"]["value"].unique()) <= {0.0, 1.0}


def test_stratified_split_laws(spark, sf001, train_pd):
    split = preparation.stratified_holdout_split(spark, sf001).toPandas()
    n = len(train_pd)
    assert len(split) == n and split.ID.is_unique
    valid = split[split.split == "valid"]
    assert len(valid) == -(-n // 5)
    for label, count in train_pd[layout.LABEL].value_counts().items():
        assert abs((valid.label == label).sum() - 0.2 * count) <= 1
    again = preparation.stratified_holdout_split(spark, sf001).toPandas()
    assert split.sort_values("ID").split.tolist() == again.sort_values("ID").split.tolist()


def test_validate_schema_laws(spark, sf001):
    rows = profiling.validate_snapshot_schema(spark, sf001).toPandas()
    train = rows[rows.table_name == "train_snapshots"]
    assert train.present.all() and train.type_ok.all()
    test_label = rows[(rows.table_name == "test_snapshots") & (rows.column_name == layout.LABEL)]
    assert len(test_label) == 1 and not test_label.present.iloc[0]


def test_baseline_coefficients_are_the_optimum(spark, sf001):
    """The fitted coefficients solve the penalised weighted problem (Newton's method in NumPy)."""
    fit = baseline.full_fit(spark, sf001)
    train = spark.read.parquet(os.path.join(sf001, "train_snapshots.parquet"))
    z = fit.standardized(train, [layout.LABEL]).toPandas()
    y = z.pop(layout.LABEL).to_numpy().astype(float)
    x = np.column_stack([z[c].to_numpy() for c in fit.scale] + [np.ones(len(z))])
    n1 = y.sum()
    w = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * (len(y) - n1)))
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        grad = x.T @ (w * (p - y)) + beta
        hess = (x * (w * p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1])
        beta -= np.linalg.solve(hess, grad)
    mine = np.array(list(fit.fit.coefficients) + [fit.fit.intercept])
    assert np.allclose(mine, beta, rtol=1e-3, atol=1e-5)
