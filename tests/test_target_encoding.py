"""Out-of-fold label statistics of categories, against plain Python. The rows are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stresslab.operators import prep as P


@pytest.mark.parametrize("lookup_bytes", [P.LOOKUP_BYTES, 0])
def test_encodings_leave_out_the_rows_own_fold(spark, monkeypatch, lookup_bytes):
    monkeypatch.setattr(P, "LOOKUP_BYTES", lookup_bytes)
    rng = random.Random(5)
    rows = [(f"c{i}", rng.choice(["a", "b", "", None]), int(rng.random() < 0.3)) for i in range(80)]
    train = spark.createDataFrame(rows, "ID string, kind string, y int")
    new = spark.createDataFrame([("n1", "a"), ("n2", None), ("n3", "never seen")], "ID string, kind string")
    fold = {r[0]: r[1] for r in train.select("ID", P._fold("ID", 42, 5).alias("fold")).collect()}
    prior = sum(y for *_, y in rows) / len(rows)

    def encoded(kind, left_out=None):
        labels = [y for i, k, y in rows if k == kind and fold[i] != left_out]
        return (sum(labels) + prior) / (len(labels) + 1)

    found = {r["ID"]: r["encoded"] for r in P.target_encode(train, new, ["kind"], "y").select("ID", F.col("encoded")).collect()}
    want = {i: encoded(k, fold[i]) for i, k, _ in rows} | {"n1": encoded("a"), "n2": encoded(None), "n3": prior}
    assert found == pytest.approx(want)
