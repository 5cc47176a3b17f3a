"""Snapshot tables are read as they are stored, and probabilities of 0 and 1 keep their loss."""

from __future__ import annotations

import math

import pytest

from stresslab.operators.metrics import log_loss
from stresslab.plans.features import month_families
from stresslab.sources.tables import read_snapshots


@pytest.fixture
def folder(spark, tmp_path):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    write("data_dictionary", [("ID", "string"), ("m1_a", "float64"), ("y", "binary")], "column_name string, data_type string")
    write("train_snapshots", [("a", 1.0, 1, 2.0, 3.0, 4.0)], "ID string, m1_a double, y int, m2_a double, m3_a double, M4_a double")
    write("test_snapshots", [("b",)], "ID string")
    return str(tmp_path)


def test_absent_column_is_an_error(spark, folder):
    with pytest.raises(ValueError, match="test_snapshots lacks declared columns: m1_a"):
        read_snapshots(spark, folder, label="y")


def test_undeclared_family_is_listed(spark, folder):
    assert [tuple(r) for r in month_families(spark, folder).collect()] == [("a", [1, 2, 3], ["m1_a", "m2_a", "m3_a"])]


def test_certain_mistake_has_a_finite_loss(spark):
    rows = spark.createDataFrame([(1, 0.0), (0, 0.5)], "y int, p double")
    assert log_loss(rows, "y", "p").first()["logloss"] == pytest.approx((52 * math.log(2) + math.log(2)) / 2)
