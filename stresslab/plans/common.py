"""Shared loading for the jobs."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from stresslab import layout
from stresslab.operators.features import union_snapshots
from stresslab.session import folder_state
from stresslab.sources.tables import read_snapshots, read_table

T = TypeVar("T")
_KEPT: dict[tuple, object] = {}


def kept(spark: SparkSession, data_dir: str, job: str, build: Callable[[], T]) -> T:
    """The result of ``build``, kept for as long as the Spark application and the tables of the folder stay the same."""
    key = (spark.sparkContext.applicationId, data_dir, folder_state(spark, data_dir), job)
    if key not in _KEPT:
        _KEPT[key] = build()
    return _KEPT[key]


def snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Labelled and unlabelled snapshots, read with the dictionary's declared schema."""
    return read_snapshots(spark, data_dir)


def all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = snapshots(spark, data_dir)
    return union_snapshots(train, test)


def stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table with the types it was stored with."""
    return read_table(spark, data_dir, name)


def numeric_features(train: DataFrame) -> list[str]:
    """The numeric feature columns of the labelled snapshots (177 for the full layout)."""
    return [f.name for f in train.schema.fields
            if f.name not in (layout.ID, layout.LABEL) and f.dataType.simpleString() != "string"]
