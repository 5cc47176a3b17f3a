"""Profiling jobs over the snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stresslab import layout
from stresslab.operators import profile as PR
from stresslab.plans.common import snapshots, stored

# The six columns the baseline job charts.
KEY_COLUMNS = ["arpu", "age", "x_90_d_activity_rate", "m1_daily_avg_bal", "m1_withdraw_total_value",
               "m1_received_total_value"]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = stored(spark, data_dir, "train_snapshots"), stored(spark, data_dir, "test_snapshots")
    return PR.table_profile(train, "train_snapshots").unionByName(PR.table_profile(test, "test_snapshots"))


def top_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.top_missing(stored(spark, data_dir, "train_snapshots"), 20)


def missing_cell_total(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = stored(spark, data_dir, "train_snapshots"), stored(spark, data_dir, "test_snapshots")
    return PR.missing_total(train, "train_snapshots").unionByName(PR.missing_total(test, "test_snapshots"))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = snapshots(spark, data_dir)
    return PR.class_counts(train, layout.LABEL)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = snapshots(spark, data_dir)
    return PR.histograms(train, [c for c in KEY_COLUMNS if c in train.columns])


def feature_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = snapshots(spark, data_dir)
    return PR.density_curves(train, [c for c in KEY_COLUMNS if c in train.columns])


def declared_columns(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    """(column_name, data_type) of the dictionary, in its order (a fixed, small table)."""
    rows = stored(spark, data_dir, "data_dictionary").select("column_name", "data_type").collect()
    return [(r["column_name"], r["data_type"]) for r in rows]


def validate_snapshot_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both snapshot tables, as stored, checked against the dictionary; a missing declared column raises."""
    declared = declared_columns(spark, data_dir)
    train, test = stored(spark, data_dir, "train_snapshots"), stored(spark, data_dir, "test_snapshots")
    return PR.validate_schema(train, "train_snapshots", declared, strict=True).unionByName(
        PR.validate_schema(test, "test_snapshots", declared, strict=True))


# Reference SQL (DuckDB) stating what the profile queries return, for tests.
_TEXT = {layout.ID, *layout.CATEGORICAL}
_TRAIN_COLUMNS = [layout.ID, *layout.snapshot_feature_columns(), layout.LABEL]


def _missing(c: str) -> str:
    if c in _TEXT:
        return f"{c} IS NULL"
    return f"({c} IS NULL OR isnan(CAST({c} AS DOUBLE)))"


CLASS_COUNTS_SQL = f"SELECT CAST({layout.LABEL} AS INTEGER) AS label, count(*) AS rows FROM train_snapshots GROUP BY 1"

TOP_MISSING_SQL = f"""
WITH counts AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)}) AS missing FROM train_snapshots"
    for c in _TRAIN_COLUMNS)})
SELECT column_name, missing, CAST(row_number() OVER (ORDER BY missing DESC, column_name) AS INTEGER) AS position
FROM counts WHERE missing > 0 ORDER BY missing DESC, column_name LIMIT 20
"""

_FEATURES = layout.snapshot_feature_columns()
MISSING_CELLS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) * {len(_FEATURES)} AS BIGINT) AS feature_cells, "
    f"CAST(sum({' + '.join(f'CAST({_missing(c)} AS BIGINT)' for c in _FEATURES)}) AS BIGINT) AS missing_cells FROM {t}"
    for t in ("train_snapshots", "test_snapshots"))


def _stored_type(c: str) -> str:
    if c in _TEXT:
        return "string"
    if c == layout.LABEL:
        return "int"
    if c == "age" or c.endswith("_volume"):
        return "bigint"
    return "double"


def _profile_sql(table: str, columns: list[str]) -> str:
    def filled(c: str) -> str:
        return f"NOT ({_missing(c)})"

    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, {i} AS position, '{_stored_type(c)}' AS spark_type, "
        f"count(*) AS rows, count(*) FILTER (WHERE {filled(c)}) AS non_null FROM {table}"
        for i, c in enumerate(columns))


TABLE_PROFILE_SQL = (_profile_sql("train_snapshots", _TRAIN_COLUMNS) + " UNION ALL "
                     + _profile_sql("test_snapshots", _TRAIN_COLUMNS[:-1]))
