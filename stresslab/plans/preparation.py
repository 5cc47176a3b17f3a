"""Preparation jobs: coercion, medians, encodings, scaling, weights, split, alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslab import layout
from stresslab.operators import prep as P
from stresslab.operators.features import to_long, union_snapshots
from stresslab.functions.trend import q
from stresslab.operators.profile import missing_by_column
from stresslab.plans.common import numeric_features, snapshots, stored
from stresslab.sources.sinks import write_table


def coerce_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every train feature as a number (text that is not a numeral becomes 0), the label copied."""
    train, _ = snapshots(spark, data_dir)
    features = [c for c in train.columns if c not in (layout.ID, layout.LABEL)]
    coerced = P.coerce_numeric(train, features)
    return to_long(coerced, layout.ID, text_col=None)


def fitted_medians(train: DataFrame) -> dict[str, float | None]:
    """Exact train medians of the numeric features (one small row per column)."""
    cols = numeric_features(train)
    return {r["column_name"]: r["median"] for r in P.exact_medians(train, cols).collect()}


def impute_train_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact train medians, and how many cells each table receives."""
    train, test = snapshots(spark, data_dir)
    cols = numeric_features(train)
    med = P.exact_medians(train, cols)
    miss_train = P.missing_counts(train, cols).withColumnRenamed("missing", "filled_train")
    miss_test = P.missing_counts(test, cols).withColumnRenamed("missing", "filled_test")
    out = med.join(miss_train, "column_name").join(miss_test, "column_name")
    filled = F.col("median").isNotNull()
    return out.select("column_name", "median",
                      F.when(filled, F.col("filled_train")).otherwise(F.lit(0)).cast("bigint").alias("filled_train"),
                      F.when(filled, F.col("filled_test")).otherwise(F.lit(0)).cast("bigint").alias("filled_test"))


def fill_snapshots_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write both snapshot tables with missing numeric cells filled by the train medians."""
    train, test = snapshots(spark, data_dir)
    medians = fitted_medians(train)
    return {name: write_table(P.impute(df, medians), f"{out_dir}/{name}")
            for name, df in (("train_snapshots", train), ("test_snapshots", test))}


def approx_train_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = snapshots(spark, data_dir)
    return P.approx_medians(train, numeric_features(train))


def ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = snapshots(spark, data_dir)
    levels = P.category_levels(train, layout.CATEGORICAL, fill=P.UNKNOWN)
    return P.ordinal_encode(union_snapshots(train, test), levels, layout.CATEGORICAL)


def one_hot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = snapshots(spark, data_dir)
    dummies = P.one_hot_levels(train, layout.CATEGORICAL)
    wide = P.one_hot(union_snapshots(train, test), dummies, [layout.ID])
    names = dict(zip(P.dummy_columns(dummies), [P.dummy_name(c, v) for c, v in dummies]))
    return to_long(wide, layout.ID, text_col=None, feature_col="dummy", names=names).select(
        layout.ID, "dummy", F.col("value").cast("int").alias("value"))


def model_matrix(df: DataFrame, medians: dict[str, float | None], cols: list[str], dummies: list[tuple[str, str]],
                 keep: list[str]) -> DataFrame:
    """Numeric inputs with fitted medians, then 0/1 dummies (internal names); the kept columns first."""
    imputed = P.impute(df.select(*keep, *cols, *layout.CATEGORICAL), {c: medians.get(c) for c in cols})
    return P.one_hot(imputed, dummies, [*keep, *cols], dtype="double")


def input_names(cols: list[str], dummies: list[tuple[str, str]]) -> dict[str, str]:
    """Display name of every model-matrix column."""
    out = {c: c for c in cols}
    out.update(zip(P.dummy_columns(dummies), [P.dummy_name(c, v) for c, v in dummies]))
    return out


def standard_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = snapshots(spark, data_dir)
    medians = fitted_medians(train)
    cols = numeric_features(train)
    dummies = P.one_hot_levels(train, layout.CATEGORICAL)
    matrix = model_matrix(train, medians, cols, dummies, [layout.ID])
    names = input_names(cols, dummies)
    stats = P.scaler_stats(matrix, [c for c in matrix.columns if c != layout.ID])
    lookup = spark.createDataFrame(list(names.items()), "column_name string, shown string")
    return stats.join(F.broadcast(lookup), "column_name").select(
        F.col("shown").alias("column_name"), "mean", "std_pop", "scale")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = snapshots(spark, data_dir)
    return P.class_weights(train, layout.LABEL)


def target_statistics_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed label means per categorical level: out of fold for train rows, full-train for test rows."""
    train, test = snapshots(spark, data_dir)
    return P.target_encode(train, test, layout.CATEGORICAL, layout.LABEL)


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = snapshots(spark, data_dir)
    split = P.stratified_split(train.select(layout.ID, layout.LABEL), layout.LABEL, seed=42)
    return split.select(layout.ID, F.col(layout.LABEL).cast("int").alias("label"), "split")


def column_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = stored(spark, data_dir, "train_snapshots"), stored(spark, data_dir, "test_snapshots")
    rows = P.column_alignment(train.columns, test.columns)
    return spark.createDataFrame(rows, "column_name string, in_train boolean, in_test boolean, action string")


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    train = stored(spark, data_dir, "train_snapshots")
    return spark.createDataFrame(P.column_roles(train), "column_name string, position int, role string")


def unseen_test_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    from stresslab.operators.profile import unseen_levels

    train, test = snapshots(spark, data_dir)
    return unseen_levels(train, test, layout.CATEGORICAL)


def score_template(spark: SparkSession, data_dir: str, default: float = 0.5) -> DataFrame:
    """Every test ID with both score columns set to ``default``."""
    _, test = snapshots(spark, data_dir)
    return test.select(layout.ID, F.lit(default).alias(layout.SCORE_LOGLOSS), F.lit(default).alias(layout.SCORE_RAUC))


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = snapshots(spark, data_dir)
    return missing_by_column(train)


# Reference SQL (DuckDB) stating what the preparation queries return, for tests.
def _finite(c: str) -> str:
    v = f"CAST({q(c)} AS DOUBLE)"
    return f"CASE WHEN {v} IS NULL OR isnan({v}) OR isinf({v}) THEN NULL ELSE {v} END"


_NUMERIC = [c for c in layout.snapshot_feature_columns() if c not in layout.CATEGORICAL]
EXACT_MEDIANS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT median({_finite(c)}) FROM train_snapshots) AS median, "
    f"(SELECT CAST(count(*) FILTER (WHERE {_finite(c)} IS NULL) AS BIGINT) FROM train_snapshots) AS miss_train, "
    f"(SELECT CAST(count(*) FILTER (WHERE {_finite(c)} IS NULL) AS BIGINT) FROM test_snapshots) AS miss_test"
    for c in _NUMERIC)
TRAIN_MEDIANS_SQL = (f"SELECT column_name, median, CASE WHEN median IS NULL THEN 0 ELSE miss_train END AS filled_train, "
                     f"CASE WHEN median IS NULL THEN 0 ELSE miss_test END AS filled_test FROM ({EXACT_MEDIANS_SQL})")

CLASS_WEIGHTS_SQL = f"""
SELECT CAST({layout.LABEL} AS INTEGER) AS label, count(*) AS rows,
       (SELECT count(*) FROM train_snapshots) / (2.0 * count(*)) AS weight
FROM train_snapshots GROUP BY 1
"""

_SNAPSHOT_UNION = "SELECT * FROM train_snapshots UNION ALL BY NAME SELECT * FROM test_snapshots"
_LEVELS = " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS column_name, coalesce({c}, 'Unknown') AS level FROM train_snapshots"
    for c in layout.CATEGORICAL)
ORDINAL_CODES_SQL = f"""
WITH levels AS (
  SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS INTEGER) AS code
  FROM ({_LEVELS})),
counts AS (SELECT column_name, CAST(count(*) AS INTEGER) AS n FROM levels GROUP BY column_name)
SELECT ID, {", ".join(
    f"coalesce((SELECT code FROM levels l WHERE l.column_name = '{c}' AND l.level = coalesce(s.{c}, 'Unknown')), "
    f"(SELECT n FROM counts WHERE column_name = '{c}')) AS {c}" for c in layout.CATEGORICAL)}
FROM ({_SNAPSHOT_UNION}) s
"""

_DUMMY_LEVELS = " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS level FROM train_snapshots WHERE {c} IS NOT NULL"
    for c in layout.CATEGORICAL)
_CELLS = " UNION ALL ".join(f"SELECT ID, '{c}' AS column_name, {c} AS value FROM ({_SNAPSHOT_UNION})"
                            for c in layout.CATEGORICAL)
ONE_HOT_SQL = f"""
WITH levels AS (
  SELECT column_name, level, row_number() OVER (PARTITION BY column_name ORDER BY level) AS r FROM ({_DUMMY_LEVELS})),
cells AS ({_CELLS})
SELECT c.ID, l.column_name || '_' || l.level AS dummy, CAST(coalesce(c.value = l.level, false) AS INTEGER) AS value
FROM cells c JOIN levels l ON c.column_name = l.column_name AND l.r > 1
"""

UNSEEN_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS level, count(*) AS test_rows FROM test_snapshots "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM train_snapshots WHERE {c} IS NOT NULL) GROUP BY {c}"
    for c in layout.CATEGORICAL)

SCORE_TEMPLATE_SQL = "SELECT ID, 0.5::DOUBLE AS TargetLogLoss, 0.5::DOUBLE AS TargetRAUC FROM test_snapshots"

_NUMERAL_SQL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _coerced(c: str) -> str:
    if c in layout.CATEGORICAL:
        t = f"regexp_replace({q(c)}, '^\\s+|\\s+$', '', 'g')"
        v = f"CASE WHEN regexp_full_match({t}, '{_NUMERAL_SQL}') THEN TRY_CAST({t} AS DOUBLE) END"
    else:
        v = f"CAST({q(c)} AS DOUBLE)"
    return f"CASE WHEN {v} IS NULL OR isnan({v}) OR isinf({v}) THEN 0 ELSE {v} END"


COERCED_FEATURES_SQL = " UNION ALL ".join(
    [f"SELECT ID, '{c}' AS feature, {_coerced(c)} AS value FROM train_snapshots" for c in layout.snapshot_feature_columns()]
    + [f"SELECT ID, '{layout.LABEL}' AS feature, CAST({layout.LABEL} AS DOUBLE) AS value FROM train_snapshots"])

COLUMN_ALIGNMENT_SQL = f"""
WITH a AS (SELECT column_name FROM (DESCRIBE train_snapshots)), b AS (SELECT column_name FROM (DESCRIBE test_snapshots))
SELECT coalesce(a.column_name, b.column_name) AS column_name, a.column_name IS NOT NULL AS in_train,
       b.column_name IS NOT NULL AS in_test,
       CASE WHEN coalesce(a.column_name, b.column_name) = '{layout.LABEL}' THEN 'label'
            WHEN a.column_name IS NOT NULL AND b.column_name IS NOT NULL THEN 'keep'
            WHEN a.column_name IS NOT NULL THEN 'add_zero' ELSE 'drop' END AS action
FROM a FULL OUTER JOIN b ON a.column_name = b.column_name
"""

COLUMN_ROLES_SQL = f"""
SELECT column_name, CAST(position AS INTEGER) AS position,
       CASE WHEN column_name = '{layout.ID}' THEN 'id' WHEN column_name = '{layout.LABEL}' THEN 'label'
            WHEN column_type = 'VARCHAR' THEN 'categorical' ELSE 'numeric' END AS role
FROM (SELECT column_name, column_type, row_number() OVER () - 1 AS position FROM (DESCRIBE train_snapshots))
"""
