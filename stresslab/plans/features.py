"""Feature jobs over the snapshot tables: families, flows, trend statistics, feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stresslab import layout
from stresslab.functions.columns import zero_non_finite_sql
from stresslab.functions.trend import q
from stresslab.operators import features as FE
from stresslab.operators.families import family_table
from stresslab.operators.prep import UNKNOWN as P_UNKNOWN
from stresslab.operators.prep import fill_categorical
from stresslab.operators.profile import numeric_quality
from stresslab.plans.common import all_snapshots, snapshots, stored


def month_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return family_table(spark, stored(spark, data_dir, "train_snapshots"))


def month_trend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = FE.month_trend_stats(all_snapshots(spark, data_dir))
    return FE.to_long(wide, layout.ID, text_col=None)


def flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.flow_features(all_snapshots(spark, data_dir))


def flow_trend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    out = FE.flow_trend_stats(all_snapshots(spark, data_dir))
    order = [f"{s}__{t}" for s in ("net_total_value", "inflow_to_outflow_value_ratio", "net_volume",
                                   "inflow_to_outflow_volume_ratio") for t in layout.TREND_STATS]
    return out.select(layout.ID, *order)


def feature_table(spark: SparkSession, data_dir: str, flow_trends: bool) -> DataFrame:
    """The wide feature table of train and test rows together (label NULL for test rows)."""
    return FE.build_features(all_snapshots(spark, data_dir), flow_trends=flow_trends)


def feature_table_467(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.to_long(feature_table(spark, data_dir, False), layout.ID, layout.CATEGORICAL)


def feature_table_503(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.to_long(feature_table(spark, data_dir, True), layout.ID, layout.CATEGORICAL)


def clean_features(wide: DataFrame, categorical: list[str] = layout.CATEGORICAL) -> DataFrame:
    """Missing categories become 'Unknown'; every other feature's NULL, NaN and infinities become 0.

    The id and label are copied.
    """
    keep = {layout.ID, layout.LABEL}
    cats = set(categorical)
    exprs = []
    for c in wide.columns:
        if c in cats:
            exprs.append(f"coalesce(CAST({q(c)} AS STRING), '{P_UNKNOWN}') AS {q(c)}")
        elif c in keep:
            exprs.append(q(c))
        else:
            exprs.append(zero_non_finite_sql(c))
    return wide.selectExpr(*exprs)


def clean_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = clean_features(feature_table(spark, data_dir, True))
    return FE.to_long(wide, layout.ID, layout.CATEGORICAL)


def fill_unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    both = all_snapshots(spark, data_dir)
    return fill_categorical(both.select(layout.ID, *layout.CATEGORICAL), layout.CATEGORICAL)


def net_flow_decliners(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k rows with the lowest net-value recent/old gap (NULL gaps excluded, ties by ID).

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by one merge of k rows per partition.
    """
    stats = FE.flow_trend_stats(all_snapshots(spark, data_dir))
    prefix = "net_total_value__"
    top = (stats.filter(F.col(prefix + "recent_old_gap").isNotNull())
           .select(layout.ID, F.col(prefix + "recent3_mean").alias("recent3_mean"),
                   F.col(prefix + "old3_mean").alias("old3_mean"), F.col(prefix + "recent_old_gap").alias("recent_old_gap"))
           .orderBy("recent_old_gap", layout.ID).limit(k))
    # At most k rows remain, so numbering them in one window is bounded.
    w = Window.partitionBy(F.lit(0)).orderBy("recent_old_gap", layout.ID)
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def engineered_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, infinite, min and max of every numeric feature of the full table over train rows."""
    train, _ = snapshots(spark, data_dir)
    wide = FE.build_features(train, flow_trends=True)
    numeric = [f.name for f in wide.schema.fields
               if f.name not in (layout.ID, layout.LABEL) and f.dataType.simpleString() != "string"]
    long = FE.to_long(wide.select(layout.ID, *numeric), layout.ID, text_col=None)
    quality = numeric_quality(long)
    order = spark.createDataFrame([(c, i) for i, c in enumerate(numeric)], "feature string, position int")
    return F.broadcast(order).join(quality, "feature").orderBy("position").drop("position")


# Reference SQL (DuckDB) stating what the flow queries return, for tests.
def _num(c: str) -> str:
    return f"CASE WHEN isnan(CAST({q(c)} AS DOUBLE)) THEN NULL ELSE CAST({q(c)} AS DOUBLE) END"


def _flow_sql(k: int, measure: str) -> tuple[str, str]:
    ins = " + ".join(f"coalesce({_num(f'm{k}_{c}_{measure}')}, 0)" for c in layout.INFLOW_CHANNELS)
    outs = " + ".join(f"coalesce({_num(f'm{k}_{c}_{measure}')}, 0)" for c in layout.OUTFLOW_CHANNELS)
    return f"(({ins}) - ({outs}))", f"(({ins}) / (abs({outs}) + 1))"


_SNAPSHOTS_SQL = f"SELECT * FROM train_snapshots UNION ALL BY NAME SELECT * FROM test_snapshots"
_FLOW_COLUMNS = []
for _k in layout.PERIODS:
    _nv, _rv = _flow_sql(_k, "total_value")
    _nc, _rc = _flow_sql(_k, "volume")
    _FLOW_COLUMNS += [(f"m{_k}_net_total_value", _nv), (f"m{_k}_inflow_to_outflow_value_ratio", _rv),
                      (f"m{_k}_net_volume", _nc), (f"m{_k}_inflow_to_outflow_volume_ratio", _rc)]

FLOW_FEATURES_SQL = (f"SELECT ID, {', '.join(f'{e} AS {n}' for n, e in _FLOW_COLUMNS)} FROM ({_SNAPSHOTS_SQL})")

NET_FLOW_DECLINERS_SQL = f"""
WITH flows AS ({FLOW_FEATURES_SQL}),
gaps AS (
  SELECT ID, (m1_net_total_value + m2_net_total_value + m3_net_total_value) / 3 AS recent3_mean,
         (m4_net_total_value + m5_net_total_value + m6_net_total_value) / 3 AS old3_mean FROM flows)
SELECT ID, recent3_mean, old3_mean, recent3_mean - old3_mean AS recent_old_gap,
       CAST(row_number() OVER (ORDER BY recent3_mean - old3_mean, ID) AS INTEGER) AS position
FROM gaps WHERE recent3_mean - old3_mean IS NOT NULL
ORDER BY recent_old_gap, ID LIMIT 20
"""

FILLED_CATEGORIES_SQL = (f"SELECT ID, {', '.join(f'coalesce({c}, {chr(39)}Unknown{chr(39)}) AS {c}' for c in layout.CATEGORICAL)} "
                         f"FROM ({_SNAPSHOTS_SQL})")

MONTH_FAMILIES_SQL = r"""
WITH c AS (
  SELECT column_name, CAST(regexp_extract(column_name, '^m([1-6])_(.+)$', 1) AS INTEGER) AS m,
         regexp_extract(column_name, '^m([1-6])_(.+)$', 2) AS family
  FROM (DESCRIBE train_snapshots) WHERE regexp_full_match(column_name, '^m([1-6])_(.+)$'))
SELECT family, list(m ORDER BY m) AS months, list(column_name ORDER BY m) AS column_names
FROM c GROUP BY family HAVING count(*) >= 3
"""
