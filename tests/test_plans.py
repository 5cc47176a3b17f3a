"""Scale properties: plans stay in the JVM, and results do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stresslab import layout
from stresslab.operators import ledger as L
from stresslab.operators import metrics as M
from stresslab.operators import prep as P
from stresslab.operators.ranking import percentile_rank
from stresslab.plans import features, ledger, preparation, profiling

JVM_ONLY = [
    ledger.monthly_channel_rollup, ledger.daily_average_balance, ledger.activity_rate_90d,
    features.feature_table_503, features.net_flow_decliners, preparation.impute_train_medians,
    preparation.ordinal_codes, profiling.table_profile, profiling.top_missing_columns,
]


@pytest.mark.parametrize("query", JVM_ONLY, ids=[q.__name__ for q in JVM_ONLY])
def test_no_python_in_plan(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_balances_are_shuffled_once_and_cells_as_narrow_rows(spark):
    balances = spark.createDataFrame([("a", "2026-06-01", 2.0, "2026-06-02"), ("a", "2026-06-01", 4.0, "2026-06-03"), ("a", "2026-06-02", 8.0, "2026-06-03")],
                                     "customer_id string, balance_date string, balance double, recorded_at string")
    means = L.daily_average_balance(balances.selectExpr("customer_id", "CAST(balance_date AS DATE) balance_date", "balance", "recorded_at"))
    assert means.select("customer_id", "m1_daily_avg_bal").collect() == [("a", 6.0)]
    assert means._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    rollup = spark.createDataFrame([("a", 1, layout.CHANNEL_NAMES[0], 3, 9.0, 5.0, 2)], "customer_id string, month_idx int, channel string, "
                                   "volume bigint, total_value double, highest_amount double, counterparties bigint")
    plan = L.behaviour_cells(rollup)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.rindex("Aggregate") < plan.index("Exchange hashpartitioning")


def test_results_do_not_depend_on_partitioning(spark, sf001):
    train = spark.read.parquet(f"{sf001}/train_snapshots.parquet").select(
        "ID", "liquidity_stress_next_30d", F.coalesce(F.col("m1_daily_avg_bal"), F.lit(0.0)).alias("s"))
    one, many = train.coalesce(1), train.repartition(7, "ID")
    ranks = [sorted(percentile_rank(df, "s", "pr").select("ID", "pr").collect()) for df in (one, many)]
    assert ranks[0] == ranks[1]
    aucs = [M.roc_auc(df, "liquidity_stress_next_30d", "s").first()["auc_num"] for df in (one, many)]
    assert aucs[0] == aucs[1]
    splits = [sorted(P.stratified_split(df, "liquidity_stress_next_30d").select("ID", "split").collect())
              for df in (one, many)]
    assert splits[0] == splits[1]
