"""Each query with a reference SQL statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from oracle_support import assert_matches, duck
from stresslab.plans import features, ledger, preparation, profiling

CASES = [
    (ledger.ledger_quarantine_summary, ledger.QUARANTINE_COUNTS_SQL, ["reason"]),
    (ledger.monthly_channel_rollup, ledger.CHANNEL_ROLLUP_SQL, ["customer_id", "month_idx", "channel"]),
    (ledger.activity_rate_90d, ledger.ACTIVITY_RATE_SQL, ["customer_id"]),
    (ledger.upsert_daily_balances, ledger.CURRENT_BALANCES_SQL, ["customer_id", "balance_date"]),
    (ledger.daily_average_balance, ledger.DAILY_AVERAGE_BALANCE_SQL, ["customer_id"]),
    (features.flow_features, features.FLOW_FEATURES_SQL, ["ID"]),
    (features.net_flow_decliners, features.NET_FLOW_DECLINERS_SQL, ["ID"]),
    (features.fill_unknown_categories, features.FILLED_CATEGORIES_SQL, ["ID"]),
    (features.month_families, features.MONTH_FAMILIES_SQL, ["family"]),
    (preparation.impute_train_medians, preparation.TRAIN_MEDIANS_SQL, ["column_name"]),
    (preparation.class_weights, preparation.CLASS_WEIGHTS_SQL, ["label"]),
    (preparation.ordinal_codes, preparation.ORDINAL_CODES_SQL, ["ID"]),
    (preparation.one_hot_indicators, preparation.ONE_HOT_SQL, ["ID", "dummy"]),
    (preparation.unseen_test_levels, preparation.UNSEEN_LEVELS_SQL, ["column_name", "level"]),
    (preparation.score_template, preparation.SCORE_TEMPLATE_SQL, ["ID"]),
    (profiling.class_counts, profiling.CLASS_COUNTS_SQL, ["label"]),
    (profiling.top_missing_columns, profiling.TOP_MISSING_SQL, ["column_name"]),
    (profiling.missing_cell_total, profiling.MISSING_CELLS_SQL, ["table_name"]),
    (profiling.table_profile, profiling.TABLE_PROFILE_SQL, ["table_name", "column_name"]),
    (preparation.coerce_numeric_features, preparation.COERCED_FEATURES_SQL, ["ID", "feature"]),
    (preparation.column_alignment, preparation.COLUMN_ALIGNMENT_SQL, ["column_name"]),
    (preparation.column_roles, preparation.COLUMN_ROLES_SQL, ["column_name"]),
]


@pytest.mark.parametrize("query, sql, keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, query, sql, keys, scale):
    import os

    data_dir = os.path.join(data_root, scale) if os.path.isdir(os.path.join(data_root, scale)) else None
    if data_dir is None:
        pytest.skip(f"no {scale} tables")
    assert_matches(query(spark, data_dir), duck(data_dir), sql, keys) >= 0
