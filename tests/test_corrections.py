"""Corrections of published snapshots. All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest
from oracle_support import assert_matches, duck

from stresslab.plans import corrections as C

PROFILE = "customer_id string, arpu double, age long, gender string, region string, smartphone string, segment string, earning_pattern string, updated_at timestamp_ntz"
LEDGER = "txn_id long, customer_id string, channel string, amount double, counterparty_id long, txn_ts timestamp_ntz, ingested_at timestamp_ntz, memo string"
BALANCES = "customer_id string, balance_date date, balance double, recorded_at timestamp_ntz"


@pytest.fixture
def feed(spark, tmp_path):
    def rows(values: list[str], schema: str, name: str) -> None:
        names = [c.split()[0] for c in schema.split(", ")]
        typed = [f"CAST({n} AS {c.split()[1]}) AS {n}" for n, c in zip(names, schema.split(", "))]
        (spark.sql(f"SELECT * FROM VALUES {', '.join(values)} AS t({', '.join(names)})").selectExpr(*typed)
         .write.parquet(str(tmp_path / "data" / f"{name}.parquet")))
    rows([f"('{c}', 1, 30, 'F', 'x', 'y', 's', 'e', '2026-01-01')" for c in ("late", "same", "restated", "again")], PROFILE, "customer_profiles")
    old, new = "'2026-06-20 10:00:00'", "'2026-07-02 00:00:00'"
    rows([f"(1, 'late', 'deposit', 10, 5, {old}, {old}, null)", f"(2, 'late', ' Deposit', 30, 6, {old}, {new}, null)",
          f"(3, 'same', 'deposit', 10, 5, {old}, {old}, null)", f"(4, 'again', 'deposit', 10, 5, {old}, {old}, null)",
          f"(4, 'again', 'deposit', 10, 5, {old}, {new}, null)", f"(5, 'stranger', 'deposit', 10, 5, {old}, {new}, null)",
          f"(6, 'same', 'deposit', 10, 5, {new}, {new}, null)"], LEDGER, "txn_ledger")
    rows([f"('restated', '2026-06-01', 8, {old})", f"('restated', '2026-06-01', null, {new})", f"('same', '2026-06-01', 8, {old})"],
         BALANCES, "daily_balances")
    return str(tmp_path / "data")


def test_only_late_cells_change_and_only_their_customers_are_rewritten(spark, feed, tmp_path):
    table = C.publish_snapshots_job(spark, feed, str(tmp_path / "snapshots"))
    before = {r["ID"]: r for r in C.read_published(spark, table).collect()}
    paths = C.correct_snapshots_job(spark, feed, table, str(tmp_path / "out"))
    found = {(r[0], r[1]): (r[2], r[3]) for r in spark.read.parquet(paths["corrections"]).collect()}
    assert found == {("late", "m1_deposit_volume"): (1, 2), ("late", "m1_deposit_total_value"): (10, 40),
                     ("late", "m1_deposit_highest_amount"): (10, 30), ("late", "m1_deposit_agents"): (1, 2),
                     ("restated", "m1_daily_avg_bal"): (8, None)}
    assert {r[0] for r in spark.read.parquet(paths["score_again"]).collect()} == {"late", "restated"}
    assert {r["ID"] for r in spark.read.parquet(paths["version"]).collect()} == {"late", "restated"}
    after = {r["ID"]: r for r in C.read_published(spark, table).collect()}
    assert after["late"]["m1_deposit_volume"] == 2 and after["restated"]["m1_daily_avg_bal"] is None
    assert len(after) == 4 and all(after[c] == before[c] for c in ("same", "again"))
    repeated = C.correct_snapshots_job(spark, feed, table, str(tmp_path / "out2"))
    assert spark.read.parquet(repeated["corrections"]).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corrections_match_reference_sql(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    assert_matches(C.late_snapshot_corrections(spark, data_dir), duck(data_dir), C.SNAPSHOT_CORRECTIONS_SQL, ["ID", "feature"], rel=1e-7)
