"""Jobs that watch the feed and the scores: late arrivals, input drift, backtests, calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stresslab import layout
from stresslab.operators import monitoring as W
from stresslab.plans.common import snapshots, stored
from stresslab.plans.ledger import build_snapshots_job
from stresslab.plans.scoring import score_ledger_customers
from stresslab.session import scratch_path


def ledger_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many transactions of each period came after its close, and how late: sizes the wait before a rollup is final."""
    return W.late_arrivals(stored(spark, data_dir, "txn_ledger"))


def population_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test snapshots and the snapshots built from the raw feed, each compared with the training snapshots."""
    train, test = snapshots(spark, data_dir)
    built = spark.read.parquet(build_snapshots_job(spark, data_dir, scratch_path(spark, "drift-snapshots")))
    features = [c for c in test.columns if c != layout.ID]
    return W.drift(train, {"test_snapshots": test, "raw_feed": built}, features, layout.CATEGORICAL)


def ledger_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the raw-feed customers against the stress observed afterwards, per risk decile."""
    outcomes = stored(spark, data_dir, "feed_outcomes").select("customer_id", layout.LABEL)
    scored = score_ledger_customers(spark, data_dir).join(outcomes, "customer_id")
    return W.decile_backtest(scored, "customer_id", "stress_probability", layout.LABEL)


# Reference SQL (DuckDB) stating what the queries return, for tests.
_PERIOD = (f"CAST(({layout.SNAPSHOT_DATE.year * 12 + layout.SNAPSHOT_DATE.month}) - "
           "(year(txn_ts) * 12 + month(txn_ts)) AS INTEGER)")
LATE_ARRIVALS_SQL = f"""
WITH once AS (SELECT DISTINCT txn_id, txn_ts, ingested_at, {_PERIOD} AS month_idx,
                     date_trunc('month', txn_ts) + INTERVAL 1 MONTH AS closes FROM txn_ledger),
timed AS (SELECT month_idx, epoch_us(ingested_at) - epoch_us(closes) AS late_by,
                 epoch_us(ingested_at) - epoch_us(txn_ts) AS delay FROM once)
SELECT CAST(k AS INTEGER) AS month_idx, count(late_by) AS transactions, count(*) FILTER (WHERE late_by >= 0) AS late,
       quantile_disc(late_by, 0.5) FILTER (WHERE late_by >= 0) / 86400e6 AS median_days_late,
       quantile_disc(late_by, 0.99) FILTER (WHERE late_by >= 0) / 86400e6 AS p99_days_late,
       max(late_by) FILTER (WHERE late_by >= 0) / 86400e6 AS max_days_late,
       max(delay) FILTER (WHERE late_by >= 0) / 86400e6 AS max_delay_days
FROM range(1, 7) r(k) LEFT JOIN timed ON month_idx = k GROUP BY k
"""
