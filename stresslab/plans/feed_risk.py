"""Jobs on the risk of raw-feed customers over time: how it moves within a week, and retraining with what was observed."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslab import layout
from stresslab.operators import prep as P
from stresslab.operators.metrics import auc_and_logloss
from stresslab.plans.common import kept, snapshots, stored
from stresslab.plans.corrections import known_snapshots
from stresslab.plans.ledger import built_snapshots
from stresslab.plans.scoring import SnapshotModel, fit_snapshot_model, ledger_model, ledger_rounds, snapshot_features
from stresslab.session import cut_lineage, scratch_path
from stresslab.sources.sinks import write_table

EPS = 1e-7


def feed_measures(built: DataFrame, side: str) -> DataFrame:
    """(customer_id, transactions, balance) of each snapshot: all its transactions and the newest period's mean balance."""
    counts = [c for c in layout.behaviour_columns() if c.endswith("_volume")]
    return built.select(F.col(layout.ID).alias("customer_id"), F.expr(" + ".join(counts)).cast("bigint").alias(f"transactions_{side}"),
                        F.col("m1_daily_avg_bal").alias(f"balance_{side}"))


def risk_movement_job(spark: SparkSession, data_dir: str, out_dir: str, model: SnapshotModel, now: dt.date = layout.SNAPSHOT_DATE,
                      days: int = 7) -> DataFrame:
    """Score all customers at the start of two days with one model, each time from what had reached the feed by then.

    Written under ``out_dir``: the snapshots and the scores of both days. Rows that arrive later never change a
    day's figures, so a rise in risk comes from the customer and not from corrections."""
    def figures(side: str, day: dt.date) -> DataFrame:
        known = known_snapshots(spark, data_dir, dt.datetime.combine(day, dt.time()), day)
        built = spark.read.parquet(write_table(known, f"{out_dir}/snapshots_{side}"))
        scored = model.score(snapshot_features(built), f"probability_{side}").withColumnRenamed(layout.ID, "customer_id")
        return feed_measures(built, side).join(spark.read.parquet(write_table(scored, f"{out_dir}/scores_{side}")), "customer_id")
    with ThreadPoolExecutor(2) as pool:  # the days are independent; Spark runs their jobs side by side
        before, after = pool.map(figures, ("before", "now"), (now - dt.timedelta(days=days), now))
    moved = before.join(after, "customer_id")
    return moved.select("customer_id", *[f"{c}_{side}" for c in ("transactions", "balance", "probability") for side in ("before", "now")],
                        (F.col("probability_now") - F.col("probability_before")).alias("change"))


def weekly_risk_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whose risk is rising: every customer's score on the snapshot date and a week before."""
    return risk_movement_job(spark, data_dir, scratch_path(spark, "risk-movement"), ledger_model(spark, data_dir))


def retraining_job(spark: SparkSession, data_dir: str, out_dir: str, current: SnapshotModel, rounds: int) -> DataFrame:
    """Fit the model again with the stress observed since, and compare both on customers that neither has learned from.

    A fifth of the observed customers, stratified by outcome, is held out. The model with the lower log loss there,
    or the current one where they are equal or nobody is held out, scores every profiled customer; those scores are
    written to ``out_dir``/scores."""
    labelled = snapshots(spark, data_dir)[0]
    built = spark.read.parquet(write_table(built_snapshots(spark, data_dir), f"{out_dir}/built_snapshots"))
    outcomes = stored(spark, data_dir, "feed_outcomes").select(F.col("customer_id").alias(layout.ID), layout.LABEL)
    table, known = snapshot_features(built), snapshot_features(labelled)
    observed = cut_lineage(P.stratified_split(table.join(outcomes, layout.ID), layout.LABEL))
    truth = observed.where("split = 'valid'").select(layout.ID, layout.LABEL)
    more = known.unionByName(observed.where("split = 'train'").drop("split"))
    models = {"current": (current, known.count()), "retrained": (fit_snapshot_model(more, rounds), more.count())}
    n, rows, scores = truth.count(), [], {}
    for name, (model, size) in models.items():
        scores[name] = cut_lineage(model.score(table, "stress_probability"))
        found = auc_and_logloss(scores[name].join(truth, layout.ID), layout.LABEL, "stress_probability", EPS).first() if n else None
        rows.append((name, size, n, *((found["auc"], found["logloss"]) if found else (None, None))))
    chosen = "retrained" if n and rows[1][4] < rows[0][4] else "current"
    write_table(scores[chosen].withColumnRenamed(layout.ID, "customer_id"), f"{out_dir}/scores")
    return spark.createDataFrame([(*r, r[0] == chosen) for r in rows],
                                 "model string, train_rows bigint, held_out bigint, auc double, logloss double, selected boolean")


def retrained_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the raw-feed model gets better by learning from the stress observed since."""
    return kept(spark, data_dir, "retraining", lambda: retraining_job(
        spark, data_dir, scratch_path(spark, "retraining"), ledger_model(spark, data_dir), ledger_rounds(spark, data_dir)["best_iteration"]))


# Reference SQL (DuckDB) for the feed figures of one day, for tests; {day} is the day.
FEED_MEASURES_SQL = f"""
SELECT p.customer_id, coalesce(t.n, 0) AS transactions, b.balance
FROM customer_profiles p
LEFT JOIN (SELECT customer_id, count(DISTINCT txn_id) AS n FROM txn_ledger
           WHERE ingested_at < DATE '{{day}}' AND txn_ts < DATE '{{day}}' AND txn_ts >= DATE '{{day}}' - INTERVAL 6 MONTH
             AND amount > 0 AND isfinite(amount) AND lower(trim(channel)) IN ({", ".join(f"'{c}'" for c in layout.CHANNEL_NAMES)})
           GROUP BY customer_id) t USING (customer_id)
LEFT JOIN (SELECT customer_id, avg(balance) AS balance
           FROM (SELECT customer_id, balance_date, arg_max(struct_pack(b := balance), recorded_at).b AS balance FROM daily_balances
                 WHERE recorded_at < DATE '{{day}}' GROUP BY customer_id, balance_date)
           WHERE balance_date < DATE '{{day}}' AND balance_date >= DATE '{{day}}' - INTERVAL 1 MONTH
           GROUP BY customer_id) b USING (customer_id)
"""
