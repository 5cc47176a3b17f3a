"""Jobs over the raw feed: clean ledger, quarantine, rollups, balances, built snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslab import layout
from stresslab.operators import ledger as L
from stresslab.operators.features import to_long
from stresslab.plans.common import stored
from stresslab.session import committed_versions, list_dirs, scratch_path
from stresslab.sources.sinks import write_table

BALANCE_COLUMNS = "customer_id string, balance_date date, balance double, recorded_at timestamp_ntz"


def load_clean_ledger_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Validate the feed and write three tables under ``out_dir``: the clean ledger
    (one row per usable txn_id), the quarantined rows with their reason (one per
    txn_id) and the quarantine summary. Re-running on the same input gives the same tables."""
    raw = stored(spark, data_dir, "txn_ledger")
    paths = {
        "clean": write_table(L.clean_ledger(raw), f"{out_dir}/clean_ledger"),
        "quarantine": write_table(L.quarantined_rows(raw), f"{out_dir}/quarantined_ledger"),
        "summary": write_table(L.quarantine_summary(raw), f"{out_dir}/quarantine_summary"),
    }
    return paths


def load_clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ledger, as written by :func:`load_clean_ledger_job` to the shared scratch folder."""
    paths = load_clean_ledger_job(spark, data_dir, scratch_path(spark, "ledger-load"))
    return spark.read.parquet(paths["clean"])


def ledger_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.quarantine_summary(stored(spark, data_dir, "txn_ledger"))


def monthly_channel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.monthly_channel_rollup(stored(spark, data_dir, "txn_ledger"))


def approx_distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollup with counterparties estimated from sketches with a standard error under 1%."""
    rollup = L.monthly_channel_rollup(stored(spark, data_dir, "txn_ledger"), sketch_bits=14)
    return rollup.select("customer_id", "month_idx", "channel", "counterparties")


def pivot_channel_months(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = L.behaviour_cells(L.monthly_channel_rollup(stored(spark, data_dir, "txn_ledger")))
    return to_long(cells, "customer_id", text_col=None)


def daily_average_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.daily_average_balance(stored(spark, data_dir, "daily_balances"))


def month_folders(spark: SparkSession, table_path: str) -> dict[str, str]:
    """The folder that holds the newest committed rows of each month of the balance table."""
    newest = {}
    for version in committed_versions(spark, table_path):
        newest |= {month: f"{table_path}/v={version}/{month}" for month in list_dirs(spark, f"{table_path}/v={version}")}
    return newest


def upsert_daily_balances_job(spark: SparkSession, updates: DataFrame, table_path: str) -> str:
    """Merge balance rows into the balance table at ``table_path``; only the months that they touch are rewritten.

    Each merge writes ``v=N+1`` with one folder for every month of the batch, and readers take the newest
    committed folder of each month. So a failed run leaves the table as it was, and applying a batch twice
    changes nothing, because the merge keeps the latest recording per (customer_id, balance_date).
    """
    month = F.coalesce(F.date_format("balance_date", "yyyy-MM"), F.lit("none"))
    touched = {f"month={r[0]}" for r in updates.select(month).distinct().collect()}  # twelve a year
    stored_rows = [path for name, path in month_folders(spark, table_path).items() if name in touched]
    merged = L.merge_balances(spark.read.schema(BALANCE_COLUMNS).parquet(*stored_rows), updates) if stored_rows else L.restated_balances(updates)
    # Folders of failed merges keep their number, so nothing is overwritten.
    used = [int(name[2:]) for name in list_dirs(spark, table_path) if name.startswith("v=")]
    target = f"{table_path}/v={max(used, default=0) + 1}"
    merged.withColumn("month", month).write.partitionBy("month").parquet(target)
    return target


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The current rows of the balance table."""
    folders = month_folders(spark, table_path)
    if not folders:
        return spark.createDataFrame([], BALANCE_COLUMNS)
    return spark.read.schema(BALANCE_COLUMNS).parquet(*folders.values())


def upsert_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole balance feed into a new balance table and return its current version."""
    table = scratch_path(spark, "daily-balances")
    upsert_daily_balances_job(spark, stored(spark, data_dir, "daily_balances"), table)
    return read_current(spark, table)


def activity_rate_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.activity_rate(stored(spark, data_dir, "customer_profiles"), stored(spark, data_dir, "txn_ledger"))


def built_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.build_snapshots(stored(spark, data_dir, "customer_profiles"), stored(spark, data_dir, "txn_ledger"),
                             stored(spark, data_dir, "daily_balances"))


def build_snapshots_job(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Write the built snapshot table (snapshot column order) as Parquet."""
    return write_table(built_snapshots(spark, data_dir), out_path)


def build_snapshots_from_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built snapshots, one row per (ID, feature): text for categories, value otherwise."""
    path = build_snapshots_job(spark, data_dir, scratch_path(spark, "built-snapshots"))
    wide = spark.read.parquet(path)
    return to_long(wide, layout.ID, layout.CATEGORICAL)


# Reference SQL (DuckDB) stating what the ledger queries return, for tests.
_CHANNEL_LIST = ", ".join(f"'{c}'" for c in layout.CHANNEL_NAMES)
_PERIOD = (f"CAST(({layout.SNAPSHOT_DATE.year * 12 + layout.SNAPSHOT_DATE.month}) - "
           "(year(txn_ts) * 12 + month(txn_ts)) AS INTEGER)")
_USABLE = (f"customer_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount) "
           f"AND amount > 0 AND lower(trim(channel)) IN ({_CHANNEL_LIST})")

QUARANTINE_COUNTS_SQL = f"""
WITH classified AS (
  SELECT txn_id,
         CASE WHEN customer_id IS NULL THEN 'no_customer'
              WHEN amount IS NULL OR isnan(amount) OR isinf(amount) OR amount <= 0 THEN 'bad_amount'
              WHEN lower(trim(channel)) NOT IN ({_CHANNEL_LIST}) THEN 'other_channel' END AS reason
  FROM txn_ledger),
per_txn AS (SELECT txn_id, count(*) AS copies, min(reason) AS reason FROM classified GROUP BY txn_id),
counted AS (
  SELECT coalesce(reason, 'kept') AS reason,
         CASE WHEN reason IS NULL THEN count(*) ELSE sum(copies) END AS rows, count(*) AS txn_ids
  FROM per_txn GROUP BY reason
  UNION ALL
  SELECT 'duplicate', sum(copies - 1), count(*) FILTER (WHERE copies > 1) FROM per_txn)
SELECT r.reason, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows, CAST(coalesce(c.txn_ids, 0) AS BIGINT) AS txn_ids
FROM (VALUES ('no_customer'), ('bad_amount'), ('other_channel'), ('duplicate'), ('kept')) r(reason)
LEFT JOIN counted c USING (reason)
"""

CHANNEL_ROLLUP_SQL = f"""
WITH kept AS (
  SELECT DISTINCT txn_id, customer_id, lower(trim(channel)) AS channel, amount, counterparty_id, {_PERIOD} AS month_idx
  FROM txn_ledger WHERE {_USABLE})
SELECT customer_id, month_idx, channel, count(*) AS volume, sum(amount) AS total_value,
       max(amount) AS highest_amount, count(DISTINCT counterparty_id) AS counterparties
FROM kept WHERE month_idx BETWEEN 1 AND 6
GROUP BY customer_id, month_idx, channel
"""

_ACTIVITY_START = layout.SNAPSHOT_DATE.toordinal() - layout.ACTIVITY_DAYS
ACTIVITY_RATE_SQL = f"""
SELECT p.customer_id, CAST(coalesce(a.days, 0) AS INTEGER) AS active_days,
       coalesce(a.days, 0) / {float(layout.ACTIVITY_DAYS)} AS x_90_d_activity_rate
FROM customer_profiles p LEFT JOIN (
  SELECT customer_id, count(DISTINCT CAST(txn_ts AS DATE)) AS days FROM txn_ledger
  WHERE customer_id IS NOT NULL
    AND CAST(txn_ts AS DATE) >= DATE '{layout.SNAPSHOT_DATE.fromordinal(_ACTIVITY_START).isoformat()}'
    AND CAST(txn_ts AS DATE) < DATE '{layout.SNAPSHOT_DATE.isoformat()}'
  GROUP BY customer_id) a USING (customer_id)
"""

CURRENT_BALANCES_SQL = """
SELECT customer_id, balance_date, balance, recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, balance_date ORDER BY recorded_at DESC) AS rn
  FROM daily_balances) WHERE rn = 1
"""

_BAL_PERIOD = (f"CAST(({layout.SNAPSHOT_DATE.year * 12 + layout.SNAPSHOT_DATE.month}) - "
               "(year(balance_date) * 12 + month(balance_date)) AS INTEGER)")
DAILY_AVERAGE_BALANCE_SQL = f"""
WITH cur AS ({CURRENT_BALANCES_SQL}),
dated AS (SELECT customer_id, balance, {_BAL_PERIOD} AS k FROM cur WHERE balance IS NOT NULL)
SELECT customer_id, {", ".join(f"avg(balance) FILTER (WHERE k = {k}) AS m{k}_daily_avg_bal" for k in layout.PERIODS)}
FROM dated WHERE k BETWEEN 1 AND 6 GROUP BY customer_id
"""
