"""Correct published snapshots after transactions and balances have arrived late.

A snapshot table is a folder of versions: the first holds every customer, each later one only the customers
that a correction touched. Readers take the newest row of each customer, so a correction never rewrites the
others, and one that fails leaves the table as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslab import layout
from stresslab.operators import ledger as L
from stresslab.plans.common import stored
from stresslab.plans.ledger import CURRENT_BALANCES_SQL
from stresslab.session import committed_versions, cut_lineage, list_dirs, scratch_path
from stresslab.sources.sinks import write_table

# Snapshots are published at the start of the snapshot date, from what had arrived by then.
PUBLISHED_AT = dt.datetime.combine(layout.SNAPSHOT_DATE, dt.time())
# Sums of the same amounts in another order differ by less than this.
ROUNDING = 0.0001


def arrived(column: str, before: dt.datetime) -> F.Column:
    """Whether a row had reached the feed before a wall-clock time."""
    return F.col(column) < F.expr(f"TIMESTAMP_NTZ '{before.isoformat(sep=' ')}'")


def late_customers(ledger: DataFrame, balances: DataFrame, since: dt.datetime,
                   snapshot_date: dt.date = layout.SNAPSHOT_DATE) -> DataFrame:
    """Customers for whom rows about the time before the snapshot date arrived at ``since`` or later."""
    start, _ = L.period_bounds(snapshot_date)
    late = ledger.where(~arrived("ingested_at", since) & F.to_date("txn_ts").between(F.lit(start), F.lit(snapshot_date)))
    restated = balances.where(~arrived("recorded_at", since) & L.in_periods("balance_date", snapshot_date))
    return late.select("customer_id").union(restated.select("customer_id")).where("customer_id IS NOT NULL").distinct()


def changed_cells(published: DataFrame, current: DataFrame) -> DataFrame:
    """(ID, feature, published_value, current_value) of every activity, ledger and balance cell that differs.

    Missing equals missing and NaN equals NaN; differences within rounding are none."""
    cells = ["x_90_d_activity_rate", *layout.behaviour_columns(), *layout.balance_columns()]
    pairs = ", ".join(f"named_struct('feature', '{c}', 'published_value', CAST(p.{c} AS DOUBLE), 'current_value', CAST(c.{c} AS DOUBLE))"
                      for c in cells)
    differs = ("x -> NOT (x.published_value <=> x.current_value) AND "
               f"coalesce(abs(x.published_value - x.current_value) > {ROUNDING}D, true)")
    return (published.alias("p").join(current.alias("c"), layout.ID)
            .select(layout.ID, F.expr(f"inline(filter(array({pairs}), {differs}))")))


def known_snapshots(spark: SparkSession, data_dir: str, known_before: dt.datetime,
                    snapshot_date: dt.date = layout.SNAPSHOT_DATE) -> DataFrame:
    """The snapshots of all customers, built only from rows that had reached the feed before ``known_before``."""
    return L.build_snapshots(stored(spark, data_dir, "customer_profiles"),
                             stored(spark, data_dir, "txn_ledger").where(arrived("ingested_at", known_before)),
                             stored(spark, data_dir, "daily_balances").where(arrived("recorded_at", known_before)), snapshot_date)


def publish_snapshots_job(spark: SparkSession, data_dir: str, table_path: str, known_before: dt.datetime = PUBLISHED_AT) -> str:
    """Build the snapshots of all customers from what had arrived by ``known_before``, as the table's first version."""
    known_snapshots(spark, data_dir, known_before).write.parquet(f"{table_path}/v=1")
    return table_path


def read_published(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest snapshot of each customer. Only the ids of corrected customers are compared, not whole rows."""
    versions = committed_versions(spark, table_path)
    rows = spark.read.option("basePath", table_path).parquet(*[f"{table_path}/v={v}" for v in versions])
    if len(versions) == 1:
        return rows.drop("v")
    newest = rows.where(F.col("v") > versions[0]).groupBy(layout.ID).agg(F.max("v").alias("newest"))
    return (rows.join(newest, layout.ID, "left").where(F.col("v") == F.coalesce("newest", F.lit(versions[0])))
            .drop("v", "newest"))


def correct_snapshots_job(spark: SparkSession, data_dir: str, table_path: str, out_dir: str,
                          since: dt.datetime = PUBLISHED_AT) -> dict[str, str]:
    """Bring the snapshot table up to date with rows that arrived at ``since`` or later.

    Only customers with such rows are built again. Written under ``out_dir``: the changed cells, and the
    customers to score again. The table gets a version that holds just those customers."""
    ledger, balances = stored(spark, data_dir, "txn_ledger"), stored(spark, data_dir, "daily_balances")
    # Stored rather than checkpointed: Spark knows the size of files, and broadcasts the ids where they are few.
    late = spark.read.parquet(write_table(late_customers(ledger, balances, since), f"{out_dir}/late_customers"))
    profiles, ledger, balances = (t.join(late, "customer_id", "left_semi")
                                  for t in (stored(spark, data_dir, "customer_profiles"), ledger, balances))
    current = cut_lineage(L.build_snapshots(profiles, ledger, balances))
    paths = {"late_customers": f"{out_dir}/late_customers",
             "corrections": write_table(changed_cells(read_published(spark, table_path), current), f"{out_dir}/corrections")}
    changed = spark.read.parquet(paths["corrections"]).select(layout.ID).distinct()
    paths["score_again"] = write_table(changed, f"{out_dir}/score_again")
    again = spark.read.parquet(paths["score_again"])
    used = [int(name[2:]) for name in list_dirs(spark, table_path) if name.startswith("v=")]
    paths["version"] = f"{table_path}/v={max(used) + 1}"
    current.join(again, layout.ID, "left_semi").write.parquet(paths["version"])
    return paths


def late_snapshot_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot cell that late transactions and restated balances changed after the snapshots were published."""
    folder = scratch_path(spark, "snapshot-corrections")
    table = publish_snapshots_job(spark, data_dir, f"{folder}/snapshots")
    return spark.read.parquet(correct_snapshots_job(spark, data_dir, table, folder)["corrections"])


# Reference SQL (DuckDB) stating the changed cells, for tests. Each build is a list of cells that are not empty.
_FIRST = L.period_bounds()[0].isoformat()
_DAY = layout.SNAPSHOT_DATE.isoformat()
_ACTIVE_FROM = (layout.SNAPSHOT_DATE - dt.timedelta(days=layout.ACTIVITY_DAYS)).isoformat()
_CHANNELS = ", ".join(f"('{c}', '{name}')" for c, name in layout.COUNTERPARTY.items())
_MONTHS_BACK = f"CAST(datediff('month', {{}}, DATE '{_DAY}') AS VARCHAR)"


def _build_sql(ledger_rows: str, balance_rows: str) -> str:
    return f"""
  SELECT customer_id, 'm' || k || '_' || channel || '_' || unnest(['volume', 'total_value', 'highest_amount', name]) AS feature,
         unnest([CAST(n AS DOUBLE), total, highest, CAST(others AS DOUBLE)]) AS value
  FROM (SELECT customer_id, {_MONTHS_BACK.format('txn_ts')} AS k, t.channel, name, count(*) AS n, sum(amount) AS total,
               max(amount) AS highest, count(DISTINCT counterparty_id) AS others
        FROM (SELECT DISTINCT txn_id, customer_id, lower(trim(channel)) AS channel, amount, counterparty_id, txn_ts
              FROM txn_ledger WHERE {ledger_rows} AND amount > 0 AND isfinite(amount)
              AND txn_ts >= DATE '{_FIRST}' AND txn_ts < DATE '{_DAY}') t
        JOIN (VALUES {_CHANNELS}) c(channel, name) ON t.channel = c.channel GROUP BY ALL)
  UNION ALL
  SELECT customer_id, 'x_90_d_activity_rate', count(DISTINCT CAST(txn_ts AS DATE)) / {float(layout.ACTIVITY_DAYS)}
  FROM txn_ledger WHERE {ledger_rows} AND txn_ts >= DATE '{_ACTIVE_FROM}' AND txn_ts < DATE '{_DAY}' GROUP BY ALL
  UNION ALL
  SELECT customer_id, 'm' || {_MONTHS_BACK.format('balance_date')} || '_daily_avg_bal' AS feature, avg(balance)
  FROM ({CURRENT_BALANCES_SQL.replace('FROM daily_balances', f'FROM daily_balances WHERE {balance_rows}')})
  WHERE balance IS NOT NULL AND balance_date >= DATE '{_FIRST}' AND balance_date < DATE '{_DAY}' GROUP BY ALL"""


SNAPSHOT_CORRECTIONS_SQL = f"""
WITH published AS ({_build_sql(f"ingested_at < TIMESTAMP '{PUBLISHED_AT}'", f"recorded_at < TIMESTAMP '{PUBLISHED_AT}'")}),
current AS ({_build_sql("true", "true")}),
both_builds AS (
  SELECT customer_id AS "ID", feature,
         CASE WHEN feature LIKE '%highest_amount' OR feature LIKE '%avg_bal' THEN p.value ELSE coalesce(p.value, 0) END AS published_value,
         CASE WHEN feature LIKE '%highest_amount' OR feature LIKE '%avg_bal' THEN c.value ELSE coalesce(c.value, 0) END AS current_value
  FROM published p FULL JOIN current c USING (customer_id, feature)
  WHERE customer_id IN (SELECT customer_id FROM customer_profiles))
SELECT * FROM both_builds
WHERE published_value IS DISTINCT FROM current_value AND coalesce(abs(published_value - current_value) > {ROUNDING}, true)
"""
