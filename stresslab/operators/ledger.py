"""The raw transaction feed and balance feed, rolled up into snapshot cells.

Ledger rules: a row is quarantined with the first reason that applies
(``no_customer``, ``bad_amount``, ``other_channel``); re-delivered copies share a
``txn_id`` and count once. Period k is the k-th month before the
snapshot date (m1 newest). Late arrival does not matter.

Scale notes: the dedupe shuffles on ``txn_id`` (uniform), and the rollup's
distinct-counterparty count is planned by Spark as a two-level aggregate keyed
first by (customer, period, channel, counterparty), so one bulk account that
owns a large share of the rows is spread over many tasks before its final merge.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stresslab import layout

REASONS = ["no_customer", "bad_amount", "other_channel"]


def normalized_channel(c: str | Column = "channel") -> Column:
    """Channel text with surrounding blanks removed, in lower case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def quarantine_reason() -> Column:
    """The first rule a ledger row breaks, or NULL for a usable row."""
    amount = F.col("amount")
    bad_amount = amount.isNull() | F.isnan(amount) | (F.abs(amount) == F.lit(float("inf"))) | (amount <= 0)
    return (
        F.when(F.col("customer_id").isNull(), F.lit("no_customer"))
        .when(bad_amount, F.lit("bad_amount"))
        .when(~normalized_channel().isin(*layout.CHANNEL_NAMES), F.lit("other_channel"))
    )


def classify_ledger(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("reason", quarantine_reason())


def clean_ledger(ledger: DataFrame) -> DataFrame:
    """Usable rows, one per txn_id, channel in its trimmed lower-case form; other columns unchanged."""
    kept = classify_ledger(ledger).filter(F.col("reason").isNull()).drop("reason")
    kept = kept.withColumn("channel", normalized_channel())
    return kept.dropDuplicates(["txn_id"]).select(*ledger.columns)


def quarantined_rows(ledger: DataFrame) -> DataFrame:
    """Quarantined rows with their reason, one per txn_id."""
    bad = classify_ledger(ledger).filter(F.col("reason").isNotNull())
    return bad.dropDuplicates(["txn_id"]).select(*ledger.columns, "reason")


def quarantine_summary(ledger: DataFrame) -> DataFrame:
    """Rows and distinct txn_ids per quarantine reason, plus 'duplicate' and 'kept'.

    'duplicate' counts the copies beyond the first of each txn_id (whatever their
    other reason); the three reasons count every copy; 'kept' counts usable txn_ids.
    """
    per_txn = (
        classify_ledger(ledger.select("txn_id", "customer_id", "amount", "channel"))
        .groupBy("txn_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("reason", ignorenulls=False).alias("reason"))
    )
    classes = per_txn.groupBy(F.coalesce("reason", F.lit("kept")).alias("reason")).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("txn_ids")
    )
    kept = classes.filter(F.col("reason") == "kept").select("reason", F.col("txn_ids").alias("rows"), "txn_ids")
    reasons = classes.filter(F.col("reason") != "kept")
    duplicates = per_txn.agg(
        F.lit("duplicate").alias("reason"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("copies") > 1, F.lit(1))).alias("txn_ids"),
    )
    found = reasons.unionByName(kept).unionByName(duplicates)
    spark = ledger.sparkSession
    names = spark.createDataFrame([(r, i) for i, r in enumerate(REASONS + ["duplicate", "kept"])], "reason string, ord int")
    return (
        F.broadcast(names).join(found, "reason", "left")
        .select("reason", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce("txn_ids", F.lit(0)).cast("bigint").alias("txn_ids"), "ord")
        .orderBy("ord").drop("ord")
    )


def months_before(date: dt.date, months: int) -> dt.date:
    """The same day some months earlier, or the last day of that month where it is shorter."""
    year, month = divmod(date.year * 12 + date.month - 1 - months, 12)
    return dt.date(year, month + 1, min(date.day, calendar.monthrange(year, month + 1)[1]))


def period_index(ts: str | Column, snapshot_date: dt.date = layout.SNAPSHOT_DATE) -> Column:
    """k where the time lies in the k-th month back from the snapshot date (1..6), else NULL.

    On the first of a month these are calendar months; on another day they run from that day to that day."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    k = F.lit(snapshot_date.year * 12 + snapshot_date.month) - (F.year(ts) * 12 + F.month(ts))
    if snapshot_date.day > 1:
        turns = F.least(F.lit(snapshot_date.day), F.dayofmonth(F.last_day(ts)))
        k = k + (F.dayofmonth(ts) < turns).cast("int")
    k = k.cast("int")
    return F.when(k.between(1, len(layout.PERIODS)), k)


def period_bounds(snapshot_date: dt.date = layout.SNAPSHOT_DATE) -> tuple[dt.date, dt.date]:
    """First day of the oldest period, and the snapshot date, on which the newest has ended."""
    return months_before(snapshot_date, len(layout.PERIODS)), snapshot_date


def in_periods(c: str, snapshot_date: dt.date = layout.SNAPSHOT_DATE, wall_clock: bool = False) -> Column:
    """A range predicate on a date or wall-clock timestamp column that Parquet scans can push down."""
    start, end = period_bounds(snapshot_date)
    if wall_clock:
        lo = F.expr(f"TIMESTAMP_NTZ '{start.isoformat()} 00:00:00'")
        hi = F.expr(f"TIMESTAMP_NTZ '{end.isoformat()} 00:00:00'")
    else:
        lo, hi = F.lit(start), F.lit(end)
    return (F.col(c) >= lo) & (F.col(c) < hi)


def kept_period_rows(ledger: DataFrame, snapshot_date: dt.date = layout.SNAPSHOT_DATE) -> DataFrame:
    """Usable, deduplicated ledger rows inside the six periods, with ``month_idx``.

    The plain predicates (customer present, positive amount, time range) reach the
    Parquet scan; the full quarantine rule is applied after.
    """
    cols = ledger.select("txn_id", "customer_id", "channel", "amount", "counterparty_id", "txn_ts")
    wall_clock = cols.schema["txn_ts"].dataType.simpleString() == "timestamp_ntz"
    cols = cols.filter(F.col("customer_id").isNotNull() & (F.col("amount") > 0) &
                       in_periods("txn_ts", snapshot_date, wall_clock))
    kept = cols.filter(quarantine_reason().isNull()).withColumn("month_idx", period_index("txn_ts", snapshot_date))
    kept = kept.filter(F.col("month_idx").isNotNull()).withColumn("channel", normalized_channel())
    return kept.dropDuplicates(["txn_id"])


def monthly_channel_rollup(ledger: DataFrame, snapshot_date: dt.date = layout.SNAPSHOT_DATE,
                           sketch_bits: int | None = None) -> DataFrame:
    """Per (customer_id, month_idx, channel): volume, total_value, highest_amount, counterparties.

    With ``sketch_bits`` the distinct counterparties are estimated by a sketch of at most
    2 ** ``sketch_bits`` registers. Sketches start as short lists, so the many groups with
    few counterparties stay small and exact.
    """
    kept = kept_period_rows(ledger, snapshot_date)
    if sketch_bits is None:
        distinct = F.countDistinct("counterparty_id")
    else:
        distinct = F.hll_sketch_estimate(F.hll_sketch_agg("counterparty_id", F.lit(sketch_bits)))
    return kept.groupBy("customer_id", "month_idx", "channel").agg(
        F.count(F.lit(1)).alias("volume"),
        F.sum("amount").alias("total_value"),
        F.max("amount").alias("highest_amount"),
        distinct.cast("bigint").alias("counterparties"),
    )


def behaviour_cells(rollup: DataFrame) -> DataFrame:
    """One wide row per customer of the rollup with the 168 period-channel columns.

    A conditional aggregate per cell. The rollup's narrow rows, at most 42 per customer, are brought
    together first; partial aggregates would each carry all 168 cells through the shuffle. A missing
    rollup row gives 0 for count, total and counterparties and NULL for the largest amount.
    """
    aggs = []
    for channel in layout.CHANNEL_NAMES:
        for k in layout.PERIODS:
            cond = f"month_idx = {k} AND channel = '{channel}'"
            for measure in layout.MEASURES:
                name = layout.channel_column(k, channel, measure)
                agg = f"max(IF({cond}, {measure}, NULL))"
                if measure == "volume" or measure == "counterparties":
                    agg = f"coalesce({agg}, 0L)"
                elif measure == "total_value":
                    agg = f"coalesce({agg}, 0D)"
                aggs.append(F.expr(agg).alias(name))
    return rollup.repartition("customer_id").groupBy("customer_id").agg(*aggs)


def restated_balances(balances: DataFrame) -> DataFrame:
    """One current row per (customer_id, balance_date): the row with the latest recorded_at.

    ``max`` of a (recorded_at, balance) struct is associative and idempotent, so
    merging the same rows again, in any order or batches, gives the same table.
    A NULL balance in the latest row wins.
    """
    latest = balances.groupBy("customer_id", "balance_date").agg(
        F.max(F.struct("recorded_at", "balance")).alias("latest")
    )
    return latest.select("customer_id", "balance_date", F.col("latest.balance").alias("balance"),
                         F.col("latest.recorded_at").alias("recorded_at"))


def merge_balances(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert balance rows into a current table keyed by (customer_id, balance_date)."""
    cols = ["customer_id", "balance_date", "balance", "recorded_at"]
    return restated_balances(current.select(*cols).unionByName(updates.select(*cols)))


def daily_average_balance(balances: DataFrame, snapshot_date: dt.date = layout.SNAPSHOT_DATE) -> DataFrame:
    """Mean non-NULL current balance per customer and period, as ``m{k}_daily_avg_bal``.

    Customers without any non-NULL current balance in the six periods are left out. The balance rows are
    shuffled once, by customer, which serves both the restatements and the means.
    """
    rows = balances.filter(in_periods("balance_date", snapshot_date)).select("customer_id", "balance_date", "recorded_at", "balance")
    current = restated_balances(rows.repartition("customer_id"))
    current = current.withColumn("month_idx", period_index("balance_date", snapshot_date))
    current = current.filter(F.col("month_idx").isNotNull() & F.col("balance").isNotNull())
    aggs = [F.avg(F.when(F.col("month_idx") == k, F.col("balance"))).alias(f"m{k}_daily_avg_bal") for k in layout.PERIODS]
    return current.groupBy("customer_id").agg(*aggs)


def activity_days(ledger: DataFrame, snapshot_date: dt.date = layout.SNAPSHOT_DATE,
                  days: int = layout.ACTIVITY_DAYS) -> DataFrame:
    """Distinct calendar dates with any ledger row per customer in the ``days`` before the snapshot date."""
    start = snapshot_date - dt.timedelta(days=days)
    end = snapshot_date - dt.timedelta(days=1)
    dated = ledger.select("customer_id", F.to_date("txn_ts").alias("d")).filter(
        F.col("customer_id").isNotNull() & F.col("d").between(F.lit(start), F.lit(end))
    )
    return dated.groupBy("customer_id").agg(F.countDistinct("d").cast("int").alias("active_days"))


def activity_rate(customers: DataFrame, ledger: DataFrame, snapshot_date: dt.date = layout.SNAPSHOT_DATE,
                  days: int = layout.ACTIVITY_DAYS) -> DataFrame:
    """Share of the last ``days`` days with activity, for every customer of ``customers``."""
    active = activity_days(ledger, snapshot_date, days)
    out = customers.select("customer_id").join(active, "customer_id", "left")
    out = out.select("customer_id", F.coalesce("active_days", F.lit(0)).alias("active_days"))
    return out.withColumn("x_90_d_activity_rate", F.col("active_days") / F.lit(float(days)))


def build_snapshots(profiles: DataFrame, ledger: DataFrame, balances: DataFrame,
                    snapshot_date: dt.date = layout.SNAPSHOT_DATE) -> DataFrame:
    """One unlabelled snapshot per profiled customer, in the snapshot column order.

    Every input is reduced to one row per customer before the joins, so the joins
    never see the bulk account's raw rows.
    """
    rollup = monthly_channel_rollup(ledger, snapshot_date)
    cells = behaviour_cells(rollup)
    bal = daily_average_balance(balances, snapshot_date)
    act = activity_rate(profiles, ledger, snapshot_date).select("customer_id", "x_90_d_activity_rate")
    base = profiles.select("customer_id", "arpu", "age", *layout.CATEGORICAL)
    joined = base.join(act, "customer_id", "left").join(cells, "customer_id", "left").join(bal, "customer_id", "left")
    behaviour = []
    for name in layout.behaviour_columns():
        if name.endswith("_volume"):
            behaviour.append(F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name))
        elif name.endswith("_highest_amount"):
            behaviour.append(F.col(name).cast("double").alias(name))
        else:
            behaviour.append(F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name))
    return joined.select(
        F.col("customer_id").alias(layout.ID), "arpu", "age", *layout.CATEGORICAL, "x_90_d_activity_rate",
        *behaviour, *layout.balance_columns(),
    )
