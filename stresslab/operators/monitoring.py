"""Checks around a score in use: late feed rows, drift of the inputs, calibration and backtests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stresslab import layout
from stresslab.functions.columns import is_nan_or_null
from stresslab.operators.features import to_long
from stresslab.operators.ledger import period_index
from stresslab.operators.metrics import roc_auc
from stresslab.operators.ranking import cumulative_before, row_positions

MICROS_PER_DAY = 86_400_000_000


def _micros_since(start: str, end: str) -> F.Column:
    """Microseconds between two wall-clock times, whatever the session's time zone."""
    gap = f"(CAST({end} AS TIMESTAMP_NTZ) - CAST({start} AS TIMESTAMP_NTZ))"
    return F.expr(f"extract(DAY FROM {gap}) * {MICROS_PER_DAY}L + extract(HOUR FROM {gap}) * 3600000000L "
                  f"+ extract(MINUTE FROM {gap}) * 60000000L + CAST(extract(SECOND FROM {gap}) * 1000000 AS BIGINT)")


def late_arrivals(ledger: DataFrame, snapshot_date: dt.date = layout.SNAPSHOT_DATE) -> DataFrame:
    """Per period: its transactions, those that reached the feed after the period had closed, and how late.

    Rows sharing a txn_id are one transaction. Lateness counts from the first instant of the next month; its
    quantiles are exact, each the smallest lateness that the given share of the late rows does not exceed.
    All six periods are listed; one without late rows has NULL measures."""
    once = ledger.select("txn_id", "txn_ts", "ingested_at").dropDuplicates(["txn_id"])
    dated = once.withColumn("month_idx", period_index("txn_ts", snapshot_date)).filter(F.col("month_idx").isNotNull())
    dated = dated.withColumn("__close", F.expr("add_months(trunc(txn_ts, 'MM'), 1)"))
    timed = dated.select("month_idx", _micros_since("__close", "ingested_at").alias("late_by"),
                         _micros_since("txn_ts", "ingested_at").alias("delay"))
    grouped = timed.groupBy("month_idx", F.when(F.col("late_by") >= 0, F.col("late_by")).alias("late_by")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("delay").alias("delay"))
    ranked = cumulative_before(grouped.withColumn("late", F.when(F.col("late_by").isNotNull(), F.col("rows")).otherwise(0)),
                               "late_by", ["late"], ["month_idx"])
    totals = ranked.groupBy("month_idx").agg(F.sum("rows").alias("transactions"), F.sum("late").alias("late_rows"))
    up_to = F.col("before_late") + F.col("late")
    days = F.col("late_by") / float(MICROS_PER_DAY)

    def quantile(percent: int) -> F.Column:
        return F.min(F.when(up_to * 100 >= F.col("late_rows") * percent, days))

    measures = ranked.join(F.broadcast(totals), "month_idx").filter(F.col("late_by").isNotNull()).groupBy("month_idx").agg(
        quantile(50).alias("median_days_late"), quantile(99).alias("p99_days_late"), F.max(days).alias("max_days_late"),
        (F.max("delay") / float(MICROS_PER_DAY)).alias("max_delay_days"))
    periods = ledger.sparkSession.range(1, len(layout.PERIODS) + 1).select(F.col("id").cast("int").alias("month_idx"))
    return periods.join(totals, "month_idx", "left").join(measures, "month_idx", "left").select(
        "month_idx", F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late"),
        "median_days_late", "p99_days_late", "max_days_late", "max_delay_days")


def calibration(df: DataFrame, group: str, label: str, probability: str) -> DataFrame:
    """Mean predicted probability against the observed rate, per group; NULL is a group like any other."""
    out = df.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(label).cast("bigint")).alias("positives"),
                                F.avg(probability).alias("mean_predicted"))
    observed = F.col("positives") / F.col("rows")
    return out.select(group, "rows", "positives", "mean_predicted", observed.alias("observed_rate"),
                      (F.col("mean_predicted") - observed).alias("gap"))


def drift(base: DataFrame, populations: dict[str, DataFrame], features: list[str], text: list[str]) -> DataFrame:
    """How far each feature has moved from ``base`` in each population: missing shares and a distance in [0, 1].

    Numbers are compared by the largest gap between the two cumulative distributions (values rounded to six
    decimals, infinities included), levels of text by half the summed gaps of their shares. A side with no
    filled cell gives a NULL distance. One pass serves all populations: cells are counted by value first."""
    sides = {"base": base, **populations}
    cells = None
    for name, df in sides.items():
        long = to_long(df.select(F.lit(name).alias("side"), *features), "side", text)
        cells = long if cells is None else cells.unionByName(long)
    value = F.when(~is_nan_or_null("value"), F.round("value", 6))
    counts = cells.groupBy("feature", value.alias("value"), "text").agg(
        *[F.count(F.when(F.col("side") == name, 1)).alias(f"n{i}") for i, name in enumerate(sides)])
    sums = [f"n{i}" for i in range(len(sides))]
    filled = F.col("value").isNotNull() | F.col("text").isNotNull()
    counts = counts.withColumn("is_text", F.col("feature").isin(text))
    numbers = cumulative_before(counts.filter(F.col("value").isNotNull()), "value", sums, ["feature"])
    others = counts.filter(F.col("value").isNull()).select("*", *[F.lit(0).cast("bigint").alias(f"before_{n}") for n in sums])
    placed = numbers.unionByName(others)  # text levels and missing cells need no running sums
    totals = counts.groupBy("feature").agg(*[F.sum(n).alias(f"all_{n}") for n in sums],
                                           *[F.sum(F.when(filled, F.col(n)).otherwise(0)).alias(f"filled_{n}") for n in sums])
    joined = placed.join(F.broadcast(totals), "feature")  # one row a feature

    def share(n: str, running: bool) -> F.Column:
        rows = F.col(n) + F.col(f"before_{n}") if running else F.col(n)
        return F.try_divide(rows, F.col(f"filled_{n}"))

    gaps = [agg for n in sums[1:] for agg in (
        F.max(F.when(F.col("value").isNotNull(), F.abs(share("n0", True) - share(n, True)))).alias(f"ks_{n}"),
        F.sum(F.when(F.col("text").isNotNull(), F.abs(share("n0", False) - share(n, False)))).alias(f"tv_{n}"))]
    wide = joined.groupBy("feature", "is_text").agg(*gaps).join(F.broadcast(totals), "feature")
    rows = [F.struct(F.lit(name).alias("population"),
                     F.try_divide(F.col("all_n0") - F.col("filled_n0"), F.col("all_n0")).alias("missing_train"),
                     F.try_divide(F.col(f"all_{n}") - F.col(f"filled_{n}"), F.col(f"all_{n}")).alias("missing_scored"),
                     F.when(F.col("is_text"), F.col(f"tv_{n}") / 2).otherwise(F.col(f"ks_{n}")).alias("distance"))
            for name, n in zip(populations, sums[1:])]
    return wide.select("feature", F.inline(F.array(*rows))).select(
        "population", "feature", "missing_train", "missing_scored", "distance")


def decile_backtest(scored: DataFrame, id_col: str, probability: str, label: str) -> DataFrame:
    """Per risk decile (1 the riskiest): rows, later positives, their rate, and the share of all positives caught so far.

    Rows are ordered by probability, then id. ``auc`` covers all rows and is the same on each line."""
    placed = row_positions(scored.select(id_col, probability, label), [F.col(probability).desc(), F.col(id_col).asc()])
    auc = roc_auc(scored, label, probability)
    total = auc.select(F.col("rows").alias("n"), F.col("positives").alias("all_positives"), "auc")
    decile = F.expr("CAST((position * 10 + n - 1) DIV n AS INT)")
    per = placed.crossJoin(F.broadcast(total)).groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(F.col(label).cast("bigint")).alias("stressed"),
        F.avg(probability).alias("mean_predicted"), F.first("all_positives").alias("all_positives"), F.first("auc").alias("auc"))
    riskier = per.select(F.col("decile").alias("d"), F.col("stressed").alias("s"))  # ten rows
    caught = per.join(F.broadcast(riskier), F.col("d") <= F.col("decile")).groupBy("decile").agg(F.sum("s").alias("caught"))
    return per.join(caught, "decile").select(
        "decile", "customers", "stressed", (F.col("stressed") / F.col("customers")).alias("observed_rate"), "mean_predicted",
        F.try_divide(F.col("caught"), F.col("all_positives")).alias("captured"), "auc")
