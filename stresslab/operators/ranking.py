"""Exact global ranks without a single-partition window.

Spark evaluates a window with no ``partitionBy`` in one task, which cannot hold
a table of any size. Instead, values are split into buckets at fixed
``approxQuantile`` cut points, running sums are taken inside each bucket, and
each bucket's offset (the total of all lower buckets) is added from a small
table. The cut points only balance the work; the result is exact.

Callers reduce their data to one row per distinct (group, value) first, so a
value shared by a third of all rows is still one row here.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stresslab.session import cut_lineage

ROWS_PER_BUCKET = 200_000
BROADCAST_ROWS = 2_000_000


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL group is a group like any other)."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def _bucketed(df: DataFrame, order_col: str, rows: int, rows_per_bucket: int) -> DataFrame:
    buckets = max(1, math.ceil(rows / rows_per_bucket))
    if buckets == 1:
        return df.withColumn("__bucket", F.lit(0.0))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.select(F.col(order_col).cast("double").alias("__o")).approxQuantile("__o", probs, 1.0 / (4 * buckets))
    splits = [float("-inf")] + sorted(set(c for c in cuts if c is not None and math.isfinite(c))) + [float("inf")]
    staged = df.withColumn("__o", F.col(order_col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="__o", outputCol="__bucket", handleInvalid="keep").transform(staged)
    return bucketed.drop("__o")


def cumulative_before(df: DataFrame, order_col: str, value_cols: list[str], group_cols: list[str] | None = None,
                      rows_per_bucket: int = ROWS_PER_BUCKET, prefix: str = "before_") -> DataFrame:
    """Adds ``before_{v}``: the sum of ``v`` over rows of the same group with a smaller order value.

    ``df`` must hold at most one row per (group, order value), or rows whose
    order values are distinct within a group.
    """
    group_cols = list(group_cols or [])
    # The input is already reduced (one row per distinct value); writing it once lets the
    # count, the cut points and the sums read it instead of recomputing its plan.
    df = cut_lineage(df)
    rows = df.count()
    staged = _bucketed(df, order_col, rows, rows_per_bucket)
    inner = Window.partitionBy(*group_cols, "__bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.select("*", *[F.coalesce(F.sum(v).over(inner), F.lit(0)).alias(f"__in_{v}") for v in value_cols])
    totals = staged.groupBy(*group_cols, "__bucket").agg(*[F.sum(v).alias(f"__tot_{v}") for v in value_cols])
    outer = Window.partitionBy(*group_cols).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "__bucket",
                            *[F.coalesce(F.sum(f"__tot_{v}").over(outer), F.lit(0)).alias(f"__off_{v}") for v in value_cols])
    if not group_cols:
        # One row per bucket: its size is bounded by the bucket count.
        offsets = F.broadcast(offsets)
    # With groups the offsets table holds groups x buckets rows; AQE measures it at run
    # time and broadcasts it only when it is small.
    joined = join_null_safe(staged, offsets, [*group_cols, "__bucket"], "left")
    out_cols = [c for c in df.columns]
    return joined.select(*out_cols, *[(F.col(f"__in_{v}") + F.col(f"__off_{v}")).alias(f"{prefix}{v}") for v in value_cols])


def join_lookup(df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join a per-key lookup back to rows.

    The lookup has one row per distinct key, which can be as many as the rows, so
    it is not broadcast blindly: AQE measures its size once it is materialised and
    switches to a broadcast join only under its threshold; otherwise the shuffle
    join's hot partitions are split by AQE's skew handling.
    """
    return join_null_safe(df, lookup, keys, how)


def rank_parts(df: DataFrame, score: str, group_cols: list[str] | None = None) -> DataFrame:
    """Per distinct (group, score): ``rank2`` (twice the average 1-based rank of its ties) and ``n``.

    ``rank2 / (2 * n)`` is the percentile rank; keeping it as an integer lets blends
    compare values exactly. NULL scores are left out.
    """
    group_cols = list(group_cols or [])
    counts = df.filter(F.col(score).isNotNull()).groupBy(*group_cols, score).agg(F.count(F.lit(1)).alias("__cnt"))
    cum = cumulative_before(counts, score, ["__cnt"], group_cols)
    # Read off the ranked table, which is stored; ``counts`` would run the input's plan again.
    totals = cum.groupBy(*group_cols).agg(F.sum("__cnt").alias("n"))
    if group_cols:
        cum = join_null_safe(cum, totals, group_cols)
    else:
        total = totals.first()
        cum = cum.withColumn("n", F.lit(total["n"] if total else 0).cast("bigint"))
    rank2 = 2 * F.col("before___cnt") + F.col("__cnt") + 1
    return cum.select(*group_cols, score, rank2.cast("bigint").alias("rank2"), F.col("n").cast("bigint").alias("n"))


def percentile_rank(df: DataFrame, score: str, out: str | None = None, group_cols: list[str] | None = None,
                    keep_parts: bool = False) -> DataFrame:
    """Ascending rank of ``score`` within the whole table (or group), ties averaged, divided by n.

    The result lies in (0, 1]. It depends on every row: adding rows can change every value.
    """
    group_cols = list(group_cols or [])
    out = out or f"pr_{score}"
    parts = rank_parts(df, score, group_cols)
    parts = parts.select(*group_cols, score, (F.col("rank2") / (2.0 * F.col("n"))).alias(out),
                         *([F.col("rank2").alias(f"{out}_rank2"), F.col("n").alias(f"{out}_n")] if keep_parts else []))
    return join_lookup(df, parts, [*group_cols, score])


def approx_percentile_rank(df: DataFrame, score: str, out: str | None = None, grid: int = 1000,
                           relative_error: float = 0.0005) -> DataFrame:
    """Percentile ranks from a quantile sketch, for tables too large for an exact rank.

    The sketch gives ``grid - 1`` cut points at ranks i / grid (within
    ``relative_error``). A value with L rows below it and c ties has percentile
    rank (L + c / 2 + 1 / 2) / n; L / n and c / n are read off the cut points below
    and equal to it, so equal scores get equal ranks and the estimate never
    decreases with the score. The error is about ``1 / grid + relative_error``.
    """
    out = out or f"pr_{score}"
    probs = [i / grid for i in range(1, grid)]
    present = df.filter(F.col(score).isNotNull())
    cuts = [c for c in present.approxQuantile(score, probs, relative_error) if c is not None and not math.isnan(c)]
    spark = df.sparkSession
    if not cuts:
        return df.withColumn(out, F.lit(None).cast("double"))
    n = present.count()
    distinct = sorted(set(cuts))
    multiplicity = {c: 0 for c in distinct}
    for c in cuts:
        multiplicity[c] += 1
    below, rows = 0, [(0.0, float("-inf"), 0.0, 0.0)]
    for j, c in enumerate(distinct):
        rows.append((float(j + 1), float(c), float(below), float(multiplicity[c])))
        below += multiplicity[c]
    table = spark.createDataFrame(rows, "__bucket double, __cut double, __below double, __eq double")
    splits = [float("-inf")] + distinct + [float("inf")]
    staged = df.withColumn("__x", F.col(score).cast("double"))
    staged = Bucketizer(splits=splits, inputCol="__x", outputCol="__bucket", handleInvalid="keep").transform(staged)
    staged = staged.join(F.broadcast(table), "__bucket", "left")
    share = (F.when(F.col("__x") == F.col("__cut"), F.col("__below") + F.col("__eq") / 2.0)
             .otherwise(F.col("__below") + F.col("__eq") + 0.5)) / float(grid)
    est = F.least(share + F.lit(0.5 / n), F.lit(1.0))
    return staged.select(*df.columns, F.when(F.col(score).isNotNull(), est).alias(out))


def row_positions(df: DataFrame, order: list[F.Column], out: str = "position") -> DataFrame:
    """Adds each row's 1-based place in a total order, ties included.

    The rows are range-partitioned and sorted; a row's place is its place in its partition plus the rows of
    the partitions before it, so only one count a partition is gathered."""
    in_partition = F.lit((1 << 33) - 1)
    placed = cut_lineage(df.orderBy(*order).withColumn("__place", F.monotonically_increasing_id()))
    placed = placed.withColumn("__part", F.shiftright("__place", 33))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("__part").count().select(
        "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset"))
    return placed.join(F.broadcast(offsets), "__part").select(
        *df.columns, (F.col("__place").bitwiseAND(in_partition) + F.col("__offset") + 1).alias(out))


def hash_order(id_col: str, seed: int) -> F.Column:
    """A 60-bit number from ``md5(seed:id)``: a seeded order that depends only on the id."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
