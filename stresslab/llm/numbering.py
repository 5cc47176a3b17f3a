"""Gapless numbering of rows inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 100_000
LEAST_BUCKETS = 32


def number_rows(rows: DataFrame, group: str, key: str, out: str, counted: DataFrame | None = None) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... in order of ``key`` within ``group``.

    ``key`` holds non-negative longs spread evenly over their range, such as hashes. Its range is cut into
    buckets that one task can sort, so a group with most of the rows is spread over many tasks; counts per
    bucket give each bucket its first number. ``rows`` must give the same rows each time it is read.
    ``counted`` may hold the same groups and keys more cheaply."""
    counted = rows if counted is None else counted
    buckets = max(LEAST_BUCKETS, -(-counted.count() // ROWS_PER_BUCKET))
    width = 2**63 // buckets + 1
    bucket = F.expr(f"`{key}` div {width}L")
    before = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (counted.select(group, bucket.alias("__bucket")).groupBy(group, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
              .select(F.col(group).alias("__group"), F.col("__bucket").alias("__of"), F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first")))
    within = Window.partitionBy(group, "__bucket").orderBy(key)
    numbered = rows.withColumn("__bucket", bucket).withColumn("__row", F.row_number().over(within))
    return (numbered.join(F.broadcast(firsts) if buckets <= 1000 else firsts,
                          F.col(group).eqNullSafe(F.col("__group")) & (F.col("__bucket") == F.col("__of")))
            .select(*rows.columns, (F.col("__first") + F.col("__row") - 1).alias(out)))
