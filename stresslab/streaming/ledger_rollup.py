"""The ledger rollup kept current from the raw feed read as a stream.

- The feed is read with a declared schema, a bounded number of files per batch.
- A ``txn_id`` counts once, however late it comes and in whatever order the files arrive: each batch is
  compared with the stored transactions of earlier batches, in the months that it touches.
- A batch's accepted transactions and partial rollup are written under its batch id, so a batch replayed
  after a failure rewrites the same files (exactly once). Then only the months that it touched are rebuilt
  from their partials, each as a new committed version ``v=<batch id>``; readers take a month's newest one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stresslab import layout
from stresslab.operators.ledger import normalized_channel, period_index, quarantine_reason
from stresslab.session import committed_versions, list_dirs

LEDGER_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType(), False),
    T.StructField("customer_id", T.StringType(), True),
    T.StructField("channel", T.StringType(), False),
    T.StructField("amount", T.DoubleType(), True),
    T.StructField("counterparty_id", T.LongType(), True),
    T.StructField("txn_ts", T.TimestampNTZType(), False),
    T.StructField("ingested_at", T.TimestampNTZType(), False),
    T.StructField("memo", T.StringType(), True),
])

# Marks a NULL counterparty inside the partial table; it never counts as a counterparty.
NO_COUNTERPARTY = -(2 ** 63)
PARTIAL_COLUMNS = "customer_id string, channel string, cp bigint, volume bigint, total_value double, highest_amount double"


def _clean(stream: DataFrame, snapshot_date: dt.date) -> DataFrame:
    kept = stream.select("txn_id", "customer_id", "channel", "amount", "counterparty_id", "txn_ts")
    kept = kept.filter(quarantine_reason().isNull())
    kept = kept.withColumn("month_idx", period_index("txn_ts", snapshot_date)).filter(F.col("month_idx").isNotNull())
    return kept.withColumn("channel", normalized_channel()).drop("txn_ts")


def _earlier(spark: SparkSession, folder: str, batch_id: int, months: list[int]) -> DataFrame | None:
    """Rows stored under ``folder`` by earlier batches for the given months."""
    if not any(int(name[6:]) < batch_id for name in list_dirs(spark, folder) if name.startswith("batch=")):
        return None
    return spark.read.parquet(folder).filter((F.col("batch") < batch_id) & F.col("month_idx").isin(months))


def partial_rollup(batch: DataFrame) -> DataFrame:
    """Per (customer, period, channel, counterparty): count, total and largest amount of a batch."""
    cp = F.coalesce(F.col("counterparty_id"), F.lit(NO_COUNTERPARTY)).alias("cp")
    return batch.groupBy("customer_id", "month_idx", "channel", cp).agg(
        F.count(F.lit(1)).alias("volume"), F.sum("amount").alias("total_value"), F.max("amount").alias("highest_amount"))


def rollup_from_partials(partials: DataFrame) -> DataFrame:
    """The rollup of all partials: per-counterparty rows merged, then counted per (customer, period, channel)."""
    fine = partials.groupBy("customer_id", "month_idx", "channel", "cp").agg(
        F.sum("volume").alias("volume"), F.sum("total_value").alias("total_value"),
        F.max("highest_amount").alias("highest_amount"))
    return fine.groupBy("customer_id", "month_idx", "channel").agg(
        F.sum("volume").cast("bigint").alias("volume"), F.sum("total_value").alias("total_value"),
        F.max("highest_amount").alias("highest_amount"),
        F.count(F.when(F.col("cp") != F.lit(NO_COUNTERPARTY), F.lit(1))).cast("bigint").alias("counterparties"))


def start_rollup(spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int = 1,
                 snapshot_date: dt.date = layout.SNAPSHOT_DATE, available_now: bool = True):
    """Start the streaming rollup from Parquet files under ``source`` into ``output``.

    ``output/accepted/batch=N`` holds the transactions that batch N counted, ``output/partials/batch=N``
    their partial rollup and ``output/rollup/month=K/v=N`` the table of month K after batch N.
    """
    stream = _clean(spark.readStream.schema(LEDGER_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source), snapshot_date)

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        months = [r[0] for r in batch.select("month_idx").distinct().collect()]  # six at most
        if not months:
            return
        fresh = batch.dropDuplicates(["txn_id"])
        counted = _earlier(session, f"{output}/accepted", batch_id, months)
        if counted is not None:
            fresh = fresh.join(counted.select("txn_id"), "txn_id", "left_anti")
        accepted = f"{output}/accepted/batch={batch_id}"
        fresh.write.mode("overwrite").partitionBy("month_idx").parquet(accepted)
        rows = session.read.schema(fresh.schema).parquet(accepted)
        partial_rollup(rows).write.mode("overwrite").partitionBy("month_idx").parquet(f"{output}/partials/batch={batch_id}")
        schema = f"{PARTIAL_COLUMNS}, batch bigint, month_idx int"
        partials = session.read.schema(schema).parquet(f"{output}/partials")
        for month in months:
            month_rows = partials.filter((F.col("month_idx") == month) & (F.col("batch") <= batch_id))
            rollup_from_partials(month_rows).write.mode("overwrite").parquet(f"{output}/rollup/month={month}/v={batch_id}")

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_rollup(spark: SparkSession, output: str) -> DataFrame:
    """The newest committed version of every month of the rollup table."""
    paths = []
    for month in list_dirs(spark, f"{output}/rollup"):
        versions = committed_versions(spark, f"{output}/rollup/{month}")
        if versions:
            paths.append(f"{output}/rollup/{month}/v={versions[-1]}")
    columns = "customer_id string, month_idx int, channel string, volume bigint, total_value double, highest_amount double, counterparties bigint"
    return spark.read.schema(columns).parquet(*paths) if paths else spark.createDataFrame([], columns)


def replay_as_files(df: DataFrame, folder: str, chunks: int, order_col: str = "ingested_at") -> list[str]:
    """Write a table as ``chunks`` successive folders in arrival order, for a file stream to read.

    Chunk boundaries are quantiles of ``order_col``; each chunk is written after the
    previous one, so the stream picks them up in order, one batch per chunk.
    """
    key = F.col(order_col).cast("timestamp").cast("double")
    cuts = df.select(key.alias("__k")).approxQuantile("__k", [i / chunks for i in range(1, chunks)], 0.001)
    bounds = [None, *sorted(set(cuts)), None]
    paths = []
    for i in range(len(bounds) - 1):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (key > F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (key <= F.lit(bounds[i + 1]))
        path = f"{folder}/chunk={i:05d}"
        df.filter(cond).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths
