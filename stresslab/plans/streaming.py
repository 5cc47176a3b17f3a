"""The streaming rollup run over the ledger table until it has read everything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stresslab.session import scratch_path
from stresslab.sources.tables import table_path
from stresslab.streaming.ledger_rollup import LEDGER_SCHEMA, current_rollup, replay_as_files, start_rollup


def streaming_ledger_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger into a fresh rollup table and return its final version.

    Every batch rebuilds the months that it touches, so a chunk is taken as one batch, however many files it has."""
    root = scratch_path(spark, "ledger-stream")
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(table_path(data_dir, "txn_ledger"))
    chunks = replay_as_files(ledger, f"{root}/feed", chunks=4)
    files = max(len(spark.read.schema(LEDGER_SCHEMA).parquet(chunk).inputFiles()) for chunk in chunks)
    query = start_rollup(spark, f"{root}/feed/*", f"{root}/out", f"{root}/checkpoint", files_per_batch=files)
    query.awaitTermination()
    return current_rollup(spark, f"{root}/out")
