"""Score snapshots as they arrive, with a model that was fitted once and saved.

A score depends on its own row and the saved model alone, so neither the order of the files nor their split into
batches changes it. The checkpoint holds which files were read and which IDs were scored: a job that stopped goes
on where it was, and a customer delivered again keeps the first score. The sink commits the files of a batch
together, so readers see each batch whole and once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stresslab import layout
from stresslab.plans.baseline import load_baseline

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Keeps the seen IDs on disk, so that their number is not bounded by an executor's memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_scoring(spark: SparkSession, model_path: str, source: str, schema: T.StructType, output: str, checkpoint: str,
                  files_per_batch: int = 100, available_now: bool = True):
    """Score the Parquet files that arrive under ``source`` into the table ``output`` (ID, probability)."""
    model = load_baseline(spark, model_path)
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        # Only the ID is compared, and rows are scored before they are dealt out by it: a wide row stays where it was read.
        scores = model.score(rows, [layout.ID]).dropDuplicates([layout.ID])
        writer = scores.writeStream.format("parquet").outputMode("append").option("path", output).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def snapshot_scores(spark: SparkSession, output: str) -> DataFrame:
    """All committed scores."""
    return spark.read.schema(f"{layout.ID} string, probability double").parquet(output)
