"""How many whole texts reach a Python worker at once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs started inside the block hand at most ``rows`` rows at a time to Python workers, so that long
    texts don't fill their memory. Plans are built when a job starts: end the block with an action."""
    before = spark.conf.get(ROWS_CONF)
    spark.conf.set(ROWS_CONF, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(ROWS_CONF, before)
