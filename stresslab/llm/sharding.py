"""Uniform shuffle of a table into shards whose row counts differ by one at most.

How many rows each input partition sends to each shard is drawn first, as a matrix with the exact row and
column sums (a multivariate hypergeometric draw), just as a perfect shuffle would have it. Each partition
then deals its rows out in random order by its row of the matrix, the rows are exchanged, and each shard is
put in random order again. Every arrangement is equally likely, and no shard needs a correction afterwards.

The input is checkpointed first, so that a task that runs again deals out the same rows in the same order.
Defined results: null and empty texts are rows like others; repeated rows are dealt out one by one; an empty
table gives an empty result; columns named ``shard`` or ``slot`` in the input are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stresslab.llm.numbering import number_rows
from stresslab.session import cut_lineage
from stresslab.sources.tables import read_table

SHARDS = 40
MAX_PARTITIONS = 20_000
# NumPy draws hypergeometric samples from fewer rows than this.
NUMPY_ROWS = 1_000_000_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows, taken at random without putting back, are among the ``good`` ones; any number of rows.

    Chances are summed over nine standard deviations around the likeliest count; what lies outside weighs
    less than the rounding of a double."""
    whole = good + bad
    middle = (good + 1) * (draws + 1) // (whole + 2)
    reach = 10 + int(9 * np.sqrt(good / whole * (bad / whole) * draws * ((whole - draws) / max(whole - 1, 1))))
    low, high = max(0, draws - bad, middle - reach), min(good, draws, middle + reach)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    chances = np.concatenate([[0.0], np.cumsum(steps)])
    summed = np.cumsum(np.exp(chances - chances.max()))
    return low + int(np.searchsorted(summed, rng.random() * summed[-1], side="right"))


def _draw(rng: np.random.Generator, room: np.ndarray, rows: int) -> np.ndarray:
    """How many of ``rows`` rows go to each shard, whose free places are ``room``."""
    left = int(room.sum())
    if left < NUMPY_ROWS:
        return rng.multivariate_hypergeometric(room, rows, method="marginals")
    sent = np.zeros_like(room)
    for shard, places in enumerate(map(int, room)):
        sent[shard] = hypergeometric(rng, places, left - places, rows)
        left, rows = left - places, rows - int(sent[shard])
    return sent


def communication_matrix(counts: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; shard totals differ by one at most.

    The rows of one half of the partitions are drawn first, then each half is split in the same way, so that
    few draws are from very many rows."""
    rng = np.random.default_rng(seed)
    matrix = np.zeros((len(counts), shards), np.int64)
    lucky = rng.permutation(shards)  # the shards that get one row more
    before = np.concatenate([[0], np.cumsum(np.array(counts, np.int64))])
    open_ranges = [(0, len(counts), (int(before[-1]) + shards - 1 - lucky) // shards)]
    while open_ranges:
        start, stop, room = open_ranges.pop()
        if stop - start == 1:
            matrix[start] = room
        elif stop > start:
            half = (start + stop) // 2
            first = _draw(rng, room, int(before[half] - before[start]))
            open_ranges += [(start, half, first), (half, stop, room - first)]
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place in the shard, gapless from 0."""
    stored = cut_lineage(rows.drop("shard", "slot").coalesce(MAX_PARTITIONS))
    sizes = {r["p"]: r["count"] for r in stored.groupBy(F.spark_partition_id().alias("p")).count().collect()}
    if not sizes:
        return stored.select("*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    counts = [sizes.get(p, 0) for p in range(max(sizes) + 1)]
    matrix = communication_matrix(counts, shards, seed)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        rng = np.random.default_rng([seed, part])
        hands = rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), matrix[part])) if part < len(matrix) else None
        for batch in batches:
            n = batch.num_rows
            if n:
                added = [pa.array(hands[at: at + n]), pa.array(rng.integers(0, 2**63 - 1, n, np.int64))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "shard", "__order"])
                at += n

    def dealt(table: DataFrame) -> DataFrame:
        schema = T.StructType([*table.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("__order", T.LongType())])
        return table.mapInArrow(deal, schema)

    places = dealt(stored.select(F.lit(True).alias("__row"))).drop("__row")
    return number_rows(dealt(stored), "shard", "__order", "slot", counted=places).drop("__order")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size that it takes there."""
    text = F.coalesce("text", F.lit(""))
    narrow = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(narrow).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                              F.lit(None).cast("int").alias("grown_shard"))


def shard_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with shard and slot, ready to be written by shard."""
    return shuffle_into_shards(docs)
