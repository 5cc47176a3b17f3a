"""Interleave sources in the proportions of target weights.

Each block of a source has a release time and a deadline that follow from the source's weight: of a source
that is due every third slot, the second block may not run before slot 3 and must run before slot 6. The
earliest deadline always goes first. So at every point of the mix, a source has had its share to within
one block. One task computes this order for the whole mix, from the exact weights and without reading
documents; every document then finds its positions from its number within its source. Larger blocks
shorten that task on very long mixes.

The mix lasts until each document has had its turn. A source that its weight calls for more often starts
over, so nothing is dropped and the proportions hold to the end.

Defined results: a null source is a source of its own; repeated rows are scheduled each; a
source without a given weight gets the smallest given one; weights of zero or less are an error; an empty
table gives an empty result. The number of sources is not limited.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice
from math import fsum

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslab.llm.lookups import sized_lookup
from stresslab.llm.numbering import number_rows
from stresslab.session import cut_lineage
from stresslab.sources.tables import read_table

# Weights become whole numbers of this total, so that release times and deadlines are exact.
PARTS = 1 << 60
SLOTS_PER_BATCH = 50_000
# Without given weights a source of n documents weighs n ** DAMPING, which holds large sources back a little.
DAMPING = 0.9


def schedule_blocks(blocks: list[int], weights: list[float]) -> Iterator[tuple[int, int]]:
    """(source, block) of each slot in turn, by earliest deadline first among the released blocks.

    It ends when every source ``s`` has had its first ``blocks[s]`` blocks."""
    total = fsum(weights)
    parts = [max(1, round(w / total * PARTS)) for w in weights]
    whole, slot, unfinished = sum(parts), 0, len(parts)
    due = [(-(-whole // n), s, 0) for s, n in enumerate(parts)]
    heapify(due)
    later: list[tuple[int, int, int, int]] = []
    while unfinished:
        while later and later[0][0] <= slot:
            heappush(due, heappop(later)[1:])
        _, s, k = heappop(due)
        yield s, k
        k += 1
        unfinished -= k == blocks[s]
        heappush(later, (k * whole // parts[s], -(-(k + 1) * whole // parts[s]), s, k))
        slot += 1


def _schedule(counts: DataFrame, weights: dict[str, float] | None, block_rows: int) -> DataFrame:
    """The whole mix as (mix_source, n_documents, block, slot), for ``counts`` (mix_source, count); checkpointed."""
    if weights and min(weights.values()) <= 0:
        raise ValueError("weights must be greater than zero")

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        table = pd.concat(held).sort_values("mix_source")
        names, sizes = table["mix_source"].to_numpy(), table["count"].to_numpy()
        least = min(weights.values()) if weights else 0.0
        shares = [weights.get(s, least) for s in names] if weights else [float(n) ** DAMPING for n in sizes]
        order, start = schedule_blocks([-(-int(n) // block_rows) for n in sizes], shares), 0
        while part := list(islice(order, SLOTS_PER_BATCH)):
            at = [s for s, _ in part]
            yield pd.DataFrame({"mix_source": names[at], "n_documents": sizes[at], "block": [k for _, k in part],
                                "slot": range(start, start + len(part))})
            start += len(part)
    return cut_lineage(counts.repartition(1).mapInPandas(slots, "mix_source string, n_documents long, block long, slot long")
                       .repartition("mix_source", "block"))


def _plan(schedule: DataFrame, block_rows: int) -> DataFrame:
    """One row per source: its documents and the rows it contributes to the mix."""
    return sized_lookup(schedule.groupBy("mix_source", "n_documents").agg((F.count(F.lit(1)) * block_rows).alias("n_rows")))


def _keyed(docs: DataFrame, *also: str) -> DataFrame:
    """Add the source as text and a hash of the id, and of the columns ``also``, that orders a source's documents."""
    source = F.coalesce(F.col("source").cast("string"), F.lit("\0null"))
    return docs.withColumn("mix_source", source).withColumn("mix_key", F.xxhash64("doc_id", *also).bitwiseAND(F.lit(2**63 - 1)))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = 1) -> DataFrame:
    """Every turn of every document: (doc_id, source, round, position), for ``docs`` (doc_id, source).

    ``position`` numbers the mix from 0; ``round`` counts how often the source has started over."""
    rows = cut_lineage(_keyed(docs.select("doc_id", "source")))
    schedule = _schedule(rows.groupBy("mix_source").count(), weights, block_rows)
    numbered = number_rows(rows, "mix_source", "mix_key", "number").join(_plan(schedule, block_rows), "mix_source")
    turns = (numbered.where("number < n_rows")
             .select("*", F.explode(F.expr("sequence(0L, (n_rows - 1 - number) div n_documents)")).alias("round"))
             .withColumn("turn", F.col("round") * F.col("n_documents") + F.col("number"))
             .withColumn("block", F.expr(f"turn div {block_rows}")))
    return (turns.join(schedule.select("mix_source", "block", "slot"), ["mix_source", "block"])
            .select("doc_id", "source", "round", (F.col("slot") * block_rows + F.expr(f"turn % {block_rows}")).alias("position")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents at damped source weights."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def repeat_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with each document as often as the mix holds it, so that the table has the target proportions.

    The last round of a source takes its first documents by hash; one cut-off hash per source tells which,
    so texts are not shuffled. The hash takes in the text, which tells documents without an id apart; rows that
    are equal in id and text take the last round together."""
    rows = cut_lineage(_keyed(docs.select("doc_id", "source", "text"), "text").drop("text"))
    plan = _plan(_schedule(rows.groupBy("mix_source").count(), None, 1), 1)
    last = (number_rows(rows, "mix_source", "mix_key", "number").join(plan, "mix_source").where("number < n_rows % n_documents")
            .groupBy("mix_source").agg(F.max("mix_key").alias("last_key")))
    turns = F.expr("CAST(n_rows div n_documents AS INT) + IF(mix_key <= last_key, 1, 0)")
    return (_keyed(docs, "text").join(plan, "mix_source").join(sized_lookup(last), "mix_source", "left")
            .withColumn("last_key", F.coalesce("last_key", F.lit(-1)))
            .select(*docs.columns, F.explode(F.array_repeat(F.lit(0), turns)).alias("__turn")).drop("__turn"))
