"""Joins against row lists whose size is only known once they are built."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stresslab.session import cut_lineage

BROADCAST_ROWS = 1_000_000


def sized_lookup(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``rows`` of a few short columns, checkpointed and counted: up to ``most`` of them are broadcast,
    so that the large side of a join stays where it is; more are left to an ordinary shuffled join."""
    rows = cut_lineage(rows)
    return F.broadcast(rows) if rows.count() <= most else rows
