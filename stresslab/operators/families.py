"""Month families of a snapshot table, from its column names; the schema is enough, no job runs.

The columns of a family carry one suffix after the month prefixes ``m1_`` (newest) to ``m6_``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MONTHS = range(1, 7)


def month_families(columns: list[str], min_months: int = 3) -> list[tuple[str, list[int], list[str]]]:
    """(family, months, column_names) of each suffix that at least ``min_months`` months have."""
    stored = set(columns)
    prefixes = tuple(f"m{k}_" for k in MONTHS)
    suffixes = dict.fromkeys(c[3:] for c in columns if c.startswith(prefixes) and len(c) > 3)
    months = {s: [k for k in MONTHS if f"m{k}_{s}" in stored] for s in suffixes}
    return [(s, ks, [f"m{k}_{s}" for k in ks]) for s, ks in months.items() if len(ks) >= min_months]


def family_table(spark: SparkSession, df: DataFrame, min_months: int = 3) -> DataFrame:
    """One row per family of ``df``'s columns."""
    return spark.createDataFrame(month_families(df.columns, min_months), "family string, months array<int>, column_names array<string>")
