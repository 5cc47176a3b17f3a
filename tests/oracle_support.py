"""Compare a Spark query with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["train_snapshots", "test_snapshots", "holdout_labels", "data_dictionary", "customer_profiles",
          "txn_ledger", "daily_balances"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def assert_matches(spark_df, con, sql: str, keys: list[str], rel: float = 1e-9, abs_: float = 1e-9) -> int:
    """Rows of ``spark_df`` equal the SQL result, matched on ``keys``; returns the row count."""
    cols = spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    cur = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})")
    want = cur.fetchall()
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    idx = [cols.index(k) for k in keys]

    def key(row):
        return tuple((v is None, v) for v in (row[i] for i in idx))

    got.sort(key=key)
    want.sort(key=key)
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if hasattr(b, "item"):
                b = b.item()
            if isinstance(a, (int,)) and isinstance(b, float) and not isinstance(a, bool):
                a = float(a)
            assert _same(a, b, rel, abs_), f"{c}: spark {a!r} != sql {b!r} in row {g}"
    return len(got)
