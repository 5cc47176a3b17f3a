"""The streaming rollup survives a restart and a re-delivered chunk without loss or double counting."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from stresslab import layout
from stresslab.plans import streaming
from stresslab.plans.ledger import monthly_channel_rollup
from stresslab.streaming.ledger_rollup import LEDGER_SCHEMA, current_rollup, replay_as_files, start_rollup

COLS = ["customer_id", "month_idx", "channel", "volume", "total_value", "highest_amount", "counterparties"]


def _rows(df):
    out = []
    for r in df.select(*COLS).collect():
        out.append((r[0], r[1], r[2], r[3], round(r[4], 6), r[5], r[6]))
    return sorted(out)


def test_restart_and_redelivery(spark, sf001):
    root = tempfile.mkdtemp(prefix="stresslab-stream-test-")
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(os.path.join(sf001, "txn_ledger.parquet"))
    staged = os.path.join(root, "staged")
    chunks = replay_as_files(ledger, staged, chunks=4)
    feed = os.path.join(root, "feed")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")

    def deliver(i: int, name: str) -> None:
        spark.read.parquet(chunks[i]).write.mode("overwrite").parquet(os.path.join(feed, name))

    deliver(0, "a")
    deliver(1, "b")
    start_rollup(spark, os.path.join(feed, "*"), out, ckpt).awaitTermination()
    first = current_rollup(spark, out).agg(F.sum("volume")).first()[0]
    # The stream stops; the rest arrives, with chunk 1 delivered a second time under a new name.
    deliver(2, "c")
    deliver(1, "d")
    deliver(3, "e")
    start_rollup(spark, os.path.join(feed, "*"), out, ckpt).awaitTermination()
    final = current_rollup(spark, out)
    assert first < final.agg(F.sum("volume")).first()[0]
    assert _rows(final) == _rows(monthly_channel_rollup(spark, sf001))


def test_files_in_any_order(spark, sf001):
    """A file of December after one of June, and one file twice: nothing is late and nothing counts twice."""
    root = tempfile.mkdtemp(prefix="stresslab-stream-test-")
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(os.path.join(sf001, "txn_ledger.parquet"))
    chunks = replay_as_files(ledger, os.path.join(root, "staged"), chunks=6, order_col="txn_ts")
    feed, out, ckpt = (os.path.join(root, name) for name in ("feed", "out", "ckpt"))
    for part in ([5, 2], [0, 4, 2], [3, 1]):
        for i in part:
            spark.read.parquet(chunks[i]).write.parquet(os.path.join(feed, f"{len(os.listdir(feed)) if os.path.isdir(feed) else 0}-{i}"))
        start_rollup(spark, os.path.join(feed, "*"), out, ckpt).awaitTermination()
    assert _rows(current_rollup(spark, out)) == _rows(monthly_channel_rollup(spark, sf001))


def test_a_chunk_of_many_files_is_one_batch(spark, tmp_path, monkeypatch):
    """A ledger stored in more files must not have the months rebuilt more often."""
    rows = spark.range(240).selectExpr(
        "id AS txn_id", "concat('C', id % 7) AS customer_id", f"'{layout.CHANNEL_NAMES[0]}' AS channel", "CAST(id + 1 AS DOUBLE) AS amount", "id % 5 AS counterparty_id",
        "CAST(timestampadd(HOUR, id * 12, TIMESTAMP_NTZ '2026-02-01 00:00:00') AS TIMESTAMP_NTZ) AS txn_ts",
        "CAST(timestampadd(HOUR, id * 12, TIMESTAMP_NTZ '2026-02-02 00:00:00') AS TIMESTAMP_NTZ) AS ingested_at", "CAST(NULL AS STRING) AS memo")
    rows.repartition(3).write.parquet(str(tmp_path / "txn_ledger.parquet"))
    monkeypatch.setattr(streaming, "scratch_path", lambda *_: str(tmp_path / "run"))
    found = streaming.streaming_ledger_rollup(spark, str(tmp_path))
    assert len(list((tmp_path / "run/out/accepted").glob("batch=*"))) <= 4
    assert _rows(found) == _rows(monthly_channel_rollup(spark, str(tmp_path))) != []
