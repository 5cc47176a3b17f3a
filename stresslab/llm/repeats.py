"""Removal of passages that were already seen: distributed prefix doubling over byte positions.

A byte goes when a string of ``length`` bytes that covers it also starts earlier, in a document with a smaller
id or further up in the same one. Positions are ranked by the string that starts there, at a quarter of the
length, at half of it and at the whole: the name of a longer string is made from the pair of names at its two
halves, so equal strings get equal names in every task. Spark sorts the positions by name after each step, and
only those whose string occurs elsewhere stay for the next.

Most positions never become rows. Every string of the full length has one landmark, the least name of the
current step inside it; equal strings have it at the same place. Neighbouring strings with the same landmark
form a stretch, and stretches are what is sorted:
  - a stretch equal to an earlier one is repeated as a whole;
  - a stretch whose landmark occurs nowhere else holds nothing that is repeated;
  - only the others go on, and at the full length each string is a stretch of its own.

Hot strings: copies inside one batch are settled there and travel as merged ranges; a landmark with many
contexts in one batch is known to be shared, so its stretches are dealt out by their own content.

Defined results: null texts are empty; texts shorter than ``length`` stay whole; null ids count as later than
all others; equal ids are ordered by a hash of their texts; of equal rows the first stays; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stresslab.llm.batches import small_batches
from stresslab.session import cut_lineage
from stresslab.sources.tables import read_table

LENGTH = 100
CHUNK_BITS = 19  # strings looked at together; bounds the memory that a long text takes
CROWD = 16  # contexts of one landmark in a batch from which its stretches are dealt out by content
STRETCH = "landmark long, digest int, dealt long, doc long, tie long, start int, n int, data binary"


def _pair(a: np.ndarray, b: np.ndarray, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """One 64-bit name for each pair of names."""
    x = a * np.uint64(factor) + (b ^ (b >> np.uint64(29)))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTES = _pair(np.arange(1, 257, dtype=np.uint64), np.arange(257, 513, dtype=np.uint64))


def _lengthen(names: np.ndarray, have: int, want: int) -> np.ndarray:
    """Names of the strings of ``want`` bytes from those of ``have`` bytes, by doubling."""
    while have < want:
        step = min(have, want - have)
        names = _pair(names[:-step], names[step:])
        have += step
    return names


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _stretches(data: np.ndarray, at: np.ndarray, size: int, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, start in ``data``, strings, landmark, digest) of every stretch of the texts that lie between the
    offsets ``at``, with names of ``size`` bytes as landmarks. Landmark and digest tell stretches apart by 95 bits."""
    chunk, half = 1 << CHUNK_BITS, length // 2
    mask = np.uint64(2 * chunk - 1)
    for first in range(0, len(data) - length + 1, chunk):
        names = {1: _BYTES[data[first: first + chunk + length - 1]]}
        for short, long in ((1, length // 4), (length // 4, half), (half, length)):
            if short < size or long == half:
                names[long] = _lengthen(names[short], short, long)
        ranked, halves = names[size], names[half]
        # The place in the low bits makes the leftmost of equal names the landmark.
        place = np.arange(len(ranked), dtype=np.uint64)
        landmarks = (_least((ranked & ~mask) | place, length - size + 1) & mask).astype(np.int64)
        low, high = np.searchsorted(at, [first, first + len(landmarks) - 1], "right") - 1
        inside = np.diff(np.clip(at[low: high + 2], first, first + len(landmarks)))
        text = np.repeat(np.arange(low, high + 1), inside)
        whole = np.arange(first, first + len(landmarks)) <= np.repeat(at[low + 1: high + 2] - length, inside)
        starts = np.concatenate([[0], np.flatnonzero((landmarks[1:] != landmarks[:-1]) | (whole[1:] != whole[:-1])
                                                     | (text[1:] != text[:-1])) + 1])
        n = np.diff(np.append(starts, len(landmarks)))
        starts, n = starts[whole[starts]], n[whole[starts]]
        last, rest = starts + n - 1, length - half
        digest = _pair(_pair(halves[starts], halves[starts + rest], 0xA0761D6478BD642F),
                       _pair(halves[last], halves[last + rest], 0xE7037ED1A0B428DB) + n.astype(np.uint64), 0x8EBC6AF09C88C6E3)
        yield text[starts], starts + first, n, ranked[landmarks[starts]], (digest >> np.uint64(33)) + np.uint64(1)


def _binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and the offsets of its values."""
    at = np.frombuffer(column.buffers()[1], np.int32)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[at[0]: at[-1]], at - at[0]


def _slices(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """The bytes from each ``start`` as a binary column."""
    at = np.concatenate([[0], np.cumsum(size)])
    taken = data[np.arange(at[-1]) + np.repeat(start - at[:-1], size)]
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(taken)])


def _rows(landmark: np.ndarray | None, data: pa.Array | None, *columns: np.ndarray) -> pa.RecordBatch:
    count = len(columns[0])
    names = pa.nulls(count, pa.int64()) if landmark is None else pa.array(landmark.view(np.int64))
    kinds = [np.int32, np.int64, np.int64, np.int64, np.int32, np.int32]
    return pa.RecordBatch.from_arrays(
        [names, *(pa.array(c.view(np.int64).astype(kind)) for c, kind in zip(columns, kinds)), pa.nulls(count, pa.binary()) if data is None else data],
        [c.split()[0] for c in STRETCH.split(", ")])


def _ranker(size: int, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stretches of the texts (doc, tie, start, data), settled where the batch itself holds an earlier copy.

    Rows without a landmark are ranges of repeated strings. A row of no strings tells the others that its
    landmark is shared. Only the middle step passes the bytes on: after the first, few texts are left."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = _binary(batch.column("data"))
            found = [x for x in _stretches(data, at, size, length) if len(x[0])]
            if not found:
                continue
            text, place, n, landmark, digest = (np.concatenate(x) for x in zip(*found))
            doc, tie, offset = (batch.column(c).to_numpy(zero_copy_only=False)[text] for c in ("doc", "tie", "start"))
            start = place - at[text] + offset
            order = np.lexsort((start, tie, doc, digest, landmark))
            same = {k: v[order][1:] == v[order][:-1] for k, v in (("landmark", landmark), ("digest", digest))}
            copy = np.concatenate([[False], same["landmark"] & same["digest"]])
            first = order[np.maximum.accumulate(np.where(copy, 0, np.arange(len(order))))]
            repeated = np.zeros(len(order), bool)
            repeated[order] = (doc[order] != doc[first]) | (tie[order] != tie[first]) | (start[order] != start[first])
            dealt, shared = np.zeros(len(order), np.uint64), np.empty(0, np.uint64)
            if size < length:
                names, contexts = np.unique(landmark[order][~copy], return_counts=True)
                shared = names[contexts >= CROWD]
                dealt = np.where(np.isin(landmark, shared), digest, dealt)
            open_ = ~repeated
            carried = _slices(data, place[open_], n[open_] + length - 1) if size == length // 2 else None
            yield _rows(landmark[open_], carried, *(c[open_] for c in (digest, dealt, doc, tie, start, n)))
            if len(shared):
                yield _rows(shared, None, *[np.zeros(len(shared), np.int64)] * 6)
            if repeated.any():
                doc, tie, start, n = (c[repeated] for c in (doc, tie, start, n))
                joined = (doc[1:] == doc[:-1]) & (tie[1:] == tie[:-1]) & (start[1:] == start[:-1] + n[:-1])
                heads = np.concatenate([[0], np.flatnonzero(~joined) + 1])
                yield _rows(None, None, np.ones(len(heads), np.int64), start[heads] + doc[heads], doc[heads], tie[heads], start[heads], np.add.reduceat(n, heads))

    return rank


def _settle(texts: DataFrame, size: int, length: int) -> DataFrame:
    """(doc, tie, start, n, data, repeated): ranges of repeated strings, and those that need longer names."""
    stretches = texts.select("doc", "tie", "start", "data").mapInArrow(_ranker(size, length), STRETCH).repartition("landmark", "dealt")
    group = Window.partitionBy("landmark", "dealt")
    copies = Window.partitionBy("landmark", "dealt", "digest").orderBy("doc", "tie", "start")
    ranked = stretches.withColumn("repeated", F.col("landmark").isNull() | (F.rank().over(copies) > 1))
    if size < length:
        several = (F.col("dealt") != 0) | (F.min("digest").over(group) != F.max("digest").over(group))
        ranked = ranked.withColumn("several", several).where("n > 0 AND (repeated OR several)")
    else:
        ranked = ranked.where("repeated")
    settled = cut_lineage(ranked.select("doc", "tie", "start", "n", F.when(~F.col("repeated"), F.col("data")).alias("data"), "repeated"))
    # The sorted rows are not read again. Spark deletes them once the driver's memory has been cleared of them.
    del stretches, ranked
    gc.collect()
    texts.sparkSession.sparkContext._jvm.System.gc()
    return settled


def _spans(ranges: DataFrame) -> DataFrame:
    """The different ranges of each text in one array, each as start * 2^32 + n."""
    return ranges.groupBy("doc", "tie").agg(F.collect_set(F.expr("shiftleft(CAST(start AS LONG), 32) | n")).alias("spans"))


def _runs(spans: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """The maximal runs of bytes that strings starting in ``spans`` cover."""
    spans = np.sort(spans)
    start = spans >> 32
    stop = np.maximum.accumulate(start + (spans & 0xFFFFFFFF) + length - 1) if len(spans) else start
    heads = np.flatnonzero(np.concatenate([[True], start[1:] > stop[:-1]])[: len(start)])
    return zip(start[heads].tolist(), stop[np.append(heads[1:], len(start)) - 1].tolist() if len(heads) else [])


def _cutter(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The bytes that no repeated string covers, and the number of runs removed."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for data, spans, again in zip(*(batch.column(c) for c in ("data", "spans", "again"))):
                text, parts, end, runs = data.as_buffer(), [], 0, []
                if again.as_py():
                    runs = [(0, text.size)] if text.size >= length else []
                elif spans.is_valid:
                    runs = list(_runs(spans.values.to_numpy(), length))
                for start, stop in runs:
                    parts.append(text[end:start])
                    end = stop
                kept.append(b"".join([*parts, text[end:]]))
                removed.append(len(runs))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "n_spans", "kept"])

    return cut


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_spans, kept) of every row of ``docs`` (doc_id, text): the UTF-8 bytes that are left
    and the number of runs removed. ``length`` is at least 8."""
    data = F.coalesce("text", F.lit("")).cast("binary")
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc")
    unique = docs.groupBy(place).count().where("count > 1").isEmpty()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), place, (F.lit(0).cast("long") if unique else F.xxhash64("text")).alias("tie"),
                        F.lit(0).alias("start"), data.alias("data"))
    with small_batches(docs.sparkSession):
        quarter = _settle(texts, length // 4, length)
        spans = texts.join(_spans(quarter.where("NOT repeated")), ["doc", "tie"]).select("doc", "tie", F.explode("spans").alias("span"), "data")
        half = _settle(spans.selectExpr(
            "doc", "tie", "CAST(span >> 32 AS INT) AS start",
            f"substring(data, CAST(span >> 32 AS INT) + 1, CAST(span & 4294967295 AS INT) + {length - 1}) AS data"), length // 2, length)
        del spans
        full = _settle(half.where("NOT repeated"), length, length)
    ranges = _spans(quarter.unionByName(half).unionByName(full).where("repeated"))
    again = F.row_number().over(Window.partitionBy("doc", "tie").orderBy("start")) > 1
    return (texts.join(ranges, ["doc", "tie"], "left").withColumn("again", again)
            .select("doc_id", F.length("data").cast("long").alias("n_bytes"), "data", "spans", "again")
            .mapInArrow(_cutter(length), "doc_id long, n_bytes long, n_spans long, kept binary"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes that were seen before are cut."""
    kept = cut_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
