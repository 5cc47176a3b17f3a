"""Phrases whose words keep together, per language, counted in quotient filters.

A phrase is two to four words of one piece of text. Its word ids are packed into 80 bits, and an invertible
permutation spreads these over the whole range. The leading bytes are the quotient: they name the bucket that a
phrase belongs to. What is left is stored in full, so a counter never mixes two phrases and the phrase can be
read back from it. Each task turns its part of the table into one sorted filter; the filters are dealt out by
quotient and merged, which also spreads very frequent phrases, since a filter holds each of them once.

Only what can still reach the least count is counted: ids go to words that reach it, and phrases of three and
four words are looked at where all their word pairs may reach it. These pairs are marked in a bitmap of fixed
size; when it fills up it spares less work but loses nothing. ``VOCABULARY`` bounds the ids that every task
holds; phrases with words beyond it are counted by their spelling.

Defined results: null texts are empty; a null language is ``und``; equal rows count each; an empty table gives
an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stresslab.llm.batches import small_batches
from stresslab.llm.wordnames import Words, permute, restore, words_of
from stresslab.session import cut_lineage
from stresslab.sources.tables import read_table

LEAST = 30
TOP = 2000
LONGEST = 4
VOCABULARY = 2**20 - 1  # word ids take 20 bits
MARK_BITS = 26
SHARD = 3_000_000  # phrases that a task holds before it closes a filter

# Per byte: 0 in a word, 1 between words (space, tab), 2 between pieces (.,;:!? and U+000A to U+000D).
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\v\f\r")] = 2
def _words(batch: pa.RecordBatch) -> Iterator[Words]:
    return words_of(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), KIND)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for words in _words(batch):
            names, first, count = np.unique(words.names, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), pa.array(langs[words.text[first]], pa.string()),
                 pa.array([words.spelled(i, i) for i in first], pa.binary()).cast(pa.string()), pa.array(count)], ["name", "lang", "word", "count"])


def _pack(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The permuted 64 bits of every run of ``size`` ids, and the 16 bits that did not fit in."""
    count = len(ids) - size + 1
    high = np.zeros(count, np.uint64)
    for k in range(min(size, 3)):
        high |= ids[k: k + count] << np.uint64(20 * k)
    low = ids[3: 3 + count] if size > 3 else np.zeros(count, np.uint64)
    high |= (low & np.uint64(15)) << np.uint64(60)
    low = low >> np.uint64(4)
    return permute(high ^ permute(low)), low.astype(np.uint16)


def _unpack(key: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The four ids of every counter, 0 where the phrase is shorter."""
    low = low.astype(np.uint64)
    high = restore(key) ^ permute(low)
    mask = np.uint64(VOCABULARY)
    return np.stack([high & mask, (high >> np.uint64(20)) & mask, (high >> np.uint64(40)) & mask, (high >> np.uint64(60)) | (low << np.uint64(4))], 1)


def _add_up(key: np.ndarray, low: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted counters with equal ones added up."""
    order = np.lexsort((low, key)) if low.any() else np.argsort(key, kind="stable")
    key, low, count = key[order], low[order], count[order]
    heads = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (low[1:] != low[:-1])]))
    return key[heads], low[heads], np.add.reduceat(count, heads)


FILTER = "quotient int, remainders binary, rests binary, counts binary"


def _close(held: list[tuple[np.ndarray, np.ndarray]], width: int) -> pa.RecordBatch:
    """One filter, a row for each quotient of ``width`` bytes. Counters take one byte where that is enough."""
    key, low = (np.concatenate(x) for x in zip(*held))
    key, low, count = _add_up(key, low, np.ones(len(key), np.int64))
    quotient = (key >> np.uint64(64 - 8 * width)).astype(np.int32)
    heads = np.concatenate([[0], np.flatnonzero(quotient[1:] != quotient[:-1]) + 1, [len(key)]])
    remainders = key.astype(">u8").view(np.uint8).reshape(-1, 8)[:, width:]
    rows = [(remainders[a:b].tobytes(), low[a:b].tobytes() if low[a:b].any() else b"",
             count[a:b].astype(np.uint8 if count[a:b].max() < 256 else np.int64).tobytes()) for a, b in zip(heads, heads[1:])]
    return pa.RecordBatch.from_arrays([pa.array(quotient[heads[:-1]]), *(pa.array(c, pa.binary()) for c in zip(*rows))],
                                      [c.split()[0] for c in FILTER.split(", ")])


def _ids(words: Words, vocabulary: np.ndarray) -> np.ndarray:
    """The place of each word in the sorted vocabulary, from 1; 0 for others."""
    at = np.minimum(np.searchsorted(vocabulary, words.names), len(vocabulary) - 1)
    return np.where(vocabulary[at] == words.names, at + 1, 0).astype(np.uint64)


def _filler(sizes: tuple[int, ...], width: int, vocabulary, marks=None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Filters of the phrases of ``sizes`` words whose pairs are all marked."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for words in _words(batch):
                ids = _ids(words, vocabulary.value)
                if len(ids) < 2:
                    continue
                paired = (ids[1:] > 0) & (ids[:-1] > 0) & (words.piece[1:] == words.piece[:-1])
                if marks is not None:
                    place = _pack(ids, 2)[0] >> np.uint64(64 - MARK_BITS)
                    paired &= (marks.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                for size in sizes:
                    if len(ids) < size:
                        continue
                    whole = np.logical_and.reduce([paired[k: len(paired) - size + 2 + k] for k in range(size - 1)])
                    key, low = _pack(ids, size)
                    held.append((key[whole], low[whole]))
                    count += int(whole.sum())
                if count >= SHARD:
                    yield _close(held, width)
                    held, count = [], 0
        if count:
            yield _close(held, width)

    return fill


def _merger(width: int, least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Phrases that reach ``least``, from filters that lie together by quotient."""

    def read(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tails = np.frombuffer(row["remainders"], np.uint8).reshape(-1, 8 - width)
        key = np.zeros((len(tails), 8), np.uint8)
        key[:, width:] = tails
        key = key.view(">u8").ravel().astype(np.uint64) | np.uint64(row["quotient"] << (64 - 8 * width))
        low = np.frombuffer(row["rests"], np.uint16) if row["rests"] else np.zeros(len(key), np.uint16)
        return key, low, np.frombuffer(row["counts"], np.uint8 if len(row["counts"]) == len(key) else np.int64).astype(np.int64)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for start in range(len(batch)) for row in batch.slice(start, 1).to_pylist())
        for _, filters in groupby(rows, lambda row: row["quotient"]):
            key, low, count = _add_up(*(np.concatenate(x) for x in zip(*map(read, filters))))
            often = count >= least
            ids = _unpack(key[often], low[often]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(key[often].view(np.int64)), *(pa.array(ids[:, k]) for k in range(4)), pa.array(count[often])],
                                             ["key", "w1", "w2", "w3", "w4", "count"])

    return merge


def _speller(vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of phrases with a word that has no id, by spelling."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, found = batch.column("lang").to_pylist(), Counter()
            for words in _words(batch):
                unknown = np.concatenate([[0], np.cumsum(_ids(words, vocabulary.value) == 0)])
                for size in range(2, LONGEST + 1):
                    count = len(words.names) - size + 1
                    if count > 0:
                        some = (unknown[size:] > unknown[:count]) & (words.piece[size - 1:] == words.piece[:count])
                        found.update((langs[words.text[i]], words.spelled(i, i + size - 1)) for i in np.flatnonzero(some))
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.binary()).cast(pa.string()),
                                              pa.array(list(found.values()), pa.int64())], ["lang", "phrase", "a"])

    return spell


def phrase_counts(docs: DataFrame, least: int = LEAST, vocabulary: int = VOCABULARY) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, a) of every phrase of one to four words found at least ``least`` times in ``docs``
    (lang, text), and (lang, n) with the number of all words."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    with small_batches(spark):
        counted = cut_lineage(texts.mapInArrow(_count_words, "name long, lang string, word string, count long")
                              .groupBy("name", "lang", "word").agg(F.sum("count").alias("a")))
        totals = counted.groupBy("lang").agg(F.sum("a").alias("n"))
        frequent = cut_lineage(counted.where(F.col("a") >= least))
        singles = frequent.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "a")
        overflow = frequent.count() > vocabulary
        chosen = frequent.orderBy(F.desc("a"), "name").limit(vocabulary) if overflow else frequent
        names = np.sort(chosen.select("name").toArrow().column("name").to_numpy().view(np.uint64))
        if not len(names):
            return singles, totals
        places = spark.createDataFrame(pa.table({"name": names.view(np.int64), "id": np.arange(1, len(names) + 1)}))
        spelling = cut_lineage(places.join(frequent, "name").select("id", "lang", "word"))
        width = 1 + int(np.log2(max(1, counted.agg(F.sum("a")).first()[0] / 1e9) + 1) // 8)
        sent = spark.sparkContext.broadcast(names)

        def often(sizes: tuple[int, ...], marks=None) -> DataFrame:
            filters = texts.mapInArrow(_filler(sizes, width, sent, marks), FILTER)
            return cut_lineage(filters.repartition("quotient").sortWithinPartitions("quotient")
                               .mapInArrow(_merger(width, least), "key long, w1 long, w2 long, w3 long, w4 long, count long"))

        pairs = often((2,))
        place = F.shiftrightunsigned("key", 64 - MARK_BITS) + 1  # the bitmap functions count from 1
        bitmap = np.zeros(2**MARK_BITS // 8, np.uint8)
        for row in pairs.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toLocalIterator():
            start = (row["bucket"] - 1) * 4096
            bitmap[start: start + 4096] = np.frombuffer(row["bits"], np.uint8)
        phrases = pairs.unionByName(often(tuple(range(3, LONGEST + 1)), spark.sparkContext.broadcast(bitmap)))
    for k in range(1, LONGEST + 1):
        known = spelling.select(F.col("id").alias(f"w{k}"), *(["lang"] if k == 1 else []), F.col("word").alias(f"s{k}"))
        phrases = phrases.join(known, f"w{k}", "left")
    parts = [f"s{k}" for k in range(1, LONGEST + 1)]
    spelled = phrases.select("lang", F.concat_ws(" ", *parts).alias("phrase"), sum(F.col(p).isNotNull().cast("int") for p in parts).alias("size"), F.col("count").alias("a"))
    if overflow:
        rest = (texts.mapInArrow(_speller(sent), "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
                .where(F.col("a") >= least))
        spelled = spelled.unionByName(rest.select("lang", "phrase", F.size(F.split("phrase", " ")).alias("size"), "a"))
    return cut_lineage(singles.unionByName(spelled)), totals


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST, vocabulary: int = VOCABULARY) -> DataFrame:
    """The ``top`` phrases of each language by how often their parts occur together.

    A phrase counts by its weakest cut into two parts, and goes when a longer one that contains it has at
    least 80 % of its occurrences."""
    counts, totals = phrase_counts(docs, least, vocabulary)
    candidates = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    within = (candidates.where("size > 2").select("lang", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> array_join(slice(words, i, n), ' '))))")).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = candidates.join(within, ["lang", "phrase"], "left").where("longer IS NULL OR CAST(100 AS DECIMAL(20,0)) * longer < CAST(80 AS DECIMAL(20,0)) * a")
    cuts = (kept.select("lang", "phrase", "a", "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
            .selectExpr("lang", "phrase", "a", "k", "array_join(slice(words, 1, k), ' ') AS head", "array_join(slice(words, k + 1, size), ' ') AS tail"))
    heads, tails = (counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)) for part, count in (("head", "l"), ("tail", "r")))
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
              .withColumn("score", F.expr("CAST(2000000 AS DECIMAL(20,0)) * a div (l + r)")))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ranked = weakest.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    return (ranked.join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
