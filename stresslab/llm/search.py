"""Ranked lexical search with bit-sliced signatures.

Documents are indexed in blocks. A block is a table of bits with a column for each document; a term sets the
bits of a few rows, so the rows of a term, combined by AND, are a bitmap of the documents that may hold it. A
term that occurs more often sets the rows of further levels too. The bitmaps never miss a document, only add
some. Their sum, weighted by the terms of a query, is an upper bound of every document's score.

A search takes the documents with the highest bounds first and scores them exactly. Their last place is a score
that the others have to reach, and every document whose bound does is scored exactly as well. So the ranks are
those of a full search, while most texts are read by their signatures only.

Queries are taken in blocks of ``QUERIES``; their terms and weights are what every task gets.

Defined results: null or wordless texts match nothing; null ids rank last among equal scores; each row with a
repeated id is a document of its own; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from stresslab.llm.batches import small_batches
from stresslab.llm.lookups import sized_lookup
from stresslab.llm.wordnames import permute, words_of
from stresslab.session import cut_lineage, scratch_path
from stresslab.sources.tables import read_table

TOP = 10
QUERIES = 500
LEVELS = (1, 2, 4)  # a term is entered once for each of these counts that it reaches
ROWS_A_TERM = 3
LOAD = 16  # rows of the table for each entry of its fullest document
MOST_ROWS = 2**21

# Terms are made of 0-9, A-Z, a-z and everything beyond ASCII.
KIND = np.full(256, 2, np.uint8)
KIND[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 0
KIND[128:] = 0

INDEX = "docs array<long>, sizes array<long>, rows int, bits binary, terms array<long>, holders array<int>"


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, name, count) of the different terms of each text, sorted by both."""
    parts = []
    for words in words_of(texts, [""] * len(texts), KIND):
        order = np.lexsort((words.names, words.text))
        parts.append(_runs(words.text[order], words.names[order], np.ones(len(order), np.int64)))
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    text, name, count = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((name, text))
    return _runs(text[order], name[order], count[order])


def _runs(text: np.ndarray, name: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    heads = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (name[1:] != name[:-1])]))
    return text[heads], name[heads], np.add.reduceat(count, heads)


def _places(names: np.ndarray, level: int, rows: int) -> list[np.ndarray]:
    """The rows that a term sets at a level, in a table of ``rows`` (a power of two)."""
    spread = permute(names + np.uint64(level))
    return [((spread >> np.uint64(21 * k)) & np.uint64(rows - 1)).astype(np.int64) for k in range(ROWS_A_TERM)]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A block of signatures for the documents of a batch that need equally many rows."""
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        text, name, count = _terms(batch.column("text").to_pylist())
        if not len(text):
            continue
        sizes = np.bincount(text, count, len(ids)).astype(np.int64)
        entries = sum(np.bincount(text[count >= level], minlength=len(ids)) for level in LEVELS)
        rows = np.minimum(2 ** np.ceil(np.log2(np.maximum(entries * LOAD, 1024))).astype(np.int64), MOST_ROWS)
        out = []
        for height in np.unique(rows[sizes > 0]).tolist():
            members = np.flatnonzero((rows == height) & (sizes > 0))
            column = np.full(len(ids), -1)
            column[members] = np.arange(len(members))
            inside = column[text] >= 0
            at, names, times = column[text[inside]], name[inside], count[inside]
            table = np.zeros((height, len(members)), bool)
            for level in LEVELS:
                often = times >= level
                for place in _places(names[often], level, height):
                    table[place, at[often]] = True
            terms, holders = np.unique(names, return_counts=True)
            out.append(([ids[i] for i in members], sizes[members], height, np.packbits(table, axis=1, bitorder="little").tobytes(),
                        terms.view(np.int64), holders.astype(np.int32)))
        kinds = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(zip(*out), kinds)],
                                         ["docs", "sizes", "rows", "bits", "terms", "holders"])


def build_index(docs: DataFrame) -> DataFrame:
    """Signatures of every document with a term, and how many documents of each block hold each of its terms."""
    path = scratch_path(docs.sparkSession, "signatures")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    with small_batches(docs.sparkSession):
        texts.mapInArrow(_index, INDEX).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class Queries:
    """A block of queries: their different terms, sorted, with the weight of each in each query."""

    def __init__(self, texts: list[str | None]):
        query, name, times = _terms([(t or "").encode() for t in texts])
        self.names = np.unique(name)
        self.terms = [np.searchsorted(self.names, name[query == i]) for i in range(len(texts))]
        self.times = [times[query == i] for i in range(len(texts))]
        self.documents = self.words = 0
        self.weights: list[np.ndarray] = []

    def weigh(self, holders: dict[int, int], documents: int, words: int) -> None:
        """Weights by how many of ``documents`` hold each term; terms that none holds weigh nothing."""
        held = [holders.get(int(x), 0) for x in self.names.view(np.int64)]
        weight = np.array([floor(1000 * log((2 * documents + 2) / (2 * df + 1))) if df else 0 for df in held], np.int64)
        self.documents, self.words = documents, words
        self.weights = [weight[t] * n for t, n in zip(self.terms, self.times)]

    def evenness(self, sizes: np.ndarray) -> np.ndarray:
        """100 for a document of mean length; longer ones need more occurrences for the same score."""
        return 25 + (75 * sizes * self.documents) // self.words

    def table(self) -> np.ndarray:
        out = np.zeros((len(self.terms), len(self.names)), np.float32)
        for i, (terms, weights) in enumerate(zip(self.terms, self.weights)):
            out[i, terms] = weights
        return out


def _share(count: int, evenness: np.ndarray) -> np.ndarray:
    return (1_000_000_000 * count) // (1000 * count + 8 * evenness)


def _bounds(sent, least: np.ndarray | None, best: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(query, doc_id, bound): the ``best`` documents of each block, or all whose bound reaches ``least``."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = sent.value, sent.value.table()
        for batch in batches:
            for block in (row for start in range(len(batch)) for row in batch.slice(start, 1).to_pylist()):
                ids, evenness = block["docs"], queries.evenness(np.array(block["sizes"], np.int64))
                slices = np.frombuffer(block["bits"], np.uint8).reshape(block["rows"], -1)
                total, before = np.zeros((len(weights), len(ids)), np.float32), np.zeros(len(ids))
                for k, level in enumerate(LEVELS):
                    share = _share(LEVELS[k + 1] - 1, evenness) if k + 1 < len(LEVELS) else np.full(len(ids), 1_000_000)
                    held = np.bitwise_and.reduce([slices[place] for place in _places(queries.names, level, block["rows"])])
                    held = np.unpackbits(held, axis=1, count=len(ids), bitorder="little").astype(np.float32)
                    total += (weights @ held) * (share - before).astype(np.float32)
                    before = share
                total *= np.float32(1.0001)  # more than rounding can take away
                if least is None:
                    query, doc = np.indices((len(weights), min(best, len(ids)))).reshape(2, -1)
                    doc = np.argsort(-total, axis=1)[:, : min(best, len(ids))].ravel()
                else:
                    query, doc = np.nonzero(total >= least[:, None])
                found = total[query, doc] > 0
                query, doc = query[found], doc[found]
                yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), pa.array([ids[i] for i in doc], pa.int64()),
                                                  pa.array(total[query, doc].astype(np.float64))], ["query", "doc_id", "bound"])

    return bound


def _scores(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(query, doc_id, score) of documents (doc_id, text) and the queries that each is a candidate of."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = sent.value
        for batch in batches:
            text, name, count = _terms(batch.column("text").to_pylist())
            cuts, out = np.searchsorted(text, np.arange(len(batch) + 1)), []
            for i, (doc, asked) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("queries").to_pylist())):
                names, times = name[cuts[i]: cuts[i + 1]], count[cuts[i]: cuts[i + 1]]
                if not len(names):
                    continue
                at = np.minimum(np.searchsorted(names, queries.names), len(names) - 1)
                share = np.where(names[at] == queries.names, _share(times[at], queries.evenness(times.sum())), 0)
                out += [(q, doc, int((queries.weights[q] * share[queries.terms[q]]).sum())) for q in asked]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate((pa.int32(), pa.int64(), pa.int64()))],
                                             ["query", "doc_id", "score"])

    return score


def _first(rows: DataFrame, order: list, top: int) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= top)


def _search_block(docs: DataFrame, index: DataFrame, texts: list[str | None], top: int) -> DataFrame:
    """(query, rank, doc_id, score): the best documents of each of ``texts``, by its place in the list."""
    spark = docs.sparkSession
    queries = Queries(texts)
    all_ = index.select(F.sum(F.size("sizes")).alias("n"), F.sum(F.expr("aggregate(sizes, 0L, (a, b) -> a + b)")).alias("words")).first()
    if not all_["n"] or not len(queries.names):
        return spark.createDataFrame([], "query int, rank int, doc_id long, score long")
    wanted = spark.createDataFrame(pa.table({"term": queries.names.view(np.int64)}))
    held = (index.select(F.explode(F.arrays_zip("terms", "holders")).alias("x")).select(F.col("x.terms").alias("term"), "x.holders")
            .join(F.broadcast(wanted), "term").groupBy("term").agg(F.sum("holders").alias("df")).collect())
    queries.weigh({r["term"]: r["df"] for r in held}, all_["n"], all_["words"])
    sent = spark.sparkContext.broadcast(queries)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]

    def rescored(pairs: DataFrame) -> DataFrame:
        """Exact scores; every row under a candidate's id is scored, so repeated ids lose nothing."""
        by_doc = sized_lookup(pairs.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set("query").alias("queries")))
        return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
                .join(by_doc, F.col("doc_id").eqNullSafe(F.col("__id"))).select("doc_id", "text", "queries")
                .mapInArrow(_scores(sent), "query int, doc_id long, score long").where("score > 0"))

    pairs = "query int, doc_id long, bound double"
    blocks = index.select("docs", "sizes", "rows", "bits")
    likely = _first(blocks.mapInArrow(_bounds(sent, None, 3 * top), pairs), [F.desc("bound")], 3 * top)
    last = _first(rescored(likely), order, top).where(F.col("rank") == top).select("query", "score").collect()
    least = np.ones(len(texts))
    for row in last:
        least[row["query"]] = row["score"]
    return cut_lineage(_first(rescored(blocks.mapInArrow(_bounds(sent, least, 0), pairs)), order, top).select("query", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of ``docs`` (doc_id, text) for every row of ``items`` (item_id, text)."""
    spark = docs.sparkSession
    index, rows = build_index(docs), items.select("item_id", "text").toLocalIterator()
    kind = items.schema["item_id"].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    with small_batches(spark):
        while block := list(islice(rows, QUERIES)):
            found = _search_block(docs, index, [r["text"] for r in block], top)
            names = spark.createDataFrame([Row(query=i, item_id=r["item_id"]) for i, r in enumerate(block)], f"query int, item_id {kind}")
            out = out.unionByName(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return out


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
