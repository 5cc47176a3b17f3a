"""Near-duplicate join on five-word shingles: Jaccard similarity of 0.8 or more.

Candidates come from banded MinHash values. Inside a bucket the values of each pair are compared in
steps; after each step the pair is dropped when the posterior probability that its similarity reaches
the threshold has fallen below a tolerance. What is left is verified on the whole shingle sets.

Documents with equal shingle sets are one node, so copies are never paired with each other. A bucket is
split into blocks and its blocks are paired over many tasks; a task returns link counts and the edges of
a spanning forest, never all pairs of a group. Each pair is counted in the first band that it shares.

Defined results: null texts and texts without words resemble nothing and form a class of their own each;
repeated rows are copies of each other; an empty table gives an empty result; other columns are ignored.
A pair of similarity 0.8 is missed with a probability of about 5 in a million, a closer pair less often.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslab.llm.batches import small_batches
from stresslab.llm.lookups import sized_lookup
from stresslab.llm.shingles import MinHasher, WordHashes, shingle_set
from stresslab.session import cut_lineage
from stresslab.sources.tables import read_table

THRESHOLD = 0.8
BANDS, ROWS = 24, 4
STEP = 32
TOLERANCE = 1e-6
BLOCK = 512


@cache
def fewest_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewest equal values among ``compared`` that leave a posterior of at least ``tolerance`` for a
    similarity of ``threshold`` or more. With a uniform prior the posterior is a binomial tail."""
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if total >= tolerance:
            return m
    return compared


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = MinHasher(BANDS * ROWS)
    for batch in batches:
        nodes, sizes, signatures, hashes = [], [], [], WordHashes()
        for text in batch["text"]:
            shingles = shingle_set(text, hashes=hashes)
            sizes.append(len(shingles))
            nodes.append(_node(shingles))
            signatures.append(hasher(shingles).tobytes() if len(shingles) else None)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": batch["text_key"], "node": nodes, "size": sizes,
                            "signature": signatures})


def _node(shingles: np.ndarray) -> bytes | None:
    """A 128-bit name of a shingle set, equal for equal sets."""
    from hashlib import blake2b

    return blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        hashes = WordHashes()
        sets = [shingle_set(t, hashes=hashes) for t in batch["text"]]
        yield pd.DataFrame({"node": [_node(s) for s in sets], "shingles": [s.tobytes() for s in sets]})


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each (bucket, left, right), of which a partition holds whole and sorted ones. At most two blocks each."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[["bucket", "left", "right"]].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        starts = [0, *cuts.tolist(), len(batch)]
        for a, b in zip(starts, starts[1:]):
            part = batch.iloc[a:b]
            if held and tuple(held[-1][["bucket", "left", "right"]].iloc[0]) != tuple(keys[a]):
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(part)
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def _likely_pairs(cell: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a cell that share this band first and survive the incremental comparison."""
    values = np.frombuffer(b"".join(cell["signature"]), np.uint32).reshape(len(cell), BANDS * ROWS)
    block, band = cell["block"].to_numpy(), int(cell["band"].iloc[0])
    left, right = int(cell["left"].iloc[0]), int(cell["right"].iloc[0])
    if left == right:
        a, b = np.triu_indices(len(cell), 1)
    else:
        a, b = (x.ravel() for x in np.meshgrid(np.flatnonzero(block == left), np.flatnonzero(block == right), indexing="ij"))
    for earlier in range(band):
        part = values[:, earlier * ROWS: (earlier + 1) * ROWS]
        fresh = (part[a] != part[b]).any(axis=1)
        a, b = a[fresh], b[fresh]
        if not len(a):
            return a, b
    equal = np.zeros(len(a), np.int64)
    for start in range(0, BANDS * ROWS, STEP):
        equal += (values[a, start: start + STEP] == values[b, start: start + STEP]).sum(axis=1)
        likely = equal >= fewest_matches(start + STEP)
        a, b, equal = a[likely], b[likely], equal[likely]
    return a, b


def _promising(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of cells that take part in a likely pair; only these need their shingles."""
    out: list[pd.DataFrame] = []
    for cell in _cells(batches):
        a, b = _likely_pairs(cell)
        if len(a):
            out.append(cell.iloc[np.union1d(a, b)])
        if sum(map(len, out)) >= 5000:
            yield pd.concat(out)
            out = []
    if out:
        yield pd.concat(out)


def _verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Exact similarity of the likely pairs: per node its links here, and one edge towards its group."""
    out: list[tuple] = []
    for cell in _cells(batches):
        a, b = _likely_pairs(cell)
        sets = [np.frombuffer(x, np.uint64) for x in cell["shingles"]]
        nodes, copies = cell["node"].tolist(), cell["copies"].to_numpy()
        links, parent = np.zeros(len(nodes), np.int64), list(range(len(nodes)))

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        order = np.argsort(a, kind="stable")
        a, b = a[order], b[order]
        for i in np.unique(a):
            partners = b[np.searchsorted(a, i): np.searchsorted(a, i, "right")]
            for chunk in np.array_split(partners, len(partners) // 256 + 1):
                sizes = np.array([len(sets[j]) for j in chunk])
                joined = np.concatenate([sets[j] for j in chunk])
                at = np.minimum(np.searchsorted(sets[i], joined), len(sets[i]) - 1)
                shared = np.add.reduceat((sets[i][at] == joined).astype(np.int64), np.cumsum(sizes) - sizes)
                similar = chunk[shared >= THRESHOLD * (len(sets[i]) + sizes - shared) - 1e-9]
                links[i] += copies[similar].sum()
                links[similar] += copies[i]
                for j in similar:
                    parent[root(j)] = root(i)
        for i in np.flatnonzero(links):
            out.append((nodes[i], nodes[root(i)], links[i]))
        if len(out) >= 50_000:
            yield pd.DataFrame(out, columns=["node", "near", "links"])
            out = []
    if out:
        yield pd.DataFrame(out, columns=["node", "near", "links"])


def _components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, label) of every linked node. The label is the least ``name`` among the nodes of its connected
    component; ``nodes`` (node, name) gives each its own, a struct that ends with the node.

    Every node takes the least label around it and then the label that this one's node has, so chains shorten
    by half in each turn; a turn's labels are checkpointed."""
    both = cut_lineage(edges.select("node", "near").unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
                       .distinct())
    labels = cut_lineage(nodes.join(both.select("node").distinct(), "node").select("node", F.col("name").alias("label")))
    while True:
        around = (both.join(labels.select(F.col("node").alias("near"), "label"), "near").groupBy("node")
                  .agg(F.min("label").alias("least")))
        closer = labels.join(around, "node").select("node", "label", F.least("label", "least").alias("least"))
        beyond = labels.select(F.col("node").alias("__of"), F.col("label").alias("beyond"))
        turned = cut_lineage(closer.join(beyond, F.col("least.node") == F.col("__of"))
                             .select("node", F.col("beyond").alias("label"), (F.col("beyond") != F.col("label")).alias("moved")))
        labels = turned.select("node", "label")
        if turned.where("moved").isEmpty():
            return labels


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, class_key, class_id, n_links) of every row of ``docs`` (doc_id, text).

    ``class_id`` is the smallest doc_id of all documents connected by links; ``n_links`` counts the other
    documents at least 0.8 similar to this one, copies included; ``text_key`` tells apart texts under one id
    and ``class_key`` classes under one id. It is null for texts without words."""
    keyed = docs.select("doc_id", "text", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key"))
    with small_batches(docs.sparkSession):
        signed = cut_lineage(keyed.mapInPandas(_sign, "doc_id long, text_key binary, node binary, size int, signature binary"))
    nodes = (signed.where("node IS NOT NULL").groupBy("node")
             .agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"), F.min("signature").alias("signature"),
                  F.min(F.struct("doc_id", "text_key")).alias("sample")))
    nodes = cut_lineage(nodes)
    keys = nodes.select("node", F.posexplode(F.expr(
        f"transform(sequence(0, {BANDS - 1}), k -> xxhash64(k, substring(signature, k * {4 * ROWS} + 1, {4 * ROWS})))")).alias("band", "bucket"))
    # Large buckets are spread over blocks by a hash of the node; the blocks of a bucket are then paired.
    sizes = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = (keys.join(sizes, "bucket").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
               .join(nodes.select("node", "copies", F.col("sample.doc_id").alias("sample_id"), F.col("sample.text_key").alias("sample_key"), "signature"), "node"))
    paired = (members.select("*", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
              .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
              .select("bucket", "left", "right", "band", "block", "node", "copies", "sample_id", "sample_key", "signature"))
    cell = ["bucket", "left", "right"]
    shape = "bucket long, left int, right int, band int, block int, node binary, copies long, sample_id long, sample_key binary, signature binary"
    likely = cut_lineage(paired.repartition(*cell).sortWithinPartitions(*cell).mapInPandas(_promising, shape))
    wanted = sized_lookup(likely.select("sample_id", "sample_key").distinct())
    shingles = (keyed.join(wanted, F.col("doc_id").eqNullSafe(F.col("sample_id")) & (F.col("text_key") == F.col("sample_key")), "left_semi").select("text")
                .mapInPandas(_shingles, "node binary, shingles binary").where("node IS NOT NULL").dropDuplicates(["node"]))
    with small_batches(docs.sparkSession):
        found = cut_lineage(likely.join(shingles, "node").repartition(*cell).sortWithinPartitions(*cell)
                            .select(*[c.split()[0] for c in shape.split(", ")], "shingles")
                            .mapInPandas(_verified, "node binary, near binary, links long"))
    name = F.struct(F.col("first_id").isNull().alias("nameless"), F.col("first_id").alias("id"), "node").alias("name")
    groups = _components(found.where("node <> near"), nodes.select("node", name))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    by_node = (nodes.select("node", "copies", name).join(groups, "node", "left").join(links, "node", "left")
               .withColumn("label", F.coalesce("label", "name"))
               .select("node", F.col("label.node").alias("class_key"), F.col("label.id").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (signed.select("doc_id", "text_key", "node").join(by_node, "node", "left")
            .select("doc_id", "text_key", "class_key", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class, the one with the smallest id, with its own columns.

    Texts without words have no class, so all of them stay."""
    first = (near_duplicate_classes(docs).where("class_key IS NOT NULL").groupBy("class_key")
             .agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select(F.col("first.doc_id").alias("__id"), F.col("first.text_key").alias("__key")))
    keyed = docs.withColumn("__text_key", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    wordless = docs.where(~F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False)))
    kept = (keyed.join(sized_lookup(first), F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text_key") == F.col("__key")))
            .dropDuplicates(["doc_id", "__text_key"]).select(*docs.columns))
    return kept.unionByName(wordless)
