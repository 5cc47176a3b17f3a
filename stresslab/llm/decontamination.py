"""Benchmark decontamination: find documents that hold a benchmark item, word for word or nearly so.

A document window as long as an item gets a SimHash fingerprint of its words. Fingerprints are cut into
one block more than the search radius, so two that differ in no more bits than the radius agree in at least
one block; an equi-join on blocks therefore finds every item within the radius. Candidates are verified on
their five-word shingles, weighted by how few items use them; 0.8 or more is a leak.

Only windows that can pass the verification are fingerprinted: a window that similar holds at least one of
any set of item shingles that together weigh over a fifth of the item. One such set per item is looked up
in the text, and its place in the item tells where the window starts.

An item of fewer than five words is one shingle of its own length and is found word for word, wherever it
stands in a text.

Words are compared in lower case and without punctuation. Defined results: null or wordless texts and items
match nothing; repeated document rows give their leaks once; equal items are all reported; empty tables give
an empty result; other columns are ignored. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslab.llm.lookups import sized_lookup
from stresslab.llm.sqltext import let
from stresslab.session import cut_lineage
from stresslab.sources.tables import read_table

THRESHOLD = 0.8
SHINGLE_WORDS = 5
RADIUS = 11
BLOCKS = RADIUS + 1
# First bit of each block of the 64-bit fingerprint.
BLOCK_STARTS = [64 * k // BLOCKS for k in range(BLOCKS + 1)]
# Bits that Spark's bitmap aggregate holds.
BITMAP_BITS = 32_768


def _words(text: str) -> str:
    return rf"filter(split(regexp_replace(lower({text}), '[^\\p{{L}}\\p{{M}}\\p{{N}}]+', ' '), ' '), w -> w <> '')"


def _shingles(words: str) -> str:
    """Hashes of the shingles of a word array, in order; a shorter array is one shingle."""
    last = SHINGLE_WORDS - 1
    parts = ", ".join(f"{words}[i + {k}]" for k in range(SHINGLE_WORDS))
    return (f"CASE WHEN size({words}) = 0 THEN CAST(array() AS ARRAY<BIGINT>) WHEN size({words}) <= {last} THEN array(xxhash64({words})) "
            f"ELSE transform(sequence(0, size({words}) - 1 - {last}), i -> xxhash64({parts})) END")


def _placed_shingles(words: str, short: list[int]) -> str:
    """The shingles of a word array with their places, and all its windows of the ``short`` lengths."""
    windows = [f"IF(size({words}) < {n}, array(), transform(sequence(0, size({words}) - {n}), "
               f"i -> struct(i AS at, xxhash64(slice({words}, i + 1, {n})) AS shingle)))" for n in short]
    return f"concat({', '.join([f'transform({_shingles(words)}, (x, i) -> struct(i AS at, x AS shingle))', *windows])})"


def _simhash(words: str) -> str:
    """64 majority votes over the bits of the word hashes."""
    vote = "IF(2 * aggregate(g, 0, (n, x) -> n + bit_get(x, b)) > size(g), shiftleft(1L, b), 0L)"
    return let("g", f"transform({words}, x -> xxhash64(x))", f"aggregate(sequence(0, 63), 0L, (f, b) -> f | {vote})")


def _blocks(fingerprint: str) -> str:
    cut = ", ".join(f"shiftrightunsigned({fingerprint}, {a}) & {(1 << (b - a)) - 1}L" for a, b in zip(BLOCK_STARTS, BLOCK_STARTS[1:]))
    return f"array({cut})"


def prepare_items(items: DataFrame) -> DataFrame:
    """Benchmark items as (item_id, length, fingerprint, shingles with their weights); checkpointed."""
    worded = items.select("item_id", F.expr(_words("text")).alias("words")).where("size(words) > 0")
    hashed = worded.select("item_id", F.expr("size(words)").alias("length"), F.expr(_simhash("words")).alias("fingerprint"),
                           F.posexplode(F.expr(_shingles("words"))).alias("place", "shingle"))
    uses = hashed.groupBy("shingle").agg(F.countDistinct("item_id").alias("n_items"))
    return cut_lineage(hashed.join(uses, "shingle").groupBy("item_id", "length", "fingerprint", "shingle")
                       .agg(F.min("place").alias("place"), (1 / F.first("n_items")).alias("weight"))
                       .groupBy("item_id", "length", "fingerprint")
                       .agg(F.array_sort(F.collect_list(F.struct("place", "shingle", "weight"))).alias("shingles")))


def _anchors(items: DataFrame) -> DataFrame:
    """The fewest heaviest shingles of each item that weigh over 1 - THRESHOLD of it: (shingle, place, length)."""
    heavy = let("s", "array_sort(transform(shingles, x -> struct(-x.weight AS light, x.shingle AS shingle, x.place AS place)))",
                "filter(s, (x, i) -> aggregate(slice(s, 1, i), 0D, (t, y) -> t - y.light) <= "
                f"{1 - THRESHOLD + 1e-9} * aggregate(s, 0D, (t, y) -> t - y.light))")
    return items.select("length", F.explode(F.expr(heavy)).alias("a")).select("a.shingle", "a.place", "length").distinct()


def _mark_map(anchors: DataFrame) -> bytes:
    """One byte a slot, 1 at the two hash slots of every anchor. Spark builds it as bitmaps, so that what the
    driver fetches is bounded by the size of the map, however many anchors there are."""
    slots = 1 << min(26, max(16, (64 * anchors.select("shingle").distinct().count()).bit_length()))
    slot = F.explode(F.array(*[F.pmod(x, F.lit(slots)) for x in (F.col("shingle"), F.shiftright("shingle", 32))]))
    bitmaps = (anchors.select(slot.alias("slot")).groupBy(F.expr(f"slot div {BITMAP_BITS}").alias("part"))
               .agg(F.bitmap_construct_agg(F.col("slot") % BITMAP_BITS).alias("bits")).collect())
    marks = np.zeros((slots // BITMAP_BITS, BITMAP_BITS), np.uint8)
    for r in bitmaps:
        marks[r["part"]] = np.unpackbits(np.frombuffer(r["bits"], np.uint8), bitorder="little")
    return marks.tobytes()


def _anchored(text: str, anchors: DataFrame, most: int) -> F.Column:
    """Places of a text whose shingle may be an anchor, each with the ``most`` words before and after it, the
    place where these begin and the number of words of the text.

    A byte map with marks at the two hash slots of every anchor thins the places out before rows are made
    of them; a place with both marks by chance, fewer than one in 1,000, costs a row that the join on the
    shingle drops. The map is part of the plan, of which Spark's driver keeps several copies, so it is kept
    small. One expression holds it all, so that the optimizer cannot copy the word array into the inner loops."""
    marks = _mark_map(anchors)
    slots = len(marks)
    marked = F.lit(marks)

    def has_mark(number: F.Column) -> F.Column:
        slot = F.pmod(number, F.lit(slots)).cast("int")
        return F.substring(marked, slot + 1, F.lit(1)) == F.lit(b"\x01")

    def may_be_anchor(place: F.Column) -> F.Column:
        return has_mark(place["shingle"]) & has_mark(F.shiftright(place["shingle"], 32))

    def places(bound: F.Column) -> F.Column:
        return F.transform(F.filter(bound["placed"], may_be_anchor),
                           lambda x: F.struct(x["at"].alias("at"), x["shingle"].alias("shingle"), F.size(bound["words"]).alias("n_text"),
                                              F.greatest(F.lit(0), x["at"] - most).alias("origin"),
                                              F.slice(bound["words"], F.greatest(F.lit(0), x["at"] - most) + 1, F.lit(2 * most)).alias("around")))

    short = sorted(r["length"] for r in anchors.where(f"length < {SHINGLE_WORDS}").select("length").distinct().collect())
    worded = F.expr(let("w", _words(text), f"struct(w AS words, {_placed_shingles('w', short)} AS placed)"))
    return F.element_at(F.transform(F.array(worded), places), 1)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Leaked items: (doc_id, text_key, item_id, first_word, n_words, similarity) for ``docs`` (doc_id, text)
    and ``items`` (item_id, text). ``text_key`` is a hash of the text, for ids that several texts share."""
    items = prepare_items(items)
    anchors = sized_lookup(_anchors(items))
    most = items.agg(F.max("length")).first()[0] or 1
    windows = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.inline(_anchored("text", anchors, most)))
               .join(anchors, "shingle")
               .withColumn("first_word", F.greatest(F.lit(0), F.least(F.col("at") - F.col("place"), F.col("n_text") - F.col("length"))))
               .select("doc_id", "text_key", "first_word", "length", F.expr("slice(around, first_word - origin + 1, length)").alias("window"))
               .distinct())
    marked = cut_lineage(windows.select("*", F.expr(_simhash("window")).alias("fingerprint")))
    by_block = [F.posexplode(F.expr(_blocks("fingerprint"))).alias("block", "bits")]
    near = (marked.select("*", *by_block).join(
        items.select("item_id", "length", "shingles", F.col("fingerprint").alias("item_fingerprint"),
                     F.posexplode(F.expr(_blocks("fingerprint"))).alias("block", "bits")), ["length", "block", "bits"])
        .withColumn("apart", F.expr("fingerprint ^ item_fingerprint")).where(f"bit_count(apart) <= {RADIUS}")
        # of the blocks in which a pair agrees, the first reports it
        .where(F.expr(f"block = array_position({_blocks('apart')}, 0L) - 1")))
    shared = "aggregate(filter(shingles, x -> array_contains(s, x.shingle)), 0D, (t, x) -> t + x.weight)"
    whole = ("aggregate(shingles, 0D, (t, x) -> t + x.weight) + "
             "size(array_except(s, transform(shingles, x -> x.shingle)))")
    similarity = let("s", f"array_distinct({_shingles('window')})", f"{shared} / ({whole})")
    return (near.select("doc_id", "text_key", "item_id", F.col("first_word").cast("long"), F.col("length").cast("long").alias("n_words"),
                        F.expr(similarity).alias("similarity")).where(f"similarity >= {THRESHOLD - 1e-9}"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document: where it starts, its length and its similarity."""
    leaks = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.drop("text_key")


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
    leaked = sized_lookup(leaks.distinct())
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__key")), "left_anti")
