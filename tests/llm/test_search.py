"""Ranked search against a full scan in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

from stresslab.llm.search import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def full_scan(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    held = [(doc, terms(text)) for doc, text in docs]
    n, words = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, counts in held:
            m = 25 + (75 * counts.total() * n) // words
            score = sum(times * floor(1000 * log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * counts[t]) // (1000 * counts[t] + 8 * m))
                        for t, times in terms(text).items() if counts[t])
            if score:
                scored.append((-score, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_search_matches_a_full_scan(spark):
    rng = random.Random(3)
    words = [a + b + c for a in "bdfgk" for b in "aeiouü" for c in ("l", "n", "r", "st")] + ["THE", "The", "the", "of", "12", "Été"]
    sentence = lambda size: " ".join(rng.choices(words[-6:], k=size // 3) + rng.choices(words, k=size)) + rng.choice([".", "!", "-x"])
    docs = [(i, sentence(rng.randint(1, 60))) for i in range(600)]
    docs += [(1000, docs[3][1]), (1001, docs[3][1]), (1002, None), (1003, ""), (1004, "?!"), (1005, " ".join(rng.choices(words, k=30_000)))]
    items = [(f"q{i}", sentence(rng.randint(1, 20))) for i in range(25)] + [("copy", docs[3][1]), ("none", None), ("unknown", "zzzzz"), ("twice", "ban ban bel")]
    rng.shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS query", "2 AS score", "3 AS queries")
    found = search(frame.repartition(3), spark.createDataFrame(items, "item_id string, text string"), 10)
    assert sorted(tuple(r) for r in found.collect()) == full_scan(docs, items, 10)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "red kite"), (7, "red kite"), (7, "blue kite"), (7, None)], "doc_id long, text string")
    found = search(docs, spark.createDataFrame([(1, "red")], "item_id long, text string")).collect()
    assert [(r["rank"], r["doc_id"]) for r in found] == [(1, 7), (2, None)]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert search(docs, items).count() == 0 and search(items.toDF("doc_id", "text"), items.limit(0)).count() == 0
