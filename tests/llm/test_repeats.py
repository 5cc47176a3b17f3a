"""Cutting of repeated passages, against a brute-force search."""

from __future__ import annotations

import random

from stresslab.llm.repeats import cut_repeats


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    seen, out = {}, []
    order = sorted(range(len(rows)), key=lambda i: rows[i][0])
    for i in order:
        data = (rows[i][1] or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - length + 1):
            if data[at: at + length] in seen:
                gone[at: at + length] = [True] * length
            seen[data[at: at + length]] = True
        runs = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((rows[i][0], len(data), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def result(spark, rows, length):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS doc", "2 AS tie", "3 AS start")
    return sorted((r["doc_id"], r["n_bytes"], r["n_spans"], bytes(r["kept"])) for r in cut_repeats(docs, length).collect())


def test_cut_matches_brute_force(spark):
    rng = random.Random(4)
    words = ["tide", "ebb", "flöte", "moor", "a", "lantern", "zwölf"]
    passages = [" ".join(rng.choices(words, k=30)) for _ in range(6)]
    rows = []
    for doc in range(80):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 25))) for _ in range(3)]
        parts.insert(rng.randint(0, 3), rng.choice(passages)[rng.randint(0, 40):])
        rows.append((doc * 3, " ".join(parts)))
    rows += [(1, None), (2, ""), (4, "x" * 500), (5, "ab" * 300), (7, rows[5][1]), (8, rows[5][1]), (10, "short")]
    rng.shuffle(rows)
    for length in (12, 40, 100):
        assert result(spark, rows, length) == brute_force(rows, length)


def test_repeated_rows_and_missing_ids(spark):
    text = "the same text under no id, long enough to be cut when it is seen for the second time, and a little longer"
    kept = cut_repeats(spark.createDataFrame([(None, text), (None, text), (3, text), (3, text)], "doc_id long, text string"), 50).collect()
    left = sorted(len(r["kept"]) for r in kept)
    assert left == [0, 0, 0, len(text)] and next(r["doc_id"] for r in kept if r["kept"]) == 3


def test_empty_table(spark):
    assert cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
