"""Phrase counts and collocations, against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from stresslab.llm.collocations import collocations
from stresslab.llm.wordnames import permute, restore


def brute_force(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, out = {}, []
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            found.update(tuple(words[i: i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, found in counts.items():
        total = sum(a for p, a in found.items() if len(p) == 1)
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {}
        for p, a in often.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i: i + n]] = max(a, inside.get(p[i: i + n], 0))
        rows_ = []
        for p, a in often.items():
            if 100 * inside.get(p, 0) < 80 * a:
                score, _, l, r = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                rows_.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows_)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = ["Salt", "tide", "été", "moor", "LAMP", "rope", "quay", "x", "ÖL", "a-b", " ", "line"]
    fixed = ["north sea oil", "grey seal", "rope ladder to heaven"]
    out = [(rng.choice(["en", "fr", None]), "".join(rng.choice([*words, *fixed]) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(rng.randint(0, 60))))
           for _ in range(150)]
    return [*out, ("en", None), ("en", ""), ("de", "einmal"), ("fr", "salt tide " * 3000)]


@pytest.mark.parametrize("vocabulary", [2**20 - 1, 5])
def test_collocations_match_brute_force(spark, rows, vocabulary):
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS name", "2 AS a", "3 AS n")
    found = sorted(tuple(r) for r in collocations(docs, top=40, least=8, vocabulary=vocabulary).collect())
    assert found == brute_force(rows, 8, 40)


def test_permutation_can_be_undone():
    x = np.random.default_rng(1).integers(0, 2**63, 1000, np.uint64)
    assert (restore(permute(x)) == x).all()


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
