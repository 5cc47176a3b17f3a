"""The jobs over whole tables: columns, types and values, against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest

from stresslab.llm import credentials, near_duplicates, page_text, quality, sharding, toxicity, url_filter


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict:
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def rows_by(df, key: str, types: dict[str, str]) -> dict:
    """The rows by their key, after a check of the columns that ``types`` names."""
    assert {c: t for c, t in df.dtypes if c in types} == types
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def base_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_quality(spark, folder, texts):
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = rows_by(quality.document_quality(spark, folder), "doc_id",
                    {"doc_id": "bigint", **dict.fromkeys(counts, "bigint"), "base_failed": "boolean", "kept": "boolean"})
    assert found.keys() == texts.keys()
    for doc, text in texts.items():
        n, *_, repeated = want = base_counts(text)
        assert tuple(found[doc][c] for c in counts) == want
        assert found[doc]["base_failed"] == (n < 50 or 100 * repeated > 50 * n)
        assert found[doc]["kept"] in ((False,) if found[doc]["base_failed"] else (True, False))


def test_toxicity(spark, folder, texts):
    found = rows_by(toxicity.document_toxicity(spark, folder), "doc_id",
                    {"doc_id": "bigint", "held_out": "boolean", "score": "double", "predicted": "int"})
    assert found.keys() == texts.keys()
    for doc, r in found.items():
        assert r["held_out"] == (zlib.crc32(str(doc).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5)


def test_shards(spark, folder, texts):
    found = rows_by(sharding.document_shards(spark, folder), "doc_id",
                    {"doc_id": "bigint", "size": "bigint", "text_crc32": "bigint", "law": "string", "shard": "int", "slot": "bigint", "grown_shard": "int"})
    assert found.keys() == texts.keys()
    for doc, text in texts.items():
        assert (found[doc]["size"], found[doc]["text_crc32"]) == (len(text.encode()) + 16, zlib.crc32(text.encode()))
    assert {r["law"] for r in found.values()} == {"rows"}
    slots = {s: sorted(r["slot"] for r in found.values() if r["shard"] == s) for s in range(40)}
    assert all(numbers == list(range(len(numbers))) for numbers in slots.values())
    assert sum(map(len, slots.values())) == len(texts) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def base_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    return {"assign": [m.span() for m in assign.finditer(text) if len(m[1]) >= 8],
            "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
            "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]}


def test_credentials(spark, folder, texts):
    found = rows_by(credentials.document_credentials(spark, folder), "doc_id",
                    {"doc_id": "bigint", "n_assign": "bigint", "n_access": "bigint", "n_hex": "bigint", "base_sha256": "string", "spans": "string"})
    assert found.keys() == texts.keys()
    for doc, text in texts.items():
        spans = base_spans(text)
        order = sorted((a, k, f"{kind}:{a}:{b}") for k, (kind, at) in enumerate(spans.items()) for a, b in at)
        names = [name for *_, name in order]
        assert tuple(found[doc][f"n_{kind}"] for kind in spans) == tuple(map(len, spans.values()))
        assert found[doc]["base_sha256"] == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert set(names) <= set(found[doc]["spans"].split(","))


def test_near_duplicates(spark, folder, texts):
    found = rows_by(near_duplicates.near_duplicates(spark, folder), "doc_id", {"doc_id": "bigint", "class_id": "bigint", "n_links": "bigint"})
    assert found.keys() == texts.keys()
    copies = Counter(texts.values())
    for doc, r in found.items():
        assert r["class_id"] <= doc and found[r["class_id"]]["class_id"] == r["class_id"]
        assert r["n_links"] >= copies[texts[doc]] - 1 or not texts[doc].split()


def test_page_texts(spark, folder):
    pages = {r["page_id"]: r for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = rows_by(page_text.page_texts(spark, folder), "page_id", {"page_id": "bigint", "url": "string", "text": "string", "n_chars": "bigint"})
    assert found.keys() == pages.keys()
    for page, r in found.items():
        assert r["url"] == pages[page]["url"] and r["n_chars"] == len(r["text"])
        assert all(line == " ".join(line.split()) for line in r["text"].split("\n"))


RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def test_url_verdicts(spark, folder):
    pages = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = rows_by(url_filter.page_verdicts(spark, folder), "page_id",
                    {"page_id": "bigint", "host": "string", "path": "string", "rule": "string", "verdict": "string"})
    assert found.keys() == pages.keys()
    for page, url in pages.items():
        at = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (at[1].lower(), at[2]) if at else ("", "")
        fitting = [r for r in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
        rule = max(fitting, key=len, default=None)
        assert (found[page]["host"], found[page]["path"], found[page]["rule"]) == (host, path, rule)
        assert found[page]["verdict"] in ((RULES[rule],) if rule else ("allow", "block"))
