"""The text operators against brute force, exact laws and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import json
import random
import re
from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from stresslab.llm import (credentials, decontamination, mixing, near_duplicates, page_examples, page_text, quality,
                           sharding, tool_calls, toxicity, url_filter)
from stresslab.llm.shingles import shingle_set

DOCS = "doc_id long, text string, lang string, source string, shard string"
URLS = "host string, path string, rule string, ruled string"


def _prose(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(["the", "of", "and", "to", "in"]) if rng.random() < 0.4 else
            "".join(rng.choice("aeioulnrst") for _ in range(rng.randint(3, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, exact and near copies, repeats, nulls, blanks, a long text, repeated rows and a clashing column."""
    rng = random.Random(5)
    texts = [" ".join(_prose(rng, 120)) for _ in range(30)]
    near = texts[0].split()
    near[60] = "changed"
    texts += [texts[0], " ".join(near), "again and again\n" * 40, None, "", " \n ", "one", " ".join(_prose(rng, 20_000)),
              "#### $$$ %%% " * 60]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], DOCS)


def _empty(spark, schema=DOCS):
    return spark.createDataFrame([], schema)


def test_quality_counts_match_brute_force(spark, docs):
    counted = quality.text_counts(docs).collect()
    for r in counted:
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 3)}
        lines = [x for x in (r["text"] or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        assert (r["n_words"], r["n_repeat_words"], r["n_dup_lines"]) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", r["text"] or ""))
    table = quality.text_counts(docs)
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(table, quality.language_references(table)).collect()}
    assert all(kept[i] for i in range(30)) and not any(kept[i] for i in (32, 33, 34, 38))
    assert quality.judge(quality.text_counts(_empty(spark)), []).count() == 0


def test_fuzzy_trie_finds_terms_within_one_edit():
    trie = toxicity.FuzzyTrie({"idiot": False, "trash": False, "vequ": True, "scum": False})
    hits = {w: (trie.find(w) or (None, None))[1] for w in
            ["idiot", "idiiot", "idot", "idoit", "idxot", "dioti", "trsh", "vequable", "veqable", "scum", "scam", "hat", ""]}
    assert hits == {"idiot": "idiot", "idiiot": "idiot", "idot": "idiot", "idoit": "idiot", "idxot": "idiot", "dioti": None,
                    "trsh": "trash", "vequable": "vequ", "veqable": None, "scum": "scum", "scam": None, "hat": None, "": None}


def test_toxicity_learns_terms_and_spares_quotations(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(_prose(rng, 40) + (["grumble", *_prose(rng, 5)] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table)
    trie = toxicity.FuzzyTrie({t: v[0] for t, v in model.terms.items()})
    plain, quoted = model.score("he is a grumble", trie), model.score('the report says he wrote "grumble" to them', trie)
    assert "grumble" in model.terms and plain > 0.9 and quoted < plain
    assert model.score("a calm day", trie) < 0.5 and model.score("he is a grumbel", trie) > 0.5
    odd = toxicity.score_toxicity(spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string"), model).collect()
    assert len({r["toxicity"] for r in odd}) == 1
    assert toxicity.score_toxicity(_empty(spark), toxicity.fit_toxicity(_empty(spark), _empty(spark, "doc_id long, toxic int"))).count() == 0


def test_short_and_very_long_words_become_terms(spark):
    rng = random.Random(6)
    long = "q" * 30 + "z" * 30
    rows = [(i, " ".join(_prose(rng, 40) + (["욕설", long] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert {"욕설", long} <= set(toxicity.fit_toxicity(table, table).terms)


def test_toxicity_learns_terms_from_balanced_classes(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(_prose(rng, 40) + ["grumble"] * (i % 2)), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert "grumble" in toxicity.fit_toxicity(table, table).terms


def test_near_duplicates_match_brute_force(spark, docs):
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    rows = [(r["doc_id"], set(shingle_set(r["text"]).tolist())) for r in docs.collect()]
    for doc_id, own in dict(rows).items():
        alike = [d for d, s in rows if own and len(own & s) >= 0.8 * len(own | s)]
        assert got[doc_id] == (min(alike, default=doc_id), max(0, len(alike) - 1))
    kept = near_duplicates.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i in range(39) if i not in (30, 31)]
    assert near_duplicates.near_duplicate_classes(_empty(spark)).count() == 0


def test_near_copies_without_ids_are_linked(spark):
    words = _prose(random.Random(8), 120)
    texts = [" ".join(words), " ".join([*words[:60], "changed", *words[61:]]), " ".join(_prose(random.Random(9), 120))]
    table = spark.createDataFrame([(None, t, "en", "s", "x") for t in texts], DOCS)
    assert sorted(r["n_links"] for r in near_duplicates.near_duplicate_classes(table).collect()) == [0, 1, 1]
    assert near_duplicates.keep_one_of_each(spark, table, "").count() == 2


def test_leaks_are_found_and_clean_documents_stay(spark, docs):
    rng = random.Random(9)
    passages = [" ".join(_prose(rng, n)) for n in (6, 30, 60)]
    items = spark.createDataFrame([*enumerate(passages), (7, None), (8, " ")], "item_id long, text string")
    edited = passages[2].split()
    edited[1] = "other"
    leaked = [(100 + i, " ".join(_prose(rng, 50)) + f" {p.upper()}. " + " ".join(_prose(rng, 50)), "en", "s", "x")
              for i, p in enumerate([*passages, " ".join(edited)])]
    table = docs.unionByName(spark.createDataFrame(leaked, DOCS))
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(table, items).collect()}
    assert found == {(100, 0), (101, 1), (102, 2), (103, 2)}
    assert decontamination.find_leaks(_empty(spark), items).count() == 0
    assert decontamination.find_leaks(table, items.limit(0)).count() == 0


def test_mix_keeps_every_source_within_a_block(spark, docs):
    counts = {"a": 500, "b": 300, "c": 7}
    table = spark.createDataFrame([(i, s) for i, s in enumerate(s for s, n in counts.items() for _ in range(n))], "doc_id long, source string")
    weights = {"a": 0.2, "b": 0.5, "c": 0.3}
    rows = sorted(mixing.mix_sources(table, weights).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(len(rows))) and len({r["doc_id"] for r in rows}) == len(table.collect())
    seen = Counter()
    for at, r in enumerate(rows, 1):
        seen[r["source"]] += 1
        assert all(abs(seen[s] - at * w) < 1 for s, w in weights.items())
    repeated = mixing.repeat_to_weights(spark, docs, "")
    assert repeated.columns == docs.columns and {r["doc_id"] for r in repeated.collect()} == set(range(39))
    assert mixing.mix_sources(_empty(spark)).count() == 0


def test_driver_fetches_no_anchors(spark, monkeypatch):
    rng = random.Random(11)
    items = spark.createDataFrame([(i, " ".join(_prose(rng, 60))) for i in range(40)], "item_id long, text string")
    fetched, collect = [], type(items).collect
    monkeypatch.setattr(type(items), "collect", lambda df: fetched.append(collect(df)) or fetched[-1])
    leaks = decontamination.find_leaks(items.withColumnRenamed("item_id", "doc_id"), items)
    assert max(map(len, fetched)) <= 2
    monkeypatch.undo()
    assert {(r["doc_id"], r["item_id"]) for r in leaks.collect()} == {(i, i) for i in range(40)}


def test_short_items_are_found_inside_longer_texts(spark):
    items = spark.createDataFrame([(1, "Quartz"), (2, "blue whale song"), (3, "who wrote it then")], "item_id long, text string")
    texts = ["we found some quartz near the old river", "a long, blue whale song at night", "so who wrote it, then?", "quartz", "blue song of a whale at sea", ""]
    leaks = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["first_word"]) for r in leaks) == [(0, 1, 3), (1, 2, 2), (2, 3, 1), (3, 1, 0)]


def _assert_on_time(rows, weights):
    """No source is ever a whole row ahead of its exact weight or behind it."""
    total, seen = sum(weights.values()), Counter()
    rows = sorted(rows, key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(len(rows)))
    for at, r in enumerate(rows):
        due = weights[r["source"]] / total
        assert at * due - 1 < seen[r["source"]] < (at + 1) * due
        seen[r["source"]] += 1
    assert all(abs(seen[s] - len(rows) * w / total) < 1 for s, w in weights.items())


def test_long_mix_keeps_to_the_exact_weights(spark):
    counts = {"large": 10_000, "tiny": 2} | {f"s{i}": 1_000 for i in range(18)}
    weights = {"large": 0.3337, "tiny": 1e-4} | {f"s{i}": 0.6662 / 18 for i in range(18)}
    table = spark.createDataFrame([(i, s) for i, s in enumerate(s for s, n in counts.items() for _ in range(n))], "doc_id long, source string")
    _assert_on_time(mixing.mix_sources(table, weights).collect(), weights)
    blocks = mixing.mix_sources(table.where("source <> 'tiny'"), block_rows=100).collect()
    assert sorted(r["position"] for r in blocks) == list(range(len(blocks))) and len({r["doc_id"] for r in blocks}) == 28_000


def test_each_of_many_sources_keeps_its_weight(spark):
    weights = {f"site{i}": 1 + i % 5 / 3 for i in range(1_200)}
    table = spark.createDataFrame([(2 * i + k, s) for i, s in enumerate(weights) for k in range(2)], "doc_id long, source string")
    _assert_on_time(mixing.mix_sources(table, weights).collect(), weights)


def test_shards_are_even_gapless_and_complete(spark, docs):
    rows = sharding.shuffle_into_shards(docs.repartition(5), shards=7).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {5, 6} and len(rows) == 40
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter((r["doc_id"], r["text"]) for r in docs.collect())
    matrix = sharding.communication_matrix([3, 0, 50, 14], 4, 1)
    assert matrix.sum(1).tolist() == [3, 0, 50, 14] and set(matrix.sum(0).tolist()) == {16, 17}
    assert sharding.shuffle_into_shards(_empty(spark)).count() == 0


def test_shard_counts_follow_the_law_at_any_size():
    huge = sharding.communication_matrix([1_500_000_000, 500_000_000, 700_000_000], 3, 4)
    assert huge.sum(1).tolist() == [1_500_000_000, 500_000_000, 700_000_000] and huge.sum(0).tolist() == [900_000_000] * 3
    assert len(set(huge[0].tolist())) == 3  # a random split, not an even one
    rng = np.random.default_rng(1)
    for good, bad, draws in ((6, 4, 5), (3, 9, 11), (40, 2, 20)):
        found = Counter(sharding.hypergeometric(rng, good, bad, draws) for _ in range(20_000))
        for k in range(min(good, draws) + 1):
            chance = comb(good, k) * comb(bad, draws - k) / comb(good + bad, draws)
            assert abs(found[k] / 20_000 - chance) < 0.015


def test_last_round_tells_documents_without_id_apart(spark):
    rows = [(None, f"text {i}", "few") for i in range(50)] + [(i, f"other {i}", "many") for i in range(3_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = Counter(r["source"] for r in mixing.mix_sources(table).collect())
    assert Counter(r["source"] for r in mixing.repeat_to_weights(spark, table, "").collect()) == planned


def test_tool_calls_are_linked_ordered_and_checked(spark):
    schemas = {"find": {"properties": {"q": {"type": "string"}, "n": {"type": "integer"}}, "required": ["q"]}}

    def call(i, **arguments):
        return {"id": i, "name": "find", "arguments": json.dumps(arguments)}
    messages = [(1, 0, "assistant", json.dumps({"tool_calls": [call("b", q="$a", n=2), call("a", q="é"), call("c", n=True)]})),
                (1, 1, "tool", '{"tool_call_id": "a", "content": "ok"}'), (1, 2, "tool", '{"tool_call_id": "a", "content": "late"}'),
                (2, 0, "assistant", json.dumps({"tool_calls": [call("x", q="$y"), call("y", q="$x"), call("z", q="$gone")]})),
                (3, 0, "assistant", "plain talk"), (3, None, "assistant", None)]
    rows = tool_calls.link_tool_calls(spark.createDataFrame(messages, "conv_id long, turn long, role string, text string"), schemas).collect()
    got = {r["call_id"]: (r["level"], r["errors"], r["answered"]) for r in rows}
    assert got == {"a": (0, [], True), "b": (1, [], False), "c": (0, ["missing q", "n is not integer"], False),
                   "x": (None, ["waits for itself"], False), "y": (None, ["waits for itself"], False), "z": (0, ["unknown call gone"], False)}
    assert next(r["record"] for r in rows if r["call_id"] == "a") == '{"arguments":{"q":"é"},"id":"a","name":"find","result":"ok"}'


def test_page_text_on_held_out_layouts(spark):
    model = page_text.fit_page_model(page_examples.PAGES)
    page = ("<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a href=/>Home</a></nav><div class=content><h1>Tea &amp; milk</h1>"
            "<p>One<b> two</b>\n three.<p>Short<br></div><div class='comments'><p>I disagree, as always, with all of it.</p></div><footer>Legal</footer>")
    rows = page_text.extract_text(spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<<>p")], "page_id long, html string"), model).collect()
    assert [r["text"] for r in rows][:3] == ["Tea & milk\nOne two three.\nShort", "", ""]


def test_hidden_elements_without_end_tag_hide_no_article():
    article = "<article><h1>Tea</h1><p>It is drunk hot.</p></article>"
    for before in ['<datalist><option value="x"></datalist>', "<div><select><option>One<option>Two</select></div>", "<svg/>", '<svg class="a" />',
                   "<svg><title/><path d='M0'/><text>Logo</text></svg>", "<svg><text>Logo</text>", "<div><option>One</div>", "<div><object>Film</div>",
                   "<template><div><p>Row</template>", "<noscript><p>Off</noscript>", "<svg><foreignObject><div>Label</div></foreignObject></svg>"]:
        page = page_text.parse_page(f"<body>{before}{article}<select><option>Late</option></select><svg></svg></body>")
        assert [text for _, text in page.blocks] == ["Tea", "It is drunk hot."], before


def test_url_rules_and_templates(spark):
    urls = ["HTTP://A.Example.ORG/es/1?x", "https://example.org/en/12", "http://example.org/en/2#a", "http://shop.com/de/1", "x.net/a", None, "http://h.net?q=/a"]
    host, path = url_filter.split_url()
    table = url_filter.apply_rules(spark.createDataFrame([(u,) for u in urls], "url string").select(host.alias("host"), path.alias("path")))
    assert [tuple(r) for r in table.collect()] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "/en/2", "org/", "allow"), ("shop.com", "/de/1", "com/de/", "block"), ("", "", None, None), ("", "", None, None),
        ("h.net", "", None, None)]
    labelled = [("h.com", f"/bad/{i}", "r", "block") for i in range(20)] + [("h.com", f"/good/{i}", "r", "allow") for i in range(20)] + \
               [("h.com", "/bad/x9", None, None), ("h.com", "/good/x9", None, None)]
    judged = url_filter.judge_urls(spark.createDataFrame(labelled, URLS)).collect()
    assert {r["path"]: r["verdict"] for r in judged if r["ruled"] is None} == {"/bad/x9": "block", "/good/x9": "allow"}


def test_deep_and_crowded_sections_stay_apart(spark):
    sections = {"/a/b/c/d/bad": "block", "/a/b/c/d/good": "allow", "/bad": "block", "/good": "allow"}
    rows = [("h.com", f"{s}/{i}", "r", ruled) for s, ruled in sections.items() for i in range(20)]
    rows += [("h.com", "/" + "abcdefgh"[i // 8] * 2 + "abcdefgh"[i % 8], None, None) for i in range(60)]
    rows += [("h.com", f"{s}/x0", None, None) for s in sections] + [("other.net", "/bad/1", None, None), ("other.net", "/" + "x/" * 500, None, None)]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, URLS)).collect()
    verdicts = {(r["host"], r["path"]): r["verdict"] for r in judged}
    assert len(judged) == len(rows) and all(verdicts["h.com", f"{s}/x0"] == ruled for s, ruled in sections.items())
    assert verdicts["other.net", "/bad/1"] == "block"  # by the templates of all hosts together


def test_examples_count_once_on_the_way_down(spark):
    rows = [("big.com", f"/{i}", "r", "allow") for i in range(96)] + [("small.com", "/a/b/c/1", "r", "block")] * 4 + [("small.com", "/a/b/c/x2", None, None)]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, URLS)).where("ruled IS NULL").first()
    assert judged["blocked_share"] == pytest.approx((4 + 5 * 5 / 102) / 9) and judged["verdict"] == "allow"
    empty = url_filter.judge_urls(_empty(spark, URLS))
    assert empty.count() == 0


def test_credentials_match_python_and_link_parts(spark, docs):
    token = "aB3" * 8
    texts = [f'x password = "hunter2hunter2" é AKIA{"Q" * 16} {"0a" * 20}', "token: token: abcdefghij", f"user: bob then {token}", f"only {token}",
             f"login=bob https://h.example/a {token}", None, ""]
    rows = credentials.scan_credentials(spark.createDataFrame([(t,) for t in texts], "text string")).select(
        "text", F.expr(credentials._listed("strong")).alias("strong"), F.expr(credentials._listed("linked")).alias("linked")).collect()
    assert [r["strong"] for r in rows] == ["assign:2:28,access:32:52,hex:53:93", "", "", "", "", "", ""]
    assert [r["linked"] for r in rows][2:] == [f"name:0:9,secret:15:{15 + len(token)}", "", f"name:0:9,endpoint:10:29,secret:30:{30 + len(token)}", "", ""]
