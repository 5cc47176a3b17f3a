"""Input that is valid but unusual: scripts with combining marks, lone surrogates, stray quotes, repeated items."""

from __future__ import annotations

import json
import random

from stresslab.llm import decontamination, page_text, tool_calls, toxicity


def test_terms_with_combining_marks_are_found(spark):
    words = ["नदी", "पहाड़", "किताब", "सुबह", "रास्ता", "खिड़की", "बारिश", "दोपहर"]
    rng = random.Random(2)
    rows = [(i, " ".join([*(rng.choice(words) + str(rng.randint(0, 99)) for _ in range(12)), *([] if i % 4 else ["मूर्खता"])]), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(table, toxicity.fit_toxicity(table, table))
    assert scored.where("(toxicity >= 0.5) <> (toxic = 1)").count() == 0


def test_item_that_fills_a_long_text(spark):
    docs = spark.createDataFrame([(1, "quartz " * 20_000), (2, "granite " * 50)], "doc_id long, text string")
    leaks = decontamination.find_leaks(docs, spark.createDataFrame([(9, "quartz")], "item_id long, text string"))
    assert leaks.where("doc_id = 1").count() == 20_000 and leaks.where("doc_id = 2").isEmpty()


def test_quotes_inside_unquoted_attribute_values():
    for tag in ("<div data-t=Tom's>", "<div title='a > b' data-t = \"x>y\">", "<div it's>", "<a href=x'>"):
        page = page_text.parse_page(f"<body>{tag}<p>It is drunk hot.</p></div><p>Don't wait.</p>")
        assert [text for _, text in page.blocks] == ["It is drunk hot.", "Don't wait."], tag


def test_arguments_of_every_shape(spark):
    schemas = {"find": {"properties": {
        "q": {"type": ["string", "null"]}, "unit": {"enum": ["km", "mi"]},
        "box": {"type": "object", "properties": {"w": {"type": "integer"}}, "required": ["w"]}, "tags": {"type": "array", "items": {"type": "string"}}}}}
    arguments = {"half": '{"q": "\\ud83d"}', "none": '{"q": null}', "enum": '{"unit": "km"}', "bad": '{"unit": "ft", "box": {}, "tags": ["a", 1]}',
                 "deep": "[" * 100_000, "flag": '{"q": true}'}
    # Made-up calls of a conversation without an identifier.
    calls = json.dumps({"tool_calls": [{"id": k, "name": "find", "arguments": v} for k, v in arguments.items()]})
    messages = spark.createDataFrame([(None, 0, "assistant", calls), (None, 1, "tool", '{"tool_call_id": "none", "content": "ok"}')],
                                     "conv_id long, turn long, role string, text string")
    rows = {r["call_id"]: r for r in tool_calls.link_tool_calls(messages, schemas).collect()}
    assert {k: r["errors"] for k, r in rows.items()} == {
        "half": [], "none": [], "enum": [], "flag": ["q is not string or null"], "deep": ["arguments are not an object"],
        "bad": ["missing box.w", "tags[1] is not string", 'unit is not one of ["km","mi"]']}
    assert rows["none"]["answered"] and rows["none"]["conv_id"] is None and "\\ud83d" in rows["half"]["record"]
    assert tool_calls.link_tool_calls(messages.limit(0), schemas).count() == 0
