"""Link tool calls of chat logs with their results, order them by dependency and write canonical JSON.

An assistant message may hold calls, ``{"tool_calls": [{"id", "name", "arguments"}]}``; a tool message holds
a result, ``{"tool_call_id", "content"}``. Calls and results are hash-joined on conversation and identifier.
An argument of the form ``$id`` uses the result of another call, so that call comes first. Arguments are
validated against the tool's schema. One row per call comes back; nothing gathers a conversation in one place.

Defined results: messages that are null, not JSON or of another shape hold no calls; a call without a result
has a null result; of several results for one identifier the first turn counts, and repeated calls are each
returned; references to unknown calls are errors; calls that wait for each other are errors and come last;
messages without a conv_id are one conversation; arguments nested too deeply to be read count as none.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stresslab.session import cut_lineage

CALLS = "struct<tool_calls: array<struct<id: string, name: string, arguments: string>>>"
RESULT = "struct<tool_call_id: string, content: string>"
_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None)}
_HALVES = re.compile("[\ud800-\udfff]")


def _printable(text: str) -> str:
    """Halves of surrogate pairs that stand alone, which UTF-8 cannot hold, as escapes."""
    return _HALVES.sub(lambda m: f"\\u{ord(m[0]):04x}", text)


def canonical_json(value: object) -> str:
    """Keys sorted, no spaces, no escapes but the necessary ones: equal values give equal text."""
    return _printable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False))


def _is_kind(value: object, kind: str) -> bool:
    return isinstance(value, _TYPES[kind]) and (kind == "boolean" or not isinstance(value, bool))


def value_errors(name: str, value: object, schema: dict) -> list[str]:
    """What is wrong with a value: ``type`` (one or several), ``enum``, and what objects and arrays hold."""
    if isinstance(value, str) and value.startswith("$"):
        return []  # the result of another call
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_kind(value, kind) for kind in kinds):
        return [f"{name} is not {' or '.join(kinds)}"]
    if "enum" in schema and canonical_json(value) not in map(canonical_json, schema["enum"]):
        return [f"{name} is not one of {canonical_json(schema['enum'])}"]
    if isinstance(value, dict) and "properties" in schema:
        return object_errors(value, schema, f"{name}.")
    if isinstance(value, list) and "items" in schema:
        return [error for i, item in enumerate(value) for error in value_errors(f"{name}[{i}]", item, schema["items"])]
    return []


def object_errors(value: dict, schema: dict, within: str = "") -> list[str]:
    errors = [f"missing {within}{name}" for name in schema.get("required", []) if name not in value]
    for name, part in sorted(value.items()):
        known = schema.get("properties", {}).get(name)
        errors += [f"unexpected {within}{name}"] if known is None else value_errors(within + name, part, known)
    return errors


def argument_errors(arguments: object, schema: dict | None) -> list[str]:
    """What is wrong with a call's arguments: ``schema`` has ``properties`` with their schemas, and ``required`` names."""
    if schema is None:
        return ["unknown tool"]
    return object_errors(arguments, schema) if isinstance(arguments, dict) else ["arguments are not an object"]


def _check_arguments(schemas: dict[str, dict]):
    @F.pandas_udf("struct<arguments: string, errors: array<string>, uses: array<string>>")
    def check(names: pd.Series, arguments: pd.Series) -> pd.DataFrame:
        rows = []
        for name, text in zip(names, arguments):
            try:
                value = json.loads(text) if text else None
                written, errors = canonical_json(value), argument_errors(value, schemas.get(name))
            except (ValueError, RecursionError):  # not JSON, or nested beyond what can be read
                value, written, errors = None, "null", argument_errors(None, schemas.get(name))
            uses = sorted({_printable(v[1:]) for v in value.values() if isinstance(v, str) and v.startswith("$")}) if isinstance(value, dict) else []
            rows.append((written, [_printable(e) for e in errors], uses))
        return pd.DataFrame(rows, columns=["arguments", "errors", "uses"])
    return check


def _levels(calls: DataFrame) -> DataFrame:
    """(conv_id, id, level): 0 for calls that use no other, else one more than the highest that they use.

    Each turn settles the calls whose inputs are all settled; there are as many turns as the longest chain
    has links. Calls that wait for each other never settle and are left out."""
    waiting = cut_lineage(calls.groupBy("conv_id", "id").agg(F.array_distinct(F.flatten(F.collect_set("uses"))).alias("uses")))
    settled = waiting.where("size(uses) = 0").select("conv_id", "id", F.lit(0).alias("level"))
    waiting = waiting.where("size(uses) > 0").select("conv_id", "id", F.explode("uses").alias("use"), F.lit(None).cast("int").alias("at"))
    known = calls.select("conv_id", F.col("id").alias("use")).distinct()
    waiting = cut_lineage(waiting.join(known, ["conv_id", "use"], "left_semi"))
    unknown_only = calls.select("conv_id", "id").distinct().join(settled, ["conv_id", "id"], "left_anti").join(waiting, ["conv_id", "id"], "left_anti")
    fresh = cut_lineage(settled.unionByName(unknown_only.withColumn("level", F.lit(0))))
    settled = fresh
    while not fresh.isEmpty() and not waiting.isEmpty():
        inputs = fresh.select("conv_id", F.col("id").alias("use"), "level")
        waiting = cut_lineage(waiting.join(inputs, ["conv_id", "use"], "left").withColumn("at", F.coalesce("at", "level")).drop("level"))
        ready = waiting.groupBy("conv_id", "id").agg(F.count_if(F.col("at").isNull()).alias("open"), F.max("at").alias("at")).where("open = 0")
        fresh = cut_lineage(ready.select("conv_id", "id", (F.col("at") + 1).alias("level")))
        waiting = waiting.join(fresh, ["conv_id", "id"], "left_anti")
        settled = settled.unionByName(fresh)
    return cut_lineage(settled)


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call of ``messages`` (conv_id, turn, role, text): its level in the dependency order,
    its errors and a canonical JSON record of call and result. Order by (conv_id, level, turn, place)."""
    # A key that is never null, since joins drop nulls.
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    messages = messages.select(key.alias("conv_id"), F.col("conv_id").alias("given_id"), "turn", "role", "text")
    calls = (messages.where("role = 'assistant'").select("conv_id", "given_id", "turn", F.from_json("text", CALLS).alias("m"))
             .select("conv_id", "given_id", "turn", F.posexplode("m.tool_calls").alias("place", "c")).where("c.id IS NOT NULL")
             .select("conv_id", "given_id", "turn", "place", "c.id", "c.name", _check_arguments(schemas)("c.name", "c.arguments").alias("checked")))
    calls = cut_lineage(calls.select("conv_id", "given_id", "turn", "place", "id", "name", "checked.*"))
    results = (messages.where("role = 'tool'").select("conv_id", "turn", F.from_json("text", RESULT).alias("r"))
               .groupBy("conv_id", F.col("r.tool_call_id").alias("id")).agg(F.min_by(F.col("r.content"), F.col("turn")).alias("result")))
    known = calls.groupBy("conv_id", "id").count().select("conv_id", F.col("id").alias("use"), F.lit(True).alias("known"))
    dangling = (calls.select("conv_id", "id", F.explode("uses").alias("use")).distinct().join(known, ["conv_id", "use"], "left")
                .where("known IS NULL").groupBy("conv_id", "id").agg(F.sort_array(F.collect_set(F.concat(F.lit("unknown call "), "use"))).alias("dangling")))
    linked = (calls.join(results, ["conv_id", "id"], "left").join(_levels(calls), ["conv_id", "id"], "left")
              .join(dangling, ["conv_id", "id"], "left"))
    none = F.array().cast("array<string>")
    errors = F.concat("errors", F.coalesce("dangling", none), F.when(F.col("level").isNull(), F.array(F.lit("waits for itself"))).otherwise(none))

    @F.pandas_udf("string")
    def record(ids: pd.Series, names: pd.Series, arguments: pd.Series, contents: pd.Series) -> pd.Series:
        return pd.Series([canonical_json({"id": i, "name": n, "arguments": json.loads(a), "result": r})
                          for i, n, a, r in zip(ids, names, arguments, contents)], dtype=object)
    return linked.select(F.col("given_id").alias("conv_id"), "turn", "place", F.col("id").alias("call_id"), "name", "level", errors.alias("errors"),
                         F.col("result").isNotNull().alias("answered"), record("id", "name", "arguments", "result").alias("record"))
