"""Credential scan: strong secrets by pattern, and weak ones where the parts of a credential meet.

Assignments to names such as ``password``, cloud access identifiers and long hexadecimal runs are reported
wherever they stand. Weaker parts (an account name, a random-looking token, an address) are everywhere in
ordinary text; one is reported only when its complement lies within ``SCOPE`` characters: a name with a
secret, a secret with a name, an address with both. That interval join runs inside each document.

Positions are in code points, ends exclusive. Defined results: null and empty texts have no spans; repeated
rows each get the same result; an empty table gives an empty result. DataFrame operations only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslab.llm.sqltext import let
from stresslab.sources.tables import read_table

SCOPE = 300
# Kinds in reporting order: pattern, the group that is measured and its least length.
STRONG = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
WEAK = {
    "name": (r"""(?i:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@-]+)""", 1, 3),
    "secret": (r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{20,}", 0, 20),
    "endpoint": (r"[a-z][a-z0-9+.-]{1,15}://[A-Za-z0-9._~:/?#@!$&()*+,;=%-]+", 0, 8),
}
KINDS = [*STRONG, *WEAK]


def _quote(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _spans(text: str, kind: str) -> str:
    """Spans of the leftmost non-overlapping matches that are long enough, as structs that sort by start and kind.

    The text between the matches and the matches themselves add up to the positions."""
    pattern, group, least = (STRONG | WEAK)[kind]
    regex, rank = _quote(pattern), KINDS.index(kind)
    walk = (f"aggregate(arrays_zip(split({text}, {regex}, -1), regexp_extract_all({text}, {regex}, 0), "
            f"regexp_extract_all({text}, {regex}, {group})), "
            "struct(0 AS at, CAST(array() AS ARRAY<STRUCT<start: INT, kind: INT, stop: INT>>) AS found), (a, m) -> struct("
            "a.at + length(m.`0`) + coalesce(length(m.`1`), 0) AS at, "
            f"IF(length(m.`2`) >= {least}, array_append(a.found, struct(a.at + length(m.`0`) AS start, {rank} AS kind, "
            "a.at + length(m.`0`) + length(m.`1`) AS stop)), a.found) AS found), a -> a.found)")
    return f"IF({text} RLIKE {regex}, {walk}, CAST(array() AS ARRAY<STRUCT<start: INT, kind: INT, stop: INT>>))"


def _listed(spans: str) -> str:
    """``kind:start:end`` of sorted spans, joined by commas."""
    names = "array(" + ", ".join(f"'{k}'" for k in KINDS) + ")"
    return f"array_join(transform(array_sort({spans}), x -> concat({names}[x.kind], ':', x.start, ':', x.stop)), ',')"


def scan_credentials(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``strong`` and ``linked`` spans (start, kind, stop) of every whole text; nothing is shuffled."""
    out = docs.withColumn("__text", F.coalesce(F.col(text), F.lit("")))
    for kind in STRONG:
        out = out.withColumn(f"__{kind}", F.expr(_spans("__text", kind)))
    out = out.withColumn("strong", F.concat(*[F.col(f"__{k}") for k in STRONG]))
    near = f"x.start - {SCOPE} < y.stop AND y.start < x.stop + {SCOPE}"
    # Without a name or an access identifier nothing can be linked, and the wider patterns are not tried.
    named = out.withColumn("__name", F.expr(_spans("__text", "name"))).withColumn("__names", F.concat("__name", "__access"))
    tokens = f"filter({_spans('__text', 'secret')}, x -> NOT exists(strong, y -> x.start < y.stop AND y.start < x.stop))"
    linked = let("t", tokens, let("s", "concat(t, __assign, __hex)",
        f"concat(filter(__name, x -> exists(s, y -> {near}) AND NOT exists(strong, y -> x.start < y.stop AND y.start < x.stop)), "
        f"filter(t, x -> exists(__names, y -> {near})), "
        f"filter({_spans('__text', 'endpoint')}, x -> exists(__names, y -> {near}) AND exists(s, y -> {near})))"))
    return (named.withColumn("linked", F.expr(f"IF(size(__names) = 0, slice(__names, 1, 0), {linked})"))
            .drop("__text", "__name", "__names"))


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = scan_credentials(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[F.size(f"__{k}").cast("long").alias(f"n_{k}") for k in STRONG],
                        F.sha2(F.expr(_listed("strong")).cast("binary"), 256).alias("base_sha256"),
                        F.expr(_listed("concat(strong, linked)")).alias("spans"), F.size("linked").cast("long").alias("n_linked"))
