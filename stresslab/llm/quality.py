"""Document quality rules: repetition and symbol counts, and divergence from language references.

Every document is described by two histograms: the classes of its characters, and how often it uses
the commonest function words of each known language. The same histograms, summed over the corpus
documents of a language, are that language's reference. A document whose Jensen-Shannon distance to
every reference is large is written in no known language: symbol noise, shouting, tables, word lists.

Defined results: a null or empty text has zero counts, fails the base rule and is not kept; repeated
rows each get the same result; an empty table gives an empty result; columns other than those named
are ignored. Without any usable reference (a tiny corpus) only the base rule decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslab.llm.sqltext import let, words
from stresslab.session import cut_lineage
from stresslab.sources.tables import read_table

# The commonest function words of each language that has a reference.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "on"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
}
# Character classes, in the order in which they are taken out of the text; the rest is the last class.
CHAR_CLASSES = [r"[ \\t-\\r]+", r"\\p{Ll}+", r"\\p{Lu}+", r"[\\p{L}\\p{M}]+", r"\\p{N}+", r"[.,;:!?\'\"()-]+"]
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
# Largest distances for a long text, and the scatter that short texts are allowed on top: the shares
# of a text of n words stray from their true values by about 1 / sqrt(n).
MAX_CHAR_DISTANCE = 0.15
MAX_WORD_DISTANCE = 0.2
SCATTER = 0.7


def _covered_by_repeats(w: str) -> str:
    """Words lying in a 3-word window that occurs twice or more. Texts without a repeated window,
    the common case, stop at the distinct count; the others sort their windows."""
    windows = f"transform(sequence(0, size({w}) - 3), i -> xxhash64({w}[i], {w}[i + 1], {w}[i + 2]))"
    repeated = let("s", "array_sort(transform(h, (x, i) -> struct(x AS h, i AS i)))",
                   "array_sort(transform(filter(s, (x, k) -> (k > 0 AND s[greatest(k - 1, 0)].h = x.h) OR "
                   "(k < size(s) - 1 AND s[least(k + 1, size(s) - 1)].h = x.h)), x -> x.i))")
    covered = (f"aggregate({repeated}, struct(-3 AS last, 0L AS n), "
               "(a, p) -> struct(p AS last, a.n + least(3, p - a.last) AS n), a -> a.n)")
    return (f"CASE WHEN size({w}) < 4 THEN 0L ELSE "
            + let("h", windows, f"IF(size(array_distinct(h)) = size(h), 0L, {covered})") + " END")


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and both histograms of every text; nothing is shuffled."""
    vocabulary = sorted({w for ws in COMMON_WORDS.values() for w in ws})
    quoted = ", ".join(f"'{w}'" for w in vocabulary)
    common = let("c", f"filter(transform(w, x -> lower(x)), x -> x IN ({quoted}))",
                 "array(" + ", ".join(f"size(filter(c, x -> x = '{v}'))" for v in vocabulary) + ")")
    out = docs.withColumn("__text", F.coalesce(F.col(text), F.lit("")))
    rest, lengths = "__text", []
    for i, pattern in enumerate(CHAR_CLASSES):
        out = out.withColumn(f"__rest{i}", F.expr(f"regexp_replace({rest}, '{pattern}', '')"))
        lengths.append(f"CAST(length({rest}) - length(__rest{i}) AS INT)")
        rest = f"__rest{i}"
    lengths.append(f"CAST(length({rest}) AS INT)")
    out = out.withColumn("__words", F.expr(let(
        "w", words("__text"),
        f"struct(CAST(size(w) AS BIGINT) AS n_words, {_covered_by_repeats('w')} AS n_repeat_words, {common} AS common)")))
    lines = let("l", r"filter(split(__text, '\n', -1), x -> x RLIKE '[^ \\t-\\r]')",
                "CAST(size(l) - size(array_distinct(l)) AS BIGINT)")
    out = out.select(
        *[F.col(c) for c in docs.columns], F.col("__words.n_words").alias("n_words"),
        F.expr("CAST(length(__rest0) AS BIGINT)").alias("word_chars"),
        F.expr(f"CAST(length({rest}) - length(translate({rest}, '{SYMBOLS}', '')) AS BIGINT)").alias("n_symbols"),
        F.expr(lines).alias("n_dup_lines"), F.col("__words.n_repeat_words").alias("n_repeat_words"),
        F.expr(f"array({', '.join(lengths)})").alias("char_histogram"), F.col("__words.common").alias("common_words"))
    return out


def base_failed() -> str:
    return f"(n_words < {MIN_WORDS} OR 100 * n_repeat_words > 50 * n_words)"


def language_references(counted: DataFrame, lang: str = "lang") -> list[dict]:
    """Summed histograms of each known language, over all its documents that pass the base rule.

    One row per language of ``COMMON_WORDS`` comes to the driver."""
    n_chars, n_common = len(CHAR_CLASSES) + 1, len({w for ws in COMMON_WORDS.values() for w in ws})
    sums = [F.sum(F.col("char_histogram")[i].cast("double")).alias(f"c{i}") for i in range(n_chars)]
    sums += [F.sum(F.col("common_words")[i].cast("double")).alias(f"w{i}") for i in range(n_common)]
    rows = (counted.where(F.col(lang).isin(list(COMMON_WORDS))).where(f"NOT {base_failed()}")
            .groupBy(F.col(lang).alias("lang")).agg(F.sum("n_words").alias("n"), *sums).collect())
    return [{"lang": r["lang"], "n_words": float(r["n"]), "chars": [r[f"c{i}"] for i in range(n_chars)],
             "common": [r[f"w{i}"] for i in range(n_common)]} for r in sorted(rows, key=lambda r: r["lang"])]


def _js_distance(parts: list[tuple[str, float]]) -> str:
    """Jensen-Shannon distance (base 2, so 0 to 1) of document shares against reference shares."""
    terms = []
    for p, q in parts:
        terms.append(f"IF({p} > 0, {p} * log2(2 * {p} / ({p} + {q!r}D)), 0D)")
        if q > 0:
            terms.append(f"{q!r}D * log2({2 * q!r}D / ({p} + {q!r}D))")
    return f"sqrt(greatest(0D, 0.5D * ({' + '.join(terms)})))"


def judge(counted: DataFrame, references: list[dict], max_char_distance: float = MAX_CHAR_DISTANCE,
          max_word_distance: float = MAX_WORD_DISTANCE) -> DataFrame:
    """Distances to the closest reference and the verdict.

    The base rule is the minimum-length guard: shorter documents are never judged by their histograms."""
    vocabulary = sorted({w for ws in COMMON_WORDS.values() for w in ws})
    pairs = []
    for ref in references:
        total = sum(ref["chars"])
        chars = _js_distance([(f"(char_histogram[{i}] / greatest(1D, n_chars_all))", c / total)
                              for i, c in enumerate(ref["chars"])])
        own = [(i, ref["common"][i] / ref["n_words"]) for i, w in enumerate(vocabulary) if w in COMMON_WORDS[ref["lang"]]]
        other = "(1D - (" + " + ".join(f"common_words[{i}]" for i, _ in own) + ") / greatest(1D, n_words))"
        common = _js_distance([(f"(common_words[{i}] / greatest(1D, n_words))", q) for i, q in own]
                              + [(other, 1 - sum(q for _, q in own))])
        pairs.append(f"struct({common} AS word_distance, {chars} AS char_distance, '{ref['lang']}' AS reference)")
    nearest = f"array_min(array({', '.join(pairs)}))" if pairs else \
        "CAST(NULL AS STRUCT<word_distance: DOUBLE, char_distance: DOUBLE, reference: STRING>)"
    judged = (counted.withColumn("n_chars_all", F.expr("aggregate(char_histogram, 0D, (a, x) -> a + x)"))
              .withColumn("nearest", F.expr(nearest)).withColumn("base_failed", F.expr(base_failed())))
    scatter = SCATTER / F.sqrt(F.greatest(F.lit(1), F.col("n_words")))
    close = (F.coalesce(F.col("nearest.char_distance") <= max_char_distance + scatter, F.lit(True))
             & F.coalesce(F.col("nearest.word_distance") <= max_word_distance + scatter, F.lit(True)))
    return judged.withColumn("kept", ~F.col("base_failed") & close)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    counted = cut_lineage(text_counts(docs).drop("text"))
    judged = judge(counted, language_references(counted))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "nearest.reference", "nearest.char_distance", "nearest.word_distance")
