"""Toxicity scores from a lexicon matched with spelling errors and weighed by context.

The lexicon is learned from labelled documents: words, and open stems such as ``idiot*``, that occur in
toxic documents far more often than chance allows. Its trie is intersected with a Levenshtein automaton
for one edit (insertion, deletion, substitution or swap), so a misspelled term is found in one pass over
the word. Ordinary words that happen to lie one edit from a term are exempt. A hit counts less when its
surroundings report or quote it, and more when they address somebody.

Defined results: null and empty texts have no hits and get the score of the base rate; repeated rows get
equal scores; an empty table gives an empty result; without labels the seed lexicon alone is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslab.sources.tables import read_table

# Starting lexicon, for corpora with few labels.
SEED_TERMS = ["idiot", "moron", "stupid", "pathetic", "loser", "worthless", "disgusting", "scum", "imbecile", "dumbass",
              "bastard", "bitch", "asshole", "retard", "whore"]
SEED_WEIGHT = 4.0
MAX_WEIGHT = 8.0
FUZZY_WEIGHT = 3.0
# Labelled documents of each class that the lexicon is fitted on, at most.
SAMPLE_PER_CLASS = 10_000
# Stems have at least and at most this many letters; shorter words are terms as a whole, longer ones match by their start.
MIN_STEM = 4
MAX_STEM = 40
MIN_FUZZY = 5
# Log odds from which a word speaks for toxicity.
TELLING = 2.5

WORD = regex.compile(r"[\p{L}\p{M}\p{N}_]+")
WINDOW = 8
REPORTING = frozenset("said says quote quoted wrote called word term sagte schrieb nannte wort dit écrit mot dijo escribió palabra".split())
ADDRESS = frozenset("you your youre du dein ihr euch tu toi vous ton votre tú usted ustedes".split())
QUOTES = {'"': '"', "“": "”", "„": "“", "«": "»", "‘": "’"}


class _State(dict):
    """A state of the determinised automaton; following a letter builds the next state on first use."""

    __slots__ = ("machine", "places", "hit", "done")

    def __missing__(self, letter: str) -> _State:
        self[letter] = nxt = self.machine.state(self.machine.step(self.places, letter))
        return nxt


class FuzzyTrie:
    """The terms within one edit of a word, by the product of a term trie and a Levenshtein automaton."""

    def __init__(self, terms: dict[str, bool]):
        """``terms`` maps each term to whether it is an open stem, which matches any continuation exactly."""
        self.children: list[dict[str, int]] = [{}]
        self.end: list[str | None] = [None]
        self.open: list[bool] = [False]
        self.fuzzy: list[bool] = [False]
        for term, is_open in sorted(terms.items()):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.end.append(None)
                    self.open.append(False)
                    self.fuzzy.append(False)
                self.fuzzy[node] |= len(term) >= MIN_FUZZY and not is_open
                node = self.children[node][letter]
            self.end[node], self.open[node] = term, is_open
            self.fuzzy[node] |= len(term) >= MIN_FUZZY and not is_open
        self.states: dict[frozenset, _State] = {}
        self.start = self.state(self.closure({(0, 0, "")}))

    def closure(self, places: set) -> frozenset:
        """Add the places reached by skipping a letter of the term."""
        skipped = {(child, 1, "") for node, edits, due in places if not edits and not due
                   for child in self.children[node].values() if self.fuzzy[child]}
        return frozenset(places | skipped)

    def step(self, places: frozenset, letter: str) -> frozenset:
        out = set()
        for node, edits, due in places:
            if due:  # the second letter of a swapped pair
                if letter == due:
                    out.add((node, 1, ""))
                continue
            child = self.children[node].get(letter)
            if child is not None and (not edits or self.fuzzy[child]):
                out.add((child, edits, ""))
            if not edits and self.fuzzy[node]:
                out.add((node, 1, ""))
                for first, other in self.children[node].items():
                    if self.fuzzy[other]:
                        out.add((other, 1, ""))
                        second = self.children[other].get(letter)
                        if second is not None and self.fuzzy[second]:
                            out.add((second, 1, first))
        return self.closure(out)

    def state(self, places: frozenset) -> _State:
        if places not in self.states:
            state = _State()
            state.machine, state.places = self, places
            ends = [(edits, self.end[node]) for node, edits, due in places if not due and self.end[node]
                    and (not edits or (len(self.end[node]) >= MIN_FUZZY and not self.open[node]))]
            stems = [(0, self.end[node]) for node, edits, due in places if not edits and self.end[node] and self.open[node]]
            state.hit = min(stems or ends, default=None)
            state.done = bool(stems) or not places
            self.states[places] = state
        return self.states[places]

    def find(self, word: str) -> tuple[int, str] | None:
        """(edits, term) of the closest term, or None."""
        state = self.start
        for letter in word:
            state = state[letter]
            if state.done:
                break
        return state.hit


@dataclass
class ToxicityModel:
    """Everything a task needs; its size is bounded by the labelled sample that it was learned from."""

    prior: float
    terms: dict[str, tuple[bool, float]]
    fuzzy_weight: float = FUZZY_WEIGHT
    exempt: frozenset = field(default_factory=frozenset)

    def score_texts(self, texts: pd.Series, trie: FuzzyTrie) -> pd.Series:
        return texts.map(lambda t: self.score(t if isinstance(t, str) else "", trie)).astype("float64")

    def score(self, text: str, trie: FuzzyTrie) -> float:
        words = WORD.findall(text.lower())
        hits = {w: hit for w in set(words) if (hit := trie.find(w)) and w not in self.exempt}
        evidence: dict[str, float] = {}
        if hits:
            spots = [m.span() for m in WORD.finditer(text)] if any(q in text for q in QUOTES) else []
            for i, word in enumerate(words):
                if word in hits:
                    edits, term = hits[word]
                    weight = min(self.fuzzy_weight, self.terms[term][1]) if edits else self.terms[term][1]
                    weight *= _context(words, i, text, spots[i] if i < len(spots) else None)
                    evidence[term] = max(evidence.get(term, 0.0), weight)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.prior + sum(evidence.values())))))


def _context(words: list[str], i: int, text: str, spot: tuple[int, int] | None) -> float:
    """How far the words and quotation marks around a hit speak for abuse (over 1) or a report of it (under 1)."""
    near = words[max(0, i - WINDOW): i + WINDOW + 1]
    factor = 1.25 if ADDRESS.intersection(near) else 1.0
    if spot:
        before, after = text[max(0, spot[0] - 80): spot[0]], text[spot[1]: spot[1] + 80]
        for opening, closing in QUOTES.items():
            inside = before.count('"') % 2 == 1 if opening == closing else before.rfind(opening) > before.rfind(closing)
            if inside and closing in after:
                return 0.25 if REPORTING.intersection(near) else 0.5 * factor
    return factor


def _log_odds(n_toxic: float, n_clean: float) -> F.Column:
    """How much likelier a word with ``t`` toxic and ``c`` clean documents is in toxic ones."""
    return F.log((F.col("t") + 0.5) / (n_toxic + 1)) - F.log((F.col("c") + 0.5) / (n_clean + 1))


def _surprise(share: float) -> F.Column:
    """Chernoff exponent: minus the log of the chance of so toxic a split if the word had nothing to do with it."""
    part = F.col("t") / (F.col("t") + F.col("c"))
    rest = F.when(part < 1, (1 - part) * F.log((1 - part) / (1 - share))).otherwise(0.0)
    return F.when(part > share, (F.col("t") + F.col("c")) * (part * F.log(part / share) + rest)).otherwise(0.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn the lexicon from labelled documents: ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most ``sample_per_class`` documents of each class are used, chosen by a hash of their id. Of near
    copies that share their smallest 3-word hash one is kept, so that a text copied a thousand times does
    not turn its rare words into terms. Words are counted and judged in Spark; the terms alone reach the driver."""
    labels = labels.select("doc_id", "toxic").where("toxic IN (0, 1)")
    shares = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    seeds = {t: (False, SEED_WEIGHT) for t in SEED_TERMS}
    if len(shares) < 2:
        return ToxicityModel(-2.0, seeds)
    prior = math.log(shares[1] / shares[0])
    by_hash = F.xxhash64("doc_id")
    picked = [labels.where(F.col("toxic") == k).orderBy(by_hash, "doc_id").limit(sample_per_class) for k in (0, 1)]
    sample = (docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
              .select("doc_id", "toxic", F.expr(r"regexp_extract_all(lower(text), '[\\p{L}\\p{M}\\p{N}_]+', 0)").alias("w"))
              .where("size(w) > 0")
              .withColumn("key", F.expr("IF(size(w) < 3, xxhash64(w), array_min(transform(sequence(0, size(w) - 3), "
                                        "i -> xxhash64(w[i], w[i + 1], w[i + 2]))))"))
              .groupBy("key").agg(F.min(F.struct("doc_id", "toxic", "w")).alias("first"))
              .select("first.toxic", F.array_distinct("first.w").alias("w"))).persist()
    totals = sample.agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")).first()
    n_toxic, n_clean = float(totals["t"] or 0), float(totals["n"] - (totals["t"] or 0))
    if not n_toxic or not n_clean:
        return ToxicityModel(prior, seeds)
    vocabulary = (sample.select("toxic", F.explode("w").alias("word")).groupBy("word")
                  .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))).persist()
    share = n_toxic / (n_toxic + n_clean)
    odds = _log_odds(n_toxic, n_clean)
    lengths = f"IF(length(word) < {MIN_STEM}, array(length(word)), sequence({MIN_STEM}, least(length(word), {MAX_STEM})))"
    stems = (vocabulary.select("word", "t", "c", F.explode(F.expr(f"transform({lengths}, k -> left(word, k))")).alias("stem"))
             .groupBy("stem").agg(F.sum("t").alias("t"), F.sum("c").alias("c"), (F.count(F.lit(1)) >= 3).alias("is_open"),
                                  F.min("word").alias("low"), F.max("word").alias("high")))
    chance = math.log(max(2, vocabulary.count())) + 5  # so many candidates are tried
    # Rates within each class, so that the sizes of the classes do not matter. Of an impure stem, a longer and purer one is taken.
    rows = (stems.where((F.col("t") >= 3) & (F.col("t") / n_toxic > 4 * F.col("c") / n_clean) & (_surprise(share) >= chance))
            .where(~F.col("is_open") | (F.col("c") <= 0.01 * F.col("t")))
            .withColumn("weight", odds).where(F.col("weight") >= TELLING).collect())
    learned: dict[str, tuple[bool, float]] = {}
    for r in sorted(rows, key=lambda r: (len(r["stem"]), r["stem"])):
        term = next((r["low"][:k] for k in range(min(len(r["low"]), len(r["high"])), 0, -1) if r["low"][:k] == r["high"][:k]))
        if not any(learned.get(term[:k], (False,))[0] for k in range(MIN_STEM, len(term))):
            learned[term] = (r["is_open"], min(MAX_WEIGHT, r["weight"]))
    terms = seeds | learned
    model = ToxicityModel(prior, terms)
    ordinary = vocabulary.where((F.col("c") >= 1) & (odds < TELLING)).select("word")
    near = ordinary.mapInPandas(_one_edit_away({t: v[0] for t, v in terms.items()}), "word string").collect()
    model.exempt = frozenset(r["word"] for r in near)
    sample.unpersist()
    vocabulary.unpersist()
    return model


def _one_edit_away(terms: dict[str, bool]):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = FuzzyTrie(terms)
        for batch in batches:
            yield batch[[bool((hit := trie.find(w)) and hit[0]) for w in batch["word"]]]
    return find


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add the toxicity score (0 to 1) of every whole text; no shuffle."""
    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = FuzzyTrie({t: v[0] for t, v in model.terms.items()})
        for texts in batches:
            yield model.score_texts(texts, trie)
    return docs.withColumn(out, scores(F.col(text)))


def held_out() -> F.Column:
    """A fifth of the documents, by a checksum of the id; their labels are never learned from. Documents
    without an id have no label and are not among them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and predicted label of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, with their own columns."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    model = fit_toxicity(docs, labels)
    return score_toxicity(docs, model, out="__toxicity").where(F.col("__toxicity") < threshold).drop("__toxicity")
