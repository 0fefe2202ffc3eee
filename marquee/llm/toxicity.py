"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents. Its terms form a trie; a Levenshtein
automaton walks it for each word, so one walk finds every term within the edit
bound. A hit counts less where quotation marks or words of reporting stand around it,
and more where someone is addressed; the sum of hits gives the score through a fitted
logistic curve.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.shared import kept_in_worker, settled

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
WORD_BREAK = r"[^\p{L}\p{M}]+"

# Words around a term that mark it as reported speech, and as aimed at someone.
REPORTING = frozenset(
    "called calls quote quoted quotes said says saying slur term word wrote dijo palabra citó"
    " mot dit écrit cité wort sagte schrieb zitat".split()
)
ADDRESSING = frozenset("you your youre u tu te toi vous tú usted vosotros du dich dir ihr euch".split())
QUOTES = "\"“”„«»‘’"
CONTEXT_WORDS = 6
CONTEXT_CHARS = 60
QUOTED, ADDRESSED = 0.3, 1.25

# Lengths of the stems that the lexicon may hold: inflected languages rarely repeat a whole word.
STEMS = (6, 5, 4)

# What is known of a run of characters without a term.
NO_HITS: list = []

# Least weight of a strength in the curve.
LEAST_SLOPE = 0.05

# Different words of a text in which a term by chance is no surprise.
LONG_TEXT = 200

# Runs of characters whose answers, and automaton steps, that a task keeps. Longer runs are looked up anew in each text.
KEPT_RUNS = 400_000
LONGEST_KEPT_RUN = 64
KEPT_STEPS = 300_000


def edit_bound(length: int) -> int:
    """Edits allowed in a word: none in short ones, where a letter makes another word."""
    return 0 if length < 5 else 1 if length < 9 else 2


class SpellingAutomaton:
    """Levenshtein automaton of a whole lexicon: reads a word, letter by letter.

    A state holds the trie nodes that the letters read so far may stand for, each
    with its fewest edits. States and their steps are worked out when first needed and
    kept, so most words cost a few lookups before no node is left.
    """

    def __init__(self, terms: dict[str, float], bound: int) -> None:
        self.bound = bound
        self.below: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        for term in sorted(terms):
            node = 0
            for letter in term:
                if letter not in self.below[node]:
                    self.below[node][letter] = len(self.below)
                    self.below.append({})
                node = self.below[node][letter]
            self.ends[node] = term
        self._forget()

    def _forget(self) -> None:
        """Start again with two numbered states: the start and the one without nodes."""
        self.states: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self.steps: list[dict[str, int]] = []  # of each state, by letter
        self.known_steps = 0
        self._number(self._state({0: 0}))
        self._number(())

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
        return self.numbers[state]

    def _state(self, nodes: dict[int, int]) -> tuple:
        """``nodes`` and those reached by leaving out letters of a term."""
        open_ = list(nodes.items())
        while open_:
            node, edits = open_.pop()
            for child in self.below[node].values() if edits < self.bound else ():
                if nodes.get(child, self.bound + 1) > edits + 1:
                    nodes[child] = edits + 1
                    open_.append((child, edits + 1))
        return tuple(sorted(nodes.items()))

    def _step(self, state: tuple, letter: str) -> tuple:
        nodes: dict[int, int] = {}
        for node, edits in state:
            moves = [(node, edits + 1), *((child, edits + (own != letter)) for own, child in self.below[node].items())]
            for to, cost in moves:
                if cost <= self.bound and nodes.get(to, self.bound + 1) > cost:
                    nodes[to] = cost
        return self._state(nodes)

    def read(self, word: str) -> list[tuple[str, int]]:
        """Every term within the bound of ``word``, with its distance."""
        if self.known_steps > KEPT_STEPS:
            self._forget()
        at, steps = 0, self.steps
        for letter in word:
            after = steps[at].get(letter)
            if after is None:
                after = steps[at][letter] = self._number(self._step(self.states[at], letter))
                self.known_steps += 1
            if after == 1:
                return []
            at = after
        return [(self.ends[node], edits) for node, edits in self.states[at] if node in self.ends]


@dataclass
class Lexicon:
    """Terms with weights; ``plain`` holds words near a term that clean texts use.

    A term that ends in ``*`` is a stem and stands for all its longer forms.
    """

    terms: dict[str, float]
    plain: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        words = {t: w for t, w in self.terms.items() if t[-1] != "*"}
        self.automata = {bound: SpellingAutomaton(words, bound) for bound in (1, 2)}

    def near(self, word: str) -> tuple[str, int] | None:
        """The term that ``word`` spells with the fewest edits, then the heaviest, if within the bound."""
        if word in self.terms:
            return word, 0
        for size in STEMS:
            if len(word) > size and word[:size] + "*" in self.terms:
                return word[:size] + "*", 0
        bound = edit_bound(len(word))
        if not bound or word in self.plain:
            return None
        found = [(e, -self.terms[t], t) for t, e in self.automata[bound].read(word) if e <= edit_bound(len(t))]
        return (min(found)[2], min(found)[0]) if found else None


def hit_weight(text: str, start: int, end: int) -> float:
    """How much a term at ``start:end`` of a lower-cased text counts, by the words and quotation marks around it."""
    before, after = text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS]
    words = {*_WORD.findall(before)[-CONTEXT_WORDS:], *_WORD.findall(after)[:CONTEXT_WORDS]}
    quoted = any(q in before for q in QUOTES) and any(q in after for q in QUOTES) or bool(words & REPORTING)
    return (QUOTED if quoted else 1.0) * (ADDRESSED if words & ADDRESSING else 1.0)


def _places(text: str, run: str) -> Iterator[int]:
    """Where ``run`` stands between white space or the ends of ``text``."""
    at = text.find(run)
    while at >= 0:
        end = at + len(run)
        if (not at or text[at - 1].isspace()) and (end == len(text) or text[end].isspace()):
            yield at
        at = text.find(run, end)


def text_strength(text: str, lexicon: Lexicon, known: dict[str, list]) -> tuple[float, float]:
    """Summed weight of the terms found in a text, and the same thinned out by its length.

    Each further hit of a term counts less. A long text holds some term by chance, a short
    one hardly does. ``known`` keeps the terms in runs of visible characters seen before.
    """
    text = text.lower()
    runs = set(text.split())
    if len(known) > KEPT_RUNS:
        known.clear()
    for run in runs.difference(known):
        found = [(*word.span(), lexicon.near(word.group())) for word in _WORD.finditer(run)]
        known[run] = [hit for hit in found if hit[2]] or NO_HITS
    strength: dict[str, list[float]] = {}
    for run in runs:
        if hits := known[run]:
            for at in _places(text, run):
                for start, end, (term, edits) in hits:
                    weight = lexicon.terms[term] * 0.8**edits * hit_weight(text, at + start, at + end)
                    strength.setdefault(term, []).append(weight)
    for run in runs:
        if len(run) > LONGEST_KEPT_RUN:
            del known[run]
    total = sum(w / (k + 1) ** 2 for ws in strength.values() for k, w in enumerate(sorted(ws, reverse=True)))
    return total, total / (1 + len(runs) / LONG_TEXT)


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: tuple[float, float, float]  # of both strengths, and the offset


def _sampled(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` labelled documents ``doc_id, text, toxic``, chosen by the hash of their id."""
    marked = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, rows / max(1, marked.count()))
    place = F.pmod(F.xxhash64("doc_id", F.lit("toxicity sample")), F.lit(1_000_000)) / 1e6
    chosen = docs.where("text is not null").where(place < share).select("doc_id", "text")
    # Copies of one text say no more than the text itself.
    return settled(chosen.join(marked.where(place < share), "doc_id").dropDuplicates(["text"]), "toxicity-sample")


def _term_weight(bad: Column, good: Column, toxic: int, clean: int, least: float, surprise: float) -> tuple[Column, Column]:
    """Weight of a word in ``bad`` of the toxic and ``good`` of the clean texts (NULL: no term), and how unlikely that is."""
    texts = float(max(1, toxic + clean))
    odds = F.log((bad + 0.5) / (toxic + 1.0)) - F.log((good + 0.5) / (clean + 1.0))
    part = lambda n, share: F.when(n > 0, n * F.log(n / ((bad + good) * share))).otherwise(0.0)
    unlikely = part(bad, max(toxic, 1) / texts) + part(good, max(clean, 1) / texts)
    return F.when((odds >= least) & (unlikely >= surprise), odds), unlikely


def learn_lexicon(marked: DataFrame, least: float = 1.5, surprise: float = 12.0, terms: int = 5000) -> tuple[Lexicon, Lexicon, Lexicon]:
    """Words and stems that toxic texts use far more often than clean ones do.

    A term's weight is its smoothed log odds. Its log-likelihood ratio against chance must reach ``surprise``, or
    less where few texts are toxic: no word can be that frequent among them. ``terms`` bounds the lexicon.
    The second and third lexicon are what a toxic and a clean text would meet had they not been learned from.
    """
    words = F.array_distinct(F.split(F.lower("text"), WORD_BREAK))
    stems = [F.transform(F.filter(words, lambda w, k=k: F.length(w) > k), lambda w, k=k: F.concat(F.left(w, F.lit(k)), F.lit("*"))) for k in STEMS]
    forms = marked.select("toxic", F.explode(F.array_distinct(F.concat(words, *stems))).alias("word"))
    counts = forms.where("word <> ''").groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    counts = settled(counts.where("bad > 0 or good > 2"), "toxicity-words")
    sizes = marked.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = sizes[0] or 0, sizes[1] or 0
    bounds = least, min(surprise, 1.6 * math.log(toxic + 1))
    bad, good = F.col("bad"), F.col("good")
    weight, unlikely = _term_weight(bad, good, toxic, clean, *bounds)
    unseen_toxic, _ = _term_weight(bad - 1, good, toxic - 1, clean, *bounds)
    unseen_clean, _ = _term_weight(bad, F.greatest(good - 1, F.lit(0)), toxic, clean - 1, *bounds)
    weights = {"weight": weight, "unseen_toxic": unseen_toxic, "unseen_clean": unseen_clean, "unlikely": unlikely}
    strong = counts.where("bad > 0").withColumns(weights).where("weight is not null or unseen_clean is not null")
    rows = strong.orderBy(F.desc("unlikely"), "word").limit(terms).collect()
    found, *unseen = ({r["word"]: float(r[name]) for r in rows if r[name] is not None} for name in list(weights)[:3])
    lexicon = Lexicon(found)

    def near_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[lexicon.near(w) is not None for w in batch["word"]]]

    usual = counts.where("good > bad and not endswith(word, '*')").select("word").mapInPandas(near_terms, "word string")
    plain = frozenset(r["word"] for r in usual.collect())
    return tuple(Lexicon(known, plain - set(known)) for known in (found, *unseen))


def fit_curve(strengths: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Weights of the logistic curve from both strengths to the label, by Newton steps.

    Few texts leave the weights near their start. A term never speaks for a clean text, so neither strength
    counts less than ``LEAST_SLOPE``.
    """
    x = np.column_stack([strengths, np.ones(len(strengths))])
    start = np.array([0.5, 0.5, -2.0])
    lowest = np.array([LEAST_SLOPE, LEAST_SLOPE, -np.inf])
    w = start
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + w - start
        free = (w > lowest) | (slope < 0)
        bend = x.T @ (x * (p * (1 - p))[:, None]) + np.eye(3)
        step = np.zeros(3)
        step[free] = np.linalg.solve(bend[np.ix_(free, free)], slope[free])
        w = np.maximum(w - np.clip(step, -1, 1), lowest)
    return tuple(float(v) for v in w)


def _strengths(spark: SparkSession, lexicon: Lexicon, text: Column) -> Column:
    # A Python worker keeps the broadcast value, and with it what it knows of words, from task to task. Only plain
    # values are broadcast; the functions that read them travel with the job.
    shared = spark.sparkContext.broadcast({"terms": lexicon.terms, "plain": lexicon.plain, "known": {}})

    @F.pandas_udf("whole double, thinned double")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        value = shared.value
        words = kept_in_worker(value, "lexicon", lambda: Lexicon(value["terms"], value["plain"]))
        for texts in batches:
            found = [text_strength(t or "", words, value["known"]) for t in texts]
            yield pd.DataFrame(found, columns=["whole", "thinned"], dtype=float)

    return of_texts(text)


def train(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> ToxicityModel:
    """Learn from ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``; ``rows`` bounds the texts used.

    Without labelled texts the lexicon is empty and every text scores low.
    """
    marked = _sampled(docs, labels, rows)
    lexicon, *unseen = learn_lexicon(marked)
    # Each text is judged by what the others teach; its own words would make every term look certain.
    judged = [
        marked.where(F.col("toxic") == label).select("toxic", _strengths(docs.sparkSession, known, F.col("text")).alias("s"))
        for label, known in zip((1, 0), unseen)
    ]
    seen = judged[0].union(judged[1]).select("toxic", "s.*").toPandas()
    if seen["toxic"].nunique() < 2:
        return ToxicityModel(lexicon, (0.5, 0.5, -2.0))
    return ToxicityModel(lexicon, fit_curve(seen[["whole", "thinned"]].to_numpy(), seen["toxic"].to_numpy(float)))


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1 of a text column; NULL and empty texts score as texts without a term."""
    whole, thinned, offset = model.weights

    def curve(s: Column) -> Column:
        return 1 / (1 + F.exp(-(s["whole"] * whole + s["thinned"] * thinned + offset)))

    # The array keeps the strengths a value computed once for both uses.
    return F.transform(F.array(_strengths(spark, model.lexicon, text)), curve)[0]
