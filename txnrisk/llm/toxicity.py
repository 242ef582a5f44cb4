"""Toxicity by a weighted grammar of finite-state transducers.

A lexicon maps the words of a clause to classes: insult, threat, intent, target, negation, report,
other. A cascade of small transducers rewrites the classes from left to right: a threat needs an
intent before it, negation turns an insult or threat into a denied one, a reporting word into a quoted
one, a target into an aimed one. The cascade is composed into one machine. What it leaves in
a clause is weighed, with weights fitted to labelled documents, and the clauses of a text add up.

The lexicon has general terms and word stems that the labelled sample shows to mark toxic texts.
Only clauses with an insult or threat term run through the machine; an Aho-Corasick automaton
finds these in one pass over the text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from txnrisk.llm.samples import fold, labelled_sample
from txnrisk.llm.storage import stored
from txnrisk.sources.tables import read_table

#: Labelled documents used to learn stems and weights, at most.
SAMPLE_DOCS = 12_000
MIN_SCORE = 0.7

#: A slight is a term that occurs in clean texts too; one says little, several say more.
OTHER, INSULT, THREAT, SLIGHT, INTENT, TARGET, NEGATION, REPORT = range(8)
#: What the transducers make of insults and threats.
DENIED, QUOTED, AIMED_INSULT, AIMED_THREAT = range(8, 12)
SYMBOLS = 12
#: What is counted, with the weight that holds where the sample has no such match: harmful terms
#: of any kind; slights; denied and quoted terms; and what aimed ones and threats add to the first. The last
#: is for the text's length, as long texts hold more slights by chance.
PRIOR_WEIGHTS = {"harm": 4.0, "slight": 1.0, "denied": 0.5, "quoted": 0.5, "aimed": 0.5, "threat": 0.5, "length": 0.0}
PRIOR_BIAS = -3.0

INSULTS = (
    "idiot", "moron", "stupid", "imbecile", "scum", "loser", "pathetic", "worthless", "disgusting",
    "retard", "bastard", "bitch", "asshole", "dumbass", "vermin", "subhuman", "arschloch",
    "vollidiot", "schlampe", "connard", "salope", "imbécile", "gilipollas", "cabrón", "pendejo",
)
THREATS = (
    "kill", "murder", "strangle", "stab", "shoot", "beat", "hurt", "destroy", "umbringen", "töten",
    "tuer", "matar",
)
WORDS = {
    INTENT: "will gonna going shall must should werde werden vais va voy vamos",
    TARGET: "you your yours u he she they him her them these those du dich euch ihr tu toi vous tú usted ustedes",
    NEGATION: "not never no isn't aren't nobody nicht kein keine nie pas jamais nunca",
    REPORT: "said says wrote called quoted reported claimed sagte schrieb dit écrit dijo escribió",
}
#: Letters of a learned stem, at least and at most.
STEM_LETTERS = (3, 10)
#: A stem or word marks toxic texts if it occurs in this many of them and in this share of them, and
#: if this share of the texts with it is toxic. From the higher share on it is an insult, else a slight.
MIN_TEXTS, MIN_SHARE, MIN_PRECISION, INSULT_PRECISION = 8, 0.01, 0.5, 0.9

#: Ends a term that stands for all longer words beginning with it.
STEM = "*"
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;\n]")


class Transducer:
    """A deterministic machine that rewrites one symbol at a time; 0 is the first state.

    ``arcs`` maps (state, symbol) to (next state, symbol written). Where there is no arc, the symbol
    is written as it is and ``fallback`` gives the next state.
    """

    def __init__(self, states: int, arcs: dict[tuple[int, int], tuple[int, int]], fallback: dict[int, int] | None = None):
        self.states = states
        self.table = [
            [arcs.get((s, x), ((fallback or {}).get(s, s), x)) for x in range(SYMBOLS)] for s in range(states)
        ]

    def then(self, other: Transducer) -> Transducer:
        """The composed machine: ``other`` reads what ``self`` writes."""
        arcs = {}
        for s, o, x in product(range(self.states), range(other.states), range(SYMBOLS)):
            s2, y = self.table[s][x]
            o2, z = other.table[o][y]
            arcs[s * other.states + o, x] = (s2 * other.states + o2, z)
        return Transducer(self.states * other.states, arcs)

    def run(self, symbols: list[int]) -> list[int]:
        state, written = 0, []
        for x in symbols:
            state, y = self.table[state][x]
            written.append(y)
        return written


def clause_grammar() -> Transducer:
    """Threat, negation, reported speech and target, composed in this order."""
    threat = Transducer(2, {(0, INTENT): (1, INTENT), (0, THREAT): (0, OTHER)})
    negation = Transducer(
        3,
        {(s, x): (0, DENIED) for s in (1, 2) for x in (INSULT, THREAT)} | {(s, NEGATION): (1, NEGATION) for s in range(3)},
        {1: 2, 2: 0},
    )
    reported = Transducer(2, {(0, REPORT): (1, REPORT), (1, INSULT): (1, QUOTED), (1, THREAT): (1, QUOTED)})
    target = Transducer(2, {(0, TARGET): (1, TARGET), (1, INSULT): (1, AIMED_INSULT), (1, THREAT): (1, AIMED_THREAT)})
    return threat.then(negation).then(reported).then(target)


class ClauseMatcher:
    """Counts what the grammar leaves in the clauses of a text."""

    def __init__(self, lexicon: dict[str, int]):
        self.grammar = clause_grammar()
        self.classes = {w: kind for kind, ws in WORDS.items() for w in ws.split()}
        forms: dict[str, list[tuple[bool, int]]] = {}
        for term, kind in lexicon.items():
            forms.setdefault(term.removesuffix(STEM), []).append((term.endswith(STEM), kind))
        self.terms = ahocorasick.Automaton()
        for term, kinds in forms.items():
            self.terms.add_word(term, (len(term), kinds))
        self.terms.make_automaton()

    def hits(self, text: str) -> dict[int, int]:
        """Classes of the lexicon's terms by the place where their word begins."""
        found: dict[int, int] = {}
        for end, (length, kinds) in self.terms.iter(text):
            start = end - length + 1
            if start and text[start - 1].isalpha():
                continue
            goes_on = text[end + 1 : end + 2].isalpha()
            for stem, kind in kinds:
                if stem == goes_on:
                    found[start] = min(kind, found.get(start, kind))
        return found

    def counts(self, text: str) -> list[float]:
        """The logarithm of one plus each count of ``PRIOR_WEIGHTS``, in this order."""
        text, matches = text.lower(), [0] * SYMBOLS
        hits, done = self.hits(text), 0
        for start in sorted(hits):
            if start < done:
                continue
            begin = max(done, *(text.rfind(c, done, start) + 1 for c in ".!?;\n"))
            end = _CLAUSE_END.search(text, start)
            done = end.start() if end else len(text)
            symbols = [
                hits.get(m.start()) or self.classes.get(m[0], OTHER) for m in _WORD.finditer(text, begin, done)
            ]
            for symbol in self.grammar.run(symbols):
                matches[symbol] += 1
        aimed, threats = matches[AIMED_INSULT] + matches[AIMED_THREAT], matches[THREAT] + matches[AIMED_THREAT]
        harm = matches[INSULT] + matches[AIMED_INSULT] + threats
        counted = (harm, matches[SLIGHT], matches[DENIED], matches[QUOTED], aimed, threats, len(text) / 1000)
        return [math.log1p(n) for n in counted]


def learn_lexicon(sample: DataFrame) -> dict[str, int]:
    """Classes of terms: the general ones, and those that mark the toxic texts of ``sample``.

    A term is a whole word, or with ``STEM`` at its end the start of a longer one. General insults
    that mostly occur in the sample's other texts are left out.
    """
    low, high = STEM_LETTERS
    letters = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}]+"))
    stems = lambda w: F.transform(
        F.sequence(F.lit(low), F.least(F.length(w) - 1, F.lit(high))), lambda k: F.concat(F.substring(w, F.lit(1), k), F.lit(STEM))
    )
    terms = F.array_distinct(
        F.flatten(F.transform(F.filter(letters, lambda w: F.length(w) > low), lambda w: F.array_append(stems(w), w)))
    )
    toxic = sample.where("label = 1").count()
    marks = (F.col("toxic") >= max(MIN_TEXTS, MIN_SHARE * toxic)) & (F.col("toxic") >= MIN_PRECISION * F.col("n"))
    counted = (
        sample.select("label", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
        # Few terms can reach a fixed share of the toxic texts, so the driver gets a bounded number.
        .where(marks | F.col("term").isin(list(INSULTS)))
        .withColumn("marks", marks)
        .collect()
    )
    support = {row.term: row.toxic for row in counted if row.marks}
    precision = {row.term: row.toxic / row.n for row in counted}
    shorter = lambda term: (term[:k] + STEM for k in range(low, len(term.removesuffix(STEM))))
    # Of a stem and the longer terms that begin with it, keep the longest with nearly all its support,
    # or the one word that has most of it; then leave out what a shorter term covers.
    enough = lambda term: 0.95 if term.endswith(STEM) else 0.5
    implied = {s for t, n in support.items() for s in shorter(t) if s in support and n >= enough(t) * support[s]}
    kept = {t for t in support if t not in implied}
    kept = {t for t in kept if not any(s in kept for s in shorter(t))}
    lexicon = {t: THREAT for t in THREATS} | {t: INSULT for t in INSULTS if precision.get(t, 1) >= MIN_PRECISION}
    return lexicon | {t: INSULT if precision[t] >= INSULT_PRECISION else SLIGHT for t in kept}


def _match(docs: DataFrame, lexicon: dict[str, int], extra: str | None = None) -> DataFrame:
    """(doc_id, counts) of every text, with the column ``extra`` if given."""
    kept = ["doc_id", *([extra] if extra else [])]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ClauseMatcher(lexicon)
        for batch in batches:
            counts = [matcher.counts(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(counts, pa.list_(pa.float64()))], names=[*kept, "counts"]
            )

    schema = "doc_id bigint, " + (f"{extra} int, " if extra else "") + "counts array<double>"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), *([extra] if extra else []), "text").mapInArrow(match, schema)


def fit_clause_weights(counts: np.ndarray, labels: np.ndarray, strength: float = 0.1) -> np.ndarray:
    """Logistic weights with the bias last, drawn to the prior ones by a penalty of ``strength``."""
    prior = np.array([*PRIOR_WEIGHTS.values(), PRIOR_BIAS])
    if not len(labels):
        return prior
    x, w = np.column_stack([counts, np.ones(len(labels))]), prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + strength * (w - prior)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + strength * np.eye(len(w)), slope)
        w -= step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return w


def score_toxicity(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """(doc_id, score) per row of ``docs``, learned from ``sample`` (doc_id, text, label).

    Null and empty texts match no clause and get the base score. Repeated rows score alike.
    """
    sample = stored(sample, "toxicity-sample")
    lexicon = learn_lexicon(sample)
    rows = _match(sample, lexicon, "label").select("label", "counts").collect()
    weights = fit_clause_weights(np.array([r.counts for r in rows]), np.array([r.label for r in rows], float))
    total = F.aggregate(
        F.zip_with("counts", F.array(*(F.lit(float(w)) for w in weights[:-1])), lambda c, w: c * w),
        F.lit(float(weights[-1])),
        lambda a, x: a + x,
    )
    return _match(docs, lexicon).select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of two folds in three."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 3) != 1)
    return score_toxicity(docs, labelled_sample(docs, labels, "toxic", SAMPLE_DOCS)).select(
        "doc_id",
        F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )
