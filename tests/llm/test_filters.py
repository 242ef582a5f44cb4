"""Quality rules, decontamination, URL rules and the two classifiers."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.conftest import SCHEMA, prose
from txnrisk.llm import decontamination, quality_classifier, toxicity, url_filter
from txnrisk.llm.quality_rules import judge_quality


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def measures(text):
    found = words(text)
    windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (len(found), sum(map(len, found)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_equal_plain_python(odd_docs, odd_rows):
    got = [tuple(r)[:6] for r in judge_quality(odd_docs).collect()]
    assert Counter(got) == Counter((r[0], *measures(r[1])) for r in odd_rows)


def test_fences_adapt_to_each_source(spark, no_docs):
    # Made-up sources: in "code" every text is full of symbols, in "news" only the last one is.
    marked = lambda seed: " ".join(w + "##" for w in prose(seed, 80).split())
    rows = [(i, marked(i), "en", "code", 0) for i in range(120)]
    rows += [(200 + i, prose(i, 80), "en", "news", 0) for i in range(120)] + [(999, marked(7), "en", "news", 0)]
    rejected = {r.doc_id for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).where("not kept").collect()}
    assert rejected == {999}
    assert judge_quality(no_docs).count() == 0


def test_items_are_found_inside_long_documents(spark, odd_docs, no_docs):
    item, other = prose(50, 40), prose(51, 40)
    near = " ".join(w if i != 20 else "changed" for i, w in enumerate(item.split()))
    half = " ".join(item.split()[:20])
    texts = [prose(60, 3000) + " " + item.upper() + " " + prose(61, 3000), prose(62, 500) + " " + near, prose(63, 500) + " " + half, prose(64, 50), None, item, item]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA)
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, ""), (5, item)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated_rows(docs, items).collect()}
    assert found == {(d, i) for d in (0, 1, 5, 6) for i in (1, 5)}
    assert {r.doc_id for r in decontamination.without_benchmark(docs, items).collect()} == {2, 3, 4}
    assert decontamination.without_benchmark(odd_docs, items).count() == odd_docs.count()
    assert decontamination.without_benchmark(docs, items.limit(0)).count() == len(texts)
    assert decontamination.contaminated_rows(no_docs, items).count() == 0


def test_items_equal_a_plain_search(spark, odd_rows):
    # Made-up items of 1 to 12 words cut from made-up texts, short ones among them.
    texts = [r[1] for r in odd_rows] + [prose(70 + i, 5 + 40 * i, 60) for i in range(8)] + ["Alpha beta", "alpha  BETA gamma", "beta alpha"]
    items = ["alpha beta", "ALPHA", "beta gamma delta", "", None] + [" ".join(prose(77, 285, 60).split()[9 * n : 10 * n]) for n in range(1, 13)]

    def split(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def windows(tokens, size):
        return {tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)}

    want = set()
    for i, item in enumerate(map(split, items)):
        size = min(len(item), 5)
        for d, text in enumerate(map(split, texts)):
            sought = windows(item, size) if item else set()
            if sought and len(sought & windows(text, size)) >= 0.8 * len(sought):
                want.add((d, i))
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA)
    table = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = decontamination.contaminated_rows(docs, table).select("doc_id", "item_id").collect()
    assert len(found) == len(want) > 12 and {tuple(r) for r in found} == want


@pytest.mark.parametrize(
    ("url", "expected"),
    [
        ("https://A.Example.NET/en/1?x=casino", ("a.example.net", "/en/1", "example.net/en/", "allow")),
        ("https://b.example.net/de/1", ("b.example.net", "/de/1", "net/", "block")),
        ("https://notexample.com/de/1", ("notexample.com", "/de/1", None, "allow")),
        ("https://a.net?q=1", ("a.net", "", None, "allow")),
        ("http://casino-win.example.com/en/", ("casino-win.example.com", "/en/", None, "block")),
        ("http://free.example.com/free/", ("free.example.com", "/free/", None, "allow")),
        ("http://free.example.com/bets#a", ("free.example.com", "/bets", None, "block")),
        ("https://example.org/free/download/", ("example.org", "/free/download/", None, "allow")),
        ("https://health.example.org/sex-education/free", ("health.example.org", "/sex-education/free", None, "allow")),
        ("https://example.org/free/free/bets-1", ("example.org", "/free/free/bets-1", None, "block")),
        ("https://example.org/betting/betting", ("example.org", "/betting/betting", None, "allow")),
        ("http://casinova.example.com/", ("casinova.example.com", "/", None, "allow")),
        ("no scheme/at all", ("", "", None, "allow")),
        ("", ("", "", None, "allow")),
        (None, ("", "", None, "allow")),
    ],
)
def test_url_rules_and_vocabulary(spark, url, expected):
    row = url_filter.judge_urls(spark.createDataFrame([(1, url)], "page_id bigint, url string")).first()
    assert (row.host, row.path, row.rule, row.verdict) == expected


def test_composed_grammar_equals_its_parts():
    grammar = toxicity.clause_grammar()
    assert grammar.run([toxicity.INSULT]) == [toxicity.INSULT]
    assert grammar.run([toxicity.TARGET, toxicity.OTHER, toxicity.INSULT])[-1] == toxicity.AIMED_INSULT
    assert grammar.run([toxicity.TARGET, toxicity.NEGATION, toxicity.OTHER, toxicity.INSULT])[-1] == toxicity.DENIED
    assert grammar.run([toxicity.REPORT, toxicity.TARGET, toxicity.INSULT])[-1] == toxicity.QUOTED
    assert grammar.run([toxicity.THREAT])[-1] == toxicity.OTHER
    assert grammar.run([toxicity.INTENT, toxicity.THREAT])[-1] == toxicity.THREAT


def test_toxic_clauses_are_learned_and_scored(spark, odd_docs, no_docs):
    # Made-up labels: texts with a word that begins with "zorgu" are toxic.
    rows = [(i, prose(i, 60) + (f" zorgu{'abcdef'[i % 6]}x. Fine." if i % 4 == 0 else " zor."), int(i % 4 == 0)) for i in range(200)]
    sample = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    texts = ["zorguq here", "zor here", "you idiot", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, sample).collect()}
    assert scores[0] > 0.7 and scores[2] > 0.5
    assert max(scores[i] for i in (1, 3, 4)) < 0.3
    assert toxicity.score_toxicity(odd_docs, sample.limit(0)).count() == odd_docs.count()
    assert toxicity.score_toxicity(no_docs, sample).count() == 0


def test_quality_model_separates_held_out_texts(spark, odd_docs, no_docs):
    # Made-up junk: a word repeated many times.
    text = lambda i: prose(i, 80) if i % 2 else " ".join(w for w in prose(i, 10).split() for _ in range(8))
    rows = [(i, text(i), i % 2) for i in range(600)]
    sample = spark.createDataFrame(rows[:400], "doc_id bigint, text string, label int")
    weights = quality_classifier.fit_quality_model(sample)
    scores = quality_classifier.score_quality(spark.createDataFrame(rows[400:], sample.schema), weights).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2) for r in scores]) > 0.95
    assert quality_classifier.score_quality(odd_docs, weights).where("score between 0 and 1").count() == odd_docs.count()
    assert quality_classifier.score_quality(no_docs, weights).count() == 0
    assert not quality_classifier.fit_quality_model(sample.limit(0)).any()


def plain_verdicts(measured):
    """``kept`` by doc_id from rows of measures: fences of median and lower tenth, blended by the size of groups."""
    least = {"symbols_per_word": 0.25, "duplicate_line_share": 0.3, "punctuation_share": 0.05, "capital_share": 0.05, "word_length": 1.5}
    usable = [r for r in measured if r.n_words >= 10]

    def fence(rows, ratio):
        values = sorted(r[ratio] for r in rows if r[ratio] is not None)
        if not values:
            return None
        at = lambda q: values[max(math.ceil(q * len(values)), 1) - 1]
        return at(0.5) + max(18 * (at(0.5) - at(0.1)), least[ratio])

    def mean(rows, ratio):
        groups = Counter((r.lang, r.source) for r in rows)
        fences = {g: fence([r for r in usable if (r.lang, r.source) == g], ratio) for g in groups}
        total = sum(n for g, n in groups.items() if fences[g] is not None)
        return sum(n * fences[g] for g, n in groups.items() if fences[g] is not None) / total if total else None

    def blend(own, n, wider):
        return wider if own is None or wider is None else (n * own + 10 * wider) / (n + 10)

    kept = {}
    for r in measured:
        same_lang = [x for x in usable if x.lang == r.lang]
        group = [x for x in same_lang if x.source == r.source]
        beyond = False
        for k in least if group else ():
            limit = blend(fence(group, k), len(group), blend(mean(same_lang, k), len(same_lang), mean(usable, k)))
            beyond |= r[k] is not None and limit is not None and r[k] > limit + 1e-12
        kept[r.doc_id] = not r.base_failed and not beyond
    return kept


def test_verdicts_equal_plain_python(spark):
    rng = random.Random(3)
    rows = []
    for i in range(180):
        text = prose(i, rng.randint(5, 60), 4000)
        # Made-up junk: symbols, capitals, hyphens and very long words in some of the texts.
        text = rng.choice([str] * 6 + [lambda t: t + " # $ %" * 9, str.upper, lambda t: t.replace("k", "--"), lambda t: t.replace(" ", "", 40)])(text)
        rows.append((i, text, rng.choice(["en", "de", None]), rng.choice(["hot"] * 4 + ["rare", None]), 0))
    docs = spark.createDataFrame(rows, SCHEMA)
    judged = judge_quality(docs)
    expected = plain_verdicts(judged.join(docs.select("doc_id", "lang", "source"), "doc_id").collect())
    assert {r.doc_id: r.kept for r in judged.collect()} == expected
    assert 20 < sum(expected.values()) < 175


def test_group_of_symbols_alone_gives_rows(spark):
    rows = [(i, "+ - " * 8 + "= ~ " * i, "xx", "s", 0) for i in range(3)]
    assert judge_quality(spark.createDataFrame(rows, SCHEMA)).count() == 3
    rows += [(10 + i, prose(i, 50), "en", "s", 0) for i in range(20)]
    assert {r.doc_id for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()} == set(range(10, 30))
