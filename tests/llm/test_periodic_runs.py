"""Periodic runs against a plain search over all periods."""

import hashlib
import random

import numpy as np

from tests.llm.conftest import SCHEMA, prose
from txnrisk.llm.periodic_runs import find_runs, mark_runs, run_report


def plain_runs(words):
    """Every maximal stretch that repeats with some period and with no smaller one."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if equal:
                continue
            length = i - start + period
            part = words[start : start + length]
            smaller = any(part[d:] == part[:-d] for d in range(1, period))
            if length >= max(24, 3 * period) and not smaller:
                found.append((start, length, period))
            start = i + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_sequence(rng):
    words, size = [], rng.choice([1, 2, 3, 50])
    while len(words) < rng.randint(0, 120):
        words += [rng.randrange(size) for _ in range(rng.randint(1, 20))] * rng.choice([1, 1, 2, 3, 9])
        if rng.random() < 0.3:
            at = rng.randrange(len(words))
            words += words[at : at + 40]
    return words


def test_runs_equal_a_plain_search():
    rng, total = random.Random(5), 0
    for _ in range(1500):
        words = made_up_sequence(rng)
        expected = plain_runs(words)
        total += len(expected)
        assert find_runs(np.array(words, int)) == expected
    assert total > 500


def test_long_uniform_texts_are_one_run():
    assert find_runs(np.zeros(50_000, int)) == [(0, 50_000, 1)]
    assert find_runs(np.arange(50_000) % 7_001) == [(0, 50_000, 7_001)]


def test_report_of_a_hand_worked_text(spark):
    # Two words in front, "a b c" nine times and "a", then another word: 28 words of period 3.
    text = "x  y\n" + "a b c " * 9 + "a z"
    row = run_report(spark.createDataFrame([(4, text)], "doc_id int, text string")).first()
    assert row[:6] == (4, 1, 2, 28, 3, 9333)
    assert row.runs_sha256 == hashlib.sha256(b"2,28,3\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"x y a b c z").hexdigest()


def test_strongest_run_has_most_periods_then_comes_first(spark):
    runs = ["a b c d e f g h " * 3, "k l m n " * 6, "o p q r " * 6]
    row = run_report(spark.createDataFrame([(1, " - ".join(runs))], "doc_id int, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 25, 24, 4, 6000)


def test_odd_rows(odd_docs, odd_rows, no_docs):
    found = sorted((str(r.doc_id), r.collapsed, [tuple(x) for x in r.runs]) for r in mark_runs(odd_docs).collect())
    expected = []
    for doc_id, text, *_ in odd_rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 1_000 else []
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        expected.append((str(doc_id), " ".join(w for i, w in enumerate(words) if i not in dropped), runs))
    assert found == sorted(expected)
    assert run_report(odd_docs).where("n_runs = 0 and (start is not null or exponent_milli is not null)").count() == 0
    assert run_report(no_docs).count() == 0


def test_runs_do_not_depend_on_the_other_texts_of_a_task(spark):
    texts = [prose(1, 100), "tick tock " * 20, prose(1, 100), "tick tock " * 11]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA).coalesce(1)
    assert [len(r.runs) for r in mark_runs(docs).orderBy("doc_id").collect()] == [0, 1, 0, 0]
