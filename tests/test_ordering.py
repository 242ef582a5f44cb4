import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.operators.ordering import exact_auc, row_ranks, running_totals, top_k_per_group
from txnrisk.operators.quantiles import exact_quantiles, quantile_columns


def test_running_totals_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(g, float(v), rng.randint(0, 5)) for g in ("a", "b") for v in rng.sample(range(2000), 300)]
    df = spark.createDataFrame(rows, "g string, v double, w long").repartition(5)
    out = running_totals(df, ["g"], ["v"], ["w"], buckets=16).collect()
    got = {(r.g, r.v): r.w_before for r in out}
    assert len(got) == len(rows)
    for g, v, _ in rows:
        expect = sum(w for g2, v2, w in rows if g2 == g and v2 < v)
        assert got[(g, v)] == expect


def test_row_ranks_without_groups(spark):
    df = spark.createDataFrame([(i * 7 % 101,) for i in range(101)], "k long")
    ranks = {r.k: r.rank0 for r in row_ranks(df, [], ["k"], buckets=8).collect()}
    assert ranks == {k: k for k in range(101)}


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 2.0), ("x", 3.0), ("x", 10.0), ("x", None), ("y", 5.0)],
                               "c string, v double")
    q = {(r.c, r.p): r.value for r in exact_quantiles(df, ["c"], "v", [0.25, 0.5, 0.75]).collect()}
    assert q[("x", 0.25)] == pytest.approx(1.75)
    assert q[("x", 0.5)] == pytest.approx(2.5)
    assert q[("x", 0.75)] == pytest.approx(4.75)
    assert q[("y", 0.5)] == 5.0


def test_quantiles_match_numpy_with_duplicates(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.lognormal(3, 2, 5000), 0)
    df = spark.createDataFrame([(float(v),) for v in values], "a double")
    probs = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    row = quantile_columns(df, ["a"], probs, [f"q{i}" for i in range(len(probs))]).collect()[0]
    for i, p in enumerate(probs):
        assert row[f"q{i}"] == pytest.approx(np.quantile(values, p, method="linear"))


def test_exact_auc_with_ties(spark):
    rows = [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8), (0, 0.5), (1, 0.9)]
    df = spark.createDataFrame([("m", y, p) for y, p in rows], "m string, y long, p double")
    r = exact_auc(df, ["m"], "p", "y").collect()[0]
    assert (r.positives, r.negatives) == (3, 3)
    assert r.auc == pytest.approx(0.833333, abs=1e-6)


def test_exact_auc_single_class_is_null(spark):
    df = spark.createDataFrame([("m", 1, 0.3), ("m", 1, 0.5)], "m string, y long, p double")
    assert exact_auc(df, ["m"], "p", "y").collect()[0].auc is None


def test_top_k_is_exact(spark):
    rng = random.Random(1)
    rows = [("c", f"v{i}", rng.randint(1, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v string, n long")
    top = top_k_per_group(df, ["g"], [F.desc("n"), F.asc("v")], 10, "v").orderBy("rank").collect()
    expect = sorted(rows, key=lambda r: (-r[2], r[1]))[:10]
    assert [(r.v, r.n) for r in top] == [(v, n) for _, v, n in expect]


def test_quantiles_of_groups_match_numpy(spark):
    rng = np.random.default_rng(11)
    a = np.round(rng.normal(0, 100, 3000), 1)
    b = np.round(rng.exponential(50, 1000), 0)
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b] + [("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {(r.g, r.p): (r.value, r.n) for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    for name, data in (("a", a), ("b", b)):
        for p in probs:
            value, n = got[(name, p)]
            assert n == len(data)
            assert value == pytest.approx(np.quantile(data, p, method="linear"), abs=1e-9)
