"""Top-k search in the metric tree against products with all vectors."""

import random
from collections import Counter

import pytest

from txnrisk.llm import metric_search
from txnrisk.llm.metric_search import nearest_embeddings, top_products

SCHEMA = "vec_id bigint, vector array<double>"


def plain_search(vectors, queries, k):
    found = []
    for query_id, query in queries:
        rest = list(vectors)
        if (query_id, query) in rest:
            rest.remove((query_id, query))
        best = sorted((-int(sum(a * b for a, b in zip(query, v))), i) for i, v in rest)[:k]
        found += [(query_id, n, i, -p) for n, (p, i) in enumerate(best, 1)]
    return Counter(found)


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("spread, k, page_rows, fanout", [(9, 3, 4, 2), (2, 5, 30, 8), (40, 1, 1000, 64)])
def test_search_equals_all_products(spark, spread, k, page_rows, fanout):
    rng = random.Random(spread)
    centres = [[rng.randint(-60, 60) for _ in range(6)] for _ in range(12)]
    vectors = [(i, [float(c + rng.randint(-spread, spread)) for c in rng.choice(centres)]) for i in range(900)]
    # Made-up copies: one vector under many ids, and rows that repeat an id with the same and with another vector.
    vectors += [(1_000 + i, vectors[0][1]) for i in range(300)] + [vectors[5], vectors[5], (7, vectors[9][1]), (2_000, [0.0] * 6)]
    queries = [v for v in vectors if v[0] % 10 == 0 or v[0] in (5, 7)]
    tables = [spark.createDataFrame(rows, SCHEMA).repartition(3) for rows in (vectors, queries)]
    assert rows_of(top_products(*tables, k, page_rows, fanout)) == plain_search(vectors, queries, k)


def test_incomplete_rows_and_few_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [(1, [1.0, 2.0]), (2, [3.0, 0.0]), (3, [-1.0, 1.0])]
    rows = [*good, (4, None), (5, [None, 1.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (None, [9.0, 9.0])]
    table = spark.createDataFrame([(*r, "other") for r in rows], SCHEMA + ", row string")
    assert rows_of(top_products(table, table, 5)) == plain_search(good, good, 5)
    assert top_products(table.limit(0), table, 5).count() == 0
    assert top_products(table, table.limit(0), 5).count() == 0
    assert top_products(table.where("vec_id = 1"), table.where("vec_id = 1"), 5).count() == 0


def test_query_cuts_components_into_steps(spark, tmp_path):
    table = [(0, [0.5, -0.01]), (1, [0.26, 0.99]), (20, [0.1, 0.1]), (40, None)]
    spark.createDataFrame(table, "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    steps = [(0, [32, -1]), (1, [16, 63]), (20, [6, 6])]
    assert rows_of(nearest_embeddings(spark, str(tmp_path))) == plain_search(steps, [steps[0], steps[2]], 20)


def test_queries_do_not_travel_to_every_page(spark, monkeypatch):
    # Made-up vectors without any grouping, so that every query has to see nearly all pages.
    rng = random.Random(4)
    vectors = [(i, [float(rng.randint(-60, 60)) for _ in range(12)]) for i in range(1_500)]
    monkeypatch.setattr(metric_search, "QUERY_ROWS", 100)
    monkeypatch.setattr(metric_search, "BROADCAST_BYTES", 50_000)
    table = spark.createDataFrame(vectors, SCHEMA).repartition(3)
    found = top_products(table, table.where("vec_id % 5 = 0"), 4, 50, 8)
    assert rows_of(found) == plain_search(vectors, [v for v in vectors if v[0] % 5 == 0], 4)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # Each join with the pages meets marks; the queries themselves come to it by broadcast.
    assert "asked" in plan and plan.count("strategy=broadcast") >= 2
