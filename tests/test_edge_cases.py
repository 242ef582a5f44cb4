"""Hand-worked cases at the edges: text with line ends, nulls, empty tables, empty strings, repeated runs."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from txnrisk.functions import times
from txnrisk.models import preprocess
from txnrisk.operators import profile
from txnrisk.plans import  ingest


def test_times_end_where_the_text_ends(spark):
    texts = ["2026-01-01 00:00:00", "2026-01-01 00:00:00\n", "2026-01-01\n", "2026-01-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    midnight = dt.datetime(2026, 1, 1)
    assert [r[0] for r in df.select(times.event_time("t")).collect()] == [midnight, None, None, midnight]


def test_empty_strings_are_a_value(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,), ("",)], "x string")
    assert profile.approx_distinct(df, ["x"]).first().approx_distinct == 3


def test_columns_without_values_keep_their_row(spark):
    empty = spark.createDataFrame([], "a double, b double, FraudResult long")
    assert {(r.column, r["count"], r.mean) for r in profile.describe_numeric(empty, ["a", "b"]).collect()} == {("a", 0, None), ("b", 0, None)}
    one = spark.createDataFrame([(1.0, None, 0), (2.0, None, 1)], empty.schema)
    got = {r.column: (r.rows, r.auc) for r in profile.feature_gini(one, ["a", "b"]).collect()}
    assert got == {"a": (2, 1.0), "b": (0, None)}


def test_modes_and_vocabularies_of_many_values(spark):
    df = spark.range(20_000).select(F.col("id").cast("string").alias("t"), F.col("id").alias("PricingStrategy"))
    df = df.union(df.where("PricingStrategy = 77"))
    stats = {s.column: s for s in preprocess.fit_categorical(df, ["t", "PricingStrategy"])}
    assert (stats["t"].mode, stats["PricingStrategy"].mode) == ("77", 77)
    assert stats["PricingStrategy"].vocabulary == list(range(20_000))
    assert stats["t"].vocabulary == sorted(map(str, range(20_000)))


def test_later_runs_leave_earlier_results_alone(spark, small_dir):
    clean = ingest.ingest_transactions(spark, small_dir)
    before = clean.count()
    ingest.quarantined_transactions(spark, small_dir)
    assert clean.count() == before
