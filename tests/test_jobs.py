"""Laws that the results of whole jobs keep, checked against the tables they read."""

import math

import numpy as np
import pytest
from txnrisk.operators.customers import with_event_time
from txnrisk.plans import evaluation, features, profiling
from txnrisk.sources import tables


def test_wide_table_and_sparse_matrix_hold_the_same_values(spark, small_dir):
    wide = features.wide_features(spark, small_dir).toPandas().set_index("TransactionId").astype(float)
    sparse = features.export_feature_matrix(spark, small_dir).toPandas()
    assert len(sparse) == int((wide.fillna(0.0) != 0).to_numpy().sum())
    name = next(c for c in sparse.columns if c not in ("TransactionId", "value"))
    for row in sparse.sample(300, random_state=0).itertuples():
        assert wide.loc[row.TransactionId, getattr(row, name)] == pytest.approx(row.value, abs=1e-12)


def test_approximate_quantiles_are_near_their_rank(spark, small_dir):
    distinct = tables.distinct_transactions(tables.transactions(spark, small_dir)).select("Amount", "Value").toPandas()
    found = profiling.approx_quantiles(spark, small_dir).collect()
    assert len(found) == 14
    for r in found:
        values = np.sort(distinct[r.column].dropna().to_numpy(float))
        first, last = np.searchsorted(values, r.value) + 1, np.searchsorted(values, r.value, side="right")
        wanted, allowed = math.ceil(r.p * len(values)), 0.001 * len(values)
        assert first <= last and first - allowed <= wanted <= last + allowed


def test_credit_scores_double_the_odds_every_twenty_points(spark, small_dir):
    for r in evaluation.credit_score(spark, small_dir).limit(500).collect():
        p = min(max(r.risk_probability, 1e-6), 1 - 1e-6)
        assert abs(r.credit_score - (600 + 20 * math.log2((1 - p) / p / 50))) <= 0.5 + 1e-9
