"""Physical plans of the reports: no Python evaluation, no unpartitioned window over transactions,
and scans read only the columns a report needs."""

import re

import pytest
from txnrisk.operators.profile import daypart_shares
from txnrisk.plans import customers as C
from txnrisk.plans import evaluation as EV
from txnrisk.plans import features as FE
from txnrisk.plans import profiling as P
from txnrisk.sources import tables

JOBS = [
    P.describe_numeric, P.describe_categorical, P.top_values, P.correlation_matrix, P.box_stats, P.outlier_counts,
    P.amount_histogram, P.kernel_density, P.feature_screen, P.feature_gini, P.category_shares, P.hourly_counts,
    P.missing_map, C.rfm, C.customer_risk_profile, C.customer_time_habits, C.amount_transforms,
    FE.impute_median, FE.woe_table, FE.iv_report, FE.processed_table, FE.reload_customer_features,
    EV.roc_auc, EV.monthly_backtest, EV.score_stability, EV.population_stability_index,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_global_window(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), "window without partitioning"


def test_rfm_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(C.rfm(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    assert schemas
    for s in schemas:
        names = {f.split(":")[0] for f in s.split(",")}
        assert names <= {"TransactionId", "CustomerId", "Value", "TransactionStartTime"}


def test_deduplication_is_a_hash_aggregate(spark, small_dir):
    plan = _plan(C.customer_aggregates(spark, small_dir))
    assert "SortAggregate" not in plan
    assert "HashAggregate" in plan


def test_repeats_are_looked_for_after_the_shuffle_by_key(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("a", 1)], "TransactionId string, Amount int")
    once = tables.distinct_transactions(rows)
    before, exchange, below = _plan(once).partition("Exchange")
    assert "HashAggregate" in before and exchange
    assert "Aggregate" not in below and "Exchange" not in below
    assert sorted(map(tuple, once.collect())) == [("a", 1), ("b", 2)]


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_daypart_shares_read_the_table_once(spark):
    hours = spark.createDataFrame([(3,), (21,), (None,)], "event_hour int")
    assert _optimized(daypart_shares(hours)).count("LogicalRDD") == 1
