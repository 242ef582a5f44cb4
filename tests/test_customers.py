import pytest
from pyspark.sql import functions as F

from txnrisk.operators import customers


def _rfm_rows(spark, rows, schema):
    df = customers.with_event_time(spark.createDataFrame(rows, schema))
    return {r.CustomerId: r for r in customers.rfm(df).collect()}


def test_rfm_of_three_transactions(spark):
    # Made-up transactions of two customers.
    rows = [("C1", 1, 100, "2025-01-01"), ("C1", 2, 200, "2025-01-05"), ("C2", 3, 300, "2025-01-06")]
    out = _rfm_rows(spark, rows, "CustomerId string, TransactionId long, Value long, TransactionStartTime string")
    assert set(out) == {"C1", "C2"}
    assert (out["C1"].Recency, out["C1"].Frequency, out["C1"].Monetary) == (2, 2, 300.0)
    assert (out["C2"].Recency, out["C2"].Frequency, out["C2"].Monetary) == (1, 1, 300.0)


# Made-up transactions: a refund, a customer without amounts and a row without a customer.
EDGE_ROWS = [
    ("C1", "T1", 100.0, 100.0, "2025-01-01 10:00:00"),
    ("C1", "T2", -50.0, 50.0, "2025-01-05 23:00:00"),
    ("C2", "T3", 300.0, 300.0, "2025-01-03 00:30:00"),
    ("C3", "T4", None, None, "2025-01-02 12:00:00"),
    (None, "T5", 10.0, 10.0, "2025-01-06 01:00:00"),
]
EDGE_SCHEMA = "CustomerId string, TransactionId string, Amount double, Value double, TransactionStartTime string"


def test_nulls_and_partial_days(spark):
    out = _rfm_rows(spark, EDGE_ROWS, EDGE_SCHEMA)
    assert set(out) == {"C1", "C2", "C3"}
    assert (out["C1"].Recency, out["C1"].Frequency, out["C1"].Monetary) == (1, 2, 150.0)
    assert (out["C2"].Recency, out["C2"].Monetary) == (4, 300.0)
    assert (out["C3"].Recency, out["C3"].Monetary) == (4, 0.0)


def test_amount_aggregates_edge_cases(spark):
    df = spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)
    out = {r.CustomerId: r for r in customers.amount_aggregates(df).collect()}
    assert out["C1"].total_transaction_amount == 50.0 and out["C1"].avg_transaction_amount == 25.0
    assert out["C1"].transaction_count == 2
    assert out["C1"].std_transaction_amount == pytest.approx(106.066017, abs=1e-6)
    assert (out["C2"].std_transaction_amount, out["C2"].transaction_count) == (0.0, 1)
    assert out["C3"].total_transaction_amount == 0.0 and out["C3"].avg_transaction_amount is None
    assert out["C3"].transaction_count == 0 and out["C3"].std_transaction_amount == 0.0
    assert None not in out


def test_rfm_names_first_missing_column(spark):
    df = spark.createDataFrame([("C1", 1)], "CustomerId string, TransactionId long")
    df = df.withColumn("event_time", F.current_timestamp())
    with pytest.raises(ValueError, match="Value"):
        customers.rfm(df)


def test_hot_customer_is_pre_aggregated(spark):
    """A customer with most rows is summed exactly; the plan aggregates partially before the shuffle."""
    rows = [("HOT", f"T{i}", 1.0, 1.0, "2025-01-01") for i in range(3000)] + [("C2", "X", 2.0, 2.0, "2025-01-02")]
    df = customers.with_event_time(spark.createDataFrame(rows, EDGE_SCHEMA).repartition(8))
    result = customers.rfm(df)
    out = {r.CustomerId: r for r in result.collect()}
    assert out["HOT"].Frequency == 3000 and out["HOT"].Monetary == 3000.0
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan or "partial_sum" in plan
