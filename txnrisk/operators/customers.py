"""Per-customer behaviour: snapshot, RFM, amount aggregates and activity profiles.

All per-customer aggregates are partial aggregates (sum, count, max, moments),
so a customer holding a large share of all rows is pre-aggregated on every map
task and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import times

CUSTOMER = "CustomerId"


def with_event_time(df: DataFrame, text_col: str = "TransactionStartTime") -> DataFrame:
    """Add ``event_time`` (UTC instant) and ``event_hour`` (UTC hour) parsed from the start-time text."""
    parts = times.event_parts(text_col)
    return df.withColumns({"event_time": parts["ts"], "event_hour": parts["hour"]})


def require_columns(df: DataFrame, columns) -> None:
    """Raise ``ValueError`` naming the first required column that is missing."""
    for c in columns:
        if c not in df.columns:
            raise ValueError(f"Missing required column: {c}")


def snapshot(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """One row: the latest event time and the instant exactly 24 hours later."""
    return df.agg(F.max(time_col).alias("latest_event_time")).select(
        "latest_event_time", times.plus_one_day("latest_event_time").alias("snapshot_time")
    )


def rfm(
    df: DataFrame,
    customer: str = CUSTOMER,
    key: str = "TransactionId",
    value: str = "Value",
    time_col: str = "event_time",
) -> DataFrame:
    """Recency, frequency and monetary value per customer.

    ``df`` holds one row per transaction with a parsed ``time_col``. The snapshot
    is the latest time over all rows (customerless rows included) plus one day;
    Recency counts whole 24-hour periods from a customer's latest time to it.
    Frequency counts rows, Monetary sums non-null ``value`` (0 when none).
    """
    require_columns(df, [customer, key, value, time_col])
    per_customer = (
        df.where(F.col(customer).isNotNull())
        .groupBy(customer)
        .agg(
            F.max(time_col).alias("_last"),
            F.count(F.lit(1)).alias("Frequency"),
            F.coalesce(F.sum(value), F.lit(0.0)).alias("Monetary"),
        )
    )
    snap = snapshot(df, time_col).select("snapshot_time")
    return per_customer.crossJoin(F.broadcast(snap)).select(
        customer,
        times.whole_days_between("_last", "snapshot_time").alias("Recency"),
        F.col("Frequency").cast("long").alias("Frequency"),
        F.col("Monetary").cast("double").alias("Monetary"),
    )


def amount_aggregates(df: DataFrame, customer: str = CUSTOMER, amount: str = "Amount") -> DataFrame:
    """Sum, mean, non-null count and sample deviation of ``amount`` per non-null customer.

    The sum is 0 and the mean NULL without values; the deviation is 0 with fewer than two.
    """
    return (
        df.where(F.col(customer).isNotNull())
        .groupBy(customer)
        .agg(
            F.coalesce(F.sum(amount), F.lit(0.0)).cast("double").alias("total_transaction_amount"),
            F.avg(amount).alias("avg_transaction_amount"),
            F.count(amount).alias("transaction_count"),
            F.coalesce(F.stddev_samp(amount), F.lit(0.0)).alias("std_transaction_amount"),
        )
    )


def risk_profile(df: DataFrame, customer: str = CUSTOMER) -> DataFrame:
    """One row per customer: RFM, amount aggregates, frauds, first/last seen and accounts.

    ``df`` has one row per transaction and a parsed ``event_time``. Distinct
    accounts are counted in two partial stages (customer+account, then customer)
    so no exact-distinct buffer for a large customer is built in one task.
    """
    core = (
        df.where(F.col(customer).isNotNull())
        .groupBy(customer)
        .agg(
            F.max("event_time").alias("last_seen"),
            F.min("event_time").alias("first_seen"),
            F.count(F.lit(1)).alias("Frequency"),
            F.coalesce(F.sum("Value"), F.lit(0.0)).alias("Monetary"),
            F.coalesce(F.sum("Amount"), F.lit(0.0)).alias("total_amount"),
            F.avg("Amount").alias("avg_amount"),
            F.coalesce(F.stddev_samp("Amount"), F.lit(0.0)).alias("std_amount"),
            F.count_if(F.col("FraudResult") == 1).alias("frauds"),
        )
    )
    accounts = (
        df.where(F.col(customer).isNotNull() & F.col("AccountId").isNotNull())
        .groupBy(customer, "AccountId")
        .agg(F.lit(1).alias("_one"))
        .groupBy(customer)
        .agg(F.count(F.lit(1)).alias("accounts"))
    )
    snap = snapshot(df).select("snapshot_time")
    return (
        core.join(accounts, customer, "left")
        .crossJoin(F.broadcast(snap))
        .select(
            customer,
            times.whole_days_between("last_seen", "snapshot_time").alias("Recency"),
            F.col("Frequency").cast("long"),
            F.col("Monetary").cast("double"),
            F.col("total_amount").cast("double"),
            "avg_amount",
            "std_amount",
            F.col("frauds").cast("long"),
            "first_seen",
            "last_seen",
            F.coalesce(F.col("accounts"), F.lit(0)).cast("long").alias("accounts"),
        )
    )


def time_habits(df: DataFrame, customer: str = CUSTOMER) -> DataFrame:
    """When each customer transacts: mean and modal UTC hour, off-hour share, night count.

    The modal hour is found from (customer, hour) counts, a table of at most 24
    rows per customer, so it stays a cheap partial aggregate.
    """
    timed = df.where(F.col(customer).isNotNull() & F.col("event_hour").isNotNull())
    by_hour = timed.groupBy(customer, "event_hour").agg(F.count(F.lit(1)).alias("_n"))
    return by_hour.groupBy(customer).agg(
        F.sum("_n").alias("timed_transactions"),
        (F.sum(F.col("_n") * F.col("event_hour")) / F.sum("_n")).alias("mean_hour"),
        F.min_by("event_hour", F.struct(-F.col("_n"), F.col("event_hour"))).cast("int").alias("modal_hour"),
        (F.sum(F.when(times.is_off_hour(F.col("event_hour")), F.col("_n")).otherwise(0)) / F.sum("_n")).alias(
            "off_hour_share"
        ),
        F.sum(F.when(F.col("event_hour") <= 5, F.col("_n")).otherwise(0)).cast("long").alias("night_transactions"),
    ).select(customer, F.col("timed_transactions").cast("long"), "mean_hour", "modal_hour", "off_hour_share",
             "night_transactions")


def concentration(df: DataFrame, customer: str = CUSTOMER, heavy: int = 100) -> DataFrame:
    """How concentrated activity is across customers (one row)."""
    counts = df.where(F.col(customer).isNotNull()).groupBy(customer).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(
        F.count(F.lit(1)).alias("customers"),
        F.max("_n").alias("max_transactions"),
        F.min_by(customer, F.struct(-F.col("_n"), F.col(customer))).alias("top_customer"),
        (F.max("_n") / F.sum("_n")).alias("top_share"),
        F.count_if(F.col("_n") > heavy).alias("heavy_customers"),
        F.count_if(F.col("_n") == 1).alias("single_customers"),
    ).select(
        F.col("customers").cast("long"),
        F.col("max_transactions").cast("long"),
        "top_customer",
        "top_share",
        F.col("heavy_customers").cast("long"),
        F.col("single_customers").cast("long"),
    )
