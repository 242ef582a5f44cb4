"""Customer and transaction feature jobs over the transaction export.

Every job counts each TransactionId once (repeated deliveries are exact copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import customers, features, history
from txnrisk.plans import reference_sql
from txnrisk.sources import tables


RFM_INPUT = ["CustomerId", "Value"]
PROFILE_INPUT = ["CustomerId", "Value", "Amount", "FraudResult", "AccountId"]


def distinct(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return tables.distinct_transactions(tables.transactions(spark, data_dir), columns)


def timed_transactions(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Distinct transactions with ``event_time`` and ``event_hour`` parsed from the start-time text."""
    if columns is not None:
        columns = [*columns, "TransactionStartTime"]
    return customers.with_event_time(distinct(spark, data_dir, columns))


def parse_transaction_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed_transactions(spark, data_dir, []).select("TransactionId", "TransactionStartTime", "event_time")


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.snapshot(timed_transactions(spark, data_dir, []))


def rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm(timed_transactions(spark, data_dir, RFM_INPUT))


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.amount_aggregates(distinct(spark, data_dir, ["CustomerId", "Amount"]))


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.risk_profile(timed_transactions(spark, data_dir, PROFILE_INPUT))


def customer_time_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.time_habits(timed_transactions(spark, data_dir, ["CustomerId"]))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.time_features(distinct(spark, data_dir, ["TransactionStartTime"])).select(
        "TransactionId", "transaction_hour", "transaction_day", "transaction_month", "transaction_year"
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.calendar_features(distinct(spark, data_dir, ["TransactionStartTime"])).select("TransactionId", "day_of_week", "hour_band", "off_hour")


def amount_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.amount_transforms(distinct(spark, data_dir, ["Amount"]), "Amount").select("TransactionId", "signed_log", "robust", "capped")


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's customer history up to that moment, as model inputs that know nothing of the future."""
    timed = timed_transactions(spark, data_dir, ["CustomerId", "Amount"])
    return history.history_features(timed).select(
        "TransactionId", "prior_transactions", "total_transaction_amount", "avg_transaction_amount", "transaction_count",
        "std_transaction_amount", "days_since_previous",
    )


# ---------------------------------------------------------------------------
# DuckDB reference SQL for the jobs above (tables registered as views).

_Q = reference_sql
_DAY_US = 86400000000

PARSE_TRANSACTION_TIMES_SQL = f"SELECT TransactionId, TransactionStartTime, event_time FROM {_Q.TIMED_TRANSACTIONS_SQL}"

SNAPSHOT_DATE_SQL = f"""
SELECT max(event_time) AS latest_event_time, max(event_time) + INTERVAL 1 DAY AS snapshot_time
FROM {_Q.TIMED_TRANSACTIONS_SQL}"""

RFM_SQL = f"""
WITH t AS {_Q.TIMED_TRANSACTIONS_SQL},
snap AS (SELECT max(event_time) + INTERVAL 1 DAY AS s FROM t)
SELECT CustomerId, CAST(floor((epoch_us(s) - epoch_us(max(event_time))) / {_DAY_US}) AS BIGINT) AS Recency,
       CAST(count(*) AS BIGINT) AS Frequency, CAST(coalesce(sum(Value), 0) AS DOUBLE) AS Monetary
FROM t, snap WHERE CustomerId IS NOT NULL GROUP BY CustomerId, s"""

CUSTOMER_AGGREGATES_SQL = f"""
SELECT CustomerId, CAST(coalesce(sum(Amount), 0) AS DOUBLE) AS total_transaction_amount,
       avg(Amount) AS avg_transaction_amount, CAST(count(Amount) AS BIGINT) AS transaction_count,
       coalesce(stddev_samp(Amount), 0) AS std_transaction_amount
FROM {_Q.DISTINCT_TRANSACTIONS_SQL} WHERE CustomerId IS NOT NULL GROUP BY CustomerId"""

CUSTOMER_RISK_PROFILE_SQL = f"""
WITH t AS {_Q.TIMED_TRANSACTIONS_SQL},
snap AS (SELECT max(event_time) + INTERVAL 1 DAY AS s FROM t)
SELECT CustomerId, CAST(floor((epoch_us(s) - epoch_us(max(event_time))) / {_DAY_US}) AS BIGINT) AS Recency,
       CAST(count(*) AS BIGINT) AS Frequency, CAST(coalesce(sum(Value), 0) AS DOUBLE) AS Monetary,
       CAST(coalesce(sum(Amount), 0) AS DOUBLE) AS total_amount, avg(Amount) AS avg_amount,
       coalesce(stddev_samp(Amount), 0) AS std_amount, CAST(count_if(FraudResult = 1) AS BIGINT) AS frauds,
       min(event_time) AS first_seen, max(event_time) AS last_seen, CAST(count(DISTINCT AccountId) AS BIGINT) AS accounts
FROM t, snap WHERE CustomerId IS NOT NULL GROUP BY CustomerId, s"""

CUSTOMER_TIME_HABITS_SQL = f"""
WITH t AS (SELECT CustomerId, hour(event_time) AS h FROM {_Q.TIMED_TRANSACTIONS_SQL}
           WHERE CustomerId IS NOT NULL AND event_time IS NOT NULL),
modal AS (SELECT CustomerId, first(h ORDER BY n DESC, h) AS modal_hour
          FROM (SELECT CustomerId, h, count(*) AS n FROM t GROUP BY CustomerId, h) GROUP BY CustomerId)
SELECT CustomerId, CAST(count(*) AS BIGINT) AS timed_transactions, avg(h) AS mean_hour,
       CAST(any_value(modal_hour) AS INTEGER) AS modal_hour, count_if(h < 6 OR h >= 20) / count(*) AS off_hour_share,
       CAST(count_if(h <= 5) AS BIGINT) AS night_transactions
FROM t JOIN modal USING (CustomerId) GROUP BY CustomerId"""

TIME_FEATURES_SQL = f"""
SELECT TransactionId, CAST(hour(event_time) AS BIGINT) AS transaction_hour, CAST(day(event_time) AS BIGINT) AS transaction_day,
       CAST(month(event_time) AS BIGINT) AS transaction_month, CAST(year(event_time) AS BIGINT) AS transaction_year
FROM {_Q.TIMED_TRANSACTIONS_SQL}"""

CALENDAR_FEATURES_SQL = f"""
SELECT TransactionId, CAST(isodow(event_time) AS INTEGER) AS day_of_week,
       CASE WHEN hour(event_time) <= 5 THEN 'night' WHEN hour(event_time) <= 9 THEN 'morning'
            WHEN hour(event_time) <= 17 THEN 'business' WHEN hour(event_time) <= 20 THEN 'evening'
            WHEN hour(event_time) <= 23 THEN 'late' END AS hour_band,
       CASE WHEN event_time IS NOT NULL THEN hour(event_time) < 6 OR hour(event_time) >= 20 END AS off_hour
FROM {_Q.TIMED_TRANSACTIONS_SQL}"""

AMOUNT_TRANSFORMS_SQL = f"""
WITH t AS {_Q.DISTINCT_TRANSACTIONS_SQL},
q AS (SELECT quantile_cont(Amount, 0.25) AS q1, quantile_cont(Amount, 0.5) AS med, quantile_cont(Amount, 0.75) AS q3
      FROM t WHERE Amount IS NOT NULL)
SELECT TransactionId, sign(Amount) * ln(1 + abs(Amount)) AS signed_log,
       CASE WHEN q3 = q1 THEN Amount - med ELSE (Amount - med) / (q3 - q1) END AS robust,
       CASE WHEN Amount IS NOT NULL THEN least(greatest(Amount, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) END AS capped
FROM t, q"""

_BEFORE = "OVER (PARTITION BY CustomerId ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"

HISTORY_FEATURES_SQL = f"""
WITH t AS (SELECT *, CustomerId IS NOT NULL AND event_time IS NOT NULL AS known FROM {_Q.TIMED_TRANSACTIONS_SQL}),
h AS (SELECT TransactionId, event_time, count(*) {_BEFORE} AS n, sum(Amount) {_BEFORE} AS total, avg(Amount) {_BEFORE} AS mean,
             count(Amount) {_BEFORE} AS amounts, stddev_samp(Amount) {_BEFORE} AS deviation, max(event_time) {_BEFORE} AS latest
      FROM t WHERE known)
SELECT TransactionId, CAST(n AS BIGINT) AS prior_transactions,
       CASE WHEN n > 0 THEN coalesce(total, 0) END AS total_transaction_amount, mean AS avg_transaction_amount,
       CAST(CASE WHEN n > 0 THEN amounts END AS BIGINT) AS transaction_count,
       CASE WHEN n > 0 THEN coalesce(deviation, 0) END AS std_transaction_amount,
       CAST(floor((epoch_us(h.event_time) - epoch_us(latest)) / {_DAY_US}) AS BIGINT) AS days_since_previous
FROM t LEFT JOIN h USING (TransactionId)"""
