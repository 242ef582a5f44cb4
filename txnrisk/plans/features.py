"""Feature preparation and evidence jobs.

The preprocessing jobs fit on the prepared training table and apply the fitted
state to it; the evidence jobs measure how well categorical values separate the
proxy risk label (or confirmed fraud).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import times
from txnrisk.models import preprocess
from txnrisk.models.customer_features import CustomerAggregates
from txnrisk.operators import evidence, features
from txnrisk.operators.customers import with_event_time
from txnrisk.plans import reference_sql
from txnrisk.schemas import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from txnrisk.session import run_dir
from txnrisk.sources import tables
from txnrisk.sources.sinks import write_table

# Boundary between fitting and applying periods in the drift and reload jobs.
PERIOD_CUTOFF = dt.datetime(2026, 1, 15, tzinfo=dt.timezone.utc)

WOE_ENCODED = ["ProviderId", "ProductId", "ProductCategory", "ChannelId", "PricingStrategy"]

PROCESSED_INPUT = [
    "CustomerId", "CurrencyCode", "CountryCode", "ProviderId", "ProductId", "ProductCategory", "ChannelId", "Amount",
    "Value", "PricingStrategy", "FraudResult", "TransactionStartTime",
]


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.prepared_rows(spark, data_dir)


def fitted_preprocessing(spark: SparkSession, data_dir: str) -> preprocess.Preprocessing:
    return preprocess.fit(_prepared(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _prepared(spark, data_dir)
    stats = preprocess.fit_numeric(df, NUMERIC_FEATURES)
    fills = {s.column: s.median for s in stats}
    return df.select(
        "TransactionId",
        *[F.coalesce(F.col(c).cast("double"), F.lit(fills[c]).cast("double")).alias(c) for c in NUMERIC_FEATURES],
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _prepared(spark, data_dir)
    stats = preprocess.fit_categorical(df, CATEGORICAL_FEATURES, vocabularies=False)
    types = dict(df.dtypes)
    return df.select(
        "TransactionId",
        *[F.coalesce(F.col(s.column), F.lit(s.mode).cast(types[s.column])).alias(s.column) for s in stats],
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-fill and standardise the numeric inputs; the fitted statistics are saved."""
    df = _prepared(spark, data_dir)
    fitted = preprocess.Preprocessing(preprocess.fit_numeric(df, NUMERIC_FEATURES), [])
    fitted.save(spark, run_dir(spark, data_dir, "standard_scale", "model"))
    return fitted.wide(df, keep=["TransactionId"]).select(
        "TransactionId", *[F.col(f"num__{c}").alias(c) for c in NUMERIC_FEATURES]
    )


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _prepared(spark, data_dir)
    fitted = preprocess.Preprocessing(
        [preprocess.NumericStats(c, None, None, None, True) for c in NUMERIC_FEATURES],
        preprocess.fit_categorical(df, CATEGORICAL_FEATURES),
    )
    return spark.createDataFrame(fitted.vocabulary_rows(), "feature string, value string, slot bigint, position bigint")


def wide_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense model-ready table: TransactionId, then num__<column> and cat__<column>_<value> columns."""
    df = _prepared(spark, data_dir)
    return fitted_preprocessing(spark, data_dir).wide(df, keep=["TransactionId"])


def export_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessing, save it, and write the sparse feature matrix keyed by transaction."""
    df = _prepared(spark, data_dir)
    fitted = preprocess.fit(df)
    out = run_dir(spark, data_dir, "feature_matrix")
    fitted.save(spark, f"{out}/preprocessing")
    write_table(fitted.sparse_entries(df, "TransactionId"), f"{out}/entries")
    return spark.read.parquet(f"{out}/entries")


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return evidence.woe_table(_prepared(spark, data_dir), CATEGORICAL_FEATURES, LABEL).drop("_g", "_b")


def iv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information value of the categorical inputs against the proxy label; the report is written."""
    iv = evidence.information_value(_prepared(spark, data_dir), CATEGORICAL_FEATURES, LABEL).select("Feature", "IV")
    path = run_dir(spark, data_dir, "iv_report")
    write_table(iv, path)
    return spark.read.parquet(path)


def fraud_iv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    distinct = tables.distinct_transactions(tables.transactions(spark, data_dir), CATEGORICAL_FEATURES + ["FraudResult"])
    iv = evidence.information_value(distinct, CATEGORICAL_FEATURES, "FraudResult", single_class_zero=False)
    return iv.orderBy(F.desc("IV"), "Feature").select("Feature", "IV", "values")


def provider_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    distinct = tables.distinct_transactions(tables.transactions(spark, data_dir), ["ProviderId", "FraudResult", "Value"])
    return evidence.group_fraud_profile(distinct, "ProviderId", "FraudResult", "Value")


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit WoE encodings of five categorical inputs, save them, and encode the prepared rows."""
    df = _prepared(spark, data_dir)
    path = run_dir(spark, data_dir, "woe_encoding")
    evidence.WoeEncoding.fit(df, WOE_ENCODED, LABEL).save(path)
    encoding = evidence.WoeEncoding.load(spark, path, WOE_ENCODED)
    return encoding.transform(df).select("TransactionId", *[f"woe_{c}" for c in WOE_ENCODED])


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = _prepared(spark, data_dir).groupBy(LABEL).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc(LABEL))


def processed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled training input: time features and fitted customer aggregates, identifiers dropped; written."""
    distinct = tables.distinct_transactions(tables.transactions(spark, data_dir), PROCESSED_INPUT)
    aggregates = CustomerAggregates.fit(distinct)
    timed = features.time_features(distinct)
    out = features.drop_identifiers(aggregates.transform(timed)).select(
        "CurrencyCode", "CountryCode", "ProviderId", "ProductId", "ProductCategory", "ChannelId", "Amount", "Value",
        "PricingStrategy", "FraudResult", "transaction_hour", "transaction_day", "transaction_month",
        "transaction_year", "total_transaction_amount", "avg_transaction_amount", "transaction_count",
        "std_transaction_amount",
    )
    path = run_dir(spark, data_dir, "processed")
    write_table(out, path)
    return spark.read.parquet(path)


def reload_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit customer aggregates on the earlier period, save, reload, and attach to later transactions."""
    timed = with_event_time(tables.distinct_transactions(
        tables.transactions(spark, data_dir), ["CustomerId", "Amount", "TransactionStartTime"]
    ))
    cutoff = times.utc_instant(PERIOD_CUTOFF)
    fit_rows = timed.where(F.col("event_time") < cutoff)
    apply_rows = timed.where(F.col("event_time") >= cutoff)
    path = run_dir(spark, data_dir, "customer_aggregates")
    CustomerAggregates.fit(fit_rows).save(path)
    reloaded = CustomerAggregates.load(spark, path)
    return reloaded.transform(apply_rows).select(
        "TransactionId", "CustomerId", "total_transaction_amount", "avg_transaction_amount", "transaction_count",
        "std_transaction_amount",
    )


# ---------------------------------------------------------------------------
# DuckDB reference SQL for the jobs above (tables registered as views).

_Q = reference_sql
_INTEGER_CATS = {"CountryCode", "PricingStrategy"}

IMPUTE_MEDIAN_SQL = f"""
WITH med AS (SELECT {", ".join(f"quantile_cont(CAST({c} AS DOUBLE), 0.5) AS {c}" for c in NUMERIC_FEATURES)} FROM prepared_rows)
SELECT TransactionId, {", ".join(f"coalesce(CAST(p.{c} AS DOUBLE), med.{c}) AS {c}" for c in NUMERIC_FEATURES)}
FROM prepared_rows p, med"""

_MODE_PARTS = ", ".join(
    f"(SELECT first({c} ORDER BY n DESC, {c}) FROM (SELECT {c}, count(*) AS n FROM prepared_rows "
    f"WHERE {c} IS NOT NULL GROUP BY {c})) AS {c}"
    for c in CATEGORICAL_FEATURES
)

IMPUTE_MODE_SQL = f"""
WITH modes AS (SELECT {_MODE_PARTS})
SELECT TransactionId, {", ".join(f"coalesce(p.{c}, modes.{c}) AS {c}" for c in CATEGORICAL_FEATURES)}
FROM prepared_rows p, modes"""

STANDARD_SCALE_SQL = f"""
WITH filled AS ({IMPUTE_MEDIAN_SQL}),
stats AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}, min({c}) < max({c}) AS v_{c}" for c in NUMERIC_FEATURES)}
          FROM filled)
SELECT TransactionId, {", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN v_{c} THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END AS {c}" for c in NUMERIC_FEATURES
)}
FROM filled, stats"""

_VOCAB_CELLS = _Q.union_all(
    f"SELECT '{c}' AS feature, {i} AS fpos, CAST({c} AS VARCHAR) AS value, "
    + (f"CAST({c} AS DOUBLE)" if c in _INTEGER_CATS else "NULL::DOUBLE")
    + f" AS num FROM (SELECT DISTINCT {c} FROM ({IMPUTE_MODE_SQL}) WHERE {c} IS NOT NULL)"
    for i, c in enumerate(CATEGORICAL_FEATURES)
)

ONE_HOT_VOCABULARY_SQL = f"""
WITH v AS ({_VOCAB_CELLS}),
slots AS (SELECT feature, fpos, value, row_number() OVER (PARTITION BY feature ORDER BY num, value) - 1 AS slot FROM v),
sizes AS (SELECT fpos, count(*) AS size FROM slots GROUP BY fpos),
starts AS (SELECT fpos, 10 + coalesce(sum(size) OVER (ORDER BY fpos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
           FROM sizes)
SELECT feature, value, CAST(slot AS BIGINT) AS slot, CAST(start + slot AS BIGINT) AS position
FROM slots JOIN starts USING (fpos)"""

EXPORT_FEATURE_MATRIX_SQL = f"""
WITH scaled AS ({STANDARD_SCALE_SQL}),
filled AS ({IMPUTE_MODE_SQL}),
num AS ({_Q.union_all(f"SELECT TransactionId, 'num__{c}' AS feature, {c} AS value FROM scaled" for c in NUMERIC_FEATURES)}),
cat AS ({_Q.union_all(
    f"SELECT TransactionId, 'cat__{c}_' || CAST({c} AS VARCHAR) AS feature, 1.0 AS value FROM filled WHERE {c} IS NOT NULL"
    for c in CATEGORICAL_FEATURES
)})
SELECT * FROM num WHERE value IS NOT NULL AND value <> 0
UNION ALL SELECT * FROM cat"""

_WOE_CELLS = _Q.union_all(
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value, {{label}} AS y FROM {{source}} WHERE {c} IS NOT NULL"
    for c in CATEGORICAL_FEATURES
)

_WOE_TABLE_TEMPLATE = """
WITH cells AS ({cells}),
counts AS (SELECT feature, value, count_if(y = 0) AS good, count_if(y = 1) AS bad FROM cells GROUP BY feature, value),
tot AS (SELECT feature, sum(good) AS g, sum(bad) AS b FROM counts GROUP BY feature),
shares AS (SELECT feature, value, good, bad, coalesce(good / nullif(g, 0), 0) AS good_share,
                  coalesce(bad / nullif(b, 0), 0) AS bad_share, g, b FROM counts JOIN tot USING (feature))
SELECT feature, value, CAST(good AS BIGINT) AS good, CAST(bad AS BIGINT) AS bad, good_share, bad_share,
       ln((good_share + 0.0001) / (bad_share + 0.0001)) AS woe,
       (good_share - bad_share) * ln((good_share + 0.0001) / (bad_share + 0.0001)) AS iv_term, g, b
FROM shares"""

WOE_TABLE_SQL = (
    "SELECT feature, value, good, bad, good_share, bad_share, woe, iv_term FROM ("
    + _WOE_TABLE_TEMPLATE.format(cells=_WOE_CELLS.format(label="is_high_risk", source="prepared_rows"))
    + ")"
)

_FEATURE_NAMES = ", ".join(f"('{c}', {i})" for i, c in enumerate(CATEGORICAL_FEATURES))

IV_REPORT_SQL = f"""
WITH w AS ({_WOE_TABLE_TEMPLATE.format(cells=_WOE_CELLS.format(label="is_high_risk", source="prepared_rows"))}),
per AS (SELECT feature, CASE WHEN any_value(g) > 0 AND any_value(b) > 0 THEN sum(iv_term) ELSE 0 END AS iv FROM w GROUP BY feature)
SELECT n.feature AS Feature, coalesce(iv, 0.0) AS IV FROM (VALUES {_FEATURE_NAMES}) n(feature, pos) LEFT JOIN per USING (feature)"""

FRAUD_IV_REPORT_SQL = f"""
WITH w AS ({_WOE_TABLE_TEMPLATE.format(cells=_WOE_CELLS.format(label="FraudResult", source=_Q.DISTINCT_TRANSACTIONS_SQL))}),
per AS (SELECT feature, sum(iv_term) AS iv, count(*) AS n FROM w GROUP BY feature)
SELECT n.feature AS Feature, coalesce(iv, 0.0) AS IV, CAST(coalesce(per.n, 0) AS BIGINT) AS "values"
FROM (VALUES {_FEATURE_NAMES}) n(feature, pos) LEFT JOIN per USING (feature)
ORDER BY IV DESC, Feature"""

PROVIDER_FRAUD_PROFILE_SQL = f"""
WITH t AS (SELECT * FROM {_Q.DISTINCT_TRANSACTIONS_SQL} WHERE ProviderId IS NOT NULL),
per AS (SELECT ProviderId, count(*) AS transactions, count_if(FraudResult = 1) AS frauds, count_if(FraudResult = 0) AS good,
               avg(Value) AS mean_value FROM t GROUP BY ProviderId),
tot AS (SELECT sum(good) AS g, sum(frauds) AS b FROM per),
s AS (SELECT *, coalesce(good / nullif(g, 0), 0) AS good_share, coalesce(frauds / nullif(b, 0), 0) AS bad_share FROM per, tot)
SELECT ProviderId, CAST(transactions AS BIGINT) AS transactions, CAST(frauds AS BIGINT) AS frauds, frauds / transactions AS fraud_rate,
       good_share, bad_share, ln((good_share + 0.0001) / (bad_share + 0.0001)) AS woe, mean_value
FROM s"""

WOE_ENCODE_SQL = f"""
WITH w AS ({_WOE_TABLE_TEMPLATE.format(cells=_WOE_CELLS.format(label="is_high_risk", source="prepared_rows"))})
SELECT TransactionId, {", ".join(
    f"coalesce((SELECT woe FROM w WHERE w.feature = '{c}' AND w.value = CAST(p.{c} AS VARCHAR)), 0.0) AS woe_{c}"
    for c in WOE_ENCODED
)}
FROM prepared_rows p"""

LABEL_DISTRIBUTION_SQL = """
SELECT is_high_risk, CAST(count(*) AS BIGINT) AS count FROM prepared_rows GROUP BY is_high_risk ORDER BY count DESC, is_high_risk"""

PROCESSED_TABLE_SQL = f"""
WITH t AS {_Q.TIMED_TRANSACTIONS_SQL},
agg AS (SELECT CustomerId, CAST(coalesce(sum(Amount), 0) AS DOUBLE) AS total_transaction_amount, avg(Amount) AS avg_transaction_amount,
               CAST(count(Amount) AS BIGINT) AS transaction_count, coalesce(stddev_samp(Amount), 0) AS std_transaction_amount
        FROM t WHERE CustomerId IS NOT NULL GROUP BY CustomerId)
SELECT CurrencyCode, CountryCode, ProviderId, ProductId, ProductCategory, ChannelId, Amount, Value, PricingStrategy, FraudResult,
       CAST(hour(event_time) AS BIGINT) AS transaction_hour, CAST(day(event_time) AS BIGINT) AS transaction_day,
       CAST(month(event_time) AS BIGINT) AS transaction_month, CAST(year(event_time) AS BIGINT) AS transaction_year,
       total_transaction_amount, avg_transaction_amount, transaction_count, std_transaction_amount
FROM t LEFT JOIN agg USING (CustomerId)"""

RELOAD_CUSTOMER_FEATURES_SQL = f"""
WITH t AS (SELECT * FROM {_Q.TIMED_TRANSACTIONS_SQL} WHERE event_time IS NOT NULL),
agg AS (SELECT CustomerId, CAST(coalesce(sum(Amount), 0) AS DOUBLE) AS total_transaction_amount, avg(Amount) AS avg_transaction_amount,
               CAST(count(Amount) AS BIGINT) AS transaction_count, coalesce(stddev_samp(Amount), 0) AS std_transaction_amount
        FROM t WHERE CustomerId IS NOT NULL AND event_time < TIMESTAMP '2026-01-15 00:00:00' GROUP BY CustomerId)
SELECT TransactionId, CustomerId, total_transaction_amount, avg_transaction_amount, transaction_count, std_transaction_amount
FROM t LEFT JOIN agg USING (CustomerId) WHERE event_time >= TIMESTAMP '2026-01-15 00:00:00'"""
