"""Readers of the input tables, each with its declared schema.

Every reader names its columns explicitly so that Parquet column pruning and
filter pushdown reach the scan, and a type drift in the files fails loudly
instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.schemas import (
    PREPARED_SCHEMA,
    RISK_SCORE_SCHEMA,
    SCORE_REQUEST_SCHEMA,
    TRANSACTION_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw transaction export as delivered, repeated deliveries included."""
    return read_table(spark, data_dir, "transactions", TRANSACTION_SCHEMA)


def prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared training table: 17 scoring fields, FraudResult and the proxy label."""
    return read_table(spark, data_dir, "prepared_rows", PREPARED_SCHEMA)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests as received, one row per delivery."""
    return read_table(spark, data_dir, "score_requests", SCORE_REQUEST_SCHEMA)


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out model scores."""
    return read_table(spark, data_dir, "risk_scores", RISK_SCORE_SCHEMA)


def distinct_by_key(df: DataFrame, key: str, columns=None) -> DataFrame:
    """Drop repeated deliveries, keeping ``key`` and ``columns`` (all columns when None).

    Repeats of a key are exact copies, so a row-level DISTINCT over the key and
    any other columns equals deduplication by key. It plans as hash aggregates
    (no sort) and reads only the listed columns. Rows are shuffled by the
    near-unique key first: looking for repeats in each part of a file beforehand
    would hold nearly all of its rows in memory and drop next to none.
    """
    if columns is not None:
        df = df.select(key, *[c for c in dict.fromkeys(columns) if c != key])
    return df.repartition(key).distinct()


def distinct_transactions(df: DataFrame, columns=None) -> DataFrame:
    return distinct_by_key(df, "TransactionId", columns)
