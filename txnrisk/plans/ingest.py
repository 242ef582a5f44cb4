"""Batch ingestion of the raw transaction export: deduplicate, parse times, split clean and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import ingest
from txnrisk.plans import reference_sql
from txnrisk.session import job_dir, run_dir
from txnrisk.sources import tables
from txnrisk.sources.sinks import latest_finished, mark_finished, write_table


def ingest_frame(raw: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the clean and quarantine tables of ``raw`` below ``out_dir``; return their paths."""
    checked = ingest.checked(tables.distinct_transactions(raw)).persist()
    try:
        clean = write_table(ingest.clean_rows(checked), f"{out_dir}/clean")
        quarantine = write_table(ingest.quarantine_rows(checked), f"{out_dir}/quarantine")
    finally:
        checked.unpersist()
    return clean, quarantine


def _ingest(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    out = run_dir(spark, data_dir, "ingest")
    paths = ingest_frame(tables.transactions(spark, data_dir), out)
    mark_finished(spark, out)
    return paths


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export with its declared schema, write clean and quarantine tables, return the clean one.

    The tables replace those of earlier runs as the current ones, which readers find by ``current_transactions``.
    """
    return spark.read.parquet(_ingest(spark, data_dir)[0])


def quarantined_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_ingest(spark, data_dir)[1])


def current_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table of the last finished ingestion; ingests first if there is none."""
    run = latest_finished(spark, job_dir(spark, data_dir, "ingest"))
    return spark.read.parquet(f"{run}/clean") if run else ingest_transactions(spark, data_dir)


# DuckDB reference SQL of the clean table.
INGEST_TRANSACTIONS_SQL = f"""
SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode, CountryCode, ProviderId, ProductId,
       ProductCategory, ChannelId, Amount, Value, event_time, PricingStrategy, FraudResult
FROM {reference_sql.TIMED_TRANSACTIONS_SQL}
WHERE CustomerId IS NOT NULL AND event_time IS NOT NULL AND Amount IS NOT NULL AND Value IS NOT NULL"""

# DuckDB reference SQL of the quarantine table.
QUARANTINED_TRANSACTIONS_SQL = f"""
SELECT TransactionId, list_filter([
         CASE WHEN CustomerId IS NULL THEN 'customer' END, CASE WHEN event_time IS NULL THEN 'time' END,
         CASE WHEN Amount IS NULL THEN 'amount' END, CASE WHEN Value IS NULL THEN 'value' END], lambda x: x IS NOT NULL)
       AS failed_checks
FROM {reference_sql.TIMED_TRANSACTIONS_SQL}
WHERE CustomerId IS NULL OR event_time IS NULL OR Amount IS NULL OR Value IS NULL"""
