"""Validation of raw transaction rows into a clean table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import times
from txnrisk.schemas import TRANSACTION_COLUMNS

# Checks in reporting order: (name, column that must be present).
CHECKS = [("customer", "CustomerId"), ("time", "event_time"), ("amount", "Amount"), ("value", "Value")]

CLEAN_COLUMNS = [c if c != "TransactionStartTime" else "event_time" for c in TRANSACTION_COLUMNS]


def checked(df: DataFrame) -> DataFrame:
    """Add ``event_time`` and ``failed_checks`` (names of failing checks, in order)."""
    with_time = df.withColumn("event_time", times.event_time("TransactionStartTime"))
    failed = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(name)) for name, c in CHECKS]))
    return with_time.withColumn("failed_checks", failed)


def clean_rows(df: DataFrame) -> DataFrame:
    return df.where(F.size("failed_checks") == 0).select(*CLEAN_COLUMNS)


def quarantine_rows(df: DataFrame) -> DataFrame:
    return df.where(F.size("failed_checks") > 0).select("TransactionId", "failed_checks")
