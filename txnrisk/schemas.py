"""Declared schemas and column roles of the transaction data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw transaction export, in its delivered column order.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("TransactionId", T.StringType()),
        T.StructField("BatchId", T.StringType()),
        T.StructField("AccountId", T.StringType()),
        T.StructField("SubscriptionId", T.StringType()),
        T.StructField("CustomerId", T.StringType()),
        T.StructField("CurrencyCode", T.StringType()),
        T.StructField("CountryCode", T.LongType()),
        T.StructField("ProviderId", T.StringType()),
        T.StructField("ProductId", T.StringType()),
        T.StructField("ProductCategory", T.StringType()),
        T.StructField("ChannelId", T.StringType()),
        T.StructField("Amount", T.DoubleType()),
        T.StructField("Value", T.DoubleType()),
        T.StructField("TransactionStartTime", T.StringType()),
        T.StructField("PricingStrategy", T.LongType()),
        T.StructField("FraudResult", T.LongType()),
    ]
)

TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

# Text columns of the export, profiled as categorical data.
TEXT_COLUMNS = [
    "TransactionId",
    "BatchId",
    "AccountId",
    "SubscriptionId",
    "CustomerId",
    "CurrencyCode",
    "ProviderId",
    "ProductId",
    "ProductCategory",
    "ChannelId",
    "TransactionStartTime",
]

# Numeric columns of the export, profiled as measures.
NUMERIC_COLUMNS = ["CountryCode", "Amount", "Value", "PricingStrategy", "FraudResult"]

# Numeric model inputs, in feature-vector order.
NUMERIC_FEATURES = [
    "Amount",
    "Value",
    "transaction_hour",
    "transaction_day",
    "transaction_month",
    "transaction_year",
    "total_transaction_amount",
    "avg_transaction_amount",
    "transaction_count",
    "std_transaction_amount",
]

# Categorical model inputs, in feature-vector order (after the numeric block).
CATEGORICAL_FEATURES = [
    "CurrencyCode",
    "CountryCode",
    "ProviderId",
    "ProductId",
    "ProductCategory",
    "ChannelId",
    "PricingStrategy",
]

# Categorical inputs whose stored type is an integer.
INTEGER_CATEGORICALS = {"CountryCode", "PricingStrategy"}

TIME_FEATURES = ["transaction_hour", "transaction_day", "transaction_month", "transaction_year"]

CUSTOMER_AGGREGATES = [
    "total_transaction_amount",
    "avg_transaction_amount",
    "transaction_count",
    "std_transaction_amount",
]

# Identifier and time columns removed before modelling.
DROPPED_FOR_MODELLING = [
    "TransactionId",
    "BatchId",
    "AccountId",
    "SubscriptionId",
    "CustomerId",
    "TransactionStartTime",
]

LABEL = "is_high_risk"

# The 17 scoring fields of a request, grouped by declared type, in validation order.
SCORING_TEXT_FIELDS = ["CurrencyCode", "ProviderId", "ProductId", "ProductCategory", "ChannelId"]
SCORING_INTEGER_FIELDS = [
    "CountryCode",
    "PricingStrategy",
    "transaction_hour",
    "transaction_day",
    "transaction_month",
    "transaction_year",
]
SCORING_FLOAT_FIELDS = [
    "Amount",
    "Value",
    "total_transaction_amount",
    "avg_transaction_amount",
    "transaction_count",
    "std_transaction_amount",
]
SCORING_FIELD_ORDER = [
    "CurrencyCode",
    "CountryCode",
    "ProviderId",
    "ProductId",
    "ProductCategory",
    "ChannelId",
    "Amount",
    "Value",
    "PricingStrategy",
    "transaction_hour",
    "transaction_day",
    "transaction_month",
    "transaction_year",
    "total_transaction_amount",
    "avg_transaction_amount",
    "transaction_count",
    "std_transaction_amount",
]

PREPARED_SCHEMA = T.StructType(
    [T.StructField("TransactionId", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in ["CurrencyCode"]]
    + [T.StructField("CountryCode", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ["ProviderId", "ProductId", "ProductCategory", "ChannelId"]]
    + [T.StructField(c, T.DoubleType()) for c in ["Amount", "Value"]]
    + [T.StructField("PricingStrategy", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in TIME_FEATURES]
    + [T.StructField(c, T.DoubleType()) for c in CUSTOMER_AGGREGATES]
    + [T.StructField("FraudResult", T.LongType()), T.StructField(LABEL, T.LongType())]
)

SCORE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

RISK_SCORE_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("TransactionId", T.StringType()),
        T.StructField(LABEL, T.LongType()),
        T.StructField("risk_probability", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)
