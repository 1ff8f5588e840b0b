"""Schemas for the payment data and the column groups used by jobs."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRANSACTION_ID_COL = "transaction_id"
ACCOUNT_ID_COL = "account_id"
TIMESTAMP_COL = "transaction_start_time"
AMOUNT_COL = "amount"
FRAUD_COL = "fraud_result"
LABEL_COL = "is_high_risk"
CLUSTER_COL = "cluster_id"
PROBABILITY_COL = "risk_probability"

LEDGER_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("batch_id", StringType()),
        StructField("account_id", StringType()),
        StructField("subscription_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("currency_code", StringType()),
        StructField("country_code", StringType()),
        StructField("provider_id", StringType()),
        StructField("product_id", StringType()),
        StructField("product_category", StringType()),
        StructField("channel_id", StringType()),
        StructField("amount", DoubleType()),
        StructField("value", DoubleType()),
        StructField("transaction_start_time", TimestampNTZType()),
        StructField("pricing_strategy", StringType()),
        StructField("fraud_result", IntegerType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *LEDGER_SCHEMA,
    ]
)

REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("body", StringType()),
    ]
)

LEDGER_COLUMNS = tuple(LEDGER_SCHEMA.fieldNames())
OPTIONAL_COLUMNS = (
    "batch_id",
    "subscription_id",
    "customer_id",
    "currency_code",
    "product_id",
)
REQUIRED_COLUMNS = tuple(sorted(set(LEDGER_COLUMNS) - set(OPTIONAL_COLUMNS)))

MONEY_COLUMNS = ("amount", "value")
NUMERIC_COLUMNS = (*MONEY_COLUMNS, FRAUD_COL)
CATEGORICAL_COLUMNS = (
    "country_code",
    "provider_id",
    "product_category",
    "channel_id",
    "pricing_strategy",
)
RFM_FEATURES = ("recency_days", "frequency", "monetary_total")
MODEL_FEATURES = (*MONEY_COLUMNS, *RFM_FEATURES)

# Key and target columns, excluded by stages that select their input columns by data type.
NON_FEATURE_COLUMNS = (
    "transaction_id",
    "batch_id",
    "account_id",
    "subscription_id",
    "customer_id",
    "feed_id",
    "request_id",
    "review_id",
    "fraud_result",
    "is_high_risk",
)
