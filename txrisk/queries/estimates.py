"""Approximate statistics for ledgers where exact computation is too slow."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators.outliers import box_plot_statistics
from txrisk.operators.sketches import (
    approximate_quartiles,
    frequent_values,
    approximate_monthly_distinct_counts,
)
from txrisk.schema import MONEY_COLUMNS
from txrisk.sources.tables import read_table


def approx_quartile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and IQR fences for the monetary columns, with exact counts of values outside the fences."""
    ledger = read_table(spark, data_dir, "ledger")
    box_plot_stats = box_plot_statistics(
        ledger, MONEY_COLUMNS, quartiles=approximate_quartiles(ledger, MONEY_COLUMNS)
    )
    return box_plot_stats.selectExpr(
        "column_name",
        "n_values",
        "q1",
        "q2",
        "q3",
        "lower_fence",
        "upper_fence",
        "n_below + n_above AS n_outliers",
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of transactions, accounts and customers, per month and overall."""
    columns_by_alias = {
        "n_transactions": "transaction_id",
        "n_accounts": "account_id",
        "n_customers": "customer_id",
    }
    return approximate_monthly_distinct_counts(
        read_table(spark, data_dir, "ledger"), columns_by_alias
    )


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the account, subscription, customer and product ids that appear in at least 0.2% of ledger rows."""
    id_columns = ("account_id", "subscription_id", "customer_id", "product_id")
    return frequent_values(read_table(spark, data_dir, "ledger"), id_columns)
