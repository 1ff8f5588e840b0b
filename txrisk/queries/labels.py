"""Queries that build account risk labels and join labels and RFM features to transactions."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators.joins import Lookup
from txrisk.operators.labels import label_shares, merge_labels
from txrisk.operators.rfm import build_rfm_features, with_account_features
from txrisk.plans.proxy_labels import compare_with_true_labels, export_proxy_labels
from txrisk.queries.sql_parts import (
    RFM_FEATURES_CTE,
    HISTORY_CTE,
    HIGH_RISK_ACCOUNTS_SUBQUERY,
    render_per_column,
)
from txrisk.schema import (
    ACCOUNT_ID_COL,
    CLUSTER_COL,
    LABEL_COL,
    MODEL_FEATURES,
    RFM_FEATURES,
    TRANSACTION_ID_COL,
)
from txrisk.session import new_work_folder
from txrisk.sources.tables import read_table


def attach_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its account's risk label."""
    ledger_df = read_table(spark, data_dir, "ledger")
    labels_df = read_table(spark, data_dir, "account_labels")
    return merge_labels(ledger_df, labels_df).transactions


ATTACH_RISK_LABELS_SQL = f"""
WITH {HISTORY_CTE}
SELECT history.*, coalesce(is_high_risk, 0) AS is_high_risk
FROM history LEFT JOIN (SELECT DISTINCT * FROM account_labels) USING (account_id)"""


def attach_rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five model features for each transaction: its amount, its value and its account's RFM features."""
    ledger_df = read_table(spark, data_dir, "ledger")
    enriched_df = with_account_features(
        ledger_df, Lookup.of(build_rfm_features(ledger_df))
    )
    return enriched_df.select(TRANSACTION_ID_COL, ACCOUNT_ID_COL, *MODEL_FEATURES)


ATTACH_RFM_FEATURES_SQL = f"""
WITH {HISTORY_CTE}, {RFM_FEATURES_CTE}
SELECT transaction_id, account_id, {render_per_column("coalesce(@, 0) AS @", MODEL_FEATURES)}
FROM history LEFT JOIN figures USING (account_id)"""


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of risk labels at the account and transaction grain."""
    return label_shares(
        read_table(spark, data_dir, "ledger"),
        read_table(spark, data_dir, "account_labels"),
    )


LABEL_SUMMARY_SQL = f"""
WITH labelled AS (SELECT account_id, if(account_id IN {HIGH_RISK_ACCOUNTS_SUBQUERY}, 1, 0) AS label FROM ledger),
counts AS (
    SELECT grain, is_high_risk,
           (SELECT if(grain = 'account', count(DISTINCT account_id), count(*)) FROM labelled WHERE label = is_high_risk)
               AS n_rows
    FROM (VALUES ('account', 0), ('account', 1), ('transaction', 0), ('transaction', 1)) cells(grain, is_high_risk))
SELECT *, 100 * n_rows / nullif(sum(n_rows) OVER (PARTITION BY grain), 0) AS pct FROM counts"""


def proxy_label_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with cluster-based proxy labels, exporting the labelled accounts and transactions as CSV."""
    accounts_df = export_proxy_labels(
        read_table(spark, data_dir, "ledger"), new_work_folder(spark, "proxy-labels")
    )
    return accounts_df.select(ACCOUNT_ID_COL, *RFM_FEATURES, CLUSTER_COL, LABEL_COL)


def proxy_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the proxy label and the ground-truth labels identify the same high-risk cluster."""
    return compare_with_true_labels(
        read_table(spark, data_dir, "ledger"),
        read_table(spark, data_dir, "account_labels"),
    )
