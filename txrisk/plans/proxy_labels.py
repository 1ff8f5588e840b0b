"""Proxy risk labels for an unlabelled ledger: accounts in the least engaged cluster are labelled high risk."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from txrisk import defaults
from txrisk.errors import ValidationError
from txrisk.frames import aggregate, create_small_df, with_columns
from txrisk.functions.sql import case_when, literal
from txrisk.learning.kmeans import Segmenter, SegmenterModel
from txrisk.operators.cluster_quality import Clustering
from txrisk.operators.labels import (
    resolve_account_labels,
    label_shares_from_counts,
    merge_labels,
)
from txrisk.operators.rfm import build_validated_rfm_table
from txrisk.operators.segments import (
    label_crosstab,
    label_least_engaged,
    profile_segments,
)
from txrisk.schema import ACCOUNT_ID_COL, CLUSTER_COL, LABEL_COL, RFM_FEATURES
from txrisk.session import materialize, run_concurrently
from txrisk.sources.tables import write_csv, write_tables
from txrisk.stages import save_model


class ProxyLabels(NamedTuple):
    """The RFM table, its labelled version with `cluster_id` and `is_high_risk`, and the fitted clustering model."""

    rfm: DataFrame
    accounts: DataFrame
    segmenter: SegmenterModel


def derive_proxy_labels(
    ledger_df: DataFrame, k: int = defaults.N_SEGMENTS, seed: int = defaults.SEED
) -> ProxyLabels:
    """Cluster accounts on recency, frequency and monetary value, and label the least engaged cluster high risk."""
    rfm_df = materialize(build_validated_rfm_table(ledger_df))
    if len(rfm_df.take(k)) < k:
        raise ValidationError(f"Clustering needs at least {k} accounts")
    segmenter = Segmenter(k, seed=seed).fit(rfm_df)
    return ProxyLabels(
        rfm_df, label_least_engaged(segmenter.transform(rfm_df)), segmenter
    )


def export_proxy_labels(
    ledger_df: DataFrame,
    output_dir: str,
    k: int = defaults.N_SEGMENTS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Label the ledger and return the labelled accounts.

    Writes `rfm`, `accounts` and `transactions` as CSV with headers, the fitted `segmenter`, and under `reports`
    the cluster profiles, cluster quality, crosstab and label shares. Existing outputs are overwritten.
    """
    spark = ledger_df.sparkSession
    rfm_df, accounts_df, segmenter = derive_proxy_labels(ledger_df, k, seed)
    # The RFM frequencies cover every row except those without an account ID.
    n_null_account_rows = (
        ledger_df.count() - rfm_df.selectExpr("sum(frequency)").first()[0]
    )
    null_account_df = create_small_df(
        spark, [(None, n_null_account_rows)], f"{ACCOUNT_ID_COL} string, n_rows bigint"
    )
    row_counts_df = null_account_df.union(rfm_df.select(ACCOUNT_ID_COL, "frequency"))

    def export_transactions() -> None:
        result = merge_labels(ledger_df, accounts_df, row_counts=row_counts_df)
        if result.n_output_rows != result.n_input_rows:
            raise ValidationError(
                f"Labelling turned {result.n_input_rows} transactions into {result.n_output_rows}"
            )
        write_csv(result.transactions, f"{output_dir}/transactions")

    report_builders = {
        "profiles": lambda: profile_segments(accounts_df),
        "quality": lambda: _cluster_quality_report(
            Clustering.of(segmenter.points(rfm_df), RFM_FEATURES)
        ),
        "crosstab": lambda: label_crosstab(accounts_df),
        "label_shares": lambda: label_shares_from_counts(row_counts_df, accounts_df),
    }
    run_concurrently(
        spark,
        [
            export_transactions,
            lambda: write_csv(rfm_df, f"{output_dir}/rfm"),
            lambda: write_csv(accounts_df, f"{output_dir}/accounts"),
            lambda: write_tables(spark, report_builders, f"{output_dir}/reports"),
            lambda: save_model(spark, segmenter, f"{output_dir}/segmenter"),
        ],
    )
    return accounts_df


def compare_with_true_labels(
    ledger_df: DataFrame, labels_df: DataFrame, seed: int = defaults.SEED
) -> DataFrame:
    """Compare each cluster's proxy label with its accounts' ground-truth labels, where available."""
    true_labels_df = resolve_account_labels(labels_df).withColumnRenamed(
        LABEL_COL, "verdict"
    )
    accounts_df = derive_proxy_labels(ledger_df, seed=seed).accounts.withColumnRenamed(
        LABEL_COL, "proxy_label"
    )
    return aggregate(
        accounts_df.join(true_labels_df, ACCOUNT_ID_COL, "left"),
        [CLUSTER_COL, "proxy_label"],
        n_accounts="count(*)",
        n_with_verdict="count(verdict)",
        high_risk_rate="avg(verdict)",
        agreement="avg(int(verdict = proxy_label))",
    )


def _cluster_quality_report(clustering: Clustering) -> DataFrame:
    scores = clustering.silhouettes()
    silhouette_exprs = {
        "silhouette": case_when(CLUSTER_COL, scores) if scores else "double(NULL)",
        "mean_silhouette": f"double({literal(clustering.overall(scores))})",
    }
    return with_columns(clustering.compactness_table(), silhouette_exprs)
