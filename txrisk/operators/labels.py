"""Join account-level risk labels to transactions and report the label distribution."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from txrisk.frames import aggregate, require_columns, create_small_df, with_columns
from txrisk.functions.sql import quote
from txrisk.operators.joins import Lookup
from txrisk.schema import ACCOUNT_ID_COL, LABEL_COL

log = logging.getLogger(__name__)


class LabelMergeResult(NamedTuple):
    """Labelled transactions, with row counts for validating the join."""

    transactions: DataFrame
    n_input_rows: int
    n_output_rows: int
    n_unmatched_rows: int


def count_rows_per_account(
    transactions: DataFrame, account_col: str = ACCOUNT_ID_COL
) -> DataFrame:
    """Count transactions per account as `n_rows`; null accounts form their own group."""
    return aggregate(transactions, [account_col], n_rows="count(*)")


def merge_labels(
    transactions: DataFrame,
    labels: DataFrame,
    account_col: str = ACCOUNT_ID_COL,
    label_col: str = LABEL_COL,
    row_counts: DataFrame | None = None,
) -> LabelMergeResult:
    """Left join account labels to transactions, filling missing labels with 0.

    Conflicting labels duplicate an account's transactions, once per label. Both this fan-out and unmatched
    transactions are logged as warnings. Pass the `count_rows_per_account` result as `row_counts` to save a scan.
    """
    require_columns(transactions, [account_col], "The ledger")
    require_columns(labels, [account_col, label_col], "The label table")
    label_lookup = Lookup.of(
        labels.select(quote(account_col), quote(label_col)).distinct()
    )
    merged = label_lookup.join_to(transactions.drop(label_col), account_col)

    row_counts = (
        count_rows_per_account(transactions, account_col)
        if row_counts is None
        else row_counts
    )
    per_account = row_counts.join(
        aggregate(label_lookup.table, [account_col], n_labels="count(*)"),
        account_col,
        "left",
    )
    totals = per_account.selectExpr(
        "sum(n_rows)",
        "sum(n_rows * coalesce(n_labels, 1))",
        "sum(if(n_labels IS NULL, n_rows, 0))",
    )
    n_input, n_output, n_unmatched = (total or 0 for total in totals.first())
    if n_unmatched:
        log.warning(
            "%d transactions have no labelled account and count as low risk",
            n_unmatched,
        )
    if n_output != n_input:
        log.warning(
            "Conflicting labels changed the row count from %d to %d", n_input, n_output
        )
    return LabelMergeResult(
        with_columns(merged, {label_col: f"coalesce({quote(label_col)}, 0)"}),
        n_input,
        n_output,
        n_unmatched,
    )


def resolve_account_labels(labels: DataFrame) -> DataFrame:
    """Drop labels other than 0 and 1, then deduplicate to one per account: 1 if any of its rows is 1, else 0."""
    require_columns(labels, [ACCOUNT_ID_COL, LABEL_COL], "The label table")
    return aggregate(
        labels.filter(f"{LABEL_COL} IN (0, 1)"),
        [ACCOUNT_ID_COL],
        **{LABEL_COL: f"max({LABEL_COL})"},
    )


def with_account_labels(accounts: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the resolved label to a table with one row per account, filling missing labels with 0."""
    return with_columns(
        accounts.join(resolve_account_labels(labels), ACCOUNT_ID_COL, "left"),
        {LABEL_COL: f"coalesce({LABEL_COL}, 0)"},
    )


def label_shares(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the count and percentage of each label in the ledger, at account and transaction grain."""
    return label_shares_from_counts(count_rows_per_account(transactions), labels)


def label_shares_from_counts(row_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute `label_shares` from a precomputed `count_rows_per_account` result."""
    accounts = with_account_labels(row_counts, labels)
    per_label = aggregate(
        accounts,
        [LABEL_COL],
        account=f"count({ACCOUNT_ID_COL})",
        transaction="sum(n_rows)",
    ).collect()
    rows = []
    for grain in ("account", "transaction"):
        counts = {0: 0, 1: 0} | {row[LABEL_COL]: row[grain] for row in per_label}
        total = sum(counts.values())
        rows += [
            (grain, label, n, 100 * n / total if total else None)
            for label, n in counts.items()
        ]
    return create_small_df(
        row_counts.sparkSession,
        rows,
        f"grain string, {LABEL_COL} int, n_rows bigint, pct double",
    )
