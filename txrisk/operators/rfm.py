"""Recency, frequency and monetary value (RFM) per account.

Each metric comes from a single aggregation with fixed-size state, so map-side partial aggregation reduces
even a heavily skewed account to one row per input partition before the shuffle.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from txrisk import defaults
from txrisk.errors import ValidationError
from txrisk.frames import aggregate, require_columns, with_columns
from txrisk.functions.numeric import number, number_or_zero
from txrisk.functions.sql import literal, quote
from txrisk.functions.times import as_timestamp_ntz, elapsed_days
from txrisk.operators.joins import Lookup
from txrisk.schema import (
    ACCOUNT_ID_COL,
    AMOUNT_COL,
    MONEY_COLUMNS,
    RFM_FEATURES,
    TIMESTAMP_COL,
)


def get_latest_time(
    transactions: DataFrame, time_col: str = TIMESTAMP_COL
) -> datetime | None:
    """Return the latest timestamp across all rows, including those with a null account."""
    return transactions.selectExpr(f"max({as_timestamp_ntz(time_col)})").first()[0]


def aggregate_account_activity(
    transactions: DataFrame,
    account_col: str = ACCOUNT_ID_COL,
    time_col: str = TIMESTAMP_COL,
    amount_col: str = AMOUNT_COL,
) -> DataFrame:
    """Aggregate the per-account RFM metrics that do not depend on an as-of time.

    Rows with a null account form their own group. Also supports streaming DataFrames.
    """
    amount_expr = number(amount_col)
    return aggregate(
        transactions,
        [account_col],
        last_transaction_date=f"max({as_timestamp_ntz(time_col)})",
        frequency="count(*)",
        monetary_total=f"coalesce(sum({amount_expr}), 0D)",
        monetary_mean=f"avg({amount_expr})",
        monetary_max=f"max({amount_expr})",
        monetary_std=f"if(min({amount_expr}) < max({amount_expr}), stddev_samp({amount_expr}), 0D)",
    )


def aggregate_partial_activity(transactions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute partial aggregates by account and `group_cols`, to be merged by `combine_partial_activity`."""
    amount_expr = number(AMOUNT_COL)
    return aggregate(
        transactions,
        [ACCOUNT_ID_COL, *group_cols],
        last_time=f"max({as_timestamp_ntz(TIMESTAMP_COL)})",
        n_rows="count(*)",
        n_amounts=f"count({amount_expr})",
        total=f"sum({amount_expr})",
        least=f"min({amount_expr})",
        greatest=f"max({amount_expr})",
        squared_deviations=f"var_pop({amount_expr}) * count({amount_expr})",
    )


def merge_partial_aggregates(partials: DataFrame, group_col: str) -> DataFrame:
    """Merge `aggregate_partial_activity` rows into one per account and `group_col`. Expects few rows per group."""
    return aggregate(
        _recenter_squared_deviations(partials, [ACCOUNT_ID_COL, group_col]),
        [ACCOUNT_ID_COL, group_col],
        last_time="max(last_time)",
        n_rows="sum(n_rows)",
        n_amounts="sum(n_amounts)",
        total="sum(total)",
        least="min(least)",
        greatest="max(greatest)",
        squared_deviations="sum(squared_deviations)",
    )


def _recenter_squared_deviations(
    partials: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Recenter each row's `squared_deviations` on its group's overall mean so that they can be summed."""
    window = f"OVER (PARTITION BY {', '.join(group_cols)})"
    mean_expr = f"try_divide(sum(total) {window}, sum(n_amounts) {window})"
    recentered_expr = f"squared_deviations + n_amounts * pow(try_divide(total, n_amounts) - {mean_expr}, 2)"
    return with_columns(partials, {"squared_deviations": recentered_expr})


def combine_partial_activity(partials: DataFrame) -> DataFrame:
    """Combine `aggregate_partial_activity` rows into the output of `aggregate_account_activity`.

    `partials` must include all of each account's partial rows, and there must be few per account.
    """
    return aggregate(
        _recenter_squared_deviations(partials, [ACCOUNT_ID_COL]),
        [ACCOUNT_ID_COL],
        last_transaction_date="max(last_time)",
        frequency="sum(n_rows)",
        monetary_total="coalesce(sum(total), 0D)",
        monetary_mean="try_divide(sum(total), sum(n_amounts))",
        monetary_max="max(greatest)",
        monetary_std="if(min(least) < max(greatest), sqrt(sum(squared_deviations) / (sum(n_amounts) - 1)), 0D)",
    )


def with_recency(
    activity: DataFrame, as_of: Column | None = None, account_col: str = ACCOUNT_ID_COL
) -> DataFrame:
    """Add `recency_days` to the output of `aggregate_account_activity` and drop the null account.

    Recency is relative to `as_of`, which defaults to the latest timestamp in `activity`.
    """
    if as_of is None:
        as_of = activity.selectExpr("max(last_transaction_date)").scalar()
    metric_cols = [
        quote(column) for column in activity.columns if column != account_col
    ]
    return (
        activity.filter(f"{quote(account_col)} IS NOT NULL")
        .withColumn("_as_of", as_of)
        .selectExpr(
            quote(account_col),
            f"{elapsed_days('last_transaction_date', '_as_of')} AS recency_days",
            *metric_cols,
        )
    )


def build_rfm_table(
    transactions: DataFrame,
    as_of: datetime | None = None,
    account_col: str = ACCOUNT_ID_COL,
    time_col: str = TIMESTAMP_COL,
    amount_col: str = AMOUNT_COL,
) -> DataFrame:
    """Return one row per account with days since its last transaction, transaction count and amount statistics.

    Recency is relative to `as_of` (default: the latest transaction timestamp) and is null for accounts
    without timestamps.
    """
    require_columns(transactions, [account_col, time_col, amount_col], "The ledger")
    as_of_expr = (
        transactions.selectExpr(f"max({as_timestamp_ntz(time_col)})").scalar()
        if as_of is None
        else expr(literal(as_of))
    )
    return with_recency(
        aggregate_account_activity(transactions, account_col, time_col, amount_col),
        as_of_expr,
        account_col,
    )


def build_validated_rfm_table(
    transactions: DataFrame,
    as_of: datetime | None = None,
    account_col: str = ACCOUNT_ID_COL,
    time_col: str = TIMESTAMP_COL,
    amount_col: str = AMOUNT_COL,
) -> DataFrame:
    """Like `build_rfm_table`, but raise `ValidationError` if the ledger has no valid timestamps or no accounts."""
    require_columns(transactions, [account_col, time_col, amount_col], "The ledger")
    latest_time = get_latest_time(transactions, time_col)
    if latest_time is None:
        raise ValidationError(f"The ledger has no usable {time_col}")
    if transactions.filter(f"{quote(account_col)} IS NOT NULL").isEmpty():
        raise ValidationError(f"The ledger has no {account_col}")
    return build_rfm_table(
        transactions, as_of or latest_time, account_col, time_col, amount_col
    )


def build_rfm_features(transactions: DataFrame) -> DataFrame:
    """Return the three per-account RFM features used by segmentation and models. Null recency becomes 0."""
    return build_rfm_table(transactions).selectExpr(
        ACCOUNT_ID_COL,
        "coalesce(recency_days, 0) AS recency_days",
        "frequency",
        "monetary_total",
    )


def with_account_features(transactions: DataFrame, rfm_lookup: Lookup) -> DataFrame:
    """Enrich each transaction with the five model features and `is_known_account`, filling missing values with 0."""
    fill_exprs = {
        **{column: number_or_zero(column) for column in MONEY_COLUMNS},
        **{column: f"coalesce({column}, 0)" for column in RFM_FEATURES},
    }
    return with_columns(
        rfm_lookup.join_to(transactions, ACCOUNT_ID_COL),
        {**fill_exprs, "is_known_account": "frequency IS NOT NULL"},
    )


def build_trailing_window_rfm(
    transactions: DataFrame,
    window_days: Sequence[int] = defaults.TRAILING_WINDOW_DAYS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute RFM per account for each trailing window ending at `as_of`, including inactive accounts."""
    require_columns(
        transactions, [ACCOUNT_ID_COL, TIMESTAMP_COL, AMOUNT_COL], "The ledger"
    )
    window_end = (
        f"CAST({literal(as_of or get_latest_time(transactions))} AS TIMESTAMP_NTZ)"
    )
    window_exprs = []
    for days in window_days:
        in_window = f"{as_timestamp_ntz(TIMESTAMP_COL)} > {window_end} - make_dt_interval({days}) AND {as_timestamp_ntz(TIMESTAMP_COL)} <= {window_end}"
        window_exprs.append(
            f"""struct({days} AS window_days,
                {elapsed_days(f"max(if({in_window}, {as_timestamp_ntz(TIMESTAMP_COL)}, NULL))", window_end)} AS recency_days,
                count_if({in_window}) AS frequency,
                coalesce(sum(if({in_window}, {number(AMOUNT_COL)}, NULL)), 0D) AS monetary_total)"""
        )
    with_account_df = transactions.filter(f"{ACCOUNT_ID_COL} IS NOT NULL")
    return aggregate(
        with_account_df, [ACCOUNT_ID_COL], windows=f"array({', '.join(window_exprs)})"
    ).selectExpr(ACCOUNT_ID_COL, "inline(windows)")
