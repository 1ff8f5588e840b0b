"""Outlier counts based on IQR fences and z-scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from txrisk import defaults
from txrisk.frames import aggregate, create_small_df
from txrisk.functions.numeric import number, ratio
from txrisk.functions.sql import literal, quote
from txrisk.operators.moments import Moments, column_moments
from txrisk.operators.quantiles import Quartiles, exact_quartiles
from txrisk.schema import AMOUNT_COL, FRAUD_COL


def box_plot_statistics(
    df: DataFrame,
    columns: Sequence[str],
    multiplier: float = defaults.IQR_MULTIPLIER,
    quartiles: Mapping[str, Quartiles] | None = None,
) -> DataFrame:
    """Compute each column's quartiles, fences, whiskers and number of values strictly outside the fences.

    `outlier_pct` is a percentage of all rows, including those with missing values. Pass `quartiles` to
    use precomputed or approximate values; otherwise exact quartiles are computed.
    """
    if quartiles is None:
        quartiles = exact_quartiles(df, columns)
    struct_exprs = []
    for column in columns:
        col_quartiles = quartiles.get(column)
        q1, q2, q3, low, high = map(
            _double_literal,
            (
                (*col_quartiles, *col_quartiles.fences(multiplier))
                if col_quartiles
                else [None] * 5
            ),
        )
        x = number(column)
        n_below = f"count_if({x} < {low})"
        n_above = f"count_if({x} > {high})"
        struct_exprs.append(
            f"""struct({literal(column)} AS column_name, count({x}) AS n_values,
                {q1} AS q1, {q2} AS q2, {q3} AS q3, {low} AS lower_fence, {high} AS upper_fence,
                least(min(if({x} >= {low}, {x}, NULL)), {q1}) AS lower_whisker,
                greatest(max(if({x} <= {high}, {x}, NULL)), {q3}) AS upper_whisker,
                {n_below} AS n_below, {n_above} AS n_above,
                {ratio(f"100D * ({n_below} + {n_above})", "count(*)")} AS outlier_pct)"""
        )
    return _aggregate_to_rows(df, struct_exprs)


def zscore_outliers(
    df: DataFrame,
    columns: Sequence[str],
    threshold: float = defaults.ZSCORE_THRESHOLD,
    moments: Mapping[str, Moments] | None = None,
) -> DataFrame:
    """Count each column's values with an absolute z-score above `threshold`, for both sample and population std."""
    moments = moments or column_moments(df, columns)
    struct_exprs = []
    for column in columns:
        col_moments = moments[column]
        for kind, std in (
            ("sample", col_moments.sample_std),
            ("population", col_moments.population_std),
        ):
            n_outliers = f"count_if({_is_outlier_expr(column, col_moments.mean, std, threshold)})"
            struct_exprs.append(
                f"""struct({literal(column)} AS column_name, '{kind}' AS deviation_kind,
                    {_double_literal(col_moments.mean)} AS mean_value, {_double_literal(std)} AS std_value,
                    {n_outliers} AS n_outliers, {ratio(f"100D * {n_outliers}", "count(*)")} AS outlier_pct)"""
            )
    return _aggregate_to_rows(df, struct_exprs)


def fraud_by_amount_band(
    transactions: DataFrame,
    amount_col: str = AMOUNT_COL,
    fraud_col: str = FRAUD_COL,
    threshold: float = defaults.ZSCORE_THRESHOLD,
) -> DataFrame:
    """Compute fraud counts and rates for extreme, ordinary and unknown amounts, to show what capping outliers would hide."""
    moments = column_moments(transactions, [amount_col])[amount_col]
    is_extreme = _is_outlier_expr(
        amount_col, moments.mean, moments.population_std, threshold
    )
    banded = transactions.selectExpr(
        f"CASE WHEN {number(amount_col)} IS NULL THEN 'unknown' WHEN {is_extreme} THEN 'extreme' ELSE 'ordinary' END"
        " AS amount_band",
        f"{quote(fraud_col)} = 1 AS is_fraud",
    )
    bands = aggregate(
        banded, ["amount_band"], n_rows="count(*)", n_fraud="count_if(is_fraud)"
    ).collect()
    total_fraud = sum(band.n_fraud for band in bands)
    return create_small_df(
        transactions.sparkSession,
        [
            (
                *band,
                band.n_fraud / band.n_rows,
                band.n_fraud / total_fraud if total_fraud else None,
            )
            for band in bands
        ],
        "amount_band string, n_rows bigint, n_fraud bigint, fraud_rate double, share_of_fraud double",
    )


def _double_literal(value: float | None) -> str:
    return f"double({literal(value)})"


def _is_outlier_expr(
    column: str, mean: float | None, std: float | None, threshold: float
) -> str:
    return f"try_divide(abs({number(column)} - {_double_literal(mean)}), {_double_literal(std)}) > {literal(threshold)}"


def _aggregate_to_rows(df: DataFrame, struct_exprs: Sequence[str]) -> DataFrame:
    """Evaluate structs of aggregate expressions in a single scan and return one row per struct."""
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS results").selectExpr(
        "inline(results)"
    )
