"""Weight of evidence (WoE), information value (IV) and population stability index (PSI)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from txrisk.frames import aggregate, require_columns, create_small_df, union_tagged
from txrisk.functions.numeric import clip, ratio
from txrisk.functions.sql import literal, quote
from txrisk.schema import FRAUD_COL

# Shares are clipped to [epsilon, 1 - epsilon] so that a category present in only one class has a finite WoE.
SHARE_EPSILON = 1e-10


def compute_woe(
    df: DataFrame, features: Sequence[str], target: str = FRAUD_COL
) -> DataFrame:
    """Compute event and non-event counts, `woe` and IV `contribution` per feature and category.

    WoE is ln(share of events / share of non-events). Features observed in only one class are omitted.
    Categories are never collected to the driver, so identifiers with billions of distinct values work too.
    """
    require_columns(df, [*features, target])
    labeled_df = df.filter(f"{quote(target)} IN (0, 1)").selectExpr(
        "*", f"{quote(target)} = 1 AS _is_first"
    )
    return (
        _compare_distributions(labeled_df, features)
        .filter("total_first > 0 AND total_second > 0")
        .selectExpr(
            "feature",
            "category",
            "n_first AS n_events",
            "n_second AS n_non_events",
            "log_ratio AS woe",
            "contribution",
        )
    )


def rank_information_values(woe_df: DataFrame) -> DataFrame:
    """Rank the features of a `compute_woe` result by descending information value."""
    iv_rows = aggregate(woe_df, ["feature"], iv="sum(contribution)").collect()
    # Round away floating-point noise so that ties are still broken by feature name.
    iv_rows.sort(key=lambda row: (-round(row.iv, 12), row.feature))
    rows = [
        (feature, iv, rank, _iv_strength_expr(iv))
        for rank, (feature, iv) in enumerate(iv_rows, start=1)
    ]
    return create_small_df(
        woe_df.sparkSession,
        rows,
        "feature string, iv double, iv_rank int, strength string",
    )


def _iv_strength_expr(iv: float) -> str:
    """Map an information value to its conventional predictive strength label."""
    if iv < 0.02:
        return "very_weak"
    if iv < 0.1:
        return "weak"
    return "medium" if iv <= 0.3 else "strong"


def compute_psi(
    history: DataFrame, batch: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the population stability index of pre-binned features, along with each category's contribution."""
    columns = list(map(quote, features))
    combined_df = union_tagged(
        {"batch": batch.select(columns), "history": history.select(columns)}, "_source"
    )
    return _compare_distributions(
        combined_df.selectExpr("*", "_source = 'batch' AS _is_first"), features
    ).selectExpr(
        "feature",
        "category",
        "n_second AS n_history",
        "n_first AS n_batch",
        "contribution",
        "sum(contribution) OVER (PARTITION BY feature) AS feature_drift",
    )


def _compare_distributions(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compare each category's share of the rows flagged `_is_first` with its share of the remaining rows."""
    # With `stack`, both uses of `counts` share one scan and shuffle. After `unpivot`, Spark would not detect the reuse.
    stack_args = ", ".join(
        f"{literal(feature)}, string({quote(feature)})" for feature in features
    )
    long_df = df.selectExpr(
        "_is_first", f"stack({len(features)}, {stack_args}) AS (feature, category)"
    )
    counts = aggregate(
        long_df.filter("category IS NOT NULL"),
        ["feature", "category"],
        n_first="count_if(_is_first)",
        n_second="count_if(NOT _is_first)",
    )
    totals = aggregate(
        counts, ["feature"], total_first="sum(n_first)", total_second="sum(n_second)"
    )
    p, q = (
        clip(ratio(f"n_{group}", f"total_{group}"), SHARE_EPSILON, 1 - SHARE_EPSILON)
        for group in ("first", "second")
    )
    # `totals` has one row per feature, so it is safe to broadcast.
    shares = counts.join(broadcast(totals), "feature").selectExpr(
        "*", f"{p} AS p", f"{q} AS q"
    )
    return shares.selectExpr(
        "*", "ln(p / q) AS log_ratio", "(p - q) * ln(p / q) AS contribution"
    )
