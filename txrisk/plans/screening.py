"""Account feature selection for a credit model by information value (IV) and variance inflation factor (VIF)."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from txrisk.frames import aggregate, create_small_df
from txrisk.functions.sql import literal, quote
from txrisk.learning.logistic import require_both_classes
from txrisk.operators.correlation import correlations
from txrisk.operators.evidence import rank_information_values, compute_woe
from txrisk.operators.quantiles import equal_frequency_boundaries
from txrisk.schema import ACCOUNT_ID_COL, LABEL_COL
from txrisk.session import materialize
from txrisk.sources.tables import write_table
from txrisk.stages import AccountAggregator

_DECIMALS = 6


def screen_account_features(
    ledger_df: DataFrame,
    labels_df: DataFrame,
    output_dir: str,
    n_bins: int = 5,
    min_iv: float = 0.02,
    max_vif: float = 5.0,
) -> DataFrame:
    """Return each account feature's number of non-empty bins, `iv`, `status` and, if selected, `vif`.

    Features are evaluated in descending IV order. A feature is 'weak' if its IV is below `min_iv`, 'collinear' if adding
    it would raise any VIF in the selection to `max_vif` or above, and 'selected' otherwise. Writes each feature's
    `bins`, its WoE monotonicity as `trends`, and the labelled `accounts` with the selected features.
    """
    accounts_df = _labelled_accounts(ledger_df, labels_df)
    features = [
        column
        for column in accounts_df.columns
        if column not in (ACCOUNT_ID_COL, LABEL_COL)
    ]
    bins_df = write_table(
        _compute_woe_by_bin(accounts_df, features, n_bins), f"{output_dir}/bins"
    )
    trends_df = aggregate(
        bins_df, ["feature"], woe="sort_array(collect_list(struct(bin, woe))).woe"
    ).selectExpr(
        "feature",
        "size(woe) AS n_bins",
        "woe IN (sort_array(woe), sort_array(woe, false)) AS is_monotonic",
    )
    n_bins_by_feature = {
        row.feature: row.n_bins
        for row in write_table(trends_df, f"{output_dir}/trends").collect()
    }

    corr_matrix = np.eye(len(features))
    for pair, correlation in correlations(
        accounts_df, list(combinations(features, 2))
    ).items():
        i, j = map(features.index, pair)
        corr_matrix[i, j] = corr_matrix[j, i] = correlation.r or 0.0

    def compute_vifs(subset: list[str]) -> dict[str, float]:
        indices = list(map(features.index, subset))
        return dict(
            zip(
                subset,
                variance_inflation_factors(corr_matrix[np.ix_(indices, indices)]),
            )
        )

    selected_vifs, results = {}, []
    for feature, iv, *_ in rank_information_values(bins_df).collect():
        candidate_vifs = compute_vifs([*selected_vifs, feature])
        status = (
            "weak"
            if iv < min_iv
            else "selected" if max(candidate_vifs.values()) < max_vif else "collinear"
        )
        selected_vifs = candidate_vifs if status == "selected" else selected_vifs
        results.append((feature, n_bins_by_feature[feature], iv, status))

    write_table(
        accounts_df.select(ACCOUNT_ID_COL, LABEL_COL, *selected_vifs),
        f"{output_dir}/accounts",
    )
    rows = [(*row, selected_vifs.get(row[0])) for row in results]
    return create_small_df(
        ledger_df.sparkSession,
        rows,
        "feature string, n_bins int, iv double, status string, vif double",
    )


def variance_inflation_factors(corr_matrix: np.ndarray) -> list[float]:
    """Return 1 / (1 - R^2) for each variable regressed on the others, or all infinities if the matrix is singular."""
    if np.linalg.matrix_rank(corr_matrix, tol=1e-10) < len(corr_matrix):
        return [np.inf] * len(corr_matrix)
    return np.linalg.inv(corr_matrix).diagonal().tolist()


def _labelled_accounts(ledger_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the labelled accounts' features, mean-imputed and rounded so floating-point error does not break ties."""
    account_labels_df = aggregate(
        labels_df.filter(f"{LABEL_COL} IN (0, 1)"),
        [ACCOUNT_ID_COL],
        **{LABEL_COL: f"max({LABEL_COL})"},
    )
    account_features_df = AccountAggregator().fit(ledger_df).transform(ledger_df)
    accounts_df = materialize(
        account_features_df.join(account_labels_df, ACCOUNT_ID_COL)
    )
    require_both_classes(accounts_df)
    features = list(map(quote, account_features_df.drop(ACCOUNT_ID_COL).columns))
    means = accounts_df.selectExpr(
        *(f"coalesce(avg({feature}), 0D)" for feature in features)
    ).first()
    imputed_exprs = (
        f"round(coalesce({f}, {literal(mean)}), {_DECIMALS}) AS {f}"
        for f, mean in zip(features, means)
    )
    return materialize(
        accounts_df.selectExpr(ACCOUNT_ID_COL, LABEL_COL, *imputed_exprs)
    )


def _compute_woe_by_bin(
    accounts_df: DataFrame, features: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute the value range, class counts and WoE of each feature's bins. Equal values always share a bin."""
    boundaries = equal_frequency_boundaries(accounts_df, features, n_bins)
    bin_exprs = {
        f: " + ".join(
            f"int({quote(f)} > {literal(boundary)})" for boundary in boundaries[f]
        )
        for f in features
    }
    binned_df = accounts_df.selectExpr(
        LABEL_COL,
        *(f"{bin_exprs[feature]} AS {quote(feature)}" for feature in features),
    )
    woe_df = compute_woe(binned_df, features, LABEL_COL).selectExpr(
        "* EXCEPT (category)", "int(category) AS bin"
    )
    stack_args = ", ".join(
        f"{literal(feature)}, {bin_exprs[feature]}, {quote(feature)}"
        for feature in features
    )
    unpivoted_df = accounts_df.selectExpr(
        f"stack({len(features)}, {stack_args}) AS (feature, bin, x)"
    )
    ranges_df = aggregate(
        unpivoted_df, ["feature", "bin"], min_value="min(x)", max_value="max(x)"
    )
    return ranges_df.join(woe_df, ["feature", "bin"])
