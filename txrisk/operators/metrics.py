"""Evaluation metrics for binary classifiers.

Functions take predictions with a 0/1 `is_high_risk` label and a `risk_probability` score. Those that
accept a `model_col` group by it and return one row per model.
"""

from pyspark.sql import DataFrame

from txrisk import defaults
from txrisk.frames import aggregate, collect_at_most, create_small_df, with_columns
from txrisk.functions.numeric import ratio
from txrisk.functions.sql import literal, quote
from txrisk.operators.joins import Lookup
from txrisk.operators.running import RANGE_ID, RunningAggregator, range_partition
from txrisk.schema import LABEL_COL, PROBABILITY_COL

MAX_MODELS = 10_000
THRESHOLD_METRICS = ("accuracy", "precision_score", "recall_score", "f1_score")

_BUCKETS_PER_LOG_ODDS = 256
_CLASS_COUNTS = {
    "pos": f"count_if({LABEL_COL} = 1)",
    "neg": f"count_if({LABEL_COL} = 0)",
}


def confusion_metrics(
    predictions: DataFrame, model_col: str, threshold: float = defaults.RISK_THRESHOLD
) -> DataFrame:
    """Compute confusion matrix counts, accuracy, and positive-class precision, recall and F1.

    A row is predicted positive if its score is strictly above `threshold`. Metrics with a zero denominator are 0.
    """
    predicted_positive = f"{PROBABILITY_COL} > {literal(threshold)}"
    counts = aggregate(
        predictions,
        [model_col],
        tp=f"count_if({predicted_positive} AND {LABEL_COL} = 1)",
        fp=f"count_if({predicted_positive} AND {LABEL_COL} = 0)",
        tn=f"count_if(NOT {predicted_positive} AND {LABEL_COL} = 0)",
        fn=f"count_if(NOT {predicted_positive} AND {LABEL_COL} = 1)",
    )
    return counts.selectExpr(
        "*",
        f"{ratio('tp + tn', 'tp + fp + tn + fn')} AS accuracy",
        f"{ratio('tp', 'tp + fp')} AS precision_score",
        f"{ratio('tp', 'tp + fn')} AS recall_score",
        f"{ratio('2 * tp', '2 * tp + fp + fn')} AS f1_score",
    )


def exact_roc_auc(predictions: DataFrame, model_col: str) -> DataFrame:
    """Compute class counts and the exact ROC-AUC. Ties count as 0.5, and the AUC is null unless both classes are present."""
    return _combine_ranges(
        _summarize_score_ranges(
            _count_classes_by_score(predictions, model_col), model_col
        ),
        model_col,
    )


def weighted_roc_auc(weighted_predictions: DataFrame, model_col: str) -> DataFrame:
    """Compute `exact_roc_auc` from pre-aggregated rows, each representing `pos` positives and `neg` negatives."""
    counts = aggregate(
        weighted_predictions,
        [model_col, PROBABILITY_COL],
        pos="sum(pos)",
        neg="sum(neg)",
    )
    return _combine_ranges(_summarize_score_ranges(counts, model_col), model_col)


def ranking_metrics(predictions: DataFrame, model_col: str) -> DataFrame:
    """Compute `exact_roc_auc` along with the Gini coefficient and the exact Kolmogorov-Smirnov statistic."""
    totals = Lookup.of(
        aggregate(
            predictions,
            [model_col],
            all_pos=_CLASS_COUNTS["pos"],
            all_neg=_CLASS_COUNTS["neg"],
        )
    )

    def cdf_diff_expr(pos_col: str, neg_col: str) -> str:
        return f"try_divide({pos_col}, all_pos) - try_divide({neg_col}, all_neg)"

    in_range_diff = cdf_diff_expr("pos_so_far", "neg_so_far")
    offset_diff = cdf_diff_expr("pos_before", "neg_before")
    ranges = _summarize_score_ranges(
        totals.join_to(
            _count_classes_by_score(predictions, model_col), model_col, "inner"
        ),
        model_col,
        least_gap=f"min({in_range_diff})",
        greatest_gap=f"max({in_range_diff})",
        all_pos="max(all_pos)",
        all_neg="max(all_neg)",
    )
    ks = f"max(greatest(abs({offset_diff} + least_gap), abs({offset_diff} + greatest_gap)))"
    return _combine_ranges(ranges, model_col, ks=ks).selectExpr(
        "* EXCEPT (ks)", "2 * roc_auc - 1 AS gini", "ks"
    )


def approximate_roc_auc(
    predictions: DataFrame, model_col: str, tolerance: float = 0.002
) -> DataFrame:
    """Estimate ROC-AUC to within `tolerance` from a log-odds histogram, which avoids shuffling individual scores.

    Error comes only from pairs within a bucket that holds distinct scores, so the histogram also gives an
    error bound. Models whose bound exceeds `tolerance` fall back to the exact computation.
    """
    log_odds = f"ln(greatest({PROBABILITY_COL}, 1e-300D) / greatest(1 - {PROBABILITY_COL}, 1e-17D))"
    bucketed = with_columns(
        predictions, {RANGE_ID: f"floor({log_odds} * {_BUCKETS_PER_LOG_ODDS})"}
    )
    buckets = aggregate(
        bucketed,
        [model_col, RANGE_ID],
        **_CLASS_COUNTS,
        is_tied=f"min({PROBABILITY_COL}) = max({PROBABILITY_COL})",
    )
    error_bound = (
        "try_divide(sum(if(is_tied, 0D, double(pos) * neg)), 2D * sum(pos) * sum(neg))"
    )
    estimates = _combine_ranges(
        with_columns(buckets, {"half_wins": _exact_product_expr("pos", "neg")}),
        model_col,
        doubt=error_bound,
    )

    rows = collect_at_most(estimates, MAX_MODELS, "models")
    fallback_models = [row[model_col] for row in rows if (row.doubt or 0) > tolerance]
    accepted_rows = [row[:-1] for row in rows if row[model_col] not in fallback_models]
    result = create_small_df(
        predictions.sparkSession, accepted_rows, estimates.drop("doubt").schema.toDDL()
    )
    if fallback_models:
        result = result.unionByName(
            exact_roc_auc(
                predictions.filter(predictions[quote(model_col)].isin(fallback_models)),
                model_col,
            )
        )
    return result


def calibration_curve(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute a single model's mean predicted probability and observed positive rate in equal-width bins."""
    binned = with_columns(
        predictions,
        {"bin_no": f"int(least(floor({n_bins} * {PROBABILITY_COL}), {n_bins - 1}))"},
    )
    bins = aggregate(
        binned,
        ["bin_no"],
        n_cases="count(*)",
        n_positive=_CLASS_COUNTS["pos"],
        mean_probability=f"avg({PROBABILITY_COL})",
        observed_rate=f"avg({LABEL_COL})",
    )
    rows_by_bin = {row.bin_no: row for row in bins.collect()}
    rows = [
        rows_by_bin.get(bin_no, (bin_no, 0, 0, None, None)) for bin_no in range(n_bins)
    ]
    return create_small_df(predictions.sparkSession, rows, bins.schema.toDDL())


def _count_classes_by_score(predictions: DataFrame, model_col: str) -> DataFrame:
    """Count positives and negatives per distinct score, collapsing ties into a single row."""
    return aggregate(predictions, [model_col, PROBABILITY_COL], **_CLASS_COUNTS)


def _summarize_score_ranges(
    counts: DataFrame, model_col: str, **agg_exprs: str
) -> DataFrame:
    """Range-partition by score and aggregate each range in its own task.

    `half_wins` is twice the range's Mann-Whitney U statistic: 2 for each concordant positive-negative
    pair and 1 for each tie. The combined result does not depend on the partition boundaries.
    """
    partitioned = range_partition(counts, [model_col, PROBABILITY_COL]).selectExpr(
        "*", "pos AS pos_so_far", "neg AS neg_so_far"
    )
    running_totals = RunningAggregator(
        [model_col], ["pos_so_far", "neg_so_far"]
    ).within_ranges(partitioned)
    twice_u_statistic = f"sum({_exact_product_expr('pos', '2 * neg_so_far - neg')})"
    return aggregate(
        running_totals,
        [model_col, RANGE_ID],
        pos="sum(pos)",
        neg="sum(neg)",
        half_wins=twice_u_statistic,
        **agg_exprs,
    )


def _combine_ranges(ranges: DataFrame, model_col: str, **agg_exprs: str) -> DataFrame:
    """Compute ROC-AUC by adding cross-range pairs to within-range pairs. Expects one row per model and range."""
    window = f"OVER (PARTITION BY {quote(model_col)} ORDER BY {RANGE_ID} ROWS UNBOUNDED PRECEDING)"
    with_offsets = ranges.selectExpr(
        "*",
        f"sum(pos) {window} - pos AS pos_before",
        f"sum(neg) {window} - neg AS neg_before",
    )
    twice_u_statistic = (
        f"double(sum(half_wins + {_exact_product_expr('pos', '2 * neg_before')}))"
    )
    auc = f"try_divide({twice_u_statistic}, 2D * sum(pos) * sum(neg))"
    return aggregate(
        with_offsets,
        [model_col],
        n_positive="sum(pos)",
        n_negative="sum(neg)",
        roc_auc=auc,
        **agg_exprs,
    )


def _exact_product_expr(a: str, b: str) -> str:
    """Multiply two counts exactly as decimals, since the product of counts in the billions overflows a bigint."""
    return f"CAST({a} AS DECIMAL(16, 0)) * CAST({b} AS DECIMAL(16, 0))"
