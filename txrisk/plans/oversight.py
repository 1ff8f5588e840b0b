"""Monitoring of the served model: explainability, probability calibration and drift detection."""

import logging
import math
from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame

from txrisk import defaults
from txrisk.errors import ValidationError
from txrisk.frames import aggregate, create_small_df, with_columns
from txrisk.functions.numeric import clip, sigmoid
from txrisk.functions.sql import case_when, literal
from txrisk.functions.times import as_timestamp_ntz
from txrisk.learning.logistic import LogisticModel, require_both_classes
from txrisk.learning.stored_models import VERSION_COLUMN
from txrisk.operators.joins import Lookup
from txrisk.operators.requests import check_requests, get_valid_requests
from txrisk.operators.running import RunningAggregator
from txrisk.plans.request_scoring import RISK_CLASS_EXPR, ServedModel
from txrisk.schema import LABEL_COL, MODEL_FEATURES, PROBABILITY_COL
from txrisk.session import materialize
from txrisk.sources import files
from txrisk.sources.tables import write_table
from txrisk.stages import save_model
from txrisk.stages.base import find_stage
from txrisk.stages.scaling import ScalerModel

log = logging.getLogger(__name__)

EFFECT_COLUMNS = tuple(f"{feature}_effect" for feature in MODEL_FEATURES)
CALIBRATED_PROBABILITY = "calibrated_probability"

_DRIFT_COLUMNS = (*MODEL_FEATURES, PROBABILITY_COL)
_MIN_REASON_EFFECT = 1e-9
_ROUNDING_TOLERANCE = 1e-14


def explain_requests(
    requests_df: DataFrame, model: ServedModel, output_dir: str
) -> DataFrame:
    """Decompose each valid request's probability into a base value and exact per-feature Shapley values.

    Excluded features take the model's stored mean, and the base value is the probability with all features excluded.
    `main_reason` is the feature that increases the risk most, if any. Writes and returns `audit_log`, and writes
    the features ranked by mean absolute effect to `feature_ranking`.
    """
    scaler = find_stage(model.pipeline, ScalerModel)
    classifier = find_stage(model.pipeline, LogisticModel)
    if classifier is None:
        raise ValidationError("Only a linear model can be explained")
    logit_terms = [
        f"{literal(classifier.weights[feature])} * {scaler.scaled(feature)}"
        for feature in MODEL_FEATURES
    ]
    # Each coalition is a bitmask in which bit i is set if feature i is included.
    coalitions = range(2 ** len(logit_terms))
    coalition_value_exprs = (
        sigmoid(
            " + ".join(
                [
                    literal(classifier.intercept),
                    *(f"pull[{i}]" for i in range(len(logit_terms)) if mask >> i & 1),
                ]
            )
        )
        for mask in coalitions
    )
    max_effect_expr = f"greatest({', '.join(EFFECT_COLUMNS)})"
    reason_clauses = (
        f"WHEN {effect} >= highest - {_ROUNDING_TOLERANCE} THEN '{name}'"
        for name, effect in zip(MODEL_FEATURES, EFFECT_COLUMNS)
    )
    explanations_df = (
        get_valid_requests(check_requests(requests_df))
        .selectExpr(
            "request_id", "received_at", f"array({', '.join(logit_terms)}) AS pull"
        )
        .selectExpr(
            "* EXCEPT (pull)", f"array({', '.join(coalition_value_exprs)}) AS worth"
        )
        .selectExpr(
            "* EXCEPT (worth)",
            f"bigint({literal(model.version)}) AS {VERSION_COLUMN}",
            f"worth[{coalitions[-1]}] AS {PROBABILITY_COL}",
            "worth[0] AS base_probability",
            *(
                f"{_shapley_value_expr(index, len(logit_terms))} AS {effect}"
                for index, effect in enumerate(EFFECT_COLUMNS)
            ),
        )
        .selectExpr("*", f"{max_effect_expr} AS highest")
        .selectExpr(
            "* EXCEPT (highest)",
            f"CASE WHEN highest <= {_MIN_REASON_EFFECT} THEN NULL {' '.join(reason_clauses)} END AS main_reason",
            RISK_CLASS_EXPR,
        )
    )
    audit_log_df = write_table(explanations_df, f"{output_dir}/audit_log")
    mean_abs_effects = audit_log_df.selectExpr(
        *(f"coalesce(avg(abs({effect})), 0)" for effect in EFFECT_COLUMNS)
    ).first()
    ranked_features = sorted(
        zip(MODEL_FEATURES, mean_abs_effects), key=lambda pair: -pair[1]
    )
    rows = [(rank, *pair) for rank, pair in enumerate(ranked_features, 1)]
    ranking_df = create_small_df(
        requests_df.sparkSession,
        rows,
        "effect_rank int, feature string, mean_absolute_effect double",
    )
    write_table(ranking_df, f"{output_dir}/feature_ranking")
    return audit_log_df


def _shapley_value_expr(feature_index: int, n_features: int) -> str:
    """Build the SQL expression for a feature's marginal contribution, averaged over all feature orderings.

    The array column `worth` must hold the value of each coalition, indexed by bitmask.
    """
    feature_bit = 1 << feature_index
    return " + ".join(
        f"(worth[{mask | feature_bit}] - worth[{mask}]) / {n_features * math.comb(n_features - 1, mask.bit_count())}"
        for mask in range(2**n_features)
        if not mask & feature_bit
    )


def recalibrate(
    cases_df: DataFrame, requests_df: DataFrame, model: ServedModel, output_dir: str
) -> DataFrame:
    """Calibrate the model's probabilities on labelled cases with isotonic regression, then score valid requests.

    Saves the calibrator and its model version under `curve`, and writes and returns `scores`.
    """
    require_both_classes(cases_df)
    calibration_df = aggregate(
        model.score(cases_df),
        [PROBABILITY_COL],
        rate=f"avg({LABEL_COL})",
        n="double(count(*))",
    )
    estimator = IsotonicRegression(
        featuresCol=PROBABILITY_COL,
        labelCol="rate",
        weightCol="n",
        predictionCol=CALIBRATED_PROBABILITY,
    )
    calibrator = estimator.fit(calibration_df)
    save_model(cases_df.sparkSession, calibrator, f"{output_dir}/curve")
    files.write_json(
        cases_df.sparkSession,
        {VERSION_COLUMN: model.version},
        f"{output_dir}/curve/belongs_to.json",
    )

    scores_df = calibrator.transform(
        model.score(get_valid_requests(check_requests(requests_df)))
    ).selectExpr(
        "request_id",
        f"bigint({literal(model.version)}) AS {VERSION_COLUMN}",
        f"{PROBABILITY_COL} AS raw_probability",
        f"{clip(CALIBRATED_PROBABILITY, 0.0, 1.0)} AS {CALIBRATED_PROBABILITY}",
    )
    return write_table(scores_df, f"{output_dir}/scores")


def report_drift(
    cases_df: DataFrame,
    requests_df: DataFrame,
    model: ServedModel,
    output_dir: str,
    threshold: float = defaults.DRIFT_THRESHOLD,
) -> DataFrame:
    """Measure daily feature and prediction drift of valid requests, using the reviewed cases as the baseline.

    `ks` is the exact Kolmogorov-Smirnov statistic. Writes and returns `drift`. Rows with `ks` above `threshold`
    are also written to `alerts`, and their count is logged as a warning.
    """
    baseline_df = materialize(
        _with_probability(cases_df, model).select(*_DRIFT_COLUMNS)
    )
    n_baseline, *baseline_means = baseline_df.selectExpr(
        "count(*)", *(f"avg({column})" for column in _DRIFT_COLUMNS)
    ).first()
    scored_df = _with_probability(
        get_valid_requests(check_requests(requests_df)), model
    )
    dated_df = with_columns(
        scored_df, {"request_date": f"date({as_timestamp_ntz('received_at')})"}
    )
    daily_counts_df = materialize(_value_counts(dated_df, ["request_date"]))

    join_key_expr = "struct(request_date, subject)"
    totals_df = aggregate(
        with_columns(daily_counts_df, {"cell": join_key_expr}),
        ["cell"],
        n_requests="sum(n)",
    )
    cumulative_df = with_columns(
        _with_baseline_ranks(daily_counts_df, _value_counts(baseline_df)),
        {"n_so_far": "n"},
    )
    cumulative_df = with_columns(
        RunningAggregator(["request_date", "subject"], ["n_so_far"]).over(
            cumulative_df, ["x"]
        ),
        {"cell": join_key_expr},
    )
    # The daily ECDF is furthest above the baseline ECDF at a daily value (D+), and furthest below it just before one (D-).
    d_plus_expr = f"n_so_far / n_requests - try_divide(n_baseline_up_to, {n_baseline})"
    d_minus_expr = (
        f"try_divide(n_baseline_below, {n_baseline}) - (n_so_far - n) / n_requests"
    )
    drift_df = aggregate(
        Lookup.of(totals_df).join_to(cumulative_df, "cell"),
        ["request_date", "subject"],
        n_baseline=f"bigint({n_baseline})",
        n_requests="sum(n)",
        baseline_mean=f"double({case_when('subject', dict(zip(_DRIFT_COLUMNS, baseline_means)))})",
        request_mean="sum(n * x) / sum(n)",
        ks=f"max(greatest({d_plus_expr}, {d_minus_expr}))",
    )
    written_df = write_table(drift_df, f"{output_dir}/drift")
    if n_alerts := write_table(
        written_df.filter(f"ks > {literal(threshold)}"), f"{output_dir}/alerts"
    ).count():
        log.warning(
            "Drift above %s on %d pairs of day and subject; see %s/alerts",
            threshold,
            n_alerts,
            output_dir,
        )
    return written_df


def _with_probability(df: DataFrame, model: ServedModel) -> DataFrame:
    """Add the predicted probability, preserving the unscaled feature columns."""
    scored_df = model.score(
        with_columns(df, {"features": f"struct({', '.join(MODEL_FEATURES)})"})
    )
    return scored_df.selectExpr("* EXCEPT (features)", "features.*")


def _value_counts(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return aggregate(
        scored_df.unpivot(list(group_cols), list(_DRIFT_COLUMNS), "subject", "x"),
        [*group_cols, "subject", "x"],
        n="count(*)",
    )


def _with_baseline_ranks(
    daily_counts_df: DataFrame, baseline_counts_df: DataFrame
) -> DataFrame:
    """Add the counts of baseline values `<` and `<=` each daily value, using running sums over the sorted union.

    The baseline is sorted once for all days. Each baseline value is emitted twice, before and after tied daily values.
    """
    stacked_df = baseline_counts_df.selectExpr(
        "subject", "x", "stack(2, -1, n, 0L, 1, 0L, n) AS (tie, up_to, below)"
    )
    union_df = daily_counts_df.selectExpr(
        "*", "0 AS tie", "0L AS up_to", "0L AS below"
    ).unionByName(stacked_df, True)
    ranked_df = (
        RunningAggregator(["subject"], ["up_to", "below"])
        .over(union_df, ["x", "tie"])
        .filter("tie = 0")
    )
    return ranked_df.drop("tie").withColumnsRenamed(
        {"up_to": "n_baseline_up_to", "below": "n_baseline_below"}
    )
