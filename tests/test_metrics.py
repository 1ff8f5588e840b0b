"""Test classifier metrics against reference implementations and known values."""

import json
from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from tests.support import collect_by_key, pairwise_auc, run_sql, session_settings
from txrisk.frames import create_small_df
from txrisk.learning.stored_models import StoredModels
from txrisk.operators.metrics import (
    approximate_roc_auc,
    calibration_curve,
    confusion_metrics,
    exact_roc_auc,
    ranking_metrics,
)
from txrisk.plans.evaluation import compare_stored_models
from txrisk.plans.training_data import get_labelled_cases
from txrisk.queries import evaluation, labels, sql_parts
from txrisk.sources.tables import read_table


def scored(spark, y_true, scores, model="m"):
    rows = [(model, int(label), float(score)) for label, score in zip(y_true, scores)]
    return create_small_df(
        spark, rows, "model string, is_high_risk int, risk_probability double"
    )


def test_metrics_match_known_values(spark):
    scored_df = scored(spark, [0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9])
    assert ranking_metrics(scored_df, "model").collect() == [
        ("m", 2, 2, 0.875, 0.75, 0.5)
    ]
    assert confusion_metrics(scored_df, "model").collect() == [
        ("m", 1, 0, 2, 1, 0.75, 1, 0.5, approx(2 / 3))
    ]


def test_metrics_with_single_class(spark):
    scored_df = scored(spark, [0, 0], [0.1, 0.2])
    assert ranking_metrics(scored_df, "model").collect() == [
        ("m", 0, 2, None, None, None)
    ]
    assert approximate_roc_auc(scored_df, "model").collect() == [("m", 0, 2, None)]
    assert confusion_metrics(scored_df, "model").first()[5:] == (1, 0, 0, 0)


def test_ranking_metrics_are_exact_across_range_partitions(spark):
    rng = np.random.default_rng(4)
    scores = np.r_[rng.random(3000).round(3), np.full(1500, 0.5)]
    y_true = rng.random(len(scores)) < np.sin(7 * scores) ** 2
    scored_df = scored(spark, y_true, scores).union(
        scored(spark, y_true, 1 - scores, "mirrored")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_by_key(ranking_metrics(scored_df, "model"), "model")
    auc = pairwise_auc(y_true, scores)
    ks = max(
        abs((scores[y_true] <= cutoff).mean() - (scores[~y_true] <= cutoff).mean())
        for cutoff in np.unique(scores)
    )
    assert (actual["m"].roc_auc, actual["m"].ks) == approx((auc, ks), abs=1e-12)
    assert (actual["mirrored"].roc_auc, actual["mirrored"].ks) == approx(
        (1 - auc, ks), abs=1e-12
    )


def test_approximate_auc_is_exact_when_scores_fall_in_one_bucket(spark):
    scored_df = scored(spark, [0, 1, 0, 1], 0.7 + np.arange(4) * 1e-9).union(
        scored(spark, [0, 1, 1], [0, 1, 1], "sure")
    )
    assert collect_by_key(
        approximate_roc_auc(scored_df, "model"), "model"
    ) == collect_by_key(exact_roc_auc(scored_df, "model"), "model")


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_approximate_auc_on_ledger_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, rows = run_sql(
        f"""SELECT model_version, list(if(account_id IN {sql_parts.HIGH_RISK_ACCOUNTS_SUBQUERY}, 1, 0)),
                   list({sql_parts.MODEL_PROBABILITY_EXPR})
            FROM ({labels.ATTACH_RFM_FEATURES_SQL}), model_versions GROUP BY 1""",
        data_dir,
    )
    assert collect_by_key(
        evaluation.approx_roc_auc(spark, data_dir), "model_version"
    ) == {
        version: (
            version,
            sum(y_true),
            len(y_true) - sum(y_true),
            approx(pairwise_auc(y_true, scores), abs=0.002),
        )
        for version, y_true, scores in rows
    }


def test_calibration_curve_keeps_empty_bins_and_puts_probability_one_in_last_bin(spark):
    bins = calibration_curve(scored(spark, [0, 1, 0], [0, 1, 0.9])).collect()
    assert bins == [
        (0, 1, 0, 0, 0),
        *((index, 0, 0, None, None) for index in range(1, 9)),
        (9, 2, 1, 0.95, 0.5),
    ]


def test_leaderboard_json_is_overwritten_on_rerun(spark, awkward_dir, output):
    cases_df = get_labelled_cases(read_table(spark, awkward_dir, "reviewed_requests"))
    models = StoredModels.from_table(read_table(spark, awkward_dir, "model_versions"))
    unranked_rows = compare_stored_models(cases_df.limit(0), models, output).collect()
    assert [(row.model_version, row.roc_auc) for row in unranked_rows] == [
        (version, None) for version in (1, 2, 3, 8)
    ]

    best = compare_stored_models(cases_df, models, output).filter("is_best").first()
    leaderboard = json.loads(Path(output, "leaderboard.json").read_text())
    assert (
        leaderboard["best_model"]["model_name"],
        leaderboard["best_model"]["roc_auc"],
    ) == (best.model_name, best.roc_auc)
    assert (
        len(leaderboard["models"]) == 4 and leaderboard["feature_names"][0] == "amount"
    )
