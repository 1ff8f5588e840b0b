"""Tests for explainability, recalibration and drift monitoring of the served model."""

import json
from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from tests.support import assert_same_rows, session_settings
from txrisk import ValidationError
from txrisk.plans.oversight import (
    EFFECT_COLUMNS,
    explain_requests,
    recalibrate,
    report_drift,
)
from txrisk.plans.request_scoring import ServedModel
from txrisk.plans.training_data import get_labelled_cases
from txrisk.sources.tables import read_table
from txrisk.stages import load_model


@pytest.fixture(scope="module")
def cases(spark, small_dir):
    return get_labelled_cases(read_table(spark, small_dir, "reviewed_requests"))


@pytest.fixture(scope="module")
def requests(spark, small_dir):
    return read_table(spark, small_dir, "score_requests")


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return ServedModel.from_table(read_table(spark, small_dir, "model_versions"))


def test_feature_effects_are_additive_and_ranked_by_magnitude(
    spark, requests, model, output
):
    explanations = explain_requests(requests, model, output).toPandas()
    effects = explanations[list(EFFECT_COLUMNS)]
    assert list(effects.sum(axis=1)) == approx(
        list(explanations.risk_probability - explanations.base_probability)
    )
    assert list(explanations.risk_class == "high") == list(
        explanations.risk_probability >= 0.5
    )
    ranking = [
        f"{row.feature}_effect"
        for row in sorted(spark.read.parquet(f"{output}/feature_ranking").collect())
    ]
    assert ranking == list(effects.abs().mean().sort_values(ascending=False).index)


def test_calibration_matches_isotonic_regression_min_max_formula(
    spark, cases, requests, model, output
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        scores = recalibrate(
            cases.union(cases.limit(90)), requests, model, output
        ).toPandas()
    labels_by_score = (
        model.score(cases.union(cases.limit(90)))
        .toPandas()
        .groupby("risk_probability")
        .is_high_risk
    )
    cum_positives, cum_counts = (
        np.r_[0, values.cumsum()]
        for values in (labels_by_score.sum(), labels_by_score.size())
    )
    fitted = [
        (
            (cum_positives[i:] - cum_positives[:i, None])
            / (cum_counts[i:] - cum_counts[:i, None])
        )
        .min(axis=1)
        .max()
        for i in range(1, len(cum_counts))
    ]
    expected = np.interp(scores.raw_probability, labels_by_score.sum().index, fitted)
    assert scores.calibrated_probability.to_numpy() == approx(expected, abs=1e-9)
    assert load_model(spark, f"{output}/curve").stages[0].predict(
        scores.raw_probability[0]
    ) == approx(expected[0])
    assert json.loads(Path(output, "curve", "belongs_to.json").read_text()) == {
        "model_version": model.version
    }
    with pytest.raises(ValidationError, match="both classes"):
        recalibrate(cases.where("is_high_risk = 0"), requests, model, output)


def test_drift_above_threshold_triggers_alerts(
    spark, cases, requests, model, output, caplog
):
    drift_rows = report_drift(cases, requests, model, output, threshold=0.4).collect()
    alerts = spark.read.parquet(f"{output}/alerts").collect()
    assert_same_rows(alerts, [row for row in drift_rows if row.ks > 0.4])
    assert 0 < len(alerts) < len(drift_rows) and "Drift above 0.4" in caplog.text


def test_ks_statistic_is_null_for_empty_baseline(cases, requests, model, output):
    drift_df = report_drift(cases.limit(0), requests, model, output)
    assert drift_df.select(
        "n_baseline", "baseline_mean", "ks"
    ).distinct().collect() == [(0, None, None)]
