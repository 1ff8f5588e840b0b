"""Tests for request validation and batch scoring."""

import json

import pytest
from pyspark.ml import PipelineModel

from tests.support import collect_column
from txrisk import ValidationError
from txrisk.frames import create_small_df
from txrisk.operators.requests import check_requests, normalize_rows
from txrisk.plans.request_scoring import ServedModel, score_requests
from txrisk.schema import MODEL_FEATURES
from txrisk.sources.tables import read_table


def body(**overrides):
    return json.dumps({"features": dict.fromkeys(MODEL_FEATURES, 1) | overrides})


def make_requests_df(spark, bodies):
    return create_small_df(
        spark, list(enumerate(bodies)), "request_id bigint, body string"
    )


def test_check_requests_reports_rejection_reasons(spark):
    # The invalid request bodies are synthetic test data.
    cases = {
        body(amount=0, value="12.5", frequency=1e300, other=[{"amount": -1}]): "",
        f"\n {body()}\t": "",
        body(amount=-1, frequency=None): "amount:negative,frequency:missing",
        body(
            value="NaN", recency_days=True
        ): "value:not_number,recency_days:not_number",
        body(amount="1\x00"): "amount:not_number",
        body(frequency=[1]): "frequency:not_number",
        body().replace("1", "1e999", 1): "amount:not_number",
        body().replace("amount", "Amount"): "amount:missing",
    }
    malformed = [None, "", "[]", '{"features": []}', '{"Features": {}}']
    malformed += [
        body()[:-1],
        body() + "}",
        body() + ", {}]",
        body() * 2,
        body() + ', {"_end_of_body": ""}] junk',
    ]
    cases |= dict.fromkeys(malformed, "malformed")
    assert collect_column(
        check_requests(make_requests_df(spark, cases)), "reasons"
    ) == list(cases.values())


def test_constant_rows_normalize_to_zero(spark):
    df = create_small_df(
        spark,
        [(0.0,) * 5, (1e6 + 0.1,) * 5],
        " double, ".join(MODEL_FEATURES) + " double",
    )
    assert normalize_rows(df).collect() == [(0,) * 5] * 2


def test_score_at_threshold_is_high_risk_and_rejections_are_quarantined(
    spark, awkward_dir, output
):
    neutral_model = ServedModel.from_table(
        read_table(spark, awkward_dir, "model_versions").filter("model_version = 1")
    )
    responses_df = score_requests(
        make_requests_df(spark, [body(), body(amount=-1)]), neutral_model, output
    )
    assert sorted(responses_df.collect()) == [
        (0, 1, "scored", 0.5, "high", True),
        (1, 1, "rejected", None, None, None),
    ]
    assert spark.read.parquet(f"{output}/quarantine").collect() == [
        (1, body(amount=-1), "amount:negative")
    ]


def test_served_model_requires_model_and_scaler(spark, awkward_dir, output):
    versions_df = read_table(spark, awkward_dir, "model_versions")
    served_model = ServedModel.load(spark, f"{awkward_dir}/model_versions.parquet")
    assert served_model.version == 8
    with pytest.raises(FileNotFoundError):
        ServedModel.load(spark, output)
    for invalid_df in (
        versions_df.limit(0),
        versions_df.drop("value_scale"),
        versions_df.replace(0.0, None, "intercept"),
    ):
        with pytest.raises(ValidationError):
            ServedModel.from_table(invalid_df)
    for stage in served_model.pipeline.stages:
        with pytest.raises(ValidationError):
            ServedModel(None, PipelineModel([stage]))
