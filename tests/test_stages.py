"""Tests for feature preparation stages, pipelines and model persistence."""

import math
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer
from pytest import approx

from tests.support import (
    NAN,
    assert_same_rows,
    make_single_column_df,
    make_ledger_df,
    session_settings,
    standardised,
    collect_column,
)
from txrisk import ValidationError
from txrisk.defaults import TOP_CATEGORY_COUNTS
from txrisk.frames import create_small_df
from txrisk.plans.feature_matrix import build_feature_matrix
from txrisk.plans.preparation import (
    PreparationConfig,
    audit_preparation,
    fit_preparation,
    prepare_batch,
    prepare_ledger,
)
from txrisk.queries import encoding
from txrisk.schema import CATEGORICAL_COLUMNS
from txrisk.sources.tables import read_table
from txrisk.stages import (
    CalendarFeatures,
    CategoryBinner,
    CollinearityFilter,
    Imputer,
    Interactions,
    LogFeatures,
    LogMagnitudes,
    OneHotEncoder,
    OutlierCapper,
    Scaler,
    Step,
    WoeEncoder,
    load_model,
    save_model,
)
from txrisk.stages.base import find_stage
from txrisk.stages.encoding import WoeEncoderModel

NUMBERS = [1.0, 2.0, 3.0, 10.0, None]


@dataclass(eq=False)
class AmountRange(Step):
    name: str

    def _transform(self, dataset):
        return dataset.selectExpr("*", f"max_amount - min_amount AS {self.name}")


def fit_and_transform(estimator, df):
    return estimator.fit(df).transform(df)


@pytest.mark.parametrize(
    ("strategy", "fill"),
    [("mean", 4), ("median", 2.5), ("most_frequent", 1), ("constant", 0)],
)
def test_imputer_learns_numeric_fill_value_from_training_data(spark, strategy, fill):
    model = Imputer(strategy).fit(make_single_column_df(spark, NUMBERS))
    assert collect_column(
        model.transform(make_single_column_df(spark, [99.0, None, NAN]))
    ) == [99, fill, fill]


def test_imputer_fits_before_dropping_rows_with_null_critical_columns(spark):
    df = create_small_df(
        spark,
        [(None, 8.0, None), ("a", None, None)],
        "account_id string, x double, word string",
    )
    assert fit_and_transform(
        Imputer(critical=["account_id", "absent"]), df
    ).collect() == [("a", 8, None)]


def test_outlier_capping_preserves_nulls_and_row_count(spark):
    assert collect_column(
        fit_and_transform(OutlierCapper(), make_single_column_df(spark, NUMBERS))
    ) == [1, 2, 3, 9.25, None]
    assert (
        collect_column(
            fit_and_transform(
                OutlierCapper(), make_single_column_df(spark, [0.0] * 4 + [9.0])
            )
        )
        == [0] * 5
    )
    single_row_model = OutlierCapper("zscore").fit(make_single_column_df(spark, [1.0]))
    assert collect_column(
        single_row_model.transform(make_single_column_df(spark, [50.0, NAN]))
    ) == [50, None]


def test_standard_scaling_uses_population_stddev_and_is_invertible(spark):
    df = make_single_column_df(spark, NUMBERS)
    model = Scaler().fit(df)
    assert collect_column(model.transform(df))[3:] == [approx(1.697056), None]
    assert collect_column(model.inverse_transform(model.transform(df))) == approx(
        NUMBERS
    )


@pytest.mark.parametrize("method", ["standard", "minmax"])
def test_scaler_handles_constant_and_all_null_columns(spark, method):
    model = Scaler(method).fit(
        create_small_df(spark, [(0.1, None)] * 3, "a double, b double")
    )
    batch_df = create_small_df(spark, [(0.1, 1.0), (2.1, 1.0)], "a double, b double")
    assert model.transform(batch_df).collect() == [(0, None), (2, None)]


@pytest.mark.parametrize(
    "build",
    [
        Imputer,
        OutlierCapper,
        Scaler,
        PreparationConfig,
        lambda grain: PreparationConfig(grain=grain),
    ],
)
def test_unknown_options_are_rejected(build):
    with pytest.raises(ValueError, match="Unknown"):
        build("robust")


def test_log_features_and_log_magnitudes(spark):
    df = make_single_column_df(spark, [-3.0])
    assert LogFeatures(["x", "absent"]).transform(df).first() == (
        -3,
        approx(math.log(5)),
    )
    assert LogMagnitudes(["x"]).transform(df).first() == (3, approx(math.log(4)))


def test_night_flag_starts_at_hour_22_and_ends_before_hour_5(spark):
    df = make_single_column_df(
        spark,
        [*(datetime(2024, 1, 1, hour) for hour in (4, 5, 21, 22)), None],
        "timestamp_ntz",
    )
    assert collect_column(
        CalendarFeatures("x").transform(df), "is_night_transaction"
    ) == [1, 0, 0, 1, 0]


def test_interactions_pair_each_feature_with_the_next_two(spark):
    df = create_small_df(spark, [(2**30, 4, 3, 5)], "a int, b int, c int, d int")
    assert Interactions().transform(df).columns[4:] == [
        "a_x_b",
        "a_x_c",
        "b_x_c",
        "b_x_d",
        "c_x_d",
    ]
    assert Interactions([("a", "b"), ("a", "absent")]).transform(df).first()[4:] == (
        2**32,
    )


def test_collinearity_filter_drops_feature_correlated_with_dropped_feature(spark):
    df = spark.range(4).selectExpr(
        "id % 2 AS a", "id % 2 + id DIV 2 AS b", "id DIV 2 AS c"
    )
    assert fit_and_transform(CollinearityFilter(), df).columns == ["a"]


def test_binning_breaks_ties_by_value_and_accepts_numeric_codes(spark):
    df = make_single_column_df(spark, [2, 2, 1, 1, 3, None], "int")
    binned_df = fit_and_transform(CategoryBinner({"x": 1, "absent": 2}), df)
    assert collect_column(binned_df) == ["Other", "Other", "1", "1", "Other", "Other"]


def test_one_hot_drops_first_category_and_adds_null_indicator(spark):
    model = OneHotEncoder(["x"]).fit(make_single_column_df(spark, ["a", "b"], "string"))
    batch_df = make_single_column_df(spark, ["a", "b", None, "unseen"], "string")
    assert model.transform(batch_df).columns == ["x_b", "x_nan"]
    assert model.transform(batch_df).collect() == [
        (False, False),
        (True, False),
        (False, True),
        (False, False),
    ]
    assert collect_column(model.with_positions(batch_df), "true_positions") == [
        [],
        [0],
        [1],
        [],
    ]


def test_one_hot_column_names_are_unique_ignoring_case(spark):
    encoded_df = fit_and_transform(
        OneHotEncoder(["x"], drop_first=False),
        make_single_column_df(spark, ["A", "a", "nan"], "string"),
    )
    assert encoded_df.columns == ["x_A", "x_a_2", "x_nan", "x_nan_2"]


def test_one_hot_indexes_vocabulary_across_many_partitions(spark):
    df = spark.range(30_000).selectExpr("id", "lpad(id, 5, '0') AS x")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        model = OneHotEncoder(["x"], drop_first=False).fit(df)
    assert (
        model.with_positions(df).where("true_positions = array(int(id))").count()
        == 30_000
    )
    with pytest.raises(ValidationError, match="with_positions"):
        model.transform(df)


def test_woe_encoding_and_information_value(spark):
    rows = (
        [("A", 1)] * 3
        + [("A", 0), ("B", 1)]
        + [("B", 0)] * 3
        + [(None, 1), ("A", None), ("C", 2)]
    )
    model = WoeEncoder().fit(create_small_df(spark, rows, "x string, fraud_result int"))
    encoded_df = model.transform(
        make_single_column_df(spark, ["A", "B", "C", None], "string")
    )
    assert collect_column(encoded_df, "x_woe") == approx(
        [math.log(3), -math.log(3), 0, 0]
    )
    assert model.information_values().collect() == [
        ("x", approx(math.log(3)), 1, "strong")
    ]


def test_woe_encoder_warns_on_single_class_or_missing_target(spark, caplog):
    single_class_df = create_small_df(spark, [("A", 0)], "x string, fraud_result int")
    assert fit_and_transform(WoeEncoder(), single_class_df).collect() == [("A", 0, 0)]
    assert fit_and_transform(WoeEncoder(), single_class_df.select("x")).collect() == [
        ("A",)
    ]
    assert "lacks a class" in caplog.text and "nothing is encoded" in caplog.text


def test_pipeline_output_is_unchanged_after_save_and_load(spark, awkward_dir, output):
    ledger_df = read_table(spark, awkward_dir, "ledger")
    feed_df = read_table(spark, awkward_dir, "ledger_feed")
    stages = [
        CategoryBinner(),
        Imputer("median", critical=["account_id"]),
        OutlierCapper(),
        Interactions(),
        LogFeatures(),
        LogMagnitudes(["value"]),
        CalendarFeatures(),
        WoeEncoder(["account_id", "channel_id"]),
        SQLTransformer(statement="SELECT *, amount * 2 AS twice FROM __THIS__"),
        CollinearityFilter(["amount", "twice"]),
        Scaler("minmax"),
        OneHotEncoder(["country_code"]),
    ]
    model = Pipeline(stages=stages).fit(ledger_df)
    save_model(spark, Scaler().fit(ledger_df), output)
    save_model(spark, model, output)
    assert_same_rows(
        load_model(spark, output).transform(feed_df).collect(),
        model.transform(feed_df).collect(),
    )


def test_custom_stage_is_scaled_and_saved_with_pipeline(spark, small_dir, output):
    ledger_df = read_table(spark, small_dir, "ledger")
    prepared_df = prepare_ledger(
        ledger_df,
        output,
        PreparationConfig(scaling="minmax", extra_stages=[AmountRange("spread")]),
    )
    assert prepared_df.selectExpr("min(spread)", "max(spread)").first() == (0, 1)
    assert_same_rows(
        prepare_batch(ledger_df, f"{output}/preparation", f"{output}/again").collect(),
        prepared_df.collect(),
    )


def test_transaction_grain_matches_pandas_reference(spark, awkward_dir):
    expected_pdf = (
        read_table(spark, awkward_dir, "ledger")
        .toPandas()
        .sort_values("transaction_id")
    )
    for column in ("amount", "value"):
        imputed = expected_pdf[column].fillna(expected_pdf[column].mean())
        q1, q3 = imputed.quantile([0.25, 0.75])
        expected_pdf[column] = imputed.clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    expected_pdf["amount_log"] = np.log(expected_pdf.amount.abs() + 2)
    for column in CATEGORICAL_COLUMNS:
        ranked = (
            expected_pdf[column]
            .value_counts()
            .sort_index()
            .sort_values(ascending=False, kind="stable")
            .index
        )
        if column in TOP_CATEGORY_COUNTS:
            expected_pdf[column] = expected_pdf[column].where(
                expected_pdf[column].isin(ranked[: TOP_CATEGORY_COUNTS[column]]),
                "Other",
            )
        categories = expected_pdf[column].fillna(ranked[0])
        proportions = pd.crosstab(
            categories, expected_pdf.fraud_result, normalize="columns"
        ).clip(1e-10, 1 - 1e-10)
        expected_pdf[f"{column}_woe"] = categories.map(
            np.log(proportions[1] / proportions[0])
        )

    actual_pdf = (
        encoding.model_ready_transactions(spark, awkward_dir)
        .toPandas()
        .sort_values("transaction_id")
    )
    features = [
        "amount",
        "value",
        "amount_log",
        *(f"{column}_woe" for column in CATEGORICAL_COLUMNS),
    ]
    assert actual_pdf[features].to_numpy() == approx(
        standardised(expected_pdf[features].to_numpy())
    )


def test_fitted_preparation_exposes_information_values(spark, small_dir):
    model = fit_preparation(
        read_table(spark, small_dir, "ledger"), PreparationConfig(grain="transaction")
    ).model
    assert "channel_id" in collect_column(
        find_stage(model, WoeEncoderModel).information_values(), "feature"
    )


def test_all_null_features_stay_null_and_are_logged(spark, output, caplog):
    null_timestamp_df = make_ledger_df(spark, [{"transaction_start_time": None}])
    assert prepare_ledger(null_timestamp_df, output).select(
        "recency_days", "total_amount"
    ).collect() == [(None, 0)]
    assert "recency_days has 1 null or NaN" in caplog.text
    assert (
        prepare_batch(make_ledger_df(spark, [{}]), f"{output}/preparation", output)
        .first()
        .most_common_hour
        is None
    )
    audit_preparation(null_timestamp_df)
    assert "recency_days has 1 missing" in caplog.text


def test_audit_logs_ledger_validation_failures(spark, caplog):
    audit_preparation(make_ledger_df(spark, [{"transaction_id": "twice"}] * 2))
    assert "Check duplicates of ledger (2 rows" in caplog.text


def test_woe_encoder_warns_on_non_binary_target(spark, caplog):
    WoeEncoder(["channel_id"]).fit(
        make_ledger_df(spark, [{"fraud_result": label} for label in (0, 1, 2)])
    )
    assert "fraud_result is not binary" in caplog.text


def test_preparation_rejects_empty_input_or_missing_columns(spark, output):
    for invalid_df in (
        make_ledger_df(spark, []),
        make_ledger_df(spark, [{}]).drop("channel_id"),
    ):
        with pytest.raises(ValidationError):
            prepare_ledger(invalid_df, output)
        with pytest.raises(ValidationError):
            prepare_batch(invalid_df, f"{output}/preparation", output)


def test_feature_matrix_is_stored_without_dropped_columns(spark, output):
    rows = [
        {"amount": -x, "value": x, "fraud_result": int(x == 2), "channel_id": f"c{x}"}
        for x in (1.0, 2.0, 3.0)
    ]
    matrix_df, indicators, dropped_columns = build_feature_matrix(
        make_ledger_df(spark, rows), output
    )
    assert dropped_columns == ["value", "amount_log"]
    assert matrix_df.columns == [
        "transaction_id",
        "amount",
        "fraud_result",
        *indicators,
    ]
    assert indicators["channel_id_c2.0"] == ("channel_id", "c2.0")
    assert {dict(matrix_df.dtypes)[name] for name in indicators} == {"boolean"}
