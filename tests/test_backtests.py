"""Running aggregates, point-in-time features and monthly retraining."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.support import (
    assert_matches_sql,
    collect_by_key,
    make_ledger_df,
    pairwise_auc,
    run_sql,
    session_settings,
)
from txrisk import ValidationError
from txrisk.operators.history import with_history_features
from txrisk.operators.running import RunningAggregator
from txrisk.operators.segments import StoredSegments
from txrisk.plans.backtests import (
    FRAUD_FEATURES,
    backtest_proxy_label,
    retrain_monthly,
    write_point_in_time_features,
)
from txrisk.queries import backtests
from txrisk.sources.tables import read_table
from txrisk.stages import load_model

TIME_COLUMN = "transaction_start_time"
MULTI_PARTITION_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}


def test_running_aggregates_carry_across_arrow_batches_and_range_partitions(spark):
    df = spark.range(600).selectExpr(
        "if(id % 3 > 0, id DIV 500, NULL) AS g", "id", "id AS n", "sin(id) AS top"
    )
    with session_settings(spark, MULTI_PARTITION_SETTINGS):
        actual = (
            RunningAggregator(["g"], ["n"], ["top"])
            .over(df, ["id"])
            .toPandas()
            .sort_values("id")
        )
    groups = df.toPandas().groupby("g", dropna=False)
    assert list(actual.n) == list(groups.n.cumsum()) and list(actual.top) == list(
        groups.top.cummax()
    )


def test_history_uses_strictly_earlier_rows_and_trailing_window_expires_at_exactly_thirty_days(
    spark,
):
    start = datetime(2024, 1, 1)
    window = timedelta(days=30)
    epsilon = timedelta(microseconds=1)
    timestamps = [start, start, start + window - epsilon, start + window, None]
    rows = [
        {TIME_COLUMN: ts, "amount": 10.0**index, "fraud_result": int(index == 0)}
        for index, ts in enumerate(timestamps)
    ]
    features = collect_by_key(
        with_history_features(make_ledger_df(spark, rows)), "transaction_id"
    )
    assert (
        features["t0"][-8:]
        == features["t1"][-8:]
        == features["t4"][-8:]
        == (0, 0, 0, 0, 0, None, None, None)
    )
    assert features["t2"][-8:] == (2, 11, 1, 2, 11, 29, 29, 29)
    assert features["t3"][-8:] == (3, 111, 1, 1, 100, 0, 30, 30)


def test_skewed_account_is_distributed_across_partitions(spark):
    timestamp_expr = (
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, int(id * (id % 2)))"
    )
    ledger = spark.range(0, 8000, 1, 16).selectExpr(
        "'a' AS account_id",
        f"{timestamp_expr} AS {TIME_COLUMN}",
        "1 AS amount",
        "0 AS fraud_result",
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = (
            with_history_features(ledger)
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 4000


def test_history_matches_sql_when_accounts_span_range_partitions(spark, awkward_dir):
    with session_settings(spark, MULTI_PARTITION_SETTINGS):
        features = backtests.point_in_time_features(spark, awkward_dir)
    assert_matches_sql(features, backtests.POINT_IN_TIME_FEATURES_SQL, awkward_dir)


def test_each_monthly_model_minimises_class_weighted_loss_on_prior_months_only(
    spark, awkward_dir, output
):
    columns, rows = run_sql(
        f"""SELECT date_trunc('month', {TIME_COLUMN})::DATE AS month, fraud_result AS y,
                   coalesce(if(isnan(amount), 0, ln(abs(amount) + 1)), 0) AS amount_log,
                   coalesce(recency_days, 0) AS recency_days, frequency, monetary_total, fraud_count
            FROM ({backtests.POINT_IN_TIME_FEATURES_SQL})
            JOIN (SELECT DISTINCT transaction_id, amount FROM ledger) USING (transaction_id)
            WHERE month IS NOT NULL AND y IN (0, 1)""",
        awkward_dir,
    )
    samples = pd.DataFrame(rows, columns=columns)
    x = samples[list(FRAUD_FEATURES)].to_numpy(float)
    y = samples.y.to_numpy()
    metrics = sorted(
        retrain_monthly(read_table(spark, awkward_dir, "ledger"), output).collect()
    )
    log_odds = []
    trainable_months = [
        month
        for month in sorted(set(samples.month))
        if len(set(y[samples.month < month])) == 2
    ]
    assert [row.month_start for row in metrics] == trainable_months
    for row in metrics:
        is_train, is_test = (samples.month < row.month_start).to_numpy(), (
            samples.month == row.month_start
        ).to_numpy()
        design_matrix = np.column_stack(
            [np.ones(len(x)), (x - x[is_train].mean(axis=0)) / x[is_train].std(axis=0)]
        )
        coefs = np.array(row[3:9])
        sample_weights = is_train.sum() / (2 * np.bincount(y[is_train])[y[is_train]])
        log_odds.append(z := design_matrix @ coefs)
        gradient = (
            design_matrix[is_train].T
            @ (sample_weights * (1 / (1 + np.exp(-z)) - y)[is_train])
            + np.r_[0, coefs[1:]]
        )
        loss = (
            sample_weights @ (np.logaddexp(0, z) - y * z)[is_train]
            + coefs[1:] @ coefs[1:] / 2
        )
        assert (row.n_train, row.n_test, row.objective) == (
            is_train.sum(),
            is_test.sum(),
            approx(loss / is_train.sum()),
        )
        assert np.abs(gradient).max() < 1e-4
        assert (row.roc_auc, row.stale_auc) == approx(
            [
                pairwise_auc(y[is_test], log_odds[model_index][is_test])
                for model_index in (-1, 0)
            ]
        )
        scaler = load_model(spark, f"{output}/models/{row.month_start}").stages[0]
        assert list(scaler.centers.values()) == approx(x[is_train].mean(axis=0))


def test_ledger_without_timestamps_yields_no_rows_and_empty_ledger_is_rejected(
    spark, output
):
    null_timestamp_df = make_ledger_df(spark, [{TIME_COLUMN: None}])
    segments = StoredSegments({0: [(0, 1)] * 3})
    assert (
        backtest_proxy_label(null_timestamp_df, segments, output).count()
        == retrain_monthly(null_timestamp_df, output).count()
        == 0
    )
    with pytest.raises(ValidationError, match="empty"):
        write_point_in_time_features(make_ledger_df(spark, []), output)
