"""Tests for RFM metrics, behavioural features and account labels."""

from datetime import datetime, timedelta

import pytest

from tests.support import NAN, collect_by_key, make_ledger_df, collect_column
from txrisk import ValidationError
from txrisk.frames import create_small_df
from txrisk.operators.labels import label_shares, merge_labels
from txrisk.operators.rfm import build_validated_rfm_table, build_trailing_window_rfm
from txrisk.stages import AccountAggregator

TIME_COLUMN = "transaction_start_time"
START = datetime(2019, 1, 1)


@pytest.fixture
def daily_ledger(spark):
    return make_ledger_df(
        spark,
        [
            {"account_id": f"a{day % 5}", TIME_COLUMN: START + timedelta(days=day)}
            for day in range(100)
        ],
    )


def test_rfm_for_round_robin_transactions_across_five_accounts(daily_ledger):
    rows = sorted(build_validated_rfm_table(daily_ledger).collect())
    assert [row.recency_days for row in rows] == [4, 3, 2, 1, 0]
    assert {(row.frequency, row.monetary_total) for row in rows} == {(20, 20)}


def test_rfm_accepts_custom_reference_time_and_column_names(daily_ledger):
    renamed_df = daily_ledger.selectExpr(
        "account_id AS `the holder`",
        f"string({TIME_COLUMN}) AS at",
        "int(amount) AS paid",
    )
    rfm = build_validated_rfm_table(
        renamed_df, START + timedelta(days=109), "the holder", "at", "paid"
    )
    assert sorted(collect_column(rfm, "recency_days")) == [10, 11, 12, 13, 14]


def test_rfm_handles_missing_values(spark):
    rows = [
        {TIME_COLUMN: START},
        {"account_id": "bare", TIME_COLUMN: None, "amount": NAN},
        {"account_id": None, TIME_COLUMN: datetime(2019, 1, 3)},
    ]
    rfm = collect_by_key(
        build_validated_rfm_table(make_ledger_df(spark, rows)), "account_id"
    )
    assert rfm == {
        "a": ("a", 2, START, 1, 1, 1, 1, 0),
        "bare": ("bare", None, None, 1, 0, None, None, 0),
    }


@pytest.mark.parametrize("rows", [[], [{TIME_COLUMN: None}], [{"account_id": None}]])
def test_rfm_requires_a_non_null_timestamp_and_account_id(spark, rows):
    with pytest.raises(ValidationError):
        build_validated_rfm_table(make_ledger_df(spark, rows))


def test_rfm_rejects_missing_required_column(daily_ledger):
    with pytest.raises(ValidationError, match="amount"):
        build_validated_rfm_table(daily_ledger.drop("amount"))


def test_trailing_window_is_start_exclusive_and_end_inclusive(spark):
    ledger = make_ledger_df(
        spark, [{TIME_COLUMN: START + timedelta(days=day)} for day in (0, 1, 30, 31)]
    )
    assert build_trailing_window_rfm(
        ledger, [30], START + timedelta(days=30)
    ).collect() == [("a", 30, 0, 2, 2)]


def test_most_common_hour_is_smallest_on_ties_and_recency_uses_fitted_reference_time(
    spark,
):
    train_df = make_ledger_df(
        spark, [{TIME_COLUMN: START.replace(hour=hour)} for hour in (5, 5, 2, 2, 9)]
    )
    model = AccountAggregator().fit(train_df)
    features = model.transform(train_df).first()
    assert (
        features.most_common_hour,
        features.most_common_day,
        features.night_transaction_ratio,
    ) == (2, 1, 0.4)
    assert (
        model.transform(make_ledger_df(spark, [{TIME_COLUMN: START.replace(hour=10)}]))
        .first()
        .recency_days
        == -1
    )


def make_labels_df(spark, *rows):
    return create_small_df(spark, rows, "account_id string, is_high_risk int")


def test_merge_warns_about_unmatched_rows_and_conflicts(spark, caplog):
    ledger = make_ledger_df(
        spark,
        [{"account_id": account} for account in ("twice", "torn", "unknown", None)],
    )
    result = merge_labels(
        ledger,
        make_labels_df(spark, ("twice", 1), ("twice", 1), ("torn", 1), ("torn", None)),
    )
    assert result[1:] == (4, 5, 2)
    assert sorted(
        result.transactions.select("transaction_id", "is_high_risk").collect()
    ) == [
        ("t0", 1),
        ("t1", 0),
        ("t1", 1),
        ("t2", 0),
        ("t3", 0),
    ]
    assert (
        "2 transactions have no labelled account" in caplog.text
        and "from 4 to 5" in caplog.text
    )


def test_merge_requires_account_and_label_columns(spark, daily_ledger):
    with pytest.raises(ValidationError, match="is_high_risk"):
        merge_labels(daily_ledger, make_labels_df(spark).drop("is_high_risk"))
    with pytest.raises(ValidationError, match="account_id"):
        merge_labels(daily_ledger.drop("account_id"), make_labels_df(spark))


def test_label_shares_without_accounts(spark):
    assert label_shares(
        make_ledger_df(spark, [{"account_id": None}]), make_labels_df(spark, ("a", 1))
    ).collect() == [
        ("account", 0, 0, None),
        ("account", 1, 0, None),
        ("transaction", 0, 1, 100),
        ("transaction", 1, 0, 0),
    ]
