"""Tests for the data quality checks."""

import pytest

from tests.support import NAN, collect_by_key, make_ledger_df
from txrisk import ValidationError
from txrisk.frames import create_small_df
from txrisk.operators.quality import (
    RowStats,
    class_balance,
    compute_row_stats,
    summarize_quality,
    find_type_mismatches,
    validate_ledger,
)


def test_row_stats_count_duplicate_and_surplus_rows(spark):
    stats = compute_row_stats(
        create_small_df(
            spark,
            [("a", None), ("a", NAN), ("a", None), ("b", 1.0)],
            "k string, x double",
        )
    )
    assert stats == RowStats(4, {"k": 0, "x": 3}, 1, 3)
    assert (stats.n_surplus_rows, stats.completeness) == (2, 5 / 8)


def test_rows_with_same_concatenated_values_are_not_duplicates(spark):
    rows = [("x", None), (None, "x"), ("x", ""), ("", "x"), ("ab", "c"), ("a", "bc")]
    assert (
        compute_row_stats(
            create_small_df(spark, rows, "a string, b string")
        ).n_duplicate_rows
        == 0
    )


def test_row_stats_on_wide_and_empty_tables(spark):
    wide_df = spark.range(70).selectExpr(
        *(f"nullif(id, {index}) AS c{index}" for index in range(70))
    )
    assert set(compute_row_stats(wide_df).n_missing.values()) == {1}
    assert compute_row_stats(spark.range(0)) == RowStats(0, {"id": 0}, 0, 0)


def test_validation_raises_on_empty_ledger_or_missing_required_columns(spark):
    with pytest.raises(ValidationError, match="empty"):
        validate_ledger(make_ledger_df(spark, []))
    with pytest.raises(ValidationError, match="amount, channel_id"):
        validate_ledger(
            make_ledger_df(spark, [{}]).drop("channel_id", "amount", "batch_id")
        )


def test_validation_warns_on_type_mismatches_and_mostly_null_columns(spark):
    ledger_df = make_ledger_df(spark, [{}, {"amount": None}]).selectExpr(
        "* EXCEPT (value)", "'text' AS value"
    )
    statuses = {
        (row.check_name, row.subject): row.status
        for row in validate_ledger(ledger_df).collect()
    }
    assert find_type_mismatches(ledger_df) == {"value": "expected double, found string"}
    assert (
        statuses["data_types", "ledger"]
        == statuses["missing_values", "batch_id"]
        == "WARNED"
    )
    assert (
        statuses["missing_values", "amount"]
        == statuses["class_distribution", "0"]
        == "INFO"
    )
    assert statuses["duplicates", "ledger"] == "PASSED"


@pytest.mark.parametrize(("n_rows", "is_extreme"), [(1000, False), (1001, True)])
def test_extreme_imbalance_is_flagged_below_one_in_a_thousand(
    spark, n_rows, is_extreme
):
    classes = collect_by_key(
        class_balance(spark.range(n_rows).selectExpr("int(id = 0) AS fraud_result")),
        "fraud_result",
    )
    assert (
        classes[0].is_extreme_imbalance == classes[1].is_extreme_imbalance == is_extreme
    )


def test_class_balance_requires_target_column(spark):
    with pytest.raises(ValidationError, match="fraud_result"):
        class_balance(spark.range(1))


def test_summary_handles_null_timestamps_and_account_ids(spark):
    summary = summarize_quality(
        make_ledger_df(spark, [{"transaction_start_time": None, "account_id": None}])
    ).first()
    assert (summary.unique_accounts, summary.start_date, summary.end_date) == (
        0,
        "Unknown",
        "Unknown",
    )
