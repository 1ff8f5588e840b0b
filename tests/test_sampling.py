"""Tests for sampling, train/test splits and cross-validation folds."""

import math
from collections import Counter

import pytest
from pytest import approx

from tests.support import make_single_column_df, collect_column
from txrisk import ValidationError
from txrisk.operators.sampling import (
    assign_folds,
    assign_split,
    sample_rows,
    train_test_split,
)
from txrisk.queries import sampling
from txrisk.sources.tables import read_table


def count_rows_by(df, *columns):
    return Counter(
        {
            tuple(row[:-1]): row[-1]
            for row in df.groupBy(*columns or df.columns).count().collect()
        }
    )


@pytest.mark.parametrize(
    ("n_rows", "n_test"), [(0, 0), (1, 1), (5, 1), (6, 2), (15, 3), (95_662, 19_133)]
)
def test_split_has_exact_sizes_and_keeps_every_row(spark, n_rows, n_test):
    train_ids, test_ids = (
        set(collect_column(split_df, "id"))
        for split_df in train_test_split(spark.range(n_rows))
    )
    assert (len(train_ids), len(test_ids)) == (
        n_rows - n_test,
        n_test,
    ) and train_ids | test_ids == set(range(n_rows))


def test_split_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    df = spark.range(20_000).selectExpr("id % 15000 AS id")
    counts = count_rows_by(assign_split(df))
    assert counts == count_rows_by(
        assign_split(df.repartition(7).sortWithinPartitions("id", ascending=False))
    )
    assert counts != count_rows_by(assign_split(df, seed=1))
    assert sum(
        n
        for (row_id, split_name), n in counts.items()
        if row_id < 5000 and split_name == "test"
    ) == approx(2000, rel=0.1)


def test_large_duplicate_group_is_split_proportionally(spark):
    df = spark.range(900_000).selectExpr("if(id % 3 = 0, -1, id) AS id")
    counts = count_rows_by(
        assign_split(df).selectExpr("id = -1 AS is_copy", "split_name")
    )
    assert (
        counts[True, "test"] + counts[False, "test"] == 180_000
        and counts.total() == 900_000
    )
    assert counts[True, "test"] + counts[True, "train"] == 300_000 and counts[
        True, "test"
    ] == approx(60_000, rel=0.1)


def test_split_keeps_all_rows_with_duplicate_keys(spark):
    df = spark.range(1000).selectExpr("id", "id % 3 AS key")
    split_df = assign_split(df, key=["key"])
    assert (
        sorted(collect_column(split_df, "id")) == list(range(1000))
        and count_rows_by(split_df, "split_name")["test",] == 200
    )


def test_stratified_split_allocates_test_rows_by_largest_remainder(spark):
    df = spark.range(26).selectExpr(
        "id", "CASE WHEN id < 4 THEN 1 WHEN id < 15 THEN 0 WHEN id < 18 THEN 2 END AS y"
    )
    test_counts = count_rows_by(
        assign_split(df, stratify_by="y").filter("split_name = 'test'"), "y"
    )
    assert test_counts == {(1,): 1, (0,): 2, (2,): 1, (None,): 2}


def test_training_rows_get_balanced_folds(spark):
    df = spark.range(70_003).selectExpr("id", "int(id % 100 = 0) AS y")
    counts = count_rows_by(assign_split(df, stratify_by="y", n_folds=5), "y", "fold")
    assert counts[0, None] + counts[1, None] == 14_001
    for y in (0, 1):
        fold_sizes = [counts[y, fold] for fold in range(5)]
        assert max(fold_sizes) - min(fold_sizes) <= 1


@pytest.mark.parametrize(
    "options",
    [{"test_share": 0}, {"test_share": 1}, {"test_share": -0.1}, {"stratify_by": "y"}],
)
def test_invalid_split_options_are_rejected(spark, options):
    with pytest.raises(ValueError):
        assign_split(spark.range(10), **options)


def test_high_cardinality_stratification_column_is_rejected(spark):
    with pytest.raises(ValidationError, match="classes"):
        assign_folds(spark.range(1000), "id")


def test_random_and_stratified_ledger_splits(spark, awkward_dir):
    ledger_df = read_table(spark, awkward_dir, "ledger")
    n_test = math.ceil(ledger_df.count() / 5)
    random_df = sampling.split_random(spark, awkward_dir)
    stratified_df = sampling.split_stratified(spark, awkward_dir)
    for split_df in (random_df, stratified_df):
        assert count_rows_by(split_df.drop("split_name")) == count_rows_by(
            ledger_df, *split_df.columns[:2]
        )
        assert count_rows_by(split_df, "split_name")["test",] == n_test
    test_counts = count_rows_by(
        stratified_df.filter("split_name = 'test'"), "fraud_result"
    )
    class_counts = count_rows_by(ledger_df, "fraud_result")
    assert all(
        abs(test_counts[y] - n_test * n / class_counts.total()) < 1
        for y, n in class_counts.items()
    )


def test_stratified_folds_are_balanced_and_cover_all_labelled_cases(spark, awkward_dir):
    folds_df = sampling.stratified_folds(spark, awkward_dir)
    cases_df = read_table(spark, awkward_dir, "reviewed_requests").filter(
        "is_high_risk IN (0, 1)"
    )
    assert count_rows_by(folds_df.drop("fold")) == count_rows_by(
        cases_df, "review_id", "is_high_risk"
    )
    fold_sizes = count_rows_by(folds_df, "is_high_risk", "fold")
    for (y,), n in count_rows_by(cases_df, "is_high_risk").items():
        assert {fold_sizes[y, fold] for fold in range(5)} <= {n // 5, math.ceil(n / 5)}


def test_sample_returns_all_rows_of_small_ledger(spark, awkward_dir):
    ledger_df = read_table(spark, awkward_dir, "ledger")
    assert count_rows_by(
        sampling.sample_transactions(spark, awkward_dir)
    ) == count_rows_by(ledger_df)


def test_sample_is_a_reproducible_subset(spark, medium_dir):
    ledger_df = read_table(spark, medium_dir, "ledger")
    sample_counts = count_rows_by(sampling.sample_transactions(spark, medium_dir))
    assert sample_counts.total() == 1000 and sample_counts <= count_rows_by(ledger_df)
    assert sample_counts == count_rows_by(
        sample_rows(ledger_df.repartition(9), 1000, ["transaction_id"])
    )


def test_duplicate_rows_are_sampled_independently(spark):
    values = (
        [-1] * 20_000
        + [value for value in range(10_000) for _ in range(2)]
        + list(range(10_000, 30_000))
    )
    group_counts = Counter(
        min(value // 10_000, 1)
        for value in collect_column(
            sample_rows(make_single_column_df(spark, values, "int"), 3000)
        )
    )
    assert group_counts.total() == 3000 and [
        group_counts[group] for group in (-1, 0, 1)
    ] == approx([1000] * 3, rel=0.12)
