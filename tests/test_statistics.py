"""Tests for quantiles, moments, correlations, profiles and estimates against NumPy and hand-computed values."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests.support import (
    NAN,
    assert_same_rows,
    collect_by_key,
    make_single_column_df,
    capture_executed_plans,
    run_sql,
    collect_column,
)
from txrisk.frames import create_small_df
from txrisk.operators import profile
from txrisk.operators.correlation import correlations
from txrisk.operators.moments import column_moments
from txrisk.operators.outliers import box_plot_statistics, zscore_outliers
from txrisk.operators.profile import (
    profile_columns,
    densities,
    histograms,
    compare_log_skewness,
)
from txrisk.operators.quantiles import exact_quantiles
from txrisk.operators.sketches import frequent_values
from txrisk.plans.exploration import explore
from txrisk.queries import estimates, exploration

QUANTILE_PROBABILITIES = [0, 0.1, 0.25, 0.5, 0.75, 1]
GENERATOR = np.random.default_rng(1)
SAMPLES = {
    "heavy tails": GENERATOR.standard_cauchy(20_001),
    "neighbouring doubles": np.r_[1 + np.arange(9000) * 2.0**-52, 1.005],
    "nested clumps": 1e6
    + 10.0 ** GENERATOR.integers(-9, 3, 30_000) * GENERATOR.random(30_000),
    "mostly one value": np.r_[np.full(7000, 500.0), GENERATOR.normal(500, 1, 3000)],
    "extreme sizes": np.array([-1e300, -5e-324, -0.0, 0.0, 5e-324, 1e-300, 1e300]),
}


@pytest.mark.parametrize("name", SAMPLES)
def test_quantiles_are_exact(spark, name):
    df = make_single_column_df(spark, [*SAMPLES[name], None, NAN]).repartition(5)
    sorted_values = np.sort(SAMPLES[name])
    positions = (len(sorted_values) - 1) * np.array(QUANTILE_PROBABILITIES)
    lower = sorted_values[np.floor(positions).astype(int)]
    upper = sorted_values[np.ceil(positions).astype(int)]
    assert exact_quantiles(df, ["x"], QUANTILE_PROBABILITIES)["x"] == list(
        lower + (upper - lower) * (positions % 1)
    )


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.floats(-1e6, 1e6), min_size=1, max_size=40))
def test_quantiles_match_numpy_on_small_samples(spark, values):
    actual = exact_quantiles(
        make_single_column_df(spark, values), ["x"], QUANTILE_PROBABILITIES
    )
    assert actual["x"] == approx(np.quantile(values, QUANTILE_PROBABILITIES), abs=1e-9)


def test_statistics_match_hand_computed_values(spark):
    df = make_single_column_df(spark, [1.0, 2.0, 3.0, 10.0, None])
    column_profile = profile_columns(df).first()
    box_stats = box_plot_statistics(df, ["x"]).first()
    assert column_profile[3:] == approx(
        (5, 4, 4, 4.082483, 1, 1.75, 2.5, 4.75, 10, 1.763633)
    )
    assert compare_log_skewness(df, ["x"]).first().skew_before == approx(1.018234)
    assert box_stats[5:] == (-2.75, 9.25, 1, 4.75, 0, 1, 20)


def test_constant_column_has_exactly_zero_variance(spark):
    df = spark.range(0, 1001, 1, 7).selectExpr("0.1D AS x", "id")
    moments = column_moments(df, ["x"], with_skewness=True)["x"]
    assert (moments.mean, moments.sample_std, moments.adjusted_skewness) == (0.1, 0, 0)
    assert correlations(df, [("x", "id")]) == {("x", "id"): (1001, None)}
    assert collect_column(zscore_outliers(df, ["x"]), "n_outliers") == [0, 0]
    assert densities(df, ["x"]).count() == 0


def test_statistics_handle_column_with_only_null_and_nan(spark):
    df = make_single_column_df(spark, [None, NAN])
    assert box_plot_statistics(df, ["x"]).first() == ("x", 0, *[None] * 7, 0, 0, 0)
    assert compare_log_skewness(df, ["x"]).collect() == [("x", 0, None, None)]
    assert zscore_outliers(df, ["x"]).first()[2:] == (None, None, 0, 0)
    assert histograms(df, ["x"]).count() == densities(df, ["x"]).count() == 0


def test_correlation_uses_pairwise_complete_rows(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 1.0, 5.0), (NAN, 9.0, 6.0), (9.0, None, None)]
    df = create_small_df(spark, rows, "a double, b double, c double")
    assert correlations(df, [("a", "b"), ("a", "c")]) == {
        ("a", "b"): (2, -1),
        ("a", "c"): (2, None),
    }


def assert_density_is_close(density_rows, values):
    x, density = np.array(sorted((row.x, row.density) for row in density_rows)).T
    value_range = np.ptp(values)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    expected = np.array(
        [np.exp(-(((point - values) / bandwidth) ** 2) / 2).mean() for point in x]
    ) / (bandwidth * np.sqrt(2 * np.pi))
    assert x == approx(
        np.linspace(
            values.min() - value_range / 2, values.max() + value_range / 2, 1000
        )
    )
    assert density_rows[0].bandwidth == approx(bandwidth)
    assert (np.abs(density - expected) <= 0.003 * expected + 1e-7 / bandwidth).all()


@pytest.mark.parametrize(
    "values",
    [SAMPLES["heavy tails"], SAMPLES["mostly one value"], np.array([0.0, 1.0])],
)
def test_density_matches_exact_gaussian_kde(spark, values):
    assert_density_is_close(
        densities(make_single_column_df(spark, [*values, NAN]), ["x"]).collect(), values
    )


def load_ledger_values(data_dir, column):
    values = np.array(
        run_sql(f"SELECT {column} FROM ledger", data_dir)[1], dtype=float
    ).ravel()
    return values[~np.isnan(values)]


def test_ledger_densities(spark, awkward_dir):
    rows = exploration.numeric_density(spark, awkward_dir).collect()
    for column in ("amount", "value", "fraud_result"):
        assert_density_is_close(
            [row for row in rows if row.column_name == column],
            load_ledger_values(awkward_dir, column),
        )


def test_exploration_selects_columns_by_type(spark, output):
    df = spark.range(50).selectExpr(
        "id AS a",
        "decimal(id * 2) AS b",
        "7 AS flat",
        "nullif(string(id % 30), '0') AS word",
    )
    assert sorted(collect_column(explore(df, output), "kind")) == [
        "numeric",
        "numeric",
        "numeric",
        "text",
    ]
    expected_counts = {
        "histograms": 90,
        "densities": 2000,
        "constant_histograms": 20,
        "boxes": 3,
        "zscore_outliers": 6,
    }
    expected_counts |= {
        "top_values": 20,
        "correlations": 9,
        "collinear_pairs": 1,
        "missing_values": 1,
    }
    assert {
        name: spark.read.parquet(f"{output}/{name}").count() for name in expected_counts
    } == expected_counts


def test_exploration_limits_string_values_counted_per_task(spark, output, monkeypatch):
    monkeypatch.setattr(profile, "_VALUES_PER_TASK", 400)
    with capture_executed_plans(spark) as plans:
        explore(
            spark.range(28_000).selectExpr("string(if(id % 4 = 0, 0, id)) AS word"),
            output,
        )
    (n_partitions,) = set(
        re.findall(
            r"hashpartitioning\(column_name#\d+, category#\d+, (\d+)\)", "".join(plans)
        )
    )
    top_values_df = (
        spark.read.parquet(f"{output}/top_values")
        .filter("value_rank <= 2")
        .select("category", "n_rows")
    )
    assert int(n_partitions) >= 70 and dict(top_values_df.collect()) == {
        "0": 7000,
        "1": 1,
    }


@pytest.mark.parametrize("values_per_task", [300, 600])
def test_exploration_limits_partial_counts_shuffled_per_task(
    spark, output, tmp_path, monkeypatch, values_per_task
):
    original_count_batches = profile._count_batches
    n_cores = spark.sparkContext.defaultParallelism

    def count_and_record_size(batches):
        partial_counts = list(original_count_batches(batches))
        (tmp_path / f"{sum(map(len, partial_counts))}.size").touch()
        yield from partial_counts

    monkeypatch.setattr(profile, "_count_batches", count_and_record_size)
    monkeypatch.setattr(profile, "_VALUES_PER_TASK", values_per_task)
    column_exprs = [
        f"string(nullif(if(id % {step} = 0, 0, id), 1)) AS id_{step}"
        for step in range(10, 15)
    ]
    df = spark.range(300 * n_cores, numPartitions=n_cores).selectExpr(*column_exprs)
    explore(df, output)

    expected = []
    for column in df.columns:
        counts = Counter(sorted(filter(None, collect_column(df, column))))
        expected += [
            (column, rank, *value_and_count)
            for rank, value_and_count in enumerate(counts.most_common(20), start=1)
        ]
    assert_same_rows(spark.read.parquet(f"{output}/top_values").collect(), expected)
    assert (
        max(int(size_file.stem) for size_file in tmp_path.glob("*.size"))
        <= values_per_task
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_approx_quartiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = collect_by_key(
        estimates.approx_quartile_fences(spark, data_dir), "column_name"
    )
    for column in ("amount", "value"):
        row = rows[column]
        values = load_ledger_values(data_dir, column)
        assert row.n_values == len(values)
        assert (
            row.n_outliers
            == ((values < row.lower_fence) | (values > row.upper_fence)).sum()
        )
        for probability, estimate in zip((0.25, 0.5, 0.75), (row.q1, row.q2, row.q3)):
            assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, expected = run_sql(
        """SELECT coalesce(period, 'All'), count(*), count(DISTINCT transaction_id), count(DISTINCT account_id),
                  count(DISTINCT customer_id)
           FROM (SELECT *, coalesce(strftime(transaction_start_time, '%Y-%m'), 'Unknown') AS period FROM ledger)
           GROUP BY ROLLUP (period)""",
        data_dir,
    )
    actual = collect_by_key(
        estimates.approx_distinct_counts(spark, data_dir), "period_name"
    )
    assert len(actual) == len(expected)
    for period, n_rows, *distinct_counts in expected:
        assert actual[period].n_rows == n_rows
        assert list(actual[period][2:]) == approx(distinct_counts, rel=0.03)


def assert_frequent_values_are_found(rows, values):
    counts = Counter(value for value in values if value is not None)
    rows_by_value = {row.id_value: row for row in rows}
    total = counts.total()
    assert {value for value, n in counts.items() if n >= 0.002 * total} <= set(
        rows_by_value
    )
    for value, row in rows_by_value.items():
        assert row.n_values == total and counts[value] >= 0.001 * total
        assert abs(row.estimated_rows - counts[value]) <= 0.0005 * total


def test_finds_frequent_ledger_ids(spark, awkward_dir):
    rows = estimates.approx_frequent_ids(spark, awkward_dir).collect()
    for column in ("account_id", "subscription_id", "customer_id", "product_id"):
        values = [
            value
            for (value,) in run_sql(f"SELECT {column} FROM ledger", awkward_dir)[1]
        ]
        assert_frequent_values_are_found(
            [row for row in rows if row.column_name == column], values
        )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 300_000, 1, 3).selectExpr(
        "string(if(id % 3 = 0, floor(sqrt(id % 40000)), -id)) AS x"
    )
    assert_frequent_values_are_found(
        frequent_values(df, ["x"]).collect(), df.toArrow()["x"].to_pylist()
    )
