"""Tests for classifier training, hyperparameter tuning and model selection."""

import inspect
import json
import math
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count
from pytest import approx

from tests.support import (
    assert_same_rows,
    collect_by_key,
    capture_executed_plans,
    make_ledger_df,
    pairwise_auc,
    run_sql,
    standardised,
    collect_column,
)
from txrisk import ValidationError
from txrisk.frames import create_small_df
from txrisk.learning.cells import Cases
from txrisk.learning.decision_tree import (
    TreeParams,
    find_best_classification_splits,
    grow_tree_with_assignments,
    grow_tree,
)
from txrisk.learning.families import (
    BOOSTING_SPACE,
    FOREST_SPACE,
    FULL_SEARCH,
    SHORT_SEARCH,
    BoostedTrees,
    RandomForest,
    Logistic,
)
from txrisk.learning.logistic import LogisticClassifier
from txrisk.learning.pooled_trees import DistributedTreeGrower
from txrisk.learning.search import parameter_grid
from txrisk.learning.trees import OrderedBins
from txrisk.plans.account_scoring import train_account_model
from txrisk.plans.request_scoring import ServedModel, score_requests
from txrisk.plans.scorecard import fit_scorecard
from txrisk.plans.training import train_and_select, train_family, tune
from txrisk.plans.training_data import TrainingData, get_labelled_cases
from txrisk.queries import accounts, labels, scoring, sql_parts, training
from txrisk.schema import MODEL_FEATURES
from txrisk.session import distribute_package
from txrisk.sources.tables import read_table
from txrisk.stages import load_model

FEATURES = list(MODEL_FEATURES)
_FOREST, _BOOSTING = (
    SHORT_SEARCH[name].candidates[0] for name in ("random_forest", "boosted_trees")
)
FOREST = RandomForest(
    [_FOREST | {"n_estimators": 8, "max_depth": depth} for depth in (1, 5)]
)
BOOSTING = BoostedTrees(
    [_BOOSTING | {"n_estimators": 3, "max_depth": depth} for depth in (1, 3)]
)


def with_intercept(x):
    return np.column_stack([np.ones(len(x)), x])


def predict(x, coefficients):
    return np.exp(-np.logaddexp(0, -with_intercept(x) @ coefficients))


def objective(x, y, coefficients, c):
    z = with_intercept(x) @ coefficients
    return (
        (np.logaddexp(0, z) - y * z).sum() + (coefficients[1:] ** 2).sum() / (2 * c)
    ) / len(y)


def gradient(x, y, coefficients, c):
    return (
        with_intercept(x).T @ (predict(x, coefficients) - y)
        + np.r_[0, coefficients[1:]] / c
    ) / len(y)


def fit_gradient_descent(x, y, c):
    """Fit reference coefficients by gradient descent, using a stable step size for each coefficient."""
    coefficients = np.zeros(x.shape[1] + 1)
    step_sizes = 1 / (2 + np.r_[0, np.full(x.shape[1], 1 / (c * len(y)))])
    for _ in range(20_000):
        grad = gradient(x, y, coefficients, c)
        if np.abs(grad).max() < 1e-10:
            break
        coefficients -= step_sizes * grad
    return coefficients


@pytest.fixture(scope="module")
def reviews(spark, awkward_dir):
    return get_labelled_cases(read_table(spark, awkward_dir, "reviewed_requests"))


@pytest.fixture(scope="module")
def banded_data(spark):
    """Return data labelled high risk when `value` is in a middle range, which a linear model cannot learn."""
    x = np.random.default_rng(6).normal(size=(1500, 5))
    rows = [(index, *point, int(abs(point[1]) < 0.5)) for index, point in enumerate(x)]
    ddl = f"review_id int, {' double, '.join(FEATURES)} double, is_high_risk int"
    return TrainingData.split(create_small_df(spark, rows, ddl), "review_id")


def test_every_fit_on_regularisation_path_converges(spark, awkward_dir, reviews):
    cases = reviews.toPandas()
    x = standardised(cases[FEATURES].to_numpy())
    y = cases.is_high_risk.to_numpy()
    fits = training.logistic_fit_path(spark, awkward_dir).collect()
    assert [(row.c_exponent, row.n_rows) for row in fits] == [
        (exponent, len(y)) for exponent in range(-3, 2)
    ]
    for row in fits:
        coefficients = np.array(row[2:8])
        c = 10.0**row.c_exponent
        assert np.abs(gradient(x, y, coefficients, c)).max() < 1e-6
        assert row.objective == approx(objective(x, y, coefficients, c), rel=1e-12)


def test_logistic_fit_converges_on_separable_data_with_outlier(spark):
    x = np.array([[-2.0, 0], [-1, 0], [1, 0], [2, 0], [5000, 0]])
    y = np.array([0, 0, 1, 1, 1])
    rows = [(*point, int(label)) for point, label in zip(x, y)]
    df = create_small_df(spark, rows, "a double, b double, is_high_risk int")
    model = LogisticClassifier(["a", "b"], c=100).fit(df)
    assert np.abs(gradient(x, y, np.array(model.coefficients), 100)).max() < 1e-6


def test_logistic_search_matches_reference_implementation(
    spark, awkward_dir, reviews, output
):
    data = TrainingData.split(reviews, "review_id")
    tuned = train_family(data, Logistic(), output)
    train = data.cases.where("split_name = 'train'").toPandas()
    x = standardised(train[FEATURES].to_numpy())
    y = train.is_high_risk.to_numpy()
    folds = train.fold.to_numpy()
    for trial in tuned.trials:
        fits = [
            fit_gradient_descent(x[folds != fold], y[folds != fold], trial.params["C"])
            for fold in range(5)
        ]
        expected_aucs = [
            pairwise_auc(y[folds == fold], predict(x[folds == fold], fits[fold]))
            for fold in range(5)
        ]
        assert trial.fold_aucs == approx(expected_aucs)
    assert tuned.best.cv_auc == max(trial.cv_auc for trial in tuned.trials)
    assert len(json.loads(Path(output, "search.json").read_text())["trials"]) == 5
    trial_rows = training.logistic_search_trials(spark, awkward_dir).collect()
    assert [
        (json.loads(row.params), row.fold_aucs) for row in trial_rows
    ] == tuned.trials
    assert [row.cv_auc for row in trial_rows if row.is_best] == [tuned.best.cv_auc]


def test_logistic_query_scores_all_rows_with_refitted_best_model(
    spark, awkward_dir, reviews
):
    rows = (
        training.train_logistic(spark, awkward_dir).toPandas().merge(reviews.toPandas())
    )
    is_train = (rows.split_name == "train").to_numpy()
    raw = rows[FEATURES].to_numpy()
    x = (raw - raw[is_train].mean(axis=0)) / raw[is_train].std(axis=0)
    optimum = fit_gradient_descent(
        x[is_train],
        rows.is_high_risk.to_numpy()[is_train],
        json.loads(rows.params[0])["C"],
    )
    assert len(rows) == reviews.count() and (~is_train).sum() == math.ceil(
        len(rows) / 5
    )
    assert rows.probability.to_numpy() == approx(predict(x, optimum), abs=1e-5)


def test_held_out_rows_do_not_leak_into_training(reviews):
    data = TrainingData.split(reviews, "review_id")
    perturbed_df = data.cases.selectExpr(
        "* EXCEPT (amount, split_name, fold)",
        "if(split_name = 'test', 1e9, amount) AS amount",
    )
    (baseline,), (perturbed,) = tune(data, [Logistic()]), tune(
        TrainingData.split(perturbed_df, "review_id"), [Logistic()]
    )
    assert perturbed.trials == baseline.trials
    assert perturbed.model.stages[0].centers == approx(baseline.model.stages[0].centers)
    assert perturbed.model.stages[1].coefficients == approx(
        baseline.model.stages[1].coefficients
    )


@pytest.mark.parametrize("family", [FOREST, BOOSTING], ids=lambda family: family.name)
def test_tree_search_selects_deeper_trees_for_nonlinear_signal(
    spark, banded_data, family, output
):
    tuned = train_family(banded_data, family, output)
    test_df = banded_data.cases.where("split_name = 'test'")
    scores = tuned.model.transform(test_df).toPandas()
    assert tuned.best.params == family.candidates[1] and tuned.best.cv_auc > 0.95
    assert pairwise_auc(scores.is_high_risk, scores.risk_probability) > 0.95
    reloaded = load_model(spark, f"{output}/model")
    assert_same_rows(
        reloaded.transform(test_df).collect(), tuned.model.transform(test_df).collect()
    )


@pytest.mark.parametrize(
    ("query", "n_candidates"),
    [(training.train_forest, 20), (training.train_boosted, 108)],
)
def test_tree_queries_evaluate_all_candidates_and_reach_best_single_feature_auc(
    spark, medium_dir, output, monkeypatch, query, n_candidates
):
    monkeypatch.setattr(training, "new_work_folder", lambda *_: output)
    cases = get_labelled_cases(
        read_table(spark, medium_dir, "reviewed_requests")
    ).toPandas()
    rows = query(spark, medium_dir).toPandas().merge(cases)
    trials = json.loads(Path(output, "search.json").read_text())["trials"]
    assert len(trials) == n_candidates and all(
        None not in trial["fold_aucs"] for trial in trials
    )
    test = rows[rows.split_name == "test"]
    best_feature_auc = max(
        0.5 + abs(pairwise_auc(test.is_high_risk, test[feature]) - 0.5)
        for feature in FEATURES
    )
    assert len(rows) == len(cases) and len(test) == math.ceil(len(cases) / 5)
    assert pairwise_auc(test.is_high_risk, test.probability) >= best_feature_auc - 0.02


def test_truncated_boosted_model_matches_standalone_fit(banded_data):
    stump, short = BOOSTING.candidates
    long = short | {"n_estimators": 5}
    standalone, shared = tune(
        banded_data, [BoostedTrees([short, stump]), BoostedTrees([short, long])]
    )
    assert shared.trials[0].fold_aucs == approx(
        standalone.trials[0].fold_aucs, abs=1e-12
    )
    assert shared.trials[0].fold_aucs != shared.trials[1].fold_aucs


def test_rare_feature_value_keeps_own_bin_and_positive_rate(spark):
    df = spark.range(100_000).selectExpr(
        "double(id % 1000 = 0) AS rare",
        "int(id % 1000 < 100) AS is_high_risk",
        "int(id % 3) AS fold",
    )
    result = RandomForest([FOREST.candidates[0] | {"n_estimators": 100}] * 2).search(
        df, ["rare"], 3, 42
    )
    scores = dict(
        result.classifier.transform(df)
        .select("rare", "risk_probability")
        .distinct()
        .collect()
    )
    assert scores == approx(
        {0: 99 / 999, 1: 1}, abs=0.002
    ) and result.best.cv_auc == approx(0.505, abs=1e-3)


@pytest.mark.parametrize(
    "family",
    [
        RandomForest([_FOREST] * 2),
        RandomForest([_FOREST] * 2, rows_per_shard=15_000, max_shards=4),
        BoostedTrees([_BOOSTING | {"learning_rate": 0.1}] * 2, rows_per_shard=40_000),
    ],
    ids=["forest", "sampled forest", "sharded boosting"],
)
def test_recovers_known_positive_rates_regardless_of_partitioning(spark, family):
    def predict_rates(n_partitions):
        df = spark.range(0, 100_000, 1, n_partitions).selectExpr(
            "double(id % 4) AS kind",
            "int(id DIV 4 % 100 < 5 + 2 * (id % 4)) AS is_high_risk",
            "int(id % 3) AS fold",
        )
        scored = family.search(df, ["kind"], 3, 42).classifier.transform(
            df.select("kind").distinct()
        )
        return [probability for _, probability in sorted(scored.collect())]

    assert (
        predict_rates(1)
        == predict_rates(7)
        == approx([0.05, 0.07, 0.09, 0.11], abs=0.005)
    )


@pytest.mark.parametrize(
    ("family", "tolerance"),
    [
        (RandomForest([_FOREST] * 2, rows_per_shard=300, max_shards=2), 1e-9),
        (
            BoostedTrees(
                [_BOOSTING | {"learning_rate": 0.3}] * 2,
                rows_per_shard=300,
                max_shards=2,
            ),
            2e-4,
        ),
    ],
    ids=["forest", "boosting"],
)
def test_leaf_values_use_all_rows_when_shard_count_is_capped(spark, family, tolerance):
    df = spark.range(20_000).selectExpr(
        "double(id % 2) AS kind",
        "int(id DIV 2 < IF(id % 2 = 0, 1234, 7891)) AS is_high_risk",
        "int(id % 3) AS fold",
    )
    scored = family.search(df, ["kind"], 3, 42).classifier.transform(
        df.select("kind").distinct()
    )
    assert dict(scored.collect()) == approx({0: 0.1234, 1: 0.7891}, abs=tolerance)


@pytest.mark.parametrize(
    "family",
    [
        RandomForest(
            [_FOREST | {"n_estimators": 5, "min_samples_leaf": 8}] * 2,
            rows_per_shard=300,
            max_shards=2,
        ),
        BoostedTrees(
            [_BOOSTING | {"n_estimators": 4, "learning_rate": 0.5}] * 2,
            rows_per_shard=300,
            max_shards=2,
        ),
    ],
    ids=lambda family: family.name,
)
def test_best_model_splits_on_value_too_rare_for_any_single_shard(spark, family):
    df = spark.range(12_000).selectExpr(
        "double(id < 40) AS rare",
        "int(id < 40 OR id % 2 = 0) AS is_high_risk",
        "int(id % 3) AS fold",
    )
    scored = family.search(df, ["rare"], 3, 42).classifier.transform(
        df.select("rare").distinct()
    )
    scores = dict(scored.collect())
    assert scores[0] == approx(0.5, abs=0.005) and scores[1] > 0.85


@pytest.mark.parametrize("rows_per_shard", [300, 2], ids=["in tasks", "pooled"])
@pytest.mark.parametrize(
    ("kind", "candidate"), [(RandomForest, _FOREST), (BoostedTrees, _BOOSTING)]
)
def test_candidates_are_evaluated_on_all_held_out_rows(
    spark, kind, candidate, rows_per_shard
):
    df = spark.range(6000).selectExpr(
        "double(id % 4) AS kind",
        "int(id DIV 4 % 97 < 10 + 25 * (id % 4)) AS is_high_risk",
        "int(id % 3) AS fold",
    )
    candidates = [
        candidate | {"n_estimators": n_trees, "max_depth": 3} for n_trees in (1, 2)
    ]
    family = kind(candidates, rows_per_shard=rows_per_shard, max_shards=1)
    expected_aucs = [
        pairwise_auc(fold.is_high_risk, fold.kind)
        for _, fold in df.toPandas().groupby("fold")
    ]
    for trial in family.search(df, ["kind"], 3, 42).trials:
        assert trial.fold_aucs == approx(expected_aucs, abs=1e-12)


def test_subsample_and_bootstrap_sample_individual_rows_within_cells():
    sizes = np.array([1, 7, 255, 4000])
    rng = np.random.default_rng(1)
    cases = Cases(np.zeros((1, 80_000), np.uint8), np.tile(sizes, (2, 20_000)))
    subsampled = cases.subsample(rng, 0.7).reshape(-1, 4)
    bootstrapped = cases.bootstrap(rng).reshape(-1, 4)
    assert subsampled.mean(axis=0) == approx(0.7 * sizes, rel=0.02) and subsampled.var(
        axis=0
    ) == approx(0.21 * sizes, rel=0.05)
    assert bootstrapped.sum() == cases.counts.sum() and bootstrapped.var(
        axis=0
    ) == approx(sizes, rel=0.05)


def test_sharded_boosting_runs_fewer_spark_jobs_than_trees(spark):
    df = spark.range(6000).selectExpr(
        "double(id % 8) AS kind",
        "int(id % 8 < id % 7) AS is_high_risk",
        "int(id % 3) AS fold",
    )
    sc = spark.sparkContext
    sc.addJobTag("boosting")
    try:
        BoostedTrees([_BOOSTING] * 2, rows_per_shard=3000).search(df, ["kind"], 3, 42)
    finally:
        sc.removeJobTag("boosting")
    assert (
        0
        < len(sc._jsc.sc().statusTracker().getJobIdsForTag("boosting"))
        < _BOOSTING["n_estimators"]
    )


@pytest.mark.parametrize("limits", [(None, 2, 1), (None, 5, 2), (4, 2, 1), (7, 30, 2)])
def test_forest_trees_find_best_splits_and_can_be_pruned_to_stricter_limits(limits):
    rng = np.random.default_rng(5)
    bins = rng.integers(12, size=(4, 2000), dtype=np.uint8)
    weights = rng.integers(1, 4, size=2000)
    samples = bins, rng.binomial(weights, bins[0] / 15), weights
    reference = grow_tree(*samples, TreeParams(*limits, 2), np.random.default_rng(0))
    assignments = grow_tree_with_assignments(
        *samples,
        TreeParams(*limits, 2),
        np.random.default_rng(0),
        find_best_classification_splits,
    )
    assert np.array_equal(
        assignments.leaves, reference.leaves(bins)
    ) and np.array_equal(assignments.tree.value, reference.value)

    unlimited = grow_tree_with_assignments(
        *samples,
        TreeParams(None, 2, limits[2], 4),
        rng,
        find_best_classification_splits,
    )
    limited = grow_tree(*samples, TreeParams(*limits, 4), rng)
    assert np.array_equal(
        unlimited.pruned_values(TreeParams(*limits, 4))[unlimited.leaves],
        limited.predict(bins),
    )


def test_forests_sharing_trees_are_evaluated_at_their_own_depth_and_size(banded_data):
    stump, deep = (candidate | {"n_estimators": 30} for candidate in FOREST.candidates)
    (tuned,) = tune(
        banded_data,
        [RandomForest([stump, deep, deep | {"n_estimators": 1}], rows_per_shard=500)],
    )
    assert tuned.best.params == deep and tuned.best.cv_auc > 0.95
    assert len({trial.cv_auc for trial in tuned.trials}) == 3
    assert sorted(
        collect_column(tuned.model.stages[1].stages[1].trees, "tree_no")
    ) == list(range(30))


def test_distributed_tree_matches_local_tree(spark):
    rng = np.random.default_rng(4)
    params = TreeParams(11, 5, 2, 4)
    bins = rng.integers(12, size=(4, 6000), dtype=np.uint8)
    values = bins.sum(axis=0) + rng.integers(3, size=6000).astype(float)

    def get_shard_samples(indices, _):
        return bins[:, indices], [values[indices], np.ones(len(indices))] * 2

    distribute_package(spark)
    shards = spark.sparkContext.parallelize(np.split(np.arange(6000), [1, 2500]), 2)
    (distributed_tree,) = DistributedTreeGrower(
        get_shard_samples, params, 4, 12, 0
    ).grow(shards, [0])
    local_tree = grow_tree(bins, values, np.ones(6000), params, rng)
    assert np.array_equal(
        distributed_tree.leaves(bins), local_tree.leaves(bins)
    ) and distributed_tree.value == approx(local_tree.value)


@pytest.mark.parametrize(("min_split", "min_leaf"), [(2, 1), (5, 1), (2, 2), (9, 3)])
def test_tree_makes_greedy_splits_within_size_limits(min_split, min_leaf):
    rng = np.random.default_rng(3)
    bins = rng.integers(12, size=(3, 80), dtype=np.uint8)
    values = rng.normal(size=80)
    expected = np.empty(80)

    def split_brute_force(mask):
        expected[mask] = values[mask].mean()
        splits = [
            (mask & (feature <= threshold), mask & (feature > threshold))
            for feature in bins
            for threshold in range(12)
        ]
        splits = [
            children for children in splits if min(map(np.sum, children)) >= min_leaf
        ]
        if splits and mask.sum() >= min_split:
            for child in min(
                splits,
                key=lambda children: sum(
                    values[child].var() * child.sum() for child in children
                ),
            ):
                split_brute_force(child)

    split_brute_force(np.ones(80, bool))
    tree = grow_tree(
        bins, values, np.ones(80), TreeParams(None, min_split, min_leaf, 3), rng
    )
    assert tree.predict(bins) == approx(expected)


def test_logistic_fit_uses_no_window_or_sort(spark, reviews):
    with capture_executed_plans(spark) as plans:
        LogisticClassifier(FEATURES).fit(reviews)
    assert len(plans) > 2 and not any(
        re.search(r"\b(Window|Sort)\b", plan) for plan in plans
    )


def test_bin_index_counts_edges_at_or_below_value(spark):
    edges = {"few": [3.0], "many": [float(edge) for edge in range(0, 42, 2)]}
    binned = (
        OrderedBins(edges)
        .transform(spark.range(-1, 45).selectExpr("id AS few", "id AS many"))
        .collect()
    )
    assert [row[2:] for row in binned] == [
        (int(x >= 3), min(x // 2 + 1, 21)) for x in range(-1, 45)
    ]


def test_search_spaces():
    assert [len(family.candidates) for family in FULL_SEARCH.values()] == [5, 20, 108]
    for name, space in (
        ("random_forest", FOREST_SPACE),
        ("boosted_trees", BOOSTING_SPACE),
    ):
        assert all(
            candidate in parameter_grid(space)
            for candidate in SHORT_SEARCH[name].candidates
        )
    assert RandomForest().settings(parameter_grid(FOREST_SPACE)[-1], 5) == TreeParams(
        None, 5, 2, 2
    )
    assert len(BoostedTrees().shared_fits(5)) == 36
    with pytest.raises(ValueError, match="two candidates"):
        Logistic([{"C": 1}])


def test_model_selection_defaults_to_full_search():
    families = (
        inspect.signature(training.train_and_select_model)
        .parameters["families"]
        .default
    )
    assert [len(family.candidates) for family in families] == [5, 20, 108]


def test_end_to_end_training_and_request_scoring(spark, awkward_dir, output):
    # Using an Observation makes the session unserialisable; forest scoring must still work.
    spark.range(1).observe(Observation(), count("*")).collect()
    ledger = read_table(spark, awkward_dir, "ledger")
    comparison = collect_by_key(
        train_and_select(ledger, output, [Logistic(), FOREST, BOOSTING]), "model_name"
    )
    predictions = spark.read.parquet(f"{output}/predictions").toPandas()
    for name, row in comparison.items():
        model_preds = predictions[predictions.model_name == name]
        assert (
            row.tp + row.fp + row.tn + row.fn
            == row.n_test
            == len(model_preds)
            == math.ceil(ledger.count() / 5)
        )
        assert row.tp == (model_preds.prediction & model_preds.is_high_risk).sum()
        assert row.roc_auc == approx(
            pairwise_auc(model_preds.is_high_risk, model_preds.risk_probability)
        )
    best = max(comparison.values(), key=lambda row: row.roc_auc)
    assert [row for row in comparison.values() if row.is_best] == [
        best
    ] and best.roc_auc >= 0.95

    results = json.loads(Path(output, "results.json").read_text())
    assert (results["best_model"], results["seed"], results["feature_names"]) == (
        best.model_name,
        42,
        FEATURES,
    )
    assert results["models"][best.model_name]["params"] == json.loads(best.params)
    requests = read_table(spark, awkward_dir, "score_requests")
    responses = score_requests(
        requests, ServedModel.load(spark, f"{output}/model"), output
    ).collect()
    assert {(row.status, row.risk_probability is None) for row in responses} == {
        ("scored", False),
        ("rejected", True),
    }


def test_training_rejects_empty_or_single_class_input(spark, reviews, output):
    with pytest.raises(ValidationError, match="empty"):
        train_and_select(make_ledger_df(spark, []), output)
    with pytest.raises(ValidationError, match="both classes"):
        tune(
            TrainingData.split(reviews.where("is_high_risk = 0"), "review_id"),
            [Logistic()],
        )
    with pytest.raises(ValidationError, match="both classes"):
        fit_scorecard(make_ledger_df(spark, [{}, {}]), output)
    with pytest.raises(ValidationError, match="both classes"):
        positive_labels = create_small_df(
            spark, [("a", 1)], "account_id string, is_high_risk int"
        )
        train_account_model(make_ledger_df(spark, [{}]), positive_labels, output)


def test_training_set_is_standardised_with_train_split_statistics(spark, awkward_dir):
    rows = (
        training.training_set(spark, awkward_dir)
        .toPandas()
        .sort_values("transaction_id")
    )
    _, expected = run_sql(
        f"""SELECT * EXCLUDE (account_id), if(account_id IN {sql_parts.HIGH_RISK_ACCOUNTS_SUBQUERY}, 1, 0)
            FROM ({labels.ATTACH_RFM_FEATURES_SQL}) ORDER BY transaction_id""",
        awkward_dir,
    )
    raw = np.array([row[1:6] for row in expected], dtype=float)
    is_train = (rows.split_name == "train").to_numpy()
    assert list(zip(rows.transaction_id, rows.is_high_risk)) == [
        (row[0], row[6]) for row in expected
    ]
    assert rows[FEATURES].to_numpy() == approx(
        (raw - raw[is_train].mean(axis=0)) / raw[is_train].std(axis=0)
    )
    assert (~is_train).sum() == math.ceil(len(rows) / 5)
    assert (
        abs(
            rows.is_high_risk[~is_train].sum()
            - rows.is_high_risk.sum() * (~is_train).mean()
        )
        < 1
    )


def test_scorecard_fit_is_optimal_over_all_labelled_rows(spark, awkward_dir, output):
    ledger = read_table(spark, awkward_dir, "ledger")
    scorecard = fit_scorecard(ledger, output).toPandas()
    rows = (
        load_model(spark, f"{output}/model")
        .transform(ledger.where("fraud_result IN (0, 1)"))
        .toPandas()
    )
    weights = scorecard.groupby("feature").weight.first()
    y = rows.fraud_result.to_numpy()
    for entry in scorecard.itertuples():
        in_category = (rows[entry.feature] == entry.category).to_numpy()
        shares = np.clip(
            [in_category[y == 1].mean(), in_category[y == 0].mean()], 1e-10, 1 - 1e-10
        )
        assert (entry.n_rows, entry.woe) == (
            in_category.sum(),
            approx(math.log(shares[0] / shares[1])),
        )
    x = rows[[f"{feature}_woe" for feature in weights.index]].to_numpy()
    coefficients = np.r_[scorecard.intercept[0], weights]
    assert scorecard.n_rows.sum() == 4 * len(rows)
    assert np.abs(gradient(x, y, coefficients, 1)).max() < 1e-6
    assert scorecard.objective[0] == approx(objective(x, y, coefficients, 1))
    assert rows.risk_probability.to_numpy() == approx(predict(x, coefficients))


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_account_model_reaches_recency_baseline_auc(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = scoring.score_new_accounts(spark, data_dir)
    _, expected = run_sql(
        """SELECT source_table, account_id, count(*),
                  (SELECT max(is_high_risk) FROM account_labels l WHERE l.account_id = t.account_id)
           FROM (SELECT 'ledger' AS source_table, account_id FROM ledger
                 UNION ALL SELECT 'ledger_feed', account_id FROM ledger_feed) t
           WHERE account_id IS NOT NULL GROUP BY 1, 2""",
        data_dir,
    )
    assert_same_rows([row[:4] for row in scores.collect()], expected)
    assert all(
        0 <= probability <= 1
        for probability in collect_column(scores, "risk_probability")
    )

    labelled = scores.where("source_table = 'ledger' AND label IS NOT NULL").toPandas()
    recency = dict(
        run_sql(
            f"SELECT account_id, recency_days FROM ({accounts.MODEL_READY_FEATURES_SQL})",
            data_dir,
        )[1]
    )
    recency_auc = pairwise_auc(labelled.label, labelled.account_id.map(recency))
    assert pairwise_auc(labelled.label, labelled.risk_probability) >= recency_auc - 0.02
