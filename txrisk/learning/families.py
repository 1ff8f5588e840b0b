"""The three model families and their hyperparameter search spaces."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from numpy.random import Generator
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from txrisk.functions.numeric import sigmoid
from txrisk.functions.sql import literal
from txrisk.learning.cells import Cases, Shard, cell_roc_auc
from txrisk.learning.decision_tree import (
    TreeParams,
    GrownTree,
    Tree,
    find_best_classification_splits,
    find_best_splits,
    grow_tree_with_assignments,
)
from txrisk.learning.logistic import FitSpec, fit_logistic, log_odds
from txrisk.learning.pooled_trees import DistributedTreeGrower
from txrisk.learning.search import (
    Candidate,
    ModelFamily,
    FoldScores,
    SearchResult,
    compute_fold_scores,
    parameter_grid,
    sample_parameters,
)
from txrisk.learning.trees import TreeWithScores, Shards, TreeFamily, TreeFitSpec
from txrisk.operators.sampling import FOLD
from txrisk.schema import PROBABILITY_COL

# Default hyperparameter search spaces.
LOGISTIC_SPACE = {"C": [0.001, 0.01, 0.1, 1, 10]}
FOREST_SPACE = {
    "n_estimators": [50, 100, 200],
    "max_depth": [5, 10, 15, None],
    "min_samples_split": [2, 5],
    "min_samples_leaf": [1, 2],
    "max_features": ["sqrt", "log2"],
}
FOREST_N_CANDIDATES = 20
BOOSTING_SPACE = {
    "n_estimators": [50, 100, 200],
    "max_depth": [3, 5, 7],
    "learning_rate": [0.01, 0.05, 0.1],
    "subsample": [0.7, 0.9],
    "colsample_bytree": [0.7, 0.9],
}

# Standard leaf regularisation defaults for gradient boosting.
_MIN_LEAF_HESSIAN = 1.0
_LEAF_L2_PENALTY = 1.0

# Persist the updated log odds at this interval to limit the number of trees each job has to evaluate.
_TREES_PER_CHECKPOINT = 8

_TREES_PER_BATCH = 25


@dataclass(frozen=True)
class Logistic(ModelFamily):
    """L2-regularised logistic regression. All cross-validation fits and refits share the same passes over the data."""

    name = "logistic_regression"
    candidates: Sequence[Candidate] = tuple(parameter_grid(LOGISTIC_SPACE))

    def search(
        self, train_df: DataFrame, features: Sequence[str], n_folds: int, seed: int
    ) -> SearchResult:
        c_values = [candidate["C"] for candidate in self.candidates]
        fits = [FitSpec(c) for c in c_values] + [
            FitSpec(c, fold) for c in c_values for fold in range(n_folds)
        ]
        models = dict(zip(fits, fit_logistic(train_df, features, fits)))

        fold_coefficients = [
            [models[FitSpec(c, fold)].coefficients for c in c_values]
            for fold in range(n_folds)
        ]
        z = log_odds(features, [f"b[{index}]" for index in range(len(features) + 1)])
        held_out_df = train_df.selectExpr(
            "*", f"posexplode({literal(fold_coefficients)}[{FOLD}]) AS (candidate, b)"
        )
        scores = compute_fold_scores(
            held_out_df.selectExpr("*", f"{sigmoid(z)} AS {PROBABILITY_COL}"), n_folds
        )
        trials, best_index = self._judge(scores, n_folds)
        return SearchResult(
            trials, trials[best_index], models[FitSpec(c_values[best_index])]
        )


@dataclass(frozen=True)
class RandomForest(TreeFamily):
    """Random forest that averages the positive-class leaf fractions of trees trained on bootstrap samples."""

    name = "random_forest"
    adds_log_odds = False
    has_independent_trees = True
    candidates: Sequence[Candidate] = tuple(
        sample_parameters(FOREST_SPACE, FOREST_N_CANDIDATES)
    )

    def settings(self, candidate: Candidate, n_features: int) -> TreeParams:
        features_per_split = {"sqrt": math.sqrt, "log2": math.log2}[
            candidate["max_features"]
        ](n_features)
        min_samples = candidate["min_samples_split"], candidate["min_samples_leaf"]
        return TreeParams(
            candidate["max_depth"], *min_samples, max(1, int(features_per_split))
        )

    def grow(
        self,
        params: TreeParams,
        cases: Cases,
        eval_cells: np.ndarray,
        rng: Generator,
        refit_leaves: bool = False,
    ) -> Iterator[TreeWithScores]:
        for (tree, _, _), leaves in _bootstrap_trees(
            params, cases, np.arange(cases.bins.shape[1]), rng
        ):
            if refit_leaves:
                tree = _with_leaf_values(
                    tree, leaves, cases.counts[1], cases.counts.sum(axis=0), params
                )
            yield tree, tree.value[leaves[eval_cells]]

    def validate(self, shards: Shards, seed: int) -> FoldScores:
        """Cross-validate every candidate, sharing trees between candidates when rows are aggregated into counts.

        In that case, forests that differ only in maximum depth and minimum split size are pruned from the same trees.
        The trees are grown in batches, one task per batch, and their held-out scores are summed per fit.
        """
        if shards.by_row:
            return super().validate(shards, seed)
        fits = self.fits(shards)

        def grow_batch(shard: Shard, batch: _TreeBatch) -> Iterator[tuple[int, tuple]]:
            eval_cells, counts = shard.held_out(batch.fold)
            rng = np.random.default_rng([seed, batch.trees.start, 1 + batch.fold])
            grown_trees = _bootstrap_trees(
                batch.growth, shard.without(batch.fold), eval_cells, rng
            )
            scores = {index: np.zeros(len(eval_cells)) for index in batch.fits}
            for grown_tree, leaves in islice(grown_trees, len(batch.trees)):
                for index in batch.fits:
                    scores[index] += grown_tree.pruned_values(fits[index].settings)[
                        leaves
                    ]
            return (
                (index, (batch.trees.stop, fit_scores, counts))
                for index, fit_scores in scores.items()
            )

        def evaluate_fit(
            index: int, batch_results: Iterable[tuple]
        ) -> Iterator[tuple[tuple[int, int], float | None]]:
            scores, fit = 0.0, fits[index]
            for n_grown, batch_scores, counts in sorted(
                batch_results, key=itemgetter(0)
            ):
                scores = scores + batch_scores
                for candidate in (
                    candidate
                    for n_trees, candidate in fit.candidates
                    if n_trees == n_grown
                ):
                    yield (candidate, fit.fold), cell_roc_auc(scores, counts)

        results_by_fit = shards.run_tasks(grow_batch, _plan_batches(fits)).groupByKey(
            len(fits)
        )
        return dict(results_by_fit.flatMap(lambda pair: evaluate_fit(*pair)).collect())

    def grow_pooled(
        self, params: TreeParams, n_trees: int, shards: RDD, n_features: int, seed: int
    ) -> list[Tree]:
        def bootstrap_shard(
            shard: tuple[int, Cases], tree_no: int
        ) -> tuple[np.ndarray, list[np.ndarray]]:
            shard_id, cases = shard
            sample = cases.bootstrap(np.random.default_rng([seed, shard_id, tree_no]))
            return cases.bins, [
                sample[1],
                sample.sum(axis=0),
                cases.counts[1],
                cases.counts.sum(axis=0),
            ]

        return DistributedTreeGrower(
            bootstrap_shard, params, n_features, self.n_bins, seed
        ).grow(shards, range(n_trees))

    def tree_weight(self, n_trees: int) -> float:
        return 1 / n_trees


class _TreeBatch(NamedTuple):
    """A range of `trees` trained with `fold` held out, grown deep enough for every fit indexed by `fits`."""

    fold: int
    trees: range
    growth: TreeParams
    fits: list[int]


def _plan_batches(fits: Sequence[TreeFitSpec]) -> list[_TreeBatch]:
    """Return the batches needed by `fits`, deepest first. Each candidate's tree count falls on a batch boundary."""
    fit_groups, batches = defaultdict(list), []
    for index, fit in enumerate(fits):
        fit_groups[
            fit.fold, fit.settings._replace(max_depth=None, min_split_weight=0)
        ].append(index)
    for (fold, base_params), indices in fit_groups.items():
        tree_counts = {
            n_trees for index in indices for n_trees, _ in fits[index].candidates
        }
        for start, stop in pairwise(
            sorted({*tree_counts, *range(0, max(tree_counts), _TREES_PER_BATCH)})
        ):
            batch_fits = [index for index in indices if fits[index].n_trees >= stop]
            depths = [fits[index].settings.max_depth for index in batch_fits]
            params = base_params._replace(
                max_depth=None if None in depths else max(depths),
                min_split_weight=min(
                    fits[index].settings.min_split_weight for index in batch_fits
                ),
            )
            batches.append(_TreeBatch(fold, range(start, stop), params, batch_fits))
    return sorted(batches, key=lambda batch: -(batch.growth.max_depth or math.inf))


def _bootstrap_trees(
    params: TreeParams, cases: Cases, eval_cells: np.ndarray, rng: Generator
) -> Iterator[tuple[GrownTree, np.ndarray]]:
    """Yield trees trained on bootstrap samples indefinitely, each with the leaf indices of `eval_cells`."""
    while True:
        negatives, positives = cases.bootstrap(rng)
        weights = negatives + positives
        in_bag = np.flatnonzero(weights > 0)
        sample = cases.bins.take(in_bag, axis=1), positives[in_bag], weights[in_bag]
        grown_tree = grow_tree_with_assignments(
            *sample, params, rng, find_best_classification_splits
        )
        leaves = np.empty(len(weights), np.intp)
        out_of_bag = eval_cells[weights[eval_cells] == 0]
        leaves[in_bag], leaves[out_of_bag] = grown_tree.leaves, grown_tree.tree.leaves(
            cases.bins.take(out_of_bag, axis=1)
        )
        yield grown_tree, leaves[eval_cells]


class BoostingParams(NamedTuple):
    """Gradient boosting hyperparameters.

    Each tree samples a `row_share` fraction of the rows and `growth.features_per_split` features.
    Its output is scaled by the learning rate, `rate`.
    """

    growth: TreeParams
    rate: float
    row_share: float


@dataclass(frozen=True)
class BoostedTrees(TreeFamily):
    """Gradient-boosted trees. Each takes a damped Newton step on the log loss, with row and feature subsampling."""

    name = "boosted_trees"
    adds_log_odds = True
    has_independent_trees = False
    candidates: Sequence[Candidate] = tuple(parameter_grid(BOOSTING_SPACE))

    def settings(self, candidate: Candidate, n_features: int) -> BoostingParams:
        features_per_tree = max(1, int(candidate["colsample_bytree"] * n_features))
        tree_params = TreeParams(
            candidate["max_depth"],
            0,
            _MIN_LEAF_HESSIAN,
            features_per_tree,
            _LEAF_L2_PENALTY,
        )
        return BoostingParams(
            tree_params, candidate["learning_rate"], candidate["subsample"]
        )

    def grow(
        self,
        params: BoostingParams,
        cases: Cases,
        eval_cells: np.ndarray,
        rng: Generator,
        refit_leaves: bool = False,
    ) -> Iterator[TreeWithScores]:
        # Boosting starts from the prior log odds, which are added to the first tree's values.
        offset = _class_log_odds(*cases.counts.sum(axis=1))
        logits = np.full(cases.bins.shape[1], offset)
        while True:
            sample = cases.subsample(rng, params.row_share)
            features = rng.permutation(len(cases.bins))[
                : params.growth.features_per_split
            ]
            bins, merged_index = cases.merged(features)
            sums = (
                np.bincount(merged_index, values)
                for values in _residuals_and_hessians(sample, logits)
            )
            tree, leaves, _ = grow_tree_with_assignments(
                bins, *sums, params.growth, rng, find_best_splits
            )
            if refit_leaves:
                derivatives = _residuals_and_hessians(cases.counts, logits)
                tree = _with_leaf_values(
                    tree, leaves[merged_index], *derivatives, params.growth
                )
            tree = tree._replace(
                feature=features[tree.feature], value=params.rate * tree.value
            )
            updates = tree.value[leaves][merged_index]
            yield tree._replace(value=tree.value + offset), updates[eval_cells] + offset
            logits += updates
            offset = 0.0

    def grow_pooled(
        self,
        params: BoostingParams,
        n_trees: int,
        shards: RDD,
        n_features: int,
        seed: int,
    ) -> list[Tree]:
        offset = _class_log_odds(
            *shards.values().map(lambda cases: cases.counts.sum(axis=1)).sum()
        )
        scored_rdd = shards.map(
            lambda shard: (*shard, np.full(shard[1].bins.shape[1], offset))
        )
        rng = np.random.default_rng(seed).spawn(1)[0]
        trees = []
        pending_trees = ()
        for tree_no in range(n_trees):
            if len(pending_trees) == _TREES_PER_CHECKPOINT:
                persisted_rdd = scored_rdd.map(
                    partial(_add_trees, pending_trees)
                ).persist(StorageLevel.MEMORY_AND_DISK)
                persisted_rdd.count()
                scored_rdd.unpersist()
                scored_rdd, pending_trees = persisted_rdd, ()
            features = rng.permutation(n_features)[: params.growth.features_per_split]
            sampler = partial(
                _sample_residuals, pending_trees, features, params.row_share, seed
            )
            (tree,) = DistributedTreeGrower(
                sampler, params.growth, len(features), self.n_bins, seed
            ).grow(scored_rdd, [tree_no])
            trees.append(
                tree._replace(
                    feature=features[tree.feature], value=params.rate * tree.value
                )
            )
            pending_trees = (*pending_trees, trees[-1])
        scored_rdd.unpersist()
        return [trees[0]._replace(value=trees[0].value + offset), *trees[1:]]

    def tree_weight(self, n_trees: int) -> float:
        return 1.0


def _with_leaf_values(
    tree: Tree,
    leaves: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    params: TreeParams,
) -> Tree:
    """Return `tree` with leaf values recomputed from the targets and weights of the cells assigned to each leaf."""
    target_sum, weight_sum = (
        np.bincount(leaves, values, len(tree.value)) for values in (targets, weights)
    )
    return tree._replace(
        value=np.where(
            weight_sum > 0, target_sum / (weight_sum + params.penalty), tree.value
        )
    )


def _add_trees(
    trees: Sequence[Tree], scored: tuple[int, Cases, np.ndarray]
) -> tuple[int, Cases, np.ndarray]:
    shard_id, cases, logits = scored
    return shard_id, cases, sum((tree.predict(cases.bins) for tree in trees), logits)


def _sample_residuals(
    recent: Sequence[Tree],
    features: np.ndarray,
    share: float,
    seed: int,
    scored: tuple,
    tree_no: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the bins of `features`, plus residuals and Hessians for a `share` subsample and for the full shard."""
    shard_id, cases, logits = _add_trees(recent, scored)
    sample = cases.subsample(np.random.default_rng([seed, shard_id, tree_no]), share)
    return cases.bins[features], [
        *_residuals_and_hessians(sample, logits),
        *_residuals_and_hessians(cases.counts, logits),
    ]


def _residuals_and_hessians(
    counts: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residuals and Hessians of the log loss, summed over the rows of each cell."""
    p = 1 / (1 + np.exp(-logits))
    expected = (counts[0] + counts[1]) * p
    return counts[1] - expected, expected * (1 - p)


def _class_log_odds(n_negative: int, n_positive: int) -> float:
    return math.log((n_positive + 0.5) / (n_negative + 0.5))


def _index_by_name(*families: ModelFamily) -> dict[str, ModelFamily]:
    return {family.name: family for family in families}


FULL_SEARCH = _index_by_name(Logistic(), RandomForest(), BoostedTrees())

# Two of the cheapest candidates from each tree family, for a quick trial run.
_SMALL_FOREST = {
    "n_estimators": 50,
    "max_depth": 5,
    "min_samples_leaf": 1,
    "max_features": "sqrt",
}
_SMALL_BOOSTING = {
    "n_estimators": 50,
    "max_depth": 3,
    "subsample": 0.7,
    "colsample_bytree": 0.9,
}
SHORT_SEARCH = _index_by_name(
    Logistic(),
    RandomForest([_SMALL_FOREST | {"min_samples_split": n_rows} for n_rows in (2, 5)]),
    BoostedTrees([_SMALL_BOOSTING | {"learning_rate": rate} for rate in (0.05, 0.1)]),
)
