"""Hyperparameter search for tree ensembles, evaluating all candidates and folds in parallel in one Spark job.

MLlib runs a job for every level of every boosted tree, about 180,000 for the default search. Here Spark bins all rows
and counts them by cell (a distinct combination of feature bins), label and fold. Trees need only these counts, so
training cost scales with the number of cells, which is bounded by the binning, rather than the number of rows.
"""

import math
from abc import abstractmethod
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import islice, repeat
from typing import Any, ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from numpy.random import Generator
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrow_udf

from txrisk.frames import aggregate, with_columns
from txrisk.functions.numeric import clip, sigmoid
from txrisk.functions.sql import literal, quote
from txrisk.learning.cells import Cases, Shard, cell_roc_auc
from txrisk.learning.decision_tree import MAX_BINS, Tree
from txrisk.learning.search import Candidate, ModelFamily, FoldScores, SearchResult
from txrisk.operators.metrics import weighted_roc_auc
from txrisk.operators.quantiles import equal_frequency_boundaries
from txrisk.operators.sampling import FOLD
from txrisk.schema import LABEL_COL, PROBABILITY_COL
from txrisk.session import materialize, run_concurrently, distribute_package
from txrisk.stages.base import Step

N_TREES_PARAM = "n_estimators"

_TEMP_COLUMN_PREFIX = "_tree_"
_TREE_DDL = "tree_no long, feature array<int>, last_bin array<int>, left array<int>, value array<double>"

# A tree and its predictions for the requested cells.
TreeWithScores = tuple[Tree, np.ndarray]


@dataclass(eq=False)
class OrderedBins(Step):
    """Adds each feature's bin index as a temporary column for a `TreeEnsemble`."""

    edges: dict[str, list[float]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        n_steps = max(len(edges) for edges in self.edges.values()).bit_length()
        # The bin index is the number of edges at or below the value. Find it by binary search, one step per projection.
        bin_exprs = dict.fromkeys(self.edges, "0")
        for width in (2**step for step in reversed(range(n_steps))):
            next_exprs = {}
            for feature, edges in self.edges.items():
                reaches_edge = f"{quote(feature)} >= get({literal(edges)}, {bin_exprs[feature]} + {width - 1})"
                next_exprs[_TEMP_COLUMN_PREFIX + feature] = (
                    f"{bin_exprs[feature]} + if({reaches_edge}, {width}, 0)"
                )
            dataset = with_columns(dataset, next_exprs)
            bin_exprs = dict(zip(self.edges, map(quote, next_exprs)))
        return dataset


@dataclass(eq=False)
class TreeEnsemble(Step):
    """Replaces the bin columns of `features` with `risk_probability`. Tree outputs sum to it or to its log odds."""

    features: Sequence[str]
    trees: DataFrame
    adds_log_odds: bool

    @cached_property
    def _shared_trees(self) -> Broadcast:
        return _broadcast_trees(self.trees)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self._shared_trees
        bin_cols = [_TEMP_COLUMN_PREFIX + feature for feature in self.features]

        @arrow_udf("double")
        def sum_predictions(*columns: pa.Array) -> pa.Array:
            bins = np.array(columns, np.uint8)
            return pa.array(sum(tree.predict(bins) for tree in trees.value))

        scored_df = dataset.withColumn(
            PROBABILITY_COL, sum_predictions(*map(quote, bin_cols))
        ).drop(*bin_cols)
        probability = (
            sigmoid(PROBABILITY_COL)
            if self.adds_log_odds
            else clip(PROBABILITY_COL, 0.0, 1.0)
        )
        return with_columns(scored_df, {PROBABILITY_COL: probability})


class TreeFitSpec(NamedTuple):
    """An ensemble to train with `fold` held out, and the candidates that share it as (number of trees, index)."""

    settings: tuple
    fold: int
    candidates: list[tuple[int, int]]

    @property
    def n_trees(self) -> int:
        return self.candidates[-1][0]

    def running_sums(
        self, predictions: Iterator[np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate with the sum of its trees' `predictions`, which ranks cells as the probability does."""
        scores, n_added = 0.0, 0
        for n_trees, candidate in self.candidates:
            scores = sum(islice(predictions, n_trees - n_added), scores)
            n_added = n_trees
            yield candidate, scores


@dataclass(frozen=True)
class Shards:
    """A materialized table of the packed `cells` of each `shard`. `by_row` is set if all input rows fit in one shard."""

    table: DataFrame
    n_shards: int
    n_features: int
    n_folds: int
    by_row: bool

    @classmethod
    def deal(
        cls,
        binned_df: DataFrame,
        bin_cols: list[str],
        n_folds: int,
        rows_per_shard: int,
    ) -> "Shards":
        """Count the rows in each cell by fold and label, then hash-partition the cells into shards."""
        count_exprs = {
            f"n_{fold}_{label}": f"count_if({FOLD} = {fold} AND {LABEL_COL} = {label})"
            for fold in range(n_folds)
            for label in (0, 1)
        }
        key_hex = ", ".join(
            f"lpad(hex({quote(column)}), 2, '0')" for column in bin_cols
        )
        counts_hex = ", ".join(
            f"lpad(hex({column}), 16, '0')" for column in count_exprs
        )
        counts_df = aggregate(binned_df, bin_cols, n="count(*)", **count_exprs)
        cells_df = materialize(
            counts_df.selectExpr(f"unhex(concat({key_hex}, {counts_hex})) AS cell", "n")
        )
        n_cells, n_rows = aggregate(
            cells_df, [], n_cells="count(*)", n_rows="sum(n)"
        ).first()
        n_shards = math.ceil(n_cells / rows_per_shard)
        n_tasks = min(
            n_shards,
            int(binned_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        sharded_df = cells_df.selectExpr(
            f"pmod(xxhash64(cell), {n_shards}) AS shard", "cell"
        ).repartition(n_tasks, "shard")
        table = materialize(aggregate(sharded_df, ["shard"], cells="listagg(cell)"))
        return cls(table, n_shards, len(bin_cols), n_folds, n_rows <= rows_per_shard)

    def one_by_one(self) -> RDD:
        """Return an RDD with one unpacked `Shard` per element."""
        shape = self.n_features, self.n_folds
        return self.table.rdd.map(
            lambda row: Shard.unpack(row.shard, [row.cells], *shape)
        )

    def run_tasks(
        self, task_fn: Callable[[Shard, Any], Iterable], tasks: Sequence
    ) -> RDD:
        """Apply `task_fn` to the merged shards once for each of `tasks`. Every task reads the materialized table."""
        shape = (self.n_features, self.n_folds)
        by_row = self.by_row

        def unpack(rows: Iterator[Row]) -> list[Shard]:
            cells = Shard.unpack(0, (row.cells for row in rows), *shape)
            return [cells.row_by_row() if by_row else cells]

        merged_rdd = self.table.coalesce(1).rdd.mapPartitions(unpack)
        return merged_rdd.cartesian(
            merged_rdd.context.parallelize(tasks, len(tasks))
        ).flatMap(lambda pair: task_fn(*pair))


@dataclass(frozen=True)
class TreeFamily(ModelFamily):
    """A tree ensemble that splits on at most `n_bins` bins per feature, with edges at exact quantiles of all rows.

    For each fold, every candidate is trained on all other rows and evaluated on the whole fold. The count table has
    one row per cell and is partitioned into shards of about `rows_per_shard`. A task holds at most `max_shards` shards:
    up to that size each fit is one task, and beyond it each tree level is a job that aggregates per-shard histograms.
    Results depend on the data and the seed, but not on partitioning or core count. Candidates that differ only in
    their number of trees share one fit.
    """

    adds_log_odds: ClassVar[bool]
    has_independent_trees: ClassVar[bool]
    n_bins: int = 32
    rows_per_shard: int = 100_000
    max_shards: int = 20

    def __post_init__(self) -> None:
        super().__post_init__()
        if not 2 <= self.n_bins <= MAX_BINS:
            raise ValueError(f"Trees need from 2 to {MAX_BINS} bins")

    @abstractmethod
    def settings(self, candidate: Candidate, n_features: int) -> tuple:
        """Return the hyperparameters that determine how a candidate's trees are grown."""

    @abstractmethod
    def grow(
        self,
        settings: tuple,
        cases: Cases,
        eval_indices: np.ndarray,
        rng: Generator,
        include_out_of_bag: bool = False,
    ) -> Iterator[TreeWithScores]:
        """Yield trees indefinitely, each with its predictions for the cells at `eval_indices`.

        With `include_out_of_bag`, leaf values also include the rows that were not sampled for the tree.
        """

    @abstractmethod
    def grow_pooled(
        self, settings: tuple, n_trees: int, shards: RDD, n_features: int, seed: int
    ) -> list[Tree]:
        """Distributed version of `grow` over `shards` of (number, cases). Leaf values include out-of-bag rows."""

    @abstractmethod
    def tree_weight(self, n_trees: int) -> float:
        """Return the weight of each tree in an ensemble of `n_trees`."""

    def shared_fits(self, n_features: int) -> dict[tuple, list[int]]:
        """Group candidate indices by their settings. Each group shares one fit."""
        indices_by_settings = defaultdict(list)
        for index, candidate in enumerate(self.candidates):
            indices_by_settings[self.settings(candidate, n_features)].append(index)
        return indices_by_settings

    def search(
        self, train: DataFrame, features: Sequence[str], n_folds: int, seed: int
    ) -> SearchResult:
        distribute_package(train.sparkSession)
        quantiles = equal_frequency_boundaries(train, features, self.n_bins)
        binner = OrderedBins(
            {feature: _bin_edges(quantiles[feature]) for feature in features}
        )
        bin_cols = [_TEMP_COLUMN_PREFIX + feature for feature in features]
        shards = Shards.deal(
            binner.transform(train), bin_cols, n_folds, self.rows_per_shard
        )
        is_pooled = shards.n_shards > self.max_shards
        validate, refit = (
            (self._validate_pooled, self._refit_pooled)
            if is_pooled
            else (self.validate, self._refit)
        )

        trials, best_index = self._judge(validate(shards, seed), n_folds)
        trees = materialize(refit(shards, self.candidates[best_index], seed))
        ensemble = TreeEnsemble(list(features), trees, self.adds_log_odds)
        return SearchResult(
            trials, trials[best_index], PipelineModel([binner, ensemble])
        )

    def fits(self, shards: Shards) -> list[TreeFitSpec]:
        """Return all fits of a search, largest ensembles first to avoid straggler tasks."""
        fits = [
            TreeFitSpec(
                settings,
                fold,
                sorted(
                    (self.candidates[index][N_TREES_PARAM], index)
                    for index in candidates
                ),
            )
            for settings, candidates in self.shared_fits(shards.n_features).items()
            for fold in range(shards.n_folds)
        ]
        return sorted(fits, key=lambda fit: -fit.n_trees)

    def validate(self, shards: Shards, seed: int) -> FoldScores:
        """Cross-validate every candidate, in tasks that each hold the counts of all cells."""

        def score(
            cells: Shard, fit: TreeFitSpec
        ) -> Iterator[tuple[tuple[int, int], float | None]]:
            eval_indices, counts = cells.held_out(fit.fold)
            rng = np.random.default_rng([seed, 0, 1 + fit.fold])
            tree_iter = self.grow(
                fit.settings, cells.without(fit.fold), eval_indices, rng
            )
            for candidate, scores in fit.running_sums(
                predictions for _, predictions in tree_iter
            ):
                yield (candidate, fit.fold), cell_roc_auc(scores, counts)

        return dict(shards.run_tasks(score, self.fits(shards)).collect())

    def _refit(self, shards: Shards, candidate: Candidate, seed: int) -> DataFrame:
        """Refit `candidate` on all rows. Independent trees are trained in parallel across tasks."""
        settings = self.settings(candidate, shards.n_features)
        n_trees = candidate[N_TREES_PARAM]
        n_partitions = (
            min(shards.n_shards, n_trees) if self.has_independent_trees else 1
        )
        include_out_of_bag = not shards.by_row

        def grow_partition(cells: Shard, partition_id: int) -> Iterator[tuple]:
            rng = np.random.default_rng([seed, partition_id, 0])
            tree_iter = self.grow(
                settings, cells.without(None), np.arange(0), rng, include_out_of_bag
            )
            for tree_no, (tree, _) in zip(
                range(partition_id, n_trees, n_partitions), tree_iter
            ):
                yield self._tree_row(n_trees, (tree_no, tree))

        return shards.run_tasks(grow_partition, range(n_partitions)).toDF(_TREE_DDL)

    def _validate_pooled(self, shards: Shards, seed: int) -> FoldScores:
        def score(fit: TreeFitSpec) -> FoldScores:
            trees = self._pooled_trees(
                shards, fit.settings, fit.n_trees, fit.fold, seed
            )
            held_out_rdd = shards.one_by_one().flatMap(
                partial(_held_out_scores, fit, trees)
            )
            counts_df = held_out_rdd.toDF(
                f"candidate long, {PROBABILITY_COL} double, neg long, pos long"
            )
            return {
                (row.candidate, fit.fold): row.roc_auc
                for row in weighted_roc_auc(counts_df, "candidate").collect()
            }

        scores = run_concurrently(
            shards.table.sparkSession,
            [partial(score, fit) for fit in self.fits(shards)],
        )
        return {key: auc for fit_scores in scores for key, auc in fit_scores.items()}

    def _refit_pooled(
        self, shards: Shards, candidate: Candidate, seed: int
    ) -> DataFrame:
        trees = self._pooled_trees(
            shards,
            self.settings(candidate, shards.n_features),
            candidate[N_TREES_PARAM],
            None,
            seed,
        )
        indexed_trees = shards.table.sparkSession.sparkContext.parallelize(
            list(enumerate(trees))
        )
        return indexed_trees.map(partial(self._tree_row, len(trees))).toDF(_TREE_DDL)

    def _pooled_trees(
        self, shards: Shards, settings: tuple, n_trees: int, fold: int | None, seed: int
    ) -> list[Tree]:
        train_rdd = shards.one_by_one().map(
            lambda shard: (shard.number, shard.without(fold))
        )
        train_rdd.persist(StorageLevel.MEMORY_AND_DISK)
        trees = self.grow_pooled(settings, n_trees, train_rdd, shards.n_features, seed)
        train_rdd.unpersist()
        return trees

    def _tree_row(self, n_trees: int, indexed_tree: tuple[int, Tree]) -> tuple:
        tree_no, tree = indexed_tree
        return tree_no, *(
            nodes.tolist()
            for nodes in tree._replace(value=self.tree_weight(n_trees) * tree.value)
        )


def _held_out_scores(
    fit: TreeFitSpec, trees: list[Tree], shard: Shard
) -> Iterator[tuple[int, float, int, int]]:
    eval_indices, counts = shard.held_out(fit.fold)
    bins = shard.bins.take(eval_indices, axis=1)
    for candidate, scores in fit.running_sums(tree.predict(bins) for tree in trees):
        yield from zip(repeat(candidate), scores.tolist(), *counts.tolist())


def _broadcast_trees(trees_df: DataFrame) -> Broadcast:
    """Collect and broadcast the trees in order. Tree size is bounded by one leaf per combination of bins."""
    distribute_package(trees_df.sparkSession)
    columns = trees_df.toArrow().sort_by("tree_no").select(Tree._fields).columns
    trees = [
        Tree(*(nodes.values.to_numpy() for nodes in tree)) for tree in zip(*columns)
    ]
    return trees_df.sparkSession.sparkContext.broadcast(trees)


def _bin_edges(quantiles: list[float]) -> list[float]:
    """Return bin edges at the quantiles. A value that spans several quantiles gets its own bin."""
    upper_edges = {
        math.nextafter(value, math.inf)
        for value, n in Counter(quantiles).items()
        if n > 1
    }
    return sorted({*quantiles, *upper_edges})
