"""Distributed tree training across all shards, with one Spark job aggregating the histograms of each tree level."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark import RDD

from txrisk.learning.decision_tree import MAX_BINS, TreeParams, Tree, split_gains

# Accumulate sums as fixed-point integers so that results do not depend on the reduction order.
_FIXED_POINT_SCALE = 2**20
# Partition wide levels into blocks of nodes so that no task has to aggregate an entire level.
_NODES_PER_BLOCK = 256

# Sparse histogram of a block: flat indices of its non-empty (node, feature, bin) cells, and sums shaped (statistic, cell).
_Histogram = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class DistributedTreeGrower:
    """Distributed equivalent of running `grow_tree` on the combined rows of all shards.

    Given a shard and a tree index, `draw` returns the bins and four values per row: the targets and weights used to
    select splits, and those used to compute leaf values. It is called repeatedly and must be deterministic.
    """

    draw: Callable[[Any, int], tuple[np.ndarray, list[np.ndarray]]]
    growth: TreeParams
    n_features: int
    n_bins: int
    seed: int

    def grow(self, shards: RDD, tree_nos: Iterable[int]) -> list[Tree]:
        """Grow the trees with the given indices together, using one Spark job per level."""
        trees = {tree_no: _make_leaf_nodes(0, np.zeros(1)) for tree_no in tree_nos}
        level_starts, depth = dict.fromkeys(trees, 0), 0
        while level_starts:
            active_trees = {
                tree_no: (trees[tree_no], level_start)
                for tree_no, level_start in level_starts.items()
            }
            splits_by_tree = defaultdict(list)
            for (tree_no, _), block_splits in sorted(
                self._split_level(shards, active_trees, depth)
            ):
                splits_by_tree[tree_no].append(block_splits)
            level_starts, depth = {}, depth + 1
            for tree_no, (tree, level_start) in active_trees.items():
                trees[tree_no] = self._extend(
                    tree,
                    level_start,
                    *map(np.concatenate, zip(*splits_by_tree[tree_no]))
                )
                if (
                    len(trees[tree_no].left) > len(tree.left)
                    and depth != self.growth.max_depth
                ):
                    level_starts[tree_no] = len(tree.left)
        return list(trees.values())

    def _split_level(
        self, shards: RDD, active_trees: dict[int, tuple[Tree, int]], depth: int
    ) -> list[tuple]:
        histograms = shards.flatMap(partial(self._histograms, active_trees))
        select_splits = partial(self._choose, depth)
        (tree_no, (tree, level_start)), *other_trees = active_trees.items()
        if other_trees or len(tree.left) - level_start > _NODES_PER_BLOCK:
            return (
                histograms.reduceByKey(_merge_histograms, shards.getNumPartitions())
                .map(select_splits)
                .collect()
            )
        # Reduce a single block to the driver to avoid a shuffle.
        return [
            select_splits(((tree_no, 0), histograms.values().reduce(_merge_histograms)))
        ]

    def _histograms(
        self, active_trees: dict[int, tuple[Tree, int]], shard: Any
    ) -> Iterator[tuple[tuple, _Histogram]]:
        cells_per_node = self.n_features * self.n_bins
        for tree_no, (tree, level_start) in active_trees.items():
            bins, values = self.draw(shard, tree_no)
            nodes = tree.leaves(bins) - level_start
            rows = np.flatnonzero(nodes >= 0)
            is_present = np.bincount(nodes[rows]) > 0
            node_offsets = cells_per_node * (np.cumsum(is_present) - 1)[nodes[rows]]
            flat_indices = (
                node_offsets
                + self.n_bins * np.arange(self.n_features)[:, None]
                + bins.take(rows, axis=1)
            ).ravel()
            non_empty = np.flatnonzero(np.bincount(flat_indices))
            sums = np.array(
                [
                    np.bincount(flat_indices, np.tile(value[rows], self.n_features))[
                        non_empty
                    ]
                    for value in values
                ]
            )
            scaled_sums = np.rint(_FIXED_POINT_SCALE * sums).astype(np.int64)
            level_indices = (
                cells_per_node * np.flatnonzero(is_present)[non_empty // cells_per_node]
                + non_empty % cells_per_node
            )
            blocks, cells = np.divmod(level_indices, cells_per_node * _NODES_PER_BLOCK)
            for block, start, size in zip(
                *np.unique(blocks, return_index=True, return_counts=True)
            ):
                yield (tree_no, int(block)), (
                    cells[start : start + size],
                    scaled_sums[:, start : start + size],
                )

    def _choose(self, depth: int, block: tuple[tuple, _Histogram]) -> tuple:
        """Return the block's key with each node's best split, split flag and value, followed by the child values."""
        key, (cells, scaled_sums) = block
        cells_per_node = self.n_features * self.n_bins
        n_nodes = cells[-1] // cells_per_node + 1
        sums = np.zeros((len(scaled_sums), n_nodes * cells_per_node))
        sums[:, cells] = scaled_sums / _FIXED_POINT_SCALE
        cumulative_sums = sums.reshape(
            -1, n_nodes, self.n_features, self.n_bins
        ).cumsum(axis=3)
        rng = np.random.default_rng([self.seed, *key, 1 + depth])
        gains = split_gains(*cumulative_sums[:2], self.growth, rng).reshape(n_nodes, -1)
        best_splits = gains.argmax(axis=1)
        totals = cumulative_sums[:, :, 0, -1]
        should_split = (
            gains.any(axis=1)
            & (totals[1] >= self.growth.min_split_weight)
            & (depth != self.growth.max_depth)
        )
        left_sums = cumulative_sums.reshape(-1, n_nodes, cells_per_node)[
            :, np.arange(n_nodes), best_splits
        ]
        node_values, *child_values = (
            stats[2] / (stats[3] + self.growth.penalty)
            for stats in (totals, left_sums, totals - left_sums)
        )
        return key, (
            best_splits,
            should_split,
            node_values,
            np.column_stack(child_values)[should_split].ravel(),
        )

    def _extend(
        self,
        tree: Tree,
        first: int,
        best_splits: np.ndarray,
        should_split: np.ndarray,
        values: np.ndarray,
        child_values: np.ndarray,
    ) -> Tree:
        """Return `tree` with the selected splits applied to the nodes from index `first` onwards."""
        n_nodes = len(tree.left)
        feature, split_bin = np.divmod(best_splits, self.n_bins)
        left = np.where(
            should_split,
            n_nodes + 2 * (np.cumsum(should_split) - 1),
            np.arange(first, n_nodes),
        )
        level = Tree(feature, np.where(should_split, split_bin, MAX_BINS), left, values)
        return Tree(
            *map(
                np.concatenate,
                zip(
                    (field[:first] for field in tree),
                    level,
                    _make_leaf_nodes(n_nodes, child_values),
                ),
            )
        )


def _make_leaf_nodes(first: int, values: np.ndarray) -> Tree:
    nodes = first + np.arange(len(values))
    return Tree(np.zeros_like(nodes), np.full_like(nodes, MAX_BINS), nodes, values)


def _merge_histograms(first: _Histogram, second: _Histogram) -> _Histogram:
    merged_cells = np.union1d(first[0], second[0])
    merged_sums = np.zeros((len(first[1]), len(merged_cells)), np.int64)
    for cells, scaled_sums in (first, second):
        merged_sums[:, np.searchsorted(merged_cells, cells)] += scaled_sums
    return merged_cells, merged_sums
