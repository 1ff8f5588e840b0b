"""One regression tree on binned features, grown level by level from histograms inside a task."""

from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np

MAX_BINS = 256

_MIN_GAIN = 1e-9
_MAX_INACTIVE_ROW_FRACTION = 0.15
# In a level this small, trying everything at once takes less time than choosing what to try.
_FEW_NODES, _FEW_ROWS = 96, 10_000

# For each node the number of its best (feature, bin), and whether it splits there.
Splits = tuple[np.ndarray, np.ndarray]


class TreeParams(NamedTuple):
    """When a node may split. `penalty` is added to every weight that divides, which shrinks small leaves."""

    max_depth: int | None
    min_split_weight: float
    min_leaf_weight: float
    features_per_split: int
    penalty: float = 1e-12


class Tree(NamedTuple):
    """Nodes in level order. A row goes to `left` if its `feature` is in `last_bin` or below, else to `left + 1`.

    A leaf sends every row to itself.
    """

    feature: np.ndarray
    last_bin: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """The leaf value for each row of `bins`, which is laid out as (feature, row)."""
        return self.value[self.leaves(bins)]

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """The node in which each row of `bins` ends."""
        rows = np.arange(bins.shape[1])
        nodes = np.zeros_like(rows)
        starts = self.feature * len(rows)
        flat = bins.ravel()
        while True:
            children = self.left[nodes] + (
                flat[starts[nodes] + rows] > self.last_bin[nodes]
            )
            if np.array_equal(children, nodes):
                return nodes
            nodes = children


class TreeLevel(NamedTuple):
    """The rows that have reached one depth, the `nodes` that they are in, and each node's `totals` of their `values`.

    `bins` holds all rows, laid out as (row, feature), and `rows` says where in its flat form each of these begins.
    Target and weight are the two parts of a complex number, so that one pass adds up both. Rows that have already
    ended in a leaf wait in a spare node after the last, until there are enough of them to be worth taking out.
    """

    bins: np.ndarray
    n_bins: int
    rows: np.ndarray
    values: np.ndarray
    nodes: np.ndarray
    totals: np.ndarray


class GrownTree(NamedTuple):
    """A tree, the leaf in which each of its rows ended, and the weights of its nodes level by level."""

    tree: Tree
    leaves: np.ndarray
    level_weights: list[np.ndarray]

    def pruned_values(self, growth: TreeParams) -> np.ndarray:
        """What the rows of each node would get if the tree had kept to the depth and split size of `growth`."""
        values = self.tree.value.copy()
        is_cut_off = False
        first = 0
        for depth, weights in enumerate(self.level_weights):
            end = first + len(weights)
            parents = np.flatnonzero(self.tree.left[first:end] >= end)
            stops = (
                is_cut_off
                | (weights < growth.min_split_weight)
                | (depth == growth.max_depth)
            )
            is_cut_off = stops[parents].repeat(2)
            np.copyto(
                values[end : end + len(is_cut_off)],
                values[first + parents].repeat(2),
                where=is_cut_off,
            )
            first = end
        return values


def grow_tree(
    bins: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    growth: TreeParams,
    random: np.random.Generator,
) -> Tree:
    """A tree whose leaves hold the sum of their `targets` over the sum of their `weights`.

    With weighted 0/1 labels that is the share of class 1, and splits are those of the Gini criterion. With the
    residuals and curvatures of a loss it is a Newton step.
    """
    return grow_tree_with_assignments(
        bins, targets, weights, growth, random, find_best_splits
    ).tree


def grow_tree_with_assignments(
    bins: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    growth: TreeParams,
    random: np.random.Generator,
    find_cuts: Callable[[TreeLevel, TreeParams, np.random.Generator], Splits],
) -> GrownTree:
    """The tree of `grow_tree`, with where its rows went."""
    (n_features, n_rows), n_bins = bins.shape, int(bins.max(initial=0)) + 1
    # With a row's bins side by side, `rows` can be thinned out without copying them.
    bins, rows = np.ascontiguousarray(bins.T), np.arange(0, bins.size, n_features)
    nodes = np.zeros(n_rows, np.intp)
    leaves = np.empty(n_rows, np.intp)
    values = np.empty(n_rows, complex)
    values.real, values.imag = targets, weights
    first = 0
    n_nodes = 1
    n_waiting = 0
    levels = []
    level_weights = []
    for depth in count():
        totals = _sum_by_index(nodes, values, n_nodes + 1)[:-1]
        if depth == growth.max_depth:
            best = np.zeros(n_nodes, np.intp)
            splits = np.zeros(n_nodes, bool)
        else:
            best, splits = find_cuts(
                TreeLevel(bins, n_bins, rows, values, nodes, totals), growth, random
            )

        n_children = 2 * int(splits.sum())
        children = np.where(splits, 2 * (np.cumsum(splits) - 1), n_children)
        left = first + np.where(splits, n_nodes + children, np.arange(n_nodes))
        feature = best // n_bins
        last_bin = np.where(splits, best - feature * n_bins, MAX_BINS)
        levels.append(
            (feature, last_bin, left, totals.real / (totals.imag + growth.penalty))
        )
        level_weights.append(totals.imag)
        if not splits.all():
            ended = np.flatnonzero(np.append(~splits, False)[nodes])
            leaves[rows[ended] // n_features] = first + nodes[ended]
            n_waiting += len(ended)
        if not n_children:
            return GrownTree(
                Tree(*map(np.concatenate, zip(*levels))), leaves, level_weights
            )
        if n_waiting > _MAX_INACTIVE_ROW_FRACTION * len(rows):
            going_on = np.flatnonzero(np.append(splits, False)[nodes])
            n_waiting = 0
            rows = rows[going_on]
            nodes = nodes[going_on]
            values = values[going_on]
        places = np.append(feature, 0)[nodes]
        places += rows
        goes_right = (
            bins.ravel()[places]
            > np.append(last_bin, MAX_BINS).astype(np.uint16)[nodes]
        )
        nodes = np.append(children, n_children)[nodes]
        nodes += goes_right
        first, n_nodes = first + n_nodes, n_children


def find_best_splits(
    level: TreeLevel, growth: TreeParams, random: np.random.Generator
) -> Splits:
    """Try every bin of every feature in every node."""
    n_nodes, n_bins, bins = len(level.totals), level.n_bins, level.bins
    if len(level.rows) < len(bins):
        bins = bins.take(level.rows // bins.shape[1], axis=0)
    starts = level.nodes * n_bins
    sums = [
        _sum_by_index(starts + own, level.values, (n_nodes + 1) * n_bins).reshape(
            -1, n_bins
        )[:-1]
        for own in bins.T
    ]
    to_the_left = np.stack(sums, axis=1).cumsum(axis=2)
    gains = split_gains(to_the_left.real, to_the_left.imag, growth, random).reshape(
        n_nodes, -1
    )
    return gains.argmax(axis=1), gains.any(axis=1) & (
        level.totals.imag >= growth.min_split_weight
    )


def find_best_classification_splits(
    level: TreeLevel, growth: TreeParams, random: np.random.Generator
) -> Splits:
    """`best_cuts` for weighted 0/1 labels, at a cost that suits deep trees with their many small nodes.

    Only nodes with both classes are tried, and their features in the order drawn until enough of them can split.
    """
    bins, n_bins, rows, values, nodes, totals = level
    n_nodes, n_features = len(totals), bins.shape[1]
    if n_nodes <= _FEW_NODES and len(rows) <= _FEW_ROWS:
        return find_best_splits(level, growth, random)
    is_drawn = growth.features_per_split < n_features
    draws = (
        random.random((n_nodes, n_features))
        if is_drawn
        else np.zeros((n_nodes, n_features))
    )
    least_weight = max(growth.min_split_weight, 2 * growth.min_leaf_weight)
    is_open = (
        (0 < totals.real) & (totals.real < totals.imag) & (totals.imag >= least_weight)
    )
    if len(rows) < n_nodes * n_bins:
        is_open &= np.bincount(nodes, minlength=n_nodes)[:n_nodes] > 1
    n_wanted = np.append(growth.features_per_split * is_open, 0)
    best = np.zeros(n_nodes, np.intp)
    best_gains = np.zeros(n_nodes)
    for turn in range(n_features):
        if not len(tried := np.flatnonzero(n_wanted > 0)):
            break
        if turn >= growth.features_per_split:
            kept = np.flatnonzero((n_wanted > 0)[nodes])
            rows = rows[kept]
            nodes = nodes[kept]
            values = values[kept]
        drawn = draws.take(tried, axis=0).argmin(axis=1)
        draws.ravel()[tried * n_features + drawn] = np.inf
        # The rows of all other nodes are summed up in one spare node.
        features = np.zeros(n_nodes + 1, np.intp)
        starts = np.full(n_nodes + 1, len(tried) * n_bins)
        features[tried], starts[tried] = drawn, np.arange(
            0, len(tried) * n_bins, n_bins
        )
        own_bins, places = features[nodes], starts[nodes]
        own_bins += rows
        places += bins.ravel()[own_bins]
        found, last_bins, gains = _find_best_nonempty_bins(
            places, values, totals[tried], n_bins, growth
        )
        found, cuts = tried[found], drawn[found] * n_bins + last_bins
        so_far = best_gains[found]
        wins = np.flatnonzero(
            (gains > so_far) | ((gains == so_far) & (cuts < best[found]))
        )
        best[found[wins]], best_gains[found[wins]] = cuts[wins], gains[wins]
        n_wanted[found] -= 1
    return best, best_gains > 0


def _find_best_nonempty_bins(
    places: np.ndarray,
    values: np.ndarray,
    totals: np.ndarray,
    n_bins: int,
    growth: TreeParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes that can split, with their first best bin and its gain. `places` number each row's (node, bin)."""
    size = (len(totals) + 1) * n_bins
    if size < len(places) // 2:
        sums = _sum_by_index(places, values, size)
        filled = np.flatnonzero(sums.imag[:-n_bins] > 0)
        sums = sums[filled]
    else:
        is_filled = np.zeros(size, bool)
        numbers = np.empty(size, np.int32)
        is_filled[places] = True
        filled = np.flatnonzero(is_filled[:-n_bins])
        numbers[filled], numbers[-n_bins:] = np.arange(
            len(filled), dtype=np.int32
        ), len(filled)
        sums = _sum_by_index(numbers[places], values, len(filled) + 1)[:-1]
    nodes = filled // n_bins
    # Nothing lies to the right of a node's last filled bin.
    inner = np.flatnonzero(nodes[:-1] == nodes[1:])
    nodes = nodes[inner]
    left = np.cumsum(sums)[inner] - (np.cumsum(totals) - totals)[nodes]
    whole = totals[nodes]
    gains = _compute_gains(left.real, left.imag, whole.real, whole.imag, growth)
    highest = np.full(len(totals), _MIN_GAIN)
    np.maximum.at(highest, nodes, gains)
    leaders = np.flatnonzero(gains == highest[nodes])
    leaders = leaders[np.diff(nodes[leaders], prepend=-1) > 0]
    return (
        nodes[leaders],
        filled[inner[leaders]] - nodes[leaders] * n_bins,
        gains[leaders],
    )


def split_gains(
    target: np.ndarray,
    weight: np.ndarray,
    growth: TreeParams,
    random: np.random.Generator,
) -> np.ndarray:
    """The gain of cutting after each (node, feature, bin), from the sums up to there; 0 where that is not allowed."""
    gains = _compute_gains(target, weight, target[:, :, -1:], weight[:, :, -1:], growth)
    if growth.features_per_split < gains.shape[1]:
        # Features that cannot split the node are drawn last.
        draws = random.random(gains.shape[:2]) - gains.any(axis=2)
        gains *= (draws < np.sort(draws, axis=1)[:, [growth.features_per_split]])[
            :, :, None
        ]
    return gains


def _compute_gains(
    target: np.ndarray,
    weight: np.ndarray,
    all_targets: np.ndarray,
    all_weights: np.ndarray,
    growth: TreeParams,
) -> np.ndarray:
    def fit(targets: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return targets * targets / (weights + growth.penalty)

    other_weight = all_weights - weight
    gains = (
        fit(target, weight)
        + fit(all_targets - target, other_weight)
        - fit(all_targets, all_weights)
    )
    gains *= (gains > _MIN_GAIN) & (
        np.minimum(weight, other_weight) >= growth.min_leaf_weight
    )
    return gains


def _sum_by_index(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, complex)
    np.add.at(sums, places, values)
    return sums
