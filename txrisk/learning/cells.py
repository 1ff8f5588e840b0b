"""Training row counts per cell (a combination of feature bins). Rows in a cell are indistinguishable to a tree."""

from collections.abc import Iterable
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
from numpy.random import Generator

# For row counts below _TABULATED_COUNTS, binomial samples come from a quantile lookup table, which is faster.
_TABULATED_COUNTS = 256
_N_QUANTILES = 2**12


class Cases:
    """Binned training data, with `bins` of shape (feature, cell) and row `counts` of shape (label, cell)."""

    def __init__(self, bins: np.ndarray, counts: np.ndarray):
        self.bins = bins
        self.counts = counts
        self._are_single_rows = counts.sum(axis=0).max(initial=0) <= 1
        self._merged: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}

    def bootstrap(self, rng: Generator) -> np.ndarray:
        """Return the `counts` of a bootstrap sample: the same number of rows, drawn with replacement."""
        n_rows = self._sizes.sum()
        if self._are_single_rows:
            return self._as_counts(
                np.bincount(rng.choice(n_rows, n_rows), minlength=n_rows)
            )
        return self._as_counts(rng.multinomial(n_rows, self._sizes / n_rows))

    def subsample(self, rng: Generator, share: float) -> np.ndarray:
        """Return the `counts` of a Bernoulli sample that keeps each row with probability `share`."""
        if self._are_single_rows:
            return self._as_counts(rng.random(len(self._sizes)) < share)
        offsets, large_indices = self._table_places
        quantiles = rng.bit_generator.random_raw(len(offsets) // 4 + 1).view(np.uint16)[
            : len(offsets)
        ]
        sampled_counts = (
            _binomial_quantiles(share)
            .ravel()[offsets + (quantiles & (_N_QUANTILES - 1))]
            .astype(float)
        )
        sampled_counts[large_indices] = rng.binomial(self._sizes[large_indices], share)
        return self._as_counts(sampled_counts)

    def merged(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge cells that are identical on `features`, returning the merged bins and each cell's index into them."""
        if self._are_single_rows:
            return self.bins[features], np.arange(self.bins.shape[1])
        sorted_features = sorted(features)
        if (key := tuple(sorted_features)) not in self._merged:
            order = np.lexsort(self.bins[sorted_features])
            bins = self.bins[sorted_features].take(order, axis=1)
            is_first = np.append(True, (bins[:, 1:] != bins[:, :-1]).any(axis=0))
            inverse_indices = np.empty_like(order)
            inverse_indices[order] = np.cumsum(is_first) - 1
            self._merged[key] = bins.compress(is_first, axis=1), inverse_indices
        bins, inverse_indices = self._merged[key]
        return bins[np.searchsorted(sorted_features, features)], inverse_indices

    @cached_property
    def _filled(self) -> np.ndarray:
        cells, labels = np.nonzero(self.counts.T)
        return labels * self.counts.shape[1] + cells

    @cached_property
    def _sizes(self) -> np.ndarray:
        return self.counts.take(self._filled)

    @cached_property
    def _table_places(self) -> tuple[np.ndarray, np.ndarray]:
        is_large = self._sizes >= _TABULATED_COUNTS
        return _N_QUANTILES * np.where(is_large, 0, self._sizes), np.flatnonzero(
            is_large
        )

    def _as_counts(self, sampled_counts: np.ndarray) -> np.ndarray:
        counts = np.zeros(self.counts.size)
        counts[self._filled] = sampled_counts
        return counts.reshape(self.counts.shape)


class Shard(NamedTuple):
    """A subset of the cells, with `bins` of shape (feature, cell) and `counts` of shape (fold, label, cell)."""

    number: int
    bins: np.ndarray
    counts: np.ndarray

    @classmethod
    def unpack(
        cls, shard_id: int, chunks: Iterable[bytes], n_features: int, n_folds: int
    ) -> "Shard":
        """Deserialize `chunks` into cells sorted by bins. Each cell uses one byte per bin index and eight per count."""
        cells = np.frombuffer(
            b"".join(chunks),
            [("bins", "u1", (n_features,)), ("counts", ">i8", (n_folds, 2))],
        )
        order = np.lexsort(cells["bins"].T[::-1])
        counts = cells["counts"].astype(np.min_scalar_type(cells["counts"].max()))
        return cls(
            shard_id,
            cells["bins"][order].T.copy(),
            counts[order].transpose(1, 2, 0).copy(),
        )

    def row_by_row(self) -> "Shard":
        """Expand the shard to one cell per row."""
        nonzero_indices = np.nonzero(self.counts.T)
        cells, labels, folds = np.repeat(
            nonzero_indices, self.counts.T[nonzero_indices], axis=1
        )
        counts = np.zeros((*self.counts.shape[:2], len(cells)), np.uint8)
        counts[folds, labels, np.arange(len(cells))] = 1
        return Shard(self.number, self.bins.take(cells, axis=1), counts)

    def held_out(self, fold: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the cells with rows in `fold`, and that fold's counts with shape (label, cell)."""
        cells = np.flatnonzero(self.counts[fold].any(axis=0))
        return cells, self.counts[fold].take(cells, axis=1)

    def without(self, fold: int | None) -> Cases:
        """Return all cells, with counts summed over every fold except `fold`."""
        counts = self.counts if fold is None else np.delete(self.counts, fold, axis=0)
        return Cases(self.bins, counts.sum(axis=0, dtype=np.int64))


def cell_roc_auc(scores: np.ndarray, counts: np.ndarray) -> float | None:
    """Compute the exact ROC-AUC from cell scores and `counts` of shape (label, cell), or None if a class is absent."""
    ranks = np.unique(scores, return_inverse=True)[1]
    negatives, positives = (np.bincount(ranks, label_counts) for label_counts in counts)
    n_pairs = positives.sum() * negatives.sum()
    return (
        float((positives * (np.cumsum(negatives) - negatives / 2)).sum() / n_pairs)
        if n_pairs
        else None
    )


@cache
def _binomial_quantiles(share: float) -> np.ndarray:
    """Build a lookup table of evenly spaced Binomial(n, `share`) quantiles, with shape (n, quantile)."""
    pmf, table = np.ones(1), []
    for _ in range(_TABULATED_COUNTS):
        table.append(
            np.searchsorted(
                np.cumsum(pmf), (np.arange(_N_QUANTILES) + 0.5) / _N_QUANTILES
            )
        )
        pmf = np.convolve(pmf, [1 - share, share])
    return np.array(table, np.uint8)
