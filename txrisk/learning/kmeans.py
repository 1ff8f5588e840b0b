"""K-means with multiple restarts that share every pass over the data.

Ten runs of MLlib's `KMeans` would scan the table on the order of a hundred times. Here each restart is
initialised on a small weighted sample, and each distributed pass updates the centroids of all restarts at once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from txrisk import defaults
from txrisk.errors import ValidationError
from txrisk.frames import aggregate, require_columns, with_columns
from txrisk.functions.numeric import number_or_zero, squared_distance
from txrisk.functions.sql import literal, quote
from txrisk.schema import ACCOUNT_ID_COL, CLUSTER_COL, RFM_FEATURES
from txrisk.stages.base import Learner, Step
from txrisk.stages.scaling import Scaler

_INIT_TRIALS = 4
_INIT_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 1e-20


@dataclass(eq=False)
class SegmenterModel(Step):
    """Adds the `cluster_id` of the nearest centroid. `centers` are in standardised units."""

    columns: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    centers: Sequence[Sequence[float]]
    sizes: Sequence[int]
    inertia: float
    seed: int

    def standardised(self) -> dict[str, str]:
        """Map each feature column to a SQL expression that standardises it."""
        return dict(
            zip(self.columns, _standardised(self.columns, self.means, self.deviations))
        )

    def nearest(self) -> str:
        """Return a SQL expression for the id of the nearest centroid, breaking ties by lowest id."""
        point = list(self.standardised().values())
        distance_structs = [
            f"struct({squared_distance(point, list(map(literal, center)))} AS distance, {index} AS id)"
            for index, center in enumerate(self.centers)
        ]
        return f"array_min(array({', '.join(distance_structs)})).id"

    def points(self, dataset: DataFrame) -> DataFrame:
        """Assign clusters as `transform` does, and also standardise the feature columns."""
        return with_columns(
            dataset, {**self.standardised(), CLUSTER_COL: self.nearest()}
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_columns(dataset, {CLUSTER_COL: self.nearest()})


class _KMeansSolution(NamedTuple):
    inertia: float
    centers: np.ndarray
    sizes: np.ndarray


@dataclass(eq=False)
class Segmenter(Learner):
    """Standardises `columns` (treating missing values as 0) and keeps the best of `n_starts` k-means runs.

    `key` identifies a row. The result depends on the data and the seed but not on partitioning, and
    clusters are numbered in ascending centroid order. The input is scanned several times, so materialize it.
    Centroids are initialised on a weighted sample of `seeding_rows` rows, then refined on the full dataset.
    """

    k: int = defaults.N_SEGMENTS
    columns: Sequence[str] = RFM_FEATURES
    key: str = ACCOUNT_ID_COL
    n_starts: int = defaults.N_RESTARTS
    seed: int = defaults.SEED
    max_passes: int = 300
    tolerance: float = 1e-5
    seeding_rows: int = 4096

    def _fit(self, dataset: DataFrame) -> SegmenterModel:
        require_columns(dataset, [self.key, *self.columns], "The account table")
        imputed_df = with_columns(
            dataset, {column: number_or_zero(column) for column in self.columns}
        )
        scaler = Scaler(columns=self.columns).fit(imputed_df)
        means = list(scaler.centers.values())
        stddevs = list(scaler.scales.values())
        if None in means:
            raise ValidationError("There are no rows to cluster")
        feature_cols = [f"x{index}" for index in range(len(self.columns))]
        points_df = dataset.selectExpr(
            f"xxhash64({self.seed}L, {quote(self.key)}) AS draw",
            *(
                f"{sql} AS {col}"
                for col, sql in zip(
                    feature_cols, _standardised(self.columns, means, stddevs)
                )
            ),
        )

        sample, weights = _sample_coreset(points_df, feature_cols, self.seeding_rows)
        rng = np.random.default_rng(self.seed)
        center_sets = [
            _init_centers(sample, weights, self.k, rng) for _ in range(self.n_starts)
        ]
        best = self._refine(
            points_df, feature_cols, list(np.unique(center_sets, axis=0))
        )
        order = np.lexsort(best.centers.T[::-1])
        centers = best.centers[order].tolist()
        sizes = best.sizes[order].tolist()
        return SegmenterModel(
            list(self.columns), means, stddevs, centers, sizes, best.inertia, self.seed
        )

    def _refine(
        self,
        points_df: DataFrame,
        feature_cols: list[str],
        center_sets: list[np.ndarray],
    ) -> _KMeansSolution:
        """Run Lloyd iterations on all rows until every restart converges, and return the lowest-inertia solution."""
        solutions = []
        for passes_left in reversed(range(self.max_passes)):
            unconverged = []
            for solution, new_centers in _run_lloyd_iteration(
                points_df, feature_cols, center_sets
            ):
                fills_empty_cluster = (new_centers != solution.centers)[
                    solution.sizes == 0
                ].any()
                if passes_left and (
                    fills_empty_cluster
                    or ((new_centers - solution.centers) ** 2).sum() > self.tolerance
                ):
                    unconverged.append(new_centers)
                else:
                    solutions.append(solution)
            if not (center_sets := unconverged):
                break
        min_inertia = min(solution.inertia for solution in solutions)
        # Floating-point sums vary slightly between runs, so use a tolerance to keep the selection deterministic.
        return next(
            solution
            for solution in solutions
            if solution.inertia <= min_inertia * (1 + 1e-9)
        )


def _standardised(
    columns: Sequence[str], means: Sequence[float], stddevs: Sequence[float]
) -> list[str]:
    return [
        f"(({number_or_zero(c)} - {literal(m)}) / {literal(s)})"
        for c, m, s in zip(columns, means, stddevs)
    ]


def _run_lloyd_iteration(
    points_df: DataFrame, feature_cols: list[str], center_sets: list[np.ndarray]
) -> list[tuple[_KMeansSolution, np.ndarray]]:
    """Evaluate each set of centroids on all points, returning its current solution and its updated centroids."""
    k, n_features = center_sets[0].shape
    exploded_df = points_df.selectExpr(
        *feature_cols,
        f"posexplode({literal([centers.ravel() for centers in center_sets])}) AS (start, c)",
    )
    distances = [
        squared_distance(
            feature_cols, [f"c[{i * n_features + j}]" for j in range(n_features)]
        )
        for i in range(k)
    ]
    assigned_df = exploded_df.selectExpr(
        *feature_cols, "start", f"array({', '.join(distances)}) AS distances"
    ).selectExpr(
        *feature_cols,
        "start",
        "array_min(distances) AS least",
        "array_position(distances, array_min(distances)) - 1 AS cluster",
    )
    cluster_stats = aggregate(
        assigned_df,
        ["start", "cluster"],
        size="count(*)",
        inertia="sum(least)",
        mean=f"array({', '.join(f'avg({col})' for col in feature_cols)})",
        reach="max(least)",
        farthest=f"array({', '.join(f'max_by({col}, least)' for col in feature_cols)})",
    ).collect()

    results = []
    for index, centers in enumerate(center_sets):
        restart_stats = sorted(row for row in cluster_stats if row.start == index)
        new_centers = centers.copy()
        sizes = np.zeros(k, dtype=np.int64)
        for row in restart_stats:
            new_centers[row.cluster], sizes[row.cluster] = row.mean, row.size
        widest_cluster = max(restart_stats, key=lambda row: row.reach)
        if len(restart_stats) < k and widest_cluster.reach > _CONVERGENCE_TOLERANCE:
            new_centers[np.argmin(sizes)] = widest_cluster.farthest
        results.append(
            (
                _KMeansSolution(
                    sum(row.inertia for row in restart_stats), centers, sizes
                ),
                new_centers,
            )
        )
    return results


def _sample_coreset(
    points_df: DataFrame, feature_cols: list[str], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw a fixed-size weighted sample that favours points far from the mean, so a single outlier is not missed.

    This is a lightweight coreset (Bachem, Lucic and Krause, 2018), drawn by priority sampling.
    """
    importance = f"1 + {squared_distance(feature_cols, ['0'] * len(feature_cols))} / {len(feature_cols)}"
    uniform = f"(shiftrightunsigned(draw, 11) + 1) / {2**53}D"
    priority_df = points_df.selectExpr(
        *feature_cols,
        f"{importance} AS importance",
        f"({importance}) / ({uniform}) AS priority",
    )
    top_rows = (
        priority_df.orderBy("priority", ascending=False).limit(size + 1).toArrow()
    )
    threshold = top_rows["priority"][size].as_py() if len(top_rows) > size else 0.0
    sample = top_rows.slice(0, size)
    coordinates = np.column_stack([sample[col].to_numpy() for col in feature_cols])
    return coordinates, np.maximum(1.0, threshold / sample["importance"].to_numpy())


def _init_centers(
    sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return sorted initial centroids, seeded with greedy k-means++ and refined by Lloyd iterations on the sample."""

    def squared_distances_to(centers: np.ndarray) -> np.ndarray:
        return sum(
            (centers[:, [axis]] - sample[:, axis]) ** 2
            for axis in range(sample.shape[1])
        )

    centers = sample[rng.choice(len(sample), 1, p=weights / weights.sum())]
    while len(centers) < k:
        min_distances = squared_distances_to(centers).min(axis=0)
        sampling_weights = weights * min_distances if min_distances.any() else weights
        candidates = sample[
            rng.choice(
                len(sample), _INIT_TRIALS, p=sampling_weights / sampling_weights.sum()
            )
        ]
        centers = np.vstack(
            [
                centers,
                candidates[
                    np.argmin(
                        np.minimum(squared_distances_to(candidates), min_distances)
                        @ weights
                    )
                ],
            ]
        )

    labels = None
    for _ in range(_INIT_ITERATIONS):
        previous_labels = labels
        labels = squared_distances_to(centers).argmin(axis=0)
        if np.array_equal(previous_labels, labels):
            break
        membership = (labels == np.arange(k)[:, None]) * weights
        cluster_weights = membership.sum(axis=1, keepdims=True)
        np.divide(
            membership @ sample, cluster_weights, out=centers, where=cluster_weights > 0
        )
    return centers[np.lexsort(centers.T[::-1])]
