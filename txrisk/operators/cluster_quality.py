"""Cluster evaluation metrics: inertia, Davies-Bouldin index and silhouette score."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txrisk.frames import aggregate, collect_at_most, create_small_df, with_columns
from txrisk.functions.numeric import ratio, squared_distance
from txrisk.functions.sql import case_when, quote
from txrisk.operators.segments import MAX_SEGMENTS
from txrisk.schema import CLUSTER_COL
from txrisk.session import materialize

SILHOUETTE_TOLERANCE = 0.02
CELLS_PER_BLOCK = 2**16

_INITIAL_RESOLUTION = 3.0
_DISTANCES_PER_STEP = 2**18


class ClusterStats(NamedTuple):
    """A cluster's size, centroid, mean distance to the centroid (scatter) and sum of squared distances (inertia)."""

    size: int
    centroid: list[float]
    scatter: float
    inertia: float


def with_centroid_distance(points: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Add the `squared_distance` from each point to its cluster centroid."""
    return with_columns(
        points,
        {
            "squared_distance": _centroid_distance_expr(
                axes, _compute_centroids(points, axes)
            )
        },
    )


def _compute_centroids(
    points: DataFrame, axes: Sequence[str]
) -> dict[int, list[float]]:
    centroids_df = aggregate(
        points,
        [CLUSTER_COL],
        centroid=f"array({', '.join(f'avg({quote(axis)})' for axis in axes)})",
    )
    return dict(sorted(collect_at_most(centroids_df, MAX_SEGMENTS, "clusters")))


def _assigned_centroid_exprs(centroids: dict[int, list[float]]) -> list[str]:
    return [
        case_when(CLUSTER_COL, dict(zip(centroids, values)))
        for values in zip(*centroids.values())
    ]


def _centroid_distance_expr(
    axes: Sequence[str], centroids: dict[int, list[float]]
) -> str:
    return (
        squared_distance(list(map(quote, axes)), _assigned_centroid_exprs(centroids))
        if centroids
        else "0D"
    )


@dataclass(frozen=True)
class Clustering:
    """Points with a `cluster_id`, along with per-cluster statistics. Distances are Euclidean."""

    points: DataFrame
    axes: Sequence[str]
    clusters: dict[int, ClusterStats]

    @classmethod
    def of(cls, points: DataFrame, axes: Sequence[str]) -> "Clustering":
        """Compute per-cluster statistics. `points` is scanned several times, so it should be materialized."""
        centroids = _compute_centroids(points, axes)
        distances = points.selectExpr(
            CLUSTER_COL, f"{_centroid_distance_expr(axes, centroids)} AS squared"
        )
        stats_df = aggregate(
            distances,
            [CLUSTER_COL],
            size="count(*)",
            scatter="avg(sqrt(squared))",
            inertia="sum(squared)",
        )
        clusters = {
            cluster_id: ClusterStats(size, centroids[cluster_id], scatter, inertia)
            for cluster_id, size, scatter, inertia in sorted(stats_df.collect())
        }
        return cls(points, axes, clusters)

    @property
    def inertia(self) -> float:
        """Sum of squared distances from each point to its centroid."""
        return math.fsum(cluster.inertia for cluster in self.clusters.values())

    def worst_ratio(self, cluster_id: int) -> float | None:
        """Return the maximum ratio of combined scatter to centroid distance over the other clusters, or None if there are none."""
        cluster, ratios = self.clusters[cluster_id], []
        for other_id, other in self.clusters.items():
            if other_id != cluster_id:
                distance = math.dist(cluster.centroid, other.centroid)
                ratios.append(
                    (cluster.scatter + other.scatter) / distance if distance else 0.0
                )
        return max(ratios, default=None)

    def davies_bouldin(self) -> float | None:
        """Return the Davies-Bouldin index (lower is better), or None for fewer than two clusters."""
        if len(self.clusters) < 2:
            return None
        return sum(map(self.worst_ratio, self.clusters)) / len(self.clusters)

    def compactness_table(self) -> DataFrame:
        """Return one row of statistics per cluster, each including the total inertia and Davies-Bouldin index."""
        overall_metrics = self.inertia, self.davies_bouldin()
        return create_small_df(
            self.points.sparkSession,
            [
                (i, c.size, c.scatter, c.inertia, self.worst_ratio(i), *overall_metrics)
                for i, c in self.clusters.items()
            ],
            f"{CLUSTER_COL} bigint, n_accounts bigint, scatter double, inertia double, worst_ratio double,"
            " total_inertia double, davies_bouldin double",
        )

    def silhouettes(
        self,
        tolerance: float = SILHOUETTE_TOLERANCE,
        cells_per_block: int = CELLS_PER_BLOCK,
    ) -> dict[int, float]:
        """Estimate each cluster's mean silhouette score to within `tolerance`; empty for fewer than two clusters.

        The exact score requires all pairwise distances. Instead, each cluster is aggregated into grid
        cells, and every point is scored against `cells_per_block` cells at a time. The mean distance to
        a cell's points lies between the distance to its centroid and the root mean square distance, which
        gives a lower and an upper bound on every score. The grid is refined until the bounds converge.
        """
        if len(self.clusters) < 2:
            return {}
        if tolerance <= 0:
            raise ValueError("The tolerance must be positive")
        resolution = _INITIAL_RESOLUTION
        while True:
            bounds = self._silhouette_bounds(self._cells(resolution), cells_per_block)
            if max(high - low for low, high in bounds.values()) / 2 <= tolerance:
                return {
                    cluster_id: (low + high) / 2
                    for cluster_id, (low, high) in sorted(bounds.items())
                }
            resolution *= 2

    def overall(self, cluster_means: dict[int, float]) -> float | None:
        """Return the average of per-cluster means, weighted by cluster size."""
        if not cluster_means:
            return None
        return float(
            np.average(
                list(cluster_means.values()),
                weights=[self.clusters[i].size for i in cluster_means],
            )
        )

    def silhouette_table(self, tolerance: float = SILHOUETTE_TOLERANCE) -> DataFrame:
        """Return the size and silhouette score of each cluster, plus an 'All' summary row."""
        scores = self.silhouettes(tolerance)
        rows = [
            (str(i), cluster.size, scores.get(i))
            for i, cluster in self.clusters.items()
        ]
        rows.append(
            (
                "All",
                sum(cluster.size for cluster in self.clusters.values()),
                self.overall(scores),
            )
        )
        return create_small_df(
            self.points.sparkSession,
            rows,
            "segment string, n_accounts bigint, silhouette double",
        )

    def _cells(self, resolution: float) -> DataFrame:
        """Bin the points into a grid and return the size, mean and variance of each non-empty cell.

        Cell width is scatter / resolution at the cluster centroid and grows with distance from it.
        """
        centroid_exprs = _assigned_centroid_exprs(
            {i: cluster.centroid for i, cluster in self.clusters.items()}
        )
        scale = case_when(
            CLUSTER_COL,
            {i: cluster.scatter or 1.0 for i, cluster in self.clusters.items()},
        )
        grid_exprs = {
            f"_cell_{index}": f"floor(asinh(({quote(axis)} - {center}) / {scale}) * {resolution} + 0.5)"
            for index, (axis, center) in enumerate(zip(self.axes, centroid_exprs))
        }
        cells = aggregate(
            with_columns(self.points, grid_exprs),
            [CLUSTER_COL, *grid_exprs],
            _size="count(*)",
            _variance=" + ".join(f"var_pop({quote(axis)})" for axis in self.axes),
            **{axis: f"avg({quote(axis)})" for axis in self.axes},
        )
        return materialize(
            cells.selectExpr(
                "*", f"xxhash64({CLUSTER_COL}, {', '.join(grid_exprs)}) AS _draw"
            )
        )

    def _silhouette_bounds(
        self, cells: DataFrame, cells_per_block: int
    ) -> dict[int, tuple[float, float]]:
        """Compute lower and upper bounds on each cluster's mean silhouette, scanning the points once per block of cells."""
        cluster_ids = sorted(self.clusters)
        n_blocks = math.ceil(cells.count() / cells_per_block)
        zeros = f"array_repeat(0D, {len(cluster_ids)})"
        points = self.points.selectExpr(
            CLUSTER_COL, *map(quote, self.axes), f"{zeros} AS _near", f"{zeros} AS _far"
        )
        for block in range(n_blocks):
            block_cells = cells.filter(f"pmod(_draw, {n_blocks}) = {block}").toArrow()
            points = _add_distance_bounds(
                materialize(points) if block else points,
                self.axes,
                block_cells,
                cluster_ids,
            )

        def silhouette_expr(intra_col: str, inter_col: str) -> str:
            """Build the SQL expression for a point's silhouette from its total distance to each cluster."""
            sizes = {i: self.clusters[i].size for i in cluster_ids}
            a = f"try_divide({intra_col}[{case_when(CLUSTER_COL, {i: cluster_ids.index(i) for i in cluster_ids})}], {case_when(CLUSTER_COL, sizes)} - 1)"
            inter_distances = (
                f"if({CLUSTER_COL} = {i}, NULL, {inter_col}[{index}] / {sizes[i]})"
                for index, i in enumerate(cluster_ids)
            )
            b = f"least({', '.join(inter_distances)})"
            return ratio(f"{b} - {a}", f"greatest({a}, {b})")

        scores = points.selectExpr(
            CLUSTER_COL,
            f"{silhouette_expr('_far', '_near')} AS low",
            f"{silhouette_expr('_near', '_far')} AS high",
        )
        means = aggregate(scores, [CLUSTER_COL], low="avg(low)", high="avg(high)")
        return {row[CLUSTER_COL]: (row.low, row.high) for row in means.collect()}


def _add_distance_bounds(
    points: DataFrame, axes: Sequence[str], cells: pa.Table, cluster_ids: list[int]
) -> DataFrame:
    """Accumulate `cells` into `_near` and `_far`, the lower and upper bounds on each point's total distance to each cluster."""
    means = [cells[axis].to_numpy() for axis in axes]
    variances = cells["_variance"].to_numpy()
    cell_weights = (cells[CLUSTER_COL].to_numpy()[:, None] == cluster_ids) * cells[
        "_size"
    ].to_numpy()[:, None].astype(float)
    chunk_size = max(1, _DISTANCES_PER_STEP // max(len(cells), 1))

    def accumulate_bounds(batches):
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            sq_distances = sum(
                (chunk[axis].to_numpy()[:, None] - mean) ** 2
                for axis, mean in zip(axes, means)
            )
            offsets = np.arange(len(chunk) + 1, dtype=np.int32) * len(cluster_ids)
            bounds = [
                pa.ListArray.from_arrays(
                    offsets,
                    chunk[name].flatten().to_numpy()
                    + (np.sqrt(values) @ cell_weights).ravel(),
                )
                for name, values in (
                    ("_near", sq_distances),
                    ("_far", sq_distances + variances),
                )
            ]
            yield pa.record_batch([*chunk.columns[:-2], *bounds], schema=chunk.schema)

    return points.mapInArrow(accumulate_bounds, points.schema)
