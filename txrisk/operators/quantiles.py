"""Exact quantiles without collecting a column's values into one task.

Spark's `percentile` holds all distinct values of a column in one task. Here each pass builds a histogram
with a bounded number of buckets: the first covers all doubles on a log scale, and each later one splits
only the buckets that contain a target rank. This usually converges in two passes and takes at most five.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from txrisk import defaults
from txrisk.frames import aggregate, melt
from txrisk.functions.numeric import number
from txrisk.functions.sql import case_when, literal, quote
from txrisk.operators.running import RunningAggregator

# The first pass uses 64 buckets per power of two, starting below the smallest positive double.
# Later passes use 4,096 equal-width buckets between a range's `low` and `high`.
_LOG_BUCKET_EXPR = "signum(x) * floor((log2(abs(x)) + 1075) * 64)"
_LINEAR_BUCKET_EXPR = "floor((x - low) / (high - low) * 4096)"


class Quartiles(NamedTuple):
    """The three quartiles of a column."""

    q1: float
    q2: float
    q3: float

    def fences(
        self, multiplier: float = defaults.IQR_MULTIPLIER
    ) -> tuple[float, float]:
        """Return the lower and upper IQR outlier bounds (Tukey's fences)."""
        margin = multiplier * (self.q3 - self.q1)
        return self.q1 - margin, self.q3 + margin


class _ValueRange(NamedTuple):
    """A closed range of one column's values, with the number of its values below the range."""

    column: str
    low: float = -np.inf
    high: float = np.inf
    n_below: int = 0


class _Histogram(NamedTuple):
    """The non-empty buckets of a value range, in ascending order.

    `ends` is the cumulative count through each bucket, including values below the range.
    """

    lows: np.ndarray
    highs: np.ndarray
    ends: np.ndarray


def exact_quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, Quartiles]:
    """Compute exact quartiles per column, omitting columns without values."""
    return {
        column: Quartiles(*values)
        for column, values in exact_quantiles(df, columns, (0.25, 0.5, 0.75)).items()
    }


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles per column, linearly interpolated at zero-based position (n - 1) * p.

    Null and NaN are skipped, and columns without values are omitted. `df` is scanned several times and must
    be deterministic, so materialize it first if it contains floating-point aggregates.
    """
    if not columns:
        return {}
    histograms = dict(
        _histograms(df, [_ValueRange(column) for column in columns], _LOG_BUCKET_EXPR)
    )
    positions = {
        value_range.column: [(int(h.ends[-1]) - 1) * p for p in probabilities]
        for value_range, h in histograms.items()
    }
    target_ranks = {
        value_range: {
            int(round_func(position))
            for position in positions[value_range.column]
            for round_func in (np.floor, np.ceil)
        }
        for value_range in histograms
    }
    values = _values_at_ranks(df, histograms, target_ranks)

    def interpolate(column: str, position: float) -> float:
        lower = values[column, int(np.floor(position))]
        upper = values[column, int(np.ceil(position))]
        return lower + (upper - lower) * (position % 1)

    return {
        column: [interpolate(column, position) for position in col_positions]
        for column, col_positions in positions.items()
    }


def equal_frequency_boundaries(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Compute the `n_bins - 1` equal-frequency bin boundaries per column, omitting columns without values.

    Boundary k is the smallest value whose cumulative frequency is at least k / n_bins. For many boundaries,
    one sort of the distinct values is cheaper than the histogram passes of `exact_quantiles`.
    """
    values_df = melt(df, {column: number(column) for column in columns}, ("name", "x"))
    counts_df = aggregate(values_df, ["name", "x"], n="count(*)", n_so_far="count(*)")
    cumulative_df = RunningAggregator(["name"], ["n_so_far"]).over(counts_df, ["x"])
    totals = dict(
        zip(
            columns,
            df.selectExpr(*(f"count({number(column)})" for column in columns)).first(),
        )
    )
    total_expr = case_when("name", totals)
    n_boundaries_expr = f"least(n_so_far * {n_bins} DIV {total_expr}, {n_bins - 1}) - (n_so_far - n) * {n_bins} DIV {total_expr}"
    boundaries = defaultdict(list)
    for column, value, n in sorted(
        cumulative_df.selectExpr("name", "x", f"{n_boundaries_expr} AS n")
        .filter("n > 0")
        .collect()
    ):
        boundaries[column] += [value] * n
    return dict(boundaries)


def _values_at_ranks(
    df: DataFrame,
    histograms: dict[_ValueRange, _Histogram],
    target_ranks: dict[_ValueRange, set[int]],
) -> dict[tuple[str, int], float]:
    """Return the value at each target rank, keyed by (column, rank).

    Histograms are refined until every rank is at the edge of a bucket or in a bucket of equal values.
    """
    values = {}
    while True:
        unresolved_ranks = defaultdict(set)
        for value_range, ranks in target_ranks.items():
            lows, highs, cumulative_counts = histograms[value_range]
            for rank in ranks:
                bucket = np.searchsorted(cumulative_counts, rank, side="right")
                start_rank = (
                    int(cumulative_counts[bucket - 1])
                    if bucket
                    else value_range.n_below
                )
                low = float(lows[bucket])
                high = float(highs[bucket])
                if rank == start_rank or low == high:
                    values[value_range.column, rank] = low
                elif rank == cumulative_counts[bucket] - 1:
                    values[value_range.column, rank] = high
                else:
                    unresolved_ranks[
                        _ValueRange(value_range.column, low, high, start_rank)
                    ].add(rank)
        if not unresolved_ranks:
            return values
        target_ranks = unresolved_ranks
        histograms = dict(_histograms(df, list(target_ranks), _LINEAR_BUCKET_EXPR))


def _histograms(
    df: DataFrame, value_ranges: list[_ValueRange], bucket_expr: str
) -> Iterator[tuple[_ValueRange, _Histogram]]:
    """Build a histogram for each non-empty value range in one scan. `bucket_expr` must be non-decreasing in `x`."""
    columns_sql = ", ".join(
        f"double({quote(value_range.column)})" for value_range in value_ranges
    )
    values_df = df.selectExpr(
        f"posexplode(array({columns_sql})) AS (span, x)"
    ).selectExpr(
        "*",
        f"{literal([value_range.low for value_range in value_ranges])}[span] AS low",
        f"{literal([value_range.high for value_range in value_ranges])}[span] AS high",
    )
    # Spark orders NaN above every bound, so this filter drops it along with the nulls.
    bucketed_df = values_df.filter("x >= low AND x <= high").selectExpr(
        "span", "x", f"{bucket_expr} AS bucket"
    )
    counts_df = aggregate(
        bucketed_df, ["span", "bucket"], low="min(x)", high="max(x)", n="count(*)"
    )
    table = counts_df.toArrow().sort_by("low")
    range_indices, lows, highs, counts = (
        table[name].to_numpy() for name in ("span", "low", "high", "n")
    )
    for index, value_range in enumerate(value_ranges):
        mask = range_indices == index
        if mask.any():
            yield value_range, _Histogram(
                lows[mask], highs[mask], value_range.n_below + np.cumsum(counts[mask])
            )
