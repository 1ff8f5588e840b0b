"""Pearson correlation over pairwise complete rows."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement, product
from typing import NamedTuple

from pyspark.sql import DataFrame

from txrisk import defaults
from txrisk.frames import aggregate, create_small_df
from txrisk.functions.numeric import number

_PAIRS_PER_SCAN = 256


class Correlation(NamedTuple):
    """Pearson's `r` over the `n_pairs` rows where both values are present; `r` is None if either column is constant there."""

    n_pairs: int = 0
    r: float | None = None

    def exceeds(self, threshold: float) -> bool:
        """Return whether |r| is defined and strictly above `threshold`."""
        return self.r is not None and abs(self.r) > threshold


def correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> dict[tuple[str, str], Correlation]:
    """Compute the correlation of each column pair, preserving the order of `pairs`."""
    results = dict.fromkeys(pairs, Correlation())
    for start in range(0, len(pairs), _PAIRS_PER_SCAN):
        batch = pairs[start : start + _PAIRS_PER_SCAN]
        stack_args = ", ".join(
            f"{index}, {number(a)}, {number(b)}" for index, (a, b) in enumerate(batch)
        )
        long_df = df.selectExpr(
            f"stack({len(batch)}, {stack_args}) AS (pair, x, y)"
        ).filter("x + y IS NOT NULL")
        # `corr` raises on a constant column, whose computed variance can be a few ULPs off zero, so compare min and max.
        both_vary = "min(x) < max(x) AND min(y) < max(y)"
        corr_expr = f"if({both_vary}, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), NULL)"
        for row in aggregate(long_df, ["pair"], n="count(*)", r=corr_expr).collect():
            results[batch[row.pair]] = Correlation(
                row.n, None if row.r is None else max(-1.0, min(1.0, row.r))
            )
    return results


def collinear_pairs(
    df: DataFrame,
    columns: Sequence[str],
    threshold: float = defaults.CORRELATION_THRESHOLD,
) -> dict[tuple[str, str], float]:
    """Return the signed r of each pair of distinct columns whose |r| exceeds `threshold`."""
    results = correlations(df, list(combinations(columns, 2)))
    return {
        pair: result.r for pair, result in results.items() if result.exceeds(threshold)
    }


def correlation_table(
    df: DataFrame,
    columns: Sequence[str],
    threshold: float = defaults.CORRELATION_THRESHOLD,
) -> DataFrame:
    """Return the full correlation matrix in long format; `is_high_pair` flags each collinear pair once."""
    upper_triangle = correlations(df, list(combinations_with_replacement(columns, 2)))
    rows = []
    for a, b in product(columns, repeat=2):
        result = upper_triangle.get((a, b)) or upper_triangle[b, a]
        r = 1.0 if a == b and result.r is not None else result.r
        rows.append(
            (
                a,
                b,
                result.n_pairs,
                r,
                a != b and (a, b) in upper_triangle and result.exceeds(threshold),
            )
        )
    ddl = "column_a string, column_b string, n_pairs bigint, r double, is_high_pair boolean"
    return create_small_df(df.sparkSession, rows, ddl)
