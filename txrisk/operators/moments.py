"""Count, mean, standard deviation, range and skewness of many columns in a single scan."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from txrisk.frames import aggregate
from txrisk.functions.numeric import number


@dataclass(frozen=True)
class Moments:
    """Summary statistics of a column with `count` non-missing values in `n_rows` rows; each is None if `count` is 0."""

    n_rows: int
    count: int
    minimum: float | None = None
    maximum: float | None = None
    mean: float | None = None
    population_std: float | None = None
    skewness: float | None = None

    @property
    def is_constant(self) -> bool:
        """Whether the column has exactly one distinct non-missing value."""
        return self.count > 0 and self.minimum == self.maximum

    @property
    def sample_std(self) -> float | None:
        """Standard deviation with n - 1 degrees of freedom; None for fewer than two values."""
        if self.count < 2:
            return None
        return self.population_std * math.sqrt(self.count / (self.count - 1))

    @property
    def adjusted_skewness(self) -> float | None:
        """Skewness corrected for sample size; None for fewer than three values and 0 for a constant column."""
        if self.count < 3:
            return None
        return (
            (self.skewness or 0.0)
            * math.sqrt(self.count * (self.count - 1))
            / (self.count - 2)
        )


def column_moments(
    df: DataFrame, columns: Sequence[str], with_skewness: bool = False
) -> dict[str, Moments]:
    """Compute each column's moments, ignoring null and NaN. The query plan does not grow with the column count."""
    if not columns:
        return {}
    long_df = df.selectExpr(
        f"posexplode(array({', '.join(map(number, columns))})) AS (slot, x)"
    )
    agg_exprs = {
        "n_rows": "count(*)",
        "n": "count(x)",
        "low": "min(x)",
        "high": "max(x)",
        "mean": "avg(x)",
    }
    agg_exprs |= {
        "std": "stddev_pop(x)",
        "skewness": "skewness(x)" if with_skewness else "double(NULL)",
    }
    moments = dict.fromkeys(columns, Moments(0, 0))
    for row in aggregate(long_df, ["slot"], **agg_exprs).collect():
        moments[columns[row.slot]] = _moments_from_row(row)
    return moments


def _moments_from_row(row: Row) -> Moments:
    if row.n and row.low == row.high:
        # Rounding error gives a constant column a standard deviation of a few ULPs, which scaling would amplify.
        return Moments(row.n_rows, row.n, row.low, row.high, row.low, 0.0)
    return Moments(
        row.n_rows, row.n, row.low, row.high, row.mean, row.std, row.skewness
    )
