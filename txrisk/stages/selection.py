"""Feature selection that drops features highly correlated with a preceding feature."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from txrisk import defaults
from txrisk.frames import numeric_columns, create_small_df
from txrisk.operators.correlation import correlations
from txrisk.stages.base import Learner, Step, resolve_input_columns


@dataclass(eq=False)
class CollinearityFilterModel(Step):
    """Drops features whose maximum absolute correlation with a preceding feature exceeds the threshold."""

    max_abs_r: dict[str, float | None]
    threshold: float

    @property
    def dropped(self) -> list[str]:
        """The features that `transform` removes."""
        return [
            feature
            for feature, r in self.max_abs_r.items()
            if r is not None and r > self.threshold
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*self.dropped)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, in input order, with its maximum absolute correlation and drop status."""
        rows = [
            (name, position, r, name in self.dropped)
            for position, (name, r) in enumerate(self.max_abs_r.items(), 1)
        ]
        return create_small_df(
            spark,
            rows,
            "feature string, feature_position int, max_abs_r double, is_dropped boolean",
        )


@dataclass(eq=False)
class CollinearityFilter(Learner):
    """Computes each feature's correlation with all preceding features, including those that are dropped."""

    columns: Sequence[str] | None = None
    threshold: float = defaults.CORRELATION_THRESHOLD

    def _fit(self, dataset: DataFrame) -> CollinearityFilterModel:
        columns = resolve_input_columns(dataset, self.columns, numeric_columns)
        max_abs_r = dict.fromkeys(columns)
        for (_, column), correlation in correlations(
            dataset, list(combinations(columns, 2))
        ).items():
            if correlation.r is not None:
                max_abs_r[column] = max(abs(correlation.r), max_abs_r[column] or 0.0)
        return CollinearityFilterModel(max_abs_r, self.threshold)
