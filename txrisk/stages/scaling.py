"""Feature scaling for scalar columns.

Spark ML's scalers differ: they require vector columns, use the sample standard deviation (`StandardScaler`)
and map constant columns to 0.5 (`MinMaxScaler`).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txrisk.frames import (
    numeric_columns,
    require_columns,
    create_small_df,
    with_columns,
)
from txrisk.functions.numeric import number
from txrisk.functions.sql import literal
from txrisk.operators.moments import Moments, column_moments
from txrisk.stages.base import Learner, Step, validate_option, resolve_input_columns

SCALING_METHODS = ("standard", "minmax")


@dataclass(eq=False)
class ScalerModel(Step):
    """Scales each column as (x - center) / scale. Columns that had no values at fit time become null."""

    centers: dict[str, float | None]
    scales: dict[str, float | None]

    @classmethod
    def from_moments(
        cls, moments: Mapping[str, Moments], method: str = "standard"
    ) -> "ScalerModel":
        """Build a scaler from precomputed column moments. Constant columns get a scale of 1."""
        validate_option("scaling method", method, SCALING_METHODS)
        centers = dict.fromkeys(moments)
        scales = dict.fromkeys(moments)
        for column, stats in moments.items():
            if stats.count and method == "standard":
                centers[column], scales[column] = (
                    stats.mean,
                    stats.population_std or 1.0,
                )
            elif stats.count:
                centers[column], scales[column] = (
                    stats.minimum,
                    (stats.maximum - stats.minimum) or 1.0,
                )
        return cls(centers, scales)

    def scaled(self, column: str) -> str:
        """Return the SQL expression that scales `column`."""
        return f"(({number(column)} - {literal(self.centers[column])}) / {literal(self.scales[column])})"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.centers)
        return with_columns(
            dataset, {column: self.scaled(column) for column in self.centers}
        )

    def inverse_transform(self, dataset: DataFrame) -> DataFrame:
        """Convert scaled columns back to their original units."""
        return with_columns(
            dataset,
            {
                c: f"{number(c)} * {literal(self.scales[c])} + {literal(self.centers[c])}"
                for c in self.centers
            },
        )

    def parameter_table(self, spark: SparkSession) -> DataFrame:
        """Return the center and scale of each column as a DataFrame."""
        rows = [
            (column, center, self.scales[column])
            for column, center in self.centers.items()
        ]
        return create_small_df(
            spark, rows, "column_name string, center double, scale double"
        )


@dataclass(eq=False)
class Scaler(Learner):
    """Computes the mean and population standard deviation ("standard") or the minimum and range ("minmax")."""

    method: str = "standard"
    columns: Sequence[str] | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        validate_option("scaling method", self.method, SCALING_METHODS)

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        columns = resolve_input_columns(dataset, self.columns, numeric_columns)
        return ScalerModel.from_moments(column_moments(dataset, columns), self.method)
