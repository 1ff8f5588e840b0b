"""Stages for missing value imputation and outlier capping."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from txrisk import defaults
from txrisk.frames import numeric_columns, string_columns, with_columns
from txrisk.functions.numeric import clip, number
from txrisk.functions.sql import literal, quote
from txrisk.operators.moments import column_moments
from txrisk.operators.profile import top_n_values
from txrisk.operators.quantiles import exact_quantiles, exact_quartiles
from txrisk.stages.base import Learner, Step, validate_option, resolve_input_columns

NUMERIC_STRATEGIES = ("mean", "median", "most_frequent", "constant")
CATEGORICAL_STRATEGIES = ("most_frequent", "constant")
CAPPING_METHODS = ("iqr", "zscore")

# Fill values for the "constant" strategies.
NUMERIC_FILL_VALUE = 0.0
CATEGORICAL_FILL_VALUE = "missing_value"


@dataclass(eq=False)
class ImputerModel(Step):
    """Drops rows with a missing value in any `critical` column and imputes the remaining missing values.

    Columns with a fill value of None are not imputed.
    """

    numbers: dict[str, float | None]
    categories: dict[str, str | None]
    critical: Sequence[str] = ()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        critical_cols = [
            quote(column) for column in self.critical if column in dataset.columns
        ]
        valid_df = dataset.dropna(subset=critical_cols) if critical_cols else dataset
        fill_exprs = {
            c: f"coalesce({number(c)}, {literal(value)})"
            for c, value in self.numbers.items()
        }
        fill_exprs |= {
            c: f"coalesce({quote(c)}, {literal(value)})"
            for c, value in self.categories.items()
        }
        return with_columns(
            valid_df,
            {
                column: expr
                for column, expr in fill_exprs.items()
                if column in dataset.columns
            },
        )


@dataclass(eq=False)
class Imputer(Learner):
    """Computes a fill value per column from all rows, including those later dropped for missing a `critical` value.

    Ties for the most frequent value resolve to the smallest value. Numeric columns are cast to double.
    """

    numeric: str = "mean"
    categorical: str = "most_frequent"
    columns: Sequence[str] | None = None
    critical: Sequence[str] = ()

    def __post_init__(self) -> None:
        super().__post_init__()
        validate_option("numeric strategy", self.numeric, NUMERIC_STRATEGIES)
        validate_option(
            "categorical strategy", self.categorical, CATEGORICAL_STRATEGIES
        )

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        numeric_cols = resolve_input_columns(dataset, self.columns, numeric_columns)
        string_cols = resolve_input_columns(dataset, self.columns, string_columns)
        numeric_fills = self._learn_numbers(dataset, numeric_cols)
        categorical_fills = self._learn_categories(dataset, string_cols)
        return ImputerModel(
            dict.fromkeys(numeric_cols) | numeric_fills,
            dict.fromkeys(string_cols) | categorical_fills,
            self.critical,
        )

    def _learn_numbers(self, df: DataFrame, columns: list[str]) -> dict:
        if self.numeric == "mean":
            return {
                column: moments.mean
                for column, moments in column_moments(df, columns).items()
            }
        if self.numeric == "median":
            return {
                column: median
                for column, (median,) in exact_quantiles(df, columns, [0.5]).items()
            }
        if self.numeric == "most_frequent":
            return _compute_modes(df, {column: number(column) for column in columns})
        return dict.fromkeys(columns, NUMERIC_FILL_VALUE)

    def _learn_categories(self, df: DataFrame, columns: list[str]) -> dict:
        if self.categorical == "most_frequent":
            return _compute_modes(df, {column: quote(column) for column in columns})
        return dict.fromkeys(columns, CATEGORICAL_FILL_VALUE)


def _compute_modes(df: DataFrame, column_exprs: Mapping[str, str]) -> dict:
    return (
        {
            row.column_name: row.category
            for row in top_n_values(df, column_exprs, 1).collect()
        }
        if column_exprs
        else {}
    )


@dataclass(eq=False)
class OutlierCapperModel(Step):
    """Clips each column to its (lower, upper) bounds. Columns with bounds of None are not clipped."""

    bounds: dict[str, Sequence[float] | None]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        clip_exprs = {
            c: clip(number(c), *bounds) if bounds else number(c)
            for c, bounds in self.bounds.items()
        }
        return with_columns(
            dataset,
            {
                column: expr
                for column, expr in clip_exprs.items()
                if column in dataset.columns
            },
        )


@dataclass(eq=False)
class OutlierCapper(Learner):
    """Computes clipping bounds from the IQR fences ("iqr") or the mean and sample standard deviation ("zscore").

    If one value dominates a column, its IQR is zero and "iqr" clips it to a constant. Set `columns` to
    exclude such features.
    """

    method: str = "iqr"
    columns: Sequence[str] | None = None
    iqr_multiplier: float = defaults.IQR_MULTIPLIER
    zscore_threshold: float = defaults.ZSCORE_THRESHOLD

    def __post_init__(self) -> None:
        super().__post_init__()
        validate_option("capping method", self.method, CAPPING_METHODS)

    def _fit(self, dataset: DataFrame) -> OutlierCapperModel:
        columns = resolve_input_columns(dataset, self.columns, numeric_columns)
        bounds = dict.fromkeys(columns)
        if self.method == "iqr":
            for column, quartiles in exact_quartiles(dataset, columns).items():
                bounds[column] = quartiles.fences(self.iqr_multiplier)
        else:
            for column, moments in column_moments(dataset, columns).items():
                if moments.sample_std is not None:
                    margin = self.zscore_threshold * moments.sample_std
                    bounds[column] = moments.mean - margin, moments.mean + margin
        return OutlierCapperModel(bounds)
