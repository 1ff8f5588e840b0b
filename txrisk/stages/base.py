"""Base classes for pipeline stages that store their parameters and fitted state as dataclass fields."""

from collections.abc import Callable, Collection, Sequence
from typing import TypeVar

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import DataFrame

from txrisk.schema import NON_FEATURE_COLUMNS

StageT = TypeVar("StageT", bound=Transformer)


class Step(Transformer):
    """Base class for dataclass transformers. Fields must be JSON-serializable or DataFrames to be saved."""

    def __post_init__(self) -> None:
        Transformer.__init__(self)


class Learner(Estimator):
    """Base class for dataclass estimators. `fit` returns a new `Step` without mutating the estimator."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


def validate_option(option_name: str, value: str, options: Collection[str]) -> None:
    """Raise `ValueError` if `value` is not one of `options`."""
    if value not in options:
        raise ValueError(
            f"Unknown {option_name} {value!r}; choose from {', '.join(options)}"
        )


def resolve_input_columns(
    df: DataFrame,
    columns: Sequence[str] | None,
    type_selector: Callable[[DataFrame], list[str]],
) -> list[str]:
    """Return the requested `columns` that exist in `df` and match `type_selector`.

    If `columns` is None, return all matching columns except keys and targets.
    """
    candidates = type_selector(df)
    if columns is None:
        return [column for column in candidates if column not in NON_FEATURE_COLUMNS]
    return [column for column in columns if column in candidates]


def flatten_stages(model: Transformer) -> list[Transformer]:
    """Recursively flatten a fitted pipeline into its stages. Any other transformer is returned as a one-item list."""
    if isinstance(model, PipelineModel):
        return [stage for child in model.stages for stage in flatten_stages(child)]
    return [model]


def find_stage(model: Transformer, stage_cls: type[StageT]) -> StageT | None:
    """Return the first stage of type `stage_cls`, or None if there is no match."""
    return next(
        (stage for stage in flatten_stages(model) if isinstance(stage, stage_cls)), None
    )
