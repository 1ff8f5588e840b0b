"""Feature preparation pipeline for the ledger: aggregation, binning, imputation, capping, encoding and scaling."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame

from txrisk.frames import numeric_columns
from txrisk.operators.moments import column_moments
from txrisk.operators.profile import describe
from txrisk.operators.quality import validate_structure, validate_ledger
from txrisk.session import materialize
from txrisk.sources.tables import write_table
from txrisk.stages import (
    AccountAggregator,
    CategoryBinner,
    Imputer,
    LogFeatures,
    OutlierCapper,
    Scaler,
    WoeEncoder,
    load_model,
    save_model,
)
from txrisk.stages.base import validate_option, resolve_input_columns

log = logging.getLogger(__name__)

GRAINS = ("account", "transaction")


@dataclass(frozen=True)
class PreparationConfig:
    """Feature preparation options. An unknown option raises `ValueError` before any data is read.

    At account grain, transactions are first aggregated to fourteen features per account. No categorical or raw
    amount columns remain, so binning, `with_log` and `with_woe` only apply at transaction grain.
    `extra_stages` accepts any `pyspark.ml` stages; they run after capping and before scaling.
    """

    imputation: str = "mean"
    capping: str = "iqr"
    scaling: str = "standard"
    grain: str = "account"
    with_log: bool = True
    with_woe: bool = True
    extra_stages: Sequence[Estimator | Transformer] = ()

    def __post_init__(self) -> None:
        validate_option("grain", self.grain, GRAINS)
        self.stages()

    def stages(self) -> list[Estimator | Transformer]:
        """Build the pipeline stages that run after the optional account aggregation."""
        stages = [Imputer(self.imputation), OutlierCapper(self.capping)]
        if self.grain == "transaction":
            stages.insert(0, CategoryBinner())
            stages += [LogFeatures()] if self.with_log else []
            stages += [WoeEncoder()] if self.with_woe else []
        return [*stages, *self.extra_stages, Scaler(self.scaling)]


class FittedPreparation(NamedTuple):
    """A fitted pipeline, with its training data before (`raw`) and after (`features`) the preparation stages."""

    model: PipelineModel
    raw: DataFrame
    features: DataFrame


def fit_preparation(
    ledger_df: DataFrame, config: PreparationConfig = PreparationConfig()
) -> FittedPreparation:
    """Fit the pipeline. At account grain, the ledger is aggregated once and all statistics use that result."""
    validate_structure(ledger_df)
    aggregation_stages, raw_df = [], ledger_df
    if config.grain == "account":
        aggregation_stages = [AccountAggregator().fit(ledger_df)]
        raw_df = materialize(aggregation_stages[0].transform(ledger_df))
    model = Pipeline(stages=config.stages()).fit(raw_df)
    return FittedPreparation(
        PipelineModel(aggregation_stages + model.stages),
        raw_df,
        model.transform(raw_df),
    )


def prepare_ledger(
    ledger_df: DataFrame,
    output_dir: str,
    config: PreparationConfig = PreparationConfig(),
) -> DataFrame:
    """Fit the pipeline on the ledger, save it under `preparation`, and write and return `features`."""
    fitted = fit_preparation(ledger_df, config)
    save_model(ledger_df.sparkSession, fitted.model, f"{output_dir}/preparation")
    return _write_features(fitted.features, output_dir)


def prepare_batch(
    batch_df: DataFrame, pipeline_path: str, output_dir: str
) -> DataFrame:
    """Apply a saved preparation pipeline to new transactions, and write and return `features`."""
    validate_structure(batch_df, table="The batch")
    return _write_features(
        load_model(batch_df.sparkSession, pipeline_path).transform(batch_df), output_dir
    )


def audit_preparation(
    ledger_df: DataFrame, config: PreparationConfig = PreparationConfig()
) -> DataFrame:
    """Validate the ledger and return summary statistics for every prepared feature.

    Logs the validation results and warns about features that have missing values or are constant, e.g. after capping.
    """
    for check in validate_ledger(ledger_df).collect():
        level = logging.WARNING if check.status == "WARNED" else logging.INFO
        log.log(level, "Check %s of %s (%s rows, measure %s): %s", *check)
    features_df = fit_preparation(ledger_df, config).features
    summary_df = describe(
        materialize(features_df),
        resolve_input_columns(features_df, None, numeric_columns),
    )
    for row in summary_df.collect():
        if row.n_missing:
            log.warning("Feature %s has %d missing values", row.feature, row.n_missing)
        elif row.min_value == row.max_value:
            log.warning("Feature %s is constant", row.feature)
    return summary_df


def _write_features(features_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the table and warn about features with null, NaN or infinite values."""
    written_df = write_table(features_df, f"{output_dir}/features")
    for column, stats in column_moments(
        written_df, resolve_input_columns(written_df, None, numeric_columns)
    ).items():
        if stats.count < stats.n_rows:
            log.warning(
                "Feature %s has %d null or NaN values",
                column,
                stats.n_rows - stats.count,
            )
        if stats.count and not math.isfinite(stats.maximum - stats.minimum):
            log.warning("Feature %s has infinite values", column)
    return written_df
