"""Build a feature matrix with one row per transaction."""

import logging
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from txrisk.frames import nan_to_null
from txrisk.operators.quality import validate_structure
from txrisk.schema import (
    AMOUNT_COL,
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    TRANSACTION_ID_COL,
)
from txrisk.session import run_concurrently
from txrisk.sources.tables import write_tables
from txrisk.stages import (
    CategoryBinner,
    CollinearityFilter,
    LogMagnitudes,
    OneHotEncoder,
    Scaler,
    save_model,
)

log = logging.getLogger(__name__)

MATRIX_NUMERIC_COLUMNS = (*NUMERIC_COLUMNS, f"{AMOUNT_COL}_log")


class FeatureMatrix(NamedTuple):
    """The stored matrix, the (feature, category) pair for each indicator column, and the dropped collinear columns."""

    matrix: DataFrame
    indicators: dict[str, tuple[str, str | None]]
    dropped: list[str]


def build_feature_matrix(ledger: DataFrame, output: str) -> FeatureMatrix:
    """Bin and one-hot encode categorical features; log-transform and standardize numeric ones, dropping any that are collinear.

    Writes `matrix`, the `collinearity` report, and the fitted `preparation` pipeline, including its scaler.
    """
    validate_structure(ledger)
    spark = ledger.sparkSession
    input_df = nan_to_null(
        ledger.select(TRANSACTION_ID_COL, *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS)
    )
    numeric_pipeline = Pipeline(
        stages=[
            LogMagnitudes(),
            Scaler(columns=NUMERIC_COLUMNS),
            CollinearityFilter(MATRIX_NUMERIC_COLUMNS),
        ]
    )
    categorical_pipeline = Pipeline(stages=[CategoryBinner(), OneHotEncoder()])
    numeric_model, categorical_model = run_concurrently(
        spark,
        [
            lambda: numeric_pipeline.fit(input_df),
            lambda: categorical_pipeline.fit(input_df),
        ],
    )
    collinearity_filter = numeric_model.stages[-1]
    encoder = categorical_model.stages[-1]
    log.info(
        "Collinear columns dropped: %s",
        ", ".join(collinearity_filter.dropped) or "none",
    )

    model = PipelineModel([numeric_model, categorical_model])
    save_model(spark, model, f"{output}/preparation")
    tables = {
        "matrix": lambda: model.transform(input_df),
        "collinearity": lambda: collinearity_filter.report(spark),
    }
    return FeatureMatrix(
        write_tables(spark, tables, output)["matrix"],
        encoder.indicator_columns(),
        collinearity_filter.dropped,
    )
