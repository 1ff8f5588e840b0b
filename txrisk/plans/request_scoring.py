"""Batch scoring of requests, also used for each micro-batch of the request stream."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from txrisk import defaults
from txrisk.errors import ValidationError
from txrisk.frames import with_columns
from txrisk.functions.numeric import number_or_zero
from txrisk.functions.sql import literal, quote
from txrisk.learning.logistic import LogisticModel
from txrisk.learning.stored_models import VERSION_COLUMN, StoredModels
from txrisk.learning.trees import TreeEnsemble
from txrisk.operators.requests import check_requests, get_rejected_requests
from txrisk.schema import LABEL_COL, MODEL_FEATURES, PROBABILITY_COL
from txrisk.sources import files
from txrisk.sources.tables import read_parquet, write_table, write_tables
from txrisk.stages.base import find_stage
from txrisk.stages.persistence import MANIFEST_FILENAME, load_model
from txrisk.stages.scaling import ScalerModel

IS_HIGH_RISK_EXPR = f"{PROBABILITY_COL} >= {defaults.RISK_THRESHOLD}"
RISK_CLASS_EXPR = f"CASE {IS_HIGH_RISK_EXPR} WHEN true THEN 'high' WHEN false THEN 'low' END AS risk_class"


@dataclass(frozen=True)
class ServedModel:
    """A scaler and a classifier over the five model features. Only models loaded from a table have a `version`."""

    version: int | None
    pipeline: PipelineModel

    def __post_init__(self) -> None:
        if not find_stage(self.pipeline, ScalerModel):
            raise ValidationError("The model has no scaler")
        if not (
            find_stage(self.pipeline, LogisticModel)
            or find_stage(self.pipeline, TreeEnsemble)
        ):
            raise ValidationError("The model has no classifier")

    @classmethod
    def from_table(cls, model_versions_df: DataFrame) -> "ServedModel":
        """Load the highest version from a table of stored models."""
        return cls(*StoredModels.from_table(model_versions_df).served())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ServedModel":
        """Load either a model saved by training or a Parquet table of stored models."""
        if not files.exists(spark, path):
            raise FileNotFoundError(f"No model at {path}")
        if files.exists(spark, f"{path}/{MANIFEST_FILENAME}"):
            return cls(None, load_model(spark, path))
        return cls.from_table(read_parquet(spark, path))

    def score(self, df: DataFrame) -> DataFrame:
        """Add `risk_probability` and drop the five feature columns. Missing feature values are imputed with 0."""
        imputed_df = with_columns(
            df, {feature: number_or_zero(feature) for feature in MODEL_FEATURES}
        )
        return self.pipeline.transform(imputed_df).drop(*MODEL_FEATURES)

    def respond(self, validated_df: DataFrame) -> DataFrame:
        """Build one response per `check_requests` row, without a shuffle. Rejected requests get a null probability."""
        passthrough_cols = [
            quote(c)
            for c in validated_df.columns
            if c not in (*MODEL_FEATURES, "body", "is_valid", "reasons")
        ]
        responses_df = self.score(validated_df).selectExpr(
            *passthrough_cols,
            f"bigint({literal(self.version)}) AS {VERSION_COLUMN}",
            "if(is_valid, 'scored', 'rejected') AS status",
            f"if(is_valid, {PROBABILITY_COL}, NULL) AS {PROBABILITY_COL}",
        )
        return responses_df.selectExpr(
            "*", RISK_CLASS_EXPR, f"{IS_HIGH_RISK_EXPR} AS {LABEL_COL}"
        )


def write_partitioned_requests(requests: DataFrame, output_dir: str) -> DataFrame:
    """Validate the requests, then write and return the `requests` table partitioned by `is_valid`."""
    return write_table(
        _validate_and_drop_bodies(requests),
        f"{output_dir}/requests",
        partition_by="is_valid",
    )


@contextmanager
def cache_validated_requests(requests: DataFrame) -> Iterator[DataFrame]:
    """Yield the validated requests, cached for reuse across multiple writes and unpersisted on exit."""
    validated_df = _validate_and_drop_bodies(requests).persist()
    try:
        yield validated_df
    finally:
        validated_df.unpersist()


def score_requests(
    requests: DataFrame, model: ServedModel, output_dir: str
) -> DataFrame:
    """Write and return `responses`, and write rejected requests with their body and reasons to `quarantine`."""
    with cache_validated_requests(requests) as validated_df:
        table_builders = {
            "responses": lambda: model.respond(validated_df),
            "quarantine": lambda: get_rejected_requests(validated_df),
        }
        return write_tables(requests.sparkSession, table_builders, output_dir)[
            "responses"
        ]


def _validate_and_drop_bodies(requests: DataFrame) -> DataFrame:
    """Validate the requests and set `body` to null for the valid ones."""
    return with_columns(check_requests(requests), {"body": "if(is_valid, NULL, body)"})
