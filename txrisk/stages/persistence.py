"""Save and load fitted pipelines using a human-readable JSON manifest, so later jobs can apply them unchanged."""

import dataclasses
import importlib
import uuid

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txrisk.errors import ValidationError
from txrisk.sources import files
from txrisk.stages.base import Step, flatten_stages

MANIFEST_FILENAME = "model.json"


def save_model(spark: SparkSession, model: Transformer, path: str) -> None:
    """Save a fitted pipeline or single stage to the directory `path`, replacing any existing model.

    Fitted values are stored in `model.json`. Lookup tables and Spark ML models are written to a new
    subdirectory. The manifest is written last, so the previous model stays intact until then.
    """
    parts_dir = f"parts-{uuid.uuid4().hex}"
    entries = [
        _save_stage(stage, path, f"{parts_dir}/{index}")
        for index, stage in enumerate(flatten_stages(model))
    ]
    files.write_json(spark, {"stages": entries}, f"{path}/{MANIFEST_FILENAME}")


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a model saved by `save_model`. This imports the classes in the manifest, so only load trusted models."""
    entries = files.read_json(spark, f"{path}/{MANIFEST_FILENAME}")["stages"]
    return PipelineModel([_load_stage(spark, entry, path) for entry in entries])


def fit_and_save(estimator: Estimator, train_df: DataFrame, path: str) -> PipelineModel:
    """Fit and save a model, then return the reloaded copy, which has no lineage back to `train_df`."""
    save_model(train_df.sparkSession, estimator.fit(train_df), path)
    return load_model(train_df.sparkSession, path)


def _save_stage(stage: Transformer, model_dir: str, stage_dir: str) -> dict:
    entry = {"class": f"{type(stage).__module__}.{type(stage).__qualname__}"}
    if isinstance(stage, Step):
        entry |= {"values": {}, "tables": {}}
        for field in dataclasses.fields(stage):
            value = getattr(stage, field.name)
            if isinstance(value, DataFrame):
                value.write.parquet(f"{model_dir}/{stage_dir}/{field.name}")
                entry["tables"][field.name] = {
                    "folder": f"{stage_dir}/{field.name}",
                    "schema": value.schema.jsonValue(),
                }
            else:
                entry["values"][field.name] = value
    elif isinstance(stage, MLWritable):
        stage.save(f"{model_dir}/{stage_dir}")
        entry["folder"] = stage_dir
    else:
        raise TypeError(
            f"Cannot save {entry['class']}: a stage must be a Step dataclass or MLWritable"
        )
    return entry


def _load_stage(spark: SparkSession, entry: dict, model_dir: str) -> Transformer:
    module_name, _, class_name = entry["class"].rpartition(".")
    stage_cls = getattr(importlib.import_module(module_name), class_name)
    if not (isinstance(stage_cls, type) and issubclass(stage_cls, Transformer)):
        raise ValidationError(f"{entry['class']} is not a pipeline stage")
    if "folder" in entry:
        return stage_cls.load(f"{model_dir}/{entry['folder']}")
    tables = {
        field: spark.read.schema(StructType.fromJson(table["schema"])).parquet(
            f"{model_dir}/{table['folder']}"
        )
        for field, table in entry["tables"].items()
    }
    return stage_cls(**entry["values"], **tables)
