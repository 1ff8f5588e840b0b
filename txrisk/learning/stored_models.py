"""Linear scoring models stored as table rows, each with its scaler parameters."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row

from txrisk.errors import ValidationError
from txrisk.frames import collect_at_most, require_columns
from txrisk.functions.numeric import sigmoid
from txrisk.functions.sql import literal
from txrisk.learning.logistic import LogisticModel
from txrisk.operators.metrics import MAX_MODELS
from txrisk.schema import LABEL_COL, MODEL_FEATURES, PROBABILITY_COL
from txrisk.stages.scaling import ScalerModel

VERSION_COLUMN = "model_version"

_FEATURE_PARAM_SUFFIXES = ("mean", "scale", "weight")
_COEFFICIENT_COLUMNS = (
    "intercept",
    *(
        f"{feature}_{suffix}"
        for feature in MODEL_FEATURES
        for suffix in _FEATURE_PARAM_SUFFIXES
    ),
)


@dataclass(frozen=True)
class StoredModels:
    """All stored model versions in ascending order. The latest version is used for serving."""

    rows: list[Row]

    @classmethod
    def from_table(cls, models_df: DataFrame) -> "StoredModels":
        """Collect the model table, raising `ValidationError` if it is empty or lacks model or scaler parameters."""
        require_columns(
            models_df,
            [VERSION_COLUMN, "model_name", *_COEFFICIENT_COLUMNS],
            "The model table",
        )
        rows = sorted(
            collect_at_most(models_df, MAX_MODELS, "stored models"),
            key=lambda row: row[VERSION_COLUMN],
        )
        if not rows:
            raise ValidationError("There is no stored model")
        for row in rows:
            if null_columns := [
                name for name in _COEFFICIENT_COLUMNS if row[name] is None
            ]:
                raise ValidationError(
                    f"Model version {row[VERSION_COLUMN]} lacks {', '.join(null_columns)}"
                )
        return cls(rows)

    def served(self) -> tuple[int, PipelineModel]:
        """Return the latest version number and a pipeline of its scaler and classifier."""
        row = self.rows[-1]
        means, scales, weights = (
            {f: row[f"{f}_{suffix}"] for f in MODEL_FEATURES}
            for suffix in _FEATURE_PARAM_SUFFIXES
        )
        return row[VERSION_COLUMN], PipelineModel(
            [ScalerModel(means, scales), LogisticModel(row.intercept, weights)]
        )

    def score_all(self, labelled_df: DataFrame) -> DataFrame:
        """Score every labelled row with every model version in a single scan."""
        models = [
            {name: row[name] for name in (VERSION_COLUMN, *_COEFFICIENT_COLUMNS)}
            for row in self.rows
        ]
        z = " + ".join(
            [
                "intercept",
                *(f"{f}_weight * ({f} - {f}_mean) / {f}_scale" for f in MODEL_FEATURES),
            ]
        )
        return labelled_df.selectExpr(
            *MODEL_FEATURES, LABEL_COL, f"inline({literal(models)})"
        ).selectExpr(
            f"bigint({VERSION_COLUMN}) AS {VERSION_COLUMN}",
            LABEL_COL,
            f"{sigmoid(z)} AS {PROBABILITY_COL}",
        )
