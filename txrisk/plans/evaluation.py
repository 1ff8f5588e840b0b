"""Evaluate and compare models on labeled data."""

from collections.abc import Hashable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from txrisk.frames import create_small_df
from txrisk.learning.stored_models import VERSION_COLUMN, StoredModels
from txrisk.operators.metrics import confusion_metrics, exact_roc_auc
from txrisk.schema import MODEL_FEATURES
from txrisk.session import run_concurrently
from txrisk.sources import files

MODEL_METRICS_DDL = (
    "tp bigint, fp bigint, tn bigint, fn bigint,"
    " accuracy double, precision_score double, recall_score double, f1_score double, roc_auc double"
)


class ModelMetrics(NamedTuple):
    """Evaluation metrics for one model. The defaults apply to a model with no scored rows."""

    tp: int = 0
    fp: int = 0
    tn: int = 0
    fn: int = 0
    accuracy: float = 0.0
    precision_score: float = 0.0
    recall_score: float = 0.0
    f1_score: float = 0.0
    roc_auc: float | None = None


def rank_models(
    scored_df: DataFrame, model_col: str, models: Sequence[Hashable]
) -> dict[Hashable, ModelMetrics]:
    """Return the metrics of `models` sorted by descending ROC-AUC. Ties keep the input order."""
    metrics = {model: {} for model in models}
    metric_dfs = confusion_metrics(scored_df, model_col), exact_roc_auc(
        scored_df, model_col
    ).select(model_col, "roc_auc")
    for rows in run_concurrently(
        scored_df.sparkSession, [df.collect for df in metric_dfs]
    ):
        for row in rows:
            row_dict = row.asDict()
            metrics[row_dict.pop(model_col)].update(row_dict)
    ranked_models = sorted(
        models, key=lambda model: -(metrics[model].get("roc_auc") or 0.0)
    )
    return {model: ModelMetrics(**metrics[model]) for model in ranked_models}


def compare_stored_models(
    labeled_df: DataFrame, models: StoredModels, output: str
) -> DataFrame:
    """Rank the stored models and write the comparison to `leaderboard.json`, in place of an earlier one."""
    spark = labeled_df.sparkSession
    names_by_version = {row[VERSION_COLUMN]: row.model_name for row in models.rows}
    ranking = rank_models(
        models.score_all(labeled_df), VERSION_COLUMN, list(names_by_version)
    )
    entries = [
        {
            VERSION_COLUMN: version,
            "model_name": names_by_version[version],
            **metrics._asdict(),
            "model_rank": rank,
            "is_best": rank == 1,
        }
        for rank, (version, metrics) in enumerate(ranking.items(), start=1)
    ]
    leaderboard = {
        "best_model": entries[0],
        "models": entries,
        "feature_names": MODEL_FEATURES,
    }
    files.write_json(spark, leaderboard, f"{output}/leaderboard.json")
    ddl = f"{VERSION_COLUMN} bigint, model_name string, {MODEL_METRICS_DDL}, model_rank int, is_best boolean"
    return create_small_df(spark, [list(entry.values()) for entry in entries], ddl)
