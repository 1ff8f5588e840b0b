"""Evaluation of the stored models on labelled cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from txrisk.frames import create_small_df
from txrisk.learning.stored_models import VERSION_COLUMN, StoredModels
from txrisk.operators.labels import with_account_labels
from txrisk.operators.metrics import (
    approximate_roc_auc,
    calibration_curve,
    confusion_metrics,
    ranking_metrics,
)
from txrisk.operators.rfm import build_rfm_features
from txrisk.plans.evaluation import compare_stored_models
from txrisk.plans.request_scoring import ServedModel
from txrisk.plans.training_data import get_labelled_cases, build_transaction_cases
from txrisk.queries.sql_parts import MODEL_PROBABILITY_EXPR, render_per_column
from txrisk.schema import MODEL_FEATURES
from txrisk.session import new_work_folder
from txrisk.sources.tables import read_table

_CLASS_COUNTS = ["n_positive", "n_negative"]
_SCORED_CTES = f"""
cases AS (
    SELECT is_high_risk AS y, {render_per_column("coalesce(if(isnan(@), NULL, @), 0) AS @", MODEL_FEATURES)}
    FROM reviewed_requests WHERE is_high_risk IN (0, 1)),
scored AS (SELECT model_version, y, {MODEL_PROBABILITY_EXPR} AS p FROM model_versions LEFT JOIN cases ON true)"""


def _load_labelled_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_cases(read_table(spark, data_dir, "reviewed_requests"))


def _load_models(spark: SparkSession, data_dir: str) -> StoredModels:
    return StoredModels.from_table(read_table(spark, data_dir, "model_versions"))


def _include_all_models(metrics: DataFrame, models: StoredModels) -> DataFrame:
    """Return a row for each model, even if there were no cases. `metrics` must have at most one row per model."""
    versions = create_small_df(
        metrics.sparkSession,
        [(row[VERSION_COLUMN],) for row in models.rows],
        f"{VERSION_COLUMN} bigint",
    )
    return versions.join(broadcast(metrics), VERSION_COLUMN, "left")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1 for each stored model."""
    models = _load_models(spark, data_dir)
    return _include_all_models(
        confusion_metrics(
            models.score_all(_load_labelled_cases(spark, data_dir)), VERSION_COLUMN
        ),
        models,
    ).fillna(0)


CLASSIFICATION_METRICS_SQL = f"""
WITH {_SCORED_CTES}
SELECT model_version, count(*) FILTER (p > 0.5 AND y = 1) AS tp, count(*) FILTER (p > 0.5 AND y = 0) AS fp,
       count(*) FILTER (p <= 0.5 AND y = 0) AS tn, count(*) FILTER (p <= 0.5 AND y = 1) AS fn,
       (tp + tn) / greatest(count(y), 1) AS accuracy, tp / greatest(tp + fp, 1) AS precision_score,
       tp / greatest(tp + fn, 1) AS recall_score, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
FROM scored GROUP BY 1"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC, Gini coefficient and Kolmogorov-Smirnov statistic for each stored model."""
    models = _load_models(spark, data_dir)
    metrics = ranking_metrics(
        models.score_all(_load_labelled_cases(spark, data_dir)), VERSION_COLUMN
    )
    return _include_all_models(metrics, models).fillna(0, _CLASS_COUNTS)


ROC_AUC_SQL = f"""
WITH {_SCORED_CTES}, ranked AS (
    SELECT *, rank() OVER up_to + (count(*) OVER (PARTITION BY model_version, p) - 1) / 2 AS midrank,
           sum(y) OVER up_to / nullif(sum(y) OVER own, 0)
               - sum(1 - y) OVER up_to / nullif(sum(1 - y) OVER own, 0) AS gap
    FROM scored WINDOW own AS (PARTITION BY model_version), up_to AS (PARTITION BY model_version ORDER BY p))
SELECT model_version, count(*) FILTER (y = 1) AS n_positive, count(*) FILTER (y = 0) AS n_negative,
       (sum(midrank * y) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc,
       2 * roc_auc - 1 AS gini, max(abs(gap)) AS ks
FROM ranked GROUP BY 1"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored models by ROC-AUC and save the comparison as JSON."""
    output_dir = new_work_folder(spark, "leaderboard")
    leaderboard = compare_stored_models(
        _load_labelled_cases(spark, data_dir), _load_models(spark, data_dir), output_dir
    )
    return leaderboard.drop("tp", "fp", "tn", "fn")


MODEL_LEADERBOARD_SQL = f"""
SELECT model_version, model_name, accuracy, precision_score, recall_score, f1_score, roc_auc,
       (row_number() OVER (ORDER BY roc_auc DESC, model_version))::INTEGER AS model_rank, model_rank = 1 AS is_best
FROM model_versions
JOIN ({CLASSIFICATION_METRICS_SQL}) USING (model_version)
JOIN ({ROC_AUC_SQL}) USING (model_version)"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's calibration curve: predicted probability against observed high-risk rate."""
    served_model = ServedModel.from_table(read_table(spark, data_dir, "model_versions"))
    return calibration_curve(served_model.score(_load_labelled_cases(spark, data_dir)))


SCORE_CALIBRATION_SQL = f"""
WITH {_SCORED_CTES}
SELECT bin_no::INTEGER AS bin_no, count(y) AS n_cases, count(*) FILTER (y = 1) AS n_positive,
       avg(p) AS mean_probability, avg(y) AS observed_rate
FROM range(10) bins(bin_no)
LEFT JOIN (SELECT * FROM scored WHERE model_version = (SELECT max(model_version) FROM model_versions))
    ON bin_no = least(floor(10 * p), 9)
GROUP BY 1"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored model's ROC-AUC over all ledger transactions, to within 0.002."""
    ledger = read_table(spark, data_dir, "ledger")
    models = _load_models(spark, data_dir)
    cases = build_transaction_cases(
        ledger,
        with_account_labels(
            build_rfm_features(ledger), read_table(spark, data_dir, "account_labels")
        ),
    )
    return _include_all_models(
        approximate_roc_auc(models.score_all(cases), VERSION_COLUMN), models
    ).fillna(0, _CLASS_COUNTS)
