"""Explainability, calibration and drift queries for the served model."""

from pyspark.sql import DataFrame, SparkSession

from txrisk import defaults
from txrisk.plans.oversight import explain_requests, recalibrate, report_drift
from txrisk.plans.request_scoring import ServedModel
from txrisk.plans.training_data import get_labelled_cases
from txrisk.queries.scoring import VALIDATED_REQUESTS_CTES
from txrisk.queries.sql_parts import (
    MODEL_PROBABILITY_EXPR,
    SERVED_MODEL_CTE,
    render_per_column,
    unpivot_sql,
)
from txrisk.schema import MODEL_FEATURES, PROBABILITY_COL
from txrisk.session import new_work_folder
from txrisk.sources.tables import read_table


def _load_labelled_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_cases(read_table(spark, data_dir, "reviewed_requests"))


def _load_requests_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ServedModel]:
    model = ServedModel.from_table(read_table(spark, data_dir, "model_versions"))
    return read_table(spark, data_dir, "score_requests"), model


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution (Shapley value) to the risk probability of each valid request."""
    audit_log_df = explain_requests(
        *_load_requests_and_model(spark, data_dir),
        new_work_folder(spark, "explanations"),
    )
    return audit_log_df.drop("received_at", "risk_class")


_COALITION_LOGIT_TERMS = " + ".join(
    f"(members >> {index} & 1) * {f}_weight * ({f} - {f}_mean) / {f}_scale"
    for index, f in enumerate(MODEL_FEATURES)
)
_SHAPLEY_VALUE_EXPRS = ", ".join(
    f"sum(worth * if(members >> {index} & 1, 1 / size, -1 / (5 - size)) * share_of_orders) AS {feature}_effect"
    for index, feature in enumerate(MODEL_FEATURES)
)
EXPLAIN_SCORES_SQL = f"""
WITH {VALIDATED_REQUESTS_CTES}, {SERVED_MODEL_CTE}, coalitions AS (
    SELECT request_id, model_version, members, bit_count(members) AS size,
           factorial(size) * factorial(5 - size) / 120 AS share_of_orders,
           1 / (1 + exp(-(intercept + {_COALITION_LOGIT_TERMS}))) AS worth
    FROM checked, served, range(32) AS numbers(members) WHERE reasons = ''),
effects AS (
    SELECT request_id, model_version, max(worth) FILTER (size = 5) AS risk_probability,
           max(worth) FILTER (size = 0) AS base_probability, {_SHAPLEY_VALUE_EXPRS},
           greatest({render_per_column("@_effect", MODEL_FEATURES)}) AS highest
    FROM coalitions GROUP BY 1, 2)
SELECT * EXCLUDE (highest),
       CASE WHEN highest <= 1e-9 THEN NULL {render_per_column("WHEN @_effect > highest - 1e-14 THEN '@'", MODEL_FEATURES, " ")}
       END AS main_reason
FROM effects"""


def recalibrate_served_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's raw probability and its probability calibrated on the reviewed cases."""
    output_dir = new_work_folder(spark, "recalibration")
    return recalibrate(
        _load_labelled_cases(spark, data_dir),
        *_load_requests_and_model(spark, data_dir),
        output_dir,
    )


def serving_drift_report(
    spark: SparkSession, data_dir: str, threshold: float = defaults.DRIFT_THRESHOLD
) -> DataFrame:
    """Report daily drift in request features and predicted probabilities, using the reviewed cases as the baseline."""
    output_dir = new_work_folder(spark, "serving-drift")
    return report_drift(
        _load_labelled_cases(spark, data_dir),
        *_load_requests_and_model(spark, data_dir),
        output_dir,
        threshold,
    )


SERVING_DRIFT_REPORT_SQL = f"""
WITH {VALIDATED_REQUESTS_CTES}, {SERVED_MODEL_CTE},
arrivals AS (SELECT received_at::DATE AS request_date, {", ".join(MODEL_FEATURES)} FROM checked WHERE reasons = ''),
sides AS (
    SELECT 1 AS is_request, * FROM arrivals
    UNION ALL
    SELECT 0, request_date, {render_per_column("coalesce(if(isnan(@), NULL, @), 0)", MODEL_FEATURES)}
    FROM reviewed_requests, (SELECT DISTINCT request_date FROM arrivals) WHERE is_high_risk IN (0, 1)),
scored AS (SELECT sides.*, {MODEL_PROBABILITY_EXPR} AS risk_probability FROM sides, served),
gaps AS (
    SELECT *, sum(is_request) OVER up_to / sum(is_request) OVER own
              - sum(1 - is_request) OVER up_to / nullif(sum(1 - is_request) OVER own, 0) AS gap
    FROM ({unpivot_sql("scored", [*MODEL_FEATURES, PROBABILITY_COL], extra=", is_request, request_date")})
    WINDOW own AS (PARTITION BY request_date, column_name),
           up_to AS (PARTITION BY request_date, column_name ORDER BY x))
SELECT request_date, column_name AS subject, count(*) FILTER (is_request = 0) AS n_baseline,
       count(*) FILTER (is_request = 1) AS n_requests, avg(x) FILTER (is_request = 0) AS baseline_mean,
       avg(x) FILTER (is_request = 1) AS request_mean, max(abs(gap)) AS ks
FROM gaps GROUP BY 1, 2"""
