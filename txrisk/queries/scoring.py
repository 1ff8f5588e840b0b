"""Batch and streaming queries that score requests, transactions and accounts."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.frames import union_tagged
from txrisk.operators.labels import resolve_account_labels
from txrisk.operators.requests import check_requests, normalize_rows, get_valid_requests
from txrisk.plans.account_scoring import score_accounts, train_account_model
from txrisk.plans.request_scoring import (
    ServedModel,
    score_requests,
    write_partitioned_requests,
)
from txrisk.queries.sql_parts import (
    PARSE_NUMBER_TEMPLATE,
    FEED_CTE,
    RFM_FEATURES_CTE,
    HISTORY_CTE,
    MODEL_PROBABILITY_EXPR,
    SERVED_MODEL_CTE,
    render_per_column,
)
from txrisk.schema import (
    ACCOUNT_ID_COL,
    FEED_SCHEMA,
    LABEL_COL,
    MODEL_FEATURES,
    PROBABILITY_COL,
    REQUEST_SCHEMA,
)
from txrisk.session import new_work_folder
from txrisk.sources.tables import read_table
from txrisk.streaming.monitoring import monitor_requests
from txrisk.streaming.runner import stream_table
from txrisk.streaming.scoring import score_request_stream, score_transaction_stream

_VALIDATION_ERROR_TEMPLATE = """CASE WHEN raw.@ IS NULL THEN '@:missing' WHEN n.@ IS NULL THEN '@:not_number'
                 WHEN n.@ < 0 THEN '@:negative' END"""
VALIDATED_REQUESTS_CTES = f"""
documents AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM score_requests),
raw AS (
    SELECT request_id, received_at, json_type(document, '$.features') = 'OBJECT' AS has_features,
           {render_per_column("json_extract_string(document, '$.features.@') AS @", MODEL_FEATURES)}
    FROM documents),
checked AS (
    SELECT n.*, received_at, if(has_features, concat_ws(',', {render_per_column(_VALIDATION_ERROR_TEMPLATE, MODEL_FEATURES)}), 'malformed') AS reasons
    FROM raw JOIN (SELECT request_id, {render_per_column(f"{PARSE_NUMBER_TEMPLATE} AS @", MODEL_FEATURES)} FROM raw) n USING (request_id))"""
_RESPONSES_CTES = f"""{VALIDATED_REQUESTS_CTES}, {SERVED_MODEL_CTE},
responses AS (
    SELECT request_id, received_at, model_version, if(reasons = '', 'scored', 'rejected') AS status,
           CASE WHEN reasons = '' THEN {MODEL_PROBABILITY_EXPR} END AS risk_probability,
           CASE WHEN risk_probability >= 0.5 THEN 'high' WHEN risk_probability < 0.5 THEN 'low' END AS risk_class,
           risk_probability >= 0.5 AS is_high_risk
    FROM checked, served)"""


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def _read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "score_requests", REQUEST_SCHEMA)


def _load_served_model(spark: SparkSession, data_dir: str) -> ServedModel:
    return ServedModel.from_table(read_table(spark, data_dir, "model_versions"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's features and any rejection reasons, writing valid and rejected requests separately."""
    validated_df = write_partitioned_requests(
        _load_requests(spark, data_dir), new_work_folder(spark, "checked-requests")
    )
    return validated_df.select("request_id", *MODEL_FEATURES, "is_valid", "reasons")


VALIDATE_REQUESTS_SQL = f"""
WITH {VALIDATED_REQUESTS_CTES} SELECT * EXCLUDE (received_at, reasons), reasons = '' AS is_valid, reasons FROM checked"""


def row_normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each valid request row-wise across its five features."""
    valid_df = get_valid_requests(check_requests(_load_requests(spark, data_dir)))
    return normalize_rows(valid_df.select("request_id", *MODEL_FEATURES))


ROW_NORMALIZE_REQUESTS_SQL = f"""
WITH {VALIDATED_REQUESTS_CTES}
SELECT request_id, {render_per_column("(@ - list_avg(numbers)) / (list_stddev_pop(numbers) + 1e-8) AS @", MODEL_FEATURES)}
FROM (SELECT *, [{", ".join(MODEL_FEATURES)}] AS numbers FROM checked WHERE reasons = '')"""


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per request from the served model, quarantining rejected requests."""
    output_dir = new_work_folder(spark, "request-scores")
    return score_requests(
        _load_requests(spark, data_dir), _load_served_model(spark, data_dir), output_dir
    ).drop("received_at")


SCORE_REQUESTS_BATCH_SQL = (
    f"WITH {_RESPONSES_CTES} SELECT * EXCLUDE (received_at) FROM responses"
)


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream and return the responses for all valid requests."""
    output_dir = new_work_folder(spark, "request-stream")
    return score_request_stream(
        _read_request_stream(spark, data_dir),
        _load_served_model(spark, data_dir),
        output_dir,
    ).drain()


SCORE_REQUESTS_STREAM_SQL = f"WITH {_RESPONSES_CTES} SELECT * EXCLUDE (status) FROM responses WHERE status = 'scored'"


def request_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the request stream into hourly volume, rejection and predicted risk metrics."""
    output_dir = new_work_folder(spark, "request-monitor")
    return monitor_requests(
        _read_request_stream(spark, data_dir),
        _load_served_model(spark, data_dir),
        output_dir,
    ).drain()


REQUEST_MONITOR_STREAM_SQL = f"""
WITH {_RESPONSES_CTES}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (status = 'rejected') AS n_rejected, count(*) FILTER (is_high_risk) AS n_high_risk,
       avg(risk_probability) AS mean_probability
FROM responses GROUP BY 1"""


def score_transactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction in the feed stream using its account's historical RFM features."""
    feed_stream = stream_table(spark, data_dir, "ledger_feed", FEED_SCHEMA)
    ledger_df = read_table(spark, data_dir, "ledger")
    output_dir = new_work_folder(spark, "transaction-stream")
    return score_transaction_stream(
        feed_stream, ledger_df, _load_served_model(spark, data_dir), output_dir
    ).drain()


SCORE_TRANSACTIONS_STREAM_SQL = f"""
WITH {HISTORY_CTE}, {FEED_CTE}, {RFM_FEATURES_CTE}, {SERVED_MODEL_CTE}, enriched AS (
    SELECT feed_id, transaction_id, account_id, figures.frequency IS NOT NULL AS is_known_account,
           {render_per_column("coalesce(@, 0) AS @", MODEL_FEATURES)}
    FROM feed LEFT JOIN figures USING (account_id))
SELECT feed_id, transaction_id, account_id, is_known_account, {MODEL_PROBABILITY_EXPR} AS risk_probability,
       if(risk_probability >= 0.5, 'high', 'low') AS risk_class
FROM enriched, served"""


def score_new_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the ledger's labelled accounts, then score the ledger and feed accounts."""
    ledger_df, feed_df, labels_df = (
        read_table(spark, data_dir, name)
        for name in ("ledger", "ledger_feed", "account_labels")
    )
    output_dir = new_work_folder(spark, "account-scores")
    ledger_scores_df = train_account_model(ledger_df, labels_df, output_dir)
    feed_scores_df = score_accounts(
        feed_df, f"{output_dir}/model", f"{output_dir}/feed"
    )
    scores_df = union_tagged(
        {"ledger": ledger_scores_df, "ledger_feed": feed_scores_df}, "source_table"
    )
    return scores_df.join(
        resolve_account_labels(labels_df), ACCOUNT_ID_COL, "left"
    ).selectExpr(
        "source_table",
        ACCOUNT_ID_COL,
        "n_transactions",
        f"{LABEL_COL} AS label",
        PROBABILITY_COL,
        "risk_class",
    )
