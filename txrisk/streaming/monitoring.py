"""Streaming aggregations: hourly request metrics, daily feed quality metrics and per-account RFM."""

from pyspark.sql import DataFrame

from txrisk.frames import aggregate, with_columns, nan_to_null
from txrisk.functions.sql import literal
from txrisk.functions.times import as_timestamp_ntz, start_of_hour
from txrisk.operators.quantiles import exact_quartiles
from txrisk.operators.requests import check_requests
from txrisk.operators.rfm import aggregate_account_activity, with_recency
from txrisk.plans.request_scoring import ServedModel
from txrisk.schema import (
    ACCOUNT_ID_COL,
    AMOUNT_COL,
    FRAUD_COL,
    LABEL_COL,
    LEDGER_COLUMNS,
    PROBABILITY_COL,
)
from txrisk.streaming.runner import RunningStream, start_upsert_stream


def monitor_requests(
    requests_df: DataFrame,
    model: ServedModel,
    output_dir: str,
    trigger_interval: str | None = None,
) -> RunningStream:
    """Upsert request counts, rejection counts and predicted risk into the `hourly` table, keyed by arrival hour."""
    responses_df = model.respond(check_requests(requests_df))
    hourly_df = aggregate(
        with_columns(
            responses_df, {"hour_start": start_of_hour(as_timestamp_ntz("received_at"))}
        ),
        ["hour_start"],
        n_requests="count(*)",
        n_rejected="count_if(status = 'rejected')",
        n_high_risk=f"count_if({LABEL_COL})",
        mean_probability=f"avg({PROBABILITY_COL})",
    )
    return start_upsert_stream(
        hourly_df, "hour_start", output_dir, "hourly", trigger_interval
    )


def monitor_feed_quality(
    feed_df: DataFrame,
    ledger_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> RunningStream:
    """Upsert completeness, outlier and fraud label metrics into the `daily` table, keyed by arrival date.

    Outliers are amounts outside the IQR fences computed from `ledger_df`.
    """
    quartiles = exact_quartiles(ledger_df, [AMOUNT_COL]).get(AMOUNT_COL)
    lower_bound, upper_bound = map(
        literal, quartiles.fences() if quartiles else (None, None)
    )
    non_null_count_expr = " + ".join(f"count({column})" for column in LEDGER_COLUMNS)
    daily_df = aggregate(
        with_columns(
            nan_to_null(feed_df),
            {"received_date": f"date({as_timestamp_ntz('received_at')})"},
        ),
        ["received_date"],
        n_rows="count(*)",
        completeness=f"({non_null_count_expr}) / (count(*) * {len(LEDGER_COLUMNS)})",
        n_missing_amount=f"count_if({AMOUNT_COL} IS NULL)",
        n_outliers=f"count_if({AMOUNT_COL} < {lower_bound} OR {AMOUNT_COL} > {upper_bound})",
        n_fraud=f"count_if({FRAUD_COL} = 1)",
        n_unreviewed=f"count_if({FRAUD_COL} IS NULL)",
    )
    return start_upsert_stream(
        daily_df, "received_date", output_dir, "daily", trigger_interval
    )


def maintain_rfm(
    feed_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> RunningStream:
    """Upsert per-account activity into the `accounts` table. Recency is computed on read, so it is never stale."""
    stream = start_upsert_stream(
        aggregate_account_activity(feed_df),
        ACCOUNT_ID_COL,
        output_dir,
        "accounts",
        trigger_interval,
    )
    return RunningStream(stream.query, lambda: with_recency(stream.read()))
