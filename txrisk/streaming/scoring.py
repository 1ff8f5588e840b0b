"""Streaming jobs that score incoming requests and transactions."""

from pyspark.sql import DataFrame

from txrisk.operators.joins import Lookup
from txrisk.operators.requests import get_rejected_requests
from txrisk.operators.rfm import build_rfm_features, with_account_features
from txrisk.plans.request_scoring import (
    RISK_CLASS_EXPR,
    ServedModel,
    cache_validated_requests,
)
from txrisk.schema import (
    ACCOUNT_ID_COL,
    MONEY_COLUMNS,
    PROBABILITY_COL,
    TRANSACTION_ID_COL,
)
from txrisk.sources.tables import write_table, write_tables
from txrisk.streaming.runner import (
    RunningStream,
    get_batch_path,
    read_batch_outputs,
    start_query,
)


def score_request_stream(
    requests_df: DataFrame,
    model: ServedModel,
    output_dir: str,
    trigger_interval: str | None = None,
) -> RunningStream:
    """Append scored valid requests to `responses`, and invalid requests with rejection reasons to `quarantine`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cache_validated_requests(batch_df) as validated_df:
            tables = {
                get_batch_path("responses", batch_id): lambda: model.respond(
                    validated_df.filter("is_valid")
                ).drop("status"),
                get_batch_path("quarantine", batch_id): lambda: get_rejected_requests(
                    validated_df
                ),
            }
            write_tables(batch_df.sparkSession, tables, output_dir)

    query = start_query(requests_df, process_batch, output_dir, trigger_interval)
    return RunningStream(
        query,
        lambda: read_batch_outputs(requests_df.sparkSession, f"{output_dir}/responses"),
    )


def score_transaction_stream(
    feed_df: DataFrame,
    ledger_df: DataFrame,
    model: ServedModel,
    output_dir: str,
    trigger_interval: str | None = None,
) -> RunningStream:
    """Append a score for every feed row to `scores`, using account RFM features built from `ledger_df` at startup."""
    rfm_lookup = Lookup.of(build_rfm_features(ledger_df))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = model.score(
            with_account_features(
                batch_df, rfm_lookup.narrowed_to(batch_df, ACCOUNT_ID_COL)
            )
        )
        output_df = scored_df.selectExpr(
            "feed_id",
            TRANSACTION_ID_COL,
            ACCOUNT_ID_COL,
            "is_known_account",
            PROBABILITY_COL,
            RISK_CLASS_EXPR,
        )
        write_table(output_df, get_batch_path(f"{output_dir}/scores", batch_id))

    query = start_query(
        feed_df.select("feed_id", TRANSACTION_ID_COL, ACCOUNT_ID_COL, *MONEY_COLUMNS),
        process_batch,
        output_dir,
        trigger_interval,
    )
    return RunningStream(
        query, lambda: read_batch_outputs(feed_df.sparkSession, f"{output_dir}/scores")
    )
