"""Test that each stream matches its batch result regardless of arrival order, batch boundaries and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql
from txrisk.plans.request_scoring import ServedModel
from txrisk.queries import feed, scoring
from txrisk.schema import FEED_SCHEMA, REQUEST_SCHEMA
from txrisk.sources.tables import read_table
from txrisk.streaming.monitoring import (
    maintain_rfm,
    monitor_feed_quality,
    monitor_requests,
)
from txrisk.streaming.runner import read_batch_outputs, read_parquet_stream
from txrisk.streaming.scoring import score_request_stream, score_transaction_stream

SCHEMAS = {"ledger_feed": FEED_SCHEMA, "score_requests": REQUEST_SCHEMA}


@pytest.fixture
def model(spark, awkward_dir):
    return ServedModel.from_table(read_table(spark, awkward_dir, "model_versions"))


@pytest.fixture
def ledger(spark, awkward_dir):
    return read_table(spark, awkward_dir, "ledger")


@pytest.fixture
def run_with_a_crash(spark, awkward_dir, tmp_path, output):
    """Stream a table as three files, newest rows first, and simulate a crash by deleting the second batch's commit."""

    def run(table_name, start_stream):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet").sort_by(
            [("received_at", "descending")]
        )
        landing_dir = tmp_path / "landing"
        batch_size = len(table) // 3
        landing_dir.mkdir()

        def process_available():
            return start_stream(
                read_parquet_stream(
                    spark, str(landing_dir), SCHEMAS[table_name], files_per_batch=1
                )
            ).drain()

        pq.write_table(table[:batch_size], landing_dir / "1.parquet")
        pq.write_table(table[batch_size : 2 * batch_size], landing_dir / "2.parquet")
        process_available()
        for commit_file in ("1", ".1.crc"):
            Path(output, "checkpoint", "commits", commit_file).unlink()
        pq.write_table(table[2 * batch_size :], landing_dir / "3.parquet")
        return process_available()

    return run


def test_request_scores_and_quarantine_match_batch(
    spark, run_with_a_crash, model, output, awkward_dir
):
    responses = run_with_a_crash(
        "score_requests", lambda stream: score_request_stream(stream, model, output)
    )
    assert_matches_sql(responses, scoring.SCORE_REQUESTS_STREAM_SQL, awkward_dir)
    rejected_sql = f"""SELECT score_requests.*, reasons
                   FROM score_requests JOIN ({scoring.VALIDATE_REQUESTS_SQL}) USING (request_id) WHERE NOT is_valid"""
    assert_matches_sql(
        read_batch_outputs(spark, f"{output}/quarantine"), rejected_sql, awkward_dir
    )


def test_transaction_scores_match_batch(
    run_with_a_crash, ledger, model, output, awkward_dir
):
    scores = run_with_a_crash(
        "ledger_feed",
        lambda stream: score_transaction_stream(stream, ledger, model, output),
    )
    assert_matches_sql(scores, scoring.SCORE_TRANSACTIONS_STREAM_SQL, awkward_dir)


def test_hourly_request_metrics_match_batch(
    run_with_a_crash, model, output, awkward_dir
):
    hourly = run_with_a_crash(
        "score_requests", lambda stream: monitor_requests(stream, model, output)
    )
    assert_matches_sql(hourly, scoring.REQUEST_MONITOR_STREAM_SQL, awkward_dir)


def test_daily_feed_quality_matches_batch(
    run_with_a_crash, ledger, output, awkward_dir
):
    daily = run_with_a_crash(
        "ledger_feed", lambda stream: monitor_feed_quality(stream, ledger, output)
    )
    assert_matches_sql(daily, feed.FEED_QUALITY_STREAM_SQL, awkward_dir)


def test_rfm_matches_batch(run_with_a_crash, output, awkward_dir):
    rfm = run_with_a_crash("ledger_feed", lambda stream: maintain_rfm(stream, output))
    assert_matches_sql(rfm, feed.RFM_STREAM_SQL, awkward_dir)
