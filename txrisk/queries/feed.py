"""Incremental and streaming queries over the feed of new and corrected transactions."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.plans.upkeep import LedgerStore, RfmStore, split_into_batches
from txrisk.queries.sql_parts import (
    FEED_CTE,
    HISTORY_CTE,
    LOWER_FENCE_TEMPLATE,
    UPPER_FENCE_TEMPLATE,
    render_per_column,
    rfm_sql,
)
from txrisk.schema import FEED_SCHEMA, LEDGER_COLUMNS
from txrisk.session import new_work_folder
from txrisk.sources.tables import read_table
from txrisk.streaming.monitoring import maintain_rfm, monitor_feed_quality
from txrisk.streaming.runner import stream_table

N_FEED_BATCHES = 2

_MERGED_CTES = f"""{HISTORY_CTE}, {FEED_CTE}, merged AS (
    SELECT * EXCLUDE (received_at) FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM feed)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC NULLS LAST, feed_id DESC) = 1)"""


def _upsert_feed_batches(store: LedgerStore | RfmStore, data_dir: str) -> None:
    store.initialize(read_table(store.spark, data_dir, "ledger"))
    for batch_df in split_into_batches(
        read_table(store.spark, data_dir, "ledger_feed"), N_FEED_BATCHES
    ):
        store.merge(batch_df)


def ledger_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored ledger in batches and return the final table."""
    store = LedgerStore(spark, new_work_folder(spark, "stored-ledger"))
    _upsert_feed_batches(store, data_dir)
    return store.table.read().drop("received_at")


LEDGER_FEED_UPSERT_SQL = f"WITH {_MERGED_CTES} SELECT * FROM merged"


def rfm_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored RFM table from each feed batch and return the final table."""
    store = RfmStore(spark, new_work_folder(spark, "stored-rfm"))
    _upsert_feed_batches(store, data_dir)
    return store.read()


RFM_INCREMENTAL_REFRESH_SQL = f"WITH {_MERGED_CTES} {rfm_sql('merged')}"


def rfm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-account RFM features from the feed stream."""
    feed_stream = stream_table(spark, data_dir, "ledger_feed", FEED_SCHEMA)
    return maintain_rfm(feed_stream, new_work_folder(spark, "rfm-stream")).drain()


RFM_STREAM_SQL = f"WITH {FEED_CTE} {rfm_sql('feed')}"


def feed_quality_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate missing values, outliers and fraud labels in the feed stream by arrival date."""
    feed_stream = stream_table(spark, data_dir, "ledger_feed", FEED_SCHEMA)
    ledger_df = read_table(spark, data_dir, "ledger")
    return monitor_feed_quality(
        feed_stream, ledger_df, new_work_folder(spark, "feed-quality")
    ).drain()


FEED_QUALITY_STREAM_SQL = f"""
WITH {HISTORY_CTE}, {FEED_CTE},
fences AS (SELECT {render_per_column(f"{LOWER_FENCE_TEMPLATE} AS low, {UPPER_FENCE_TEMPLATE} AS high", ["amount"])} FROM history)
SELECT received_at::DATE AS received_date, count(*) AS n_rows,
       1 - ({render_per_column("count(*) - count(@)", LEDGER_COLUMNS, " + ")}) / (16 * count(*)) AS completeness,
       count(*) - count(amount) AS n_missing_amount, count(*) FILTER (amount NOT BETWEEN low AND high) AS n_outliers,
       count(*) FILTER (fraud_result = 1) AS n_fraud, count(*) - count(fraud_result) AS n_unreviewed
FROM feed, fences GROUP BY 1"""
