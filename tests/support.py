"""Helpers for building small test DataFrames and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from itertools import takewhile
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from txrisk.frames import create_small_df
from txrisk.schema import FEED_SCHEMA, LEDGER_SCHEMA

NAN = float("nan")

_DEFAULT_TRANSACTION = {
    "account_id": "a",
    "country_code": "901",
    "provider_id": "p",
    "product_category": "topup",
    "channel_id": "app",
    "amount": 1.0,
    "value": 1.0,
    "transaction_start_time": datetime(2024, 1, 1, 12),
    "pricing_strategy": "5",
    "fraud_result": 0,
}


def make_ledger_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a ledger DataFrame, filling unspecified columns with default values."""
    records = [
        _DEFAULT_TRANSACTION | {"transaction_id": f"t{index}"} | row
        for index, row in enumerate(rows)
    ]
    return create_small_df(
        spark,
        [[row.get(name) for name in LEDGER_SCHEMA.names] for row in records],
        LEDGER_SCHEMA.toDDL(),
    )


def make_feed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a feed DataFrame with defaults, like `make_ledger_df`. Each row must specify `feed_id`."""
    defaults = _DEFAULT_TRANSACTION | {"received_at": datetime(2024, 4, 1)}
    records = [
        defaults | {"transaction_id": f"f{row['feed_id']}"} | row for row in rows
    ]
    return create_small_df(
        spark,
        [[row.get(name) for name in FEED_SCHEMA.names] for row in records],
        FEED_SCHEMA.toDDL(),
    )


def make_single_column_df(
    spark: SparkSession, values: Iterable, data_type: str = "double"
) -> DataFrame:
    """Build a DataFrame with a single column named `x`."""
    return create_small_df(spark, [(value,) for value in values], f"x {data_type}")


def collect_column(df: DataFrame, column: str = "x") -> list:
    """Collect a column's values in row order."""
    return [row[column] for row in df.collect()]


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict keyed by the `key` column, asserting that its values are unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, ignoring order and allowing for floating-point error."""

    def sort_key(row: Sequence) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            float(f"{value:.6g}") for value in row if isinstance(value, float)
        ]

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def capture_executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every action run inside the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()

    def iter_executions_newest_first() -> Iterator:
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList()
        return map(executions.apply, reversed(range(executions.size())))

    plans = []
    last_execution_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield plans
    new_executions = takewhile(
        lambda execution: execution.executionId() > last_execution_id,
        iter_executions_newest_first(),
    )
    plans += [execution.physicalPlanDescription() for execution in new_executions]


@contextmanager
def capture_rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the number of rows each stage in the block read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    row_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield row_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    row_counts += [
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    ]


def run_concurrently(
    check: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run small Spark checks in a thread pool, since each alone leaves most cores idle. Return one future per name."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in names}


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC-AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    negative_scores = scores[labels == 0]
    return (
        float(
            np.mean(
                [
                    np.mean(np.sign(score - negative_scores))
                    for score in scores[labels == 1]
                ]
            )
            + 1
        )
        / 2
    )


def pairwise_silhouettes(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    """Compute each point's exact silhouette coefficient from pairwise distances."""
    scores = np.zeros(len(points))
    for index, (point, cluster) in enumerate(zip(points, clusters)):
        distances = np.linalg.norm(points - point, axis=1)
        if (cluster_size := (clusters == cluster).sum()) > 1:
            a = distances[clusters == cluster].sum() / (cluster_size - 1)
            b = min(
                distances[clusters == other].mean()
                for other in np.unique(clusters)
                if other != cluster
            )
            scores[index] = (b - a) / max(a, b) if max(a, b) else 0.0
    return scores


def standardised(values: np.ndarray) -> np.ndarray:
    """Return column-wise z-scores using the population standard deviation, or a scale of 1 for constant columns."""
    stddevs = values.std(axis=0)
    return (values - values.mean(axis=0)) / np.where(stddevs > 0, stddevs, 1)
