"""Check each query that has a `_SQL` constant against the result of running that SQL in DuckDB."""

import importlib
import pkgutil

import pytest

from tests.support import assert_matches_sql, session_settings, run_concurrently
from txrisk import queries
from txrisk.operators.joins import BROADCAST_LIMIT_SETTING

MODULES = [
    importlib.import_module(info.name)
    for info in pkgutil.iter_modules(queries.__path__, "txrisk.queries.")
]
CASES = {
    name: (query, getattr(module, f"{name.upper()}_SQL"))
    for module in MODULES
    for name, query in vars(module).items()
    if callable(query) and hasattr(module, f"{name.upper()}_SQL")
}
QUERIES_WITH_LOOKUPS = [
    "attach_rfm_features",
    "attach_risk_labels",
    "coercion_loss_report",
    "ledger_feed_upsert",
    "one_hot_encode",
    "rfm_incremental_refresh",
    "score_transactions_stream",
    "woe_encode",
]


def compare_all(spark, data_dir, query_names):
    def compare_query(name):
        query, sql = CASES[name]
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    return run_concurrently(compare_query, query_names)


@pytest.fixture(scope="module")
def on_sample_tables(spark, small_dir):
    return compare_all(spark, small_dir, CASES)


@pytest.fixture(scope="module")
def on_awkward_tables(spark, awkward_dir):
    return compare_all(spark, awkward_dir, CASES)


@pytest.fixture(scope="module")
def without_broadcasts(spark, awkward_dir):
    with session_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        return compare_all(spark, awkward_dir, QUERIES_WITH_LOOKUPS)


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_sample_tables(on_sample_tables, name):
    on_sample_tables[name].result()


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_edge_case_tables(on_awkward_tables, name):
    on_awkward_tables[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_matches_sql_with_broadcast_joins_disabled(without_broadcasts, name):
    without_broadcasts[name].result()
