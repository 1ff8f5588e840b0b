"""Tests for merging feed batches into the stored ledger and RFM tables."""

import re
from datetime import datetime

import pytest

from tests.support import (
    NAN,
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    capture_executed_plans,
    make_feed_df,
    make_ledger_df,
    capture_rows_read,
    session_settings,
)
from txrisk.operators.joins import BROADCAST_LIMIT_SETTING
from txrisk.operators.rfm import build_rfm_table
from txrisk.plans.upkeep import LedgerStore, RfmStore, split_into_batches
from txrisk.queries import feed as feed_queries
from txrisk.sources.keyed_table import KeyedTable
from txrisk.sources.tables import read_table

TIME_COLUMN = "transaction_start_time"


def merge_out_of_order(store, data_dir):
    ledger = read_table(store.spark, data_dir, "ledger")
    first, second, third = split_into_batches(
        read_table(store.spark, data_dir, "ledger_feed"), 3
    )
    for batch in (third, first, second, first):
        store.initialize(ledger)
        store.merge(batch)


def test_ledger_merge_is_idempotent_and_order_independent(spark, awkward_dir, output):
    store = LedgerStore(spark, output)
    merge_out_of_order(store, awkward_dir)
    assert_matches_sql(
        store.table.read().drop("received_at"),
        feed_queries.LEDGER_FEED_UPSERT_SQL,
        awkward_dir,
    )


def test_rfm_merge_is_idempotent_and_order_independent(spark, awkward_dir, output):
    store = RfmStore(spark, output)
    merge_out_of_order(store, awkward_dir)
    assert_matches_sql(
        store.read(), feed_queries.RFM_INCREMENTAL_REFRESH_SQL, awkward_dir
    )


@pytest.mark.parametrize("failing_table", ["partials", "accounts", "transactions"])
def test_correction_replaces_old_values_when_interrupted_merge_is_retried(
    spark, output, monkeypatch, failing_table
):
    history = [
        {"account_id": "old", "amount": 900.0},
        {"account_id": "idle"},
        {"account_id": None, TIME_COLUMN: datetime(2030, 1, 1)},
    ]
    corrections = [
        {"feed_id": 1, "transaction_id": "t0", "account_id": "new", "amount": 5.0},
        {
            "feed_id": 2,
            "transaction_id": "t2",
            "account_id": None,
            TIME_COLUMN: datetime(2024, 1, 4, 12),
        },
    ]
    store = RfmStore(spark, output)
    batch = make_feed_df(spark, corrections)
    original_upsert = KeyedTable.upsert
    store.initialize(make_ledger_df(spark, history))

    def failing_upsert(table, rows):
        if table.path.endswith(failing_table):
            raise InterruptedError
        original_upsert(table, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        store.merge(batch)
    assert store.read().count() == 2

    store.merge(batch)
    rows = collect_by_key(store.read(), "account_id")
    metrics = {
        account: (row.recency_days, row.monetary_max) for account, row in rows.items()
    }
    assert metrics == {"new": (3, 5), "idle": (3, 1)}


def test_small_batch_reads_one_bucket_per_stored_table(spark, output):
    store = RfmStore(spark, output)
    store.initialize(make_ledger_df(spark, [{}] * 100))
    with capture_executed_plans(spark) as plans:
        store.merge(
            make_feed_df(spark, [{"feed_id": 1, "transaction_id": "t0", "amount": 5.0}])
        )
    pushed_filters = re.findall(r"PushedFilters: .*", "".join(plans))
    assert pushed_filters and all(
        "EqualTo(_stored_bucket," in filters for filters in pushed_filters
    )
    assert store.read().select("frequency", "monetary_total").collect() == [(100, 104)]


def test_merge_scans_stored_transactions_once(spark, output):
    store = RfmStore(spark, output)
    store.initialize(make_ledger_df(spark, [{}] * 2000))
    batch = make_feed_df(
        spark,
        [
            {"feed_id": n, "transaction_id": f"t{n}", "amount": 2.0}
            for n in range(1900, 2100)
        ],
    )
    with capture_rows_read(spark) as counts:
        store.merge(batch)
    assert 2000 <= sum(counts) < 2100
    assert store.read().select("frequency", "monetary_total").collect() == [
        (2100, 2300)
    ]


@pytest.mark.parametrize(
    "limit", ["0", "200", "1000000"], ids=["sorted", "hashed by bucket", "broadcast"]
)
def test_merge_matches_full_recompute_for_reassigned_stale_and_null_rows(
    spark, output, limit
):
    history = [
        {"account_id": ["a", "b", None][n % 3], "amount": float(n * n)}
        for n in range(90)
    ]
    history += [
        {"account_id": "emptied"},
        {"account_id": "blank", "amount": None, TIME_COLUMN: None},
    ]
    corrections = {
        0: {"account_id": "c", "amount": -4.0},
        1: {"account_id": None, "amount": NAN},
        2: {"account_id": "a", TIME_COLUMN: datetime(2024, 2, 1)},
        87: {"account_id": "a", "amount": None, TIME_COLUMN: None},
        90: {"account_id": "c", "amount": 7.0},
    }
    newer = [
        row | {"feed_id": 100 + n, "transaction_id": f"t{n}"}
        for n, row in corrections.items()
    ]
    older = [
        {"feed_id": n, "transaction_id": f"t{n}", "account_id": "outdated"}
        for n in corrections
    ]
    store = RfmStore(spark, output)
    store.initialize(make_ledger_df(spark, history))
    with session_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        for batch in (newer * 2, older):
            store.merge(make_feed_df(spark, batch))
    corrected = make_ledger_df(
        spark, [corrections.get(n, row) for n, row in enumerate(history)]
    )
    assert_same_rows(store.read().collect(), build_rfm_table(corrected).collect())


def test_null_id_rows_are_counted_and_empty_batch_is_noop(spark, output):
    store = RfmStore(spark, output)
    store.initialize(make_ledger_df(spark, [{}, {"transaction_id": None}]))
    for batch in ([{"feed_id": 1, "transaction_id": None, "account_id": "b"}], []):
        store.merge(make_feed_df(spark, batch))
    assert dict(store.read().select("account_id", "frequency").collect()) == {
        "a": 2,
        "b": 1,
    }


def test_initial_load_shuffles_once(spark, output):
    store = LedgerStore(spark, output, ["transaction_id"])
    with capture_executed_plans(spark) as plans:
        store.initialize(
            spark.range(0, 50_000, 1, 4).selectExpr(
                "string(id % 40000) AS transaction_id"
            )
        )
    (write_plan,) = (
        plan.split("Initial Plan")[0] for plan in plans if "WriteFiles" in plan
    )
    assert write_plan.count("Exchange") == 1 and store.table.read().count() == 40_000


def test_skewed_key_is_partially_deduplicated_before_shuffle(spark, output):
    store = LedgerStore(spark, output, ["transaction_id"])
    with capture_executed_plans(spark) as plans:
        store.initialize(
            spark.range(0, 50_000, 1, 4).selectExpr(
                "string(id * (id % 2)) AS transaction_id"
            )
        )
    assert re.search(
        r"row_number\(\), 1, Partial", "".join(plans)
    ) and "rowCount=5.00E+4" not in "".join(plans)
    assert store.table.read().count() == store.table.read().distinct().count() == 25_001


def test_batch_too_large_to_broadcast_does_not_shuffle_stored_table(spark, output):
    store = LedgerStore(spark, output)
    store.initialize(make_ledger_df(spark, [{}] * 100))
    no_broadcast = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, no_broadcast), capture_executed_plans(spark) as plans:
        for feed_id in (2, 1):
            store.merge(
                make_feed_df(spark, [{"feed_id": feed_id, "transaction_id": "t0"}])
            )
    assert set(re.findall(r"Bucketed: (\w+)", "".join(plans))) == {"true"}
    rows = collect_by_key(store.table.read(), "transaction_id")
    assert len(rows) == 100 and rows["t0"].feed_id == 2


def test_split_into_batches_includes_each_row_once(spark):
    assert split_into_batches(make_feed_df(spark, []), 2) == []
    assert [
        batch.count()
        for batch in split_into_batches(
            make_feed_df(spark, [{"feed_id": 1}, {"feed_id": 2}]), 2
        )
    ] == [0, 2]
