"""Incremental upserts of feed batches into a stored ledger and its RFM table."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from txrisk.frames import require_columns, with_columns, nan_to_null
from txrisk.functions.sql import literal
from txrisk.operators.joins import Lookup
from txrisk.operators.rfm import (
    combine_partial_activity,
    merge_partial_aggregates,
    aggregate_partial_activity,
    with_recency,
)
from txrisk.schema import (
    ACCOUNT_ID_COL,
    AMOUNT_COL,
    LEDGER_COLUMNS,
    TIMESTAMP_COL,
    TRANSACTION_ID_COL,
)
from txrisk.session import materialize, run_concurrently
from txrisk.sources.keyed_table import KeyedTable

# Sized so that one task can sort a bucket of full-width ledger rows in memory.
ROWS_PER_BUCKET = 750_000
# RFM stores narrow rows and keeps partial aggregates per account and bucket, so fewer buckets work better.
RFM_ROWS_PER_BUCKET = 20_000_000

_MIN_BUCKETS = 8

# Version ordering for a transaction: the highest wins. Initial ledger rows have null versions, which sort lowest.
_VERSION_COLUMNS = ("received_at", "feed_id")
_VERSION_EXPR = f"struct({', '.join(_VERSION_COLUMNS)})"
_BUCKET_COLUMN = "transaction_bucket"
_ACCOUNT_BUCKET_KEY = (ACCOUNT_ID_COL, _BUCKET_COLUMN)


def split_into_batches(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a feed backlog into `num_batches` equal `received_at` intervals, to be merged sequentially."""
    min_ts, max_ts = feed.selectExpr("min(received_at)", "max(received_at)").first()
    if min_ts is None:
        return []
    starts = [
        literal(min_ts + (max_ts - min_ts) * index / num_batches)
        for index in range(num_batches)
    ]
    ends = [f"< {start}" for start in starts[1:]] + [f"<= {literal(max_ts)}"]
    return [
        feed.filter(f"received_at >= {start} AND received_at {end}")
        for start, end in zip(starts, ends)
    ]


def _deduplicate_transactions(df: DataFrame, order_by: str) -> DataFrame:
    """Keep the first row per transaction id according to `order_by`.

    Spark also applies the one-row limit before the shuffle, so heavily duplicated ids do not cause skew.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {TRANSACTION_ID_COL} ORDER BY {order_by})"
    )
    return (
        nan_to_null(df)
        .selectExpr("*", f"{row_number_expr} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


class UpsertBatch(NamedTuple):
    """The latest version of each transaction in a batch, with their ids and the affected buckets."""

    latest: DataFrame
    ids: Lookup
    buckets: list[int]


@dataclass(frozen=True)
class LedgerStore:
    """Stores the latest version of each transaction. Merges are idempotent and tolerate out-of-order batches."""

    spark: SparkSession
    path: str
    columns: Sequence[str] = LEDGER_COLUMNS

    @property
    def table(self) -> KeyedTable:
        """The underlying table: `columns`, followed by the version columns `received_at` and `feed_id`."""
        return KeyedTable(self.spark, self.path, TRANSACTION_ID_COL)

    def initialize(
        self, ledger: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET
    ) -> None:
        """Load the deduplicated ledger history, unless the table already exists."""
        if not self.table.exists():
            require_columns(ledger, self.columns, "The ledger")
            unversioned_df = ledger.selectExpr(
                *self.columns,
                "CAST(NULL AS TIMESTAMP_NTZ) AS received_at",
                "bigint(NULL) AS feed_id",
            )
            n_buckets = max(math.ceil(ledger.count() / rows_per_bucket), _MIN_BUCKETS)
            self.table.replace(nan_to_null(unversioned_df), n_buckets, drop_copies=True)

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch: insert new transactions and update those with a newer version."""
        latest_df, ids, buckets = self.receive(batch_df)
        stored_df = self.table.read(self.table.among(ids), buckets)
        existing_df = materialize(
            stored_df.select(TRANSACTION_ID_COL, *_VERSION_COLUMNS)
        )
        self.table.upsert(
            _filter_winning_versions(self.compare(latest_df, existing_df))
        )

    def receive(self, batch_df: DataFrame) -> UpsertBatch:
        """Deduplicate and materialize a batch so it is read only once, and find the affected ids and buckets."""
        require_columns(batch_df, [*self.columns, *_VERSION_COLUMNS], "The delivery")
        versions_df = batch_df.select(*self.columns, *_VERSION_COLUMNS)
        latest_df = materialize(
            _deduplicate_transactions(
                versions_df, ", ".join(f"{c} DESC" for c in _VERSION_COLUMNS)
            )
        )
        return UpsertBatch(
            latest_df,
            Lookup.measured(latest_df.select(TRANSACTION_ID_COL)),
            self.table.buckets_of(latest_df),
        )

    @staticmethod
    def compare(latest_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Join each incoming row to its existing version (`_stored`) and flag new or newer rows (`_wins`)."""
        stored_df = existing_df.selectExpr(
            TRANSACTION_ID_COL, f"struct(* EXCEPT ({TRANSACTION_ID_COL})) AS _stored"
        )
        stored_version_expr = (
            f"struct({', '.join(f'_stored.{column}' for column in _VERSION_COLUMNS)})"
        )
        upsert_condition = f"_stored IS NULL OR {_VERSION_EXPR} > {stored_version_expr}"
        return with_columns(
            latest_df.join(stored_df, TRANSACTION_ID_COL, "left"),
            {"_wins": upsert_condition},
        )


@dataclass(frozen=True)
class RfmStore:
    """An RFM table updated incrementally from new and corrected transactions, counting each transaction once.

    A correction can lower a maximum or move a transaction to another account, which running totals cannot undo. The
    store therefore also keeps the four columns that RFM needs, plus partial aggregates per (account, bucket) key. A
    batch recomputes only the affected partial aggregates, regardless of the length of the account's history.
    Recency is computed at read time, so unaffected accounts never need rewriting.
    """

    spark: SparkSession
    path: str

    @property
    def _ledger(self) -> LedgerStore:
        return LedgerStore(
            self.spark,
            f"{self.path}/transactions",
            (TRANSACTION_ID_COL, ACCOUNT_ID_COL, AMOUNT_COL, TIMESTAMP_COL),
        )

    @property
    def _partials(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/partials", ACCOUNT_ID_COL, [_BUCKET_COLUMN]
        )

    @property
    def _accounts(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/accounts", ACCOUNT_ID_COL)

    def initialize(
        self, ledger: DataFrame, rows_per_bucket: int = RFM_ROWS_PER_BUCKET
    ) -> None:
        """Build the RFM table from the ledger history, unless it already exists."""
        self._ledger.initialize(ledger, rows_per_bucket)
        if not self._accounts.exists():
            n_buckets = self._ledger.table.n_buckets()
            self._partials.replace(
                aggregate_partial_activity(
                    self._with_part(self._ledger.table.read()), _BUCKET_COLUMN
                ),
                n_buckets,
            )
            self._accounts.replace(
                combine_partial_activity(self._partials.read()), n_buckets
            )

    def merge(self, batch_df: DataFrame) -> None:
        """Merge a batch. If interrupted at any point, retrying the same batch completes the merge."""
        batch = self._ledger.receive(batch_df)
        affected_keys, existing_df, unchanged_aggs_df = self._look_up(batch)
        if Lookup.measured(existing_df).fits_broadcast:
            existing_df = broadcast(existing_df)
        compared_df = materialize(self._ledger.compare(batch.latest, existing_df))
        current_df = with_columns(
            compared_df,
            {
                c: f"if(_wins, {c}, _stored.{c})"
                for c in (ACCOUNT_ID_COL, AMOUNT_COL, TIMESTAMP_COL)
            },
        )
        aggs_df = aggregate_partial_activity(
            self._with_part(current_df), _BUCKET_COLUMN
        ).unionByName(unchanged_aggs_df)

        # Upsert the transactions last: overwriting them loses their previous account ids, which a retry needs.
        # Every affected key gets a row, with null aggregates if it has no transactions left.
        self._partials.upsert(
            merge_partial_aggregates(
                aggs_df.unionByName(affected_keys.table, allowMissingColumns=True),
                _BUCKET_COLUMN,
            )
        )
        partials_df = self._partials.read(
            lambda df: _null_safe_semi_join(df, affected_keys, [ACCOUNT_ID_COL]),
            self._partials.buckets_of(affected_keys.table),
        )
        self._accounts.upsert(combine_partial_activity(partials_df))
        self._ledger.table.upsert(_filter_winning_versions(compared_df))

    def read(self) -> DataFrame:
        """Return the current RFM table, excluding accounts with no transactions left."""
        return with_recency(self._accounts.read().filter("frequency IS NOT NULL"))

    def _look_up(self, batch: UpsertBatch) -> tuple[Lookup, DataFrame, DataFrame]:
        """Return the affected keys, the batch's stored transactions, and aggregates of those keys' other rows.

        All three come from one scan. A bucket is rescanned only if one of its transactions changes account.
        """
        latest_df, ids, buckets = batch
        affected_keys = Lookup.of(
            self._with_part(latest_df).select(*_ACCOUNT_BUCKET_KEY).distinct()
        )
        stored_aggs_df = materialize(self._stored_figures(affected_keys, ids, buckets))
        existing_df = stored_aggs_df.filter("_known IS NOT NULL").selectExpr(
            "_known.*",
            *_ACCOUNT_BUCKET_KEY,
            "_in_parts",
            f"greatest AS {AMOUNT_COL}",
            f"last_time AS {TIMESTAMP_COL}",
        )
        # A stored row with a null id cannot match an incoming row, so it counts as unchanged.
        unchanged_aggs_df = stored_aggs_df.filter(
            f"_known.{TRANSACTION_ID_COL} IS NULL"
        )

        reassigned_df = existing_df.filter("_in_parts IS NULL")
        if previous_buckets := self._ledger.table.buckets_of(reassigned_df):
            previous_keys = Lookup.of(
                reassigned_df.select(*_ACCOUNT_BUCKET_KEY).distinct()
            )
            unchanged_aggs_df = unchanged_aggs_df.union(
                self._stored_figures(previous_keys, ids, previous_buckets).filter(
                    "_known IS NULL"
                )
            )
            affected_keys = Lookup(
                affected_keys.table.union(previous_keys.table),
                affected_keys.size_bytes + previous_keys.size_bytes,
            )
        return (
            affected_keys,
            existing_df.drop(_BUCKET_COLUMN, "_in_parts"),
            unchanged_aggs_df.drop("_known", "_in_parts"),
        )

    def _stored_figures(
        self, account_bucket_keys: Lookup, ids: Lookup, buckets: Sequence[int]
    ) -> DataFrame:
        """Run `aggregate_partial_activity` on stored transactions matching `account_bucket_keys` or `ids`.

        Key matches are flagged in `_in_parts`. Each id match forms its own group, with its id and version in `_known`.
        """
        flag_batch_ids = self._ledger.table.among(ids, "_known")
        version_expr = f"if(_known, struct({TRANSACTION_ID_COL}, {', '.join(_VERSION_COLUMNS)}), NULL)"

        def filter_affected_rows(df: DataFrame) -> DataFrame:
            flagged_df = with_columns(
                flag_batch_ids(self._with_part(df)), {"_known": version_expr}
            )
            return _null_safe_semi_join(
                flagged_df, account_bucket_keys, _ACCOUNT_BUCKET_KEY, "_in_parts"
            ).filter("_in_parts OR _known IS NOT NULL")

        return aggregate_partial_activity(
            self._ledger.table.read(filter_affected_rows, buckets),
            _BUCKET_COLUMN,
            "_in_parts",
            "_known",
        )

    def _with_part(self, transactions: DataFrame) -> DataFrame:
        return transactions.selectExpr(
            "*", f"{self._ledger.table.bucket()} AS {_BUCKET_COLUMN}"
        )


def _filter_winning_versions(compared_df: DataFrame) -> DataFrame:
    return compared_df.filter("_wins").drop("_stored", "_wins")


def _null_safe_semi_join(
    df: DataFrame,
    lookup: Lookup,
    key_columns: Sequence[str],
    flag_column: str | None = None,
) -> DataFrame:
    """Semi-join `df` to `lookup` on `key_columns`. With `flag_column`, keep all rows and flag them true or null.

    The join key is a struct so that nulls compare equal: rows with a null account can hold the latest timestamp.
    """
    join_key_expr = f"struct({', '.join(key_columns)}) AS _wanted"
    flag_exprs, join_type = (
        ([f"true AS {flag_column}"], "left") if flag_column else ([], "left_semi")
    )
    keys = Lookup(
        lookup.table.selectExpr(join_key_expr, *flag_exprs), lookup.size_bytes
    )
    return keys.join_to(df.selectExpr("*", join_key_expr), "_wanted", join_type).drop(
        "_wanted"
    )
