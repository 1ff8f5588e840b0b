"""A merge-on-read Parquet table with one row per key that supports upserts without a full rewrite."""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from txrisk.functions.sql import literal, quote
from txrisk.operators.joins import Lookup, collect_hot_key_hashes
from txrisk.sources import files

_VERSION_DIR_PATTERN = re.compile(r"\d{10}-(snapshot|changes)")
_COMMIT_MARKER = "_committed.json"
_KEY_HASH = "_stored_hash"
_BUCKET = "_stored_bucket"


class _CommitMetadata(NamedTuple):
    """Contents of a commit marker: the bucket count, schema DDL and active directories, snapshot first."""

    n_buckets: int
    ddl: str
    folders: list[str]


@dataclass(frozen=True)
class KeyedTable:
    """A bucketed, sorted snapshot plus change sets of upserted rows, with last-write-wins semantics per key.

    Rows are identified by `key` together with any `subkeys`, and bucketed by `key` alone. Reads never shuffle the
    snapshot, and lookups of a few keys prune the other buckets.

    Every write goes to a new directory and is committed only once its marker file exists, so an interrupted write
    leaves the previous state readable. The cost of an upsert is proportional to its own size. After `max_change_sets`
    upserts the change sets are compacted, and the snapshot is rewritten only if they exceed `max_changed_share` of
    its row count. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    key: str
    subkeys: Sequence[str] = ()
    max_change_sets: int = 32
    max_changed_share: float = 0.2

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._find_state() is not None

    def n_buckets(self) -> int:
        """Return the bucket count, or the session's number of shuffle partitions before the first write."""
        state = self._find_state()
        return (
            state.n_buckets
            if state
            else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def bucket(self) -> str:
        """Return a SQL expression for the bucket ID of a row's `key`."""
        return self._bucket_of(self.n_buckets())

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of the keys in `df`."""
        return [
            bucket for (bucket,) in df.selectExpr(self.bucket()).distinct().collect()
        ]

    def read(
        self,
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally from `buckets` only. Later writes do not change or invalidate the result.

        `row_filter` is applied to the snapshot and the changes separately, before they are merged.
        """
        state = self._state()

        def prune_buckets(df: DataFrame) -> DataFrame:
            return df if buckets is None else df.filter(col(_BUCKET).isin(*buckets))

        snapshot_df = row_filter(prune_buckets(self._read_snapshot(state)))
        if len(state.folders) > 1:
            changes_df = prune_buckets(self._read_changes(state))
            unchanged_df = self._join_on_keys(snapshot_df, changes_df, "left_anti")
            snapshot_df = unchanged_df.unionByName(
                row_filter(
                    self._newest(changes_df) if len(state.folders) > 2 else changes_df
                )
            )
        return snapshot_df.drop(_KEY_HASH, _BUCKET)

    def among(
        self, keys: Lookup, flag_column: str | None = None
    ) -> Callable[[DataFrame], DataFrame]:
        """Build a `row_filter` for `read` that semi-joins on `keys`, never shuffling the snapshot however many there are.

        With `flag_column`, all rows are kept and matches are flagged in that column; `keys` must then be unique.
        """
        n_buckets = self.n_buckets()
        keys_df = self._placed(keys.table, n_buckets)
        if keys.fits_broadcast:
            keys_df = broadcast(keys_df)
        elif Lookup(keys.table, keys.size_bytes // n_buckets).fits_broadcast:
            # Each bucket's share of the keys fits in memory, so use a hash join to avoid sorting the bucket.
            keys_df = keys_df.hint("shuffle_hash")

        def match_keys(df: DataFrame) -> DataFrame:
            if flag_column is None:
                return self._join_on_keys(df, keys_df, "left_semi")
            is_matched_expr = f"new.{_KEY_HASH} IS NOT NULL AS {quote(flag_column)}"
            return self._join_on_keys(df, keys_df, "left").selectExpr(
                "old.*", is_matched_expr
            )

        return match_keys

    def replace(
        self, df: DataFrame, n_buckets: int | None = None, drop_copies: bool = False
    ) -> None:
        """Overwrite the table with `df`, optionally changing the bucket count.

        `df` must have one row per key unless `drop_copies` is set, which keeps an arbitrary row for each key.
        That deduplication reuses the bucketing shuffle.
        """
        n_buckets = n_buckets or self.n_buckets()
        snapshot_dir = self._new_folder("snapshot")
        bucketed_df = self._placed(
            self._thinned(df) if drop_copies else df, n_buckets
        ).repartition(n_buckets, _KEY_HASH)
        if drop_copies:
            bucketed_df = _deduplicate_by(bucketed_df, [_KEY_HASH, *self._keys])
        with self._table_name() as table_name:
            writer = bucketed_df.write.bucketBy(n_buckets, _KEY_HASH).sortBy(_KEY_HASH)
            writer.saveAsTable(table_name, "parquet", path=self._location(snapshot_dir))
        self._commit(
            _CommitMetadata(
                n_buckets, bucketed_df.schema.toNullable().toDDL(), [snapshot_dir]
            )
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert or update the rows of `df`, which must be unique by key. This operation is idempotent."""
        if (state := self._find_state()) is None:
            self.replace(df)
            return
        state = self._add_changes(state, df)
        if len(state.folders) > self.max_change_sets:
            changes_df = self._newest(self._read_changes(state))
            if (
                changes_df.count()
                > self.max_changed_share * self._read_snapshot(state).count()
            ):
                self.replace(self.read())
            else:
                self._add_changes(
                    state._replace(folders=state.folders[:1]),
                    changes_df.drop(_KEY_HASH, _BUCKET),
                )

    def obsolete_folders(self) -> list[str]:
        """Return the directories no longer in use, for a retention job to delete once readers have finished."""
        active_dirs = state.folders if (state := self._find_state()) else [""]
        return [
            f"{self.path}/{dir_name}"
            for dir_name in self._folders()
            if dir_name < active_dirs[-1] and dir_name not in active_dirs
        ]

    @property
    def _keys(self) -> list[str]:
        return list(map(quote, [self.key, *self.subkeys]))

    def _bucket_of(self, n_buckets: int) -> str:
        return f"pmod(hash(xxhash64({quote(self.key)})), {n_buckets})"

    def _placed(self, df: DataFrame, n_buckets: int) -> DataFrame:
        """Add key hash and bucket ID columns. Parquet statistics on the ID let scans skip other buckets' files."""
        key_hash_expr = f"xxhash64({quote(self.key)})"
        bucket_expr = self._bucket_of(n_buckets)
        return df.selectExpr(
            "*", f"{key_hash_expr} AS {_KEY_HASH}", f"{bucket_expr} AS {_BUCKET}"
        )

    def _thinned(self, df: DataFrame) -> DataFrame:
        """Deduplicate only the hot keys, whose duplicates would otherwise skew a bucket."""
        hot_key_hashes = collect_hot_key_hashes(df, self.key)
        if not hot_key_hashes:
            return df
        is_hot_key = xxhash64(quote(self.key)).isin(hot_key_hashes)
        return df.filter(~is_hot_key).unionByName(
            _deduplicate_by(df.filter(is_hot_key), self._keys)
        )

    def _join_on_keys(
        self, left_df: DataFrame, right_df: DataFrame, how: str
    ) -> DataFrame:
        # Spark would add a plain equality on the key columns to the join key, which would disable the bucketed join.
        key_conditions = [
            f"coalesce(old.{key} = new.{key}, old.{key} IS NULL AND new.{key} IS NULL)"
            for key in self._keys
        ]
        join_condition = expr(
            " AND ".join([f"old.{_KEY_HASH} = new.{_KEY_HASH}", *key_conditions])
        )
        return left_df.alias("old").join(right_df.alias("new"), join_condition, how)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs the catalog. Dropping an external table keeps its files."""
        table_name = f"txrisk_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _read_snapshot(self, state: _CommitMetadata) -> DataFrame:
        with self._table_name() as table_name:
            self.spark.sql(f"""CREATE TABLE {table_name} ({state.ddl}) USING parquet
                    CLUSTERED BY ({_KEY_HASH}) SORTED BY ({_KEY_HASH}) INTO {state.n_buckets} BUCKETS
                    OPTIONS (path {literal(self._location(state.folders[0]))})""")
            return self.spark.table(table_name).select("*")

    def _read_changes(self, state: _CommitMetadata) -> DataFrame:
        return self.spark.read.schema(state.ddl).parquet(
            *map(self._location, state.folders[1:])
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self._keys)} ORDER BY _metadata.file_path DESC)"
        return (
            changes_df.selectExpr("*", f"{row_number_expr} AS _age")
            .filter("_age = 1")
            .drop("_age")
        )

    def _add_changes(self, state: _CommitMetadata, df: DataFrame) -> _CommitMetadata:
        changes_dir = self._new_folder("changes")
        self._placed(df, state.n_buckets).sortWithinPartitions(_BUCKET).write.parquet(
            self._location(changes_dir)
        )
        return self._commit(state._replace(folders=[*state.folders, changes_dir]))

    def _location(self, dir_name: str) -> str:
        return files.qualify_path(self.spark, f"{self.path}/{dir_name}")

    def _folders(self) -> list[str]:
        return list(
            filter(
                _VERSION_DIR_PATTERN.fullmatch,
                files.list_directory(self.spark, self.path),
            )
        )

    def _new_folder(self, kind: str) -> str:
        return f"{int(max(self._folders(), default='0').partition('-')[0]) + 1:010d}-{kind}"

    def _commit(self, state: _CommitMetadata) -> _CommitMetadata:
        files.write_json(
            self.spark,
            state._asdict(),
            f"{self.path}/{state.folders[-1]}/{_COMMIT_MARKER}",
        )
        return state

    def _find_state(self) -> _CommitMetadata | None:
        markers = (
            f"{self.path}/{dir_name}/{_COMMIT_MARKER}"
            for dir_name in reversed(self._folders())
        )
        latest_marker = next(
            (marker for marker in markers if files.exists(self.spark, marker)), None
        )
        return (
            _CommitMetadata(**files.read_json(self.spark, latest_marker))
            if latest_marker
            else None
        )

    def _state(self) -> _CommitMetadata:
        if (state := self._find_state()) is None:
            raise FileNotFoundError(f"No table at {self.path}")
        return state


def _deduplicate_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep one row per key. Spark also applies the window limit before the shuffle, so duplicates cause no skew."""
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(columns)} ORDER BY {columns[-1]})"
    )
    return (
        df.selectExpr("*", f"{row_number_expr} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )
