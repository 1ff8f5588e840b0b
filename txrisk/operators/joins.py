"""Broadcast and salted joins between a large, skewed fact table and a lookup table that grows with the data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import AtomicType, BinaryType, StringType

from txrisk.frames import aggregate, with_columns
from txrisk.functions.sql import quote
from txrisk.session import materialize

BROADCAST_LIMIT_SETTING = "spark.txrisk.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_ROW_OVERHEAD_BYTES = 32
_HOT_KEY_SAMPLE_FRACTION = 0.01
_SLICES_PER_PARTITION = 4


def row_size_expr(df: DataFrame) -> str:
    """Build a SQL expression that estimates the size in bytes of a row of `df` in a hash table."""
    terms = [str(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length({quote(field.name)}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            terms.append(f"coalesce(octet_length(to_json({quote(field.name)})), 0)")
    return " + ".join(terms)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per join key, along with its estimated size."""

    table: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize `df` and estimate its size."""
        return cls.measured(materialize(df))

    @classmethod
    def measured(cls, table: DataFrame) -> "Lookup":
        """Estimate the size of a table that is already cheap to scan, without materializing it."""
        return cls(
            table,
            aggregate(
                table, [], size=f"coalesce(sum({row_size_expr(table)}), 0)"
            ).first()[0],
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the session's broadcast size limit."""
        limit = self.table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        return self.size_bytes <= int(limit)

    def narrowed_to(self, facts: DataFrame, join_key: str) -> "Lookup":
        """Filter a lookup too large to broadcast to the keys in `facts`, so a small batch can use it without shuffling it."""
        if self.fits_broadcast:
            return self
        return Lookup.of(
            Lookup.of(facts.select(quote(join_key)).distinct()).join_to(
                self.table, join_key, "left_semi"
            )
        )

    def join_to(self, facts: DataFrame, join_key: str, how: str = "left") -> DataFrame:
        """Join `facts` to this table on `join_key`, preserving the column order of `facts`.

        `how` is "left", "inner", "left_semi" or "left_anti". A lookup within the broadcast limit is
        broadcast to avoid shuffling `facts`. A larger one falls back to a join with the hot keys salted.
        """
        if self.fits_broadcast:
            joined = facts.join(broadcast(self.table), join_key, how)
        else:
            joined = salted_join(facts, self.table, join_key, how)
        lookup_columns = [
            column for column in joined.columns if column not in facts.columns
        ]
        return joined.selectExpr(*map(quote, facts.columns + lookup_columns))


def salted_join(
    facts: DataFrame, lookup: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join with each hot key salted across several tasks and its lookup rows replicated for every salt value.

    The salt is derived from the row's input partition ID. This also distributes duplicate rows and,
    unlike a random salt, is deterministic across task retries.
    """
    hot_keys = broadcast(_find_hot_keys(facts, join_key))

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = with_columns(
            df, {"_key_hash": f"xxhash64({quote(join_key)})"}
        ).join(hot_keys, "_key_hash", "left")
        return with_salt_counts.selectExpr(
            *map(quote, df.columns), f"{salt_expr} AS _salt"
        )

    salted_facts = with_salt(facts, "pmod(spark_partition_id(), coalesce(_n_salts, 1))")
    replicated_lookup = with_salt(
        lookup, "explode(sequence(0, coalesce(_n_salts, 1) - 1))"
    )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [join_key, "_salt"], how
    ).drop("_salt")


def collect_hot_key_hashes(facts: DataFrame, join_key: str) -> list[int]:
    """Return the `xxhash64` of each key that a join would salt. There are at most a few per shuffle partition."""
    return [key_hash for key_hash, _ in _find_hot_keys(facts, join_key).collect()]


def _find_hot_keys(facts: DataFrame, join_key: str) -> DataFrame:
    """Return the hash and salt count of each key, including null, with more than 1 / `n_slices` of the sampled rows.

    There are always fewer than `n_slices` such keys. Sampling only affects how rows are partitioned,
    never the join result.
    """
    n_slices = _SLICES_PER_PARTITION * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sampled_keys = facts.selectExpr(f"xxhash64({quote(join_key)}) AS _key_hash").sample(
        _HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    counts = materialize(aggregate(sampled_keys, ["_key_hash"], n="count(*)"))
    total = aggregate(counts, [], total="coalesce(sum(n), 1)").first()[0]
    return counts.selectExpr(
        "_key_hash", f"int(ceil(n / {total} * {n_slices})) AS _n_salts"
    ).filter("_n_salts > 1")
