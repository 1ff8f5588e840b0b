"""Seeded samples, splits and folds of exact sizes.

All randomness comes from a hash of the seed and a row's key, so results are independent of row order
and partitioning, and task retries are deterministic.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from txrisk import defaults
from txrisk.errors import ValidationError
from txrisk.frames import aggregate, require_columns, create_small_df, with_columns
from txrisk.functions.sql import quote
from txrisk.session import materialize

SPLIT = "split_name"
FOLD = "fold"
MAX_CLASSES = 256

_BUCKET_BITS = 16
_BUCKETS_PER_CELL = 512
_COPIES_PER_TASK = 100_000

# Maps the row count of each class to the sizes of that class's parts (splits or folds).
SplitSizesFn = Callable[[list[int]], list[list[int]]]


def sample_rows(
    df: DataFrame, n: int, key: Sequence[str] | None = None, seed: int = defaults.SEED
) -> DataFrame:
    """Sample exactly min(n, row count) rows, uniformly and without replacement.

    Rows with the same `key` (default: all columns) must be exact duplicates; each duplicate counts as a
    separate candidate. Only the key hash is shuffled, and the sampled rows are fetched in a second scan.
    """
    hashed_df = with_columns(df, {"_hash": _row_hash_expr(key or df.columns, seed)})
    candidates_df = aggregate(hashed_df, ["_hash"], n_copies="count(*)").selectExpr(
        "*", f"explode(sequence(0L, least(n_copies, {max(n, 1)}) - 1)) AS copy"
    )
    # Duplicates of a row draw from consecutive equal intervals of [0, 1), so only the first n can be selected.
    draw_expr = (
        f"(copy + shiftrightunsigned(xxhash64(_hash, copy), 11) / {2**53}D) / n_copies"
    )
    selected_df = (
        candidates_df.selectExpr("_hash", f"{draw_expr} AS draw")
        .orderBy("draw", "_hash")
        .limit(n)
    )
    matched_df = hashed_df.join(
        broadcast(aggregate(selected_df, ["_hash"], _times="count(*)")), "_hash"
    )
    sampled_df = matched_df.dropDuplicates(["_hash"]).selectExpr(
        "*", "explode(sequence(1L, _times)) AS _copy"
    )
    return sampled_df.selectExpr(*map(quote, df.columns))


def assign_split(
    df: DataFrame,
    test_share: float = defaults.TEST_SHARE,
    stratify_by: str | None = None,
    n_folds: int | None = None,
    key: Sequence[str] | None = None,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Add `split_name`: 'test' for exactly ceil(test_share * N) rows and 'train' for the rest.

    With `stratify_by`, test rows are allocated across its classes by the largest remainder method, with null
    treated as a class. With `n_folds`, training rows also get a `fold`, balanced within each class.
    """
    if not 0 < test_share < 1:
        raise ValueError(
            f"The test share must lie strictly between 0 and 1, not {test_share}"
        )

    def compute_split_sizes(counts: list[int]) -> list[list[int]]:
        test_sizes = _allocate_largest_remainder(
            math.ceil(Fraction(str(test_share)) * sum(counts)), counts
        )
        return [
            [n_test, *_split_evenly(n - n_test, n_folds or 1)]
            for n, n_test in zip(counts, test_sizes)
        ]

    split_exprs = {SPLIT: "if(_part = 0, 'test', 'train')"} | (
        {FOLD: "nullif(_part, 0) - 1"} if n_folds else {}
    )
    return with_columns(
        _assign_parts(df, compute_split_sizes, stratify_by, key, seed), split_exprs
    ).drop("_part")


def train_test_split(
    df: DataFrame,
    test_share: float = defaults.TEST_SHARE,
    stratify_by: str | None = None,
    key: Sequence[str] | None = None,
    seed: int = defaults.SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets defined by `assign_split`, each with all columns of `df`."""
    split_df = assign_split(df, test_share, stratify_by, key=key, seed=seed)
    return split_df.filter(f"{SPLIT} = 'train'").drop(SPLIT), split_df.filter(
        f"{SPLIT} = 'test'"
    ).drop(SPLIT)


def assign_folds(
    df: DataFrame,
    stratify_by: str,
    n_folds: int = defaults.N_FOLDS,
    key: Sequence[str] | None = None,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Add a zero-based `fold` column. Within each class, fold sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}")
    assigned_df = _assign_parts(
        df,
        lambda counts: [_split_evenly(n, n_folds) for n in counts],
        stratify_by,
        key,
        seed,
    )
    return assigned_df.withColumnRenamed("_part", FOLD)


def _assign_parts(
    df: DataFrame,
    sizes_fn: SplitSizesFn,
    stratify_by: str | None,
    key: Sequence[str] | None,
    seed: int,
) -> DataFrame:
    """Add `_part`, splitting each class into parts of exactly the requested sizes without a global sort.

    Rows are hashed into 65,536 buckets, and the bucket counts determine which buckets contain a boundary
    between parts. Only those buckets, at most 1/512 of the distinct rows per boundary, are shuffled and
    ranked; all other rows are assigned without a shuffle. Boundaries are computed separately in each of
    128 cells (groups of buckets), which spreads the ranking over many tasks and divides a very large
    group of duplicate rows proportionally among the parts.
    """
    require_columns(df, [stratify_by] if stratify_by else [])
    hashed_df = df.selectExpr(
        "*",
        f"{_row_hash_expr(key or df.columns, seed)} AS _hash",
        f"{f'xxhash64({quote(stratify_by)})' if stratify_by else '0L'} AS _class",
    )
    bucket_expr = f"int(shiftrightunsigned(_hash, {64 - _BUCKET_BITS}))"
    bucketed_df = hashed_df.selectExpr(
        "*",
        f"{bucket_expr} AS _bucket",
        f"int({bucket_expr} DIV {_BUCKETS_PER_CELL}) AS _cell",
    )

    boundaries = list(_find_split_boundaries(bucketed_df, sizes_fn))
    boundaries_df = create_small_df(
        df.sparkSession,
        boundaries,
        "_class bigint, _cell int, _cuts array<int>, _offsets array<bigint>",
    )
    joined_df = bucketed_df.join(broadcast(boundaries_df), ["_class", "_cell"])
    indices = range(len(boundaries[0][2]) if boundaries else 0)
    is_boundary_expr = " OR ".join(
        ["false", *(f"(_bucket = _cuts[{i}] AND _offsets[{i}] > 0)" for i in indices)]
    )
    part_expr = " + ".join(
        [
            "0",
            *(
                f"int(_bucket > _cuts[{i}] OR (_bucket = _cuts[{i}] AND _rank >= _offsets[{i}]))"
                for i in indices
            ),
        ]
    )
    non_boundary_df = joined_df.filter(f"NOT ({is_boundary_expr})").selectExpr(
        "*", "0L AS _rank"
    )
    ranked_df = non_boundary_df.unionByName(
        _rank_in_bucket(joined_df.filter(is_boundary_expr), df.columns)
    )
    return ranked_df.selectExpr(*map(quote, df.columns), f"{part_expr} AS _part")


def _find_split_boundaries(
    bucketed_df: DataFrame, sizes_fn: SplitSizesFn
) -> Iterator[tuple[int, int, list[int], list[int]]]:
    """For each class and cell, yield the bucket and in-bucket row offset at which each part but the last ends."""
    counts_df = materialize(aggregate(bucketed_df, ["_class", "_bucket"], n="count(*)"))
    if counts_df.select("_class").distinct().count() > MAX_CLASSES:
        raise ValidationError(
            f"Cannot stratify by a column with more than {MAX_CLASSES} classes"
        )
    histogram = counts_df.toArrow().sort_by(
        [("_class", "ascending"), ("_bucket", "ascending")]
    )
    classes, buckets, counts = (column.to_numpy() for column in histogram.columns)
    class_ids, class_starts = np.unique(classes, return_index=True)
    if len(class_ids) == 0:
        return
    buckets_by_class = np.split(buckets, class_starts[1:])
    counts_by_class = np.split(counts, class_starts[1:])
    sizes_by_class = sizes_fn(
        [int(bucket_counts.sum()) for bucket_counts in counts_by_class]
    )

    for class_id, bucket_ids, bucket_counts, part_sizes in zip(
        class_ids, buckets_by_class, counts_by_class, sizes_by_class
    ):
        bucket_ends = np.cumsum(bucket_counts)
        bucket_starts = bucket_ends - bucket_counts
        cells, cell_starts = np.unique(
            bucket_ids // _BUCKETS_PER_CELL, return_index=True
        )
        remaining = np.add.reduceat(bucket_counts, cell_starts)
        positions = [bucket_starts[cell_starts]]
        for size in part_sizes[:-1]:
            allocated = np.array(_allocate_systematic(size, remaining.tolist()))
            positions.append(positions[-1] + allocated)
            remaining = remaining - allocated
        for cell, cell_positions in zip(cells, np.transpose(positions[1:])):
            # Clamp a boundary after the class's last row to the end of its last bucket.
            indices = np.minimum(
                np.searchsorted(bucket_ends, cell_positions, side="right"),
                len(bucket_ends) - 1,
            )
            yield int(class_id), int(cell), bucket_ids[indices].tolist(), (
                cell_positions - bucket_starts[indices]
            ).tolist()


def _rank_in_bucket(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a zero-based `_rank` within each bucket. Duplicates are collapsed for the shuffle, then exploded in chunks."""
    order_by = f"_hash, {', '.join(map(quote, columns))}"
    distinct_df = aggregate(df, df.columns, _n="count(*)").selectExpr(
        "*",
        f"sum(_n) OVER (PARTITION BY _class, _bucket ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) AS _end",
    )
    chunks_df = distinct_df.selectExpr(
        "*", f"explode(sequence(_end - _n, _end - 1, {_COPIES_PER_TASK}L)) AS _start"
    )
    return chunks_df.repartition("_hash", "_start").selectExpr(
        *map(quote, df.columns),
        f"explode(sequence(_start, least(_start + {_COPIES_PER_TASK}, _end) - 1)) AS _rank",
    )


def _row_hash_expr(key: Sequence[str], seed: int) -> str:
    return f"xxhash64({seed}L, {', '.join(map(quote, key))})"


def _split_evenly(total: int, n_parts: int) -> list[int]:
    return [(total + index) // n_parts for index in range(n_parts)]


def _allocate_largest_remainder(total: int, weights: list[int]) -> list[int]:
    """Allocate `total` in proportion to `weights` using the largest remainder method."""
    quotas = [divmod(total * weight, sum(weights)) for weight in weights]
    by_remainder = sorted(range(len(weights)), key=lambda index: -quotas[index][1])
    rounded_up = set(by_remainder[: total - sum(quotient for quotient, _ in quotas)])
    return [
        quotient + (index in rounded_up) for index, (quotient, _) in enumerate(quotas)
    ]


def _allocate_systematic(total: int, weights: list[int]) -> list[int]:
    """Allocate `total` at even intervals along the cumulative `weights`, so small weights are not always skipped."""
    total_weight = sum(weights) or 1
    cumulative_weight = 0
    allocated = 0
    allocations = []
    for weight in weights:
        cumulative_weight += weight
        allocations.append(total * cumulative_weight // total_weight - allocated)
        allocated += allocations[-1]
    return allocations
