"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only DataFrame functions.

Each source's target is filled with full epochs first. For the remainder, each document gets an exponential sampling
key divided by its quality weight, and documents are selected in key order until their sizes add up to the remainder.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from txrisk.frames import aggregate
from txrisk.functions.sql import quote
from txrisk.llm.columns import unique_column_name, with_lookup
from txrisk.operators.joins import Lookup
from txrisk.session import materialize

_QUALITY_RANGE = 1e-12, 1e12
_UNIFORM_BITS = 52


def plain_text_weight(text: Column) -> Column:
    """Return a heuristic quality weight for corpora with no learned one: 1 for plain prose, 0.5 at 2% markup symbols."""
    symbol_ratio = try_divide(
        regexp_count(text, lit(r"[#*$%&|<>{}\\]")), octet_length(text)
    )
    return 1 / (1 + 50 * coalesce(symbol_ratio, lit(0.0)))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column | None = None,
    *,
    budget: float | None = None,
    max_epochs: float = 3.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many times each row is sampled, adding `size`, `source_size`, `target`, `copies` and `taken`.

    `budget` (by default the sum of all sizes) is allocated to sources in proportion to `weights` (columns `source`
    and `weight`). Each target is capped at `max_epochs` times the source size, and the excess is redistributed to the
    other sources by weight. Documents are never truncated, so a source misses its target by at most half a document.
    The sample depends only on the seed, ids, sizes and qualities. Texts are not shuffled as long as the per-source
    table is small enough to broadcast.

    Null is treated as a regular source. A source without a positive, finite weight is not sampled, and one listed
    twice uses its larger weight. A null or negative size counts as 0. Rows with a null, NaN or non-positive quality
    are sampled last. Rows with the same source, id (including null) and quality, such as duplicates, all count towards
    the target and are selected together. Empty input gives empty output, and existing columns with the same names as
    the output are overwritten.
    """
    if max_epochs <= 0 or (budget is not None and budget < 0):
        raise ValueError(
            "max_epochs must be positive and the budget must not be negative"
        )
    source_key = _null_safe_source_key(col(quote(source_column)))
    size = greatest(size.cast("long"), lit(0))
    sampling_key = _log_sampling_key(
        col(quote(id_column)), lit(1.0) if quality is None else quality, seed
    )

    keys_df = materialize(
        docs.select(
            source_key.alias("source"), sampling_key.alias("key"), size.alias("size")
        )
    )
    targets = Lookup.of(_compute_source_targets(keys_df, weights, budget, max_epochs))
    plans_df = targets.table.join(
        _find_sampling_cutoffs(keys_df, targets), "source", "left"
    )

    plan_column = unique_column_name(docs, "plan")
    plan = col(plan_column)
    is_sampled = (sampling_key < plan.cut_key) | (
        (sampling_key == plan.cut_key) & plan.cut_is_taken
    )
    copies = plan.epochs + when(is_sampled, 1).otherwise(0)
    return (
        with_lookup(docs, source_key, plans_df, plan_column)
        .withColumns(
            {
                "size": size,
                "source_size": plan.source_size,
                "target": plan.target,
                "copies": copies,
            }
        )
        .withColumn("taken", col("size") * col("copies"))
        .drop(plan_column)
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row of a `mix_sources` result `copies` times, with a zero-based copy index in `epoch`."""
    return mixed_df.filter("copies > 0").withColumn(
        "epoch", explode(sequence(lit(0), col("copies") - 1))
    )


def _null_safe_source_key(source: Column) -> Column:
    """Build a non-null join key that distinguishes a null source from an empty string."""
    return coalesce(concat(lit("="), source.cast("string")), lit(""))


def _log_sampling_key(doc_id: Column, quality: Column, seed: int) -> Column:
    """Return log(Exp(1) / quality). The random value comes from a hash, so it is deterministic across task retries."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), doc_id), 64 - _UNIFORM_BITS) + 0.5
    ) / 2**_UNIFORM_BITS
    min_quality, max_quality = map(lit, _QUALITY_RANGE)
    weight = least(
        greatest(nanvl(quality.cast("double"), min_quality), min_quality), max_quality
    )
    return log(-log(uniform) / weight)


def _compute_source_targets(
    keys_df: DataFrame, weights: DataFrame, budget: float | None, max_epochs: float
) -> DataFrame:
    """Compute each source's target size, split into full `epochs` and a `remainder` to sample."""
    weights_df = weights.select(
        _null_safe_source_key(col("source")).alias("source"),
        col("weight").cast("double"),
    )
    weights_df = aggregate(
        weights_df.filter("weight > 0 AND weight < double('inf')"),
        ["source"],
        weight="max(weight)",
    )
    sizes_df = aggregate(
        keys_df, ["source"], source_size="sum(size)", n_rows="count(*)"
    )
    sources_df = materialize(
        sizes_df.join(weights_df, "source", "left").fillna({"weight": 0.0})
    )

    max_target = col("source_size") * float(max_epochs)
    target = least(
        col("weight") * _size_per_weight(sources_df, max_target, budget), max_target
    )
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    return sources_df.withColumns(
        {
            "target": target,
            "epochs": epochs,
            "remainder": target - epochs * sources_df.source_size,
        }
    )


def _size_per_weight(
    sources_df: DataFrame, max_target: Column, budget: float | None
) -> float:
    """Compute the size allocated per unit of weight by water-filling, redistributing the excess of capped sources."""
    unit_size = 0.0
    while True:
        is_capped = col("weight") * unit_size > max_target
        total_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_target).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return unit_size
        next_unit_size = (
            (total_size if budget is None else budget) - capped_size
        ) / uncapped_weight
        if next_unit_size <= unit_size:
            return unit_size
        unit_size = next_unit_size


def _find_sampling_cutoffs(keys_df: DataFrame, targets: Lookup) -> DataFrame:
    """For each source with a remainder, find the key where the cumulative size reaches it and whether to include that key.

    The cumulative size is computed over key buckets first, then over the keys within the cutoff bucket. The density
    of log keys is below 1/e regardless of the qualities, so for a source of n rows neither step sorts more than
    about sqrt(n) rows.
    """
    bucket = floor(col("key") * ceil(sqrt("n_rows") / 8))
    bucketed_df = (
        targets.join_to(keys_df, "source", "inner")
        .filter("remainder > 0")
        .withColumn("bucket", bucket)
    )
    cutoff_buckets_df = _find_cutoff_step(bucketed_df, "bucket").selectExpr(
        "source", "bucket AS last_bucket", "missing"
    )
    candidates_df = (
        Lookup.of(cutoff_buckets_df)
        .join_to(bucketed_df, "source", "inner")
        .filter("bucket = last_bucket")
    )
    cutoff_keys_df = _find_cutoff_step(
        candidates_df.withColumn("remainder", col("missing")), "key"
    )
    return cutoff_keys_df.selectExpr(
        "source", "key AS cut_key", "2 * missing >= size AS cut_is_taken"
    )


def _find_cutoff_step(keys_df: DataFrame, step_column: str) -> DataFrame:
    """For each source, find the `step_column` value at which the cumulative size reaches the remainder.

    `missing` is the part of the remainder still unfilled before the rows with that value.
    """
    preceding_window = (
        Window.partitionBy("source")
        .orderBy(step_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    step_sizes_df = aggregate(
        keys_df, ["source", "remainder", step_column], size="sum(size)"
    )
    remaining_size = col("remainder") - coalesce(
        F.sum("size").over(preceding_window), lit(0)
    )
    return step_sizes_df.withColumn("missing", remaining_size).filter(
        "missing > 0 AND missing <= size"
    )
