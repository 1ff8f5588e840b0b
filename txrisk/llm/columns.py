"""Helpers for adding columns to a DataFrame of documents, regardless of its existing column names."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from txrisk.functions.sql import quote
from txrisk.operators.joins import Lookup
from txrisk.session import distribute_package

# Matches a run of characters other than ASCII whitespace, consistent with `bytes.split()`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTES_PER_SLICE = 2**21


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def utf8_bytes(text: Column) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add every field of `struct_col` as a top-level column."""
    name = unique_column_name(df, "record")
    struct_df = df.withColumn(name, struct_col)
    return struct_df.withColumns(
        {
            field: struct_df[name][field]
            for field in struct_df.schema[name].dataType.names
        }
    ).drop(name)


def with_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_column: str
) -> DataFrame:
    """Add the struct `output_column`: the `lookup_df` row whose first column equals `join_key`, or null if unmatched.

    The size of `lookup_df` is checked before broadcasting. If it is too large, hot keys are salted instead.
    """
    lookup = Lookup.of(
        lookup_df.select(lookup_df[0].alias("key"), struct("*").alias("found"))
    )
    joined_df = lookup.join_to(
        df.select(join_key.alias("key"), struct("*").alias("row")), "key"
    )
    return joined_df.select("row.*", col("found").alias(output_column))


def sample_texts(
    docs: DataFrame, text_column: str, n_rows: int, seed: int
) -> DataFrame:
    """Sample about `n_rows` rows, or all if there are fewer. Return the non-empty `text` and its sampling hash `draw`."""
    texts_df = docs.select(col(quote(text_column)).alias("text")).where("text != ''")
    hashed_df = texts_df.withColumn(
        "draw", shiftrightunsigned(xxhash64(lit(seed), "text"), 1)
    )
    return hashed_df.where(col("draw") <= 2**63 * n_rows / max(docs.count(), 1))


def _text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch of texts into slices of about 2 MiB to limit the Python objects held in memory at once."""
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // _BYTES_PER_SLICE
    boundaries = (np.flatnonzero(np.diff(slice_ids)) + 1).tolist()
    return map(slice, [0, *boundaries], [*boundaries, len(texts)])


def with_text_features(
    docs: DataFrame,
    text_column: str,
    feature_fn: Callable[[Sequence[bytes]], Iterable[tuple]],
    ddl: str,
) -> DataFrame:
    """Add the columns declared in `ddl`, which `feature_fn` computes from UTF-8 texts as one tuple per text.

    Only the text column is sent to the Python workers, and no shuffle is needed.
    """
    distribute_package(docs.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_type = to_arrow_type(schema)

    def compute_features(texts: pa.Array) -> pa.Array:
        feature_batches = (
            list(feature_fn(texts[row_slice].to_pylist()))
            for row_slice in _text_slices(texts)
        )
        return pa.concat_arrays(
            [pa.array(rows, arrow_type) for rows in feature_batches]
        )

    # Mark the UDF nondeterministic, or Spark would evaluate it again for any filter on its result.
    features_udf = arrow_udf(compute_features, schema).asNondeterministic()
    return with_struct_fields(docs, features_udf(utf8_bytes(col(quote(text_column)))))
