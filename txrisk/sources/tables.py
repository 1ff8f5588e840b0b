"""Readers and writers for Parquet and CSV tables."""

import logging
import posixpath
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txrisk.frames import create_small_df, with_columns, nan_to_null
from txrisk.functions.sql import quote
from txrisk.session import run_concurrently
from txrisk.sources import files

log = logging.getLogger(__name__)

# Use a header row, escape quotes by doubling, and preserve leading/trailing whitespace and microsecond precision.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, converting NaN to null."""
    return nan_to_null(spark.read.parquet(path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write `df` as Parquet, overwriting any previous output, and return a DataFrame that reads it back."""
    _mark_output_path(df.sparkSession, path)
    # Coalesce local DataFrames, such as collected statistics, to avoid writing one small file per core.
    output_df = df.coalesce(1) if df.isLocal() else df
    output_df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently to `<output_dir>/<name>`; return the written tables by name."""

    def build_and_write(name: str) -> DataFrame:
        return write_table(builders[name](), f"{output_dir}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, [partial(build_and_write, name) for name in builders]
            ),
        )
    )


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write `df` as a directory of CSV files with headers, overwriting any previous output."""
    _mark_output_path(df.sparkSession, path)
    df.write.save(path, "csv", "overwrite", partition_by, **CSV_OPTIONS)


def _mark_output_path(spark: SparkSession, path: str) -> None:
    """Mark `path` as an output of this library. Raises `FileExistsError` if it holds other data, such as an input."""
    parent_dir, name = posixpath.split(path.rstrip("/"))
    marker_path = posixpath.join(parent_dir, f".{name}.txrisk")
    if not files.exists(spark, marker_path):
        if files.exists(spark, path):
            raise FileExistsError(
                f"{path} is not an earlier result, so it is not replaced"
            )
        files.write_json(spark, {"result": name}, marker_path)


def read_data_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained data dictionary, a free-text CSV with a header. Empty fields become null.

    It only documents the ledger, so a missing file logs a warning and returns an empty DataFrame.
    """
    if not files.exists(spark, path):
        log.warning("No data dictionary at %s", path)
        return create_small_df(spark, [], "column_name string, definition string")
    dictionary_df = spark.read.options(**CSV_OPTIONS, multiLine="true").csv(path)
    return with_columns(
        dictionary_df,
        {column: f"nullif({quote(column)}, '')" for column in dictionary_df.columns},
    )
