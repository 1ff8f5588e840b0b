"""Sources, sinks and query startup helpers shared by the streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txrisk.frames import nan_to_null
from txrisk.sources.keyed_table import KeyedTable

_BATCH_PARTITION_COL = "micro_batch"


@dataclass(frozen=True)
class RunningStream:
    """Handle to a started streaming `query`, with a `read` callable that returns its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def drain(self) -> DataFrame:
        """Await termination and return the output. A query with no trigger interval terminates on its own."""
        self.query.awaitTermination()
        return self.read()


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the given schema, converting NaN to null."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return nan_to_null(reader.parquet(path))


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    """Read `<table_name>.parquet` as a stream. The path is a glob so it can match a directory or a single file."""
    return read_parquet_stream(spark, f"{data_dir}/{{{table_name}}}.parquet", schema)


def start_query(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a `foreachBatch` query that runs every `trigger_interval`, or with the `availableNow` trigger if unset.

    Spark may replay the last micro-batch after a restart, so `batch_handler` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(batch_handler)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{output_dir}/checkpoint").start()


def get_batch_path(table_path: str, batch_id: int) -> str:
    """Return the partition path for a micro-batch. A replayed batch overwrites its own partition."""
    return f"{table_path}/{_BATCH_PARTITION_COL}={batch_id}"


def read_batch_outputs(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all micro-batch partitions of a table and drop the partition column."""
    return spark.read.parquet(table_path).drop(_BATCH_PARTITION_COL)


def start_upsert_stream(
    agg_df: DataFrame,
    key_col: str,
    output_dir: str,
    table_name: str,
    trigger_interval: str | None,
) -> RunningStream:
    """Upsert the updated rows of a streaming aggregation into the keyed table `<output_dir>/<table_name>`.

    No watermark is set, so late data is never dropped. The state store holds one small row per key.
    """
    table = KeyedTable(agg_df.sparkSession, f"{output_dir}/{table_name}", key_col)
    query = start_query(
        agg_df,
        lambda updates_df, _: table.upsert(updates_df),
        output_dir,
        trigger_interval,
        "update",
    )
    return RunningStream(query, table.read)
