"""Sequential text file readers for two cases that Spark's split-based readers cannot handle.

The first is reading only a file's first line. The second is parsing multiline quoted fields while recovering from
unclosed quotes. Both require a single task to read each file in order.
"""

import re
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from contextlib import closing
from itertools import chain, islice
from tempfile import SpooledTemporaryFile

from pyspark.sql import DataFrame, SparkSession

from txrisk.frames import aggregate, create_small_df
from txrisk.functions.parsing import is_blank
from txrisk.session import materialize, distribute_package
from txrisk.sources import files

# Lines buffered after an opening quote spill to disk above this size, as an unclosed quote may span the rest of a file.
_MAX_IN_MEMORY_BUFFER_BYTES = 16 * 2**20

# Up to Spark's threshold for listing files on the driver, opening them directly is faster than launching a job.
_PARALLEL_DISCOVERY_THRESHOLD_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.threshold"
)

# These settings force one partition per file.
_FILE_PER_PARTITION_CONF = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"), 2**40
)

_OUTPUT_SCHEMA = "location string, text string"
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"\n]*+)'
_WELL_FORMED_RECORD_PATTERN = re.compile(rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?")
_UNCLOSED_QUOTE_PATTERN = re.compile(rf'(?:{_FIELD_PATTERN},)*+"(?:[^"]++|"")*+')


def read_first_lines(
    spark: SparkSession, path: str, file_uris: Sequence[str]
) -> DataFrame:
    """Read each file under `path` only to its first non-blank line; return `location` and `text` (null if none)."""

    def read_first_line(uri: str) -> str | None:
        with closing(files.read_lines(spark, uri)) as lines:
            return next(filter(_has_content, lines), None)

    if len(file_uris) <= int(spark.conf.get(_PARALLEL_DISCOVERY_THRESHOLD_KEY)):
        return create_small_df(
            spark, zip(file_uris, map(read_first_line, file_uris)), _OUTPUT_SCHEMA
        ).coalesce(1)
    # Empty files produce no rows in the scan, so include them from the file listing.
    all_files_df = create_small_df(
        spark, [(uri, None) for uri in file_uris], _OUTPUT_SCHEMA
    )
    first_lines_df = _first_row_per_partition(
        _read_lines_by_file(spark, path).filter(f"NOT {is_blank('value')}")
    )
    return materialize(
        aggregate(all_files_df.union(first_lines_df), ["location"], text="max(text)")
    )


def read_records_after_header(spark: SparkSession, path: str) -> DataFrame:
    """Return the `location` and `text` of each non-blank record from `iter_csv_records`, skipping file headers."""
    return _map_file_lines(
        spark,
        path,
        "\n",
        lambda lines: islice(filter(_has_content, iter_csv_records(lines)), 1, None),
    )


def iter_csv_records(lines: Iterable[str]) -> Iterator[str]:
    """Yield CSV records, joining any number of lines spanned by a quoted field.

    If the joined record is malformed, the line that opened the quote is yielded alone and parsing resumes on the
    next line. An unclosed quote therefore corrupts one record, not the rest of the file.
    """
    lines = iter(lines)
    line = next(lines, None)
    while line is not None:
        if line.count('"') % 2 and _UNCLOSED_QUOTE_PATTERN.fullmatch(line):
            line = yield from _read_multiline_record(line, lines)
        else:
            yield line.removesuffix("\r")
            line = next(lines, None)


def _read_multiline_record(
    first_line: str, lines: Iterator[str]
) -> Generator[str, None, str | None]:
    """Yield the record starting at `first_line`, or its individual lines if it is malformed. Return the next line."""
    with SpooledTemporaryFile(_MAX_IN_MEMORY_BUFFER_BYTES) as buffer:
        # Prepend a quote so that a continuation line parses as if it had opened the quoted field itself.
        while (
            line := next(lines, None)
        ) is not None and _UNCLOSED_QUOTE_PATTERN.fullmatch(f'"{line}'):
            buffer.write(f"{line}\n".encode())
        buffer.seek(0)
        if line is not None and _WELL_FORMED_RECORD_PATTERN.fullmatch(f'"{line}'):
            yield f"{first_line}\n{buffer.read().decode()}{line}".removesuffix("\r")
            return next(lines, None)
        # The buffered lines have balanced quotes, so none of them can start a multiline record.
        yield first_line.removesuffix("\r")
        yield from (
            buffered_line[:-1].decode().removesuffix("\r") for buffered_line in buffer
        )
        return line


def _has_content(line: str) -> bool:
    return bool(line.strip(" \t"))


def _read_lines_by_file(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Return the `file_path` and `value` of every line, with one partition per file."""
    reader_session = spark.newSession()
    for key, value in _FILE_PER_PARTITION_CONF.items():
        reader_session.conf.set(key, value)
    return reader_session.read.text(
        path, lineSep=line_sep, recursiveFileLookup=True
    ).select("_metadata.file_path", "value")


def _first_row_per_partition(df: DataFrame) -> DataFrame:
    """Apply only the `LocalLimit` of `limit(1)` to end each task's scan early. The DataFrame API does not expose it.

    Stopping early in a Python worker is not enough, because Spark reads megabytes ahead of the worker.
    """
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.logicalPlan().child()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, local_limit
        ),
        spark,
    )


def _map_file_lines(
    spark: SparkSession,
    path: str,
    line_sep: str,
    transform_lines: Callable[[Iterator[str]], Iterator[str]],
) -> DataFrame:
    def process_partition(
        rows: Iterator[tuple[str | None, str]],
    ) -> Iterator[tuple[str, str]]:
        for file_path, first_line in islice(rows, 1):
            for text in transform_lines(
                chain([first_line], (line for _, line in rows))
            ):
                yield file_path, text

    distribute_package(spark)
    lines_df = _read_lines_by_file(spark, path, line_sep)
    return spark.createDataFrame(
        lines_df.rdd.mapPartitions(process_partition),
        _OUTPUT_SCHEMA,
        verifySchema=False,
    )
