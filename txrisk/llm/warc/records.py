"""Read and write WARC files as DataFrames of records.

Each record consists of a `header` (the version line and named fields, verbatim) and a binary content `block`.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
)
from pyspark.sql.pandas.types import from_arrow_schema

from txrisk.session import distribute_package
from txrisk.stages.base import validate_option

Fields = list[tuple[str, str]]

HEADER_TERMINATOR = "\r\n\r\n"

_FILE_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "header": pa.string(),
        "block": pa.binary(),
        "error": pa.string(),
    }
)
_VERSION_LINE_PATTERN = re.compile(rb"WARC/\d+\.\d+\r?\n")
_FOLDED_LINE_PATTERN = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(
    r"^Content-Length:[ \t]*([0-9]{1,18})[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_GZIP_MAGIC = b"\x1f\x8b"
_BYTES_PER_BATCH = 2**22
_MAX_GZIP_MEMBER_BYTES = 2**24 - 1


def header_field(header: Column, name: str) -> Column:
    """Extract the value of the first field matching `name` (case-insensitive), or null if it is missing or empty."""
    return nullif(
        regexp_extract(header, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def parse_header(header: str) -> tuple[str, Fields]:
    """Parse a WARC or HTTP header into its start line and ordered fields, keeping duplicates and unfolding lines."""
    start_line, *lines = _FOLDED_LINE_PATTERN.sub(" ", header).split("\n")
    parts = (line.partition(":") for line in lines)
    return start_line.strip(), [
        (name.strip(), value.strip()) for name, colon, value in parts if colon
    ]


def fields_to_dict(fields: Fields) -> dict[str, str]:
    """Map each lowercased field name to its first value."""
    return {name.lower(): value for name, value in reversed(fields)}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read plain or gzipped WARC files under `path` into columns `path`, `header`, `block` and `error`.

    Each task loads one raw file at a time (Spark's limit is 2 GiB) and decompresses it record by record. Corrupt data
    produces a row with `error` set, and parsing resumes at the next version line. Empty files produce no rows.
    """
    distribute_package(spark)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            file
            for batch in batches
            for file in zip(batch["path"].to_pylist(), batch["content"])
        )
        rows = (
            (file_path, *record)
            for file_path, content in files
            for record in split_records(content.as_buffer())
        )
        return to_arrow_batches(rows, _FILE_RECORD_SCHEMA)

    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files_df.select("path", "content").mapInArrow(
        parse_files, from_arrow_schema(_FILE_RECORD_SCHEMA)
    )


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write one WARC file per partition to the directory `path`, which must not already exist.

    `compression` is "none" or "gzip". Gzip compresses each record separately so that readers can seek to it. Rows
    with a null header are dropped, and a null block is written as an empty block.
    """
    validate_option("compression", compression, ("gzip", "none"))
    parts = (
        col("header").cast("binary"),
        lit(HEADER_TERMINATOR.encode()),
        coalesce("block", lit(b"")),
    )
    content = concat(*parts)
    line_sep = HEADER_TERMINATOR
    if compression == "gzip":
        distribute_package(records.sparkSession)
        content = arrow_udf(_gzip_without_last_byte, "binary")(content)
        line_sep = "\0"
    # Spark's text writer passes bytes through unchanged, and its commit protocol makes task retries safe.
    records.where("header IS NOT NULL").select(content.cast("string")).write.text(
        path, lineSep=line_sep
    )


def split_records(
    content: bytes | pa.Buffer,
) -> Iterator[tuple[str | None, bytes | None, str | None]]:
    """Yield `(header, block, error)` for each record in the content of one WARC file."""
    stream = io.BufferedReader(pa.BufferReader(content))
    try:
        yield from _read_records(
            gzip.GzipFile(fileobj=stream)
            if stream.peek().startswith(_GZIP_MAGIC)
            else stream
        )
    except (gzip.BadGzipFile, EOFError, zlib.error):
        yield None, None, "damaged_gzip"


def to_arrow_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows of string and binary values into Arrow batches of a few megabytes each."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(map(len, filter(None, row)))
        if buffer_size >= _BYTES_PER_BATCH:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def _gzip_without_last_byte(records: pa.Array) -> pa.Array:
    """Gzip each record and drop the trailing zero byte.

    Spark's text writer requires a line separator after every row. A gzip member with less than 16 MiB of uncompressed
    data always ends in a zero byte, so a NUL separator restores the dropped byte.
    """

    def compress_members(record: bytes) -> Iterator[bytes]:
        for start in range(0, len(record), _MAX_GZIP_MEMBER_BYTES):
            yield gzip.compress(
                record[start : start + _MAX_GZIP_MEMBER_BYTES], compresslevel=6, mtime=0
            )

    return pa.array(
        [
            b"".join(compress_members(record.as_py() + HEADER_TERMINATOR.encode()))[:-1]
            for record in records
        ],
        pa.binary(),
    )


def _read_records(
    stream: BinaryIO,
) -> Iterator[tuple[str | None, bytes | None, str | None]]:
    in_corrupt_region = False
    for line in stream:
        if not _VERSION_LINE_PATTERN.fullmatch(line):
            if line.strip() and not in_corrupt_region:
                in_corrupt_region = True
                yield None, None, "not_a_record"
            continue
        lines = [line]
        while (line := stream.readline()).strip():
            lines.append(line)
        header = b"".join(lines).decode(errors="replace").rstrip("\r\n")
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        in_corrupt_region = length_match is None
        if in_corrupt_region:
            yield header, None, "no_length"
        else:
            block = _read_at_most(stream, int(length_match[1]))
            yield header, block, (
                "truncated" if len(block) < int(length_match[1]) else None
            )


def _read_at_most(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so that an invalid length cannot trigger an oversized allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BYTES_PER_BATCH))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
