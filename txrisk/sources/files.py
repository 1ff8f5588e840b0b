"""Directory listing and small-file I/O on any Hadoop file system configured in Spark."""

import json
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str) -> Any:
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: Any) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for `path`; PySpark has no wrapper for either."""
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_directory_depth(spark: SparkSession, path: str) -> int:
    """Return the depth of `path` from the root, or the depth of its parent directory if it is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getPath().depth() - status.isFile()


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_lines(spark: SparkSession, uri: str) -> Iterator[str]:
    """Yield the lines of a plain or compressed UTF-8 file, one JVM call per line. Close the iterator to stop early."""
    fs, hadoop_path = _get_fs_and_path(
        spark, _get_jvm_class(spark, "java.net.URI")(uri)
    )
    codec_factory = _get_jvm_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        reader = _get_jvm_class(spark, "java.io.BufferedReader")(
            _get_jvm_class(spark, "java.io.InputStreamReader")(stream, "UTF-8")
        )
        for index, line in enumerate(iter(reader.readLine, None)):
            yield line if index else line.removeprefix("\N{BYTE ORDER MARK}")
    finally:
        stream.close()


def write_bytes(spark: SparkSession, content: bytes, path: str) -> None:
    """Write `content` to a single small file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, document: Any, path: str) -> None:
    """Write a JSON document to a single file, overwriting any existing file."""
    write_bytes(spark, json.dumps(document, indent=2).encode(), path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by `write_json`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"No such file: {path}")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
