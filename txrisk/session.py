"""Spark session setup, the shared scratch directory, and concurrent job submission."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from txrisk.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column operation makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The JVM does not JIT-compile longer methods, so wider plans run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_distribution_lock = Lock()
_distributed_app_ids: set[str] = set()


def build_session(
    app_name: str = "txrisk", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and resource settings come from `spark-submit` or `conf`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_SESSION_DEFAULTS | (conf or {}))
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may fall back to a temporary folder when the setting is absent.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if checkpoint_dir is None:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="txrisk-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint, so later actions see the same rows even after executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application.

    Does nothing if the package was imported from an archive, since `--py-files` has already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _distribution_lock:
        if sc.applicationId in _distributed_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        archive_path = f"{new_work_folder(spark, package_dir.name)}.zip"
        files.write_bytes(spark, buffer.getvalue(), archive_path)
        sc.addPyFile(archive_path)
        _distributed_app_ids.add(sc.applicationId)


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Any]], parallelism: int = 12
) -> list:
    """Run independent Spark actions in a thread pool and return their results in submission order."""

    def inherit_thread_context(task: Callable[[], Any]) -> Callable[[], Any]:
        return inheritable_thread_target(spark)(task)

    with ThreadPoolExecutor(parallelism) as pool:
        futures = [pool.submit(inherit_thread_context(task)) for task in tasks]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
