"""Ingest a directory of CSV exports into a typed, validated ledger table."""

import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from txrisk.errors import ValidationError
from txrisk.frames import aggregate
from txrisk.functions.parsing import STRICT_TIMESTAMP_FORMATS
from txrisk.operators.export_checks import structure_report
from txrisk.operators.quality import (
    compute_row_stats,
    summarize_quality,
    validate_ledger,
)
from txrisk.sources.exports import Exports, get_valid_records, get_quarantined_records
from txrisk.sources.tables import write_table, write_tables

log = logging.getLogger(__name__)


def ingest_exports(
    spark: SparkSession,
    exports_path: str,
    output: str,
    validate: bool = True,
    snake_case_headers: bool = False,
    time_spellings: Sequence[str] = STRICT_TIMESTAMP_FORMATS,
    multi_line: bool = False,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Load the exports, reading and parsing each record once, and return the stored ledger.

    `time_spellings` selects formats from `parsing.TIMESTAMP_FORMATS`, `multi_line` lets quoted fields span lines, and
    `extra_columns` are loaded as strings alongside the ledger columns. Files written by `write_csv` require the "iso"
    format and `multi_line`.

    Writes `files` (why a file was rejected), `ledger`, `quarantine` (records with unbalanced quotes or with more fields
    than their header) and, if `validate` is set, `validation` and `quality`. A rerun overwrites these tables, but a run
    with no loadable files fails before modifying the ledger.
    """
    exports = Exports.from_folder(spark, exports_path, multi_line)
    if snake_case_headers:
        exports = exports.with_snake_case_headers()

    records = exports.parse(time_spellings, extra_columns).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        file_report = write_table(
            structure_report(Exports(exports.headers, records)), f"{output}/files"
        )
        status_counts = dict(aggregate(file_report, ["status"], n="count(*)").collect())
        if not status_counts.pop("passed", 0):
            raise ValidationError(
                f"No export in {exports_path} has data and the required columns; see {output}/files"
            )
        for status, count in status_counts.items():
            log.warning(
                "%d export(s) not loaded: %s; see %s/files", count, status, output
            )
        tables = {
            "ledger": lambda: get_valid_records(records),
            "quarantine": lambda: get_quarantined_records(records),
        }
        ledger = write_tables(spark, tables, output)["ledger"]
    finally:
        records.unpersist()

    if validate:
        row_stats = compute_row_stats(ledger)
        reports = {
            "validation": lambda: validate_ledger(ledger, row_stats),
            "quality": lambda: summarize_quality(ledger, census=row_stats),
        }
        write_tables(spark, reports, output)
    return ledger
