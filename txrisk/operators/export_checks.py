"""Pre-load validation of CSV exports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType

from txrisk.frames import aggregate
from txrisk.functions import parsing
from txrisk.functions.sql import case_when, literal
from txrisk.schema import LEDGER_SCHEMA, REQUIRED_COLUMNS
from txrisk.sources.exports import COLUMN_PARSERS, Exports, missing_columns

# Ordered from narrowest to widest; a column is inferred as the widest type that any of its values requires.
_INFERRED_TYPES = ("none", "integer", "float", "text")
_EXPORT_TYPE_NAMES = {DoubleType(): "float", IntegerType(): "integer"}


def structure_report(exports: Exports) -> DataFrame:
    """Report each file's column count, data line count, missing required columns and validation status."""
    line_counts = aggregate(exports.lines, ["file_name"], n="count(*)")
    file_stats = exports.headers.join(line_counts, "file_name", "left").selectExpr(
        "file_name",
        "size(header) AS n_columns",
        "coalesce(n, 0) AS n_data_lines",
        f"array_join({missing_columns('header')}, ',') AS missing_columns",
    )
    return file_stats.selectExpr(
        "*",
        "CASE WHEN n_data_lines = 0 THEN 'empty' WHEN missing_columns != '' THEN 'missing_columns' ELSE 'passed' END"
        " AS status",
    )


def type_report(exports: Exports) -> DataFrame:
    """Compare the inferred type with the schema type for each required column present in each file."""

    def widest_type_expr(column: str) -> str:
        return f"""max(CASE WHEN {column} IS NULL THEN 0
            WHEN {parsing.matches_pattern(column, parsing.INTEGER_PATTERN)} THEN 1
            WHEN {parsing.matches_pattern(column, parsing.NUMBER_PATTERN)} THEN 2 ELSE 3 END)"""

    expected_types = {
        c: _EXPORT_TYPE_NAMES.get(LEDGER_SCHEMA[c].dataType, "text")
        for c in REQUIRED_COLUMNS
    }
    types_df = _aggregate_by_file_and_column(
        exports, {column: widest_type_expr(column) for column in REQUIRED_COLUMNS}
    ).selectExpr(
        "file_name",
        "column_name",
        f"{case_when('column_name', expected_types)} AS expected_type",
        f"{literal(_INFERRED_TYPES)}[coalesce(result, 0)] AS found_type",
    )
    return types_df.selectExpr("*", "expected_type = found_type AS is_match")


def coercion_report(exports: Exports) -> DataFrame:
    """Count missing, parsed and unparsable values per file and parsed column. Unparsable values are lost on load."""
    count_exprs = {
        column: f"array(count(*), count({column}), count({parse(column)}))"
        for column, parse in COLUMN_PARSERS.items()
    }
    return _aggregate_by_file_and_column(exports, count_exprs).selectExpr(
        "file_name",
        "column_name",
        "coalesce(result[0] - result[1], 0) AS n_missing",
        "coalesce(result[2], 0) AS n_parsed",
        "coalesce(result[1] - result[2], 0) AS n_unparsable",
    )


def _aggregate_by_file_and_column(
    exports: Exports, agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Return each column's aggregate as `result` for every file whose header has it; null if the file has no data lines."""
    valid_df = exports.field_values(list(agg_exprs)).filter("fault IS NULL")
    per_file = exports.headers.join(
        aggregate(valid_df, ["file_name"], **agg_exprs), "file_name", "left"
    )
    stack_args = ", ".join(f"{literal(column)}, {column}" for column in agg_exprs)
    per_column = per_file.selectExpr(
        "file_name",
        "header",
        f"stack({len(agg_exprs)}, {stack_args}) AS (column_name, result)",
    )
    return per_column.filter("array_contains(header, column_name)")
