"""Reader for ledger CSV exports, where each file has its own header.

Spark's CSV reader applies one column order to a whole directory. Exports differ in column order and in their
optional columns, so they are read line by line, and each line is joined to its own file's header.
Files remain splittable unless multiline fields are enabled.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, TimestampNTZType

from txrisk.frames import with_columns
from txrisk.functions import parsing
from txrisk.functions.sql import literal, quote
from txrisk.operators.joins import Lookup
from txrisk.schema import LEDGER_COLUMNS, LEDGER_SCHEMA, REQUIRED_COLUMNS, TIMESTAMP_COL
from txrisk.session import materialize
from txrisk.sources import files
from txrisk.sources.text_files import read_first_lines, read_records_after_header

_PARSER_BY_TYPE = {
    DoubleType(): parsing.parse_number,
    IntegerType(): parsing.parse_whole_number,
    TimestampNTZType(): parsing.parse_time,
}
COLUMN_PARSERS = {
    f.name: _PARSER_BY_TYPE[f.dataType]
    for f in LEDGER_SCHEMA
    if f.dataType in _PARSER_BY_TYPE
}

# Unicode noncharacters should never occur in the data, so this delimiter makes the CSV reader return whole lines.
_SENTINEL_DELIMITER = "\ufdd0\ufdd1\ufdd2\ufdd3"


def coerce_types(
    df: DataFrame, timestamp_formats: Sequence[str] = parsing.STRICT_TIMESTAMP_FORMATS
) -> DataFrame:
    """Parse the ledger's numeric and timestamp columns from strings. Invalid values become null."""
    parsers = COLUMN_PARSERS | {
        TIMESTAMP_COL: partial(parsing.parse_time, spellings=timestamp_formats)
    }
    applicable_parsers = {
        column: parse for column, parse in parsers.items() if column in df.columns
    }
    return with_columns(
        df,
        {
            column: parse(f"string({quote(column)})")
            for column, parse in applicable_parsers.items()
        },
    )


@dataclass(frozen=True)
class Exports:
    """A set of CSV export files.

    `headers` has one row per file (`file_name`, `header` as an array of column names). `lines` has one row per
    non-blank data record (`file_name`, `line_text`). Headers are read once, when the exports are loaded.
    """

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def from_numbered_lines(cls, lines_df: DataFrame) -> "Exports":
        """Load exports from a landing table of `file_name`, `line_no` (1 is the header) and `line_text`."""
        headers_df = lines_df.filter("line_no = 1").selectExpr(
            "file_name", f"{_parse_header_expr('line_text')} AS header"
        )
        data_df = lines_df.filter(
            f"line_no > 1 AND NOT {parsing.is_blank('line_text')}"
        )
        return cls(materialize(headers_df), data_df.select("file_name", "line_text"))

    @classmethod
    def from_folder(
        cls, spark: SparkSession, path: str, multi_line: bool = False
    ) -> "Exports":
        """Load `path` recursively, with file names relative to it. Raises `FileNotFoundError` if there are no files.

        With `multi_line`, quoted fields may contain line breaks, and each file is streamed through a single task.
        """
        if not files.exists(spark, path):
            raise FileNotFoundError(f"No exports at {path}")
        lines_df = spark.read.csv(
            path,
            "text string",
            sep=_SENTINEL_DELIMITER,
            quote="",
            header=True,
            recursiveFileLookup=True,
        )
        # Normalise the URIs: `inputFiles()` includes "//" for an empty host, but `_metadata.file_path` does not.
        file_uris = [uri.replace(":///", ":/", 1) for uri in lines_df.inputFiles()]
        if not file_uris:
            raise FileNotFoundError(f"No export files in {path}")
        root_uri = re.match(
            f"[^/]*(//[^/]*)?(/[^/]+){{{files.get_directory_depth(spark, path)}}}/",
            file_uris[0],
        )[0]

        def with_relative_file_name(df: DataFrame) -> DataFrame:
            relative_df = with_columns(
                df, {"location": f"substring(location, {len(root_uri) + 1})"}
            )
            return relative_df.withColumnsRenamed(
                {"location": "file_name", "text": "line_text"}
            )

        headers_df = with_relative_file_name(
            read_first_lines(spark, path, file_uris)
        ).selectExpr(
            "file_name",
            f"coalesce({_parse_header_expr('line_text')}, array()) AS header",
        )
        if multi_line:
            return cls(
                headers_df,
                with_relative_file_name(read_records_after_header(spark, path)),
            )
        lines_with_path_df = lines_df.selectExpr(
            "_metadata.file_path AS location", "text"
        )
        return cls(
            headers_df,
            with_relative_file_name(
                lines_with_path_df.filter(f"NOT {parsing.is_blank('text')}")
            ),
        )

    def with_snake_case_headers(self) -> "Exports":
        """Convert header names to snake case, e.g. `AccountId` to `account_id`."""
        snake_case_expr = "transform(header, name -> lower(regexp_replace(name, '(?<=[a-z0-9])(?=[A-Z])', '_')))"
        return Exports(
            with_columns(self.headers, {"header": snake_case_expr}), self.lines
        )

    def field_values(self, columns: Sequence[str]) -> DataFrame:
        """Extract `columns` from each record as strings, with null for missing values.

        The result also includes `file_name`, `has_required_columns`, `fault` ('unbalanced_quotes', 'overlong' or null)
        and, for malformed records only, `line_text`.
        """
        file_layouts_df = self.headers.selectExpr(
            "file_name",
            "size(header) AS n_columns",
            f"size({missing_columns('header')}) = 0 AS has_required_columns",
            *(
                f"nullif(int(array_position(header, {literal(c)})), 0) AS at_{i}"
                for i, c in enumerate(columns)
            ),
        )
        joined_df = Lookup.measured(file_layouts_df).join_to(
            self.lines, "file_name", "inner"
        )
        # Filters are not pushed down through a generator, so each line is split once however many predicates use it.
        split_df = joined_df.selectExpr(
            "*", f"explode(array({parsing.split_csv_line('line_text')})) AS fields"
        )
        fault_expr = f"""CASE WHEN {parsing.has_unbalanced_quotes("line_text")} THEN 'unbalanced_quotes'
                         WHEN size(fields) > n_columns THEN 'overlong' END"""
        field_exprs = (
            parsing.unquote_csv_field(f"try_element_at(fields, at_{index})")
            for index in range(len(columns))
        )
        raw_df = with_columns(split_df, {"fault": fault_expr}).selectExpr(
            "file_name",
            "has_required_columns",
            "fault",
            "if(fault IS NULL, NULL, line_text) AS line_text",
            *(
                f"{field_expr} AS {quote(column)}"
                for field_expr, column in zip(field_exprs, columns)
            ),
        )
        return with_columns(
            raw_df,
            {column: parsing.null_if_missing(quote(column)) for column in columns},
        )

    def parse(
        self,
        timestamp_formats: Sequence[str] = parsing.STRICT_TIMESTAMP_FORMATS,
        extra_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Return `field_values` with the ledger columns cast to their schema types and `extra_columns` as strings."""
        return coerce_types(
            self.field_values([*LEDGER_COLUMNS, *extra_columns]), timestamp_formats
        )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the ledger: the well-formed records of `Exports.parse` from files that have all required columns."""
    valid_df = parsed_df.filter("has_required_columns AND fault IS NULL")
    return valid_df.drop("file_name", "has_required_columns", "fault", "line_text")


def get_quarantined_records(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed records of `Exports.parse` from files that have all required columns."""
    return parsed_df.filter("has_required_columns AND fault IS NOT NULL").select(
        "file_name", "line_text", "fault"
    )


def missing_columns(header_expr: str) -> str:
    """Return a SQL expression for the required columns missing from a header array, in alphabetical order."""
    return f"array_except({literal(REQUIRED_COLUMNS)}, {header_expr})"


def _parse_header_expr(line_expr: str) -> str:
    return f"transform({parsing.split_csv_line(line_expr)}, name -> {parsing.unquote_csv_field('name')})"
