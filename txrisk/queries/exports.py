"""Validation queries for the CSV exports ingested as raw lines into the `ledger_csv` table."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators.export_checks import (
    coercion_report,
    structure_report,
    type_report,
)
from txrisk.queries.sql_parts import (
    PARSE_NUMBER_TEMPLATE,
    NUMBER_PATTERN,
    render_per_column,
)
from txrisk.schema import REQUIRED_COLUMNS
from txrisk.sources.exports import Exports
from txrisk.sources.tables import read_table

EXPORT_CELLS_CTES = f"""
lines AS (
    SELECT *, [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM ledger_csv),
headers AS (SELECT file_name, fields AS names FROM lines WHERE line_no = 1),
data_lines AS (SELECT * FROM lines WHERE line_no > 1 AND trim(line_text) != ''),
header_cells AS (
    SELECT file_name, names, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM headers),
texts AS (
    SELECT h.file_name, names, column_name, line_id,
           CASE WHEN fields[place] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN fields[place] END AS cell
    FROM header_cells h LEFT JOIN data_lines d ON h.file_name = d.file_name AND len(fields) <= len(names)),
cells AS (
    SELECT *, {render_per_column(PARSE_NUMBER_TEMPLATE, ["cell"])} AS as_number,
           CASE WHEN as_number = floor(as_number) THEN try_cast(as_number AS INTEGER) END AS as_whole,
           CASE WHEN length(cell) = 20 THEN try_strptime(cell, '%Y-%m-%dT%H:%M:%SZ') END AS as_time
    FROM texts)"""


def _load_exports(spark: SparkSession, data_dir: str) -> Exports:
    return Exports.from_numbered_lines(read_table(spark, data_dir, "ledger_csv"))


def export_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each export has data rows and all required columns before it is loaded."""
    return structure_report(_load_exports(spark, data_dir))


EXPORT_STRUCTURE_CHECK_SQL = f"""
WITH {EXPORT_CELLS_CTES},
files AS (
    SELECT file_name, len(names)::INTEGER AS n_columns,
           (SELECT count(*) FROM data_lines d WHERE d.file_name = h.file_name) AS n_data_lines,
           coalesce(array_to_string([c FOR c IN {list(REQUIRED_COLUMNS)} IF NOT list_contains(names, c)], ','), '')
               AS missing_columns
    FROM headers h)
SELECT *, CASE WHEN n_data_lines = 0 THEN 'empty' WHEN missing_columns != '' THEN 'missing_columns' ELSE 'passed' END
              AS status
FROM files"""


def export_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the inferred type of each required column with its expected type."""
    return type_report(_load_exports(spark, data_dir))


EXPORT_TYPE_CHECK_SQL = rf"""
WITH {EXPORT_CELLS_CTES}
SELECT *, expected_type = found_type AS is_match FROM (
    SELECT file_name, column_name,
           CASE WHEN column_name IN ('amount', 'value') THEN 'float' WHEN column_name = 'fraud_result' THEN 'integer'
                ELSE 'text' END AS expected_type,
           CASE WHEN count(cell) = 0 THEN 'none' WHEN bool_and(regexp_full_match(trim(cell), '[+-]?\d+')) THEN 'integer'
                WHEN bool_and(regexp_full_match(cell, {NUMBER_PATTERN})) THEN 'float' ELSE 'text' END AS found_type
    FROM cells WHERE column_name IN {REQUIRED_COLUMNS} GROUP BY file_name, column_name)"""


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each export that permissive casting would silently convert to null."""
    return coercion_report(_load_exports(spark, data_dir))


COERCION_LOSS_REPORT_SQL = f"""
WITH {EXPORT_CELLS_CTES}
SELECT file_name, column_name, count(line_id) - count(cell) AS n_missing,
       CASE column_name WHEN 'fraud_result' THEN count(as_whole) WHEN 'transaction_start_time' THEN count(as_time)
            ELSE count(as_number) END AS n_parsed,
       count(cell) - n_parsed AS n_unparsable
FROM cells WHERE column_name IN ('amount', 'value', 'fraud_result', 'transaction_start_time')
GROUP BY file_name, column_name"""
