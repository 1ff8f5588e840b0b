"""Data quality checks on a typed table."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from txrisk import defaults
from txrisk.errors import ValidationError
from txrisk.frames import (
    aggregate,
    numeric_columns,
    require_columns,
    create_small_df,
    nan_to_null,
)
from txrisk.functions.sql import literal, quote
from txrisk.functions.times import as_timestamp_ntz
from txrisk.operators.correlation import collinear_pairs
from txrisk.operators.outliers import box_plot_statistics
from txrisk.schema import (
    ACCOUNT_ID_COL,
    FRAUD_COL,
    LEDGER_SCHEMA,
    NUMERIC_COLUMNS,
    REQUIRED_COLUMNS,
    TIMESTAMP_COL,
)
from txrisk.session import materialize, run_concurrently

log = logging.getLogger(__name__)

REQUIRED_TYPES = {column: LEDGER_SCHEMA[column].dataType for column in REQUIRED_COLUMNS}

_COLUMNS_PER_MASK = 63


@dataclass(frozen=True)
class RowStats:
    """Row count, missing value counts per column, and duplicate counts."""

    n_rows: int
    n_missing: dict[str, int]
    n_duplicate_groups: int
    n_duplicate_rows: int

    @property
    def n_surplus_rows(self) -> int:
        """Number of rows that deduplication would remove."""
        return self.n_duplicate_rows - self.n_duplicate_groups

    @property
    def completeness(self) -> float | None:
        """Fraction of non-missing cells, or None for an empty table."""
        n_cells = self.n_rows * len(self.n_missing)
        return 1 - sum(self.n_missing.values()) / n_cells if n_cells else None


def validate_structure(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS, table: str = "The ledger"
) -> None:
    """Raise `ValidationError` unless `df` has the required columns and at least one row."""
    require_columns(df, required, table)
    if df.isEmpty():
        raise ValidationError(f"{table} is empty")


def find_type_mismatches(
    df: DataFrame, expected: Mapping[str, DataType] = REQUIRED_TYPES
) -> dict[str, str]:
    """Return a message for each column whose type family is not the expected one. Missing columns are ignored."""
    return {
        field.name: f"expected {expected[field.name].simpleString()}, found {field.dataType.simpleString()}"
        for field in df.schema
        if field.name in expected
        and _type_family(field.dataType) != _type_family(expected[field.name])
    }


def _type_family(data_type: DataType) -> str:
    """Return the family of `data_type`, ignoring numeric width and time zone awareness."""
    if isinstance(data_type, IntegralType):
        return "whole number"
    if isinstance(data_type, NumericType):
        return "fractional number"
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return "time"
    return data_type.typeName()


def compute_row_stats(df: DataFrame, columns: Sequence[str] | None = None) -> RowStats:
    """Count rows, missing values and duplicates over `columns` (default: all) in one scan.

    NaN is treated as null, and nulls compare equal. Rows are grouped by a null bitmask and a 128-bit hash
    of the non-null values, so the shuffle carries 32 bytes per distinct row regardless of table width.
    The probability of any hash collision among a trillion rows is about 1e-15.
    """
    columns = list(columns or df.columns)
    require_columns(df, columns)
    columns_sql = ", ".join(map(quote, columns))
    columns_by_mask = {
        f"nulls_{start}": columns[start : start + _COLUMNS_PER_MASK]
        for start in range(0, len(columns), _COLUMNS_PER_MASK)
    }
    hashed_df = nan_to_null(df).selectExpr(
        f"xxhash64(1, {columns_sql}) AS print_1",
        f"xxhash64(2, {columns_sql}) AS print_2",
        *(
            " + ".join(
                f"if({quote(c)} IS NULL, {1 << bit}L, 0L)"
                for bit, c in enumerate(mask_cols)
            )
            + f" AS {mask}"
            for mask, mask_cols in columns_by_mask.items()
        ),
    )
    null_count_exprs = [
        f"sum(n * getbit({mask}, {bit}))"
        for mask, mask_cols in columns_by_mask.items()
        for bit in range(len(mask_cols))
    ]
    totals_df = aggregate(hashed_df, hashed_df.columns, n="count(*)").selectExpr(
        "sum(n)", "count_if(n > 1)", "sum(if(n > 1, n, 0))", *null_count_exprs
    )
    n_rows, n_duplicate_groups, n_duplicate_rows, *n_missing = (
        total or 0 for total in totals_df.first()
    )
    return RowStats(
        n_rows, dict(zip(columns, n_missing)), n_duplicate_groups, n_duplicate_rows
    )


def count_non_missing(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the row count and the number of non-null, non-NaN values in each column."""
    n_rows, *counts = (
        nan_to_null(df)
        .selectExpr("count(*)", *(f"count({quote(c)})" for c in df.columns))
        .first()
    )
    return n_rows, dict(zip(df.columns, counts))


def missing_values(
    df: DataFrame, warn_above_pct: float = defaults.MISSING_WARNING_PCT
) -> DataFrame:
    """Return the count and percentage of null or NaN values for each column that has any."""
    null_counts_sql = ", ".join(
        f"struct({literal(c)} AS column_name, count(*) - count({quote(c)}) AS n_missing)"
        for c in df.columns
    )
    counts_df = nan_to_null(df).selectExpr(
        "count(*) AS n_rows", f"array({null_counts_sql}) AS gaps"
    )
    return missing_values_from_counts(
        counts_df.selectExpr("n_rows", "inline(gaps)"), warn_above_pct
    )


def missing_values_from_counts(
    counts_df: DataFrame, warn_above_pct: float = defaults.MISSING_WARNING_PCT
) -> DataFrame:
    """Build the `missing_values` report from precomputed `column_name`, `n_missing` and `n_rows` columns."""
    pct_expr = "100D * n_missing / n_rows"
    return counts_df.filter("n_missing > 0").selectExpr(
        "column_name",
        "n_missing",
        f"{pct_expr} AS missing_pct",
        f"{pct_expr} > {literal(warn_above_pct)} AS is_warning",
    )


def class_balance(
    df: DataFrame,
    target: str = FRAUD_COL,
    rare_share: float = defaults.RARE_CLASS_SHARE,
) -> DataFrame:
    """Return each non-null class's count and proportion of all rows, with a flag for extreme class imbalance."""
    require_columns(df, [target])
    counts_df = materialize(aggregate(nan_to_null(df), [target], n_rows="count(*)"))
    is_labeled = f"{quote(target)} IS NOT NULL"
    n_total, n_classes, n_minority = counts_df.selectExpr(
        "coalesce(sum(n_rows), 0)",
        f"count_if({is_labeled})",
        f"min(if({is_labeled}, n_rows, NULL))",
    ).first()
    return counts_df.filter(is_labeled).selectExpr(
        "*",
        f"{n_total}L AS n_total",
        f"n_rows / {n_total} AS proportion",
        f"{n_classes > 1 and n_minority / n_total < rare_share} AS is_extreme_imbalance",
    )


def summarize_quality(
    ledger: DataFrame,
    account_col: str = ACCOUNT_ID_COL,
    time_col: str = TIMESTAMP_COL,
    census: RowStats | None = None,
) -> DataFrame:
    """Return one row with the ledger's size, completeness, redundant row count, distinct accounts and date range."""
    require_columns(ledger, [account_col, time_col], "The ledger")
    spark = ledger.sparkSession
    coverage_df = ledger.selectExpr(
        f"count(DISTINCT {quote(account_col)})",
        *(
            f"coalesce(string(date({agg_func}({as_timestamp_ntz(time_col)}))), 'Unknown')"
            for agg_func in ("min", "max")
        ),
    )
    census, accounts_and_dates = run_concurrently(
        spark, [lambda: census or compute_row_stats(ledger), coverage_df.first]
    )
    return create_small_df(
        spark,
        [
            (
                census.n_rows,
                len(ledger.columns),
                census.completeness,
                census.n_surplus_rows,
                *accounts_and_dates,
            )
        ],
        "n_rows bigint, n_columns int, completeness double, duplicate_rows bigint, unique_accounts bigint,"
        " start_date string, end_date string",
    )


def validate_ledger(ledger: DataFrame, census: RowStats | None = None) -> DataFrame:
    """Run all checks and return one row per finding, with status PASSED, INFO or WARNED.

    Only an empty ledger or a missing required column raises an error; everything else is reported.
    """
    validate_structure(ledger)
    spark = ledger.sparkSession
    numeric_cols = [
        column for column in NUMERIC_COLUMNS if column in numeric_columns(ledger)
    ]
    census, box_stats, correlations, balance_df = run_concurrently(
        spark,
        [
            lambda: census or compute_row_stats(ledger),
            lambda: (
                box_plot_statistics(ledger, numeric_cols).collect()
                if numeric_cols
                else []
            ),
            lambda: collinear_pairs(ledger, numeric_cols),
            lambda: class_balance(ledger),
        ],
    )
    mismatches = find_type_mismatches(ledger)
    for column, message in mismatches.items():
        log.warning("Column %s: %s", column, message)

    def build_finding(check: str, subject: str, n_rows: int, status: str) -> tuple:
        return check, subject, n_rows, 100 * n_rows / census.n_rows, status

    def get_missing_status(n_missing: int) -> str:
        return (
            "WARNED"
            if 100 * n_missing / census.n_rows > defaults.MISSING_WARNING_PCT
            else "INFO"
        )

    findings = [
        build_finding("structure", "ledger", census.n_rows, "PASSED"),
        ("data_types", "ledger", None, None, "WARNED" if mismatches else "PASSED"),
        *(
            build_finding("missing_values", column, n, get_missing_status(n))
            for column, n in census.n_missing.items()
            if n
        ),
        build_finding(
            "duplicates",
            "ledger",
            census.n_duplicate_rows,
            "WARNED" if census.n_duplicate_rows else "PASSED",
        ),
        *(
            build_finding(
                "outliers_iqr", row.column_name, row.n_below + row.n_above, "INFO"
            )
            for row in box_stats
        ),
        *(
            ("multicollinearity", ",".join(pair), None, r, "WARNED")
            for pair, r in correlations.items()
        ),
    ]
    class_findings_df = balance_df.selectExpr(
        "'class_distribution' AS check_name",
        f"string({FRAUD_COL}) AS subject",
        "n_rows",
        "100D * n_rows / n_total AS measure",
        f"if(is_extreme_imbalance AND proportion < {literal(defaults.RARE_CLASS_SHARE)}, 'WARNED', 'INFO') AS status",
    )
    ddl = "check_name string, subject string, n_rows bigint, measure double, status string"
    return create_small_df(spark, findings, ddl).unionByName(class_findings_df)
