"""Build a full exploratory profile of a table, with one output table per chart."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from txrisk.frames import numeric_columns, string_columns
from txrisk.operators.correlation import correlation_table
from txrisk.operators.moments import Moments
from txrisk.operators.outliers import box_plot_statistics, zscore_outliers
from txrisk.operators.profile import (
    NumericSummary,
    profile_columns,
    densities,
    histograms,
    top_text_values,
)
from txrisk.operators.quality import missing_values_from_counts
from txrisk.sources.tables import write_table, write_tables

CONSTANT_COLUMN_BINS = 20


def explore(df: DataFrame, output: str) -> DataFrame:
    """Profile `df`, selecting columns by data type, and return the per-column summary.

    Always writes `columns` and `missing_values`. String columns add `top_values`; numeric columns add `histograms`,
    `densities`, `constant_histograms`, `boxes`, `zscore_outliers`, `correlations` and `collinear_pairs`.
    """
    numeric_cols = numeric_columns(df)
    summary = NumericSummary.of(df, numeric_cols)
    reports = {"columns": lambda: profile_columns(df, summary)}
    if string_columns(df):
        reports["top_values"] = lambda: top_text_values(df)
    if numeric_cols:
        reports |= {
            "histograms": lambda: histograms(df, numeric_cols, moments=summary.moments),
            "densities": lambda: density_curves(df, summary.moments, output),
            "boxes": lambda: box_plot_statistics(
                df, numeric_cols, quartiles=summary.quartiles
            ),
            "zscore_outliers": lambda: zscore_outliers(
                df, numeric_cols, moments=summary.moments
            ),
            "correlations": lambda: correlation_table(df, numeric_cols),
        }
    report_dfs = write_tables(df.sparkSession, reports, output)

    missing_counts_df = report_dfs["columns"].selectExpr(
        "column_name", "n_rows", "n_rows - n_filled AS n_missing"
    )
    derived_reports = {
        "missing_values": lambda: missing_values_from_counts(missing_counts_df)
    }
    if numeric_cols:
        derived_reports["collinear_pairs"] = (
            lambda: report_dfs["correlations"]
            .filter("is_high_pair")
            .drop("is_high_pair")
        )
    write_tables(df.sparkSession, derived_reports, output)
    return report_dfs["columns"]


def density_curves(
    df: DataFrame, moments: Mapping[str, Moments], output: str
) -> DataFrame:
    """Return density curves for the columns in `moments`. Constant columns are written to `constant_histograms` instead."""
    constant_cols = [
        column
        for column, column_moments in moments.items()
        if column_moments.is_constant
    ]
    write_table(
        histograms(df, constant_cols, CONSTANT_COLUMN_BINS, moments),
        f"{output}/constant_histograms",
    )
    return densities(df, list(moments), moments=moments)
