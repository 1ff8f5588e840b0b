"""Exploratory analysis of the ledger: column profiles, distributions, correlations and outliers."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators.correlation import correlation_table
from txrisk.operators.moments import column_moments
from txrisk.operators.outliers import box_plot_statistics, fraud_by_amount_band
from txrisk.operators.profile import (
    histograms,
    compare_log_skewness,
    preview,
    top_text_values,
)
from txrisk.plans.exploration import density_curves, explore
from txrisk.queries.sql_parts import (
    HISTORY_CTE,
    SUMMARY_STATS_EXPRS,
    pearson_sql,
    unpivot_sql,
)
from txrisk.schema import (
    LABEL_COL,
    LEDGER_COLUMNS,
    MODEL_FEATURES,
    MONEY_COLUMNS,
    NUMERIC_COLUMNS,
    TIMESTAMP_COL,
    TRANSACTION_ID_COL,
)
from txrisk.session import new_work_folder
from txrisk.sources.tables import read_table

_NUMERIC_VALUES_CTES = (
    f"{HISTORY_CTE}, numbers AS ({unpivot_sql('history', NUMERIC_COLUMNS)})"
)
_TEXT_COLUMNS = [
    column
    for column in LEDGER_COLUMNS
    if column not in (*NUMERIC_COLUMNS, TIMESTAMP_COL)
]


def ledger_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every ledger column and write the source tables for all charts."""
    return explore(
        read_table(spark, data_dir, "ledger"), new_work_folder(spark, "exploration")
    )


LEDGER_EXPLORATION_REPORT_SQL = f"""
WITH {_NUMERIC_VALUES_CTES}, overview AS (
    SELECT column_name, list_position({list(LEDGER_COLUMNS)}, column_name) AS column_position,
           CASE WHEN column_name IN {NUMERIC_COLUMNS} THEN 'numeric' WHEN column_name = '{TIMESTAMP_COL}' THEN 'time'
                ELSE 'text' END AS kind,
           count(*) AS n_rows, count(x) AS n_filled
    FROM ({unpivot_sql("history", LEDGER_COLUMNS, "VARCHAR")}) GROUP BY 1)
SELECT * FROM overview LEFT JOIN (
    SELECT column_name, {SUMMARY_STATS_EXPRS},
           CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END AS skew
    FROM numbers GROUP BY 1) USING (column_name)"""


def ledger_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 earliest transactions."""
    return preview(
        read_table(spark, data_dir, "ledger"), [TIMESTAMP_COL, TRANSACTION_ID_COL]
    )


LEDGER_PREVIEW_SQL = f"""
WITH {HISTORY_CTE}
SELECT (row_number() OVER (ORDER BY transaction_start_time NULLS LAST, transaction_id))::INTEGER AS row_no, *
FROM history QUALIFY row_no <= 10"""


def log_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the skewness of the monetary columns before and after a log transform."""
    return compare_log_skewness(read_table(spark, data_dir, "ledger"), MONEY_COLUMNS)


LOG_SKEW_REPORT_SQL = f"""
WITH {HISTORY_CTE}, centred AS (
    SELECT column_name, abs(x) AS size, abs(x) - avg(abs(x)) OVER own AS a,
           ln(abs(x) + 1) - avg(ln(abs(x) + 1)) OVER own AS b
    FROM ({unpivot_sql("history", MONEY_COLUMNS)}) WINDOW own AS (PARTITION BY column_name))
SELECT column_name, count(size) AS n_values,
       CASE WHEN min(size) < max(size) THEN avg(a ^ 3) / avg(a ^ 2) ^ 1.5 END AS skew_before,
       CASE WHEN min(size) < max(size) THEN avg(b ^ 3) / avg(b ^ 2) ^ 1.5 END AS skew_after
FROM centred GROUP BY 1"""


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 30 equal-width bins for each numeric column."""
    return histograms(read_table(spark, data_dir, "ledger"), NUMERIC_COLUMNS)


NUMERIC_HISTOGRAMS_SQL = f"""
WITH {_NUMERIC_VALUES_CTES}, extents AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM numbers WHERE x IS NOT NULL GROUP BY 1),
counts AS (
    SELECT column_name, least(floor((30 * (x - lo)) / (hi - lo)), 29) AS bin_no, count(*) AS n
    FROM numbers JOIN extents USING (column_name) WHERE x IS NOT NULL GROUP BY 1, 2)
SELECT column_name, bin_no::INTEGER AS bin_no, lo + bin_no * (hi - lo) / 30 AS lower_edge,
       lo + (bin_no + 1) * (hi - lo) / 30 AS upper_edge, coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(30)) AS bin_no FROM extents) LEFT JOIN counts USING (column_name, bin_no)"""


def numeric_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed density curve at 1,000 points for each non-constant numeric column."""
    ledger = read_table(spark, data_dir, "ledger")
    return density_curves(
        ledger,
        column_moments(ledger, NUMERIC_COLUMNS),
        new_work_folder(spark, "densities"),
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the five model features and the label, flagging collinear pairs."""
    return correlation_table(
        read_table(spark, data_dir, "reviewed_requests"), [*MODEL_FEATURES, LABEL_COL]
    )


CORRELATION_MATRIX_SQL = f"""
WITH cells AS (
    SELECT review_id, column_name, list_position({[*MODEL_FEATURES, LABEL_COL]}, column_name) AS place,
           if(isnan(x), NULL, x) AS x
    FROM ({unpivot_sql("reviewed_requests", [*MODEL_FEATURES, LABEL_COL], extra=", review_id")}))
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n_pairs,
       {pearson_sql("a.x", "b.x")} AS r, coalesce(a.place < b.place AND abs(r) > 0.7, false) AS is_high_pair
FROM cells a JOIN cells b USING (review_id) GROUP BY 1, 2, a.place, b.place"""


def box_plot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences, whiskers and outlier counts for each numeric column."""
    return box_plot_statistics(
        read_table(spark, data_dir, "ledger"), NUMERIC_COLUMNS
    ).drop("n_values")


BOX_PLOT_OUTLIERS_SQL = f"""
WITH {_NUMERIC_VALUES_CTES}, boxes AS (
    SELECT column_name, q1, q2, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT column_name, {SUMMARY_STATS_EXPRS} FROM numbers GROUP BY 1))
SELECT boxes.*, least(min(x) FILTER (x >= lower_fence), q1) AS lower_whisker,
       greatest(max(x) FILTER (x <= upper_fence), q3) AS upper_whisker,
       count(*) FILTER (x < lower_fence) AS n_below, count(*) FILTER (x > upper_fence) AS n_above,
       100 * (n_below + n_above) / count(*) AS outlier_pct
FROM boxes JOIN numbers USING (column_name) GROUP BY 1, 2, 3, 4, 5, 6"""


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent values of each string column, including id columns."""
    return top_text_values(read_table(spark, data_dir, "ledger"))


TOP_VALUES_SQL = f"""
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, x))::INTEGER AS value_rank,
       x AS category, count(*) AS n_rows
FROM ({unpivot_sql("ledger", _TEXT_COLUMNS, "VARCHAR")})
WHERE x IS NOT NULL GROUP BY column_name, x QUALIFY value_rank <= 20"""


def fraud_in_extreme_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and share of all fraud for extreme, ordinary and unknown transaction amounts."""
    return fraud_by_amount_band(read_table(spark, data_dir, "ledger"))


FRAUD_IN_EXTREME_AMOUNTS_SQL = f"""
WITH {HISTORY_CTE}, banded AS (
    SELECT fraud_result,
           CASE WHEN amount IS NULL THEN 'unknown'
                WHEN abs(amount - avg(amount) OVER ()) > 3 * nullif(stddev_pop(amount) OVER (), 0) THEN 'extreme'
                ELSE 'ordinary' END AS amount_band
    FROM history)
SELECT amount_band, count(*) AS n_rows, count(*) FILTER (fraud_result = 1) AS n_fraud, n_fraud / n_rows AS fraud_rate,
       n_fraud / (SELECT nullif(count(*), 0) FROM history WHERE fraud_result = 1) AS share_of_fraud
FROM banded GROUP BY 1"""
