"""Data quality reports for the ledger and the feed."""

from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from txrisk.frames import create_small_df, union_tagged
from txrisk.operators.outliers import zscore_outliers
from txrisk.operators.quality import (
    class_balance,
    missing_values,
    compute_row_stats,
    summarize_quality,
    validate_ledger,
)
from txrisk.queries.sql_parts import (
    FEED_CTE,
    HISTORY_CTE,
    LOWER_FENCE_TEMPLATE,
    UPPER_FENCE_TEMPLATE,
    render_per_column,
    unpivot_sql,
)
from txrisk.schema import LEDGER_COLUMNS, NUMERIC_COLUMNS, TRANSACTION_ID_COL
from txrisk.session import run_concurrently
from txrisk.sources.tables import read_table

_SOURCE_TABLES = ("ledger", "ledger_feed")
_COMBINED_CTES = f"""{HISTORY_CTE}, {FEED_CTE}, combined AS (
    SELECT 'ledger' AS source_table, * FROM history
    UNION ALL SELECT 'ledger_feed', * EXCLUDE (feed_id, received_at) FROM feed)"""
_CORRELATIONS_SUBQUERY = " UNION ALL ".join(
    f"SELECT '{a},{b}' AS subject, corr({a}, {b}) AS r FROM history"
    for a, b in combinations(NUMERIC_COLUMNS, 2)
)


def ledger_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on the ledger's structure, types, missing values, duplicates, outliers, class balance and collinearity."""
    return validate_ledger(read_table(spark, data_dir, "ledger"))


LEDGER_VALIDATION_REPORT_SQL = f"""
WITH {HISTORY_CTE}, numbers AS ({unpivot_sql("history", NUMERIC_COLUMNS)}),
fences AS (SELECT column_name, {render_per_column(f"{LOWER_FENCE_TEMPLATE} AS low, {UPPER_FENCE_TEMPLATE} AS high", ["x"])} FROM numbers GROUP BY 1),
counted AS (
    SELECT 'structure' AS check_name, 'ledger' AS subject, count(*) AS n_rows FROM history
    UNION ALL SELECT 'missing_values', column_name, count(*)
              FROM ({unpivot_sql("history", LEDGER_COLUMNS, "VARCHAR")}) WHERE x IS NULL GROUP BY 2
    UNION ALL SELECT 'duplicates', 'ledger', coalesce(sum(n), 0)::BIGINT
              FROM (SELECT *, count(*) AS n FROM history GROUP BY ALL) WHERE n > 1
    UNION ALL SELECT 'outliers_iqr', column_name, count(*) FILTER (x < low OR x > high)
              FROM numbers JOIN fences USING (column_name) GROUP BY 2
    UNION ALL SELECT 'class_distribution', fraud_result::VARCHAR, count(*)
              FROM history WHERE fraud_result IS NOT NULL GROUP BY 2)
SELECT *, 100 * n_rows / (SELECT count(*) FROM history) AS measure,
       CASE WHEN check_name = 'structure' OR (check_name = 'duplicates' AND n_rows = 0) THEN 'PASSED'
            WHEN check_name = 'duplicates' THEN 'WARNED'
            WHEN check_name = 'missing_values' AND 2 * n_rows > (SELECT count(*) FROM history) THEN 'WARNED'
            WHEN check_name = 'class_distribution' AND 1000 * n_rows < (SELECT count(*) FROM history)
                 AND (SELECT count(DISTINCT fraud_result) FROM history) > 1 THEN 'WARNED'
            ELSE 'INFO' END AS status
FROM counted
UNION ALL SELECT 'data_types', 'ledger', NULL, NULL, 'PASSED'
UNION ALL SELECT 'multicollinearity', subject, NULL, r, 'WARNED'
          FROM ({_CORRELATIONS_SUBQUERY}) WHERE abs(r) > 0.7 AND isfinite(r)"""


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ledger and feed columns with missing values, flagging those that are more than 50% missing."""
    return union_tagged(
        {
            name: missing_values(read_table(spark, data_dir, name))
            for name in _SOURCE_TABLES
        },
        "source_table",
    )


MISSING_VALUE_REPORT_SQL = f"""
WITH {_COMBINED_CTES}
SELECT source_table, column_name, count(*) - count(x) AS n_missing, 100 * n_missing / count(*) AS missing_pct,
       missing_pct > 50 AS is_warning
FROM ({unpivot_sql("combined", LEDGER_COLUMNS, "VARCHAR", ", source_table")}) GROUP BY 1, 2 HAVING n_missing > 0"""


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate transactions in the ledger and the feed, both by full row and by transaction ID."""
    tables = {name: read_table(spark, data_dir, name) for name in _SOURCE_TABLES}
    duplicate_keys = {
        "all_columns": LEDGER_COLUMNS,
        TRANSACTION_ID_COL: [TRANSACTION_ID_COL],
    }
    tasks = {
        (name, compared_on): partial(compute_row_stats, df, columns)
        for name, df in tables.items()
        for compared_on, columns in duplicate_keys.items()
    }
    rows = [
        (
            *task_key,
            stats.n_duplicate_groups,
            stats.n_duplicate_rows,
            stats.n_surplus_rows,
        )
        for task_key, stats in zip(tasks, run_concurrently(spark, tasks.values()))
    ]
    ddl = "source_table string, compared_on string, n_groups bigint, n_duplicate_rows bigint, n_surplus_rows bigint"
    return create_small_df(spark, rows, ddl)


DUPLICATE_REPORT_SQL = f"""
WITH {_COMBINED_CTES}, sizes AS (
    SELECT source_table, 'all_columns' AS compared_on, n FROM (SELECT *, count(*) AS n FROM combined GROUP BY ALL)
    UNION ALL SELECT source_table, 'transaction_id', count(*) FROM combined GROUP BY source_table, transaction_id)
SELECT source_table, compared_on, count(*) FILTER (n > 1) AS n_groups,
       coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS n_duplicate_rows, n_duplicate_rows - n_groups AS n_surplus_rows
FROM sizes GROUP BY 1, 2"""


def outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each numeric column that are more than three standard deviations from the mean."""
    return zscore_outliers(read_table(spark, data_dir, "ledger"), NUMERIC_COLUMNS)


OUTLIERS_ZSCORE_SQL = f"""
WITH {HISTORY_CTE}, numbers AS ({unpivot_sql("history", NUMERIC_COLUMNS)}), spreads AS (
    SELECT column_name, 'sample' AS deviation_kind, avg(x) AS mean_value, stddev_samp(x) AS std_value
    FROM numbers GROUP BY 1
    UNION ALL SELECT column_name, 'population', avg(x), stddev_pop(x) FROM numbers GROUP BY 1)
SELECT column_name, deviation_kind, mean_value, std_value,
       count(*) FILTER (abs(x - mean_value) / nullif(std_value, 0) > 3) AS n_outliers,
       100 * n_outliers / count(*) AS outlier_pct
FROM numbers JOIN spreads USING (column_name) GROUP BY 1, 2, 3, 4"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the fraud label in the ledger and the feed."""
    distribution_dfs = run_concurrently(
        spark,
        [
            partial(class_balance, read_table(spark, data_dir, name))
            for name in _SOURCE_TABLES
        ],
    )
    return union_tagged(dict(zip(_SOURCE_TABLES, distribution_dfs)), "source_table")


CLASS_DISTRIBUTION_SQL = f"""
WITH {_COMBINED_CTES}, classes AS (
    SELECT source_table, fraud_result, count(*) AS n_rows,
           (sum(count(*)) OVER (PARTITION BY source_table))::BIGINT AS n_total
    FROM combined GROUP BY 1, 2)
SELECT *, n_rows / n_total AS proportion,
       count(*) OVER own > 1 AND min(n_rows / n_total) OVER own < 0.001 AS is_extreme_imbalance
FROM classes WHERE fraud_result IS NOT NULL WINDOW own AS (PARTITION BY source_table)"""


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the ledger's size, completeness, redundant duplicate rows, account count and date range in one row."""
    return summarize_quality(read_table(spark, data_dir, "ledger"))


QUALITY_SUMMARY_SQL = f"""
WITH {HISTORY_CTE}
SELECT count(*) AS n_rows, 16 AS n_columns,
       ({render_per_column("count(@)", LEDGER_COLUMNS, " + ")}) / (16 * count(*)) AS completeness,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM history)) AS duplicate_rows,
       count(DISTINCT account_id) AS unique_accounts,
       coalesce(strftime(min(transaction_start_time), '%Y-%m-%d'), 'Unknown') AS start_date,
       coalesce(strftime(max(transaction_start_time), '%Y-%m-%d'), 'Unknown') AS end_date
FROM history"""
