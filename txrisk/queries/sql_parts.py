"""DuckDB SQL shared by the `_SQL` constants of several query modules."""

from collections.abc import Iterable

from txrisk import defaults
from txrisk.schema import MODEL_FEATURES


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render `template` for each column, replacing `@` with the column name, and join the results."""
    return separator.join(template.replace("@", column) for column in columns)


def unpivot_sql(
    table: str, columns: Iterable[str], data_type: str = "DOUBLE", extra: str = ""
) -> str:
    """Return SQL that unpivots `columns` into (`column_name`, `x`) rows, including nulls."""
    return render_per_column(
        f"SELECT '@' AS column_name, @::{data_type} AS x {extra} FROM {table}",
        columns,
        " UNION ALL ",
    )


def days(start: str, end: str) -> str:
    """Return a SQL expression for the days elapsed from `start` to `end`, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


def pearson_sql(x: str, y: str) -> str:
    """Return a SQL expression for the Pearson correlation, or null where it is undefined."""
    return f"if(isnan(corr({x}, {y})), NULL, corr({x}, {y}))"


def rfm_sql(table: str) -> str:
    """Return SQL that computes per-account RFM features from a transactions table."""
    latest_time = f"(SELECT max(transaction_start_time) FROM {table})"
    return f"""
    SELECT account_id, {days("max(transaction_start_time)", latest_time)} AS recency_days,
           max(transaction_start_time) AS last_transaction_date, count(*) AS frequency,
           coalesce(sum(amount), 0) AS monetary_total, avg(amount) AS monetary_mean, max(amount) AS monetary_max,
           coalesce(stddev_samp(amount), 0) AS monetary_std
    FROM {table} WHERE account_id IS NOT NULL GROUP BY account_id"""


def bin_categories_sql(table: str, reference_table: str) -> str:
    """Return SQL that maps categories in `table` to 'Other' unless they are in the top N of `reference_table`."""
    replacements = ", ".join(
        f"""CASE WHEN {column} IN (SELECT {column} FROM {reference_table} WHERE {column} IS NOT NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT {top_n}) THEN {column} ELSE 'Other' END AS {column}"""
        for column, top_n in defaults.TOP_CATEGORY_COUNTS.items()
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


_NAN_TO_NULL_PROJECTION = "* REPLACE (if(isnan(amount), NULL, amount) AS amount, if(isnan(value), NULL, value) AS value)"
HISTORY_CTE = f"history AS (SELECT {_NAN_TO_NULL_PROJECTION} FROM ledger)"
FEED_CTE = f"feed AS (SELECT {_NAN_TO_NULL_PROJECTION} FROM ledger_feed)"

RFM_FEATURES_CTE = f"""figures AS (
    SELECT account_id, coalesce(recency_days, 0) AS recency_days, frequency, monetary_total
    FROM ({rfm_sql("history")}))"""

HIGH_RISK_ACCOUNTS_SUBQUERY = (
    "(SELECT account_id FROM account_labels WHERE is_high_risk = 1)"
)

SUMMARY_STATS_EXPRS = """avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value"""

LOWER_FENCE_TEMPLATE = (
    "quantile_cont(@, 0.25) - 1.5 * (quantile_cont(@, 0.75) - quantile_cont(@, 0.25))"
)
UPPER_FENCE_TEMPLATE = (
    "quantile_cont(@, 0.75) + 1.5 * (quantile_cont(@, 0.75) - quantile_cont(@, 0.25))"
)
STDDEV_OR_ONE_TEMPLATE = "CASE WHEN min(@) = max(@) THEN 1 ELSE stddev_pop(@) END"

SERVED_MODEL_CTE = (
    "served AS (SELECT * FROM model_versions ORDER BY model_version DESC LIMIT 1)"
)
MODEL_PROBABILITY_EXPR = f"1 / (1 + exp(-(intercept + {render_per_column('@_weight * (@ - @_mean) / @_scale', MODEL_FEATURES, ' + ')})))"

NUMBER_PATTERN = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
PARSE_NUMBER_TEMPLATE = f"""CASE WHEN regexp_full_match(@, {NUMBER_PATTERN}) AND isfinite(try_cast(@ AS DOUBLE))
                     THEN try_cast(@ AS DOUBLE) END"""
