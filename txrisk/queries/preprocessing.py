"""Individual preprocessing steps, fitted on the ledger, persisted, and applied to the feed or the ledger."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from txrisk.frames import union_tagged
from txrisk.operators.moments import column_moments
from txrisk.queries.sql_parts import (
    STDDEV_OR_ONE_TEMPLATE,
    FEED_CTE,
    HISTORY_CTE,
    LOWER_FENCE_TEMPLATE,
    UPPER_FENCE_TEMPLATE,
    render_per_column,
    unpivot_sql,
)
from txrisk.schema import (
    ACCOUNT_ID_COL,
    CATEGORICAL_COLUMNS,
    FRAUD_COL,
    MODEL_FEATURES,
    MONEY_COLUMNS,
    NUMERIC_COLUMNS,
    TIMESTAMP_COL,
    TRANSACTION_ID_COL,
)
from txrisk.session import new_work_folder, run_concurrently
from txrisk.sources.tables import read_table, write_tables
from txrisk.stages import (
    CalendarFeatures,
    Imputer,
    Interactions,
    LogFeatures,
    LogMagnitudes,
    OutlierCapper,
    Scaler,
)
from txrisk.stages.cleaning import CATEGORICAL_STRATEGIES, NUMERIC_STRATEGIES
from txrisk.stages.persistence import fit_and_save
from txrisk.stages.scaling import SCALING_METHODS, ScalerModel

_MODE_TEMPLATE = "(SELECT @ FROM history WHERE @ IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def fit_and_transform_feed(
    spark: SparkSession, data_dir: str, learner: Estimator, columns: Sequence[str]
) -> DataFrame:
    """Fit `learner` on the ledger, save the model for later batches, and apply it to the feed's `columns`."""
    model = fit_and_save(
        learner,
        read_table(spark, data_dir, "ledger"),
        new_work_folder(spark, "fitted-step"),
    )
    return model.transform(
        read_table(spark, data_dir, "ledger_feed").select("feed_id", *columns)
    )


def _compare_imputation_strategies(
    spark: SparkSession, data_dir: str, imputers: Mapping[str, Imputer]
) -> DataFrame:
    tasks = [
        partial(fit_and_transform_feed, spark, data_dir, imputer, imputer.columns)
        for imputer in imputers.values()
    ]
    imputed_df = union_tagged(
        dict(zip(imputers, run_concurrently(spark, tasks))), "strategy"
    )
    return imputed_df.selectExpr("feed_id", "* EXCEPT (feed_id)")


def _transform_feed_money_sql(expression: str) -> str:
    return f"WITH {HISTORY_CTE}, {FEED_CTE} SELECT feed_id, {render_per_column(f'{expression} AS @', MONEY_COLUMNS)} FROM feed"


def _clipped_sql(lower_bound: str, upper_bound: str) -> str:
    clip_expr = f"least(greatest(@, (SELECT {lower_bound} FROM history)), (SELECT {upper_bound} FROM history))"
    return _transform_feed_money_sql(f"CASE WHEN @ IS NOT NULL THEN {clip_expr} END")


def _imputed_sql(columns: Sequence[str], **fill_exprs: str) -> str:
    strategy_queries = [
        f"SELECT feed_id, '{strategy}' AS strategy, {render_per_column(f'coalesce(@, {fill_expr}) AS @', columns)} FROM feed"
        for strategy, fill_expr in fill_exprs.items()
    ]
    return f"WITH {HISTORY_CTE}, {FEED_CTE} {' UNION ALL '.join(strategy_queries)}"


def drop_critical_and_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ledger rows with no account ID or timestamp, and impute missing features with the mean or mode."""
    impute_columns = (*MONEY_COLUMNS, *CATEGORICAL_COLUMNS)
    ledger_df = read_table(spark, data_dir, "ledger").select(
        TRANSACTION_ID_COL, ACCOUNT_ID_COL, TIMESTAMP_COL, *impute_columns, FRAUD_COL
    )
    return (
        Imputer(columns=impute_columns, critical=(ACCOUNT_ID_COL, TIMESTAMP_COL))
        .fit(ledger_df)
        .transform(ledger_df)
    )


DROP_CRITICAL_AND_IMPUTE_SQL = f"""
WITH {HISTORY_CTE}
SELECT transaction_id, account_id, transaction_start_time,
       {render_per_column("coalesce(@, (SELECT avg(@) FROM history)) AS @", MONEY_COLUMNS)},
       {render_per_column(f"coalesce(@, {_MODE_TEMPLATE}) AS @", CATEGORICAL_COLUMNS)}, fraud_result
FROM history WHERE account_id IS NOT NULL AND transaction_start_time IS NOT NULL"""


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the feed's missing monetary values with each numeric strategy, fitted on the ledger."""
    imputers = {
        strategy: Imputer(numeric=strategy, columns=MONEY_COLUMNS)
        for strategy in NUMERIC_STRATEGIES
    }
    return _compare_imputation_strategies(spark, data_dir, imputers)


IMPUTE_NUMERIC_SQL = _imputed_sql(
    MONEY_COLUMNS,
    mean="(SELECT avg(@) FROM history)",
    median="(SELECT median(@) FROM history)",
    most_frequent=_MODE_TEMPLATE,
    constant="0",
)


def impute_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the feed's missing categorical values with each strategy: the ledger's mode or a constant."""
    imputers = {
        strategy: Imputer(categorical=strategy, columns=CATEGORICAL_COLUMNS)
        for strategy in CATEGORICAL_STRATEGIES
    }
    return _compare_imputation_strategies(spark, data_dir, imputers)


IMPUTE_CATEGORICAL_SQL = _imputed_sql(
    CATEGORICAL_COLUMNS, most_frequent=_MODE_TEMPLATE, constant="'missing_value'"
)


def cap_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the feed's monetary columns to the ledger's IQR fences."""
    return fit_and_transform_feed(
        spark, data_dir, OutlierCapper("iqr", MONEY_COLUMNS), MONEY_COLUMNS
    )


CAP_OUTLIERS_IQR_SQL = _clipped_sql(LOWER_FENCE_TEMPLATE, UPPER_FENCE_TEMPLATE)


def cap_outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the feed's monetary columns to within three standard deviations of the ledger's mean."""
    return fit_and_transform_feed(
        spark, data_dir, OutlierCapper("zscore", MONEY_COLUMNS), MONEY_COLUMNS
    )


CAP_OUTLIERS_ZSCORE_SQL = _clipped_sql(
    "avg(@) - 3 * stddev_samp(@)", "avg(@) + 3 * stddev_samp(@)"
)


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the feed's monetary columns using the ledger's mean and standard deviation."""
    return fit_and_transform_feed(
        spark, data_dir, Scaler("standard", MONEY_COLUMNS), MONEY_COLUMNS
    )


SCALE_STANDARD_SQL = _transform_feed_money_sql(
    f"(@ - (SELECT avg(@) FROM history)) / (SELECT {STDDEV_OR_ONE_TEMPLATE} FROM history)"
)


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the feed's monetary columns using the ledger's range, without clipping."""
    return fit_and_transform_feed(
        spark, data_dir, Scaler("minmax", MONEY_COLUMNS), MONEY_COLUMNS
    )


SCALE_MINMAX_SQL = _transform_feed_money_sql(
    "(@ - (SELECT min(@) FROM history)) / (SELECT if(min(@) = max(@), 1, max(@) - min(@)) FROM history)"
)


def scaling_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a scaled copy of the ledger for each method and return the parameters needed to invert the scaling."""
    ledger_df = read_table(spark, data_dir, "ledger")
    moments = column_moments(ledger_df, NUMERIC_COLUMNS)
    scalers = {
        method: ScalerModel.from_moments(moments, method) for method in SCALING_METHODS
    }
    table_builders = {
        method: partial(scaler.transform, ledger_df)
        for method, scaler in scalers.items()
    }
    write_tables(spark, table_builders, new_work_folder(spark, "scaled-ledgers"))
    return union_tagged(
        {method: scaler.parameter_table(spark) for method, scaler in scalers.items()},
        "scaling_method",
    )


SCALING_PARAMETERS_SQL = f"""
WITH {HISTORY_CTE}, numbers AS ({unpivot_sql("history", NUMERIC_COLUMNS)})
SELECT 'standard' AS scaling_method, column_name, avg(x) AS center, {render_per_column(STDDEV_OR_ONE_TEMPLATE, ["x"])} AS scale
FROM numbers GROUP BY 2
UNION ALL SELECT 'minmax', column_name, min(x), if(min(x) = max(x), 1, max(x) - min(x)) FROM numbers GROUP BY 2"""


def log_amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed amount with both log transforms: the preprocessing pipeline's and log1p of its absolute value."""
    amounts_df = read_table(spark, data_dir, "ledger").select(
        TRANSACTION_ID_COL, "amount"
    )
    log_amounts_df = LogFeatures().transform(amounts_df)
    return LogMagnitudes(["amount_abs"]).transform(
        log_amounts_df.selectExpr("*", "amount AS amount_abs")
    )


LOG_AMOUNT_FEATURES_SQL = f"""
WITH {HISTORY_CTE}
SELECT transaction_id, amount, ln(abs(amount) + 2) AS amount_log, abs(amount) AS amount_abs,
       ln(abs(amount) + 1) AS amount_abs_log
FROM history"""


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract date and time parts, plus night and weekend flags, for each transaction."""
    return (
        CalendarFeatures()
        .transform(
            read_table(spark, data_dir, "ledger").select(
                TRANSACTION_ID_COL, TIMESTAMP_COL
            )
        )
        .drop(TIMESTAMP_COL)
    )


TEMPORAL_FEATURES_SQL = """
SELECT transaction_id, hour(t)::INTEGER AS transaction_hour, day(t)::INTEGER AS transaction_day,
       (isodow(t) - 1)::INTEGER AS transaction_dow, month(t)::INTEGER AS transaction_month,
       quarter(t)::INTEGER AS transaction_quarter, year(t)::INTEGER AS transaction_year,
       if(isodow(t) >= 6, 1, 0) AS is_weekend, if(hour(t) >= 22 OR hour(t) < 5, 1, 0) AS is_night_transaction
FROM (SELECT transaction_id, transaction_start_time AS t FROM ledger)"""


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pairwise interaction terms between each model feature and the next two in the feature list."""
    cases_df = read_table(spark, data_dir, "reviewed_requests").select(
        "review_id", *MODEL_FEATURES
    )
    return Interactions().transform(cases_df).drop(*MODEL_FEATURES)


INTERACTION_FEATURES_SQL = f"""
SELECT review_id, amount * value AS amount_x_value, amount * recency_days AS amount_x_recency_days,
       value * recency_days AS value_x_recency_days, value * frequency AS value_x_frequency,
       recency_days * frequency AS recency_days_x_frequency,
       recency_days * monetary_total AS recency_days_x_monetary_total,
       frequency * monetary_total AS frequency_x_monetary_total
FROM (SELECT review_id, {render_per_column("if(isnan(@), NULL, @) AS @", MODEL_FEATURES)} FROM reviewed_requests)"""
