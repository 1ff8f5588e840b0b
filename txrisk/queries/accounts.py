"""Account-level RFM and behavioural features, and their preprocessing for modelling."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators.profile import describe
from txrisk.operators.rfm import (
    build_validated_rfm_table,
    build_rfm_table,
    build_trailing_window_rfm,
)
from txrisk.plans.preparation import (
    PreparationConfig,
    audit_preparation,
    fit_preparation,
    prepare_batch,
    prepare_ledger,
)
from txrisk.plans.screening import screen_account_features
from txrisk.queries.sql_parts import (
    STDDEV_OR_ONE_TEMPLATE,
    FEED_CTE,
    HISTORY_CTE,
    LOWER_FENCE_TEMPLATE,
    SUMMARY_STATS_EXPRS,
    UPPER_FENCE_TEMPLATE,
    days,
    render_per_column,
    pearson_sql,
    rfm_sql,
    unpivot_sql,
)
from txrisk.schema import RFM_FEATURES
from txrisk.session import materialize, new_work_folder
from txrisk.sources.tables import read_table, write_table
from txrisk.stages import AccountAggregator, CollinearityFilter, save_model

_RFM_NUMERIC_COLUMNS = [*RFM_FEATURES, "monetary_mean", "monetary_max", "monetary_std"]
_BEHAVIOUR_AGGREGATES = {
    "total_transactions": "count(*)",
    "total_amount": "coalesce(sum(amount), 0)",
    "mean_amount": "avg(amount)",
    "std_amount": "coalesce(stddev_samp(amount), 0)",
    "max_amount": "max(amount)",
    "min_amount": "min(amount)",
    "fraud_count": "coalesce(sum(fraud_result), 0)::BIGINT",
    "fraud_rate": "avg(fraud_result)",
    "most_common_hour": "first(hour(t) ORDER BY in_hour DESC, hour(t))::INTEGER",
    "most_common_day": "first(day(t) ORDER BY on_day DESC, day(t))::INTEGER",
    "days_since_first_tx": days("min(t)", "max(t)"),
    "recency_days": days("max(t)", "(SELECT max(transaction_start_time) FROM history)"),
    "night_transaction_ratio": "count(*) FILTER (hour(t) >= 22 OR hour(t) < 5) / count(*)",
    "weekend_transaction_ratio": "count(*) FILTER (isodow(t) >= 6) / count(*)",
}


def _behaviour_sql(table: str) -> str:
    return f"""
    SELECT account_id, {", ".join(f"{sql} AS {name}" for name, sql in _BEHAVIOUR_AGGREGATES.items())}
    FROM (SELECT *, transaction_start_time AS t, count(t) OVER (PARTITION BY account_id, hour(t)) AS in_hour,
                 count(t) OVER (PARTITION BY account_id, day(t)) AS on_day
          FROM {table})
    WHERE account_id IS NOT NULL GROUP BY account_id"""


def _prepared_sql(
    table: str,
    fill: str = "avg(@)",
    low: str = LOWER_FENCE_TEMPLATE,
    high: str = UPPER_FENCE_TEMPLATE,
    center: str = "avg(@)",
    scale: str = STDDEV_OR_ONE_TEMPLATE,
) -> str:
    """Build a `prepared` CTE with the features of `table` in long format, fitting all statistics on the history."""

    def build_stat_subquery(stat_template: str, cte_name: str) -> str:
        return f"(SELECT {render_per_column(stat_template, ['h.x'])} FROM {cte_name} h WHERE h.is_history AND h.column_name = s.column_name)"

    return f"""
    WITH {HISTORY_CTE}, {FEED_CTE},
    accounts AS (SELECT true AS is_history, * FROM ({_behaviour_sql("history")})
                 UNION ALL SELECT false, * FROM ({_behaviour_sql(table)})),
    raw AS ({unpivot_sql("accounts", _BEHAVIOUR_AGGREGATES, extra=", account_id, is_history")}),
    filled AS (SELECT * REPLACE (coalesce(x, {build_stat_subquery(fill, "raw")}) AS x) FROM raw s),
    capped AS (
        SELECT * REPLACE (least(greatest(x, {build_stat_subquery(low, "filled")}), {build_stat_subquery(high, "filled")}) AS x) FROM filled s),
    prepared AS (
        SELECT * REPLACE ((x - {build_stat_subquery(center, "capped")}) / {build_stat_subquery(scale, "capped")} AS x)
        FROM capped s WHERE NOT is_history)"""


_PIVOT_SQL = f""" SELECT account_id, {render_per_column("max(x) FILTER (column_name = '@') AS @", _BEHAVIOUR_AGGREGATES)} FROM prepared GROUP BY 1"""


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) features per account."""
    return build_validated_rfm_table(read_table(spark, data_dir, "ledger"))


RFM_FEATURES_SQL = f"WITH {HISTORY_CTE} {rfm_sql('history')}"


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each RFM feature across accounts."""
    accounts = materialize(
        build_rfm_table(read_table(spark, data_dir, "ledger")).select(*RFM_FEATURES)
    )
    return (
        describe(accounts).drop("n_missing").withColumnRenamed("n_values", "n_accounts")
    )


RFM_SUMMARY_SQL = f"""
WITH {HISTORY_CTE}, accounts AS ({rfm_sql("history")})
SELECT column_name AS feature, count(x) AS n_accounts, {SUMMARY_STATS_EXPRS}
FROM ({unpivot_sql("accounts", RFM_FEATURES)}) GROUP BY 1"""


def rfm_trailing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM features per account over trailing 30-, 60- and 90-day windows."""
    return build_trailing_window_rfm(read_table(spark, data_dir, "ledger"))


RFM_TRAILING_WINDOWS_SQL = f"""
WITH {HISTORY_CTE}, marked AS (
    SELECT *, transaction_start_time > latest - to_days(window_days) AS is_inside
    FROM (SELECT *, unnest([30, 60, 90]) AS window_days, (SELECT max(transaction_start_time) FROM history) AS latest
          FROM history))
SELECT account_id, window_days, {days("max(transaction_start_time) FILTER (is_inside)", "max(latest)")} AS recency_days,
       count(*) FILTER (is_inside) AS frequency, coalesce(sum(amount) FILTER (is_inside), 0) AS monetary_total
FROM marked WHERE account_id IS NOT NULL GROUP BY 1, 2"""


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 14 behavioural features per account."""
    ledger = read_table(spark, data_dir, "ledger")
    return AccountAggregator().fit(ledger).transform(ledger)


CUSTOMER_FEATURES_SQL = f"WITH {HISTORY_CTE} {_behaviour_sql('history')}"


def drop_collinear_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report RFM features that are collinear with an earlier feature, and write the account table without them."""
    accounts = materialize(build_rfm_table(read_table(spark, data_dir, "ledger")))
    selector = CollinearityFilter().fit(accounts)
    write_table(
        selector.transform(accounts), new_work_folder(spark, "selected-features")
    )
    return selector.report(spark)


DROP_COLLINEAR_FEATURES_SQL = f"""
WITH {HISTORY_CTE}, accounts AS ({rfm_sql("history")}),
cells AS (
    SELECT *, list_position({_RFM_NUMERIC_COLUMNS}, column_name) AS place
    FROM ({unpivot_sql("accounts", _RFM_NUMERIC_COLUMNS, extra=", account_id")})),
pairs AS (
    SELECT b.column_name, b.place, CASE WHEN a.place < b.place THEN abs({pearson_sql("a.x", "b.x")}) END AS r
    FROM cells a JOIN cells b USING (account_id) GROUP BY b.column_name, b.place, a.place)
SELECT column_name AS feature, place AS feature_position, max(r) AS max_abs_r,
       coalesce(max(r) > 0.7, false) AS is_dropped
FROM pairs GROUP BY 1, 2"""


def model_ready_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account features after mean imputation, capping at the IQR fences and standardisation."""
    return prepare_ledger(
        read_table(spark, data_dir, "ledger"), new_work_folder(spark, "model-ready")
    )


MODEL_READY_FEATURES_SQL = _prepared_sql("history") + _PIVOT_SQL


def model_ready_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account features after median imputation, capping at three standard deviations and min-max scaling."""
    config = PreparationConfig(imputation="median", capping="zscore", scaling="minmax")
    return fit_preparation(read_table(spark, data_dir, "ledger"), config).features


MODEL_READY_CONFIGURED_SQL = (
    _prepared_sql(
        "history",
        fill="median(@)",
        low="avg(@) - 3 * stddev_samp(@)",
        high="avg(@) + 3 * stddev_samp(@)",
        center="min(@)",
        scale="if(min(@) = max(@), 1, max(@) - min(@))",
    )
    + _PIVOT_SQL
)


def model_ready_new_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the preprocessing pipeline on the ledger, then reload it and apply it to the feed's accounts."""
    output_dir = new_work_folder(spark, "model-ready-batch")
    save_model(
        spark,
        fit_preparation(read_table(spark, data_dir, "ledger")).model,
        f"{output_dir}/preparation",
    )
    return prepare_batch(
        read_table(spark, data_dir, "ledger_feed"),
        f"{output_dir}/preparation",
        output_dir,
    )


MODEL_READY_NEW_BATCH_SQL = _prepared_sql("feed") + _PIVOT_SQL


def model_ready_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing counts and summary statistics per preprocessed account feature, for review before training."""
    audit = audit_preparation(read_table(spark, data_dir, "ledger"))
    return audit.selectExpr(
        "feature", "n_values + n_missing AS n_accounts", "* EXCEPT (feature, n_values)"
    )


MODEL_READY_AUDIT_SQL = f"""{_prepared_sql("history")}
SELECT column_name AS feature, count(*) AS n_accounts, count(*) - count(x) AS n_missing, {SUMMARY_STATS_EXPRS}
FROM prepared GROUP BY 1"""


def account_feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select account features for a credit model that are predictive of the labels and not collinear."""
    ledger = read_table(spark, data_dir, "ledger")
    labels = read_table(spark, data_dir, "account_labels")
    return screen_account_features(ledger, labels, new_work_folder(spark, "screening"))
