"""Point-in-time features and backtests of labels and models."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators.segments import StoredSegments
from txrisk.plans.backtests import (
    backtest_proxy_label,
    retrain_monthly,
    write_point_in_time_features,
)
from txrisk.queries.sql_parts import HISTORY_CTE, days, render_per_column
from txrisk.schema import RFM_FEATURES
from txrisk.session import new_work_folder
from txrisk.sources.tables import read_table


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its account's RFM and fraud features, computed from earlier transactions only."""
    return write_point_in_time_features(
        read_table(spark, data_dir, "ledger"), new_work_folder(spark, "point-in-time")
    )


POINT_IN_TIME_FEATURES_SQL = f"""
WITH {HISTORY_CTE}, timed AS (
    SELECT *, CASE WHEN account_id IS NOT NULL THEN transaction_start_time END AS t FROM history)
SELECT transaction_id, account_id, transaction_start_time, fraud_result, count(t) OVER past AS frequency,
       coalesce(sum(amount) FILTER (t IS NOT NULL) OVER past, 0) AS monetary_total,
       count(t) FILTER (fraud_result = 1) OVER past AS fraud_count, count(t) OVER recent AS frequency_30d,
       coalesce(sum(amount) FILTER (t IS NOT NULL) OVER recent, 0) AS monetary_30d,
       {days("max(t) OVER past", "t")} AS recency_days, {days("min(t) OVER past", "t")} AS tenure_days,
       {days("max(t) FILTER (fraud_result = 1) OVER past", "t")} AS fraud_recency_days
FROM timed
WINDOW past AS (PARTITION BY account_id, t IS NULL ORDER BY epoch_us(t)
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       recent AS (PARTITION BY account_id, t IS NULL ORDER BY epoch_us(t)
                  RANGE BETWEEN 30 * 86400000000 - 1 PRECEDING AND 1 PRECEDING)"""


def proxy_label_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that were inactive or had fraud in each month, by their segment at the start of the month."""
    segments = StoredSegments.from_table(read_table(spark, data_dir, "segment_centers"))
    return backtest_proxy_label(
        read_table(spark, data_dir, "ledger"),
        segments,
        new_work_folder(spark, "backtest"),
    )


_MINMAX_SCALE_TEMPLATE = (
    "coalesce((@ - min(@) OVER own) / nullif(max(@) OVER own - min(@) OVER own, 0), 0)"
)
PROXY_LABEL_BACKTEST_SQL = f"""
WITH {HISTORY_CTE}, dated AS (
    SELECT *, transaction_start_time AS t, date_trunc('month', t)::TIMESTAMP AS own_month
    FROM history WHERE account_id IS NOT NULL AND t IS NOT NULL),
accounts AS (
    SELECT cutoff, account_id, {days("max(t) FILTER (t < cutoff)", "cutoff")} AS recency_days,
           count(*) FILTER (t < cutoff) AS frequency, coalesce(sum(amount) FILTER (t < cutoff), 0) AS monetary_total,
           max(t) < cutoff AS is_idle, bool_or(t >= cutoff AND fraud_result = 1) AS had_fraud,
           coalesce(sum(amount) FILTER (t >= cutoff), 0) AS month_amount
    FROM dated JOIN (SELECT DISTINCT own_month AS cutoff FROM dated) ON own_month <= cutoff
    GROUP BY 1, 2 HAVING frequency > 0),
assigned AS (
    SELECT accounts.*, cluster_id FROM accounts, segment_centers
    QUALIFY row_number() OVER (PARTITION BY cutoff, account_id
        ORDER BY {render_per_column("((@ - @_center) / @_scale) ^ 2", RFM_FEATURES, " + ")}, cluster_id) = 1),
cells AS (
    SELECT cutoff::DATE AS month_start, cluster_id, count(*) AS n_accounts, count(*) FILTER (is_idle) AS n_idle,
           count(*) FILTER (had_fraud) AS n_fraud_accounts, sum(month_amount) AS month_amount,
           avg(frequency) AS frequency_mean, avg(monetary_total) AS monetary_mean
    FROM assigned GROUP BY 1, 2),
rated AS (
    SELECT *, {render_per_column(_MINMAX_SCALE_TEMPLATE, ["frequency_mean", "monetary_mean"], " + ")} AS engagement,
           n_idle / n_accounts / nullif(sum(n_idle) OVER own / sum(n_accounts) OVER own, 0) AS idle_lift
    FROM cells WINDOW own AS (PARTITION BY month_start))
SELECT month_start, cluster_id,
       row_number() OVER (PARTITION BY month_start ORDER BY engagement, cluster_id) = 1 AS is_high_risk,
       n_accounts, n_idle, n_fraud_accounts, month_amount, idle_lift
FROM rated"""


def walk_forward_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud model per month on prior data and evaluate it on that month against a no-retraining baseline."""
    return retrain_monthly(
        read_table(spark, data_dir, "ledger"), new_work_folder(spark, "walk-forward")
    )
