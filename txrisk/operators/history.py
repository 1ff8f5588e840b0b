"""Point-in-time account history features for each transaction."""

from pyspark.sql import DataFrame

from txrisk.frames import require_columns
from txrisk.functions.numeric import number_or_zero
from txrisk.functions.sql import quote
from txrisk.functions.times import as_timestamp_ntz, epoch_micros
from txrisk.operators.running import RunningAggregator
from txrisk.schema import ACCOUNT_ID_COL, AMOUNT_COL, FRAUD_COL, TIMESTAMP_COL

_MICROS_PER_DAY = 86_400 * 10**6
_MIN_TIME_SENTINEL = f"{-(2**62)}L"

# Defaults for event fields, which leave the account's running state unchanged. Times are in microseconds, and the
# first transaction time is negated so that it can also be computed as a running maximum.
_SUM_DEFAULTS = {
    "n": "0L",
    "total": "0D",
    "n_frauds": "0L",
    "n_recent": "0L",
    "recent_total": "0D",
}
_MAX_DEFAULTS = dict.fromkeys(
    ("last_time", "negated_first_time", "last_fraud_time"), _MIN_TIME_SENTINEL
)


def with_history_features(transactions: DataFrame, recent_days: int = 30) -> DataFrame:
    """Add features computed from the account's strictly earlier transactions, which prevents data leakage.

    The features are `frequency`, `monetary_total`, `fraud_count`, frequency and monetary total over the last
    `recent_days`, and whole days since the last transaction, first transaction and last fraud. Rows with a null
    account or timestamp get an empty history and are excluded from the history of other rows.

    Each row is exploded into three events: a query that reads the account's state, an update that adds the row to
    that state one microsecond later, and an expiry that removes it from the recent window after `recent_days`. A
    single running aggregation over the sorted events covers all rows, with evenly sized tasks regardless of skew.
    """
    require_columns(
        transactions,
        [ACCOUNT_ID_COL, TIMESTAMP_COL, AMOUNT_COL, FRAUD_COL],
        "The ledger",
    )

    def event_expr(event_time: str, **overrides: str) -> str:
        fields = {
            "at": event_time,
            "asks": "false",
            "row": "NULL",
            **_SUM_DEFAULTS,
            **_MAX_DEFAULTS,
            **overrides,
        }
        return f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"

    query_event = event_expr("time", asks="true", row="row")
    update_event = event_expr(
        "time + 1",
        n="1L",
        total="amount",
        n_frauds="bigint(is_fraud)",
        n_recent="1L",
        recent_total="amount",
        last_time="time",
        negated_first_time="-time",
        last_fraud_time=f"if(is_fraud, time, {_MIN_TIME_SENTINEL})",
    )
    expiry_event = event_expr(
        f"time + {recent_days * _MICROS_PER_DAY}",
        n_recent="-1L",
        recent_total="-amount",
    )
    events = transactions.selectExpr(
        f"{ACCOUNT_ID_COL} AS account",
        f"{epoch_micros(as_timestamp_ntz(TIMESTAMP_COL))} AS time",
        f"{number_or_zero(AMOUNT_COL)} AS amount",
        f"{FRAUD_COL} <=> 1 AS is_fraud",
        f"struct({', '.join(map(quote, transactions.columns))}) AS row",
    ).selectExpr(
        "account",
        # Used as the last sort key so that range partitioning can split a large group of rows with the same timestamp.
        "spark_partition_id() AS origin",
        f"inline(slice(array({query_event}, {update_event}, {expiry_event}), 1, if(account IS NULL OR time IS NULL, 1, 3)))",
    )

    def days_since_expr(time_col: str, sign: str = "") -> str:
        return f"(at - {sign}nullif({time_col}, {_MIN_TIME_SENTINEL})) DIV {_MICROS_PER_DAY}"

    states = RunningAggregator(
        ["account"], list(_SUM_DEFAULTS), list(_MAX_DEFAULTS)
    ).over(events, ["at", "asks", "origin"])
    return states.filter("asks").selectExpr(
        "row.*",
        "n AS frequency",
        "total AS monetary_total",
        "n_frauds AS fraud_count",
        f"n_recent AS frequency_{recent_days}d",
        f"if(n_recent > 0, recent_total, 0D) AS monetary_{recent_days}d",
        f"{days_since_expr('last_time')} AS recency_days",
        f"{days_since_expr('negated_first_time', '-')} AS tenure_days",
        f"{days_since_expr('last_fraud_time')} AS fraud_recency_days",
    )
