"""Compute fourteen behavioural features per account from its transactions."""

from datetime import datetime

from pyspark.sql import DataFrame

from txrisk.frames import aggregate, require_columns, with_columns
from txrisk.functions.numeric import number
from txrisk.functions.sql import literal, quote
from txrisk.functions.times import as_timestamp_ntz, elapsed_days, is_night, is_weekend
from txrisk.schema import ACCOUNT_ID_COL, AMOUNT_COL, FRAUD_COL, TIMESTAMP_COL

_HOURS = range(24)
_DAYS_OF_MONTH = range(1, 32)


def build_account_features(
    transactions: DataFrame,
    as_of: datetime | None,
    account_col: str = ACCOUNT_ID_COL,
    time_col: str = TIMESTAMP_COL,
    amount_col: str = AMOUNT_COL,
    fraud_col: str = FRAUD_COL,
) -> DataFrame:
    """Compute volume, amount, fraud and timing features per account, with recency measured relative to `as_of`.

    The most common hour and day are computed from one conditional count per possible value. Unlike `mode`, counts
    support whole-stage codegen and run in the same hash aggregation as the other features, so one shuffle is enough.
    """
    require_columns(
        transactions, [account_col, time_col, amount_col, fraud_col], "The ledger"
    )
    prepared = transactions.filter(f"{quote(account_col)} IS NOT NULL").selectExpr(
        quote(account_col),
        f"{number(amount_col)} AS _amount",
        f"{number(fraud_col)} AS _fraud",
        f"{as_timestamp_ntz(time_col)} AS _time",
        f"hour({as_timestamp_ntz(time_col)}) AS _hour",
        f"day({as_timestamp_ntz(time_col)}) AS _day",
    )
    features = aggregate(
        prepared,
        [account_col],
        total_transactions="count(*)",
        total_amount="coalesce(sum(_amount), 0D)",
        mean_amount="avg(_amount)",
        std_amount="if(min(_amount) < max(_amount), stddev_samp(_amount), 0D)",
        max_amount="max(_amount)",
        min_amount="min(_amount)",
        fraud_count="bigint(coalesce(sum(_fraud), 0))",
        fraud_rate="avg(_fraud)",
        most_common_hour=_value_counts_expr("_hour", _HOURS),
        most_common_day=_value_counts_expr("_day", _DAYS_OF_MONTH),
        days_since_first_tx=elapsed_days("min(_time)", "max(_time)"),
        recency_days=elapsed_days(
            "max(_time)", f"CAST({literal(as_of)} AS TIMESTAMP_NTZ)"
        ),
        night_transaction_ratio=f"sum({is_night('_hour')}) / count(*)",
        weekend_transaction_ratio=f"sum({is_weekend('_time')}) / count(*)",
    )
    return with_columns(
        features,
        {
            "most_common_hour": _mode_expr("most_common_hour", _HOURS),
            "most_common_day": _mode_expr("most_common_day", _DAYS_OF_MONTH),
        },
    )


def _value_counts_expr(column: str, values: range) -> str:
    return f"array({', '.join(f'count(if({column} = {value}, 1, NULL))' for value in values)})"


def _mode_expr(counts_col: str, values: range) -> str:
    """Return SQL for the most frequent value (the smallest on ties), or null if all counts are zero."""
    return f"int(array_position({counts_col}, nullif(array_max({counts_col}), 0))) - 1 + {values.start}"
