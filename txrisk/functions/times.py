"""Timestamp expressions. They operate on TIMESTAMP_NTZ, so results are independent of the session time zone."""

from txrisk.functions.sql import quote

NIGHT_START_HOUR = 22
NIGHT_END_HOUR = 5
SATURDAY = 5


def as_timestamp_ntz(column: str) -> str:
    """Cast `column` to TIMESTAMP_NTZ; unparseable strings become null."""
    return f"try_cast({quote(column)} AS TIMESTAMP_NTZ)"


def elapsed_days(start: str, end: str) -> str:
    """Count 24-hour days from `start` to `end`, rounding down: 23:00 to 01:00 is 0, and the reverse is -1."""
    interval = f"({end} - {start})"
    truncated_days = f"extract(DAY FROM {interval})"
    return f"bigint({truncated_days} - int({interval} < make_dt_interval({truncated_days})))"


def epoch_micros(timestamp: str) -> str:
    """Convert a TIMESTAMP_NTZ to epoch microseconds. Avoids `unix_micros`, which would use the session time zone."""
    seconds = f"CAST(CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01' AS INTERVAL SECOND) AS DECIMAL(18, 6))"
    return f"bigint({seconds} * 1000000)"


def is_night(hour: str) -> str:
    """Flag hours from 22:00 to 04:59 as 1; other hours and null yield 0."""
    return f"if({hour} >= {NIGHT_START_HOUR} OR {hour} < {NIGHT_END_HOUR}, 1, 0)"


def is_weekend(timestamp: str) -> str:
    """Flag Saturday and Sunday as 1; other days and null yield 0."""
    return f"if(weekday({timestamp}) >= {SATURDAY}, 1, 0)"


def start_of_hour(timestamp: str) -> str:
    """Truncate to the hour. Avoids `date_trunc`, which would use the session time zone and shift hours in DST gaps."""
    return f"CAST(date({timestamp}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp}))"
