"""Numeric expressions that propagate nulls and never raise under ANSI mode."""

from collections.abc import Sequence

from txrisk.functions.sql import literal, quote


def number(column: str) -> str:
    """Cast `column` to double, replacing NaN with null."""
    return f"nanvl(double({quote(column)}), NULL)"


def number_or_zero(column: str) -> str:
    """Cast `column` to double, replacing null and NaN with 0."""
    return f"coalesce({number(column)}, 0D)"


def ratio(numerator: str, denominator: str, default: float = 0.0) -> str:
    """Divide `numerator` by `denominator`, falling back to `default` if the result is undefined."""
    return (
        f"coalesce(try_divide({numerator}, {denominator}), {literal(float(default))})"
    )


def clip(value: str, low: float, high: float) -> str:
    """Clip `value` to [low, high]. Unlike `least(greatest(...))`, this preserves nulls."""
    low_sql, high_sql = literal(low), literal(high)
    return f"CASE WHEN {value} < {low_sql} THEN {low_sql} WHEN {value} > {high_sql} THEN {high_sql} ELSE {value} END"


def sigmoid(log_odds: str) -> str:
    """Convert log odds to a probability."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def squared_distance(point: Sequence[str], other: Sequence[str]) -> str:
    """Compute the squared Euclidean distance between two points, each given as one expression per dimension."""
    return (
        "("
        + " + ".join(f"pow({a} - {b}, 2)" for a, b in zip(point, other, strict=True))
        + ")"
    )
