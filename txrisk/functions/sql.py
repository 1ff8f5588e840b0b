"""Safe quoting of identifiers and literals in Spark SQL expressions."""

import math
import re
from collections.abc import Mapping
from datetime import date, datetime
from numbers import Integral, Real
from typing import Any

_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9_ .,:/-]*")


def quote(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def literal(value: Any) -> str:
    """Render a Python value as a SQL literal; sequences become arrays and mappings become structs.

    Strings with special characters are hex-encoded to prevent SQL injection and variable substitution.
    """
    if value is None:
        return "NULL"
    if isinstance(value, Integral):
        return str(value)
    if isinstance(value, Real):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _SAFE_LITERAL_PATTERN.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, Mapping):
        return f"named_struct({', '.join(f'{literal(key)}, {literal(item)}' for key, item in value.items())})"
    return f"array({', '.join(map(literal, value))})"


def case_when(key_expr: str, mapping: Mapping[Any, Any]) -> str:
    """Build a CASE expression that looks up `key_expr` in `mapping`; unmatched keys yield null."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {key_expr} {cases} END" if mapping else "NULL"
