"""Lenient string parsing: unparseable values become null instead of failing the job."""

from collections.abc import Sequence

from txrisk.functions.sql import literal

# Field values treated as null.
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "NaN")

# Accepted numeric formats; Spark's built-in casts are more permissive.
INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
NUMBER_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"

# Supported timestamp formats, each a regex and a replacement that normalizes it to ISO format without a time zone.
_SLASH_DATE_PATTERN = (
    r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})( \d\d?:\d\d(:\d\d(\.\d+)?)?)?\z"
)
TIMESTAMP_FORMATS = {
    "utc_seconds": (r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)Z\z", "$1"),
    "iso": (
        r"\A((?!0000)\d{4}-\d\d-\d\d)(([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)(Z|[+-]\d\d(:?\d\d)?)?)?\z",
        "$1$3",
    ),
    "month_first": (_SLASH_DATE_PATTERN, "$3-$1-$2$4"),
    "day_first": (_SLASH_DATE_PATTERN, "$3-$2-$1$4"),
}
STRICT_TIMESTAMP_FORMATS = ("utc_seconds",)

_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def matches_pattern(text: str, pattern: str) -> str:
    """Check whether `text` matches the regex `pattern`."""
    return f"({text} RLIKE {literal(pattern)})"


def null_if_missing(text: str) -> str:
    """Replace missing-value markers in `text` with null."""
    return f"if({text} IN ({', '.join(map(literal, MISSING_MARKERS))}), NULL, {text})"


def parse_number(text: str) -> str:
    """Parse a finite double from decimal or scientific notation.

    Spark's cast also accepts "1d", "1f", "0x1p3" and leading or trailing control characters. Rejecting these by
    checking the first and last characters and searching for "x" is far cheaper than a regex.
    """
    value = f"try_cast({text} AS DOUBLE)"
    has_valid_ends = (
        f"ltrim({text}) >= '+' AND substring(rtrim({text}), -1) BETWEEN '.' AND '9'"
    )
    is_hexadecimal = f"contains({text}, 'x') OR contains({text}, 'X')"
    return f"if(abs({value}) < double('inf') AND {has_valid_ends} AND NOT ({is_hexadecimal}), {value}, NULL)"


def parse_whole_number(text: str) -> str:
    """Parse an int from a number with no fractional part, so "1.0" becomes 1."""
    return f"if(try_cast({text} AS DOUBLE) % 1 = 0, try_cast({parse_number(text)} AS INT), NULL)"


def parse_time(text: str, spellings: Sequence[str] = STRICT_TIMESTAMP_FORMATS) -> str:
    """The clock reading of a real time in the first of `spellings` that fits; by default like 2024-01-15T21:46:25Z.

    Parts that are not written are 0, and an offset is not applied.
    """
    cases = " ".join(
        f"WHEN {matches_pattern(text, pattern)} THEN regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"
        for pattern, replacement in map(TIMESTAMP_FORMATS.__getitem__, spellings)
    )
    return f"try_cast(CASE {cases} END AS TIMESTAMP_NTZ)"


def is_blank(line: str) -> str:
    """Check whether a line is empty or contains only spaces and tabs."""
    return f"(btrim({line}, {literal(' ' + chr(9))}) = '')"


def has_unbalanced_quotes(record: str) -> str:
    """Check for an odd number of quotes, as found in both parts of a CSV record split inside a quoted field."""
    return f"""(octet_length({record}) - octet_length(replace({record}, '"', ''))) % 2 = 1"""


def split_csv_line(line: str) -> str:
    """Split a CSV line into fields, keeping their quotes. Lines without quotes use a plain comma split."""
    regex_split = (
        f"regexp_extract_all(concat({line}, ','), {literal(_CSV_FIELD_PATTERN)}, 1)"
    )
    return f"""if(contains({line}, '"'), {regex_split}, split({line}, ',', -1))"""


def unquote_csv_field(field: str) -> str:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return (
        f"""if(startswith({field}, '"') AND {field} LIKE '"%"', {unquoted}, {field})"""
    )
