"""Parsing and validating scoring requests: JSON bodies like {"features": {"amount": 620.0, ...}}."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame

from txrisk.frames import require_columns, with_columns
from txrisk.functions.parsing import parse_number
from txrisk.functions.sql import literal, quote
from txrisk.schema import MODEL_FEATURES

ROW_STD_EPSILON = 1e-8

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def check_requests(
    requests: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Parse and validate `body`, adding a numeric column per feature, `is_valid` and the rejection `reasons`.

    The reason is 'malformed' unless the body is a single JSON object containing a `features` object. Otherwise
    each validation error is listed as <feature>:missing, :not_number or :negative. Numbers may be quoted.
    """
    require_columns(requests, ["body"], "The request table")
    fields_ddl = ", ".join(f"{quote(feature)}: string" for feature in features)
    schema = literal(
        f"array<struct<features: struct<{fields_ddl}>, _end_of_body: string>>"
    )
    # `from_json` ignores anything after the first value. Wrapping the body in an array forces it to parse
    # the whole body to reach the trailing sentinel, which is random so that callers cannot forge it.
    sentinel = secrets.token_hex(16)
    parse_expr = f"""from_json(concat('[', body, ', {{"_end_of_body": "{sentinel}"}}]'), {schema}, {_STRICT_JSON_OPTIONS})"""
    # The generator blocks predicate pushdown, so each body is parsed once no matter how many filters use it.
    parsed_df = requests.selectExpr("*", f"explode(array({parse_expr})) AS _documents")
    is_well_formed = (
        f"size(_documents) = 2 AND get(_documents, 1)._end_of_body = '{sentinel}'"
    )
    raw_features_df = parsed_df.selectExpr(
        "* EXCEPT (_documents)",
        f"if({is_well_formed}, _documents[0].features, NULL) AS _features",
    )
    features_df = with_columns(
        raw_features_df,
        {feature: parse_number(f"_features.{quote(feature)}") for feature in features},
    )

    error_exprs = [
        f"""CASE WHEN _features.{quote(feature)} IS NULL THEN {literal(f"{feature}:missing")}
            WHEN {quote(feature)} IS NULL THEN {literal(f"{feature}:not_number")}
            WHEN {quote(feature)} < 0 THEN {literal(f"{feature}:negative")} END"""
        for feature in features
    ]
    reasons_expr = (
        f"if(_features IS NULL, 'malformed', concat_ws(',', {', '.join(error_exprs)}))"
    )
    checked_df = features_df.selectExpr(
        "* EXCEPT (_features)", f"explode(array({reasons_expr})) AS reasons"
    )
    return checked_df.selectExpr(
        "* EXCEPT (reasons)", "reasons = '' AS is_valid", "reasons"
    )


def get_valid_requests(checked_df: DataFrame) -> DataFrame:
    """Return the requests that passed `check_requests`, with parsed features in place of the body."""
    return checked_df.filter("is_valid").drop("body", "is_valid", "reasons")


def get_rejected_requests(
    checked_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return the requests that failed `check_requests`, with their bodies and rejection reasons."""
    return checked_df.filter("NOT is_valid").drop(*features, "is_valid")


def normalize_rows(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Standardize each row using the mean and standard deviation of its own features.

    This is a last resort for a model whose scaler was lost. Scoring never falls back to it automatically,
    because it scales features differently from the training data.
    """
    quoted_cols = list(map(quote, features))
    mean_expr = f"({' + '.join(quoted_cols)}) / {len(quoted_cols)}"
    # Force constant rows to 0; otherwise the mean's rounding error would be divided by a near-zero standard deviation.
    is_constant = f"array_min(array({', '.join(quoted_cols)})) = array_max(array({', '.join(quoted_cols)}))"
    centered_df = with_columns(
        df, {f: f"if({is_constant}, 0D, {quote(f)} - {mean_expr})" for f in features}
    )
    std_expr = f"sqrt(({' + '.join(f'{name} * {name}' for name in quoted_cols)}) / {len(quoted_cols)})"
    return with_columns(
        centered_df,
        {
            f: f"{quote(f)} / ({std_expr} + {literal(ROW_STD_EPSILON)})"
            for f in features
        },
    )
