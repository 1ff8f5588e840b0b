"""Single-pass estimates from mergeable sketches, for tables where an exact result needs a large shuffle."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from txrisk.frames import aggregate, melt, with_columns
from txrisk.functions.sql import literal, quote
from txrisk.functions.times import as_timestamp_ntz
from txrisk.operators.quantiles import Quartiles
from txrisk.schema import TIMESTAMP_COL

_HLL_LOG2_REGISTERS = 14
_MERGE_GROUPS = 256


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> dict[str, Quartiles]:
    """Estimate quartiles with a relative rank error of at most `rank_error`. Columns with no values are omitted."""
    estimates = df.approxQuantile(
        list(map(quote, columns)), [0.25, 0.5, 0.75], rank_error / 2
    )
    return {
        column: Quartiles(*quartiles)
        for column, quartiles in zip(columns, estimates)
        if quartiles
    }


def approximate_monthly_distinct_counts(
    df: DataFrame,
    columns_by_alias: Mapping[str, str],
    timestamp_col: str = TIMESTAMP_COL,
) -> DataFrame:
    """Return row counts and approximate distinct counts per month, including 'Unknown' and an 'All' total.

    `columns_by_alias` maps each output column to the input column it counts. The standard error is below 1%.
    """
    periods_df = with_columns(
        df,
        {
            "period_name": f"coalesce(left(string(date({as_timestamp_ntz(timestamp_col)})), 7), 'Unknown')"
        },
    )
    # Hash the values first because the HLL sketch ignores empty strings.
    sketch_exprs = {
        alias: f"hll_sketch_agg(nvl2({quote(column)}, xxhash64({quote(column)}), NULL), {_HLL_LOG2_REGISTERS})"
        for alias, column in columns_by_alias.items()
    }
    monthly_df = aggregate(
        periods_df, ["period_name"], n_rows="count(*)", **sketch_exprs
    )
    overall_df = monthly_df.selectExpr(
        "'All' AS period_name",
        "coalesce(sum(n_rows), 0) AS n_rows",
        *(
            f"hll_union_agg({quote(alias)}) AS {quote(alias)}"
            for alias in columns_by_alias
        ),
    )
    estimate_exprs = {
        alias: f"coalesce(hll_sketch_estimate({quote(alias)}), 0)"
        for alias in columns_by_alias
    }
    return with_columns(monthly_df.unionByName(overall_df), estimate_exprs)


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Return every value that makes up at least `min_share` of its column, and none below half that share.

    The count error is less than `min_share / 4` of the column's value count. Sketches are merged in two
    stages, so no single task receives a sketch from every input partition.
    """
    capacity = math.ceil(20 / min_share)
    values_df = melt(
        df,
        {column: f"string({quote(column)})" for column in columns},
        ("column_name", "id_value"),
    )
    partial_df = aggregate(
        with_columns(
            values_df, {"merge_group": f"spark_partition_id() % {_MERGE_GROUPS}"}
        ),
        ["column_name", "merge_group"],
        n="count(*)",
        sketch=f"approx_top_k_accumulate(id_value, {capacity})",
    )
    merged_df = aggregate(
        partial_df,
        ["column_name"],
        n_values="sum(n)",
        sketch=f"approx_top_k_combine(sketch, {capacity})",
    )
    top_k_df = merged_df.selectExpr(
        "column_name",
        "n_values",
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})) AS (id_value, estimated_rows)",
    )
    frequent_df = top_k_df.filter(
        f"estimated_rows >= {literal(0.75 * min_share)} * n_values"
    )
    return frequent_df.select("column_name", "id_value", "n_values", "estimated_rows")
