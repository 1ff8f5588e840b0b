"""Globally ordered, consecutive row numbers without shuffling the table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from txrisk.frames import aggregate
from txrisk.functions.sql import literal, quote
from txrisk.session import materialize

# `monotonically_increasing_id` stores the row index in this many lower bits and the partition ID in the upper bits.
_ROW_INDEX_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number as `output_col`, in ascending order of `order_by`."""
    sorted_df = materialize(
        df.orderBy(*map(quote, order_by)).selectExpr(
            "*", "monotonically_increasing_id() AS _id"
        )
    )
    partition_id_expr = f"int(shiftright(_id, {_ROW_INDEX_BITS}))"
    partition_sizes = dict(
        aggregate(
            sorted_df.selectExpr(f"{partition_id_expr} AS part"), ["part"], n="count(*)"
        ).collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    row_number_expr = f"{literal(list(offsets))}[{partition_id_expr}] + (_id & {2**_ROW_INDEX_BITS - 1})"
    return sorted_df.selectExpr(
        "* EXCEPT (_id)", f"{row_number_expr} AS {quote(output_col)}"
    )
