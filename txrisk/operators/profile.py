"""Exploratory statistics: the tables behind the usual overview, histogram, density and bar charts."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, expr
from pyspark.sql.types import (
    DateType,
    IntegerType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from txrisk.frames import (
    aggregate,
    columns_of_type,
    melt,
    numeric_columns,
    create_small_df,
    string_columns,
)
from txrisk.functions.numeric import number
from txrisk.functions.sql import case_when, literal, quote
from txrisk.operators.moments import Moments, column_moments
from txrisk.operators.quality import count_non_missing
from txrisk.operators.quantiles import Quartiles, exact_quartiles
from txrisk.session import run_concurrently, distribute_package

HISTOGRAM_BINS = 30
DENSITY_POINTS = 1000
TOP_VALUES = 20

_CELLS_PER_BANDWIDTH = 32
_KERNEL_REACH = 8
_VALUES_PER_TASK = 2_000_000
_SUMMARY_DDL = "mean_value double, std_value double, min_value double, q1 double, q2 double, q3 double, max_value double"


@dataclass(frozen=True)
class NumericSummary:
    """Per-column moments and exact quartiles, computed once and reused across reports."""

    moments: dict[str, Moments]
    quartiles: dict[str, Quartiles]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "NumericSummary":
        """Compute the moments and quartiles of `columns` concurrently."""
        tasks = [
            lambda: column_moments(df, columns, with_skewness=True),
            lambda: exact_quartiles(df, columns),
        ]
        return cls(*run_concurrently(df.sparkSession, tasks))

    def figures(self, column: str) -> tuple:
        """Return the mean, sample standard deviation, min, quartiles and max; all None if `column` has no values."""
        if column not in self.quartiles:
            return (None,) * 7
        moments = self.moments[column]
        return (
            moments.mean,
            moments.sample_std,
            moments.minimum,
            *self.quartiles[column],
            moments.maximum,
        )


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return counts, mean, standard deviation, range and exact quartiles of `columns` (default: all numeric)."""
    summary = NumericSummary.of(df, numeric_columns(df) if columns is None else columns)
    rows = [
        (c, m.count, m.n_rows - m.count, *summary.figures(c))
        for c, m in summary.moments.items()
    ]
    return create_small_df(
        df.sparkSession,
        rows,
        f"feature string, n_values bigint, n_missing bigint, {_SUMMARY_DDL}",
    )


def profile_columns(df: DataFrame, summary: NumericSummary | None = None) -> DataFrame:
    """Return one row per column with its position, type category, non-missing count and, if numeric, statistics."""
    numeric_cols = numeric_columns(df)
    kind_by_column = {
        **dict.fromkeys(numeric_cols, "numeric"),
        **dict.fromkeys(string_columns(df), "text"),
        **dict.fromkeys(
            columns_of_type(df, DateType, TimestampType, TimestampNTZType), "time"
        ),
    }
    summary = summary or NumericSummary.of(df, numeric_cols)
    n_rows, non_missing_counts = count_non_missing(df)
    rows = []
    for position, column in enumerate(df.columns, start=1):
        skew = (
            summary.moments[column].adjusted_skewness
            if column in numeric_cols
            else None
        )
        kind = kind_by_column.get(column, "other")
        rows.append(
            (
                column,
                position,
                kind,
                n_rows,
                non_missing_counts[column],
                *summary.figures(column),
                skew,
            )
        )
    ddl = "column_name string, column_position int, kind string, n_rows bigint, n_filled bigint"
    return create_small_df(df.sparkSession, rows, f"{ddl}, {_SUMMARY_DDL}, skew double")


def compare_log_skewness(
    df: DataFrame, columns: Sequence[str], offset: float = 1.0
) -> DataFrame:
    """Return the unadjusted skewness of |x| before and after the log transform ln(|x| + offset)."""
    abs_values_df = melt(
        df,
        {column: f"abs({number(column)})" for column in columns},
        ("column_name", "x"),
    )
    skewness_df = aggregate(
        abs_values_df,
        ["column_name"],
        n_values="count(*)",
        skew_before="if(min(x) < max(x), skewness(x), NULL)",
        skew_after=f"if(min(x) < max(x), skewness(ln(x + {literal(offset)})), NULL)",
    )
    row_by_column = {row.column_name: row for row in skewness_df.collect()}
    rows = [row_by_column.get(column, (column, 0, None, None)) for column in columns]
    ddl = "column_name string, n_values bigint, skew_before double, skew_after double"
    return create_small_df(df.sparkSession, rows, ddl)


def histograms(
    df: DataFrame,
    columns: Sequence[str],
    n_bins: int = HISTOGRAM_BINS,
    moments: Mapping[str, Moments] | None = None,
) -> DataFrame:
    """Compute an equal-width histogram per column, including empty bins. The last bin includes the maximum.

    A constant column spans its value plus and minus 0.5, and a column without values has no bins.
    """
    moments = moments or column_moments(df, columns)
    bin_exprs, bin_rows = {}, []
    for column in (column for column in columns if moments[column].count):
        margin = 0.5 if moments[column].is_constant else 0.0
        low, high = moments[column].minimum - margin, moments[column].maximum + margin
        index_expr = f"floor(try_divide({n_bins} * ({number(column)} - {literal(low)}), {literal(high - low)}))"
        bin_exprs[column] = (
            f"nvl2({number(column)}, int(least({index_expr}, {n_bins - 1})), NULL)"
        )
        edges = [low + index * (high - low) / n_bins for index in range(n_bins + 1)]
        bin_rows += [
            (column, index, edges[index], edges[index + 1]) for index in range(n_bins)
        ]

    bins_df = create_small_df(
        df.sparkSession,
        bin_rows,
        "column_name string, bin_no int, lower_edge double, upper_edge double",
    )
    if not bin_exprs:
        return bins_df.selectExpr("*", "0L AS n_values")
    counts_df = aggregate(
        melt(df, bin_exprs, ("column_name", "bin_no")),
        ["column_name", "bin_no"],
        n_values="count(*)",
    )
    return _left_join_to_grid(bins_df, counts_df, "n_values")


def densities(
    df: DataFrame,
    columns: Sequence[str],
    n_points: int = DENSITY_POINTS,
    moments: Mapping[str, Moments] | None = None,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate (KDE) per column, using Scott's bandwidth.

    The grid is evenly spaced and extends half the column's range beyond each end. Values are first binned
    into cells of 1/32 bandwidth, and the kernel is truncated at eight bandwidths. This makes the cost after
    the scan nearly independent of the row count, while staying within 0.3% of the exact KDE except in the
    far tails. Constant columns are omitted.
    """
    moments = moments or column_moments(df, columns)
    kde_params = {}
    for column in (
        c for c in columns if moments[c].count and not moments[c].is_constant
    ):
        stats = moments[column]
        value_range = stats.maximum - stats.minimum
        kde_params[column] = {
            "start": stats.minimum - value_range / 2,
            "step": 2 * value_range / (n_points - 1),
            "h": stats.sample_std * stats.count**-0.2,
            "n": float(stats.count),
        }
    points = [
        (column, index, params["start"] + index * params["step"], params["h"])
        for column, params in kde_params.items()
        for index in range(n_points)
    ]
    grid_df = create_small_df(
        df.sparkSession,
        points,
        "column_name string, point_no int, x double, bandwidth double",
    )
    if not kde_params:
        return grid_df.selectExpr("*", "0D AS density")

    # From here on, `u` (the offset from the start of the grid) and `step` are in units of bandwidth.
    offset_exprs = {
        c: f"({number(c)} - {literal(params['start'])}) / {literal(params['h'])}"
        for c, params in kde_params.items()
    }
    steps = {
        column: params["step"] / params["h"] for column, params in kde_params.items()
    }
    normalizers = {
        column: params["n"] * params["h"] * math.sqrt(2 * math.pi)
        for column, params in kde_params.items()
    }
    values_df = melt(df, offset_exprs, ("column_name", "u")).selectExpr(
        "*", f"floor(u * {_CELLS_PER_BANDWIDTH}) AS cell"
    )
    cells_df = aggregate(
        values_df, ["column_name", "cell"], u="avg(u)", n="count(*)"
    ).selectExpr(
        "column_name",
        "u",
        f"n / {case_when('column_name', normalizers)} AS mass",
        f"{case_when('column_name', steps)} AS step",
    )
    first_point = f"greatest(floor((u - {_KERNEL_REACH}) / step), 0)"
    last_point = f"least(ceil((u + {_KERNEL_REACH}) / step), {n_points - 1})"
    exploded_df = cells_df.selectExpr(
        "*", f"explode(sequence(int({first_point}), int({last_point}))) AS point_no"
    )
    density_df = aggregate(
        exploded_df,
        ["column_name", "point_no"],
        density="sum(mass * exp(-pow(point_no * step - u, 2) / 2))",
    )
    return _left_join_to_grid(grid_df, density_df, "density")


def _left_join_to_grid(
    grid_df: DataFrame, values_df: DataFrame, value_col: str
) -> DataFrame:
    """Left join `value_col` onto the grid, filling unmatched rows with 0.

    `values_df` is safe to broadcast because it has no more rows than the grid.
    """
    join_keys = [column for column in values_df.columns if column != value_col]
    return grid_df.join(broadcast(values_df), join_keys, "left").fillna(0, [value_col])


def top_n_values(df: DataFrame, values: Mapping[str, str], n: int) -> DataFrame:
    """Return the `n` most frequent non-null values of each named expression, breaking ties by ascending value.

    Values are pre-aggregated per Arrow batch, then summed over a number of partitions that scales with the table size.
    A scan task may buffer all its counts until the shuffle, so larger tables are read fewer columns at a time, down to
    one. Each task emits only its local top `n`, so ranking does not move all of a column's values to one partition.
    """
    spark = df.sparkSession
    counts_schema = (
        melt(df, values, ("column_name", "category"))
        .selectExpr("*", "1L AS n_rows")
        .schema
    )
    distribute_package(spark)
    value_cols = [
        expr(sql).cast(counts_schema["category"].dataType).alias(name)
        for name, sql in values.items()
    ]
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(df.count() * len(value_cols) / _VALUES_PER_TASK), n_cores
    )
    n_scans = min(math.ceil(n_partitions / n_cores), len(value_cols))
    scans = [df.select(value_cols[start::n_scans]) for start in range(n_scans)]
    partial_counts_df = reduce(
        DataFrame.union,
        (scan.mapInArrow(_count_batches, counts_schema.toNullable()) for scan in scans),
    )
    repartitioned_df = partial_counts_df.repartition(
        n_partitions, "column_name", "category"
    )
    counts_df = aggregate(
        repartitioned_df, ["column_name", "category"], n_rows="sum(n_rows)"
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category)"
    )
    return counts_df.selectExpr(
        "column_name", f"{rank_expr} AS value_rank", "category", "n_rows"
    ).filter(f"value_rank <= {n}")


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, column in zip(batch.column_names, batch.columns):
            categories, counts = column.drop_null().value_counts().flatten()
            names = pa.repeat(name, len(counts))
            yield pa.record_batch(
                [names, categories, counts], ["column_name", "category", "n_rows"]
            )


def top_text_values(
    df: DataFrame, columns: Sequence[str] | None = None, n: int = TOP_VALUES
) -> DataFrame:
    """Return the `n` most frequent values of `columns` (default: all string columns), cast to string."""
    columns = string_columns(df) if columns is None else columns
    return top_n_values(
        df, {column: f"string({quote(column)})" for column in columns}, n
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """Return the first `n` rows in ascending order with nulls last, numbered from 1."""
    head = (
        df.orderBy(*(asc_nulls_last(quote(column)) for column in order_by))
        .limit(n)
        .toArrow()
    )
    numbered = head.add_column(
        0, "row_no", pa.array(range(1, len(head) + 1), pa.int32())
    )
    return df.sparkSession.createDataFrame(
        numbered, StructType([StructField("row_no", IntegerType()), *df.schema])
    )
