"""DataFrame helpers shared by all operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType, StructType

from txrisk.errors import ValidationError
from txrisk.functions.sql import quote


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise `ValidationError` if any of `columns` are missing from `df`, listing all of them."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValidationError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )


def columns_of_type(df: DataFrame, *types: type) -> list[str]:
    """Return the names of the columns with one of the given Spark types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return columns_of_type(df, NumericType)


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return columns_of_type(df, StringType)


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions, all evaluated against the original row."""
    if not expressions:
        return df
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that missing values have a single representation."""
    float_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return with_columns(
        df,
        {
            f.name: f"nanvl({quote(f.name)}, CAST(NULL AS {f.dataType.simpleString()}))"
            for f in float_fields
        },
    )


def aggregate(
    df: DataFrame, group_columns: Sequence[str], /, **aggregations: str
) -> DataFrame:
    """Group by `group_columns` (empty for a global aggregation) and compute the named SQL aggregates."""
    grouped = df.groupBy(*map(quote, group_columns))
    return grouped.agg(
        *(expr(f"{sql} AS {quote(name)}") for name, sql in aggregations.items())
    )


def melt(
    df: DataFrame, expressions: Mapping[str, str], output_columns: tuple[str, str]
) -> DataFrame:
    """Unpivot `expressions` into (name, value) rows, dropping null values."""
    name_column, value_column = output_columns
    wide_df = df.selectExpr(
        *(f"{sql} AS {quote(name)}" for name, sql in expressions.items())
    )
    return wide_df.unpivot([], None, name_column, value_column).filter(
        f"{quote(value_column)} IS NOT NULL"
    )


def union_tagged(tables: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union tables with the same schema, prepending `tag_column` with each row's source table name."""
    tagged_dfs = [
        table.select(lit(name).alias(tag_column), "*") for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from precomputed statistics, using Arrow so that its plan needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], names=schema.names), schema
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `df` to the driver, raising `ValidationError` rather than truncating if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValidationError(f"Expected at most {limit} {description}")
    return rows
