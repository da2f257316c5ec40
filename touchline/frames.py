"""Common DataFrame utilities."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ColumnTypes = Mapping[str, str]
"""Ordered mapping of column names to SQL types."""

TableProvider = Callable[[str], DataFrame]
"""Returns a layer's table by name. Tables may be stored or computed on demand; jobs work with either."""


def to_ddl(schema: ColumnTypes) -> str:
    """Format the schema as a DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def cast_to_schema(df: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Select only the schema's columns, cast to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: ColumnTypes) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


def create_report_df(
    spark: SparkSession, schema: ColumnTypes, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small report DataFrame, such as one row per table, using Arrow to avoid a Python worker."""
    column_values = [list(column) for column in zip(*rows)]
    if not column_values:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.table(column_values, names=list(schema)), to_ddl(schema)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
