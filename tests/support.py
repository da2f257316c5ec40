"""Helpers for comparing results."""

import csv
import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.landing import Rows, build_raw_table
from touchline.crosscheck import build_sql_statement
from touchline.frames import TableProvider, to_ddl
from touchline.sources.schemas import SOURCE_COLUMNS, raw_columns
from touchline.storage.table import TableSpec
from touchline.storage.warehouse import Warehouse


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float values first, with nulls last, so that floating-point error cannot change the order."""

    def sort_key(row: Sequence) -> tuple:
        exact_values = [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows in deterministic order, optionally selecting only the given columns."""
    return sort_rows((df.selectExpr(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(map(_values_match, actual_row, expected_row)) and len(
            actual_row
        ) == len(expected_row), f"{actual_row} instead of {expected_row}"


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted


class DuckDBReference:
    """Runs the library's reference SQL queries on DuckDB against a landing directory."""

    def __init__(self, landing_dir: str):
        self._connection = duckdb.connect()
        for entity in SOURCE_COLUMNS:
            self._connection.read_parquet(
                f"{landing_dir}/raw_{entity}.parquet"
            ).create_view(f"raw_{entity}")

    def rows(self, name: str, columns: str = "*") -> list[tuple]:
        return (
            self._connection.sql(build_sql_statement(name)).select(columns).fetchall()
        )

    def assert_matches(self, df: DataFrame, name: str) -> None:
        """Assert that the reference query is non-empty and the DataFrame matches it on all of the query's columns."""
        expected = self._connection.sql(build_sql_statement(name))
        rows = expected.fetchall()
        assert rows, f"{name} is empty on this data"
        assert_same_rows(df.select(*expected.columns).collect(), rows)


def create_raw_tables(spark: SparkSession, **tables: Rows) -> TableProvider:
    """Return a provider of raw tables built from inline test rows. Unspecified tables are empty."""
    return lambda entity: spark.createDataFrame(
        build_raw_table(entity, tables.get(entity, ())), to_ddl(raw_columns(entity))
    )


def inject_corrupt_row(
    warehouse: Warehouse, spec: TableSpec, condition: str, **overrides: str
) -> None:
    """Corrupt a stored table by appending a copy of one matching row with the given column overrides."""
    table = warehouse.table(spec)
    row_df = table.read().where(condition).limit(1)
    table.append(
        row_df.withColumns(
            {name: F.expr(expression) for name, expression in overrides.items()}
        )
    )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
AGGRESSIVE_SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on the DataFrame, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class ParsedFile(NamedTuple):
    encoding: str
    header: list[str]
    records: list[tuple]
    skipped: int


def parse_with_python(entity: str, content: bytes) -> ParsedFile:
    """Parse a source CSV file with the standard library, as an independent reference."""
    try:
        encoding, text = "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "latin-1", content.decode("latin-1")
    header, *lines = list(csv.reader(io.StringIO(text, newline=""))) or [[]]
    header = [name.strip(" ").lower() for name in header]
    valid_rows = [
        dict(reversed(list(zip(header, line))))
        for line in lines
        if 0 < len(line) <= len(header)
    ]
    records = [
        tuple(row.get(name) or None for name in SOURCE_COLUMNS[entity])
        for row in valid_rows
    ]
    return ParsedFile(encoding, header, records, len(lines) - len(valid_rows))
