"""A star schema computed on demand, for ad hoc queries on data that has not been loaded."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from touchline.frames import TableProvider
from touchline.gold.aggregates import compute_aggregate
from touchline.gold.calendar import build_date_dimension
from touchline.gold.model import (
    AGGREGATES,
    DIM_DATE,
    DIMENSIONS,
    FACTS,
    REVISION,
    resolve_dimension_role,
)
from touchline.gold.rows import TRANSFORMS
from touchline.gold.star import Star
from touchline.silver.cleaning import clean_tables
from touchline.sources.landing import read_raw_tables
from touchline.storage.scratch import materialize


class DerivedStar(Star):
    """Gold tables exposed as views over silver.

    Nothing is persisted beyond the query, so business keys can serve as surrogate keys. This avoids
    key lookups and lets the optimizer prune the tables and columns that the query does not use.
    """

    def __init__(self, silver: TableProvider):
        super().__init__()
        self._silver = silver

    @classmethod
    def from_landing(cls, spark: SparkSession, landing_dir: str) -> Self:
        """Derive a star schema from the raw tables in a landing folder."""
        return cls(clean_tables(read_raw_tables(spark, landing_dir)))

    def reusable(self, df: DataFrame) -> DataFrame:
        return materialize(df)

    def with_keys(self, df: DataFrame, *key_columns: str) -> DataFrame:
        return df.withColumnsRenamed(
            {resolve_dimension_role(column)[1]: column for column in key_columns}
        )

    def with_ids(self, df: DataFrame, *key_columns: str) -> DataFrame:
        return df.withColumnsRenamed(
            {column: resolve_dimension_role(column)[1] for column in key_columns}
        )

    def _open(self, name: str) -> DataFrame:
        if name == DIM_DATE.name:
            return build_date_dimension(self._silver)
        if name in AGGREGATES:
            return compute_aggregate(self, name)
        table = (DIMENSIONS | FACTS)[name]
        columns = [column for column in table.spec.columns if column != REVISION]
        if name in DIMENSIONS:
            columns[0] = f"{table.business_key} AS {table.surrogate_key}"
        return TRANSFORMS[name](self._silver(table.source), self).selectExpr(*columns)
