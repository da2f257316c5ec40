"""Star schema interface to the gold layer, used by aggregates, reports and models."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from touchline.gold.model import (
    AGGREGATES,
    GOLD_TABLES,
    SPARSE_KEYS,
    resolve_dimension_role,
)
from touchline.operators.broadcasts import is_worth_summarizing
from touchline.operators.lookup import (
    look_up,
    look_up_packed,
    look_up_sparse,
    look_up_strided,
)
from touchline.silver.entities import CLONED_MONEY, GAMES, MONEY
from touchline.storage.warehouse import Warehouse

CLONE_IDS = "clone_ids"
"""Metadata key in the silver games manifest: the ``first`` clone id and the id ``stride`` between a game's clones."""


class Star(ABC):
    """Provides access to dimensions, facts and aggregates by name.

    Callers treat ``*_key`` columns as opaque: they join and group on them, and resolve them to business ids
    only after reducing the row count.
    """

    # Bypassing the join for some rows scans the input twice, which only pays off for stored tables.
    _sparse_keys: tuple[str, ...] = ()

    def __init__(self):
        self._tables: dict[str, DataFrame] = {}

    @abstractmethod
    def _open(self, name: str) -> DataFrame:
        """Return the DataFrame for a table. Called once per name."""

    def table(self, name: str) -> DataFrame:
        """Return all rows of a table, including synthetic rows."""
        if name not in self._tables:
            self._tables[name] = self._open(name)
        return self._tables[name]

    def real(self, name: str) -> DataFrame:
        """Return a fact or the match dimension without synthetic rows or the extra decimal precision they need."""
        df = self.table(name).where("NOT is_synthetic")
        money_columns = [
            column
            for column, dtype in GOLD_TABLES[name].columns.items()
            if dtype == CLONED_MONEY
        ]
        return df.withColumns(
            {column: df[column].cast(MONEY) for column in money_columns}
        )

    def reusable(self, df: DataFrame) -> DataFrame:
        """Prepare a projection of one table to be read twice. This is a no-op for stored tables."""
        return df

    def with_members(
        self, df: DataFrame, name: str, join_key: str, *columns: str, real: bool = False
    ) -> DataFrame:
        """Look up ``columns`` in a dimension by ``join_key``. If ``real`` is set, ignore its synthetic rows."""
        dimension_df = self.real(name) if real else self.table(name)
        return self._lookup_in(name, look_up)(
            df, dimension_df.select(join_key, *columns), [join_key]
        )

    def with_matches(self, df: DataFrame, *columns: str) -> DataFrame:
        """Look up ``columns`` in the match dimension by ``game_id``."""
        return self.with_members(df, "dim_match", "game_id", *columns)

    def look_up_key(self, df: DataFrame, key_column: str) -> DataFrame:
        """Replace a business id with its surrogate key, or null if the id is not in the dimension."""
        return self._swap(df, key_column, resolve_dimension_role(key_column)[1])

    def with_keys(self, df: DataFrame, *key_columns: str) -> DataFrame:
        """Replace business ids, already validated during cleaning, with the given surrogate keys."""
        for key_column in key_columns:
            df = self.look_up_key(df, key_column)
        return df

    def with_ids(self, df: DataFrame, *key_columns: str) -> DataFrame:
        """Replace the given surrogate keys with their business ids, preserving column order."""
        columns = [
            resolve_dimension_role(column)[1] if column in key_columns else column
            for column in df.columns
        ]
        for key_column in sorted(
            key_columns, key=lambda column: column not in self._sparse_keys
        ):
            df = self._swap(df, key_column, key_column)
        return df.selectExpr(*columns)

    def _swap(self, df: DataFrame, key_column: str, join_key: str) -> DataFrame:
        dimension, id_column = resolve_dimension_role(key_column)
        lookup_df = self.table(dimension.spec.name).selectExpr(
            f"{dimension.surrogate_key} AS {key_column}",
            f"{dimension.business_key} AS {id_column}",
        )
        default_lookup = look_up_sparse if key_column in self._sparse_keys else look_up
        return self._lookup_in(dimension.spec.name, default_lookup)(
            df, lookup_df, [join_key], drop=[join_key]
        )

    def _lookup_in(
        self, name: str, default_lookup: Callable[..., DataFrame]
    ) -> Callable[..., DataFrame]:
        """Return the lookup function to use for a dimension."""
        return default_lookup


class StoredStar(Star):
    """A warehouse's gold layer. Each table is a snapshot from first access; use a new instance to see later loads."""

    _sparse_keys = SPARSE_KEYS

    def __init__(self, warehouse: Warehouse):
        super().__init__()
        self._warehouse = warehouse

    def _open(self, name: str) -> DataFrame:
        return self._warehouse.table((GOLD_TABLES | AGGREGATES)[name]).read()


class BulkLoadStar(StoredStar):
    """Stored star for full fact tables. Large dimensions use packed lookups, preserving partitioning and row order."""

    def _lookup_in(
        self, name: str, default_lookup: Callable[..., DataFrame]
    ) -> Callable[..., DataFrame]:
        is_large = is_worth_summarizing(
            self._warehouse.table(GOLD_TABLES[name]).row_count()
        )
        return (
            partial(look_up_packed, otherwise=default_lookup)
            if is_large
            else default_lookup
        )


class CloneLoadStar(BulkLoadStar):
    """Stored star for transforming synthetic rows. Clones of a row stay co-located during the match lookup."""

    def with_matches(self, df: DataFrame, *columns: str) -> DataFrame:
        if not (
            id_layout := self._warehouse.table(GAMES.spec)
            .manifest()
            .notes.get(CLONE_IDS)
        ):
            return super().with_matches(df, *columns)
        return look_up_strided(
            df,
            self.table("dim_match").select("game_id", *columns),
            "game_id",
            **id_layout,
        )
