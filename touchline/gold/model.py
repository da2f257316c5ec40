"""Table definitions for the fact constellation schema.

Tables that can hold synthetic rows are partitioned by ``is_synthetic``, so business queries prune those
files and a rollback drops them without reading them. Facts are also partitioned by calendar year.
"""

from dataclasses import dataclass
from typing import NamedTuple

from touchline.frames import ColumnTypes
from touchline.silver.entities import CLONED_MONEY
from touchline.storage.table import TableSpec

REVISION = "revision"
"""Optional dimension column holding the table version that last updated a member, or 0 if never updated."""

SPARSE_KEYS = ("assist_player_key",)
"""Key columns that are null in most rows."""


@dataclass(frozen=True)
class Dimension:
    """A dimension table, loaded from the silver table ``source`` and referenced by facts through ``surrogate_key``.

    It has one member per source row or, if ``distinct_of`` is set, per distinct value of that source column.
    """

    spec: TableSpec
    source: str
    surrogate_key: str
    distinct_of: str | None = None

    @property
    def business_key(self) -> str:
        """The column that identifies a member in the source system."""
        return self.spec.key[0]


class DimensionDependency(NamedTuple):
    """A dimension whose changes require fact rows to be reprocessed.

    A row is reprocessed when its source ``column`` references a member whose ``mark`` column exceeds the watermark.
    """

    column: str
    dimension: Dimension
    mark: str


@dataclass(frozen=True)
class Fact:
    """A fact table with one row per row of the silver table ``source``."""

    spec: TableSpec
    source: str
    dependencies: tuple[DimensionDependency, ...]

    @property
    def year_column(self) -> str:
        """The partition column that holds the year of ``date_key``."""
        return self.spec.partition_by[-1]


def _define_dimension(
    name: str,
    source: str,
    columns: ColumnTypes,
    partition_by: tuple[str, ...] = (),
    distinct_of: str | None = None,
) -> Dimension:
    surrogate_key, business_key, *_ = columns
    spec = TableSpec(
        "gold", name, columns, (business_key,), partition_by, looked_up=True
    )
    return Dimension(spec, source, surrogate_key, distinct_of)


def _define_fact(
    name: str,
    source: str,
    key_columns: tuple[str, ...],
    columns: ColumnTypes,
    *dependencies: DimensionDependency,
    year_column: str = "year",
) -> Fact:
    partition_columns = {"is_synthetic": "boolean", year_column: "int"}
    return Fact(
        TableSpec(
            "gold",
            name,
            {**columns, **partition_columns},
            key_columns,
            tuple(partition_columns),
        ),
        source,
        dependencies,
    )


DIM_DATE = TableSpec(
    "gold",
    "dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "iso_week": "int",
        "season": "int",
    },
    key=("date_key",),
)

DIM_COMPETITION = _define_dimension(
    "dim_competition",
    "competitions",
    {
        "competition_key": "bigint",
        "competition_id": "string",
        "name": "string",
        "type": "string",
        "country_name": "string",
        "confederation": "string",
    },
)

DIM_CLUB = _define_dimension(
    "dim_club",
    "clubs",
    {
        "club_key": "bigint",
        "club_id": "bigint",
        "name": "string",
        "competition_key": "bigint",
        "stadium_name": "string",
        "squad_size": "int",
        "average_age": "decimal(4,1)",
    },
)

DIM_PLAYER = _define_dimension(
    "dim_player",
    "players",
    {
        "player_key": "bigint",
        "player_id": "bigint",
        "name": "string",
        "position": "string",
        "sub_position": "string",
        "date_of_birth": "date",
        "country_of_citizenship": "string",
        "foot": "string",
        "height_in_cm": "int",
    },
)

DIM_REFEREE = _define_dimension(
    "dim_referee",
    "games",
    {"referee_key": "bigint", "referee": "string"},
    distinct_of="referee",
)

DIM_EVENT_TYPE = _define_dimension(
    "dim_event_type",
    "game_events",
    {"event_type_key": "bigint", "event_type": "string"},
    distinct_of="type",
)

DIM_MATCH = _define_dimension(
    "dim_match",
    "games",
    {
        "match_key": "bigint",
        "game_id": "bigint",
        "competition_key": "bigint",
        "referee_key": "bigint",
        "home_club_key": "bigint",
        "away_club_key": "bigint",
        "date_key": "int",
        "season": "int",
        "round": "string",
        "game_date": "date",
        "home_club_goals": "int",
        "away_club_goals": "int",
        "stadium": "string",
        "attendance": "int",
        REVISION: "bigint",
        "is_synthetic": "boolean",
    },
    partition_by=("is_synthetic",),
)

# Facts denormalize keys from their match. Cleaning validates all but two foreign keys, whose members may arrive late.
_MATCH_REVISION_DEPENDENCY = DimensionDependency("game_id", DIM_MATCH, REVISION)
_LATE_ASSIST_PLAYER_DEPENDENCY = DimensionDependency(
    "player_assist_id", DIM_PLAYER, DIM_PLAYER.surrogate_key
)
_LATE_CLUB_DEPENDENCY = DimensionDependency(
    "current_club_id", DIM_CLUB, DIM_CLUB.surrogate_key
)

FACT_MATCH_EVENTS = _define_fact(
    "fact_match_events",
    "game_events",
    ("game_event_id",),
    {
        "game_event_id": "string",
        "date_key": "int",
        "match_key": "bigint",
        "competition_key": "bigint",
        "club_key": "bigint",
        "player_key": "bigint",
        "assist_player_key": "bigint",
        "referee_key": "bigint",
        "event_type_key": "bigint",
        "minute": "int",
        "slot": "int",
        "is_home": "boolean",
    },
    _MATCH_REVISION_DEPENDENCY,
    _LATE_ASSIST_PLAYER_DEPENDENCY,
    year_column="event_year",
)
"""One row per match event. This is a factless fact table: events are only counted."""

FACT_PLAYER_PERFORMANCE = _define_fact(
    "fact_player_performance",
    "appearances",
    ("appearance_id",),
    {
        "appearance_id": "string",
        "date_key": "int",
        "match_key": "bigint",
        "player_key": "bigint",
        "club_key": "bigint",
        "competition_key": "bigint",
        "goals": "int",
        "assists": "int",
        "yellow_cards": "int",
        "red_cards": "int",
        "minutes_played": "int",
    },
    _MATCH_REVISION_DEPENDENCY,
)
"""One row per player per match. Its measures are additive across all dimensions."""

FACT_MARKET_VALUATIONS = _define_fact(
    "fact_market_valuations",
    "player_valuations",
    ("player_key", "date_key"),
    {
        "player_key": "bigint",
        "date_key": "int",
        "club_key": "bigint",
        "market_value_in_eur": CLONED_MONEY,
    },
    _LATE_CLUB_DEPENDENCY,
)
"""One row per player per valuation date. Market value is semi-additive: sum it across players, never over time."""

LOAD_STAGES = (
    (DIM_COMPETITION, DIM_PLAYER, DIM_REFEREE, DIM_EVENT_TYPE),
    (DIM_CLUB,),
    (DIM_MATCH, FACT_MARKET_VALUATIONS),
    (FACT_MATCH_EVENTS, FACT_PLAYER_PERFORMANCE),
)
"""Load stages in foreign key dependency order. Date keys are computed, so the date dimension needs no stage."""

DIMENSIONS = {
    table.spec.name: table
    for stage in LOAD_STAGES
    for table in stage
    if isinstance(table, Dimension)
}
FACTS = {
    table.spec.name: table
    for stage in LOAD_STAGES
    for table in stage
    if isinstance(table, Fact)
}
GOLD_TABLES = {DIM_DATE.name: DIM_DATE} | {
    name: table.spec for name, table in (DIMENSIONS | FACTS).items()
}


def _define_aggregate(
    name: str,
    key_columns: ColumnTypes,
    total_columns: tuple[str, ...],
    **extra_columns: str,
) -> TableSpec:
    return TableSpec(
        "aggregate",
        name,
        {**key_columns, **dict.fromkeys(total_columns, "bigint"), **extra_columns},
        tuple(key_columns),
    )


AGGREGATES = {
    spec.name: spec
    for spec in (
        _define_aggregate(
            "agg_player_season",
            {"player_id": "bigint", "competition_id": "string", "season": "int"},
            ("matches", "goals", "assists", "minutes", "yellow_cards", "red_cards"),
            age="int",
        ),
        _define_aggregate(
            "agg_club_season",
            {"club_id": "bigint", "season": "int"},
            ("matches", "goals_for", "goals_against", "points"),
            squad_value="decimal(24,2)",
        ),
        _define_aggregate(
            "agg_events_15min",
            {"event_type": "string", "slot": "int", "season": "int"},
            ("total_events",),
        ),
        _define_aggregate(
            "agg_referee_discipline",
            {"referee": "string", "season": "int"},
            ("matches", "yellow_cards", "red_cards", "minutes"),
            cards_per_90="decimal(18,4)",
            cards_per_match="decimal(18,3)",
        ),
        _define_aggregate(
            "agg_home_away",
            {"competition_id": "string", "season": "int"},
            ("matches", "home_wins", "draws", "away_wins"),
            avg_home_goals="decimal(9,3)",
            avg_away_goals="decimal(9,3)",
        ),
    )
}


def resolve_dimension_role(key_column: str) -> tuple[Dimension, str]:
    """Return the dimension that a key column references and the name of the matching business key column.

    Role-playing dimensions use a column prefix: ``home_club_key`` maps to ``home_club_id``.
    """
    for dimension in DIMENSIONS.values():
        if key_column.endswith(dimension.surrogate_key):
            return (
                dimension,
                key_column.removesuffix(dimension.surrogate_key)
                + dimension.business_key,
            )
    raise KeyError(f"{key_column} is not a key of any dimension")


def get_foreign_key_columns(table: Dimension | Fact) -> list[str]:
    """Return the columns that reference other tables' surrogate keys, excluding ``date_key``."""
    primary_key = table.surrogate_key if isinstance(table, Dimension) else None
    return [
        column
        for column in table.spec.columns
        if column.endswith("_key") and column not in (primary_key, "date_key")
    ]


def get_upstream_dimensions(table: Dimension | Fact) -> list[Dimension]:
    """Return the dimensions that must be loaded before a table, including transitive dependencies."""
    direct_dependencies = [
        resolve_dimension_role(column)[0] for column in get_foreign_key_columns(table)
    ]
    all_dependencies = [
        upstream
        for dimension in direct_dependencies
        for upstream in (*get_upstream_dimensions(dimension), dimension)
    ]
    return [
        dimension for dimension in DIMENSIONS.values() if dimension in all_dependencies
    ]
