"""Silver entity definitions: column types, validation rules and silent repairs.

Rule ids as they appear in the reject ledger:

=====  ===========================================================================
E04    a date cannot be parsed, or a required date is missing
E05    a valid row is a duplicate of a later one with the same key (counted only)
E06    a match statistic is out of range
E07    a foreign key has no parent: the row is rejected, or an optional key is set to null
E09    a number cannot be parsed: it becomes null, or rejects the row if it is the season
E10    the business key is missing or malformed
=====  ===========================================================================
"""

from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from touchline.functions import cells
from touchline.functions.cells import (
    INT16_MAX,
    INT32_MAX,
    INT32_MIN,
    is_out_of_range,
    null_if_out_of_range,
)
from touchline.functions.measures import MAX_MINUTE
from touchline.operators.rules import Rule
from touchline.storage.table import TableSpec

REAL, SYNTHETIC = "real", "sintetico"

BAD_DATE = "E04"
REPEAT = "E05"
OUT_OF_RANGE = "E06"
ORPHAN = "E07"
BAD_NUMBER = "E09"
BAD_KEY = "E10"

# A synthetic value may slightly exceed the highest real one, so tables with synthetic rows get an extra digit.
MONEY = "decimal(14,2)"
CLONED_MONEY = "decimal(15,2)"

SEASON_RANGE = (1900, 2100)
MINUTE_RANGE = (0, MAX_MINUTE)
APPEARANCE_METRICS = ("goals", "assists", "yellow_cards", "red_cards", "minutes_played")

# The raw columns hashed into a surrogate key for an event that has no id, in hashing order.
EVENT_IDENTITY = "game_id date minute type club_id player_id description player_in_id player_assist_id".split()


class Field(NamedTuple):
    """A silver column definition.

    ``read`` parses the raw value, and rules validate the result. ``repair`` converts it to the stored value.
    If ``watched`` names the raw column, ``<name>_unreadable`` distinguishes parse failures from blanks, and a
    ``counted`` field adds those failures to the table's E09 total. ``stored_as`` is a wider storage type.
    """

    name: str
    kind: str
    read: str
    repair: str | None = None
    watched: str | None = None
    counted: bool = False
    stored_as: str | None = None


class ForeignKey(NamedTuple):
    """A foreign key. Its lookup yields ``known_<column>``: the value if it exists in the parent table, else null."""

    column: str
    parent: str
    required: bool = True


@dataclass(frozen=True)
class Entity:
    """The cleaning configuration for one table. With ``dated_by_game``, a blank date defaults to the game date."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    rules: tuple[Rule, ...]
    links: tuple[ForeignKey, ...] = ()
    date_column: str | None = None
    dated_by_game: bool = False

    @property
    def business_columns(self) -> list[str]:
        """The data column names, excluding lineage and partition columns."""
        return [field.name for field in self.fields]

    @property
    def published_columns(self) -> list[str]:
        """Select expressions for stored real rows: the business columns, plus ``origin`` if the table has it."""
        columns = [
            f"CAST({field.name} AS {field.kind}) AS {field.name}"
            for field in self.fields
        ]
        return [*columns, "origin"] if self.date_column else columns

    def essentials(self) -> Self:
        """Return a copy with only the key and the fields and foreign keys needed for validation."""
        required_columns = {*self.key, *(rule.failed_column for rule in self.rules)}
        fields = tuple(
            field
            for field in self.fields
            if {field.name, field.watched} & required_columns
        )
        return replace(
            self, fields=fields, links=tuple(fk for fk in self.links if fk.required)
        )

    @property
    def spec(self) -> TableSpec:
        """The table spec. Dated tables are partitioned by origin and year; ``row_id`` identifies the source row."""
        columns = {
            field.name: field.stored_as or field.kind for field in self.fields
        } | {"row_id": "bigint"}
        is_parent = self.name in PARENT_NAMES
        if not self.date_column:
            return TableSpec(
                "silver", self.name, columns, self.key, looked_up=is_parent
            )
        columns |= {"synthetic_batch": "string", "origin": "string", "year": "int"}
        return TableSpec(
            "silver",
            self.name,
            columns,
            self.key,
            ("origin", "year"),
            looked_up=is_parent,
        )


def _text_field(name: str, repair: str | None = None) -> Field:
    return Field(name, "string", cells.text(name), repair)


def _label(name: str) -> Field:
    return Field(name, "string", cells.clean_label(name))


def _id_field(name: str, repair: str | None = None) -> Field:
    return Field(name, "bigint", cells.parse_integer(name), repair)


def _date(name: str, source_column: str) -> Field:
    return Field(name, "date", cells.parse_date(source_column), watched=source_column)


def _integer(name: str, low: int, high: int, data_type: str = "int") -> Field:
    return Field(
        name,
        data_type,
        cells.parse_integer(name),
        null_if_out_of_range(name, low, high),
        name,
        counted=True,
    )


def _unchecked_id_field(name: str) -> Field:
    return _integer(name, INT32_MIN, INT32_MAX, "bigint")


def _metric_field(name: str) -> Field:
    """Build a count field that defaults to 0 when missing or above ``INT16_MAX``. A rule rejects negatives first."""
    return Field(
        name,
        "int",
        cells.parse_integer(name),
        f"IF({name} <= {INT16_MAX}, {name}, 0)",
        name,
        counted=True,
    )


def _number_field(name: str, data_type: str, repair: str) -> Field:
    return Field(name, data_type, cells.number(name), repair, name, counted=True)


def _event_id_field() -> Field:
    hash_inputs = ", ".join(
        f"IF({column} = '', NULL, {column})" for column in EVENT_IDENTITY
    )
    id_expr = (
        f"coalesce({cells.text('game_event_id')}, md5(concat_ws('|', {hash_inputs})))"
    )
    return Field("game_event_id", "string", id_expr)


def _text_key_rule(column: str, max_length: int) -> Rule:
    failure_condition = f"{column} IS NULL OR length({column}) > {max_length}"
    return Rule(
        BAD_KEY,
        column,
        f"{column} is blank or longer than {max_length} characters",
        failure_condition,
    )


def _integer_rule(rule_id: str, column: str, low: int, high: int) -> Rule:
    failure_condition = f"coalesce({is_out_of_range(column, low, high)}, true)"
    return Rule(
        rule_id,
        column,
        f"{column} is not an integer from {low} to {high}",
        failure_condition,
    )


def _required_date_rule(column: str) -> Rule:
    return Rule(BAD_DATE, "date", "date is blank or unreadable", f"{column} IS NULL")


def _optional_date_rule(column: str, source_column: str) -> Rule:
    return Rule(
        BAD_DATE,
        source_column,
        f"{source_column} is unreadable",
        f"{column}_unreadable",
    )


def _foreign_key_rule(column: str, parent: str) -> Rule:
    return Rule(
        ORPHAN, column, f"{column} names no known {parent}", f"known_{column} IS NULL"
    )


def _non_negative_rule(column: str) -> Rule:
    return Rule(OUT_OF_RANGE, column, f"{column} is negative", f"{column} < 0")


def _minute_rule(column: str) -> Rule:
    return Rule(
        OUT_OF_RANGE,
        column,
        f"{column} is outside 0 to {MAX_MINUTE}",
        is_out_of_range(column, *MINUTE_RANGE),
    )


_MARKET_VALUE = _number_field(
    "market_value_in_eur", MONEY, cells.to_money("market_value_in_eur")
)

COMPETITIONS = Entity(
    name="competitions",
    key=("competition_id",),
    fields=(
        _text_field("competition_id"),
        *map(_label, ("name", "type", "country_name", "confederation")),
    ),
    rules=(_text_key_rule("competition_id", 10),),
)

CLUBS = Entity(
    name="clubs",
    key=("club_id",),
    fields=(
        _id_field("club_id"),
        _label("name"),
        _text_field("domestic_competition_id", "known_domestic_competition_id"),
        _label("stadium_name"),
        _integer("squad_size", 0, INT16_MAX),
        _number_field(
            "average_age", "decimal(4,1)", null_if_out_of_range("average_age", 0, 99.9)
        ),
    ),
    rules=(_integer_rule(BAD_KEY, "club_id", 0, INT32_MAX),),
    links=(ForeignKey("domestic_competition_id", "competitions", required=False),),
)

PLAYERS = Entity(
    name="players",
    key=("player_id",),
    fields=(
        _id_field("player_id"),
        *map(_label, ("name", "position", "sub_position")),
        _date("date_of_birth", "date_of_birth"),
        *map(_label, ("country_of_citizenship", "foot")),
        _integer("height_in_cm", 0, 260),
        _id_field("current_club_id", "known_current_club_id"),
        _MARKET_VALUE,
    ),
    rules=(
        _integer_rule(BAD_KEY, "player_id", 0, INT32_MAX),
        _optional_date_rule("date_of_birth", "date_of_birth"),
    ),
    links=(ForeignKey("current_club_id", "clubs", required=False),),
)

GAMES = Entity(
    name="games",
    key=("game_id",),
    date_column="game_date",
    fields=(
        _id_field("game_id"),
        _text_field("competition_id"),
        _integer("season", *SEASON_RANGE),
        _label("round"),
        _date("game_date", "date"),
        *map(_id_field, ("home_club_id", "away_club_id")),
        *map(_metric_field, ("home_club_goals", "away_club_goals")),
        _label("stadium"),
        _integer("attendance", 0, INT32_MAX),
        _label("referee"),
    ),
    rules=(
        _integer_rule(BAD_KEY, "game_id", 0, INT32_MAX),
        _required_date_rule("game_date"),
        _integer_rule(BAD_NUMBER, "season", *SEASON_RANGE),
        _foreign_key_rule("competition_id", "competition"),
        _foreign_key_rule("home_club_id", "club"),
        _foreign_key_rule("away_club_id", "club"),
        *map(_non_negative_rule, ("home_club_goals", "away_club_goals")),
    ),
    links=(
        ForeignKey("competition_id", "competitions"),
        ForeignKey("home_club_id", "clubs"),
        ForeignKey("away_club_id", "clubs"),
    ),
)

APPEARANCES = Entity(
    name="appearances",
    key=("appearance_id",),
    date_column="game_date",
    dated_by_game=True,
    fields=(
        _text_field("appearance_id"),
        *map(_id_field, ("game_id", "player_id", "player_club_id")),
        _date("game_date", "date"),
        *map(_metric_field, APPEARANCE_METRICS),
    ),
    rules=(
        _text_key_rule("appearance_id", 40),
        _optional_date_rule("game_date", "date"),
        _foreign_key_rule("game_id", "game"),
        _foreign_key_rule("player_id", "player"),
        _foreign_key_rule("player_club_id", "club"),
        *map(_non_negative_rule, ("goals", "assists", "yellow_cards", "red_cards")),
        _minute_rule("minutes_played"),
    ),
    links=(
        ForeignKey("game_id", "games"),
        ForeignKey("player_id", "players"),
        ForeignKey("player_club_id", "clubs"),
    ),
)

GAME_EVENTS = Entity(
    name="game_events",
    key=("game_event_id",),
    date_column="game_date",
    dated_by_game=True,
    fields=(
        _event_id_field(),
        _id_field("game_id"),
        _date("game_date", "date"),
        _integer("minute", *MINUTE_RANGE),
        _label("type"),
        _id_field("club_id"),
        _id_field("player_id", "known_player_id"),
        _text_field("description"),
        *map(_unchecked_id_field, ("player_in_id", "player_assist_id")),
    ),
    rules=(
        _text_key_rule("game_event_id", 64),
        _optional_date_rule("game_date", "date"),
        _foreign_key_rule("game_id", "game"),
        _foreign_key_rule("club_id", "club"),
        _minute_rule("minute"),
    ),
    links=(
        ForeignKey("game_id", "games"),
        ForeignKey("club_id", "clubs"),
        ForeignKey("player_id", "players", required=False),
    ),
)

PLAYER_VALUATIONS = Entity(
    name="player_valuations",
    key=("player_id", "valuation_date"),
    date_column="valuation_date",
    fields=(
        _id_field("player_id"),
        _date("valuation_date", "date"),
        _MARKET_VALUE._replace(stored_as=CLONED_MONEY),
        _unchecked_id_field("current_club_id"),
    ),
    rules=(
        _required_date_rule("valuation_date"),
        _foreign_key_rule("player_id", "player"),
    ),
    links=(ForeignKey("player_id", "players"),),
)

LOAD_STAGES = (
    (COMPETITIONS,),
    (CLUBS,),
    (PLAYERS, GAMES),
    (APPEARANCES, GAME_EVENTS, PLAYER_VALUATIONS),
)
"""Parents come before their children; the entities of one stage do not depend on each other."""

ENTITIES = {entity.name: entity for stage in LOAD_STAGES for entity in stage}
PARENT_NAMES = frozenset(
    fk.parent for entity in ENTITIES.values() for fk in entity.links
)
DATED_ENTITIES = tuple(entity for entity in ENTITIES.values() if entity.date_column)
