"""Transform silver rows into dimension and fact rows.

Each function takes the table's silver source and a star schema with the referenced dimensions already
loaded. All lookups are outer joins on unique keys, so no source row is dropped or duplicated.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from touchline.functions.dates import to_date_key
from touchline.functions.measures import minute_to_slot
from touchline.gold.star import Star
from touchline.silver.entities import APPEARANCE_METRICS, SYNTHETIC

_IS_SYNTHETIC_EXPR = f"origin = '{SYNTHETIC}' AS is_synthetic"


def _passthrough(source: DataFrame, star: Star) -> DataFrame:
    return source


def _transform_clubs(clubs: DataFrame, star: Star) -> DataFrame:
    return star.with_keys(
        clubs.withColumnRenamed("domestic_competition_id", "competition_id"),
        "competition_key",
    )


def _transform_referees(games: DataFrame, star: Star) -> DataFrame:
    return games.select("referee").distinct()


def _transform_event_types(events: DataFrame, star: Star) -> DataFrame:
    return events.selectExpr("type AS event_type").distinct()


def _transform_matches(games: DataFrame, star: Star) -> DataFrame:
    base_df = games.selectExpr(
        "*", f"{to_date_key('game_date')} AS date_key", _IS_SYNTHETIC_EXPR
    )
    return star.with_keys(
        base_df, "competition_key", "referee_key", "home_club_key", "away_club_key"
    )


def _transform_match_events(events: DataFrame, star: Star) -> DataFrame:
    base_df = events.selectExpr(
        "game_event_id",
        f"{to_date_key('game_date')} AS date_key",
        "game_id",
        "club_id",
        "player_id",
        "player_assist_id AS assist_player_id",
        "type AS event_type",
        "minute",
        f"{minute_to_slot('minute')} AS slot",
        _IS_SYNTHETIC_EXPR,
        "year AS event_year",
    )
    with_assist_df = star.look_up_key(base_df, "assist_player_key")
    with_match_df = star.with_matches(
        with_assist_df, "match_key", "competition_key", "referee_key", "home_club_key"
    )
    with_keys_df = star.with_keys(
        with_match_df, "event_type_key", "club_key", "player_key"
    )
    return with_keys_df.selectExpr("*", "club_key = home_club_key AS is_home")


def _transform_performances(appearances: DataFrame, star: Star) -> DataFrame:
    base_df = appearances.selectExpr(
        "appearance_id",
        f"{to_date_key('game_date')} AS date_key",
        "game_id",
        "player_id",
        "player_club_id AS club_id",
        *APPEARANCE_METRICS,
        _IS_SYNTHETIC_EXPR,
        "year",
    )
    with_match_df = star.with_members(
        base_df, "dim_match", "game_id", "match_key", "competition_key"
    )
    return star.with_keys(with_match_df, "club_key", "player_key")


def _transform_valuations(valuations: DataFrame, star: Star) -> DataFrame:
    base_df = valuations.selectExpr(
        "player_id",
        f"{to_date_key('valuation_date')} AS date_key",
        "current_club_id AS club_id",
        "market_value_in_eur",
        _IS_SYNTHETIC_EXPR,
        "year",
    )
    return star.with_keys(star.look_up_key(base_df, "club_key"), "player_key")


TRANSFORMS: dict[str, Callable[[DataFrame, Star], DataFrame]] = {
    "dim_competition": _passthrough,
    "dim_club": _transform_clubs,
    "dim_player": _passthrough,
    "dim_referee": _transform_referees,
    "dim_event_type": _transform_event_types,
    "dim_match": _transform_matches,
    "fact_match_events": _transform_match_events,
    "fact_player_performance": _transform_performances,
    "fact_market_valuations": _transform_valuations,
}
"""Transforms by table name. Each returns at least the table's columns, except a dimension's own surrogate key."""
