"""The five season aggregates. They exclude synthetic rows and use business keys.

There are two definitions of season. Matches use the season given in the source row. Events and
valuations use the calendar season (July to June) derived from their own date.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from touchline.frames import cast_to_schema
from touchline.functions import exprs, sum_exprs
from touchline.functions.dates import date_key_to_season
from touchline.functions.measures import match_points, rounded_ratio
from touchline.gold.model import AGGREGATES
from touchline.gold.star import Star
from touchline.operators.dedup import keep_latest


def match_sides(star: Star) -> DataFrame:
    """Unpivot each real match into a home club row and an away club row in a single scan."""
    stack_expr = """stack(2,
        home_club_key, away_club_key, home_club_goals, away_club_goals,
        away_club_key, home_club_key, away_club_goals, home_club_goals
    ) AS (club_key, opponent_club_key, goals_for, goals_against)"""
    return star.real("dim_match").selectExpr(
        "competition_key", "season", "game_date", stack_expr
    )


def get_known_valuations(star: Star, with_club: bool = False) -> DataFrame:
    """Return real valuations with a non-null ``market_value``. ``with_club`` also requires a known club."""
    valuations_df = star.real("fact_market_valuations").selectExpr(
        "player_key",
        "date_key",
        f"{date_key_to_season('date_key')} AS season",
        "club_key",
        "market_value_in_eur AS market_value",
    )
    return valuations_df.where(
        "market_value IS NOT NULL" + (" AND club_key IS NOT NULL" if with_club else "")
    )


def closing_values(star: Star, with_club: bool = False) -> DataFrame:
    """Return the latest known valuation for each player and calendar season.

    Market value is a snapshot measure, so all totals build on this to count a player once per season, at one club.
    """
    return keep_latest(
        get_known_valuations(star, with_club), ["player_key", "season"], "date_key"
    )


def club_results(star: Star) -> DataFrame:
    """Aggregate matches, goals and points per ``club_key`` and season, across all competitions."""
    agg_exprs = exprs(
        "count(*) AS matches",
        *sum_exprs("goals_for", "goals_against"),
        f"sum({match_points('goals_for', 'goals_against')}) AS points",
    )
    return match_sides(star).groupBy("club_key", "season").agg(*agg_exprs)


def get_performances_with_season(star: Star) -> DataFrame:
    """Return real performance rows enriched with the competition and ``season`` of their match."""
    performances_df = star.real("fact_player_performance").drop("competition_key")
    return star.with_members(
        performances_df,
        "dim_match",
        "match_key",
        "competition_key",
        "season",
        real=True,
    )


def _aggregate_player_season(star: Star) -> DataFrame:
    agg_exprs = exprs(
        "count(*) AS matches",
        "sum(minutes_played) AS minutes",
        *sum_exprs("goals", "assists", "yellow_cards", "red_cards"),
    )
    totals_df = (
        get_performances_with_season(star)
        .groupBy("player_key", "competition_key", "season")
        .agg(*agg_exprs)
    )
    enriched_df = star.with_members(
        totals_df, "dim_player", "player_key", "player_id", "date_of_birth"
    )
    return star.with_ids(enriched_df, "competition_key").selectExpr(
        "*", "season - year(date_of_birth) AS age"
    )


def _aggregate_club_season(star: Star) -> DataFrame:
    grouped_valuations = closing_values(star, with_club=True).groupBy(
        "club_key", "season"
    )
    squad_values_df = grouped_valuations.agg(*exprs("sum(market_value) AS squad_value"))
    return star.with_ids(
        club_results(star).join(squad_values_df, ["club_key", "season"], "left"),
        "club_key",
    )


def _aggregate_events_15min(star: Star) -> DataFrame:
    events_df = star.real("fact_match_events").where("slot IS NOT NULL")
    grouped_events = events_df.groupBy(
        *exprs("event_type_key", "slot", f"{date_key_to_season('date_key')} AS season")
    )
    return star.with_ids(
        grouped_events.agg(*exprs("count(*) AS total_events")), "event_type_key"
    )


def _aggregate_referee_discipline(star: Star) -> DataFrame:
    """Aggregate cards per referee and season. Pre-aggregating by match shrinks the join and avoids a distinct count."""
    match_totals_df = (
        star.real("fact_player_performance")
        .groupBy("match_key")
        .agg(
            *exprs(
                *sum_exprs("yellow_cards", "red_cards"),
                "sum(minutes_played) AS minutes",
            )
        )
    )
    referee_totals_df = (
        match_totals_df.join(
            star.real("dim_match").select("match_key", "referee_key", "season"),
            "match_key",
            "left",
        )
        .groupBy("referee_key", "season")
        .agg(
            *exprs(
                "count(*) AS matches",
                *sum_exprs("yellow_cards", "red_cards", "minutes"),
            )
        )
    )
    return star.with_ids(referee_totals_df, "referee_key").selectExpr(
        "*",
        f"{rounded_ratio('(yellow_cards + red_cards) * 90', 'minutes', 18, 4)} AS cards_per_90",
        f"{rounded_ratio('yellow_cards + red_cards', 'matches', 18, 3)} AS cards_per_match",
    )


def _aggregate_home_away(star: Star) -> DataFrame:
    agg_exprs = exprs(
        "count(*) AS matches",
        "count_if(home_club_goals > away_club_goals) AS home_wins",
        "count_if(home_club_goals = away_club_goals) AS draws",
        "count_if(home_club_goals < away_club_goals) AS away_wins",
        f"{rounded_ratio('sum(home_club_goals)', 'count(*)', 9, 3)} AS avg_home_goals",
        f"{rounded_ratio('sum(away_club_goals)', 'count(*)', 9, 3)} AS avg_away_goals",
    )
    return star.with_ids(
        star.real("dim_match").groupBy("competition_key", "season").agg(*agg_exprs),
        "competition_key",
    )


_AGGREGATE_BUILDERS: dict[str, Callable[[Star], DataFrame]] = {
    "agg_player_season": _aggregate_player_season,
    "agg_club_season": _aggregate_club_season,
    "agg_events_15min": _aggregate_events_15min,
    "agg_referee_discipline": _aggregate_referee_discipline,
    "agg_home_away": _aggregate_home_away,
}


def compute_aggregate(star: Star, name: str) -> DataFrame:
    """Compute the named aggregate from the star schema's facts and dimensions."""
    return cast_to_schema(_AGGREGATE_BUILDERS[name](star), AGGREGATES[name].columns)
