"""Player performance reports: rankings, rates, form and scouting shortlists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.frames import union_all
from touchline.functions import exprs, sum_exprs
from touchline.functions.dates import date_key_to_date, date_key_to_season
from touchline.functions.measures import per_90
from touchline.gold.aggregates import closing_values
from touchline.gold.star import Star
from touchline.operators.lookup import look_up
from touchline.operators.ordering import (
    rank_distinct_values,
    with_rank,
    with_running_sums,
)
from touchline.storage.scratch import materialize

MIN_MINUTES = 900
"""Per-90 rates are considered reliable only above this many minutes played."""

SCOUTING_AGE_LIMIT = 23
FORM_WINDOW_SIZE = 5

_PERFORMANCE_METRICS = ("goals", "assists", "cards", "minutes")


def _performance_total_exprs() -> list[Column]:
    return exprs(
        "count(*) AS matches",
        *sum_exprs("goals", "assists"),
        "sum(yellow_cards + red_cards) AS cards",
        "sum(minutes_played) AS minutes",
    )


def _per_90_exprs(*metrics: str) -> list[str]:
    return [f"{per_90(metric)} AS {metric}_per_90" for metric in metrics]


def _select_players(star: Star, *attributes: str) -> DataFrame:
    return star.table("dim_player").selectExpr("player_key", "player_id", *attributes)


def compute_career_totals(star: Star) -> DataFrame:
    """Return career totals of matches, goals, assists, cards and minutes per ``player_key``."""
    return (
        star.real("fact_player_performance")
        .groupBy("player_key")
        .agg(*_performance_total_exprs())
    )


def _compute_season_totals(star: Star) -> DataFrame:
    """Sum ``agg_player_season`` across competitions, keeping player seasons above ``MIN_MINUTES``."""
    grouped_seasons = star.table("agg_player_season").groupBy("player_id", "season")
    return grouped_seasons.agg(*exprs(*sum_exprs("goals", "assists", "minutes"))).where(
        f"minutes > {MIN_MINUTES}"
    )


def scorer_assist_ranking(star: Star) -> DataFrame:
    """Rank players by goals and by assists within each competition and season; ties share a rank."""
    group_cols = ["competition_id", "season"]
    player_seasons_df = star.reusable(
        star.table("agg_player_season").selectExpr(
            *group_cols, "player_id", "goals", "assists", "minutes"
        )
    )
    ranked_df = player_seasons_df.join(_select_players(star, "name"), "player_id")
    for metric, rank_col in (("goals", "scorer_rank"), ("assists", "assist_rank")):
        ranked_df = look_up(
            ranked_df,
            rank_distinct_values(player_seasons_df, group_cols, metric, rank_col),
            [*group_cols, metric],
        )
    return ranked_df.selectExpr(
        *group_cols,
        "player_id",
        "name",
        "goals",
        "assists",
        *_per_90_exprs("goals"),
        "scorer_rank",
        "assist_rank",
    )


def performance_by_position(star: Star) -> DataFrame:
    """Return goals, assists and cards per position and sub-position, with per-90 rates computed as ratios of sums."""
    return (
        compute_career_totals(star)
        .join(_select_players(star, "position", "sub_position"), "player_key")
        .groupBy("position", "sub_position")
        .agg(
            *exprs(
                "count(*) AS players",
                "sum(matches) AS appearances",
                *sum_exprs(*_PERFORMANCE_METRICS),
            )
        )
        .selectExpr("*", *_per_90_exprs("goals", "assists", "cards"))
    )


def player_season_evolution(star: Star) -> DataFrame:
    """Compare each player's performance per calendar season with the most recent earlier season they played."""
    performances_df = star.real("fact_player_performance")
    player_seasons_df = performances_df.groupBy(
        *exprs("player_key", f"{date_key_to_season('date_key')} AS season")
    ).agg(*_performance_total_exprs())
    player_window = "OVER (PARTITION BY player_key ORDER BY season)"
    comparison_df = (
        player_seasons_df.drop("cards")
        .selectExpr("*", *_per_90_exprs("goals"))
        .selectExpr(
            "*",
            f"lag(season) {player_window} AS previous_season",
            f"lag(goals_per_90) {player_window} AS previous_goals_per_90",
            f"goals - lag(goals) {player_window} AS goals_change",
            f"minutes - lag(minutes) {player_window} AS minutes_change",
        )
    )
    return star.with_ids(comparison_df, "player_key")


def player_rates_per_90(star: Star) -> DataFrame:
    """Return career goals and cards per 90 minutes for players above ``MIN_MINUTES``."""
    eligible_df = (
        compute_career_totals(star)
        .where(f"minutes > {MIN_MINUTES}")
        .join(_select_players(star, "name"), "player_key")
    )
    return eligible_df.selectExpr(
        "player_id",
        "name",
        "minutes",
        "goals",
        "cards",
        *_per_90_exprs("goals", "cards"),
    )


def under23_scouting(star: Star) -> DataFrame:
    """Rank each season's under-23 players above ``MIN_MINUTES`` by highest goals per 90, then lowest market value."""
    prospects_df = (
        _compute_season_totals(star)
        .join(_select_players(star, "name", "position", "date_of_birth"), "player_id")
        .selectExpr("*", "season - year(date_of_birth) AS age", *_per_90_exprs("goals"))
        .where(f"age < {SCOUTING_AGE_LIMIT}")
        .join(closing_values(star), ["player_key", "season"], "left")
        .selectExpr(
            "season",
            "player_id",
            "name",
            "position",
            "age",
            "minutes",
            "goals",
            "goals_per_90",
            "market_value",
        )
    )
    order_by = [F.desc("goals_per_90"), F.asc_nulls_last("market_value"), "player_id"]
    return with_rank(prospects_df, ["season"], order_by, "scouting_rank")


def declining_valuable_players(star: Star) -> DataFrame:
    """Return players valued above the season mean whose goals plus assists per 90 fell from the previous season.

    Rates and means are compared by cross-multiplying, so rounding can never turn a tie into a decline.
    """
    valuations_df = materialize(
        closing_values(star).select("player_key", "season", "market_value")
    )
    market_totals_df = valuations_df.groupBy("season").agg(
        *exprs("sum(market_value) AS market_total", "count(*) AS market_size")
    )
    declines_df = (
        _compute_season_totals(star)
        .selectExpr(
            "player_id",
            "season",
            "CAST(goals + assists AS DECIMAL(18, 0)) AS output",
            "minutes",
        )
        .selectExpr(
            "*",
            "lag(struct(season, output, minutes)) OVER (PARTITION BY player_id ORDER BY season) AS previous",
        )
        .where(
            "previous.season = season - 1 AND output * previous.minutes < previous.output * minutes"
        )
    )
    joined_df = look_up(
        star.with_keys(declines_df, "player_key").join(
            valuations_df, ["player_key", "season"]
        ),
        market_totals_df,
        ["season"],
    )
    above_mean_df = joined_df.where(
        "market_value * market_size > market_total"
    ).selectExpr(
        "player_key",
        "season",
        *_per_90_exprs("output"),
        f"{per_90('previous.output', 'previous.minutes')} AS previous_output_per_90",
        "market_value",
        "CAST(market_total AS DOUBLE) / market_size AS season_mean_value",
    )
    return star.with_ids(above_mean_df, "player_key")


def player_season_drill_across(star: Star) -> DataFrame:
    """Aggregate all three fact tables per player and calendar season.

    The facts are unioned and aggregated once rather than joined, which avoids join fan-out.
    """
    performances_df = star.real("fact_player_performance").selectExpr(
        "player_key",
        "date_key",
        "1 AS appearances",
        "minutes_played AS minutes",
        "goals",
    )
    events_df = (
        star.with_ids(star.real("fact_match_events"), "event_type_key")
        .selectExpr(
            "date_key",
            "event_type",
            "stack(2, player_key, 0, assist_player_key, 1) AS (player_key, assist_events)",
        )
        .where("player_key IS NOT NULL")
        .selectExpr(
            "player_key",
            "date_key",
            "INT(assist_events = 0 AND event_type = 'Goals') AS goal_events",
            "INT(assist_events = 0 AND event_type = 'Cards') AS card_events",
            "assist_events",
        )
    )
    valuations_df = star.real("fact_market_valuations").selectExpr(
        "player_key", "date_key", "1 AS valuations", "market_value_in_eur"
    )
    metrics = (
        "appearances",
        "minutes",
        "goals",
        "goal_events",
        "card_events",
        "assist_events",
        "valuations",
    )
    agg_exprs = exprs(
        *(f"coalesce(sum({metric}), 0) AS {metric}" for metric in metrics),
        "max_by(market_value_in_eur, IF(market_value_in_eur IS NULL, NULL, date_key)) AS last_value",
    )
    unioned_df = union_all([performances_df, events_df, valuations_df])
    player_seasons_df = unioned_df.groupBy(
        *exprs("player_key", f"{date_key_to_season('date_key')} AS season")
    ).agg(*agg_exprs)
    return star.with_ids(player_seasons_df, "player_key")


def player_rolling_form(star: Star) -> DataFrame:
    """Return each appearance with the player's rolling and cumulative career totals of goals and minutes."""
    performances_df = star.real("fact_player_performance").selectExpr(
        "appearance_id",
        "player_key",
        "match_key",
        f"{date_key_to_date('date_key')} AS game_date",
        "goals",
        "minutes_played",
    )
    rolling_sums = {"last5_goals": "goals", "last5_minutes": "minutes_played"}
    cumulative_sums = {"career_goals": "goals", "career_minutes": "minutes_played"}
    form_df = with_running_sums(
        star.with_ids(performances_df, "player_key", "match_key"),
        keys=["player_id"],
        order=["game_date", "game_id", "appearance_id"],
        totals={"appearance_no": "1", **cumulative_sums},
        recent=rolling_sums,
        recent_rows=FORM_WINDOW_SIZE,
    )
    return form_df.selectExpr(
        "appearance_id",
        "player_id",
        "game_date",
        "appearance_no",
        *rolling_sums,
        *cumulative_sums,
    )
