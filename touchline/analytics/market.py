"""Market value reports for players and squads.

A player has at most one valuation per day, so per-player window partitions are bounded by the
date range, regardless of table size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import exprs
from touchline.functions.cells import UNKNOWN_LABEL
from touchline.functions.dates import to_date_key, date_key_to_date, date_key_to_season
from touchline.functions.measures import rounded_ratio
from touchline.gold.aggregates import closing_values, get_known_valuations
from touchline.gold.star import Star
from touchline.operators.asof import join_as_of
from touchline.operators.ordering import summarize_with_median

MAX_VALUATION_AGE_DAYS = 365

_TOTAL_VALUE_EXPR = "CAST(sum(market_value) AS DECIMAL(24, 2))"


def market_value_rollup(star: Star) -> DataFrame:
    """Roll up season-end market value by league, country, confederation and overall for each season."""
    hierarchy = ("confederation", "country_name", "competition_id")
    squad_values_df = (
        closing_values(star, with_club=True)
        .groupBy("season", "club_key")
        .agg(*exprs("count(*) AS players", "sum(market_value) AS market_value"))
        .join(star.table("dim_club").select("club_key", "competition_key"), "club_key")
        .join(
            star.table("dim_competition").select("competition_key", *hierarchy),
            "competition_key",
            "left",
        )
        .fillna(UNKNOWN_LABEL, list(hierarchy))
    )
    level_expr = "elt(1 + bit_count(grouping_id()), 'competition', 'country', 'confederation', 'total') AS level"
    grouping_sets = [
        ["season", *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)
    ]
    return (
        squad_values_df.groupingSets(grouping_sets, "season", *hierarchy)
        .agg(
            *exprs(
                level_expr,
                "sum(players) AS players",
                f"{_TOTAL_VALUE_EXPR} AS market_value",
            )
        )
        .selectExpr(
            "season",
            "level",
            *(f"coalesce({name}, '') AS {name}" for name in hierarchy),
            "players",
            "market_value",
        )
    )


def value_by_position_age(star: Star) -> DataFrame:
    """Return the mean, exact median and maximum season-end value per position and age, across all seasons."""
    players_df = star.table("dim_player").select(
        "player_key", "position", "date_of_birth"
    )
    valuations_df = closing_values(star).join(
        players_df.where("date_of_birth IS NOT NULL"), "player_key"
    )
    summary_df = summarize_with_median(
        valuations_df.selectExpr(
            "position",
            "season - year(date_of_birth) AS age",
            "market_value",
            "player_key",
        ),
        keys=["position", "age"],
        value="market_value",
        name="median_value",
        aggregates={
            "player_seasons": "count(*)",
            "mean_value": "CAST(sum(market_value) AS DOUBLE) / count(*)",
            "max_value": "max(market_value)",
        },
    )
    return summary_df.selectExpr(
        "position", "age", "player_seasons", "mean_value", "median_value", "max_value"
    )


def lineup_value_at_match(star: Star) -> DataFrame:
    """Return the total value of each lineup, using each player's latest valuation as of the match date."""
    day_expr = f"{date_key_to_date('date_key')} AS day"
    appearances_df = star.reusable(
        star.real("fact_player_performance").selectExpr(
            "match_key", "club_key", "player_key", day_expr
        )
    )
    valuations_df = get_known_valuations(star).selectExpr(
        "player_key", day_expr, "market_value"
    )
    agg_exprs = exprs(
        "count(*) AS appearances",
        "count(valuation) AS valued_appearances",
        "CAST(sum(valuation.market_value) AS DECIMAL(24, 2)) AS lineup_value",
        "max(datediff(day, valuation.day)) AS max_value_age_days",
    )
    joined_df = join_as_of(
        appearances_df, valuations_df, "player_key", "day", "valuation"
    )
    return star.with_ids(
        joined_df.groupBy("match_key", "club_key").agg(*agg_exprs),
        "match_key",
        "club_key",
    )


def monthly_squad_value(star: Star) -> DataFrame:
    """Return month-end snapshots of each squad's value, through the month of the latest valuation.

    A valuation is valid until the player's next one, or for at most a year, so it explodes into at most
    13 month-end rows.
    """
    valuations_df = star.reusable(
        get_known_valuations(star, with_club=True).selectExpr(
            "player_key",
            "club_key",
            f"{date_key_to_date('date_key')} AS day",
            "market_value",
        )
    )
    final_month_end = (
        valuations_df.selectExpr("last_day(max(day))").scalar().alias("final_month_end")
    )
    next_date_expr = "lead(day) OVER (PARTITION BY player_key ORDER BY day)"
    month_end_count_expr = (
        "INT(months_between(trunc(date_add(until, 1), 'month'), trunc(day, 'month')))"
    )
    snapshots_df = (
        valuations_df.select("*", final_month_end)
        .selectExpr(
            "*",
            f"least(date_sub({next_date_expr}, 1), date_add(day, {MAX_VALUATION_AGE_DAYS}), final_month_end) AS until",
        )
        .selectExpr("*", f"{month_end_count_expr} AS month_ends")
        .where("month_ends > 0")
        .selectExpr("*", "explode(sequence(0, month_ends - 1)) AS months_later")
        .groupBy(
            *exprs("club_key", "last_day(add_months(day, months_later)) AS month_end")
        )
        .agg(
            *exprs(
                "count(*) AS players",
                f"{_TOTAL_VALUE_EXPR} AS squad_value",
                "max(market_value) AS top_value",
            )
        )
    )
    return star.with_ids(snapshots_df, "club_key")


def average_squad_value(star: Star) -> DataFrame:
    """Return mean month-end squad value (over months with data) and mean player value per club and season played."""
    join_keys = ["club_id", "season"]
    monthly_agg_exprs = exprs(
        "count(*) AS valued_months",
        f"{rounded_ratio('sum(squad_value)', 'count(*)', 24, 2)} AS avg_squad_value",
    )
    player_agg_exprs = exprs(
        "count(*) AS valued_players",
        f"{rounded_ratio('sum(market_value)', 'count(*)', 14, 2)} AS avg_player_value",
    )
    grouped_snapshots = monthly_squad_value(star).groupBy(
        *exprs("club_id", f"{date_key_to_season(to_date_key('month_end'))} AS season")
    )
    avg_player_values_df = (
        closing_values(star, with_club=True)
        .groupBy("club_key", "season")
        .agg(*player_agg_exprs)
    )
    return (
        star.table("agg_club_season")
        .select(*join_keys)
        .join(grouped_snapshots.agg(*monthly_agg_exprs), join_keys, "left")
        .join(star.with_ids(avg_player_values_df, "club_key"), join_keys, "left")
        .fillna(0, ["valued_months", "valued_players"])
    )


def compute_club_spells(star: Star) -> DataFrame:
    """Group consecutive valuations at one club into spells, with ``player_key``, ``club_key`` and ``next_club_key``."""
    valuation_window = "PARTITION BY player_key ORDER BY date_key"
    spell_window = "OVER (PARTITION BY player_key ORDER BY spell_no)"
    agg_exprs = exprs(
        f"{date_key_to_date('min(date_key)')} AS first_date",
        f"{date_key_to_date('max(date_key)')} AS last_date",
        "count(*) AS valuations",
        "max_by(market_value_in_eur, IF(market_value_in_eur IS NULL, NULL, date_key)) AS last_value",
    )
    return (
        star.real("fact_market_valuations")
        .where("club_key IS NOT NULL")
        .withColumn(
            "moved",
            F.expr(f"NOT (club_key <=> lag(club_key) OVER ({valuation_window}))"),
        )
        .withColumn(
            "spell_no",
            F.expr(
                f"INT(count_if(moved) OVER ({valuation_window} ROWS UNBOUNDED PRECEDING))"
            ),
        )
        .groupBy("player_key", "spell_no", "club_key")
        .agg(*agg_exprs)
        .selectExpr(
            "*",
            f"lead(club_key) {spell_window} AS next_club_key",
            f"lead(first_date) {spell_window} AS next_first_date",
        )
    )


def player_club_spells(star: Star) -> DataFrame:
    """Return each player's club history, derived from the club recorded on each valuation."""
    return star.with_ids(
        compute_club_spells(star), "player_key", "club_key", "next_club_key"
    )
