"""Entry points that run each report directly on a landing directory's raw tables, without loading a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics import activity, clubs, estimates, market, players, standard
from touchline.gold.aggregates import club_results
from touchline.gold.derived import DerivedStar


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 player seasons by goals scored in a single competition."""
    return standard.top_scorers(DerivedStar.from_landing(spark, data_dir))


def latest_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 clubs by points in the latest season, using match results only."""
    star = DerivedStar.from_landing(spark, data_dir)
    return standard.latest_league_table(
        star, results=star.with_ids(club_results(star), "club_key")
    )


def events_per_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count match events per 15-minute slot."""
    return standard.events_per_slot(DerivedStar.from_landing(spark, data_dir))


def top_referees_by_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 referees by the sum of their per-season cards per 90 minutes."""
    return standard.top_referees_by_cards(DerivedStar.from_landing(spark, data_dir))


def home_away_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home win, draw and away win percentages per competition and season."""
    return standard.home_away_balance(DerivedStar.from_landing(spark, data_dir))


def top_competitions_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 competition names by match event count."""
    return standard.top_competitions_by_events(
        DerivedStar.from_landing(spark, data_dir)
    )


def scorer_assist_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by goals and by assists within each competition and season."""
    return players.scorer_assist_ranking(DerivedStar.from_landing(spark, data_dir))


def performance_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goals, assists and cards per position and sub-position."""
    return players.performance_by_position(DerivedStar.from_landing(spark, data_dir))


def player_season_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's season-over-season performance."""
    return players.player_season_evolution(DerivedStar.from_landing(spark, data_dir))


def player_rates_per_90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career goals and cards per 90 minutes for players with more than 900 minutes played."""
    return players.player_rates_per_90(DerivedStar.from_landing(spark, data_dir))


def under23_scouting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank under-23 players with more than 900 minutes in a season by scoring rate, then by lowest market value."""
    return players.under23_scouting(DerivedStar.from_landing(spark, data_dir))


def declining_valuable_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players valued above the season mean whose goals plus assists per 90 fell from the previous season."""
    return players.declining_valuable_players(DerivedStar.from_landing(spark, data_dir))


def player_season_drill_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance, event and valuation metrics per player and season."""
    return players.player_season_drill_across(DerivedStar.from_landing(spark, data_dir))


def player_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling form and cumulative career totals for each appearance."""
    return players.player_rolling_form(DerivedStar.from_landing(spark, data_dir))


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full standings for each competition and season."""
    return clubs.league_standings(DerivedStar.from_landing(spark, data_dir))


def squad_value_points_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between squad value and points, per season and overall."""
    return clubs.squad_value_points_correlation(
        DerivedStar.from_landing(spark, data_dir)
    )


def league_cost_per_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return squad value per goal for each league and season."""
    return clubs.league_cost_per_goal(DerivedStar.from_landing(spark, data_dir))


def market_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each season's market value from league level to the overall total."""
    return market.market_value_rollup(DerivedStar.from_landing(spark, data_dir))


def value_by_position_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market value statistics by position and age."""
    return market.value_by_position_age(DerivedStar.from_landing(spark, data_dir))


def lineup_value_at_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lineup's market value as of the match date."""
    return market.lineup_value_at_match(DerivedStar.from_landing(spark, data_dir))


def monthly_squad_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of each squad's value."""
    return market.monthly_squad_value(DerivedStar.from_landing(spark, data_dir))


def average_squad_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean month-end squad value and mean player value per club and season."""
    return market.average_squad_value(DerivedStar.from_landing(spark, data_dir))


def player_club_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's club history."""
    return market.player_club_spells(DerivedStar.from_landing(spark, data_dir))


def slot_share_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each event type across match time slots, as shares."""
    return activity.slot_share_heatmap(DerivedStar.from_landing(spark, data_dir))


def season_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary KPIs for each season."""
    return activity.season_kpis(DerivedStar.from_landing(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches, appearances, events and valuations per month, quarter and year."""
    return activity.calendar_rollup(DerivedStar.from_landing(spark, data_dir))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player and match counts, with totals."""
    return estimates.approx_distinct_players(DerivedStar.from_landing(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market value quantiles per position and season."""
    return estimates.approx_value_quantiles(DerivedStar.from_landing(spark, data_dir))
