"""Club and league reports: standings and performance relative to squad value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.frames import create_report_df, union_all
from touchline.functions import exprs, sum_exprs
from touchline.functions.measures import match_points, rounded_ratio
from touchline.gold.aggregates import match_sides
from touchline.gold.star import Star
from touchline.operators.ordering import with_rank

ALL_SEASONS = "all"


def league_standings(star: Star) -> DataFrame:
    """Return standings per competition and season. Clubs tied on points, goal difference and goals share a rank."""
    agg_exprs = exprs(
        "count(*) AS matches",
        "count_if(goals_for > goals_against) AS wins",
        "count_if(goals_for = goals_against) AS draws",
        "count_if(goals_for < goals_against) AS losses",
        *sum_exprs("goals_for", "goals_against"),
        "sum(goals_for - goals_against) AS goal_difference",
        f"sum({match_points('goals_for', 'goals_against')}) AS points",
    )
    club_totals_df = (
        match_sides(star)
        .groupBy("competition_key", "season", "club_key")
        .agg(*agg_exprs)
    )
    rank_cols = ["points", "goal_difference", "goals_for"]
    ranked_df = with_rank(
        club_totals_df,
        ["competition_key", "season"],
        [*map(F.desc, rank_cols), "club_key"],
        "place",
        ties=rank_cols,
    )
    return star.with_ids(ranked_df, "competition_key", "club_key")


def _get_club_seasons_with_squad_value(star: Star) -> DataFrame:
    return star.table("agg_club_season").where("squad_value IS NOT NULL")


def squad_value_points_correlation(star: Star) -> DataFrame:
    """Return the correlation and regression slope (per million) of points on squad value, per season and overall."""
    scoped_df = _get_club_seasons_with_squad_value(star).selectExpr(
        f"explode(array(CAST(season AS STRING), '{ALL_SEASONS}')) AS scope",
        "squad_value",
        "points",
    )
    # A placeholder row with null measures keeps the all-seasons row in the report when the input is empty.
    placeholder_df = create_report_df(
        scoped_df.sparkSession, {"scope": "string"}, [(ALL_SEASONS,)]
    )
    stat_exprs = exprs(
        "count(squad_value) AS club_seasons",
        "min(squad_value) < max(squad_value) AS values_vary",
        "min(points) < max(points) AS points_vary",
        "covar_pop(squad_value, points) AS covariance",
        "var_pop(squad_value) AS value_variance",
        "var_pop(points) AS points_variance",
    )
    return (
        union_all([scoped_df, placeholder_df])
        .groupBy("scope")
        .agg(*stat_exprs)
        .selectExpr(
            "scope",
            "club_seasons",
            "IF(values_vary AND points_vary, covariance / sqrt(value_variance * points_variance), NULL) AS correlation",
            "IF(values_vary, 1e6 * covariance / value_variance, NULL) AS points_per_million",
        )
    )


def league_cost_per_goal(star: Star) -> DataFrame:
    """Return total squad value per goal for each league, ranked in ascending order within each season."""
    club_leagues_df = (
        star.table("dim_club")
        .select("club_id", "competition_key")
        .where("competition_key IS NOT NULL")
    )
    agg_exprs = exprs(
        "count(*) AS clubs",
        "CAST(sum(squad_value) AS DECIMAL(24, 2)) AS squad_value",
        "sum(goals_for) AS goals",
    )
    # Window partitions stay small: one row per league, and the number of competitions does not grow with data volume.
    rank_expr = "rank() OVER (PARTITION BY season ORDER BY cost_per_goal NULLS LAST)"
    ranked_df = (
        _get_club_seasons_with_squad_value(star)
        .join(club_leagues_df, "club_id")
        .groupBy("competition_key", "season")
        .agg(*agg_exprs)
        .selectExpr(
            "*", f"{rounded_ratio('squad_value', 'goals', 24, 2)} AS cost_per_goal"
        )
        .selectExpr(
            "*",
            f"IF(cost_per_goal IS NULL, NULL, BIGINT({rank_expr})) AS efficiency_rank",
        )
    )
    return star.with_ids(ranked_df, "competition_key")
