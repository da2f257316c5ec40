"""Activity reports by match time slot, season and calendar period."""

from pyspark.sql import DataFrame

from touchline.frames import union_all
from touchline.functions import exprs, sum_exprs
from touchline.functions.dates import (
    date_key_to_month,
    date_key_to_season,
    date_key_to_year,
)
from touchline.functions.measures import percent
from touchline.gold.aggregates import get_performances_with_season
from touchline.gold.star import Star
from touchline.operators.lookup import look_up
from touchline.storage.scratch import materialize


def slot_share_heatmap(star: Star) -> DataFrame:
    """Compute each time slot's share of same-type events and of all events, per competition and calendar season."""
    counts_df = materialize(
        star.real("fact_match_events")
        .where("slot IS NOT NULL")
        .groupBy(
            *exprs(
                "competition_key",
                f"{date_key_to_season('date_key')} AS season",
                "event_type_key",
                "slot",
            )
        )
        .agg(*exprs("count(*) AS total_events", "count_if(is_home) AS home_events"))
    )
    # Event types are free text with unbounded cardinality, so sum across them with an aggregate instead of a window.
    season_totals_df = counts_df.groupBy("competition_key", "season").agg(
        *exprs("sum(total_events) AS season_events")
    )
    type_total_expr = (
        "sum(total_events) OVER (PARTITION BY competition_key, season, event_type_key)"
    )
    shares_df = look_up(
        counts_df, season_totals_df, ["competition_key", "season"]
    ).selectExpr(
        *counts_df.columns,
        f"{percent('total_events', type_total_expr)} AS pct_of_type",
        f"{percent('total_events', 'season_events')} AS pct_of_total",
    )
    return star.with_ids(shares_df, "competition_key", "event_type_key")


def season_kpis(star: Star) -> DataFrame:
    """Summarize matches, goals, attendance, clubs, players and market value per season."""
    total_goals_expr = "sum(home_club_goals + away_club_goals)"
    match_aggs = exprs(
        "count(*) AS matches",
        f"{total_goals_expr} AS goals",
        f"{total_goals_expr} / count(*) AS goals_per_match",
        "avg(attendance) AS avg_attendance",
    )
    club_aggs = exprs(
        "count(*) AS clubs", "CAST(sum(squad_value) AS DECIMAL(24, 2)) AS market_value"
    )
    match_stats_df = star.real("dim_match").groupBy("season").agg(*match_aggs)
    player_counts_df = (
        get_performances_with_season(star)
        .groupBy("season")
        .agg(*exprs("count(DISTINCT player_key) AS players"))
    )
    return (
        match_stats_df.join(
            star.table("agg_club_season").groupBy("season").agg(*club_aggs),
            "season",
            "left",
        )
        .join(player_counts_df, "season", "left")
        .selectExpr(
            *match_stats_df.columns,
            "clubs",
            "coalesce(players, 0) AS players",
            "market_value",
        )
    )


def calendar_rollup(star: Star) -> DataFrame:
    """Roll up activity by month, quarter and year from the first to the last year with data, zero-filling gaps."""
    activity_df = union_all(
        [
            star.real("dim_match").selectExpr(
                "date_key", "1 AS matches", "home_club_goals + away_club_goals AS goals"
            ),
            star.real("fact_player_performance").selectExpr(
                "date_key", "1 AS appearances"
            ),
            star.real("fact_match_events").selectExpr("date_key", "1 AS match_events"),
            star.real("fact_market_valuations").selectExpr(
                "date_key", "1 AS valuations"
            ),
        ]
    )
    _, *measures = activity_df.columns
    month_keys = exprs(
        f"{date_key_to_year('date_key')} AS year",
        f"{date_key_to_month('date_key')} AS month",
    )
    monthly_totals_df = materialize(
        activity_df.groupBy(*month_keys).agg(*exprs(*sum_exprs(*measures)))
    )
    month_spine_df = (
        monthly_totals_df.selectExpr("sequence(min(year), max(year)) AS years")
        .selectExpr("explode(years) AS year")
        .selectExpr("year", "explode(sequence(1, 12)) AS month")
    )
    period_columns = ["year", "quarter", "month"]
    return (
        union_all([monthly_totals_df, month_spine_df])
        .selectExpr("*", "INT((month + 2) DIV 3) AS quarter")
        .groupingSets(
            [period_columns, period_columns[:2], period_columns[:1]], *period_columns
        )
        .agg(
            *exprs(
                "elt(1 + bit_count(grouping_id()), 'month', 'quarter', 'year') AS level",
                *sum_exprs(*measures),
            )
        )
        .fillna(0)
    )
