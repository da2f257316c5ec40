"""The six standard reports. Four read a stored aggregate; two scan the full event fact table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import exprs, sum_exprs
from touchline.functions.measures import percent, rounded_ratio, slot_label
from touchline.gold.star import Star

TOP_N = 20


def _rank_top_n(
    df: DataFrame, order_by: Sequence[str | Column], top_n: int
) -> DataFrame:
    """Return the top N rows of a total ordering, numbered as ``place``. Each task emits only its local top N."""
    top_df = df.orderBy(*order_by).limit(top_n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def _get_match_events(star: Star, include_synthetic: bool) -> DataFrame:
    return (
        star.table("fact_match_events")
        if include_synthetic
        else star.real("fact_match_events")
    )


def top_scorers(star: Star, top_n: int = TOP_N) -> DataFrame:
    """Return the top player seasons by goals scored in a single competition."""
    player_seasons_df = star.table("agg_player_season").selectExpr(
        "player_id", "competition_id", "season", "goals"
    )
    top_df = _rank_top_n(
        player_seasons_df,
        [F.desc("goals"), "player_id", "competition_id", "season"],
        top_n,
    )
    joined_df = top_df.join(
        star.table("dim_player").select("player_id", "name"), "player_id"
    )
    return joined_df.selectExpr(
        "place", "player_id", "name", "competition_id", "season", "goals"
    )


def latest_league_table(
    star: Star, top_n: int = TOP_N, results: DataFrame | None = None
) -> DataFrame:
    """Return the top clubs by points in the latest season. If given, ``results`` overrides ``agg_club_season``."""
    results = star.table("agg_club_season") if results is None else results
    # Sorting by season first finds the latest season and its top clubs in a single pass.
    top_df = _rank_top_n(
        results.select("club_id", "season", "points"),
        [F.desc("season"), F.desc("points"), "club_id"],
        top_n,
    )
    latest_df = top_df.selectExpr("*", "max(season) OVER () AS latest_season").where(
        "season = latest_season"
    )
    joined_df = latest_df.join(
        star.table("dim_club").select("club_id", "name"), "club_id"
    )
    return joined_df.selectExpr("place", "club_id", "name", "season", "points")


def events_per_slot(star: Star, include_synthetic: bool = True) -> DataFrame:
    """Count events per 15-minute slot; events with no minute are counted in a separate row."""
    counts_df = _get_match_events(star, include_synthetic).groupBy("slot").count()
    return counts_df.selectExpr(
        f"{slot_label('slot')} AS slot_label", "slot", "count AS total_events"
    )


def top_referees_by_cards(star: Star, top_n: int = TOP_N) -> DataFrame:
    """Return the top referees by the sum of their per-season card rates.

    The sum is biased towards long careers, so the overall career rate is also included.
    """
    agg_exprs = exprs(
        "count(*) AS seasons",
        "CAST(sum(cards_per_90) AS DECIMAL(22, 4)) AS summed_cards_per_90",
        f"{rounded_ratio('sum(yellow_cards + red_cards) * 90', 'sum(minutes)', 18, 4)} AS overall_cards_per_90",
    )
    referees_df = (
        star.table("agg_referee_discipline").groupBy("referee").agg(*agg_exprs)
    )
    return _rank_top_n(
        referees_df, [F.desc_nulls_last("summed_cards_per_90"), "referee"], top_n
    )


def home_away_balance(star: Star) -> DataFrame:
    """Return match outcome percentages per competition and season, with the competition's all-season home win rate."""
    competitions_df = star.table("dim_competition").select("competition_id", "name")
    competition_window = "OVER (PARTITION BY competition_id)"
    return (
        star.table("agg_home_away")
        .join(competitions_df, "competition_id")
        .selectExpr(
            "competition_id",
            "season",
            "name",
            "matches",
            f"{percent('home_wins', 'matches')} AS home_win_pct",
            f"{percent('draws', 'matches')} AS draw_pct",
            f"{percent('away_wins', 'matches')} AS away_win_pct",
            f"{percent(f'sum(home_wins) {competition_window}', f'sum(matches) {competition_window}')} AS all_seasons_home_win_pct",
        )
    )


def top_competitions_by_events(
    star: Star, top_n: int = TOP_N, include_synthetic: bool = True
) -> DataFrame:
    """Return the top competition names by event count. Events are pre-aggregated by key before the dimension join."""
    counts_df = (
        _get_match_events(star, include_synthetic)
        .groupBy("competition_key")
        .agg(F.expr("count(*) AS total_events"))
    )
    joined_df = counts_df.join(
        star.table("dim_competition").select("competition_key", "name"),
        "competition_key",
    )
    return _rank_top_n(
        joined_df.groupBy("name").agg(*exprs(*sum_exprs("total_events"))),
        [F.desc("total_events"), "name"],
        top_n,
    )


STANDARD_REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    report.__name__: report
    for report in (
        top_scorers,
        latest_league_table,
        events_per_slot,
        top_referees_by_cards,
        home_away_balance,
        top_competitions_by_events,
    )
}
