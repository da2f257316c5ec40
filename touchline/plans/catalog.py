"""Registry of the reports, profiles and tables available by name from the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from touchline.analytics import activity, clubs, estimates, market, players
from touchline.analytics.standard import STANDARD_REPORTS
from touchline.bronze.load import FILE_REPORTS
from touchline.frames import TableProvider
from touchline.gold.star import Star
from touchline.models import networks, profiles
from touchline.models.holdout import EVALUATIONS, Evaluated
from touchline.models.market_value import predict_market_values
from touchline.models.match_outcome import predict_outcomes
from touchline.quality import profiling
from touchline.quality.baseline import AGGREGATE_BASELINE, SILVER_BASELINE
from touchline.quality.history import KEYED_TABLES
from touchline.quality.volumes import ALL_TABLES
from touchline.silver.ledger import LEDGER
from touchline.streaming.monitor import EVENT_QUALITY
from touchline.streaming.totals import CLUB_POINTS, SLOT_COUNTS
from touchline.streaming.valuations import CURRENT_VALUES

REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    **STANDARD_REPORTS,
    **{
        report.__name__: report
        for report in (
            players.scorer_assist_ranking,
            players.performance_by_position,
            players.player_season_evolution,
            players.player_rates_per_90,
            players.under23_scouting,
            players.declining_valuable_players,
            players.player_season_drill_across,
            players.player_rolling_form,
            clubs.league_standings,
            clubs.squad_value_points_correlation,
            clubs.league_cost_per_goal,
            market.market_value_rollup,
            market.value_by_position_age,
            market.lineup_value_at_match,
            market.monthly_squad_value,
            market.average_squad_value,
            market.player_club_spells,
            activity.slot_share_heatmap,
            activity.season_kpis,
            activity.calendar_rollup,
            estimates.approx_distinct_players,
            estimates.approx_value_quantiles,
            networks.club_strength_ratings,
            networks.transfer_network_rank,
            profiles.player_profile_clusters,
        )
    },
}

PREDICTORS: dict[str, Callable[[Star], Evaluated]] = {
    "market_value_model": predict_market_values,
    "match_outcome_model": predict_outcomes,
}

PROFILES: dict[str, Callable[[TableProvider], DataFrame]] = {
    "columns": profiling.column_profile,
    "orphans": profiling.orphan_checks,
    "duplicates": profiling.duplicate_keys,
    "ranges": profiling.range_checks,
    "numbers": profiling.number_spellings,
    "dates": profiling.date_spellings,
}

LIVE_TABLES = (
    *(
        spec
        for streaming_agg in (SLOT_COUNTS, CLUB_POINTS)
        for spec in (streaming_agg.totals, streaming_agg.versions)
    ),
    CURRENT_VALUES,
    EVENT_QUALITY,
)
MERGED_TABLES = (*KEYED_TABLES, *LIVE_TABLES)
TABLES = (
    *ALL_TABLES,
    *LIVE_TABLES,
    LEDGER,
    FILE_REPORTS,
    SILVER_BASELINE,
    AGGREGATE_BASELINE,
    EVALUATIONS,
)
