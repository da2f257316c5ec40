"""Incremental aggregations with retractions: a corrected row replaces the contribution of its previous version."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.frames import ColumnTypes, TableProvider, union_all
from touchline.functions import exprs, measures
from touchline.operators.lookup import look_up
from touchline.operators.merge import apply_changes, found_changes, if_newer, upsert
from touchline.silver import cleaning
from touchline.silver.entities import GAME_EVENTS, GAMES, Entity
from touchline.storage.table import TableSpec
from touchline.storage.warehouse import Warehouse
from touchline.streaming.batches import MicroBatch, start


@dataclass(frozen=True)
class LiveTotals:
    """The definition of an aggregate table and the state table of row versions that contribute to it.

    ``describe`` enriches cleaned rows with the parent columns that ``versions`` needs. ``contribute`` maps
    row versions to rows of ``totals``, preserving their other columns. The first measure must be a count:
    a group is deleted when it reaches zero.
    """

    entity: Entity
    versions: TableSpec
    totals: TableSpec
    describe: Callable[[DataFrame, TableProvider], DataFrame]
    contribute: Callable[[DataFrame], DataFrame]

    @property
    def measures(self) -> list[str]:
        """The summed columns of ``totals``."""
        return [
            column for column in self.totals.columns if column not in self.totals.key
        ]


def _build_versions_spec(name: str, entity: Entity, columns: ColumnTypes) -> TableSpec:
    return TableSpec(
        "live",
        name,
        {**columns, "row_id": "bigint", "year": "int"},
        entity.key,
        ("year",),
    )


def _build_totals_spec(
    name: str, key_columns: ColumnTypes, *measure_columns: str
) -> TableSpec:
    return TableSpec(
        "live",
        name,
        {**key_columns, **dict.fromkeys(measure_columns, "bigint")},
        tuple(key_columns),
    )


def _with_competition(events: DataFrame, parents: TableProvider) -> DataFrame:
    return look_up(
        events, parents("games").select("game_id", "competition_id"), ["game_id"]
    )


def _assign_event_slots(events: DataFrame) -> DataFrame:
    timed_events = events.where("minute IS NOT NULL")
    return timed_events.selectExpr(
        "*",
        "type AS event_type",
        f"{measures.minute_to_slot('minute')} AS slot",
        "1 AS total_events",
    )


def _explode_club_results(games: DataFrame) -> DataFrame:
    unpivot_expr = """stack(2,
        home_club_id, home_club_goals, away_club_goals,
        away_club_id, away_club_goals, home_club_goals
    ) AS (club_id, goals_for, goals_against)"""
    points_expr = measures.match_points("goals_for", "goals_against")
    return games.selectExpr("*", unpivot_expr).selectExpr(
        "*", "1 AS matches", f"{points_expr} AS points"
    )


SLOT_COUNTS = LiveTotals(
    entity=GAME_EVENTS,
    versions=_build_versions_spec(
        "counted_events",
        GAME_EVENTS,
        {
            "game_event_id": "string",
            "competition_id": "string",
            "type": "string",
            "minute": "int",
        },
    ),
    totals=_build_totals_spec(
        "slot_counts",
        {"competition_id": "string", "event_type": "string", "slot": "int"},
        "total_events",
    ),
    describe=_with_competition,
    contribute=_assign_event_slots,
)

CLUB_POINTS = LiveTotals(
    entity=GAMES,
    versions=_build_versions_spec(
        "counted_games",
        GAMES,
        {
            **dict.fromkeys(("game_id", "home_club_id", "away_club_id"), "bigint"),
            **dict.fromkeys(("season", "home_club_goals", "away_club_goals"), "int"),
        },
    ),
    totals=_build_totals_spec(
        "club_points",
        {"club_id": "bigint", "season": "int"},
        "matches",
        "goals_for",
        "goals_against",
        "points",
    ),
    describe=lambda games, parents: games,
    contribute=_explode_club_results,
)


def maintain_totals(
    warehouse: Warehouse,
    aggregation: LiveTotals,
    raw_df: DataFrame,
    parents: TableProvider,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the totals from a stream of raw rows by applying each batch's delta."""
    return start(
        warehouse,
        aggregation.totals.name,
        raw_df,
        lambda batch: apply_batch(batch, aggregation, parents),
        trigger_interval,
    )


def apply_batch(
    batch: MicroBatch, aggregation: LiveTotals, parents: TableProvider
) -> None:
    """Commit the updated totals with the batch ID marker, then commit the row versions.

    The order matters: after a crash between the two commits, the replay detects the same changes,
    finds the marker and updates only the versions table.
    """
    versions_table = batch.run.table(aggregation.versions)
    totals_table = batch.run.table(aggregation.totals)
    cleaned_df = cleaning.clean(aggregation.entity, batch.rows, parents)
    base = versions_table.manifest()
    incoming_df, (count_column, *_) = (
        aggregation.describe(cleaned_df, parents),
        aggregation.measures,
    )
    with (
        batch.run.step("live", aggregation.totals.name) as row_counts,
        found_changes(
            versions_table, incoming_df, base, update_when=if_newer("row_id")
        ) as changes_df,
    ):
        if not batch.reached(totals_table):
            updated_totals_df = _compute_updated_totals(
                totals_table.read(), changes_df, aggregation
            )
            upsert(
                totals_table,
                updated_totals_df,
                delete_when=f"after.{count_column} = 0",
                notes=batch.receipt,
            )
        apply_changes(versions_table, changes_df, base).report_to(row_counts)


def _compute_updated_totals(
    totals_df: DataFrame, changes_df: DataFrame, aggregation: LiveTotals
) -> DataFrame:
    """Return the updated totals for the groups affected by the changes."""
    signed_df = (
        changes_df.selectExpr("stack(2, -1L, before, 1L, after) AS (sign, version)")
        .where("version IS NOT NULL")
        .selectExpr("sign", "version.*")
    )
    key_columns = list(aggregation.totals.key)
    deltas_df = aggregation.contribute(signed_df)
    affected_df = totals_df.join(
        deltas_df.select(*key_columns).distinct(), key_columns, "left_semi"
    )
    return (
        union_all([affected_df.selectExpr("*", "1L AS sign"), deltas_df])
        .groupBy(*key_columns)
        .agg(
            *exprs(
                *(
                    f"sum(sign * {measure}) AS {measure}"
                    for measure in aggregation.measures
                )
            )
        )
    )
