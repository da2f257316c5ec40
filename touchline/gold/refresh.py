"""Refresh the stored aggregates. Each is published atomically, so readers never see a mix of old and new rows."""

from pyspark.sql import DataFrame

from touchline.frames import union_all
from touchline.gold.aggregates import compute_aggregate
from touchline.gold.model import AGGREGATES
from touchline.gold.star import Star, BulkLoadStar
from touchline.operators.merge import build_change_feed
from touchline.storage.table import WHOLE_TABLE
from touchline.storage.warehouse import Run
from touchline.threads import map_concurrently

CONTROL_MEASURES = {
    "agg_player_season": ("matches", "goals", "assists", "minutes"),
    "agg_club_season": (
        "matches",
        "goals_for",
        "goals_against",
        "points",
        "squad_value",
    ),
    "agg_events_15min": ("total_events",),
    "agg_referee_discipline": ("matches", "yellow_cards", "red_cards", "minutes"),
    "agg_home_away": ("matches", "home_wins", "draws", "away_wins"),
}


class DuplicateKeyError(RuntimeError):
    """Raised when an aggregate contains duplicate keys, which indicates a corrupt dimension."""


def refresh_aggregates(run: Run) -> dict[str, int]:
    """Rebuild all aggregates concurrently from the stored gold tables and return their row counts."""
    star = BulkLoadStar(run.warehouse)
    return dict(
        zip(
            AGGREGATES,
            map_concurrently(
                run.spark, lambda name: refresh_aggregate(run, name, star), AGGREGATES
            ),
        )
    )


def refresh_aggregate(run: Run, name: str, star: Star) -> int:
    """Rebuild one aggregate and return its row count. Duplicate keys raise an error and leave the table unchanged."""
    table = run.table(AGGREGATES[name])
    with run.step("aggregate", name) as metrics:
        base_manifest = table.manifest()
        parts = table.prepare(compute_aggregate(star, name))
        if (
            not table.read_parts(parts)
            .groupBy(*table.spec.key)
            .count()
            .where("count > 1")
            .isEmpty()
        ):
            raise DuplicateKeyError(
                f"{name} is not unique by {', '.join(table.spec.key)}"
            )
        table.publish(base_manifest, parts, replacing=WHOLE_TABLE)
        metrics.rows_read = metrics.rows_inserted = sum(part.rows for part in parts)
    return metrics.rows_inserted


def refresh_with_changes(run: Run, name: str, star: Star) -> DataFrame:
    """Rebuild one aggregate and return a change feed of its inserted, updated and deleted rows."""
    table = run.table(AGGREGATES[name])
    old_df = table.read()
    refresh_aggregate(run, name, star)
    return build_change_feed(old_df, table.read(), table.spec.key)


def compute_control_totals(star: Star) -> DataFrame:
    """Return each aggregate's row count and the sums of its additive measures, one row per measure."""

    def compute_totals(name: str, measures: tuple[str, ...]) -> DataFrame:
        agg_exprs = {"rows": "count(*)"} | {
            measure: f"coalesce(sum({measure}), 0)" for measure in measures
        }
        decimal_exprs = [
            f"CAST({expr} AS DECIMAL(28, 2)) AS {alias}"
            for alias, expr in agg_exprs.items()
        ]
        totals_df = star.table(name).selectExpr(
            f"'{name}' AS aggregate_name", *decimal_exprs
        )
        return totals_df.unpivot("aggregate_name", list(agg_exprs), "measure", "total")

    return union_all(
        compute_totals(name, measures) for name, measures in CONTROL_MEASURES.items()
    )
