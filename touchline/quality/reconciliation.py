"""Reconciliation checks between independent sources of the same data."""

from pyspark.sql import DataFrame

from touchline.frames import TableProvider, create_report_df, union_all
from touchline.functions import exprs, sum_exprs
from touchline.gold.model import DIMENSIONS, FACTS
from touchline.quality.volumes import inventory
from touchline.silver.load import EMPTY_SOURCE
from touchline.storage.audit import OK
from touchline.storage.scratch import materialize
from touchline.storage.warehouse import Warehouse


def find_goal_mismatches(silver: TableProvider) -> DataFrame:
    """Find home and away scores that differ from the goal event count or the sum of player goals.

    If a match has no events or no appearances at all, that total is null and counts as a mismatch.
    Both totals are pre-aggregated by match and club, so only one join to ``games`` is needed.
    """
    goals_df = union_all(
        [
            silver("game_events").selectExpr(
                "game_id", "club_id", "INT(type = 'Goals') AS event_goals"
            ),
            silver("appearances").selectExpr(
                "game_id", "player_club_id AS club_id", "goals AS player_goals"
            ),
        ]
    )
    goal_columns = ("event_goals", "player_goals")
    club_goals_df = goals_df.groupBy(
        *exprs("game_id", "club_id AS credited_club_id")
    ).agg(*exprs(*sum_exprs(*goal_columns)))
    sides_expr = "stack(2, 'home', home_club_id, home_club_goals, 'away', away_club_id, away_club_goals)"
    # Multiplying by 0 or 1 preserves the distinction between no goals (0) and no records (null).
    agg_exprs = [
        f"sum({column} * INT(credited_club_id = club_id)) AS {column}"
        for column in goal_columns
    ]
    return (
        silver("games")
        .join(club_goals_df, "game_id", "left")
        .selectExpr(
            "game_id",
            f"{sides_expr} AS (side, club_id, score_goals)",
            "credited_club_id",
            *goal_columns,
        )
        .groupBy("game_id", "side", "club_id", "score_goals")
        .agg(*exprs(*agg_exprs))
        .where("NOT (event_goals <=> score_goals AND player_goals <=> score_goals)")
    )


def reconcile_audit_counts(warehouse: Warehouse) -> DataFrame:
    """Reconcile each table's latest load in the audit log with its stored row count.

    A load counts rows read, discarded and written independently, and ``row_count`` comes from the data files.
    A load is ``balanced`` if it succeeded, every row read was either discarded or loaded, and ``row_count``
    equals the rows loaded (for an overwrite) or is at least that many (for a merge). A gold table that maps
    one-to-one to a silver table must also have the same row count as its source.
    """
    rows_loaded_expr = "coalesce(rows_inserted, 0) + coalesce(rows_updated, 0) + coalesce(rows_unchanged, 0)"
    join_keys = ["layer", "table_name"]
    inventory_df = materialize(inventory(warehouse))
    audit_df = warehouse.audit.latest_steps().selectExpr(
        *join_keys,
        "status",
        "rows_read",
        "coalesce(rows_discarded, 0) AS rows_discarded",
        f"{rows_loaded_expr} AS rows_loaded",
    )

    one_to_one_tables = [
        *FACTS.values(),
        *(dimension for dimension in DIMENSIONS.values() if not dimension.distinct_of),
    ]
    source_mappings = [
        (table.spec.layer, table.spec.name, table.source) for table in one_to_one_tables
    ]
    source_counts_df = create_report_df(
        warehouse.spark,
        dict.fromkeys((*join_keys, "source"), "string"),
        source_mappings,
    ).join(
        inventory_df.where("layer = 'silver'").selectExpr(
            "table_name AS source", "row_count AS source_rows"
        ),
        "source",
    )
    balanced_condition = f"""status IN ('{OK}', '{EMPTY_SOURCE}')
        AND rows_read <=> rows_discarded + rows_loaded
        AND IF(layer IN ('bronze', 'aggregate'), row_count = rows_loaded, row_count >= rows_loaded)
        AND row_count = coalesce(source_rows, row_count)"""
    comparison_df = audit_df.join(inventory_df, join_keys).join(
        source_counts_df, join_keys, "left"
    )
    return comparison_df.selectExpr(
        *audit_df.columns, "row_count", f"{balanced_condition} AS balanced"
    )
