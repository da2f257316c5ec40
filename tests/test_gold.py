"""Tests for the persisted gold layer: keys, aggregates, and reports that use surrogate keys."""

import pytest

from tests.support import create_raw_tables
from touchline.gold import model
from touchline.gold.load import load_dimension, load_gold
from touchline.plans.catalog import REPORTS
from touchline.silver.cleaning import clean_tables
from touchline.silver.entities import PLAYERS

EXACT_REPORTS = [
    name
    for name, report in REPORTS.items()
    if report.__module__.startswith("touchline.analytics")
    and not name.startswith("approx")
]


def test_dimension_upsert_preserves_surrogate_keys_and_assigns_higher_keys_to_new_members(
    spark, warehouse
):
    def load_players(*players):
        load_dimension(
            warehouse.start_run(),
            model.DIM_PLAYER,
            clean_tables(create_raw_tables(spark, players=players))("players"),
        )
        return {
            row.player_id: row
            for row in warehouse.table(model.DIM_PLAYER.spec).read().collect()
        }

    before = load_players({"player_id": "5", "height_in_cm": "180"}, {"player_id": "9"})
    after = load_players({"player_id": "5"}, {"player_id": "1"})
    assert [after[player_id].player_key for player_id in (5, 9)] == [
        before[player_id].player_key for player_id in (5, 9)
    ]
    assert after[5].height_in_cm is None
    assert after[1].player_key > max(row.player_key for row in before.values()) > 0


def test_gold_stays_empty_without_dated_rows(spark, warehouse):
    warehouse.table(PLAYERS.spec).overwrite(
        clean_tables(create_raw_tables(spark, players=[{"player_id": "5"}]))("players")
    )
    assert load_gold(warehouse.start_run()) == {}
    assert not any(
        warehouse.table(spec).row_count() for spec in model.GOLD_TABLES.values()
    )
