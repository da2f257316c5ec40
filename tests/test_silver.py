"""Test cleaning rules and silver table behavior across runs. All rows are hand-written synthetic data."""

import hashlib
import json
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import create_raw_tables, collect_sorted_rows
from touchline.operators.merge import if_newer
from touchline.silver import cleaning, ledger
from touchline.silver.cleaning import clean_tables, build_parent_lookups
from touchline.silver.entities import APPEARANCES, CLUBS, COMPETITIONS, GAMES, PLAYERS
from touchline.silver.load import load_silver, load_table, read_silver_tables
from touchline.silver.replay import replay_orphans

GAME = {
    "game_id": "10",
    "competition_id": "L1",
    "season": "2023",
    "date": "2024-02-05",
    "home_club_id": "1",
    "away_club_id": "2",
}
PARENT_TABLES = {
    "competitions": [{"competition_id": "L1"}],
    "clubs": [{"club_id": "1"}, {"club_id": "2"}],
    "players": [{"player_id": "7"}, {"player_id": "8", "date_of_birth": "abc"}],
    "games": [GAME],
}
APPEARANCE = {
    "appearance_id": "a",
    "game_id": "10",
    "player_id": "7",
    "player_club_id": "1",
}


def test_only_first_failed_rule_is_reported(spark):
    cases = [
        ({"appearance_id": " ", "date": "soon"}, ("E10", "appearance_id")),
        ({"date": "soon", "game_id": "99"}, ("E04", "date")),
        ({"game_id": None, "player_id": "99"}, ("E07", "game_id")),
        ({"player_id": "8", "goals": "-1"}, ("E07", "player_id")),
        ({"yellow_cards": "-1", "assists": "-1"}, ("E06", "assists")),
        ({"minutes_played": "40000"}, ("E06", "minutes_played")),
    ]
    raw = create_raw_tables(
        spark,
        **PARENT_TABLES,
        appearances=[APPEARANCE | overrides for overrides, _ in cases]
    )
    rejected_df = cleaning.rejected(
        APPEARANCES,
        cleaning.parse_and_validate(
            APPEARANCES, raw("appearances"), build_parent_lookups(raw)
        ),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            rejected_df, "row_id", "rule_id", "failed_column"
        )
    ] == [violation for _, violation in cases]


def test_cleaning_keeps_and_repairs_entire_latest_valid_row(spark):
    versions = [
        {"goals": "3", "date": "1/1/2024"},
        {"assists": "40000", "minutes_played": "130.4"},
        {"goals": "-1"},
    ]
    silver = clean_tables(
        create_raw_tables(
            spark,
            **PARENT_TABLES,
            appearances=[APPEARANCE | version for version in versions]
        )
    )
    assert collect_sorted_rows(
        silver("appearances"), "game_date", "goals", "assists", "minutes_played"
    ) == [(date(2024, 2, 5), 0, 0, 130)]


def test_missing_event_id_is_hashed_from_raw_values_and_unknown_player_is_nulled(spark):
    event = {
        "game_id": " 10",
        "date": "",
        "club_id": "1",
        "player_id": "99",
        "player_assist_id": "99",
    }
    silver = clean_tables(
        create_raw_tables(spark, **PARENT_TABLES, game_events=[event, event])
    )
    expected = (hashlib.md5(b" 10|1|99|99").hexdigest(), None, 99)
    assert collect_sorted_rows(
        silver("game_events"), "game_event_id", "player_id", "player_assist_id"
    ) == [expected]


def test_ledger_records_typed_values_nulls_and_repair_counts(spark, warehouse):
    clubs = [
        {"club_id": "x", "squad_size": " 25 "},
        {"club_id": "1", "average_age": "25,4"},
        {"club_id": "+1", "domestic_competition_id": "?"},
    ]
    raw = create_raw_tables(spark, clubs=clubs)
    load_table(
        warehouse.start_run("r1"), CLUBS, raw("clubs"), build_parent_lookups(raw)
    )
    (entry,) = ledger.read_rejected_rows(warehouse).collect()
    assert (entry.run_id, entry.row_id, entry.rule_id) == ("r1", 1, "E10")
    assert entry.reason and entry.recorded_at
    assert (
        json.loads(entry.record).items()
        >= {"club_id": None, "squad_size": 25, "average_age": None}.items()
    )
    assert collect_sorted_rows(
        ledger.read_repair_summaries(warehouse), "rule_id", "affected"
    ) == [("E05", 1), ("E07", 1), ("E09", 1)]


def test_update_preserves_provenance_columns(spark, warehouse):
    raw = create_raw_tables(spark, **PARENT_TABLES)
    overrides = {
        "origin": F.lit("sintetico"),
        "synthetic_batch": F.lit("b1"),
        "season": F.lit(1999),
    }
    warehouse.table(GAMES.spec).overwrite(
        clean_tables(raw)("games").withColumns(overrides)
    )
    load_table(warehouse.start_run(), GAMES, raw("games"), build_parent_lookups(raw))
    assert collect_sorted_rows(
        read_silver_tables(warehouse)("games"), "season", "origin", "synthetic_batch"
    ) == [(2023, "sintetico", "b1")]


def test_failed_load_preserves_rows_aborts_run_and_is_resumable(spark, warehouse):
    stages = [(COMPETITIONS,), (CLUBS,), (PLAYERS,)]
    raw = create_raw_tables(spark, **PARENT_TABLES)
    load_silver(
        warehouse.start_run("start"),
        create_raw_tables(spark, clubs=[{"club_id": "5"}]),
        stages[1:2],
    )

    def read_with_failure(entity: str):
        return (
            raw(entity).withColumn("name", F.expr("STRING(raise_error('disk full'))"))
            if entity == "clubs"
            else raw(entity)
        )

    with pytest.raises(PySparkException, match="disk full"):
        load_silver(warehouse.start_run("first"), read_with_failure, stages)
    assert collect_sorted_rows(read_silver_tables(warehouse)("clubs"), "club_id") == [
        (5,)
    ]

    load_silver(warehouse.resume_run("first"), raw, stages)
    assert collect_sorted_rows(read_silver_tables(warehouse)("clubs"), "club_id") == [
        (1,),
        (2,),
        (5,),
    ]
    audit_steps = collect_sorted_rows(
        warehouse.audit.steps().where("run_id = 'first'"),
        "started_at",
        "table_name",
        "status",
    )
    assert [step[1:] for step in audit_steps] == [
        ("competitions", "OK"),
        ("clubs", "ERROR"),
        ("clubs", "OK"),
        ("players", "OK"),
    ]


def test_stale_version_does_not_overwrite_redelivered_row(spark, warehouse):
    def load_competition(row_id: int, name: str, **merge_options):
        raw = create_raw_tables(
            spark,
            competitions=[{"competition_id": "L1", "name": name, "row_id": row_id}],
        )
        return load_table(
            warehouse.start_run(),
            COMPETITIONS,
            raw("competitions"),
            build_parent_lookups(raw),
            **merge_options
        )

    assert (
        load_competition(1, "A").rows_new,
        load_competition(3, "A").rows_matched,
    ) == (1, 1)
    load_competition(2, "B", update_when=if_newer("row_id"))
    assert collect_sorted_rows(
        read_silver_tables(warehouse)("competitions"), "name", "row_id"
    ) == [("A", 3)]


def test_empty_source_is_recorded_in_audit_status(spark, warehouse):
    load_silver(warehouse.start_run(), create_raw_tables(spark), [(COMPETITIONS,)])
    assert collect_sorted_rows(warehouse.audit.steps(), "status", "rows_read") == [
        ("BRONCE_VACIO", 0)
    ]


def test_replay_recovers_only_valid_orphans_that_are_not_superseded(spark, warehouse):
    orphan = APPEARANCE | {"player_id": "50"}
    appearances = [
        orphan,
        orphan | {"appearance_id": "b"},
        APPEARANCE | {"appearance_id": "b"},
        orphan | {"appearance_id": "c", "goals": "-1"},
    ]
    raw = create_raw_tables(spark, **PARENT_TABLES, appearances=appearances)
    load_table(
        warehouse.start_run("early"),
        APPEARANCES,
        raw("appearances"),
        build_parent_lookups(raw),
    )
    updated_parents = build_parent_lookups(
        create_raw_tables(
            spark,
            **PARENT_TABLES | {"players": [{"player_id": "7"}, {"player_id": "50"}]}
        )
    )
    outcomes_df = replay_orphans(
        warehouse.start_run(), APPEARANCES, "early", raw("appearances"), updated_parents
    )
    assert collect_sorted_rows(outcomes_df) == [
        (1, "a", "recovered", None),
        (2, "b", "superseded", None),
        (4, "c", "rejected", "E06"),
    ]
    assert collect_sorted_rows(
        read_silver_tables(warehouse)("appearances"), "appearance_id", "player_id"
    ) == [("a", 50), ("b", 7)]
