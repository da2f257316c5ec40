"""Test that streaming results match batch results regardless of arrival order or failure point."""

from contextlib import contextmanager
from functools import cache

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import collect_sorted_rows, settings
from touchline.silver import ledger
from touchline.silver.cleaning import build_parent_lookups
from touchline.silver.entities import APPEARANCES
from touchline.sources.landing import (
    read_csv_feed_stream,
    read_raw_stream,
    read_raw_tables,
)
from touchline.storage.scratch import materialize
from touchline.storage.table import Table
from touchline.streaming.ingest import maintain_silver
from touchline.streaming.monitor import EVENT_QUALITY, monitor_event_quality
from touchline.streaming.totals import CLUB_POINTS, SLOT_COUNTS, maintain_totals
from touchline.streaming.valuations import CURRENT_VALUES, maintain_current_values


@pytest.fixture(scope="module")
def parents(spark, dirty):
    lazy_lookups = build_parent_lookups(read_raw_tables(spark, dirty))
    return cache(lambda name: materialize(lazy_lookups(name)))


@contextmanager
def crash_after_publishing(table_name: str):
    original_publish = Table.publish

    def publish_and_crash(table, *args, **kwargs):
        original_publish(table, *args, **kwargs)
        if table.spec.name == table_name:
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "publish", publish_and_crash)
        yield


@pytest.fixture
def deliver(dirty, tmp_path):
    """Return a function that streams a table as three files out of ``row_id`` order, crashing during the second."""

    def run(source_name: str, start_query, crash_after: str) -> None:
        rows = pq.read_table(f"{dirty}/{source_name}.parquet")
        input_dir = tmp_path / "landing" / f"{source_name}.parquet"
        input_dir.mkdir(parents=True)

        def ingest_batch(batch_index: int) -> None:
            pq.write_table(
                rows.take(list(range(batch_index, len(rows), 3))),
                input_dir / f"{batch_index}.parquet",
            )
            start_query(str(input_dir.parent)).awaitTermination()

        ingest_batch(0)
        with crash_after_publishing(crash_after):
            ingest_batch(1)
        ingest_batch(2)

    return run


@pytest.mark.parametrize("crash_after", ["appearances", "reject_ledger"])
def test_silver_and_reject_ledger_match_batch_after_crash(
    spark, warehouse, parents, dirty_sql, deliver, crash_after
):
    def start_query(landing_dir):
        return maintain_silver(
            warehouse,
            APPEARANCES,
            read_raw_stream(spark, landing_dir, "appearances"),
            parents,
        )

    deliver("raw_appearances", start_query, crash_after)
    dirty_sql.assert_matches(
        warehouse.table(APPEARANCES.spec).read(), "silver_appearances"
    )
    expected = sorted(
        row for row in dirty_sql.rows("reject_ledger") if row[0] == "appearances"
    )
    assert (
        collect_sorted_rows(
            ledger.read_rejected_rows(warehouse),
            "table_name",
            "row_id",
            "rule_id",
            "failed_column",
        )
        == expected
    )


def test_micro_batch_does_not_rewrite_unaffected_files(
    spark, warehouse, parents, dirty, dirty_sql, tmp_path
):
    rows = pq.read_table(f"{dirty}/raw_appearances.parquet")
    input_dir = tmp_path / "raw_appearances.parquet"
    retained_row_ids = [
        row_id
        for name, _, row_id, *_ in dirty_sql.rows("silver_row_lineage")
        if name == "appearances"
    ]
    valid_rows = rows.filter(pc.field("row_id").isin(retained_row_ids))
    redelivered_row = valid_rows[-1:].set_column(0, "row_id", [[2**50]])
    input_dir.mkdir()

    table = warehouse.table(APPEARANCES.spec)
    file_sets = []
    for batch_index, batch in enumerate(
        [valid_rows[:500], valid_rows[500:], redelivered_row]
    ):
        pq.write_table(batch, input_dir / f"{batch_index}.parquet")
        stream_df = read_raw_stream(spark, str(tmp_path), "appearances")
        maintain_silver(warehouse, APPEARANCES, stream_df, parents).awaitTermination()
        file_sets.append(set(table.read().inputFiles()))
    assert (
        file_sets[0] < file_sets[1] & file_sets[2]
        and len(file_sets[1] - file_sets[2]) == 1
    )
    assert table.row_count() == len(valid_rows)


@pytest.mark.parametrize(
    ("live", "crash_after", "expected"),
    [
        (SLOT_COUNTS, "slot_counts", "slot_counts"),
        (CLUB_POINTS, "counted_games", "club_results"),
    ],
    ids=["between totals and versions", "after both"],
)
def test_totals_retract_superseded_rows(
    spark, warehouse, parents, dirty_sql, deliver, live, crash_after, expected
):
    def start_query(landing_dir):
        return maintain_totals(
            warehouse,
            live,
            read_raw_stream(spark, landing_dir, live.entity.name),
            parents,
        )

    deliver(f"raw_{live.entity.name}", start_query, crash_after)
    dirty_sql.assert_matches(warehouse.table(live.totals).read(), expected)


def test_current_values_handle_late_arriving_valuations(
    spark, warehouse, parents, dirty_sql, deliver
):
    def start_query(landing_dir):
        return maintain_current_values(
            warehouse, read_raw_stream(spark, landing_dir, "player_valuations"), parents
        )

    deliver("raw_player_valuations", start_query, CURRENT_VALUES.name)
    dirty_sql.assert_matches(warehouse.table(CURRENT_VALUES).read(), "current_values")


def test_quality_windows_are_independent_of_session_time_zone(
    spark, warehouse, parents, dirty_sql, deliver
):
    def start_query(landing_dir):
        return monitor_event_quality(
            warehouse, read_raw_stream(spark, landing_dir, "game_events"), parents
        )

    with settings(spark, {"spark.sql.session.timeZone": "Europe/Madrid"}):
        deliver("raw_game_events", start_query, EVENT_QUALITY.name)
    dirty_sql.assert_matches(warehouse.table(EVENT_QUALITY).read(), "event_quality")
