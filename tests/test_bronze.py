"""Tests for CSV parsing and bronze ingestion. The files and their defects are synthetic."""

import csv
import random

import pyarrow.parquet as pq
import pytest

from tests.landing import write_landing
from tests.support import sort_rows, parse_with_python, collect_sorted_rows
from touchline.bronze import queries
from touchline.sources.landing import read_csv_feed
from touchline.sources.schemas import SOURCE_COLUMNS


@pytest.fixture(params=["dirty", "sample"])
def feed(request):
    """Return a landing directory and its files for known entities, each paired with Python's CSV parser output."""
    landing_dir = request.getfixturevalue(request.param)
    files = [
        file
        for file in pq.read_table(f"{landing_dir}/csv_files.parquet").to_pylist()
        if file["entity"] in SOURCE_COLUMNS
    ]
    return landing_dir, [
        (file, parse_with_python(file["entity"], file["content"])) for file in files
    ]


def test_event_records_preserve_raw_text_and_source_position(spark, feed):
    landing_dir, files = feed
    expected = [
        (file["file_id"], record_no, file["file_name"], *record)
        for file, parsed in files
        if file["entity"] == "game_events"
        for record_no, record in enumerate(parsed.records, 1)
    ]
    assert collect_sorted_rows(
        queries.bronze_event_records(spark, landing_dir)
    ) == sort_rows(expected)


def test_bare_carriage_return_is_preserved_and_unclosed_quote_ends_at_newline(
    spark, tmp_path
):
    content = b'\ntype,description\nGoals,a\rb\nCards,"never closed\nGoals,last'
    file = {
        "file_id": 1,
        "entity": "game_events",
        "load_no": 1,
        "file_name": "f",
        "content": content,
    }
    records_df = queries.bronze_event_records(
        spark, write_landing(tmp_path, {}, [file])
    )
    assert collect_sorted_rows(records_df, "record_no", "description") == [
        (1, "a\rb"),
        (2, '"never closed'),
        (3, "last"),
    ]


def collect_in_file_order(export, entity: str) -> list[tuple]:
    return [
        tuple(cells)
        for _, *cells in collect_sorted_rows(
            export.rows, "row_id", *SOURCE_COLUMNS[entity]
        )
    ]
