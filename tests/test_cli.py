"""End-to-end CLI tests, from CSV exports to a validated warehouse."""

import csv

import pyarrow.parquet as pq
import pytest

from tests.support import inject_corrupt_row
from touchline.cli import main
from touchline.gold.model import AGGREGATES, DIM_PLAYER
from touchline.sources.schemas import SOURCE_COLUMNS
from touchline.storage.warehouse import Warehouse
from touchline.streaming.totals import CLUB_POINTS


def command(warehouse: Warehouse, *args: str) -> int:
    return main(["--warehouse", warehouse.root, *args], warehouse.spark)


def read_source_records(landing_dir: str, entity: str) -> list[tuple]:
    rows = (
        pq.read_table(f"{landing_dir}/raw_{entity}.parquet")
        .sort_by("row_id")
        .to_pylist()
    )
    return [
        tuple(row[column] or None for column in SOURCE_COLUMNS[entity]) for row in rows
    ]


@pytest.fixture(scope="module")
def built(spark, dirty, tmp_path_factory) -> Warehouse:
    """Return a warehouse loaded layer by layer from CSV exports of the dirty tables."""
    exports_dir = tmp_path_factory.mktemp("exports")
    for entity, columns in SOURCE_COLUMNS.items():
        with open(
            exports_dir / f"{entity}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows([columns, *read_source_records(dirty, entity)])
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    for layer in ("bronze", "silver", "gold"):
        assert (
            command(
                warehouse,
                "--run-id",
                "nightly",
                "load",
                "--layer",
                layer,
                "--exports",
                str(exports_dir),
            )
            == 0
        )
    return warehouse


def test_validate_exits_nonzero_only_when_checks_fail(built, copy_of, capsys):
    warehouse = copy_of(built)
    command(warehouse, "baseline")
    assert (
        command(
            warehouse,
            "validate",
            "--thorough",
            "--target-total",
            "100",
            "--latency-limit",
            "600",
        )
        == 0
    )
    assert capsys.readouterr().out.count(": passed") == 7

    players = warehouse.table(DIM_PLAYER.spec)
    players.append(players.read().limit(1))
    assert command(warehouse, "validate", "--latency-limit", "0") == 1
    assert "Integrity checks: FAILED" in capsys.readouterr().out


def test_compare_detects_changed_total_against_named_baseline(built, copy_of):
    warehouse = copy_of(built)
    command(warehouse, "baseline", "--baseline", "monday")
    assert command(warehouse, "compare", "--baseline", "monday") == 0
    inject_corrupt_row(warehouse, AGGREGATES["agg_home_away"], "true")
    assert command(warehouse, "compact") == 0
    assert command(warehouse, "compare", "--baseline", "monday") == 1
    with pytest.raises(ValueError, match="No baseline"):
        command(warehouse, "compare")


def test_results_are_printed_or_written(spark, built, dirty_sql, tmp_path, capsys):
    command(built, "report", "top_scorers", "--output", str(tmp_path / "scorers"))
    dirty_sql.assert_matches(
        spark.read.parquet(str(tmp_path / "scorers")), "top_scorers"
    )
    for args, expected_text in (
        (["profile", "ranges"], "unreadable_rows"),
        (["audit"], "rows_affected"),
        (["rejects"], "rule_id"),
        (["lineage"], "rejected_later"),
        (["expired", "--retention-hours", "0"], "dim_match"),
    ):
        command(built, *args)
        assert expected_text in capsys.readouterr().out


def test_stream_uses_stored_parent_tables(built, copy_of, dirty, dirty_sql):
    warehouse = copy_of(built)
    command(warehouse, "stream", "club_points", "--landing", dirty)
    dirty_sql.assert_matches(warehouse.table(CLUB_POINTS.totals).read(), "club_results")


def test_bronze_load_requires_csv_exports(warehouse):
    with pytest.raises(ValueError, match="CSV exports"):
        command(warehouse, "load")
