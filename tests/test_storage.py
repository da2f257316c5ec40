"""Test table commits, merges, scratch storage and the audit trail."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.support import get_physical_plan, collect_sorted_rows
from touchline.frames import create_report_df
from touchline.operators.merge import (
    INSERTED,
    NEVER,
    UNCHANGED,
    UPDATED,
    build_change_feed,
    compact,
    find_files_with_keys,
    if_newer,
    upsert,
)
from touchline.storage.scratch import materialize, get_scratch_root, staged
from touchline.storage.table import TableSpec
from touchline.threads import map_concurrently

SPEC = TableSpec(
    "test",
    "things",
    {"id": "int", "value": "string", "version": "int", "year": "int"},
    ("id",),
    ("year",),
)
INITIAL_ROWS = [
    (1, "a", 5, 2020),
    (2, None, 5, 2020),
    (3, "c", 5, 2021),
    (4, "d", 5, 2022),
]


@pytest.fixture
def things(spark):
    return lambda *rows: create_report_df(spark, SPEC.columns, rows)


@pytest.fixture
def table(warehouse, things):
    seeded_table = warehouse.table(SPEC)
    seeded_table.overwrite(things(*INITIAL_ROWS))
    return seeded_table


def list_partition_files(table, year: int) -> set[str]:
    return set(table.read([{"year": year}]).inputFiles())


def test_unwritten_table_reads_as_empty_with_schema(warehouse):
    df = warehouse.table(SPEC).read()
    assert df.dtypes == list(SPEC.columns.items())
    assert df.isEmpty()


def test_reader_snapshot_is_isolated_from_overwrite(table, things):
    snapshot_df = table.read()
    table.overwrite(things((9, "z", 1, None)))
    assert collect_sorted_rows(snapshot_df) == INITIAL_ROWS
    assert collect_sorted_rows(table.read()) == [(9, "z", 1, None)]


def test_overwrite_is_atomic_on_task_failure(spark, table):
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "id",
        "IF(id = 99, raise_error('lost'), 'x') AS value",
        "1 AS version",
        "2020 AS year",
    )
    with pytest.raises(PySparkException, match="lost"):
        table.overwrite(failing_df)
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_write_with_stale_manifest_fails(table, things):
    stale_manifest = table.manifest()
    table.append(things((5, "e", 1, 2020)))
    with pytest.raises(FileExistsError):
        table.write(things((6, "f", 1, 2020)), base=stale_manifest)
    assert table.row_count() == 5


def test_partitions_are_pruned_counted_and_dropped(table):
    assert "PartitionFilters: [isnotnull(year" in get_physical_plan(
        table.read().where("year = 2021")
    )
    assert table.row_count(year=2020) == 2
    assert [table.drop_partition(year=2020), table.drop_partition(year=2020)] == [2, 0]
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS[2:]


def test_upsert_moves_rows_and_rewrites_only_their_previous_partitions(table, things):
    unchanged_files = list_partition_files(table, 2021) | list_partition_files(
        table, 2022
    )
    merge_result = upsert(
        table,
        things(
            (1, "a", 5, 2021), (2, None, 5, 2020), (3, "c", 5, 2021), (7, "g", 1, 2022)
        ),
    )
    assert [
        merge_result.count(action) for action in (INSERTED, UPDATED, UNCHANGED)
    ] == [1, 1, 2]
    assert collect_sorted_rows(table.read()) == [
        (1, "a", 5, 2021),
        *INITIAL_ROWS[1:],
        (7, "g", 1, 2022),
    ]
    assert unchanged_files <= set(table.read().inputFiles())


def test_small_merge_prunes_files_by_key(table, things):
    updates_df = things((3, "moved", 6, 2020), (7, "g", 1, 2022))
    (matched_file,) = find_files_with_keys(table, updates_df, table.manifest())
    assert "/year=2021/" in matched_file
    upsert(table, updates_df)
    assert upsert(table, things((8, "h", 1, 2020))).count(INSERTED) == 1
    assert collect_sorted_rows(table.read(), "id", "year") == [
        (1, 2020),
        (2, 2020),
        (3, 2020),
        (4, 2022),
        (7, 2022),
        (8, 2020),
    ]


def test_merge_deletes_rows_matching_condition(table, things):
    upsert(
        table,
        things((1, "a", 0, 2020), (3, "c", 0, 2021), (4, "e", 6, 2022)),
        delete_when="after.version = 0",
    )
    assert (
        collect_sorted_rows(table.read()) == [INITIAL_ROWS[1], (4, "e", 6, 2022)]
        and table.row_count() == 2
    )


def test_compaction_merges_only_small_files_within_partition(table, things):
    unchanged_files = list_partition_files(table, 2020) | list_partition_files(
        table, 2022
    )
    table.append(things((5, "e", 1, 2020), (6, "f", 1, 2021)))
    expected = collect_sorted_rows(table.read())
    assert [compact(table, small_below=2), compact(table, small_below=2)] == [2, 0]
    assert collect_sorted_rows(table.read()) == expected
    assert len(list_partition_files(table, 2021)) == 1 and unchanged_files <= set(
        table.read().inputFiles()
    )


def test_upsert_without_changes_writes_nothing(table, things):
    original_manifest = table.manifest()
    assert upsert(table, things(*INITIAL_ROWS)).count(UNCHANGED) == 4
    assert table.manifest() == original_manifest


@pytest.mark.parametrize(
    ("options", "first", "third"),
    [
        ({}, (1, None, 4, 2020), (3, "new", 6, 2021)),
        ({"keep": ["version"]}, (1, None, 5, 2020), (3, "new", 5, 2021)),
        ({"update_when": if_newer("version")}, INITIAL_ROWS[0], (3, "new", 6, 2021)),
        ({"update_when": NEVER}, INITIAL_ROWS[0], INITIAL_ROWS[2]),
    ],
)
def test_upsert_policies(table, things, options, first, third):
    upsert(
        table,
        things((1, None, 4, 2020), (3, "new", 6, 2021), (8, "h", 1, 2020)),
        **options
    )
    assert collect_sorted_rows(table.read()) == [
        first,
        INITIAL_ROWS[1],
        third,
        INITIAL_ROWS[3],
        (8, "h", 1, 2020),
    ]


def test_change_feed_uses_null_safe_comparison(things):
    new_df = things(
        (1, "a", 5, 2020), (2, "b", 5, 2020), (3, "c", 5, 2021), (5, None, None, None)
    )
    assert collect_sorted_rows(
        build_change_feed(things(*INITIAL_ROWS), new_df, ["id"])
    ) == [
        (2, "updated", "b", 5, 2020),
        (4, "deleted", None, None, None),
        (5, "inserted", None, None, None),
    ]


def test_staging_uses_scratch_root_and_cleans_up(spark, things):
    materialized_df = materialize(things(*INITIAL_ROWS))
    with staged(materialized_df) as staged_df:
        staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
        assert collect_sorted_rows(staged_df) == INITIAL_ROWS
    assert staging_dir.parent == Path(urlparse(get_scratch_root(spark)).path)
    assert not staging_dir.exists()
    assert collect_sorted_rows(materialized_df) == INITIAL_ROWS


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_step_status_transitions_from_running_to_ok_or_error(warehouse):
    run = warehouse.start_run("r1")
    with run.step("silver", "good") as counts:
        assert collect_sorted_rows(warehouse.audit.steps(), "status") == [("RUNNING",)]
        counts.rows_inserted, counts.rows_updated, counts.rows_unchanged = 2, 3, 4
    with pytest.raises(KeyError), run.step("silver", "bad"):
        raise KeyError("gone")
    steps_df = warehouse.audit.steps()
    assert collect_sorted_rows(
        steps_df,
        "table_name",
        "status",
        "rows_affected",
        "error",
        "finished_at >= started_at",
    ) == [
        ("bad", "ERROR", None, "KeyError: 'gone'", True),
        ("good", "OK", 5, None, True),
    ]
    assert warehouse.audit.records().count() == 4


def test_run_id_with_path_separator_is_rejected(warehouse):
    with pytest.raises(ValueError, match="run id"):
        warehouse.start_run("a/b")


def test_concurrent_jobs_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]
