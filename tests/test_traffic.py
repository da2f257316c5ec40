"""Test the shuffle and write volume of loads. Rows built here are synthetic test data."""

import gzip
from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_COALESCE_CONF,
    NO_BROADCAST_CONF,
    create_raw_tables,
    collect_sorted_rows,
    settings,
)
from touchline.gold.model import DIM_REFEREE, FACT_MATCH_EVENTS, GOLD_TABLES
from touchline.operators import merge
from touchline.operators.lookup import look_up, look_up_strided
from touchline.operators.merge import INSERTED, UNCHANGED, UPDATED, upsert
from touchline.quality.baseline import record_silver
from touchline.silver.entities import COMPETITIONS
from touchline.silver.load import load_table, read_silver_tables
from touchline.sources.landing import read_raw_tables
from touchline.storage.table import TableSpec


@contextmanager
def shuffled(spark) -> Iterator[SimpleNamespace]:
    """Capture shuffle write metrics for jobs run in the block. ``rows`` and ``size`` (bytes) are set on exit."""
    spark_context = spark.sparkContext
    job_group_id = uuid4().hex
    metrics = SimpleNamespace()
    spark_context.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
    spark_context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark_context.statusTracker()
    status_store = spark_context._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]
    metrics.rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.size = sum(stage.shuffleWriteBytes() for stage in stages)


def get_sample_table(warehouse):
    return warehouse.table(
        TableSpec("test", "things", {"id": "bigint", "value": "string"}, ("id",))
    )


def create_sample_df(spark, *range_args: int, value: str = "old"):
    return spark.range(*range_args).selectExpr("id", f"concat('{value} ', id) AS value")


def test_bulk_table_is_less_than_half_the_size_of_default_parquet(
    spark, warehouse, tmp_path
):
    table = get_sample_table(warehouse)
    df = create_sample_df(spark, 100_000)
    table.overwrite(df)
    df.write.parquet(str(tmp_path / "plain"))
    assert (
        table.data.size()
        < sum(file.stat().st_size for file in (tmp_path / "plain").iterdir()) / 2
    )
    assert table.read().exceptAll(df).isEmpty() and table.row_count() == 100_000


def test_strided_lookup_is_correct_for_any_stride_and_halves_shuffle_size_when_aligned(
    spark,
):
    df = spark.range(40_000).selectExpr(
        "nullif(id DIV 80 + id % 8 * 500, 7) AS k", "sha(STRING(id DIV 8)) AS text"
    )
    lookup_df = spark.range(0, 4000, 3).selectExpr(
        "id AS k", "nullif(id % 5, 0) AS value"
    )
    with settings(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        with shuffled(spark) as baseline_metrics:
            expected = collect_sorted_rows(look_up(df, lookup_df, ["k"]))
        with shuffled(spark) as strided_metrics:
            assert (
                collect_sorted_rows(
                    look_up_strided(df, lookup_df, "k", first=0, stride=500)
                )
                == expected
            )
    assert strided_metrics.size < baseline_metrics.size / 2
    assert (
        collect_sorted_rows(look_up_strided(df, lookup_df, "k", first=1234, stride=7))
        == expected
    )


def test_small_upsert_does_not_shuffle_unchanged_rows_or_mark_them_as_new(
    spark, warehouse
):
    table = get_sample_table(warehouse)
    upsert(table, create_sample_df(spark, 300_000))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}), shuffled(
        spark
    ) as shuffle_metrics:
        merge_result = upsert(
            table, create_sample_df(spark, 0, 310_000, 10_000, value="new")
        )
    assert (merge_result.count(INSERTED), merge_result.count(UPDATED)) == (1, 30)
    assert shuffle_metrics.rows < 1000
    assert sum(part.rows for part in table.manifest().parts if part.since > 1) == 31
    correct_count_expr = (
        "count_if(value = concat(IF(id % 10000 = 0, 'new ', 'old '), id))"
    )
    assert collect_sorted_rows(
        table.read(), "count(*)", "count(DISTINCT id)", correct_count_expr
    ) == [(300_001,) * 3]


def test_full_reload_shuffles_source_and_target_once(spark, warehouse):
    table = get_sample_table(warehouse)
    upsert(table, create_sample_df(spark, 300_000))
    with settings(spark, NO_BROADCAST_CONF), shuffled(spark) as shuffle_metrics:
        merge_result = upsert(
            table,
            create_sample_df(spark, 300_000).repartition("id"),
            expected_rows=300_000,
        )
    assert merge_result.count(UNCHANGED) == 300_000
    assert shuffle_metrics.rows < 601_000


@pytest.mark.parametrize(("keys", "most_moved"), [(19_000, 41_000), (2, 100)])
def test_initial_load_shuffles_once_and_deduplicates_hot_keys_map_side(
    spark, warehouse, keys, most_moved
):
    blank_row_df = create_raw_tables(spark, competitions=[{}])("competitions")
    id_columns = {
        "row_id": F.col("id"),
        "competition_id": F.expr(f"STRING(id % {keys})"),
    }
    raw_df = (
        spark.range(20_000).crossJoin(F.broadcast(blank_row_df)).withColumns(id_columns)
    )
    with shuffled(spark) as shuffle_metrics:
        load_result = load_table(
            warehouse.start_run(), COMPETITIONS, raw_df, read_silver_tables(warehouse)
        )
    assert shuffle_metrics.rows < most_moved
    assert (load_result.rows_new, load_result.rows_duplicate) == (keys, 20_000 - keys)
    assert collect_sorted_rows(
        read_silver_tables(warehouse)("competitions"), "min(row_id)"
    ) == [(20_000 - keys,)]
