"""Tests for foreign key and uniqueness checks that avoid shuffling full rows. Rows built here are synthetic."""

import pytest

from tests.support import NO_BROADCAST_CONF, collect_sorted_rows, settings
from tests.test_traffic import shuffled
from touchline.frames import create_report_df
from touchline.gold.model import DIM_MATCH, FACT_MATCH_EVENTS
from touchline.operators import broadcasts, dedup
from touchline.operators.lookup import find_missing_ids
from touchline.silver.entities import APPEARANCES, ENTITIES, GAMES
from touchline.silver.load import load_silver, read_silver_tables
from touchline.sources.landing import read_raw_tables

MIN_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1"}


@pytest.fixture
def all_large(monkeypatch):
    monkeypatch.setattr(broadcasts, "FEW_ROWS", 0)


def test_broadcast_is_limited_by_heap_size_and_can_be_disabled(spark):
    assert broadcasts.can_broadcast(spark, 2**20) and not broadcasts.can_broadcast(
        spark, 2**30
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert not broadcasts.can_broadcast(spark, 1)


def test_find_missing_ids_is_exact_across_bigint_range(spark):
    child_ids = [None, -(2**63), -65, -64, -1, 0, 1, 63, 63, 64, 2**31, 2**63 - 1]
    parent_ids = [None, -64, 0, 0, 2, 64, 2**31]
    child_df, parent_df = (
        create_report_df(spark, {"x": "bigint"}, zip(ids))
        for ids in (child_ids, parent_ids)
    )
    assert collect_sorted_rows(
        find_missing_ids(child_df, "x", parent_df, "x")
    ) == sorted(zip(set(child_ids) - set(parent_ids)))


def test_silver_load_with_large_parents_matches_reference_on_dirty_data(
    spark, dirty, dirty_sql, warehouse, all_large
):
    load_silver(warehouse.start_run(), read_raw_tables(spark, dirty))
    for name, entity in ENTITIES.items():
        dirty_sql.assert_matches(
            read_silver_tables(warehouse)(name).selectExpr(*entity.published_columns),
            f"silver_{name}",
        )


def test_duplicate_prefilter_retains_all_duplicates_and_reduces_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(dedup, "_KEYS_PER_BUCKET", 500)
    ids_df = spark.range(50_000).union(spark.range(3)).union(spark.range(2))
    keys_df = ids_df.selectExpr("md5(STRING(nullif(id, 0))) AS key")
    with shuffled(spark) as baseline_shuffle:
        expected = collect_sorted_rows(
            keys_df.groupBy("key").count().where("count > 1")
        )
    with shuffled(spark) as prefiltered_shuffle:
        assert (
            collect_sorted_rows(
                dedup.find_duplicate_candidates(keys_df, 50_000)
                .groupBy("key")
                .count()
                .where("count > 1")
            )
            == expected
        )
    assert len(expected) == 3 and prefiltered_shuffle.size < baseline_shuffle.size / 3
