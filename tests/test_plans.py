"""Test the physical plan properties that determine how queries on the largest tables scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    AGGRESSIVE_SKEW_JOIN_CONF,
    NO_COALESCE_CONF,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from touchline.analytics.activity import season_kpis
from touchline.gold import queries as gold
from touchline.gold.derived import DerivedStar
from touchline.gold.model import FACT_MATCH_EVENTS, get_foreign_key_columns
from touchline.silver.cleaning import clean_tables
from touchline.silver.entities import (
    APPEARANCES,
    GAME_EVENTS,
    PARENT_NAMES,
    PLAYER_VALUATIONS,
)
from touchline.sources.landing import read_raw_tables
from touchline.storage.scratch import materialize

JIT_LIMIT_BYTES = 8000
STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.hugeMethodLimit": "65535",
}


def get_max_codegen_method_size(df, capsys) -> int:
    df.explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )


@pytest.mark.parametrize("query", [gold.agg_player_season, gold.agg_club_season])
def test_derived_star_codegen_methods_fit_jit_limit(spark, sample, capsys, query):
    with settings(spark, STATIC_PLAN_CONF):
        assert (
            get_max_codegen_method_size(query(spark, sample), capsys) <= JIT_LIMIT_BYTES
        )


@pytest.fixture(scope="module")
def hot_player(spark, sample):
    """Return the sample's raw appearances with synthetic player IDs: a third share one ID and the rest are sparse."""
    skewed_ids = F.expr("STRING(IF(row_id % 3 = 0, 100, pmod(hash(row_id), 1000000)))")
    return materialize(
        read_raw_tables(spark, sample)("appearances")
        .withColumn("player_id", skewed_ids)
        .repartition(8)
    )


def collect_rows_and_plan(df) -> tuple[list[tuple], str]:
    with settings(df.sparkSession, AGGRESSIVE_SKEW_JOIN_CONF | NO_COALESCE_CONF):
        return collect_sorted_rows(df), get_physical_plan(df)


def test_derived_report_parses_each_parent_table_once(spark, sample):
    raw = read_raw_tables(spark, sample)
    parsed_tables = []
    report_df = season_kpis(
        DerivedStar(clean_tables(lambda name: parsed_tables.append(name) or raw(name)))
    )
    assert parsed_tables.count("games") == 1
    assert not any(
        f"raw_{name}" in file
        for name in PARENT_NAMES
        for file in report_df.inputFiles()
    )


def test_derived_aggregate_prunes_unused_columns(spark, sample, capsys):
    gold.agg_events_15min(spark, sample).explain("formatted")
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", capsys.readouterr().out))
    assert "minute" in read_schemas
    assert not any(
        column in read_schemas
        for column in ("referee", "attendance", "stadium", "club_name", "date_of_birth")
    )
