"""Tests for joining facts to large dimensions without shuffling the facts. Rows built here are synthetic."""

import pytest

from tests.support import get_physical_plan, collect_sorted_rows, settings
from tests.test_large_parents import MIN_BROADCAST_THRESHOLD_CONF
from tests.test_traffic import shuffled
from touchline.frames import create_report_df
from touchline.gold.model import FACT_PLAYER_PERFORMANCE, FACTS
from touchline.operators import broadcasts
from touchline.operators.lookup import look_up, look_up_packed

MEMBERS = [(key, None if key % 5 == 0 else -key) for key in range(-50, 400, 2)]


@pytest.mark.parametrize(
    ("members", "is_packed"),
    [
        (MEMBERS, True),
        ([*MEMBERS, (2**32 + 2, 2**40)], True),
        ([], True),
        ([*MEMBERS, (2, 7)], False),
        ([*MEMBERS, (None, 7)], False),
    ],
    ids=["narrow", "wide", "empty", "repeated key", "null key"],
)
def test_packed_lookup_matches_regular_lookup(spark, members, is_packed):
    fact_df = create_report_df(
        spark, {"k": "bigint"}, zip([None, 2, 2**32 + 2, *range(-60, 410)])
    )
    dimension_df = create_report_df(spark, {"k": "bigint", "value": "bigint"}, members)
    packed_df = look_up_packed(fact_df, dimension_df, ["k"])
    expected_df = look_up(fact_df, dimension_df, ["k"])
    assert packed_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        packed_df
    ) == collect_sorted_rows(expected_df)
    assert ("_their_k" not in get_physical_plan(packed_df)) == is_packed


def test_oversized_packed_lookup_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(broadcasts, "_HEAP_SHARE", 1e-6)
    with settings(spark, MIN_BROADCAST_THRESHOLD_CONF):
        result_df = look_up_packed(
            spark.range(3), spark.range(10_000).selectExpr("id", "-id AS value"), ["id"]
        )
        assert collect_sorted_rows(result_df) == [
            (0, 0),
            (1, -1),
            (2, -2),
        ] and "Broadcast" not in get_physical_plan(result_df)
