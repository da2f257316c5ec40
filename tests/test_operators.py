"""Test the distributed operators against simple, single-task reference implementations."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    AGGRESSIVE_SKEW_JOIN_CONF,
    NO_COALESCE_CONF,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from touchline.frames import create_report_df
from touchline.operators import fixed_point, ordering
from touchline.operators.asof import join_as_of
from touchline.operators.dedup import drop_superseded, keep_latest
from touchline.operators.keys import NUM_BUCKETS, assign_surrogate_keys
from touchline.operators.lookup import validate_ids, look_up


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with half its rows in group 0 and the rest in tiny groups, with partition coalescing off."""
    with settings(spark, NO_COALESCE_CONF):
        yield spark.range(0, 3000, 1, 6).selectExpr(
            "id", "IF(id % 2 = 0, 0, id % 601) AS g", "pmod(hash(id), 9) - 2 AS v"
        )


@pytest.mark.parametrize("deduplicate", [keep_latest, drop_superseded])
def test_deduplication_keeps_entire_latest_row(spark, deduplicate):
    df = create_report_df(
        spark,
        {"k": "int", "a": "string", "n": "bigint"},
        [(1, "old", 1), (1, None, 2**40), (2, "only", 3)],
    )
    assert collect_sorted_rows(deduplicate(df, ["k"], "n")) == [
        (1, None, 2**40),
        (2, "only", 3),
    ]


@pytest.mark.parametrize(
    ("deduplicate", "thinning"),
    [(keep_latest, "partial_max_by"), (drop_superseded, "Partial")],
)
def test_hot_key_is_partially_deduplicated_before_shuffle(
    skewed, deduplicate, thinning
):
    _, map_side_plan = get_physical_plan(deduplicate(skewed, ["g"], "id")).split(
        "Exchange"
    )
    assert thinning in map_side_plan


def test_lookup_uses_skew_join_with_aggregated_lookup_table(spark):
    df = spark.range(0, 60_000, 1, 6).selectExpr(
        "IF(id % 2 = 0, 0, id % 500) AS k", "hash(id) AS payload"
    )
    lookup_df = spark.range(0, 800, 1, 2).groupBy(F.expr("id % 400 AS k")).count()
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        totals_df = look_up(df, lookup_df, ["k"]).selectExpr(
            "count(*)", "count(count)", "max(payload)"
        )
        assert totals_df.collect()[0][:2] == (60_000, 54_000)
    assert "skew=true" in get_physical_plan(totals_df)


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        look_up(spark.range(1), spark.range(1).selectExpr("INT(id) AS id"), ["id"])


@pytest.mark.parametrize("broadcasts", [True, False])
def test_validate_ids_is_exact_and_broadcasts_only_when_enabled(spark, broadcasts):
    valid_ids = {
        0,
        1,
        63,
        64,
        127,
        511,
        512,
        1023,
        2**31 - 1,
        *random.Random(1).sample(range(3000), 500),
    }
    input_ids = [
        *range(-600, 3100),
        2**31 - 2,
        2**31 - 1,
        2**31,
        2**32 + 1,
        10**15,
        None,
    ]
    lookup_df = create_report_df(
        spark,
        {"id": "bigint"},
        [(value,) for value in [*valid_ids, 0, None, -5, 2**40]],
    )
    with settings(spark, {} if broadcasts else AGGRESSIVE_SKEW_JOIN_CONF):
        validated_df = validate_ids(
            create_report_df(spark, {"x": "bigint"}, zip(input_ids)),
            "x",
            lookup_df,
            "id",
            "known",
        )
        assert dict(validated_df.collect()) == {
            key: key if key in valid_ids else None for key in input_ids
        }
    assert ("Broadcast" in get_physical_plan(validated_df)) == broadcasts


def test_surrogate_keys_are_unique_deterministic_and_nearly_dense(spark):
    natural_keys_df = spark.range(NUM_BUCKETS * 100)
    summaries = [
        assign_surrogate_keys(df, "id", "key", above=70)
        .selectExpr("count(DISTINCT key)", "min(key)", "max(key)", "sum(hash(id, key))")
        .first()
        for df in (natural_keys_df, natural_keys_df.repartition(3))
    ]
    distinct_count, min_key, max_key, _ = summaries[0]
    assert summaries[0] == summaries[1]
    assert (distinct_count, min_key) == (NUM_BUCKETS * 100, 71)
    assert max_key < 1.5 * distinct_count


def test_running_sums_carry_across_block_boundaries(skewed):
    actual = ordering.with_running_sums(
        skewed, ["g"], ["id"], {"n": "1", "total": "v"}, {"last5": "v"}, recent_rows=5
    )
    window = "PARTITION BY g ORDER BY id"
    expected = skewed.selectExpr(
        "*",
        f"count(*) OVER ({window})",
        f"sum(v) OVER ({window})",
        f"sum(v) OVER ({window} ROWS 4 PRECEDING)",
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_running_sums_without_groups(skewed):
    actual = ordering.with_running_sums(skewed, [], ["v", "id"], {"total": "g"})
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        skewed.selectExpr("*", "sum(g) OVER (ORDER BY v, id)")
    )


def test_ranks_match_window_functions(skewed):
    order_by = [F.desc("v"), "id"]
    ranked = collect_sorted_rows(
        skewed.selectExpr("*", "rank() OVER (PARTITION BY g ORDER BY v DESC)")
    )
    numbered = collect_sorted_rows(
        skewed.selectExpr("*", "row_number() OVER (PARTITION BY g ORDER BY v DESC, id)")
    )
    assert (
        collect_sorted_rows(ordering.with_rank(skewed, ["g"], order_by, "r"))
        == numbered
    )
    assert (
        collect_sorted_rows(
            ordering.with_rank(skewed, ["g"], order_by, "r", ties=["v"])
        )
        == ranked
    )
    assert (
        collect_sorted_rows(
            look_up(
                skewed,
                ordering.rank_distinct_values(skewed, ["g"], "v", "r"),
                ["g", "v"],
            )
        )
        == ranked
    )


@pytest.mark.parametrize("count", [0, 777, 5000])
def test_take_first_handles_limit_within_group(skewed, count):
    assert collect_sorted_rows(
        ordering.take_first(skewed, ["g", "v", "id"], count)
    ) == collect_sorted_rows(skewed.orderBy("g", "v", "id").limit(count))


def test_median_is_exact_for_odd_and_even_group_sizes(skewed):
    groups = {}
    for _, group, value in skewed.collect():
        groups.setdefault(group, []).append(value)
    actual = ordering.summarize_with_median(
        skewed, ["g"], "v", "median", {"size": "count(*)"}
    )
    assert_same_rows(
        actual.collect(),
        [
            (group, len(values), statistics.median(values))
            for group, values in groups.items()
        ],
    )


def test_as_of_join_matches_latest_record_on_or_before_date(spark):
    history_df = create_report_df(
        spark,
        {"k": "int", "day": "int", "price": "int"},
        [(1, 10, 100), (1, 20, 200), (2, 1, 7)],
    )
    df = create_report_df(
        spark,
        {"k": "int", "day": "int"},
        [(1, 9), (1, 10), (1, 19), (1, 19), (1, 99), (3, 50)],
    )
    assert collect_sorted_rows(
        join_as_of(df, history_df, "k", "day", "then"), "k", "day", "`then`.price"
    ) == [
        (1, 9, None),
        (1, 10, 100),
        (1, 19, 100),
        (1, 19, 100),
        (1, 99, 200),
        (3, 50, None),
    ]


def test_solver_matches_direct_solution_on_ill_conditioned_system(spark):
    hub = [(node, 0, 0.85) for node in range(1, 30)] + [(0, 1, 0.85)]
    chain = [(node, node + 1, 0.85) for node in range(30, 42)]
    nearly_singular_pair = [(50, 51, 0.9999), (51, 50, 0.9999)]
    edges = [*hub, *chain, *nearly_singular_pair, (55, 55, 0.5)]
    base = np.random.default_rng(3).normal(size=60)
    weights = np.zeros((60, 60))
    for source, target, weight in edges:
        weights[target, source] = weight
    solution_df = fixed_point.solve(
        create_report_df(spark, {"node": "int", "base": "double"}, enumerate(base)),
        create_report_df(
            spark, {"source": "int", "target": "int", "weight": "double"}, edges
        ),
        tolerance=1e-10,
    )
    assert [value for _, value in collect_sorted_rows(solution_df)] == pytest.approx(
        np.linalg.solve(np.eye(60) - weights, base), abs=1e-5
    )


def test_solver_raises_when_system_has_no_solution(spark, monkeypatch):
    monkeypatch.setattr(fixed_point, "MAX_CYCLES", 1)
    with pytest.raises(fixed_point.NotConvergedError):
        fixed_point.solve(
            spark.sql("SELECT 1 AS node, 1D AS base"),
            spark.sql("SELECT 1 AS source, 1 AS target, 1D AS weight"),
            1e-6,
        )
