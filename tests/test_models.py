"""Test estimates, scores and trained models against exact results or holdout data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import DuckDBReference, assert_same_rows, collect_sorted_rows
from touchline.analytics import estimates
from touchline.analytics.queries import approx_distinct_players, approx_value_quantiles
from touchline.gold.derived import DerivedStar
from touchline.gold.star import Star
from touchline.models import market_value, queries
from touchline.models.holdout import EVALUATIONS
from touchline.models.profiles import player_profile_clusters
from touchline.silver.load import read_silver_tables


@pytest.fixture(scope="module")
def large_star(spark, data_root):
    return DerivedStar.from_landing(spark, str(data_root / "sf0.1"))


def build_modified_star(warehouse, **transforms) -> DerivedStar:
    """Derive a star schema from the warehouse's silver layer, applying the given per-table transforms."""
    silver = read_silver_tables(warehouse)
    return DerivedStar(
        lambda name: (
            transforms[name](silver(name)) if name in transforms else silver(name)
        )
    )


def get_stored_evaluation(warehouse) -> tuple:
    (evaluation,) = collect_sorted_rows(
        warehouse.table(EVALUATIONS).read(), "test_rows", "loss", "baseline_loss"
    )
    return evaluation


def test_club_ratings_match_direct_linear_solution(spark, dirty, dirty_sql):
    club_matches = dirty_sql.rows(
        "match_sides", "season, club_id, opponent_id, scored - conceded"
    )
    index = {
        node: i
        for i, node in enumerate(
            sorted({(club, season) for season, club, *_ in club_matches})
        )
    }
    coefficients = 10.0 * np.eye(len(index))
    margins = np.zeros(len(index))
    for season, club, opponent, margin in club_matches:
        coefficients[index[club, season], index[club, season]] += 1
        coefficients[index[club, season], index[opponent, season]] -= 1
        margins[index[club, season]] += margin
    match_counts = Counter((club, season) for season, club, *_ in club_matches)
    actual = collect_sorted_rows(queries.club_strength_ratings(spark, dirty))
    assert [row[:4] for row in actual] == [
        (*node, match_counts[node], margins[i]) for node, i in index.items()
    ]
    assert [row[4] for row in actual] == pytest.approx(
        np.linalg.solve(coefficients, 1000 + margins), abs=1e-7
    )


def test_transfer_scores_match_pagerank_with_dangling_nodes(spark, dirty, dirty_sql):
    clubs = sorted(club for (club,) in dirty_sql.rows("silver_clubs", "club_id"))
    transfers = np.zeros((len(clubs), len(clubs)))
    for source, target in dirty_sql.rows("player_club_spells", "club_id, next_club_id"):
        if target is not None:
            transfers[clubs.index(target), clubs.index(source)] += 1
    out_degrees = transfers.sum(axis=0)
    assert 0 in out_degrees
    transition_matrix = np.where(
        out_degrees > 0, transfers / np.maximum(out_degrees, 1), 1 / len(clubs)
    )
    actual = collect_sorted_rows(queries.transfer_network_rank(spark, dirty))
    assert [row[:3] for row in actual] == list(
        zip(clubs, transfers.sum(axis=1), out_degrees)
    )
    expected = np.linalg.solve(
        np.eye(len(clubs)) - 0.85 * transition_matrix, np.full(len(clubs), 0.15)
    )
    assert [row[3] for row in actual] == pytest.approx(expected, rel=1e-7)


def test_distinct_counts_are_exact_for_small_groups(spark, dirty, dirty_sql):
    assert_same_rows(
        approx_distinct_players(spark, dirty).collect(),
        dirty_sql.rows("exact_distinct_players"),
    )


class HighCardinalityStar(Star):
    """Star schema for one competition and season with 200,000 players in 50,000 matches, far beyond sketch capacity."""

    def __init__(self, spark, num_partitions: int):
        super().__init__()
        performances_df = spark.range(0, 400_000, 1, num_partitions).selectExpr(
            "id",
            "id % 200000 AS player_key",
            "id % 50000 AS match_key",
            "1 AS competition_key",
            "false AS is_synthetic",
        )
        self._given = {
            "fact_player_performance": performances_df,
            "dim_match": performances_df.where("id < 50000").selectExpr(
                "*", "2020 AS season"
            ),
            "dim_competition": spark.sql(
                "SELECT 1 AS competition_key, 'L1' AS competition_id"
            ),
        }

    def _open(self, name):
        return self._given[name]


def test_large_distinct_counts_are_within_tolerance_and_independent_of_partitioning(
    spark,
):
    first, second = (
        collect_sorted_rows(
            estimates.approx_distinct_players(
                HighCardinalityStar(spark, num_partitions)
            )
        )
        for num_partitions in (1, 7)
    )
    assert first == second
    assert [row[2:] for row in first] == [
        pytest.approx((400_000, 200_000, 50_000), rel=0.03)
    ] * 4


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, sample, sample_sql
):
    positions = dict(sample_sql.rows("silver_players", 'player_id, "position"'))
    groups = defaultdict(list)
    for player, season, value in sample_sql.rows(
        "valuation_history", "player_id, season, market_value"
    ):
        if value is not None:
            groups[positions[player], season].append(value)
    actual = approx_value_quantiles(spark, sample).collect()
    assert {(position, season): size for position, season, size, *_ in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for position, season, size, *quantiles in actual:
        values = sorted(groups[position, season])
        tolerance = 0.01 * size + 1
        for prob, quantile in zip((0.25, 0.5, 0.75, 0.95), quantiles, strict=True):
            assert quantile in values
            assert (
                bisect_left(values, quantile) + 1 - tolerance
                <= prob * size
                <= bisect_right(values, quantile) + tolerance
            )


def test_market_value_model_beats_training_mean_baseline(spark, data_root, warehouse):
    data_dir = str(data_root / "sf0.1")
    reference = DuckDBReference(data_dir)
    player_seasons = set(reference.rows("agg_player_season", "player_id, season"))
    valuations = reference.rows("closing_values", "player_id, season, market_value")
    examples = [
        (player, season, value)
        for player, season, value in valuations
        if (player, season) in player_seasons and value
    ]
    test_season = max(season for _, season, _ in examples)
    test_rows = sorted(row for row in examples if row[1] == test_season)
    training_mean = np.log(
        [float(value) for _, season, value in examples if season < test_season]
    ).mean()

    predictions = collect_sorted_rows(
        queries.market_value_model(spark, data_dir, warehouse.start_run())
    )
    assert [row[:3] for row in predictions] == test_rows and len(test_rows) >= 200
    actual, predicted = np.log(np.array([row[2:4] for row in predictions], float)).T
    loss = np.abs(actual - predicted).mean()
    baseline_loss = np.abs(actual - training_mean).mean()
    assert loss <= 0.6 * baseline_loss
    assert get_stored_evaluation(warehouse) == pytest.approx(
        (len(test_rows), loss, baseline_loss)
    )


def test_match_outcome_model_beats_class_prior_baseline(spark, data_root, warehouse):
    data_dir = str(data_root / "sf0.1")
    outcome_expr = (
        "['away', 'draw', 'home'][2 + sign(home_club_goals - away_club_goals)]"
    )
    history = DuckDBReference(data_dir).rows(
        "silver_games", f"game_id, season, {outcome_expr}"
    )
    test_season = max(season for _, season, _ in history)
    training_counts = Counter(
        outcome for _, season, outcome in history if season < test_season
    )

    games = sorted(
        queries.match_outcome_model(spark, data_dir, warehouse.start_run()).collect()
    )
    assert [game[:3] for game in games] == sorted(
        row for row in history if row[1] == test_season
    ) and len(games) >= 1000
    for game in games:
        probs = [game.p_home, game.p_draw, game.p_away]
        assert (
            min(probs) > 0
            and sum(probs) == pytest.approx(1)
            and game[f"p_{game.predicted}"] == max(probs)
        )
    loss = -np.log([game[f"p_{game.outcome}"] for game in games]).mean()
    baseline_loss = -np.log(
        [training_counts[game.outcome] / training_counts.total() for game in games]
    ).mean()
    assert loss <= 0.98 * baseline_loss
    assert get_stored_evaluation(warehouse) == pytest.approx(
        (len(games), loss, baseline_loss), abs=1e-3
    )


def test_profile_clusters_are_compact_and_report_centroid_distances(
    spark, sample, sample_sql
):
    actual = collect_sorted_rows(queries.player_profile_clusters(spark, sample))
    expected = sample_sql.rows(
        "established_players", "player_id, goals_per_90, assists_per_90, cards_per_90"
    )
    assert_same_rows([row[:4] for row in actual], expected)
    rates = np.array([row[1:4] for row in actual])
    clusters = np.array([row[4] for row in actual])
    points = (rates - rates.mean(axis=0)) / rates.std(axis=0)
    assert set(clusters) == set(range(5))
    distances = np.linalg.norm(
        points[:, None]
        - [points[clusters == cluster].mean(axis=0) for cluster in range(5)],
        axis=2,
    )
    assigned_distances = distances[np.arange(len(points)), clusters]
    assert [row[5] for row in actual] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.45 * (points**2).sum()
