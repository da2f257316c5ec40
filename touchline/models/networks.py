"""Graph-based club scores computed from the match and transfer networks."""

from pyspark.sql import DataFrame

from touchline.analytics.market import compute_club_spells
from touchline.frames import union_all
from touchline.functions import exprs, sum_exprs
from touchline.gold.aggregates import match_sides
from touchline.gold.star import Star
from touchline.operators.fixed_point import solve
from touchline.operators.lookup import look_up
from touchline.storage.scratch import materialize

AVERAGE_RATING = 100
PRIOR_DRAWS = 10
DAMPING = 0.85
TOLERANCE = 1e-7


def club_strength_ratings(star: Star, tolerance: float = TOLERANCE) -> DataFrame:
    """Rate each club per season as its mean goal difference plus its opponents' mean rating, within ``tolerance``.

    Each club gets a prior of ten draws against an average club. This regularizes short seasons
    and puts disconnected leagues on a common scale.
    """
    matchups = materialize(
        match_sides(star)
        .groupBy(
            *exprs(
                "struct(season, club_key) AS node",
                "struct(season, opponent_club_key AS club_key) AS source",
            )
        )
        .agg(
            *exprs(
                "count(*) AS meetings",
                "sum(goals_for - goals_against) AS goal_difference",
            )
        )
    )
    clubs = matchups.groupBy("node").agg(
        *exprs("sum(meetings) AS matches", *sum_exprs("goal_difference"))
    )
    games_expr = f"(matches + {PRIOR_DRAWS})"
    edges = look_up(matchups, clubs.select("node", "matches"), ["node"])
    # The rating error is at most the residual times (matches + draws) / draws.
    (max_games,) = clubs.selectExpr(f"coalesce(max({games_expr}), 1)").first()
    rating_offsets = solve(
        clubs.selectExpr("node", f"goal_difference / {games_expr} AS base"),
        edges.selectExpr(
            "source", "node AS target", f"meetings / {games_expr} AS weight"
        ),
        tolerance=tolerance * PRIOR_DRAWS / max_games,
    )
    ratings = clubs.join(rating_offsets, "node").selectExpr(
        "node.club_key",
        "node.season",
        "matches",
        "goal_difference",
        f"{AVERAGE_RATING} + value AS rating",
    )
    return star.with_ids(ratings, "club_key")


def transfer_network_rank(star: Star, tolerance: float = TOLERANCE) -> DataFrame:
    """Compute each club's weighted PageRank in the transfer network, normalized to a mean of 1.

    Dangling nodes (clubs with no outgoing transfers) distribute their score across all clubs. This only
    scales the solution by a constant, so it is omitted from the iteration and restored by the normalization.
    """
    transfer_counts = materialize(
        compute_club_spells(star)
        .where("next_club_key IS NOT NULL")
        .groupBy(*exprs("club_key AS node", "next_club_key AS target"))
        .agg(*exprs("count(*) AS moves"))
    )
    flows = transfer_counts.selectExpr(
        "stack(2, target, moves, 0L, node, 0L, moves) AS (node, moves_in, moves_out)"
    )
    all_clubs = star.table("dim_club").selectExpr(
        "club_key AS node", "0L AS moves_in", "0L AS moves_out"
    )
    clubs = materialize(
        union_all([flows, all_clubs])
        .groupBy("node")
        .agg(*exprs(*sum_exprs("moves_in", "moves_out")))
    )
    edges = look_up(transfer_counts, clubs, ["node"]).selectExpr(
        "node AS source", "target", f"{DAMPING}D * moves / moves_out AS weight"
    )
    ranks = solve(
        clubs.selectExpr("node", "1D AS base"), edges, tolerance=tolerance / 2
    )
    (mean_rank,) = ranks.selectExpr("coalesce(avg(value), 1)").first()
    scores = clubs.join(ranks, "node").selectExpr(
        "node AS club_key", "moves_in", "moves_out", f"value / {mean_rank!r}D AS score"
    )
    return star.with_ids(scores, "club_key")
