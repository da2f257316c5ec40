"""Approximate aggregations using fixed-size sketches, which merge across tasks regardless of group size."""

from pyspark.sql import DataFrame

from touchline.functions import exprs
from touchline.gold.aggregates import get_known_valuations, get_performances_with_season
from touchline.gold.star import Star

SKETCH_BITS = 14
"""A sketch retains the 2^14 smallest hashes: counts are exact below that cardinality, with about 0.8% error above."""

QUANTILES = (25, 50, 75, 95)
QUANTILE_ACCURACY = 1000
"""Limits a quantile's rank error to 0.1% of the group size."""


def approx_distinct_players(star: Star) -> DataFrame:
    """Estimate distinct players and matches per competition and season, with totals under ``''`` and season 0.

    The fact table is scanned once; totals are unions of the finest-grained sketches. Unlike HyperLogLog
    sketches, theta sketches give the same estimate regardless of merge order.
    """
    sketches_df = (
        get_performances_with_season(star)
        .groupBy("competition_key", "season")
        .agg(
            *exprs(
                "count(*) AS appearances",
                f"theta_sketch_agg(player_key, {SKETCH_BITS}) AS players",
                f"theta_sketch_agg(match_key, {SKETCH_BITS}) AS matches",
            )
        )
    )
    estimate_exprs = [
        f"theta_sketch_estimate(theta_union_agg({sketch_col}, {SKETCH_BITS})) AS approx_{sketch_col}"
        for sketch_col in ("players", "matches")
    ]
    return (
        star.with_ids(sketches_df, "competition_key")
        .cube("competition_id", "season")
        .agg(*exprs("sum(appearances) AS appearances", *estimate_exprs))
        .fillna({"competition_id": "", "season": 0})
    )


def approx_value_quantiles(star: Star) -> DataFrame:
    """Estimate market value quantiles over all valuations, per position and calendar season."""
    probabilities = ", ".join(f"{quantile / 100}D" for quantile in QUANTILES)
    quantiles_expr = f"percentile_approx(market_value, array({probabilities}), {QUANTILE_ACCURACY}) AS bands"
    return (
        get_known_valuations(star)
        .join(
            star.table("dim_player").select("player_key", "position"),
            "player_key",
            "left",
        )
        .groupBy("position", "season")
        .agg(*exprs("count(*) AS valuations", quantiles_expr))
        .selectExpr(
            "* EXCEPT (bands)",
            *(
                f"bands[{index}] AS p{quantile}"
                for index, quantile in enumerate(QUANTILES)
            ),
        )
    )
