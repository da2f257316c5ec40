"""Player profiles: cluster established players by their goals, assists and cards per 90 minutes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.analytics.players import MIN_MINUTES, compute_career_totals
from touchline.functions import exprs
from touchline.functions.measures import per_90
from touchline.gold.star import Star
from touchline.storage.scratch import materialize
from touchline.threads import map_concurrently

NUM_CLUSTERS = 5
SEEDS = (1, 2, 3)
"""K-means can converge to a poor local optimum, so it is fitted once per seed and the lowest-cost model is kept."""

_FEATURES = ("goals", "assists", "cards")


def player_profile_clusters(star: Star, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Return each established player's per-90 rates, cluster and distance to its centroid in standard deviations."""
    eligible = compute_career_totals(star).where(f"minutes > {MIN_MINUTES}")
    rates = eligible.selectExpr(
        "player_key",
        *(f"{per_90(feature)} AS {feature}_per_90" for feature in _FEATURES),
    )
    rates = materialize(star.with_ids(rates, "player_key"))
    if rates.isEmpty():
        return rates.selectExpr("*", "0 AS cluster", "0D AS distance")

    vectors = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(_standardize(rates))
    models = map_concurrently(
        rates.sparkSession,
        lambda seed: KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster"
        ).fit(vectors),
        SEEDS,
    )
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        vectors
    )
    centroids = clustered.groupBy("cluster").agg(
        *exprs(*(f"avg({feature}) AS mean_{feature}" for feature in _FEATURES))
    )
    squared_distance = " + ".join(
        f"pow({feature} - mean_{feature}, 2)" for feature in _FEATURES
    )
    return clustered.join(F.broadcast(centroids), "cluster").selectExpr(
        *rates.columns, "cluster", f"sqrt({squared_distance}) AS distance"
    )


def _standardize(rates: DataFrame) -> DataFrame:
    """Add a z-score column for each feature. Zero-variance features are set to 0."""
    stats = rates.selectExpr(
        *(
            f"struct(avg({rate}), stddev_pop({rate}), min({rate}) < max({rate}))"
            for rate in rates.columns[1:]
        )
    ).first()
    z_scores = [
        (
            f"({feature}_per_90 - {mean}D) / {stddev}D AS {feature}"
            if has_variance
            else f"0D AS {feature}"
        )
        for feature, (mean, stddev, has_variance) in zip(_FEATURES, stats)
    ]
    return rates.selectExpr("*", *z_scores)
