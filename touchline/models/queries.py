"""Entry points that run each model directly on the raw tables in a landing folder, without loading a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from touchline.gold.derived import DerivedStar
from touchline.models import networks, profiles
from touchline.models.market_value import predict_market_values
from touchline.models.match_outcome import predict_outcomes
from touchline.storage.warehouse import Run, Warehouse


def club_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each club per season by goal difference, adjusted for opponent strength."""
    return networks.club_strength_ratings(DerivedStar.from_landing(spark, data_dir))


def transfer_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's PageRank centrality as a destination in the transfer network."""
    return networks.transfer_network_rank(DerivedStar.from_landing(spark, data_dir))


def market_value_model(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return actual and predicted market values for the latest season, training on earlier seasons.

    The model and baseline errors are recorded in the warehouse of ``run`` (by default, a new scratch warehouse).
    """
    result = predict_market_values(DerivedStar.from_landing(spark, data_dir))
    return result.record(
        run or Warehouse.scratch(spark).start_run(), "market_value_model"
    )


def match_outcome_model(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return actual results and predicted probabilities for the latest season, training on earlier seasons.

    The model and baseline log losses are recorded in the warehouse of ``run`` (by default, a new scratch warehouse).
    """
    result = predict_outcomes(DerivedStar.from_landing(spark, data_dir))
    return result.record(
        run or Warehouse.scratch(spark).start_run(), "match_outcome_model"
    )


def player_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster established players into five profiles for finding similar players."""
    return profiles.player_profile_clusters(DerivedStar.from_landing(spark, data_dir))
