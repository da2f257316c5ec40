"""Predict a player's end-of-season market value from their profile, season statistics and previous valuation."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from touchline.frames import create_empty_df, union_all
from touchline.functions import exprs, sum_exprs
from touchline.gold.aggregates import closing_values
from touchline.gold.star import Star
from touchline.models.holdout import Evaluated, evaluate, split_by_season

COLUMNS = {
    "player_id": "bigint",
    "season": "int",
    "actual_value": "decimal(14,2)",
    "predicted_value": "double",
    "value_ratio": "double",
}

POSITIONS = ("goalkeeper", "defender", "midfield", "attack")
PEAK_AGE = 26
RIDGE_PENALTY = 1e-3

# Clip ages so that a mistyped birth year cannot produce an infinite prediction.
_YEARS_PAST_PEAK = f"IF(age IS NULL, 0, greatest(-12, least(16, age - {PEAK_AGE})))"
_PROFILE_FEATURES = {
    "years_past_peak": _YEARS_PAST_PEAK,
    "years_past_peak_squared": f"pow({_YEARS_PAST_PEAK}, 2)",
    "age_unknown": "age IS NULL",
    "log_matches": "ln(matches)",
    "minutes_per_match": "minutes / matches / 90",
    "log_goals": "ln(1 + goals)",
    "log_assists": "ln(1 + assists)",
    **{f"is_{position}": f"lower(position) = '{position}'" for position in POSITIONS},
}
# The previous value is the strongest predictor. Without one, the estimate relies on the profile
# features alone, so interaction terms give newcomers their own coefficients.
FEATURES = {
    "log_previous_value": "coalesce(ln(previous_value), 0)",
    "is_newcomer": "previous_value IS NULL",
    **_PROFILE_FEATURES,
    **{
        f"newcomer_{name}": f"IF(previous_value IS NULL, DOUBLE({expr}), 0)"
        for name, expr in _PROFILE_FEATURES.items()
    },
}


def build_examples(star: Star) -> DataFrame:
    """Return each player-season with appearances and a positive end-of-season value, along with the previous value."""
    season_stats = star.with_keys(star.table("agg_player_season"), "player_key")
    valuations = (
        closing_values(star)
        .where("market_value > 0")
        .select("player_key", "season", "market_value")
    )
    stat_columns = ("matches", "minutes", "goals", "assists")
    prior_seasons_window = "PARTITION BY player_key ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        union_all(
            [season_stats.selectExpr("player_key", "season", *stat_columns), valuations]
        )
        .groupBy("player_key", "season")
        .agg(*exprs(*sum_exprs(*stat_columns), "max(market_value) AS actual_value"))
        .selectExpr(
            "*",
            f"last(actual_value, true) OVER ({prior_seasons_window}) AS previous_value",
        )
        .where("matches > 0 AND actual_value > 0")
        .join(
            star.table("dim_player").select(
                "player_key", "player_id", "position", "date_of_birth"
            ),
            "player_key",
        )
        .selectExpr(
            "*", "season - year(date_of_birth) AS age", "ln(actual_value) AS label"
        )
    )


def predict_market_values(star: Star) -> Evaluated:
    """Fit a ridge regression on log value and evaluate its absolute log error against a training-mean baseline."""
    split = split_by_season(build_examples(star), FEATURES)
    if split is None:
        return Evaluated(
            create_empty_df(star.table("dim_player").sparkSession, COLUMNS)
        )
    train_df, test_df = split
    mean_label, min_label, max_label = train_df.selectExpr(
        "avg(label)", "min(label)", "max(label)"
    ).first()
    model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(train_df)
    # A linear model is unbounded, so clip predictions to within a factor of e of the training range.
    # Otherwise a single outlier statistic could make a prediction zero or infinite.
    scored_df = (
        model.transform(test_df)
        .selectExpr(
            "*",
            f"exp(greatest({min_label - 1}D, least({max_label + 1}D, prediction))) AS predicted_value",
        )
        .selectExpr("*", "actual_value / predicted_value AS value_ratio")
    )
    return evaluate(
        "Mean absolute log error",
        scored_df,
        "abs(ln(value_ratio))",
        f"abs(label - ({mean_label}D))",
        list(COLUMNS),
    )
