"""Predict home win, draw and away win probabilities using only data available before match day."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from touchline.frames import create_empty_df, union_all
from touchline.functions import array_of, exprs, sum_exprs
from touchline.functions.dates import date_key_to_date
from touchline.gold.aggregates import get_known_valuations, match_sides
from touchline.gold.star import Star
from touchline.models.holdout import Evaluated, evaluate, split_by_season
from touchline.operators.lookup import look_up
from touchline.storage.scratch import materialize

OUTCOMES = ("home", "draw", "away")
COLUMNS = {
    "game_id": "bigint",
    "season": "int",
    "outcome": "string",
    **{f"p_{outcome}": "double" for outcome in OUTCOMES},
    "predicted": "string",
}

RECENT_DAYS = 365
PRIOR_DRAWS = 8
"""Number of pseudo-draws used to smooth form, so that a club's first few results do not look like a trend."""

MAX_MARGIN = 5
RIDGE_PENALTY = 0.01
MIN_PROBABILITY = 1e-4

_STRENGTH_METRICS = ("long_form", "recent_form", "log_value")
FEATURES = {
    f"{name}_lead": f"coalesce(home_{name} - away_{name}, 0)"
    for name in _STRENGTH_METRICS
}


def compute_pre_match_strength(star: Star) -> DataFrame:
    """Compute each club's form and mean log player value as of the day before each of its matches.

    Results and valuations are pre-aggregated by club and day, so each window has at most one row per day.
    """
    clipped_margin = (
        f"greatest(-{MAX_MARGIN}, least({MAX_MARGIN}, goals_for - goals_against))"
    )
    results = match_sides(star).selectExpr(
        "club_key", "game_date", "1 AS games", f"{clipped_margin} AS margin"
    )
    positive_valuations = get_known_valuations(star, with_club=True).where(
        "market_value > 0"
    )
    log_valuations = positive_valuations.selectExpr(
        "club_key",
        f"{date_key_to_date('date_key')} AS game_date",
        "1 AS valued",
        "ln(market_value) AS worth",
    )
    window_template = "OVER (PARTITION BY club_key ORDER BY game_date RANGE BETWEEN {} PRECEDING AND 1 PRECEDING)"
    all_time_window = window_template.format("UNBOUNDED")
    recent_window = window_template.format(RECENT_DAYS)
    return (
        union_all([results, log_valuations])
        .groupBy("club_key", "game_date")
        .agg(*exprs(*sum_exprs("games", "margin", "valued", "worth")))
        .selectExpr(
            "*",
            f"coalesce(sum(margin) {all_time_window} / (sum(games) {all_time_window} + {PRIOR_DRAWS}), 0) AS long_form",
            f"coalesce(sum(margin) {recent_window} / (sum(games) {recent_window} + {PRIOR_DRAWS}), 0) AS recent_form",
            f"sum(worth) {recent_window} / sum(valued) {recent_window} AS log_value",
        )
        .where("games > 0")
        .select("club_key", "game_date", *_STRENGTH_METRICS)
    )


def build_examples(star: Star) -> DataFrame:
    """Return each non-placeholder match with its outcome and both clubs' pre-match strength metrics."""
    club_strength = materialize(compute_pre_match_strength(star))
    label_expr = "1 - signum(home_club_goals - away_club_goals)"
    matches = star.real("dim_match").selectExpr(
        "game_id",
        "season",
        "game_date",
        "home_club_key",
        "away_club_key",
        f"{label_expr} AS label",
        f"{array_of(OUTCOMES)}[INT({label_expr})] AS outcome",
    )
    for side in ("home", "away"):
        side_strength = club_strength.toDF(
            f"{side}_club_key",
            "game_date",
            *(f"{side}_{name}" for name in _STRENGTH_METRICS),
        )
        matches = look_up(matches, side_strength, [f"{side}_club_key", "game_date"])
    return matches


def predict_outcomes(star: Star) -> Evaluated:
    """Fit a multinomial logistic regression and evaluate its log loss against the training set's class priors."""
    split = split_by_season(build_examples(star), FEATURES)
    if split is None:
        return Evaluated(create_empty_df(star.table("dim_match").sparkSession, COLUMNS))
    train_df, test_df = split
    class_priors = train_df.selectExpr(
        *(f"avg(INT(outcome = '{outcome}'))" for outcome in OUTCOMES)
    ).first()
    priors_expr = f"array({', '.join(f'{prior}D' for prior in class_priors)})"
    if all(class_priors):
        model = LogisticRegression(
            family="multinomial", regParam=RIDGE_PENALTY, tol=1e-4
        ).fit(train_df)
        probabilities_df = model.transform(test_df).withColumn(
            "chances", vector_to_array("probability")
        )
    else:
        # An outcome missing from the training set has no finite coefficients, so fall back to the class priors.
        probabilities_df = test_df.selectExpr("*", f"{priors_expr} AS chances")

    def smooth_probability(probability_expr: str) -> str:
        return f"({MIN_PROBABILITY}D + {1 - len(OUTCOMES) * MIN_PROBABILITY}D * {probability_expr})"

    scored_df = probabilities_df.selectExpr(
        "*",
        *(
            f"{smooth_probability(f'chances[{index}]')} AS p_{outcome}"
            for index, outcome in enumerate(OUTCOMES)
        ),
        f"element_at({array_of(OUTCOMES)}, INT(array_position(chances, array_max(chances)))) AS predicted",
    )
    loss_exprs = [
        f"-ln({smooth_probability(f'{probabilities}[INT(label)]')})"
        for probabilities in ("chances", priors_expr)
    ]
    return evaluate("Mean log loss", scored_df, *loss_exprs, list(COLUMNS))
