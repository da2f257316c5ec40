"""Holdout evaluation: train on earlier seasons, test on the latest one, and compare with a baseline."""

import logging
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from touchline.frames import create_report_df
from touchline.storage.scratch import materialize
from touchline.storage.table import TableSpec
from touchline.storage.warehouse import Run

logger = logging.getLogger(__name__)

_METRIC_COLUMNS = {
    "run_id": "string",
    "model": "string",
    "test_rows": "bigint",
    "loss": "double",
    "baseline_loss": "double",
}
EVALUATIONS = TableSpec(
    "meta", "model_evaluations", {**_METRIC_COLUMNS, "evaluated_at": "timestamp"}
)


@dataclass(frozen=True)
class Evaluated:
    """Test-season predictions with the mean model and baseline losses, which are None if there are no predictions."""

    predictions: DataFrame
    loss: float | None = None
    baseline_loss: float | None = None
    test_rows: int = 0

    def record(self, run: Run, model_name: str) -> DataFrame:
        """Append both losses to the warehouse's evaluations table and return the predictions."""
        metrics_df = create_report_df(
            run.spark,
            _METRIC_COLUMNS,
            [(run.run_id, model_name, self.test_rows, self.loss, self.baseline_loss)],
        )
        run.table(EVALUATIONS).append(
            metrics_df.selectExpr("*", "current_timestamp() AS evaluated_at")
        )
        return self.predictions


def split_by_season(
    examples: DataFrame, features: dict[str, str]
) -> tuple[DataFrame, DataFrame] | None:
    """Assemble the expressions into a ``features`` vector and split into train (earlier seasons) and test (latest).

    Returns None if there is no earlier season to train on.
    """
    examples = materialize(
        examples.selectExpr(
            "*", *(f"DOUBLE({expr}) AS {name}" for name, expr in features.items())
        )
    )
    first_season, latest_season = examples.selectExpr(
        "min(season)", "max(season)"
    ).first()
    if first_season == latest_season:
        return None
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    return assembled_df.where(f"season < {latest_season}"), assembled_df.where(
        f"season = {latest_season}"
    )


def evaluate(
    metric_name: str,
    scored_df: DataFrame,
    loss_expr: str,
    baseline_loss_expr: str,
    columns: list[str],
) -> Evaluated:
    """Compute and log the mean model and baseline losses over the test season."""
    n_rows, model_loss, baseline_loss = scored_df.selectExpr(
        "count(*)", f"avg({loss_expr})", f"avg({baseline_loss_expr})"
    ).first()
    logger.info(
        "%s on %d test rows: %.4f, against %.4f for the baseline",
        metric_name,
        n_rows,
        model_loss,
        baseline_loss,
    )
    return Evaluated(scored_df.selectExpr(*columns), model_loss, baseline_loss, n_rows)
