"""Track each player's current and previous market value from a stream of out-of-order valuations."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.frames import TableProvider
from touchline.operators.dedup import keep_latest
from touchline.operators.merge import upsert
from touchline.silver import cleaning
from touchline.silver.entities import PLAYER_VALUATIONS
from touchline.storage.scratch import staged
from touchline.storage.table import TableSpec
from touchline.storage.warehouse import Warehouse
from touchline.streaming.batches import MicroBatch, start

CURRENT_VALUES = TableSpec(
    "live",
    "current_values",
    {
        "player_id": "bigint",
        "valuation_date": "date",
        "market_value_in_eur": "decimal(14,2)",
        "current_club_id": "bigint",
        "previous_date": "date",
        "previous_value": "decimal(14,2)",
        "row_id": "bigint",
        "previous_row_id": "bigint",
    },
    key=("player_id",),
)

_VALUATION_COLUMNS = (
    "valuation_date",
    "market_value_in_eur",
    "current_club_id",
    "row_id",
)


def maintain_current_values(
    warehouse: Warehouse,
    raw_df: DataFrame,
    parents: TableProvider,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain one row per player from a stream of raw valuations.

    Only a player's two latest valuation dates are kept as state, since an older date can never re-enter
    the top two. The merge is idempotent, so batches are safe to replay.
    """

    def process_batch(batch: MicroBatch) -> None:
        table = warehouse.table(CURRENT_VALUES)
        cleaned_df = cleaning.clean(PLAYER_VALUATIONS, batch.rows, parents)
        with batch.run.step("live", CURRENT_VALUES.name) as row_counts, staged(
            cleaned_df.select("player_id", *_VALUATION_COLUMNS)
        ) as incoming_df:
            existing_df = table.read().join(incoming_df, "player_id", "left_semi")
            upsert(
                table,
                _get_latest_two_valuations(
                    incoming_df.unionByName(_unpivot_valuations(existing_df))
                ),
            ).report_to(row_counts)

    return start(
        warehouse, CURRENT_VALUES.name, raw_df, process_batch, trigger_interval
    )


def _unpivot_valuations(current_values_df: DataFrame) -> DataFrame:
    columns_sql = ", ".join(_VALUATION_COLUMNS)
    unpivot_expr = f"stack(2, {columns_sql}, previous_date, previous_value, NULL, previous_row_id) AS ({columns_sql})"
    return current_values_df.selectExpr("player_id", unpivot_expr).where(
        "valuation_date IS NOT NULL"
    )


def _get_latest_two_valuations(valuations_df: DataFrame) -> DataFrame:
    window_clause = "OVER (PARTITION BY player_id ORDER BY valuation_date DESC)"
    return (
        keep_latest(valuations_df, PLAYER_VALUATIONS.key, "row_id")
        .selectExpr(
            "*",
            f"lead(valuation_date) {window_clause} AS previous_date",
            f"lead(market_value_in_eur) {window_clause} AS previous_value",
            f"lead(row_id) {window_clause} AS previous_row_id",
            f"row_number() {window_clause} AS recency",
        )
        .where("recency = 1")
    )
