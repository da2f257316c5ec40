"""Monitor the reject rate of incoming match events by 15-minute window and validation rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.frames import TableProvider
from touchline.functions import exprs
from touchline.operators.merge import upsert
from touchline.operators.rules import describe_failed_rule
from touchline.silver import cleaning
from touchline.silver.entities import (
    BAD_DATE,
    BAD_KEY,
    GAME_EVENTS,
    ORPHAN,
    OUT_OF_RANGE,
)
from touchline.storage.table import TableSpec
from touchline.storage.warehouse import Warehouse
from touchline.streaming.batches import start

WINDOW_DURATION = "15 minutes"
REJECT_REASONS_BY_METRIC = {
    "bad_keys": BAD_KEY,
    "bad_dates": BAD_DATE,
    "orphans": ORPHAN,
    "bad_minutes": OUT_OF_RANGE,
}

EVENT_QUALITY = TableSpec(
    "live",
    "event_quality",
    {
        "window_start": "string",
        **dict.fromkeys(
            ("rows_read", "rows_valid", *REJECT_REASONS_BY_METRIC), "bigint"
        ),
        "reject_rate": "double",
    },
    key=("window_start",),
)


def monitor_event_quality(
    warehouse: Warehouse,
    raw_df: DataFrame,
    parents: TableProvider,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Count raw events by ingestion time window and first failed validation rule.

    Spark's state store holds only a few counters per 15-minute window, regardless of input volume.
    Each batch upserts the new totals of the windows it updated.
    """
    validated_df = cleaning.validate_rows(
        GAME_EVENTS,
        cleaning.parse_raw_rows(GAME_EVENTS, raw_df, carry=["loaded_at"]),
        parents,
    )
    count_exprs = exprs(
        "count(*) AS rows_read",
        "count_if(rule_id IS NULL) AS rows_valid",
        *(
            f"count_if(rule_id = '{rule_id}') AS {metric}"
            for metric, rule_id in REJECT_REASONS_BY_METRIC.items()
        ),
    )
    metrics_df = (
        validated_df.selectExpr(
            "loaded_at", *describe_failed_rule(GAME_EVENTS.rules, "broken_rule")
        )
        .groupBy(F.window("loaded_at", WINDOW_DURATION))
        .agg(*count_exprs)
        .selectExpr(
            "*",
            # Cast to string because formatting functions would apply the session time zone.
            "left(CAST(window.start AS STRING), 16) AS window_start",
            "(rows_read - rows_valid) / rows_read AS reject_rate",
        )
    )
    table = warehouse.table(EVENT_QUALITY)
    return start(
        warehouse,
        EVENT_QUALITY.name,
        metrics_df,
        lambda batch: upsert(table, batch.rows),
        trigger_interval,
        "update",
    )
