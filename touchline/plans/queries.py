"""End-to-end jobs that load a new scratch warehouse from a landing directory."""

from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from touchline.frames import create_report_df, union_all
from touchline.plans.drill import InjectedFault, FaultInjectionRun
from touchline.silver.entities import APPEARANCES, ENTITIES
from touchline.silver.load import EMPTY_SOURCE, SEQUENTIAL_STAGES, load_silver
from touchline.sources.landing import (
    BASELINE_DELIVERY,
    filter_delivered_until,
    read_raw_tables,
)
from touchline.storage.audit import OK
from touchline.storage.scratch import materialize
from touchline.storage.warehouse import Warehouse


def warehouse_restart(
    spark: SparkSession, data_dir: str, cutoff: int = BASELINE_DELIVERY
) -> DataFrame:
    """Fail a silver load at ``appearances``, resume it, and report audit status and row counts after each attempt."""
    raw = read_raw_tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_id = "all-deliveries"
    load_silver(warehouse.start_run(), filter_delivered_until(raw, cutoff))

    def get_table_states(attempt: int) -> list[tuple]:
        steps_df = warehouse.audit.latest_steps(run_id).select("table_name", "status")
        statuses = dict(steps_df.replace(EMPTY_SOURCE, OK, "status").collect())
        return [
            (
                attempt,
                name,
                statuses.get(name, "NOT_RUN"),
                warehouse.table(entity.spec).row_count(),
            )
            for name, entity in ENTITIES.items()
        ]

    with suppress(InjectedFault):
        load_silver(
            FaultInjectionRun(warehouse, run_id, fails_at=APPEARANCES.spec),
            raw,
            SEQUENTIAL_STAGES,
        )
    rows = get_table_states(1)
    load_silver(Warehouse(spark, warehouse.root).resume_run(run_id), raw)
    rows += get_table_states(2)
    columns = {
        "attempt": "int",
        "table_name": "string",
        "status": "string",
        "row_count": "bigint",
    }
    return create_report_df(spark, columns, rows)
