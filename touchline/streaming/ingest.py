"""Streaming ingestion into the bronze and silver layers."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.bronze.load import (
    BRONZE_TABLES,
    FILE_REPORTS,
    consignments,
    store,
    unpacked,
)
from touchline.frames import TableProvider
from touchline.operators.merge import if_newer
from touchline.silver.entities import Entity
from touchline.silver.load import load_table
from touchline.storage.warehouse import Warehouse
from touchline.streaming.batches import MicroBatch, start
from touchline.threads import map_concurrently


def ingest_files(
    warehouse: Warehouse, files_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append records from incoming feed files to the bronze tables, ingesting each file exactly once."""

    def process_batch(batch: MicroBatch) -> None:
        run = batch.run
        reports_table = warehouse.table(FILE_REPORTS)
        prior_file_count = reports_table.row_count() - reports_table.row_count(
            run_id=run.run_id
        )
        with unpacked(run, batch.rows, prior_file_count) as parsed:
            pending_loads = [
                load
                for load in consignments(parsed)
                if not batch.reached(run.table(BRONZE_TABLES[load.entity]))
            ]
            map_concurrently(
                run.spark,
                lambda load: store(run, load, append=True, **batch.receipt),
                pending_loads,
            )

    return start(warehouse, "bronze_files", files_df, process_batch, trigger_interval)


def maintain_silver(
    warehouse: Warehouse,
    entity: Entity,
    raw_df: DataFrame,
    parents: TableProvider,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of raw rows into a silver table and record the rejected rows.

    Only a higher ``row_id`` replaces a stored row, so late rows cannot overwrite newer data. A batch's
    rejected rows replace those of its previous attempt, so replays are idempotent.
    """

    def process_batch(batch: MicroBatch) -> None:
        load_table(
            batch.run, entity, batch.rows, parents, update_when=if_newer("row_id")
        )

    return start(
        warehouse, f"silver_{entity.name}", raw_df, process_batch, trigger_interval
    )
