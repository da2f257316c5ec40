"""The reject ledger: every quarantined row, and a summary row for each type of silent repair."""

from threading import Lock

from pyspark.sql import DataFrame

from touchline.frames import create_empty_df, union_all
from touchline.functions import literal
from touchline.silver.entities import BAD_NUMBER, ORPHAN, REPEAT
from touchline.storage.table import Part, TableSpec
from touchline.storage.warehouse import Run, Warehouse

LEDGER = TableSpec(
    "meta",
    "reject_ledger",
    {
        "run_id": "string",
        "table_name": "string",
        "row_id": "bigint",
        "rule_id": "string",
        "failed_column": "string",
        "reason": "string",
        "record": "string",
        "affected": "bigint",
        "recorded_at": "timestamp",
    },
    partition_by=("run_id", "table_name"),
)

REPAIR_REASONS = {
    REPEAT: "valid rows dropped for a later row with the same key",
    BAD_NUMBER: "unreadable numbers read as null",
    ORPHAN: "optional links to an unknown parent cleared",
}

# Concurrent table loads write their entries in parallel, but publishing is serialized.
_publish_lock = Lock()


def build_summary_entries(repairs_df: DataFrame) -> DataFrame:
    """Build ledger entries from repair counts (``rule_id``, ``affected``), skipping zero counts."""
    reasons = ", ".join(
        f"{literal(rule_id)}, {literal(reason)}"
        for rule_id, reason in REPAIR_REASONS.items()
    )
    return repairs_df.where("affected > 0").selectExpr(
        "*", f"map({reasons})[rule_id] AS reason"
    )


def record(run: Run, table_name: str, entries_df: DataFrame) -> None:
    """Write and publish a table's entries under the run id. Calling it again in the same run overwrites them."""
    publish(run, table_name, prepare(run, table_name, entries_df))


def prepare(run: Run, table_name: str, entries_df: DataFrame) -> list[Part]:
    """Write the entries without making them visible to readers (first phase of :func:`record`)."""
    with_metadata_df = entries_df.selectExpr(
        "*",
        f"{literal(run.run_id)} AS run_id",
        f"{literal(table_name)} AS table_name",
        "current_timestamp() AS recorded_at",
    )
    return run.table(LEDGER).prepare(
        union_all([with_metadata_df, create_empty_df(run.spark, LEDGER.columns)])
    )


def publish(run: Run, table_name: str, parts: list[Part]) -> None:
    """Make the prepared entries visible to readers (second phase of :func:`record`)."""
    ledger = run.table(LEDGER)
    with _publish_lock:
        ledger.publish(
            ledger.manifest(),
            parts,
            replacing=[{"run_id": run.run_id, "table_name": table_name}],
        )


def read_rejected_rows(warehouse: Warehouse) -> DataFrame:
    """Read the quarantined rows of all runs."""
    return warehouse.table(LEDGER).read().where("row_id IS NOT NULL").drop("affected")


def read_repair_summaries(warehouse: Warehouse) -> DataFrame:
    """Read the repair summary rows of all runs."""
    return (
        warehouse.table(LEDGER)
        .read()
        .where("row_id IS NULL")
        .drop("row_id", "failed_column", "record")
    )
