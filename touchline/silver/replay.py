"""Reprocess quarantined orphan rows once their late-arriving parents are available."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.frames import TableProvider
from touchline.operators.lookup import look_up
from touchline.operators.merge import if_newer, upsert
from touchline.operators.rules import describe_failed_rule
from touchline.silver import cleaning, ledger
from touchline.silver.entities import ORPHAN, Entity
from touchline.silver.load import ORIGIN_COLUMNS
from touchline.storage.scratch import materialize
from touchline.storage.warehouse import Run

REJECTED = "rejected"
SUPERSEDED = "superseded"
RECOVERED = "recovered"


def replay_orphans(
    run: Run,
    entity: Entity,
    source_run_id: str,
    raw_df: DataFrame,
    parents: TableProvider,
) -> DataFrame:
    """Revalidate the orphans quarantined by run ``source_run_id`` and upsert those that are now valid.

    ``raw_df`` is the entity's full history. Only rows with the orphans' keys are used, so that an old
    version does not overwrite a newer valid one. Returns each orphan's ``row_id``, key,
    ``outcome`` and, if it is still rejected, ``rule_id``.
    """
    key_columns = list(entity.key)
    with run.step("replay", entity.name) as counts:
        history_df = cleaning.parse_raw_rows(entity, raw_df)
        orphans_df = _read_quarantined_orphans(run, entity, source_run_id, history_df)
        versions_df = cleaning.validate_rows(
            entity,
            look_up(
                history_df,
                orphans_df.select(*key_columns).distinct(),
                key_columns,
                "left_semi",
            ),
            parents,
        )
        latest_ids_df = (
            versions_df.where(cleaning.VALID)
            .groupBy(*key_columns)
            .agg(F.expr("max(row_id) AS newest_row_id"))
        )
        outcome_expr = f"""CASE
            WHEN {cleaning.REJECTED} THEN '{REJECTED}'
            WHEN newest_row_id > row_id THEN '{SUPERSEDED}'
            ELSE '{RECOVERED}'
        END"""
        revalidated_df = cleaning.check_optional_links(
            entity, cleaning.validate_rows(entity, orphans_df, parents), parents
        )
        outcomes_df = materialize(
            look_up(revalidated_df, latest_ids_df, key_columns).selectExpr(
                "*", f"{outcome_expr} AS outcome"
            )
        )

        recovered_df = cleaning.get_latest_valid_rows(
            entity, outcomes_df.where(f"outcome = '{RECOVERED}'"), parents
        )
        merge_result = upsert(
            run.table(entity.spec),
            recovered_df,
            keep=ORIGIN_COLUMNS,
            update_when=if_newer("row_id"),
        )
        merge_result.report_to(counts)
        counts.rows_read = outcomes_df.count()
        counts.rows_discarded = counts.rows_read - merge_result.count()
    report_df = outcomes_df.selectExpr(
        "row_id",
        *key_columns,
        "outcome",
        *describe_failed_rule(entity.rules, "broken_rule"),
    )
    return report_df.drop("failed_column", "reason")


def _read_quarantined_orphans(
    run: Run, entity: Entity, source_run_id: str, parsed_df: DataFrame
) -> DataFrame:
    """Rebuild typed rows from the ledger's JSON. Date rules run before foreign key rules, so orphans passed them."""
    entries_df = ledger.read_rejected_rows(run.warehouse).where(
        (F.col("run_id") == source_run_id)
        & (F.col("table_name") == entity.name)
        & (F.col("rule_id") == ORPHAN)
    )
    record_struct = F.from_json(
        "record", parsed_df.select(*entity.business_columns).schema
    )
    parse_error_flags = [
        f"false AS {column}"
        for column in parsed_df.columns
        if column.endswith("_unreadable")
    ]
    return entries_df.select("row_id", record_struct.alias("cells")).selectExpr(
        "row_id", "cells.*", *parse_error_flags
    )
